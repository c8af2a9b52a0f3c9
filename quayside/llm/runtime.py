"""Helpers for distributing code and files to Python workers and running Arrow UDFs."""

from __future__ import annotations

import hashlib
import io
import zipfile
from collections.abc import Callable
from functools import cache
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from quayside.workspace import new_temp_path, write_file

SETTINGS = {
    # Tokenization uses a few dozen times the batch size in worker memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
    # Every step writes a table, after which its shuffle files only waste disk space.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def apply_default_settings(spark: SparkSession) -> None:
    """Apply ``SETTINGS`` without overriding values already set on the session."""
    for name, value in SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def distribute_file(spark: SparkSession, content: bytes, suffix: str) -> str:
    """Distribute a file to all current and future executors and return its ``SparkFiles`` name.

    A ``.zip`` file is also added to the workers' import path.
    """
    name = hashlib.sha256(content).hexdigest()[:32] + suffix
    sc = spark.sparkContext
    if not any(path.endswith(name) for path in sc.listFiles):
        path = f"{new_temp_path(spark, 'file')}/{name}"
        write_file(spark, path, content)
        (sc.addPyFile if suffix == ".zip" else sc.addFile)(path)
    return name


@cache
def _build_package_archive() -> bytes:
    package = Path(__file__).parents[1]
    archive = io.BytesIO()
    with zipfile.ZipFile(
        archive, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as zip_file:
        for module in sorted(package.rglob("*.py")):
            zip_file.write(module, module.relative_to(package.parent))
    return archive.getvalue()


def prepare_workers(spark: SparkSession) -> None:
    """Apply default settings and ship this package so workers can import it without installing it."""
    apply_default_settings(spark)
    distribute_file(spark, _build_package_archive(), ".zip")


def apply_batch_udf(
    function: Callable[..., pa.Array], result_type: str, *columns: Column
) -> Column:
    """Apply ``function`` to batches of ``columns`` as an Arrow UDF."""
    prepare_workers(SparkSession.active())

    def process_batch(*batches: pa.Array) -> pa.Array:
        return function(*batches)

    return arrow_udf(process_batch, result_type)(*columns)


def apply_row_udf(
    function: Callable[..., Any], result_type: str, *columns: Column
) -> Column:
    """Like ``apply_batch_udf``, but row by row, for functions vectorised within one document."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def process_rows(*batches: pa.Array) -> pa.Array:
        return pa.array(
            list(map(function, *(batch.to_pylist() for batch in batches))), arrow_type
        )

    return apply_batch_udf(process_rows, result_type, *columns)
