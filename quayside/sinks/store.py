"""Read and write engine-agnostic Parquet tables.

A table is either partitioned, where a write overwrites only its target partitions, or append-only,
where each write adds a ``run=...`` directory. No write truncates the whole table directory.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Iterable, Sequence
from datetime import UTC, datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    lit,
    sort_array,
)
from pyspark.sql.types import StructType

from quayside.workspace import exists
from quayside.years import YearRange

log = logging.getLogger(__name__)

YEAR_PARTITION_COLUMNS = ("source_year",)


class StoredFact(NamedTuple):
    """A fact table after a write, and the number of rows written (0 if the input was empty)."""

    table: DataFrame
    rows_written: int

    def loaded(self, years: YearRange) -> DataFrame:
        """Return the stored rows for ``years``. An empty write gives none, even if older rows exist."""
        return self.table.where(years.holds() & lit(self.rows_written > 0))


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can prune joins and unions."""
    return spark.createDataFrame([], schema).limit(0)


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if the path does not exist."""
    if not exists(spark, path):
        return create_empty_df(spark, schema)
    return (
        spark.read.schema(schema)
        .parquet(path)
        .select(*(f"`{name}`" for name in schema.names))
    )


def write_partitions(
    rows: DataFrame,
    path: str,
    by: Sequence[str] = YEAR_PARTITION_COLUMNS,
    **options: str,
) -> None:
    """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite).

    Old files are replaced only after all tasks finish, so ``rows`` may read from the same table.
    """
    writer = rows.write.partitionBy(*by).option("partitionOverwriteMode", "dynamic")
    writer.options(**options).mode("overwrite").parquet(path)


def replace_partitions(
    rows: DataFrame, path: str, by: Sequence[str] = YEAR_PARTITION_COLUMNS
) -> DataFrame:
    """Overwrite partitions with ``write_partitions`` and return the full stored table."""
    write_partitions(rows, path, by)
    return read_or_empty(rows.sparkSession, path, rows.schema)


def new_run_path(path: str) -> str:
    """Return a unique run directory path under ``path``. Run names sort chronologically."""
    return f"{path}/run={datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def _write_parquet(rows: DataFrame, path: str, by: Sequence[str]) -> None:
    rows.write.parquet(path, partitionBy=list(by) or None)


def write_new(rows: DataFrame, path: str, by: Sequence[str] = ()) -> DataFrame:
    """Write a table that does not exist yet and read it back."""
    _write_parquet(rows, path, by)
    return read_or_empty(rows.sparkSession, path, rows.schema)


def append_run(rows: DataFrame, path: str, by: Sequence[str] = ()) -> DataFrame:
    """Write ``rows`` as a new run of an append-only table and read that run back."""
    return write_new(rows, new_run_path(path), by)


def _write_with_stats(
    rows: DataFrame, by: Sequence[str], write_fn: Callable
) -> tuple[int, set[str]]:
    """Write ``rows`` and return the row count and written partitions, observed in the same pass."""
    observation = Observation()
    partition = concat_ws("/", *(concat(lit(f"{name}="), name) for name in by))
    partitions_metric = array_join(collect_set(partition), " ").alias("filled")
    write_fn(rows.observe(observation, count("*").alias("rows"), partitions_metric))
    return observation.get["rows"], set(observation.get["filled"].split())


def overwrite_given_partitions(
    rows: DataFrame,
    path: str,
    by: Sequence[str],
    partitions: Iterable[Sequence[int]],
    **options: str,
) -> int:
    """Overwrite the partitions in ``rows``, empty any other ``partitions``, and return the row count."""
    rows_written, written_partitions = _write_with_stats(
        rows, by, partial(write_partitions, path=path, by=by, **options)
    )
    spark = rows.sparkSession
    for values in partitions:
        partition = "/".join(f"{name}={value}" for name, value in zip(by, values))
        if partition not in written_partitions and exists(spark, f"{path}/{partition}"):
            create_empty_df(spark, rows.drop(*by).schema).write.parquet(
                f"{path}/{partition}", "overwrite"
            )
    return rows_written


def store_fact(
    fact: DataFrame, path: str, replace: Iterable[int] = (), append: bool = False
) -> StoredFact:
    """Write a fact table by source year, overwriting the years it contains or appending a run.

    When overwriting, years in ``replace`` are emptied if ``fact`` has no rows for them. Otherwise,
    an empty ``fact`` writes no data files and leaves existing rows in place. An empty write logs a
    warning and reports ``rows_written`` as 0.
    """
    if append:
        path = new_run_path(path)
        rows_written, _ = _write_with_stats(
            fact,
            YEAR_PARTITION_COLUMNS,
            partial(_write_parquet, path=path, by=YEAR_PARTITION_COLUMNS),
        )
    else:
        rows_written = overwrite_given_partitions(
            fact, path, YEAR_PARTITION_COLUMNS, zip(replace)
        )
    if not rows_written:
        log.warning("the fact for %s is empty; nothing was stored", path)
    return StoredFact(read_or_empty(fact.sparkSession, path, fact.schema), rows_written)


def collect_source_years(rows: DataFrame) -> list[int]:
    """Collect the sorted distinct source years in ``rows``, for partition pruning."""
    return rows.agg(sort_array(collect_set("source_year"))).first()[0]


def upsert_rows(changes: DataFrame, path: str, key_cols: Sequence[str]) -> DataFrame:
    """Upsert ``changes`` by ``key_cols``, rewriting only the affected source year partitions."""
    existing_df = read_or_empty(changes.sparkSession, path, changes.schema)
    affected_years = collect_source_years(changes)
    if not affected_years:
        return existing_df
    unchanged_df = existing_df.where(col("source_year").isin(affected_years)).join(
        changes, list(key_cols), "left_anti"
    )
    return replace_partitions(changes.unionByName(unchanged_df), path)
