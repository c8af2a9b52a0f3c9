"""Helpers for building small test tables and comparing results."""

import io
import math
import warnings
import zipfile
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from itertools import takewhile
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from quayside.schemas import DATASETS, FETCH_SCHEMA

TABLE_SCHEMAS = {
    **{dataset.table: dataset.raw_schema for dataset in DATASETS},
    "feeds": "feed_id bigint, base_url string, link_source string",
    "link_lists": "feed_id bigint, url string",
    "portal_pages": (
        "page_id bigint, feed_id bigint, source_year int, captured_at timestamp_ntz, html string"
    ),
    "landing_files": FETCH_SCHEMA,
    "report_scopes": "localizacao string, sguf_like string, regiao_like string",
    "pages": "page_id bigint, url string, html string",
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(table_name, rows):
    """Build the named Arrow table, defaulting ``seq``, ``source_year`` and ``received_at``."""
    columns = (column.split() for column in TABLE_SCHEMAS[table_name].split(", "))
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in columns])
    defaults = {"source_year": 2018, "received_at": datetime(2018, 6, 1)}
    records = [{"seq": seq, **defaults, **row} for seq, row in enumerate(rows, start=1)]
    return pa.Table.from_pylist(records, schema)


def write_tables(folder, **tables):
    """Write every table to ``folder`` as Parquet. Omitted tables are written empty."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), f"{folder}/{name}.parquet"
        )
    return str(folder)


def read_rows(folder, table_name):
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def make_zip(*members):
    """Build a ZIP archive from ``(path, text or bytes)`` members. Duplicate paths are allowed."""
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"):
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for path, content in members:
                archive.writestr(path, content)
    return buffer.getvalue()


def run_sql(folder, sql):
    """Run DuckDB SQL over a data folder and return the rows (as dicts) and column names."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        result = connection.execute(sql)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row)) for row in result.fetchall()], column_names


def collect_rows(df):
    return df.toArrow().to_pylist()


def _sort_key(row):
    def format_value(value):
        if isinstance(value, float):
            return f"{value:.6g}"
        return f"{value:.10f}" if isinstance(value, Decimal) else repr(value)

    floats_last = sorted(
        row.items(), key=lambda item: (isinstance(item[1], float), item[0])
    )
    return [format_value(value) for _, value in floats_last]


def _values_equal(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_rows(actual, expected):
    """Assert that a DataFrame or list of dicts matches the expected rows, ignoring order."""
    actual = actual if isinstance(actual, list) else collect_rows(actual)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert actual_row.keys() == expected_row.keys()
        assert all(
            _values_equal(actual_row[name], expected_row[name]) for name in expected_row
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df, folder, sql):
    expected, column_names = run_sql(folder, sql)
    assert df.columns == column_names
    assert_same_rows(df, expected)
    return expected


def list_data_files(folder):
    """Map each data file under a folder to its modification time."""
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob("part-*")}


def get_final_plan(df):
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_shuffled_rows(spark, action):
    """Run an action and return the number of shuffle records its stages wrote."""
    jvm_context = spark.sparkContext._jsc.sc()
    no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)

    def iter_stages_newest_first():
        jvm_context.listenerBus().waitUntilEmpty()
        stages = jvm_context.statusStore().stageList(
            None, False, False, no_quantiles, None
        )
        return map(stages.apply, range(stages.size()))

    last_stage_id = next((stage.stageId() for stage in iter_stages_newest_first()), -1)
    action()
    new_stages = takewhile(
        lambda stage: stage.stageId() > last_stage_id, iter_stages_newest_first()
    )
    return sum(stage.shuffleWriteRecords() for stage in new_stages)


@contextmanager
def settings(spark, values):
    """Override Spark session config within a block and restore it on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
