"""Column-level data quality audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, length, lit, when
from pyspark.sql.types import StringType

from quayside.functions.aggregates import sum_where
from quayside.functions.values import is_missing_token
from quayside.operators.joins import union_by_name
from quayside.schemas import DATASETS, Dataset
from quayside.sinks.store import append_run
from quayside.sources.tables import find_malformed_values, read_raw, source_columns
from quayside.workspace import resolve_output_folder


def malformed_value_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine every weight and duration that would fail a strict load, not just the first."""
    malformed_df = union_by_name(
        find_malformed_values(read_raw(spark, data_dir, dataset), dataset)
        for dataset in DATASETS
        if dataset.measures
    )
    return append_run(
        malformed_df,
        f"{resolve_output_folder(spark, output)}/quarantine/malformed_values",
    )


def _profile_columns(df: DataFrame, dataset: Dataset) -> DataFrame:
    """Profile the source columns, pre-aggregating so each distinct value is checked only once."""
    columns = source_columns(df)
    string_casts_sql = ", ".join(f"string(`{column.name}`)" for column in columns)
    position = col("position")
    column_name = lit([column.name for column in columns])[position]
    is_string = lit([isinstance(column.dataType, StringType) for column in columns])[
        position
    ]
    return (
        df.selectExpr(
            "source_year", f"posexplode(array({string_casts_sql})) AS (position, value)"
        )
        .groupBy("source_year", "position", "value")
        .count()
        .withColumn("is_token", is_missing_token(col("value")))
        .groupBy(
            lit(dataset.table).alias("table_name"),
            "source_year",
            column_name.alias("column_name"),
        )
        .agg(
            F.sum("count").alias("row_count"),
            sum_where("count", isnull("value")).alias("null_count"),
            sum_where("count", col("is_token")).alias("token_count"),
            count_if(~col("is_token")).alias("distinct_count"),
            F.max(when(is_string & ~col("is_token"), length("value"))).alias(
                "max_length"
            ),
        )
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, nulls, missing-value tokens and distinct values per column and source year."""
    return union_by_name(
        _profile_columns(read_raw(spark, data_dir, dataset), dataset)
        for dataset in DATASETS
    )
