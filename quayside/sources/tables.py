"""Read and validate the ingestion tables, stored by name as Parquet in a data directory."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import IntegralType, StringType, StructField

from quayside.functions.values import is_malformed_number, cast_to_type
from quayside.schemas import ID, INGESTION_COLUMNS, TEXT, YEAR, Dataset
from quayside.years import YearRange


class SchemaError(ValueError):
    """A column needed by the fact tables is missing or has an unsupported type."""


class MalformedValueError(ValueError):
    """A strict load found a non-numeric weight or duration."""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from a data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_raw(
    spark: SparkSession, data_dir: str, dataset: Dataset, years: YearRange | None = None
) -> DataFrame:
    """Read a dataset's raw rows, optionally filtered by source year."""
    df = validate_schema(read_table(spark, data_dir, dataset.table), dataset)
    return df.where(years.holds()) if years else df


def read_typed(
    spark: SparkSession, data_dir: str, dataset: Dataset, years: YearRange | None = None
) -> DataFrame:
    """Read a dataset and cast its columns to their declared types."""
    return cast_columns(read_raw(spark, data_dir, dataset, years), dataset)


def source_columns(df: DataFrame) -> list[StructField]:
    """Return the columns from the source file, excluding ingestion metadata."""
    return [column for column in df.schema if column.name not in INGESTION_COLUMNS]


def validate_schema(df: DataFrame, dataset: Dataset) -> DataFrame:
    """Raise ``SchemaError`` on a schema mismatch, and add missing optional columns as nulls."""
    actual_types = {column.name: column.dataType for column in df.schema}
    required = [
        *INGESTION_COLUMNS,
        *(field.name for field in dataset.fields if field.required),
    ]
    errors = [f"{name} is absent" for name in required if name not in actual_types]
    for field in dataset.fields:
        allowed_types = (
            (StringType, IntegralType) if field.type in (ID, YEAR) else StringType
        )
        if field.name in actual_types and not isinstance(
            actual_types[field.name], allowed_types
        ):
            errors.append(f"{field.name} is {actual_types[field.name].simpleString()}")
    if errors:
        raise SchemaError(
            f"table {dataset.table} does not fit its schema: {'; '.join(errors)}"
        )
    missing = [field.name for field in dataset.fields if field.name not in actual_types]
    return (
        df.withColumns(dict.fromkeys(missing, lit(None).cast(TEXT))) if missing else df
    )


@cache
def _cast_column(name: str, type_name: str) -> Column:
    return cast_to_type(col(f"`{name}`"), type_name)


def cast_columns(df: DataFrame, dataset: Dataset) -> DataFrame:
    """Cast declared columns and replace missing-value tokens with null in all string columns.

    Dates remain strings because the fact tables pass them through unchanged.
    """
    declared_types = {field.name: field.type for field in dataset.fields}
    string_columns = [name for name, dtype in df.dtypes if dtype == TEXT]
    return df.withColumns(
        {
            name: _cast_column(name, declared_types.get(name, TEXT))
            for name in string_columns
        }
    )


def unpivot_raw_measures(df: DataFrame, dataset: Dataset) -> DataFrame:
    """Unpivot the weight and duration columns into one row per raw string value."""
    tagged_df = df.withColumn("table_name", lit(dataset.table))
    unpivoted_df = tagged_df.unpivot(
        ["table_name", "seq", "source_year"],
        dataset.measures,
        "column_name",
        "raw_value",
    )
    return unpivoted_df.select(
        "table_name", "seq", "column_name", "source_year", "raw_value"
    )


def find_malformed_values(df: DataFrame, dataset: Dataset) -> DataFrame:
    """Return the weights and durations that are present but not numeric."""
    return unpivot_raw_measures(df, dataset).where(
        is_malformed_number(col("raw_value"))
    )


def require_numbers(df: DataFrame, dataset: Dataset) -> None:
    """Raise ``MalformedValueError`` if any weight or duration is malformed."""
    error = find_malformed_values(df, dataset).first()
    if error:
        raise MalformedValueError(
            f"{error.table_name}.{error.column_name} holds {error.raw_value!r} "
            f"at seq {error.seq} of {error.source_year}"
        )
