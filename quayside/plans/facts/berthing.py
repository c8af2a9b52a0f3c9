"""The berthing fact table: berthings with their waiting time and time at berth."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from quayside.operators.joins import join_with_suffixes
from quayside.schemas import BERTHING_FACT, BERTHINGS, DURATIONS
from quayside.sinks.store import YEAR_PARTITION_COLUMNS, store_fact
from quayside.sources.tables import read_raw, read_typed, require_numbers
from quayside.workspace import resolve_output_folder
from quayside.years import LOAD_YEARS, YearRange

BERTHING_KEY = ("berthing_seq", "times_seq")
BERTHING_ID = ("idatracacao", "source_year")
WAITING_TIME = "tesperaatracacao"
TIME_AT_BERTH = "tatracado"


def prepare_fact_input(lines: DataFrame, seq_name: str) -> DataFrame:
    """Drop ``received_at`` and rename ``seq`` for use in the fact table's key."""
    return lines.drop("received_at").withColumnRenamed("seq", seq_name)


def reorder_fact_columns(
    fact: DataFrame, keys: Sequence[str], trailing_cols: Sequence[str]
) -> DataFrame:
    """Move ``keys`` first and ``trailing_cols``, typically the columns that scope ids, last."""
    other_cols = [
        f"`{name}`" for name in fact.columns if name not in (*keys, *trailing_cols)
    ]
    return fact.select(*keys, *other_cols, *trailing_cols)


def build_berthing_fact(
    berthings: DataFrame,
    durations: DataFrame,
    within: Sequence[str] = YEAR_PARTITION_COLUMNS,
) -> DataFrame:
    """Inner join typed berthing lines to their durations.

    Ids are reused, so the join key includes the ``within`` columns: source year, or feed and year.
    Unmatched lines are dropped, and duplicate keys fan out.
    """
    joined = join_with_suffixes(
        prepare_fact_input(berthings, "berthing_seq"),
        prepare_fact_input(durations, "times_seq"),
        ["idatracacao", *within],
    )
    return reorder_fact_columns(joined, BERTHING_KEY, within)


def berthing_rows(
    spark: SparkSession, data_dir: str, years: YearRange = LOAD_YEARS
) -> DataFrame:
    """Compute the berthing fact rows from the source tables without writing them."""
    return build_berthing_fact(
        read_typed(spark, data_dir, BERTHINGS, years),
        read_typed(spark, data_dir, DURATIONS, years),
    )


def berthing_fact(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    years: YearRange = LOAD_YEARS,
    strict: bool = False,
) -> DataFrame:
    """Build and write the berthing fact table, overwriting only the source years in the result.

    With ``strict``, a malformed duration fails the job before anything is written. If the result
    is empty, the job skips the write, logs a warning and returns an empty DataFrame.
    """
    if strict:
        require_numbers(read_raw(spark, data_dir, DURATIONS, years), DURATIONS)
    path = f"{resolve_output_folder(spark, output)}/{BERTHING_FACT}"
    return store_fact(berthing_rows(spark, data_dir, years), path).loaded(years)
