"""The cargo fact table: cargo records with their period, commodity codes and net weight."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, isnotnull, when

from quayside.functions.aggregates import ordered_list, strict_sum
from quayside.operators.joins import join_summary, join_with_suffixes
from quayside.plans.facts.berthing import prepare_fact_input, reorder_fact_columns
from quayside.schemas import BERTHINGS, CARGO, CARGO_FACT, ITEMS, TOTAL
from quayside.sinks.store import YEAR_PARTITION_COLUMNS, store_fact
from quayside.sources.tables import read_raw, read_typed, require_numbers
from quayside.workspace import resolve_output_folder
from quayside.years import LOAD_YEARS, YearRange

CARGO_KEY = ("cargo_seq", "berthing_seq")
CARGO_ID = ("idcarga", "source_year")
ITEM_CODE = "cdmercadoriaconteinerizada"
ITEM_WEIGHT = "vlpesocargaconteinerizada"
ITEM_COLUMNS = ("item_codes", "item_weight")

# Packaging type of records whose contents are listed as container items.
CONTAINERISED = "Conteinerizada"


class CargoLines(NamedTuple):
    """Typed source DataFrames for the cargo fact table."""

    cargo: DataFrame
    items: DataFrame
    berthings: DataFrame

    @classmethod
    def read(
        cls, spark: SparkSession, data_dir: str, years: YearRange = LOAD_YEARS
    ) -> CargoLines:
        """Read the three source tables."""
        return cls(
            *(read_typed(spark, data_dir, d, years) for d in (CARGO, ITEMS, BERTHINGS))
        )

    def where(self, condition: Column) -> CargoLines:
        """Apply the same filter to all three tables."""
        return CargoLines(*(df.where(condition) for df in self))


def containerised() -> Column:
    """Return whether the packaging type exactly equals ``CONTAINERISED``; never null."""
    return col("carga_geral_acondicionamento").eqNullSafe(CONTAINERISED)


def summarise_items(
    items: DataFrame, within: Sequence[str] = YEAR_PARTITION_COLUMNS
) -> DataFrame:
    """Aggregate items per cargo record into an item count, codes in file order and weights.

    Only ``codes`` grows with the number of items, and the optimizer prunes it when it is unused.
    """
    valid_items = items.where(col("idcarga").isNotNull())
    return valid_items.groupBy("idcarga", *within).agg(
        count("*").alias("item_count"),
        ordered_list(ITEM_CODE, "seq").alias("codes"),
        strict_sum(ITEM_WEIGHT).alias("total_weight"),
        F.sum(ITEM_WEIGHT).alias("known_weight"),
    )


def with_items(
    cargo: DataFrame, items: DataFrame, within: Sequence[str] = YEAR_PARTITION_COLUMNS
) -> DataFrame:
    """Add ``item_codes`` and ``item_weight`` to each cargo line, or nulls if it has no items."""
    keys = ["idcarga", *within]
    totals = summarise_items(items, within).select(*keys, "codes", "total_weight")
    return join_summary(cargo, totals.toDF(*keys, *ITEM_COLUMNS), keys, "left")


def content_columns() -> dict[str, Column]:
    """Return column expressions for a record's commodity code array and net weight.

    Containerised records derive both from their items, or get nulls if they have none. All other
    records use their own code and gross weight.
    """
    is_containerised = containerised()
    cargo_codes = when(isnotnull("cdmercadoria"), array("cdmercadoria"))
    gross_weight = col("vlpesocargabruta").cast(TOTAL)
    return {
        "cdmercadoria": when(is_containerised, col("item_codes")).otherwise(
            cargo_codes
        ),
        "peso_liquido": when(is_containerised, col("item_weight")).otherwise(
            gross_weight
        ),
    }


def with_contents(
    cargo: DataFrame, items: DataFrame, within: Sequence[str] = YEAR_PARTITION_COLUMNS
) -> DataFrame:
    """Convert ``cdmercadoria`` to an array of codes and add the net weight, ``peso_liquido``."""
    return (
        with_items(cargo, items, within)
        .withColumns(content_columns())
        .drop(*ITEM_COLUMNS)
    )


def select_periods(
    berthings: DataFrame,
    within: Sequence[str] = YEAR_PARTITION_COLUMNS,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Select the berthing keys, month, year and any ``extra_cols`` to join to cargo."""
    return berthings.select("seq", "idatracacao", *within, "mes", "ano", *extra_cols)


def with_period(
    cargo: DataFrame,
    berthings: DataFrame,
    within: Sequence[str] = YEAR_PARTITION_COLUMNS,
    berthing_columns: Sequence[str] = (),
) -> DataFrame:
    """Join cargo to berthings to add ``mes``, ``ano`` and any ``berthing_columns``.

    Cargo with no matching berthing is dropped; the berthing does not need durations. The shuffled
    hash join builds on one partition of the lookup per task and streams the cargo side, so a
    berthing with many cargo rows needs no extra memory.
    """
    lookup = prepare_fact_input(
        select_periods(berthings, within, berthing_columns), "berthing_seq"
    )
    return join_with_suffixes(
        prepare_fact_input(cargo, "cargo_seq"),
        lookup.hint("shuffle_hash"),
        ["idatracacao", *within],
    )


def build_cargo_fact(
    lines: CargoLines,
    within: Sequence[str] = YEAR_PARTITION_COLUMNS,
    berthing_columns: Sequence[str] = (),
) -> DataFrame:
    """Build the cargo fact rows, matching ids only ``within`` a source year, or a feed and year.

    The period is joined first to keep code arrays out of that shuffle. Items are aggregated only
    for containerised records, in the same tasks as the semi-join that selects them. Other records
    do not use items, so they skip the shuffle for the item join.
    """
    keys = ["idcarga", *within]
    container_keys = lines.cargo.where(containerised()).select(keys).distinct()
    matched_items = lines.items.join(container_keys, keys, "left_semi")
    cargo = with_period(lines.cargo, lines.berthings, within, berthing_columns)
    other_df = with_contents(
        cargo.where(~containerised()), lines.items.limit(0), within
    )
    container_df = with_contents(cargo.where(containerised()), matched_items, within)
    return reorder_fact_columns(
        other_df.unionByName(container_df), CARGO_KEY, ["peso_liquido", *within]
    )


def cargo_rows(
    spark: SparkSession,
    data_dir: str,
    years: YearRange = LOAD_YEARS,
    berthing_columns: Sequence[str] = (),
) -> DataFrame:
    """Compute the cargo fact rows from the source tables without writing them."""
    lines = CargoLines.read(spark, data_dir, years)
    return build_cargo_fact(lines, berthing_columns=berthing_columns)


def cargo_fact(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    years: YearRange = LOAD_YEARS,
    strict: bool = False,
) -> DataFrame:
    """Build and write the cargo fact table, overwriting only the source years in the result.

    With ``strict``, a malformed weight fails the job before anything is written. If the result is
    empty, the job skips the write, logs a warning and returns an empty DataFrame.
    """
    if strict:
        for dataset in (CARGO, ITEMS):
            require_numbers(read_raw(spark, data_dir, dataset, years), dataset)
    path = f"{resolve_output_folder(spark, output)}/{CARGO_FACT}"
    return store_fact(cargo_rows(spark, data_dir, years), path).loaded(years)


def container_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the container items of every cargo record: codes in file order and weights.

    ``total_weight`` is null if any item weight is null; ``known_weight`` sums the non-null weights.
    """
    totals = summarise_items(read_typed(spark, data_dir, ITEMS))
    return totals.select(
        "source_year", "idcarga", "item_count", "codes", "total_weight", "known_weight"
    )
