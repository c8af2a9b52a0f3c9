"""Update the stored cargo fact from a republished year or late-arriving records."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct, when

from quayside.functions.aggregates import null_count
from quayside.functions.calendar import timestamp_ntz_literal
from quayside.operators.joins import join_summary
from quayside.plans.facts.berthing import BERTHING_ID
from quayside.plans.facts.cargo import (
    CARGO_ID,
    CARGO_KEY,
    CargoLines,
    build_cargo_fact,
    cargo_rows,
)
from quayside.schemas import CARGO_FACT
from quayside.sinks.store import append_run, upsert_rows, read_or_empty, store_fact
from quayside.workspace import materialize, resolve_output_folder
from quayside.years import LOAD_YEARS, YEAR_END_CUTOFF, YearRange


def reload_cargo_year(
    spark: SparkSession, data_dir: str, output: str, year: int
) -> DataFrame:
    """Overwrite one source year of the cargo fact, even with no rows, and return the full table."""
    year_df = cargo_rows(spark, data_dir, YearRange(year, year))
    return store_fact(year_df, f"{output}/{CARGO_FACT}", replace=[year]).table


def fact_year_reload(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    year: int = 2018,
    years: YearRange = LOAD_YEARS,
) -> DataFrame:
    """Write the cargo fact as first published, reload one year, and return monthly totals.

    A year's first publication contains the records received by the end of the following January.
    The reload runs twice to simulate a retry and does not modify the other years' files.
    """
    output = resolve_output_folder(spark, output)
    in_first_publication = expr(
        "received_at < make_timestamp_ntz(source_year + 1, 2, 1, 0, 0, 0)"
    )
    initial_snapshot = CargoLines.read(spark, data_dir, years).where(
        in_first_publication
    )
    store_fact(
        build_cargo_fact(initial_snapshot), f"{output}/{CARGO_FACT}", replace=years
    )
    reload_cargo_year(spark, data_dir, output, year)
    stored = reload_cargo_year(spark, data_dir, output, year)
    return stored.groupBy("source_year", "ano", "mes").agg(
        count("*").alias("row_count"),
        F.sum("peso_liquido").alias("net_weight"),
        null_count("peso_liquido").alias("null_weights"),
    )


def _find_affected_cargo(sources: CargoLines, since: datetime) -> DataFrame:
    """Return cargo records that arrived late or have a late-arriving item or berthing record."""
    is_late = col("received_at") >= timestamp_ntz_literal(since)
    late_arrivals = sources.where(is_late)
    late_items = late_arrivals.items.select(*CARGO_ID, lit(True).alias("_late_item"))
    late_berthings = late_arrivals.berthings.select(
        *BERTHING_ID, lit(True).alias("_late_berthing")
    )
    flagged = join_summary(sources.cargo, late_items.distinct(), CARGO_ID, "left")
    flagged = join_summary(flagged, late_berthings.distinct(), BERTHING_ID, "left")
    affected = flagged.where(is_late | col("_late_item") | col("_late_berthing"))
    return affected.drop("_late_item", "_late_berthing")


def refresh_cargo_fact(
    spark: SparkSession,
    data_dir: str,
    output: str,
    since: datetime,
    years: YearRange = LOAD_YEARS,
) -> DataFrame:
    """Upsert records received at or after ``since`` into the cargo fact and return the changes.

    Only affected rows are rebuilt. They are compared with the stored table, so repeating a refresh
    produces no changes.
    """
    path = f"{output}/{CARGO_FACT}"
    sources = CargoLines.read(spark, data_dir, years)
    rebuilt = build_cargo_fact(
        sources._replace(cargo=materialize(_find_affected_cargo(sources, since)))
    )
    tracked_values = struct("cdmercadoria", "peso_liquido")
    stored = read_or_empty(spark, path, rebuilt.schema).select(
        *CARGO_KEY, tracked_values.alias("_old")
    )
    changed = materialize(
        rebuilt.join(stored, list(CARGO_KEY), "left").where(
            ~tracked_values.eqNullSafe(col("_old"))
        )
    )
    change_set = changed.select(
        *CARGO_KEY,
        when(col("_old").isNull(), "insert").otherwise("update").alias("change"),
        "source_year",
        "idcarga",
        "cdmercadoria",
        col("_old.peso_liquido").alias("old_peso_liquido"),
        "peso_liquido",
    )
    # Write the change set first: after the upsert, a retry could no longer detect what changed.
    logged_changes = append_run(change_set, f"{path}_changes")
    upsert_rows(changed.drop("_old"), path, CARGO_KEY)
    return logged_changes


def cargo_fact_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: datetime = YEAR_END_CUTOFF,
    years: YearRange = LOAD_YEARS,
) -> DataFrame:
    """Write the cargo fact as of ``cutoff``, refresh it incrementally, and return the changes."""
    output = resolve_output_folder(spark, output)
    snapshot = CargoLines.read(spark, data_dir, years).where(
        col("received_at") < timestamp_ntz_literal(cutoff)
    )
    store_fact(build_cargo_fact(snapshot), f"{output}/{CARGO_FACT}", replace=years)
    return refresh_cargo_fact(spark, data_dir, output, cutoff, years)
