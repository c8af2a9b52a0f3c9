"""Consistency checks across related columns and tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from quayside.functions.calendar import (
    SECONDS_PER_HOUR,
    day_interval,
    month_number,
    seconds_between,
    to_moment,
)
from quayside.functions.values import normalise_place_name
from quayside.operators.groups import RECEIPT_ORDER, first_per_key, mode_per_key
from quayside.operators.joins import join_summary
from quayside.plans.facts.berthing import BERTHING_ID, BERTHING_KEY, berthing_rows
from quayside.plans.facts.cargo import CARGO_ID, containerised, summarise_items
from quayside.schemas import BERTHINGS, CARGO, ITEMS
from quayside.sources.tables import read_typed
from quayside.years import LOAD_YEARS, YearRange

# Start and end timestamp columns used to validate each reported duration.
DURATION_DATES = {
    "tesperaatracacao": ("data_chegada", "data_atracacao"),
    "tatracado": ("data_atracacao", "data_desatracacao"),
}

FILING_DELAY_DAYS = (7, 30, 180)


def container_weight_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cargo records with missing or ignored items, missing weights, or net above gross."""
    item_totals_df = summarise_items(read_typed(spark, data_dir, ITEMS))
    cargo_df = join_summary(
        read_typed(spark, data_dir, CARGO), item_totals_df, CARGO_ID, "left"
    )
    has_items = col("item_count").isNotNull()
    net_weight = col("total_weight")
    gross_weight = col("vlpesocargabruta")
    problem = (
        when(~containerised(), when(has_items, "items_ignored"))
        .when(~has_items, "no_items")
        .when(net_weight.isNull(), "item_weight_missing")
        .when(gross_weight.isNull(), "gross_missing")
        .when(net_weight > gross_weight, "net_over_gross")
    )
    return cargo_df.select(
        col("seq").alias("cargo_seq"),
        "source_year",
        "idcarga",
        problem.alias("problem"),
        coalesce("item_count", lit(0)).alias("item_count"),
        net_weight.alias("item_weight"),
        gross_weight.alias("gross_weight"),
    ).dropna(subset="problem")


def duration_check(
    spark: SparkSession,
    data_dir: str,
    tolerance_seconds: int = 90,
    years: YearRange = LOAD_YEARS,
) -> DataFrame:
    """Find reported durations that are negative or inconsistent with the berthing's timestamps."""
    timestamps = {
        name: to_moment(col(name))
        for date_cols in DURATION_DATES.values()
        for name in date_cols
    }
    measure_structs = [
        struct(
            lit(measure).alias("measure"),
            col(measure).alias("reported_hours"),
            seconds_between(col(start_col), col(end_col)).alias("elapsed_seconds"),
        )
        for measure, (start_col, end_col) in DURATION_DATES.items()
    ]
    reported_hours = col("reported_hours")
    elapsed_seconds = col("elapsed_seconds")
    problem = (
        when(reported_hours < 0, "negative")
        .when(elapsed_seconds < 0, "dates_reversed")
        .when(
            F.abs(reported_hours * SECONDS_PER_HOUR - elapsed_seconds)
            > tolerance_seconds,
            "mismatch",
        )
    )
    return (
        berthing_rows(spark, data_dir, years)
        .withColumns(timestamps)
        .select(*BERTHING_KEY, inline(array(*measure_structs)))
        .select(
            *BERTHING_KEY,
            "measure",
            problem.alias("problem"),
            reported_hours,
            elapsed_seconds,
        )
        .dropna(subset="problem")
    )


def geography_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count berthings per state and region where the region is not the state's most frequent."""
    place_cols = [
        normalise_place_name("sguf").alias("state"),
        normalise_place_name("regiao_geografica").alias("region"),
    ]
    pair_counts_df = (
        read_typed(spark, data_dir, BERTHINGS)
        .dropna(subset="sguf")
        .groupBy(*place_cols)
        .count()
    )
    modal_region_df = mode_per_key(
        pair_counts_df, ["state"], "region"
    ).withColumnRenamed("region", "usual_region")
    state_totals_df = pair_counts_df.groupBy("state").agg(
        F.sum("count").alias("state_lines")
    )
    return (
        pair_counts_df.join(modal_region_df.join(state_totals_df, "state"), "state")
        .where("NOT region <=> usual_region")
        .select(
            "state",
            "region",
            "usual_region",
            col("count").alias("line_count"),
            (col("count") / col("state_lines")).alias("share"),
        )
    )


def late_filing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile delays from departure to first filing, and source year mismatches, per month."""
    delay = col("received_at") - to_moment(col("data_desatracacao"))
    filings_df = read_typed(spark, data_dir, BERTHINGS).select(
        *BERTHING_ID,
        *RECEIPT_ORDER,
        "ano",
        month_number(col("mes")).alias("month_no"),
        delay.alias("delay"),
    )
    threshold_counts = [
        count_if(col("delay") <= day_interval(max_days)).alias(
            f"within_{max_days}_days"
        )
        for max_days in FILING_DELAY_DAYS
    ]
    return (
        first_per_key(
            filings_df.dropna(subset="idatracacao"), BERTHING_ID, RECEIPT_ORDER
        )
        .groupBy("ano", "month_no")
        .agg(
            count("*").alias("berthings"),
            count_if(col("ano") != col("source_year")).alias("other_year"),
            count_if(isnull("delay")).alias("undated"),
            *threshold_counts,
        )
    )
