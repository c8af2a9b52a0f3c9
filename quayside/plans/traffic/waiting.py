"""Berth waiting time metrics: percentiles, trends and outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_date

from quayside.functions.aggregates import safe_divide
from quayside.functions.calendar import to_moment
from quayside.operators.joins import join_summary
from quayside.operators.quantiles import exact_percentiles
from quayside.plans.facts.berthing import BERTHING_KEY, WAITING_TIME, berthing_rows
from quayside.plans.facts.totals import (
    roll_up_totals,
    berthing_totals,
    with_berthing_multiplicity,
)
from quayside.schemas import BERTHINGS, DURATIONS
from quayside.sources.tables import read_typed
from quayside.workspace import materialize
from quayside.years import LOAD_YEARS, YearRange


def waiting_percentiles(
    spark: SparkSession, data_dir: str, years: YearRange = LOAD_YEARS
) -> DataFrame:
    """Compute the exact p50, p90, p99 and maximum waiting time per port and year."""
    berthings, durations = (
        read_typed(spark, data_dir, d, years) for d in (BERTHINGS, DURATIONS)
    )
    waits = with_berthing_multiplicity(
        durations.where(col(WAITING_TIME) >= 0), berthings, "cdporto", "ano"
    )
    percentile_levels = {"p50": 50, "p90": 90, "p99": 99, "longest": 100}
    percentiles = exact_percentiles(
        waits, ["cdporto", "ano"], WAITING_TIME, percentile_levels
    )
    return percentiles.withColumnRenamed("count", "berthings")


def waiting_outliers(
    spark: SparkSession,
    data_dir: str,
    min_group: int = 8,
    fence: int = 3,
    years: YearRange = LOAD_YEARS,
) -> DataFrame:
    """Return berthings whose waiting time is an outlier for their port and navigation type.

    An outlier is more than ``fence`` interquartile ranges above the third quartile, in a group of
    at least ``min_group`` berthings.
    """
    group_cols = ["cdporto", "tipo_navegacao"]
    fact = berthing_rows(spark, data_dir, years).dropna(subset="cdporto")
    waits = materialize(
        fact.where(col(WAITING_TIME) >= 0).select(
            *BERTHING_KEY, *group_cols, WAITING_TIME
        )
    )
    unit_weight_waits = waits.withColumn("copies", lit(1))
    quartiles = exact_percentiles(
        unit_weight_waits, group_cols, WAITING_TIME, {"q1": 25, "q3": 75}
    )
    eligible_groups = quartiles.where(col("count") >= min_group).drop("count")
    upper_bound = col("q3") + fence * (col("q3") - col("q1"))
    return join_summary(waits, eligible_groups, group_cols).where(
        col(WAITING_TIME) > upper_bound
    )


def rolling_waiting_time(
    spark: SparkSession, data_dir: str, years: YearRange = LOAD_YEARS
) -> DataFrame:
    """Compute daily berthings per port, with a rolling 30-day count and mean waiting time.

    The window runs over daily totals, so high-traffic ports do not cause skew.
    """
    day = to_moment(col("data_atracacao")).cast("date")
    daily_totals = roll_up_totals(
        berthing_totals(spark, data_dir, years), "cdporto", day.alias("berthing_day")
    )
    port_window = Window.partitionBy("cdporto").orderBy(unix_date("berthing_day"))
    window_30d = port_window.rangeBetween(-29, 0)
    wait_sum, wait_count = (
        F.sum(f"{WAITING_TIME}_{suffix}").over(window_30d)
        for suffix in ("sum", "count")
    )
    return daily_totals.dropna(subset=["cdporto", "berthing_day"]).select(
        "cdporto",
        "berthing_day",
        "berthings",
        F.sum("berthings").over(window_30d).alias("berthings_30d"),
        safe_divide(wait_sum, wait_count).alias("mean_waiting_30d"),
    )
