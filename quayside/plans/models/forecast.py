"""Forecast monthly berthing counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    greatest,
    lit,
    map_from_entries,
    median,
    struct,
)

from quayside.functions.aggregates import sum_where
from quayside.functions.calendar import month_number
from quayside.functions.values import normalise_place_name
from quayside.plans.facts.berthing import BERTHING_ID
from quayside.plans.facts.totals import berthing_totals
from quayside.sinks.store import append_run
from quayside.workspace import materialize, resolve_output_folder
from quayside.years import LOAD_YEARS, YearRange

# Five-point quadratic Savitzky-Golay weights, keyed by month offset. The filter removes noise
# without flattening the seasonal peak.
_SMOOTHING_WEIGHTS = {-2: -3 / 35, -1: 12 / 35, 0: 17 / 35, 1: 12 / 35, 2: -3 / 35}


def _monthly_counts(totals_df: DataFrame) -> DataFrame:
    """Count fact rows (``rows``) and distinct berthings (``calls``) per region and month."""
    region = normalise_place_name("regiao_geografica").alias("region")
    return (
        totals_df.groupBy(
            *BERTHING_ID, region, month_number(col("mes")).alias("month_no"), "ano"
        )
        .agg(F.sum("berthings").alias("rows"))
        .dropna()
        .groupBy("region", "ano", "month_no")
        .agg(F.sum("rows").alias("rows"), count("*").alias("calls"))
    )


def _forecast_rows_per_call(history_df: DataFrame, target_year: int) -> float:
    """Return the expected number of fact rows in ``target_year`` per call in ``history_df``.

    Corrections produce multiple rows per berthing. Each year uses its median monthly ratio of rows
    to calls, so that a one-off spike in duplicates is not mistaken for traffic.
    """
    monthly_df = history_df.groupBy("ano", "month_no").agg(
        *(F.sum(name).alias(name) for name in ("rows", "calls"))
    )
    adjusted_rows = F.sum("calls") * median(col("rows") / col("calls"))
    yearly_df = monthly_df.groupBy("ano").agg(
        F.sum("calls").alias("calls"), adjusted_rows.alias("rows")
    )
    if not (yearly_totals := sorted(yearly_df.collect())):
        return 0.0
    first, last = yearly_totals[0], yearly_totals[-1]
    growth_factor = (last.rows / first.rows) ** (1 / max(last.ano - first.ano, 1))
    return (
        last.rows
        * growth_factor ** (target_year - last.ano)
        / sum(row.calls for row in yearly_totals)
    )


def berthing_forecast(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    years: YearRange = LOAD_YEARS,
) -> DataFrame:
    """Forecast each region's monthly berthings in the last year from the preceding years.

    The forecast is the region's smoothed seasonality scaled by national growth. It is stored
    with the actual counts and a baseline, the region's historical monthly mean.
    """
    training_years = YearRange(years.first, years.last - 1)
    counts_df = materialize(_monthly_counts(berthing_totals(spark, data_dir, years)))
    monthly_df = counts_df.groupBy("region", "month_no").agg(
        sum_where("rows", training_years.holds("ano")).alias("past"),
        sum_where("rows", col("ano") == years.last).alias("actual"),
        sum_where("calls", training_years.holds("ano")).alias("usual"),
    )
    seasonality = sum(
        weight
        * expr(f"coalesce(months[pmod(month_no - 1 + {offset}, 12) + 1].usual, 0)")
        for offset, weight in _SMOOTHING_WEIGHTS.items()
    )
    rows_per_call = _forecast_rows_per_call(
        counts_df.where(training_years.holds("ano")), years.last
    )
    counts_by_month = map_from_entries(
        collect_list(struct("month_no", struct("usual", "actual")))
    )
    forecasts_df = (
        monthly_df.groupBy("region")
        .agg(F.sum("past").alias("past"), counts_by_month.alias("months"))
        .where("past > 0")
        .withColumn("month_no", expr("explode(sequence(1, 12))"))
        .select(
            "region",
            "month_no",
            expr("coalesce(months[month_no].actual, 0) AS actual"),
            (col("past") / (12 * len(training_years))).alias("baseline"),
            greatest(seasonality * rows_per_call, lit(0.0)).alias("forecast"),
        )
    )
    return append_run(
        forecasts_df, f"{resolve_output_folder(spark, output)}/berthing_forecast"
    )
