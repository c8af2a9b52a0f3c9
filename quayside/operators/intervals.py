"""Time interval overlap statistics, computed with a sweep line instead of a self-join."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count_if,
    create_map,
    explode,
    expr,
    greatest,
    lead,
    least,
    lit,
    min_by,
    struct,
    when,
)

from quayside.functions.calendar import seconds_between


def monthly_overlap(intervals: DataFrame, key: str) -> DataFrame:
    """Compute overlap statistics per key and month for half-open ``[start, end)`` intervals.

    For each ``month_start``, returns the number of intervals active in the month (``intervals``)
    and starting in it (``begun``), their summed duration within it (``total_seconds``), the time
    with at least one active (``covered_seconds``), the maximum concurrency (``peak``) and when
    that was first reached (``peak_at``).

    Intervals are split at month boundaries, and events with the same timestamp are pre-aggregated.
    Even for a hot key, each sort therefore handles at most one row per second of a single month.
    """
    month = col("month_start")
    clipped_start = greatest("start", month.cast("timestamp_ntz"))
    clipped_end = least("end", add_months(month, 1).cast("timestamp_ntz"))
    months = expr("sequence(trunc(date(start), 'MM'), date(end), INTERVAL 1 MONTH)")
    deltas = create_map(clipped_start, lit(1), clipped_end, lit(-1))
    events = (
        intervals.where("start < end")
        .withColumn("month_start", explode(months))
        .where(clipped_start < clipped_end)
        .select("*", explode(deltas).alias("at", "step"))
        .groupBy(key, "month_start", "at")
        .agg(
            F.sum("step").alias("step"),
            count_if(col("step") > 0).alias("opened"),
            count_if(col("at") == col("start")).alias("begun"),
        )
    )
    window = Window.partitionBy(key, "month_start").orderBy("at")
    concurrency = events.withColumns(
        {
            "level": F.sum("step").over(window),
            "seconds": seconds_between(col("at"), lead("at").over(window)),
        }
    )
    return concurrency.groupBy(key, "month_start").agg(
        F.sum("opened").alias("intervals"),
        F.sum("begun").alias("begun"),
        F.sum(col("level") * col("seconds")).alias("total_seconds"),
        F.sum(when(col("level") > 0, col("seconds"))).alias("covered_seconds"),
        F.max("level").alias("peak"),
        min_by("at", struct(-col("level"), "at")).alias("peak_at"),
    )
