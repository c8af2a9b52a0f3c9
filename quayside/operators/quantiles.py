"""Exact quantiles without sorting or buffering an entire group."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, log1p, when

from quayside.operators.joins import join_summary

# Histogram bins per log unit, giving each bin a relative width under 0.5%.
_BINS_PER_UNIT = 256


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute the value ``count`` and the named nearest-rank percentiles for each group.

    A log-scale histogram locates the bin containing each target rank, and only the distinct values
    in those bins are sorted. Values must be non-null and non-negative. Each row is weighted by its
    ``copies`` column.
    """
    bin_id = floor(log1p(value_col) * _BINS_PER_UNIT)
    counts = (
        df.groupBy(*keys, value_col)
        .agg(F.sum("copies").alias("_n"))
        .withColumn("_band", bin_id)
    )
    ranks = {
        name: expr(f"(count * {p} + 99) DIV 100") for name, p in percentiles.items()
    }

    group_window = Window.partitionBy(*keys)
    running_count = F.sum("_in_band").over(group_window.orderBy("_band"))
    rank_in_bin = [
        rank.between(col("_below") + 1, col("_through")) for rank in ranks.values()
    ]
    target_bins = (
        counts.groupBy(*keys, "_band")
        .agg(F.sum("_n").alias("_in_band"))
        .withColumns(
            {"count": F.sum("_in_band").over(group_window), "_through": running_count}
        )
        .withColumn("_below", col("_through") - col("_in_band"))
        .where(reduce(or_, rank_in_bin))
    )

    bin_window = Window.partitionBy(*keys, "_band").orderBy(value_col)
    percentile_aggs = [
        F.min(when(col("_last_rank") >= rank, col(value_col))).alias(name)
        for name, rank in ranks.items()
    ]
    return (
        join_summary(counts, target_bins, [*keys, "_band"])
        .withColumn("_last_rank", col("_below") + F.sum("_n").over(bin_window))
        .groupBy(*keys, "count")
        .agg(*percentile_aggs)
    )
