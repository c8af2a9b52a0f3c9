"""Running totals, lag/lead and row numbers over groups of any size.

A standard window sorts each group in a single task. These operators split each group into ordered
blocks, run the window within each block, and use one summary row per block to carry values across
block boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from quayside.workspace import materialize


class BlockWindowFunction(NamedTuple):
    """A window function evaluated over blocks in three phases."""

    summarise: Callable[[Column], Column]
    """Aggregate a block, given the sort key of its rows."""
    carry: Callable[[Column, WindowSpec], Column]
    """Compute a block's carry-in value from the summaries and a window across blocks."""
    finish: Callable[[Column, WindowSpec], Column]
    """Compute a row's result from the carry-in value and a window within its block."""


def running_total(value: Column) -> BlockWindowFunction:
    """Return the cumulative sum of ``value``, including the current row."""
    start = Window.unboundedPreceding
    return BlockWindowFunction(
        summarise=lambda _: F.sum(value),
        carry=lambda summary, window: F.sum(summary).over(
            window.rowsBetween(start, -1)
        ),
        finish=lambda carry_in, window: (
            F.sum(value).over(window.rowsBetween(start, 0)) + coalesce(carry_in, lit(0))
        ),
    )


def _adjacent_value(
    value: Column, boundary_agg: Callable, shift: Callable
) -> BlockWindowFunction:
    # Wrap in a struct to distinguish a null value in the adjacent row from a missing row.
    wrapped = struct(value.alias("value"))
    return BlockWindowFunction(
        summarise=lambda sort_key: boundary_agg(wrapped, sort_key),
        carry=lambda summary, window: shift(summary).over(window),
        finish=lambda carry_in, window: coalesce(shift(wrapped).over(window), carry_in)[
            "value"
        ],
    )


def lag_value(value: Column) -> BlockWindowFunction:
    """Return ``value`` from the previous row, or null for the first row of a group."""
    return _adjacent_value(value, max_by, lag)


def lead_value(value: Column) -> BlockWindowFunction:
    """Return ``value`` from the next row, or null for the last row of a group."""
    return _adjacent_value(value, min_by, lead)


def apply_block_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    block_expr: Column,
    **window_fns: BlockWindowFunction,
) -> DataFrame:
    """Add one column per window function, partitioned by ``keys`` and ordered by ``order_by``.

    Keys must be non-null. ``block_expr`` must be non-decreasing in the sort order, such as the
    month of a timestamp. ``df`` is read twice, so materialize it first if it is expensive.
    """
    block_keys = [*keys, "_block"]
    blocked_df = df.withColumn("_block", block_expr)
    inter_block = Window.partitionBy(*keys).orderBy("_block")
    intra_block = Window.partitionBy(*block_keys).orderBy(*order_by)
    carry_cols = {name: f"_carried_{name}" for name in window_fns}

    summaries = blocked_df.groupBy(*block_keys).agg(
        *(
            fn.summarise(struct(*order_by)).alias(name)
            for name, fn in window_fns.items()
        )
    )
    carry_df = summaries.select(
        *block_keys,
        *(
            fn.carry(col(name), inter_block).alias(carry_cols[name])
            for name, fn in window_fns.items()
        ),
    ).dropna("all", subset=list(carry_cols.values()))
    results = {
        name: fn.finish(col(carry_cols[name]), intra_block)
        for name, fn in window_fns.items()
    }
    joined = blocked_df.join(carry_df, block_keys, "left")
    return joined.withColumns(results).select(
        *(f"`{name}`" for name in df.columns), *window_fns
    )


def with_row_index(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Prepend a zero-based ``row_index`` within each group. ``order_by`` must have no ties.

    The blocks are the partitions of a range sort, which are balanced for any value distribution.
    Sorted rows are materialized with their position in the partition, then shifted by its offset.
    """
    block_keys = [*keys, "_block"]
    position_cols = {
        "_block": spark_partition_id(),
        "_place": monotonically_increasing_id(),
    }
    sorted_df = materialize(df.orderBy(*keys, *order_by).withColumns(position_cols))
    running_count = F.sum("_rows").over(Window.partitionBy(*keys).orderBy("_block"))
    offsets = (
        sorted_df.groupBy(*block_keys)
        .agg(count("*").alias("_rows"), F.max("_place").alias("_last"))
        .select(*block_keys, (running_count - 1 - col("_last")).alias("_offset"))
    )
    # Materialize the offsets so Spark knows they are small; otherwise the join reshuffles all rows.
    return sorted_df.join(materialize(offsets), block_keys).selectExpr(
        "_place + _offset AS row_index", *(f"`{name}`" for name in df.columns)
    )
