"""Joins and unions.

The only explicit broadcast is a fixed-size bitmap. Adaptive query execution (AQE) broadcasts a join
side that is small at runtime, and otherwise splits skewed partitions.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

_BITMAP_WORDS = 1 << 20


def join_with_suffixes(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join on ``keys``, suffixing overlapping column names with ``_x`` and ``_y``.

    Left columns come first. Null keys never match, and duplicate keys fan out.
    """
    overlapping_cols = (set(left.columns) & set(right.columns)) - set(keys)
    left = left.withColumnsRenamed({name: f"{name}_x" for name in overlapping_cols})
    right = right.withColumnsRenamed({name: f"{name}_y" for name in overlapping_cols})
    columns = [*left.columns, *(name for name in right.columns if name not in keys)]
    return left.join(right, list(keys)).select(*(f"`{name}`" for name in columns))


def join_summary(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join per-group values to ``rows`` on null-safe keys, matching ``groupBy`` null semantics.

    Null-safe keys also force a separate shuffle of ``summary``. This matters for hot keys: AQE
    cannot split a skewed join that reads directly from a final aggregation.
    """
    aliases = {key: f"_summary_{key}" for key in keys}
    join_cond = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return rows.join(summary.withColumnsRenamed(aliases), join_cond, how).drop(
        *aliases.values()
    )


def with_key_in(rows: DataFrame, others: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Semi-join ``rows`` to ``others`` on non-null keys. Tolerates skew on either side."""
    return join_summary(
        rows, others.select(*keys).dropna().distinct(), keys, "left_semi"
    )


def split_by_bloom_filter(
    rows: DataFrame, others: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible key matches in ``others`` and definite non-matches.

    Keys must have the same types on both sides. They are hashed into a broadcast bitmap of 64
    million bits, so ``rows`` is not shuffled. False positives increase as the bitmap fills, so
    follow this with an exact check. There are no false negatives.
    """
    key_hash = xxhash64(*keys)
    word = pmod(shiftright(key_hash, 6), lit(_BITMAP_WORDS))
    bit = key_hash.bitwiseAND(63)
    mask = call_function("shiftleft", lit(1).cast("bigint"), bit.cast("int"))
    bitmap = others.groupBy(word.alias("_word")).agg(bit_or(mask).alias("_bits"))
    is_set = (word == col("_word")) & (mask.bitwiseAND(col("_bits")) != 0)
    return tuple(
        rows.join(broadcast(bitmap), is_set, how) for how in ("left_semi", "left_anti")
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
