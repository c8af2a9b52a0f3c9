"""Frequent pair and itemset mining over a table with one row per basket and ``code``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    desc,
    expr,
    row_number,
    sort_array,
)

from quayside.operators.joins import join_summary, union_by_name
from quayside.workspace import materialize, materialize_with_metrics

# Baskets with more codes than this are salted into buckets (lanes) to spread them across tasks.
CODES_PER_LANE = 256

_MASK_BITS = 63


def frequent_pairs(
    basket_items: DataFrame, basket_keys: Sequence[str], min_baskets: int
) -> DataFrame:
    """Return code pairs that co-occur in at least ``min_baskets`` baskets, with counts and lift.

    Three optimizations limit pair explosion in large baskets while keeping results exact.
    Infrequent codes are pruned. The largest ``min_baskets - 1`` baskets generate no candidate
    pairs, since a frequent pair must also occur elsewhere; each is counted through one bit in a
    per-code bitmask. Other large baskets are salted, and pairs are pre-aggregated in the task that
    generates them.
    """
    basket_keys = list(basket_keys)
    items = materialize(basket_items.select(*basket_keys, "code").distinct())
    basket_sizes, metrics = materialize_with_metrics(
        items.groupBy(*basket_keys).count(), baskets=count("*")
    )
    largest_first = [desc("count"), *basket_keys]
    size_rank = row_number().over(Window.orderBy(*largest_first))
    largest_baskets = basket_sizes.orderBy(*largest_first).limit(
        min(min_baskets - 1, _MASK_BITS)
    )
    bit_positions = largest_baskets.select(*basket_keys, size_rank.alias("place"))
    frequent_codes = materialize(
        items.join(broadcast(bit_positions), basket_keys, "left")
        .groupBy("code")
        .agg(count("*"), expr("coalesce(bit_or(shiftleft(1L, place - 1)), 0)"))
        .toDF("code", "baskets", "mask")
        .where(col("baskets") >= min_baskets)
    )

    n_salts = ceil(col("count") / CODES_PER_LANE).alias("lanes")
    candidate_baskets = basket_sizes.where("count > 1").join(
        broadcast(bit_positions), basket_keys, "left_anti"
    )
    candidate_items = items.join(frequent_codes, "code", "left_semi").join(
        candidate_baskets.select(*basket_keys, n_salts), basket_keys
    )
    left = candidate_items.selectExpr(
        *basket_keys, "code AS code_a", "pmod(xxhash64(code), lanes) AS lane"
    )
    right = candidate_items.selectExpr(
        *basket_keys, "code AS code_b", "explode(sequence(0, lanes - 1)) AS lane"
    )
    candidate_pairs = left.join(right, [*basket_keys, "lane"]).where("code_a < code_b")

    pair_count = expr("count + bit_count(mask_a & mask_b)")
    count_product = col("baskets_a").cast("double") * col("baskets_b")
    return (
        candidate_pairs.groupBy("code_a", "code_b")
        .count()
        .join(frequent_codes.toDF("code_a", "baskets_a", "mask_a"), "code_a")
        .join(frequent_codes.toDF("code_b", "baskets_b", "mask_b"), "code_b")
        .select(
            "code_a", "code_b", pair_count.alias("together"), "baskets_a", "baskets_b"
        )
        .where(col("together") >= min_baskets)
        .withColumn("lift", col("together") * float(metrics["baskets"]) / count_product)
    )


def frequent_itemsets(
    basket_items: DataFrame,
    basket_keys: Sequence[str],
    min_baskets: int,
    one_in: int,
    max_size: int,
) -> DataFrame:
    """Return the frequent itemsets of two to ``max_size`` codes, with their counts and support.

    An itemset must occur in at least ``min_baskets`` baskets and have support of at least
    ``1 / one_in``. The support threshold bounds the number of frequent codes, and so the length of
    each basket's code list, regardless of data volume. Identical lists are deduplicated and
    counted. Itemsets are then extended one code at a time while they remain frequent.
    """
    items = materialize(basket_items.select(*basket_keys, "code").distinct())
    n_baskets = items.select(*basket_keys).distinct().count()
    is_frequent = col("baskets") >= max(min_baskets, -(-n_baskets // one_in))
    frequent_codes = (
        items.groupBy("code").agg(count("*").alias("baskets")).where(is_frequent)
    )
    code_lists = materialize(
        join_summary(items, frequent_codes, ["code"], "left_semi")
        .groupBy(*basket_keys)
        .agg(sort_array(collect_list("code")).alias("rest"))
        .where("size(rest) > 1")
        .groupBy("rest")
        .count()
    )

    def extend_itemsets(itemsets: DataFrame) -> DataFrame:
        return itemsets.selectExpr("*", "posexplode(rest) AS (index, code)").selectExpr(
            "concat(codes, array(code)) AS codes",
            "slice(rest, index + 2, size(rest)) AS rest",
            "count",
        )

    prefixes = extend_itemsets(
        code_lists.withColumn("codes", array().cast("array<string>"))
    )
    levels = []
    for _ in range(2, max_size + 1):
        candidates = extend_itemsets(prefixes)
        support_counts = candidates.groupBy("codes").agg(
            F.sum("count").alias("baskets")
        )
        levels.append(materialize(support_counts.where(is_frequent)))
        prefixes = candidates.where("size(rest) > 0").join(
            levels[-1], "codes", "left_semi"
        )
    return union_by_name(levels).withColumn(
        "support", col("baskets") / max(n_baskets, 1)
    )
