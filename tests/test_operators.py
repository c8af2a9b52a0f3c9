"""Test the skew-resistant operators against naive single-machine implementations."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lag, lead, lit, when

from quayside.operators import baskets, sampling
from quayside.operators.communities import find_communities
from quayside.operators.graphs import connected_components, multi_source_bfs, page_rank
from quayside.operators.joins import join_with_suffixes
from quayside.operators.ordering import (
    lead_value,
    apply_block_window,
    lag_value,
    running_total,
    with_row_index,
)
from quayside.operators.quantiles import exact_percentiles
from tests.bruteforce import power_iteration
from tests.support import assert_same_rows, collect_rows, settings


def test_join_fans_out_skips_null_keys_and_suffixes_conflicting_columns(spark):
    left = spark.createDataFrame([("a", 1), ("b", 1), ("c", None)], "v string, id int")
    right = spark.createDataFrame([(1, "x"), (1, "y"), (None, "z")], "id int, v string")
    joined = join_with_suffixes(left, right, ["id"])
    assert joined.columns == ["v_x", "id", "v_y"]
    assert sorted(joined.collect()) == [
        ("a", 1, "x"),
        ("a", 1, "y"),
        ("b", 1, "x"),
        ("b", 1, "y"),
    ]


@pytest.mark.parametrize("block_size", [1, 7, 10_000])
def test_block_window_matches_native_window(spark, block_size):
    rng = random.Random(block_size)
    positions = rng.sample(range(-200, 400), 300)
    rows = [
        (rng.choice("aaab"), position, rng.choice([None, 1, -2, 5]))
        for position in positions
    ]
    df = spark.createDataFrame(rows, "key string, place int, value int")
    value = col("value")
    amount = coalesce("value", lit(0))
    result = apply_block_window(
        df,
        ["key"],
        ["place"],
        floor(col("place") / block_size),
        total=running_total(amount),
        before=lag_value(value),
        after=lead_value(value),
    )
    window = Window.partitionBy("key").orderBy("place")
    window_exprs = {"total": F.sum(amount), "before": lag(value), "after": lead(value)}
    expected = df.withColumns(
        {name: column.over(window) for name, column in window_exprs.items()}
    )
    assert_same_rows(result, collect_rows(expected))


def test_row_indexes_are_contiguous_across_partitions_and_restart_per_group(spark):
    rng = random.Random(2)
    rows = [
        (rng.choice("aaab"), rng.choice([7, rng.getrandbits(62)]), n)
        for n in range(500)
    ]
    df = spark.createDataFrame(rows, "key string, first bigint, second int")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        indexed = with_row_index(df, ["key"], ["first", "second"])
    groups = [sorted(row for row in rows if row[0] == key) for key in "ab"]
    expected = [(index, *row) for group in groups for index, row in enumerate(group)]
    assert sorted(indexed.collect()) == sorted(expected)


def test_percentiles_are_exact(spark):
    rng = random.Random(1)
    groups = {
        "spread": [rng.lognormvariate(2, 2) for _ in range(1000)],
        "one band": [5 + rng.random() / 1e6 for _ in range(101)],
        "ties": [0.0] * 99 + [1.0],
        None: [3.0],
    }
    rows = [
        (key, *value_count)
        for key, values in groups.items()
        for value_count in Counter(values).items()
    ]
    percentiles = {"p1": 1, "p50": 50, "p99": 99, "top": 100}
    df = spark.createDataFrame(rows, "key string, value double, copies int")
    expected = [
        {"key": key, "count": len(values)}
        | {
            n: sorted(values)[math.ceil(len(values) * p / 100) - 1]
            for n, p in percentiles.items()
        }
        for key, values in groups.items()
    ]
    assert_same_rows(exact_percentiles(df, ["key"], "value", percentiles), expected)


@pytest.mark.parametrize(
    "ends", [["ab", "bc", "ca", "ac"], ["ab", "ba", "bc", "bd", "ed", "ea"]]
)
def test_page_rank_with_and_without_dangling_nodes(spark, ends):
    weights = {tuple(edge): float(weight) for weight, edge in enumerate(ends, start=1)}
    rows = [(*edge, weight) for edge, weight in weights.items()]
    edges = spark.createDataFrame(rows, "source string, target string, weight double")
    scores = dict(page_rank(edges, 7, 0.85).collect())
    assert scores == pytest.approx(power_iteration(weights, 7), rel=1e-12)


def test_multi_source_bfs_prefers_fewest_hops_then_smallest_source(spark):
    edge_list = ["ax", "xy", "by", "yz", "zx", "aw", "bw", "qa"]
    edges = spark.createDataFrame(
        [tuple(edge) for edge in edge_list], "source string, target string"
    )
    sources = spark.createDataFrame([("b",), ("a",), ("a",)], "node string")
    actual = {
        node: (hops, source)
        for node, hops, source in multi_source_bfs(edges, sources).collect()
    }
    assert actual == {
        **{"a": (0, "a"), "b": (0, "b"), "w": (1, "a")},
        **{"x": (1, "a"), "y": (1, "b"), "z": (2, "b")},
    }


def test_connected_components_of_long_chain_star_and_pair(spark):
    edge_list = (
        [(n, n + 1) for n in range(400)]
        + [(1000, n) for n in range(1001, 1200)]
        + [(-1, -2)]
    )
    members = defaultdict(set)
    edges = spark.createDataFrame(edge_list, "source int, target int")
    for node, component in connected_components(edges).collect():
        members[component].add(node)
    assert sorted(members.values(), key=len) == [
        {-1, -2},
        set(range(1000, 1200)),
        set(range(401)),
    ]


def test_planted_communities_are_found(spark):
    cliques = [set(range(start, start + 8)) for start in range(0, 32, 8)]
    edge_list = [(*pair, 5) for clique in cliques for pair in combinations(clique, 2)]
    edge_list += [(node, (node + 8) % 32, 1) for node in range(32)]
    members = defaultdict(set)
    edges = spark.createDataFrame(edge_list, "source int, target int, weight int")
    for row in find_communities(edges).collect():
        members[row.community].add(row.node)
    assert sorted(members.values(), key=min) == cliques


@pytest.fixture
def packed(spark):
    rng = random.Random(3)
    codes = [f"{i:02}" for i in range(24)]
    sizes = [24, 23, 22, 20, 18, 18] + [rng.choice([1, 1, 2, 3, 5]) for _ in range(150)]
    transactions = [sorted(rng.sample(codes[: max(size, 9)], size)) for size in sizes]
    rows = [
        (i, code) for i, items in enumerate(transactions) for code in items + items[:1]
    ]
    return transactions, spark.createDataFrame(rows, "basket int, code string")


@pytest.mark.parametrize("minimum", [1, 5])
def test_frequent_pair_counts_are_exact_for_large_baskets(packed, monkeypatch, minimum):
    monkeypatch.setattr(baskets, "CODES_PER_LANE", 4)
    transactions, items_df = packed
    counts = Counter(pair for items in transactions for pair in combinations(items, 2))
    pairs = baskets.frequent_pairs(items_df, ["basket"], minimum).collect()
    actual = {(pair.code_a, pair.code_b): pair.together for pair in pairs}
    assert actual == {pair: count for pair, count in counts.items() if count >= minimum}


def test_frequent_itemsets_use_stricter_support_threshold(packed):
    transactions, items_df = packed
    counts = Counter(
        subset
        for items in transactions
        for k in (2, 3, 4)
        for subset in combinations(items, k)
    )
    itemsets = baskets.frequent_itemsets(
        items_df, ["basket"], 5, one_in=30, max_size=4
    ).collect()
    actual = {tuple(itemset.codes): itemset.baskets for itemset in itemsets}
    assert actual == {
        subset: count
        for subset, count in counts.items()
        if count >= len(transactions) / 30
    }


def test_stratified_sample_depends_only_on_rows_and_seed(spark, monkeypatch):
    population = spark.range(5000).withColumn("stratum", when(col("id") >= 10, "large"))

    def collect_sample(df, seed):
        return sorted(
            sampling.stratified_sample(df, ["stratum"], ["id"], 50, seed).collect()
        )

    sample = collect_sample(population, seed=1)
    assert Counter(row[1:] for row in sample) == {(None, 1.0): 10, ("large", 99.8): 50}
    assert collect_sample(population, seed=2) != sample
    monkeypatch.setattr(sampling, "CANDIDATE_MARGIN", -4.0)
    assert collect_sample(population.repartition(7), seed=1) == sample
