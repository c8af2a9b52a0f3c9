"""Tests for the quota splitting tree and weighted source mixing."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from quayside.llm.mixing import plan_mix
from quayside.llm.queries import source_mix
from quayside.llm.splitting_tree import sample_hypergeometric, split_quotas
from tests.llm import corpus


def reference_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (5, 2, 1)[n % 3] for n, name in enumerate(names)}
    capped = {}
    while True:
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(weights.values())
        over_cap = [
            name for name, weight in weights.items() if scale * weight > 3 * sizes[name]
        ]
        if not over_cap:
            return capped | {name: scale * weight for name, weight in weights.items()}
        for name in over_cap:
            capped[name] = 3 * sizes[name]
            del weights[name]


def assert_meets_targets(rows, copies_per_lot=1):
    by_source = defaultdict(list)
    for row in rows:
        by_source[row.source].append(row)
    sizes = {
        source: sum(row["size"] for row in group) for source, group in by_source.items()
    }
    for source, target in reference_targets(sizes).items():
        group = by_source[source]
        assert all(
            (r.source_size, r.target) == (sizes[source], pytest.approx(target))
            for r in group
        )
        tolerance = copies_per_lot * max(row["size"] for row in group) / 2
        assert abs(sum(row.taken for row in group) - target) <= tolerance
        copies = [row.copies for row in group if row["size"]] or [0]
        assert max(copies) <= min(3, min(copies) + 1)


@pytest.fixture(scope="module")
def skewed(spark):
    sources = ["hot"] * 900 + ["a"] * 10 + ["b"] * 200 + [None] * 90
    rows = [
        (n, corpus.generate_prose(n, 5 + n % 40), "en", source, 1)
        for n, source in enumerate(sources)
    ]
    return corpus.create_documents_df(spark, rows)


@pytest.mark.parametrize(
    "marked, total, draws", [(7, 20, 15), (0, 0, 0), (5, 5, 3), (400, 999, 500)]
)
def test_samples_follow_hypergeometric_distribution(spark, marked, total, draws):
    count = sample_hypergeometric(
        *(lit(n).cast("long") for n in (marked, total, draws)), col("id")
    )
    observed = dict(spark.range(10_000).groupBy(count).count().collect())
    for k in range(draws + 1):
        ways = math.comb(marked, k) * math.comb(total - marked, draws - k)
        assert observed.get(k, 0) / 10_000 == pytest.approx(
            ways / math.comb(total, draws), abs=0.015
        )
        assert ways or k not in observed


@pytest.mark.parametrize("group_sources", [2, 256])
def test_shards_are_balanced_and_split_each_quota_exactly(spark, group_sources):
    quotas = [20_000, 0, 1, 2_999, 0, 0, 400, 600, 6_000]
    quotas_df = spark.createDataFrame(
        list(enumerate(quotas)), "source_no int, quota long"
    )
    indices = defaultdict(list)
    shard_counts = np.zeros((300, len(quotas)))
    for shard, source, start, count in split_quotas(
        quotas_df, 300, 1, group_sources
    ).collect():
        indices[source] += range(start, start + count)
        shard_counts[shard, source] = count
    assert all(
        sorted(indices[source]) == list(range(quota))
        for source, quota in enumerate(quotas)
    )
    assert (shard_counts.sum(axis=1) == 100).all()
    assert shard_counts[:, 0].var() == pytest.approx(100 * 2 / 3 * 1 / 3, rel=0.25)
    assert shard_counts[:, -1].var() == pytest.approx(100 * 1 / 5 * 4 / 5, rel=0.25)


def test_mix_meets_targets_with_many_sources_and_a_hot_key(spark):
    documents = spark.range(9000).selectExpr(
        "id AS doc_id",
        "repeat('word ', int(1 + id * id % 37)) AS text",
        "if(id < 3000, NULL, 'site ' || id % 2500) AS source",
    )
    assert_meets_targets(
        plan_mix(documents, (5, 2, 1), block_words=20).report().collect()
    )


def test_mix_meets_capped_targets_regardless_of_partitioning(skewed):
    mix = plan_mix(skewed, (5, 2, 1), shards=5, block_words=50)
    report = mix.report().collect()
    assert_meets_targets(report)
    assert {row.copies for row in report if row.source == "a"} == {3}

    mixed = (
        mix.apply(skewed)
        .select("doc_id", spark_partition_id().alias("shard"))
        .collect()
    )
    assert Counter(row.doc_id for row in mixed) == Counter(
        {r.doc_id: r.copies for r in report}
    )
    shard_sizes = Counter(row.shard for row in mixed).values()
    assert len(shard_sizes) == 5 and max(shard_sizes) < 1.25 * min(shard_sizes)
    repartitioned = skewed.repartition(7)
    remixed = (
        plan_mix(repartitioned, (5, 2, 1), shards=5, block_words=50)
        .apply(repartitioned)
        .collect()
    )
    assert [row.doc_id for row in remixed] == [row.doc_id for row in mixed]


def test_named_weights_exclude_unlisted_sources(skewed):
    mix = plan_mix(skewed, {"b": 1, None: 1}, max_repeats=1)
    assert Counter(row.source for row in mix.apply(skewed).collect()) == {
        "b": 200,
        None: 90,
    }


def test_mixes_edge_cases_without_python_udfs(odd_documents, no_documents):
    mix = plan_mix(odd_documents, (5, 2, 1))
    report = mix.report().collect()
    mixed = mix.apply(odd_documents)
    assert len(report) == len(corpus.make_edge_case_rows())
    assert_meets_targets(report, copies_per_lot=2)
    assert all(row.copies == 0 for row in report if not row["size"])
    assert mixed.columns == odd_documents.columns
    assert mixed.count() == sum(row.copies for row in report)
    assert not re.search(
        "Python|Arrow", mixed._jdf.queryExecution().executedPlan().toString()
    )
    assert plan_mix(no_documents, (1,)).report().collect() == []


def test_job_meets_targets_on_sample_data(spark, sample_dir, sample_texts):
    rows = source_mix(spark, sample_dir).collect()
    sizes = {
        doc_id: len(corpus.WORD_PATTERN.findall(text))
        for doc_id, text in sample_texts.items()
    }
    assert sorted((row.doc_id, row["size"]) for row in rows) == list(sizes.items())
    assert_meets_targets(rows)
