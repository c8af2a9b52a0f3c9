"""Tests comparing approximate aggregates, samples and graph scores with exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from quayside.plans.facts.dashboards import dashboard_sample
from quayside.plans.traffic import estimates, networks
from quayside.statements import build_statement
from tests.bruteforce import power_iteration
from tests.support import assert_same_rows, collect_rows, run_sql


@pytest.fixture(params=["odd_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def exact_results(data_dir, statement_name):
    return run_sql(data_dir, build_statement(statement_name))[0]


def test_commodity_reach(spark, data_dir):
    berthing_keys = defaultdict(list)
    for row in exact_results(data_dir, "cargo_fact"):
        for code in filter(None, row["cdmercadoria"] or []):
            for year in (row["source_year"], None):
                berthing_keys[code, year].append(
                    (row["source_year"], row["idatracacao"])
                )
    actual = estimates.approx_commodity_reach(spark, data_dir).collect()
    assert len(actual) == len(berthing_keys)
    for code, year, entry_count, berthing_count in actual:
        assert entry_count == len(berthing_keys[code, year])
        assert berthing_count == pytest.approx(
            len(set(berthing_keys[code, year])), rel=0.05, abs=2
        )


def test_weight_quantiles(spark, data_dir):
    groups = defaultdict(list)
    for row in exact_results(data_dir, "typed_cargo"):
        if row["vlpesocargabruta"] is not None:
            groups[row["source_year"], row["natureza"]].append(
                float(row["vlpesocargabruta"])
            )
    actual = estimates.approx_weight_quantiles(spark, data_dir).collect()
    assert len(actual) == len(groups)
    for row in actual:
        weights = sorted(groups[row.source_year, row.natureza])
        assert row.row_count == len(weights)
        assert (row.lightest, row.heaviest) == (weights[0], weights[-1])
        rank_tolerance = 0.001 * len(weights) + 1
        for quantile, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            min_rank = bisect_left(weights, value) + 1
            max_rank = bisect_right(weights, value)
            assert min_rank <= max_rank
            assert (
                min_rank - rank_tolerance
                <= quantile * len(weights)
                <= max_rank + rank_tolerance
            )


def test_busiest_routes(spark, data_dir):
    routes = [
        (row["origem"], row["destino"])
        for row in exact_results(data_dir, "typed_cargo")
    ]
    route_counts = Counter(route for route in routes if None not in route)
    total = route_counts.total()
    expected = {
        (*route, count, total)
        for route, count in route_counts.items()
        if count * 500 >= total
    }
    assert set(estimates.approx_busiest_routes(spark, data_dir).collect()) == expected


def test_dashboard_sample(spark, sample_dir, output):
    facts_by_key = {
        (row["cargo_seq"], row["berthing_seq"]): row
        for row in exact_results(sample_dir, "cargo_fact")
    }
    sample = collect_rows(dashboard_sample(spark, sample_dir, output))
    stored_df = spark.read.parquet(f"{output}/fato_carga_sample").drop(
        "run", "sample_weight"
    )
    assert_same_rows(
        stored_df,
        [facts_by_key[row["cargo_seq"], row["berthing_seq"]] for row in sample],
    )
    assert sum(row["sample_weight"] for row in sample) == pytest.approx(
        len(facts_by_key)
    )

    def group_by_stratum(rows):
        strata = defaultdict(list)
        for row in sorted(rows, key=lambda row: row["cargo_seq"]):
            strata[row["source_year"], row["natureza"]].append(row["cargo_seq"])
        return strata

    sampled = group_by_stratum(sample)
    for stratum, population in group_by_stratum(facts_by_key.values()).items():
        assert len(sampled[stratum]) == min(len(population), 1000)
        for seq in sampled[stratum]:
            cdf_values = [
                bisect_right(seqs, seq) / len(seqs)
                for seqs in (sampled[stratum], population)
            ]
            assert abs(cdf_values[0] - cdf_values[1]) < 0.09


def read_shipments(data_dir):
    rows = exact_results(data_dir, "typed_cargo")
    return [
        r for r in rows if r["origem"] and r["destino"] and r["origem"] != r["destino"]
    ]


def test_port_rank(spark, odd_dir):
    edge_weights = Counter()
    for row in read_shipments(odd_dir):
        if (row["vlpesocargabruta"] or 0) > 0:
            edge_weights[row["origem"], row["destino"]] += float(
                row["vlpesocargabruta"]
            )
    scores = dict(networks.port_rank(spark, odd_dir).collect())
    assert scores == pytest.approx(power_iteration(edge_weights), rel=1e-9)


def test_trade_communities_have_high_modularity_and_are_connected(spark, sample_dir):
    nodes = networks.trade_communities(spark, sample_dir).collect()
    membership = {row.place: row.community for row in nodes}
    community_pairs = [
        (membership[row["origem"]], membership[row["destino"]])
        for row in read_shipments(sample_dir)
    ]
    internal_count = sum(
        origin == destination for origin, destination in community_pairs
    )
    degrees = Counter(community for pair in community_pairs for community in pair)
    expected_share = sum((degree / degrees.total()) ** 2 for degree in degrees.values())
    assert len(nodes) == len(membership)
    assert sum(row.cargo_lines * row.internal_share for row in nodes) == pytest.approx(
        2 * internal_count
    )
    assert internal_count / len(community_pairs) - expected_share > 0.27

    routes = {
        frozenset((row["origem"], row["destino"])) for row in read_shipments(sample_dir)
    }
    routes = [route for route in routes if len(set(map(membership.get, route))) == 1]
    visited = set(membership.values())
    while (
        frontier := set().union(*(route for route in routes if route & visited))
        - visited
    ):
        visited |= frontier
    assert visited == set(membership)
