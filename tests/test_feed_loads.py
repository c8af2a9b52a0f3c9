"""Tests comparing feed loads with a plain Python reference that loads one feed at a time."""

import csv
from collections import defaultdict
from statistics import mean

import pytest

from quayside.plans.intake.fetches import UNREADABLE_ARCHIVES
from quayside.plans.intake.files import LONG_RECORDS, MISSING_FILES
from quayside.plans.loads import checked, delivered, portal, strict
from quayside.plans.steps import checking
from quayside.schemas import BERTHINGS, CARGO, DURATIONS, ITEMS
from quayside.sinks.targets import CSV
from quayside.sources.tables import MalformedValueError
from tests import bruteforce
from tests.bruteforce import YEARS
from tests.support import assert_same_rows, list_data_files, collect_rows

OUTCOMES = [
    "error_edata",
    "error_files",
    "missing_file",
    "fail_carga",
    "fail_atracacao",
    "success",
]


def only(columns, rows):
    return [{name: row[name] for name in columns} for row in rows]


def test_berthing_fact_from_files(spark, odd_dir, site, output):
    fact_df = delivered.berthing_fact_from_files(spark, odd_dir, output)
    expected = site.facts(bruteforce.berthing_fact, [BERTHINGS, DURATIONS])
    assert_same_rows(fact_df, only(fact_df.columns, expected))
    stored_df = spark.read.parquet(f"{output}/fato_atracacao")
    assert {"observacao_x", "observacao_y", "revisao_x", "revisao_y"} < set(
        stored_df.columns
    )
    for table in (MISSING_FILES, LONG_RECORDS, UNREADABLE_ARCHIVES):
        assert not spark.read.parquet(f"{output}/{table}").isEmpty()


def test_cargo_fact_from_files(spark, odd_dir, site):
    fact_df = delivered.cargo_fact_from_files(spark, odd_dir)
    expected = site.facts(bruteforce.cargo_fact, [BERTHINGS, CARGO, ITEMS])
    assert_same_rows(fact_df, only(fact_df.columns, expected))


def test_report_from_files(spark, odd_dir, site):
    groups = defaultdict(list)
    for row in site.facts(bruteforce.berthing_fact, [BERTHINGS, DURATIONS]):
        scopes = {
            "Ceará": (row["sguf"] or "").upper() == "CE",
            "Nordeste": (row["regiao_geografica"] or "").upper() == "NORDESTE",
            "Brasil": True,
        }
        for label, in_scope in scopes.items():
            if in_scope and row["ano"] in (2018, 2019):
                groups[label, row["ano"], row["mes"]].append(row)

    def mean_ignoring_nulls(rows, column):
        values = [row[column] for row in rows if row[column] is not None]
        return float(mean(values)) if values else None

    expected = [
        {
            **dict(zip(("localizacao", "ano", "mes"), key)),
            "numero_atracacoes": len(rows),
            "tempo_espera_medio": mean_ignoring_nulls(rows, "tesperaatracacao"),
            "tempo_atracado_medio": mean_ignoring_nulls(rows, "tatracado"),
            "feed_count": len({row["feed_id"] for row in rows}),
        }
        for key, rows in groups.items()
    ]
    assert_same_rows(delivered.report_from_files(spark, odd_dir), expected)


def test_portal_load(spark, odd_dir, site, output):
    expected = [
        row for feed_id in site.feed_ids("portal") for row in site.portal_load(feed_id)
    ]
    assert_same_rows(
        portal.portal_load(spark, odd_dir, output, published_headers=True), expected
    )
    assert {row["status"] for row in expected} == {"loaded", "missing_file", "skipped"}

    for table, count_column in (
        ("fato_atracacao", "berthing_rows"),
        ("fato_carga", "cargo_rows"),
    ):
        indexes = defaultdict(list)
        for path in list_data_files(f"{output}/{table}.csv"):
            with path.open(newline="", encoding="utf-8") as csv_file:
                for row in csv.DictReader(csv_file):
                    assert next(iter(row)) == "row_index"
                    assert row["IDAtracacao"]
                    indexes[int(row["feed_id"]), int(row["source_year"])].append(
                        row["row_index"]
                    )
        for row in expected:
            written_indexes = indexes[row["feed_id"], row["source_year"]]
            assert sorted(map(int, written_indexes)) == list(range(row[count_column]))

    attempted = [row for row in expected if row["status"] != "skipped"]
    assert spark.read.text(f"{output}/links").count() == sum(
        row["links"] for row in attempted
    )
    missing_df = spark.read.parquet(f"{output}/{MISSING_FILES}").select(
        "feed_id", "source_year"
    )
    expected_missing = [row for row in expected if row["status"] == "missing_file"]
    assert_same_rows(missing_df.distinct(), only(missing_df.columns, expected_missing))


def test_checked_portal_load_produces_and_audits_every_outcome(
    spark, odd_dir, site, output
):
    expected = [
        site.checked_load(feed_id, YEARS) for feed_id in site.feed_ids("portal")
    ]
    assert_same_rows(checked.checked_portal_load(spark, odd_dir, output), expected)

    check_results = defaultdict(list)
    for entry in collect_rows(spark.read.parquet(f"{output}/audit").orderBy("step")):
        check_results[entry["feed_id"]].append(entry["passed"])
    for feed in expected:
        passed_count = OUTCOMES.index(feed["outcome"])
        assert check_results[feed["feed_id"]] == ([True] * passed_count + [False])[:5]
    stored_df = spark.read.parquet(f"{output}/fato_carga")
    assert stored_df.count() == sum(feed["cargo_rows"] for feed in expected)
    assert {feed["outcome"] for feed in expected} == set(OUTCOMES)


def test_checked_list_load_appends_on_each_run(spark, odd_dir, site, output):
    expected = [site.checked_load(feed_id, [2019]) for feed_id in site.feed_ids("list")]
    assert_same_rows(checked.checked_list_load(spark, odd_dir, output), expected)
    links_path = f"{odd_dir}/link_lists.parquet"
    assert_same_rows(
        checked.checked_list_load(spark, odd_dir, output, link_list=links_path),
        expected,
    )
    stored_df = spark.read.parquet(f"{output}/fato_atracacao")
    assert stored_df.count() == 2 * sum(feed["berthing_rows"] for feed in expected)


def test_checked_load_appends_csv_with_published_headers(spark, odd_dir, site, output):
    expected = [site.checked_load(feed_id, [2019]) for feed_id in site.feed_ids("list")]
    with pytest.raises(
        MalformedValueError, match=r"record \d+ of 2019\w+\.txt of feed \d+"
    ):
        checked.checked_list_load(spark, odd_dir, output, sink=CSV, strict=True)
    assert not list_data_files(output)

    assert_same_rows(
        checked.checked_list_load(spark, odd_dir, output, sink=CSV), expected
    )
    for path in list_data_files(f"{output}/fato_carga.csv"):
        header = path.read_text("utf-8").partition("\n")[0].split(",")
        assert {"IDCarga", "Revisão", "Peso líquido da carga"} < set(header)


def test_strict_feed_load_writes_only_valid_feeds(spark, sample_dir, output):
    expected = []
    for feed_id, files in bruteforce.ReferencePortal(sample_dir).folders.items():
        first_error = bruteforce.find_first_error(files)
        years = YEARS if first_error[0] == "loaded" else ()
        fact_builders = (bruteforce.berthing_fact, bruteforce.cargo_fact)
        counts = (
            sum(len(build_fact(files, year)) for year in years)
            for build_fact in fact_builders
        )
        expected.append((feed_id, *first_error, *counts))
    assert sorted(
        strict.strict_feed_load(spark, sample_dir, output).collect()
    ) == sorted(expected)
    assert {row[1] for row in expected} == {
        "loaded",
        "missing_file",
        "long_record",
        "bad_weight",
    }
    assert spark.read.parquet(f"{output}/fato_carga").count() == sum(
        row[-1] for row in expected
    )


def test_individual_checks(spark, odd_dir, site):
    feeds = [site.checked_load(feed_id, YEARS) for feed_id in site.feeds]

    def build_audit_entries(check, checked_feeds=feeds):
        return [
            {
                "feed_id": f["feed_id"],
                "check": check,
                "observed": f[check],
                "passed": f[check] > 0,
            }
            for f in checked_feeds
        ]

    assert_same_rows(checking.check_links(spark, odd_dir), build_audit_entries("links"))
    assert_same_rows(checking.check_files(spark, odd_dir), build_audit_entries("files"))
    feeds_with_cargo = [feed for feed in feeds if feed["cargo_rows"]]
    fact_entries = build_audit_entries("cargo_rows") + build_audit_entries(
        "berthing_rows", feeds_with_cargo
    )
    assert_same_rows(checking.check_facts(spark, odd_dir), fact_entries)
    assert_same_rows(checking.load_outcome(spark, odd_dir), feeds)
