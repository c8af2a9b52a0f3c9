"""Tests for URL rules and their propagation to aliases. All sites in this file are fictional."""

from urllib.parse import urlsplit

import pyarrow.parquet as pq
import pytest

from quayside.llm.queries import URL_RULES, url_verdicts
from quayside.llm.url_filter import (
    UrlRule,
    extract_alias_edges,
    filter_urls,
    create_rule_table,
)

PAGES_SCHEMA = "page_id long, url string, html string, rule string, address string"


def create_pages_df(spark, pages):
    rows = [(page_id, *page, "mine", "mine") for page_id, page in enumerate(pages)]
    return spark.createDataFrame(rows, PAGES_SCHEMA)


def canonical_link(target):
    return f'<link rel="canonical" href="{target}">'


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "https://A.Example.NET/en/1?x#y": (
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://other.net?to=http://x/": ("other.net", "", None, "allow"),
        "x://example.com/de/\n": ("example.com", "/de/\n", "example.com/de/", "block"),
        "http://example.com/de": ("example.com", "/de", None, "allow"),
        "http://É.org/fr/": ("É.org", "/fr/", "org/fr/", "allow"),
        "http://net/" + "a" * 100_000: ("net", "/" + "a" * 100_000, "net/", "block"),
        "example.net/de/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = create_pages_df(spark, [(url, None) for url in expected])
    duplicated_pages = pages.union(pages.selectExpr("NULL", *pages.columns[1:]))
    rows = filter_urls(
        duplicated_pages, create_rule_table(spark, URL_RULES * 2)
    ).collect()
    assert len(rows) == 2 * len(expected)
    assert all((r.host, r.path, r.rule, r.verdict) == expected[r.url] for r in rows)


def test_handles_host_with_many_pages_and_rules(spark):
    ids = spark.range(100_000)
    pages = ids.selectExpr(
        "id AS page_id", "concat('http://host.test/', id, '/page') AS url", "'' AS html"
    )
    rules = ids.where("id % 2 = 0").selectExpr(
        "'block' AS verdict", "'host.test' AS host", "concat('/', id, '/') AS path"
    )
    verdicts = filter_urls(pages, rules).selectExpr("page_id % 2 AS odd", "verdict")
    counts = verdicts.groupBy("odd", "verdict").count().collect()
    assert sorted(map(tuple, counts)) == [(0, "block", 50_000), (1, "allow", 50_000)]


def test_rules_with_nulls_are_ignored_and_empty_path_matches_all(spark):
    rules = [("block", "a.test", None), ("block", None, "/"), (None, "a.test", "/")]
    rules = spark.createDataFrame(
        [*rules, ("block", "B.test", "")], list(UrlRule._fields)
    )
    pages = create_pages_df(spark, [("http://a.test/x", None), ("http://b.test", None)])
    rows = filter_urls(pages, rules).orderBy("page_id").collect()
    assert [(row.rule, row.verdict) for row in rows] == [
        (None, "allow"),
        ("b.test", "block"),
    ]


def test_extracts_and_resolves_alias_links(spark):
    targets = {
        canonical_link("https://b.test/x?a=1&amp;b=2"): "https://b.test/x?a=1&b=2",
        "<LINK href=//b.test/y REL=canonical>": "https://b.test/y",
        canonical_link("/top"): "http://a.test/top",
        canonical_link("./../up/.?q=../x"): "http://a.test/one/up/?q=../x",
        canonical_link("?page=2"): "http://a.test/one/two/page?page=2",
        """<meta content="0; URL='next'" http-equiv=Refresh>""": "http://a.test/one/two/next",
    }
    ignored = [
        f"<!-- {canonical_link('/no')} -->",
        f"<script>'{canonical_link('/no')}'",
        canonical_link(""),
    ]
    ignored += [
        '<link rel="icon" href="/canonical">',
        '<meta http-equiv="refresh" content="5">',
    ]
    pages = create_pages_df(
        spark, [("http://a.test/one/two/page?x", html) for html in [*targets, *ignored]]
    )
    assert [row.target for row in extract_alias_edges(pages).collect()] == list(
        targets.values()
    )


def test_block_rules_propagate_to_aliases_unless_one_is_allowed(spark):
    rules = [
        "block:bad.test/",
        "allow:good.test/",
        "block:tie.test/",
        "allow:tie.test/",
    ]
    pages = [
        ("http://mirror.test/1", canonical_link("https://bad.test/1"), "block"),
        ("https://MIRROR.test:443/1?utm_source=x#top", None, "block"),
        ("http://hop0.test", None, "block"),
        ("http://bad.test/2", canonical_link("http://target.test/"), "block"),
        ("http://target.test/", None, "block"),
        ("http://mirror.test/1?page=2", None, "allow"),
        ("http://bad.test/3", canonical_link("http://good.test/"), "block"),
        ("http://good.test/", None, "allow"),
        ("http://friend.test/", canonical_link("http://good.test/"), "allow"),
        ("http://self.test/", canonical_link("/"), "allow"),
        ("http://tie.test/", None, "allow"),
    ]
    redirects = [
        (f"http://hop{n}.test/", f"http://hop{n + 1}.test/") for n in range(12)
    ]
    redirects += [
        ("http://hop12.test/", "http://bad.test/4"),
        (None, "http://self.test/"),
    ]
    verdicts = filter_urls(
        create_pages_df(spark, [page[:2] for page in pages]),
        create_rule_table(spark, map(UrlRule.parse, rules)),
        spark.createDataFrame(redirects, "source string, target string"),
    )
    rows = verdicts.orderBy("page_id").collect()
    assert [row.verdict for row in rows] == [page[2] for page in pages]
    assert (rows[0].rule, rows[0].alias_rule, rows[3].alias_rule) == (
        None,
        "bad.test/",
        None,
    )


def test_handles_empty_input_and_rejects_malformed_rule(spark):
    assert (
        filter_urls(create_pages_df(spark, []), create_rule_table(spark, [])).collect()
        == []
    )
    with pytest.raises(ValueError):
        UrlRule.parse("deny:bad.test/")


def test_job_matches_reference_verdicts_on_sample_data(spark, sample_dir):
    expected = []
    for page in pq.read_table(f"{sample_dir}/pages.parquet").to_pylist():
        host, path = urlsplit(page["url"]).netloc.lower(), urlsplit(page["url"]).path
        matching_rules = [
            (rule.host + rule.path, rule.verdict)
            for rule in URL_RULES
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        longest_match = max(
            matching_rules, key=lambda rule: len(rule[0]), default=(None, "allow")
        )
        expected.append((page["page_id"], host, path, *longest_match, None))
    assert sorted(map(tuple, url_verdicts(spark, sample_dir).collect())) == sorted(
        expected
    )
