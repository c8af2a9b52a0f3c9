"""Test link, fetch, archive and record ingestion against a pure Python reference implementation."""

import hashlib
from collections import Counter, defaultdict
from itertools import pairwise, product
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from quayside.plans.intake import fetches, files, links
from quayside.plans.steps import reading
from quayside.schemas import BERTHINGS, CARGO, DATASETS
from quayside.sources import archives, landing, layout
from quayside.sources.pages import all_links, extract_hrefs_under
from tests import bruteforce
from tests.support import (
    assert_same_rows,
    list_data_files,
    read_rows,
    collect_rows,
    write_tables,
    make_zip,
)


def rows_to_dicts(columns, rows):
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def write_single_feed(data_dir, *deliveries):
    rows = [
        {
            "file_id": file_id,
            "feed_id": 1,
            "file_name": name,
            "http_status": 200,
            "content": content,
        }
        for file_id, (name, content) in enumerate(deliveries, start=1)
    ]
    return write_tables(data_dir, landing_files=rows)


def test_page_links(spark, odd_dir):
    expected = [
        (page["page_id"], link_no, href, links.DEFAULT_BASE_URL + href.lstrip("."))
        for page in read_rows(odd_dir, "pages")
        for link_no, href in enumerate(bruteforce.hrefs(page["html"]), start=1)
    ]
    assert_same_rows(
        links.page_links(spark, odd_dir),
        rows_to_dicts("page_id link_no href url", expected),
    )


def test_link_stages(spark, odd_dir, site):
    def build_expected_links(extract):
        return [
            {
                "page_id": page["page_id"],
                "feed_id": page["feed_id"],
                "link_no": link_no,
                "href": href,
            }
            for page in site.pages
            for link_no, href in enumerate(extract(page["html"]), start=1)
        ]

    unscoped_links = build_expected_links(bruteforce.hrefs)
    assert_same_rows(reading.extract_links(spark, odd_dir), unscoped_links)
    scoped_links = build_expected_links(bruteforce.file_table_hrefs)
    assert_same_rows(reading.extract_links_scoped(spark, odd_dir), scoped_links)
    normalized_links = [
        {**link, "path": link["href"].lstrip(".")} for link in unscoped_links
    ]
    assert_same_rows(reading.strip_leading_dots(spark, odd_dir), normalized_links)
    for link in normalized_links:
        link["url"] = site.feeds[link.pop("feed_id")]["base_url"] + link.pop("path")
    assert_same_rows(reading.prefix_url(spark, odd_dir), normalized_links)


def test_query_parameters_are_not_decoded_as_html_entities(spark):
    cases = {
        "?ano=2018&regiao=NE&copy=1&notas;": "?ano=2018&regiao=NE&copy=1&notas;",
        "?ano=2018&amp;regiao=NE": "?ano=2018&regiao=NE",
        "&reg;&reg/&#233;&#xE9=&amp;amp;&": "®®/éé=&amp;&",
    }
    rows = [(href, f'<p id=x><a href="{href}">') for href in cases]
    pages = spark.createDataFrame(rows, "written string, html string")
    assert (
        dict(all_links(pages, ["written"]).select("written", "href").collect()) == cases
    )
    assert (
        dict(
            pages.select("written", extract_hrefs_under(col("html"), "x")[0]).collect()
        )
        == cases
    )


def test_scoped_links_come_only_from_direct_child_table_body(spark):
    cases = {
        "<div id=x><table><tbody><td><table><tbody><td><a href=a></table><a href=b>": [
            "a",
            "b",
        ],
        "<DIV ID='x'><br><TABLE><THEAD><tr><th><a href=no><TBODY><td><a href=a>": ["a"],
        "<div id=x><table><tbody><td><a href=a><tfoot><td><a href=no><tbody><a href=b>": [
            "a",
            "b",
        ],
        "<div id=x><table><tbody><td></b><a href=a></div><table><tbody><a href=no>": [
            "a"
        ],
        "<div id=x><div><table><tbody><td><a href=no>": [],
        "<div id=X><table><tbody><td><a href=no>": [],
        "<div id=x><table><tr><td><a href=no>": [],
        "<div id=x><table><tbody><a href=a><![broken <a href=b>": ["a"],
    }
    pages = spark.createDataFrame([(html,) for html in cases], "html string")
    result = pages.select(
        "html", extract_hrefs_under(col("html"), "x", ["table", "tbody"])
    )
    assert dict(result.collect()) == cases


def test_large_table_with_unclosed_rows_is_fully_parsed(spark):
    html = "<div id=x><table><tbody>" + "<tr><td><span><a href=a></a></span>" * 100_000
    page = spark.createDataFrame([(html,)], "html string")
    hrefs = extract_hrefs_under(page.html, "x", ["table", "tbody"])
    assert page.select(F.size(hrefs)).first()[0] == 100_000


def test_download_links_returns_links_and_appends_to_log(spark, odd_dir, site, output):
    expected = [
        (
            page["page_id"],
            link_no,
            page["feed_id"],
            page["source_year"],
            url,
            name,
            ".zip" in name,
        )
        for page in site.pages
        for link_no, url in enumerate(site.urls(page), start=1)
        for name in [url.rpartition("/")[2]]
    ]
    columns = "page_id link_no feed_id source_year url file_name is_archive"
    links.download_links(spark, odd_dir, output)
    assert_same_rows(
        links.download_links(spark, odd_dir, output), rows_to_dicts(columns, expected)
    )
    logged_urls = "".join(
        path.read_text() for path in list_data_files(f"{output}/links")
    ).splitlines()
    assert sorted(logged_urls) == sorted(2 * [row[4] for row in expected])


def test_link_changes(spark, odd_dir, site):
    snapshots, expected = defaultdict(list), []
    for page in site.pages:
        if urls := set(site.urls(page)):
            snapshots[page["feed_id"], page["source_year"]].append(
                (page["page_id"], urls)
            )
    for key, history in snapshots.items():
        for (previous_page_id, before), (page_id, after) in pairwise(history):
            for url in before ^ after:
                change = "added" if url in after else "removed"
                expected.append((page_id, url, *key, previous_page_id, change))
    columns = "page_id url feed_id source_year previous_page_id change"
    assert_same_rows(
        links.link_changes(spark, odd_dir), rows_to_dicts(columns, expected)
    )


def test_landing_triage(spark, odd_dir, site, output):
    expected = []
    for fetch in site.fetches:
        members, size = bruteforce.extract_members(fetch), len(fetch["content"] or b"")
        if fetch["http_status"] != 200:
            triage_fields = ("refused", size, None, None)
        elif ".zip" not in fetch["file_name"]:
            triage_fields = ("plain", size, None, None)
        elif members is None:
            triage_fields = ("unreadable", size, None, None)
        else:
            triage_fields = (
                "archive",
                size,
                len(members),
                sum(len(data) for _, data in members),
            )
        expected.append(
            (fetch["file_id"], fetch["feed_id"], fetch["file_name"], *triage_fields)
        )
    columns = (
        "file_id feed_id file_name route content_bytes member_count unpacked_bytes"
    )
    assert_same_rows(
        fetches.landing_triage(spark, odd_dir, output), rows_to_dicts(columns, expected)
    )
    quarantined = spark.read.parquet(f"{output}/{fetches.UNREADABLE_ARCHIVES}")
    assert quarantined.count() == sum(row[3] == "unreadable" for row in expected) > 0


def test_one_corrupt_member_makes_the_whole_archive_unreadable(spark, tmp_path):
    # Simulate corruption by flipping one byte of the second member.
    archive = bytearray(
        make_zip(("a.txt", "good\n"), ("b.txt", "".join(map(str, range(500)))))
    )
    archive[archive.index(b"b.txt") + 40] ^= 0xFF
    data_dir = write_single_feed(
        tmp_path, ("damaged.zip", bytes(archive)), ("empty.zip", make_zip())
    )
    routes = (
        fetches.landing_triage(spark, data_dir)
        .select("route", "member_count")
        .collect()
    )
    assert set(routes) == {("unreadable", None), ("archive", 0)}
    assert fetches.archive_records(spark, data_dir).isEmpty()


def test_landing_unpack_stores_latest_content_and_is_idempotent(
    spark, odd_dir, site, output
):
    delivery_counts = Counter(
        (f["feed_id"], path)
        for f in site.fetches
        for path, _ in bruteforce.extract_members(f) or []
    )
    latest_files = {
        (feed, path): paths[path]
        for feed, paths in site.folders.items()
        for path in paths
    }
    expected = [
        (
            *key,
            file_id,
            len(data),
            hashlib.sha256(data).hexdigest(),
            delivery_counts[key],
        )
        for key, (file_id, data) in latest_files.items()
    ]
    columns = "feed_id path file_id size_bytes sha256 deliveries"
    fetches.landing_unpack(spark, odd_dir, output)
    assert_same_rows(
        fetches.landing_unpack(spark, odd_dir, output), rows_to_dicts(columns, expected)
    )

    stored = defaultdict(bytes)
    for part in collect_rows(spark.read.parquet(f"{output}/files").orderBy("part_no")):
        stored[part["feed_id"], part["path"]] += part["content"]
    assert stored == {key: data for key, (_, data) in latest_files.items()}
    assert all(
        path.parent.name.startswith("feed_id=") for path in list_data_files(output)
    )
    assert not list(Path(output).parent.rglob("up.txt"))


def test_scan_landing(spark, odd_dir, site):
    expected = [
        (fetch["file_id"], fetch["feed_id"], fetch["file_name"], path, len(data))
        for fetch in site.fetches
        for path, data in dict(bruteforce.extract_members(fetch) or []).items()
    ]
    columns = "file_id feed_id file_name path size_bytes"
    assert_same_rows(
        reading.scan_landing(spark, odd_dir), rows_to_dicts(columns, expected)
    )


def test_archive_records(spark, odd_dir, site):
    expected = [
        (fetch["file_id"], path, record_no, record)
        for fetch in site.fetches
        if ".zip" in fetch["file_name"]
        for path, data in dict(bruteforce.extract_members(fetch) or []).items()
        for record_no, record in enumerate(bruteforce.records(data))
    ]
    columns = "file_id member_name record_no record"
    assert_same_rows(
        fetches.archive_records(spark, odd_dir), rows_to_dicts(columns, expected)
    )


def test_scan_zip(spark, odd_dir, site):
    result = reading.scan_zip(spark, odd_dir).drop(layout.OVERFLOW_COLUMN)
    expected = []
    for feed_id in site.folders:
        paths = bruteforce.folder(
            f for f in site.delivered(feed_id) if ".zip" in f["file_name"]
        )
        for year, dataset in product(range(2016, 2021), DATASETS):
            if bruteforce.has_all_files(paths, [year], [dataset]):
                lineage = {
                    "dataset": dataset.name,
                    "feed_id": feed_id,
                    "source_year": year,
                }
                expected += [
                    row | lineage for row in bruteforce.lines(paths, year, dataset)
                ]
    columns = result.columns
    assert_same_rows(
        result, [{name: row.get(name) for name in columns} for row in expected]
    )


def test_open_schema_scan(spark, odd_dir, site, output):
    result = files.open_schema_scan(spark, odd_dir, output)
    expected = site.facts(
        lambda paths, year: bruteforce.lines(paths, year, BERTHINGS), [BERTHINGS]
    )
    assert_same_rows(
        result, [{name: row[name] for name in result.columns} for row in expected]
    )
    assert {"cdporto", "revisao"} < set(
        spark.read.parquet(f"{output}/atracacao").columns
    )
    expected_missing = {
        (feed_id, f"{year}Atracacao.txt")
        for feed_id, paths in site.folders.items()
        for year in bruteforce.YEARS
        if not bruteforce.has_all_files(paths, [year], [BERTHINGS])
    }
    missing_df = spark.read.parquet(f"{output}/{files.MISSING_FILES}").select(
        "feed_id", "path"
    )
    assert set(missing_df.collect()) == expected_missing


def test_undeclared_headers_get_unique_column_names():
    file_layout = layout.Layout.of(
        CARGO, ["Revisão", "REVISAO", "Mes", "feed_id", "?", "Posição X"]
    )
    extra_columns = list(file_layout.columns.values())[len(CARGO.fields) :]
    assert extra_columns == [
        "revisao",
        "revisao_2",
        "mes_2",
        "feed_id_2",
        "unnamed",
        "posicao_x_2",
    ]


def test_merged_schema_preserves_all_columns_of_wide_file(spark, tmp_path, output):
    columns = [f"c{i}" for i in range(300)]
    wide_csv = ";".join([*columns, "REVISAO"]) + "\n" + ";".join(columns)
    narrow_csv = "IDAtracacao;Revisão\n2;r1"
    deliveries = [
        ("2017Atracacao.txt", wide_csv.encode()),
        ("2018Atracacao.txt", narrow_csv.encode()),
    ]
    result = files.open_schema_scan(
        spark, write_single_feed(tmp_path / "data", *deliveries), output
    )
    assert sorted(result["source_year", "revisao"].collect()) == [
        (2017, None),
        (2018, "r1"),
    ]
    stored = spark.read.parquet(f"{output}/atracacao").where("source_year = 2017")
    assert list(stored.select(columns).first()) == columns


def test_file_with_unclosed_quote_is_reported(spark, tmp_path):
    data_dir = write_single_feed(
        tmp_path, ("2018Carga.txt", b'A\n"open\n1'), ("2019Carga.txt", b'A\n"1"')
    )
    feed_files = landing.FeedFiles.open(
        landing.deliveries(landing.read_fetches(spark, data_dir))
    )
    assert feed_files.unclosed_files().collect() == [(1, 1, "2018Carga.txt")]


@pytest.mark.parametrize("damaged", [False, True])
def test_archive_too_large_to_buffer_is_validated_before_emitting_records(
    spark, tmp_path, monkeypatch, damaged
):
    monkeypatch.setattr(archives, "_HELD_PIECES", 2)
    archive = bytearray(
        make_zip(("a.txt", "record\n" * 50_000), ("b.txt", str(7**900)))
    )
    # Simulate corruption in the damaged case.
    archive[archive.index(b"b.txt") + 40] ^= damaged
    records = fetches.archive_records(
        spark, write_single_feed(tmp_path, ("large.zip", bytes(archive)))
    )
    assert records.count() == (0 if damaged else 50_001)


def test_header_drift(spark, odd_dir, site):
    file_counts = Counter()
    column_positions = defaultdict(list)
    for _, year, dataset, _, records in site.yearly_files():
        file_counts[dataset, year] += 1
        header = bruteforce.fields(records[0]) if records else []
        for name in set(header):
            column_positions[dataset, year, name].append(header.index(name) + 1)
    expected = [
        (
            *key,
            len(positions),
            file_counts[key[:2]] - len(positions),
            min(positions),
            max(positions),
        )
        for key, positions in column_positions.items()
    ]
    columns = "dataset source_year column_name files_with files_without min_position max_position"
    assert_same_rows(
        files.header_drift(spark, odd_dir), rows_to_dicts(columns, expected)
    )


def test_bad_record_quarantine(spark, odd_dir, site):
    expected = []
    for feed_id, year, dataset, file_id, records in site.yearly_files():
        field_counts = [len(bruteforce.fields(record)) for record in records]
        for record_no, (record, field_count) in enumerate(zip(records, field_counts)):
            if field_count != field_counts[0]:
                location = (feed_id, f"{year}{dataset}.txt", record_no, file_id)
                problem = "long" if field_count > field_counts[0] else "short"
                expected.append(
                    (*location, problem, field_counts[0], field_count, record)
                )
    columns = (
        "feed_id path record_no file_id problem expected_fields found_fields record"
    )
    assert_same_rows(
        files.bad_record_quarantine(spark, odd_dir), rows_to_dicts(columns, expected)
    )


@pytest.mark.parametrize("size", [32_767, 32_768, 32_769, 65_536])
def test_file_size_and_hash_are_correct_at_chunk_boundaries(spark, tmp_path, size):
    data = bytes(i % 251 for i in range(size))
    manifest_row = fetches.landing_unpack(
        spark, write_single_feed(tmp_path, ("a.bin", data))
    ).first()
    assert (manifest_row.size_bytes, manifest_row.sha256) == (
        size,
        hashlib.sha256(data).hexdigest(),
    )
