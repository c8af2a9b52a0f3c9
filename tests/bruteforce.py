"""Pure Python, row-by-row reference implementations of jobs that cannot be expressed in SQL."""

import csv
import io
import re
import zipfile
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal
from html.parser import HTMLParser
from itertools import product

from quayside.functions.values import MISSING_TOKENS
from quayside.schemas import BERTHINGS, CARGO, DATASETS, DURATIONS, ITEMS, MEASURE, TEXT
from tests.support import read_rows

YEARS = (2017, 2018, 2019)
YEARLY_FILE_PATTERN = re.compile(
    r"([0-9]{4})(Atracacao|TemposAtracacao|Carga|Carga_Conteinerizada)\.txt"
)


def extract_members(fetch):
    """Return a fetch's files as ``(path, bytes)`` pairs, or None for an unreadable archive."""
    if fetch["http_status"] != 200:
        return []
    if ".zip" not in fetch["file_name"]:
        return [(fetch["file_name"], fetch["content"] or b"")]
    try:
        archive = zipfile.ZipFile(io.BytesIO(fetch["content"] or b""))
        return [
            (e.filename, archive.read(e)) for e in archive.infolist() if not e.is_dir()
        ]
    except zipfile.BadZipFile:
        return None


def folder(fetches):
    """Map each path to the ``(file_id, bytes)`` of its latest version."""
    sorted_fetches = sorted(fetches, key=lambda fetch: fetch["file_id"])
    return {
        path: (f["file_id"], data)
        for f in sorted_fetches
        for path, data in extract_members(f) or []
    }


def records(data):
    text = data.decode("utf-8-sig", errors="replace")
    return re.findall(r'(?:"[^"]*"?|[^"\r\n]|\r(?!\n))+', text)


def fields(record):
    return next(csv.reader([record], delimiter=";"))


def value(text, data_type=TEXT):
    if text is None or text in MISSING_TOKENS:
        return None
    if data_type == TEXT:
        return text
    text = text.strip(" ")
    if data_type != MEASURE:
        return int(text) if re.fullmatch(r"[+-]?[0-9]{1,18}", text) else None
    text = text.replace(",", ".")
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text):
        return None
    number = Decimal(text)
    return (
        number.quantize(Decimal("1e-10"), ROUND_HALF_UP)
        if abs(number) < 10**18
        else None
    )


def lines(files, year, dataset):
    """Yield the typed rows of one yearly file."""
    header, *raw_rows = [
        fields(r) for r in records(files[f"{year}{dataset.name}.txt"][1])
    ] or [[]]
    for record_no, raw_row in enumerate(raw_rows, start=1):
        if len(raw_row) <= len(header):
            raw_values = dict(
                reversed(list(zip(header, raw_row + [None] * len(header))))
            )
            row = {
                f.name: value(raw_values.get(f.header), f.type) for f in dataset.fields
            }
            yield {
                **row,
                "record_no": record_no,
                "revisao": value(raw_values.get("Revisão")),
            }


def has_all_files(files, years, datasets=DATASETS):
    return all(
        f"{year}{dataset.name}.txt" in files for year in years for dataset in datasets
    )


def find_first_error(files):
    """Return ``(outcome, path, record_no, text)`` for the first error that fails a strict load."""
    for year, dataset in product(YEARS, DATASETS):
        path = f"{year}{dataset.name}.txt"
        if path not in files:
            return "missing_file", path, None, None
        header, *raw_rows = [fields(record) for record in records(files[path][1])] or [
            []
        ]
        weight_col = next(
            (f.header for f in dataset.fields if f.header.startswith("VLPeso")), None
        )
        for record_no, raw_row in enumerate(raw_rows, start=1):
            text = dict(reversed(list(zip(header, raw_row)))).get(weight_col)
            if len(raw_row) > len(header):
                return "long_record", path, record_no, None
            if value(text) is not None and value(text, MEASURE) is None:
                return "bad_weight", path, record_no, text
    return "loaded", None, None, None


def _matching_rows(row, others, join_key):
    return [
        other
        for other in others
        if row[join_key] is not None and other[join_key] == row[join_key]
    ]


def berthing_fact(files, year):
    durations = list(lines(files, year, DURATIONS))
    berthings = lines(files, year, BERTHINGS)
    return [
        {**d, **b}
        for b in berthings
        for d in _matching_rows(b, durations, "idatracacao")
    ]


def cargo_fact(files, year):
    berthings = list(lines(files, year, BERTHINGS))
    items = list(lines(files, year, ITEMS))
    fact_rows = []
    for cargo in lines(files, year, CARGO):
        codes = cargo["cdmercadoria"] and [cargo["cdmercadoria"]]
        net_weight = cargo["vlpesocargabruta"]
        if cargo["carga_geral_acondicionamento"] == "Conteinerizada":
            cargo_items = _matching_rows(cargo, items, "idcarga")
            weights = [item["vlpesocargaconteinerizada"] for item in cargo_items]
            codes = [item["cdmercadoriaconteinerizada"] for item in cargo_items] or None
            net_weight = sum(weights) if weights and None not in weights else None
        for berthing in _matching_rows(cargo, berthings, "idatracacao"):
            fact_rows.append(
                {**berthing, **cargo, "cdmercadoria": codes, "peso_liquido": net_weight}
            )
    return fact_rows


def hrefs(html):
    links = []

    class AnchorParser(HTMLParser):
        def handle_starttag(self, tag, attrs):
            if tag == "a":
                links.extend([text or "" for name, text in attrs if name == "href"][:1])

    AnchorParser().feed(html or "")
    return links


def file_table_hrefs(html):
    """Extract the file table's links. Assumes its body follows ``<thead>``, as in the test pages."""
    match = re.search(
        r'(?s)id="lista_arquivosea">.*?<thead>.*?<tbody>(.*?)</tbody>', html or ""
    )
    return hrefs(match and match[1])


class ReferencePortal:
    """In-memory reference model of a data folder's feeds, portal pages, link lists and fetches."""

    def __init__(self, data_dir):
        self.feeds = {feed["feed_id"]: feed for feed in read_rows(data_dir, "feeds")}
        self.pages = sorted(
            read_rows(data_dir, "portal_pages"), key=lambda page: page["page_id"]
        )
        self.lists = read_rows(data_dir, "link_lists")
        self.fetches = read_rows(data_dir, "landing_files")
        feed_ids = {fetch["feed_id"] for fetch in self.fetches}
        self.folders = {
            feed_id: folder(self.delivered(feed_id)) for feed_id in feed_ids
        }

    def feed_ids(self, link_source):
        return [
            key
            for key, feed in self.feeds.items()
            if feed["link_source"] == link_source
        ]

    def delivered(self, feed_id, names=None):
        successful = [
            f
            for f in self.fetches
            if f["feed_id"] == feed_id and f["http_status"] == 200
        ]
        return [
            fetch
            for fetch in successful
            if names is None or fetch["file_name"] in names
        ]

    def urls(self, page):
        base_url = self.feeds[page["feed_id"]]["base_url"]
        return [
            base_url + re.sub(r"^\.+", "", href)
            for href in file_table_hrefs(page["html"])
        ]

    def linked_names(self, feed_id, years):
        if self.feeds[feed_id]["link_source"] == "list":
            urls = [row["url"] for row in self.lists if row["feed_id"] == feed_id]
        else:
            latest_pages = {
                p["source_year"]: p for p in self.pages if p["feed_id"] == feed_id
            }
            urls = [
                url
                for year in years
                if year in latest_pages
                for url in self.urls(latest_pages[year])
            ]
        return [url.rpartition("/")[2] for url in urls]

    def link_counts(self, feed_id, years):
        names = self.linked_names(feed_id, years)
        fetched_names = {fetch["file_name"] for fetch in self.delivered(feed_id)}
        return {
            "links": len(names),
            "files": sum(name in fetched_names for name in names),
        }

    def yearly_files(self):
        """Yield ``(feed_id, year, dataset, file_id, records)`` for each current yearly file."""
        for feed_id, files in self.folders.items():
            for path, (file_id, data) in files.items():
                if match := YEARLY_FILE_PATTERN.fullmatch(path):
                    yield feed_id, int(match[1]), match[2], file_id, records(data)

    def facts(self, build_fact, datasets):
        return [
            {**row, "feed_id": feed_id, "source_year": year}
            for feed_id, files in self.folders.items()
            for year in YEARS
            if has_all_files(files, [year], datasets)
            for row in build_fact(files, year)
        ]

    def checked_load(self, feed_id, years):
        counts = {
            **self.link_counts(feed_id, years),
            "berthing_rows": 0,
            "cargo_rows": 0,
        }
        files = folder(self.delivered(feed_id, self.linked_names(feed_id, years)))
        if has_all_files(files, years):
            counts["berthing_rows"] = sum(
                len(berthing_fact(files, year)) for year in years
            )
            counts["cargo_rows"] = sum(len(cargo_fact(files, year)) for year in years)
        checks = {
            "error_edata": counts["links"],
            "error_files": counts["files"],
            "missing_file": has_all_files(files, years),
            "fail_carga": counts["cargo_rows"],
            "fail_atracacao": counts["berthing_rows"],
        }
        outcome = next(
            (failure for failure, passed in checks.items() if not passed), "success"
        )
        return {"feed_id": feed_id, **counts, "outcome": outcome}

    def portal_load(self, feed_id):
        status = "loaded"
        for num_years, year in enumerate(YEARS, start=1):
            files = folder(
                self.delivered(feed_id, self.linked_names(feed_id, YEARS[:num_years]))
            )
            if status != "loaded":
                status = "skipped"
            elif not has_all_files(files, [year]):
                status = "missing_file"
            berthings = berthing_fact(files, year) if status == "loaded" else []
            cargo = cargo_fact(files, year) if status == "loaded" else []
            weights = [
                row["peso_liquido"] for row in cargo if row["peso_liquido"] is not None
            ]
            yield {
                "feed_id": feed_id,
                "source_year": year,
                "status": status,
                **self.link_counts(feed_id, [year]),
                "berthing_rows": len(berthings),
                "cargo_rows": len(cargo),
                "net_weight": sum(weights) if weights else None,
            }


def power_iteration(edge_weights, iterations=20, damping=0.85):
    nodes = {node for edge in edge_weights for node in edge}
    out_weights = Counter()
    for (source, _), weight in edge_weights.items():
        out_weights[source] += weight
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        contribs = dict.fromkeys(
            nodes, sum(scores[n] for n in nodes - set(out_weights)) / len(nodes)
        )
        for (source, target), weight in edge_weights.items():
            contribs[target] += scores[source] * weight / out_weights[source]
        scores = {
            node: (1 - damping) / len(nodes) + damping * contribs[node]
            for node in nodes
        }
    return scores
