"""Edge-case rows for every table. All data is synthetic, including the corrupt text and files."""

import random
from datetime import datetime, timedelta
from itertools import count

from quayside.schemas import DATASETS
from tests.support import make_zip

NUMBERS = [
    *(
        "12,25",
        ",5",
        "7,",
        "1.5",
        "2,5E-2",
        " 12,5 ",
        "+3",
        "-4,75",
        "0",
        "1,50",
        "1,5",
    ),
    *("0,00000000005", "-0,00000000005", "3,123456789049", "987654321012,0000000001"),
    *("2.418,7", "18,5 t", " ", "-", "1e30", "١٢", "1\n", "NA", "", None),
]
MONTHS = [
    "1",
    "2",
    "3",
    "03",
    "10",
    "12",
    "mar",
    "Mar",
    "DEZ",
    "13",
    "0",
    "007",
    " 3",
    "?",
]
MONTHS += ["", None]
STATES = ["CE", "CE", "ce", " CE", "BA", "PE", "SP", "P_", "P\\", " ", "N/A", None]
REGIONS = [
    "Nordeste",
    "Nordeste",
    "NORDESTE",
    " Nordeste",
    "Sudeste",
    "Norte",
    "null",
    None,
]
PACKAGING = ["Conteinerizada"] * 5 + [
    "conteinerizada",
    "Conteinerizada ",
    "Solta",
    "NA",
    None,
]
CODES = [
    "0101",
    "101",
    "0202",
    "0303",
    "0404",
    'a"b',
    "x,y",
    "é",
    "😀",
    "Ａ",
    "nan",
    None,
]
PLACES = ["Q1", "Q2", "Q3", "Q4", "Y1", "Y2", "q1", "", None]
REMARKS = [
    *(
        None,
        None,
        "",
        "plain",
        " padded ",
        "a;b",
        'say "hi"',
        "back\\slash\\",
        '\\"',
        '"',
    ),
    *("two\nlines", "gap\n\nbetween", "dos\r\nline", "\nleading", "#hash", "é é 😀"),
    "long; " * 7000,
]
BAD_DATES = [
    "31/02/2018 10:00:00",
    "2018-03-01 10:00:00",
    "1/3/2018 10:00:00",
    "01/03/2018",
    None,
]

# Timestamps at month and year boundaries, and in hours that daylight saving skips or repeats.
ANCHOR_DATES = [
    datetime(2017, 10, 15),
    datetime(2018, 2, 1),
    datetime(2018, 2, 17, 23),
    datetime(2018, 11, 4),
    datetime(2019, 2, 1),
    datetime(2020, 1, 1),
    datetime(2020, 2, 1),
]
HOURS = [0, 0, 0.5, 1, 24, 167, 168, 169, 719, 720, 721, 743, 744, 2000]


def _generate_row(rng, dataset_name):
    choice = rng.choice
    berthing_id = choice([None, 1, 1, *range(1, 45)])
    cargo_id = choice([None, 1, 1, *range(1, 70)])
    anchor = ANCHOR_DATES[(berthing_id or 0) % len(ANCHOR_DATES)]

    def random_timestamp():
        return anchor + timedelta(hours=choice(HOURS) * choice([1, 1, -1]))

    dates = [
        f"{value:%d/%m/%Y %H:%M:%S}"
        for value in sorted(random_timestamp() for _ in range(3))
    ]
    dates = [
        choice(BAD_DATES + dates) if rng.random() < 0.15 else text for text in dates
    ]
    values_by_dataset = {
        "Atracacao": [
            berthing_id,
            choice([2017, 2018, 2018, 2019, 2019, None]),
            choice(MONTHS),
            choice(STATES),
            choice(REGIONS),
            choice(PLACES),
            choice(["Cais", "cais", "Caiś", None]),
            choice(["B1", "B2", "B3", "V1", "NA", None]),
            choice(["V1", "V2", "V3", "B1", "", None]),
            choice(["Cabotagem", "Interior", None]),
            *dates,
            choice(REMARKS),
        ],
        "TemposAtracacao": [
            berthing_id,
            choice(NUMBERS),
            choice(NUMBERS),
            choice(REMARKS),
        ],
        "Carga": [
            cargo_id,
            berthing_id,
            choice(CODES),
            choice(PACKAGING),
            choice(NUMBERS),
            choice(PLACES),
            choice(PLACES),
            choice(["Embarque", "Desembarque", None]),
            choice(["Contêiner", "Carga Geral", None]),
        ],
        "Carga_Conteinerizada": [
            cargo_id,
            choice(CODES),
            choice(NUMBERS + NUMBERS[:15] * 4),
        ],
    }
    jitter = timedelta(microseconds=choice([0, 0, 0, 1]))
    return random_timestamp() + jitter, values_by_dataset[dataset_name]


def _generate_yearly_rows(rng, dataset, size):
    rows = []
    for _ in range(size):
        received_at, values = _generate_row(rng, dataset.name)
        row = dict(zip((field.name for field in dataset.fields), values))
        row.update(
            source_year=rng.choice([2016, 2017, 2018, 2018, 2019]),
            received_at=received_at,
        )
        rows += [row] * rng.choice([1, 1, 1, 1, 2])
    seq_numbers = rng.sample(range(10**6, 10**6 + 200_000), len(rows))
    return [{**row, "seq": seq} for row, seq in zip(rows, seq_numbers)]


def generate_yearly_text(rng, dataset, size=25):
    """Generate a yearly file with shuffled, missing and extra columns and ragged or blank lines."""

    def format_field(value):
        text = "" if value is None else str(value)
        needs_quotes = any(char in text for char in ';"\n') or rng.random() < 0.1
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    headers = [f.header for f in dataset.fields if f.required or rng.random() < 0.8]
    headers += rng.choice([[], [], ["Revisão"], ["Revisão", "Mes"], ["feed_id", "a.b"]])
    rng.shuffle(headers)
    lines = [";".join(map(format_field, headers))]
    for _ in range(size):
        values = dict(
            zip((f.header for f in dataset.fields), _generate_row(rng, dataset.name)[1])
        )
        for id_header in ("IDAtracacao", "IDCarga"):
            values[id_header] = rng.choice(
                [*range(1, 9), "07", "x7", "7,0", "9" * 20, None]
            )
        fields = [
            format_field(values.get(header, rng.choice(["r1", "02", "NA"])))
            for header in headers
        ]
        lines.append(
            ";".join(rng.choice([fields] * 8 + [fields[:-2], [*fields, ""], []]))
        )
    newline = rng.choice(["\n", "\r\n"])
    text = rng.choice(["", "﻿"]) + newline.join(lines) + rng.choice(["", newline])
    return text.encode().replace(b"plain", b"pl\xffain")


def make_download_page(hrefs):
    table_rows = "".join(
        map('<tr><td>file<td><span><A title="a > b" HREF="{}">get</a>'.format, hrefs)
    )
    return (
        '<p><a href="../home.html">home</a><div id="lista_arquivosea"><p>Files'
        f"<table><thead><tr><th><a href=?sort>name</a><tbody>{table_rows}"
        '<!-- <a href="../txt/old.zip"> --></tbody></table></div>'
        '<div id="other"><table><tbody><tr><td><a href="../txt/sample.zip">x</a></table></div>'
    )


def _generate_feed_files(rng, failure_mode):
    """Yield ``(year, file name, status, content)`` for each of a feed's fetches, in order."""
    for year in (2017, 2018, 2019):
        for dataset in DATASETS:
            path = f"{year}{dataset.name}.txt"
            archive = f"{year}{dataset.name}.zip"
            text = generate_yearly_text(
                rng, dataset, 0 if failure_mode == f"empty {dataset.name}" else 25
            )
            if failure_mode == "refused":
                yield year, archive, 404, b"<html>not found</html>"
            elif (
                failure_mode == f"cut {year}" and dataset.name == "Carga_Conteinerizada"
            ):
                yield year, archive, 200, make_zip((path, text))[:-30]
            elif failure_mode == "linked late" and path == "2017Carga.txt":
                yield 2019, archive, 200, make_zip((path, text))
            elif rng.random() < 0.3:
                yield year, path, 200, text
            else:
                stale_text = generate_yearly_text(rng, dataset, 3)
                yield year, archive, 200, make_zip((path, stale_text))
                extras = [("old/", b""), (f"old/{path}", stale_text)]
                extras += [("../up.txt", b"a\n"), ("nil", b"")]
                yield year, f"{archive}?v=2", 200, make_zip(
                    (path, stale_text), *extras, (path, text)
                )
                yield year, archive, rng.choice([200, 503]), rng.choice(
                    [None, b"", b"busy"]
                )
    if failure_mode is None:
        yield 2019, "2020Carga.txt", 200, None
        yield 2019, "2019Extra.ZIP", 200, make_zip(("2019Carga.txt", b"never opened"))
        yield None, "unlinked.zip", 200, make_zip(
            ("2019Carga.txt", generate_yearly_text(rng, DATASETS[2]))
        )


def _generate_feeds(rng):
    failure_modes = [None, "no links", "refused", "cut 2018", "cut 2019", "linked late"]
    failure_modes += ["empty Carga", "empty TemposAtracacao"]
    tables = {
        name: [] for name in ("feeds", "link_lists", "portal_pages", "landing_files")
    }
    ids = count(10**6, 5000)
    for link_source in ("portal", "list"):
        for failure_mode in failure_modes:
            feed = {"feed_id": next(ids), "base_url": "https://odd.example/ea"}
            tables["feeds"].append({**feed, "link_source": link_source})
            files = list(_generate_feed_files(rng, failure_mode))
            for _, name, status, content in files:
                fetch = {"file_id": next(ids), "file_name": name, "http_status": status}
                fetch.update(fetched_at=rng.choice(ANCHOR_DATES), content=content)
                tables["landing_files"].append({**feed, **fetch})
            for year in (2017, 2018, 2019):
                hrefs = [
                    f"../txt/{name}"
                    for link_year, name, _, _ in files
                    if link_year == year
                ]
                pages = [
                    make_download_page(hrefs[1:] + ["", "/gone/"]),
                    "<h1>Maintenance</h1>",
                ]
                pages.append(
                    None if failure_mode == "no links" else make_download_page(hrefs)
                )
                for html in pages:
                    page = {
                        "page_id": next(ids),
                        "source_year": year,
                        "captured_at": ANCHOR_DATES[0],
                    }
                    tables["portal_pages"].append({**feed, **page, "html": html})
                if failure_mode != "no links":
                    tables["link_lists"] += [
                        {**feed, "url": url} for url in [*hrefs, "a/", "bare"]
                    ]
    return tables


PAGES = [
    None,
    "",
    '<A HREF=\'../../a\'>x<a href=b/c>y<a\nhref = " d "><a href=""><a href><a name=top>',
    '<a title="href=no" data-href="no" href="?a=1&amp;b=&#233;&eacute;" href="second">',
    '<!-- <a href="no"> --><script>"<a href=\'no\'>"</script>'
    "<STYLE><a href=no></style><a href=yes>",
    '<img alt="<a href=no>"><abbr href=no><area href=no>'
    '1 < 2 <a href="it\'s"/><a hreflang=pt href=x>',
    "<p>" + "filler " * 20_000 + '<a href="last">',
]

SCOPES = [
    ("Ceará", "C_", None),
    ("Barra", "P\\", None),
    ("Vazio", "", None),
    ("Segunda letra", "_e", "%"),
    ("Nordeste", None, "%nordeste"),
]


def make_edge_case_rows(seed=7):
    """Return the edge-case rows to add to each table, keyed by table name."""
    rng = random.Random(seed)
    sizes = (250, 250, 400, 900)
    return {
        **{
            d.table: _generate_yearly_rows(rng, d, size)
            for d, size in zip(DATASETS, sizes)
        },
        **_generate_feeds(rng),
        "pages": [
            {"page_id": 10**6 + index, "html": html} for index, html in enumerate(PAGES)
        ],
        "report_scopes": [
            dict(zip(("localizacao", "sguf_like", "regiao_like"), scope))
            for scope in SCOPES
        ],
    }
