"""Tests comparing the download folder load with a file-by-file plain Python reference."""

import csv
import io
import json
import re
from collections import defaultdict

import pytest

from quayside.plans.intake.fetches import UNREADABLE_ARCHIVES
from quayside.plans.intake.files import LONG_RECORDS, MISSING_FILES, UNCLOSED_FILES
from quayside.plans.loads.folder import checked_folder_load
from quayside.schemas import DATASETS, TEXT
from quayside.years import YearRange
from tests import bruteforce
from tests.support import list_data_files, read_rows, make_zip
from tests.test_yearly_load import FILES, YEARS

TYPES_BY_HEADER = {
    field.header: field.type for dataset in DATASETS for field in dataset.fields
}
NET_WEIGHT_HEADER = "Peso líquido da carga"


def write_files(folder, files):
    folder.mkdir()
    for name, content in files.items():
        (folder / name).write_bytes(content)
    return str(folder)


def read_file_parts(files, year, dataset):
    """Read all parts of a yearly file as typed records, using the union of their headers."""
    rows, headers = [], {}
    for name in sorted(files):
        if re.fullmatch(rf"{year}{dataset.name}(_\d{{4}})?\.txt", name):
            buffer = io.StringIO(files[name].decode("utf-8-sig", "replace"), newline="")
            header, *records = filter(None, csv.reader(buffer, delimiter=";"))
            headers |= dict.fromkeys(header)
            rows += [
                dict(list(zip(header, r))[::-1])
                for r in records
                if len(r) <= len(header)
            ]
    return [
        {h: bruteforce.value(row.get(h), TYPES_BY_HEADER.get(h, TEXT)) for h in headers}
        for row in rows
    ]


def group_by_id(rows, id_column):
    groups = defaultdict(list)
    for row in rows:
        groups[row[id_column]].append(row)
    return groups | {None: []}


def join_on_berthing_id(left, right):
    right_by_id = group_by_id(right, "IDAtracacao")
    for left_row in left:
        for right_row in right_by_id[left_row["IDAtracacao"]]:
            shared_columns = left_row.keys() & right_row.keys() - {"IDAtracacao"}
            sides = (("_x", left_row), ("_y", right_row))
            yield {
                h + suffix * (h in shared_columns): v
                for suffix, row in sides
                for h, v in row.items()
            }


def reference_facts(files, year):
    berthings, durations, cargo, items = (
        read_file_parts(files, year, d) for d in DATASETS
    )
    periods = [{h: row[h] for h in ("IDAtracacao", "Mes", "Ano")} for row in berthings]
    items, cargo = group_by_id(items, "IDCarga"), list(
        join_on_berthing_id(cargo, periods)
    )
    for row in cargo:
        row[NET_WEIGHT_HEADER] = row["VLPesoCargaBruta"]
        if row["Carga Geral Acondicionamento"] == "Conteinerizada":
            weights = [
                item["VLPesoCargaConteinerizada"] for item in items[row["IDCarga"]]
            ]
            row[NET_WEIGHT_HEADER] = (
                sum(weights) if weights and None not in weights else None
            )
    yield "fato_atracacao", list(join_on_berthing_id(berthings, durations)), "TAtracado"
    yield "fato_carga", cargo, NET_WEIGHT_HEADER


def test_sample_folder_load_matches_python_reference(
    spark, sample_dir, tmp_path, output
):
    sorted_rows = sorted(
        read_rows(sample_dir, "download_folder"), key=lambda row: row["file_id"]
    )
    downloads = {row["file_name"]: row["content"] for row in sorted_rows}
    files = {}
    for name in sorted(downloads, key=lambda name: (".zip" in name, name)):
        fetch = {"http_status": 200, "file_name": name, "content": downloads[name]}
        files.update(bruteforce.extract_members(fetch) or [])
    expected = []
    for year in bruteforce.YEARS:
        for name, rows, measure in reference_facts(files, year):
            total = sum(row[measure] or 0 for row in rows)
            headers = sorted(
                {h for row in rows for h, value in row.items() if value is not None}
            )
            expected.append((name, year, "success", len(rows), total, headers))

    summary_df = checked_folder_load(
        spark, write_files(tmp_path / "downloads", downloads), output
    )
    assert sorted(summary_df.collect()) == sorted(expected)
    for table in (LONG_RECORDS, UNREADABLE_ARCHIVES):
        assert not spark.read.parquet(f"{output}/{table}").isEmpty()
    assert spark.read.parquet(f"{output}/audit").where("passed").count() == 5


def test_appends_each_year_with_its_own_headers(spark, tmp_path, output):
    files = {name: "\n".join(lines).encode() for name, lines in FILES.items()}
    files["2017TemposAtracacao.txt"] = b"IDAtracacao;TAtracado;Cais\n1;5;x"
    files["a.zip"] = make_zip(
        ("2018Atracacao_0007.txt", "IDAtracacao\n99\n99"), ("../out.txt", "x")
    )
    files["b.zip"] = make_zip(
        ("2018Atracacao_0007.txt", 'Cais;IDAtracacao;Cais;N.º\n20";99;no;"a"b')
    )
    files["2018Atracacao_0007.txt"] = b'replaced;"and never closed'
    download_dir = write_files(tmp_path / "downloads", files)
    checked_folder_load(spark, download_dir, output, YearRange(2017, 2017))
    first_run_files = list_data_files(output)
    assert (
        checked_folder_load(spark, download_dir, output, YEARS).first().row_count == 1
    )
    assert first_run_files.items() < list_data_files(output).items()

    def read_output_rows(table):
        texts = (
            path.read_text("utf-8") for path in list_data_files(f"{output}/{table}.csv")
        )
        return [row for text in texts for row in csv.DictReader(io.StringIO(text))]

    berthings = read_output_rows("fato_atracacao")
    assert [(r["Cais_x"], r["Cais_y"]) for r in berthings if r["Ano"] == "2017"] == [
        ("7", "x")
    ] * 2
    assert [(r["Cais"], r["N.º"]) for r in berthings if r["IDAtracacao"] == "99"] == [
        ('20"', "ab")
    ]
    codes = [
        json.loads(row["CDMercadoria"] or "null")
        for row in read_output_rows("fato_carga")
    ]
    assert ["B200", "A100", "B200"] in codes
    assert not list(tmp_path.rglob("out.txt"))


@pytest.mark.parametrize(
    "content, outcome, table",
    [
        (None, "missing_file", MISSING_FILES),
        (b'IDCarga\n"open\n1', "bad_file", UNCLOSED_FILES),
    ],
)
def test_failed_check_reports_file_and_writes_no_fact_tables(
    spark, tmp_path, output, content, outcome, table
):
    files = {name: "\n".join(lines).encode() for name, lines in FILES.items()}
    files["2018Carga.zip"] = make_zip(("2018Carga.txt", content)) if content else b""
    del files["2018Carga.txt"]
    summary_df = checked_folder_load(
        spark, write_files(tmp_path / "downloads", files), output, YEARS
    )
    assert [row[2:] for row in summary_df.collect()] == [(outcome, 0, None, [])] * 4
    assert spark.read.parquet(f"{output}/{table}").first().path == "2018Carga.txt"
    assert not list(tmp_path.glob("output/fato_*"))


def test_empty_download_folder_fails_file_check(spark, tmp_path):
    assert checked_folder_load(spark, str(tmp_path)).first().outcome == "error_files"
