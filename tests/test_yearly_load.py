"""Tests for yearly loads from plain text and archives, using a small hand-computed example."""

import random
from decimal import Decimal

import pytest

from quayside.plans.intake.files import LONG_RECORDS
from quayside.plans.loads.folder import checked_folder_load
from quayside.plans.loads.yearly import load_years
from quayside.plans.reports.berthings import report_from_store
from quayside.schemas import BERTHINGS, CARGO, ITEMS
from quayside.sinks.targets import PARQUET
from quayside.sources.layout import filter_loadable_records
from quayside.sources.tables import MalformedValueError
from quayside.sources.yearly_text import UnclosedQuoteError, FileParts, read_yearly_text
from quayside.years import YearRange
from tests import bruteforce, made_up
from tests.support import (
    list_data_files,
    get_final_plan,
    collect_rows,
    settings,
    make_zip,
)

CARGO_HEADER = (
    "IDCarga;IDAtracacao;CDMercadoria;Carga Geral Acondicionamento;VLPesoCargaBruta"
)
ITEM_HEADER = "IDCarga;CDMercadoriaConteinerizada;VLPesoCargaConteinerizada"

# Synthetic test data. The 2017 files reuse IDs and have a different column order.
FILES = {
    "2017Atracacao.txt": [
        "IDAtracacao;Mes;Ano;SGUF;Região Geográfica;Cais",
        "1;12;2017;CE;Nordeste;7",
    ],
    "2017TemposAtracacao.txt": ["IDAtracacao;TEsperaAtracacao;TAtracado", "1;5,0;5,0"],
    "2017Carga.txt": [CARGO_HEADER, "10;1;C001;Conteinerizada;2,5"],
    "2017Carga_Conteinerizada.txt": [ITEM_HEADER, "10;D400;2,0"],
    "2018Atracacao.txt": [
        "IDAtracacao;Ano;Mes;SGUF;Região Geográfica",
        "1;2018;1;CE;Nordeste",
        "2;2018;1;CE;Nordeste",
        "3;2018;1;BA;Nordeste",
        "4;2018;1;SP;Sudeste",
        "5;2018;2;SP;Sudeste",
        "6;2018;10;CE;Nordeste",
        "7;2018;10;;",
    ],
    "2018TemposAtracacao.txt": [
        "IDAtracacao;TEsperaAtracacao;TAtracado",
        *("1;1,5;10,0", "2;;20,0", "3;4,5;30,0", "4;6,0;40,0", "5;;8,25", "7;2,0;4,0"),
        "99;9,0;9,0",
    ],
    "2018Carga.txt": [
        CARGO_HEADER,
        "10;1;C001;Conteinerizada;30,5",
        "11;1;0901;Solta;12,25",
        "12;2;C001;Conteinerizada;4,0",
        "13;3;C002;Conteinerizada;9,0",
        "14;6;2601;;100,0",
        "15;98;2601;Solta;1,0",
    ],
    "2018Carga_Conteinerizada.txt": [
        ITEM_HEADER,
        *(
            "10;B200;10,5",
            "10;A100;5,25",
            "10;B200;4,25",
            "13;A100;3,0",
            "13;;",
            "14;Z900;7,0",
        ),
        "77;A100;1,0",
    ],
}
YEARS = YearRange(2017, 2018)


@pytest.fixture
def text_dir(tmp_path):
    input_dir = tmp_path / "text"
    input_dir.mkdir()
    for name, lines in FILES.items():
        (input_dir / name).write_text("\n".join(lines), encoding="utf-8")
    return input_dir


def read_loadable_records(spark, input_dir, dataset):
    file_parts = FileParts.open(spark, str(input_dir), YearRange(2018, 2018), [dataset])
    return filter_loadable_records(file_parts.sound().records(dataset))


def assert_worked_example(spark, output):
    cargo_df = spark.read.parquet(f"{output}/fato_carga")
    actual_df = cargo_df[
        "source_year", "idcarga", "mes", "cdmercadoria", "peso_liquido"
    ]
    assert sorted(actual_df.collect()) == [
        (2017, 10, "12", ["D400"], 2),
        (2018, 10, "1", ["B200", "A100", "B200"], 20),
        (2018, 11, "1", ["0901"], Decimal("12.25")),
        (2018, 12, "1", None, None),
        (2018, 13, "1", ["A100", None], None),
        (2018, 14, "10", ["2601"], 100),
    ]
    berthings_df = spark.read.parquet(f"{output}/fato_atracacao", mergeSchema=True)
    assert set(berthings_df["source_year", "cais"].collect()) == {
        (2017, "7"),
        (2018, None),
    }
    assert report_from_store(spark, output).collect() == [
        ("Ceará", 2, 1.5, 15.0, "1", 2018, 1),
        ("Nordeste", 3, 3.0, 20.0, "1", 2018, 2),
        ("Brasil", 4, 4.0, 25.0, "1", 2018, 3),
        ("Brasil", 1, None, 8.25, "2", 2018, 4),
        ("Brasil", 1, 2.0, 4.0, "10", 2018, 5),
    ]


def test_loads_multiple_years_in_one_run(spark, text_dir, output):
    assert sorted(load_years(spark, str(text_dir), output, YEARS).collect()) == [
        ("fato_atracacao", 2017, 1, 1, 5, 0, True),
        ("fato_atracacao", 2018, 6, 6, Decimal("112.25"), 0, True),
        ("fato_carga", 2017, 1, 1, 2, 0, True),
        ("fato_carga", 2018, 5, 5, Decimal("132.25"), 2, True),
    ]
    assert_worked_example(spark, output)


def test_loading_years_individually_is_idempotent(spark, text_dir, output):
    for year in (2018, 2017, 2018):
        load_years(spark, str(text_dir), output, YearRange(year, year))
    assert_worked_example(spark, output)


def test_loads_folder_of_archives(spark, tmp_path, output):
    downloads_dir = tmp_path / "downloads"
    downloads_dir.mkdir()
    for name, lines in FILES.items():
        archive_name = name.replace("_", "").replace(".txt", ".zip")
        (downloads_dir / archive_name).write_bytes(make_zip((name, "\r\n".join(lines))))
    result_df = checked_folder_load(spark, str(downloads_dir), output, YEARS, PARQUET)
    assert result_df["outcome", "row_count"].collect() == [
        ("success", n) for n in (1, 6, 1, 5)
    ]
    assert_worked_example(spark, output)


def test_missing_file_is_reported_before_any_write(spark, text_dir, output):
    with pytest.raises(FileNotFoundError, match="2019Carga.txt"):
        load_years(spark, str(text_dir), output, YearRange(2018, 2019))
    assert not list_data_files(output)


def test_header_only_year_fails_audit(spark, text_dir, output):
    (text_dir / "2017Carga.txt").write_text(CARGO_HEADER)
    audit_df = load_years(spark, str(text_dir), output, YearRange(2017, 2017))
    assert audit_df.where("NOT passed").collect() == [
        ("fato_carga", 2017, 0, 0, None, 0, False)
    ]


def test_year_republished_empty_clears_only_its_partition(spark, text_dir, output):
    load_years(spark, str(text_dir), output, YEARS)
    files_2017 = list_data_files(f"{output}/fato_carga/source_year=2017")
    (text_dir / "2018Carga.txt").write_text(CARGO_HEADER)
    audit_df = load_years(spark, str(text_dir), output, YearRange(2018, 2018))
    assert audit_df.where("NOT passed").collect() == [
        ("fato_carga", 2018, 0, 0, None, 0, False)
    ]
    assert spark.read.parquet(f"{output}/fato_carga").select(
        "source_year"
    ).collect() == [(2017,)]
    assert list_data_files(f"{output}/fato_carga/source_year=2017") == files_2017


def test_preserves_stray_quote_and_quarantines_record_with_extra_fields(
    spark, text_dir, output
):
    records = [f"{cargo_id};1;0901;Solta;1" for cargo_id in range(1000)]
    records[2] = '2;1;tubo 20";Solta;1'
    (text_dir / "2018Carga.txt").write_text(
        "\n".join([CARGO_HEADER, *records, "", "1;2;3;4;5;6"])
    )
    load_years(spark, str(text_dir), output, YearRange(2018, 2018))
    df = spark.read.parquet(f"{output}/fato_carga")
    assert (df.count(), df.where("idcarga = 2").first().cdmercadoria) == (
        1000,
        ['tubo 20"'],
    )
    quarantined_df = spark.read.parquet(f"{output}/{LONG_RECORDS}")[
        "path", "record_no", "record"
    ]
    assert quarantined_df.collect() == [("2018Carga.txt", 1001, "1;2;3;4;5;6")]
    with pytest.raises(
        Exception, match="record 1001 of 2018Carga.txt has too many fields"
    ):
        read_yearly_text(spark, str(text_dir), CARGO, YEARS).count()


@pytest.mark.parametrize(
    "record, error, message",
    [
        ('16;1;"never closed;Solta;1\n17;1;;;', UnclosedQuoteError, "2018Carga.txt"),
        (
            "16;1;;;2.418,7",
            MalformedValueError,
            "record 7 of 2018Carga.txt holds '2.418,7'",
        ),
    ],
)
def test_malformed_file_is_reported_before_any_write(
    spark, text_dir, output, record, error, message
):
    (text_dir / "2018Carga.txt").write_text(
        "\n".join([*FILES["2018Carga.txt"], record])
    )
    with pytest.raises(error, match=message):
        load_years(spark, str(text_dir), output, YEARS, strict=True)
    assert not list_data_files(output)


def test_single_line_records_are_parsed_without_shuffle(spark, text_dir):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_final_plan(read_yearly_text(spark, str(text_dir), CARGO, YEARS))
    assert "ShuffleQueryStage" not in plan and "parquet" not in plan


def test_parses_quoted_multiline_records_across_input_splits(spark, tmp_path):
    text = made_up.generate_yearly_text(random.Random(5), BERTHINGS, size=300)
    text = text.replace(b"long; " * 100, b"l\n\n")
    (tmp_path / "2018Atracacao.txt").write_bytes(text)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1500"}):
        df = read_loadable_records(spark, tmp_path, BERTHINGS)
    column_names = [field.name for field in BERTHINGS.fields]
    expected = bruteforce.lines({"2018Atracacao.txt": (0, text)}, 2018, BERTHINGS)
    ordered_rows = collect_rows(df.orderBy("seq").select(*column_names))
    assert ordered_rows == [
        {name: row[name] for name in column_names} for row in expected
    ]


def test_reads_part_files_in_name_order_with_per_file_headers(spark, tmp_path):
    parts_dir = tmp_path / "2018Carga_Conteinerizada.txt"
    parts_dir.mkdir()
    reordered_text = (
        "\nCDMercadoriaConteinerizada;IDCarga\n" + "c;1\n" * 50 + "x;1;long"
    )
    (parts_dir / "part-2").write_text(reordered_text)
    (parts_dir / "part-1").write_text(f"{ITEM_HEADER}\n1;b;2\n1;a\n")
    (parts_dir / "part-0").write_text("")
    df = read_loadable_records(spark, tmp_path, ITEMS).orderBy("seq")
    assert [row.cdmercadoriaconteinerizada for row in df.collect()] == ["b", "a"] + [
        "c"
    ] * 50
