"""Boundary tests for each job, with hand-computed expected results. All rows are synthetic."""

from datetime import date, datetime
from decimal import Decimal

from quayside.catalog import JOBS
from quayside.plans.reports.scopes import Scope
from tests.support import write_tables


def run(spark, folder, job_name, options=None, **tables):
    return sorted(
        JOBS[job_name](spark, write_tables(folder, **tables), **options or {}).collect()
    )


def calls(columns, *rows, **common_fields):
    return [
        {"idatracacao": berthing_id, **dict(zip(columns.split(), row)), **common_fields}
        for berthing_id, row in enumerate(rows)
    ]


def timestamp_at(hour):
    return f"01/03/2018 {hour:02}:00:00"


def test_history_adds_version_when_value_changes_or_reverts(spark, tmp_path):
    updates = [(1, "1,5"), (2, "1,50"), (3, "9"), (3, "2"), (4, "1,5")]
    durations = [
        {"idatracacao": 1, "tatracado": hours, "received_at": datetime(2018, 1, day)}
        for day, hours in updates
    ]
    versions = run(spark, tmp_path, "duration_history", tempos_atracacao=durations)
    actual = [
        (v.tatracado, v.valid_from.day, v.valid_to and v.valid_to.day) for v in versions
    ]
    assert actual == [(1.5, 1, 3), (2, 3, 4), (1.5, 4, None)]


def test_occupancy_splits_stays_by_month_and_counts_overlaps_once(spark, tmp_path):
    stays = [
        ("28/02/2018 22:00:00", timestamp_at(1)),
        ("28/02/2018 23:00:00", timestamp_at(0)),
        (timestamp_at(5), timestamp_at(5)),
    ]
    berthings = calls("data_atracacao data_desatracacao", *stays, cdberco="B")
    assert run(spark, tmp_path, "berth_occupancy", atracacao=berthings) == [
        ("B", date(2018, 2, 1), 2, 7200, 10800, 2 / (28 * 24)),
        ("B", date(2018, 3, 1), 1, 3600, 3600, 1 / (31 * 24)),
    ]


def test_adjacent_wait_intervals_do_not_overlap(spark, tmp_path):
    waits = [
        (timestamp_at(start), timestamp_at(end))
        for start, end in ((0, 2), (2, 6), (3, 4), (4, 5), (9, 9))
    ]
    berthings = calls("data_chegada data_atracacao", *waits, cdporto="P")
    assert run(spark, tmp_path, "port_queue_peaks", atracacao=berthings) == [
        ("P", 4, 2, datetime(2018, 3, 1, 3), 6 * 3600, 8 / 6)
    ]


def test_vessel_legs_allow_zero_duration_and_break_ties_by_seq(spark, tmp_path):
    visits = [
        ("A", None, timestamp_at(1), timestamp_at(2)),
        ("B", timestamp_at(2), timestamp_at(3), timestamp_at(9)),
        ("B", timestamp_at(3), timestamp_at(3), None),
    ]
    columns = "cdporto data_chegada data_atracacao data_desatracacao"
    berthings = calls(columns, *visits, embarcacao="V")
    assert run(spark, tmp_path, "vessel_legs", atracacao=berthings) == [
        ("A", "B", 1, 1, 1, 0.0),
        ("B", "B", 1, 1, 0, None),
    ]


def test_outliers_must_exceed_iqr_fence_in_groups_of_at_least_eight(spark, tmp_path):
    waits = [
        ("P", hours) for hours in ("1", "2", "3", "4", "5", "6", "18", "18,1", "-1")
    ]
    waits += [("Q", hours) for hours in ("1",) * 6 + ("900",)]
    rows = calls("cdporto tesperaatracacao", *waits)
    actual = run(
        spark, tmp_path, "waiting_outliers", atracacao=rows, tempos_atracacao=rows
    )
    assert actual == [(8, 8, "P", None, Decimal("18.1"), 2, 6)]


def test_row_received_at_cutoff_restates_report(spark, tmp_path):
    before = datetime(2019, 12, 31, 23, 59, 59, 999999)
    cutoff = datetime(2020, 1, 1)
    filings = [
        ("1", "2", before),
        ("1", "4", cutoff),
        ("2", "1", before),
        ("3", "7", cutoff),
    ]
    rows = calls("mes tesperaatracacao received_at", *filings, ano=2018)
    assert run(
        spark, tmp_path, "report_restatement", atracacao=rows, tempos_atracacao=rows
    ) == [
        ("Brasil", 2018, "1", 1, 2, 2.0, 3.0, None, None),
        ("Brasil", 2018, "3", 0, 1, None, 7.0, None, None),
    ]


def test_duration_check_has_ninety_second_tolerance(spark, tmp_path):
    stays = [
        (timestamp_at(1), timestamp_at(2), "1,025"),
        (timestamp_at(1), timestamp_at(2), "1,0251"),
        (timestamp_at(2), timestamp_at(1), "-1"),
    ]
    rows = calls(
        "data_atracacao data_desatracacao tatracado",
        *stays,
        (timestamp_at(2), timestamp_at(1), None),
    )
    actual = run(
        spark, tmp_path, "duration_check", atracacao=rows, tempos_atracacao=rows
    )
    problems = [(row.berthing_seq, row.problem) for row in actual]
    assert problems == [(2, "mismatch"), (3, "negative"), (4, "dates_reversed")]


def test_container_net_weight_may_equal_gross_weight(spark, tmp_path):
    packaging = {"carga_geral_acondicionamento": "Conteinerizada"}
    cargo = [{"idcarga": n, "vlpesocargabruta": "5", **packaging} for n in range(1, 5)]
    cargo += [{"idcarga": 1, **packaging}, {"idcarga": 1}]
    weights = [(1, "2,5"), (1, "2,5"), (2, "5,0000000001"), (3, "9"), (3, "NA")]
    items = [
        {"idcarga": n, "vlpesocargaconteinerizada": weight} for n, weight in weights
    ]
    actual = run(
        spark,
        tmp_path,
        "container_weight_check",
        carga=cargo,
        carga_conteinerizada=items,
    )
    assert {row.cargo_seq: row.problem for row in actual} == {
        2: "net_over_gross",
        3: "item_weight_missing",
        4: "no_items",
        5: "gross_missing",
        6: "items_ignored",
    }


def test_rows_with_duplicate_keys_are_compared_by_raw_text(spark, tmp_path):
    rows = [
        (1, 2018, "1,5"),
        (1, 2018, "1,50"),
        (2, 2018, None),
        (2, 2018, None),
        (2, 2019, "1"),
    ]
    durations = calls("idatracacao source_year tatracado", *rows, (3, 2018, "1"))
    actual = run(spark, tmp_path, "repeated_key_audit", tempos_atracacao=durations)
    assert [row[1:] for row in actual] == [
        (2018, 1, 2, 2, 0, "conflict"),
        (2018, 2, 2, 1, 1, "copy"),
        (2019, 2, 1, 1, 1, "reused"),
    ]


def test_join_loss_audit_counts_each_row_once(spark, tmp_path):
    berthings = [{"idatracacao": berthing_id} for berthing_id in (None, 1, 2, 3, 3)]
    durations = [{"idatracacao": berthing_id} for berthing_id in (None, 2, 3, 3)]
    durations += [{"idatracacao": 1, "source_year": 2019}]
    actual = run(
        spark,
        tmp_path,
        "join_loss_audit",
        atracacao=berthings,
        tempos_atracacao=durations,
    )
    assert actual == [
        ("berthing_times", 2018, 5, 1, 1, 1, 2, 5),
        ("times_berthing", 2018, 4, 1, 0, 1, 2, 5),
        ("times_berthing", 2019, 1, 0, 1, 0, 0, 0),
    ]


def test_profile_separates_nulls_from_missing_tokens_and_counts_code_points(
    spark, tmp_path
):
    berthings = [
        {"mes": text} for text in (None, "", "#N/A N/A", "mar", "Mar", "mar", "😀" * 4)
    ]
    profile = run(spark, tmp_path, "column_profile", atracacao=berthings)
    assert [row[3:] for row in profile if row.column_name == "mes"] == [(7, 1, 2, 3, 4)]


def test_region_ties_are_broken_alphabetically(spark, tmp_path):
    locations = [
        ("CE", "Sul"),
        (" ce", "norte "),
        ("CE", None),
        ("CE", "NA"),
        ("BA", None),
    ]
    data_dir = write_tables(
        tmp_path, atracacao=calls("sguf regiao_geografica", *locations)
    )
    assert set(JOBS["geography_conflicts"](spark, data_dir).collect()) == {
        ("CE", "SUL", "NORTE", 1, 0.25),
        ("CE", None, "NORTE", 2, 0.5),
    }


def test_late_filing_seven_day_threshold_is_inclusive(spark, tmp_path):
    week_later = datetime(2018, 3, 8)
    filings = [
        (timestamp_at(0), week_later),
        (timestamp_at(0), week_later.replace(microsecond=1)),
        (None, week_later),
    ]
    berthings = calls("data_desatracacao received_at", *filings, ano=2017, mes="mar")
    profile = run(spark, tmp_path, "late_filing_profile", atracacao=berthings)
    assert profile == [(2017, 3, 3, 3, 1, 1, 2, 2)]


def test_report_union_deduplicates_identical_branches(spark, tmp_path):
    rows = calls("mes", ("1",), ano=2018)
    options = {"scopes": [Scope("Brasil")] * 2}
    report = run(
        spark,
        tmp_path,
        "report_by_union",
        options,
        atracacao=rows,
        tempos_atracacao=rows,
    )
    assert [row[:2] for row in report] == [("Brasil", 1)]


def test_empty_fact_table_is_not_written(spark, tmp_path):
    rows = calls("mes", ("1",))
    assert run(
        spark, tmp_path, "stored_fact_flags", atracacao=rows, tempos_atracacao=rows
    ) == [
        ("fato_atracacao", 1, True),
        ("fato_carga", 0, False),
    ]
