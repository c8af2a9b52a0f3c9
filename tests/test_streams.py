"""Tests for streaming jobs across batches: restarts, replays, arrival order and state expiry."""

from datetime import datetime, timedelta
from pathlib import Path
from types import SimpleNamespace
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from quayside.schemas import BERTHINGS
from quayside.sources.tables import read_typed
from quayside.streaming.backfill import backfill
from quayside.streaming.berthings import (
    BerthingFactStream,
    MonthlyReportStream,
    stream_monthly_report,
)
from quayside.streaming.cargo import CargoDedupStream, CargoFactStream
from quayside.streaming.job import BucketTable
from quayside.streaming.landing import LandingIngestionStream, stream_landing_intake
from quayside.streaming.live import run_stream
from quayside.streaming.monitoring import DailyActivityStream, OverdueDurationsStream
from tests import bruteforce
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    list_data_files,
    settings,
    count_shuffled_rows,
    write_tables,
    make_zip,
)


def day(offset):
    return datetime(2018, 3, 1) + timedelta(days=offset)


def write_to_inbox(job, **tables):
    for name, rows in tables.items():
        table_dir = Path(job.inbox, name)
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(make_arrow_table(name, rows), table_dir / f"{uuid4()}.parquet")


def write_and_process(job, **tables):
    write_to_inbox(job, **tables)
    return job.catch_up()


def replay_batch(job, batch_id):
    """Replay a batch, simulating a crash between the output write and the checkpoint commit."""
    for commit_file in Path(job.progress, "commits").iterdir():
        if commit_file.name.lstrip(".").split(".")[0] == str(batch_id):
            commit_file.unlink()
    assert job.catch_up() == [batch_id]


@pytest.fixture
def berthings(spark, tmp_path):
    rows = [{"idatracacao": 1, "ano": 2018, "mes": "3", "sguf": "BA"}]
    return read_typed(
        spark, write_tables(tmp_path / "fixed", atracacao=rows), BERTHINGS
    )


def test_join_evicts_state_for_rows_that_can_no_longer_match(spark, output):
    def make_rows(*received_days):
        return [
            {"seq": n, "idatracacao": 1, "received_at": day(n)} for n in received_days
        ]

    job = BerthingFactStream(spark, output)
    write_and_process(job, atracacao=make_rows(0, 1), tempos_atracacao=make_rows(2))
    write_and_process(
        job, atracacao=make_rows(200), tempos_atracacao=make_rows(31, 300)
    )
    write_to_inbox(job, atracacao=[])
    with settings(
        spark, {"spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "true"}
    ):
        query = job.start(availableNow=True)
    query.awaitTermination()
    assert sorted(job.result()["berthing_seq", "times_seq"].collect()) == [
        (0, 2),
        (1, 2),
        (1, 31),
    ]
    state_metrics = query.lastProgress.stateOperators[0]
    assert state_metrics.numRowsRemoved >= 4
    assert state_metrics.numRowsTotal <= 3


@pytest.mark.parametrize("delay_days, pairs, late", [(1, 1, 2), (5, 2, 0)])
def test_out_of_order_rows_are_joined_or_recorded_as_late(
    spark, output, delay_days, pairs, late
):
    def make_join_inputs(berthing_id, received_day):
        rows = [
            {
                "seq": berthing_id,
                "idatracacao": berthing_id,
                "received_at": day(received_day),
            }
        ]
        return {"atracacao": rows, "tempos_atracacao": rows}

    job = BerthingFactStream(spark, output, delay_days=delay_days)
    for tables in (make_join_inputs(1, 10), {"atracacao": []}, make_join_inputs(2, 6)):
        write_and_process(job, **tables)
    assert (job.result().count(), job.late.read().where("seq = 2").count()) == (
        pairs,
        late,
    )


def test_live_report_covers_same_years_as_backfill(spark, tmp_path, output):
    years = [(2017, 2017), (2018, 2018), (2020, 2019)]
    rows = [
        {"idatracacao": 1, "source_year": file_year, "ano": year}
        for file_year, year in years
    ]
    data_dir = write_tables(tmp_path / "history", atracacao=rows, tempos_atracacao=rows)
    stream_monthly_report(spark, data_dir, output, periods=1)
    write_to_inbox(SimpleNamespace(inbox=f"{output}/inbox"), tempos_atracacao=rows)
    report_df = run_stream(spark, output, "monthly_report", data_dir=data_dir)
    assert report_df["ano", "numero_atracacoes"].collect() == [(2018, 2)]


def test_report_is_written_after_each_batch(spark, berthings, output):
    job = MonthlyReportStream(spark, output, berthings)
    write_and_process(
        job, tempos_atracacao=[{"idatracacao": 1, "tesperaatracacao": "1"}]
    )
    assert job.result().collect() == [("Brasil", 1, 1.0, None, "3", 2018)]
    write_and_process(
        job,
        tempos_atracacao=[
            {"idatracacao": 1, "tesperaatracacao": "2", "tatracado": "5"}
        ],
    )
    replay_batch(job, 1)
    assert job.result().collect() == [("Brasil", 2, 1.5, 5.0, "3", 2018)]


def test_deduplicates_across_restarts_and_replays(spark, output):
    write_and_process(
        CargoDedupStream(spark, output), carga=[{"idcarga": 1}, {"idcarga": 1}, {}]
    )
    job = CargoDedupStream(spark, output)
    write_and_process(
        job, carga=[{"idcarga": 1, "received_at": day(900)}, {"idcarga": 2}, {}]
    )
    replay_batch(job, 1)
    assert job.result().orderBy("idcarga").select("idcarga").collect() == [
        (None,),
        (1,),
        (2,),
    ]


def test_items_update_cargo_record_regardless_of_arrival_order(
    spark, berthings, output
):
    def make_item_rows(seq, weight):
        commodity = {"cdmercadoriaconteinerizada": f"c{seq}"}
        return [
            {"seq": seq, "idcarga": 5, **commodity, "vlpesocargaconteinerizada": weight}
        ]

    record = {
        "idcarga": 5,
        "idatracacao": 1,
        "carga_geral_acondicionamento": "Conteinerizada",
    }
    job = CargoFactStream(spark, output, berthings)
    write_and_process(job, carga_conteinerizada=make_item_rows(9, "1"))
    assert job.result().isEmpty()
    write_and_process(job, carga=[record])
    assert job.result()["cdmercadoria", "peso_liquido"].collect() == [(["c9"], 1)]
    write_and_process(job, carga_conteinerizada=make_item_rows(2, "3"))
    replay_batch(job, 2)
    assert job.result()["cdmercadoria", "peso_liquido"].collect() == [(["c2", "c9"], 4)]
    assert spark.read.parquet(f"{output}/fato_carga").count() == 1

    files_before = list_data_files(f"{output}/fato_carga") | list_data_files(
        f"{output}/lines"
    )
    write_and_process(job, carga=[record | {"seq": 2, "idcarga": 10**6}])
    assert files_before.items() < list_data_files(output).items()
    assert spark.read.parquet(f"{output}/fato_carga").count() == 2


def test_late_item_does_not_rewrite_other_records_until_compaction(
    spark, berthings, output, monkeypatch
):
    def make_item_rows(seq):
        return [{"seq": seq, "idcarga": 5, "cdmercadoriaconteinerizada": f"c{seq}"}]

    def get_codes_and_row_count():
        return (
            dict(job.result()["idcarga", "cdmercadoria"].collect()),
            job.result().count(),
        )

    record = {"idatracacao": 1, "carga_geral_acondicionamento": "Conteinerizada"}
    codes_by_id = dict.fromkeys([None, *range(999)])
    job = CargoFactStream(spark, output, berthings)
    write_and_process(
        job, carga=[record | {"idcarga": cargo_id} for cargo_id in codes_by_id]
    )
    files_before = list_data_files(f"{output}/lines")
    write_to_inbox(job, carga_conteinerizada=make_item_rows(1))
    assert count_shuffled_rows(spark, job.catch_up) < 1100
    assert files_before.items() < list_data_files(f"{output}/lines").items()
    assert get_codes_and_row_count() == (codes_by_id | {5: ["c1"]}, 1000)

    monkeypatch.setattr("quayside.streaming.cargo.COMPACT_EVERY", 3)
    write_and_process(job, carga_conteinerizada=make_item_rows(2))
    assert [
        len(list_data_files(f"{output}/{name}")) for name in ("lines", "fato_carga")
    ] == [1, 1]
    assert get_codes_and_row_count() == (codes_by_id | {5: ["c1", "c2"]}, 1000)


def test_append_does_not_commit_orphaned_files_from_crashed_write(spark, output):
    df = spark.createDataFrame([(1, 2018)], "id bigint, source_year int")
    # Simulate task output left by an application that crashed before the job commit.
    orphaned_dir = (
        f"{output}/_temporary/0/task_1_0001_m_000000/source_year=2018/bucket=0"
    )
    df.select("id").write.parquet(orphaned_dir)
    table = BucketTable(spark, output, df.schema, col("id"), run=10)
    table.append(df)
    assert table.read().collect() == [(1, 2018)]


def test_alert_is_raised_once_and_only_after_deadline(spark, output):
    def make_row(berthing_id, received_day):
        return {
            "seq": berthing_id,
            "idatracacao": berthing_id,
            "received_at": day(received_day),
        }

    def get_alerted_seqs():
        return sorted(row.berthing_seq for row in job.result().collect())

    job = OverdueDurationsStream(spark, output)
    write_and_process(job, tempos_atracacao=[make_row(1, -400)])
    write_and_process(
        job, atracacao=[make_row(1, 0), make_row(2, 0), make_row(3, 0), make_row(4, 7)]
    )
    assert get_alerted_seqs() == []
    write_and_process(job, tempos_atracacao=[make_row(2, 7), make_row(3, 8)])
    replay_batch(job, 2)
    assert get_alerted_seqs() == [3]
    job.close(last_batch=2)
    assert get_alerted_seqs() == [3, 4]
    write_and_process(job, atracacao=[make_row(5, 9), make_row(6, 99)])
    assert get_alerted_seqs() == [3, 4, 5]


def test_closed_daily_window_records_late_rows_and_evicts_vessel_state(spark, output):
    def make_berthing(vessel, received_day):
        base_row = {"cdporto": "P1", "data_atracacao": "01/03/2018 10:00:00"}
        return {**base_row, "embarcacao": vessel, "received_at": day(received_day)}

    job = DailyActivityStream(spark, output)
    write_and_process(job, atracacao=[make_berthing("A", 1), make_berthing(None, 2)])
    write_and_process(
        job,
        atracacao=[
            make_berthing("A", 20),
            make_berthing("B", 30.9),
            make_berthing("C", 31),
        ],
    )
    replay_batch(job, 1)
    assert job.result().collect() == [("P1", day(0).date(), 4, 2, 1)]
    assert job.late.read().select("embarcacao").collect() == [("C",)]
    assert job.seen.read_batch(1).isEmpty()


def test_keeps_latest_file_version_even_if_it_arrives_first(spark, output):
    def make_download(file_id, content):
        metadata = {"feed_id": 1, "file_name": "a.zip", "http_status": 200}
        return {**metadata, "file_id": file_id, "content": content}

    job = LandingIngestionStream(spark, output)
    write_and_process(
        job,
        landing_files=[
            make_download(5, make_zip(("2018Carga.txt", "IDCarga;Nota\n7;x\n8;y;z")))
        ],
    )
    older_archive = make_zip(("2018Carga.txt", "IDCarga\n1\n2"))
    write_and_process(
        job, landing_files=[make_download(4, older_archive), make_download(6, b"")]
    )
    replay_batch(job, 1)
    assert job.result().collect() == [(1, 2018, "Carga", 5, 1, 1)]
    staged_df = spark.read.parquet(f"{output}/staged/carga")["idcarga", "other_columns"]
    assert staged_df.collect() == [(7, '[{"header":"Nota","value":"x"}]')]
    assert job.unreadable.read().select("file_id").collect() == [(6,)]

    write_and_process(
        job, landing_files=[make_download(7, make_zip(("2018Carga.txt", "IDCarga")))]
    )
    assert job.result().collect() == [(1, 2018, "Carga", 7, 0, 0)]
    assert spark.read.parquet(f"{output}/staged/carga").isEmpty()


def test_landing_intake_counts_records_in_each_current_file(spark, odd_dir, site):
    expected = []
    for feed_id, year, dataset, file_id, records in site.yearly_files():
        header_width, *row_widths = [
            len(bruteforce.fields(record)) for record in records
        ] or [0]
        rejected_count = sum(width > header_width for width in row_widths)
        metadata = {
            "feed_id": feed_id,
            "source_year": year,
            "dataset": dataset,
            "file_id": file_id,
        }
        counts = {
            "staged_rows": len(row_widths) - rejected_count,
            "rejected_rows": rejected_count,
        }
        expected.append(metadata | counts)
    assert_same_rows(stream_landing_intake(spark, odd_dir), expected)


def test_backfill_raises_if_job_has_already_run(spark, odd_dir, output):
    job = CargoDedupStream(spark, output)
    backfill(job, odd_dir, periods=1)
    with pytest.raises(FileExistsError):
        backfill(job, odd_dir)


def test_live_run_resumes_after_backfill(spark, tmp_path, output):
    job = CargoDedupStream(spark, output)
    backfill(job, write_tables(tmp_path / "history", carga=[{"idcarga": 1}]), periods=1)
    write_to_inbox(job, carga=[{"idcarga": 1}, {"idcarga": 2}])
    result_df = run_stream(spark, output, "cargo_dedup")
    assert sorted(row.idcarga for row in result_df.collect()) == [1, 2]
