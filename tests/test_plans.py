"""Test the physical plan properties that the jobs need to run at scale."""

import re
from unittest import mock

import pytest
from pyspark.sql.functions import col, lit, when

from quayside.operators.ordering import with_row_index
from quayside.plans.facts.cargo import CargoLines, build_cargo_fact, summarise_items
from quayside.plans.reports.berthings import monthly_berthing_report, report_by_scopes
from quayside.plans.reports.cargo import (
    monthly_cargo_report,
    origin_destination_flows,
    top_commodities,
)
from quayside.plans.steps.building import join_cargo_period
from quayside.plans.traffic.waiting import waiting_percentiles
from quayside.schemas import DATASETS
from quayside.sources import landing
from quayside.workspace import materialize
from tests.support import get_final_plan, settings, count_shuffled_rows, write_tables

LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}


def test_report_scans_each_table_once_with_column_pruning_and_filter_pushdown(
    spark, sample_dir
):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_final_plan(monthly_berthing_report(spark, sample_dir))
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert len(scans) == 2
    assert all("GreaterThanOrEqual(source_year,2017)" in scan for scan in scans)
    assert "GreaterThanOrEqual(ano,2018)" in plan
    assert "observacao" not in plan


@pytest.mark.parametrize(
    "job", [report_by_scopes, monthly_cargo_report, top_commodities]
)
def test_reports_avoid_python_udfs_cross_joins_and_collect_list(spark, sample_dir, job):
    plan = get_final_plan(job(spark, sample_dir))
    for operator in ("Python", "Arrow", "NestedLoop", "Cartesian", "collect_list"):
        assert operator not in plan


@pytest.mark.parametrize(
    ("column", "hot"), [("idatracacao", 7), ("idcarga", 7), ("idcarga", None)]
)
def test_hot_cargo_key_triggers_skew_join_optimization(spark, sample_dir, column, hot):
    inputs = CargoLines.read(spark, sample_dir)
    skewed_key = when(col("seq") % 2 == 0, lit(hot)).otherwise(col(column))
    cargo = inputs.cargo.withColumns({column: skewed_key, "source_year": lit(2018)})
    skewed_inputs = inputs._replace(cargo=materialize(cargo.repartition(4)))
    with settings(spark, LARGE_DATA_CONF):
        assert "skew=true" in get_final_plan(build_cargo_fact(skewed_inputs))


def test_period_join_does_not_sort_or_buffer_skewed_cargo(spark, tmp_path):
    row = {"idatracacao": 1}
    data_dir = write_tables(tmp_path, atracacao=[row] * 2, carga=[row] * 500 + [{}])
    with settings(spark, LARGE_DATA_CONF):
        joined = join_cargo_period(spark, data_dir)
        plan = get_final_plan(joined)
    assert "Sort" not in plan and re.search(r"ShuffledHashJoin.*BuildRight", plan)
    assert joined.distinct().count() == 1000


def get_shuffle_columns(df):
    """Return the partitioning and input column names of each shuffle in the physical plan."""
    plan = df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    shuffles = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)\nArguments: (.*)", plan)
    return [
        (partitioning, set(re.findall(r"(\w+)#", columns)))
        for columns, partitioning in shuffles
    ]


def test_code_lists_are_shuffled_once_and_not_by_berthing_id(spark, sample_dir):
    with settings(spark, LARGE_DATA_CONF):
        shuffles = get_shuffle_columns(
            build_cargo_fact(CargoLines.read(spark, sample_dir))
        )
    (partitioning,) = [
        spec for spec, columns in shuffles if columns & {"item_codes", "buf"}
    ]
    assert not any("peso_liquido" in columns for _, columns in shuffles)
    assert "idatracacao" not in partitioning


def test_row_index_does_not_reshuffle_sorted_rows(spark):
    df = spark.range(50_000).selectExpr("id % 3 AS year", "xxhash64(id) AS line")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "16k"}):
        indexed = with_row_index(df, ["year"], ["line"])
        assert not any("line" in columns for _, columns in get_shuffle_columns(indexed))


def test_non_containerized_cargo_is_shuffled_once(spark, tmp_path):
    cargo = [{"idcarga": cargo_id, "idatracacao": 1} for cargo_id in range(1000)]
    cargo[0]["carga_geral_acondicionamento"] = "Conteinerizada"
    tables = {"atracacao": cargo[:1], "carga": cargo, "carga_conteinerizada": cargo[:1]}
    inputs = CargoLines.read(spark, write_tables(tmp_path, **tables))
    with settings(spark, LARGE_DATA_CONF):
        assert count_shuffled_rows(spark, build_cargo_fact(inputs).collect) < 1010


def test_unused_items_are_filtered_before_list_aggregation(spark, tmp_path):
    cargo = [
        {
            "idcarga": 1,
            "idatracacao": 1,
            "carga_geral_acondicionamento": "Conteinerizada",
        }
    ]
    cargo += [{"idcarga": 2, "idatracacao": 1}]
    items = [{"idcarga": cargo_id} for cargo_id in (1, 2, 404)]
    tables = {"atracacao": cargo[:1], "carga": cargo, "carga_conteinerizada": items}
    inputs = CargoLines.read(spark, write_tables(tmp_path, **tables))
    with mock.patch(
        "quayside.plans.facts.cargo.summarise_items", wraps=summarise_items
    ) as spy:
        rows = build_cargo_fact(inputs)["idcarga", "cdmercadoria"].collect()
    assert sorted(rows) == [(1, [None]), (2, None)]
    assert [item.idcarga for item in spy.call_args.args[0].collect()] == [1]


def test_linked_fetch_content_is_not_shuffled(spark, sample_dir, monkeypatch):
    shuffled_columns = set()

    def materialize_spy(df, **options):
        shuffled_columns.update(*(columns for _, columns in get_shuffle_columns(df)))
        return materialize(df, **options)

    monkeypatch.setattr(landing, "materialize", materialize_spy)
    fetches = landing.deliveries(landing.read_fetches(spark, sample_dir))
    with settings(spark, LARGE_DATA_CONF):
        landing.FeedFiles.open(
            fetches, links=fetches.where("feed_id < 5")[landing.FEED_FILE_KEY]
        )
    assert "file_name" in shuffled_columns and not shuffled_columns & {
        "content",
        "records",
    }


def test_reports_count_hot_key_matches_without_join_explosion(spark, tmp_path):
    num_rows = 100_000
    row = {"idatracacao": 1, "idcarga": 1, "ano": 2018, "origem": "A", "destino": "B"}
    row |= {"tesperaatracacao": "2", "carga_geral_acondicionamento": "Conteinerizada"}
    row |= {"cdmercadoriaconteinerizada": "01", "vlpesocargaconteinerizada": "1e-10"}
    tables = {dataset.table: [row] * num_rows for dataset in DATASETS}
    data_dir = write_tables(tmp_path, **tables)
    assert monthly_berthing_report(spark, data_dir).first()[1:3] == (num_rows**2, 2.0)
    assert waiting_percentiles(spark, data_dir).first()[2:4] == (num_rows**2, 2)
    assert monthly_cargo_report(spark, data_dir).first().cargo_rows == num_rows**2
    assert origin_destination_flows(spark, data_dir).first()[3:5] == (
        num_rows**2,
        num_rows,
    )
    assert top_commodities(spark, data_dir).first()[4:] == (num_rows, num_rows**3)
