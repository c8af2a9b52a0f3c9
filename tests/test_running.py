"""Test job execution: the CLI, the workspace and empty input tables."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest

from quayside.catalog import JOBS
from quayside.cli import build_parser, main
from quayside.schemas import CARGO
from quayside.workspace import materialize, release, get_shared_root
from quayside.years import YearRange


def test_cli_runs_report_with_custom_scopes(spark, sample_dir, output):
    options = [
        "--scopes",
        "Bahia:BA",
        "Sul::sul",
        "--report-years",
        "2019",
        "--save",
        output,
    ]
    main(["monthly_berthing_report", sample_dir, *options])
    result = spark.read.parquet(output).select("localizacao", "ano").distinct()
    assert sorted(result.collect()) == [("Bahia", 2019), ("Sul", 2019)]


def test_cli_options_are_parsed_by_type():
    command = "open_schema_scan data --dataset Carga --years 2016-2020 --show origem"
    args = build_parser().parse_args(command.split())
    assert (args.dataset, args.years, args.show) == (
        CARGO,
        YearRange(2016, 2020),
        ["origem"],
    )
    with pytest.raises(SystemExit):
        build_parser().parse_args(["cargo_fact", "data", "--years", "2019-2017"])


def test_cluster_requires_shared_checkpoint_dir():
    def make_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_shared_root(make_cluster_session({"spark.checkpoint.dir": "hdfs:///work/"}))
        == "hdfs:///work"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(make_cluster_session({}))


def test_only_intermediate_tables_can_be_released(spark, sample_dir):
    table = materialize(spark.range(3))
    files = [Path(urlsplit(file).path) for file in table.inputFiles()]
    release(table)
    assert files and not any(map(Path.exists, files))
    with pytest.raises(KeyError):
        release(spark.read.parquet(f"{sample_dir}/feeds.parquet"))


@pytest.mark.parametrize(
    "name",
    [
        "portal_load",
        "checked_list_load",
        "strict_feed_load",
        "cargo_fact_refresh",
        "berthing_fact_upsert",
        "dashboard_sample",
        "landing_unpack",
        "commodity_itemsets",
        "approx_busiest_routes",
        "port_rank",
        "port_reach",
        "berth_networks",
        "trade_communities",
        "waiting_time_model",
        "berthing_forecast",
        "berth_segments",
        "stream_overdue_durations",
    ],
)
def test_empty_input_produces_empty_output(spark, empty_dir, name):
    assert JOBS[name](spark, empty_dir).isEmpty()
