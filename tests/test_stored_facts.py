"""Test persisted job output: partition overwrites, reruns, resumed loads and validation errors."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from quayside.plans.facts import dashboards, updates
from quayside.plans.facts.berthing import berthing_fact
from quayside.plans.facts.cargo import cargo_fact
from quayside.plans.loads.resumable import ResumableLoad, LoadUnit, resume_load
from quayside.sources.tables import MalformedValueError, SchemaError
from quayside.statements import build_statement
from quayside.years import LOAD_YEARS, YEAR_END_CUTOFF, YearRange
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    list_data_files,
    write_tables,
)


def test_empty_fact_is_logged_and_leaves_existing_output_unchanged(
    spark, odd_dir, empty_dir, output, caplog
):
    berthing_fact(spark, odd_dir, output)
    files_before = list_data_files(output)
    assert berthing_fact(spark, empty_dir, output).isEmpty()
    assert list_data_files(output) == files_before
    assert "is empty" in caplog.text


@pytest.mark.parametrize("job", [berthing_fact, cargo_fact])
def test_strict_mode_fails_before_writing(spark, odd_dir, output, job):
    with pytest.raises(MalformedValueError, match="at seq"):
        job(spark, odd_dir, output, strict=True)
    assert not list_data_files(output)


def test_strict_mode_accepts_missing_weights(spark, tmp_path):
    cargo = [
        {"idatracacao": 1, "vlpesocargabruta": weight} for weight in ("NA", None, "1,5")
    ]
    data_dir = write_tables(tmp_path, carga=cargo, atracacao=[{"idatracacao": 1}])
    assert cargo_fact(spark, data_dir, strict=True).count() == 3


def test_undeclared_columns_pass_through_and_required_columns_are_validated(
    spark, tmp_path
):
    data_dir = write_tables(tmp_path, tempos_atracacao=[{"idatracacao": 1}])
    berthings = make_arrow_table("atracacao", [{"idatracacao": 1}]).drop_columns(
        "cdberco"
    )
    berthings = berthings.append_column("calado (m.)", pa.array(["9,5"]))
    pq.write_table(berthings, tmp_path / "atracacao.parquet")
    row = berthing_fact(spark, data_dir).first()
    assert (row["calado (m.)"], row.cdberco) == ("9,5", None)

    invalid_table = berthings.drop_columns(["mes", "sguf"]).append_column(
        "sguf", pa.array([23])
    )
    pq.write_table(invalid_table, tmp_path / "atracacao.parquet")
    with pytest.raises(SchemaError, match="mes is absent; sguf is bigint"):
        berthing_fact(spark, data_dir)


def test_reloading_year_from_empty_input_clears_its_partition(
    spark, odd_dir, empty_dir, output
):
    cargo_fact(spark, odd_dir, output)
    stored = updates.reload_cargo_year(spark, empty_dir, output, 2018)
    assert {row.source_year for row in stored.collect()} == {2017, 2019}


def test_reloading_year_overwrites_only_its_partition(spark, odd_dir, output):
    cargo_fact(spark, odd_dir, output)
    files_before = list_data_files(output)
    stored = updates.reload_cargo_year(spark, odd_dir, output, 2018)
    changed_files = files_before.items() ^ list_data_files(output).items()
    assert {path.parent.name for path, _ in changed_files} == {"source_year=2018"}
    assert_matches_sql(stored, odd_dir, build_statement("cargo_fact"))


def test_refresh_matches_full_load_and_is_idempotent(spark, odd_dir, output):
    updates.cargo_fact_refresh(spark, odd_dir, output)
    path = f"{output}/fato_carga"
    assert_matches_sql(spark.read.parquet(path), odd_dir, build_statement("cargo_fact"))
    files_before = list_data_files(path)
    assert updates.refresh_cargo_fact(spark, odd_dir, output, YEAR_END_CUTOFF).isEmpty()
    assert list_data_files(path) == files_before


def test_resumable_load_hides_uncommitted_unit_and_skips_committed_units(
    spark, odd_dir, output
):
    load = ResumableLoad(spark, odd_dir, output, LOAD_YEARS)
    assert load.run(stop_during=LoadUnit("fato_carga", 2018)) == load.units[:3]
    files_after_stop = list_data_files(output)
    assert any("fato_carga/2018" in str(path) for path in files_after_stop)
    assert load.read("fato_carga").select("source_year").distinct().collect() == [
        (2017,)
    ]

    resume_load(spark, odd_dir, output)
    files_after_resume = list_data_files(output)
    assert files_after_stop.items() <= files_after_resume.items()
    assert_matches_sql(load.read("fato_carga"), odd_dir, build_statement("cargo_fact"))
    assert load.run() == []
    assert list_data_files(output) == files_after_resume


def test_surrogate_keys_are_stable_across_loads_of_different_years(
    spark, odd_dir, output
):
    dashboards.star_schema_load(spark, odd_dir, output, YearRange(2018, 2018))
    dashboards.star_schema_load(spark, odd_dir, output)
    dimension_keys = {
        "dim_porto": ("port_key", "cdporto"),
        "dim_mes": ("month_key", "ano", "month_no"),
    }
    for name, (surrogate_key, *natural_key) in dimension_keys.items():
        keys_df = (
            spark.read.parquet(f"{output}/star/*/{name}")
            .select(surrogate_key, *natural_key)
            .distinct()
        )
        assert keys_df.count() == keys_df.select(*natural_key).distinct().count()
        assert keys_df.count() == keys_df.select(surrogate_key).distinct().count()


@pytest.mark.parametrize("members", [[1], [1, 2, 2]])
def test_foreign_key_must_match_exactly_one_dimension_row(spark, members):
    dimension = spark.createDataFrame([(member,) for member in members], "id bigint")
    with pytest.raises(dashboards.IntegrityError, match="id 2"):
        dashboards.check_referential_integrity(spark.range(1, 3), dimension, "id")
