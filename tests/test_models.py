"""Evaluate the models on held-out data."""

import numpy as np
import pytest

from quayside.plans.facts.berthing import TIME_AT_BERTH, WAITING_TIME
from quayside.plans.models import predictions
from quayside.plans.models.forecast import berthing_forecast
from quayside.plans.models.segments import FEATURES, berth_segments
from quayside.statements import build_statement
from tests.support import (
    assert_same_rows,
    read_rows,
    collect_rows,
    run_sql,
    settings,
    write_tables,
)

MODELS = {
    "waiting_time_model": (
        predictions.waiting_time_model,
        "berthing_fact",
        WAITING_TIME,
        0.6,
    ),
    "berth_time_model": (
        predictions.berth_time_model,
        "berthing_fact",
        TIME_AT_BERTH,
        0.6,
    ),
    "net_weight_model": (
        predictions.net_weight_imputation,
        "cargo_fact",
        "peso_liquido",
        0.2,
    ),
}


def index_by_key(rows):
    return {tuple(row.values())[:2]: row for row in rows}


def load_examples(data_dir, fact):
    rows = run_sql(data_dir, build_statement(fact))[0]
    packaging_col = "carga_geral_acondicionamento"
    return index_by_key(
        row
        for row in rows
        if row.get(packaging_col, "Conteinerizada") == "Conteinerizada"
    )


@pytest.mark.parametrize("name", MODELS)
def test_model_beats_median_baseline_and_reports_metrics(
    spark, sample_dir, output, name
):
    job, fact, target, max_error_ratio = MODELS[name]
    predicted = {row[:2]: row[-1] for row in job(spark, sample_dir, output).collect()}
    non_null = {
        k: r
        for k, r in load_examples(sample_dir, fact).items()
        if r[target] is not None
    }
    labelled = {key: row for key, row in non_null.items() if row[target] >= 0}
    held_out = {
        k: float(row[target])
        for k, row in labelled.items()
        if row["source_year"] == 2019
    }
    train_median = np.median(
        [float(row[target]) for k, row in labelled.items() if k not in held_out]
    )
    model_error = np.median(
        [abs(predicted[key] - actual) for key, actual in held_out.items()]
    )
    baseline_error = np.median(
        [abs(train_median - actual) for actual in held_out.values()]
    )
    assert model_error <= max_error_ratio * baseline_error
    metrics = spark.read.parquet(f"{output}/{name}/*/errors").first()
    assert tuple(metrics) == pytest.approx(
        (len(held_out), model_error, baseline_error), rel=0.01
    )


@pytest.mark.parametrize("name", MODELS)
def test_edge_case_rows_get_finite_non_negative_predictions(spark, odd_dir, name):
    job, fact, target, _ = MODELS[name]
    expected = load_examples(odd_dir, fact)
    if fact == "berthing_fact":
        expected = {
            key: row for key, row in expected.items() if row["source_year"] == 2019
        }
    actual = job(spark, odd_dir).collect()
    assert len(actual) == len(expected)
    assert {row[:2]: row[-2] for row in actual} == {
        key: row[target] for key, row in expected.items()
    }
    assert all(0 <= row[-1] < float("inf") for row in actual)


def test_predictions_ignore_held_out_labels_and_row_order(spark, odd_dir, tmp_path):
    durations = read_rows(odd_dir, "tempos_atracacao")[::-1]
    for row in durations:
        if row["source_year"] == 2019:
            row["tesperaatracacao"] = "999"
    berthings = read_rows(odd_dir, "atracacao")[::-1]
    modified_dir = write_tables(
        tmp_path, atracacao=berthings, tempos_atracacao=durations
    )
    original, modified = (
        predictions.waiting_time_model(spark, path) for path in (odd_dir, modified_dir)
    )
    assert_same_rows(
        original.drop("actual_hours"), collect_rows(modified.drop("actual_hours"))
    )


def test_forecast_beats_monthly_mean_baseline(spark, large_sample_dir):
    forecasts = berthing_forecast(spark, large_sample_dir).toPandas()
    model_error, baseline_error = (
        forecasts[["forecast", "baseline"]].sub(forecasts.actual, axis=0).abs().sum()
    )
    assert model_error <= 0.4 * baseline_error


def test_forecast_does_not_treat_duplicate_spike_as_seasonality(spark, tmp_path):
    months = [(year, month) for year in (2017, 2018) for month in range(1, 13)] * 100
    berthings = [
        {
            "idatracacao": berthing_id,
            "ano": year,
            "mes": str(month),
            "regiao_geografica": "Sul",
        }
        for berthing_id, (year, month) in enumerate(months)
    ]
    durations = berthings + berthings[:1] * 5000
    data_dir = write_tables(tmp_path, atracacao=berthings, tempos_atracacao=durations)
    for row in berthing_forecast(spark, data_dir).collect():
        assert row.baseline == len(durations) / 24
        assert row.forecast == pytest.approx(100, rel=0.02)


def test_forecast_extrapolates_yearly_doubling_trend(spark, tmp_path):
    months = [
        (year, month) for year in (2017, 2018, 2018) for month in range(1, 13)
    ] * 300
    berthings = [
        {
            "idatracacao": berthing_id,
            "ano": year,
            "mes": str(month),
            "regiao_geografica": "Sul",
        }
        for berthing_id, (year, month) in enumerate(months)
    ]
    data_dir = write_tables(tmp_path, atracacao=berthings, tempos_atracacao=berthings)
    forecasts = [row.forecast for row in berthing_forecast(spark, data_dir).collect()]
    assert forecasts == pytest.approx([1200] * 12)


def test_forecast_covers_every_month_of_every_known_region(spark, odd_dir):
    sql = f"""
        WITH months AS (
            SELECT upper(trim(regiao_geografica, ' ')) AS region, month_no AS seen, ano,
                   unnest(range(1, 13)) AS month_no
            FROM ({build_statement("berthing_fact")}) JOIN ({build_statement("month_numbers")}) USING (mes)
        )
        SELECT region, month_no, count(*) FILTER (ano = 2019 AND seen = month_no) AS actual,
               count(*) FILTER (ano IN (2017, 2018)) / 24 AS baseline
        FROM months WHERE region IS NOT NULL AND seen IS NOT NULL GROUP BY ALL HAVING baseline > 0
    """
    forecasts = berthing_forecast(spark, odd_dir)
    assert_same_rows(forecasts.drop("forecast"), run_sql(odd_dir, sql)[0])
    assert all(row.forecast >= 0 for row in forecasts.collect())


def test_segments_are_compact_and_deterministic(spark, sample_dir, output):
    segments = berth_segments(spark, sample_dir, output)
    berths = segments.toPandas()
    points = berths[list(FEATURES)].to_numpy()
    stored = (
        spark.read.parquet(f"{output}/berth_segment_centres")
        .orderBy("segment")
        .toPandas()
    )
    centroids = stored[list(FEATURES)].to_numpy()
    assert centroids == pytest.approx(
        berths.groupby("segment")[list(FEATURES)].mean().to_numpy()
    )
    assert list(stored.segment) == [0, 1, 2, 3]
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == berths.segment).mean() >= 0.95
    inertia = squared_distances[np.arange(len(points)), berths.segment].sum()
    assert inertia <= 0.55 * ((points - points.mean(axis=0)) ** 2).sum()
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert_same_rows(berth_segments(spark, sample_dir), collect_rows(segments))


def test_segment_features_match_sql(spark, odd_dir):
    sql = f"""
        SELECT cdberco, count(*) AS berthings, avg(ln(1 + tesperaatracacao)) AS waiting_level,
               avg(ln(1 + tatracado)) AS berth_level
        FROM ({build_statement("berthing_fact")})
        WHERE cdberco IS NOT NULL AND tesperaatracacao >= 0 AND tatracado >= 0 GROUP BY ALL
    """
    assert_same_rows(
        berth_segments(spark, odd_dir).drop("segment"), run_sql(odd_dir, sql)[0]
    )
