"""Predict waiting times, times at berth and net weights.

Each job trains on all source years but the last, saves its model, scores with the reloaded copy
and records its holdout error alongside that of a baseline that predicts the training median.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expm1,
    floor,
    greatest,
    lit,
    log1p,
    month,
    when,
)

from quayside.functions.calendar import to_moment
from quayside.operators.factor_model import FactorModel, quantised_median
from quayside.operators.joins import join_summary
from quayside.plans.facts.berthing import (
    TIME_AT_BERTH,
    BERTHING_ID,
    BERTHING_KEY,
    WAITING_TIME,
    berthing_rows,
)
from quayside.plans.facts.cargo import (
    CARGO_KEY,
    CargoLines,
    build_cargo_fact,
    containerised,
)
from quayside.schemas import CARGO
from quayside.sinks.store import new_run_path, write_new
from quayside.sources.tables import read_typed
from quayside.workspace import materialize_with_metrics, resolve_output_folder
from quayside.years import LOAD_YEARS, YearRange


def _median(value: Column) -> Column:
    return expm1(quantised_median(log1p(value)))


def _weight_bucket(tonnes: Column, steps: int) -> Column:
    """Bucket weights into equal-width log-scale bins; return null for null or negative weights."""
    return when(tonnes >= 0, floor(log1p(tonnes) * steps))


def _train_and_score(
    examples_df: DataFrame,
    target_col: str,
    factor_cols: Sequence[str],
    holdout_year: int,
    path: str,
) -> DataFrame:
    """Fit and save a model with its holdout errors; return all examples with a ``prediction``."""
    actual = col(target_col)
    run_path = new_run_path(path)
    is_training = (actual >= 0) & (col("source_year") < holdout_year)
    examples_df, training_metrics = materialize_with_metrics(
        examples_df, median=_median(when(is_training, actual))
    )
    FactorModel.fit(
        examples_df.where(is_training), target_col, factor_cols, f"{run_path}/model"
    )
    scored_df = FactorModel.load(examples_df.sparkSession, f"{run_path}/model").predict(
        examples_df, "prediction"
    )
    errors_df = scored_df.where(
        (actual >= 0) & (col("source_year") == holdout_year)
    ).agg(
        count("*").alias("held_out_rows"),
        _median(F.abs(col("prediction") - actual)).alias("median_error"),
        _median(F.abs(actual - (training_metrics["median"] or 0.0))).alias(
            "baseline_median_error"
        ),
    )
    write_new(errors_df, f"{run_path}/errors")
    return scored_df


def _predicted_hours(scored_df: DataFrame, target_col: str, year: int) -> DataFrame:
    return scored_df.where(col("source_year") == year).select(
        *BERTHING_KEY,
        col(target_col).alias("actual_hours"),
        col("prediction").alias("predicted_hours"),
    )


def waiting_time_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    years: YearRange = LOAD_YEARS,
) -> DataFrame:
    """Predict the last year's waiting times from navigation type, port and arrival month."""
    examples_df = berthing_rows(spark, data_dir, years).select(
        *BERTHING_KEY,
        "source_year",
        WAITING_TIME,
        lit(0.0).alias("offset"),
        "tipo_navegacao",
        "cdporto",
        month(to_moment(col("data_chegada"))).alias("arrival_month"),
    )
    factor_cols = ["tipo_navegacao", "cdporto", "arrival_month"]
    path = f"{resolve_output_folder(spark, output)}/waiting_time_model"
    scored_df = _train_and_score(
        examples_df, WAITING_TIME, factor_cols, years.last, path
    )
    return _predicted_hours(scored_df, WAITING_TIME, years.last)


def berth_time_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    years: YearRange = LOAD_YEARS,
) -> DataFrame:
    """Predict the last year's times at berth from the tonnage handled and the port."""
    cargo_df = read_typed(spark, data_dir, CARGO, years)
    total_tonnes = F.sum(greatest("vlpesocargabruta", lit(0))).alias("tonnes")
    tonnage_df = cargo_df.groupBy(*BERTHING_ID).agg(total_tonnes)
    fact_df = join_summary(
        berthing_rows(spark, data_dir, years), tonnage_df, BERTHING_ID, "left"
    )
    examples_df = fact_df.select(
        *BERTHING_KEY,
        "source_year",
        TIME_AT_BERTH,
        lit(0.0).alias("offset"),
        _weight_bucket(col("tonnes"), steps=2).alias("tonnage_class"),
        "cdporto",
    )
    path = f"{resolve_output_folder(spark, output)}/berth_time_model"
    scored_df = _train_and_score(
        examples_df, TIME_AT_BERTH, ["tonnage_class", "cdporto"], years.last, path
    )
    return _predicted_hours(scored_df, TIME_AT_BERTH, years.last)


def net_weight_imputation(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    years: YearRange = LOAD_YEARS,
) -> DataFrame:
    """Return the estimated and published net weight of every containerised record.

    The estimate scales the gross weight by container type and weight bucket. The bucket factors
    also compensate for gross weights that are missing or reported in the wrong unit.
    """
    gross_weight = col("vlpesocargabruta")
    passthrough_cols = [*CARGO_KEY, "source_year", "peso_liquido"]
    cargo_lines = CargoLines.read(spark, data_dir, years)
    commodity_code = col("cdmercadoria")
    containers_df = cargo_lines.cargo.where(containerised()).withColumn(
        "container_type", commodity_code
    )
    examples_df = build_cargo_fact(cargo_lines._replace(cargo=containers_df)).select(
        *passthrough_cols,
        log1p(greatest(gross_weight, lit(0))).alias("offset"),
        _weight_bucket(gross_weight, steps=4).alias("gross_class"),
        "container_type",
    )
    path = f"{resolve_output_folder(spark, output)}/net_weight_model"
    factor_cols = ["gross_class", "container_type"]
    scored_df = _train_and_score(
        examples_df, "peso_liquido", factor_cols, years.last, path
    )
    return scored_df.select(
        *passthrough_cols, col("prediction").alias("estimated_weight")
    )
