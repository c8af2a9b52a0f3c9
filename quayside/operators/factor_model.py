"""A robust multiplicative model for skewed quantities with extreme outliers."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expm1,
    expr,
    greatest,
    least,
    lit,
    log1p,
    median,
    rint,
)

from quayside.operators.joins import join_summary
from quayside.sinks.store import write_new

# Shrink each level's effect towards zero, as if it had this many extra rows with no effect.
_PRIOR_ROWS = 3
_STEPS_PER_UNIT = 1000
# Exponentiating a larger value would overflow a double.
_MAX_LOG = 709.78


def quantised_median(log_value: Column) -> Column:
    """Return the median of log values rounded to the nearest 0.001.

    Quantising bounds the aggregation state per group. Unlike a sampling sketch, the result does
    not depend on row order.
    """
    return median(rint(log_value * _STEPS_PER_UNIT).cast("int")) / _STEPS_PER_UNIT


@dataclass(frozen=True)
class FactorModel:
    """Models ``log(1 + y)`` as the sum of ``offset``, an intercept and one effect per factor.

    Effects are median residuals, as in Tukey's median polish. They are applied by joining lookup
    tables, so factors may have any cardinality. Null is its own level, and unseen levels have no
    effect.
    """

    intercept: float
    effects: dict[str, DataFrame]

    @classmethod
    def fit(
        cls, df: DataFrame, target: str, factors: Sequence[str], path: str
    ) -> FactorModel:
        """Fit the factors in order and save the model to ``path``. Requires ``target >= 0``."""
        adjusted_log = log1p(target) - col("offset")
        summary = df.agg(
            coalesce(quantised_median(adjusted_log), lit(0.0)).alias("intercept")
        )
        stored = write_new(
            summary.withColumn("factors", lit(list(factors))), f"{path}/summary"
        )
        model = cls(stored.first().intercept, {})
        for factor in factors:
            residual = quantised_median(log1p(target) - col("_log"))
            effect = residual * count("*") / (count("*") + _PRIOR_ROWS)
            effects_df = model._with_log(df).groupBy(factor).agg(effect.alias("effect"))
            model.effects[factor] = write_new(effects_df, f"{path}/effects/{factor}")
        return model

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FactorModel:
        """Load a model saved by ``fit``."""
        intercept, factors = spark.read.parquet(f"{path}/summary").first()
        return cls(
            intercept, {f: spark.read.parquet(f"{path}/effects/{f}") for f in factors}
        )

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a prediction column that is finite, non-negative and never null."""
        clipped_log = least(greatest("_log", lit(0.0)), lit(_MAX_LOG))
        return (
            self._with_log(df).withColumn(output_col, expm1(clipped_log)).drop("_log")
        )

    def _with_log(self, df: DataFrame) -> DataFrame:
        df = df.withColumn("_log", col("offset") + self.intercept)
        for factor, effects_df in self.effects.items():
            joined = join_summary(df, effects_df, [factor], "left")
            df = joined.withColumn("_log", expr("_log + coalesce(effect, 0)")).drop(
                "effect"
            )
        return df
