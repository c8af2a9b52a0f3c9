"""Pre-aggregated facts for jobs that need only counts, sums and means.

A join key duplicated on both sides of a fact produces a row for every pair. Aggregating one side
before the join avoids this fan-out: duplicates scale the measures instead of the row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull

from quayside.functions.aggregates import safe_divide, multiply_exact
from quayside.operators.joins import join_summary, union_by_name
from quayside.plans.facts.berthing import BERTHING_ID
from quayside.plans.facts.cargo import CARGO_ID, ITEM_CODE, ITEM_WEIGHT, containerised
from quayside.schemas import BERTHINGS, DURATIONS, TOTAL
from quayside.sources.tables import read_typed
from quayside.years import LOAD_YEARS, YearRange

# A single berthing fact row's contribution to each total.
_TOTAL_EXPRESSIONS = {
    "berthings": "1",
    **{f"{measure}_sum": measure for measure in DURATIONS.measures},
    **{
        f"{measure}_count": f"int({measure} IS NOT NULL)"
        for measure in DURATIONS.measures
    },
}


def as_totals(df: DataFrame) -> DataFrame:
    """Add per-row sum and count columns to a DataFrame with duration measures."""
    return df.selectExpr(
        "*", *(f"{expr} AS {name}" for name, expr in _TOTAL_EXPRESSIONS.items())
    )


def roll_up_totals(totals: DataFrame, *keys: Column | str) -> DataFrame:
    """Sum partial totals, grouped by ``keys``."""
    return totals.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in _TOTAL_EXPRESSIONS)
    )


def mean_duration(measure: str) -> Column:
    """Compute the mean of a duration measure from its pre-aggregated sums and counts."""
    return safe_divide(F.sum(f"{measure}_sum"), F.sum(f"{measure}_count"))


def with_duration_totals(
    berthings: DataFrame, durations: DataFrame, apart: Sequence[str] = ()
) -> DataFrame:
    """Join berthings to duration totals grouped by berthing ID and the ``apart`` columns."""
    totals = roll_up_totals(as_totals(durations), *BERTHING_ID, *apart)
    return join_summary(berthings.dropna(subset="idatracacao"), totals, BERTHING_ID)


def berthing_totals(
    spark: SparkSession, data_dir: str, years: YearRange = LOAD_YEARS
) -> DataFrame:
    """Compute berthing fact totals from the intake tables, one row per berthing record."""
    return with_duration_totals(
        read_typed(spark, data_dir, BERTHINGS, years),
        read_typed(spark, data_dir, DURATIONS, years),
    )


def with_berthing_multiplicity(
    df: DataFrame, berthings: DataFrame, *columns: Column | str
) -> DataFrame:
    """Join to the distinct berthing ``columns``, with the number of matching rows in ``copies``."""
    berthing_counts = berthings.groupBy(*BERTHING_ID, *columns).agg(
        count("*").alias("copies")
    )
    return join_summary(df.dropna(subset="idatracacao"), berthing_counts, BERTHING_ID)


def commodity_entries(
    cargo: DataFrame, items: DataFrame, keep: Sequence[str]
) -> DataFrame:
    """Compute commodity counts and weights, scaled by ``copies``, without building code lists.

    Each row has the cargo record's ``keep`` columns and the number of ``entries`` for one non-null
    ``code``. ``weighed`` counts the entries with a non-null weight, and ``weight`` is their sum.
    """
    non_containerised = cargo.where(
        ~containerised() & isnotnull("cdmercadoria")
    ).selectExpr(
        *keep,
        "copies",
        "cdmercadoria AS code",
        "1 AS entries",
        "int(vlpesocargabruta IS NOT NULL) AS weighed",
        f"CAST(vlpesocargabruta AS {TOTAL}) AS weight",
    )
    containers = (
        cargo.where(containerised())
        .groupBy(*dict.fromkeys([*CARGO_ID, *keep]))
        .agg(F.sum("copies").alias("copies"))
    )
    item_totals = (
        items.dropna(subset=ITEM_CODE)
        .groupBy(*CARGO_ID, col(ITEM_CODE).alias("code"))
        .agg(
            count("*").alias("entries"),
            count(ITEM_WEIGHT).alias("weighed"),
            F.sum(ITEM_WEIGHT).alias("weight"),
        )
    )
    copies = col("copies")
    return union_by_name(
        [non_containerised, containers.join(item_totals, list(CARGO_ID))]
    ).select(
        *keep,
        "code",
        (col("entries") * copies).alias("entries"),
        (col("weighed") * copies).alias("weighed"),
        multiply_exact(col("weight"), copies).alias("weight"),
    )
