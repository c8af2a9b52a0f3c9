"""Steps that build the monthly report from the berthing fact table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from quayside.operators.joins import union_by_name
from quayside.plans.facts.berthing import berthing_rows
from quayside.plans.facts.totals import berthing_totals
from quayside.plans.reports.berthings import (
    REPORT_HEADERS,
    monthly_berthing_report,
    report_measures,
)
from quayside.plans.reports.scopes import DEFAULT_SCOPES, Scope
from quayside.years import REPORT_YEARS, YearRange


def berthings_in_scope(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPES[0]
) -> DataFrame:
    """Filter the berthing fact to rows whose state and region match ``scope``."""
    return berthing_rows(spark, data_dir).where(scope.holds())


def berthings_in_years(
    spark: SparkSession, data_dir: str, report_years: YearRange = REPORT_YEARS
) -> DataFrame:
    """Filter the berthing fact to rows in ``report_years``."""
    return berthing_rows(spark, data_dir).where(report_years.holds("ano"))


def monthly_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the report measures per month, without filtering by report year or scope."""
    return (
        berthing_totals(spark, data_dir).groupBy("ano", "mes").agg(*report_measures())
    )


def monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count berthings per month."""
    return monthly_measures(spark, data_dir).select("ano", "mes", "numero_atracacoes")


def monthly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean waiting time and mean time at berth per month."""
    return monthly_measures(spark, data_dir).drop("numero_atracacoes")


def report_by_union(
    spark: SparkSession, data_dir: str, scopes: Sequence[Scope] = DEFAULT_SCOPES
) -> DataFrame:
    """Build the report as a deduplicated union of one aggregation per scope."""
    totals = berthing_totals(spark, data_dir).where(REPORT_YEARS.holds("ano"))
    scope_reports = (
        totals.where(scope.holds())
        .groupBy(lit(scope.label).alias("localizacao"), "ano", "mes")
        .agg(*report_measures())
        for scope in scopes
    )
    return union_by_name(scope_reports).select(*REPORT_HEADERS).distinct()


def report_with_headings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report with its columns renamed to their display headers."""
    report = monthly_berthing_report(spark, data_dir).drop("row_no")
    return report.withColumnsRenamed(REPORT_HEADERS)


def report_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row number and sort keys of each report row."""
    report = monthly_berthing_report(spark, data_dir)
    return report.select("row_no", "ano", "mes", "numero_atracacoes", "localizacao")
