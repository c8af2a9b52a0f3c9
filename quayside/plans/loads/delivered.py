"""Build the berthing and cargo facts and the monthly report directly from delivered files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct

from quayside.plans.intake.files import (
    LONG_RECORDS,
    MISSING_FILES,
    build_quarantine_writes,
)
from quayside.plans.loads.file_facts import build_fact
from quayside.plans.reports.berthings import summarise_months
from quayside.plans.reports.scopes import DEFAULT_SCOPES, Scope
from quayside.schemas import (
    BERTHING_FACT,
    BERTHINGS,
    CARGO,
    CARGO_FACT,
    DURATIONS,
    ITEMS,
    Dataset,
)
from quayside.sinks.store import append_run, store_fact
from quayside.sources.landing import FEED_YEAR_KEY, FeedFiles, deliveries, read_fetches
from quayside.workspace import resolve_output_folder, run_concurrently
from quayside.years import LOAD_YEARS, REPORT_YEARS, YearRange


def _load_fact(
    fetches: DataFrame,
    output: str,
    years: YearRange,
    fact_name: str,
    datasets: Sequence[Dataset],
    strict: bool,
) -> DataFrame:
    """Write one fact for the feeds and years with all required files, and log excluded data."""
    feed_files = FeedFiles.open(deliveries(fetches), datasets, years)
    missing = feed_files.missing_files(
        fetches.select("feed_id").distinct(), datasets, years
    )
    complete_feed_years = feed_files.where(col("in_year") == len(datasets))
    with complete_feed_years.parse(datasets) as parsed:
        if strict:
            parsed.require_numbers()
        stored, *_ = run_concurrently(
            fetches.sparkSession,
            lambda: store_fact(
                build_fact(parsed, fact_name), f"{output}/{fact_name}", replace=years
            ),
            lambda: append_run(missing, f"{output}/{MISSING_FILES}"),
            lambda: append_run(parsed.long_records(), f"{output}/{LONG_RECORDS}"),
            *build_quarantine_writes(feed_files, output),
        )
    return stored.table.where(years.holds())


def berthing_fact_from_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    years: YearRange = LOAD_YEARS,
    strict: bool = False,
) -> DataFrame:
    """Build every feed's berthing fact from its delivered archives and text files.

    Writes all source columns and returns only those used by reports. With ``strict``, a malformed
    number fails the job before anything is written.
    """
    fetches = read_fetches(spark, data_dir)
    output = resolve_output_folder(spark, output)
    datasets = [BERTHINGS, DURATIONS]
    return _load_fact(fetches, output, years, BERTHING_FACT, datasets, strict).select(
        *FEED_YEAR_KEY,
        "idatracacao",
        "ano",
        "mes",
        "sguf",
        "regiao_geografica",
        "tesperaatracacao",
        "tatracado",
    )


def cargo_fact_from_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    years: YearRange = LOAD_YEARS,
    strict: bool = False,
) -> DataFrame:
    """Build every feed's cargo fact from its delivered archives and text files.

    Writes all source columns and returns only those used by reports. With ``strict``, a malformed
    number fails the job before anything is written.
    """
    fetches = read_fetches(spark, data_dir)
    output = resolve_output_folder(spark, output)
    datasets = [BERTHINGS, CARGO, ITEMS]
    return _load_fact(fetches, output, years, CARGO_FACT, datasets, strict).select(
        *FEED_YEAR_KEY,
        "idcarga",
        "idatracacao",
        "cdmercadoria",
        "carga_geral_acondicionamento",
        "vlpesocargabruta",
        "mes",
        "ano",
        "peso_liquido",
    )


def report_from_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    scopes: Sequence[Scope] = DEFAULT_SCOPES,
    report_years: YearRange = REPORT_YEARS,
    years: YearRange = LOAD_YEARS,
) -> DataFrame:
    """Write the berthing fact for all feeds, then write the monthly report from the stored fact."""
    output = resolve_output_folder(spark, output)
    fact = berthing_fact_from_files(spark, data_dir, output, years)
    report = summarise_months(
        fact, scopes, report_years, feed_count=count_distinct("feed_id")
    )
    return append_run(report, f"{output}/monthly_berthing_report")
