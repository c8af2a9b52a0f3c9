"""Basic portal load: read yearly files from download pages and export both fact tables as CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor, lit, when

from quayside.operators.joins import union_by_name
from quayside.operators.ordering import apply_block_window, running_total
from quayside.plans.intake.files import (
    LONG_RECORDS,
    MISSING_FILES,
    build_quarantine_writes,
)
from quayside.plans.intake.links import (
    LINK_LOG,
    get_latest_portal_links,
    mark_delivered,
    read_feeds,
)
from quayside.plans.loads.file_facts import (
    FACT_KEYS,
    build_fact,
    get_published_headings,
)
from quayside.schemas import BERTHING_FACT, CARGO_FACT, DATASETS
from quayside.sinks.store import append_run
from quayside.sinks.text import append_csv, append_link_log
from quayside.sources.landing import FEED_YEAR_KEY, FeedFiles, deliveries, read_fetches
from quayside.sources.parsed import ParsedFiles
from quayside.workspace import (
    materialize,
    materialize_with_metrics,
    resolve_output_folder,
    run_concurrently,
)
from quayside.years import LOAD_YEARS, YearRange

_RECORDS_PER_BLOCK = 1 << 16


def _export_fact(
    parsed: ParsedFiles, fact_name: str, output: str, header_years: YearRange | None
) -> DataFrame:
    """Append a fact table to CSV with a leading row index per feed and year; return the table."""
    fact_df, metrics = materialize_with_metrics(
        build_fact(parsed, fact_name), rows=count("*")
    )
    if metrics["rows"]:
        key_cols = FACT_KEYS[fact_name]
        # Record numbers are contiguous, so range bucketing splits a large file into even blocks.
        block_id = floor(col(key_cols[0]) / _RECORDS_PER_BLOCK)
        indexed_df = apply_block_window(
            fact_df, FEED_YEAR_KEY, key_cols, block_id, row_index=running_total(lit(1))
        )
        headers = (
            get_published_headings(parsed, fact_name, header_years)
            if header_years
            else {}
        )
        columns = [*FEED_YEAR_KEY, *key_cols, *headers] if headers else fact_df.columns
        export_df = indexed_df.select(
            (col("row_index") - 1).alias("row_index"), *columns
        )
        append_csv(export_df, f"{output}/{fact_name}.csv", headers)
    return fact_df


def _year_statuses(
    feeds_df: DataFrame, missing_files_df: DataFrame, years: YearRange
) -> DataFrame:
    """Return the status per feed and year. Years after a feed's first missing file are skipped."""
    year = col("source_year")
    incomplete_years_df = missing_files_df.select(
        *FEED_YEAR_KEY, year.alias("incomplete")
    ).distinct()
    stop_year = F.min("incomplete").over(Window.partitionBy("feed_id"))
    status = (
        when(year == stop_year, "missing_file")
        .when(year > stop_year, "skipped")
        .otherwise("loaded")
    )
    return (
        feeds_df.select("feed_id", years.explode().alias("source_year"))
        .join(incomplete_years_df, list(FEED_YEAR_KEY), "left")
        .select(*FEED_YEAR_KEY, status.alias("status"))
    )


def portal_load(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    years: YearRange = LOAD_YEARS,
    published_headers: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Load every portal feed from its download pages and append both fact tables to CSV.

    A feed stops at the first year with a missing file, and earlier years are kept. The file is
    logged in ``missing_files``. Returns the status and counts for each feed and year.

    With ``published_headers``, the output uses the columns and headers of the source files.
    With ``strict``, a malformed number fails the job before anything is written.
    """
    output = resolve_output_folder(spark, output)
    feeds_df = read_feeds(spark, data_dir, "portal")
    fetches_df = read_fetches(spark, data_dir)
    latest_links_df = get_latest_portal_links(spark, data_dir, feeds_df, years)
    links_df = materialize(mark_delivered(latest_links_df, fetches_df))
    feed_files = FeedFiles.open(deliveries(fetches_df), years=years, links=links_df)
    cumulative_years = col("source_year") - years.first + 1
    loadable_files = feed_files.where(
        col("until_year") == len(DATASETS) * cumulative_years
    )

    def log_attempts() -> DataFrame:
        missing_files_df = feed_files.missing_files(feeds_df, DATASETS, years)
        statuses_df = materialize(_year_statuses(feeds_df, missing_files_df, years))
        attempts_df = statuses_df.where("status != 'skipped'")
        append_link_log(
            links_df.join(attempts_df, list(FEED_YEAR_KEY), "left_semi"),
            f"{output}/{LINK_LOG}",
        )
        blocking_files_df = missing_files_df.join(
            attempts_df, list(FEED_YEAR_KEY), "left_semi"
        )
        append_run(blocking_files_df, f"{output}/{MISSING_FILES}")
        return statuses_df

    header_years = years if published_headers else None
    with loadable_files.parse() as parsed:
        if strict:
            parsed.require_numbers()
        berthings_df, cargo_df, statuses_df, *_ = run_concurrently(
            spark,
            lambda: _export_fact(parsed, BERTHING_FACT, output, header_years),
            lambda: _export_fact(parsed, CARGO_FACT, output, header_years),
            log_attempts,
            lambda: append_run(parsed.long_records(), f"{output}/{LONG_RECORDS}"),
            *build_quarantine_writes(loadable_files, output),
        )
    summary_inputs = [
        statuses_df,
        links_df.select(*FEED_YEAR_KEY, "delivered"),
        berthings_df.select(*FEED_YEAR_KEY, "times_seq"),
        cargo_df.select(*FEED_YEAR_KEY, "cargo_seq", "peso_liquido"),
    ]
    return (
        union_by_name(summary_inputs)
        .groupBy(*FEED_YEAR_KEY)
        .agg(
            F.max("status").alias("status"),
            count("delivered").alias("links"),
            count_if("delivered").alias("files"),
            count("times_seq").alias("berthing_rows"),
            count("cargo_seq").alias("cargo_rows"),
            F.sum("peso_liquido").alias("net_weight"),
        )
    )
