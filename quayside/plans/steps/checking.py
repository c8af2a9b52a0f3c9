"""Load validation checks, run across all feeds regardless of link source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.operators.joins import union_by_name
from quayside.plans.intake.links import (
    get_latest_portal_links,
    get_listed_links,
    mark_delivered,
    read_feeds,
)
from quayside.plans.loads.checked import (
    HAS_BERTHINGS,
    HAS_CARGO,
    HAS_FILES,
    HAS_LINKS,
    build_audit_trail,
    run_checked_load,
    with_counts,
)
from quayside.sources.landing import FEED_FILE_KEY, read_fetches
from quayside.sources.tables import read_table
from quayside.workspace import resolve_output_folder
from quayside.years import LOAD_YEARS, YearRange


def _read_download_links(
    spark: SparkSession, data_dir: str, years: YearRange
) -> DataFrame:
    urls = read_table(spark, data_dir, "link_lists")
    portal_links = get_latest_portal_links(
        spark, data_dir, read_feeds(spark, data_dir, "portal"), years
    )
    listed_links = get_listed_links(urls, read_feeds(spark, data_dir, "list"))
    return union_by_name([portal_links, listed_links]).select(*FEED_FILE_KEY)


def check_links(
    spark: SparkSession, data_dir: str, years: YearRange = LOAD_YEARS
) -> DataFrame:
    """Check that each feed has at least one download link."""
    counts = with_counts(
        read_feeds(spark, data_dir), links=_read_download_links(spark, data_dir, years)
    )
    return build_audit_trail(counts, [HAS_LINKS]).drop("step")


def check_files(
    spark: SparkSession, data_dir: str, years: YearRange = LOAD_YEARS
) -> DataFrame:
    """Check that at least one of each feed's linked files has been downloaded."""
    links = mark_delivered(
        _read_download_links(spark, data_dir, years), read_fetches(spark, data_dir)
    )
    counts = with_counts(read_feeds(spark, data_dir), files=links.where("delivered"))
    return build_audit_trail(counts, [HAS_FILES]).drop("step")


def load_outcome(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    years: YearRange = LOAD_YEARS,
) -> DataFrame:
    """Load all feeds together and return each feed's status: its first failed check, or success."""
    feeds = read_feeds(spark, data_dir)
    fetches = read_fetches(spark, data_dir)
    links = _read_download_links(spark, data_dir, years)
    return run_checked_load(
        feeds, links, fetches, resolve_output_folder(spark, output), years
    )


def check_facts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    years: YearRange = LOAD_YEARS,
) -> DataFrame:
    """Load all feeds and check each feed's output for cargo rows, then for berthing rows."""
    counts = load_outcome(spark, data_dir, output, years)
    return build_audit_trail(counts, [HAS_CARGO, HAS_BERTHINGS]).drop("step")
