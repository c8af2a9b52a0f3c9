"""Validated loads: each feed runs through a series of checks and stops at the first failure."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, count, inline, lit, struct, when

from quayside.operators.joins import union_by_name
from quayside.plans.intake.files import MISSING_FILES, build_quarantine_writes
from quayside.plans.intake.links import (
    get_latest_portal_links,
    get_listed_links,
    mark_delivered,
    read_feeds,
)
from quayside.plans.loads.file_facts import append_facts
from quayside.schemas import BERTHING_FACT, CARGO_FACT, DATASETS
from quayside.sinks.store import append_run
from quayside.sinks.targets import PARQUET, Sink
from quayside.sources.landing import FEED_FILE_KEY, FeedFiles, deliveries, read_fetches
from quayside.sources.tables import read_table
from quayside.workspace import materialize, resolve_output_folder, run_concurrently
from quayside.years import LOAD_YEARS, YearRange

LIST_YEARS = YearRange(2019, 2019)


class Check(NamedTuple):
    """A check that a count column reaches ``minimum``, with the outcome to report on failure."""

    observed: str
    failure: str
    minimum: int = 1

    def passed(self) -> Column:
        """Return a boolean column that is true when the observed count meets the minimum."""
        return col(self.observed) >= self.minimum


HAS_LINKS = Check("links", "error_edata")
HAS_FILES = Check("files", "error_files")
HAS_CARGO = Check("cargo_rows", "fail_carga")
HAS_BERTHINGS = Check("berthing_rows", "fail_atracacao")


def has_yearly_files(years: YearRange) -> Check:
    """Build a completeness check that requires a file for every dataset and year."""
    return Check("yearly_files", "missing_file", len(DATASETS) * len(years))


def build_load_checks(years: YearRange) -> list[Check]:
    """Return a load's checks in evaluation order."""
    return [HAS_LINKS, HAS_FILES, has_yearly_files(years), HAS_CARGO, HAS_BERTHINGS]


def outcome(checks: Sequence[Check]) -> Column:
    """Return the failure code of the first failed check, or ``success``."""
    failures = [when(~check.passed(), check.failure) for check in checks]
    return coalesce(*failures, lit("success")).alias("outcome")


def build_audit_trail(
    counts: DataFrame, checks: Sequence[Check], keys: Sequence[str] = ("feed_id",)
) -> DataFrame:
    """Return one row per feed and check, up to and including the feed's first failed check."""
    all_previous_passed, entries = lit(True), []
    for step, check in enumerate(checks, start=1):
        entry = struct(
            lit(step).alias("step"),
            lit(check.observed).alias("check"),
            col(check.observed).alias("observed"),
            check.passed().alias("passed"),
        )
        entries.append(when(all_previous_passed, entry))
        all_previous_passed &= check.passed()
    return counts.select(*keys, inline(array(*entries))).dropna(subset="step")


def with_counts(feeds: DataFrame, **tables: DataFrame) -> DataFrame:
    """Add a per-feed row count column for each named table."""
    indicators = union_by_name(
        df.select("feed_id", lit(1).alias(name)) for name, df in tables.items()
    )
    counts = indicators.groupBy("feed_id").agg(
        *(count(name).alias(name) for name in tables)
    )
    return feeds.join(counts, "feed_id", "left").fillna(0, list(tables))


def run_checked_load(
    feeds: DataFrame,
    links: DataFrame,
    fetches: DataFrame,
    output: str,
    years: YearRange,
    sink: Sink = PARQUET,
    strict: bool = False,
) -> DataFrame:
    """Load ``feeds`` from the fetches matching their ``links``, and return counts and outcomes.

    All feeds share one set of Spark jobs. A feed that fails a check has no rows in later stages,
    so it adds no work and does not affect other feeds. With ``strict``, however, a malformed
    number raises an error identifying its file and record before anything is written.
    """
    links = materialize(mark_delivered(links.select(*FEED_FILE_KEY), fetches))
    delivered_links = links.where("delivered")
    feed_files = FeedFiles.open(deliveries(fetches), years=years, links=delivered_links)
    missing = feed_files.missing_files(
        delivered_links.select("feed_id").distinct(), DATASETS, years
    )
    complete_feeds = feed_files.where(col("in_feed") == has_yearly_files(years).minimum)
    with complete_feeds.parse() as parsed:
        if strict:
            parsed.require_numbers()
        appended, *_ = run_concurrently(
            feeds.sparkSession,
            lambda: append_facts(feeds.sparkSession, parsed, output, years, sink),
            lambda: append_run(missing, f"{output}/{MISSING_FILES}"),
            *build_quarantine_writes(complete_feeds, output),
        )

    counts = materialize(
        with_counts(
            feeds.select("feed_id"),
            links=links,
            files=delivered_links,
            yearly_files=feed_files.files,
            berthing_rows=appended[BERTHING_FACT],
            cargo_rows=appended[CARGO_FACT],
        )
    )
    append_run(build_audit_trail(counts, build_load_checks(years)), f"{output}/audit")
    return counts.select(
        "feed_id",
        "links",
        "files",
        "berthing_rows",
        "cargo_rows",
        outcome(build_load_checks(years)),
    )


def checked_portal_load(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    years: YearRange = LOAD_YEARS,
    sink: Sink = PARQUET,
    strict: bool = False,
) -> DataFrame:
    """Load every portal feed from its latest download pages, validating links, files and facts.

    Returns one outcome per feed. Each check's count and result are appended to ``audit``.
    """
    feeds = read_feeds(spark, data_dir, "portal")
    fetches = read_fetches(spark, data_dir)
    links = get_latest_portal_links(spark, data_dir, feeds, years)
    output = resolve_output_folder(spark, output)
    return run_checked_load(feeds, links, fetches, output, years, sink, strict)


def checked_list_load(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    years: YearRange = LIST_YEARS,
    link_list: str | None = None,
    sink: Sink = PARQUET,
    strict: bool = False,
) -> DataFrame:
    """Load every list feed from a static list of URLs, validating links, files and facts.

    ``link_list`` is the path of a Parquet table of ``feed_id`` and ``url`` that overrides the one
    in ``data_dir``. Returns one outcome per feed and appends each check result to ``audit``.
    """
    feeds = read_feeds(spark, data_dir, "list")
    fetches = read_fetches(spark, data_dir)
    urls = (
        spark.read.parquet(link_list)
        if link_list
        else read_table(spark, data_dir, "link_lists")
    )
    links = get_listed_links(urls, feeds)
    output = resolve_output_folder(spark, output)
    return run_checked_load(feeds, links, fetches, output, years, sink, strict)
