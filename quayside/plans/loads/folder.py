"""Validate and load a single publisher's files from a download folder."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, lit, when

from quayside.operators.joins import union_by_name
from quayside.plans.intake.fetches import UNREADABLE_ARCHIVES
from quayside.plans.intake.files import MISSING_FILES, UNCLOSED_FILES
from quayside.plans.loads.checked import (
    HAS_BERTHINGS,
    HAS_CARGO,
    HAS_FILES,
    Check,
    build_audit_trail,
    has_yearly_files,
    outcome,
)
from quayside.plans.loads.file_facts import (
    FACT_KEYS,
    append_facts,
    get_published_headings,
)
from quayside.schemas import BERTHING_FACT, CARGO_FACT, FACT_MEASURES, TOTAL
from quayside.sinks.store import append_run
from quayside.sinks.targets import CSV, Sink
from quayside.sources.parsed import ParsedFiles
from quayside.sources.yearly_text import FileParts
from quayside.workspace import resolve_output_folder, create_local_df
from quayside.years import LOAD_YEARS, YearRange

_SUMMARY_SCHEMA = (
    "fact string, source_year int, outcome string, "
    f"row_count bigint, measure_sum {TOTAL}, headings array<string>"
)


def _summarise_facts(
    parsed: ParsedFiles, facts: Mapping[str, DataFrame]
) -> dict[tuple[str, int], tuple]:
    """Return the row count, measure sum and populated headers for each non-empty fact and year."""

    def aggregate_by_year(name: str, df: DataFrame) -> DataFrame:
        populated = array(*(when(count(column) > 0, column) for column in df.columns))
        aggregates = (count("*"), F.sum(FACT_MEASURES[name]).cast(TOTAL), populated)
        by_year = df.groupBy(lit(name), "source_year").agg(*aggregates)
        return by_year.toDF("fact", "source_year", "rows", "total", "filled")

    summaries = {}
    for name, year, row_count, total, populated in union_by_name(
        map(aggregate_by_year, facts, facts.values())
    ).collect():
        header_mapping = get_published_headings(parsed, name, [year])
        summaries[name, year] = (
            row_count,
            total,
            sorted(header_mapping[c] for c in populated if c in header_mapping),
        )
    return summaries


def _write_file_errors(spark: SparkSession, file_parts: FileParts, output: str) -> None:
    for table, column, file_names in (
        (MISSING_FILES, "path", file_parts.missing if file_parts.downloads else []),
        (UNCLOSED_FILES, "path", file_parts.unclosed),
        (UNREADABLE_ARCHIVES, "file_name", file_parts.unreadable),
    ):
        if file_names:
            errors_df = create_local_df(
                spark, list(zip(file_names)), f"{column} string"
            )
            append_run(errors_df, f"{output}/{table}")


def checked_folder_load(
    spark: SparkSession,
    download_dir: str,
    output: str | None = None,
    years: YearRange = LOAD_YEARS,
    sink: Sink = CSV,
    strict: bool = False,
) -> DataFrame:
    """Load one publisher from a folder of ZIP and text files, validating the files and facts.

    No fact is written if there are no downloads, a year lacks a dataset or a file part has an
    unclosed quote. Those files are logged in ``missing_files`` or under ``quarantine``, along with
    long records and unreadable archives, and each check result is appended to ``audit``. Archive
    members are never extracted to disk, which prevents path traversal. With ``strict``, a malformed
    number raises an error.

    Returns one row per fact and year with the load outcome and statistics read back from the sink:
    the row count, the total time at berth or net weight, and the published headers of columns with
    at least one non-null value.
    """
    output = resolve_output_folder(spark, output)
    file_parts = FileParts.open(spark, download_dir, years, unpack=True)
    _write_file_errors(spark, file_parts, output)
    summaries = {(name, year): (0, None, []) for name in FACT_KEYS for year in years}
    if not file_parts.missing and not file_parts.unclosed:
        with file_parts.parse() as parsed:
            if strict:
                parsed.require_numbers()
            summaries |= _summarise_facts(
                parsed, append_facts(spark, parsed, output, years, sink)
            )

    completeness_check = has_yearly_files(years)
    file_count = len(file_parts.files)
    observed = {
        HAS_FILES: len(file_parts.downloads),
        completeness_check: completeness_check.minimum - len(file_parts.missing),
        Check("closed_files", "bad_file", file_count): file_count
        - len(file_parts.unclosed),
        HAS_CARGO: sum(summaries[CARGO_FACT, year][0] for year in years),
        HAS_BERTHINGS: sum(summaries[BERTHING_FACT, year][0] for year in years),
    }
    checks = list(observed)
    schema = ", ".join(f"{check.observed} bigint" for check in observed)
    counts = create_local_df(spark, [tuple(observed.values())], schema)
    append_run(build_audit_trail(counts, checks, keys=()), f"{output}/audit")
    load_outcome = counts.select(outcome(checks)).first().outcome
    rows = [(*key, load_outcome, *summary) for key, summary in summaries.items()]
    return create_local_df(spark, rows, _SUMMARY_SCHEMA)
