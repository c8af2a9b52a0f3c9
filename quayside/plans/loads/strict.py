"""All-or-nothing load: write each feed in full or report its first validation error."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, lit

from quayside.operators.groups import first_per_key
from quayside.operators.joins import union_by_name
from quayside.plans.intake.files import build_quarantine_writes
from quayside.plans.loads.checked import with_counts
from quayside.plans.loads.file_facts import FACT_KEYS, build_fact
from quayside.plans.loads.yearly import write_facts
from quayside.schemas import BERTHING_FACT, CARGO_FACT, DATASETS
from quayside.sinks.store import append_run
from quayside.sources.landing import FeedFiles, deliveries, read_fetches
from quayside.sources.layout import BAD_WEIGHT, LONG_RECORD
from quayside.workspace import materialize, resolve_output_folder, run_concurrently
from quayside.years import LOAD_YEARS, YearRange


def _first_error_per_feed(
    missing_files_df: DataFrame, invalid_records_df: DataFrame
) -> DataFrame:
    """Return each feed's first error, ordered by year, dataset load order and record number."""
    errors_df = union_by_name(
        [
            missing_files_df.withColumn("problem", lit("missing_file")),
            invalid_records_df.where(col("problem").isin(LONG_RECORD, BAD_WEIGHT)),
        ]
    )
    dataset_order = array_position(
        lit([dataset.name for dataset in DATASETS]), col("dataset")
    )
    order_cols = ["source_year", "turn", "record_no"]
    return first_per_key(
        errors_df.withColumn("turn", dataset_order), ["feed_id"], order_cols
    )


def strict_feed_load(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    years: YearRange = LOAD_YEARS,
) -> DataFrame:
    """Write both fact tables for valid feeds and report the first error of each rejected feed.

    A missing file, a long record or a malformed weight in any of ``years`` rejects a feed before
    any of its rows are written. Those years are overwritten with exactly the loaded feeds.
    Returns each feed's outcome and stored row counts, and appends them to ``feed_outcomes``.
    """
    output, fetches_df = resolve_output_folder(spark, output), read_fetches(
        spark, data_dir
    )
    feeds_df = fetches_df.select("feed_id").distinct()
    feed_files = FeedFiles.open(deliveries(fetches_df), years=years)
    with feed_files.parse() as parsed:
        errors_df = _first_error_per_feed(
            feed_files.missing_files(feeds_df, DATASETS, years), parsed.faults()
        )
        outcomes_df = materialize(
            feeds_df.join(errors_df, "feed_id", "left").selectExpr(
                "feed_id",
                "coalesce(problem, 'loaded') AS outcome",
                "path",
                "record_no",
                f"if(problem = '{BAD_WEIGHT}', raw_value, NULL) AS raw_value",
            )
        )
        valid_files = parsed.only(
            outcomes_df.where("outcome = 'loaded'").select("feed_id")
        )
        facts = {name: build_fact(valid_files, name) for name in FACT_KEYS}
        stored_facts, *_ = run_concurrently(
            spark,
            lambda: write_facts(spark, facts, output, years),
            *build_quarantine_writes(feed_files, output),
        )
    berthings_df, cargo_df = (
        stored_facts[name].table.where(years.holds())
        for name in (BERTHING_FACT, CARGO_FACT)
    )
    summary_df = with_counts(
        outcomes_df, berthing_rows=berthings_df, cargo_rows=cargo_df
    )
    return append_run(summary_df, f"{output}/feed_outcomes")
