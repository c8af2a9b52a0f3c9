"""Read delivered yearly files, report schema drift and quarantine malformed records."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, array_position, col, explode, lit

from quayside.functions.delimited import split_fields
from quayside.operators.joins import join_summary
from quayside.plans.intake.fetches import UNREADABLE_ARCHIVES
from quayside.schemas import BERTHINGS, TEXT, Dataset
from quayside.sinks.store import YEAR_PARTITION_COLUMNS, append_run
from quayside.sources.archives import unpack_headers
from quayside.sources.landing import (
    FEED_YEAR_KEY,
    FeedFiles,
    get_latest_versions,
    deliveries,
    read_fetches,
    unpack_yearly_versions,
)
from quayside.sources.layout import filter_loadable_records
from quayside.workspace import materialize, resolve_output_folder, run_concurrently
from quayside.years import LOAD_YEARS, YearRange

LONG_RECORDS = "quarantine/long_records"
UNCLOSED_FILES = "quarantine/unclosed_files"
MISSING_FILES = "missing_files"


def build_quarantine_writes(
    feed_files: FeedFiles, output: str
) -> list[Callable[[], DataFrame]]:
    """Return deferred writes that log unreadable archives and files with an unclosed quote."""
    return [
        lambda: append_run(feed_files.unclosed_files(), f"{output}/{UNCLOSED_FILES}"),
        lambda: append_run(
            feed_files.unreadable_archives(), f"{output}/{UNREADABLE_ARCHIVES}"
        ),
    ]


def open_schema_scan(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    dataset: Dataset = BERTHINGS,
    years: YearRange = LOAD_YEARS,
    show: Sequence[str] = ("observacao", "revisao"),
) -> DataFrame:
    """Load one dataset from all feeds into a single typed table, merging the files' schemas.

    The stored table has every column found in any file; missing files are logged separately.
    The result has the dataset's required columns plus those named in ``show``.
    """
    output = resolve_output_folder(spark, output)
    fetches = read_fetches(spark, data_dir)
    feed_files = FeedFiles.open(deliveries(fetches), [dataset], years)
    missing = feed_files.missing_files(
        fetches.select("feed_id").distinct(), [dataset], years
    )
    records = feed_files.records(feed_files.layouts[dataset])
    loadable_records = filter_loadable_records(records).withColumnRenamed(
        "seq", "record_no"
    )
    stored, _ = run_concurrently(
        spark,
        lambda: append_run(
            loadable_records, f"{output}/{dataset.table}", YEAR_PARTITION_COLUMNS
        ),
        lambda: append_run(missing, f"{output}/{MISSING_FILES}"),
    )
    required = [field.name for field in dataset.fields if field.required]
    missing_columns = {
        name: lit(None).cast(TEXT) for name in show if name not in stored.columns
    }
    return stored.withColumns(missing_columns).select(
        *FEED_YEAR_KEY, "record_no", *required, *show
    )


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each column's file counts and position range by dataset and year."""
    group_keys = ["dataset", "source_year"]
    delivered = deliveries(read_fetches(spark, data_dir))
    files = get_latest_versions(
        unpack_yearly_versions(delivered, unpack=unpack_headers)
    )
    header_counts = materialize(files.groupBy(*group_keys, "header").count())
    file_counts = header_counts.groupBy(*group_keys).agg(F.sum("count").alias("files"))
    position = array_position("names", col("column_name")).cast("int")
    column_stats = (
        header_counts.withColumn("names", split_fields(col("header")))
        .withColumn("column_name", explode(array_distinct("names")))
        .groupBy(*group_keys, "column_name")
        .agg(
            F.sum("count").alias("files_with"),
            F.min(position).alias("min_position"),
            F.max(position).alias("max_position"),
        )
    )
    return join_summary(column_stats, file_counts, group_keys).select(
        *group_keys,
        "column_name",
        "files_with",
        (col("files") - col("files_with")).alias("files_without"),
        "min_position",
        "max_position",
    )


def bad_record_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine delivered records whose field count does not match the header."""
    feed_files = FeedFiles.open(deliveries(read_fetches(spark, data_dir)))
    malformed_records = feed_files.misshapen_records().drop("source_year", "dataset")
    return append_run(
        malformed_records,
        f"{resolve_output_folder(spark, output)}/quarantine/bad_records",
    )
