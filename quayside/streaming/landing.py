"""Streaming ingestion of fetched files from the landing zone."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import DataStreamWriter

from quayside.functions.urls import yearly_file_name
from quayside.operators.joins import union_by_name
from quayside.plans.intake.fetches import UNREADABLE_ARCHIVES
from quayside.plans.intake.files import LONG_RECORDS, UNCLOSED_FILES
from quayside.schemas import DATASETS, FETCH_TABLE, Dataset
from quayside.sources.landing import FEED_YEAR_KEY, FILE_KEY, FeedFiles, deliveries
from quayside.sources.layout import OVERFLOW_COLUMN, Layout
from quayside.sources.parsed import ParsedFiles
from quayside.streaming.backfill import DEFAULT_PERIODS, backfill
from quayside.streaming.job import BatchTable, BucketTable, StreamJob
from quayside.workspace import (
    materialize,
    resolve_output_folder,
    release,
    run_concurrently,
)

_VERSION_SCHEMA = "feed_id bigint, source_year int, dataset string, file_id bigint"
_FEED_RANGE_SIZE = 256


def _staged_schema(dataset: Dataset) -> str:
    fields_ddl = ", ".join(f"{field.name} {field.type}" for field in dataset.fields)
    lineage_ddl = "feed_id bigint, source_year int, file_id bigint, seq bigint"
    return f"{lineage_ddl}, {fields_ddl}, {OVERFLOW_COLUMN} string"


class LandingIngestionStream(StreamJob):
    """Extracts and parses each batch of fetches into one typed staging table per dataset.

    The file version with the highest ``file_id`` replaces all rows of older versions, regardless of
    arrival order, so the staging tables hold only current rows. A batch rewrites only the years and
    feed buckets it has files for. Schemas are fixed: undeclared columns go into one JSON column.
    """

    tables = (FETCH_TABLE,)

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)

        def make_bucket_table(name: str, schema: str) -> BucketTable:
            return BucketTable(
                spark, f"{folder}/{name}", schema, col("feed_id"), _FEED_RANGE_SIZE
            )

        def make_error_table(name: str, schema: str) -> BatchTable:
            return BatchTable(
                spark, f"{folder}/{name}", f"file_id long, feed_id long, {schema}"
            )

        self.editions = make_bucket_table("editions", _VERSION_SCHEMA)
        self.lines = {
            d: make_bucket_table(f"staged/{d.table}", _staged_schema(d))
            for d in DATASETS
        }
        self.long_records = make_error_table(
            LONG_RECORDS, "path string, record_no bigint, record string"
        )
        self.unclosed = make_error_table(UNCLOSED_FILES, "path string")
        self.unreadable = make_error_table(UNREADABLE_ARCHIVES, "file_name string")

    def stage(self, fetches_df: DataFrame, batch_id: int) -> None:
        """Stage one micro-batch. On replay, its versions are still the latest and are restaged."""
        landed_files = FeedFiles.open(deliveries(fetches_df))
        partitions = self.editions.touched_by(landed_files.files)
        versions = union_by_name(
            [self.editions.read(partitions), landed_files.files]
        ).groupBy(*FILE_KEY)
        latest_versions_df = materialize(
            versions.agg(F.max("file_id").alias("file_id"))
        )
        new_files = landed_files.only(latest_versions_df)
        layouts = {dataset: Layout.fixed(dataset) for dataset in DATASETS}
        parse = partial(new_files.records, keep=["file_id"])

        def merge_dataset(dataset: Dataset) -> None:
            replaced_df = new_files.files.where(col("dataset") == dataset.name)
            retained_df = (
                self.lines[dataset]
                .read(partitions)
                .join(replaced_df, list(FEED_YEAR_KEY), "left_anti")
            )
            self.lines[dataset].replace(
                union_by_name([retained_df, parsed.lines(dataset)]), partitions
            )

        with ParsedFiles.store(
            self.spark, parse, layouts, ["file_id", *FEED_YEAR_KEY]
        ) as parsed:
            run_concurrently(
                self.spark,
                *(partial(merge_dataset, dataset) for dataset in DATASETS),
                lambda: self.long_records.write(parsed.long_records(), batch_id),
                lambda: self.unclosed.write(new_files.unclosed_files(), batch_id),
                lambda: self.unreadable.write(
                    new_files.unreadable_archives(), batch_id
                ),
            )
        self.editions.replace(latest_versions_df, partitions)
        release(landed_files.blocks, landed_files.files, latest_versions_df)

    def writer(self) -> DataStreamWriter:
        return self.source(FETCH_TABLE).writeStream.foreachBatch(self.stage)

    def result(self) -> DataFrame:
        def add_path(df: DataFrame, dataset: Column) -> DataFrame:
            return df.withColumn(
                "path", yearly_file_name(col("source_year"), dataset, ".txt")
            )

        staged_dfs = [
            add_path(table.read(), lit(dataset.name)).select("file_id", "path", "seq")
            for dataset, table in self.lines.items()
        ]
        rejected_df = (
            self.long_records.read().select("file_id", "path", "record_no").distinct()
        )
        counts_df = (
            union_by_name([*staged_dfs, rejected_df])
            .groupBy("file_id", "path")
            .agg(
                count("seq").alias("staged_rows"),
                count("record_no").alias("rejected_rows"),
            )
        )
        versions_df = add_path(self.editions.read(), col("dataset"))
        summary_df = versions_df.join(counts_df, ["file_id", "path"], "left").fillna(0)
        return summary_df.select(*FILE_KEY, "file_id", "staged_rows", "rejected_rows")


def stream_landing_intake(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    periods: int = DEFAULT_PERIODS,
) -> DataFrame:
    """Stage yearly files as they arrive and return staged and rejected row counts per file."""
    job = LandingIngestionStream(spark, resolve_output_folder(spark, output))
    backfill(job, data_dir, periods)
    return job.result()
