"""Streaming jobs that deduplicate cargo rows and maintain the cargo fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, current_timestamp, lit
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from quayside.operators.joins import split_by_bloom_filter, union_by_name
from quayside.plans.facts.cargo import CARGO_ID, CARGO_KEY, CargoLines, build_cargo_fact
from quayside.schemas import BERTHINGS, CARGO, CARGO_FACT, ITEMS
from quayside.sources.tables import read_typed, cast_columns
from quayside.streaming.backfill import DEFAULT_PERIODS, backfill
from quayside.streaming.job import (
    ID_RANGE_SIZE,
    BatchTable,
    BucketTable,
    StreamJob,
    cached,
)
from quayside.workspace import materialize, resolve_output_folder, release
from quayside.years import LOAD_YEARS, YearRange

COMPACT_EVERY = 16


class CargoDedupStream(StreamJob):
    """Deduplicates cargo rows by content, with no time limit, and appends each first occurrence.

    Uses an aggregation rather than ``dropDuplicates`` so that heavily duplicated rows are combined
    map-side instead of being shuffled to a single task.
    """

    tables = (CARGO.table,)

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        payload_df = self.source(CARGO.table).drop("seq", "received_at")
        # In a stream, current_timestamp() is the batch timestamp, which is stable across retries.
        timestamped_df = payload_df.withColumn("batch_time", current_timestamp())
        self.first_copies = (
            timestamped_df.groupBy(*payload_df.columns)
            .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
            .where("is_new")
        )
        self.lines = BatchTable(spark, f"{folder}/{CARGO.table}", payload_df.schema)

    def writer(self) -> DataStreamWriter:
        return self.first_copies.writeStream.outputMode("update").foreachBatch(
            self.lines.write
        )

    def result(self) -> DataFrame:
        return self.lines.read().drop("batch")


def stream_cargo_dedup(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    periods: int = DEFAULT_PERIODS,
) -> DataFrame:
    """Deduplicate the cargo stream so that re-sent rows do not double-count tonnage."""
    job = CargoDedupStream(spark, resolve_output_folder(spark, output))
    backfill(job, data_dir, periods)
    return job.result()


class CargoFactStream(StreamJob):
    """Upserts the cargo fact from streams of cargo rows and items that arrive in any order.

    An item may arrive years after its cargo record, so inputs are kept in tables rather than in
    expiring state. Each batch is appended, and only the affected records are rebuilt. Appends
    accumulate files, so one batch in ``COMPACT_EVERY`` compacts the cargo id ranges it affects.
    The fact table contains only current rows.
    """

    tables = (CARGO.table, ITEMS.table)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        berthings: DataFrame,
        years: YearRange = LOAD_YEARS,
    ) -> None:
        super().__init__(spark, folder)
        cargo, items = (
            cast_columns(self.source(d.table), d)
            .where(years.holds())
            .drop("received_at")
            for d in (CARGO, ITEMS)
        )
        self.cargo_columns = cargo.columns
        self.berthings = berthings
        items = items.dropna(subset="idcarga").withColumn("is_item", lit(True))
        self.arrivals = union_by_name([cargo.withColumn("is_item", lit(False)), items])

        # Records with a null id have no items, so distribute them by sequence number instead.
        def create_table(name: str, schema: StructType, seq_column: str) -> BucketTable:
            bucket_key = coalesce("idcarga", seq_column)
            return BucketTable(
                spark, f"{folder}/{name}", schema, bucket_key, ID_RANGE_SIZE
            )

        lines_schema = StructType(list(self.arrivals.schema)).add("batch", "long")
        self.lines = create_table("lines", lines_schema, "seq")
        self.fact = create_table(
            CARGO_FACT, self._fact_rows(self.lines.read([]), []).schema, "cargo_seq"
        )

    def _fact_rows(self, df: DataFrame, buckets: list[tuple[int, int]]) -> DataFrame:
        cargo = df.where("NOT is_item").select(self.cargo_columns)
        items = df.where("is_item")
        year_filter = col("source_year").isin(sorted({year for year, _ in buckets}))
        return build_cargo_fact(
            CargoLines(cargo, items, self.berthings.where(year_filter))
        )

    def _add(
        self, existing_df: DataFrame, new_df: DataFrame, buckets: list[tuple[int, int]]
    ) -> None:
        """Append new input rows and rebuild the fact rows of the affected records.

        The input and fact tables use the same Bloom filter, so a false positive is simply rebuilt.
        """
        self.lines.append(new_df)
        new_ids, existing_ids = (
            df.select(*CARGO_ID).distinct() for df in (new_df, existing_df)
        )
        updated_ids = materialize(
            existing_ids.join(new_ids, list(CARGO_ID), "left_semi")
        )
        affected_df = materialize(
            split_by_bloom_filter(existing_df, updated_ids, CARGO_ID)[0]
        )
        _, unchanged_df = split_by_bloom_filter(
            self.fact.read(buckets), updated_ids, CARGO_ID
        )
        self.fact.replace(
            self._fact_rows(union_by_name([affected_df, new_df]), buckets),
            buckets,
            unchanged_df,
        )
        release(updated_ids, affected_df)

    def _rewrite(
        self, existing_df: DataFrame, new_df: DataFrame, buckets: list[tuple[int, int]]
    ) -> None:
        """Fully rewrite the given buckets of both tables from their input rows."""
        self.lines.replace(union_by_name([existing_df, new_df]), buckets)
        self.fact.replace(self._fact_rows(self.lines.read(buckets), buckets), buckets)

    def upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a batch into the input and fact tables.

        A retry first drops the rows from its earlier attempt and does not rely on a partially
        written fact table.
        """
        with cached(batch_df):
            if buckets := self.lines.touched_by(batch_df):
                stored_df = self.lines.read(buckets)
                in_batch = col("batch") == batch_id
                needs_rewrite = (batch_id + 1) % COMPACT_EVERY == 0 or stored_df.where(
                    in_batch
                ).count() > 0
                new_df = batch_df.withColumn("batch", lit(batch_id).cast("long"))
                (self._rewrite if needs_rewrite else self._add)(
                    stored_df.where(~in_batch), new_df, buckets
                )

    def writer(self) -> DataStreamWriter:
        return self.arrivals.writeStream.foreachBatch(self.upsert)

    def result(self) -> DataFrame:
        return self.fact.read()


def stream_cargo_fact(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    periods: int = DEFAULT_PERIODS,
    years: YearRange = LOAD_YEARS,
) -> DataFrame:
    """Maintain the cargo fact table from streams of cargo records and container items."""
    berthings = read_typed(spark, data_dir, BERTHINGS, years)
    job = CargoFactStream(spark, resolve_output_folder(spark, output), berthings, years)
    backfill(job, data_dir, periods)
    return job.result().select(
        *CARGO_KEY,
        "source_year",
        "idcarga",
        "ano",
        "mes",
        "cdmercadoria",
        "peso_liquido",
    )
