"""Shared building blocks for streaming jobs: file sources, checkpointing and output tables."""

from __future__ import annotations

import uuid
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, floor, lit, pmod
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from quayside.schemas import DATASETS, FETCH_SCHEMA, FETCH_TABLE
from quayside.sinks.store import (
    read_or_empty,
    overwrite_given_partitions,
    write_partitions,
)
from quayside.workspace import make_folder, get_shuffle_partitions

STREAM_SCHEMAS = {FETCH_TABLE: FETCH_SCHEMA} | {d.table: d.raw_schema for d in DATASETS}

NUM_BUCKETS = 256
ID_RANGE_SIZE = 1 << 16

# Streaming jobs write each row several times, so stronger compression than the default pays off.
CODEC = "zstd"

_ATTEMPT_ID_KEY = "mapreduce.job.application.attempt.id"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply RocksDB state store and shuffle partition defaults for any unset configs.

    A query copies the session config on start, so the defaults can be unset right afterwards.
    """
    defaults = {
        "spark.sql.shuffle.partitions": str(get_shuffle_partitions(spark)),
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        # Tracking the row count costs an extra lookup per write.
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
        # No job emits rows on a watermark alone, and the next batch with data evicts old state.
        "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    }
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame and unpersist it on exit, so data does not accumulate across batches."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


class StreamJob(ABC):
    """Base class for streaming queries over the Parquet files in ``<folder>/inbox/<table>``.

    Output tables and the checkpoint are stored under the same folder, so a job restarted on that
    folder resumes where the previous run stopped.
    """

    tables: tuple[str, ...]

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.inbox = f"{folder}/inbox"
        self.progress = f"{folder}/progress"

    @abstractmethod
    def writer(self) -> DataStreamWriter:
        """Return the stream writer that defines the query and its sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def source(self, table: str) -> DataFrame:
        """Return a streaming DataFrame over a table's inbox folder."""
        make_folder(self.spark, f"{self.inbox}/{table}")
        return self.spark.readStream.schema(STREAM_SCHEMAS[table]).parquet(
            f"{self.inbox}/{table}"
        )

    def start(self, **trigger_options: str | bool) -> StreamingQuery:
        """Start or resume the query with the given trigger, e.g. ``processingTime="1 minute"``."""
        writer = self.writer().option("checkpointLocation", self.progress)
        with _state_store_defaults(self.spark):
            return writer.trigger(**trigger_options).start()

    def catch_up(self) -> list[int]:
        """Process all available input, then stop and return the processed batch IDs."""
        query = self.start(availableNow=True)
        query.awaitTermination()
        return [p.batchId for p in query.recentProgress if "addBatch" in p.durationMs]


class BatchTable:
    """A table partitioned by micro-batch ID, then by any columns in ``by``.

    Writes are idempotent: replaying a batch after a failure overwrites its rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        by: Sequence[str] = (),
    ) -> None:
        self.spark, self.path, self.by = spark, path, by
        self.columns = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Write ``rows`` to the given batch's partition."""
        batch_df = rows.select(*self.columns.names, lit(batch_id).alias("batch"))
        write_partitions(batch_df, self.path, ["batch", *self.by])

    def read(self) -> DataFrame:
        """Read all batches, including the ``batch`` partition column."""
        schema = StructType(list(self.columns)).add("batch", "long")
        return read_or_empty(self.spark, self.path, schema)

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read a single batch."""
        return read_or_empty(self.spark, f"{self.path}/batch={batch_id}", self.columns)


class BucketTable:
    """A current-state table partitioned by source year and a ``bucket`` derived from ``key``.

    Each range of ``run`` consecutive IDs maps to one bucket, so a batch of recent IDs affects few
    partitions. Only the affected partitions are read and written.
    """

    _BY = ("source_year", "bucket")

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Column,
        run: int,
    ) -> None:
        self.spark, self.path = spark, path
        self.columns = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._bucket = (
            pmod(floor(key / run), lit(NUM_BUCKETS)).cast("int").alias("bucket")
        )

    def touched_by(self, rows: DataFrame) -> list[tuple[int, int]]:
        """Collect the distinct partitions of ``rows``, at most ``NUM_BUCKETS`` per year."""
        return rows.select("source_year", self._bucket).distinct().collect()

    def read(self, partitions: Sequence[tuple[int, int]] | None = None) -> DataFrame:
        """Read the given partitions, or the whole table if ``partitions`` is None."""
        schema = StructType(list(self.columns)).add("bucket", "integer")
        df = read_or_empty(self.spark, self.path, schema)
        if partitions is not None:
            partition_id = col("source_year").cast("long") * NUM_BUCKETS + col("bucket")
            df = df.where(
                partition_id.isin(
                    [year * NUM_BUCKETS + bucket for year, bucket in partitions]
                )
            )
        return df.drop("bucket")

    def _placed(self, rows: DataFrame) -> DataFrame:
        return rows.select(*self.columns.names, self._bucket).hint(
            "rebalance", *self._BY
        )

    def append(self, rows: DataFrame) -> None:
        """Append ``rows`` to their partitions as new files."""
        # Use a random attempt ID: the default would also commit files left by a failed append.
        writer = self._placed(rows).write.option(
            _ATTEMPT_ID_KEY, uuid.uuid4().int >> 97
        )
        writer.parquet(self.path, "append", list(self._BY), compression=CODEC)

    def replace(
        self,
        rows: DataFrame,
        partitions: Sequence[tuple[int, int]],
        retained_df: DataFrame | None = None,
    ) -> None:
        """Overwrite and compact the given partitions with ``rows``, which may read from them.

        ``retained_df`` holds existing rows to preserve from those partitions. They are already
        co-located, so they are written back alongside ``rows`` without a shuffle.
        """
        output_df = self._placed(rows)
        if retained_df is not None:
            output_df = output_df.unionByName(
                retained_df.select(*self.columns.names, self._bucket)
            )
        overwrite_given_partitions(
            output_df, self.path, self._BY, partitions, compression=CODEC
        )
