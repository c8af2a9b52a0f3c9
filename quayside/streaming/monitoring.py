"""Monitoring jobs for the berthing stream: overdue duration alerts and daily port activity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, lit
from pyspark.sql.streaming import DataStreamWriter

from quayside.functions.calendar import day_interval, to_moment
from quayside.operators.joins import union_by_name
from quayside.plans.facts.berthing import BERTHING_ID
from quayside.schemas import BERTHINGS, DURATIONS
from quayside.sources.tables import cast_columns
from quayside.streaming.backfill import DEFAULT_PERIODS, backfill
from quayside.streaming.job import (
    ID_RANGE_SIZE,
    BatchTable,
    BucketTable,
    StreamJob,
    cached,
)
from quayside.workspace import resolve_output_folder, run_concurrently

_ALERT_SCHEMA = "berthing_seq bigint, source_year int, idatracacao bigint, cdporto string, due_at timestamp_ntz"
_RECEIPT_SCHEMA = "idatracacao bigint, source_year int, received_at timestamp_ntz"
_PORT_DAY_KEY = ("cdporto", "berthing_day")
_COUNT_COLUMNS = ("berthings", "vessels", "late_lines")


def _stream_time(batch_df: DataFrame) -> Column:
    """Return the batch's latest ``received_at``. Rows arrive in order, so it acts as a watermark."""
    max_received_at = batch_df.agg(F.max("received_at").cast("string")).first()[0]
    return lit(max_received_at).cast("timestamp_ntz")


class OverdueDurationsStream(StreamJob):
    """Appends an alert for each berthing row whose durations have not arrived by its deadline.

    Durations received at any earlier time count, so each ID's first arrival time is retained
    indefinitely. Pending rows carry over between batches until stream time passes their deadline.
    """

    tables = (BERTHINGS.table, DURATIONS.table)

    def __init__(self, spark: SparkSession, folder: str, due_days: int = 7) -> None:
        super().__init__(spark, folder)
        berthings_df = cast_columns(self.source(BERTHINGS.table), BERTHINGS).select(
            *BERTHING_ID,
            "received_at",
            "cdporto",
            col("seq").alias("berthing_seq"),
            (col("received_at") + day_interval(due_days)).alias("due_at"),
        )
        durations_df = self.source(DURATIONS.table).select(*BERTHING_ID, "received_at")
        self.lines = union_by_name([berthings_df, durations_df]).dropna(
            subset="idatracacao"
        )
        self.receipts = BucketTable(
            spark,
            f"{folder}/receipts",
            _RECEIPT_SCHEMA,
            col("idatracacao"),
            ID_RANGE_SIZE,
        )
        self.waiting = BatchTable(spark, f"{folder}/waiting", _ALERT_SCHEMA)
        self.alerts = BatchTable(
            spark, f"{folder}/alerts", f"{_ALERT_SCHEMA}, closing boolean", ["closing"]
        )

    def _waiting_after(self, batch_id: int) -> DataFrame:
        """Return the rows pending after a batch, excluding any that ``close`` has alerted on."""
        closed_df = self.alerts.read_batch(batch_id).where("closing")
        return self.waiting.read_batch(batch_id).join(
            closed_df, "berthing_seq", "left_anti"
        )

    def settle(self, batch_df: DataFrame, batch_id: int) -> None:
        """Match pending and new berthings to all durations received, and alert on overdue rows."""
        first_received_at = F.min("received_at").alias("received_at")
        durations_df = batch_df.where("due_at IS NULL")
        if partitions := self.receipts.touched_by(durations_df):
            combined_df = union_by_name([self.receipts.read(partitions), durations_df])
            self.receipts.replace(
                combined_df.groupBy(*BERTHING_ID).agg(first_received_at), partitions
            )

        new_berthings_df = batch_df.dropna(subset="due_at").drop("received_at")
        pending_df = union_by_name(
            [self._waiting_after(batch_id - 1), new_berthings_df]
        )
        receipts_df = self.receipts.read(self.receipts.touched_by(pending_df))
        joined_df = pending_df.join(receipts_df, list(BERTHING_ID), "left")
        is_overdue = coalesce(col("due_at") < _stream_time(batch_df), lit(False))
        with cached(
            joined_df.where("received_at IS NULL OR received_at > due_at")
        ) as unresolved_df:
            self.alerts.write(
                unresolved_df.where(is_overdue).withColumn("closing", lit(False)),
                batch_id,
            )
            self.waiting.write(unresolved_df.where(~is_overdue), batch_id)

    def close(self, last_batch: int) -> None:
        """Flush all pending rows as alerts. They are not alerted on again if more input arrives."""
        pending_df = self.waiting.read_batch(last_batch)
        self.alerts.write(pending_df.withColumn("closing", lit(True)), last_batch)

    def writer(self) -> DataStreamWriter:
        return self.lines.writeStream.foreachBatch(self.settle)

    def result(self) -> DataFrame:
        return self.alerts.read().drop("batch", "closing")


def stream_overdue_durations(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    periods: int = DEFAULT_PERIODS,
    due_days: int = 7,
) -> DataFrame:
    """Alert on overdue durations, since the fact table omits a berthing until they arrive."""
    job = OverdueDurationsStream(spark, resolve_output_folder(spark, output), due_days)
    job.close(last_batch=backfill(job, data_dir, periods))
    return job.result()


class DailyActivityStream(StreamJob):
    """Counts berthings and distinct vessels per port and day, routing late rows to a side table.

    Lateness depends on each row's own ``received_at``, not on batch boundaries. Each batch writes
    its incremental counts. Vessel deduplication state is retained only while the day is open.
    """

    tables = (BERTHINGS.table,)

    def __init__(self, spark: SparkSession, folder: str, open_days: int = 30) -> None:
        super().__init__(spark, folder)
        self.closing = col("berthing_day").cast("timestamp_ntz") + day_interval(
            1 + open_days
        )
        self.lines = (
            cast_columns(self.source(BERTHINGS.table), BERTHINGS)
            .withColumn("berthing_day", to_moment(col("data_atracacao")).cast("date"))
            .dropna(subset=list(_PORT_DAY_KEY))
        )
        key_ddl = "cdporto string, berthing_day date"
        counts_ddl = ", ".join(f"{name} bigint" for name in _COUNT_COLUMNS)
        self.late = BatchTable(spark, f"{folder}/late_lines", self.lines.schema)
        self.seen = BatchTable(
            spark, f"{folder}/open_days", f"{key_ddl}, embarcacao string"
        )
        self.counts = BatchTable(
            spark, f"{folder}/daily_counts", f"{key_ddl}, {counts_ddl}"
        )

    def count(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch's incremental counts, late rows and updated vessel state."""
        is_late = col("received_at") >= self.closing
        seen_df = self.seen.read_batch(batch_id - 1).withColumn("known", lit(True))
        visits_df = (
            union_by_name(
                [
                    batch_df.select(
                        *_PORT_DAY_KEY, "embarcacao", is_late.alias("is_late")
                    ),
                    seen_df,
                ]
            )
            .groupBy(*_PORT_DAY_KEY, "embarcacao")
            .agg(
                count_if(~col("is_late")).alias("on_time"),
                count_if("is_late").alias("late"),
                count_if("known").alias("known"),
            )
        )
        is_new_vessel = expr("embarcacao IS NOT NULL AND on_time > 0 AND known = 0")
        increments_df = (
            visits_df.where("on_time + late > 0")
            .groupBy(*_PORT_DAY_KEY)
            .agg(
                F.sum("on_time").alias("berthings"),
                count_if(is_new_vessel).alias("vessels"),
                F.sum("late").alias("late_lines"),
            )
        )
        with cached(batch_df):
            is_open = coalesce(self.closing > _stream_time(batch_df), lit(True))
            run_concurrently(
                self.spark,
                lambda: self.counts.write(increments_df, batch_id),
                lambda: self.late.write(batch_df.where(is_late), batch_id),
                lambda: self.seen.write(
                    visits_df.where("on_time + known > 0").where(is_open), batch_id
                ),
            )

    def writer(self) -> DataStreamWriter:
        return self.lines.writeStream.foreachBatch(self.count)

    def result(self) -> DataFrame:
        totals = [F.sum(name).alias(name) for name in _COUNT_COLUMNS]
        return self.counts.read().groupBy(*_PORT_DAY_KEY).agg(*totals)


def stream_daily_port_activity(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    periods: int = DEFAULT_PERIODS,
    open_days: int = 30,
) -> DataFrame:
    """Count streamed berthings per port and day, with an allowed lateness of ``open_days``."""
    job = DailyActivityStream(spark, resolve_output_folder(spark, output), open_days)
    backfill(job, data_dir, periods)
    return job.result()
