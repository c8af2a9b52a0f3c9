"""Streaming jobs that maintain the berthing fact table and the monthly report."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    floor,
    sequence,
    timestamp_seconds,
)
from pyspark.sql.streaming import DataStreamWriter

from quayside.functions.calendar import SECONDS_PER_DAY, day_interval, epoch_seconds
from quayside.operators.joins import union_by_name
from quayside.plans.facts.berthing import BERTHING_ID, BERTHING_KEY
from quayside.plans.facts.totals import roll_up_totals, with_duration_totals
from quayside.plans.reports.berthings import summarise_totals
from quayside.plans.reports.scopes import DEFAULT_SCOPES, Scope
from quayside.schemas import BERTHING_FACT, BERTHINGS, DURATIONS, Dataset
from quayside.sinks.store import (
    YEAR_PARTITION_COLUMNS,
    create_empty_df,
    read_or_empty,
    write_partitions,
)
from quayside.sources.tables import read_typed, cast_columns
from quayside.streaming.backfill import DEFAULT_PERIODS, backfill
from quayside.streaming.job import BatchTable, StreamJob, cached
from quayside.workspace import resolve_output_folder, run_concurrently, create_local_df
from quayside.years import LOAD_YEARS, REPORT_YEARS, YearRange

_BERTHING_COLUMNS = ("ano", "mes", "sguf", "regiao_geografica")
_ARRIVAL_SCHEMA = "table_name string, seq bigint, idatracacao bigint, source_year int, received_at timestamp_ntz"


class BerthingFactStream(StreamJob):
    """Joins berthing and duration rows received at most ``wait_days`` apart and appends the pairs.

    Both streams should arrive ordered by ``received_at``, to within ``delay_days``. Watermarks then
    evict a row from the join state once no match can arrive. Rows that arrive later than that may
    miss their matches, so they are recorded in ``late_lines``.
    """

    tables = (BERTHINGS.table, DURATIONS.table)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        wait_days: int = 30,
        years: YearRange = LOAD_YEARS,
        delay_days: int = 1,
    ) -> None:
        super().__init__(spark, folder)
        self.wait_days = wait_days
        self.delay_days = delay_days
        self._lines = {
            dataset: cast_columns(self.source(dataset.table), dataset).where(
                years.holds()
            )
            for dataset in (BERTHINGS, DURATIONS)
        }
        self.fact = BatchTable(
            spark,
            f"{folder}/{BERTHING_FACT}",
            self._pairs.schema,
            YEAR_PARTITION_COLUMNS,
        )
        self.late = BatchTable(spark, f"{folder}/late_lines", _ARRIVAL_SCHEMA)
        self.clocks = BatchTable(
            spark, f"{folder}/clocks", "table_name string, second bigint"
        )

    def _side(
        self, dataset: Dataset, prefix: str, time_buckets: Column, *columns: str
    ) -> DataFrame:
        return (
            self._lines[dataset]
            .select(
                *BERTHING_ID,
                *columns,
                explode(time_buckets).alias("span"),
                col("seq").alias(f"{prefix}_seq"),
                col("received_at").alias(f"{prefix}_received"),
                timestamp_seconds(epoch_seconds(col("received_at"))).alias(
                    f"{prefix}_clock"
                ),
            )
            .withWatermark(f"{prefix}_clock", f"{self.delay_days} days")
        )

    @cached_property
    def _pairs(self) -> DataFrame:
        # Also join on a time bucket of twice the wait, to spread skewed ids across partitions.
        wait_secs = self.wait_days * SECONDS_PER_DAY
        event_time = epoch_seconds(col("received_at"))
        bucket, min_bucket, max_bucket = (
            floor((event_time + offset) / (2 * wait_secs + 1))
            for offset in (0, -wait_secs, wait_secs)
        )
        berthings = self._side(BERTHINGS, "berthing", array(bucket), *_BERTHING_COLUMNS)
        durations = self._side(
            DURATIONS, "times", sequence(min_bucket, max_bucket), *DURATIONS.measures
        )
        # The event-time range bounds the join state. Those columns depend on the session time zone,
        # so allow one extra day.
        max_interval = f"INTERVAL {self.wait_days + 1} DAYS"
        return (
            berthings.join(durations, [*BERTHING_ID, "span"])
            .where(f"times_clock >= berthing_clock - {max_interval}")
            .where(f"times_clock <= berthing_clock + {max_interval}")
            .where(
                expr("abs(times_received - berthing_received)")
                <= day_interval(self.wait_days)
            )
            .select(
                *BERTHING_KEY,
                "source_year",
                "idatracacao",
                *_BERTHING_COLUMNS,
                *DURATIONS.measures,
            )
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a batch's joined rows and record input rows behind both streams' watermarks."""
        event_time = epoch_seconds(col("received_at"))
        max_event_times = dict(self.clocks.read_batch(batch_id - 1).collect())
        with cached(batch_df):
            arrivals_df = batch_df.dropna(subset="table_name")
            writes = [
                partial(self.fact.write, batch_df.where("table_name IS NULL"), batch_id)
            ]
            if len(max_event_times) == len(self.tables):
                watermark = (
                    min(max_event_times.values()) - self.delay_days * SECONDS_PER_DAY
                )
                writes.append(
                    partial(
                        self.late.write,
                        arrivals_df.where(event_time <= watermark),
                        batch_id,
                    )
                )
            for table, latest in (
                arrivals_df.groupBy("table_name").agg(F.max(event_time)).collect()
            ):
                max_event_times[table] = max(latest, max_event_times.get(table, latest))
            event_times_df = create_local_df(
                self.spark, list(max_event_times.items()), self.clocks.columns.toDDL()
            )
            run_concurrently(
                self.spark,
                *writes,
                partial(self.clocks.write, event_times_df, batch_id),
            )

    def writer(self) -> DataStreamWriter:
        arrival_dfs = (
            df.selectExpr(
                f"'{dataset.table}' AS table_name", "seq", *BERTHING_ID, "received_at"
            )
            for dataset, df in self._lines.items()
        )
        return union_by_name([self._pairs, *arrival_dfs]).writeStream.foreachBatch(
            self.store
        )

    def result(self) -> DataFrame:
        return self.fact.read().drop("batch")


def stream_berthing_fact(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    periods: int = DEFAULT_PERIODS,
    wait_days: int = 30,
    years: YearRange = LOAD_YEARS,
    delay_days: int = 1,
) -> DataFrame:
    """Build the berthing fact with a time-bounded stream-stream join of berthings and durations."""
    job = BerthingFactStream(
        spark, resolve_output_folder(spark, output), wait_days, years, delay_days
    )
    backfill(job, data_dir, periods)
    return job.result()


class MonthlyReportStream(StreamJob):
    """Joins each batch of durations to static berthings and rewrites the monthly report.

    Each batch updates exact running totals per area and month, so late rows are never dropped.
    """

    tables = (DURATIONS.table,)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        berthings: DataFrame,
        scopes: Sequence[Scope] = DEFAULT_SCOPES,
        report_years: YearRange = REPORT_YEARS,
        years: YearRange = LOAD_YEARS,
    ) -> None:
        super().__init__(spark, folder)
        self.berthings = berthings.where(years.holds() & report_years.holds("ano"))
        self.durations = cast_columns(self.source(DURATIONS.table), DURATIONS)
        self.summarise = partial(
            summarise_totals, scopes=scopes, report_years=report_years
        )
        template_df = with_duration_totals(
            berthings, create_empty_df(spark, self.durations.schema)
        )
        self.totals = BatchTable(
            spark,
            f"{folder}/totals",
            roll_up_totals(template_df, *_BERTHING_COLUMNS).schema,
        )
        self.path, self.schema = (
            f"{folder}/monthly_berthing_report",
            self.summarise(template_df).schema,
        )

    def update(self, durations: DataFrame, batch_id: int) -> None:
        """Add a batch to the previous running totals and write the updated report."""
        # Push the batch's year and id ranges down to the scan to skip all other berthings.
        berthings = self.berthings
        key_ranges = durations.agg(
            *(array(F.min(key), F.max(key)) for key in BERTHING_ID)
        ).first()
        for key, (low, high) in zip(BERTHING_ID, key_ranges):
            berthings = berthings.where(col(key).between(low, high))
        batch_totals_df = with_duration_totals(berthings, durations)
        totals_df = union_by_name(
            [self.totals.read_batch(batch_id - 1), batch_totals_df]
        )
        self.totals.write(roll_up_totals(totals_df, *_BERTHING_COLUMNS), batch_id)
        write_partitions(
            self.summarise(self.totals.read_batch(batch_id)), self.path, ["ano"]
        )

    def writer(self) -> DataStreamWriter:
        return self.durations.writeStream.foreachBatch(self.update)

    def result(self) -> DataFrame:
        return read_or_empty(self.spark, self.path, self.schema)


def stream_monthly_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    periods: int = DEFAULT_PERIODS,
    scopes: Sequence[Scope] = DEFAULT_SCOPES,
    report_years: YearRange = REPORT_YEARS,
    years: YearRange = LOAD_YEARS,
) -> DataFrame:
    """Incrementally update the monthly berthing report from the durations stream."""
    folder = resolve_output_folder(spark, output)
    berthings = read_typed(spark, data_dir, BERTHINGS)
    job = MonthlyReportStream(spark, folder, berthings, scopes, report_years, years)
    backfill(job, data_dir, periods)
    return job.result()
