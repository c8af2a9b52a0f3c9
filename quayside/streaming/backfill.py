"""Backfill a streaming job by replaying historical rows in arrival order."""

from __future__ import annotations

from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, percentile_approx

from quayside.functions.calendar import epoch_seconds
from quayside.operators.joins import union_by_name
from quayside.schemas import FETCH_TABLE
from quayside.sources.tables import read_table
from quayside.streaming.job import CODEC, StreamJob
from quayside.workspace import exists, run_concurrently

DEFAULT_PERIODS = 3


def _with_arrival_time(rows: DataFrame, table: str) -> DataFrame:
    arrival_column = "fetched_at" if table == FETCH_TABLE else "received_at"
    return rows.withColumn("_arrival", epoch_seconds(col(arrival_column)))


def _write_period(
    rows: DataFrame, folder: str, after: int | None, until: int | None
) -> None:
    if after is not None:
        rows = rows.where(col("_arrival") > after)
    if until is not None:
        rows = rows.where(col("_arrival") <= until)
    rows.drop("_arrival").write.mode("append").parquet(folder, compression=CODEC)


def backfill(job: StreamJob, data_dir: str, periods: int = DEFAULT_PERIODS) -> int:
    """Replay the job's input tables from ``data_dir`` in consecutive periods of similar size.

    The job starts and stops once per period, so each run resumes from the checkpoint.
    Returns the id of the last batch.
    """
    spark = job.spark
    if exists(spark, job.progress):
        raise FileExistsError(
            f"{job.progress} exists; a second backfill would deliver rows twice"
        )
    history = {
        name: _with_arrival_time(read_table(spark, data_dir, name), name)
        for name in job.tables
    }
    boundaries, batch_ids = [], [-1]
    if periods > 1:
        quantiles = [i / periods for i in range(1, periods)]
        arrivals_df = union_by_name(df.select("_arrival") for df in history.values())
        boundaries = arrivals_df.agg(
            percentile_approx("_arrival", quantiles, 100 * periods)
        ).first()[0]
    for after, until in pairwise([None, *(boundaries or []), None]):
        writes = [
            partial(_write_period, df, f"{job.inbox}/{name}", after, until)
            for name, df in history.items()
        ]
        run_concurrently(spark, *writes)
        batch_ids += job.catch_up()
    return batch_ids[-1]
