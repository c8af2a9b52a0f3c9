"""Run a streaming job on the files that arrive in its inbox."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from quayside.plans.reports.scopes import DEFAULT_SCOPES, Scope
from quayside.schemas import BERTHINGS
from quayside.sources.tables import read_typed
from quayside.streaming.berthings import BerthingFactStream, MonthlyReportStream
from quayside.streaming.cargo import CargoDedupStream, CargoFactStream
from quayside.streaming.landing import LandingIngestionStream
from quayside.streaming.monitoring import DailyActivityStream, OverdueDurationsStream
from quayside.years import LOAD_YEARS, REPORT_YEARS, YearRange


def run_stream(
    spark: SparkSession,
    folder: str,
    stream: str,
    every: str | None = None,
    data_dir: str | None = None,
    years: YearRange = LOAD_YEARS,
    scopes: Sequence[Scope] = DEFAULT_SCOPES,
    report_years: YearRange = REPORT_YEARS,
    delay_days: int = 1,
) -> DataFrame:
    """Run a stream on the Parquet files in ``<folder>/inbox/<table>``, from its last checkpoint.

    ``stream`` is one of landing_intake, berthing_fact, monthly_report, cargo_fact, cargo_dedup,
    overdue_durations or daily_port_activity. By default it processes all available input and stops.
    Set ``every`` to a trigger interval, such as "1 minute", to keep it running. The monthly report
    and cargo fact read berthings from ``data_dir``. The remaining options and their defaults match
    those of the ``stream_*`` jobs.
    """

    def read_berthings() -> DataFrame:
        if not data_dir:
            raise ValueError(
                f"the {stream} stream needs a data folder with the berthings"
            )
        return read_typed(spark, data_dir, BERTHINGS)

    factories = {
        "landing_intake": lambda: LandingIngestionStream(spark, folder),
        "berthing_fact": lambda: BerthingFactStream(
            spark, folder, years=years, delay_days=delay_days
        ),
        "monthly_report": lambda: MonthlyReportStream(
            spark, folder, read_berthings(), scopes, report_years, years
        ),
        "cargo_fact": lambda: CargoFactStream(spark, folder, read_berthings(), years),
        "cargo_dedup": lambda: CargoDedupStream(spark, folder),
        "overdue_durations": lambda: OverdueDurationsStream(spark, folder),
        "daily_port_activity": lambda: DailyActivityStream(spark, folder),
    }
    if stream not in factories:
        raise ValueError(
            f"there is no stream named {stream!r}; choose from {', '.join(factories)}"
        )
    job = factories[stream]()
    if every:
        job.start(processingTime=every).awaitTermination()
    else:
        job.catch_up()
    return job.result()
