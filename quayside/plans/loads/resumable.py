"""A multi-year load that can be stopped at any point and resumed."""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StructType

from quayside.operators.joins import union_by_name
from quayside.plans.facts.berthing import berthing_rows
from quayside.plans.facts.cargo import cargo_rows
from quayside.schemas import BERTHING_FACT, CARGO_FACT, FACT_MEASURES
from quayside.sinks.store import create_empty_df, read_or_empty
from quayside.workspace import resolve_output_folder
from quayside.years import LOAD_YEARS, YearRange

_LEDGER_SCHEMA = "fact string, source_year int, finished_in_run int, folder string"


class LoadUnit(NamedTuple):
    """An atomic unit of work: one fact table for one source year."""

    fact: str
    source_year: int


class ResumableLoad:
    """Writes each unit to its own folder, then commits it by recording the folder in a ledger.

    Readers resolve paths through the ledger, so they never see uncommitted units. Concurrent
    runs on the same output folder are not supported.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, output: str, years: YearRange
    ) -> None:
        self.spark, self.output = spark, output
        self.facts = {
            BERTHING_FACT: berthing_rows(spark, data_dir, years),
            CARGO_FACT: cargo_rows(spark, data_dir, years),
        }
        self.units = [
            LoadUnit(fact_name, year) for year in years for fact_name in self.facts
        ]

    def ledger(self) -> DataFrame:
        """Read the ledger, which has one row per committed unit."""
        return read_or_empty(
            self.spark, f"{self.output}/ledger", StructType.fromDDL(_LEDGER_SCHEMA)
        )

    def run(self, stop_during: LoadUnit | None = None) -> list[LoadUnit]:
        """Load the pending units in order and return those committed by this run.

        ``stop_during`` simulates a crash: that unit is written but not committed, and the run ends.
        """
        entries = self.ledger().collect()
        already_committed = {
            LoadUnit(entry.fact, entry.source_year) for entry in entries
        }
        run_number = 1 + max((entry.finished_in_run for entry in entries), default=0)
        newly_committed = []
        for unit in (unit for unit in self.units if unit not in already_committed):
            folder = self._write(unit)
            if unit == stop_during:
                break
            self._enter(
                Row(**unit._asdict(), finished_in_run=run_number, folder=folder)
            )
            newly_committed.append(unit)
        return newly_committed

    def read(self, fact_name: str) -> DataFrame:
        """Read the committed years of a fact table."""
        entries = self.ledger().where(col("fact") == fact_name).collect()
        paths = [f"{self.output}/{entry.folder}" for entry in entries]
        schema = self.facts[fact_name].schema
        if not paths:
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def summary(self) -> DataFrame:
        """Return the run number, row count and measure total for each committed unit."""
        totals_df = union_by_name(
            self.read(fact_name)
            .groupBy(lit(fact_name).alias("fact"), "source_year")
            .agg(count("*").alias("row_count"), F.sum(measure).alias("measure_sum"))
            for fact_name, measure in FACT_MEASURES.items()
        )
        units_df = self.ledger().drop("folder")
        return units_df.join(totals_df, list(LoadUnit._fields), "left").fillna(
            0, "row_count"
        )

    def _write(self, unit: LoadUnit) -> str:
        folder = f"units/{unit.fact}/{unit.source_year}-{uuid.uuid4().hex}"
        unit_df = self.facts[unit.fact].where(col("source_year") == unit.source_year)
        unit_df.write.parquet(f"{self.output}/{folder}")
        return folder

    def _enter(self, entry: Row) -> None:
        columns = [lit(value).alias(name) for name, value in entry.asDict().items()]
        entry_df = self.spark.range(0, 1, numPartitions=1).select(*columns)
        entry_df.write.mode("append").parquet(f"{self.output}/ledger")


def resume_load(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    years: YearRange = LOAD_YEARS,
) -> DataFrame:
    """Load both fact tables year by year, skipping units already committed to ``output``."""
    load = ResumableLoad(spark, data_dir, resolve_output_folder(spark, output), years)
    load.run()
    return load.summary()


def load_restart(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    years: YearRange = LOAD_YEARS,
    stop_in_unit: int = 4,
) -> DataFrame:
    """Simulate a restart: interrupt a load mid-unit, resume it, then rerun it as a no-op."""
    load = ResumableLoad(spark, data_dir, resolve_output_folder(spark, output), years)
    if not 1 <= stop_in_unit <= len(load.units):
        raise ValueError(f"stop_in_unit must lie between 1 and {len(load.units)}")
    load.run(stop_during=load.units[stop_in_unit - 1])
    load.run()
    load.run()
    return load.summary()
