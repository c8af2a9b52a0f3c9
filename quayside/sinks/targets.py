"""Configurable sinks for appending fact tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from quayside.operators.joins import union_by_name
from quayside.sinks.database import Database
from quayside.sinks.store import YEAR_PARTITION_COLUMNS, new_run_path, store_fact
from quayside.sinks.text import append_csv, read_csv
from quayside.workspace import materialize

HeaderMapping = Mapping[str, str]
"""Maps each output column to its CSV header."""


def _append_csv(
    fact: DataFrame, run_path: str, year: int, headers: HeaderMapping
) -> DataFrame:
    rows = fact.where(col("source_year") == year).select(
        *headers, *YEAR_PARTITION_COLUMNS
    )
    append_csv(rows, run_path, headers, YEAR_PARTITION_COLUMNS)
    schema = rows.drop(*YEAR_PARTITION_COLUMNS).schema
    written_df = read_csv(
        fact.sparkSession, f"{run_path}/source_year={year}", schema, headers
    )
    return written_df.withColumn("source_year", lit(year))


@dataclass(frozen=True)
class Sink:
    """An output target: ``parquet``, ``csv`` or a JDBC URL."""

    target: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)

    def __post_init__(self) -> None:
        if self.target not in ("parquet", "csv") and not self.target.startswith(
            "jdbc:"
        ):
            raise ValueError("a sink is parquet, csv or a JDBC URL")

    def append(
        self,
        fact: DataFrame,
        output_dir: str,
        table_name: str,
        headers_by_year: Mapping[int, HeaderMapping],
    ) -> DataFrame:
        """Append the rows of ``fact``, if any, and return them. Existing data is left unchanged.

        CSV output has one directory per source year, with headers from ``headers_by_year``.
        """
        if self.target == "parquet":
            return store_fact(fact, f"{output_dir}/{table_name}", append=True).table
        if self.target == "csv":
            run_path = new_run_path(f"{output_dir}/{table_name}.csv")
            return union_by_name(
                _append_csv(fact, run_path, *year_and_headers)
                for year_and_headers in headers_by_year.items()
            )
        rows = materialize(fact)
        Database(fact.sparkSession, self.target, self.properties).append(
            rows, table_name
        )
        return rows


PARQUET, CSV = Sink("parquet"), Sink("csv")
