"""Parsed and typed records of yearly files, materialized once and reused throughout a load."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from quayside.operators.joins import union_by_name, with_key_in
from quayside.schemas import Dataset
from quayside.sources.layout import (
    ERROR_COLUMN,
    LONG_RECORD,
    Layout,
    filter_loadable_records,
)
from quayside.sources.tables import MalformedValueError
from quayside.workspace import materialize, release, run_concurrently


@dataclass(frozen=True)
class ParsedFiles:
    """The parsed ``records`` of each dataset, with ids scoped by the ``within`` columns.

    As a context manager, it releases the materialized records and their ``sources`` on exit.
    """

    records: Mapping[Dataset, DataFrame]
    layouts: Mapping[Dataset, Layout]
    within: Sequence[str]
    sources: Sequence[DataFrame] = ()

    @classmethod
    def store(
        cls,
        spark: SparkSession,
        parse: Callable[[Layout], DataFrame],
        layouts: Mapping[Dataset, Layout],
        within: Sequence[str],
        sources: Sequence[DataFrame] = (),
    ) -> ParsedFiles:
        """Parse and materialize each layout's dataset so that downstream readers can share it."""

        def parse_and_store(layout: Layout) -> DataFrame:
            return materialize(parse(layout))

        tables = run_concurrently(
            spark, *(partial(parse_and_store, layout) for layout in layouts.values())
        )
        return cls(dict(zip(layouts, tables)), layouts, within, sources)

    def __enter__(self) -> ParsedFiles:
        return self

    def __exit__(self, *_: object) -> None:
        release(*self.records.values(), *self.sources)

    def only(self, keys_df: DataFrame) -> ParsedFiles:
        """Keep the records that match a row of ``keys_df`` on all of its columns."""
        filter_by_keys = partial(with_key_in, others=keys_df, keys=keys_df.columns)
        return replace(
            self, records={d: filter_by_keys(df) for d, df in self.records.items()}
        )

    def lines(self, dataset: Dataset) -> DataFrame:
        """Return a dataset's typed rows, excluding records with too many fields."""
        return filter_loadable_records(self.records[dataset])

    def faults(self) -> DataFrame:
        """Return ``problem``, ``path``, ``record_no`` and ``raw_value`` for each invalid record."""
        return union_by_name(
            df.where(isnotnull(f"{ERROR_COLUMN}.problem")).select(
                *self.within, lit(dataset.name).alias("dataset"), f"{ERROR_COLUMN}.*"
            )
            for dataset, df in self.records.items()
        )

    def long_records(self) -> DataFrame:
        """Return the records rejected for having more fields than their header."""
        long_records_df = self.faults().where(col("problem") == LONG_RECORD)
        return long_records_df.drop("problem").withColumnRenamed("raw_value", "record")

    def require_numbers(self) -> None:
        """Raise ``MalformedValueError`` for the first malformed weight or duration, if any."""
        malformed_df = self.faults().where(col("problem") != LONG_RECORD)
        if error := malformed_df.orderBy(*self.within, "path", "record_no").first():
            feed_suffix = (
                f" of feed {error.feed_id}" if "feed_id" in self.within else ""
            )
            location = f"record {error.record_no} of {error.path}{feed_suffix}"
            raise MalformedValueError(
                f"{location} holds {error.raw_value!r}, which is not a number"
            )
