"""Build the fact tables from parsed yearly files and map their columns to published headers."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from quayside.plans.facts.berthing import BERTHING_KEY, build_berthing_fact
from quayside.plans.facts.cargo import CARGO_KEY, CargoLines, build_cargo_fact
from quayside.plans.intake.files import LONG_RECORDS
from quayside.schemas import (
    BERTHING_FACT,
    BERTHINGS,
    CARGO,
    CARGO_FACT,
    DURATIONS,
    ITEMS,
)
from quayside.sinks.store import YEAR_PARTITION_COLUMNS, append_run
from quayside.sinks.targets import HeaderMapping, Sink
from quayside.sources.layout import Layout
from quayside.sources.parsed import ParsedFiles
from quayside.workspace import run_concurrently
from quayside.years import YearRange

FACT_KEYS = {BERTHING_FACT: BERTHING_KEY, CARGO_FACT: CARGO_KEY}

# Columns that the cargo fact adds to a cargo record, keyed by published header.
_ADDED_CARGO_COLUMNS = {
    "Mes": "mes",
    "Ano": "ano",
    "Peso líquido da carga": "peso_liquido",
}


def build_fact(parsed: ParsedFiles, fact_name: str) -> DataFrame:
    """Build the named fact. Check completeness first: a missing items file is treated as empty."""
    if fact_name == BERTHING_FACT:
        return build_berthing_fact(
            parsed.lines(BERTHINGS), parsed.lines(DURATIONS), parsed.within
        )
    sources = CargoLines(*map(parsed.lines, (CARGO, ITEMS, BERTHINGS)))
    return build_cargo_fact(sources, parsed.within)


def _get_published_columns(layout: Layout, years: Iterable[int]) -> set[str]:
    required = {field.header for field in layout.dataset.fields if field.required}
    return required.union(*(layout.published.get(year, ()) for year in years))


def get_published_headings(
    parsed: ParsedFiles, fact_name: str, years: Iterable[int]
) -> HeaderMapping:
    """Map the fact columns present in the files for ``years`` to their source headers.

    Headers present on both sides of the join in those years get ``_x`` and ``_y`` suffixes.
    """
    if fact_name == BERTHING_FACT:
        left = parsed.layouts[BERTHINGS]
        durations = parsed.layouts[DURATIONS]
        right = {
            h: column
            for h, column in durations.columns.items()
            if column != "idatracacao"
        }
        right_headers = _get_published_columns(durations, years) & right.keys()
    else:
        left = parsed.layouts[CARGO]
        right = _ADDED_CARGO_COLUMNS
        right_headers = set(_ADDED_CARGO_COLUMNS)

    sides = [
        (left.columns, _get_published_columns(left, years)),
        (right, right_headers),
    ]
    header_mapping = {}
    for suffix, (columns, headers), (other_columns, other_headers) in zip(
        ("_x", "_y"), sides, sides[::-1]
    ):
        for header, column in columns.items():
            if header in headers:
                fact_column = (
                    column + suffix if column in other_columns.values() else column
                )
                header_mapping[fact_column] = (
                    header + suffix if header in other_headers else header
                )
    return header_mapping


def append_facts(
    spark: SparkSession, parsed: ParsedFiles, output: str, years: YearRange, sink: Sink
) -> dict[str, DataFrame]:
    """Append both facts to ``sink``, quarantine long records, and return the appended rows."""

    def append_fact(fact_name: str) -> DataFrame:
        key_headers = {
            c: c
            for c in (*parsed.within, *FACT_KEYS[fact_name])
            if c not in YEAR_PARTITION_COLUMNS
        }
        headers = {
            year: {**key_headers, **get_published_headings(parsed, fact_name, [year])}
            for year in years
        }
        return sink.append(build_fact(parsed, fact_name), output, fact_name, headers)

    appended = run_concurrently(
        spark,
        *(partial(append_fact, fact_name) for fact_name in FACT_KEYS),
        lambda: append_run(parsed.long_records(), f"{output}/{LONG_RECORDS}"),
    )
    return dict(zip(FACT_KEYS, appended))
