"""Overlapping geographic scopes compared in the monthly reports."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    ilike,
    lit,
    lower,
    replace,
    when,
)


@dataclass(frozen=True)
class Scope:
    """A geographic filter on berthings, defined by optional state and region patterns."""

    label: str
    state: str | None = None
    region: str | None = None

    @classmethod
    def parse(cls, text: str) -> Scope:
        """Parse ``label[:state[:region]]``, such as ``Bahia:BA`` or ``Sul::Sul``."""
        label, *patterns = text.split(":", 2)
        return cls(label, *(pattern or None for pattern in patterns))

    def holds(self) -> Column:
        """Return a predicate matching ``sguf`` and ``regiao_geografica`` against this scope."""
        return in_area(lit(self.state).cast("string"), lit(self.region).cast("string"))


# Scopes of the standard report: a state, its region and the whole country.
DEFAULT_STATE = "CE"
DEFAULT_SCOPES = (
    Scope("Ceará", state=DEFAULT_STATE),
    Scope("Nordeste", region="Nordeste"),
    Scope("Brasil"),
)


def _matches_pattern(column: str, pattern: Column) -> Column:
    escaped_pattern = replace(pattern, lit("\\"), lit("\\\\"))
    return pattern.isNull() | ilike(col(column), escaped_pattern)


def in_area(state_pattern: Column, region_pattern: Column) -> Column:
    """Match state and region against ``ILIKE`` patterns. A null pattern matches any value."""
    return _matches_pattern("sguf", state_pattern) & _matches_pattern(
        "regiao_geografica", region_pattern
    )


def with_scope(df: DataFrame, scopes: Sequence[Scope] = DEFAULT_SCOPES) -> DataFrame:
    """Explode each row into one row per matching scope, with the label as ``localizacao``.

    This lets all scopes share a single scan and aggregation.
    """
    if len({scope.label for scope in scopes}) != len(scopes):
        raise ValueError(
            "scopes need different labels, or their rows would be added together"
        )
    labels = array(*(when(scope.holds(), scope.label) for scope in scopes))
    return df.withColumn("localizacao", explode(labels)).dropna(subset="localizacao")


def join_scope_table(df: DataFrame, scopes: DataFrame) -> DataFrame:
    """Join each row to every scope in the ``scopes`` table whose patterns it matches.

    A pattern that starts or ends with a literal character only matches values with the same first
    or last character. Each scope uses the first such constraint as its blocking key, and rows are
    exploded over their possible keys for an equi-join. Only scopes with no such constraint, such
    as the whole country, are compared with every row.
    """
    scope_keys, row_keys = [], []
    for value_column, pattern_column in (
        ("sguf", "sguf_like"),
        ("regiao_geografica", "regiao_like"),
    ):
        for position in (1, -1):
            prefix = lit(f"{value_column}:{position}:")
            char = lower(pattern_column).substr(position, 1)
            scope_keys.append(when(~char.isin("%", "_"), concat(prefix, char)))
            row_keys.append(concat(prefix, lower(value_column).substr(position, 1)))
    keyed_scopes = scopes.withColumn("_clue", coalesce(*scope_keys, lit("")))
    keyed_rows = df.withColumn("_clue", explode(array(*row_keys, lit(""))))
    candidates = keyed_rows.join(keyed_scopes, "_clue").drop("_clue")
    return candidates.where(in_area(col("sguf_like"), col("regiao_like")))
