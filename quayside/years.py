"""Inclusive year ranges and the default ranges for loads and reports."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sequence


@dataclass(frozen=True)
class YearRange:
    """A range of years from ``first`` to ``last``, inclusive."""

    first: int
    last: int

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(
                f"year range {self.first}-{self.last} ends before it starts"
            )

    @classmethod
    def parse(cls, text: str) -> YearRange:
        """Parse a single year (``2018``) or a range (``2017-2019``)."""
        first, _, last = text.partition("-")
        return cls(int(first), int(last or first))

    def __iter__(self) -> Iterator[int]:
        return iter(range(self.first, self.last + 1))

    def __len__(self) -> int:
        return self.last - self.first + 1

    def holds(self, column: str = "source_year") -> Column:
        """Return a predicate that is true when ``column`` is within the range."""
        return col(column).between(self.first, self.last)

    def explode(self) -> Column:
        """Return an expression that explodes each row into one row per year."""
        return F.explode(sequence(lit(self.first), lit(self.last)))


LOAD_YEARS = YearRange(2017, 2019)
REPORT_YEARS = YearRange(2018, 2019)
YEAR_END_CUTOFF = datetime(2020, 1, 1)
