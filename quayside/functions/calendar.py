"""Month and timestamp helpers. Source times have no zone; the session time zone has no effect."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    length,
    lit,
    lower,
    ltrim,
    make_dt_interval,
    nullif,
    regexp_replace,
    split,
    when,
)

from quayside.schemas import TIMESTAMP

# Portuguese month abbreviations, January first.
MONTH_NAMES = (
    "jan",
    "fev",
    "mar",
    "abr",
    "mai",
    "jun",
    "jul",
    "ago",
    "set",
    "out",
    "nov",
    "dez",
)

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

_TIMESTAMP_PATTERN = r"(\d\d)/(\d\d)/(?!0000)(\d{4}) (\d\d:[0-5]\d:[0-5]\d)"
_EPOCH = datetime(1970, 1, 1)


def month_number(month: Column) -> Column:
    """Parse a month such as ``3``, ``03`` or ``mar`` (case-insensitive) to 1-12, else null."""
    names = split(lit(" ".join(MONTH_NAMES)), " ")
    by_name = nullif(array_position(names, lower(month)), lit(0)).cast("int")
    return when(
        month.rlike(r"\A(?:0?[1-9]|1[0-2])\z"), month.try_cast("int")
    ).otherwise(by_name)


def month_sort_keys(month: Column) -> list[Column]:
    """Return ascending month sort keys: nulls, names lexicographically, then numbers by value."""
    digits = when(month.rlike(r"\A[0-9]+\z"), ltrim(month, lit("0")))
    return [length(digits), digits, month]


def to_moment(text: Column) -> Column:
    """Parse a strict ``dd/MM/yyyy HH:mm:ss`` timestamp; null for other formats or invalid dates."""
    return regexp_replace(
        text, rf"(?s)\A(?:{_TIMESTAMP_PATTERN}|.*)\z", "$3-$2-$1 $4"
    ).try_cast(TIMESTAMP)


def timestamp_ntz_literal(value: datetime) -> Column:
    """Return a timestamp literal without a time zone."""
    return lit(value.isoformat()).cast(TIMESTAMP)


def day_interval(days: int) -> Column:
    """Return an interval of the given number of 24-hour days."""
    return make_dt_interval(lit(days))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole seconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return (end - start).cast("bigint")


def epoch_seconds(timestamp: Column) -> Column:
    """Convert a timestamp to whole seconds since the Unix epoch."""
    return seconds_between(timestamp_ntz_literal(_EPOCH), timestamp)
