"""Aggregates whose results do not depend on how the rows are partitioned."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    sort_array,
    struct,
    try_divide,
    when,
)

from quayside.schemas import TOTAL


def ordered_list(value: str, order: str) -> Column:
    """The group's values in ascending ``order``, keeping repeats and nulls."""
    return sort_array(collect_list(struct(order, value)))[value]


def null_count(value: str) -> Column:
    """How many of the group's values are null."""
    return count("*") - count(value)


def strict_sum(value: str) -> Column:
    """The sum, or null as soon as one of the values is unknown."""
    return when(null_count(value) == 0, F.sum(value))


def sum_where(value: str, condition: Column) -> Column:
    """The sum over the rows that meet a condition; 0 if none does."""
    return F.sum(when(condition, col(value)).otherwise(0))


def safe_divide(part: Column, whole: Column) -> Column:
    """``part / whole`` as a double; null where ``whole`` is 0 or null."""
    return try_divide(part.cast("double"), whole.cast("double"))


def exact_mean(value: Column | str) -> Column:
    """Mean of the non-null values, added exactly and divided only at the end."""
    return safe_divide(F.sum(value), count(value))


def multiply_exact(total: Column, copies: Column) -> Column:
    """``total`` times ``copies`` with all ten decimals.

    A plain product of this width is cut to six decimals, so the whole and the fractional part are
    multiplied apart.
    """
    fraction = total % 1
    whole = ((total - fraction).cast("decimal(28,0)") * copies).cast("decimal(27,0)")
    return when(copies == 1, total).otherwise(whole + fraction * copies).cast(TOTAL)
