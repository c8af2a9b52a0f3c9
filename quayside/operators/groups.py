"""Select one row or value per group. Map-side partial aggregation keeps hot keys cheap."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from quayside.schemas import Dataset

RECEIPT_ORDER = ("received_at", "seq")


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_fn: Callable[[Column], Column],
) -> DataFrame:
    other_cols = [f"`{name}`" for name in df.columns if name not in (*keys, *order_by)]
    selected = df.groupBy(*keys).agg(
        agg_fn(struct(*order_by, *other_cols)).alias("_row")
    )
    return selected.select(*keys, "_row.*")


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row for each key, ordered by ``order_by``."""
    return _select_row_per_key(df, keys, order_by, F.max)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row for each key, ordered by ``order_by``."""
    return _select_row_per_key(df, keys, order_by, F.min)


def get_latest_lines(
    lines: DataFrame, dataset: Dataset, *columns: Column | str
) -> DataFrame:
    """Return ``columns`` from the latest line received for each id and source year.

    The latest line supersedes all earlier ones. Lines with a null id are dropped.
    """
    keys = [dataset.id_column, "source_year"]
    valid_lines = lines.where(col(dataset.id_column).isNotNull())
    return last_per_key(
        valid_lines.select(*keys, *RECEIPT_ORDER, *columns), keys, RECEIPT_ORDER
    )


def mode_per_key(counts: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the most frequent non-null ``value_col`` per group, choosing the smallest on ties.

    ``counts`` must have one row per group and value, with its frequency in ``count``.
    """
    candidates = counts.where(col(value_col).isNotNull())
    ranked = candidates.select(*keys, value_col, (-col("count")).alias("_rank"))
    return first_per_key(ranked, keys, ["_rank", value_col]).drop("_rank")
