"""Market basket analysis of commodities that share a container record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quayside.operators.baskets import frequent_itemsets, frequent_pairs
from quayside.plans.facts.cargo import CARGO_ID, ITEM_CODE
from quayside.schemas import ITEMS
from quayside.sources.tables import read_typed


def _read_commodity_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    items = read_typed(spark, data_dir, ITEMS)
    return items.select(*CARGO_ID, col(ITEM_CODE).alias("code")).dropna()


def commodity_pairs(
    spark: SparkSession, data_dir: str, min_baskets: int = 5
) -> DataFrame:
    """Find frequently co-occurring commodity pairs and their lift."""
    return frequent_pairs(_read_commodity_codes(spark, data_dir), CARGO_ID, min_baskets)


def commodity_itemsets(
    spark: SparkSession,
    data_dir: str,
    min_baskets: int = 5,
    one_in: int = 1000,
    max_size: int = 4,
) -> DataFrame:
    """Find commodity itemsets with support of at least ``1 / one_in`` across container records."""
    return frequent_itemsets(
        _read_commodity_codes(spark, data_dir), CARGO_ID, min_baskets, one_in, max_size
    )
