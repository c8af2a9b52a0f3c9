"""Steps that build the berthing and cargo fact tables from typed records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.operators.joins import union_by_name
from quayside.plans.facts.berthing import berthing_rows
from quayside.plans.facts.cargo import (
    containerised,
    content_columns,
    select_periods,
    summarise_items,
    with_contents,
    with_items,
    with_period,
)
from quayside.schemas import BERTHINGS, CARGO, ITEMS
from quayside.sources.tables import read_typed
from quayside.years import LOAD_YEARS, YearRange


def _read_cargo_and_items(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_typed(spark, data_dir, CARGO), read_typed(spark, data_dir, ITEMS)


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the berthing columns that the cargo fact needs: the ID and the period."""
    return select_periods(read_typed(spark, data_dir, BERTHINGS))


def join_cargo_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the berthing month and year to cargo records, dropping unmatched records."""
    return with_period(
        read_typed(spark, data_dir, CARGO), read_typed(spark, data_dir, BERTHINGS)
    )


def item_code_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cargo record's item codes in file order."""
    totals = summarise_items(read_typed(spark, data_dir, ITEMS))
    return totals.select("source_year", "idcarga", "codes")


def item_weight_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum item weights per cargo record. The total is null if any weight is null."""
    totals = summarise_items(read_typed(spark, data_dir, ITEMS))
    return totals.select("source_year", "idcarga", "total_weight")


def join_cargo_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join cargo records to their item codes and total item weight."""
    return with_items(*_read_cargo_and_items(spark, data_dir))


def is_containerised(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag containerised cargo records, for which the fact table uses item-level values."""
    flag = containerised().alias("is_containerised")
    return read_typed(spark, data_dir, CARGO).select(
        "seq", "carga_geral_acondicionamento", flag
    )


def cargo_contents_beside_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each cargo record's code list and net weight, keeping the source item columns."""
    return join_cargo_items(spark, data_dir).withColumns(content_columns())


def cargo_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each cargo record's code list and net weight, dropping the source item columns."""
    return with_contents(*_read_cargo_and_items(spark, data_dir))


def net_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cargo record's gross and net weight."""
    return cargo_contents(spark, data_dir).select(
        "seq", "vlpesocargabruta", "peso_liquido"
    )


def commodity_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cargo record's list of commodity codes."""
    return cargo_contents(spark, data_dir).select("seq", "cdmercadoria")


def union_years(
    spark: SparkSession, data_dir: str, years: YearRange = LOAD_YEARS
) -> DataFrame:
    """Build the berthing fact per year and union the results, equivalent to a single build."""
    return union_by_name(
        berthing_rows(spark, data_dir, YearRange(year, year)) for year in years
    )
