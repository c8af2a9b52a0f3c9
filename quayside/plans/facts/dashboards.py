"""Dashboard exports of the fact tables: a star schema, a bridge table and a stratified sample."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    count,
    lit,
    posexplode,
    size,
    when,
    xxhash64,
)

from quayside.functions.aggregates import safe_divide
from quayside.functions.calendar import month_number
from quayside.operators.groups import mode_per_key
from quayside.operators.joins import union_by_name
from quayside.operators.sampling import stratified_sample
from quayside.plans.facts.berthing import build_berthing_fact
from quayside.plans.facts.cargo import (
    CARGO_KEY,
    CargoLines,
    build_cargo_fact,
    cargo_fact,
    with_period,
)
from quayside.schemas import BERTHING_FACT, CARGO_FACT, DURATIONS
from quayside.sinks.store import (
    YEAR_PARTITION_COLUMNS,
    append_run,
    new_run_path,
    replace_partitions,
    write_new,
)
from quayside.sources.tables import read_typed
from quayside.workspace import materialize, resolve_output_folder, run_concurrently
from quayside.years import LOAD_YEARS, YearRange

UNKNOWN_PORT_KEY = 0


class IntegrityError(ValueError):
    """Raised when a fact's foreign key does not match exactly one dimension row."""


class StarSchema(NamedTuple):
    """The berthing and cargo fact tables and their two conformed dimensions."""

    berthings: DataFrame
    cargo: DataFrame
    ports: DataFrame
    months: DataFrame


STAR_TABLES = (BERTHING_FACT, CARGO_FACT, "dim_porto", "dim_mes")


def _port_key() -> Column:
    return when(col("cdporto").isNull(), UNKNOWN_PORT_KEY).otherwise(
        xxhash64("cdporto")
    )


def _month_key(month_no: Column) -> Column:
    """Build a YYYYMM key, e.g. 201803. A null month counts as 0; a null year gives 50 to 62."""
    year_part = coalesce(col("ano").cast("bigint") * 100, lit(50))
    return year_part + coalesce(month_no, lit(0))


def _build_port_dimension(berthings: DataFrame) -> DataFrame:
    ports = berthings.select("cdporto").distinct()
    for attribute in ("nome_porto", "sguf"):
        value_counts = berthings.groupBy("cdporto", attribute).count()
        ports = ports.join(
            mode_per_key(value_counts, ["cdporto"], attribute), "cdporto", "left"
        )
    return ports.select(_port_key().alias("port_key"), "*")


def build_star_schema(lines: CargoLines, durations: DataFrame) -> StarSchema:
    """Build both fact tables and the port and month dimensions.

    Surrogate keys are derived from natural keys, so they need no lookup and are stable across runs.
    """
    month_no = month_number(col("mes"))
    surrogate_keys = {"port_key": _port_key(), "month_key": _month_key(month_no)}
    months = lines.berthings.select("ano", month_no.alias("month_no")).distinct()
    cargo = build_cargo_fact(lines, berthing_columns=["cdporto"])
    return StarSchema(
        berthings=build_berthing_fact(lines.berthings, durations).withColumns(
            surrogate_keys
        ),
        cargo=cargo.withColumns(surrogate_keys).drop("cdporto"),
        ports=_build_port_dimension(lines.berthings),
        months=months.select(_month_key(col("month_no")).alias("month_key"), "*"),
    )


def check_referential_integrity(
    facts: DataFrame, dimension: DataFrame, key: str
) -> None:
    """Raise ``IntegrityError`` unless each ``key`` in ``facts`` has exactly one dimension row."""
    unique_keys = dimension.groupBy(key).count().where("count = 1")
    violation = facts.select(key).join(unique_keys, key, "left_anti").first()
    if violation:
        raise IntegrityError(
            f"{key} {violation[key]} does not have exactly one dimension member"
        )


def _aggregate_facts(star: StarSchema, keys: Sequence[str]) -> DataFrame:
    """Aggregate both fact tables by ``keys``, using a union instead of a join to avoid fan-out."""
    berthings = star.berthings.select(*keys, "times_seq", "tatracado")
    cargo = star.cargo.select(*keys, "cargo_seq", "peso_liquido")
    return (
        union_by_name([berthings, cargo])
        .groupBy(*keys)
        .agg(
            count("times_seq").alias("berthing_rows"),
            count("cargo_seq").alias("cargo_rows"),
            F.sum("tatracado").alias("berth_hours"),
            F.sum("peso_liquido").alias("net_weight"),
        )
    )


def star_schema_load(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    years: YearRange = LOAD_YEARS,
) -> DataFrame:
    """Write the star schema and return totals per port and month.

    Each load writes all four tables to one new run directory, so they form a consistent snapshot.
    """
    run_path = new_run_path(f"{resolve_output_folder(spark, output)}/star")
    durations = read_typed(spark, data_dir, DURATIONS, years)
    tables = build_star_schema(CargoLines.read(spark, data_dir, years), durations)
    write_tasks = [
        partial(
            write_new,
            df,
            f"{run_path}/{name}",
            [c for c in YEAR_PARTITION_COLUMNS if c in df.columns],
        )
        for name, df in zip(STAR_TABLES, tables)
    ]
    star = StarSchema(*run_concurrently(spark, *write_tasks))
    totals = materialize(_aggregate_facts(star, ["port_key", "month_key"]))
    run_concurrently(
        spark,
        lambda: check_referential_integrity(totals, star.ports, "port_key"),
        lambda: check_referential_integrity(totals, star.months, "month_key"),
    )
    enriched = totals.join(star.ports, "port_key").join(star.months, "month_key")
    measures = ["berthing_rows", "cargo_rows", "berth_hours", "net_weight"]
    return enriched.select(
        "cdporto", "ano", "month_no", "nome_porto", "sguf", *measures
    )


def build_bridge_table(fact: DataFrame) -> DataFrame:
    """Build a bridge table with one row per cargo fact row and distinct commodity code.

    ``share`` is the code's fraction of the non-null entries in that row's code array.
    """
    with_code_count = fact.withColumn("known", size(array_compact("cdmercadoria")))
    exploded = with_code_count.select(
        *CARGO_KEY,
        "source_year",
        "known",
        posexplode("cdmercadoria").alias("index", "code"),
    )
    return (
        exploded.dropna(subset="code")
        .groupBy(*CARGO_KEY, "code", "source_year", "known")
        .agg(
            (F.min("index") + 1).alias("first_position"),
            count("*").alias("occurrences"),
        )
        .withColumn("occurrences", col("occurrences").cast("int"))
        .withColumn("share", safe_divide(col("occurrences"), col("known")))
        .drop("known")
    )


def cargo_commodity_bridge(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    years: YearRange = LOAD_YEARS,
) -> DataFrame:
    """Write the cargo fact table and a bridge table so dashboards can filter by commodity code."""
    output = resolve_output_folder(spark, output)
    bridge = build_bridge_table(cargo_fact(spark, data_dir, output, years))
    return replace_partitions(bridge, f"{output}/{CARGO_FACT}_mercadoria").where(
        years.holds()
    )


def dashboard_sample(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    stratum_size: int = 1000,
    seed: int = 0,
    years: YearRange = LOAD_YEARS,
) -> DataFrame:
    """Write a reproducible, weighted cargo fact sample, stratified by source year and cargo type.

    Keys are sampled first, so code arrays and net weights are computed only for the sampled rows.
    """
    strata = ["source_year", "natureza"]
    lines = CargoLines.read(spark, data_dir, years)
    keys = with_period(lines.cargo, lines.berthings).select(*CARGO_KEY, *strata)
    sampled_keys = stratified_sample(keys, strata, CARGO_KEY, stratum_size, seed).drop(
        *strata
    )
    sampled_cargo = lines.cargo.join(
        sampled_keys, col("seq") == col("cargo_seq"), "left_semi"
    )
    fact = build_cargo_fact(lines._replace(cargo=materialize(sampled_cargo)))
    path = f"{resolve_output_folder(spark, output)}/{CARGO_FACT}_sample"
    sample = append_run(fact.join(sampled_keys, list(CARGO_KEY)), path)
    return sample.select(*CARGO_KEY, *strata, "peso_liquido", "sample_weight")
