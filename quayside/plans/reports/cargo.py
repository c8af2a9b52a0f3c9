"""Reports over the cargo fact: tonnage by month, commodity, port and route."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    greatest,
    lag,
    lead,
    least,
    row_number,
    when,
)

from quayside.functions.aggregates import null_count, safe_divide, multiply_exact
from quayside.functions.calendar import month_number
from quayside.functions.values import normalise_place_name
from quayside.operators.groups import get_latest_lines
from quayside.operators.joins import join_summary
from quayside.plans.facts.berthing import BERTHING_ID
from quayside.plans.facts.cargo import CargoLines, containerised, with_contents
from quayside.plans.facts.totals import commodity_entries, with_berthing_multiplicity
from quayside.plans.reports.scopes import DEFAULT_SCOPES, Scope, with_scope
from quayside.schemas import BERTHINGS, CARGO, DURATIONS
from quayside.sources.tables import read_typed
from quayside.years import LOAD_YEARS, REPORT_YEARS, YearRange


def monthly_cargo_report(
    spark: SparkSession,
    data_dir: str,
    scopes: Sequence[Scope] = DEFAULT_SCOPES,
    report_years: YearRange = REPORT_YEARS,
    years: YearRange = LOAD_YEARS,
) -> DataFrame:
    """Compute monthly cargo and berthing counts, tonnage and container share per scope."""
    group_keys = ["localizacao", "ano", "month_no"]
    measures = {
        "cargo_rows": count("*"),
        "gross_weight": F.sum("vlpesocargabruta"),
        "net_weight": F.sum("peso_liquido"),
        "unknown_net_rows": null_count("peso_liquido"),
        "container_rows": count_if(containerised()),
    }
    measure_sums = [F.sum(name).alias(name) for name in measures]
    inputs = CargoLines.read(spark, data_dir, years)
    per_berthing = (
        with_contents(inputs.cargo.dropna(subset="idatracacao"), inputs.items)
        .groupBy(*BERTHING_ID)
        .agg(*(measure.alias(name) for name, measure in measures.items()))
    )
    report_berthings = inputs.berthings.where(report_years.holds("ano"))
    totals = join_summary(report_berthings, per_berthing, BERTHING_ID)
    return (
        with_scope(totals.withColumn("month_no", month_number(col("mes"))), scopes)
        .groupBy(*group_keys)
        .agg(*measure_sums, count_distinct(*BERTHING_ID).alias("berthings"))
        .select(
            *group_keys,
            "cargo_rows",
            "berthings",
            "gross_weight",
            "net_weight",
            "unknown_net_rows",
            safe_divide(col("container_rows"), col("cargo_rows")).alias(
                "container_share"
            ),
        )
    )


def top_commodities(
    spark: SparkSession, data_dir: str, top: int = 10, years: YearRange = LOAD_YEARS
) -> DataFrame:
    """Rank the top commodities by weight per region and year, counting each container item."""
    inputs = CargoLines.read(spark, data_dir, years)
    region = normalise_place_name("regiao_geografica").alias("region")
    records = with_berthing_multiplicity(inputs.cargo, inputs.berthings, region, "ano")
    rank_window = Window.partitionBy("region", "ano").orderBy(desc("weight"), "code")
    return (
        commodity_entries(records, inputs.items, ["region", "ano"])
        .groupBy("region", "ano", "code")
        .agg(F.sum("weight").alias("weight"), F.sum("weighed").alias("entries"))
        .where("entries > 0")
        .withColumn("rank_no", row_number().over(rank_window))
        .where(col("rank_no") <= top)
        .select("region", "ano", "rank_no", "code", "weight", "entries")
    )


def port_productivity(
    spark: SparkSession, data_dir: str, years: YearRange = LOAD_YEARS
) -> DataFrame:
    """Compute net tonnes per berth hour by port and year, using each record's latest version.

    Only berthings with a positive time at berth and at least one non-null net weight are included.
    """
    inputs = CargoLines.read(spark, data_dir, years)
    cargo_columns = [
        f.name for f in CARGO.fields if f.required and f.name != CARGO.id_column
    ]
    cargo = with_contents(
        get_latest_lines(inputs.cargo, CARGO, *cargo_columns), inputs.items
    )
    tonnage = cargo.groupBy(*BERTHING_ID).agg(F.sum("peso_liquido").alias("tonnes"))
    berthings = get_latest_lines(inputs.berthings, BERTHINGS, "cdporto", "ano")
    durations = get_latest_lines(
        read_typed(spark, data_dir, DURATIONS, years), DURATIONS, "tatracado"
    )
    return (
        berthings.join(durations.where("tatracado > 0"), list(BERTHING_ID))
        .join(tonnage.dropna(subset="tonnes"), list(BERTHING_ID))
        .groupBy("cdporto", "ano")
        .agg(
            count("*").alias("berthings"),
            F.sum("tatracado").alias("berth_hours"),
            F.sum("tonnes").alias("net_weight"),
        )
        .withColumn(
            "tonnes_per_hour", safe_divide(col("net_weight"), col("berth_hours"))
        )
    )


def origin_destination_flows(
    spark: SparkSession, data_dir: str, years: YearRange = LOAD_YEARS
) -> DataFrame:
    """Build the yearly origin-destination matrix with each route's share and return tonnage.

    The windows run after aggregation, so partitions stay small: at most one row per destination
    for each origin.
    """
    route_keys = ["origem", "destino"]
    origin_window = Window.partitionBy("ano", "origem")
    pair_window = Window.partitionBy(
        "ano", least(*route_keys), greatest(*route_keys)
    ).orderBy("origem")
    return_weight = when(col("origem") == col("destino"), col("net_weight")).otherwise(
        coalesce(
            lag("net_weight").over(pair_window), lead("net_weight").over(pair_window)
        )
    )
    inputs = CargoLines.read(spark, data_dir, years)
    records = with_contents(inputs.cargo.dropna(subset=route_keys), inputs.items)
    tonnes = multiply_exact(col("peso_liquido"), col("copies"))
    return (
        with_berthing_multiplicity(records, inputs.berthings, "ano")
        .groupBy("ano", *route_keys)
        .agg(F.sum("copies").alias("cargo_rows"), F.sum(tonnes).alias("net_weight"))
        .withColumn(
            "origin_share", col("cargo_rows") / F.sum("cargo_rows").over(origin_window)
        )
        .withColumn("return_weight", return_weight)
    )
