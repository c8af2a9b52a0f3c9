"""Approximate aggregations using bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    struct,
    when,
    xxhash64,
)

from quayside.operators.joins import union_by_name
from quayside.plans.facts.berthing import BERTHING_ID
from quayside.plans.facts.cargo import CargoLines
from quayside.plans.facts.totals import commodity_entries, with_berthing_multiplicity
from quayside.schemas import CARGO
from quayside.sinks.store import replace_partitions
from quayside.sources.tables import read_typed
from quayside.workspace import resolve_output_folder
from quayside.years import LOAD_YEARS, YearRange

# 2 ** 14 registers: at most 16 KB per sketch and a standard error under 1%.
_SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def approx_commodity_reach(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    years: YearRange = LOAD_YEARS,
) -> DataFrame:
    """Estimate the distinct berthing count for each commodity, per year and overall.

    One HyperLogLog sketch is stored per code and year. The overall rows, which have a null year,
    are unions of the stored sketches.
    """
    inputs = CargoLines.read(spark, data_dir, years)
    sketch = hll_sketch_agg(xxhash64(*BERTHING_ID), _SKETCH_BITS)
    entry_count = F.sum("entries").alias("entries")
    sketches = (
        commodity_entries(
            with_berthing_multiplicity(inputs.cargo, inputs.berthings),
            inputs.items,
            BERTHING_ID,
        )
        .groupBy("code", "source_year")
        .agg(entry_count, sketch.alias("sketch"))
    )
    path = f"{resolve_output_folder(spark, output)}/commodity_sketches"
    yearly = replace_partitions(sketches, path).where(years.holds())
    overall = yearly.groupBy("code").agg(
        entry_count, hll_union_agg("sketch").alias("sketch")
    )
    return union_by_name([yearly, overall]).select(
        "code",
        "source_year",
        "entries",
        hll_sketch_estimate("sketch").alias("berthings"),
    )


def approx_weight_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute min, max and approximate quantiles of gross weight by source year and cargo type."""
    weight = col("vlpesocargabruta").cast("double").alias("weight")
    quantiles = percentile_approx("weight", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY)
    return (
        read_typed(spark, data_dir, CARGO)
        .select("source_year", "natureza", weight)
        .groupBy("source_year", "natureza")
        .agg(
            count("weight").alias("row_count"),
            F.min("weight").alias("lightest"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(["p50", "p90", "p99"])
            ),
            F.max("weight").alias("heaviest"),
        )
        .where("row_count > 0")
    )


def approx_busiest_routes(
    spark: SparkSession, data_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Find the routes that account for at least ``min_share`` of all cargo records.

    A frequent-items sketch with ``2 / min_share`` counters selects candidates with no false
    negatives. A second scan counts only those, which avoids aggregating or shuffling every route.
    """
    route_keys = ["origem", "destino"]
    cargo = read_typed(spark, data_dir, CARGO).select(*route_keys).dropna()
    routes = cargo.withColumn("digest", xxhash64(*route_keys))
    frequent_hashes = routes.freqItems(["digest"], min_share / 2).selectExpr(
        "explode(digest_freqItems)"
    )
    candidates = broadcast(frequent_hashes.toDF("candidate"))
    route = when(col("candidate").isNotNull(), struct(*route_keys))
    return (
        routes.join(candidates, col("digest") == col("candidate"), "left")
        .groupBy(route.alias("route"))
        .agg(count("*").alias("estimated_rows"))
        .withColumn("total_rows", F.sum("estimated_rows").over(Window.partitionBy()))
        .where(col("estimated_rows") / col("total_rows") >= min_share)
        .dropna(subset="route")
        .select("route.*", "estimated_rows", "total_rows")
    )
