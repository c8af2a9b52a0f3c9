"""Berth occupancy, queue and voyage metrics derived from port call timestamps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    dayofmonth,
    last_day,
    min_by,
    struct,
    trunc,
    when,
)

from quayside.functions.aggregates import exact_mean, safe_divide
from quayside.functions.calendar import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    seconds_between,
    to_moment,
)
from quayside.operators.groups import get_latest_lines
from quayside.operators.intervals import monthly_overlap
from quayside.operators.ordering import lead_value, apply_block_window
from quayside.schemas import BERTHINGS
from quayside.sources.tables import read_typed


def _read_port_calls(
    spark: SparkSession, data_dir: str, *places: str, **timestamps: str
) -> DataFrame:
    """Read the latest version of each berthing, dropping rows with a null in any of ``places``.

    ``timestamps`` maps output names to the source columns to parse as timestamps.
    """
    parsed = [to_moment(col(column)).alias(name) for name, column in timestamps.items()]
    latest = get_latest_lines(
        read_typed(spark, data_dir, BERTHINGS), BERTHINGS, *places, *parsed
    )
    return latest.dropna(subset=list(places))


def berth_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each berth's monthly occupancy rate, counting overlapping time only once."""
    stays = _read_port_calls(
        spark, data_dir, "cdberco", start="data_atracacao", end="data_desatracacao"
    )
    month_seconds = dayofmonth(last_day("month_start")) * SECONDS_PER_DAY
    return monthly_overlap(stays, "cdberco").select(
        "cdberco",
        "month_start",
        col("intervals").alias("stays"),
        col("covered_seconds").alias("occupied_seconds"),
        col("total_seconds").alias("stay_seconds"),
        (col("covered_seconds") / month_seconds).alias("occupancy"),
    )


def port_queue_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each port's peak queue length, when it first occurred and total time with a queue."""
    waits = _read_port_calls(
        spark, data_dir, "cdporto", start="data_chegada", end="data_atracacao"
    )
    return (
        monthly_overlap(waits, "cdporto")
        .groupBy("cdporto")
        .agg(
            F.sum("begun").alias("waits"),
            F.max("peak").alias("peak_queue"),
            min_by("peak_at", struct(-col("peak"), "peak_at")).alias("peak_at"),
            F.sum("covered_seconds").alias("queue_seconds"),
            safe_divide(F.sum("total_seconds"), F.sum("covered_seconds")).alias(
                "mean_queue"
            ),
        )
    )


def vessel_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute traffic and travel time between ports from each vessel's consecutive berthings."""
    port_calls = _read_port_calls(
        spark,
        data_dir,
        "embarcacao",
        "cdporto",
        arrived="data_chegada",
        berthed="data_atracacao",
        left="data_desatracacao",
    )
    legs = apply_block_window(
        port_calls.dropna(subset="berthed"),
        ["embarcacao"],
        ["berthed", "seq"],
        trunc(col("berthed").cast("date"), "week"),
        next_call=lead_value(struct("cdporto", "arrived")),
    )
    travel_seconds = seconds_between(col("left"), col("next_call.arrived"))
    valid_travel_seconds = when(travel_seconds >= 0, travel_seconds)
    return (
        legs.dropna(subset="next_call")
        .groupBy(
            col("cdporto").alias("from_port"), col("next_call.cdporto").alias("to_port")
        )
        .agg(
            count("*").alias("legs"),
            count_distinct("embarcacao").alias("vessels"),
            count(valid_travel_seconds).alias("timed_legs"),
            (exact_mean(valid_travel_seconds) / SECONDS_PER_HOUR).alias("mean_hours"),
        )
    )
