"""Audits of the join keys between datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from quayside.functions.aggregates import sum_where
from quayside.operators.joins import union_by_name
from quayside.plans.facts.cargo import containerised
from quayside.schemas import BERTHINGS, CARGO, DATASETS, DURATIONS, Dataset
from quayside.sources.tables import read_raw, source_columns


def _audit_joins(
    join_key: str, tables: dict[str, DataFrame], joins: dict[str, tuple[str, str]]
) -> DataFrame:
    """Derive match statistics and output size for each join from per-key row counts."""
    tagged_df = union_by_name(
        df.select(join_key, "source_year", lit(index).alias("side"))
        for index, df in enumerate(tables.values())
    )
    key_counts_df = tagged_df.groupBy(join_key, "source_year").agg(
        *(
            count_if(col("side") == index).alias(name)
            for index, name in enumerate(tables)
        )
    )
    join_structs = [
        struct(
            lit(join_name).alias("link"),
            col(left).alias("lines"),
            col(right).alias("found"),
        )
        for join_name, (left, right) in joins.items()
    ]
    match_count = when(col(join_key).isNotNull(), col("found"))
    return (
        key_counts_df.select(join_key, "source_year", inline(array(*join_structs)))
        .where("lines > 0")
        .groupBy("link", "source_year")
        .agg(
            F.sum("lines").alias("left_rows"),
            sum_where("lines", match_count.isNull()).alias("null_key"),
            sum_where("lines", match_count == 0).alias("unmatched"),
            sum_where("lines", match_count == 1).alias("matched_once"),
            sum_where("lines", match_count > 1).alias("matched_many"),
            F.sum(col("lines") * coalesce(match_count, lit(0))).alias("pair_rows"),
        )
    )


def join_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure row loss and fan-out for each join between the datasets, without running it."""
    berthings_df, durations_df, cargo_df, items_df = (
        read_raw(spark, data_dir, dataset) for dataset in DATASETS
    )
    berthing_audit_df = _audit_joins(
        "idatracacao",
        {"berthings": berthings_df, "durations": durations_df, "cargo": cargo_df},
        {
            "berthing_times": ("berthings", "durations"),
            "times_berthing": ("durations", "berthings"),
            "cargo_berthing": ("cargo", "berthings"),
        },
    )
    cargo_audit_df = _audit_joins(
        "idcarga",
        {
            "cargo": cargo_df,
            "containers": cargo_df.where(containerised()),
            "items": items_df,
        },
        {"item_cargo": ("items", "cargo"), "container_items": ("containers", "items")},
    )
    return union_by_name([berthing_audit_df, cargo_audit_df])


def _count_record_variants(df: DataFrame, dataset: Dataset) -> DataFrame:
    source_cols = [f"`{column.name}`" for column in source_columns(df)]
    variant_groups = df.dropna(subset=dataset.id_column).groupBy(
        *source_cols, "source_year"
    )
    return variant_groups.agg(count("*").alias("_copies")).select(
        lit(dataset.table).alias("table_name"),
        "source_year",
        col(dataset.id_column).alias("record_id"),
        "_copies",
    )


def repeated_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify duplicate keys as conflicts, exact duplicates or reuse across source years."""
    variants_df = union_by_name(
        _count_record_variants(read_raw(spark, data_dir, dataset), dataset)
        for dataset in (BERTHINGS, DURATIONS, CARGO)
    )
    year_count = count("*").over(Window.partitionBy("record_id", "table_name"))
    duplicate_type = (
        when(col("variants") > 1, "conflict")
        .when(col("line_count") > 1, "copy")
        .when(col("other_years") > 0, "reused")
    )
    return (
        variants_df.groupBy("table_name", "source_year", "record_id")
        .agg(F.sum("_copies").alias("line_count"), count("*").alias("variants"))
        .withColumn("other_years", (year_count - 1).cast("int"))
        .withColumn("kind", duplicate_type)
        .dropna(subset="kind")
    )
