"""Segment berths with k-means clustering."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    log1p,
)

from quayside.functions.aggregates import safe_divide
from quayside.plans.facts.berthing import TIME_AT_BERTH, WAITING_TIME
from quayside.plans.facts.totals import with_berthing_multiplicity
from quayside.schemas import BERTHINGS, DURATIONS
from quayside.sinks.store import append_run
from quayside.sources.tables import read_typed
from quayside.workspace import materialize_with_metrics, resolve_output_folder
from quayside.years import LOAD_YEARS, YearRange

FEATURES = {"waiting_level": WAITING_TIME, "berth_level": TIME_AT_BERTH}


def _mean_log_hours(hours_col: str) -> Column:
    """Return the weighted mean of ``log(1 + hours)``. Decimal sums make it order-independent."""
    return safe_divide(
        F.sum(log1p(hours_col).cast("decimal(17,15)") * col("copies")), F.sum("copies")
    )


def _fit_centroids(
    points_df: DataFrame, tasks: int, segments: int, seed: int
) -> list[list[float]]:
    """Return sorted k-means centroids.

    Partitioning and row order are fixed because initialisation depends on them.
    """
    partitioned_df = points_df.repartition(tasks, "cdberco")
    features_df = partitioned_df.sortWithinPartitions("cdberco").select(
        array_to_vector(array(*FEATURES)).alias("features")
    )
    model = KMeans(k=segments, seed=seed, maxIter=50, tol=1e-3).fit(features_df)
    return sorted(centroid.tolist() for centroid in model.clusterCenters())


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    squared_distances = array(
        *(
            sum((col(name) - coord) ** 2 for name, coord in zip(FEATURES, centroid))
            for centroid in centroids
        )
    )
    return (array_position(squared_distances, array_min(squared_distances)) - 1).cast(
        "int"
    )


def berth_segments(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    segments: int = 4,
    seed: int = 0,
    years: YearRange = LOAD_YEARS,
    tasks: int = 8,
) -> DataFrame:
    """Cluster berths by their typical waiting time and time at berth, and store the centroids.

    Segments are numbered by ascending typical wait. Clustering runs on one row per berth across
    ``tasks`` partitions; the partition count and ``seed`` determine the initial centroids.
    """
    berthings_df, durations_df = (
        read_typed(spark, data_dir, dataset, years)
        for dataset in (BERTHINGS, DURATIONS)
    )
    valid_durations_df = durations_df.where(
        (col(WAITING_TIME) >= 0) & (col(TIME_AT_BERTH) >= 0)
    )
    feature_aggs = [
        _mean_log_hours(hours_col).alias(name) for name, hours_col in FEATURES.items()
    ]
    points_df, metrics = materialize_with_metrics(
        with_berthing_multiplicity(
            valid_durations_df, berthings_df.dropna(subset="cdberco"), "cdberco"
        )
        .groupBy("cdberco")
        .agg(F.sum("copies").alias("berthings"), *feature_aggs),
        berths=count("*"),
    )
    centroids = (
        _fit_centroids(points_df, tasks, segments, seed)
        if metrics["berths"]
        else [[0.0, 0.0]]
    )
    clustered_df = points_df.withColumn("segment", _nearest_centroid(centroids))
    summary_df = clustered_df.groupBy("segment").agg(
        count("*").alias("berths"), *(avg(name).alias(name) for name in FEATURES)
    )
    append_run(
        summary_df, f"{resolve_output_folder(spark, output)}/berth_segment_centres"
    )
    return clustered_df
