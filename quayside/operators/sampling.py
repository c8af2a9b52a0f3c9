"""Exact-size stratified sampling, independent of input partitioning and row order."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, least, lit, row_number, xxhash64

from quayside.operators.joins import join_summary
from quayside.workspace import materialize_with_metrics

# Standard deviations by which the expected number of candidates exceeds the sample size.
CANDIDATE_MARGIN = 8.0


def stratified_sample(
    rows: DataFrame, strata: Sequence[str], key: Sequence[str], size: int, seed: int
) -> DataFrame:
    """Sample ``size`` rows per stratum, keeping smaller strata in full, and add ``sample_weight``.

    Selects the rows with the lowest seeded hash of their unique ``key``. Only hashes below a
    threshold are ranked, which keeps the sort small for any stratum size (Meng, "Scalable Simple
    Random Sampling and Stratified Sampling", 2013). Retries with a higher threshold if too few
    rows qualify.
    """
    if size < 1:
        raise ValueError("a sample needs at least one row per stratum")
    population = col("_population")
    target_size = least(population, lit(size))
    stratum_counts, expected = materialize_with_metrics(
        rows.groupBy(*strata).agg(count("*").alias("_population")),
        rows=coalesce(F.sum(target_size), lit(0)),
    )
    key_hash = xxhash64(lit(seed), *key)
    rank = row_number().over(Window.partitionBy(*strata).orderBy(key_hash, *key))
    num_candidates = size + CANDIDATE_MARGIN * (math.sqrt(size) + 2)
    while True:
        sample, actual = materialize_with_metrics(
            join_summary(rows, stratum_counts, strata)
            .where(key_hash / 2.0**64 + 0.5 <= num_candidates / population)
            .withColumns({"_place": rank, "sample_weight": population / target_size})
            .where(col("_place") <= size)
            .drop("_place", "_population"),
            rows=count("*"),
        )
        if actual["rows"] >= expected["rows"]:
            return sample
        num_candidates *= 2
