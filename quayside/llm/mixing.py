"""Mixing sources to target weights, with SQL functions alone.

Each source is a stream of words: its documents in a random order, over again for each repeat. The
stream is cut into blocks, and the source's target gives its exact quota of them. A splitting tree
shares the quotas among the shards. Each shard draws its blocks through a permutation, so that no
two draw the same one, and shuffles their documents locally.

Documents stay whole and belong to the block that holds their middle. A source therefore misses its
target by at most half of one document, and its documents' repeats differ by at most one.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    to_json,
    when,
    xxhash64,
)

from quayside.llm.columns import pack_rows, unpack_rows, word_count
from quayside.llm.splitting_tree import split_quotas
from quayside.operators.ordering import (
    apply_block_window,
    running_total,
    with_row_index,
)
from quayside.workspace import (
    materialize,
    materialize_with_metrics,
    release,
    get_shuffle_partitions,
)

BLOCK_WORDS = 4096
SHARD_WORDS = 1 << 21
MIN_SHARDS = 16

# A prime above any quota, so that multiplying by it permutes the numbers modulo the quota.
_STRIDE = 10**18 + 3


def _sampling_keys(seed: int) -> dict[str, Column]:
    """A row's source as a key that is never null, and its random ``lot`` within the source."""
    lot = xxhash64(lit(seed), "doc_id", "text")
    return {"source_key": to_json(array("source")), "lot": lot}


@dataclass(frozen=True)
class MixPlan:
    """Which documents a mix takes, how often and where to."""

    sizes: DataFrame
    """Each input row's ``doc_id``, identity and ``size`` in words."""
    sources: DataFrame
    """Each ``source`` with its ``source_size``, ``weight``, ``target`` and ``quota`` of blocks."""
    placements: DataFrame
    """A row per copy taken: the document's identity, its ``shard`` and its ``place`` there."""
    shards: int
    seed: int

    def report(self) -> DataFrame:
        """Each input row's size, its source's size and target, and its words and copies taken."""
        taken = self.placements.groupBy("source_key", "lot").count()
        return (
            self.sizes.join(taken, ["source_key", "lot"], "left")
            .join(self.sources, "source_key")
            .withColumn("copies", coalesce("count", lit(0)))
            .withColumn("taken", col("size") * col("copies"))
            .select(
                "doc_id", "size", "source_size", "target", "taken", "copies", "source"
            )
        )

    def apply(self, documents: DataFrame) -> DataFrame:
        """The planned ``documents``, a row per copy, with one shuffled shard in each partition."""
        rows = pack_rows(documents, **_sampling_keys(self.seed)).join(
            self.placements, ["source_key", "lot"]
        )
        sharded = rows.repartitionById(self.shards, "shard")
        return unpack_rows(sharded.sortWithinPartitions("shard", "place"))


def _source_weight(weights: Mapping[str | None, float] | Sequence[float]) -> Column:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("there must be weights, and none may be negative")
    if isinstance(weights, Mapping):
        named = (
            when(col("source").eqNullSafe(name), float(w))
            for name, w in weights.items()
        )
        return coalesce(*named, lit(0.0))
    return lit([float(value) for value in values])[col("source_no") % len(values)]


def _solve_words_per_weight(sources: DataFrame, words: float, limit: Column) -> float:
    """Share ``words`` by weight, and again whatever exceeds a source's limit, until nothing does.

    These are Newton steps on a concave function, so few are needed however many sources there are.
    Each collects a row per given weight and adds them exactly, which makes reruns agree.
    """
    level = 0.0
    while True:
        full = limit <= level * col("weight")
        by_weight = sources.groupBy("weight").agg(
            count_if(~full).alias("open"),
            F.sum(when(full, limit).otherwise(0)).alias("given"),
        )
        tallies = by_weight.collect()
        open_weight = math.fsum(tally.weight * tally.open for tally in tallies)
        remaining = words - sum(tally.given for tally in tallies)
        if not open_weight or remaining / open_weight <= level:
            return level
        level = remaining / open_weight


def _with_source_weights(sizes: DataFrame, weight: Column) -> DataFrame:
    """Each source's size and ``weight``, and its ``source_no`` by code point with null last."""
    totals = sizes.groupBy("source_key", "source").agg(
        F.sum("size").alias("source_size")
    )
    ranked = with_row_index(
        totals.withColumn("last", isnull("source")), [], ["last", "source"]
    )
    numbered = ranked.drop("last").withColumnRenamed("row_index", "source_no")
    return materialize(numbered.withColumn("weight", weight))


def _assign_copies_to_blocks(
    lots: DataFrame, sources: DataFrame, block_words: int
) -> DataFrame:
    """Each ``copy`` of a document that lies within its source's target, and its ``block``."""
    # Lots are uniform, so their leading bits cut a source of any size into even stretches.
    stretch = shiftright(
        "lot", 60 - get_shuffle_partitions(lots.sparkSession).bit_length()
    )
    laid_out = apply_block_window(
        lots, ["source_key"], ["lot"], stretch, end=running_total(col("size"))
    )
    middle = col("end") - col("size") / 2
    copies = ceil((col("target") - middle) / col("source_size"))
    block = floor((col("copy") * col("source_size") + middle) / block_words)
    return (
        laid_out.join(sources, "source_key")
        .where(copies > 0)
        .withColumn("copy", explode(sequence(lit(0), copies - 1)))
        .select("source_no", block.alias("block"), "source_key", "lot", "copy")
    )


def _assign_blocks_to_shards(sources: DataFrame, shards: int, seed: int) -> DataFrame:
    """The ``shard`` that draws each ``block`` of each source's quota."""
    numbers = sequence("first", col("first") + col("count") - 1)
    offset = xxhash64(lit(seed), "source_no")
    shifted = col("number").cast("decimal(18, 0)") * _STRIDE + offset
    return (
        split_quotas(sources, shards, seed)
        .join(sources, "source_no")
        .repartition(get_shuffle_partitions(sources.sparkSession), "shard", "source_no")
        .withColumn("number", explode(numbers))
        .select(
            "source_no", pmod(shifted, "quota").cast("long").alias("block"), "shard"
        )
    )


def plan_mix(
    documents: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    share: float = 1.0,
    max_repeats: int = 3,
    shards: int | None = None,
    block_words: int = BLOCK_WORDS,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``share`` times the corpus's words, from documents that have a ``source``.

    ``weights`` names the sources, leaving out those it lacks. Or it is a sequence that is dealt to
    them over and over, by code point with null last. No document is taken more than ``max_repeats``
    times, and what a source cannot give goes to the others by weight. Without ``shards``, there is
    one for every ``SHARD_WORDS`` words, and ``MIN_SHARDS`` at least.

    The plan depends on the rows and the ``seed``, not on their order or partitioning. Null is a
    source like any other. A text that is null or has no words is never taken. Ids may be null, rows
    with the same id, source and text are taken together, and other columns are ignored. Sources may
    be of any size and number.
    """
    identity = [column.alias(name) for name, column in _sampling_keys(seed).items()]
    sizes, corpus = materialize_with_metrics(
        documents.select("doc_id", "source", *identity, word_count().alias("size")),
        words=F.sum("size"),
    )
    weighted = _with_source_weights(sizes, _source_weight(weights))
    limit = col("source_size") * max_repeats
    level = _solve_words_per_weight(weighted, share * (corpus["words"] or 0), limit)
    targeted = weighted.withColumn("target", least(limit, level * col("weight")))
    sources, planned = materialize_with_metrics(
        targeted.withColumn("quota", ceil(col("target") / block_words)),
        words=F.sum(floor("target")),
    )
    release(weighted)
    shards = shards or max(math.ceil((planned["words"] or 0) / SHARD_WORDS), MIN_SHARDS)

    worded = sizes.where("size > 0").groupBy("source_key", "lot")
    lots = materialize(worded.agg(F.sum("size").alias("size")))
    placements = materialize(
        _assign_copies_to_blocks(lots, sources, block_words)
        .join(_assign_blocks_to_shards(sources, shards, seed), ["source_no", "block"])
        .select("source_key", "lot", "shard", xxhash64("lot", "copy").alias("place"))
    )
    release(lots)
    return MixPlan(sizes.drop("source"), sources, placements, shards, seed)
