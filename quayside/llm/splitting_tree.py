"""Sharing exact quotas among shards as a uniform shuffle would, with SQL functions alone.

If all blocks were shuffled and cut in two, the counts per source on the left would be multivariate
hypergeometric. Drawing those counts at each node of a binary tree gives every shard its composition
without moving a block (Sanders et al., "Efficient parallel random sampling", 2018). All randomness
comes from hashes, so a task that runs again draws the same.

A row holds only a *group* of sources. The groups are the leaves of a second binary tree, down which
a node's draws are divided. Each row repeats the divisions on its own path, with the same hashes as
the other rows that share them, so the groups agree without ever meeting.
"""

from __future__ import annotations

import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    arrays_zip,
    call_function,
    ceil,
    col,
    collect_list,
    element_at,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    posexplode,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
    zip_with,
)

from quayside.llm.columns import bind
from quayside.operators.joins import join_summary

SOURCES_PER_GROUP = 256

_LEVELS_PER_SHUFFLE = 4


def _sample_gumbel(*key: Column) -> Column:
    uniform = (shiftrightunsigned(xxhash64(*key), 12) + 0.5) / 2**52
    return -log(-log(uniform))


def sample_hypergeometric(
    marked: Column, total: Column, draws: Column, key: Column
) -> Column:
    """How many of ``marked`` items are among ``draws`` taken from ``total``; ``key`` seeds it.

    The count whose log-probability plus Gumbel noise is greatest has the exact distribution. Counts
    that are not tried have together a probability under 1e-21, by Hoeffding's bound.
    """
    most = least(marked, draws)
    spare = total - marked - draws
    mean = marked / greatest(total, lit(1)) * draws
    reach = 5 * sqrt(most)
    counts = sequence(
        greatest(lit(0), -spare, floor(mean - reach)), least(most, ceil(mean + reach))
    )

    def consider(state: Column, count: Column) -> Column:
        noisy = (state["log_odds"] + _sample_gumbel(key, count)).alias("noisy")
        odds_of_next = (
            (marked - count) / (count + 1) * (draws - count) / (spare + count + 1)
        )
        return struct(
            greatest(state["best"], struct(noisy, count.alias("count"))).alias("best"),
            (state["log_odds"] + log(odds_of_next)).alias("log_odds"),
        )

    none_yet = lit(None).cast("struct<noisy: double, count: long>").alias("best")
    start = struct(none_yet, lit(0.0).alias("log_odds"))
    return aggregate(counts, start, consider)["best"]["count"]


def _sample_multivariate_hypergeometric(
    quotas: Column, total: Column, draws: Column, key: Column
) -> Column:
    """A multivariate hypergeometric draw: each source in turn against all that follow it."""

    def state_of(counts: Column, total: Column, draws: Column) -> Column:
        return struct(
            counts.alias("counts"), total.alias("total"), draws.alias("draws")
        )

    def take(state: Column, quota: Column) -> Column:
        counts = state["counts"]
        total = state["total"]
        draws = state["draws"]
        return bind(
            sample_hypergeometric(quota, total, draws, xxhash64(key, size(counts))),
            lambda count: state_of(
                array_append(counts, count), total - quota, draws - count
            ),
        )

    start = state_of(array().cast("array<long>"), total, draws)
    return aggregate(quotas, start, take)["counts"]


def _sample_along_path(
    totals: Column, draws: Column, group: Column, key: Column
) -> Column:
    """How many ``draws`` fall to each branch from the root to ``group``, which hold ``totals``."""

    def descend(drawn: Column, own: Column) -> Column:
        level = size(drawn)
        branch = call_function("shiftright", group, size(totals) - 1 - level)
        is_first = branch % 2 == 0
        both = totals[level - 1]
        shared = drawn[level - 1]
        in_first = when(is_first, own).otherwise(both - own)
        fork = xxhash64(key, level, shiftright(branch, 1))
        return bind(
            sample_hypergeometric(in_first, both, shared, fork),
            lambda count: array_append(
                drawn, when(is_first, count).otherwise(shared - count)
            ),
        )

    return aggregate(F.slice(totals, 2, size(totals)), array(draws), descend)


def _group_quotas(quotas: DataFrame, group_sources: int) -> DataFrame:
    """Each ``group``'s quotas as ``counts``, and the ``totals`` of the branches that lead to it."""
    grouped = quotas.withColumn("group", expr(f"source_no div {group_sources}"))
    depth = (grouped.agg(F.max("group")).first()[0] or 0).bit_length()
    listed = sort_array(collect_list(struct("source_no", "quota")))["quota"]
    groups = grouped.groupBy("group").agg(
        listed.alias("counts"), F.sum("quota").alias("own")
    )
    if not depth:
        return groups.select("group", "counts", array("own").alias("totals"))

    climbed = groups.selectExpr(
        "group", "own", f"explode(sequence(0, {depth})) AS height"
    )
    steps = climbed.withColumn("branch", expr("shiftright(group, height)"))
    branches = steps.groupBy("height", "branch").agg(F.sum("own").alias("total"))
    from_root = sort_array(collect_list(struct("height", "total")), asc=False)["total"]
    paths = join_summary(steps, branches, ["height", "branch"]).groupBy("group")
    return groups.drop("own").join(paths.agg(from_root.alias("totals")), "group")


def split_quotas(
    quotas: DataFrame, shards: int, seed: int, group_sources: int = SOURCES_PER_GROUP
) -> DataFrame:
    """Share the ``quota`` of blocks of each ``source_no``, numbered from 0, among even shards.

    Returns how many blocks (``count``) each ``shard`` gets of each source, and the ``first`` of
    their consecutive numbers. The ranges of a source are disjoint and cover its quota exactly.
    There may be any number of sources; no row holds more than ``group_sources`` of them.
    """
    nodes = _group_quotas(quotas, group_sources).select(
        "group",
        lit(0).alias("shard"),
        lit(shards).alias("shards"),
        "totals",
        "counts",
        array_repeat(lit(0).cast("long"), size("counts")).alias("firsts"),
    )
    fields = nodes.columns
    group, shard, width, totals, counts, firsts = map(col, fields)
    half = shiftright(width, 1)
    draws = expr("totals[0] * shiftright(shards, 1) div shards")
    key = xxhash64(lit(seed), shard, width)
    own_total = element_at(totals, -1)
    divided = _sample_along_path(totals, draws, group, key)
    drawn = _sample_multivariate_hypergeometric(
        counts, own_total, element_at("divided", -1), xxhash64(key, group)
    )
    left = (group, shard, half, col("divided"), col("drawn"), firsts)
    right = (
        group,
        shard + half,
        width - half,
        zip_with(totals, "divided", operator.sub),
        zip_with(counts, "drawn", operator.sub),
        zip_with(firsts, "drawn", operator.add),
    )
    both = array(
        *(struct(*map(Column.alias, child, fields)) for child in (left, right))
    )
    children = F.filter(both, lambda child: element_at(child["totals"], -1) > 0)

    for level in range(1, (shards - 1).bit_length() + 1):
        nodes = nodes.withColumn("divided", divided).withColumn("drawn", drawn)
        nodes = nodes.select(inline(children))
        if level % _LEVELS_PER_SHUFFLE == 0:
            nodes = nodes.repartition("shard", "group")
    shares = posexplode(arrays_zip(firsts.alias("first"), counts.alias("count")))
    source_no = (group * group_sources + col("member")).alias("source_no")
    leaves = nodes.select("group", "shard", shares.alias("member", "share"))
    return leaves.select("shard", source_no, "share.*").where("count > 0")
