"""Modularity-based community detection using a parallel variant of the Louvain method.

Nodes move to the adjacent community with the highest modularity gain until convergence. The same
step then runs on the aggregated graph of communities, and the two phases alternate until neither
improves modularity. See Blondel et al., "Fast unfolding of communities in large networks", 2008.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, max_by, pmod, struct, when, xxhash64

from quayside.operators.graphs import (
    symmetrise_edges,
    connected_components,
    relabel_edges,
)
from quayside.operators.joins import join_summary
from quayside.workspace import materialize, materialize_with_metrics, release

TOLERANCE = 1e-4


class _ClusteringEvaluation(NamedTuple):
    """A clustering and its modularity, with each node's best community in the ``option`` column.

    ``promise`` is the total modularity gain of those moves, each evaluated independently.
    """

    nodes: DataFrame
    modularity: float
    promise: float


@dataclass(frozen=True)
class _CommunitySearch:
    total: float
    tolerance: float
    salts: Iterator[int]

    def appraise(self, edges: DataFrame, nodes: DataFrame) -> _ClusteringEvaluation:
        community_degrees = nodes.groupBy(col("community").alias("option")).agg(
            F.sum("degree").alias("size")
        )
        node_community_weights = (
            edges.join(
                nodes.selectExpr("node AS target", "community AS option"), "target"
            )
            .withColumn("loop", expr("if(source = target, weight, 0)"))
            .selectExpr("source AS node", "option", "weight", "loop")
            .union(nodes.selectExpr("node", "community", "0D", "0D"))
            .groupBy("node", "option")
            .agg(F.sum("weight").alias("weight"), F.sum("loop").alias("loop"))
        )
        is_current = col("option") == col("community")
        degree = col("degree")
        other_members_degree = col("size") - when(is_current, degree).otherwise(0.0)
        move_score = (
            col("weight") - col("loop") - degree * other_members_degree / self.total
        )
        modularity_term = col("weight") - degree * col("size") / self.total
        best_moves = (
            join_summary(node_community_weights, community_degrees, ["option"])
            .join(nodes, "node")
            .groupBy("node", "degree", "community")
            .agg(
                max_by("option", struct(move_score, is_current, "option")).alias(
                    "option"
                ),
                (F.max(move_score) - F.max(when(is_current, move_score))).alias("gain"),
                F.max(when(is_current, modularity_term)).alias("surplus"),
            )
        )
        scored_nodes, metrics = materialize_with_metrics(
            best_moves, surplus=F.sum("surplus"), gain=F.sum("gain")
        )
        # Round so that floating-point summation order does not affect modularity comparisons.
        modularity = round((metrics["surplus"] or 0) / self.total, 10)
        return _ClusteringEvaluation(
            scored_nodes, modularity, 2 * (metrics["gain"] or 0) / self.total
        )

    def settle(self, edges: DataFrame, nodes: DataFrame) -> _ClusteringEvaluation:
        """Run the local moving phase until modularity converges.

        Simultaneous moves can cancel out, so only a random fraction of nodes moves per iteration.
        The fraction is halved whenever an iteration improves modularity by less than the tolerance.
        """
        best = self.appraise(edges, nodes)
        move_fraction = 0.5
        while best.promise * move_fraction > self.tolerance:
            is_sampled = (
                pmod(xxhash64(lit(next(self.salts)), "node"), 1 << 20)
                < move_fraction * 2**20
            )
            new_community = when(is_sampled, col("option")).otherwise(col("community"))
            candidate = self.appraise(
                edges, best.nodes["node", "degree", new_community.alias("community")]
            )
            if candidate.modularity < best.modularity + self.tolerance:
                move_fraction /= 2
            best, rejected = (
                (candidate, best)
                if candidate.modularity > best.modularity
                else (best, candidate)
            )
            release(rejected.nodes)
        return best

    def run(self, edges: DataFrame) -> DataFrame:
        current = self.settle(edges, _init_singleton_communities(edges))
        while True:
            community_edges = materialize(
                _merge_parallel_edges(
                    relabel_edges(edges, current.nodes["node", "community"])
                )
            )
            merged = self.settle(
                community_edges, _init_singleton_communities(community_edges)
            )
            if merged.modularity < current.modularity + self.tolerance:
                release(community_edges, merged.nodes)
                return current.nodes
            community_mapping = merged.nodes.selectExpr(
                "node AS community", "community AS merged"
            )
            mapped_nodes = join_summary(current.nodes, community_mapping, ["community"])
            reassigned_nodes = mapped_nodes.selectExpr(
                "node", "degree", "merged AS community"
            )
            refined = self.settle(edges, reassigned_nodes)
            release(community_edges, merged.nodes, current.nodes)
            current = refined


def _merge_parallel_edges(edges: DataFrame) -> DataFrame:
    return edges.groupBy("source", "target").agg(
        F.sum("weight").cast("double").alias("weight")
    )


def _init_singleton_communities(edges: DataFrame) -> DataFrame:
    degrees = edges.groupBy(col("source").alias("node")).agg(
        F.sum("weight").alias("degree")
    )
    return degrees.withColumn("community", col("node"))


def find_communities(
    edges: DataFrame, seed: int = 0, tolerance: float = TOLERANCE
) -> DataFrame:
    """Detect communities in an undirected graph whose edges have a positive ``weight``.

    The search stops when no step improves modularity by ``tolerance``. Disconnected communities are
    then split into their connected components, which can only increase modularity.

    Returns each ``node`` with its ``community``, its weighted ``degree``, and the total weight of
    its intra-community edges as ``inside``.
    """
    symmetric_edges, metrics = materialize_with_metrics(
        _merge_parallel_edges(symmetrise_edges(edges, "weight")), total=F.sum("weight")
    )
    nodes = _CommunitySearch(metrics["total"] or 1.0, tolerance, count(seed << 32)).run(
        symmetric_edges
    )
    internal_edges = materialize(
        symmetric_edges.join(nodes.selectExpr("node AS source", "community"), "source")
        .join(nodes.selectExpr("node AS target", "community"), ["target", "community"])
        .select("source", "target", "weight")
    )
    internal_degrees = internal_edges.groupBy(col("source").alias("node")).agg(
        F.sum("weight").alias("inside")
    )
    assignments = materialize(
        nodes.join(connected_components(internal_edges), "node", "left")
        .join(internal_degrees, "node", "left")
        .selectExpr(
            "node",
            "coalesce(component, node) AS community",
            "degree",
            "nvl(inside, 0) AS inside",
        )
    )
    release(symmetric_edges, nodes, internal_edges)
    return assignments
