"""Graph algorithms over an edge list with ``source`` and ``target`` columns.

Each step is a join and a partial aggregation, so no task holds all neighbours of a high-degree
node. Iterations are checkpointed to shared storage to truncate lineage and survive executor loss.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    isnull,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from quayside.functions.aggregates import safe_divide
from quayside.operators.joins import union_by_name
from quayside.workspace import materialize, materialize_with_metrics, release

_ITERATIONS_PER_WRITE = 5


def symmetrise_edges(edges: DataFrame, *keep: str) -> DataFrame:
    """Return each edge in both directions, retaining the ``keep`` columns."""
    both_directions = "stack(2, source, target, target, source) AS (source, target)"
    return edges.selectExpr(both_directions, *keep)


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each ``node``.

    Edges must be distinct and have a positive ``weight``.

    Dangling nodes distribute their score uniformly to all nodes. Their total is tracked by a
    virtual node with a null id, which receives a copy of every contribution to a dangling node.
    Each iteration is therefore a single join, with no sum collected to the driver in between.
    """
    edges = materialize(edges)
    endpoints = edges.selectExpr(
        "stack(2, source, weight, target, NULL) AS (node, weight)"
    )
    nodes, metrics = materialize_with_metrics(
        endpoints.groupBy("node").agg(F.sum("weight").alias("sent")),
        nodes=F.count("*"),
        dead_ends=count_if(isnull("sent")),
    )
    uniform_score = 1 / max(metrics["nodes"], 1)
    virtual_node = edges.sparkSession.range(0, 1, numPartitions=1).select(
        lit(None).alias("node")
    )
    initial_scores = union_by_name(
        [
            nodes.select("node", lit(uniform_score).alias("score")),
            virtual_node.withColumn("score", lit(uniform_score * metrics["dead_ends"])),
        ]
    )

    normalised = edges.join(nodes, col("source") == col("node")).select(
        "source", "target", safe_divide(col("weight"), col("sent")).alias("share")
    )
    virtual_in_edges = (
        normalised.join(
            nodes.where("sent IS NULL"), col("target") == col("node"), "left_semi"
        )
        .groupBy("source")
        .agg(F.sum("share").alias("share"))
    )
    virtual_out_edges = initial_scores.selectExpr("node AS target", "score AS share")
    transitions = materialize(
        union_by_name([normalised, virtual_in_edges, virtual_out_edges])
    )

    # The virtual node links uniformly to every node, so it also distributes the teleport term.
    teleport = when(isnull("source"), 1 - damping).otherwise(0.0)
    new_score = F.sum((damping * col("score") + teleport) * col("share")).alias("score")
    join_cond = col("source").eqNullSafe(col("node"))
    target = col("target").alias("node")
    release(edges)
    scores, last_checkpoint = initial_scores, nodes
    for iteration in range(1, iterations + 1):
        scores = transitions.join(scores, join_cond).groupBy(target).agg(new_score)
        if iteration % _ITERATIONS_PER_WRITE == 0:
            scores = materialize(scores)
            release(last_checkpoint)
            last_checkpoint = scores
    return scores.dropna(subset="node")


def multi_source_bfs(edges: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Run a breadth-first search from every ``node`` in ``start_nodes`` at once.

    Returns each reachable ``node``, its shortest distance in ``hops``, and the nearest ``start``
    node, with ties broken by the smallest id.
    """
    edges = materialize(edges)
    visited = start_nodes.distinct().selectExpr("node", "0 AS hops", "node AS start")
    for hops in count(1):
        frontier = visited.where(col("hops") == hops - 1)
        adjacent = frontier.join(edges, col("node") == col("source")).selectExpr(
            "target AS node", "hops + 1 AS hops", "start"
        )
        shortest = (
            visited.union(adjacent)
            .groupBy("node")
            .agg(expr("min(struct(hops, start)) AS way"))
        )
        to_release = [visited] if hops > 1 else []
        visited, metrics = materialize_with_metrics(
            shortest.select("node", "way.*"), farthest=F.max("hops")
        )
        release(*to_release)
        if metrics["farthest"] != hops:
            release(edges)
            return visited


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a connected ``component`` id to each ``node`` that has an edge to another node.

    Uses randomised contraction: each iteration merges every node into the minimum of itself and
    its neighbours under a new hash ordering. The graph shrinks by a constant factor each time,
    even if it is one long chain
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    mappings, to_release = [], []
    for iteration in count():
        adjacency = symmetrise_edges(edges.where("source != target")).distinct()
        adjacency, metrics = materialize_with_metrics(adjacency, links=F.count("*"))
        release(*to_release)
        to_release = [adjacency]
        if not metrics["links"]:
            break
        neighbours = adjacency.selectExpr(
            "source AS node", "explode(array(source, target)) AS other"
        )
        representative = min_by(
            "other", struct(xxhash64(lit(iteration), "other"), "other")
        )
        mapping = materialize(
            neighbours.groupBy("node").agg(representative.alias("component"))
        )
        mappings.append(mapping)
        edges = relabel_edges(adjacency, mapping)

    if not mappings:
        return adjacency.toDF("node", "component")
    components = mappings[-1]
    for mapping in reversed(mappings[:-1]):
        final_labels = components.toDF("component", "final")
        components = mapping.join(final_labels, "component", "left").selectExpr(
            "node", "coalesce(final, component) AS component"
        )
    components = materialize(components)
    release(adjacency, *mappings)
    return components


def relabel_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace both endpoints of each edge using a (node, label) lookup table."""
    for endpoint in ("source", "target"):
        labelled = edges.join(labels.toDF(endpoint, "_label"), endpoint)
        edges = labelled.drop(endpoint).withColumnRenamed("_label", endpoint)
    return edges
