"""Cluster near-duplicate documents using min-max hashing, verified against full shingle sets.

Documents with identical shingle sets collapse into one *node*. Nodes whose signatures match on a
band share an LSH *bucket*. All candidate pairs are resolved without being enumerated:

1. Assign each node to one size-bounded block, together with the most central node of its buckets.
   Clustering within blocks resolves a duplicate group of any size in linear time.
2. A bucket is unresolved if it spans multiple clusters and multiple blocks. Prune its nodes that
   have too many unique shingles, which empties buckets of texts that only share boilerplate.
3. In each remaining bucket, compare blocks with nodes outside the largest cluster to all its blocks.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    expr,
    first,
    greatest,
    isnull,
    least,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from quayside.llm.columns import pack_rows, row_key, text_bytes, unpack_rows
from quayside.llm.runtime import apply_row_udf
from quayside.llm.shingles import SimilarityConfig
from quayside.operators.graphs import connected_components
from quayside.operators.joins import join_summary, split_by_bloom_filter
from quayside.workspace import materialize, materialize_with_metrics, release

BLOCK_BYTES = 2 << 20

# Per-node overhead added to the text size, so blocks of tiny texts also have a bounded node count.
_NODE_WEIGHT = 1000
_SKETCH_SCHEMA = "struct<n_shingles: long, digest: binary, buckets: array<long>>"


def _compute_sketches(documents: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    sketch = apply_row_udf(similarity.sketch, _SKETCH_SCHEMA, text_bytes()).alias(
        "sketch"
    )
    rows = documents.select("doc_id", row_key().alias("key"), sketch)
    # Empty shingle sets must not match each other, so fall back to the row key as the digest.
    digest = coalesce("digest", "key")
    return rows.select("doc_id", "key", "sketch.*").withColumn("digest", digest)


def _collapse_exact_duplicates(sketches: DataFrame) -> DataFrame:
    """Return one ``node`` ID per distinct shingle set, with its ``first`` document."""
    nodes = sketches.groupBy("digest", "n_shingles").agg(
        F.min(struct(isnull("doc_id").alias("no_id"), "doc_id", "key")).alias("first"),
        first("buckets").alias("buckets"),
    )
    return nodes.withColumn("node", monotonically_increasing_id())


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return node-bucket pairs for buckets whose size (``crowd``) is at least two."""
    members = nodes.select("node", explode("buckets").alias("bucket"))
    bucket_sizes = members.groupBy("bucket").agg(F.count("*").alias("crowd"))
    shared_buckets = materialize(bucket_sizes.where("crowd > 1"))
    shared_members = materialize(members.join(shared_buckets, "bucket"))
    release(shared_buckets)
    return shared_members


def _get_node_texts(nodes: DataFrame, documents: DataFrame) -> DataFrame:
    """Look up each node's text as ``data``. A Bloom filter drops most others before the shuffle."""
    node_keys = materialize(nodes.select("node", "n_shingles", "first.key"))
    keyed = documents.select(row_key().alias("key"), text_bytes().alias("data"))
    matched = (
        split_by_bloom_filter(keyed, node_keys, ["key"])[0]
        .dropDuplicates(["key"])
        .join(node_keys, "key")
    )
    texts = materialize(
        matched.withColumn("weight", length("data") + _NODE_WEIGHT).drop("key")
    )
    release(node_keys)
    return texts


def _assign_centres(members: DataFrame) -> DataFrame:
    """Assign each node a centre (``home``): the highest-degree node in any of its buckets.

    A node's degree is the total size of the buckets it belongs to.
    """
    degrees = members.groupBy("node").agg(F.sum("crowd").alias("company"))
    by_bucket = members.join(degrees, "node").groupBy("bucket")
    bucket_centres = materialize(
        by_bucket.agg(F.max(struct("company", "node")).alias("centre"))
    )
    by_node = members.join(bucket_centres, "bucket").groupBy("node")
    node_centres = materialize(by_node.agg(F.max("centre")["node"].alias("home")))
    release(bucket_centres)
    return node_centres


def _salt_into_blocks(nodes: DataFrame, keys: list[str], block_bytes: int) -> DataFrame:
    """Salt each group of ``keys`` so that every ``block`` holds roughly ``block_bytes`` or less."""
    block_counts = nodes.groupBy(*keys).agg(
        ceil(F.sum("weight") / block_bytes).alias("blocks")
    )
    block = xxhash64(*keys, pmod(xxhash64("node"), "blocks"))
    return join_summary(nodes, block_counts, keys).withColumn("block", block)


def _cluster_within_tiles(
    assignments: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Cluster the nodes in each ``tile`` and return each node's ``root`` label.

    If a cluster contains a centre node (flagged by ``leads``), that node's label is the root.
    """

    def cluster_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("leads", "descending"), ("label", "ascending")])
        labels = tile["label"].combine_chunks().dictionary_encode()
        shingle_sets = [similarity.shingles(data) for data in tile["data"].to_pylist()]
        roots = similarity.link(shingle_sets, labels.indices.to_numpy())
        tile_nodes = tile.select(["tile", "node", "label"])
        return tile_nodes.append_column("root", labels.dictionary.take(roots))

    tiles = assignments.join(texts, "node").groupBy("tile")
    return tiles.applyInArrow(
        cluster_tile, "tile long, node long, label long, root long"
    )


def _cluster_around_centres(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig, block_bytes: int
) -> DataFrame:
    """Return each node's sizes, centre (``home``), ``tile`` and ``label`` (a connected node's ID)."""
    node_centres = _assign_centres(members)
    with_sizes = node_centres.join(texts.drop("data"), "node")
    salted = _salt_into_blocks(with_sizes, ["home"], block_bytes)
    node_tiles = materialize(salted.withColumnRenamed("block", "tile"))
    assignments = (
        node_tiles.selectExpr("tile", "home", "explode(array(node, home)) AS node")
        .selectExpr("tile", "node", "node AS label", "node = home AS leads")
        .distinct()
    )
    clustered = _cluster_within_tiles(assignments, texts, similarity).selectExpr(
        "tile", "node", "root AS label"
    )
    labels = materialize(node_tiles.join(clustered, ["tile", "node"]))
    release(node_centres, node_tiles)
    return labels


def _find_unresolved_members(members: DataFrame) -> tuple[DataFrame, int]:
    """Return the members of buckets spanning multiple labels and tiles, and their row count."""
    members = materialize(members)
    is_unresolved = expr("min(label) < max(label) AND min(tile) < max(tile)").alias(
        "open"
    )
    buckets = members.groupBy("bucket").agg(
        is_unresolved, F.min("n_shingles").alias("smallest")
    )
    buckets = materialize(buckets.where("open").drop("open"))
    unresolved, metrics = materialize_with_metrics(
        members.join(buckets, "bucket"), rows=F.count("*")
    )
    release(members, buckets)
    return unresolved, metrics["rows"]


def _prune_unmatchable_members(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Drop members that share too few shingles with other nodes to reach the Jaccard threshold."""
    shingles = apply_row_udf(similarity.shingles, "array<long>", col("data"))
    unique_counts = (
        texts.join(members.select("node").distinct(), "node")
        .select("node", explode(shingles).alias("shingle"))
        .groupBy("shingle")
        .agg(F.count("*").alias("nodes"), F.min("node").alias("node"))
        .where("nodes = 1")
        .groupBy("node")
        .agg(F.count("*").alias("own"))
    )
    n_unique = coalesce("own", lit(0))
    n_shared = col("n_shingles") - n_unique
    max_jaccard = n_shared / (n_unique + greatest(n_shared, "smallest"))
    candidates = members.join(unique_counts, "node", "left").where(
        max_jaccard >= similarity.threshold
    )
    return candidates.drop("own", "smallest")


def _assign_block_pair_tiles(members: DataFrame, block_bytes: int) -> DataFrame:
    """Assign each pair of differently labelled bucket members to the tile for their block pair."""
    cluster_sizes = members.groupBy("bucket", "label").count().groupBy("bucket")
    largest = cluster_sizes.agg(
        F.max(struct("count", "label"))["label"].alias("largest")
    )
    flagged = materialize(
        members.join(largest, "bucket").withColumn(
            "outside", col("label") != col("largest")
        )
    )
    nodes = flagged.groupBy("node", "home", "weight").agg(
        F.max("outside").alias("stray")
    )
    blocks = _salt_into_blocks(nodes, ["home", "stray"], block_bytes).select(
        "node", "block"
    )
    member_blocks = materialize(flagged.join(blocks, "node"))

    # Pair the largest cluster only with blocks containing other clusters, and the rest with all blocks.
    outside_expr = "explode(array(true, NOT outside)) AS outside"
    target_blocks = member_blocks.selectExpr(
        "bucket", outside_expr, "block AS host"
    ).distinct()
    tile = xxhash64(least("block", "host"), greatest("block", "host")).alias("tile")
    block_pairs = member_blocks.join(target_blocks, ["bucket", "outside"]).withColumn(
        "leads", lit(False)
    )
    assignments = materialize(
        block_pairs.select(tile, "node", "label", "leads").distinct()
    )
    release(flagged, member_blocks)
    return assignments


def _find_cross_label_edges(
    members: DataFrame,
    labels: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    block_bytes: int,
) -> DataFrame:
    """Return edges between labels that belong to the same duplicate group."""
    label_nodes = labels.select(col("label").alias("node")).distinct()
    edges = labels.join(label_nodes, "node").select("node", "label")
    unresolved, count = _find_unresolved_members(members.join(labels, "node"))
    to_release = [unresolved]
    if count:
        unresolved, count = _find_unresolved_members(
            _prune_unmatchable_members(unresolved, texts, similarity)
        )
        to_release.append(unresolved)
    if count:
        to_release.append(
            assignments := _assign_block_pair_tiles(unresolved, block_bytes)
        )
        edges = edges.union(
            _cluster_within_tiles(assignments, texts, similarity).select(
                "label", "root"
            )
        )
    edges = materialize(
        edges.toDF("source", "target").where("source != target").distinct()
    )
    release(*to_release)
    return edges


def _cluster_documents(
    documents: DataFrame, similarity: SimilarityConfig, block_bytes: int
) -> DataFrame:
    """Return each row's ``doc_id``, ``key`` and ``n_shingles``, and its group's ``first`` document."""
    sketches = materialize(_compute_sketches(documents, similarity))
    nodes = materialize(_collapse_exact_duplicates(sketches))
    members = _find_shared_buckets(nodes)
    texts = _get_node_texts(
        nodes.join(members.select("node").distinct(), "node"), documents
    )
    labels = _cluster_around_centres(members, texts, similarity, block_bytes)
    edges = _find_cross_label_edges(members, labels, texts, similarity, block_bytes)
    release(members, texts)

    components = materialize(
        nodes.join(labels, "node", "left")
        .selectExpr("digest", "first", "coalesce(label, node) AS node")
        .join(connected_components(edges), "node", "left")
        .selectExpr("digest", "first", "coalesce(component, node) AS component")
    )
    canonical_docs = materialize(
        components.groupBy("component").agg(F.min("first").alias("first"))
    )
    rows = sketches.join(
        components.drop("first").join(canonical_docs, "component"), "digest"
    )
    clustered = materialize(rows.select("doc_id", "key", "n_shingles", "first"))
    release(sketches, nodes, labels, edges, components, canonical_docs)
    return clustered


def find_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` flag.

    ``component_id`` is the smallest ID in a connected component of near duplicates (nulls last),
    and the row with that ID is kept. Texts that are null or have no words never match. Rows that
    share an ID are evaluated on their own texts, and other columns are ignored.
    ``block_bytes`` bounds half the data a task compares at once and does not affect the matches.
    """
    return _cluster_documents(documents, similarity, block_bytes).selectExpr(
        "doc_id",
        "n_shingles",
        "first.doc_id AS component_id",
        "key = first.key AS kept",
    )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each group's canonical row with all its columns, once even if the input repeats it."""
    by_key = _cluster_documents(documents, similarity, block_bytes).groupBy("key")
    key_stats = by_key.agg(
        F.count("*").alias("rows"), expr("bool_and(key = first.key) AS kept")
    )
    duplicate_keys = materialize(key_stats.where("rows > 1 OR NOT kept"))
    candidates, unique = split_by_bloom_filter(
        pack_rows(documents, key=row_key()), duplicate_keys, ["key"]
    )
    deduplicated = candidates.dropDuplicates(["key"]).join(
        duplicate_keys.where("NOT kept"), "key", "left_anti"
    )
    return unpack_rows(unique.unionByName(deduplicated))
