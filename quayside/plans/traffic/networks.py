"""Graph analyses of ports, locations and berths linked by cargo routes and shared vessels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, lower, min_by, struct

from quayside.operators.communities import find_communities
from quayside.operators.graphs import connected_components, multi_source_bfs, page_rank
from quayside.operators.joins import join_summary
from quayside.plans.reports.scopes import DEFAULT_STATE
from quayside.schemas import BERTHINGS, CARGO
from quayside.sources.tables import read_typed
from quayside.workspace import materialize


def _read_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read cargo records as directed edges, excluding self-loops and null endpoints."""
    cargo = read_typed(spark, data_dir, CARGO).where("origem != destino")
    return cargo.selectExpr(
        "origem AS source", "destino AS target", "vlpesocargabruta AS tonnes"
    )


def port_rank(
    spark: SparkSession, data_dir: str, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Score ports and foreign locations using PageRank weighted by gross tonnage."""
    shipments = _read_shipments(spark, data_dir).where("tonnes > 0")
    flows = shipments.groupBy("source", "target").agg(F.sum("tonnes").alias("weight"))
    return page_rank(flows, iterations, damping).toDF("place", "score")


def port_reach(
    spark: SparkSession, data_dir: str, state: str = DEFAULT_STATE
) -> DataFrame:
    """Find locations reachable from a state's ports, with the minimum hop count and start port."""
    state_berthings = read_typed(spark, data_dir, BERTHINGS).where(
        lower("sguf") == state.lower()
    )
    ports = state_berthings.select(col("cdporto").alias("node")).dropna()
    routes = _read_shipments(spark, data_dir).select("source", "target").distinct()
    return multi_source_bfs(routes, ports).toDF("place", "legs", "start_port")


def berth_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of berths that share vessels, labelled by their minimum berth ID.

    Each vessel's berths are linked to a single hub berth (``home``) to avoid all-pairs edges.
    """
    berthings = read_typed(spark, data_dir, BERTHINGS)
    vessel_berths = materialize(
        berthings.select("cdberco", "embarcacao").dropna().distinct()
    )
    hubs = materialize(
        vessel_berths.groupBy("embarcacao").agg(F.min("cdberco").alias("home"))
    )
    edges = vessel_berths.join(hubs, "embarcacao").selectExpr(
        "cdberco AS source", "home AS target"
    )
    components = connected_components(edges).withColumnRenamed("node", "cdberco")
    berths = materialize(
        edges.groupBy(col("source").alias("cdberco"))
        .agg(expr("count_if(source = target) AS vessels_at_home"))
        .join(components, "cdberco", "left")
        .withColumn("component", coalesce("component", "cdberco"))
    )
    networks = berths.groupBy("component").agg(
        F.min("cdberco").alias("network"),
        count("*").alias("berths"),
        F.sum("vessels_at_home").alias("vessels"),
    )
    return join_summary(berths, networks, ["component"]).drop(
        "component", "vessels_at_home"
    )


def trade_communities(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Detect communities of densely connected locations in the cargo network.

    Edges are weighted by cargo record count, so a single bad tonnage value cannot distort them.
    Each ``community`` is labelled by its highest-degree location, and ``internal_share`` is the
    fraction of a location's cargo records that stay within its community.
    """
    members = find_communities(
        _read_shipments(spark, data_dir).withColumn("weight", lit(1)), seed
    )
    communities = members.groupBy("community").agg(
        min_by("node", struct(-col("degree"), "node")).alias("hub"),
        count("*").alias("community_places"),
    )
    return join_summary(members, communities, ["community"]).select(
        col("node").alias("place"),
        col("hub").alias("community"),
        "community_places",
        col("degree").cast("bigint").alias("cargo_lines"),
        (col("inside") / col("degree")).alias("internal_share"),
    )
