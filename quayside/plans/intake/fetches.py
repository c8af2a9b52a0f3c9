"""Reconcile, route and unpack fetched files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    length,
    lit,
    max_by,
    struct,
    when,
)

from quayside.functions.urls import is_archive_name
from quayside.operators.joins import union_by_name
from quayside.plans.intake.links import get_listed_links, read_feeds
from quayside.sinks.store import append_run, write_partitions
from quayside.sources.archives import (
    archive_summary,
    explode_records,
    unpack_bytes,
    unpack_records,
)
from quayside.sources.landing import (
    FEED_FILE_KEY,
    deliveries,
    read_fetches,
    is_successful_fetch,
)
from quayside.sources.tables import read_table
from quayside.workspace import (
    materialize,
    resolve_output_folder,
    release,
    get_shuffle_partitions,
)

UNREADABLE_ARCHIVES = "quarantine/unreadable_archives"


def delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the static download lists with the fetch attempts for each file.

    A load's file check requires only one delivered file; this report shows which ones are missing.
    """
    feeds = read_feeds(spark, data_dir, "list")
    links = get_listed_links(read_table(spark, data_dir, "link_lists"), feeds)
    fetches = read_fetches(spark, data_dir).join(feeds, "feed_id", "left_semi")
    delivery_status = (
        when(col("times_listed") == 0, "unlisted")
        .when(col("attempts") == 0, "not_fetched")
        .when(col("good_attempts") == 0, "refused")
        .otherwise("delivered")
    )
    return (
        union_by_name([links, fetches.select(*FEED_FILE_KEY, "file_id", "http_status")])
        .groupBy(*FEED_FILE_KEY)
        .agg(
            count("url").alias("times_listed"),
            count("file_id").alias("attempts"),
            count_if(is_successful_fetch()).alias("good_attempts"),
            max_by("http_status", "file_id").alias("last_status"),
        )
        .withColumn("verdict", delivery_status)
    )


def landing_triage(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Classify fetches as refused, plain, archive or unreadable; quarantine unreadable archives."""
    is_archive = is_successful_fetch() & is_archive_name(col("file_name"))
    route = (
        when(~is_successful_fetch(), "refused")
        .when(~is_archive, "plain")
        .when(col("summary.member_count").isNull(), "unreadable")
        .otherwise("archive")
    )
    routed = materialize(
        read_fetches(spark, data_dir)
        .withColumn("content_bytes", coalesce(length("content"), lit(0)).cast("bigint"))
        .withColumn("summary", archive_summary(when(is_archive, col("content"))))
        .withColumn("route", route)
        .select("file_id", *FEED_FILE_KEY, "route", "content_bytes", "summary.*")
    )
    unreadable = routed.where("route = 'unreadable'").select("file_id", *FEED_FILE_KEY)
    append_run(
        unreadable, f"{resolve_output_folder(spark, output)}/{UNREADABLE_ARCHIVES}"
    )
    return routed


def landing_unpack(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Unpack and store each feed's latest files, and return their sizes and hashes.

    A later delivery replaces an earlier one. Files are stored as numbered parts in a table
    partitioned by feed. Member names are used only as column values, which prevents path traversal.
    """
    file_key = ["feed_id", "path"]
    parts = materialize(unpack_bytes(deliveries(read_fetches(spark, data_dir))))
    latest_versions = materialize(
        parts.dropna(subset="sha256")
        .groupBy(*file_key)
        .agg(
            F.max(struct("file_id", "size_bytes", "sha256")).alias("winner"),
            F.sum("copies").alias("deliveries"),
        )
        .select(*file_key, "winner.*", "deliveries")
    )
    version_key = ["file_id", "path"]
    # Range partitioning keeps a small feed in one file and spreads a large feed over many tasks.
    latest_parts = (
        parts.join(latest_versions.select(*version_key), version_key, "left_semi")
        .select(*file_key, "file_id", "part_no", "content")
        .repartitionByRange(get_shuffle_partitions(spark), *file_key, "part_no")
        .sortWithinPartitions(*file_key, "part_no")
    )
    write_partitions(
        latest_parts, f"{resolve_output_folder(spark, output)}/files", ["feed_id"]
    )
    release(parts)
    return latest_versions


def archive_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract numbered raw records from all members of readable archives; record 0 is the header."""
    archives = deliveries(read_fetches(spark, data_dir)).where(
        is_archive_name(col("file_name"))
    )
    records = explode_records(unpack_records(archives))
    return records.select(
        "file_id", col("path").alias("member_name"), "record_no", "record"
    )
