"""Ingestion steps, from portal pages and downloaded files to typed records."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from quayside.functions.urls import (
    last_segment,
    build_link_url,
    is_archive_name,
    without_leading_dots,
    yearly_file_name,
)
from quayside.functions.values import normalise_decimal_separator, to_number
from quayside.operators.joins import union_by_name
from quayside.plans.intake.links import (
    FILE_TABLE_ID,
    FILE_TABLE_PATH,
    list_expected_archives,
    read_feeds,
    read_portal_pages,
)
from quayside.schemas import DATASETS, Dataset
from quayside.sources.archives import unpack_sizes
from quayside.sources.landing import FEED_FILE_KEY, FeedFiles, deliveries, read_fetches
from quayside.sources.layout import Layout, filter_loadable_records
from quayside.sources.pages import all_links, explode_links, extract_hrefs_under
from quayside.sources.tables import (
    unpivot_raw_measures,
    read_raw,
    read_table,
    read_typed,
)
from quayside.years import LOAD_YEARS, YearRange


def extract_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every href from the download pages, including those outside the file table."""
    return all_links(read_portal_pages(spark, data_dir), ["page_id", "feed_id"])


def extract_links_scoped(
    spark: SparkSession, data_dir: str, element_id: str = FILE_TABLE_ID
) -> DataFrame:
    """Extract hrefs from the table body under ``element_id`` on each download page."""
    hrefs = extract_hrefs_under(col("html"), element_id, FILE_TABLE_PATH)
    return explode_links(
        read_portal_pages(spark, data_dir), hrefs, ["page_id", "feed_id"]
    )


def strip_leading_dots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each download page href and its path with leading dots stripped."""
    return extract_links(spark, data_dir).withColumn(
        "path", without_leading_dots(col("href"))
    )


def prefix_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each download page href and its full URL, built from the feed's base URL."""
    links = extract_links(spark, data_dir).join(read_feeds(spark, data_dir), "feed_id")
    url = build_link_url(col("base_url"), col("href"))
    return links.select("page_id", "link_no", "href", url.alias("url"))


def build_manifest(
    spark: SparkSession, data_dir: str, years: YearRange = LOAD_YEARS
) -> DataFrame:
    """List the expected archive URLs for each feed."""
    return list_expected_archives(read_feeds(spark, data_dir), years)


def url_file_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each URL in the static link lists with its target file name."""
    links = read_table(spark, data_dir, "link_lists")
    return links.withColumn("file_name", last_segment(col("url")))


def is_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each fetched file is an archive, based on its name."""
    flag = is_archive_name(col("file_name")).alias("is_archive")
    return read_fetches(spark, data_dir).select("file_id", *FEED_FILE_KEY, flag)


def scan_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all downloaded plain files and archive members, including superseded versions."""
    files = unpack_sizes(deliveries(read_fetches(spark, data_dir))).dropna(
        subset="path"
    )
    return files.select("file_id", *FEED_FILE_KEY, "path", "size_bytes")


def _union_datasets(
    reader: Callable[[Dataset], DataFrame], datasets: Sequence[Dataset]
) -> DataFrame:
    return union_by_name(
        reader(d).select(lit(d.name).alias("dataset"), "*") for d in datasets
    )


def scan_zip(
    spark: SparkSession, data_dir: str, datasets: Sequence[Dataset] = DATASETS
) -> DataFrame:
    """Read typed records from the latest zipped files of all years and union the datasets."""
    archives = deliveries(read_fetches(spark, data_dir)).where(
        is_archive_name(col("file_name"))
    )
    feed_files = FeedFiles.open(archives, datasets)
    records = _union_datasets(
        lambda dataset: filter_loadable_records(
            feed_files.records(Layout.fixed(dataset))
        ),
        datasets,
    )
    return records.withColumnRenamed("seq", "record_no")


def scan_typed(
    spark: SparkSession, data_dir: str, datasets: Sequence[Dataset] = DATASETS
) -> DataFrame:
    """Read typed records from the intake tables and union the datasets by column name."""
    return _union_datasets(partial(read_typed, spark, data_dir), datasets)


def format_year_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name and row count of each yearly source file in the intake tables."""

    def count_rows_per_file(dataset: Dataset) -> DataFrame:
        file_name = yearly_file_name(col("source_year"), lit(dataset.name), ".txt")
        counts = read_raw(spark, data_dir, dataset).groupBy("source_year").count()
        return counts.select(
            file_name.alias("file_name"), col("count").alias("line_count")
        )

    return union_by_name(map(count_rows_per_file, DATASETS))


def _read_raw_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    measure_datasets = [dataset for dataset in DATASETS if dataset.measures]
    return union_by_name(
        unpivot_raw_measures(read_raw(spark, data_dir, d), d) for d in measure_datasets
    )


def replace_decimal_comma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw weight and duration with a copy normalised to use a decimal point."""
    raw_measures = _read_raw_measures(spark, data_dir)
    return raw_measures.withColumn(
        "pointed_value", normalise_decimal_separator(col("raw_value"))
    )


def parse_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw weight and duration with its parsed numeric value."""
    return _read_raw_measures(spark, data_dir).withColumn(
        "number", to_number(col("raw_value"))
    )
