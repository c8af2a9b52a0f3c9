"""Discover download links from portal pages, static lists and expected archive names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    concat,
    create_map,
    explode,
    floor,
    lit,
    struct,
    transform,
)

from quayside.functions.urls import (
    last_segment,
    build_link_url,
    is_archive_name,
    yearly_file_name,
)
from quayside.operators.joins import join_summary
from quayside.operators.ordering import apply_block_window, lag_value
from quayside.sinks.store import replace_partitions
from quayside.sinks.text import append_link_log
from quayside.sources.landing import (
    FEED_FILE_KEY,
    FEED_YEAR_KEY,
    deliveries,
    read_fetches,
)
from quayside.sources.pages import all_links, explode_links, extract_hrefs_under
from quayside.sources.tables import read_table
from quayside.workspace import materialize, resolve_output_folder
from quayside.years import LOAD_YEARS, YearRange

DEFAULT_BASE_URL = "https://dados.portos.example/ea"
LINK_LOG = "links"

# Location of the file table on a download page: an element ID, then a path of child tags.
FILE_TABLE_ID = "lista_arquivosea"
FILE_TABLE_PATH = ("table", "tbody")

# The archives that a publisher offers for each year.
ARCHIVE_NAMES = (
    "Atracacao",
    "Carga",
    "CargaConteinerizada",
    "TemposAtracacao",
    "TaxaOcupacao",
    "CargaRegiao_Hidrovia_Rio",
)

_PAGE_IDS_PER_BLOCK = 4096


def read_feeds(
    spark: SparkSession, data_dir: str, link_source: str | None = None
) -> DataFrame:
    """Read the feeds, optionally filtered by ``link_source`` (``portal`` or ``list``)."""
    feeds = read_table(spark, data_dir, "feeds")
    return feeds.where(col("link_source") == link_source) if link_source else feeds


def read_portal_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the download page snapshots."""
    return read_table(spark, data_dir, "portal_pages")


def _parse_file_tables(pages: DataFrame, feeds: DataFrame) -> DataFrame:
    """Return each page's ``hrefs`` and ``base_url``, parsing first to avoid shuffling HTML."""
    hrefs = extract_hrefs_under(col("html"), FILE_TABLE_ID, FILE_TABLE_PATH)
    parsed = pages.select("page_id", *FEED_YEAR_KEY, hrefs.alias("hrefs"))
    return parsed.join(feeds.select("feed_id", "base_url"), "feed_id")


def extract_portal_links(pages: DataFrame, feeds: DataFrame) -> DataFrame:
    """Extract the URLs from the file table of every download page of ``feeds``."""
    links = explode_links(
        _parse_file_tables(pages, feeds),
        "hrefs",
        ["page_id", *FEED_YEAR_KEY, "base_url"],
    )
    url = build_link_url(col("base_url"), col("href"))
    return links.select(
        "page_id",
        "link_no",
        *FEED_YEAR_KEY,
        url.alias("url"),
        last_segment(url).alias("file_name"),
        is_archive_name(last_segment(url)).alias("is_archive"),
    )


def get_latest_portal_links(
    spark: SparkSession, data_dir: str, feeds: DataFrame, years: YearRange
) -> DataFrame:
    """Return links from the latest page snapshot per feed and year, even if that one is empty."""
    pages = read_portal_pages(spark, data_dir).where(years.holds())
    latest = pages.groupBy(*FEED_YEAR_KEY).agg(F.max("page_id").alias("page_id"))
    return extract_portal_links(
        pages.join(latest.select("page_id"), "page_id", "left_semi"), feeds
    )


def get_listed_links(link_list: DataFrame, feeds: DataFrame) -> DataFrame:
    """Filter a static link list to ``feeds`` and derive each URL's file name."""
    links = link_list.join(feeds, "feed_id", "left_semi")
    return links.select("feed_id", "url", last_segment(col("url")).alias("file_name"))


def mark_delivered(links: DataFrame, fetches: DataFrame) -> DataFrame:
    """Add ``delivered``: whether the link's feed has fetched a file of exactly that name."""
    delivered_files = (
        deliveries(fetches)
        .select(*FEED_FILE_KEY, lit(True).alias("_arrived"))
        .distinct()
    )
    flagged = join_summary(links, delivered_files, FEED_FILE_KEY, "left")
    return flagged.withColumn("delivered", col("_arrived").isNotNull()).drop("_arrived")


def list_expected_archives(feeds: DataFrame, years: YearRange) -> DataFrame:
    """Return the URL and file name of every archive expected from each feed in ``years``."""
    file_name = yearly_file_name(col("source_year"), col("dataset"), ".zip")
    return (
        feeds.withColumn("source_year", years.explode())
        .withColumn("dataset", explode(lit(list(ARCHIVE_NAMES))))
        .select(
            *FEED_YEAR_KEY,
            "dataset",
            concat("base_url", lit("/txt/"), file_name).alias("url"),
            file_name.alias("file_name"),
        )
    )


def page_links(
    spark: SparkSession, data_dir: str, base_url: str = DEFAULT_BASE_URL
) -> DataFrame:
    """Extract all links from the raw web pages, in document order, as URLs under ``base_url``."""
    links = all_links(read_table(spark, data_dir, "pages"), ["page_id"])
    return links.withColumn("url", build_link_url(lit(base_url), col("href")))


def download_links(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build a manifest of file URLs from download page snapshots and append it to the link log."""
    pages = read_portal_pages(spark, data_dir)
    links = materialize(extract_portal_links(pages, read_feeds(spark, data_dir)))
    append_link_log(links, f"{resolve_output_folder(spark, output)}/{LINK_LOG}")
    return links


def link_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the URLs added to or removed from each download page since its previous snapshot.

    Snapshots without file links are skipped, so an outage is not reported as a removal.
    """
    file_tables = _parse_file_tables(
        read_portal_pages(spark, data_dir), read_feeds(spark, data_dir)
    )
    urls = transform("hrefs", lambda href: build_link_url(col("base_url"), href))
    snapshots = file_tables.where("size(hrefs) > 0").select(
        "page_id", *FEED_YEAR_KEY, urls.alias("urls")
    )
    with_previous = apply_block_window(
        materialize(snapshots),
        FEED_YEAR_KEY,
        ["page_id"],
        floor(col("page_id") / _PAGE_IDS_PER_BLOCK),
        earlier=lag_value(struct("page_id", "urls")),
    )
    changes = create_map(
        lit("added"),
        array_except("urls", "earlier.urls"),
        lit("removed"),
        array_except("earlier.urls", "urls"),
    )
    return with_previous.select(
        "*", explode(changes).alias("change", "changed_urls")
    ).select(
        "page_id",
        explode("changed_urls").alias("url"),
        *FEED_YEAR_KEY,
        col("earlier.page_id").alias("previous_page_id"),
        "change",
    )


def archive_manifest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    years: YearRange = LOAD_YEARS,
) -> DataFrame:
    """Write the expected archive URLs for each feed and year, flagging those already delivered."""
    expected = list_expected_archives(read_feeds(spark, data_dir), years)
    manifest = mark_delivered(expected, read_fetches(spark, data_dir))
    path = f"{resolve_output_folder(spark, output)}/archive_manifest"
    return replace_partitions(manifest, path).where(years.holds())
