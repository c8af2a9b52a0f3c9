"""Read each feed's yearly files, zipped or plain, from the landing table.

A feed's files are the members of its readable archives plus its other successful fetches. Files
with the same name are deduplicated, keeping the latest fetch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, regexp_extract, size, when

from quayside.functions.delimited import split_fields
from quayside.functions.urls import yearly_file_name
from quayside.operators.groups import last_per_key
from quayside.operators.joins import join_summary, split_by_bloom_filter
from quayside.schemas import DATASETS, FETCH_TABLE, Dataset
from quayside.sources.archives import explode_records, unpack_records
from quayside.sources.layout import Layout, infer_layouts
from quayside.sources.parsed import ParsedFiles
from quayside.sources.tables import read_table
from quayside.workspace import materialize
from quayside.years import YearRange

HTTP_OK = 200

# IDs are scoped to a single feed and source year.
FEED_YEAR_KEY = ("feed_id", "source_year")
FILE_KEY = (*FEED_YEAR_KEY, "dataset")
# Join key between links and fetches.
FEED_FILE_KEY = ("feed_id", "file_name")


def is_successful_fetch() -> Column:
    """Return a predicate that matches fetches with HTTP status 200."""
    return col("http_status") == HTTP_OK


def read_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all fetches, including failed ones."""
    return read_table(spark, data_dir, FETCH_TABLE)


def deliveries(fetches: DataFrame) -> DataFrame:
    """Return the successfully fetched files."""
    return fetches.where(is_successful_fetch()).select(
        "feed_id", "file_id", "file_name", "content"
    )


def unpack_yearly_versions(
    successful_fetches: DataFrame,
    datasets: Sequence[Dataset] = DATASETS,
    years: YearRange | None = None,
    unpack: Callable[[DataFrame, str], DataFrame] = unpack_records,
) -> DataFrame:
    """Apply ``unpack`` to every yearly file version, parsing the year and dataset from its path."""
    year_pattern = "|".join(f"{year:04}" for year in years) if years else "[0-9]{4}"
    pattern = (
        rf"({year_pattern})({'|'.join(dataset.name for dataset in datasets)})\.txt"
    )
    return unpack(successful_fetches, pattern).withColumns(
        {
            "source_year": regexp_extract("path", pattern, 1).cast("int"),
            "dataset": regexp_extract("path", pattern, 2),
        }
    )


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each yearly file, given one row per version."""
    return last_per_key(versions.dropna(subset="path"), FILE_KEY, ["file_id"])


def build_unpack_log(blocks: DataFrame) -> DataFrame:
    """Return one metadata row per file version, plus one with a null path per unreadable archive."""
    last_blocks = blocks.where("unclosed IS NOT NULL OR path IS NULL")
    return last_blocks.select(
        *FILE_KEY, "file_id", "file_name", "path", "header", "unclosed"
    )


@dataclass(frozen=True)
class FeedFiles:
    """The latest yearly ``files`` of all feeds, backed by record ``blocks`` that are unpacked once.

    Each file row includes its feed's file counts: for that year (``in_year``), cumulative through
    that year (``until_year``) and in total (``in_feed``).
    """

    files: DataFrame
    blocks: DataFrame
    log: DataFrame

    @classmethod
    def open(
        cls,
        successful_fetches: DataFrame,
        datasets: Sequence[Dataset] = DATASETS,
        years: YearRange | None = None,
        links: DataFrame | None = None,
    ) -> FeedFiles:
        """Unpack fetches, optionally only those that match ``links`` on feed and file name.

        A link with a ``source_year`` applies only to files from that year onward. Binary content is
        never shuffled: a Bloom filter prefilters fetches, and the exact join runs on metadata only.
        """
        if links is not None:
            successful_fetches, _ = split_by_bloom_filter(
                successful_fetches, links, FEED_FILE_KEY
            )
        blocks = materialize(
            unpack_yearly_versions(successful_fetches, datasets, years), by="dataset"
        )
        log = build_unpack_log(blocks)
        if links is not None:
            start_year = F.min(
                "source_year" if "source_year" in links.columns else lit(0)
            )
            first_links = links.groupBy(*FEED_FILE_KEY).agg(start_year.alias("since"))
            matched_df = join_summary(log, first_links, FEED_FILE_KEY)
            log = matched_df.where("path IS NULL OR since <= source_year").drop("since")
        # A feed has at most one file per dataset and year, so these windows are small.
        feed_window = Window.partitionBy("feed_id").orderBy("source_year")
        first = Window.unboundedPreceding
        last = Window.unboundedFollowing
        window_frames = {
            "in_year": (0, 0),
            "until_year": (first, 0),
            "in_feed": (first, last),
        }
        counts = {
            name: count("*").over(feed_window.rangeBetween(*bounds))
            for name, bounds in window_frames.items()
        }
        return cls(
            materialize(get_latest_versions(log).withColumns(counts)), blocks, log
        )

    @cached_property
    def layouts(self) -> dict[Dataset, Layout]:
        """Each dataset's layout: its declared columns plus any others found in the file headers."""
        return infer_layouts(self.files)

    def where(self, condition: Column) -> FeedFiles:
        """Keep the files that meet a condition."""
        return replace(self, files=self.files.where(condition))

    def only(self, selection: DataFrame) -> FeedFiles:
        """Keep the files that match a row of ``selection`` on all of its columns."""
        return replace(
            self, files=self.files.join(selection, selection.columns, "left_semi")
        )

    def missing_files(
        self, feeds: DataFrame, datasets: Sequence[Dataset], years: YearRange
    ) -> DataFrame:
        """Return the expected files that are missing for the given feeds, datasets and years."""
        expected = feeds.select(
            "feed_id", years.explode().alias("source_year")
        ).withColumn("dataset", explode(lit([dataset.name for dataset in datasets])))
        path = yearly_file_name(col("source_year"), col("dataset"), ".txt")
        return expected.join(self.files, list(FILE_KEY), "left_anti").withColumn(
            "path", path
        )

    def unreadable_archives(self) -> DataFrame:
        """Return the fetches that have an archive file name but cannot be extracted."""
        return self.log.where("path IS NULL").select("file_id", *FEED_FILE_KEY)

    def unclosed_files(self) -> DataFrame:
        """Return the files with an unclosed quote, which makes their last record run to EOF."""
        return self.files.where("unclosed").select("file_id", "feed_id", "path")

    def records(self, layout: Layout, keep: Sequence[str] = ()) -> DataFrame:
        """Return the parsed records of a layout's dataset, with their record number as ``seq``."""
        blocks = self._current_blocks().where(col("dataset") == layout.dataset.name)
        return layout.parse(
            blocks, [*FEED_YEAR_KEY, *keep, col("record_no").alias("seq")]
        )

    def parse(self, datasets: Sequence[Dataset] = DATASETS) -> ParsedFiles:
        """Parse the current files once. Exiting the returned context manager also frees the blocks."""
        spark = self.files.sparkSession
        layouts = {d: self.layouts[d] for d in datasets}
        return ParsedFiles.store(
            spark, self.records, layouts, FEED_YEAR_KEY, [self.blocks]
        )

    def misshapen_records(self) -> DataFrame:
        """Return the records with more (``long``) or fewer (``short``) fields than their header."""
        expected = col("expected_fields")
        actual = col("found_fields")
        blocks = self._current_blocks().withColumn(
            "expected_fields", size(split_fields(col("header")))
        )
        return (
            explode_records(blocks)
            .withColumn("found_fields", size(split_fields(col("record"))))
            .where(actual != expected)
            .select(
                *FILE_KEY,
                "path",
                "record_no",
                "file_id",
                when(actual > expected, "long").otherwise("short").alias("problem"),
                expected,
                actual,
                "record",
            )
        )

    def _current_blocks(self) -> DataFrame:
        version_key = ["file_id", "source_year", "dataset"]
        return self.blocks.join(
            self.files.select(*version_key), version_key, "left_semi"
        )
