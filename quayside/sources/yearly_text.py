"""Read one publisher's yearly files from a folder of large text files or ZIP archives.

A yearly file has one or more parts, such as ``2018Carga.txt`` or ``2018Carga_0001.txt``. Parts are
read in name order, each with its own header. A part may also be a folder of such files.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    regexp_extract,
    shiftleft,
    substring_index,
    when,
)

from quayside.functions.urls import last_segment
from quayside.operators.joins import union_by_name
from quayside.schemas import DATASETS, Dataset
from quayside.sinks.store import YEAR_PARTITION_COLUMNS
from quayside.sources.archives import unpack_records
from quayside.sources.layout import Layout, infer_layouts, filter_loadable_records
from quayside.sources.parsed import ParsedFiles
from quayside.sources.quoting import at_field_start
from quayside.sources.text_splits import BLOCK_SCHEMA, read_text_files
from quayside.workspace import (
    list_names,
    materialize,
    run_concurrently,
    create_local_df,
)
from quayside.years import YearRange

# Names that do not match are partial downloads, hidden files and the like.
DOWNLOAD_NAME_PATTERN = r"[A-Za-z0-9][A-Za-z0-9._-]{0,199}"

_RECORD_NO_BITS = 40


class UnclosedQuoteError(ValueError):
    """A file ends inside a quoted field, so its record boundaries cannot be determined."""


class FilePart(NamedTuple):
    """One part of a yearly file, at ``path`` in the folder or in the named ``archive``."""

    path: str
    archive: str
    dataset: str
    header: str | None
    unclosed: bool


def yearly_path(folder: str, dataset: Dataset, year: int) -> str:
    """Return the path of the first file part for a dataset and year."""
    return f"{folder}/{year}{dataset.name}.txt"


def _part_name_pattern(datasets: Sequence[Dataset], years: YearRange) -> str:
    names = "|".join(dataset.name for dataset in datasets)
    return (
        rf"(?:{'|'.join(f'{year:04}' for year in years)})({names})(?:_[0-9]{{4}})?\.txt"
    )


def _open_text_files(
    spark: SparkSession,
    folder: str,
    names: Sequence[str],
    dataset: Dataset,
    years: YearRange,
) -> tuple[list[FilePart], DataFrame]:
    pattern = _part_name_pattern([dataset], years)
    names = [name for name in names if re.fullmatch(pattern, name)]
    if not names:
        return [], create_local_df(spark, [], f"{BLOCK_SCHEMA}, archive string")
    path_tail = substring_index("_metadata.file_path", "/", -2)
    path = when(path_tail.rlike(f"^{pattern}/"), path_tail).otherwise(
        last_segment(path_tail)
    )
    headers, unclosed, blocks_df = read_text_files(
        spark, [f"{folder}/{n}" for n in names], path
    )
    parts = [
        FilePart(name, "", dataset.name, header, name in unclosed)
        for name, header in (dict.fromkeys(names) | headers).items()
    ]
    return parts, blocks_df.withColumn("archive", lit(""))


def _open_archives(
    spark: SparkSession, folder: str, names: Sequence[str], pattern: str
) -> tuple[list[FilePart], DataFrame, list[str]]:
    """Return the members deduplicated by path, all members' blocks, and the unreadable archives."""
    archives_df = spark.read.load(
        [f"{folder}/{name}" for name in names], format="binaryFile"
    )
    archives_df = archives_df.select(
        last_segment(col("path")).alias("file_name"), "content"
    )
    blocks_df = materialize(
        unpack_records(archives_df, pattern, at_field_start)
        .withColumnRenamed("file_name", "archive")
        .withColumn("dataset", regexp_extract("path", pattern, 1)),
        by="dataset",
    )
    end_rows = (
        blocks_df.where("unclosed IS NOT NULL OR path IS NULL")
        .select(*FilePart._fields)
        .collect()
    )
    parts_by_path = {
        row.path: FilePart(*row) for row in sorted(row for row in end_rows if row.path)
    }
    # Spark's scan skips zero-byte files.
    empty_archives = set(names) - {
        row.file_name for row in archives_df.select("file_name").collect()
    }
    return (
        list(parts_by_path.values()),
        blocks_df,
        sorted(empty_archives | {row.archive for row in end_rows if not row.path}),
    )


@dataclass(frozen=True)
class FileParts:
    """The file parts for a range of years. Only per-file metadata is held on the driver."""

    downloads: list[str]
    files: list[FilePart]
    blocks: dict[Dataset, DataFrame]
    years: YearRange
    unreadable: list[str]
    unpacked: list[DataFrame]

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        folder: str,
        years: YearRange,
        datasets: Sequence[Dataset] = DATASETS,
        unpack: bool = False,
    ) -> FileParts:
        """Find the file parts in a folder, including its readable archives if ``unpack`` is set.

        For duplicate names, an archive member takes precedence over a plain file, and the archive
        whose name sorts last takes precedence over other archives.
        """
        names = [
            name
            for name in list_names(spark, folder)
            if re.fullmatch(DOWNLOAD_NAME_PATTERN, name)
        ]
        members, unpacked, unreadable = [], [], []
        if archives := [name for name in names if unpack and ".zip" in name]:
            pattern = _part_name_pattern(datasets, years)
            members, *unpacked, unreadable = _open_archives(
                spark, folder, archives, pattern
            )
        plain_names = sorted(set(names) - {member.path for member in members})
        tasks = [
            partial(_open_text_files, spark, folder, plain_names, d, years)
            for d in datasets
        ]

        files, blocks = list(members), {}
        for dataset, (parts, text_df) in zip(datasets, run_concurrently(spark, *tasks)):
            files += parts
            archive_dfs = [df.where(col("dataset") == dataset.name) for df in unpacked]
            blocks[dataset] = union_by_name([text_df, *archive_dfs]).select(
                text_df.columns
            )
        return cls(names, sorted(files), blocks, years, unreadable, unpacked)

    @property
    def missing(self) -> list[str]:
        """The names of the expected yearly files for which no part was found."""
        found = {file.path[:4] + file.dataset for file in self.files}
        expected = (
            f"{year:04}{dataset.name}" for year in self.years for dataset in self.blocks
        )
        return [f"{name}.txt" for name in expected if name not in found]

    @property
    def unclosed(self) -> list[str]:
        """The paths of the parts that end inside a quoted field."""
        return [file.path for file in self.files if file.unclosed]

    def sound(self) -> FileParts:
        """Raise an error listing any missing files or files with unclosed quotes; return self."""
        if self.missing:
            raise FileNotFoundError(
                f"yearly files are absent: {', '.join(self.missing)}"
            )
        if self.unclosed:
            raise UnclosedQuoteError(
                f"files end inside quotes: {', '.join(self.unclosed)}"
            )
        return self

    @cached_property
    def _table(self) -> DataFrame:
        spark = next(iter(self.blocks.values())).sparkSession
        rows = [
            (*file[:4], int(file.path[:4]), file_no)
            for file_no, file in enumerate(self.files)
        ]
        base_schema = "path string, archive string, dataset string, header string"
        return create_local_df(
            spark, rows, f"{base_schema}, source_year int, file_no bigint"
        )

    @cached_property
    def layouts(self) -> dict[Dataset, Layout]:
        """Each dataset's layout: its declared columns plus any others found in a header."""
        return infer_layouts(self._table)

    def records(self, dataset: Dataset) -> DataFrame:
        """Return a dataset's parsed records, with ``seq`` increasing in file order."""
        # Safe to broadcast: one small row per file, already held on the driver in ``files``.
        files_df = broadcast(self._table.drop("header"))
        blocks_df = self.blocks[dataset].join(files_df, ["path", "archive"])
        seq = shiftleft("file_no", _RECORD_NO_BITS) + col("record_no")
        return self.layouts[dataset].parse(
            blocks_df, [*YEAR_PARTITION_COLUMNS, seq.alias("seq")]
        )

    def parse(self) -> ParsedFiles:
        """Parse all datasets once. Exiting the result's context also releases the unpacked text."""
        spark = self._table.sparkSession
        layouts = {d: self.layouts[d] for d in self.blocks}
        return ParsedFiles.store(
            spark,
            lambda layout: self.records(layout.dataset),
            layouts,
            YEAR_PARTITION_COLUMNS,
            self.unpacked,
        )


def read_yearly_text(
    spark: SparkSession, folder: str, dataset: Dataset, years: YearRange
) -> DataFrame:
    """Read a dataset's typed rows for a range of years, with ``seq`` increasing in file order.

    Undeclared columns are kept. No data is dropped silently: a missing file or an unclosed quote
    raises immediately, and a record with too many fields fails the query that reads it. To
    quarantine such records instead, use ``FileParts``.
    """
    parts = FileParts.open(spark, folder, years, [dataset]).sound()
    return filter_loadable_records(parts.records(dataset), fail=True)
