"""Split large text files into records, reading each file with multiple tasks.

Quoted fields may contain newlines, which would limit Spark's CSV reader to one task per file.
Instead, a first pass summarises each split in one row: its final quote state and the number of
records that start in it, for both possible initial states (outside and inside quotes). Chaining
the summaries gives each split its actual initial state and record offset. Records then stream
directly from the scan; only those that cross a split boundary are shuffled.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Mapping, Sequence
from itertools import accumulate, groupby, pairwise, tee
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    flatten,
    make_valid_utf8,
    sort_array,
    struct,
)

from quayside.sources.quoting import at_field_start

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_SCHEMA = (
    "path string, header string, first_record_no bigint, records array<string>"
)

_SUMMARY_SCHEMA = (
    "path string, start long, header string, ends array<boolean>, counts array<long>"
)

Split = tuple[str, int]
LineBatches = Iterator[pa.StringArray]


class TextFiles(NamedTuple):
    """The headers and record blocks of non-empty files, keyed by ``path``."""

    headers: dict[str, str | None]
    unclosed: set[str]
    """Files with an unclosed quote. Do not read them: the last record spans all remaining text."""
    blocks: DataFrame
    """Blocks of ``records``, numbered per file with the header as record 0."""


def _group_by_split(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[Split, LineBatches]]:
    def iter_chunks() -> Iterator[tuple[Split, pa.StringArray]]:
        for paths, starts, lines in (
            batch.columns for batch in batches if batch.num_rows
        ):
            same_split = pc.and_(
                pc.equal(paths[1:], paths[:-1]), pc.equal(starts[1:], starts[:-1])
            )
            boundaries = np.flatnonzero(~same_split.to_numpy(zero_copy_only=False)) + 1
            for first, end in pairwise([0, *boundaries.tolist(), len(lines)]):
                yield (paths[first].as_py(), starts[first].as_py()), lines[first:end]

    return (
        (split, map(itemgetter(1), group))
        for split, group in groupby(iter_chunks(), itemgetter(0))
    )


def _compute_quote_states(lines: pa.StringArray, in_quotes: bool) -> np.ndarray:
    """Return the quote state before each line and after the last.

    Only lines containing a quote can change the state.
    """
    quoted = np.flatnonzero(
        pc.match_substring(lines, '"').to_numpy(zero_copy_only=False)
    )
    states = list(
        accumulate(lines.take(quoted).to_pylist(), at_field_start, initial=in_quotes)
    )
    return np.repeat(states, np.diff(quoted, prepend=-1, append=len(lines)))


def _split_records(
    chunks: LineBatches, in_quotes: bool
) -> Iterator[tuple[bool, pa.StringArray]]:
    """Yield a split's text in order as ``(is_whole, records)`` pairs.

    ``is_whole`` is false for fragments of records that cross a split boundary.
    """
    pending = pa.array([], pa.string())
    is_continuation = in_quotes
    for chunk in chunks:
        states = _compute_quote_states(chunk, in_quotes)
        lines = pa.concat_arrays([pending, chunk])
        offsets = np.append(0, np.flatnonzero(~states[1:]) + len(pending) + 1).astype(
            np.int32
        )
        in_quotes = bool(states[-1])
        pending = lines[offsets[-1] :]
        joined = pc.binary_join(pa.ListArray.from_arrays(offsets, lines), "\n")
        trimmed = pc.utf8_slice_codeunits(joined, 0, -1)
        records = pc.if_else(pc.ends_with(joined, "\r"), trimmed, joined)
        if is_continuation and len(records):
            yield False, records[:1]
            records, is_continuation = records[1:], False
        if len(records := records.filter(pc.not_equal(records, ""))):
            yield True, records
    if len(pending):
        yield False, pa.array(["\n".join(pending.to_pylist())])


def _peek_header(chunks: LineBatches) -> tuple[str | None, LineBatches]:
    lookahead, chunks = tee(chunks)
    first_records = (
        records[0].as_py()
        for is_whole, records in _split_records(lookahead, False)
        if is_whole
    )
    return next(first_records, None), chunks


def _summarise_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for (path, start), chunks in _group_by_split(batches):
        header, chunks = (None, chunks) if start else _peek_header(chunks)
        end_states, counts = [False, True], [0, 0]
        for lines in chunks:
            is_blank = pc.is_in(lines, pa.array(["", "\r"])).to_numpy(
                zero_copy_only=False
            )
            states = {
                in_quotes: _compute_quote_states(lines, in_quotes)
                for in_quotes in set(end_states)
            }
            for i, in_quotes in enumerate(end_states):
                counts[i] += int(np.count_nonzero(~states[in_quotes][:-1] & ~is_blank))
                end_states[i] = bool(states[in_quotes][-1])
        summary = {
            "path": [path],
            "start": [start],
            "header": pa.array([header], pa.string()),
        }
        yield pa.record_batch({**summary, "ends": [end_states], "counts": [counts]})


def _build_record_blocks(
    lines_df: DataFrame,
    initial_states: Mapping[Split, tuple[bool, int]],
    headers: Mapping[str, str | None],
    whole: bool,
) -> DataFrame:
    """Build blocks of complete records if ``whole``, otherwise of cross-split record fragments."""

    def generate_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (path, start), chunks in _group_by_split(batches):
            in_quotes, record_no = initial_states[path, start]
            for is_whole, records in _split_records(chunks, in_quotes):
                if is_whole == whole:
                    block = {
                        "path": [path],
                        "header": pa.array([headers[path]], pa.string()),
                        "first_record_no": [record_no],
                        "records": pa.ListArray.from_arrays([0, len(records)], records),
                        "start": [start],
                    }
                    yield pa.record_batch(block)
                record_no += len(records)

    return lines_df.mapInArrow(generate_blocks, f"{BLOCK_SCHEMA}, start bigint")


def _scan_lines(
    spark: SparkSession, locations: Sequence[str], path: Column
) -> DataFrame:
    lines_df = spark.read.text(list(locations), lineSep="\n").select(
        path.alias("path"),
        col("_metadata.file_block_start").alias("start"),
        make_valid_utf8("value").alias("line"),
    )
    # Pin the splits so all passes agree. Spark otherwise resizes them per query by available cores.
    pinned_jdf = spark._jsparkSession.createDataFrame(
        lines_df._jdf.javaRDD(), lines_df._jdf.schema()
    )
    return DataFrame(pinned_jdf, spark)


def read_text_files(
    spark: SparkSession, locations: Sequence[str], path: Column
) -> TextFiles:
    """Read UTF-8 files, identifying each by the ``path`` expression over its file metadata.

    Collects one row per split to the driver, no more than Spark itself keeps to plan the scan.
    """
    lines_df = _scan_lines(spark, locations, path)
    summaries = sorted(
        lines_df.mapInArrow(_summarise_splits, _SUMMARY_SCHEMA).collect()
    )
    headers = {}
    unclosed = set()
    initial_states = {}
    fragmented_paths = set()
    for name, splits in groupby(summaries, itemgetter("path")):
        in_quotes, num_started = False, 0
        for split in splits:
            headers.setdefault(name, split.header)
            initial_states[name, split.start] = in_quotes, num_started - in_quotes
            if in_quotes or split.ends[in_quotes]:
                fragmented_paths.add(name)
            in_quotes, num_started = (
                split.ends[in_quotes],
                num_started + split.counts[in_quotes],
            )
        if in_quotes:
            unclosed.add(name)
        elif num_started and headers[name] is None:
            raise ValueError(
                f"the header of {name} does not end within the file's first split"
            )

    blocks_df = _build_record_blocks(
        lines_df, initial_states, headers, whole=True
    ).drop("start")
    if fragmented_paths:
        fragments_df = _build_record_blocks(
            lines_df.where(col("path").isin(*fragmented_paths)),
            initial_states,
            headers,
            whole=False,
        )
        sorted_fragments = sort_array(collect_list(struct("start", "records")))[
            "records"
        ]
        reassembled = array(array_join(flatten(sorted_fragments), "\n")).alias(
            "records"
        )
        blocks_df = blocks_df.union(
            fragments_df.groupBy("path", "header", "first_record_no").agg(reassembled)
        )
    return TextFiles(headers, unclosed, blocks_df)
