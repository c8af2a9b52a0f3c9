"""Exact substring deduplication: remove all occurrences of long repeated substrings from a corpus.

A suffix array of the whole corpus would not fit on one machine, so the *windows* (substrings of the
given length) are partitioned into small buckets, with equal windows in the same bucket:

1. Each window is keyed by its *anchor* (minimizer), the substring at the position with the lowest
   hash. Adjacent windows usually share an anchor and are grouped into a *segment*.
2. A segment with a unique anchor contains no repeat, so its bytes are never shuffled. Identical
   segments are deduplicated and shuffled once, with their copy count.
3. A suffix array is built for each bucket of anchors, which makes equal windows adjacent.

Anchors in common boilerplate can be skewed, with any number of distinct segments. Those segments
are recursively repartitioned by longer anchors, until the anchor is the whole window.

Repeated passages of a given number of words are found the same way, after encoding each word as a
code of fixed ``width``. Windows then start only at code boundaries.
"""

from __future__ import annotations

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    inline,
    lit,
    make_valid_utf8,
    sort_array,
    struct,
)
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from quayside.llm.columns import row_key, text_bytes
from quayside.llm.runtime import apply_row_udf
from quayside.llm.suffix_array import (
    build_lcp_array,
    build_sparse_suffix_array,
    build_suffix_array,
)
from quayside.operators.joins import join_summary, split_by_bloom_filter
from quayside.workspace import materialize, materialize_with_metrics, release

REPEAT_BYTES = 400
PASSAGE_WORDS = 51
SEGMENTS_PER_ANCHOR = 256

_BUCKET_BYTES = 1 << 16
_CODE_BYTES = 8
_NARROWING = 16
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_POSITION_MASK = np.uint64(0xFFFFFFFF)
_SEGMENTS_SCHEMA = (
    "array<struct<offset: int, size: int, anchor: long, picks: int, digest: binary>>"
)
_REMAINDER_SCHEMA = "struct<kept: binary, spans: array<struct<start: int, end: int>>>"


def cut_segments(
    data: bytes, length: int, places: int, width: int = 1
) -> list[tuple[int, int, int, int, bytes]]:
    """Split a text into segments of consecutive windows that share an anchor.

    Each window's anchor is selected from its first ``places`` positions, ``width`` bytes apart.
    Periodic text selects an identical anchor once per period. These windows are merged into one
    segment, with the selections counted in ``picks``, so a long run produces one segment per
    ``length`` bytes rather than one per period.
    """
    num_windows = (len(data) - length) // width + 1
    anchor_bytes = length - (places - 1) * width
    if num_windows < 1:
        return []
    ngrams = np.ndarray(num_windows + places - 1, "<u8", data + bytes(7), strides=width)
    hashes = (ngrams & np.uint64(256 ** min(anchor_bytes, 8) - 1)) * _HASH_MULTIPLIER
    minimizers = hashes & ~_POSITION_MASK | np.arange(len(ngrams), dtype=np.uint64)
    for level in range(places.bit_length() - 1):
        minimizers = np.minimum(minimizers[: -(1 << level)], minimizers[1 << level :])
    run_starts = np.append(0, np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1)
    substrings = (
        data[pos : pos + anchor_bytes]
        for pos in memoryview((minimizers[run_starts] & _POSITION_MASK) * width)
    )
    anchors = (
        np.fromiter(map(xxh3_64_intdigest, substrings), np.uint64, len(run_starts)) >> 1
    )
    chunk_ids = run_starts * width // length
    is_boundary = (anchors[1:] != anchors[:-1]) | (chunk_ids[1:] != chunk_ids[:-1])
    first_runs = [0, *(np.flatnonzero(is_boundary) + 1).tolist()]

    bounds = [*(run_starts[first_runs] * width).tolist(), num_windows * width]
    anchor_counts = (
        end - start for start, end in pairwise([*first_runs, len(run_starts)])
    )
    segments = (data[start : end + length - width] for start, end in pairwise(bounds))
    return [
        (start, len(segment), anchor, count, xxh3_128_digest(segment))
        for start, anchor, count, segment in zip(
            bounds, anchors[first_runs].tolist(), anchor_counts, segments
        )
    ]


def _find_repeats_in_bucket(bucket: pa.Table, length: int, width: int) -> pa.Table:
    """Return the byte ranges covered by repeated windows in each segment."""
    segments = bucket["data"].to_pylist()
    sizes = np.array([len(segment) + width for segment in segments])
    offsets = sizes.cumsum() - sizes
    text = np.frombuffer(bytes(width).join([*segments, b""]), np.uint8)
    # Weight each suffix by its segment's copy count, or by zero if a full window no longer fits.
    copies = np.stack([bucket["copies"].to_numpy(), np.zeros_like(sizes)], axis=1)
    weights = copies.repeat(
        np.stack([sizes - length, np.full_like(sizes, length)], axis=1).ravel()
    )

    if width == 1:
        suffix_array = build_suffix_array(text, length)
        suffix_array = suffix_array[weights[suffix_array] > 0]
    else:
        suffix_array = build_sparse_suffix_array(
            text, np.flatnonzero(weights[::width]) * width, length
        )
    group_ids = np.cumsum(build_lcp_array(text, suffix_array, length) < length)
    is_repeated = np.zeros(len(text), bool)
    is_repeated[suffix_array] = (
        np.bincount(group_ids, weights[suffix_array])[group_ids] > 1
    )
    starts, ends = (
        np.flatnonzero(np.diff(is_repeated[::width], prepend=False)).reshape(-1, 2).T
        * width
    )
    segment_ids = np.searchsorted(offsets, starts, "right") - 1
    return pa.table(
        {
            "owner": bucket["owner"].take(segment_ids),
            "start": pa.array(starts - offsets[segment_ids], pa.int32()),
            "end": pa.array(ends - offsets[segment_ids] + length - width, pa.int32()),
        }
    )


def _find_shared_segments(
    texts: DataFrame, content: Column, length: int, places: int, width: int
) -> DataFrame:
    """Return the locations, without the bytes, of segments whose anchor occurs more than once."""
    segment_fn = partial(cut_segments, length=length, places=places, width=width)
    segments_col = apply_row_udf(segment_fn, _SEGMENTS_SCHEMA, content)
    segments = materialize(texts.select("owner", "copies", inline(segments_col)))
    occurrences = F.sum(col("copies") * col("picks")).alias("uses")
    repeated_anchors = segments.groupBy("anchor").agg(occurrences).where("uses > 1")
    shared_segments = materialize(
        join_summary(segments.drop("picks"), repeated_anchors, ["anchor"], "left_semi")
    )
    release(segments)
    return shared_segments


def _extract_distinct_segments(
    shared_segments: DataFrame, texts: DataFrame
) -> DataFrame:
    """Deduplicate segments and extract the bytes of each from one text that contains it."""
    distinct_segments = shared_segments.groupBy("digest", "anchor").agg(
        F.sum("copies").alias("copies"),
        F.min(struct("owner", "offset", "size")).alias("place"),
    )
    segment_ref = struct("digest", "anchor", "copies", "place.offset", "place.size")
    refs_by_owner = distinct_segments.groupBy("place.owner").agg(
        collect_list(segment_ref).alias("wanted")
    )
    sources = (
        texts.select("owner", "data")
        .dropDuplicates(["owner"])
        .join(refs_by_owner, "owner")
    )
    return sources.select("data", inline("wanted")).selectExpr(
        "digest AS owner",
        "anchor",
        "copies",
        "substring(data, offset + 1, size) AS data",
    )


def merge_ranges(ranges: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent (``start``, ``end``) ranges for each ``owner``."""
    window_spec = Window.partitionBy("owner").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        ranges.withColumn("after_gap", col("start") > prev_max_end)
        .withColumn("run", count_if("after_gap").over(window_spec))
        .groupBy("owner", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("run")
    )


def _anchor_window_size(num_symbols: int) -> int:
    """Return the largest power of two up to two thirds of a window's length in bytes or words."""
    return 1 << max(2 * num_symbols // 3, 1).bit_length() - 1


def _find_repeated_ranges(
    texts: DataFrame,
    content: Column,
    length: int,
    places: int,
    skew_threshold: int,
    width: int = 1,
) -> DataFrame:
    """Return (``start``, ``end``) ranges covering the repeats in each ``owner``'s ``content``.

    ``content`` is computed from ``data``. Texts with no shared anchor are filtered out before they
    are shuffled.
    """
    shared_segments = _find_shared_segments(texts, content, length, places, width)
    candidate_texts = split_by_bloom_filter(texts, shared_segments, ["owner"])[
        0
    ].withColumn("data", content)
    segments, size_metrics = materialize_with_metrics(
        _extract_distinct_segments(shared_segments, candidate_texts),
        bytes=F.sum(F.length("data")),
    )
    skewed_anchors = (
        segments.groupBy("anchor")
        .count()
        .where((col("count") > skew_threshold) & lit(places > 1))
    )
    skewed_anchors, skew_metrics = materialize_with_metrics(
        skewed_anchors, anchors=F.count("*")
    )

    bucket = col("anchor") % ((size_metrics["bytes"] or 0) // _BUCKET_BYTES + 1)
    ranges = (
        segments.join(skewed_anchors, "anchor", "left_anti")
        .select(bucket.alias("bucket"), "owner", "copies", "data")
        .groupBy("bucket")
        .applyInArrow(
            lambda table: _find_repeats_in_bucket(table, length, width),
            "owner binary, start int, end int",
        )
    )
    intermediates = [shared_segments, segments, skewed_anchors]
    if skew_metrics["anchors"]:
        skewed_segments = segments.join(skewed_anchors, "anchor", "left_semi")
        next_anchor_window = max(places // (_NARROWING * width), 1)
        intermediates.append(
            _find_repeated_ranges(
                skewed_segments,
                col("data"),
                length,
                next_anchor_window,
                skew_threshold,
                width,
            )
        )
        # Recursion can emit one range per window. Merge them before the join repeats them for
        # every copy of a segment.
        ranges = ranges.unionByName(merge_ranges(intermediates[-1]))

    segment_ranges = shared_segments.join(
        ranges.withColumnRenamed("owner", "digest"), "digest"
    )
    absolute_ranges = segment_ranges.selectExpr(
        "owner", "offset + start AS start", "offset + end AS end"
    )
    result = materialize(absolute_ranges)
    release(*intermediates)
    return result


def _hash_words(data: bytes) -> bytes:
    return np.fromiter(map(xxh3_64_intdigest, data.split()), "<u8").tobytes()


def _find_repeated_passages(
    texts: DataFrame, num_words: int, skew_threshold: int
) -> DataFrame:
    """Return each ``owner``'s merged word ranges covered by repeated ``num_words``-word windows."""
    word_hashes = apply_row_udf(_hash_words, "binary", col("data"))
    length = num_words * _CODE_BYTES
    ranges = _find_repeated_ranges(
        texts,
        word_hashes,
        length,
        _anchor_window_size(num_words),
        skew_threshold,
        _CODE_BYTES,
    )
    word_range = struct(
        *(
            (col(name) / _CODE_BYTES).cast("int").alias(name)
            for name in ("start", "end")
        )
    )
    passages = sort_array(collect_list(word_range)).alias("passages")
    result = materialize(merge_ranges(ranges).groupBy("owner").agg(passages))
    release(ranges)
    return result


def _remove_ranges(
    data: bytes, ranges: list[list[int]] | None
) -> tuple[bytes, list[tuple[int, int]]]:
    bounds: list[int] = []
    for start, end in sorted(ranges or []):
        if bounds and start <= bounds[-1]:
            bounds[-1] = max(bounds[-1], end)
        else:
            bounds += start, end
    intervals = list(pairwise([0, *bounds, len(data)]))
    return b"".join(data[start:end] for start, end in intervals[::2]), intervals[1::2]


def remove_repeats(
    documents: DataFrame,
    length: int = REPEAT_BYTES,
    segments_per_anchor: int = SEGMENTS_PER_ANCHOR,
    passage_words: int | None = None,
) -> DataFrame:
    """Remove every byte covered by a ``length``-byte substring that occurs more than once.

    All occurrences are removed, including those that overlap or are in the same text. Matches never
    cross document boundaries. Returns each row's ``doc_id``, ``n_bytes``, the merged ``spans`` of
    removed UTF-8 bytes, the ``kept`` bytes, and those bytes decoded as ``text``, with U+FFFD
    replacing any partially removed character.

    Byte matching misses a long passage if its words are short or its whitespace differs. Setting
    ``passage_words`` adds a ``passages`` column: the merged ranges, as zero-based word offsets,
    covered by repeated sequences of that many words. Words are split on ASCII whitespace and
    compared by 64-bit hash. Passages are only reported and do not affect what is removed.

    Null text is treated as empty. IDs may be null or duplicated, and a duplicate row counts as
    another copy. Other columns are ignored. ``segments_per_anchor`` is the skew threshold above
    which an anchor's segments are repartitioned; it does not affect the result.
    """
    if length < 1:
        raise ValueError("length must be positive")
    if passage_words is not None and passage_words < 1:
        raise ValueError("passage_words must be positive")
    texts = documents.select(
        "doc_id", row_key().alias("owner"), text_bytes().alias("data")
    )
    places = _anchor_window_size(length)
    weighted_texts = texts.withColumn("copies", lit(1).cast("long"))
    ranges = (
        _find_repeated_ranges(
            weighted_texts, col("data"), length, places, segments_per_anchor
        )
        .groupBy("owner")
        .agg(collect_set(array("start", "end")).alias("ranges"))
    )
    remainder = apply_row_udf(
        _remove_ranges, _REMAINDER_SCHEMA, col("data"), col("ranges")
    )
    if passage_words:
        passages = _find_repeated_passages(
            weighted_texts, passage_words, segments_per_anchor
        )
        ranges = ranges.join(passages, "owner", "full")
        remainder = remainder.withField("passages", coalesce("passages", array()))
    return (
        join_summary(texts, ranges, ["owner"], "left")
        .select(
            "doc_id",
            F.length("data").cast("long").alias("n_bytes"),
            remainder.alias("left"),
        )
        .select("doc_id", "n_bytes", "left.*")
        .withColumn("text", make_valid_utf8(col("kept").cast("string")))
    )
