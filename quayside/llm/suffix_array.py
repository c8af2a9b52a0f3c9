"""Depth-limited, two-stage suffix array construction for one bucket of text.

Only S-type suffixes (those smaller than their successor) are sorted by comparison. Each L-type
suffix sorts after its successor, so their order is induced in a single scan (Itoh and Tanaka, "An
efficient method for in memory construction of suffix arrays", 1999).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

_COMPARED_BYTES = 1 << 18


def _prefixes(text: np.ndarray, depth: int) -> np.ndarray:
    """Return a view of the first ``depth`` bytes of every suffix, padded with zeros."""
    return sliding_window_view(np.pad(text, (0, depth - 1)), depth)


def _s_type_mask(text: np.ndarray) -> np.ndarray:
    run_ends = np.flatnonzero(text[:-1] != text[1:])
    is_s_run = np.append(text[run_ends] < text[run_ends + 1], False)
    return is_s_run.repeat(np.diff(run_ends, prepend=-1, append=len(text) - 1))


def _sort_by_leading_bits(text: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Sort suffixes by a 64-bit key of leading bits and position; shorter suffixes win ties."""
    position_mask = np.uint64((1 << len(text).bit_length()) - 1)
    leading_bits = np.ndarray(len(text), ">u8", np.pad(text, (0, 7)), strides=1)[
        suffixes
    ]
    keys = leading_bits & ~position_mask | ~suffixes.astype(np.uint64) & position_mask
    return (~np.sort(keys) & position_mask).astype(np.int64)


def build_sparse_suffix_array(
    text: np.ndarray, suffixes: np.ndarray, depth: int
) -> np.ndarray:
    """Sort only the suffixes at the given positions by their first ``depth`` bytes."""
    # The main sort is stable, so presorting keeps a short suffix ahead of a longer one that equals
    # it after padding. The sort is also much faster on nearly sorted input.
    presorted = _sort_by_leading_bits(text, suffixes)
    keys = pa.py_buffer(_prefixes(text, depth)[presorted].reshape(-1))
    strings = pa.Array.from_buffers(pa.binary(depth), len(suffixes), [None, keys])
    return presorted[pc.sort_indices(strings).to_numpy()]


def build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Build the suffix array of a non-empty byte array, sorted by the first ``depth`` bytes."""
    is_s_type = _s_type_mask(text)
    bucket_sizes = np.bincount(text, minlength=256)
    bucket_ends = bucket_sizes.cumsum()
    bucket_heads = bucket_ends - bucket_sizes
    suffix_array = np.empty(len(text), np.int64)

    # S-type suffixes go at the end of their first-byte bucket.
    s_suffixes = build_sparse_suffix_array(text, np.flatnonzero(is_s_type), depth)
    cumulative_l_counts = np.bincount(text[~is_s_type], minlength=256).cumsum()
    suffix_array[np.arange(len(s_suffixes)) + cumulative_l_counts[text[s_suffixes]]] = (
        s_suffixes
    )

    def append_to_buckets(suffixes: np.ndarray) -> None:
        suffixes = suffixes[np.argsort(text[suffixes], kind="stable")]
        counts = np.bincount(text[suffixes], minlength=256)
        bucket_heads[:] += counts
        suffix_array[
            np.arange(len(suffixes)) + (bucket_heads - counts.cumsum()).repeat(counts)
        ] = suffixes

    append_to_buckets(np.array([len(text) - 1]))
    scan_start = 0
    for byte in np.flatnonzero(bucket_sizes):
        while scan_start < bucket_ends[byte]:
            scan_end = (
                bucket_heads[byte]
                if bucket_heads[byte] > scan_start
                else bucket_ends[byte]
            )
            predecessors = suffix_array[scan_start:scan_end] - 1
            append_to_buckets(
                predecessors[(predecessors >= 0) & ~is_s_type[predecessors]]
            )
            scan_start = scan_end
    return suffix_array


def build_lcp_array(
    text: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return each suffix's longest common prefix length with the previous entry, up to ``depth``."""
    prefixes = _prefixes(text, depth + 1)
    lcp = np.zeros(len(suffix_array), np.int64)
    batch_size = _COMPARED_BYTES // depth + 1
    for start in range(1, len(suffix_array), batch_size):
        batch = prefixes[suffix_array[start - 1 : start + batch_size]]
        mismatches = batch[1:] != batch[:-1]
        mismatches[:, depth] = True
        lcp[start : start + batch_size] = mismatches.argmax(axis=1)
    return np.minimum(
        lcp, len(text) - np.maximum(suffix_array, np.roll(suffix_array, 1))
    )
