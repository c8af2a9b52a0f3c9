"""Exact BPE merging: merge the lowest-ranked pair, leftmost first, until no merge rule applies."""

from __future__ import annotations

from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quayside.llm.byte_level import Vocabulary, flatten_bytes

# Vectorised merging is quadratic in word length, so longer words use the heap-based algorithm.
_MAX_VECTORISED_WORD_BYTES = 32


def merge_word(word: bytes, vocabulary: Vocabulary) -> list[int]:
    """Encode one word of any length to token ids in O(n log n), using a heap over a linked list."""
    if word in vocabulary.specials:
        return [vocabulary.specials[word]]
    get_rule = vocabulary.merges.get
    ids = [None, *map(vocabulary.byte_ids.__getitem__, word), None]
    prev_pos = list(range(-1, len(ids)))
    next_pos = list(range(1, len(ids)))
    heap = [
        (rule, pos) for pos, rule in enumerate(map(get_rule, pairwise(ids))) if rule
    ]
    heapify(heap)
    while heap:
        rule, pos = heappop(heap)
        second_pos = next_pos[pos]
        if get_rule((ids[pos], ids[second_pos])) is not rule:
            continue
        left, right = prev_pos[pos], next_pos[second_pos]
        ids[pos], ids[second_pos], next_pos[pos], prev_pos[right] = (
            rule[1],
            None,
            right,
            pos,
        )
        if rule := get_rule((ids[left], ids[pos])):
            heappush(heap, (rule, left))
        if rule := get_rule((ids[pos], ids[right])):
            heappush(heap, (rule, pos))
    return [id_ for id_ in ids if id_ is not None]


def _merge_best_pairs(
    rows: np.ndarray, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the mergeable rows, and those rows with their lowest-ranked pair merged."""
    pairs, merged_ids = vocabulary.ranked_merges
    keys = rows[:, :-1] << 32 | rows[:, 1:]
    ranks = pairs.get_indexer(keys.ravel()).reshape(keys.shape)
    ranks[ranks < 0] = len(pairs)
    best_ranks = ranks.min(axis=1)
    can_merge = best_ranks < len(pairs)
    rows = rows[can_merge]
    merge_pos = ranks[can_merge].argmin(axis=1)
    merged_rows = np.where(
        np.arange(keys.shape[1]) < merge_pos[:, None], rows[:, :-1], rows[:, 1:]
    )
    merged_rows[np.arange(len(rows)), merge_pos] = merged_ids[best_ranks[can_merge]]
    return can_merge, merged_rows


def merge_words(words: pa.BinaryArray, vocabulary: Vocabulary) -> pa.ListArray:
    """Encode a batch of words to token ids; the vectorised equivalent of ``merge_word``.

    Words with the same token count are stacked into a matrix, longest first. Each pass merges one
    pair per row, then batches the shortened rows with the words that started at that length.
    """
    data, byte_offsets = flatten_bytes(words)
    byte_ids = np.array(vocabulary.byte_ids)[data]
    ids = np.full(len(data), -1, np.int32)
    is_special = pc.is_in(words, pa.array(list(vocabulary.specials), pa.binary()))
    needs_fallback = (
        np.diff(byte_offsets) > _MAX_VECTORISED_WORD_BYTES
    ) | is_special.to_numpy(zero_copy_only=False)
    for start, word in zip(
        byte_offsets[:-1][needs_fallback], words.filter(needs_fallback).to_pylist()
    ):
        merged = merge_word(word, vocabulary)
        ids[start : start + len(merged)] = merged

    lengths = np.diff(byte_offsets) * ~needs_fallback
    starts = byte_offsets[:0]
    rows = np.empty((0, lengths.max(initial=0)), np.int64)
    for width in range(rows.shape[1], 0, -1):
        new_starts = byte_offsets[:-1][lengths == width]
        columns = np.arange(width)
        starts = np.append(starts, new_starts)
        rows = np.vstack([rows, byte_ids[new_starts[:, None] + columns]])
        ids[starts[:, None] + columns] = rows
        if width > 1:
            can_merge, rows = _merge_best_pairs(rows, vocabulary)
            starts = starts[can_merge]
            ids[starts + width - 1] = -1
    token_offsets = np.append(0, np.cumsum(ids >= 0))[byte_offsets].astype(np.int32)
    return pa.ListArray.from_arrays(token_offsets, ids[ids >= 0])
