"""A fixed-size, direct-mapped cache of token ids for short words.

Each word hashes to a single slot, and a new entry evicts the existing one. The cache therefore
adapts to vocabulary drift across a corpus, and a whole batch is looked up with one gather. Slots
store the word's bytes as the key, so a hash collision causes a cache miss, never incorrect ids.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from quayside.llm.byte_level import flatten_bytes

CACHE_SLOTS = 1 << 20

# A slot is 64 bytes: a word followed by its ids, each zero-padded with a trailing length field.
_WORD_CELLS, _ID_CELLS = 24, 10
_KEY_LONGS = _WORD_CELLS // 8
_HASH_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def _pad_rows(values: np.ndarray, offsets: np.ndarray, width: int) -> np.ndarray:
    """Zero-pad each slice of ``values`` to a row ending in its length, or ``width`` on overflow."""
    lengths = np.minimum(np.diff(offsets), width)
    rows = sliding_window_view(np.pad(values, (0, width)), width)[offsets[:-1]]
    rows *= np.tri(width + 1, width, -1, values.dtype).take(lengths, axis=0)
    rows[:, -1] = lengths
    return rows


def _unpad_rows(rows: np.ndarray) -> pa.ListArray:
    lengths = rows[:, -1]
    offsets = np.append(0, lengths.cumsum()).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, rows[np.arange(rows.shape[1]) < lengths[:, None]]
    )


class WordCache:
    """A read-through cache that calls ``encode_words`` with only the cache misses."""

    def __init__(
        self,
        encode_words: Callable[[pa.BinaryArray], pa.ListArray],
        slots: int = CACHE_SLOTS,
    ) -> None:
        self._encode_words = encode_words
        self._table = np.zeros((slots, _KEY_LONGS + _ID_CELLS // 2), np.uint64)

    def __call__(self, words: pa.BinaryArray) -> pa.ListArray:
        padded_words = _pad_rows(*flatten_bytes(words), _WORD_CELLS)
        keys = padded_words.view(np.uint64)
        slots = ((keys @ _HASH_MULTIPLIERS >> 32) * len(self._table) >> 32).astype(
            np.intp
        )
        entries = self._table.take(slots, axis=0)
        is_miss = (entries[:, :_KEY_LONGS] != keys).any(axis=1)

        new_ids = self._encode_words(words.filter(is_miss))
        self._remember(slots[is_miss], padded_words[is_miss], new_ids)
        cached_ids = _unpad_rows(entries[:, _KEY_LONGS:].view(np.int32))
        indices = np.where(
            is_miss, len(words) + is_miss.cumsum() - 1, np.arange(len(words))
        )
        return pa.concat_arrays([cached_ids, new_ids]).take(indices)

    def _remember(
        self, slots: np.ndarray, padded_words: np.ndarray, new_ids: pa.ListArray
    ) -> None:
        padded_ids = _pad_rows(
            new_ids.values.to_numpy(), new_ids.offsets.to_numpy(), _ID_CELLS
        )
        cacheable = np.flatnonzero(
            (padded_words[:, -1] < _WORD_CELLS) & (padded_ids[:, -1] < _ID_CELLS)
        )
        unique_slots, first_indices = np.unique(slots[cacheable], return_index=True)
        entries = np.hstack([padded_words.view(np.uint64), padded_ids.view(np.uint64)])
        self._table[unique_slots] = entries[cacheable[first_indices]]
