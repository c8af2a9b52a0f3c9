"""Tests for the cache of encoded words."""

import random

import pyarrow as pa
import pytest

from quayside.llm.word_memory import WordCache


def ids_of(word):
    """Return up to eleven fake token IDs that depend on every byte of the word."""
    return [len(word), sum(word), *word[: sum(word) % 10]]


def encoded(words):
    return pa.array(map(ids_of, words.to_pylist()), pa.list_(pa.int32()))


@pytest.mark.parametrize("slots", [1, 7, 4096])
def test_collisions_padding_and_long_words_preserve_token_ids(slots):
    stems = [b"a" * length for length in (1, 7, 8, 21, 22, 23, 24, 40)]
    words = [
        stem + suffix
        for stem in stems
        for suffix in (b"", b"\0", b"\0\0", b"b", b"c", b"\x17")
    ]
    cache = WordCache(encoded, slots)
    rng = random.Random(0)
    for batch_size in [0, *range(len(words)), len(words), 0]:
        batch = rng.sample(words, batch_size)
        assert cache(pa.array(batch, pa.binary())).to_pylist() == list(
            map(ids_of, batch)
        )


def test_full_cache_still_stores_new_words():
    miss_counts = []
    cache = WordCache(
        lambda words: miss_counts.append(len(words)) or encoded(words), slots=8
    )
    for batch in ([b"%d" % n for n in range(500)], [b"new"], [b"new"]):
        cache(pa.array(batch))
    assert miss_counts == [500, 1, 0]
