"""Byte-level BPE tokenizer loading and pre-tokenization of text into words.

Merges never cross word boundaries, so a batch can be encoded by encoding only its distinct words.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import cache, cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers.pre_tokenizers import ByteLevel

from quayside.llm.runtime import distribute_file

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_CHAR_CLASS_SAMPLES = "a1!"
_WHITESPACE_CLASS = len(_CHAR_CLASS_SAMPLES)
# English contraction suffixes that the byte-level pre-tokenizer splits into separate words.
_CONTRACTION_PATTERN = re.compile(rb"'(?:s|t|re|ve|m|ll|d)")


@dataclass(frozen=True)
class Vocabulary:
    """Lookup tables loaded from a tokenizer file."""

    pieces: list[bytes]
    """Token bytes, indexed by token id."""
    byte_ids: list[int]
    """Token ids, indexed by byte value."""
    merges: dict[tuple[int, int], tuple[int, int]]
    """Merge rules, mapping a pair of token ids to its rank and merged id."""
    specials: dict[bytes, int]
    """Special tokens, each encoded as a single id wherever it occurs."""

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """Load a vocabulary from a ``tokenizers`` JSON file."""
        config = json.loads(Path(path).read_bytes())
        vocab = config["model"]["vocab"]
        alphabet = _bytes_to_unicode()
        byte_decoder = {ord(char): byte for byte, char in enumerate(alphabet)}
        specials = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        pieces = {
            id_: token.translate(byte_decoder).encode("latin-1")
            for token, id_ in vocab.items()
        }
        pieces |= {id_: special for special, id_ in specials.items()}
        merges = config["model"]["merges"]
        pairs = (pair.split() if isinstance(pair, str) else pair for pair in merges)
        return cls(
            pieces=[pieces.get(id_, b"") for id_ in range(max(pieces) + 1)],
            byte_ids=[vocab[char] for char in alphabet],
            merges={
                (vocab[a], vocab[b]): (rank, vocab[a + b])
                for rank, (a, b) in enumerate(pairs)
            },
            specials=specials,
        )

    @cached_property
    def ranked_merges(self) -> tuple[pd.Index, np.ndarray]:
        """Merge pairs packed as ``left << 32 | right`` and their merged ids, ordered by rank."""
        ranked = sorted((*rule, *pair) for pair, rule in self.merges.items())
        _, merged_ids, left, right = np.array(ranked, np.int64).reshape(-1, 4).T
        return pd.Index(left << 32 | right), merged_ids


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its tokenizer file character: itself if visible, else one from U+0100 up."""
    substitutes = map(chr, range(256, 512))
    return [
        c if c.isprintable() and c != " " else next(substitutes)
        for c in map(chr, range(256))
    ]


def distribute_tokenizer(spark: SparkSession, path: str | None = None) -> str:
    """Distribute a tokenizer file to the executors, by default the one in ``$TOKENIZER_DIR``.

    Raises ``ValueError`` if the tokenizer is not plain byte-level BPE.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    content = Path(path).read_bytes()
    config = json.loads(content)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_model_options)
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in unsupported_token_options
        )
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return distribute_file(spark, content, ".json")


def flatten_bytes(values: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and the ``len(values) + 1`` offsets into them."""
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32, len(values) + 1, 4 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


@cache
def _classify_code_point(code_point: int) -> int:
    """Classify a code point as letter, digit, other or whitespace.

    Probes the ``tokenizers`` library so that the result matches its Unicode version.
    """
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    matches = [
        len(pre_tokenizer.pre_tokenize_str(c + chr(code_point))) == 1
        for c in _CHAR_CLASS_SAMPLES
    ]
    return matches.index(True) if any(matches) else _WHITESPACE_CLASS


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Label each UTF-8 byte with the class of the character it belongs to."""
    char_classes = np.frombuffer(
        bytearray(data).translate(bytes(map(_classify_code_point, range(256)))),
        np.uint8,
    )
    non_ascii = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    distinct, inverse = np.unique(code_points, return_inverse=True)
    byte_lengths = 2 + (code_points >= 0x800) + (code_points >= 0x10000)
    char_classes[non_ascii] = np.fromiter(
        map(_classify_code_point, distinct.tolist()), np.uint8
    )[inverse].repeat(byte_lengths)
    return char_classes


def _find_special_tokens(
    raw: bytes, offsets: np.ndarray, specials: Collection[bytes]
) -> list[tuple[int, int]]:
    present = sorted(
        (special for special in specials if special in raw), key=len, reverse=True
    )
    if not present:
        return []
    pattern = re.compile(b"|".join(map(re.escape, present)))
    return [
        m.span()
        for span in pairwise(offsets.tolist())
        for m in pattern.finditer(raw, *span)
    ]


def split_words(texts: pa.Array, specials: Collection[bytes]) -> pa.ListArray:
    """Split each UTF-8 text into words as the byte-level pre-tokenizer does, without copying.

    A word is a special token, a contraction, a run of whitespace, or a run of one character class
    (letters, digits or other) with an optional leading space.
    """
    data, text_offsets = flatten_bytes(texts.cast(pa.binary()))
    raw = data.tobytes()
    char_classes = _classify_bytes(data)
    special_spans = _find_special_tokens(raw, text_offsets, specials)
    is_hard_boundary = np.zeros(len(data) + 1, bool)
    is_hard_boundary[text_offsets] = is_hard_boundary[np.array(special_spans, int)] = (
        True
    )

    is_word_start = is_hard_boundary.copy()
    is_word_start[1:-1] |= char_classes[1:] != char_classes[:-1]
    is_whitespace = char_classes == _WHITESPACE_CLASS
    last_whitespace = np.flatnonzero(
        is_whitespace[:-1] & ~is_whitespace[1:] & ~is_hard_boundary[1:-1]
    )
    is_word_start[last_whitespace[data[last_whitespace] == 0x20] + 1] = False
    while (is_continuation := data[last_whitespace] & 0xC0 == 0x80).any():
        last_whitespace -= is_continuation
    is_word_start[last_whitespace] = True
    for start, end in (match.span() for match in _CONTRACTION_PATTERN.finditer(raw)):
        if is_word_start[start] and not is_hard_boundary[start + 1 : end].any():
            is_word_start[start + 1], is_word_start[end] = False, True
    for start, end in special_spans:
        is_word_start[start + 1 : end] = False

    word_offsets = np.flatnonzero(is_word_start).astype(np.int32)
    buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(raw)]
    words = pa.Array.from_buffers(pa.binary(), len(word_offsets) - 1, buffers)
    return pa.ListArray.from_arrays(
        np.searchsorted(word_offsets, text_offsets).astype(np.int32), words
    )


def encode_by_words(
    texts: pa.Array,
    specials: Collection[bytes],
    encode_words: Callable[[pa.BinaryArray], pa.ListArray],
) -> pa.ListArray:
    """Encode each text to token ids by applying ``encode_words`` to the batch's distinct words."""
    words = split_words(texts, specials)
    dict_encoded = words.values.dictionary_encode()
    ids = encode_words(dict_encoded.dictionary).take(dict_encoded.indices)
    return pa.ListArray.from_arrays(ids.offsets.take(words.offsets), ids.values)
