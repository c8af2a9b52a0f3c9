"""Document-level text counts and derived ratios for detecting low-quality text.

Words are delimited by ASCII whitespace, and lines by line feeds.
"""

from __future__ import annotations

import operator
import string
from collections import Counter
from itertools import islice
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import greatest, lit

from quayside.llm.columns import text_bytes
from quayside.llm.runtime import apply_row_udf

REPEAT_WINDOW = 8
SYMBOLS = "#*$%&|<>"

_SHORT_WORD_BYTES = 3
_WORD_CHARACTER_STARTS = [
    b for b in range(256) if b >> 6 != 2 and not bytes([b]).isspace()
]
_BYTE_CLASSES = np.array(
    [
        np.isin(np.arange(256), list(byte_values))
        for byte_values in (
            _WORD_CHARACTER_STARTS,
            SYMBOLS.encode(),
            string.ascii_uppercase.encode(),
            string.digits.encode(),
            b"!?",
            b".",
        )
    ],
    np.int64,
)


class TextCounts(NamedTuple):
    """Character, word and line counts for a text. All are zero for null or empty text."""

    word_chars: int
    """Number of code points in all words."""
    n_symbols: int
    n_capitals: int
    n_digits: int
    n_exclamations: int
    n_full_stops: int
    n_words: int
    n_short_words: int
    n_distinct_words: int
    n_echoes: int
    """Number of words identical to the preceding word."""
    n_repeat_words: int
    """Number of words covered by duplicate n-grams of ``REPEAT_WINDOW`` words."""
    n_lines: int
    """Number of non-blank lines."""
    n_dup_lines: int
    """Number of non-blank lines that duplicate an earlier line."""


def _count_words_in_repeats(words: list[bytes]) -> int:
    ngrams = zip(*(islice(words, offset, None) for offset in range(REPEAT_WINDOW)))
    hashes = np.fromiter(map(hash, ngrams), np.int64)
    sorted_hashes = np.sort(hashes)
    duplicate_hashes = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    if not duplicate_hashes.size:
        return 0
    candidate_starts = np.flatnonzero(np.isin(hashes, duplicate_hashes))
    candidate_ngrams = [
        b" ".join(words[i : i + REPEAT_WINDOW]) for i in candidate_starts.tolist()
    ]
    ngram_counts = Counter(candidate_ngrams)
    repeat_starts = candidate_starts[
        [ngram_counts[ngram] > 1 for ngram in candidate_ngrams]
    ]
    return int(np.diff(repeat_starts, append=len(words)).clip(max=REPEAT_WINDOW).sum())


def count_text(data: bytes) -> TextCounts:
    """Compute the counts for a single UTF-8 encoded text."""
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    word_lengths = np.fromiter(map(len, words), np.int32, len(words))
    return TextCounts(
        *(
            _BYTE_CLASSES @ np.bincount(np.frombuffer(data, np.uint8), minlength=256)
        ).tolist(),
        n_words=len(words),
        n_short_words=int(np.count_nonzero(word_lengths <= _SHORT_WORD_BYTES)),
        n_distinct_words=len(set(words)),
        n_echoes=sum(map(operator.eq, words, words[1:])),
        n_repeat_words=_count_words_in_repeats(words),
        n_lines=len(lines),
        n_dup_lines=len(lines) - len(set(lines)),
    )


def text_counts(text: Column | str = "text") -> Column:
    """Return the ``TextCounts`` of a text column as a struct column."""
    fields = ", ".join(f"{name}: long" for name in TextCounts._fields)
    return apply_row_udf(count_text, f"struct<{fields}>", text_bytes(text))


def compute_document_counts(documents: DataFrame, **extra_columns: Column) -> DataFrame:
    """Return ``doc_id``, the ``extra_columns`` and a ``counts`` struct for each document."""
    aliased_columns = (column.alias(name) for name, column in extra_columns.items())
    return documents.select("doc_id", *aliased_columns, text_counts().alias("counts"))


# Maps each ratio name to its (numerator, denominator) count fields.
SHARES = {
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "exclamation_share": ("n_exclamations", "word_chars"),
    "full_stop_share": ("n_full_stops", "word_chars"),
    "word_start_share": ("n_words", "word_chars"),
    "short_word_share": ("n_short_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "echo_share": ("n_echoes", "n_words"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "line_start_share": ("n_lines", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
}


def statistic(counts: Column, name: str) -> Column:
    """Return the named count or ``SHARES`` ratio. Ratios are in [0, 1] and 0 for empty text."""
    if name not in SHARES:
        return counts[name].cast("double")
    numerator, denominator = SHARES[name]
    return counts[numerator] / greatest(counts[denominator], lit(1))
