"""Byte-level BPE encoding and decoding, with token ids matching the ``tokenizers`` library.

Spark computes word frequencies over the corpus. Frequent words are encoded once and compiled, with
their token ids, into a transducer that the workers memory-map. Other words are encoded on demand,
so the lexicon affects performance but never the output.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, length, size

from quayside.llm.byte_level import (
    Vocabulary,
    encode_by_words,
    flatten_bytes,
    distribute_tokenizer,
    split_words,
)
from quayside.llm.columns import text_bytes
from quayside.llm.merging import merge_words
from quayside.llm.runtime import apply_batch_udf, prepare_workers, distribute_file
from quayside.llm.transducer import Transducer, compile_transducer
from quayside.workspace import materialize, release

MAX_LEXICON_WORDS = 250_000
MAX_LEXICON_WORD_BYTES = 48


@lru_cache(maxsize=1)
def _load_vocabulary(name: str) -> Vocabulary:
    return Vocabulary.read(SparkFiles.get(name))


@dataclass(frozen=True)
class Codec:
    """BPE encoder and decoder that references its tokenizer and lexicon by ``SparkFiles`` name."""

    tokenizer: str
    lexicon: str

    def encode(self, text: Column | str = "text") -> Column:
        """Encode text, including special tokens, to ids. Null or empty text gives an empty list."""
        return apply_batch_udf(self._encode, "array<int>", text_bytes(text))

    def decode(self, ids: Column) -> Column:
        """Decode a list of token ids to text, including special tokens.

        A null list decodes to an empty string, null and unknown ids are skipped, and invalid UTF-8
        is replaced with U+FFFD.
        """
        return apply_batch_udf(self._decode, "string", ids)

    def _encode(self, texts: pa.Array) -> pa.Array:
        return encode_by_words(
            texts, _load_vocabulary(self.tokenizer).specials, self._encode_words
        )

    def _encode_words(self, words: pa.BinaryArray) -> pa.ListArray:
        lexicon_ids = Transducer(SparkFiles.get(self.lexicon)).look_up(words)
        is_miss = lexicon_ids.is_null().to_numpy(zero_copy_only=False)
        fallback_ids = merge_words(
            words.filter(is_miss), _load_vocabulary(self.tokenizer)
        )
        indices = np.where(
            is_miss, len(words) + is_miss.cumsum() - 1, np.arange(len(words))
        )
        return pa.concat_arrays([lexicon_ids, fallback_ids]).take(indices)

    def _decode(self, id_lists: pa.ListArray) -> pa.Array:
        pieces = pa.array([*_load_vocabulary(self.tokenizer).pieces, b""], pa.binary())
        ids = id_lists.flatten().fill_null(-1).to_numpy().clip(
            -1, len(pieces) - 1
        ) % len(pieces)
        data, offsets = flatten_bytes(pieces.take(ids))
        ends = offsets[
            id_lists.value_lengths().fill_null(0).to_numpy().cumsum()
        ].tolist()
        texts = (
            str(data[start:end], "utf-8", "replace")
            for start, end in pairwise([0, *ends])
        )
        return pa.array(texts, pa.string())


def _count_words(documents: DataFrame, tokenizer: str) -> DataFrame:
    def count_batch_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = split_words(
                batch[0], _load_vocabulary(tokenizer).specials
            ).values.value_counts()
            yield pa.record_batch(counts.flatten(), names=["word", "uses"])

    texts = documents.select(text_bytes().alias("text"))
    counts = texts.mapInArrow(count_batch_words, "word binary, uses long")
    return counts.groupBy("word").agg(F.sum("uses").alias("uses"))


def _select_top_words(counts: DataFrame, limit: int) -> DataFrame:
    """Select at most ``limit`` of the most frequent words, dropping all ties at the cutoff."""
    cumulative_count = F.sum("count").over(Window.orderBy(desc("uses")))
    histogram = (
        counts.groupBy("uses").count().withColumn("as_frequent", cumulative_count)
    )
    cutoff = histogram.where(col("as_frequent") > limit).agg(F.max("uses")).first()[0]
    return counts.where(col("uses") > (cutoff or 0))


def fit_codec(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    lexicon_words: int = MAX_LEXICON_WORDS,
) -> Codec:
    """Build a codec that works on any text, precompiling the most frequent words in ``documents``.

    The lexicon holds at most ``lexicon_words`` repeated words of up to ``MAX_LEXICON_WORD_BYTES``
    bytes. This bounds the data collected to the driver and distributed to the executors,
    regardless of corpus size.
    """
    spark = documents.sparkSession
    prepare_workers(spark)
    tokenizer = distribute_tokenizer(spark, tokenizer_path)
    is_candidate = (col("uses") > 1) & (length("word") <= MAX_LEXICON_WORD_BYTES)
    counts = materialize(_count_words(documents, tokenizer).where(is_candidate))
    ids = apply_batch_udf(
        lambda w: merge_words(w, _load_vocabulary(tokenizer)), "array<int>", counts.word
    )
    entries = (
        _select_top_words(counts, lexicon_words)
        .select("word", ids.alias("ids"))
        .toArrow()
    )
    release(counts)
    lexicon = compile_transducer(
        dict(zip(entries["word"].to_pylist(), entries["ids"].to_pylist()))
    )
    return Codec(tokenizer, distribute_file(spark, lexicon, ".lexicon"))


def with_token_ids(documents: DataFrame, codec: Codec) -> DataFrame:
    """Add ``ids`` and ``n_tokens`` to every row, including duplicates. ``doc_id`` is not used."""
    encoded = documents.withColumn("ids", codec.encode())
    return encoded.withColumn("n_tokens", size("ids").cast("long"))
