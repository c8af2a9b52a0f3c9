"""ORC storage for token ids, sorted by ascending ``doc_id``.

``<folder>/tokens`` has one file per shard and one row per document. ORC run-length encodes the
integers in stripes that tasks read independently. Row indexes and Bloom filters on ``doc_id`` let
readers prune stripes and row groups. ``<folder>/manifest`` has one row per shard with its offset in
the token stream; it is written last and marks the store as complete.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    octet_length,
    spark_partition_id,
    xxhash64,
)
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from quayside.llm.byte_level import encode_by_words, flatten_bytes, distribute_tokenizer
from quayside.llm.columns import text_bytes
from quayside.llm.runtime import prepare_workers
from quayside.llm.word_memory import WordCache
from quayside.workspace import get_shuffle_partitions

EOS_TOKEN_ID = 0
SHARD_TEXT_BYTES = 256 << 20
MAX_SHARDS = 1 << 20
STRIPE_BYTES = 32 << 20
ROW_INDEX_STRIDE = 1000

_TOKENS_SCHEMA = "doc_id long, shard int, offset long, n_tokens long, ids array<int>"
_MANIFEST_SCHEMA = "shard int, first_doc_id long, last_doc_id long, n_documents long, n_tokens long, start long"
_WORDS_PER_CALL = 1000


class _TextEncoder:
    """A wrapper around the ``tokenizers`` library with a bounded cache of encoded words."""

    def __init__(self, path: str) -> None:
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # The input is already pre-tokenized, and offsets are not needed.
        self._tokenizer.pre_tokenizer = ByteLevel(
            add_prefix_space=False, use_regex=False
        )
        self._tokenizer.post_processor = None
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        self._specials = [token.content.encode() for token in added_tokens.values()]
        # Except for special tokens, vocabulary entries use one character per byte.
        vocab = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocab.values()) + 1, np.int32)
        self._token_bytes[list(vocab.values())] = list(map(len, vocab))
        self._token_bytes[list(added_tokens)] = list(map(len, self._specials))
        self._memory = WordCache(self._encode_words)

    def _encode_words(self, words: pa.BinaryArray) -> pa.ListArray:
        word_list = words.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        id_list = []
        for start in range(0, len(word_list), _WORDS_PER_CALL):
            (encoding,) = self._tokenizer.encode_batch_fast(
                [word_list[start : start + _WORDS_PER_CALL]],
                is_pretokenized=True,
                add_special_tokens=False,
            )
            id_list += encoding.ids
        ids = np.array(id_list, np.int32)
        offsets = np.searchsorted(
            self._token_bytes[ids].cumsum(), flatten_bytes(words)[1], "right"
        )
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        return encode_by_words(texts, self._specials, self._memory)


@lru_cache(maxsize=1)
def _load_text_encoder(tokenizer: str) -> _TextEncoder:
    return _TextEncoder(SparkFiles.get(tokenizer))


def _encode_shards(
    sorted_documents: DataFrame, tokenizer: str, end_id: int
) -> DataFrame:
    """Encode each partition as a shard, recording each document's token ``offset`` within it."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _load_text_encoder(tokenizer)
        tokens_written = 0
        for batch in batches:
            ids = encoder(batch["text"])
            offsets = ids.offsets.to_numpy()
            ids_with_eos = np.insert(ids.values.to_numpy(), offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            columns = {
                "doc_id": batch["doc_id"],
                "shard": batch["shard"],
                "offset": tokens_written + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": pa.ListArray.from_arrays(offsets.astype(np.int32), ids_with_eos),
            }
            yield pa.record_batch(columns)
            tokens_written += len(ids_with_eos)

    return sorted_documents.withColumn("shard", spark_partition_id()).mapInArrow(
        encode, _TOKENS_SCHEMA
    )


def compute_shard_count(
    documents: DataFrame, text_bytes_each: int = SHARD_TEXT_BYTES
) -> int:
    """Compute the shard count from the total text size, with at least one per shuffle partition."""
    total_bytes = documents.agg(F.sum(octet_length("text"))).first()[0] or 0
    return max(
        math.ceil(total_bytes / text_bytes_each),
        get_shuffle_partitions(documents.sparkSession),
    )


def write_token_store(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str | None = None,
    end_id: int = EOS_TOKEN_ID,
    shards: int | None = None,
    stripe_bytes: int = STRIPE_BYTES,
) -> None:
    """Tokenize each document, append ``end_id``, and write the ids to a new store in ``folder``.

    Null or empty text encodes to just ``end_id``. Null document ids sort first. Rows with duplicate
    ids are all stored, ordered by text hash. Other columns are ignored. At most ``shards`` files
    are written, defaulting to ``compute_shard_count``. The count is capped at ``MAX_SHARDS``,
    beyond which files grow larger. Texts are sorted before encoding to avoid shuffling token ids.
    """
    spark = documents.sparkSession
    prepare_workers(spark)
    sort_keys = ("doc_id", xxhash64("text"))
    sorted_documents = (
        documents.select(col("doc_id").cast("long"), text_bytes().alias("text"))
        .repartitionByRange(
            min(shards or compute_shard_count(documents), MAX_SHARDS), *sort_keys
        )
        .sortWithinPartitions(*sort_keys)
    )
    orc_options = {
        "orc.write.format": "0.12",
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": ROW_INDEX_STRIDE,
        "orc.create.index": True,
        "orc.row.index.stride": ROW_INDEX_STRIDE,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    tokens = _encode_shards(
        sorted_documents, distribute_tokenizer(spark, tokenizer_path), end_id
    )
    tokens.write.options(**orc_options).orc(f"{folder}/tokens", compression="zstd")

    by_shard = _read_tokens(spark, folder).groupBy("shard")
    shard_stats = by_shard.agg(
        F.min("doc_id").alias("first_doc_id"),
        F.max("doc_id").alias("last_doc_id"),
        count("*").alias("n_documents"),
        F.sum("n_tokens").alias("n_tokens"),
    )
    start_offset = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    shard_stats.withColumn("start", start_offset).write.orc(f"{folder}/manifest")


def _read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_TOKENS_SCHEMA).orc(f"{folder}/tokens")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read each shard's ``doc_id`` range, size and ``start`` offset in the token stream."""
    return spark.read.schema(_MANIFEST_SCHEMA).orc(f"{folder}/manifest")


def read_token_store(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` in the token stream, ``n_tokens`` and ``ids``.

    Filters on ``doc_id`` are pushed down to the ORC reader for index and Bloom filter pruning.
    """
    # Safe to broadcast: the manifest has at most MAX_SHARDS rows, projected to 12 bytes each.
    shard_starts = broadcast(read_manifest(spark, folder).select("shard", "start"))
    tokens = _read_tokens(spark, folder).join(shard_starts, "shard")
    return tokens.selectExpr("doc_id", "start + offset AS start", "n_tokens", "ids")
