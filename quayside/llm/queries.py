"""Jobs that run one corpus operator over a data directory and report per-row results.

The jobs return counts and digests for comparing runs. The underlying operators return the texts,
spans and IDs.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Callable, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from quayside.llm.bpe import MAX_LEXICON_WORDS, fit_codec, with_token_ids
from quayside.llm.mixing import plan_mix
from quayside.llm.near_duplicates import find_near_duplicates
from quayside.llm.quality_rules import RiskPolicy, evaluate_quality
from quayside.llm.repeats import PASSAGE_WORDS, REPEAT_BYTES, remove_repeats
from quayside.llm.rule_ensemble import MAX_TRAINING_ROWS, fit_rule_ensemble
from quayside.llm.runtime import apply_batch_udf
from quayside.llm.secret_scan import BASE_RULES, find_secrets
from quayside.llm.shingles import SimilarityConfig
from quayside.llm.text_statistics import compute_document_counts
from quayside.llm.token_store import read_token_store, write_token_store
from quayside.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    filter_urls,
    create_rule_table,
)
from quayside.sources.tables import read_table
from quayside.workspace import materialize, resolve_output_folder

SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def _hash_token_ids(
    hash_fn: Callable[[np.ndarray], object], result_type: str
) -> Column:
    """Hash each row's ``ids`` as little-endian unsigned 32-bit integers."""

    def hash_batch(batch: pa.ListArray) -> pa.Array:
        ids = batch.values.to_numpy().astype("<u4")
        return pa.array(
            [
                hash_fn(ids[start:end])
                for start, end in pairwise(batch.offsets.to_pylist())
            ]
        )

    return apply_batch_udf(hash_batch, result_type, col("ids"))


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer: str | None = None,
) -> DataFrame:
    """Write all token IDs to ORC and read back each document's offset, length and checksum."""
    output_dir = resolve_output_folder(spark, output)
    write_token_store(read_table(spark, data_dir, "documents"), output_dir, tokenizer)
    checksum = _hash_token_ids(zlib.crc32, "long").alias("ids_crc32")
    return read_token_store(spark, output_dir).select(
        "doc_id", "start", "n_tokens", checksum
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the credentials in every document and list their spans as ``kind:start:end``.

    ``spans`` covers the full matches, and ``secret_spans`` only the secret within each match.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column, start_field: str = "start") -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s[start_field], s["end"])
        )
        return array_join(formatted, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(
        read_table(spark, data_dir, "documents")["doc_id", "text"]
    ).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        format_spans(col("spans"), "secret_start").alias("secret_spans"),
    )


def token_round_trip(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str | None = None,
    lexicon_words: int = MAX_LEXICON_WORDS,
) -> DataFrame:
    """Encode every document with byte-level BPE, decode it again, and hash both results."""
    documents = read_table(spark, data_dir, "documents")
    codec = fit_codec(documents, tokenizer, lexicon_words)
    return with_token_ids(documents, codec).select(
        "doc_id",
        "n_tokens",
        _hash_token_ids(lambda ids: hashlib.sha256(ids).hexdigest(), "string").alias(
            "ids_sha256"
        ),
        sha2(codec.decode(col("ids")), 256).alias("decoded_sha256"),
    )


def repeated_passages(
    spark: SparkSession,
    data_dir: str,
    length: int = REPEAT_BYTES,
    passage_words: int = PASSAGE_WORDS,
) -> DataFrame:
    """Remove long repeated substrings and report how much is removed from each document.

    ``n_repeated_words`` counts the words in repeated passages of at least ``passage_words`` words,
    whether or not those passages have enough matching bytes to be removed.
    """
    documents = read_table(spark, data_dir, "documents")
    n_repeated_words = aggregate(
        "passages", lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return remove_repeats(documents, length, passage_words=passage_words).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - F.length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        n_repeated_words.alias("n_repeated_words"),
    )


def quality_scores(
    spark: SparkSession, data_dir: str, training_rows: int = MAX_TRAINING_ROWS
) -> DataFrame:
    """Score every document with rules trained on the labels, holding out a third of the IDs."""
    held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    doc_counts = materialize(
        compute_document_counts(read_table(spark, data_dir, "documents"))
    )
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    score = fit_rule_ensemble(doc_counts, labels, training_rows=training_rows).score(
        col("counts")
    )
    return doc_counts.select(
        "doc_id", coalesce(held_out, lit(False)).alias("held_out"), score.alias("score")
    ).withColumn("predicted", (col("score") >= 0.5).cast("int"))


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, threshold: float = 0.85
) -> DataFrame:
    """Group near-duplicate documents and mark the first of each group as kept."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), SimilarityConfig(threshold)
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, rules: Sequence[UrlRule] = URL_RULES
) -> DataFrame:
    """Allow or block every page by matching rules against its URL and its aliases' URLs."""
    return filter_urls(
        read_table(spark, data_dir, "pages"), create_rule_table(spark, rules)
    ).drop("url")


def quality_verdicts(
    spark: SparkSession,
    data_dir: str,
    false_rejection: float = RiskPolicy.false_rejection,
) -> DataFrame:
    """Keep or reject every document using rules with a bounded false rejection rate per language."""
    documents, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    count_fields = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluate_quality(
        documents, labels, RiskPolicy(false_rejection=false_rejection)
    ).select(
        "doc_id",
        *(f"counts.{name}" for name in count_fields),
        "base_failed",
        "kept",
        array_join("broken_rules", ",").alias("broken_rules"),
        "risk_bound",
    )


def source_mix(
    spark: SparkSession,
    data_dir: str,
    weights: Sequence[float] = SOURCE_WEIGHTS,
    seed: int = 0,
) -> DataFrame:
    """Mix the sources to their target weights and report the words sampled from each document."""
    return plan_mix(
        read_table(spark, data_dir, "documents"), weights, seed=seed
    ).report()
