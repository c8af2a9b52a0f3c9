"""Corpus pipeline from raw documents to token ids: filter, deduplicate, redact, mix and encode.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages
except the last preserve the documents schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from quayside.llm.bpe import fit_codec, with_token_ids
from quayside.llm.mixing import plan_mix
from quayside.llm.near_duplicates import drop_near_duplicates
from quayside.llm.quality_rules import drop_low_quality
from quayside.llm.queries import SOURCE_WEIGHTS
from quayside.llm.secret_scan import redact_secrets
from quayside.sources.tables import read_table
from quayside.workspace import materialize, release


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a base quality rule or a rule calibrated on the labels table."""
    return drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (0.8 similarity on five-word shingles)."""
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and recompute ``n_chars``."""
    return redact_secrets(docs).withColumn("n_chars", length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its weight, one row per copy, in shuffled shards."""
    return plan_mix(docs, SOURCE_WEIGHTS).apply(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, replacing ``text`` with ``ids`` and ``n_tokens``."""
    return with_token_ids(docs, fit_codec(docs)).drop("text")


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("secret_scan", redact),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order on the documents table, materializing each stage's output."""
    docs = read_table(spark, sf_dir, "documents")
    to_release = []
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
        release(*to_release)
        to_release = [docs]
    return docs
