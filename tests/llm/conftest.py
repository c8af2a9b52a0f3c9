"""Shared fixtures for the corpus tests."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from quayside.llm.byte_level import DEFAULT_TOKENIZER
from tests.llm import corpus


@pytest.fixture(scope="session")
def odd_documents(spark, tmp_path_factory):
    """Return edge-case documents with extra columns whose names collide with operator columns."""
    path = str(tmp_path_factory.mktemp("corpus") / "documents.parquet")
    extra_cols = dict.fromkeys(corpus.CONFLICTING_COLUMNS, lit("mine"))
    corpus.create_documents_df(spark, corpus.make_edge_case_rows()).withColumns(
        extra_cols
    ).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_documents(spark):
    return corpus.create_documents_df(spark, [])


@pytest.fixture(scope="session")
def sample_texts(sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    return dict(sorted(zip(table["doc_id"].to_pylist(), table["text"].to_pylist())))


@pytest.fixture(scope="session")
def library_tokenizer():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
