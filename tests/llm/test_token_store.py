"""Tests for the ORC token store."""

import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
from pyarrow import orc
from pyspark.sql.functions import col, spark_partition_id

from quayside.llm.queries import stored_tokens
from quayside.llm.token_store import (
    ROW_INDEX_STRIDE,
    read_manifest,
    read_token_store,
    compute_shard_count,
    write_token_store,
)
from quayside.workspace import get_shuffle_partitions
from tests.llm import corpus


def test_stored_tokens_match_library_encoding(
    spark, sample_dir, sample_texts, library_tokenizer
):
    expected, start = [], 0
    for doc_id, text in sample_texts.items():
        ids = [*library_tokenizer.encode(text, add_special_tokens=False).ids, 0]
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4"))))
        start += len(ids)
    assert sorted(map(tuple, stored_tokens(spark, sample_dir).collect())) == expected


def test_edge_cases_form_contiguous_stream_ordered_by_doc_id(
    spark, odd_documents, library_tokenizer, output
):
    write_token_store(odd_documents, output, end_id=7)
    rows = read_token_store(spark, output).orderBy("start").collect()
    assert [row.start for row in rows] == [
        0,
        *accumulate(len(row.ids) for row in rows[:-1]),
    ]
    non_null_ids = sorted(
        row[0] for row in corpus.make_edge_case_rows() if row[0] is not None
    )
    assert [row.doc_id for row in rows] == [None, None, *non_null_ids]
    assert Counter((row.doc_id, *row.ids) for row in rows) == Counter(
        (doc_id, *library_tokenizer.encode(text or "", add_special_tokens=False).ids, 7)
        for doc_id, text, *_ in corpus.make_edge_case_rows()
    )


def test_empty_input_writes_empty_store(spark, no_documents, output):
    write_token_store(no_documents, output)
    assert (
        read_token_store(spark, output).collect()
        == read_manifest(spark, output).collect()
        == []
    )


def test_shard_count_scales_with_text_size(spark, no_documents):
    documents = corpus.create_documents_df(
        spark, corpus.make_document_rows([None, *["é" * 50] * 90])
    )
    assert compute_shard_count(documents, text_bytes_each=200) == 45
    assert (
        compute_shard_count(documents)
        == compute_shard_count(no_documents)
        == get_shuffle_partitions(spark)
    )


def test_single_file_stripes_are_read_by_multiple_tasks(spark, output):
    documents = spark.range(20_000).selectExpr(
        "id AS doc_id", "md5(string(id)) AS text"
    )
    write_token_store(documents, output, shards=1, stripe_bytes=1 << 16)
    read_session = spark.newSession()
    read_session.conf.set("spark.sql.files.maxPartitionBytes", 1 << 16)
    rows = (
        read_token_store(read_session, output)
        .select("doc_id", spark_partition_id())
        .collect()
    )
    assert sorted(doc_id for doc_id, _ in rows) == list(range(20_000))
    assert len({partition_id for _, partition_id in rows}) > 2


def count_scanned_rows(df):
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def test_lookups_skip_stripes_and_row_groups(spark, output):
    documents = spark.range(20_000).selectExpr(
        "id * 2 AS doc_id", "md5(string(id)) AS text"
    )
    write_token_store(documents, output, shards=1, stripe_bytes=1 << 16)
    (file,) = Path(output, "tokens").glob("*.orc")
    assert orc.ORCFile(file).nstripes > 2

    tokens = spark.read.orc(f"{output}/tokens")
    assert count_scanned_rows(tokens.where("doc_id = 12346")) <= ROW_INDEX_STRIDE
    # This odd ID is within a row group's min/max range, so only the Bloom filter can rule it out.
    assert count_scanned_rows(tokens.where("doc_id = 12347")) == 0
    result = read_token_store(spark, output).where(col("doc_id") == 12346)
    assert (
        "EqualTo(doc_id,12346)"
        in result._jdf.queryExecution().executedPlan().toString()
    )
    assert result.count() == 1
