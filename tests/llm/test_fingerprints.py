"""Tests for content-defined chunking and containment scores."""

from itertools import pairwise

import pytest

from quayside.llm.fingerprints import (
    find_chunk_boundaries,
    compare_documents,
    compare_texts,
    gear_hashes,
)
from tests.llm import corpus


def reference_chunks(text, normal=64):
    data = (text or "").encode()
    gear = [int(gear_hashes(bytes([b]))[0]) for b in range(256)]
    chunks, start, state = [], 0, 0
    for end, byte in enumerate(data, 1):
        state = (2 * state + gear[byte]) % 2**32
        size = end - start
        divisor = 2 * normal if size <= normal else normal // 2
        if (
            size >= normal // 4
            and state * divisor < 2**32
            or size == 4 * normal
            or end == len(data)
        ):
            chunks.append(data[start:end])
            start = end
    return chunks


def containment_ratio(part, whole):
    part = set(reference_chunks(part))
    whole = set(reference_chunks(whole))
    return (
        sum(map(len, part & whole)) / sum(map(len, part)) if part else float(not whole)
    )


@pytest.mark.parametrize(
    "text", ["", "é", "a" * 1000, corpus.generate_prose(1, 3000)], ids=len
)
@pytest.mark.parametrize("normal", [16, 64, 512])
def test_chunks_match_rolling_hash_reference(text, normal):
    data = text.encode()
    chunks = [
        data[start:end]
        for start, end in pairwise([0, *find_chunk_boundaries(data, normal)])
    ]
    assert chunks == reference_chunks(text, normal)


def test_containment_is_shift_resistant_and_length_weighted(spark):
    text = corpus.generate_prose(1, 2000)
    other = corpus.generate_prose(2, 2000)
    pairs = [
        (text, "x" + text),
        (text, other + text),
        (text + other, text),
        (text, other),
    ]
    pairs += [(None, ""), ("", text), (text, None)]
    rows = compare_texts(
        spark.createDataFrame(pairs, ["text", "other"]), "other"
    ).collect()
    ratios = [row.near_other for row in rows]
    assert ratios == pytest.approx([containment_ratio(*pair) for pair in pairs])
    assert ratios == pytest.approx([1, 1, 0.5, 0, 1, 0, 0], abs=0.04)


def test_edge_cases_preserve_columns_and_match_themselves(odd_documents, no_documents):
    rows = compare_texts(
        odd_documents.withColumn("same", odd_documents.text), "same"
    ).collect()
    assert len(rows) == len(corpus.make_edge_case_rows())
    assert all(
        row.fingerprint == row.same_fingerprint and row.near_same == 1 for row in rows
    )
    assert all(
        bool(row.fingerprint) == bool(row.text) and row.key == "mine" for row in rows
    )
    assert compare_texts(no_documents, "lang").collect() == []


def test_compares_requested_document_pairs(spark, odd_documents):
    pairs = [(2**62, -(2**62)), (1, 9), (None, 1), (1, 404)]
    pairs_df = spark.createDataFrame(pairs, ["part_id", "whole_id"])
    result = compare_documents(odd_documents, pairs_df)
    assert sorted(map(tuple, result.collect())) == [
        (1, 9, 0),
        (1, 9, 0),
        (2**62, -(2**62), 1),
    ]
