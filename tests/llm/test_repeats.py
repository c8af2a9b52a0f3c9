"""Tests for suffix arrays and substring deduplication against brute-force references."""

import hashlib
import random
from collections import Counter
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.llm.queries import repeated_passages
from quayside.llm.repeats import cut_segments, merge_ranges, remove_repeats
from quayside.llm.suffix_array import build_lcp_array, build_suffix_array
from tests.llm import corpus


def brute_force_repeats(texts, length):
    """Yield the byte length, removed spans and remaining bytes of each text."""
    texts = [(text or "").encode() for text in texts]
    counts = Counter(
        hash(t[i : i + length]) for t in texts for i in range(len(t) - length + 1)
    )
    for text in texts:
        removed = np.zeros(len(text) + 1, bool)
        for i in range(len(text) - length + 1):
            if counts[hash(text[i : i + length])] > 1:
                removed[i : i + length] = True
        spans = np.flatnonzero(np.diff(removed, prepend=False)).reshape(-1, 2).tolist()
        remaining = np.frombuffer(text, np.uint8)[~removed[:-1]].tobytes()
        yield len(text), tuple(map(tuple, spans)), remaining


def brute_force_passages(texts, n_words):
    """Yield each text's word spans that are covered by repeated n-grams of ``n_words`` words."""
    texts = [tuple(corpus.WORD_PATTERN.findall(text or "")) for text in texts]
    counts = Counter(
        t[i : i + n_words] for t in texts for i in range(len(t) - n_words + 1)
    )
    for words in texts:
        covered = np.zeros(len(words) + 1, bool)
        for i in range(len(words) - n_words + 1):
            if counts[words[i : i + n_words]] > 1:
                covered[i : i + n_words] = True
        spans = np.flatnonzero(np.diff(covered, prepend=False)).reshape(-1, 2).tolist()
        yield tuple(map(tuple, spans))


def assert_passages_match_brute_force(documents, n_words, **options):
    ids, texts = zip(*documents["doc_id", "text"].collect())
    rows = remove_repeats(documents, passage_words=n_words, **options).collect()
    actual = [(row.doc_id, tuple(map(tuple, row.passages))) for row in rows]
    assert Counter(actual) == Counter(zip(ids, brute_force_passages(texts, n_words)))


def assert_matches_brute_force(documents, length, **options):
    ids, texts = zip(*documents["doc_id", "text"].collect())
    rows = remove_repeats(documents, length, **options).collect()
    actual = [
        (r.doc_id, (r.n_bytes, tuple(map(tuple, r.spans)), bytes(r.kept))) for r in rows
    ]
    assert Counter(actual) == Counter(zip(ids, brute_force_repeats(texts, length)))


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.sampled_from([0, 1, 2, 255]), min_size=1, max_size=80),
    st.integers(1, 90),
)
def test_induced_sort_matches_naive_sort(values, depth):
    data = bytes(values)
    text = np.array(values, np.uint8)
    suffix_array = build_suffix_array(text, depth)
    prefixes = [data[i : i + depth] for i in suffix_array]
    assert sorted(suffix_array) == list(range(len(data))) and prefixes == sorted(
        prefixes
    )
    expected_lcp = [len(commonprefix(pair)) for pair in pairwise(prefixes)]
    assert build_lcp_array(text, suffix_array, depth).tolist() == [0, *expected_lcp]


def test_repeat_must_reach_min_length_within_one_document(spark):
    long, short, split = (
        corpus.generate_prose(n).encode("ascii", "ignore").decode() for n in range(3)
    )
    texts = [
        f"<{long[:400]}>",
        f"[{long[:400]}]",
        f"<{short[:399]}>",
        f"[{short[:399]}]",
    ]
    texts += [split[:500], split[:250], split[250:500]]
    rows = (
        remove_repeats(
            corpus.create_documents_df(spark, corpus.make_document_rows(texts))
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in rows] == ["<>", "[]", *texts[2:]]


@pytest.mark.parametrize("length", [1, 14])
def test_random_small_alphabet_texts_match_brute_force(spark, length):
    rng = random.Random(length)
    texts = ["".join(rng.choices("a\0é", k=rng.randint(0, 150))) for _ in range(40)]
    assert_matches_brute_force(
        corpus.create_documents_df(spark, corpus.make_document_rows([*texts, "z"])),
        length,
    )


def test_repeats_match_brute_force_when_hot_anchors_are_redistributed(spark):
    passages = [corpus.generate_prose(1000, 50), corpus.generate_prose(1001, 100)]
    texts = [
        corpus.generate_prose(n, 40)
        + passages[n % 2]
        + corpus.generate_prose(-n - 99, 40)
        for n in range(60)
    ]
    documents = corpus.create_documents_df(spark, corpus.make_document_rows(texts))
    assert_matches_brute_force(documents, 400, segments_per_anchor=3)


@pytest.mark.parametrize("period", [b"a", b"-=", b"again "])
def test_periodic_text_yields_few_segments_covering_every_window(period):
    data = period * 100_000
    offsets, sizes, *_ = zip(*cut_segments(data, 400, 256))
    assert len(offsets) <= len(data) // 400 and max(sizes) < 3 * 400
    assert np.diff([*offsets, len(data) - 399]).tolist() == [
        size - 399 for size in sizes
    ]


def test_removes_repeats_within_a_single_segment(spark):
    texts = [
        "a" * 400,
        "b" * 401,
        "cd" * 200 + "c",
        "ef" * 201,
        "<" + "ghi" * 900 + ">",
    ]
    rows = (
        remove_repeats(
            corpus.create_documents_df(spark, corpus.make_document_rows(texts))
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in rows] == [texts[0], "", texts[2], "", "<>"]


def test_merges_overlapping_and_adjacent_ranges(spark):
    ranges = [
        (1, 0, 9),
        (1, 2, 4),
        (1, 6, 10),
        (1, 10, 12),
        (1, 13, 15),
        (1, 13, 15),
        (2, 3, 14),
    ]
    merged = merge_ranges(
        spark.createDataFrame(ranges, ["owner", "start", "end"])
    ).collect()
    assert sorted(map(tuple, merged)) == [(1, 0, 12), (1, 13, 15), (2, 3, 14)]


def test_repeat_removal_handles_edge_cases_and_empty_input(odd_documents, no_documents):
    assert_matches_brute_force(odd_documents, 400)
    assert remove_repeats(no_documents).collect() == []


def test_passage_detection_handles_edge_cases_and_empty_input(
    odd_documents, no_documents
):
    assert_passages_match_brute_force(odd_documents, 51)
    assert remove_repeats(no_documents, passage_words=51).collect() == []


def test_passages_match_brute_force_when_hot_anchors_are_redistributed(spark):
    rng = random.Random(0)
    texts = [
        " ".join(rng.choices(["a", "\0", "é"], k=rng.randint(0, 120)))
        for _ in range(40)
    ]
    documents = corpus.create_documents_df(spark, corpus.make_document_rows(texts))
    assert_passages_match_brute_force(documents, 9, segments_per_anchor=3)


def test_job_reports_repeated_passages_below_byte_threshold(spark, tmp_path):
    short, truncated, split = ([f"{letter}{n}" for n in range(51)] for letter in "abc")
    long = corpus.generate_words(0, 90)
    texts = [
        ["<", *short, ">"],
        ["[", *short],
        truncated[:50],
        truncated,
        split,
        split[:25],
        split[25:],
    ]
    texts = [*map(" ".join, texts), " ".join(long), "\r\n".join(long)]
    corpus.create_documents_df(spark, corpus.make_document_rows(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows = repeated_passages(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [row.n_removed for row in rows] == [0] * len(texts)
    assert [row.n_repeated_words for row in rows] == [51, 51, 0, 0, 0, 0, 0, 90, 90]


def test_job_matches_brute_force_on_sample_data(spark, sample_dir, sample_texts):
    passages = brute_force_passages(sample_texts.values(), 51)
    repeated_words = [sum(end - start for start, end in spans) for spans in passages]
    expected = zip(
        sample_texts, brute_force_repeats(sample_texts.values(), 400), repeated_words
    )
    assert sorted(map(tuple, repeated_passages(spark, sample_dir).collect())) == [
        (
            doc_id,
            size,
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
            n_words,
        )
        for doc_id, (size, spans, remaining), n_words in expected
    ]
