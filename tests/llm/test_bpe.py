"""Tests for word splitting, the transducer and the BPE codec against the tokenizers library."""

import hashlib
import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from quayside.llm.bpe import fit_codec, with_token_ids
from quayside.llm.byte_level import DEFAULT_TOKENIZER, Vocabulary, split_words
from quayside.llm.merging import merge_word, merge_words
from quayside.llm.queries import token_round_trip
from quayside.llm.transducer import Transducer, compile_transducer
from tests.llm import corpus

FRAGMENTS = [
    *"ast1!' \n\t\x1c\x85\u00a0\u2003é漢😀²",
    "'ll",
    "'re",
    "  ",
    "<|endoftext|>",
    "<|end",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=12).map(
    "".join
)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.read(os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(texts=st.lists(TEXTS, max_size=5))
def test_bpe_merges_match_library_token_ids(vocabulary, library_tokenizer, texts):
    batch = pa.array(["skipped", *texts], pa.string())[1:]
    for text, words in zip(
        texts, split_words(batch, vocabulary.specials).to_pylist(), strict=True
    ):
        expected = library_tokenizer.encode(text, add_special_tokens=False)
        assert [
            id_ for word in words for id_ in merge_word(word, vocabulary)
        ] == expected.ids
        vectorized_ids = merge_words(pa.array(words, pa.binary()), vocabulary)
        assert vectorized_ids.flatten().to_pylist() == expected.ids
        assert len(words) == len(set(expected.word_ids))


def compiled(tmp_path, lexicon):
    path = tmp_path / "lexicon"
    path.write_bytes(compile_transducer(lexicon))
    return Transducer(str(path))


def test_transducer_matches_only_lexicon_words(tmp_path, vocabulary):
    words = sorted(
        {word.encode() for word in corpus.generate_words(1, 3000)}
        | {b"\x00", b"\xff\xff"}
    )
    lexicon = {word: merge_word(word, vocabulary) for word in words[::2]}
    actual = compiled(tmp_path, lexicon).look_up(pa.array([b"", *words], pa.binary()))
    assert actual.to_pylist() == [None, *map(lexicon.get, words)]


def test_transducer_shares_suffixes(tmp_path):
    stems = {b"walk": 1, b"talk": 2}
    suffixes = {b"": [], b"ed": [8], b"ing": [9]}
    lexicon = {
        s + e: [id_, *ids] for s, id_ in stems.items() for e, ids in suffixes.items()
    }
    # The start state, one state after each of w/t, a, l, k, e, i, n and d/g, and the final state.
    assert compiled(tmp_path, lexicon).n_states == 10


def test_empty_transducer_returns_null(tmp_path):
    assert compiled(tmp_path, {}).look_up(pa.array([b"a"])).to_pylist() == [None]


@pytest.mark.parametrize("lexicon_words", [0, 50, 100_000])
def test_edge_cases_round_trip_with_any_lexicon(
    odd_documents, library_tokenizer, lexicon_words
):
    codec = fit_codec(odd_documents, lexicon_words=lexicon_words)
    encoded = with_token_ids(odd_documents, codec)
    rows = encoded.withColumn("decoded", codec.decode(col("ids"))).collect()
    assert len(rows) == len(corpus.make_edge_case_rows())
    for row in rows:
        assert (
            row.ids
            == library_tokenizer.encode(row.text or "", add_special_tokens=False).ids
        )
        assert (row.n_tokens, row.decoded, row.key) == (
            len(row.ids),
            row.text or "",
            "mine",
        )


def test_decoding_arbitrary_ids_matches_library(spark, no_documents, library_tokenizer):
    codec = fit_codec(no_documents)
    assert with_token_ids(no_documents, codec).collect() == []
    id_lists = [
        [],
        [50256, 60000],
        *np.random.default_rng(0).integers(0, 300, (50, 9)).tolist(),
    ]
    df = spark.createDataFrame(
        [(ids,) for ids in [*id_lists, None, [None, -4]]], "ids array<int>"
    )
    decoded = [row[0] for row in df.select(codec.decode(col("ids"))).collect()]
    assert decoded == [
        *library_tokenizer.decode_batch(id_lists, skip_special_tokens=False),
        "",
        "",
    ]


def test_rejects_non_byte_level_tokenizer(no_documents):
    with pytest.raises(ValueError, match="byte-level"):
        fit_codec(
            no_documents, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def test_job_hashes_ids_and_decoded_texts(
    spark, sample_dir, sample_texts, library_tokenizer
):
    expected = []
    for doc_id, text in sample_texts.items():
        ids = np.array(
            library_tokenizer.encode(text, add_special_tokens=False).ids, "<u4"
        )
        digests = (hashlib.sha256(data).hexdigest() for data in (ids, text.encode()))
        expected.append((doc_id, len(ids), *digests))
    assert sorted(map(tuple, token_round_trip(spark, sample_dir).collect())) == expected
