"""Tests for min-max hash signatures and near-duplicate grouping against all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from quayside.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from quayside.llm.queries import near_duplicate_groups
from quayside.llm.shingles import SimilarityConfig
from tests.llm import corpus


def brute_force_duplicates(texts, threshold_pct):
    """Return the expected rows using all-pairs Jaccard similarity, with IDs starting at 0."""
    shingle_sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - 4, 1)) if words else []
        shingle_sets.append({b" ".join(words[i : i + 5]) for i in starts})
    groups = list(range(len(shingle_sets)))
    for (a, first), (b, second) in combinations(enumerate(shingle_sets), 2):
        overlap = len(first & second)
        if overlap and 100 * overlap >= threshold_pct * (
            len(first) + len(second) - overlap
        ):
            low, high = sorted((groups[a], groups[b]))
            groups = [low if group == high else group for group in groups]
    return [
        (n, len(shingle_sets[n]), group, group == n) for n, group in enumerate(groups)
    ]


def collect_near_duplicates(spark, texts, threshold, **options):
    documents = corpus.create_documents_df(spark, corpus.make_document_rows(texts))
    rows = find_near_duplicates(
        documents, SimilarityConfig(threshold), **options
    ).collect()
    return sorted(map(tuple, rows))


def test_signature_agreement_estimates_jaccard_similarity():
    config = SimilarityConfig()
    rng = np.random.default_rng(0)
    agreement = []
    for _ in range(400):
        shingles = rng.integers(-(2**63), 2**63, 3000)
        first, second = map(config.signature, (shingles[:2700], shingles[300:]))
        agreement.append(first == second)
    min_matches, max_matches = np.hsplit(np.array(agreement), 2)
    assert (min_matches.mean(), max_matches.mean()) == pytest.approx(
        (0.8, 0.8), abs=0.01
    )
    bands = np.array(agreement).reshape(400, -1, config.band_values).all(axis=2)
    assert bands.mean() == pytest.approx(0.8**5, abs=0.02) and bands.any(axis=1).all()


def test_threshold_is_inclusive_and_short_texts_form_one_shingle(spark):
    words = [f"w{n}" for n in range(24)]
    texts = [
        " ".join(words),
        " ".join(words[:21]),
        " ".join(words[4:]),
        "A b",
        "a\tB ",
        "b a",
    ]
    texts += ["É", "é", "", "", None, " "]
    rows = collect_near_duplicates(spark, texts, 0.85)
    assert rows == brute_force_duplicates(texts, 85)
    assert [row[2] for row in rows] == [0, 0, 2, 3, 3, 5, 6, 7, 8, 9, 10, 11]


@pytest.mark.parametrize("block_bytes", [12_000, 2 << 20])
def test_large_clusters_chains_and_boilerplate_match_brute_force(spark, block_bytes):
    original = corpus.generate_prose(0, 200)
    licence = corpus.generate_prose(1, 150)
    chain = [corpus.generate_prose(2, 200)]
    for step in range(60):
        chain.append(corpus.replace_random_words(chain[-1], step, 3))
    texts = [
        corpus.replace_random_words(original, 100 + n, 1 + n % 6) for n in range(150)
    ]
    texts += [
        licence + corpus.generate_prose(500 + n % 50, 10 + n % 50) for n in range(80)
    ] + chain
    random.Random(0).shuffle(texts)
    assert collect_near_duplicates(
        spark, texts, 0.8, block_bytes=block_bytes
    ) == brute_force_duplicates(texts, 80)


def test_edge_cases_deduplicate_to_one_row_per_group(odd_documents, no_documents):
    deduplicated = drop_near_duplicates(odd_documents)
    assert deduplicated.columns == odd_documents.columns
    id_counts = Counter(
        row.doc_id for row in deduplicated.collect() if row.key == "mine"
    )
    assert id_counts == Counter([*range(1, 11), 10, None, -(2**62)])
    assert find_near_duplicates(no_documents).collect() == []


def test_job_matches_brute_force_on_sample_data(spark, sample_dir, sample_texts):
    rows = near_duplicate_groups(spark, sample_dir).collect()
    assert sorted(map(tuple, rows)) == brute_force_duplicates(sample_texts.values(), 85)
