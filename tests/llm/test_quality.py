"""Tests for text statistics, risk-controlled quality rules and the rule ensemble."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import avg, col

from quayside.llm.quality_rules import (
    RiskPolicy,
    binomial_upper_bound,
    drop_low_quality,
    evaluate_quality,
)
from quayside.llm.queries import quality_scores, quality_verdicts
from quayside.llm.rule_ensemble import (
    FEATURES,
    fit_rule_ensemble,
    parse_tree_paths,
    with_scores,
)
from quayside.llm.text_statistics import compute_document_counts, count_text
from quayside.sources.tables import read_table
from tests.llm import corpus

LABELS_SCHEMA = "doc_id long, quality int"


def reference_counts(text):
    words = corpus.WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if corpus.WORD_PATTERN.search(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = {
        i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(8)
    }
    symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        sum(map(len, words)),
        symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


@pytest.fixture(scope="module")
def graded(spark):
    """Clean and corrupted documents with labels for a common, a null and a rare language."""
    languages = ["en"] * 400 + [None] * 400 + ["eo"] * 20
    rows = [
        (
            n,
            corpus.generate_prose(n) if n % 5 else corpus.generate_corrupted_text(n),
            language,
            "web",
            1,
        )
        for n, language in enumerate(languages)
    ]
    labels = [(n, int(n % 5 > 0)) for n in range(len(rows)) if n % 4]
    labels += [(None, 0), (1, None), (2, 1), (3, 0), (10**6, 1)]
    return corpus.create_documents_df(spark, rows), spark.createDataFrame(
        labels, LABELS_SCHEMA
    )


def test_text_counts_match_reference():
    rng = random.Random(0)
    fragments = ["a ", "a ", "a ", "b\n", "é|\r\n", "\x1c", " ", " \n", "😀"]
    for text in ("".join(rng.choices(fragments, k=size)) for size in range(300)):
        c = count_text(text.encode())
        actual = c.n_words, c.word_chars, c.n_symbols, c.n_dup_lines, c.n_repeat_words
        assert actual == reference_counts(text)


@pytest.mark.parametrize("events, trials", [(0, 59), (3, 200), (40, 50)])
def test_upper_bound_inverts_binomial_tail(events, trials):
    rate = binomial_upper_bound(events, trials, 0.05)
    terms = (
        math.comb(trials, k) * rate**k * (1 - rate) ** (trials - k)
        for k in range(events + 1)
    )
    assert sum(terms) == pytest.approx(0.05)
    assert binomial_upper_bound(trials, trials, 0.05) == 1


def test_only_certified_strata_reject_low_quality_documents(graded):
    rows = evaluate_quality(*graded).collect()
    assert {row.doc_id for row in rows if not row.kept} == set(range(0, 800, 5))
    assert all(
        row.risk_bound <= 0.05 if row.doc_id < 800 else not row.risk_bound
        for row in rows
    )


def test_thresholds_relax_per_stratum_to_limit_false_rejections(spark):
    def generate_symbol_text(seed, symbol_ratio):
        return " ".join(
            w + "#" * round(len(w) * symbol_ratio)
            for w in corpus.generate_words(seed, 40)
        )

    rows = [
        (n, generate_symbol_text(n, 0.6 * (n % 2)), "en", "web", 1) for n in range(3000)
    ]
    rows += [
        (n, generate_symbol_text(n, n % 10 / 10), "code", "web", 1)
        for n in range(3000, 3200)
    ]
    labels = spark.createDataFrame(
        [(n, int(n >= 3000 or n % 2 == 0)) for n, *_ in rows], LABELS_SCHEMA
    )
    policy = RiskPolicy(rules=("symbol_share",), good_weight=1.0)
    rejected = (
        evaluate_quality(corpus.create_documents_df(spark, rows), labels, policy)
        .where("NOT kept")
        .collect()
    )
    assert {row.doc_id for row in rejected if row.doc_id < 3000} == set(
        range(1, 3000, 2)
    )
    assert sum(row.doc_id >= 3000 for row in rejected) <= 200 * policy.false_rejection


def test_only_base_rules_apply_without_labels(spark, odd_documents, no_documents):
    empty_labels = spark.createDataFrame([], LABELS_SCHEMA)
    filtered = drop_low_quality(odd_documents, empty_labels)
    assert filtered.columns == odd_documents.columns
    expected = [1, 5, 9, 9, 10, 10, None, None, -(2**62), 2**62]
    assert Counter(row.doc_id for row in filtered.collect()) == Counter(expected)
    assert evaluate_quality(no_documents, empty_labels).collect() == []


def test_rules_job_has_exact_counts_and_low_error_rates(spark, large_sample_dir):
    documents, labels = (
        read_table(spark, large_sample_dir, t) for t in ("documents", "labels")
    )
    verdicts = quality_verdicts(spark, large_sample_dir)
    rows = verdicts.join(labels, "doc_id").join(documents, "doc_id").collect()
    for row in rows[:500]:
        counts = reference_counts(row.text)
        assert row[1:7] == (*counts, counts[0] < 20 or 100 * counts[4] > 30 * counts[0])
    confusion_matrix = Counter(
        (row.quality, row.kept) for row in rows if not row.base_failed
    )
    assert confusion_matrix[1, False] < 0.005 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] < 0.05 * confusion_matrix[0, False]
    assert not any(row.kept for row in rows if row.base_failed)


def test_parses_tree_paths_without_redundant_conditions():
    tree = [
        "  If (feature 0 <= 9.0)",
        "   If (feature 0 <= 1.0E-4)",
        "    Predict: 0.0",
        "   Else (feature 0 > 1.0E-4)",
        "    Predict: 1.0",
        "  Else (feature 0 > 9.0)",
    ]
    feature = FEATURES[0]
    assert list(parse_tree_paths("\n".join(tree))) == [
        ((feature, False, 9.0),),
        ((feature, False, 1e-4),),
        ((feature, False, 9.0), (feature, True, 1e-4)),
        ((feature, True, 9.0),),
    ]


def test_sparse_ensemble_classifies_unlabelled_documents(graded, odd_documents):
    documents, labels = graded
    ensemble = fit_rule_ensemble(
        compute_document_counts(documents), labels, training_rows=300
    )
    assert 0 < len(ensemble.weights) < 60 and " if " in str(ensemble)
    rows = with_scores(documents, ensemble).collect()
    assert all((row.score >= 0.5) == (row.doc_id % 5 > 0) for row in rows)

    edge_case_rows = with_scores(odd_documents, ensemble).collect()
    assert all(0 <= row.score <= 1 and row.counts == "mine" for row in edge_case_rows)
    assert len({row.score for row in edge_case_rows if not row.text}) == 1


@pytest.mark.parametrize("labels, score", [([], 0.5), ([(1, 1), (5, 1)], 0.75)])
def test_score_is_constant_when_a_class_is_missing(spark, odd_documents, labels, score):
    labels = spark.createDataFrame(labels, LABELS_SCHEMA)
    scored = with_scores(
        odd_documents, fit_rule_ensemble(compute_document_counts(odd_documents), labels)
    )
    assert all(row.score == pytest.approx(score) for row in scored.collect())


def test_scoring_job_is_accurate_on_held_out_documents(spark, large_sample_dir):
    scores = quality_scores(spark, large_sample_dir)
    labels = read_table(spark, large_sample_dir, "labels")
    held_out = scores.where("held_out").join(labels, "doc_id")
    is_correct = (col("predicted") == col("quality")).cast("int")
    recalls = [
        recall
        for _, recall in held_out.groupBy("quality").agg(avg(is_correct)).collect()
    ]
    assert len(recalls) == 2 and min(recalls) > 0.97
