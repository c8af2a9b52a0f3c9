"""Tests for trigram queries and secret scanning. All credentials in this file are fake."""

import hashlib
import random
import re

import pytest

from quayside.llm import trigrams
from quayside.llm.queries import secret_findings
from quayside.llm.secret_scan import RULES, SecretRule, find_secrets, redact_secrets
from tests.llm import corpus

ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
]
REFERENCE_RULES += [
    ("hex", "[0-9a-f]+", 0, 24),
    *((r.kind, r.pattern, r.group, 1) for r in RULES[3:]),
]
FRAGMENTS = [
    "Token",
    "PASSWD",
    "api_key",
    "apiKey",
    "ſecret",
    "=",
    ": ",
    "'",
    " ",
    "😀",
    "İ",
    "\n",
]
FRAGMENTS += [
    "AKIA",
    "MADEUP00MADEUP00",
    "0123456789ab",
    "abc",
    "=made-up",
    "://me:made-up@",
]


def reference_spans(text, rules=REFERENCE_RULES):
    matches = [
        (match.start(), rule_index, match.end(), kind, match.start(group))
        for rule_index, (kind, pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[group]) >= min_length
    ]
    return [(start, *rest) for start, _, *rest in sorted(matches)]


def matches_query(query, text):
    if isinstance(query, str):
        return query in text.lower()
    return (all if query.needs_all else any)(
        matches_query(term, text) for term in query.terms
    )


@pytest.fixture(scope="module")
def leaky(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 30))) for _ in range(1500)]
    texts += [
        "token:token:made-up",
        "ghp_" + "Z" * 36,
        "é token=made-up " * 20_000,
        None,
    ]
    texts += ["-----BEGIN PRIVATE KEY-----\n" + "MADEUP" * 9, "xoxb-" + "made-up-" * 3]
    texts += ["eyJmade.eyJup." + "Z" * 16]
    return corpus.create_documents_df(spark, corpus.make_document_rows(texts))


def test_trigram_query_has_no_false_negatives():
    rng = random.Random(1)
    atoms = [
        "a",
        "b",
        "C",
        "ab",
        "bca",
        "[ab]",
        "[^a]",
        ".",
        "(?:ab|c)",
        "(?:abc|b+a|)",
        "(?=a)",
    ]
    quantifiers = ["", "", "", "", "?", "+", "*", "{2}", "{2,3}", "{4}"]
    texts = ["".join(rng.choices("abcC", k=14)) for _ in range(300)]
    for _ in range(400):
        pattern = "".join(
            f"(?:{rng.choice(atoms)}){rng.choice(quantifiers)}" for _ in range(4)
        )
        query = trigrams.build_trigram_query(pattern)
        assert all(
            matches_query(query, text) for text in texts if re.search(pattern, text)
        ), pattern


def test_only_patterns_with_mandatory_trigrams_use_the_index():
    assert trigrams.build_trigram_query("AKIA[A-Z0-9]+").trigrams() == {"aki", "kia"}
    query = trigrams.build_trigram_query(ASSIGNMENT_PATTERN)
    assert matches_query(query, "my APIKEY") and not matches_query(
        query, "an api and a key pass"
    )
    for pattern in ("[0-9a-f]{24,}", "abc|d", "(?:abc)*", r"abc\p{L}", "[a[b]c]def"):
        assert trigrams.build_trigram_query(pattern) == trigrams.MATCH_ALL


def test_posting_intersection_returns_exactly_the_matching_documents(leaky):
    query = trigrams.build_trigram_query("(?i)passwd=|AKIAMADE")
    blocks = trigrams.find_candidates(
        trigrams.build_index(leaky), {"hits": query}
    ).collect()
    doc_ids = {
        64 * row.block + bit
        for row in blocks
        for bit in range(64)
        if row.hits >> bit & 1
    }
    assert doc_ids == {
        row.doc_id for row in leaky.collect() if matches_query(query, row.text or "")
    }
    assert 0 < len(doc_ids) < 300


@pytest.mark.parametrize("stored_index", [False, True])
def test_spans_match_full_regex_scan(leaky, stored_index):
    index = trigrams.build_index(leaky) if stored_index else None
    rows = find_secrets(leaky, index=index).collect()
    assert all(list(map(tuple, row.spans)) == reference_spans(row.text) for row in rows)
    assert {span.kind for row in rows for span in row.spans} == {
        rule.kind for rule in RULES
    }


def test_redaction_replaces_contiguous_secrets_with_one_placeholder(leaky):
    redacted = dict(redact_secrets(leaky, placeholder="¤")["doc_id", "text"].collect())
    for doc_id, text in leaky["doc_id", "text"].collect():
        characters = list(text or "")
        for _, end, _, start in reference_spans(text):
            characters[start:end] = "¤" * (end - start)
        assert redacted[doc_id] == (text and re.sub("¤+", "¤", "".join(characters)))


def test_scans_edge_case_rows_independently_without_python_udfs(
    odd_documents, no_documents
):
    result = find_secrets(odd_documents)
    assert (
        result.columns == redact_secrets(odd_documents).columns == odd_documents.columns
    )
    assert [
        row.doc_id for row in result.collect() if row.spans and row.row == "mine"
    ] == [7, 8]
    assert result.count() == len(corpus.make_edge_case_rows())
    assert not re.search(
        "Python|Arrow", result._jdf.queryExecution().executedPlan().toString()
    )
    assert find_secrets(no_documents).collect() == []


def test_full_scan_rules_do_not_require_postings(odd_documents):
    result = find_secrets(odd_documents, [SecretRule("number", r"\d+,\d")]).where(
        "size(spans) > 0"
    )
    assert [row.doc_id for row in result.collect()] == [7]


def test_job_reports_secret_counts_and_spans(spark, sample_dir, sample_texts):
    expected = []
    for doc_id, text in sample_texts.items():
        base_spans, all_spans = (
            ",".join(
                f"{kind}:{start}:{end}"
                for start, end, kind, _ in reference_spans(text, rules)
            )
            for rules in (REFERENCE_RULES[:3], REFERENCE_RULES)
        )
        counts = (base_spans.count(kind) for kind in ("assign", "access", "hex"))
        value_spans = ",".join(
            f"{kind}:{start}:{end}" for _, end, kind, start in reference_spans(text)
        )
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(base_spans.encode()).hexdigest(),
                all_spans,
                value_spans,
            )
        )
    assert sorted(map(tuple, secret_findings(spark, sample_dir).collect())) == expected
