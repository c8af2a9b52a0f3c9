"""Detect and redact credentials using only Spark SQL functions.

Each rule's pattern is compiled to a trigram query, and the regex runs only on the candidate
documents returned by the index. A rule with no required trigrams runs on every document.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    concat,
    floor,
    greatest,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from quayside.llm import trigrams
from quayside.llm.columns import (
    bind,
    pack_rows,
    prefix_scan,
    unpack_rows,
    sanitise_text,
)
from quayside.workspace import materialize

PLACEHOLDER = "[SECRET]"

_PIECE_CHARS = 512
_SPANS_SCHEMA = (
    "array<struct<start: long, rule: int, end: long, kind: string, secret_start: long>>"
)


@dataclass(frozen=True)
class SecretRule:
    """A secret detection rule, defined by a Java regex that must not match the empty string.

    Capture group ``group`` holds the secret and must extend to the end of the match. Matches are
    found left to right without overlap; secrets shorter than ``min_length`` are then dropped.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Values assigned to credential-like names, cloud access key IDs and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# Credentials identified by their published format.
FORMAT_RULES = (
    SecretRule(
        "private_key", r"BEGIN [A-Z ]{0,20}PRIVATE KEY-----([A-Za-z0-9+/=\s]{32,})", 1
    ),
    SecretRule("github_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"xox[a-z]-[A-Za-z0-9-]{20,}"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]++\.eyJ[\w-]++\.[\w-]{16,}"),
    SecretRule("url_password", r"://[^\s:/@]++:([^\s/@]++)(?=@)", 1),
)

RULES = BASE_RULES + FORMAT_RULES


def _find_rule_spans(text: Column, rule: SecretRule, rule_index: int) -> Column:
    """Return a rule's match spans, computing offsets as a prefix sum of gap and match lengths."""
    pattern = lit(rule.pattern)
    matches = arrays_zip(
        split(text, rule.pattern).alias("gap"),
        regexp_extract_all(text, pattern, 0).alias("match"),
        regexp_extract_all(text, pattern, rule.group).alias("secret"),
    )

    def build_span(entry: Column, end: Column) -> Column:
        start = end - F.length(entry["match"])
        length = F.length(entry["secret"])
        span = struct(start, lit(rule_index), end, lit(rule.kind), end - length)
        return when(length >= rule.min_length, span)

    def build_spans(matches: Column) -> Column:
        lengths = transform(
            matches, lambda entry: F.length(entry["gap"]) + F.length(entry["match"])
        )
        return array_compact(
            zip_with(matches, prefix_scan(lengths, operator.add), build_span)
        )

    return bind(matches, build_spans).cast(_SPANS_SCHEMA)


def _scan_documents(
    documents: DataFrame, rules: Sequence[SecretRule], index: DataFrame | None
) -> DataFrame:
    """Return each document packed into a ``row`` struct, along with its match ``spans``."""
    queries = {
        f"rule_{n}": trigrams.build_trigram_query(rule.pattern)
        for n, rule in enumerate(rules)
    }
    queries = {
        name: query for name, query in queries.items() if query != trigrams.MATCH_ALL
    }
    if index is None:
        query_trigrams = set().union(*(query.trigrams() for query in queries.values()))
        index = trigrams.build_index(documents, query_trigrams)
    # Materialize the candidates so Spark knows their size and broadcasts them only if it is small.
    candidates = materialize(trigrams.find_candidates(index, queries))

    text, rule_spans = col("text"), []
    for rule_index, rule in enumerate(rules):
        has_match = text.rlike(rule.pattern)
        if (mask_col := f"rule_{rule_index}") in queries:
            has_match = (
                coalesce(mask_col, lit(0)).bitwiseAND(col("bit")) != 0
            ) & has_match
        rule_spans.append(
            when(has_match, _find_rule_spans(text, rule, rule_index)).otherwise(
                array().cast(_SPANS_SCHEMA)
            )
        )
    sorted_spans = sort_array(concat(array().cast(_SPANS_SCHEMA), *rule_spans))
    spans = transform(sorted_spans, lambda span: span.dropFields("rule"))
    rows = pack_rows(documents, **trigrams.posting_position())
    joined = rows.join(candidates, "block", "left").withColumn(
        "text", sanitise_text("row.text")
    )
    return joined.select("row", spans.alias("spans"))


def find_secrets(
    documents: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Add ``spans`` with each match's ``start``, ``end`` and ``kind``, sorted by start, then rule.

    The secret itself runs from ``secret_start`` to ``end``, excluding any matched key name. Offsets
    are in code points and ``end`` is exclusive. Spans of different kinds may overlap. Null or empty
    text has no spans. Each row's result depends only on its text, even if IDs are null or duplicated.
    ``index`` is a stored result of ``trigrams.build_index`` for the same documents; if omitted, the
    postings that the rules need are built on the fly.
    """
    return unpack_rows(_scan_documents(documents, rules, index), spans=col("spans"))


def redact(text: Column, spans: Column, placeholder: str = PLACEHOLDER) -> Column:
    """Replace sorted ``spans`` in ``text`` with ``placeholder``, merging any that touch or overlap."""

    def extract_substring(chunks: Column, start: Column, end: Column) -> Column:
        first = floor(start / _PIECE_CHARS)
        last = floor(greatest(start, end) / _PIECE_CHARS)
        joined_chunks = array_join(F.slice(chunks, first + 1, last - first + 1), "")
        return substr(joined_chunks, start % _PIECE_CHARS + 1, end - start)

    def replace_spans(chunks: Column) -> Column:
        ends = prefix_scan(array_prepend(spans["end"], lit(0).cast("long")), greatest)
        starts = array_append(spans["start"], F.length(text).cast("long"))
        gaps = zip_with(
            ends, starts, lambda end, start: extract_substring(chunks, end, start)
        )
        retained_gaps = F.filter(
            gaps, lambda gap, i: (gap != "") | i.isin(0, size(spans))
        )
        return array_join(retained_gaps, placeholder)

    # Seeking to an offset scans the string from the start, so index into short chunks instead.
    chunks = regexp_extract_all(text, lit(f"(?s).{{1,{_PIECE_CHARS}}}+"), 0)
    return when(size(spans) > 0, bind(chunks, replace_spans)).otherwise(text)


def redact_secrets(
    documents: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    placeholder: str = PLACEHOLDER,
) -> DataFrame:
    """Replace the secrets detected by ``find_secrets`` in each row, preserving their key names.

    Null text stays null.
    """
    secret_spans = arrays_zip(
        col("spans.secret_start").alias("start"), col("spans.end")
    )
    redacted = bind(
        sort_array(secret_spans),
        lambda spans: redact(col("row.text"), spans, placeholder),
    )
    return unpack_rows(_scan_documents(documents, rules, None), text=redacted)
