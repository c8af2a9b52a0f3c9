"""A trigram index and Boolean queries for finding candidate documents for a regex.

Trigrams are three lowercase ASCII characters (Cox, "Regular expression matching with a trigram
index", 2012). Posting lists are split into blocks of 64 ids, each stored as a bitmask in its own
row. This avoids hot keys for common trigrams and lets lists be intersected with one AND per block.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    lower,
    map_from_entries,
    regexp_extract_all,
    shiftright,
    struct,
    when,
)

from quayside.llm.columns import sanitise_text

_MAX_EXACT_STRINGS = 16
# Java and Python parse these differently: nested and intersected classes, \v, \0 and comment mode.
_JAVA_ONLY_SYNTAX = re.compile(r"\[(?:\\.|[^\]\\])*\[|&&|\\[v0]|\(\?[a-z]*x")


@dataclass(frozen=True)
class TrigramQuery:
    """A Boolean AND (if ``needs_all``) or OR of trigrams and subqueries."""

    needs_all: bool
    terms: frozenset[TrigramQuery | str]

    def trigrams(self) -> set[str]:
        """Return all trigrams referenced by the query and its subqueries."""
        return set().union(
            *({t} if isinstance(t, str) else t.trigrams() for t in self.terms)
        )


MATCH_ALL = TrigramQuery(True, frozenset())


def _all_of(terms: Iterable[TrigramQuery | str]) -> TrigramQuery:
    term_sets = (
        t.terms if isinstance(t, TrigramQuery) and t.needs_all else {t} for t in terms
    )
    return TrigramQuery(True, frozenset().union(*term_sets))


def _any_of(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    terms = frozenset(queries)
    if MATCH_ALL in terms:
        return MATCH_ALL
    return TrigramQuery(False, terms) if len(terms) > 1 else next(iter(terms))


def _any_of_strings(strings: set[str]) -> TrigramQuery:
    return _any_of(
        _all_of(text[i : i + 3] for i in range(len(text) - 2)) for text in strings
    )


def _analyse_char_class(members: list) -> set[str] | TrigramQuery:
    """Return the characters of an ASCII literal or small ASCII class, otherwise ``MATCH_ALL``."""
    code_points: list[int] = []
    for opcode, value in members:
        low, high = value if opcode is syntax.RANGE else (value, value)
        if opcode not in (syntax.LITERAL, syntax.RANGE) or high > 0x7F:
            return MATCH_ALL
        code_points += range(low, high + 1)
    characters = {chr(code_point).lower() for code_point in code_points}
    return characters if len(characters) <= _MAX_EXACT_STRINGS // 2 else MATCH_ALL


def _as_query(known: set[str] | TrigramQuery) -> TrigramQuery:
    return known if isinstance(known, TrigramQuery) else _any_of_strings(known)


def _analyse_element(opcode: object, value: object) -> set[str] | TrigramQuery:
    """Return a regex element's exact match set if it is small, otherwise a query it implies."""
    match opcode:
        case syntax.LITERAL:
            return _analyse_char_class([(opcode, value)])
        case syntax.IN:
            return _analyse_char_class(value)
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return {""}
        case syntax.SUBPATTERN:
            return _analyse_sequence(value[-1])
        case syntax.BRANCH:
            branches = [_analyse_sequence(branch) for branch in value[1]]
            if any(isinstance(branch, TrigramQuery) for branch in branches):
                return _any_of(map(_as_query, branches))
            return set().union(*branches)
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            min_repeats, max_repeats, body = value
            if (min_repeats, max_repeats) == (0, 1):
                return _analyse_element(syntax.BRANCH, (None, [body, []]))
            unrolled = _analyse_sequence(list(body) * min(min_repeats, 3))
            return unrolled if min_repeats == max_repeats <= 3 else _as_query(unrolled)
    return MATCH_ALL


def _analyse_sequence(elements: Iterable[tuple]) -> set[str] | TrigramQuery:
    clauses, exact_strings = [], {""}
    for element in elements:
        constraint = _analyse_element(*element)
        if isinstance(constraint, TrigramQuery):
            clauses, exact_strings = [
                *clauses,
                _any_of_strings(exact_strings),
                constraint,
            ], {""}
        elif len(exact_strings) * len(constraint) > _MAX_EXACT_STRINGS:
            clauses, exact_strings = [
                *clauses,
                _any_of_strings(exact_strings),
            ], constraint
        else:
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in constraint
            }
    return (
        _all_of([*clauses, _any_of_strings(exact_strings)])
        if clauses
        else exact_strings
    )


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Build a query satisfied by every text that contains a match for ``pattern``.

    Returns ``MATCH_ALL`` if no trigram is required or the pattern uses Java-specific syntax.
    """
    if _JAVA_ONLY_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        return _as_query(_analyse_sequence(syntax.parse(pattern)))
    except re.error:
        return MATCH_ALL


def posting_position() -> dict[str, Column]:
    """Return expressions for a document's posting list ``block`` and its ``bit`` in that block.

    Duplicate ids share a bit, and null ids map to id 0. This can only add false positives.
    """
    doc_id = coalesce(col("doc_id").cast("long"), lit(0))
    bit = call_function(
        "shiftleft", lit(1).cast("long"), doc_id.bitwiseAND(63).cast("int")
    )
    return {"block": shiftright(doc_id, 6), "bit": bit}


def build_index(
    documents: DataFrame, trigrams: Collection[str] | None = None
) -> DataFrame:
    """Build an inverted index with a ``mask`` of matching documents per ``trigram`` and ``block``.

    If ``trigrams`` is given, only those posting lists are built. The full index is much larger, but
    can be persisted to serve patterns that are not known in advance.
    """
    lowercase_text = col("folded")
    if trigrams is None:
        doc_trigrams = array_distinct(
            regexp_extract_all(lowercase_text, lit(r"(?=(\p{ASCII}{3}))"))
        )
    else:
        matches = [
            when(lowercase_text.contains(trigram), trigram)
            for trigram in sorted(trigrams)
        ]
        doc_trigrams = array(*matches).cast("array<string>")
    position_columns = [
        column.alias(name) for name, column in posting_position().items()
    ]
    return (
        documents.select(*position_columns, lower(sanitise_text()).alias("folded"))
        .select("block", "bit", explode(doc_trigrams).alias("trigram"))
        .dropna(subset="trigram")
        .groupBy("trigram", "block")
        .agg(bit_or("bit").alias("mask"))
    )


def _query_mask(query: TrigramQuery | str) -> Column:
    if isinstance(query, str):
        return coalesce(col("masks")[query], lit(0))
    masks = sorted(map(_query_mask, query.terms), key=str)
    return reduce(Column.bitwiseAND if query.needs_all else Column.bitwiseOR, masks)


def find_candidates(index: DataFrame, queries: Mapping[str, TrigramQuery]) -> DataFrame:
    """Return each ``block`` that has candidates, with a candidate bitmask column per query name."""
    query_trigrams = set().union(*(query.trigrams() for query in queries.values()))
    return (
        index.where(col("trigram").isin(sorted(query_trigrams)))
        .groupBy("block")
        .agg(map_from_entries(collect_list(struct("trigram", "mask"))).alias("masks"))
        .select(
            "block",
            *(_query_mask(query).alias(name) for name, query in queries.items()),
        )
        .where(reduce(Column.bitwiseOR, map(col, queries), lit(0)) != 0)
    )
