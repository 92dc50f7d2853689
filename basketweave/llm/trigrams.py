"""A trigram inverted index, and the translation of regex patterns into queries against it.

Every match of ``api_?key`` contains ``api`` and ``key``, and either ``pik`` and ``ike`` or ``pi_``,
``i_k`` and ``_ke``. Only documents that satisfy this need to be searched (Cox, *Regular Expression
Matching with a Trigram Index*, 2012). Trigrams are three bytes of the lower-cased text.
"""

from __future__ import annotations

import re
import re._parser as syntax
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    collect_list,
    explode_outer,
    greatest,
    length,
    lit,
    lower,
    sequence,
    substring,
    transform,
    when,
)

from basketweave.llm.columns import let

# Maximum number of strings when expanding part of a pattern into its set of exact matches.
_MAX_EXACT_STRINGS = 12
# Texts are split into overlapping chunks first to avoid copying a long text for each trigram.
_CHUNK_BYTES = 512


@dataclass(frozen=True)
class TrigramQuery:
    """An AND or OR of trigrams and subqueries. An empty AND matches every document."""

    needs_all: bool
    terms: tuple[TrigramQuery | str, ...]

    @property
    def trigrams(self) -> set[str]:
        """All trigrams in the query. A query with no trigrams filters out no documents."""
        term_trigrams = (
            {term} if isinstance(term, str) else term.trigrams for term in self.terms
        )
        return set().union(*term_trigrams)

    def holds(self, doc_trigrams: Column) -> Column:
        """Build a predicate that evaluates the query against a document's trigram array."""
        predicates = (
            (
                array_contains(doc_trigrams, term)
                if isinstance(term, str)
                else term.holds(doc_trigrams)
            )
            for term in self.terms
        )
        return reduce(and_ if self.needs_all else or_, predicates, lit(self.needs_all))


MATCH_ALL = TrigramQuery(True, ())


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Build a query satisfied by every text that contains a match of ``pattern``.

    The pattern must have the same meaning in Python and Java.
    """
    return _to_query(_analyse_sequence(syntax.parse(pattern, re.ASCII)))


def min_match_length(pattern: str) -> int:
    """Return the minimum length of a match, in characters."""
    return syntax.parse(pattern, re.ASCII).getwidth()[0]


def build_postings(
    texts: DataFrame, trigrams: Iterable[str] | None = None
) -> DataFrame:
    """Build the inverted index of ``key, text`` rows as distinct ``trigram, key`` rows.

    An index stored for future rules needs all trigrams. For a single scan, ``trigrams`` can
    restrict it to those used by that scan's queries.
    """
    chunks = let(
        lower("text").cast("binary"),
        lambda data: transform(
            sequence(lit(1), greatest(length(data), lit(1)), lit(_CHUNK_BYTES)),
            lambda start: substring(data, start, _CHUNK_BYTES + 2),
        ),
    )
    postings = (
        texts.select("key", explode_outer(chunks).alias("chunk"))
        .where("length(chunk) >= 3")
        .selectExpr(
            "key", "chunk", "explode_outer(sequence(1, length(chunk) - 2)) AS start"
        )
        .selectExpr("string(substring(chunk, start, 3)) AS trigram", "key")
    )
    if trigrams is not None:
        postings = postings.where(col("trigram").isin(sorted(trigrams)))
    return postings.distinct()


def find_candidates(index: DataFrame, queries: Mapping[str, TrigramQuery]) -> DataFrame:
    """Return each candidate ``key`` in the index with the ``names`` of the queries it satisfies.

    Every query must contain a trigram. Only trigrams used by the queries are collected per key.
    """
    query_trigrams = sorted(
        set().union(*(query.trigrams for query in queries.values()))
    )
    matched_names = (
        when(query.holds(col("present")), name) for name, query in queries.items()
    )
    return (
        index.where(col("trigram").isin(query_trigrams))
        .groupBy("key")
        .agg(collect_list("trigram").alias("present"))
        .select("key", array_compact(array(*matched_names)).alias("names"))
        .where("size(names) > 0")
    )


# The result of analysing a subpattern: its exact set of matching strings, or a query as a fallback.
_MatchInfo = frozenset[str] | TrigramQuery
_EMPTY_MATCH = frozenset([""])


def _analyse_sequence(nodes: Iterable[tuple]) -> _MatchInfo:
    """Concatenate adjacent exact sets while their product is small, then start a new segment."""
    segments: list[_MatchInfo] = [_EMPTY_MATCH]
    for current in (_part(*node) for node in nodes):
        previous = segments[-1]
        both_exact = isinstance(previous, frozenset) and isinstance(current, frozenset)
        if both_exact and len(previous) * len(current) <= _MAX_EXACT_STRINGS:
            segments[-1] = frozenset(
                left + right for left in previous for right in current
            )
        else:
            segments.append(current)
    return segments[0] if len(segments) == 1 else _all_of(map(_to_query, segments))


def _part(opcode: object, argument) -> _MatchInfo:
    if opcode is syntax.LITERAL:
        return _analyse_character_class([(opcode, argument)])
    if opcode is syntax.IN:
        return _analyse_character_class(argument)
    if opcode in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
        return _EMPTY_MATCH
    if opcode is syntax.BRANCH:
        return _analyse_alternation(
            [_analyse_sequence(branch) for branch in argument[1]]
        )
    if opcode is syntax.SUBPATTERN and not argument[1] & re.UNICODE:
        return _analyse_sequence(argument[-1])
    if opcode in (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT):
        min_repeats, max_repeats, body = argument
        if (min_repeats, max_repeats) == (0, 1):
            return _analyse_alternation([_EMPTY_MATCH, _analyse_sequence(body)])
        required = _analyse_sequence(list(body) * min(min_repeats, 3))
        return required if min_repeats == max_repeats <= 3 else _to_query(required)
    return MATCH_ALL


def _analyse_character_class(members: list[tuple]) -> _MatchInfo:
    """Expand a small ASCII character class into an exact set, or return ``MATCH_ALL``.

    Non-ASCII characters are not expanded because lower-casing may change their length.
    """
    if any(opcode not in (syntax.LITERAL, syntax.RANGE) for opcode, _ in members):
        return MATCH_ALL
    ranges = [
        codes if opcode is syntax.RANGE else (codes, codes) for opcode, codes in members
    ]
    if any(high > 127 for _, high in ranges):
        return MATCH_ALL
    chars = frozenset(
        chr(code).lower() for low, high in ranges for code in range(low, high + 1)
    )
    return chars if len(chars) <= _MAX_EXACT_STRINGS // 2 else MATCH_ALL


def _analyse_alternation(branches: list[_MatchInfo]) -> _MatchInfo:
    if all(isinstance(branch, frozenset) for branch in branches):
        return frozenset().union(*branches)
    return _any_of(map(_to_query, branches))


def _to_query(known: _MatchInfo) -> TrigramQuery:
    if isinstance(known, TrigramQuery):
        return known
    return _any_of(
        TrigramQuery(
            True, tuple(text[start : start + 3] for start in range(len(text) - 2))
        )
        for text in sorted(known)
    )


def _all_of(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    return TrigramQuery(True, tuple(query for query in queries if query != MATCH_ALL))


def _any_of(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    terms = tuple(queries)
    return MATCH_ALL if MATCH_ALL in terms else TrigramQuery(False, terms)
