"""Derive the trigrams that a text must contain to match a regular expression (Cox, 2012)."""

from __future__ import annotations

import re
import warnings
from collections.abc import Iterable
from dataclasses import dataclass
from re import _parser as syntax

_MAX_STRINGS = 64
_MAX_CLASS_SIZE = 8
# Spark uses Java's regex engine, which interprets these constructs differently from Python's.
_JAVA_ONLY_SYNTAX = re.compile(r"\\v|\\0|&&|\[(?:\\.|[^\]\\])*\[")


@dataclass(frozen=True)
class AllOf:
    parts: frozenset[Query]


@dataclass(frozen=True)
class AnyOf:
    parts: frozenset[Query]


Query = str | AllOf | AnyOf
MATCH_ALL = AllOf(frozenset())
# Result of analysing a subpattern: the set of all strings it can match, or a query as a fallback.
_MatchInfo = set[str] | Query


def build_trigram_query(pattern: str) -> Query:
    """Build a query over lowercase ASCII trigrams that every matching text satisfies.

    Return ``MATCH_ALL`` if no trigram is required or the pattern cannot be analysed.
    """
    if _JAVA_ONLY_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        with warnings.catch_warnings(action="ignore"):
            parsed = syntax.parse(pattern)
    except re.error:
        return MATCH_ALL
    return _as_query(_analyse_concatenation(map(_analyse_node, parsed)))


def trigrams_in(query: Query) -> set[str]:
    return (
        {query}
        if isinstance(query, str)
        else set().union(*map(trigrams_in, query.parts))
    )


def _combine_queries(
    query_type: type[AllOf | AnyOf], queries: Iterable[Query]
) -> Query:
    parts: set[Query] = set()
    for query in queries:
        parts |= query.parts if isinstance(query, query_type) else {query}
    if MATCH_ALL in parts:
        return MATCH_ALL
    return parts.pop() if len(parts) == 1 else query_type(frozenset(parts))


def _as_query(known: _MatchInfo) -> Query:
    if not isinstance(known, set):
        return known
    trigram_lists = (
        [text[start : start + 3] for start in range(len(text) - 2)] for text in known
    )
    return _combine_queries(
        AnyOf, (_combine_queries(AllOf, trigrams) for trigrams in trigram_lists)
    )


def _analyse_concatenation(operands: Iterable[_MatchInfo]) -> _MatchInfo:
    conjuncts, exact_strings = [], {""}
    for operand in operands:
        if not isinstance(operand, set):
            conjuncts += [exact_strings, operand]
            exact_strings = {""}
        elif len(exact_strings) * len(operand) > _MAX_STRINGS:
            conjuncts.append(exact_strings)
            exact_strings = operand
        else:
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in operand
            }
    return (
        _combine_queries(AllOf, map(_as_query, [*conjuncts, exact_strings]))
        if conjuncts
        else exact_strings
    )


def _analyse_alternation(
    branches: list[_MatchInfo], max_strings: int = _MAX_STRINGS
) -> _MatchInfo:
    if (
        all(isinstance(branch, set) for branch in branches)
        and sum(map(len, branches)) <= max_strings
    ):
        return set().union(*branches)
    return _combine_queries(AnyOf, map(_as_query, branches))


def _analyse_node(node: tuple) -> _MatchInfo:
    match node:
        case syntax.LITERAL, code_point if code_point < 128:
            return {chr(code_point).lower()}
        case syntax.RANGE, (low, high) if high < 128:
            return {chr(code_point).lower() for code_point in range(low, high + 1)}
        case syntax.IN, members:
            return _analyse_alternation(
                list(map(_analyse_node, members)), _MAX_CLASS_SIZE
            )
        case syntax.BRANCH, (_, branches):
            return _analyse_alternation(
                [
                    _analyse_concatenation(map(_analyse_node, branch))
                    for branch in branches
                ]
            )
        case (syntax.SUBPATTERN, (*_, body)) | (syntax.ATOMIC_GROUP, body):
            return _analyse_concatenation(map(_analyse_node, body))
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT, (
            min_count,
            max_count,
            body,
        ):
            body_info = _analyse_concatenation(map(_analyse_node, body))
            if max_count <= 3:
                return _analyse_alternation(
                    [
                        _analyse_concatenation([body_info] * n)
                        for n in range(min_count, max_count + 1)
                    ]
                )
            return _as_query(_analyse_concatenation([body_info] * min(min_count, 3)))
        case syntax.ASSERT, (_, body):
            return _as_query(_analyse_concatenation(map(_analyse_node, body)))
        case syntax.AT | syntax.ASSERT_NOT, _:
            return {""}
    return MATCH_ALL
