"""Compile a regular expression to a Boolean query over the trigrams that a matching text must contain.

This follows Cox, "Regular Expression Matching with a Trigram Index" (2012). Subpatterns that match only a few strings
are expanded into exact sets, and each string requires all of its trigrams. Unsupported constructs add no constraint, so
a query may have false positives but never false negatives. Trigrams are lowercase ASCII.
"""

import re
import warnings
from collections.abc import Iterable
from dataclasses import dataclass
from re import _parser as syntax

_MAX_STRINGS = 16


@dataclass(frozen=True)
class Query:
    """A Boolean AND (if ``needs_all``) or OR of ``terms``. Each term is a trigram or a nested query."""

    needs_all: bool
    terms: tuple["Query | str", ...]

    def trigrams(self) -> set[str]:
        return set().union(
            *(
                {term} if isinstance(term, str) else term.trigrams()
                for term in self.terms
            )
        )


MATCH_ALL = Query(True, ())

# The result of analyzing a subpattern: either the exact set of strings it can match, or a trigram query.
_MatchInfo = set[str] | Query


def trigram_query(pattern: str) -> Query:
    """Build a query satisfied by any text matching the Java ``pattern``; ``MATCH_ALL`` if no trigram is required."""
    # Python's parser would misinterpret nested character classes and \v, which have different semantics in Java.
    if re.search(r"\[[^\]]*\[|\\v", pattern):
        return MATCH_ALL
    try:
        with warnings.catch_warnings(action="error"):
            return _as_query(_analyze_sequence(syntax.parse(pattern)))
    except (re.error, FutureWarning):
        return MATCH_ALL


def _analyze_sequence(parsed: syntax.SubPattern) -> _MatchInfo:
    exact_set, constraints = {""}, []
    for opcode, argument in parsed:
        match_info = _analyze_element(opcode, argument)
        if isinstance(match_info, Query):
            exact_set, constraints = {""}, [*constraints, exact_set, match_info]
        elif len(exact_set) * len(match_info) > _MAX_STRINGS:
            exact_set, constraints = match_info, [*constraints, exact_set]
        else:
            exact_set = {
                prefix + suffix for prefix in exact_set for suffix in match_info
            }
    return (
        _all_of(map(_as_query, [*constraints, exact_set])) if constraints else exact_set
    )


def _analyze_element(opcode, argument) -> _MatchInfo:
    match opcode:
        case syntax.LITERAL if argument < 0x80:
            return {chr(argument).lower()}
        case syntax.RANGE if argument[1] - argument[0] < _MAX_STRINGS:
            return _analyze_alternation(
                [
                    _analyze_element(syntax.LITERAL, code_point)
                    for code_point in range(argument[0], argument[1] + 1)
                ]
            )
        case syntax.IN:
            return _analyze_alternation(
                [_analyze_element(*member) for member in argument]
            )
        case syntax.BRANCH:
            return _analyze_alternation(
                [_analyze_sequence(branch) for branch in argument[1]]
            )
        case syntax.SUBPATTERN:
            return _analyze_sequence(argument[-1])
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return {""}
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            min_repeats, max_repeats, body = argument
            if min_repeats:
                return _as_query(_analyze_sequence(body))
            if max_repeats == 1:
                return _analyze_alternation([{""}, _analyze_sequence(body)])
    return MATCH_ALL


def _analyze_alternation(branches: list[_MatchInfo]) -> _MatchInfo:
    if (
        all(isinstance(branch, set) for branch in branches)
        and len(strings := set().union(*branches)) <= _MAX_STRINGS
    ):
        return strings
    return _any_of(map(_as_query, branches))


def _as_query(known: _MatchInfo) -> Query:
    if isinstance(known, Query):
        return known
    return _any_of(
        _all_of(string[i : i + 3] for i in range(len(string) - 2))
        for string in sorted(known)
    )


def _all_of(terms: Iterable[Query | str]) -> Query:
    return Query(
        True, tuple(dict.fromkeys(term for term in terms if term != MATCH_ALL))
    )


def _any_of(queries: Iterable[Query]) -> Query:
    distinct = tuple(dict.fromkeys(queries))
    return MATCH_ALL if MATCH_ALL in distinct else Query(False, distinct)
