"""Derive the trigrams a text must contain to match a regular expression.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). Queries may produce false
positives but never false negatives: unsupported syntax adds no constraint. Trigrams are lowercase
ASCII.
"""

import re
import warnings
from collections.abc import Iterable
from dataclasses import dataclass
from re import _constants as syntax
from re import _parser as parser

_MAX_STRINGS = 16
_MAX_CHAR_CLASS_SIZE = 6
_MAX_UNROLLED_REPEATS = 3
# Java and Python parse these differently: vertical whitespace, octal escapes, class intersections.
_JAVA_ONLY_SYNTAX = re.compile(r"\\[v0]|&&")


@dataclass(frozen=True)
class Query:
    """A boolean AND (if `needs_all`) or OR over `parts`, each a trigram or a nested query."""

    needs_all: bool
    parts: frozenset["Query | str"]

    @property
    def trigrams(self) -> set[str]:
        trigram_sets = (
            {part} if isinstance(part, str) else part.trigrams for part in self.parts
        )
        return set().union(*trigram_sets)


MATCH_ALL = Query(True, frozenset())

# Analysis result for a subpattern: either every string it can match, or a trigram query.
_MatchInfo = set[str] | Query


def build_trigram_query(pattern: str) -> Query:
    """Build the query for a Java regex, or return `MATCH_ALL` if it has no required trigram."""
    if _JAVA_ONLY_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        with warnings.catch_warnings(action="error", category=FutureWarning):
            return _as_query(_analyze_sequence(parser.parse(pattern, re.ASCII)))
    except (re.error, ValueError, FutureWarning):
        return MATCH_ALL


def _all_of(queries: Iterable[Query]) -> Query:
    parts = (query.parts if query.needs_all else {query} for query in queries)
    return Query(True, frozenset().union(*parts))


def _any_of(queries: Iterable[Query]) -> Query:
    alternatives = frozenset(queries)
    if MATCH_ALL in alternatives:
        return MATCH_ALL
    return (
        next(iter(alternatives))
        if len(alternatives) == 1
        else Query(False, alternatives)
    )


def _as_query(known: _MatchInfo) -> Query:
    if isinstance(known, Query):
        return known
    return _any_of(
        Query(True, frozenset(string[i : i + 3] for i in range(len(string) - 2)))
        for string in known
    )


def _concat_parts(parts: Iterable[_MatchInfo]) -> _MatchInfo:
    """Concatenate adjacent parts, expanding their cross product up to `_MAX_STRINGS` strings."""
    constraints, strings = [], {""}
    for part in parts:
        if isinstance(part, Query):
            constraints += [_as_query(strings), part]
            strings = {""}
        elif len(strings) * len(part) > _MAX_STRINGS:
            constraints.append(_as_query(strings))
            strings = part
        else:
            strings = {left + right for left in strings for right in part}
    return _all_of([*constraints, _as_query(strings)]) if constraints else strings


def _analyze_sequence(nodes: Iterable[tuple]) -> _MatchInfo:
    return _concat_parts([_analyze_node(*node) for node in nodes])


def _analyze_node(opcode, argument) -> _MatchInfo:
    match opcode:
        case syntax.LITERAL if argument == ord("]"):
            raise re.error("To Java this may be the end of a nested class")
        case syntax.LITERAL:
            return _analyze_char_class([(opcode, argument)])
        case syntax.IN:
            return _analyze_char_class(argument)
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return {""}
        case syntax.ATOMIC_GROUP:
            return _analyze_sequence(argument)
        case syntax.SUBPATTERN:
            _, added_flags, _, subpattern = argument
            return (
                MATCH_ALL if added_flags & re.UNICODE else _analyze_sequence(subpattern)
            )
        case syntax.BRANCH:
            return _analyze_alternation(
                [_analyze_sequence(branch) for branch in argument[1]]
            )
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            return _analyze_repeat(*argument)
    return MATCH_ALL


def _analyze_char_class(members: list[tuple]) -> _MatchInfo:
    code_points = set()
    for opcode, argument in members:
        if opcode not in (syntax.LITERAL, syntax.RANGE):
            return MATCH_ALL
        low, high = argument if opcode == syntax.RANGE else (argument, argument)
        if high > 127:
            return MATCH_ALL
        code_points.update(range(low, high + 1))
    characters = {chr(code_point).lower() for code_point in code_points}
    return characters if len(characters) <= _MAX_CHAR_CLASS_SIZE else MATCH_ALL


def _analyze_alternation(branches: list[_MatchInfo]) -> _MatchInfo:
    if all(isinstance(branch, set) for branch in branches):
        strings = set().union(*branches)
        if len(strings) <= _MAX_STRINGS:
            return strings
    return _any_of(map(_as_query, branches))


def _analyze_repeat(fewest: int, most: int, nodes: Iterable[tuple]) -> _MatchInfo:
    match_info = _analyze_sequence(nodes)
    if (fewest, most) == (0, 1):
        return _analyze_alternation([match_info, {""}])
    unrolled = [match_info] * min(fewest, _MAX_UNROLLED_REPEATS)
    return _concat_parts(unrolled if len(unrolled) == most else [*unrolled, MATCH_ALL])
