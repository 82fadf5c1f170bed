"""Boolean trigram queries for prefiltering regular expression matches, and an inverted index to evaluate them.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). Trigrams are three lowercased
ASCII characters, so one index serves both case-sensitive and case-insensitive patterns.
"""

import re
from collections.abc import Iterable
from functools import reduce
from re import _parser as syntax
from typing import NamedTuple

import numpy as np

from marketlake.llm.arrays import count_unique
from marketlake.llm.texts import TextBuffer

# A subpattern that expands to more literals than this is treated as matching anything.
_MAX_EXPANSIONS = 8


class TrigramQuery(NamedTuple):
    """An AND (if `needs_all`) or an OR of trigrams and subqueries."""

    needs_all: bool
    parts: frozenset


MATCH_ALL = TrigramQuery(True, frozenset())


def all_of(parts: Iterable[TrigramQuery | str]) -> TrigramQuery | str:
    """Return the conjunction of the parts."""
    parts = frozenset(parts) - {MATCH_ALL}
    return next(iter(parts)) if len(parts) == 1 else TrigramQuery(True, parts)


def any_of(parts: Iterable[TrigramQuery | str]) -> TrigramQuery | str:
    """Return the disjunction of the parts."""
    parts = frozenset(parts)
    if MATCH_ALL in parts:
        return MATCH_ALL
    return next(iter(parts)) if len(parts) == 1 else TrigramQuery(False, parts)


def trigrams_of(query: TrigramQuery | str) -> set[str]:
    """Return all trigrams referenced by a query."""
    return (
        {query}
        if isinstance(query, str)
        else set().union(*map(trigrams_of, query.parts))
    )


def _query_from_literals(literals: set[str]) -> TrigramQuery | str:
    return any_of(
        all_of(text[i : i + 3] for i in range(len(text) - 2)) for text in literals
    )


def _concat_literal_sets(
    prefixes: set[str] | None, suffixes: set[str] | None
) -> set[str] | None:
    if (
        prefixes is None
        or suffixes is None
        or len(prefixes) * len(suffixes) > _MAX_EXPANSIONS
    ):
        return None
    return {prefix + suffix for prefix in prefixes for suffix in suffixes}


def _union_literal_sets(alternatives: list[set[str] | None]) -> set[str] | None:
    return (
        None
        if None in alternatives
        else _concat_literal_sets({""}, set().union(*alternatives))
    )


def _expand_literals(nodes: Iterable[tuple]) -> set[str] | None:
    """Return every string a sequence of pattern nodes can match, or None if the set is unknown or too large."""
    literals = {""}
    for node in nodes:
        match node:
            case syntax.LITERAL, code if code < 128:
                suffixes = {chr(code).lower()}
            case syntax.RANGE, (low, high) if high < 128:
                suffixes = {chr(code).lower() for code in range(low, high + 1)}
            case syntax.IN, members:
                suffixes = _union_literal_sets(
                    [_expand_literals([member]) for member in members]
                )
            case syntax.BRANCH, (_, branches):
                suffixes = _union_literal_sets(
                    [_expand_literals(branch) for branch in branches]
                )
            case syntax.SUBPATTERN, (_, 0, _, subpattern):
                suffixes = _expand_literals(subpattern)
            case syntax.MAX_REPEAT | syntax.MIN_REPEAT, (0, 1, subpattern):
                suffixes = _union_literal_sets([{""}, _expand_literals(subpattern)])
            case syntax.AT, _:
                suffixes = {""}
            case _:
                suffixes = None
        literals = _concat_literal_sets(literals, suffixes)
    return literals


def _extract_required_trigrams(nodes: Iterable[tuple]) -> TrigramQuery | str:
    """Build a query for the trigrams any match must contain, from each run of nodes that expands to literals."""
    required, run_literals = [], {""}
    for node in nodes:
        suffixes = _expand_literals([node])
        if extended := _concat_literal_sets(run_literals, suffixes):
            run_literals = extended
            continue
        required.append(_query_from_literals(run_literals))
        run_literals = suffixes or {""}
        match node:
            case syntax.BRANCH, (_, branches):
                required.append(any_of(map(_extract_required_trigrams, branches)))
            case syntax.SUBPATTERN, (_, 0, _, subpattern):
                required.append(_extract_required_trigrams(subpattern))
            case syntax.MAX_REPEAT | syntax.MIN_REPEAT, (min_repeats, _, subpattern):
                required.append(
                    _extract_required_trigrams(list(subpattern) * min(min_repeats, 3))
                )
    return all_of([*required, _query_from_literals(run_literals)])


def build_trigram_query(pattern: re.Pattern) -> TrigramQuery | str:
    """Build a query that every matching text satisfies, or MATCH_ALL if no trigram is required.

    Unicode case-insensitive patterns also return MATCH_ALL, because `k` then matches the Kelvin sign too.
    """
    if pattern.flags & re.IGNORECASE and not pattern.flags & re.ASCII:
        return MATCH_ALL
    return _extract_required_trigrams(syntax.parse(pattern.pattern, pattern.flags))


def _encode_trigram(trigram: str) -> int:
    return int.from_bytes(trigram.encode(), "little")


class TrigramIndex:
    """An inverted index from each given trigram to the sorted indices of the texts in a batch that contain it."""

    def __init__(self, texts: TextBuffer, trigrams: Iterable[str]) -> None:
        self._count = len(texts.offsets) - 1
        target_codes = np.fromiter(map(_encode_trigram, trigrams), np.int64)
        is_target_prefix = np.zeros(1 << 16, bool)
        is_target_prefix[target_codes & 0xFFFF] = True
        lowercased = texts.raw.lower() + bytes(4)
        positions = np.flatnonzero(
            is_target_prefix[
                np.ndarray(len(texts.raw), "<u2", lowercased, strides=(1,))
            ]
        )
        codes = (
            np.ndarray(len(texts.raw), "<u4", lowercased, strides=(1,))[
                positions
            ].astype(np.int64)
            & 0xFFFFFF
        )
        is_match = np.isin(codes, target_codes, kind="sort")
        text_ids = np.searchsorted(texts.offsets, positions[is_match], "right") - 1
        self._postings, _ = count_unique(codes[is_match] << 32 | text_ids)

    def candidates(self, query: TrigramQuery | str) -> np.ndarray:
        """Return the indices of the texts that satisfy a query, by intersection and union of posting lists."""
        if isinstance(query, str):
            start, end = np.searchsorted(
                self._postings,
                [_encode_trigram(query) << 32, (_encode_trigram(query) + 1) << 32],
            )
            return self._postings[start:end] & 0xFFFFFFFF
        if query == MATCH_ALL:
            return np.arange(self._count)
        posting_lists = sorted(map(self.candidates, query.parts), key=len)
        return reduce(np.intersect1d if query.needs_all else np.union1d, posting_lists)
