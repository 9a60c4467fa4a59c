"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993)."""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

_HASH_MODULUS = (1 << 61) - 1
_HASH_BASE = 1_000_003
_INITIAL_SEARCH_LENGTH = 16


class Tile(NamedTuple):
    """A match of ``length`` consecutive tokens between the pattern and the text."""

    pattern_start: int
    text_start: int
    length: int


class _TokenSequence:
    """A token sequence that tracks which tokens are marked as part of a tile."""

    def __init__(self, tokens: Sequence[int]) -> None:
        self.tokens = list(tokens)
        self.marked = [False] * len(tokens)

    def free_token(self, index: int) -> int | None:
        in_bounds = 0 <= index < len(self.tokens)
        return self.tokens[index] if in_bounds and not self.marked[index] else None

    def matches(self, index: int, other: _TokenSequence, other_index: int) -> bool:
        token = self.free_token(index)
        return token is not None and token == other.free_token(other_index)

    def running_hashes(self, window_size: int) -> Iterator[tuple[int, int]]:
        """Yield the start and rolling hash of every window of ``window_size`` unmarked tokens."""
        outgoing_weight = pow(_HASH_BASE, window_size, _HASH_MODULUS)
        window_hash = run_length = 0
        for index, token in enumerate(self.tokens):
            if self.marked[index]:
                window_hash = run_length = 0
                continue
            run_length += 1
            outgoing_term = (
                self.tokens[index - window_size] * outgoing_weight
                if run_length > window_size
                else 0
            )
            window_hash = (
                window_hash * _HASH_BASE + token - outgoing_term
            ) % _HASH_MODULUS
            if run_length >= window_size:
                yield index - window_size + 1, window_hash


def greedy_tiles(
    pattern: Sequence[int], text: Sequence[int], min_match: int
) -> list[Tile]:
    """Cover ``pattern`` with matches in ``text``, longest first, without overlaps in either.

    Tiles have at least ``min_match`` tokens and may appear in any order. Ties in length are broken
    by earliest position in the pattern, then in the text.
    """
    sequences = _TokenSequence(pattern), _TokenSequence(text)
    tiles: list[Tile] = []
    search_length = max(min_match, _INITIAL_SEARCH_LENGTH)
    while not all(sequences[0].marked):
        matches = _maximal_matches(*sequences, search_length)
        if matches and matches[-1].length > 2 * search_length:
            search_length = matches[-1].length
            continue
        tiles += _mark_longest_first(*sequences, matches, search_length)
        if search_length == min_match:
            break
        search_length = max(min_match, search_length // 2)
    return tiles


def _maximal_matches(
    pattern: _TokenSequence, text: _TokenSequence, search_length: int
) -> list[Tile]:
    """Find maximal unmarked matches of at least ``search_length`` tokens.

    Returns early on finding a match longer than twice ``search_length``.
    """
    # Group starts by their preceding token so that those inside a match can be skipped together.
    starts_by_hash: dict[int, dict[int | None, list[int]]] = defaultdict(
        lambda: defaultdict(list)
    )
    for start, window_hash in pattern.running_hashes(search_length):
        starts_by_hash[window_hash][pattern.free_token(start - 1)].append(start)

    matches = []
    for text_start, window_hash in text.running_hashes(search_length):
        for prev_token, candidate_starts in starts_by_hash.get(window_hash, {}).items():
            if prev_token is not None and prev_token == text.free_token(text_start - 1):
                continue
            for start in candidate_starts:
                if (
                    pattern.tokens[start : start + search_length]
                    != text.tokens[text_start : text_start + search_length]
                ):
                    continue
                length = search_length
                while pattern.matches(start + length, text, text_start + length):
                    length += 1
                matches.append(Tile(start, text_start, length))
                if length > 2 * search_length:
                    return matches
    return matches


def _mark_longest_first(
    pattern: _TokenSequence,
    text: _TokenSequence,
    matches: Sequence[Tile],
    search_length: int,
) -> Iterator[Tile]:
    """Mark matches as tiles, longest first, requeuing the unmarked parts of overlapping matches."""
    queue = sorted(
        (-length, start, text_start) for start, text_start, length in matches
    )
    while queue:
        neg_length, start, text_start = heapq.heappop(queue)
        length = -neg_length
        marks = zip(
            pattern.marked[start : start + length],
            text.marked[text_start : text_start + length],
        )
        overlap_mask = list(map(any, marks))
        if not any(overlap_mask):
            pattern.marked[start : start + length] = text.marked[
                text_start : text_start + length
            ] = [True] * length
            yield Tile(start, text_start, length)
            if pattern.marked.count(False) < search_length:
                return
            continue
        for is_marked, run in groupby(overlap_mask):
            run_length = len(list(run))
            if not is_marked and run_length >= search_length:
                heapq.heappush(queue, (-run_length, start, text_start))
            start, text_start = start + run_length, text_start + run_length
