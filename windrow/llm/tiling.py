"""Greedy string tiling of two token sequences, using running Karp-Rabin matching.

Based on Wise, "String similarity via greedy string tiling and running Karp-Rabin matching" (1993).
"""

import heapq
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

_MODULUS = (1 << 61) - 1
_BASE = 1_000_003

# None represents a marked token or a gap, and never matches.
Tokens = Sequence[int | None]


class Tile(NamedTuple):
    """A token span shared by the pattern and the text that does not overlap any other tile."""

    pattern_start: int
    text_start: int
    length: int


def _rolling_hashes(tokens: Tokens, length: int) -> Iterator[tuple[int, int]]:
    """Yield the start index and hash of every window of ``length`` unmarked tokens."""
    base_power = pow(_BASE, length, _MODULUS)
    window_hash = 0
    run_length = 0
    for i, token in enumerate(tokens):
        if token is None:
            window_hash = run_length = 0
            continue
        run_length += 1
        outgoing_term = tokens[i - length] * base_power if run_length > length else 0
        window_hash = (window_hash * _BASE + token - outgoing_term) % _MODULUS
        if run_length >= length:
            yield i - length + 1, window_hash


def _maximal_matches(
    pattern: Tokens, text: Tokens, min_length: int
) -> Iterator[tuple[int, int, int]]:
    """Yield each maximal unmarked match of at least ``min_length`` tokens.

    Matches are ``(-length, pattern_start, text_start)`` tuples, so the longest sorts first.
    """
    starts_by_hash = defaultdict(list)
    for start, window_hash in _rolling_hashes(pattern, min_length):
        starts_by_hash[window_hash].append(start)
    if not starts_by_hash:
        return

    def tokens_match(p: int, t: int) -> bool:
        in_bounds = 0 <= p < len(pattern) and 0 <= t < len(text)
        return in_bounds and pattern[p] is not None and pattern[p] == text[t]

    for t, window_hash in _rolling_hashes(text, min_length):
        for p in starts_by_hash.get(window_hash, ()):
            if not tokens_match(p - 1, t - 1):
                length = 0
                while tokens_match(p + length, t + length):
                    length += 1
                if length >= min_length:
                    yield -length, p, t


def greedy_tiles(pattern: Tokens, text: Tokens, min_match: int) -> list[Tile]:
    """Build tiles by repeatedly marking the longest unmarked match, down to ``min_match`` tokens.

    Ties are broken by earliest position in the pattern, then in the text. Each pass considers only
    matches of at least the current search length, which is halved between passes.
    """
    pattern, text, tiles = list(pattern), list(text), []
    search_length = 2 * len(pattern)
    while search_length > min_match:
        search_length = max(min_match, search_length // 2)
        matches = sorted(_maximal_matches(pattern, text, search_length))
        while matches:
            neg_length, p, t = heapq.heappop(matches)
            length = -neg_length
            unmarked = [
                None not in pair
                for pair in zip(pattern[p : p + length], text[t : t + length])
            ]
            if all(unmarked):
                tiles.append(Tile(p, t, length))
                pattern[p : p + length] = text[t : t + length] = [None] * length
                continue
            for is_unmarked, run in groupby(range(length), unmarked.__getitem__):
                offsets = list(run)
                if is_unmarked and len(offsets) >= search_length:
                    heapq.heappush(
                        matches, (-len(offsets), p + offsets[0], t + offsets[0])
                    )
    return tiles
