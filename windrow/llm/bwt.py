"""Repeated substring detection in a size-limited block using the Burrows-Wheeler transform (BWT).

The longest common prefix (LCP) computation follows Beller, Gog, Ohlebusch and Schnattinger,
"Computing the longest common prefix array based on the Burrows-Wheeler transform" (2013), capped at
a threshold. Blocks are treated as cyclic, so no byte value has to be reserved as a sentinel.
"""

import numpy as np

from windrow.llm.batches import concat_ranges

# Two ranks and a position are packed into one 64-bit sort key.
_BITS = 21
MAX_BLOCK_BYTES = 1 << _BITS
_INITIAL_SORT_DEPTH = 5


def build_suffix_array(block: np.ndarray, depth: int) -> np.ndarray:
    """Build a suffix array by prefix doubling, sorted on at least the first ``depth`` bytes."""
    size = len(block)
    cyclic_block = np.resize(block, size + _INITIAL_SORT_DEPTH)
    keys = np.zeros(size, np.int64)
    for shift in range(_INITIAL_SORT_DEPTH):
        keys = keys << 8 | cyclic_block[shift : shift + size]

    suffix_array = np.empty(size, np.int32)
    rank = np.empty(size, np.int32)
    rows = positions = np.arange(size)
    sorted_depth = _INITIAL_SORT_DEPTH
    while len(rows):
        keys = np.sort(keys << _BITS | positions)
        positions = keys & (MAX_BLOCK_BYTES - 1)
        keys = keys >> _BITS
        suffix_array[rows] = positions
        if sorted_depth >= depth:
            break
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        group_starts = np.maximum.accumulate(rows * is_group_start[:-1])
        rank[positions] = group_starts
        tied = np.flatnonzero(~(is_group_start[:-1] & is_group_start[1:]))
        rows = rows.take(tied)
        positions = positions.take(tied)
        keys = group_starts.take(tied) << _BITS | rank.take(
            positions + sorted_depth, mode="wrap"
        )
        sorted_depth *= 2
    return suffix_array


def compute_lcp_array(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Return the LCP length of each sorted suffix and its predecessor, capped at ``max_lcp``.

    Suffixes with a common prefix occupy an interval of rows. Iteration ``n`` left-extends the
    prefixes of length ``n`` by every possible byte. An interval with a previously unseen end has
    an LCP of ``n`` with the next row, and only such intervals are extended further.
    """
    size = len(bwt)
    sorted_rows = np.argsort(bwt, kind="stable")
    same_byte = np.diff(bwt.take(sorted_rows)) == 0
    lf_mapping, prev_occurrence, next_occurrence = np.empty((3, size), np.int32)
    lf_mapping[sorted_rows] = np.arange(size)
    prev_occurrence[sorted_rows] = np.concatenate(
        [[-1], np.where(same_byte, sorted_rows[:-1], -1)]
    )
    next_occurrence[sorted_rows] = np.concatenate(
        [np.where(same_byte, sorted_rows[1:], size), [size]]
    )

    lcp = np.full(size + 1, max_lcp, np.int32)
    lcp[[0, size]] = 0
    starts = np.array([0], np.int32)
    stops = np.array([size], np.int32)
    for length in range(max_lcp):
        # A byte's first and last occurrence in an interval bound the left extension by that byte.
        widths = stops - starts
        rows = concat_ranges(starts, widths)
        mapped_rows = lf_mapping.take(rows)
        starts = np.sort(
            mapped_rows.compress(prev_occurrence.take(rows) < starts.repeat(widths))
        )
        stops = (
            np.sort(
                mapped_rows.compress(next_occurrence.take(rows) >= stops.repeat(widths))
            )
            + 1
        )
        unvisited = np.flatnonzero(lcp.take(stops) == max_lcp)
        if not len(unvisited):
            break
        starts = starts.take(unvisited)
        stops = stops.take(unvisited)
        lcp[stops] = length
    return lcp[:-1]


def flag_repeated_substrings(
    block: np.ndarray, counts: np.ndarray, length: int
) -> np.ndarray:
    """Flag the positions whose substring of ``length`` bytes occurs more than once.

    ``counts`` holds the number of occurrences each position represents, or 0 where no substring
    may start.
    """
    if len(block) > MAX_BLOCK_BYTES:
        raise ValueError(f"a block holds at most {MAX_BLOCK_BYTES} bytes")
    suffix_array = build_suffix_array(block, length)
    interval_ids = np.cumsum(
        compute_lcp_array(block.take(suffix_array - 1), length) < length
    )
    is_repeated = np.empty(len(block), bool)
    is_repeated[suffix_array] = (
        np.bincount(interval_ids, counts.take(suffix_array)) > 1
    ).take(interval_ids)
    return is_repeated & (counts > 0)
