"""Content-defined chunking of sequences using minimizers.

A window's *anchor* is its minimizer: the smallest hash of its substrings of a fixed, shorter
length. Consecutive windows with the same anchor form a *chunk*. Identical windows have the same
anchor regardless of position.
"""

import numpy as np

from windrow.llm.batches import concat_ranges
from windrow.llm.hashing import KarpRabin


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def find_anchored_chunks(
    data: np.ndarray,
    offsets: np.ndarray,
    length: int,
    anchor_length: int,
    hasher: KarpRabin,
) -> tuple[np.ndarray, ...]:
    """Return each chunk's start, length and anchor, and whether the anchor recurs in the chunk.

    A chunk whose anchor recurs is periodic and may contain duplicate windows.
    """
    hashes = hasher.windows(data, anchor_length)
    anchors = _sliding_minimum(hashes, length - anchor_length + 1)
    sequence_splits = np.concatenate([offsets, offsets - length + 1]).clip(
        0, len(anchors)
    )
    splits = np.union1d(
        np.flatnonzero(anchors[1:] != anchors[:-1]) + 1, sequence_splits
    )
    in_bounds = (
        splits[:-1] + length <= offsets[np.searchsorted(offsets, splits[:-1], "right")]
    )
    run_starts = splits[:-1][in_bounds]
    run_stops = splits[1:][in_bounds]

    # Between two identical windows in a run, an occurrence of the anchor must exit on the left.
    anchor_exits = np.flatnonzero(hashes[: len(anchors)] == anchors)
    is_periodic = np.searchsorted(anchor_exits, run_starts) < np.searchsorted(
        anchor_exits, run_stops - 1
    )

    # Only periodic runs are longer than a window. Split them to bound the chunk size.
    chunk_counts = -((run_starts - run_stops) // length)
    starts = (
        run_starts.repeat(chunk_counts)
        + concat_ranges(np.zeros_like(chunk_counts), chunk_counts) * length
    )
    lengths = np.minimum(run_stops.repeat(chunk_counts) - starts, length) + length - 1
    return starts, lengths, anchors[starts], is_periodic.repeat(chunk_counts)
