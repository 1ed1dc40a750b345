"""Bit-sliced Hamming distance search that compares one fingerprint with 64 others at a time."""

import numpy as np

from windrow.llm.batches import concat_ranges

LANES = 64
_ALL_LANES_MASK = ~np.uint64(0)
# Fingerprints in a bucket share runs of adjacent bits, so each sweep samples across the whole word.
_SWEEPS = np.arange(64).reshape(8, 8).T.reshape(8, 4, 2).tolist()


def bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into bit planes indexed by ``[bit, block]``.

    Each word holds that bit of the block's 64 fingerprints, one per lane.
    """
    padded = np.pad(fingerprints, (0, -len(fingerprints) % LANES)).astype("<u8")
    bits = np.unpackbits(padded.view(np.uint8), bitorder="little").reshape(-1, 64)
    return np.packbits(bits.T.ravel(), bitorder="little").view("<u8").reshape(64, -1)


def _low_lanes_mask(count: np.ndarray) -> np.ndarray:
    return np.where(
        count >= LANES,
        _ALL_LANES_MASK,
        ~(_ALL_LANES_MASK << count.clip(0, LANES - 1).astype(np.uint64)),
    )


def find_pairs_within_radius(
    fingerprints: np.ndarray, bucket_stops: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs ``i < j < bucket_stops[i]`` with Hamming distance at most ``radius``.

    The 64 distances to a block accumulate in bit-sliced counters, one word per counter bit. The
    counters are biased so that a lane overflows when its distance exceeds the radius, and a block
    is pruned once all of its lanes have overflowed.
    """
    planes = bit_planes(fingerprints)
    rows = np.flatnonzero(np.arange(len(fingerprints)) + 1 < bucket_stops)
    first_block = (rows + 1) // LANES
    block_counts = (bucket_stops[rows] - 1) // LANES - first_block + 1
    row_idx, block_idx = rows.repeat(block_counts), concat_ranges(
        first_block, block_counts
    )
    rejected = _low_lanes_mask(row_idx + 1 - block_idx * LANES)
    rejected |= ~_low_lanes_mask(bucket_stops[row_idx] - block_idx * LANES)

    width = max(1, radius.bit_length())
    bias = (1 << width) - 1 - radius
    counter_bits = [
        np.full(len(row_idx), _ALL_LANES_MASK * (bias >> k & 1)) for k in range(width)
    ]
    for sweep in _SWEEPS:
        queries = fingerprints[row_idx]
        for bits in sweep:
            diff_a, diff_b = (
                planes[bit].take(block_idx) ^ (queries >> bit & 1) * _ALL_LANES_MASK
                for bit in bits
            )
            # A carry-save adder consumes two planes at once and propagates a single carry.
            partial_sum = diff_a ^ diff_b
            carry = (diff_a & diff_b) | (partial_sum & counter_bits[0])
            counter_bits[0] ^= partial_sum
            for k in range(1, width):
                counter_bits[k], carry = (
                    counter_bits[k] ^ carry,
                    counter_bits[k] & carry,
                )
            rejected |= carry
        active = np.flatnonzero(rejected != _ALL_LANES_MASK)
        row_idx, block_idx, rejected, *counter_bits = (
            x.take(active) for x in (row_idx, block_idx, rejected, *counter_bits)
        )

    matched_lanes = np.unpackbits(
        (~rejected).astype("<u8").view(np.uint8), bitorder="little"
    )
    pair_idx, lane_idx = np.divmod(np.flatnonzero(matched_lanes), LANES)
    return row_idx[pair_idx], block_idx[pair_idx] * LANES + lane_idx
