"""Helpers for splitting Arrow batches by size and processing their texts as NumPy arrays."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Non-ASCII separators are replaced first, so every remaining non-ASCII byte is part of a word.
_NON_ASCII_SEPARATORS = r"[^\x00-\x7f\pL\pM\pN]"
_IS_WORD_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])


def iter_text_slices(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Yield slices of consecutive rows with about ``target_bytes`` of text. No text is split."""
    lengths = pc.binary_length(texts).to_numpy()
    slice_ids = (np.cumsum(lengths) - lengths) // target_bytes
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(texts)]))


def split_text_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about ``target_bytes`` in its ``text`` column."""
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"], target_bytes):
            yield batch[row_slice]


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch],
    key_col: str,
    target_size: int,
    weight_col: str | None = None,
) -> Iterator[pa.RecordBatch]:
    """Rebatch input already sorted by ``key_col``, keeping all rows of a key in one batch.

    ``target_size`` is the approximate row count per batch, or the sum of ``weight_col`` if given.
    """
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        key_starts = np.flatnonzero(np.diff(buffer[key_col].to_numpy())) + 1
        cumulative_sizes = (
            np.cumsum(buffer[weight_col].to_numpy())[key_starts - 1]
            if weight_col
            else key_starts
        )
        splits = [
            0,
            *key_starts[
                np.diff(cumulative_sizes // target_size, prepend=0) > 0
            ].tolist(),
        ]
        for start, stop in pairwise(splits):
            yield buffer[start:stop]
        buffer = buffer[splits[-1] :]
    if buffer:
        yield buffer


def texts_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and boundary offsets of ``texts``, which must have no nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def bytes_to_texts(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from bytes and offsets. Inverse of :func:`texts_to_bytes`."""
    buffers = pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive segments to boundary offsets."""
    return np.concatenate([[0], np.cumsum(lengths)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_true_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and stops of runs of true values, splitting runs at ``offsets``."""
    continues_run = np.concatenate([[False], mask[1:] & mask[:-1], [False]])[
        : len(mask) + 1
    ]
    continues_run[offsets] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def tokenize_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all lowercased alphanumeric tokens and the offsets delimiting each text's tokens."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _NON_ASCII_SEPARATORS, " "
    )
    data, offsets = texts_to_bytes(normalized)
    in_word = _IS_WORD_BYTE.take(data)
    starts, stops = find_true_runs(in_word, offsets)
    return bytes_to_texts(
        data[in_word], lengths_to_offsets(stops - starts)
    ), np.searchsorted(starts, offsets)
