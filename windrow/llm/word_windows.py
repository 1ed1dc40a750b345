"""Hash spans of consecutive words, ignoring case, whitespace and line breaks.

:func:`windows` and :func:`pieces` both explode ``text`` into one row per span, with its ``digest``
and its ``start`` and ``stop`` UTF-8 byte offsets in that text. Other columns are copied to each row.
"""

from collections.abc import Callable, Iterator
from functools import partial
from string import whitespace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from windrow.llm.anchors import find_anchored_chunks
from windrow.llm.batches import (
    texts_to_bytes,
    concat_ranges,
    find_true_runs,
    split_text_batches,
)
from windrow.llm.documents import text_or_empty
from windrow.llm.hashing import KarpRabin, mix_hash_bits

UTF8_ERROR_HANDLER = "surrogateescape"
_SCAN_BYTES = 1 << 17
_IS_WORD_BYTE = ~np.isin(np.arange(256), list(whitespace.encode()))

# Takes word hashes, each text's word offsets and a hasher. Returns the spans' first word indices,
# their lengths in words and any extra columns.
SpanSplitter = Callable[
    [np.ndarray, np.ndarray, KarpRabin], tuple[np.ndarray, np.ndarray, dict]
]


def lowered(text: bytes) -> bytes:
    """Convert UTF-8 text to lower case, leaving invalid bytes unchanged."""
    return (
        text.decode(errors=UTF8_ERROR_HANDLER).lower().encode(errors=UTF8_ERROR_HANDLER)
    )


def _word_hashes(texts: pa.Array, hasher: KarpRabin) -> np.ndarray:
    data, offsets = texts_to_bytes(
        pa.array(map(lowered, texts.to_pylist()), pa.large_binary())
    )
    starts, stops = find_true_runs(_IS_WORD_BYTE.take(data), offsets)
    return mix_hash_bits(
        hasher.spans(data, starts, stops) + (stops - starts).view(np.uint64)
    )


def _scan(
    batches: Iterator[pa.RecordBatch], cut: SpanSplitter
) -> Iterator[pa.RecordBatch]:
    hasher = KarpRabin()
    for batch in split_text_batches(batches, _SCAN_BYTES):
        # Lower-casing preserves word count but not byte length, so offsets use the original text.
        word_hashes = _word_hashes(batch["text"], hasher)
        data, offsets = texts_to_bytes(batch["text"])
        starts, stops = find_true_runs(_IS_WORD_BYTE.take(data), offsets)
        first_word_idx, lengths, extra_cols = cut(
            word_hashes, np.searchsorted(starts, offsets), hasher
        )
        text_idx = np.searchsorted(offsets, starts[first_word_idx], "right") - 1
        span_cols = {
            "digest": hasher.spans(
                word_hashes, first_word_idx, first_word_idx + lengths
            ).view(np.int64),
            "start": (starts[first_word_idx] - offsets[text_idx]).astype(np.int32),
            "stop": (stops[first_word_idx + lengths - 1] - offsets[text_idx]).astype(
                np.int32
            ),
        }
        passthrough = batch.drop_columns("text").take(text_idx)
        yield pa.record_batch(
            dict(zip(passthrough.column_names, passthrough.columns))
            | span_cols
            | extra_cols
        )


def _compute_span_digests(
    texts: DataFrame, cut: SpanSplitter, *extra_fields: str
) -> DataFrame:
    span_schema = StructType.fromDDL(
        ", ".join(["digest long, start int, stop int", *extra_fields])
    )
    schema = StructType(texts.drop("text").schema.fields + span_schema.fields)
    texts = texts.withColumn("text", text_or_empty().cast("binary"))
    return texts.mapInArrow(partial(_scan, cut=cut), schema)


def windows(texts: DataFrame, length: int) -> DataFrame:
    """Hash every sliding window of ``length`` words, producing nearly one row per word."""

    def split_into_windows(
        word_hashes: np.ndarray, offsets: np.ndarray, hasher: KarpRabin
    ) -> tuple:
        first_word_idx = concat_ranges(
            offsets[:-1], (np.diff(offsets) - length + 1).clip(0)
        )
        return first_word_idx, np.full(len(first_word_idx), length), {}

    return _compute_span_digests(texts, split_into_windows)


def pieces(texts: DataFrame, length: int) -> DataFrame:
    """Hash anchored chunks that cover all :func:`windows`, in about three rows per ``length`` words.

    Each chunk has an ``anchor`` and a ``recurs`` flag, set if it may contain duplicate windows.
    """

    def split_into_chunks(
        word_hashes: np.ndarray, offsets: np.ndarray, hasher: KarpRabin
    ) -> tuple:
        chunks = find_anchored_chunks(
            word_hashes, offsets, length, max(1, length // 3), hasher
        )
        first_word_idx, lengths, anchors, may_have_duplicates = chunks
        return (
            first_word_idx,
            lengths,
            {"anchor": anchors.view(np.int64), "recurs": may_have_duplicates},
        )

    return _compute_span_digests(
        texts, split_into_chunks, "anchor long", "recurs boolean"
    )
