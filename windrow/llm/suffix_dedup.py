"""Suffix-array deduplication: remove every byte covered by a long repeated substring.

A full corpus is too large to index on one machine, so its *windows* (substrings of the minimum
length) are partitioned into small blocks, with identical windows always in the same block:

1. A window's *anchor* is the minimum hash of its substrings of a fixed, shorter length.
   Consecutive windows with the same anchor form a *chunk*.
2. Chunks whose anchor occurs once cannot contain a repeated window, so their bytes are never
   shuffled. Identical chunks, keyed by anchor and a 64-bit digest, are shuffled once with a count.
3. Chunks are shuffled by anchor into blocks. Each block's suffix array and Burrows-Wheeler
   transform identify its repeated windows (see ``bwt``).
4. If an anchor's chunks exceed the block limit, they go through these steps again, anchored by
   whole windows. This avoids skew, no matter how common their shared passage is.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windrow.llm import bwt
from windrow.llm.anchors import find_anchored_chunks
from windrow.llm.batches import (
    texts_to_bytes,
    concat_ranges,
    split_text_batches,
    rebatch_by_key,
)
from windrow.llm.documents import (
    DOC_KEY,
    key_columns,
    text_or_empty,
    join_document_results,
)
from windrow.llm.expressions import let, remove_spans
from windrow.llm.hashing import KarpRabin
from windrow.operators.dedup import keep_latest
from windrow.workspace import materialize_as_parquet

_SCAN_BYTES = 1 << 16
_BLOCK_BYTES = 1 << 17
_CHUNK_KEY = ["anchor", "digest"]
_CHUNK_SCHEMA = (
    "doc_id long, edition long, copies long, anchor long, digest long, start int, length int, "
    "recurs boolean"
)


def _scan(
    batches: Iterator[pa.RecordBatch], length: int, anchor_length: int
) -> Iterator[pa.RecordBatch]:
    hasher = KarpRabin()
    for batch in batches:
        chunk_batches = []
        for texts in split_text_batches([batch], _SCAN_BYTES):
            data, bounds = texts_to_bytes(texts["text"])
            chunks = find_anchored_chunks(data, bounds, length, anchor_length, hasher)
            starts, lengths, anchors, anchor_repeats = chunks
            raw, row_indices = (
                data.tobytes(),
                np.searchsorted(bounds, starts, "right") - 1,
            )
            spans = zip(starts.tolist(), (starts + lengths).tolist())
            digests = [
                xxhash.xxh3_64_intdigest(raw[start:stop]) for start, stop in spans
            ]
            columns = {
                name: texts[name].take(row_indices) for name in (*DOC_KEY, "copies")
            } | {
                "anchor": anchors.view(np.int64),
                "digest": np.array(digests, np.uint64).view(np.int64),
                "start": (starts - bounds[row_indices]).astype(np.int32),
                "length": lengths.astype(np.int32),
                "recurs": anchor_repeats,
            }
            chunk_batches.append(pa.record_batch(columns))
        if chunk_batches:
            yield pa.concat_batches(chunk_batches)


def _index(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Yield the spans covered by repeated windows in each chunk. Input must be sorted by anchor."""
    for chunks in rebatch_by_key(batches, "anchor", _BLOCK_BYTES, "length"):
        block, bounds = texts_to_bytes(chunks["text"])
        window_counts = np.diff(bounds) - length + 1
        copies = np.zeros(len(block))
        copies[concat_ranges(bounds[:-1], window_counts)] = (
            chunks["copies"].to_numpy().repeat(window_counts)
        )
        repeat_starts = np.flatnonzero(
            bwt.flag_repeated_substrings(block, copies, length)
        )
        row_indices = np.searchsorted(bounds, repeat_starts, "right") - 1
        run_bounds = np.flatnonzero(
            np.diff(repeat_starts + row_indices, prepend=-2, append=-2) != 1
        )
        first_indices, last_indices = run_bounds[:-1], run_bounds[1:] - 1
        offsets = (repeat_starts - bounds[row_indices]).astype(np.int32)
        spans = {"begin": offsets[first_indices], "end": offsets[last_indices] + length}
        yield pa.record_batch(
            {name: chunks[name].take(row_indices[first_indices]) for name in _CHUNK_KEY}
            | spans
        )


def _find_candidate_chunks(
    texts: DataFrame, length: int, anchor_length: int
) -> DataFrame:
    """Return the locations of chunks whose anchor occurs more than once."""
    scan = partial(_scan, length=length, anchor_length=anchor_length)
    chunks = materialize_as_parquet(texts.mapInArrow(scan, _CHUNK_SCHEMA))
    occurrence_count = F.sum(F.col("copies") + F.col("recurs").cast("long")).alias(
        "sightings"
    )
    anchors = (
        chunks.groupBy("anchor")
        .agg(occurrence_count)
        .filter("sightings > 1")
        .select("anchor")
    )
    return materialize_as_parquet(
        chunks.drop("recurs").join(materialize_as_parquet(anchors), "anchor", "semi")
    )


def _extract_chunk_bytes(texts: DataFrame, chunks: DataFrame) -> DataFrame:
    """Return each distinct chunk's bytes, read from a single document, and its total ``copies``."""
    # Select the document by hash so that a retried task routes the chunk to the same partition.
    candidates = chunks.withColumnRenamed("copies", "own").withColumn(
        "draw", F.xxhash64(*DOC_KEY)
    )
    chunks_by_doc = (
        keep_latest(candidates, _CHUNK_KEY, "draw", copies=F.sum("own"))
        .groupBy(F.col("doc_id").alias("holder"), F.col("edition").alias("its_edition"))
        .agg(
            F.collect_list(F.struct(*_CHUNK_KEY, "copies", "start", "length")).alias(
                "pieces"
            )
        )
    )

    def with_bytes(data: Column) -> Column:
        return F.transform(
            "pieces",
            lambda chunk: chunk.withField(
                "text", F.substring(data, chunk.start + 1, chunk.length)
            ),
        )

    join_condition = F.expr("doc_id <=> holder AND edition = its_edition")
    chunk_bytes = texts.join(
        materialize_as_parquet(chunks_by_doc), join_condition
    ).select(F.inline(let(F.col("text"), with_bytes)))
    return materialize_as_parquet(chunk_bytes.drop("start").distinct())


def _find_repeated_spans(
    texts: DataFrame, length: int, anchor_length: int, max_anchor_bytes: int
) -> DataFrame:
    """Return the key, ``start`` and ``stop`` of each run of repeated windows. Spans may overlap."""
    chunks = _find_candidate_chunks(texts, length, anchor_length)
    chunk_bytes = _extract_chunk_bytes(texts, chunks)

    def index_chunks(df: DataFrame) -> DataFrame:
        blocks = df.repartition("anchor").sortWithinPartitions("anchor")
        schema = "anchor long, digest long, begin int, end int"
        return blocks.mapInArrow(partial(_index, length=length), schema)

    anchor_sizes = chunk_bytes.groupBy("anchor").agg(F.sum("length").alias("bytes"))
    skewed_anchors = anchor_sizes.filter(F.col("bytes") > max_anchor_bytes)
    if (
        anchor_length == length
        or (skewed_anchors := materialize_as_parquet(skewed_anchors)).isEmpty()
    ):
        spans = index_chunks(chunk_bytes)
    else:
        skewed_chunks = chunk_bytes.join(skewed_anchors, "anchor", "semi").select(
            *_CHUNK_KEY, "copies", "text"
        )
        skewed_chunks = materialize_as_parquet(
            skewed_chunks.toDF(*DOC_KEY, "copies", "text").repartition("edition")
        )
        spans = index_chunks(chunk_bytes.join(skewed_anchors, "anchor", "anti"))
        spans = spans.union(
            _find_repeated_spans(skewed_chunks, length, length, max_anchor_bytes)
        )
    chunk_spans = chunks.join(materialize_as_parquet(spans), _CHUNK_KEY)
    return chunk_spans.selectExpr(
        *DOC_KEY, "start + begin AS start", "start + end AS stop"
    )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. Input must be sorted and contain no nested spans."""
    start_spans = F.filter(
        spans, lambda span, i: (i == 0) | (span.start > F.get(spans, i - 1).stop)
    )
    end_spans = F.filter(
        spans,
        lambda span, i: F.coalesce(span.stop < F.get(spans, i + 1).start, F.lit(True)),
    )
    return F.zip_with(
        start_spans,
        end_spans,
        lambda a, b: F.struct(a.start.alias("start"), b.stop.alias("stop")),
    )


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = 200, max_anchor_bytes: int = 1 << 19
) -> DataFrame:
    """Remove every UTF-8 byte covered by a repeated substring of at least ``min_bytes`` bytes.

    All occurrences are removed, within and across documents, including overlapping ones. Matches
    never cross document boundaries. Duplicate rows count as separate occurrences. Null, empty and
    short texts are unchanged. ``max_anchor_bytes`` limits memory per task and does not affect the
    result.

    Adds ``removed``, the maximal removed spans as ``start`` and ``stop`` byte offsets into the
    input, and ``kept``, the remaining bytes. ``text`` is set to the decoded remaining bytes, with
    U+FFFD replacing any partially removed character. A null text stays null and has no bytes.
    """
    if (
        not 0 < min_bytes <= 1000
        or max_anchor_bytes > bwt.MAX_BLOCK_BYTES - _BLOCK_BYTES
    ):
        raise ValueError(
            "min_bytes must be from 1 to 1000, and one anchor must fit into a block"
        )
    text_bytes = text_or_empty().cast("binary").alias("text")
    texts = docs.select(
        *key_columns(), F.lit(1).cast("long").alias("copies"), text_bytes
    )
    repeated_spans = _find_repeated_spans(
        texts, min_bytes, max(1, min_bytes // 4), max_anchor_bytes
    )
    sorted_spans = F.sort_array(F.collect_list(F.struct("start", "stop")))
    merged_spans = repeated_spans.groupBy(DOC_KEY).agg(
        let(sorted_spans, _merge_spans).alias("spans")
    )

    def build_output_columns(result: Column) -> dict[str, Column]:
        return {"removed": F.coalesce(result.spans, F.array())}

    return (
        join_document_results(
            docs, materialize_as_parquet(merged_spans), build_output_columns
        )
        .withColumn("kept", remove_spans(text_or_empty(), F.col("removed")))
        .withColumn(
            "text", F.expr("if(isnull(text), NULL, make_valid_utf8(string(kept)))")
        )
    )
