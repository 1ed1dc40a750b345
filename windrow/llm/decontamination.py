"""Benchmark decontamination: find documents that contain most of a test item, in any order.

A *seed* is an n-gram of ``min_match`` words, and every match consists of seeds. A single corpus
scan reduces each document to the *excerpt* whose seeds pass a Bloom filter of benchmark seeds.
Excerpts and items are joined on seed, and each candidate pair that could reach the threshold is
scored by greedy string tiling. The filter size is capped; an oversized benchmark only causes more
false positives and therefore longer excerpts.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windrow.llm.batches import texts_to_bytes, split_text_batches, tokenize_words
from windrow.llm.documents import (
    DOC_KEY,
    key_columns,
    text_or_empty,
    join_document_results,
)
from windrow.llm.hashing import KarpRabin, mix_hash_bits
from windrow.llm.tiling import greedy_tiles
from windrow.workspace import materialize_as_parquet

# 16 MB of 64-bit words, giving a 0.1% false positive rate at five million benchmark words.
MAX_FILTER_WORDS = 1 << 21
# A seed's low bits select a filter word; the 6-bit field at each shift selects one bit in it.
_BLOOM_PROBE_SHIFTS = (40, 46, 52, 58)
_SCAN_BYTES = 1 << 20
_ITEM_KEY = ["item_id", "item_edition"]
_EXCERPT_SCHEMA = "doc_id long, edition long, words array<long>, positions array<int>, seeds array<long>"
_TILE_TYPE = pa.struct(
    {name: pa.int32() for name in ("item_start", "doc_start", "length")}
)
_OVERLAP_SCHEMA = (
    "doc_id long, edition long, item_id long, coverage double, "
    "tiles array<struct<item_start int, doc_start int, length int>>"
)


def _bloom_might_contain(seeds: np.ndarray, bloom: np.ndarray) -> np.ndarray:
    filter_words = bloom.take((seeds & np.uint64(len(bloom) - 1)).view(np.int64))
    hits = np.ones(len(seeds), np.uint64)
    for shift in _BLOOM_PROBE_SHIFTS:
        hits &= filter_words >> (seeds >> shift & 63)
    return hits.astype(bool)


def _build_bloom_filter(seeds: DataFrame) -> np.ndarray:
    size = min(MAX_FILTER_WORDS, 1 << (4 * seeds.count()).bit_length())
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))"
        for shift in _BLOOM_PROBE_SHIFTS
    )
    word_idx = F.col("seed").bitwiseAND(size - 1).alias("word")
    filter_words = (
        seeds.groupBy(word_idx).agg(F.expr(f"bit_or({mask_sql}) AS bits")).toArrow()
    )
    bloom = np.zeros(size, np.int64)
    bloom[filter_words["word"].to_numpy()] = filter_words["bits"].to_numpy()
    return bloom.view(np.uint64)


def _extract_excerpt_batches(
    batches: Iterator[pa.RecordBatch], min_match: int, bloom: Broadcast | None
) -> Iterator[pa.RecordBatch]:
    """Yield each text's seeds, filtered by ``bloom`` if given, and the hashed words they cover.

    Texts with no remaining seeds are dropped.
    """
    hasher = KarpRabin()
    for batch in split_text_batches(batches, _SCAN_BYTES):
        tokens, offsets = tokenize_words(batch["text"])
        word_hashes = mix_hash_bits(hasher.stretches(*texts_to_bytes(tokens)))
        seeds = mix_hash_bits(hasher.windows(word_hashes, min_match))
        starts = (
            np.flatnonzero(_bloom_might_contain(seeds, bloom.value))
            if bloom
            else np.arange(len(seeds))
        )
        row_idx = np.searchsorted(offsets, starts, "right") - 1
        in_bounds = starts + min_match <= offsets[row_idx + 1]
        starts, matched_rows = starts[in_bounds], np.unique(row_idx[in_bounds])
        covered_idx = np.unique(starts[:, None] + np.arange(min_match))
        positions = (
            covered_idx - offsets[np.searchsorted(offsets, covered_idx, "right") - 1]
        )

        row_offsets = np.append(offsets[matched_rows], len(word_hashes))
        word_offsets, seed_offsets = (
            idx.searchsorted(row_offsets).astype(np.int32)
            for idx in (covered_idx, starts)
        )
        excerpts = {
            "words": pa.ListArray.from_arrays(
                word_offsets, word_hashes[covered_idx].view(np.int64)
            ),
            "positions": pa.ListArray.from_arrays(
                word_offsets, positions.astype(np.int32)
            ),
            "seeds": pa.ListArray.from_arrays(
                seed_offsets, seeds[starts].view(np.int64)
            ),
        }
        yield pa.record_batch(
            {name: batch[name].take(matched_rows) for name in DOC_KEY} | excerpts
        )


def _extract_excerpts(
    docs: DataFrame, min_match: int, bloom: Broadcast | None = None
) -> DataFrame:
    texts = docs.select(
        *key_columns(), F.make_valid_utf8(text_or_empty()).alias("text")
    )
    excerpts = texts.mapInArrow(
        partial(_extract_excerpt_batches, min_match=min_match, bloom=bloom),
        _EXCERPT_SCHEMA,
    )
    return materialize_as_parquet(excerpts.distinct())


def _build_seed_index(items: DataFrame, min_match: int, threshold: float) -> DataFrame:
    """Return the seeds to use as join keys and the number of item words they must be able to cover.

    A seed common to many items would pair each of them with every document that contains it.
    Prefix filtering drops an item's most frequent seeds as long as they alone cannot reach the
    threshold, so no qualifying pair is lost.
    """
    min_overlap = F.greatest(F.floor(F.size("item_words") * threshold), F.lit(1)).alias(
        "needed"
    )
    seed_per_word = F.transform("item_words", lambda _, index: F.get("seeds", index))
    words = items.select(
        *_ITEM_KEY, min_overlap, F.posexplode(seed_per_word).alias("position", "seed")
    )
    seed_counts = materialize_as_parquet(
        words.dropna(subset="seed").groupBy("seed").agg(F.count("*").alias("holders"))
    )

    item_window = Window.partitionBy(_ITEM_KEY)
    covering_seeds_window = item_window.orderBy("position").rowsBetween(
        1 - min_match, 0
    )
    frequency_cutoff = F.max(
        F.when(F.col("rank") >= F.col("needed"), F.col("sharing"))
    ).over(item_window)
    pruned_word_count = F.count_if(F.col("sharing") > F.col("cutoff")).over(item_window)
    return (
        words.join(seed_counts, "seed", "left")
        .withColumn("sharing", F.max("holders").over(covering_seeds_window))
        .withColumn("rank", F.row_number().over(item_window.orderBy(F.desc("sharing"))))
        .withColumn("cutoff", frequency_cutoff)
        .withColumn("owed", F.col("needed") - pruned_word_count)
        .filter("holders <= cutoff")
        .select("seed", *_ITEM_KEY, "owed")
    )


def _tile_batches(
    batches: Iterator[pa.RecordBatch], min_match: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        coverages, tilings = [], []
        for item_words, words, positions in zip(
            batch["item_words"], batch["words"], batch["positions"]
        ):
            doc_words, doc_positions = [], []
            for word, position in zip(words.as_py(), positions.as_py()):
                if doc_positions and position != doc_positions[-1] + 1:
                    doc_words.append(None)
                    doc_positions.append(None)
                doc_words.append(word)
                doc_positions.append(position)
            tiles = sorted(greedy_tiles(item_words.as_py(), doc_words, min_match))
            coverages.append(sum(tile.length for tile in tiles) / len(item_words))
            tilings.append(
                [
                    (item_start, doc_positions[index], length)
                    for item_start, index, length in tiles
                ]
            )
        overlaps = batch.select([*DOC_KEY, "item_id"])
        overlaps = overlaps.append_column("coverage", pa.array(coverages, pa.float64()))
        yield overlaps.append_column("tiles", pa.array(tilings, pa.list_(_TILE_TYPE)))


def find_benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, min_match: int = 4, threshold: float = 0.5
) -> DataFrame:
    """Return pairs of document key and benchmark item with coverage of at least ``threshold``.

    ``benchmark`` has ``item_id`` and ``text``; duplicate rows count once, and null is a valid id.
    Words are lowercased alphanumeric tokens. ``coverage`` is the fraction of the item's words
    covered by ``tiles``, which are matches of at least ``min_match`` words at word offsets
    ``item_start`` and ``doc_start``. On either side, texts that are null or shorter than
    ``min_match`` words never match.
    """
    items = _extract_excerpts(
        benchmark.selectExpr("item_id AS doc_id", "text"), min_match
    )
    items = items.drop("positions").toDF(*_ITEM_KEY, "item_words", "seeds")
    bloom = _build_bloom_filter(items.select(F.explode("seeds").alias("seed")))
    excerpts = _extract_excerpts(
        docs, min_match, docs.sparkSession.sparkContext.broadcast(bloom)
    )

    candidates = (
        excerpts.select(*DOC_KEY, F.explode(F.array_distinct("seeds")).alias("seed"))
        .join(
            materialize_as_parquet(_build_seed_index(items, min_match, threshold)),
            "seed",
        )
        .groupBy(*DOC_KEY, *_ITEM_KEY, "owed")
        .count()
        .filter(F.col("count") * min_match >= F.col("owed"))
        .select(F.struct(*DOC_KEY, *_ITEM_KEY).alias("pair"))
    )

    def build_join_condition(join_keys: list[str]) -> Column:
        return F.expr(" AND ".join(f"pair.{key} <=> {key}" for key in join_keys))

    pairs = (
        candidates.join(excerpts, build_join_condition(DOC_KEY))
        .join(items, build_join_condition(_ITEM_KEY))
        .drop("pair", "seeds")
    )
    overlaps = pairs.mapInArrow(
        partial(_tile_batches, min_match=min_match), _OVERLAP_SCHEMA
    )
    return overlaps.filter(F.col("coverage") >= threshold)


def with_contamination(
    docs: DataFrame, benchmark: DataFrame, min_match: int = 4, threshold: float = 0.5
) -> DataFrame:
    """Annotate every row with the results of :func:`find_benchmark_overlaps`.

    Adds ``contaminated``, the sorted ``leaked_items``, and ``coverage``, which is the maximum
    over those items, or 0 for a clean document.
    """
    overlaps_by_doc = find_benchmark_overlaps(
        docs, benchmark, min_match, threshold
    ).groupBy(DOC_KEY)
    item_ids = F.sort_array(F.collect_set("item_id")).alias("items")
    contamination = materialize_as_parquet(
        overlaps_by_doc.agg(item_ids, F.max("coverage").alias("coverage"))
    )

    def build_output_columns(result: Column) -> dict[str, Column]:
        return {
            "contaminated": result.isNotNull(),
            "coverage": F.zeroifnull(result.coverage),
            "leaked_items": F.coalesce(result["items"], F.array()),
        }

    return join_document_results(docs, contamination, build_output_columns)
