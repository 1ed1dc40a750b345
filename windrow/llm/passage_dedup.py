"""Deduplicate passages by hashing lines or paragraphs, keeping only the first occurrence.

Units are normalised, hashed and grouped by digest across the corpus, and all but the first-ranked
occurrence are removed. Hashing whole units misses passages embedded within a unit, so sliding word
windows can optionally be deduplicated in the same way.
"""

import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from windrow.llm import word_windows
from windrow.llm.documents import (
    DOC_KEY,
    doc_id_sort_key,
    key_columns,
    text_or_empty,
    join_document_results,
)
from windrow.llm.expressions import let, remove_spans
from windrow.llm.word_windows import UTF8_ERROR_HANDLER, lowered
from windrow.workspace import materialize_as_parquet

# Concatenating a text's units reproduces the text. Sentences are lines split after
# sentence-ending punctuation.
UNIT_PATTERNS = {
    "paragraph": r"(?s).+?(?:\n\s*\n|\Z)",
    "line": r"[^\n]*\n|[^\n]+",
    "sentence": r"[^\n.!?。]*+[.!?。]++ *+|[^\n]++|\n",
}
_UNITS_TYPE = pa.list_(
    pa.struct(
        {"digest": pa.binary()} | dict.fromkeys(("words", "start", "stop"), pa.int32())
    )
)
# Composite key of two hashes that identifies a word sequence.
_WINDOW_KEY = ["anchor", "digest"]
_SPAN_COLUMNS = [*DOC_KEY, "start", "stop", "first"]


def _iter_units(
    text: bytes, pattern: re.Pattern
) -> Iterator[tuple[bytes, int, int, int]]:
    stop = 0
    for unit in pattern.findall(text.decode(errors=UTF8_ERROR_HANDLER)):
        encoded = unit.encode(errors=UTF8_ERROR_HANDLER)
        start, stop = stop, stop + len(encoded)
        if words := lowered(encoded).split():
            yield xxhash.xxh3_128_digest(b" ".join(words)), len(words), start, stop


def _extract_units(text: Column, pattern: str) -> Column:
    """Return the digest, word count and byte offsets of each non-blank unit."""
    compiled = re.compile(pattern, re.ASCII)

    @F.arrow_udf(from_arrow_type(_UNITS_TYPE))
    def hash_units(texts: pa.Array) -> pa.Array:
        return pa.array(
            [list(_iter_units(text.as_py(), compiled)) for text in texts], _UNITS_TYPE
        )

    # Mark the UDF nondeterministic so Spark does not evaluate it again to filter out empty arrays.
    return hash_units.asNondeterministic()(text.cast("binary"))


def _occurrence_sort_key() -> Column:
    """Return a sort key that orders the occurrence to keep first."""
    return F.struct(
        F.isnull("rank").alias("unranked"), "rank", doc_id_sort_key("start").alias("at")
    )


def _find_duplicate_occurrences(units: DataFrame, keys: list[str]) -> DataFrame:
    """Return each repeat of an earlier unit, with the earliest occurrence in ``first``."""
    first_occurrences = units.groupBy(keys).agg(
        F.min(_occurrence_sort_key()).alias("first"), F.count("*").alias("seen")
    )
    repeated = units.join(
        materialize_as_parquet(first_occurrences.where("seen > 1").drop("seen")), keys
    )
    return repeated.where(_occurrence_sort_key() != F.col("first")).drop(*keys, "rank")


def _find_repeated_unit_spans(
    texts: DataFrame, pattern: str, min_words: int
) -> DataFrame:
    """Return spans of consecutive duplicate units that total at least ``min_words`` words."""
    units = materialize_as_parquet(
        texts.select(
            *DOC_KEY, "rank", _extract_units(text_or_empty(), pattern).alias("units")
        )
        .select(*DOC_KEY, "rank", F.posexplode("units").alias("ordinal", "unit"))
        .select(*DOC_KEY, "rank", "ordinal", "unit.*")
    )
    run_id = F.col("ordinal") - F.row_number().over(
        Window.partitionBy(DOC_KEY).orderBy("ordinal")
    )
    return materialize_as_parquet(
        _find_duplicate_occurrences(units, ["digest"])
        .distinct()
        .withColumn("run", run_id)
        .groupBy(*DOC_KEY, "run")
        .agg(
            F.min("start").alias("start"),
            F.max("stop").alias("stop"),
            F.min_by("first", "start").alias("first"),
            F.sum("words").alias("words"),
        )
        .where(F.col("words") >= min_words)
        .select(_SPAN_COLUMNS)
    )


def _filter_candidate_chunks(chunks: DataFrame) -> DataFrame:
    """Keep chunks that may share a window with another chunk or repeat one internally."""
    occurrence_count = F.sum(1 + F.col("recurs").cast("int")).alias("sightings")
    anchors = (
        chunks.groupBy("anchor")
        .agg(occurrence_count)
        .where("sightings > 1")
        .select("anchor")
    )
    return materialize_as_parquet(
        chunks.join(materialize_as_parquet(anchors), "anchor", "semi")
    )


def _extract_windows(texts: DataFrame, chunks: DataFrame, length: int) -> DataFrame:
    """Return the word windows in ``chunks``, with offsets relative to the full text."""
    chunk_list = F.collect_list(F.struct("anchor", "start", "stop")).alias("pieces")
    chunks_by_doc = materialize_as_parquet(
        chunks.groupBy(*DOC_KEY, "rank").agg(chunk_list)
    )

    def build_excerpt_columns(result: Column) -> dict[str, Column]:
        def extract_excerpt(data: Column, chunk: Column) -> Column:
            text = F.substring(data, chunk.start + 1, chunk.stop - chunk.start).cast(
                "string"
            )
            offset = chunk.start.alias("offset")
            return F.struct(chunk.anchor.alias("anchor"), offset, text.alias("text"))

        def extract_excerpts(data: Column) -> Column:
            return F.transform(
                result.pieces, lambda chunk: extract_excerpt(data, chunk)
            )

        return {"excerpts": let(F.col("text").cast("binary"), extract_excerpts)}

    excerpts = join_document_results(
        texts, chunks_by_doc, build_excerpt_columns, ["rank"]
    ).select(*DOC_KEY, "rank", F.inline("excerpts"))
    absolute_offsets = {
        name: F.col(name) + F.col("offset") for name in ("start", "stop")
    }
    return materialize_as_parquet(
        word_windows.windows(excerpts, length)
        .withColumns(absolute_offsets)
        .drop("offset")
    )


def _find_repeated_word_spans(texts: DataFrame, length: int) -> DataFrame:
    """Return overlapping spans covering every ``length``-word window that occurred earlier.

    One digest per window would be larger than the corpus, so windows are hashed in chunks (see
    ``anchors``). A duplicate chunk is removed entirely. Only first occurrences with a shared
    anchor, which lie at passage boundaries and around edits, are hashed window by window.
    """
    chunks = _filter_candidate_chunks(
        materialize_as_parquet(word_windows.pieces(texts, length))
    )
    first_chunk = F.min(
        F.struct(_occurrence_sort_key().alias("first"), "stop", "recurs")
    ).alias("piece")
    first_occurrences = materialize_as_parquet(
        chunks.groupBy(_WINDOW_KEY).agg(first_chunk).select(*_WINDOW_KEY, "piece.*")
    )
    duplicate_chunks = chunks.join(
        first_occurrences.select(*_WINDOW_KEY, "first"), _WINDOW_KEY
    ).where(_occurrence_sort_key() != F.col("first"))

    distinct_chunks = first_occurrences.select(
        "anchor", "first.rank", "first.at.*", "stop", "recurs"
    )
    windows = _extract_windows(texts, _filter_candidate_chunks(distinct_chunks), length)
    repeated_digests = materialize_as_parquet(
        windows.groupBy("digest").count().where("count > 1").select("digest")
    )
    duplicate_windows = _find_duplicate_occurrences(
        materialize_as_parquet(windows.join(repeated_digests, "digest", "semi")),
        _WINDOW_KEY,
    )
    return duplicate_chunks.select(_SPAN_COLUMNS).union(
        duplicate_windows.select(_SPAN_COLUMNS)
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into a sorted ``passages`` array per document."""
    origin_columns = {
        f"first_{name}": F.col(f"first.at.{name}") for name in ("doc_id", "start")
    }
    doc_window = Window.partitionBy(DOC_KEY).orderBy("start", *origin_columns)
    preceding_frame = doc_window.rowsBetween(Window.unboundedPreceding, -1)
    full_frame = doc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # A passage ends at the maximum stop offset seen before the next passage starts.
    stop = F.coalesce(F.lead("reached").over(doc_window), "last").alias("stop")
    return (
        spans.withColumns(origin_columns)
        .drop("first")
        .withColumns(
            {
                "reached": F.max("stop").over(preceding_frame),
                "last": F.max("stop").over(full_frame),
            }
        )
        .where("reached IS NULL OR start > reached")
        .withColumn("passage", F.struct("start", stop, *origin_columns))
        .groupBy(DOC_KEY)
        .agg(F.sort_array(F.collect_list("passage")).alias("passages"))
    )


def remove_repeated_passages(
    docs: DataFrame,
    unit: str = "line",
    min_words: int = 50,
    rank: Column | str = "doc_id",
    inside_units: bool = False,
) -> DataFrame:
    """Remove duplicate paragraphs, lines or sentences within and across documents.

    Units are compared after normalising case and whitespace. The first occurrence is kept, ordered
    by ``rank`` (nulls last), then ``doc_id`` (nulls last), text hash and position. Consecutive
    duplicate units form a passage, which is removed only if it has at least ``min_words`` words,
    so that common phrases in original text are preserved; 0 removes every duplicate. Blank units
    are removed only inside a passage. Duplicate rows are treated as one document and are not
    deduplicated against each other.

    ``inside_units`` also removes any ``min_words`` consecutive words that occurred earlier,
    regardless of unit boundaries. If a text repeats with a shorter period, one period is kept.

    Updates ``text`` (preserving nulls) and adds ``removed``, with one entry per passage: its UTF-8
    byte offsets ``start`` and ``stop`` in the input, plus ``first_doc_id`` and ``first_start``,
    which locate the first occurrence of its leading unit or word sequence.
    """
    if inside_units and min_words < 1:
        raise ValueError("passages inside units need a positive min_words")
    rank = F.col(rank) if isinstance(rank, str) else rank
    texts = docs.select(*key_columns(), rank.alias("rank"), "text")
    spans = _find_repeated_unit_spans(texts, UNIT_PATTERNS[unit], min_words)
    if inside_units:
        spans = spans.union(_find_repeated_word_spans(texts, min_words))

    def build_output_columns(result: Column) -> dict[str, Column]:
        deduplicated_text = remove_spans(F.col("text"), result.passages).cast("string")
        return {
            "text": F.when(result.isNull(), F.col("text")).otherwise(deduplicated_text),
            "removed": F.coalesce(result.passages, F.array()),
        }

    return join_document_results(
        docs, materialize_as_parquet(_merge_spans(spans)), build_output_columns
    )
