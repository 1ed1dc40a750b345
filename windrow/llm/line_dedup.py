"""Line dedup: drop boilerplate, the lines that many documents share. Built-in functions only."""

from string import ascii_lowercase, ascii_uppercase, whitespace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windrow.llm.documents import (
    DOC_KEY,
    key_columns,
    text_or_empty,
    join_document_results,
)
from windrow.llm.expressions import digest, let
from windrow.workspace import materialize_as_parquet


def _ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only. ``lower`` does the same to ASCII text, several times faster."""
    is_ascii = F.length(text) == F.octet_length(text)
    translated = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.when(is_ascii, F.lower(text)).otherwise(translated)


def _remove_lines(lines: Column, positions: Column) -> Column:
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), positions)
    return F.array_join(F.transform(kept, lambda position: lines[position]), "\n")


def drop_common_lines(
    docs: DataFrame, min_documents: int = 5, min_chars: int = 40
) -> DataFrame:
    """Drop the lines found in ``min_documents`` documents from all but the one of largest id.

    Texts are split at ``\\n``; null and empty ones have one empty line. Lines are compared without
    ASCII white space at their ends and with A-Z lower-cased, and stay if they then have fewer than
    ``min_chars`` code points. Documents are counted by distinct id: rows that share an id count
    once and all keep a line if that id is the largest; rows without one neither count nor keep it.

    Sets ``text`` (null stays null) and adds ``n_lines``, before dropping, and ``n_dropped``.
    """
    lines = F.split(text_or_empty(), "\n")
    stripped = F.btrim("line", F.lit(whitespace))
    hashed = materialize_as_parquet(
        docs.select(*key_columns(), "text")
        .select(*DOC_KEY, F.posexplode(lines).alias("position", "line"))
        .filter(F.length(stripped) >= min_chars)
        .select(*DOC_KEY, "position", digest(_ascii_lower(stripped)).alias("digest"))
    )
    common = (
        hashed.groupBy("digest")
        .agg(
            F.count_distinct("doc_id").alias("holders"), F.max("doc_id").alias("keeper")
        )
        .filter(F.col("holders") >= min_documents)
    )
    dropped = (
        hashed.join(materialize_as_parquet(common), "digest")
        .filter("NOT doc_id <=> keeper")
        .groupBy(DOC_KEY)
        .agg(F.collect_set("position").alias("positions"))
    )

    def outputs(found: Column) -> dict[str, Column]:
        shortened = let(
            lines, lambda all_lines: _remove_lines(all_lines, found.positions)
        )
        return {
            "text": F.when(found.isNull(), F.col("text")).otherwise(shortened),
            "n_lines": F.size(lines).cast("long"),
            "n_dropped": F.zeroifnull(F.array_size(found.positions)).cast("long"),
        }

    return join_document_results(docs, materialize_as_parquet(dropped), outputs)
