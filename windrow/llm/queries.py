"""Queries that apply the operators to full stored tables with production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from windrow.llm.decontamination import with_contamination
from windrow.llm.documents import text_or_empty
from windrow.llm.expressions import total_span_bytes
from windrow.llm.line_dedup import drop_common_lines
from windrow.llm.mixing import assign_round_robin_weights, build_mixing_plan
from windrow.llm.passage_dedup import remove_repeated_passages
from windrow.llm.simhash import find_near_duplicate_groups
from windrow.llm.suffix_dedup import remove_repeated_substrings
from windrow.llm.token_counts import Vocabulary, with_token_counts
from windrow.llm.toxicity import fit_toxicity, with_toxicity
from windrow.llm.warc import resolve_page_captures, read_warc, write_warc
from windrow.operators.numbering import explode_range
from windrow.sources.catalog import table_path
from windrow.workspace import generate_scratch_path

SOURCE_WEIGHTS = (1, 2, 3)
TOXICITY_THRESHOLD = 0.3


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the ``documents``, ``labels``, ``benchmark`` or ``pages`` table."""
    return spark.read.parquet(table_path(data_dir, name))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics after removing all repeated 200-byte substrings."""
    cleaned = remove_repeated_substrings(
        read_corpus_table(spark, data_dir, "documents"), min_bytes=200
    )
    n_removed = total_span_bytes(F.col("removed"))
    return cleaned.select(
        "doc_id",
        (F.length("kept") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and near-duplicate group.

    Uses 3-word shingles and links fingerprints within a Hamming distance of 3.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_near_duplicate_groups(docs, shingle_words=3, radius=3).select(
        "doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def token_counts(
    spark: SparkSession, data_dir: str, model_file: str | None = None
) -> DataFrame:
    """Count tokens per document with a SentencePiece model, by default from ``TOKENIZER_DIR``."""
    model_file = model_file or os.path.join(
        os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"
    )
    docs = read_corpus_table(spark, data_dir, "documents")
    docs_with_counts = with_token_counts(
        docs, Vocabulary.from_sentencepiece(model_file)
    )
    n_bytes = F.octet_length(text_or_empty()).cast("long").alias("n_bytes")
    return docs_with_counts.select("doc_id", n_bytes, "n_tokens")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of at least 50 words, returning the remaining text and removed spans.

    A passage is a run of duplicate lines, or a run of words that starts or ends inside a line.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    cleaned = remove_repeated_passages(
        docs, unit="line", min_words=50, inside_units=True
    )
    return cleaned.select(
        "doc_id",
        total_span_bytes(F.col("removed")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        "removed",
        F.col("text").alias("kept_text"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count in a corpus-sized mix with up to 3 repeats."""
    docs = read_corpus_table(spark, data_dir, "documents")
    plan = build_mixing_plan(
        docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS), share=1.0, max_repeats=3
    )
    return plan.withColumn("row", explode_range(1, F.col("rows"))).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def archived_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write pages to WARC, storing duplicate payloads as revisits, and read the captures back."""
    out_dir = out_dir or generate_scratch_path(spark, "warc")
    write_warc(
        read_corpus_table(spark, data_dir, "pages"), out_dir, min_revisit_bytes=0
    )
    return resolve_page_captures(read_warc(spark, out_dir))


COMMON_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, unnest(range(len(parts))) AS place
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
), keyed AS (
    SELECT *, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM lines
), common AS (
    SELECT line_key, max(doc_id) AS keeper FROM keyed WHERE length(line_key) >= 40
    GROUP BY line_key HAVING count(DISTINCT doc_id) >= 5
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (doc_id <> keeper) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place)
        FILTER (keeper IS NULL OR doc_id = keeper), '')) AS kept_sha256
FROM keyed LEFT JOIN common USING (line_key)
GROUP BY doc_id
"""


def common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics after deduplicating common lines.

    A line is common if it has at least 40 characters and appears in at least 5 documents.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    return drop_common_lines(docs, min_documents=5, min_chars=40).select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(text_or_empty(), 256).alias("kept_sha256"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, return the benchmark items that it covers by at least 50%."""
    docs = read_corpus_table(spark, data_dir, "documents")
    annotated = with_contamination(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    )
    return annotated.select("doc_id", "contaminated", "coverage", "leaked_items")


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a quarter of the ids for evaluation."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_toxicity(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~_is_held_out())
    )
    return with_toxicity(docs, model).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )
