"""Five-stage pipeline that builds a training mix from raw documents, checkpointing each stage.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``documents``, ``labels``
and ``benchmark`` tables. Stages return the ``documents`` columns and drop extra input columns.
Nulls, empty texts and duplicate rows are handled as documented by each operator, and empty input
produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windrow.llm.decontamination import with_contamination
from windrow.llm.line_dedup import drop_common_lines
from windrow.llm.mixing import (
    assign_round_robin_weights,
    apply_mixing_plan,
    build_mixing_plan,
)
from windrow.llm.queries import SOURCE_WEIGHTS, TOXICITY_THRESHOLD, read_corpus_table
from windrow.llm.simhash import drop_near_duplicates
from windrow.llm.toxicity import fit_toxicity, with_toxicity
from windrow.sources.filesystem import Folder, generate_staging_name
from windrow.workspace import generate_scratch_path

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a model on labelled documents and drop toxic rows. Null and empty texts are kept."""
    training_df = read_corpus_table(spark, sf_dir, "documents")
    model = fit_toxicity(training_df, read_corpus_table(spark, sf_dir, "labels"))
    scored_df = with_toxicity(docs.select(COLUMNS), model)
    return scored_df.filter(F.col("toxicity") < TOXICITY_THRESHOLD).select(COLUMNS)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many documents and recompute ``n_chars``. No rows are dropped."""
    n_chars = F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return (
        drop_common_lines(docs.select(COLUMNS))
        .withColumn("n_chars", n_chars)
        .select(COLUMNS)
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-ID row in each SimHash cluster. Texts with no words form one cluster."""
    return drop_near_duplicates(docs.select(COLUMNS), shingle_words=3, radius=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents covering at least half of a benchmark item. Null and empty texts are kept."""
    benchmark_df = read_corpus_table(spark, sf_dir, "benchmark")
    annotated_df = with_contamination(docs.select(COLUMNS), benchmark_df)
    return annotated_df.filter(~F.col("contaminated")).select(COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights, and add ``copy_no``.

    Texts with no words contribute nothing to the mix and are excluded.
    """
    docs = docs.select(COLUMNS)
    return apply_mixing_plan(
        docs, build_mixing_plan(docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS))
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_boilerplate),
    ("simhash_near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and return the training mix.

    Each stage writes Parquet to a staging directory in ``out_dir``, which is renamed once the write
    completes. A rerun skips stages whose output already exists.
    """
    output_folder = Folder(spark, out_dir or generate_scratch_path(spark, "corpus"))
    docs = read_corpus_table(spark, sf_dir, "documents")
    for stage_name, stage in STAGES:
        if not output_folder.glob(stage_name):
            staging_name = generate_staging_name()
            stage(spark, docs, sf_dir).write.parquet(output_folder.path(staging_name))
            output_folder.rename(staging_name, stage_name)
        docs = spark.read.parquet(output_folder.path(stage_name))
    return docs
