"""Mix sources to target weights using systematic sampling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windrow.llm.documents import (
    DOC_KEY,
    WORD_PATTERN,
    key_columns,
    text_or_empty,
    join_document_results,
)
from windrow.operators.numbering import explode_range, number_rows
from windrow.workspace import materialize_lookup, materialize_as_parquet

# Sum expected copy counts as decimals so that the result does not depend on partitioning.
_DECIMALS = 12
_DECIMAL_TYPE = f"decimal(18, {_DECIMALS})"


def _join_on_source(left: DataFrame, right: DataFrame, *extra_keys: str) -> DataFrame:
    """Left join on ``source`` and ``extra_keys`` using null-safe equality."""
    join_keys = ("source", *extra_keys)
    right_aliases = {name: f"their_{name}" for name in join_keys}
    condition = F.expr(
        " AND ".join(f"{name} <=> {right_aliases[name]}" for name in join_keys)
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, "left").drop(
        *right_aliases.values()
    )


def assign_round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return one ``source`` and ``weight`` row per source, assigning ``weights`` round-robin.

    Sources are ordered by code point, nulls last.
    """
    sources = materialize_as_parquet(docs.select("source").distinct())
    weight_index = (F.col("turn") % len(weights)).cast("int")
    weight = F.lit([float(weight) for weight in weights])[weight_index].alias("weight")
    return number_rows(sources, "turn", [F.asc_nulls_last("source")]).select(
        "source", weight
    )


def with_source_targets(
    sources: DataFrame, share: float, max_repeats: float
) -> DataFrame:
    """Add each source's ``target`` size, computed from ``source_size`` and ``weight``.

    ``share`` of the total size is allocated in proportion to weight. Each source is capped at
    ``max_repeats`` times its size, and the excess is iteratively redistributed to sources below
    their cap. Each iteration collects only three sums to the driver, so this scales to any number
    of sources.
    """
    cap = F.col("source_size") * float(max_repeats)
    weight = F.col("weight")
    scale = 0.0
    while True:
        is_capped = cap <= weight * scale
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        next_scale = (
            (share * total_size - (capped_size or 0.0)) / uncapped_weight
            if uncapped_weight
            else scale
        )
        if next_scale <= scale:
            return sources.withColumn("target", F.least(cap, weight * scale))
        scale = next_scale


def _with_prefix_sum(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``expected`` within each source.

    Rows are range-partitioned so that a large source is summed in parallel. Only the partition
    totals are combined.
    """
    partitioned = df.repartitionByRange("source", *order_by).withColumn(
        "part", F.spark_partition_id()
    )
    partitioned = materialize_as_parquet(partitioned)
    source_window = Window.partitionBy("source").orderBy("part")
    offsets = (
        partitioned.groupBy("source", "part")
        .agg(F.sum("expected").alias("total"))
        .withColumn(
            "offset",
            F.sum("total").over(source_window).cast(f"decimal(30, {_DECIMALS})"),
        )
        .selectExpr("source", "part", "offset - total AS offset")
    )
    partition_window = Window.partitionBy("source", "part").orderBy(*order_by)
    running_total = F.sum("expected").over(
        partition_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        _join_on_source(partitioned, materialize_lookup(offsets), "part")
        .withColumn("before", F.col("offset") + running_total - F.col("expected"))
        .drop("part", "offset")
    )


def build_mixing_plan(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_repeats: float = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute the ``copies`` of each document needed to reach each source's target word count.

    ``weights`` has one ``source`` and ``weight`` row per source. Missing sources get weight 0, and
    null is treated as a separate source. A document's expected copy count is
    ``target / source_size``. The cumulative sum of these counts, shifted by one seeded offset per
    source, gives each document an interval, and it is sampled once per integer in that interval.
    Because documents are sorted by size, with ties broken by a seeded hash, a source deviates from
    its target by less than its largest document. The result is deterministic.

    Texts without words are never sampled. Duplicate rows are grouped into one document and counted
    in ``rows``; each is sampled ``copies`` times. The result has one row per source and document
    key, with ``size`` in words, ``source_size`` and ``target``.
    """
    size = (
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long").alias("size")
    )
    doc_sizes = docs.select("source", *key_columns(), size).groupBy(
        "source", *DOC_KEY, "size"
    )
    doc_sizes = materialize_as_parquet(doc_sizes.agg(F.count("*").alias("rows")))
    word_count = F.col("size") * F.col("rows")
    sources = doc_sizes.groupBy("source").agg(F.sum(word_count).alias("source_size"))
    sources = _join_on_source(
        sources, weights.select("source", F.col("weight").cast("double"))
    )
    targets = with_source_targets(
        materialize_as_parquet(sources.fillna({"weight": 0.0})), share, max_repeats
    )

    rate = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(
        0
    )
    doc_rates = _join_on_source(doc_sizes, targets.drop("weight")).withColumn(
        "expected", rate.cast(_DECIMAL_TYPE)
    )
    cumulative = _with_prefix_sum(
        doc_rates, [word_count, F.xxhash64(F.lit(seed), *DOC_KEY), *DOC_KEY]
    )
    random_offset = (
        F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(10**_DECIMALS)) / 10**_DECIMALS
    )
    start = F.col("before") + random_offset.cast(_DECIMAL_TYPE)
    copy_count = F.floor(start + F.col("expected")) - F.floor(start)
    return cumulative.withColumn("copies", copy_count.cast("int")).drop(
        "expected", "before"
    )


def apply_mixing_plan(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Emit the row copies planned by :func:`build_mixing_plan`, numbered from 1 in ``copy_no``."""
    copies = materialize_as_parquet(plan.select("source", *DOC_KEY, "copies"))
    joined = join_document_results(
        docs, copies, lambda result: {"copy_no": result.copies}, ["source"]
    )
    return joined.withColumn("copy_no", explode_range(1, F.col("copy_no")))
