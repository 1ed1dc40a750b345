"""Last-write-wins deduplication for append-only tables."""

import math
from collections import Counter
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windrow.workspace import (
    broadcast_if_small,
    get_parallelism,
    create_local_dataframe,
    estimate_partition_count,
)

# Lower bound on the target task size, to avoid tiny tasks and small output files.
_MIN_ROWS_PER_TASK = 50_000
# Only rows beyond this multiple of the approximate distinct key count are treated as duplicates.
_ESTIMATE_MARGIN = 1.25


def keep_latest(
    rows: DataFrame, key: Sequence[str], *order: str, **aggregates: Column
) -> DataFrame:
    """Deduplicate by ``key``, keeping the entire row with the highest ``order``.

    Rows with the same key and ``order`` must be exact duplicates. ``aggregates`` are additional
    columns computed over all rows of each key.

    Uses an aggregation rather than a ranking window, so each map task shuffles at most one row per
    key, regardless of skew. With a single order column, each value column gets its own ``max_by``,
    which keeps numeric rows in Spark's hash aggregate; a struct would force a sort.
    """
    value_cols = [name for name in rows.columns if name not in key]
    extra_aggs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    groups = rows.groupBy(*key)
    if len(order) == 1:
        latest_values = (
            F.expr(f"max_by(`{name}`, `{order[0]}`) AS `{name}`") for name in value_cols
        )
        return groups.agg(*latest_values, *extra_aggs)
    latest_row = F.max_by(F.struct(*value_cols), F.struct(*order)).alias("winner")
    return groups.agg(latest_row, *extra_aggs).select(*key, "winner.*", *aggregates)


def _rows_per_task(rows: DataFrame, count: int) -> int:
    n_tasks = max(estimate_partition_count(count), get_parallelism(rows.sparkSession))
    return max(math.ceil(count / n_tasks), _MIN_ROWS_PER_TASK)


def pre_deduplicate_if_skewed(
    rows: DataFrame,
    key: Sequence[str],
    order: Column | str,
    groups: DataFrame | None = None,
) -> tuple[DataFrame, Counter]:
    """Return rows for :func:`keep_latest_by_partition` and approximate row counts per ``part``.

    Deduplicates only if a partition has enough duplicates for a single hot key to overload a task.
    ``groups`` holds the ``part`` and ``count`` of groups of rows, where no key spans two groups. If
    every group fits in a task then so does every key, and the scan of ``rows`` is skipped.
    """
    if groups is not None:
        partition_stats = (
            groups.groupBy("part").agg(F.sum("count"), F.max("count")).collect()
        )
        row_counts = Counter({part: count for part, count, _ in partition_stats})
        if max((count for *_, count in partition_stats), default=0) <= _rows_per_task(
            rows, row_counts.total()
        ):
            return rows, row_counts
    count_aggs = F.count("*"), F.approx_count_distinct(F.xxhash64(*key))
    partition_stats = rows.groupBy("part").agg(*count_aggs).collect()
    row_counts = Counter({part: count for part, count, _ in partition_stats})
    rows_per_task = _rows_per_task(rows, row_counts.total())
    if all(
        count - n_keys * _ESTIMATE_MARGIN <= rows_per_task
        for _, count, n_keys in partition_stats
    ):
        return rows, row_counts
    if isinstance(order, str):
        deduplicated = keep_latest(rows, key, order)
    else:
        deduplicated = keep_latest(
            rows.withColumn("_order", order), key, "_order"
        ).drop("_order")
    return deduplicated, Counter({part: n_keys for part, _, n_keys in partition_stats})


def keep_latest_by_partition(
    rows: DataFrame, key: Sequence[str], order: Column | str, row_counts: Counter
) -> DataFrame:
    """Deduplicate like :func:`keep_latest` and cluster by ``part`` for writing, in one shuffle.

    The key must determine the partition. Partitions get contiguous ranges sized by ``row_counts``,
    split into equal-sized tasks, so a large partition spans several tasks and small ones share one.
    """
    rows_per_task = _rows_per_task(rows, row_counts.total())
    partition_ranges = zip(
        row_counts, accumulate(row_counts.values(), initial=0), row_counts.values()
    )
    layout = create_local_dataframe(
        rows.sparkSession, partition_ranges, "laid string, start bigint, size bigint"
    )
    row_offset = F.col("start") + F.pmod(F.xxhash64(*key), F.col("size"))
    dedup_window = Window.partitionBy("part", "task", *key).orderBy(F.desc(order))
    return (
        rows.join(broadcast_if_small(layout, len(row_counts)), F.expr("part <=> laid"))
        .select(*rows.columns, (row_offset / rows_per_task).cast("int").alias("task"))
        .repartitionById(max(1, math.ceil(row_counts.total() / rows_per_task)), "task")
        .withColumn("is_newest", F.row_number().over(dedup_window) == 1)
        .filter("is_newest")
        .select(rows.columns)
    )
