"""Assign consecutive row numbers without a single-partition sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windrow.workspace import get_parallelism, materialize

_POSITIONS_PER_ROW = 128


def number_by_ranges(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[Column | str],
    range_id: Column,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Assign zero-based row numbers within each ``group_cols`` group, sorted by ``order_by``.

    ``range_id`` must split that ordering into a modest number of ascending ranges. Each range is
    numbered independently and offset by the row counts of the preceding ranges, so only those
    counts are processed in a single task.
    """
    partition_cols = [*group_cols, "_range"]
    ranged = df.withColumn("_range", range_id)
    running_window = Window.partitionBy(*group_cols).orderBy("_range")
    offsets = ranged.groupBy(partition_cols).count()
    offsets = offsets.select(
        *partition_cols,
        (F.sum("count").over(running_window) - F.col("count")).alias("_offset")
    )
    return (
        ranged.withColumn(
            output_col,
            F.row_number().over(Window.partitionBy(partition_cols).orderBy(*order_by)),
        )
        .join(offsets, partition_cols)
        .withColumn(output_col, F.col("_offset") + F.col(output_col) - 1)
        .drop("_range", "_offset")
    )


def with_sorted_ranges(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition by ``order_by`` to balance skewed data, and add ``range_id``.

    Spark picks the bounds by sampling, so the result is materialized to keep them stable across
    task retries.
    """
    ranged = df.repartitionByRange(*order_by).withColumn(
        "range_id", F.spark_partition_id()
    )
    return materialize(ranged)


def number_rows(
    df: DataFrame, output_col: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Assign global zero-based row numbers, sorted by ``order_by``."""
    ranged = with_sorted_ranges(df, order_by)
    return number_by_ranges(ranged, output_col, order_by, F.col("range_id")).drop(
        "range_id"
    )


def explode_range(first: Column | int, last: Column | int) -> Column:
    """Generate one row per integer in ``[first, last]``, or no rows if ``last < first``."""
    first, last = F.lit(first), F.lit(last)
    return F.explode(F.when(first <= last, F.sequence(first, last)))


def expand_over_positions(
    df: DataFrame, output_col: str, num_positions: int
) -> DataFrame:
    """Replicate each row for positions 0 to ``num_positions - 1`` to build a dense index.

    The rows are exploded in two stages with a repartition in between, because a small input would
    otherwise produce all of a large output in a single task.
    """
    spark = df.sparkSession
    num_partitions = max(
        get_parallelism(spark), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    start = F.col("_stretch") * _POSITIONS_PER_ROW
    stop = F.least(start + _POSITIONS_PER_ROW, F.lit(num_positions))
    return (
        df.withColumn(
            "_stretch", explode_range(0, (num_positions - 1) // _POSITIONS_PER_ROW)
        )
        .repartition(num_partitions, *df.columns, "_stretch")
        .withColumn(output_col, explode_range(start, stop - 1))
        .drop("_stretch")
    )
