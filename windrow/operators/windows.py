"""Sliding windows of past, current and target values per grid point, and related reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windrow.functions.keys import position_from_key
from windrow.functions.scores import all_finite
from windrow.functions.times import hour_interval, timestamp_literal
from windrow.operators.numbering import explode_range, number_by_ranges
from windrow.operators.readings import (
    get_latest_keyed_readings,
    point_count,
    point_keys,
)
from windrow.operators.series import (
    value_at_offset,
    values_at_offsets,
    explode_windows,
    build_split_blocks,
)
from windrow.operators.time_axis import TimeAxis, window_batch_index
from windrow.settings import (
    MODELLED_COLUMNS,
    POINT_COLUMNS,
    SPLITS,
    WIND_COLUMNS,
    WindowShape,
)

# Number of gradient accumulation steps per weight update.
BATCHES_PER_UPDATE = 192


def build_point_blocks(
    observations: DataFrame,
    axis: TimeAxis,
    shape: WindowShape,
    value_columns: Sequence[str],
    splits: Sequence[str],
    min_steps: int | None = None,
    **derived_columns: Column,
) -> DataFrame:
    """Build blocks of each point's readings and ``derived_columns``, leaving missing values null.

    Set ``min_steps`` to include partial windows at the end of a split that have at least that many
    targets.
    """
    value_columns = [*value_columns, *derived_columns]
    split_observations = axis.during(observations, splits).withColumns(derived_columns)
    readings = get_latest_keyed_readings(split_observations, axis, value_columns)
    min_span = shape.history + shape.stride * (min_steps or shape.steps)
    return build_split_blocks(
        readings, axis, value_columns, splits, min_span, reach=shape.span
    )


def build_dense_blocks(
    observations: DataFrame,
    axis: TimeAxis,
    shape: WindowShape,
    value_columns: Sequence[str],
    splits: Sequence[str] = SPLITS,
    points: DataFrame | None = None,
    fill_value: float | None = 0.0,
) -> DataFrame:
    """Build dense model input blocks for every point, using ``fill_value`` for missing values.

    ``points`` defaults to all points ever observed. Its extra columns pass through to the blocks.
    """
    readings = get_latest_keyed_readings(
        axis.during(observations, splits), axis, value_columns
    )
    points = point_keys(observations) if points is None else points
    return build_split_blocks(
        readings,
        axis,
        value_columns,
        splits,
        shape.span,
        members=points,
        fill=fill_value,
    )


def explode_steps(windows: DataFrame, shape: WindowShape) -> DataFrame:
    """Explode each window into one row per forecast ``step``."""
    return windows.withColumn("step", explode_range(1, shape.steps))


def target(column_name: str, shape: WindowShape) -> Column:
    """Return the window's observed value of ``column_name`` at the row's forecast ``step``."""
    return value_at_offset(column_name, f"step * {shape.stride} + {shape.history}")


def build_supervised_samples(
    observations: DataFrame, axis: TimeAxis, shape: WindowShape
) -> DataFrame:
    """Build both input states and the targets per window and point, zero-filling missing values."""

    def build_state(offset: int) -> Column:
        return F.array(*(value_at_offset(name, offset) for name in MODELLED_COLUMNS))

    array_columns = {
        "past_state": build_state(0),
        "now_state": build_state(shape.history),
    }
    array_columns |= {
        f"{name}_targets": values_at_offsets(name, shape.target_offsets)
        for name in MODELLED_COLUMNS
    }
    samples = explode_windows(
        build_dense_blocks(observations, axis, shape, MODELLED_COLUMNS)
    ).withColumns(array_columns)
    decoded_samples = axis.unkeyed(samples, "init_time", shape.history)
    return decoded_samples.select(
        "split", "window_idx", *POINT_COLUMNS, "init_time", *array_columns
    )


def count_windows(axis: TimeAxis, shapes: Sequence[WindowShape]) -> DataFrame:
    """Return the time range, window count and batch count for each split and window shape."""
    row_structs = [
        F.struct(
            F.lit(name).alias("split"),
            F.lit(shape.horizon).alias("forecast_hours"),
            F.lit(split.size).cast("long").alias("times"),
            timestamp_literal(split.first_time).alias("first_time"),
            timestamp_literal(split.last_time).alias("last_time"),
            F.lit(split.windows(shape.span)).cast("long").alias("windows"),
            F.ceil(F.lit(split.windows(shape.span) / shape.batch_size)).alias(
                "batches"
            ),
        )
        for name, split in axis.splits.items()
        for shape in shapes
    ]
    return axis.times.sparkSession.tvf.inline(F.array(*row_structs))


def compute_window_quality(
    observations: DataFrame, axis: TimeAxis, shape: WindowShape
) -> DataFrame:
    """Report whether each window has the expected time spacing and how much wind is zero-filled.

    The grid is pre-aggregated to one count per timestamp, and the windows slide over those counts.
    """
    offsets = [0, shape.history, *shape.target_offsets]
    wind_counts = (
        get_latest_keyed_readings(
            observations.withColumn("has_wind", all_finite(*WIND_COLUMNS)),
            axis,
            ["has_wind"],
        )
        .groupBy(position_from_key().alias("t_pos"))
        .agg(F.count_if("has_wind").alias("with_wind"))
        .join(axis.lookup(), "t_pos")
    )
    lead_offset = F.col("offset") - shape.history
    window_stats = (
        axis.windows(shape)
        .withColumn("offset", F.explode(F.lit(offsets)))
        .withColumn("t_pos", F.col("init_pos") + lead_offset)
        .join(wind_counts, "t_pos")
        .groupBy("split", "window_idx")
        .agg(
            F.min("valid_time").alias("past_time"),
            F.min("init_time").alias("init_time"),
            F.max("valid_time").alias("last_time"),
            F.every(
                F.col("valid_time") == F.col("init_time") + hour_interval(lead_offset)
            ).alias("on_clock"),
            F.sum("with_wind").alias("with_wind"),
        )
    )
    return (
        window_stats.withColumn("cells", point_count(observations) * len(offsets))
        .withColumn("filled_cells", F.col("cells") - F.col("with_wind"))
        .withColumn("filled_share", F.col("filled_cells") / F.col("cells"))
        .drop("cells", "with_wind")
    )


def build_shuffled_batches(
    axis: TimeAxis, shape: WindowShape, epochs: int, seed: int
) -> DataFrame:
    """Shuffle and batch the training windows per epoch, using a seeded hash for reproducibility."""
    hashed_windows = (
        axis.windows(shape, ["train"])
        .withColumn("epoch", explode_range(0, epochs - 1))
        .withColumn("draw", F.xxhash64(F.lit(seed), "epoch", "window_idx"))
    )
    hash_prefix = F.shiftright("draw", 58)
    ranked_windows = number_by_ranges(
        hashed_windows, "slot", ["draw", "window_idx"], hash_prefix, ["epoch"]
    )
    batch_idx = window_batch_index(F.col("slot"), shape)
    return ranked_windows.select(
        "epoch",
        "window_idx",
        "init_time",
        F.col("slot").cast("int"),
        batch_idx.alias("batch_idx"),
        F.floor(batch_idx / BATCHES_PER_UPDATE).cast("int").alias("update_idx"),
    )
