"""Jobs that build model datasets from the store: splits, statistics, windows and dense grids."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from windrow.operators import climatology, gap_fill, grid, samples, windows
from windrow.operators.readings import ObservationProfile, profile_observations
from windrow.operators.store_health import count_points_per_time
from windrow.operators.time_axis import TimeAxis, build_time_axis
from windrow.settings import PHASES, SplitFractions, WindowShape
from windrow.sources.inputs import read_observations
from windrow.sources.tables import publish_snapshot
from windrow.workspace import (
    generate_scratch_path,
    tasks_for,
    concurrent_partition_writes,
)

PHASE_SHAPES = tuple(WindowShape(horizon=phase.steps) for phase in PHASES)


def read_observations_with_axis(
    spark: SparkSession, data_dir: str, shares: SplitFractions = SplitFractions()
) -> tuple[DataFrame, TimeAxis]:
    """Read the observations in ``data_dir`` and build their time axis."""
    observations = read_observations(spark, data_dir)
    return observations, build_time_axis(observations, shares)


def chronological_split(
    spark: SparkSession, data_dir: str, shares: SplitFractions = SplitFractions()
) -> DataFrame:
    """Return each stored timestamp with its position, split and observed point count."""
    observations, axis = read_observations_with_axis(spark, data_dir, shares)
    point_counts = axis.place(count_points_per_time(observations))
    return point_counts.select("valid_time", "t_pos", "split", "split_pos", "points")


def split_window_counts(
    spark: SparkSession,
    data_dir: str,
    shapes: Sequence[WindowShape] = PHASE_SHAPES,
    shares: SplitFractions = SplitFractions(),
) -> DataFrame:
    """Return each split's time range, window count and batch count per phase's forecast horizon."""
    _, axis = read_observations_with_axis(spark, data_dir, shares)
    return windows.count_windows(axis, shapes)


def normalization_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four modelled variables' global mean and standard deviation for input scaling."""
    return climatology.compute_global_statistics(read_observations(spark, data_dir))


def cell_climatology(
    spark: SparkSession, data_dir: str, shares: SplitFractions = SplitFractions()
) -> DataFrame:
    """Compute each modelled variable's mean and standard deviation per grid cell and split."""
    observations, axis = read_observations_with_axis(spark, data_dir, shares)
    return climatology.compute_cell_statistics(
        observations, grid.find_grid_axes(observations), axis
    )


def standardized_anomalies(
    spark: SparkSession, data_dir: str, shares: SplitFractions = SplitFractions()
) -> DataFrame:
    """Standardize readings against each point's training-only climatology to avoid data leakage."""
    return climatology.compute_anomalies(
        *read_observations_with_axis(spark, data_dir, shares)
    )


def approx_wind_quantiles(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute approximate wind speed percentiles for each point over its full history."""
    return climatology.compute_wind_quantiles(
        read_observations(spark, data_dir), percents
    )


def model_grid_crop(
    spark: SparkSession,
    data_dir: str,
    rows: int = grid.MODEL_ROWS,
    columns: int = grid.MODEL_COLUMNS,
) -> DataFrame:
    """Crop readings to the model's input grid, indexed in its wrapped longitude order."""
    observations = read_observations(spark, data_dir)
    return grid.crop_readings(
        observations, grid.find_grid_axes(observations), rows, columns
    )


def dense_grid_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dense grid for every stored timestamp, zero-filling missing values."""
    observations, axis = read_observations_with_axis(spark, data_dir)
    return grid.build_dense_fields(
        observations, grid.find_grid_axes(observations), axis
    )


def fill_gaps_from_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return wind for every timestamp and point, imputing missing values from neighbouring points."""
    return gap_fill.fill_wind(*read_observations_with_axis(spark, data_dir))


def split_static_grids(
    spark: SparkSession, data_dir: str, shares: SplitFractions = SplitFractions()
) -> DataFrame:
    """Return the elevation and land mask shared by all samples in each split."""
    observations, axis = read_observations_with_axis(spark, data_dir, shares)
    return grid.get_statics_per_split(
        observations, grid.find_grid_axes(observations), axis
    )


def supervised_windows(
    spark: SparkSession,
    data_dir: str,
    shape: WindowShape = WindowShape(),
    shares: SplitFractions = SplitFractions(),
) -> DataFrame:
    """Build sliding-window samples of past, current and target values per point and split."""
    return windows.build_supervised_samples(
        *read_observations_with_axis(spark, data_dir, shares), shape
    )


def window_quality(
    spark: SparkSession,
    data_dir: str,
    shape: WindowShape = WindowShape(),
    shares: SplitFractions = SplitFractions(),
) -> DataFrame:
    """Report which windows are affected by missing hours or zero-filled wind values."""
    return windows.compute_window_quality(
        *read_observations_with_axis(spark, data_dir, shares), shape
    )


def shuffled_train_batches(
    spark: SparkSession,
    data_dir: str,
    epochs: int = PHASES[-1].max_epochs,
    seed: int = 0,
    shape: WindowShape = WindowShape(),
    shares: SplitFractions = SplitFractions(),
) -> DataFrame:
    """Batch the training windows, reshuffling deterministically for each epoch."""
    _, axis = read_observations_with_axis(spark, data_dir, shares)
    return windows.build_shuffled_batches(axis, shape, epochs, seed)


def export_model_samples(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    shape: WindowShape = WindowShape(),
    shares: SplitFractions = SplitFractions(),
    rows: int = grid.MODEL_ROWS,
    columns: int = grid.MODEL_COLUMNS,
    outline: ObservationProfile | None = None,
) -> DataFrame:
    """Write dense, model-sized input and target grids for training.

    ``samples`` is partitioned by split. ``tiles`` holds the constants for each split and tile:
    axes, elevation, land mask and zero-filled upper-air fields. Pass ``outline`` to reuse an
    existing observation profile, which must have been split with the same ``shares``.
    """
    out_dir = out_dir or generate_scratch_path(spark, "samples")
    outline = outline or profile_observations(
        *read_observations_with_axis(spark, data_dir, shares)
    )
    observations = outline.observations
    axis = outline.axis
    tiling = samples.Tiling(grid.find_grid_axes(outline.points), rows, columns)
    publish_snapshot(
        samples.build_tile_constants(observations, tiling, axis),
        f"{out_dir}/tiles",
        by=["split"],
    )
    with tasks_for(observations, rows=outline.row_count), concurrent_partition_writes(
        spark, len(axis.splits)
    ):
        grid_samples = samples.build_grid_samples(observations, tiling, axis, shape)
        publish_snapshot(grid_samples, f"{out_dir}/samples", by=["split"])
    return grid_samples
