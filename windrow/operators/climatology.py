"""Means, standard deviations and quantiles of observed variables, globally and per grid point."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windrow.functions.keys import series_start_key, coordinates_from_key, point_key
from windrow.functions.scores import approx_quantiles
from windrow.functions.weather import row_per_variable, wind_speed
from windrow.operators.grid import GridAxes, expand_cells_over_splits
from windrow.operators.readings import get_latest_keyed_readings, get_latest_readings
from windrow.operators.time_axis import TimeAxis
from windrow.settings import MODELLED_COLUMNS, POINT_COLUMNS, READING_KEY, WIND_COLUMNS
from windrow.workspace import materialize_lookup


def _statistics_aggregates(names: Sequence[str]) -> list[Column]:
    """Build ``<name>_count``, ``_mean`` and ``_std`` aggregates; constant columns get a std of 1.

    Constants are detected by min = max, since merging partial variances leaves rounding error.
    """
    aggregates = []
    for name in names:
        aggregates += [
            f"count({name}) AS {name}_count",
            f"avg({name}) AS {name}_mean",
            f"if(min({name}) = max({name}), 1, stddev_pop({name})) AS {name}_std",
        ]
    return list(map(F.expr, aggregates))


def _default_statistics(names: Sequence[str]) -> dict[str, float]:
    """Return defaults that make standardization a no-op, for cells without statistics."""
    defaults = {"count": 0, "mean": 0.0, "std": 1.0}
    return {
        f"{name}_{stat}": value for name in names for stat, value in defaults.items()
    }


def _unpivot_statistics(data_type: str) -> Column:
    return row_per_variable(
        MODELLED_COLUMNS,
        lambda name: {
            "value_count": F.col(f"{name}_count"),
            "mean": F.col(f"{name}_mean").cast(data_type),
            "std": F.col(f"{name}_std").cast(data_type),
        },
    )


def compute_global_statistics(observations: DataFrame) -> DataFrame:
    """Compute the count, mean and std of each modelled variable over all readings."""
    stats = get_latest_readings(observations, MODELLED_COLUMNS).agg(
        *_statistics_aggregates(MODELLED_COLUMNS)
    )
    return stats.select(_unpivot_statistics("double"))


def compute_cell_statistics(
    observations: DataFrame, grid_axes: GridAxes, axis: TimeAxis
) -> DataFrame:
    """Compute count, mean and std per split, grid cell and variable, defaulting to 0, 0 and 1."""
    group_cols = ["split", *POINT_COLUMNS]
    readings = axis.place(get_latest_readings(observations, MODELLED_COLUMNS))
    return (
        expand_cells_over_splits(grid_axes, axis)
        .join(
            readings.groupBy(group_cols).agg(*_statistics_aggregates(MODELLED_COLUMNS)),
            group_cols,
            "left",
        )
        .fillna(_default_statistics(MODELLED_COLUMNS))
        .select(*group_cols, _unpivot_statistics("float"))
    )


def compute_point_statistics(
    observations: DataFrame, axis: TimeAxis, names: Sequence[str], split: str = "train"
) -> DataFrame:
    """Compute ``<name>_count``, ``_mean`` and ``_std`` per point ``key`` observed in ``split``."""
    readings = get_latest_keyed_readings(
        axis.during(observations, [split]), axis, names
    )
    return readings.groupBy(series_start_key().alias("key")).agg(
        *_statistics_aggregates(names)
    )


def compute_anomalies(observations: DataFrame, axis: TimeAxis) -> DataFrame:
    """Convert each reading to z-scores using its point's mean and std over the train split."""
    z_scores = (
        ((F.col(name) - F.col(f"{name}_mean")) / F.col(f"{name}_std")).alias(
            f"{name}_anomaly"
        )
        for name in MODELLED_COLUMNS
    )
    point_stats = compute_point_statistics(
        observations, axis, MODELLED_COLUMNS
    ).withColumnRenamed("key", "point")
    return (
        axis.unkeyed(get_latest_keyed_readings(observations, axis, MODELLED_COLUMNS))
        .withColumns(axis.in_split())
        .join(
            materialize_lookup(point_stats),
            series_start_key() == F.col("point"),
            "left",
        )
        .fillna(_default_statistics(MODELLED_COLUMNS))
        .select(*READING_KEY, "split", *z_scores)
    )


def compute_wind_quantiles(
    observations: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Compute approximate wind speed percentiles for each point."""
    quantiles = (
        get_latest_readings(observations, WIND_COLUMNS)
        .select(point_key().alias("key"), wind_speed().alias("speed"))
        .filter(F.isnotnull("speed"))
        .groupBy("key")
        .agg(F.count("*").alias("value_count"), *approx_quantiles("speed", percentiles))
    )
    return quantiles.withColumns(coordinates_from_key()).select(
        *POINT_COLUMNS, *quantiles.columns[1:]
    )
