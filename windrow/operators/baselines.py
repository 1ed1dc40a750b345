"""Scoring for the two baseline forecasts: persistence and climatology.

A step's score is the unweighted mean of its batch scores, matching what a training loop logs. This
differs from a pooled RMSE, and a partial final batch has the same weight as a full one.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windrow.functions.keys import point_key
from windrow.functions.scores import all_finite, wind_scores
from windrow.functions.times import hour_interval, timestamp_literal, hours_between
from windrow.operators.climatology import compute_point_statistics
from windrow.operators.numbering import explode_range
from windrow.operators.readings import get_latest_readings, point_keys
from windrow.operators.series import (
    value_at_offset,
    build_unbounded_blocks,
    explode_windows,
    build_split_blocks,
)
from windrow.operators.time_axis import TimeAxis, window_batch_index
from windrow.operators.windows import build_dense_blocks, explode_steps, target
from windrow.settings import SPLITS, WIND_COLUMNS, WindowShape


def _aggregate_scores(errors: DataFrame, *group_cols: str) -> DataFrame:
    return errors.groupBy(*group_cols).agg(*wind_scores()).filter(F.col("pairs") > 0)


def _compute_batch_scores(
    blocks: DataFrame, shape: WindowShape, forecast: Sequence[Column]
) -> DataFrame:
    du, dv = (
        prediction - target(name, shape)
        for name, prediction in zip(WIND_COLUMNS, forecast)
    )
    # Encode the split as an integer to speed up the group lookup for every window and step.
    split_names = F.lit(list(SPLITS))
    encoded_blocks = blocks.withColumn(
        "split", F.array_position(split_names, F.col("split")).cast("int")
    )
    windows = explode_windows(encoded_blocks).withColumn(
        "batch_idx", window_batch_index(F.col("window_idx"), shape)
    )
    errors = explode_steps(windows, shape).withColumns({"du": du, "dv": dv})
    scores = _aggregate_scores(errors, "split", "batch_idx", "step")
    return scores.withColumn("split", F.element_at(split_names, F.col("split")))


def score_block_persistence(blocks: DataFrame, shape: WindowShape) -> DataFrame:
    """Score persistence (repeating the wind at initialization) per split, batch and step."""
    return _compute_batch_scores(
        blocks, shape, [value_at_offset(name, shape.history) for name in WIND_COLUMNS]
    )


def score_persistence(
    observations: DataFrame,
    axis: TimeAxis,
    shape: WindowShape,
    splits: Sequence[str] = SPLITS,
) -> DataFrame:
    """Compute persistence batch scores. Missing wind is zero-filled, as it is in model input."""
    return score_block_persistence(
        build_dense_blocks(observations, axis, shape, WIND_COLUMNS, splits), shape
    )


def score_observed_persistence(
    readings: DataFrame,
    axis: TimeAxis,
    shape: WindowShape,
    splits: Sequence[str] = ("test",),
) -> DataFrame:
    """Compute persistence batch scores on already deduplicated readings, skipping missing wind."""
    keyed_readings = axis.keyed(axis.during(readings, splits))
    return score_block_persistence(
        build_split_blocks(keyed_readings, axis, WIND_COLUMNS, splits, shape.span),
        shape,
    )


def score_climatology(
    observations: DataFrame,
    axis: TimeAxis,
    shape: WindowShape,
    splits: Sequence[str] = SPLITS,
    fit_split: str = "train",
) -> DataFrame:
    """Score climatology (forecasting each point's mean wind) per split, batch and step.

    The means are computed on ``fit_split``. Missing wind and missing means are zero-filled.
    """
    mean_cols = [f"{name}_mean" for name in WIND_COLUMNS]
    means = compute_point_statistics(
        observations, axis, WIND_COLUMNS, fit_split
    ).select("key", *mean_cols)
    points = point_keys(observations).unionByName(means, allowMissingColumns=True)
    blocks = build_dense_blocks(observations, axis, shape, WIND_COLUMNS, splits, points)
    return _compute_batch_scores(
        blocks, shape, [F.zeroifnull(name) for name in mean_cols]
    )


def average_batch_scores(batch_scores: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate batch scores to ``batches``, ``pairs``, ``rmse`` and ``mae`` by ``group_cols``."""
    return batch_scores.groupBy(*group_cols).agg(
        F.count("*").alias("batches"),
        F.sum("pairs").alias("pairs"),
        F.avg("rmse").alias("rmse"),
        F.avg("mae").alias("mae"),
    )


def score_persistence_by_lead_time(
    observations: DataFrame, max_lead_hours: int
) -> DataFrame:
    """Compute pooled persistence error between readings a whole number of clock hours apart."""
    valid_time = F.col("valid_time")
    hour_index = hours_between(timestamp_literal(datetime.min), valid_time)
    # Only pair readings that have the same offset within the hour.
    readings = (
        get_latest_readings(observations, WIND_COLUMNS)
        .filter(all_finite(*WIND_COLUMNS))
        .withColumns(
            {
                "key": point_key() + hour_index,
                "past_the_hour": valid_time - hour_interval(hour_index),
            }
        )
    )
    du, dv = (
        value_at_offset(name, 0) - value_at_offset(name, "lead_hours")
        for name in WIND_COLUMNS
    )
    errors = (
        explode_windows(
            build_unbounded_blocks(
                readings, WIND_COLUMNS, max_lead_hours, within=["past_the_hour"]
            )
        )
        .filter(value_at_offset("u10", 0).isNotNull())
        .withColumn("lead_hours", explode_range(1, max_lead_hours))
        .withColumns({"du": du, "dv": dv})
    )
    return _aggregate_scores(errors, "lead_hours")
