"""A direct wind forecaster: one ridge regression per step, shared by all points.

It predicts the change from the current wind, using the current wind, its differences from every
lag in the history, and the hour of day. Strong regularization thus shrinks it toward persistence.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windrow.models.arrays import (
    Windows,
    count_complete_steps,
    encode_hour_of_day,
    predict_windows,
    second_moments,
)
from windrow.operators.time_axis import TimeAxis
from windrow.operators.windows import build_point_blocks
from windrow.settings import WIND_COLUMNS, WindowShape
from windrow.workspace import create_local_dataframe

# Candidate per-sample ridge penalties; each step uses the one with the lowest validation error.
PENALTIES = (0.001, 0.01, 0.03, 0.1, 0.3, 1.0, 3.0, 10.0, 100.0)

_MODEL_SCHEMA = "step int, u10 array<double>, v10 array<double>"


def _feature_count(shape: WindowShape) -> int:
    return len(WIND_COLUMNS) * (shape.history + 1) + 5


def _build_features(windows: Windows, shape: WindowShape) -> np.ndarray:
    """Build each window's features: current wind, lag differences, encoded hour and an intercept.

    Gaps in the history are backfilled, never from later than the initialization time.
    """
    wind = windows.values(WIND_COLUMNS, range(shape.history + 1))
    for offset in reversed(range(shape.history)):
        np.copyto(wind[:, offset], wind[:, offset + 1], where=np.isnan(wind[:, offset]))
    lag_diffs = (wind[:, :-1] - wind[:, -1:]).reshape(len(wind), -1)
    hours = windows.values(["hour"], [shape.history])
    hour_features = [encode_hour_of_day(hours), encode_hour_of_day(hours, harmonic=2)]
    return np.column_stack([wind[:, -1], lag_diffs, *hour_features, np.ones(len(wind))])


def _fit_step(
    train: np.ndarray, val: np.ndarray, n_features: int, targets: slice
) -> np.ndarray:
    """Fit one step's weights, indexed [feature, component], from both splits' second moments."""

    def solve_ridge(moments: np.ndarray, penalty: float) -> np.ndarray:
        n_samples = max(1.0, moments[n_features - 1, n_features - 1])
        ridge = penalty * n_samples * np.eye(n_features)
        return np.linalg.solve(
            moments[:n_features, :n_features] + ridge, moments[:n_features, targets]
        )

    def validation_error(penalty: float) -> float:
        weights = solve_ridge(train, penalty)
        return (
            weights
            * (val[:n_features, :n_features] @ weights - 2 * val[:n_features, targets])
        ).sum()

    return solve_ridge(train + val, min(PENALTIES, key=validation_error))


def fit(observations: DataFrame, axis: TimeAxis, shape: WindowShape) -> DataFrame:
    """Fit the model on the train and val splits and return each component's weights per step."""

    def build_samples(windows: Windows) -> tuple[np.ndarray, np.ndarray]:
        deltas = windows.values(WIND_COLUMNS, shape.target_offsets) - windows.values(
            WIND_COLUMNS, [shape.history]
        )
        vectors = np.hstack(
            [_build_features(windows, shape), deltas.reshape(len(deltas), -1)]
        )
        return count_complete_steps(deltas), vectors

    hour = F.hour("valid_time")
    blocks = build_point_blocks(
        observations,
        axis,
        shape,
        WIND_COLUMNS,
        ["train", "val"],
        min_steps=1,
        hour=hour,
    )
    moments = second_moments(blocks, build_samples)
    n_features = _feature_count(shape)
    zero_moments = np.zeros(2 * [n_features + len(WIND_COLUMNS) * shape.steps])

    rows = []
    for step in range(1, shape.steps + 1):
        train, val = (
            sum(
                (moments.get((split, n), 0) for n in range(step, shape.steps + 1)),
                zero_moments,
            )
            for split in ("train", "val")
        )
        target_start = n_features + len(WIND_COLUMNS) * (step - 1)
        weights = _fit_step(
            train,
            val,
            n_features,
            slice(target_start, target_start + len(WIND_COLUMNS)),
        )
        rows.append((step, *weights.T))
    return create_local_dataframe(observations.sparkSession, rows, _MODEL_SCHEMA)


def forecast(
    model: DataFrame,
    observations: DataFrame,
    axis: TimeAxis,
    shape: WindowShape,
    split: str = "test",
) -> DataFrame:
    """Forecast every step of every window in ``split``, for points with wind at initialization.

    The predicted change is scaled by the non-missing fraction of the history, so a point that has
    only just started reporting stays close to persistence.
    """
    rows = sorted(model.select("step", *WIND_COLUMNS).collect())
    weights = np.array([row[name] for row in rows for name in WIND_COLUMNS]).T

    def predict(windows: Windows) -> np.ndarray:
        features = _build_features(windows, shape)
        deltas = (features @ weights).reshape(
            len(features), shape.steps, len(WIND_COLUMNS)
        )
        is_observed = np.isfinite(
            windows.values(WIND_COLUMNS, range(shape.history + 1))
        )
        return features[:, np.newaxis, : len(WIND_COLUMNS)] + deltas * is_observed.mean(
            axis=1, keepdims=True
        )

    blocks = build_point_blocks(
        observations, axis, shape, WIND_COLUMNS, [split], hour=F.hour("valid_time")
    )
    return predict_windows(blocks, axis, shape, WIND_COLUMNS, predict)
