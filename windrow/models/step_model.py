"""A trainable step model: the next state is the current state plus a linear correction.

The model's input is ``[previous state, current state, forcing]``. The forcing is a constant and the
sine and cosine of the hour, followed by any features that stay fixed during a rollout. Zero weights
give a persistence forecast.

A rollout of any length is linear in the initial input. Its loss and gradient over any set of
windows can therefore be computed from their second moments, so training reads the observations
once rather than every epoch.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windrow.models.arrays import (
    Windows,
    count_complete_steps,
    encode_hour_of_day,
    second_moments,
)
from windrow.operators.rollout import Starts
from windrow.operators.time_axis import TimeAxis
from windrow.operators.windows import build_point_blocks
from windrow.settings import (
    MODELLED_COLUMNS,
    PRESSURE_LOSS_UNIT,
    SECONDARY_LOSS_WEIGHT,
    WindowShape,
)

# Typical value and scale of t2m, u10, v10 and msl, used to normalize the model's input states.
STATE_CENTRE = np.array([285.0, 0.0, 0.0, 101325.0])
STATE_SCALE = np.array([10.0, 5.0, 5.0, 1000.0])

# Training windows are assigned to shards round-robin, and each shard gives one update per epoch.
# The shard count is coprime with 24 so that every shard covers all hours of the day.
NUM_SHARDS = 13

# Per-variable loss weights for squared errors in normalized units.
_PRESSURE_WEIGHT = SECONDARY_LOSS_WEIGHT / PRESSURE_LOSS_UNIT**2
ERROR_WEIGHTS = STATE_SCALE**2 * [SECONDARY_LOSS_WEIGHT, 1, 1, _PRESSURE_WEIGHT]

STATE_SIZE, INPUT_SIZE = 4, 11
_PREVIOUS = slice(0, 4)
_CURRENT = slice(4, 8)
_CONSTANT = 8
_CYCLE = slice(9, 11)
_STATES, _WIND = slice(0, 8), slice(1, 3)
_RADIANS_PER_HOUR = math.tau / 24
_HOUR_ROTATION = np.array(
    [
        [math.cos(_RADIANS_PER_HOUR), math.sin(_RADIANS_PER_HOUR)],
        [-math.sin(_RADIANS_PER_HOUR), math.cos(_RADIANS_PER_HOUR)],
    ]
)


def build_training_blocks(
    observations: DataFrame,
    axis: TimeAxis,
    history: int,
    max_horizon: int,
    splits: Sequence[str] = ("train", "val"),
) -> DataFrame:
    """Build blocks of all windows with at least one target, up to ``max_horizon`` steps ahead."""
    shape = WindowShape(history, horizon=max_horizon)
    hour = F.hour("valid_time")
    return build_point_blocks(
        observations, axis, shape, MODELLED_COLUMNS, splits, min_steps=1, hour=hour
    )


def normalize_states(windows: Windows, offsets: Sequence[int]) -> np.ndarray:
    """Return normalized states, indexed [window, offset, variable]."""
    return (windows.values(MODELLED_COLUMNS, offsets) - STATE_CENTRE) / STATE_SCALE


def build_initial_inputs(windows: Windows, history: int) -> np.ndarray:
    """Build each window's initial rollout input, with NaN for missing state values."""
    states = normalize_states(windows, [0, history]).reshape(-1, 2 * STATE_SIZE)
    hour_features = encode_hour_of_day(windows.values(["hour"], [history]))
    return np.column_stack([states, np.ones(len(states)), hour_features])


def impute_inputs(initial_states: Starts) -> np.ndarray:
    """Build inputs, imputing current values from ``STATE_CENTRE`` and past values from current.

    Missing current wind is imputed as zero, which matches the persistence baseline.
    """
    previous, current = (
        (state - STATE_CENTRE) / STATE_SCALE
        for state in (initial_states.past, initial_states.now)
    )
    current = np.nan_to_num(current)
    previous = np.where(np.isnan(previous), current, previous)
    return np.column_stack(
        [
            previous,
            current,
            np.ones(len(current)),
            encode_hour_of_day(initial_states.hour),
        ]
    )


def build_rollout_matrices(weights: np.ndarray, steps: int) -> np.ndarray:
    """Build the matrices that map the initial input to the input after 0, 1, ..., ``steps`` steps.

    For stacked weights, the matrices are indexed [step, run].
    """
    input_size = weights.shape[-1]
    matrices = np.empty((steps + 1, *weights.shape[:-2], input_size, input_size))
    matrices[0] = np.eye(input_size)
    transition = matrices[0].copy()
    transition[..., _PREVIOUS, :] = transition[..., _CURRENT, :]
    transition[..., _CURRENT, :] += weights
    transition[..., _CYCLE, _CYCLE] = _HOUR_ROTATION
    matrices[1:2] = transition
    for step in range(1, steps):
        np.matmul(transition, matrices[step], out=matrices[step + 1])
    return matrices


def _select_state_matrices(matrices: np.ndarray) -> np.ndarray:
    """Select the predicted-state rows of :func:`build_rollout_matrices`, with runs before steps."""
    return matrices[1:, ..., _CURRENT, :].swapaxes(0, -3)


def predict(weights: np.ndarray, inputs: np.ndarray, steps: int) -> np.ndarray:
    """Predict states [sample, step, variable] in physical units from inputs [sample, element]."""
    matrices = _select_state_matrices(build_rollout_matrices(weights, steps))
    return np.tensordot(inputs, matrices, (1, 2)) * STATE_SCALE + STATE_CENTRE


class RolloutObjective:
    """Loss function for ``steps``-step rollouts, computed from the second moments ``sums``."""

    def __init__(self, sums: np.ndarray, input_size: int, steps: int):
        means = sums / sums[_CONSTANT, _CONSTANT]
        target_slice = slice(input_size, input_size + STATE_SIZE * steps)
        self.steps = steps
        self._inputs = means[:input_size, :input_size]
        self._cross = means[target_slice, :input_size].reshape(
            steps, STATE_SIZE, input_size
        )
        self._squares = means.diagonal()[target_slice].reshape(steps, STATE_SIZE)

    def _mean_squared_errors(self, weights: np.ndarray) -> np.ndarray:
        """Return the MSE of stacked weights in normalized units, indexed [run, step, variable]."""
        matrices = _select_state_matrices(build_rollout_matrices(weights, self.steps))
        mse = (matrices * (matrices @ self._inputs - 2 * self._cross)).sum(
            axis=-1
        ) + self._squares
        return np.maximum(mse, 0)

    def metrics(self, weights: np.ndarray) -> dict[str, float]:
        """Return the ``loss`` summed over steps and each step's wind RMSE, ``rmse_step_<k>``."""
        return self.metrics_of_each(weights[np.newaxis])[0]

    def metrics_of_each(self, weights: np.ndarray) -> list[dict[str, float]]:
        """Return :meth:`metrics` for each run in a stack of weights."""
        mse = self._mean_squared_errors(weights)
        wind_rmse = np.sqrt((mse * STATE_SCALE**2)[..., _WIND].sum(axis=-1))
        names = [*(f"rmse_step_{step + 1}" for step in range(self.steps)), "loss"]
        values = np.column_stack([wind_rmse, (mse @ ERROR_WEIGHTS).sum(axis=-1)])
        return [dict(zip(names, row)) for row in values.tolist()]

    def gradient(self, weights: np.ndarray) -> np.ndarray:
        """Compute the loss gradient by backpropagation through time, per run if stacked."""
        matrices = build_rollout_matrices(weights, self.steps)
        scale = 2 * ERROR_WEIGHTS[:, np.newaxis]
        output_grad = scale * (
            _select_state_matrices(matrices) @ self._inputs - self._cross
        )
        # The forcing is independent of the weights, so gradients only flow through the two states.
        jacobian_t = matrices[1][..., _STATES, _STATES].mT.copy()
        gradient = np.zeros_like(weights)
        upstream_grad = np.zeros_like(matrices[0][..., _STATES, :])
        for step in reversed(range(self.steps)):
            upstream_grad[..., _CURRENT, :] += output_grad[..., step, :, :]
            gradient += upstream_grad[..., _CURRENT, :] @ matrices[step].mT
            upstream_grad = jacobian_t @ upstream_grad
        return gradient


@dataclass(frozen=True)
class TrainingData:
    """Sufficient statistics for training: second moments keyed by (split, shard, horizon).

    Each window is assigned to the longest horizon for which it has no missing values.
    """

    sums: dict[tuple[str, int, int], np.ndarray]
    longest: int

    @property
    def input_size(self) -> int:
        return len(next(iter(self.sums.values()))) - STATE_SIZE * self.longest

    def objectives(self, split: str, steps: int) -> list[RolloutObjective]:
        """Build one objective per shard from its windows that are complete for ``steps`` steps."""
        sums_by_shard = {}
        for (split_name, shard, horizon), sums in sorted(self.sums.items()):
            if split_name == split and horizon >= steps:
                sums_by_shard[shard] = sums_by_shard.get(shard, 0) + sums
        return [
            RolloutObjective(sums, self.input_size, steps)
            for sums in sums_by_shard.values()
        ]


def compute_training_moments(
    blocks: DataFrame,
    history: int,
    horizons: Sequence[int],
    encode_fn: Callable[[np.ndarray], np.ndarray] = np.asarray,
) -> TrainingData:
    """Aggregate :func:`build_training_blocks` to moments; ``encode_fn`` may add input features."""
    horizons = sorted(set(horizons))
    shape = WindowShape(history, horizon=horizons[-1])

    def vectorize_windows(windows: Windows) -> tuple[np.ndarray, np.ndarray]:
        inputs = encode_fn(build_initial_inputs(windows, history))
        targets = normalize_states(windows, shape.target_offsets)
        valid_steps = count_complete_steps(targets) * np.isfinite(inputs).all(axis=1)
        horizon_index = np.searchsorted(horizons, valid_steps, side="right") - 1
        shard = np.where(
            windows.column("split") == "train", windows.index % NUM_SHARDS, 0
        )
        return horizon_index * NUM_SHARDS + shard, np.hstack(
            [inputs, targets.reshape(len(inputs), -1)]
        )

    sums = {
        (split, group_id % NUM_SHARDS, horizons[group_id // NUM_SHARDS]): matrix
        for (split, group_id), matrix in second_moments(
            blocks, vectorize_windows
        ).items()
    }
    return TrainingData(sums, horizons[-1])
