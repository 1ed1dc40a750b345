"""Autoregressive forecasts: a step model maps two states to the next, which is then fed back in.

The initial states are a window's ``past`` and ``now`` values, with missing values filled with 0.
There is one rollout function per model type, listed from cheapest to most general:

* :func:`roll_out_affine` for pointwise linear models, with no additional shuffle;
* :func:`roll_out_points` for any pointwise array model, also with no additional shuffle;
* :func:`roll_out_grids` for array models of a neighbourhood or the whole grid, with one shuffle;
* :func:`roll_out_frames` for any DataFrame transformation, materialized after every step.
"""

import inspect
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from windrow.functions.keys import point_key
from windrow.functions.times import as_utc, filter_time_range
from windrow.operators.numbering import explode_range
from windrow.operators.readings import get_latest_readings, point_keys
from windrow.operators.series import value_at_offset, explode_windows
from windrow.operators.tiles import (
    TILE_KEY,
    TILE_SIZE,
    Raster,
    neighbour_sum,
    replicate_to_tiles,
)
from windrow.operators.time_axis import TimeAxis
from windrow.operators.windows import build_dense_blocks
from windrow.settings import (
    MODELLED_COLUMNS,
    POINT_COLUMNS,
    STATIC_COLUMNS,
    WindowShape,
)
from windrow.sources.catalog import MODELLED_FIELDS, POINT_FIELDS
from windrow.workspace import materialize

ROLLOUT_KEY = ("init_time", *POINT_COLUMNS)
PREDICTION_COLUMNS = ("init_time", "step", *POINT_COLUMNS, *MODELLED_COLUMNS)

_PREDICTION_SCHEMA = (
    f"init_time timestamp_ntz, step int, {POINT_FIELDS}, {MODELLED_FIELDS}"
)
_WINDOWS_PER_TILE = 8


def build_initial_states(
    observations: DataFrame,
    axis: TimeAxis,
    shape: WindowShape,
    split: str = "test",
    fill: float | None = 0.0,
) -> DataFrame:
    """Build ``past_<name>`` and ``now_<name>`` for each window of ``split`` and observed point.

    ``z`` and ``lsm`` come from the split's first timestamp and default to 0.
    """
    first_time = axis.splits[split].first_time
    statics = get_latest_readings(
        filter_time_range(observations, first_time, first_time), STATIC_COLUMNS
    )
    statics = statics.select(point_key().alias("key"), *STATIC_COLUMNS)
    points = point_keys(observations).unionByName(statics, allowMissingColumns=True)
    states = explode_windows(
        build_dense_blocks(
            observations, axis, shape, MODELLED_COLUMNS, [split], points, fill
        )
    ).select(
        "key",
        "window_idx",
        *(F.zeroifnull(name).alias(name) for name in STATIC_COLUMNS),
        *(value_at_offset(name, 0).alias(f"past_{name}") for name in MODELLED_COLUMNS),
        *(
            value_at_offset(name, shape.history).alias(f"now_{name}")
            for name in MODELLED_COLUMNS
        ),
    )
    return axis.unkeyed(states, "init_time", shape.history).drop("key", "t_pos")


def as_forecast_rows(
    predictions: DataFrame,
    model_name: str | Column,
    passthrough_columns: Sequence[str] = (),
) -> DataFrame:
    """Convert predictions to the forecast table schema, to be scored like any other model's."""
    return predictions.select(
        F.monotonically_increasing_id().alias("forecast_id"),
        F.lit(model_name).alias("model_name"),
        *PREDICTION_COLUMNS,
        as_utc(F.current_timestamp()).alias("written_at"),
        *passthrough_columns,
    )


@dataclass(frozen=True)
class AffineStep:
    """``next = now_weight * current + past_weight * previous + intercept``."""

    now_weight: float = 0.9
    past_weight: float = 0.1
    intercept: float = 0.0

    def unrolled(self, steps: int) -> np.ndarray:
        """Unroll the recurrence and return each step's coefficients for (past, now, 1)."""
        previous, current, constant = np.eye(3)
        weights = []
        for _ in range(steps):
            weighted_sum = self.now_weight * current + self.past_weight * previous
            previous = current
            current = weighted_sum + self.intercept * constant
            weights.append(current)
        return np.array(weights)


def roll_out_affine(
    states: DataFrame, model: AffineStep | Mapping[str, AffineStep], steps: int
) -> DataFrame:
    """Roll out a single affine model for all variables, or a separate model per variable."""

    def predict_variable(name: str) -> Column:
        weights = (model if isinstance(model, AffineStep) else model[name]).unrolled(
            steps
        )
        past_weight, now_weight, intercept = (
            F.element_at(F.lit(column), F.col("step")) for column in weights.T
        )
        return (
            now_weight * F.col(f"now_{name}")
            + past_weight * F.col(f"past_{name}")
            + intercept
        ).alias(name)

    states_per_step = states.withColumn("step", explode_range(1, steps))
    return states_per_step.select(
        "init_time", "step", *POINT_COLUMNS, *map(predict_variable, MODELLED_COLUMNS)
    )


def _column_to_numpy(batch: pa.RecordBatch | pa.Table, name: str) -> np.ndarray:
    return batch[name].to_numpy(zero_copy_only=False)


@dataclass(frozen=True)
class Starts:
    """Initial conditions for pointwise rollouts. States are indexed [rollout, variable]."""

    past: np.ndarray
    now: np.ndarray
    z: np.ndarray
    lsm: np.ndarray
    latitude: np.ndarray
    longitude: np.ndarray
    hour: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> "Starts":
        past, now = (
            np.column_stack(
                [
                    _column_to_numpy(batch, f"{state}_{name}")
                    for name in MODELLED_COLUMNS
                ]
            )
            for state in ("past", "now")
        )
        return cls(
            past,
            now,
            *(
                _column_to_numpy(batch, name)
                for name in (*STATIC_COLUMNS, *POINT_COLUMNS, "hour")
            ),
        )


class PointModel(Protocol):
    """A model that forecasts each point independently."""

    def roll_out(self, initial_conditions: Starts, shape: WindowShape) -> np.ndarray:
        """Return the predicted states, indexed [rollout, step, variable]."""


def roll_out_points(
    states: DataFrame,
    models: Mapping[str, PointModel],
    shape: WindowShape,
    passthrough_columns: Sequence[str] = (),
) -> DataFrame:
    """Roll out each named model from the same states, preserving ``passthrough_columns``."""
    retained_columns = [*ROLLOUT_KEY, *passthrough_columns]

    def roll_out_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            initial_conditions = Starts.of(batch)
            row_idx, step_idx = np.divmod(
                np.arange(len(batch) * shape.steps, dtype=np.int32), shape.steps
            )
            shared_columns = {
                name: batch[name].take(row_idx) for name in retained_columns
            } | {"step": step_idx + 1}
            for name, model in models.items():
                predicted = model.roll_out(initial_conditions, shape).reshape(
                    -1, len(MODELLED_COLUMNS)
                )
                model_column = {"model_name": pa.repeat(name, len(row_idx))}
                yield pa.record_batch(
                    shared_columns
                    | model_column
                    | dict(zip(MODELLED_COLUMNS, predicted.T))
                )

    prediction_fields = StructType.fromDDL(
        f"step int, model_name string, {MODELLED_FIELDS}"
    )
    schema = StructType(
        [*states.select(retained_columns).schema, *prediction_fields]
    ).toNullable()
    return states.withColumn("hour", F.hour("init_time")).mapInArrow(
        roll_out_batches, schema
    )


@dataclass(frozen=True)
class GridContext:
    """Auxiliary inputs to a grid model. Arrays are indexed [window, 1, row, col].

    ``present`` marks the cells that are grid points; all other cells are 0 in every array.
    ``step`` is 1-based.
    """

    present: np.ndarray
    z: np.ndarray
    lsm: np.ndarray
    latitude: np.ndarray
    longitude: np.ndarray
    init_time: np.ndarray
    step: int


# Maps the previous and current states, plus a GridContext if it takes a third argument, to the
# next state. States are indexed [window, variable, row, col]; variables are t2m, u10, v10 and msl,
# rows run north and columns east. An optional ``reach`` attribute declares the stencil radius: no
# cell may depend on cells further away than that.
GridStepModel = Callable[..., np.ndarray]


@dataclass(frozen=True)
class NeighbourBlend:
    """A weighted sum of a cell's two states and the mean of its neighbours.

    A cell without neighbours uses its own current value in place of the mean.
    """

    current_weight: float = 0.7
    previous_weight: float = 0.1
    neighbour_weight: float = 0.2
    reach = 1

    def __call__(
        self, previous: np.ndarray, current: np.ndarray, context: GridContext
    ) -> np.ndarray:
        neighbour_count = neighbour_sum(context.present)
        neighbour_mean = np.divide(
            neighbour_sum(current),
            neighbour_count,
            current.copy(),
            where=neighbour_count > 0,
        )
        local_term = self.current_weight * current + self.previous_weight * previous
        return local_term + self.neighbour_weight * neighbour_mean


def roll_out_grids(
    states: DataFrame, model: GridStepModel, steps: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Roll out an array model, with the same result as running it on the whole grid at once.

    A model with a ``reach`` runs on overlapping tiles. Other models get one window's full grid per
    task, whose size is bounded by the global grid regardless of the length of the time series.
    """
    stencil_radius = getattr(model, "reach", None)
    arg_count = min(3, len(inspect.signature(model).parameters))

    def roll_out_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = pa.Table.from_batches(batches).combine_chunks()
        raster = (Raster.of_grid if stencil_radius is None else Raster.of_tile)(
            cells, "window_idx"
        )

        def rasterize(*names: str) -> np.ndarray:
            return np.stack(
                [raster.paint(_column_to_numpy(cells, name)) for name in names], 1
            )

        previous, current = (
            rasterize(*(f"{state}_{name}" for name in MODELLED_COLUMNS))
            for state in ("past", "now")
        )
        present_mask = raster.present[:, np.newaxis]
        constant_grids = [
            rasterize(name) for name in (*STATIC_COLUMNS, *POINT_COLUMNS, "init_time")
        ]
        owned_mask = _column_to_numpy(cells, "owned")
        init_time, *coordinates = (
            cells[name].chunk(0).filter(owned_mask) for name in ROLLOUT_KEY
        )
        for step in range(1, steps + 1):
            model_args = (
                previous,
                current,
                GridContext(present_mask, *constant_grids, step),
            )
            predicted = np.broadcast_to(model(*model_args[:arg_count]), current.shape)
            previous, current = current, np.where(present_mask, predicted, 0.0)
            values = (
                raster.read(field)[owned_mask].astype(float)
                for field in current.swapaxes(0, 1)
            )
            columns = [
                init_time,
                np.full(owned_mask.sum(), step, np.int32),
                *coordinates,
                *values,
            ]
            yield pa.record_batch(columns, names=PREDICTION_COLUMNS)

    if stencil_radius is None:
        groups = states.withColumn("owned", F.lit(True)).groupBy("window_idx")
    else:
        period = F.floor(F.col("window_idx") / _WINDOWS_PER_TILE)
        tiles = replicate_to_tiles(
            states, stencil_radius * steps, tile_size
        ).withColumn("period", period)
        groups = tiles.groupBy("period", *TILE_KEY)
    return groups.applyInArrow(roll_out_group, _PREDICTION_SCHEMA)


def roll_out_frames(
    states: DataFrame, model: Callable[[DataFrame, DataFrame], DataFrame], steps: int
) -> DataFrame:
    """Roll out ``model(previous, current)``, for models in which any cell can affect any other.

    Both arguments and the result have ``init_time``, the coordinates and the four modelled columns.
    """
    states = materialize(states)
    previous, current = (
        states.select(
            *ROLLOUT_KEY,
            *(F.col(f"{state}_{name}").alias(name) for name in MODELLED_COLUMNS),
        )
        for state in ("past", "now")
    )
    predictions = []
    for step in range(1, steps + 1):
        previous, current = current, materialize(model(previous, current))
        predictions.append(current.withColumn("step", F.lit(step)))
    return reduce(DataFrame.unionByName, predictions).select(*PREDICTION_COLUMNS)
