"""Loading and inference for networks whose trained weights are stored in tables."""

import logging
from dataclasses import dataclass, fields

import numpy as np
from pyspark.sql import Row, SparkSession
from pyspark.sql import functions as F

from windrow.operators.checkpoints import find_checkpoint_with_weights
from windrow.operators.rollout import Starts
from windrow.settings import PHASES, WindowShape
from windrow.sources.catalog import read_table

log = logging.getLogger(__name__)

# Normalized inputs are clipped to this absolute value.
_INPUT_LIMIT = 4
_DEGREES_PER_HOUR = 15


@dataclass(frozen=True)
class StoredNetwork:
    """A network with one hidden layer that predicts the state delta at a point.

    Its inputs are the point's last two states, location features and solar hour. ``center`` and
    ``spread`` normalize the inputs, and ``unit`` scales the outputs. Weights are indexed
    [output, input].
    """

    center: np.ndarray
    spread: np.ndarray
    w1: np.ndarray
    b1: np.ndarray
    w2: np.ndarray
    b2: np.ndarray
    unit: np.ndarray

    @classmethod
    def of(cls, row: Row) -> "StoredNetwork":
        return cls(*(np.array(row[field.name]) for field in fields(cls)))

    def roll_out(self, initial_states: Starts, shape: WindowShape) -> np.ndarray:
        """Predict states autoregressively, indexed [rollout, step, variable]."""
        states = [initial_states.past, initial_states.now]
        for step in range(1, shape.steps + 1):
            hour = initial_states.hour + step * shape.stride
            solar_angle = np.radians(
                initial_states.longitude + _DEGREES_PER_HOUR * hour
            )
            forcing = (
                initial_states.z,
                initial_states.lsm,
                initial_states.latitude,
                np.sin(solar_angle),
                np.cos(solar_angle),
            )
            inputs = (
                np.column_stack([*states[-2:], *forcing]) - self.center
            ) / self.spread
            hidden = np.tanh(
                inputs.clip(-_INPUT_LIMIT, _INPUT_LIMIT) @ self.w1.T + self.b1
            )
            states.append(states[-1] + self.unit * (hidden @ self.w2.T + self.b2))
        return np.stack(states[2:], axis=1)


@dataclass(frozen=True)
class Checkpoint:
    """A ``checkpoint_files`` entry and its network."""

    file_id: int
    path: str
    network: StoredNetwork


def load_pretrained_network(spark: SparkSession, data_dir: str) -> StoredNetwork | None:
    """Load the latest version of the pretrained network, or return None if there is none."""
    row = (
        read_table(spark, data_dir, "pretrained_networks")
        .orderBy(F.desc("network_id"))
        .first()
    )
    if row is None:
        log.warning("there is no untuned network to run")
        return None
    return StoredNetwork.of(row)


def find_checkpoint(
    spark: SparkSession, data_dir: str, id_or_path: int | str | None = None
) -> Checkpoint | None:
    """Look up a checkpoint by file ID or path, defaulting to the best one from the last phase.

    Losses from other phases are summed over fewer steps, so they are not comparable.
    """
    files = read_table(spark, data_dir, "checkpoint_files")
    weights = read_table(spark, data_dir, "checkpoint_weights")
    row = find_checkpoint_with_weights(files, weights, PHASES[-1].name, id_or_path)
    if row is None:
        description = (
            f"of {PHASES[-1].name}" if id_or_path is None else repr(id_or_path)
        )
        log.warning("there is no checkpoint %s with weights to run", description)
        return None
    return Checkpoint(row.file_id, row.file_path, StoredNetwork.of(row))
