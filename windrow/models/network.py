"""A small neural step model and its distributed pretraining on Spark.

An encoder layer maps a rollout's initial input to features. The head is the linear step model,
with those features as additional forcing. Pretraining fits both on single steps; fine-tuning
freezes the encoder and trains the head on long rollouts.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windrow.models import step_model
from windrow.models.arrays import Windows, iter_window_chunks
from windrow.models.optimiser import AdamW, cosine_learning_rate
from windrow.models.step_model import ERROR_WEIGHTS, INPUT_SIZE, STATE_SIZE
from windrow.models.sweep import load_checkpoint, save_checkpoint
from windrow.operators.rollout import (
    Starts,
    as_forecast_rows,
    roll_out_points,
    build_initial_states,
)
from windrow.operators.time_axis import TimeAxis
from windrow.settings import WindowShape
from windrow.sources.text_files import TextFolder

PRETRAINED_FILE = "pretrained.ckpt"

_WINDOWS_PER_UPDATE = 256
_BLOCKS_PER_SHARD = 256


@dataclass(frozen=True)
class PretrainingConfig:
    """Hyperparameters for a new network: size, lag between input states and training settings."""

    features: int = 8
    history: int = WindowShape.history
    passes: int = 5
    learning_rate: float = 3e-3
    seed: int = 0


@dataclass(frozen=True)
class Network:
    """An ``encoder`` indexed [input, feature] and a ``head`` [variable, input or feature]."""

    encoder: np.ndarray
    head: np.ndarray
    history: int

    @classmethod
    def untrained(cls, features: int, history: int, seed: int) -> "Network":
        """Create a network with a random encoder and a zero head, which predicts persistence."""
        encoder = np.random.default_rng(seed).normal(
            0, INPUT_SIZE**-0.5, (INPUT_SIZE, features)
        )
        return cls(encoder, np.zeros((STATE_SIZE, INPUT_SIZE + features)), history)

    @classmethod
    def linear(cls, head: np.ndarray, history: int) -> "Network":
        """Create a linear step model: a head with no encoder features."""
        return cls(np.zeros((INPUT_SIZE, 0)), head, history)

    @classmethod
    def load(cls, folder: TextFolder, head_path: str = PRETRAINED_FILE) -> "Network":
        """Load the pretrained network in ``folder``, optionally with another checkpoint's head."""
        pretrained, finetuned = (
            load_checkpoint(folder, path) for path in (PRETRAINED_FILE, head_path)
        )
        return cls(pretrained["encoder"], finetuned["weights"], pretrained["history"])

    def save(self, folder: TextFolder) -> None:
        checkpoint = {
            "encoder": self.encoder,
            "weights": self.head,
            "history": self.history,
        }
        save_checkpoint(folder, PRETRAINED_FILE, **checkpoint)

    @property
    def parameters(self) -> np.ndarray:
        return np.concatenate([self.encoder.ravel(), self.head.ravel()])

    def with_parameters(self, parameters: np.ndarray) -> "Network":
        encoder, head = np.split(parameters, [self.encoder.size])
        return Network(
            encoder.reshape(INPUT_SIZE, -1), head.reshape(STATE_SIZE, -1), self.history
        )

    def encode(self, inputs: np.ndarray) -> np.ndarray:
        """Append the encoder features to each initial input to form the head's input."""
        return np.hstack([inputs, np.tanh(inputs @ self.encoder)])

    def roll_out(self, initial_states: Starts, shape: WindowShape) -> np.ndarray:
        """Predict states in physical units, indexed [rollout, step, variable]."""
        inputs = self.encode(step_model.impute_inputs(initial_states))
        return step_model.predict(self.head, inputs, shape.steps)

    def loss_and_gradient(
        self, inputs: np.ndarray, deltas: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the loss on one-step state ``deltas`` and its gradient w.r.t. ``parameters``."""
        encoded = self.encode(inputs)
        errors = encoded @ self.head.T - deltas
        output_grad = 2 * errors * ERROR_WEIGHTS / len(inputs)
        feature_grad = (output_grad @ self.head[:, INPUT_SIZE:]) * (
            1 - encoded[:, INPUT_SIZE:] ** 2
        )
        gradient = Network(
            inputs.T @ feature_grad, output_grad.T @ encoded, self.history
        ).parameters
        return float((errors**2 @ ERROR_WEIGHTS).mean()), gradient


def _mini_batches(
    windows: Windows, history: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    inputs = step_model.build_initial_inputs(windows, history)
    deltas = np.diff(
        step_model.normalize_states(windows, [history, history + 1]), axis=1
    )[:, 0]
    valid_indices = np.flatnonzero(np.isfinite(np.hstack([inputs, deltas])).all(axis=1))
    shuffled_indices = np.random.default_rng(0).permutation(valid_indices)
    for start in range(0, len(shuffled_indices), _WINDOWS_PER_UPDATE):
        batch_indices = shuffled_indices[start : start + _WINDOWS_PER_UPDATE]
        yield inputs[batch_indices], deltas[batch_indices]


def train_one_epoch(
    network: Network, blocks: DataFrame, learning_rate: float
) -> tuple[Network, int, float | None]:
    """Train on every window once; return the updated network, window count and mean loss.

    A model replica is trained on each ``shard`` of the blocks in key order. The replicas are then
    averaged, weighted by window count (federated averaging; McMahan et al., 2017).
    """

    def train_shard(shard: pa.Table) -> pa.Table:
        optimiser = AdamW(network.parameters)
        num_windows = 0
        total_loss = 0.0
        for windows in iter_window_chunks(
            shard.sort_by("key").combine_chunks().to_batches()
        ):
            for inputs, deltas in _mini_batches(windows, network.history):
                replica = network.with_parameters(optimiser.weights)
                loss, gradient = replica.loss_and_gradient(inputs, deltas)
                optimiser.update(gradient, learning_rate)
                num_windows = num_windows + len(inputs)
                total_loss = total_loss + loss * len(inputs)
        return pa.table(
            {
                "seen": [num_windows],
                "total": [total_loss],
                "values": [optimiser.weights],
            }
        )

    schema = "seen bigint, total double, values array<double>"
    replicas = (
        blocks.groupBy("shard").applyInArrow(train_shard, schema).filter("seen > 0")
    )
    weighted_mean = Summarizer.mean(
        array_to_vector(F.col("values")), F.col("seen").cast("double")
    )
    # Group by a constant so that empty input yields no row instead of an undefined mean.
    merged = (
        replicas.groupBy(F.lit("all"))
        .agg(weighted_mean, F.sum("seen"), F.sum("total"))
        .first()
    )
    if merged is None:
        return network, 0, None
    _, parameters, num_windows, total_loss = merged
    return (
        network.with_parameters(parameters.toArray()),
        num_windows,
        total_loss / num_windows,
    )


def pretrain(
    blocks: DataFrame, config: PretrainingConfig
) -> tuple[Network, list[tuple]]:
    """Train a new network on materialized blocks; return it with (epoch, windows, loss) tuples.

    Shards are assigned by hashing the block key, so the result is independent of partitioning.
    """
    num_shards = blocks.count() // _BLOCKS_PER_SHARD + 1
    blocks = blocks.withColumn("shard", F.pmod(F.xxhash64("key"), num_shards))
    network = Network.untrained(config.features, config.history, config.seed)
    epoch_metrics = []
    for epoch in range(config.passes):
        learning_rate = cosine_learning_rate(config.learning_rate, epoch, config.passes)
        network, *metrics = train_one_epoch(network, blocks, learning_rate)
        epoch_metrics.append((epoch, *metrics))
    return network, epoch_metrics


def forecast(
    networks: Mapping[str, Network], observations: DataFrame, axis: TimeAxis, steps: int
) -> DataFrame:
    """Build forecast table rows for each named network, test window and observed point."""
    (history,) = {network.history for network in networks.values()}
    shape = WindowShape(history, horizon=steps)
    states = build_initial_states(observations, axis, shape, fill=None)
    return as_forecast_rows(
        roll_out_points(states, networks, shape), F.col("model_name")
    )
