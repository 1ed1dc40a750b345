"""Multi-phase learning rate sweep: each phase warm-starts from the previous phase's best run.

A sweep writes the folder layout that the experiment jobs read. It can be interrupted at any time:
completed runs are skipped, and an incomplete run resumes from its checkpoint with the same result.

Logs and early stopping always refer to the weights being trained. The persistence baseline is
evaluated once. If no epoch beats it, the run outputs persistence instead, in a checkpoint of that
name, and its outcome is marked ``is_fallback``.
"""

import json
import logging
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
from pyspark.sql import SparkSession

from windrow.functions.naming import (
    BEST_CHECKPOINT,
    CHECKPOINT_FOLDER,
    COMPLETED_FLAG,
    EPOCH_FILE,
    EPOCH_FOLDER,
    EPOCH_WEIGHTS,
    FALLBACK_CHECKPOINT,
    LAST_CHECKPOINT,
    SKIPPED_PHASES_FILE,
    format_rate,
)
from windrow.models.optimiser import AdamW, cosine_learning_rate
from windrow.models.step_model import STATE_SIZE, RolloutObjective, TrainingData
from windrow.models.stopping import EarlyStopping
from windrow.settings import Phase
from windrow.sources.text_files import TextFolder

log = logging.getLogger(__name__)

OUTCOME_FIELDS = (
    "phase string, learning_rate double, epochs_run int, best_epoch int, best_val_loss double, "
    "is_winner boolean, checkpoint_path string, is_fallback boolean"
)

# For stacked runs, saving a checkpoint takes longer than repeating an epoch after an interruption.
_STACKED_EPOCHS_PER_CHECKPOINT = 10


@dataclass
class RunOutcome:
    """The result of a single run, stored as one row of the sweep output."""

    phase: str
    learning_rate: float
    epochs_run: int
    best_epoch: int
    best_val_loss: float
    is_winner: bool
    checkpoint_path: str
    is_fallback: bool


def save_checkpoint(folder: TextFolder, name: str, **content) -> None:
    """Serialize numbers, arrays and dictionaries of them to JSON, preserving full precision."""
    folder.write(name, json.dumps(content, default=np.ndarray.tolist))


def load_checkpoint(folder: TextFolder, name: str) -> dict:
    """Load a checkpoint written by :func:`save_checkpoint`."""

    def decode_arrays(fields: dict) -> dict:
        return {
            key: np.array(v) if isinstance(v, list) else v for key, v in fields.items()
        }

    return json.loads(folder.read(name), object_hook=decode_arrays)


class Run:
    """A training run for one phase and learning rate, resumed from its last checkpoint if any."""

    def __init__(
        self, folder: TextFolder, phase: Phase, learning_rate: float, start: np.ndarray
    ):
        self.folder = folder
        self.phase = phase
        self.rate = learning_rate
        self.label = format_rate(learning_rate)
        self.optimiser = AdamW(start)
        self.stopping = EarlyStopping(phase.min_delta)
        self.epochs_run, self.best = 0, None
        if folder.exists(self._file(LAST_CHECKPOINT)):
            checkpoint = load_checkpoint(folder, self._file(LAST_CHECKPOINT))
            self.optimiser = AdamW(**checkpoint["optimiser"])
            self.stopping = EarlyStopping(**checkpoint["stopping"])
            self.epochs_run = checkpoint["epochs_run"]
            self.best = checkpoint["best"]

    def _file(self, name: str) -> str:
        return f"{CHECKPOINT_FOLDER % (self.phase.name, self.label)}/{name}"

    def _begin(self, validation: RolloutObjective) -> bool:
        """Initialize ``best`` to persistence if unset; return whether the run is incomplete."""
        if self.best is None:
            weights = np.zeros_like(self.optimiser.weights)
            loss = validation.metrics(weights)["loss"]
            self.best = {"epoch": None, "loss": loss, "weights": weights}
        return not self.folder.exists(self._file(COMPLETED_FLAG))

    def _has_epochs_left(self) -> bool:
        return not self.stopping.stopped and self.epochs_run < self.phase.max_epochs

    def finish(
        self,
        shards: Sequence[RolloutObjective],
        validation: RolloutObjective,
        keep_epochs: bool = False,
    ) -> RunOutcome:
        """Train until the epoch limit or early stopping, unless the run is marked as completed.

        ``keep_epochs`` saves each epoch's weights alongside its log.
        """
        is_completed = not self._begin(validation)
        while not is_completed and self._has_epochs_left():
            self._train_epoch(shards, validation, keep_epochs)
        epoch = self.best["epoch"]
        loss = self.best["loss"]
        is_fallback = epoch is None
        name = (
            FALLBACK_CHECKPOINT % loss
            if is_fallback
            else BEST_CHECKPOINT % (epoch, loss)
        )
        best_path = self._file(name)
        if not is_completed:
            save_checkpoint(self.folder, best_path, **self.best)
            self.folder.write(self._file(COMPLETED_FLAG), f"{best_path}\n")
        run_fields = self.phase.name, self.rate, self.epochs_run
        return RunOutcome(*run_fields, epoch or 0, loss, False, best_path, is_fallback)

    def _train_epoch(
        self,
        shards: Sequence[RolloutObjective],
        validation: RolloutObjective,
        keep_epochs: bool,
    ) -> None:
        _train_stacked_epoch([self], shards, validation, keep_epochs)
        self._save()

    def _record_epoch(
        self, train: dict[str, float], val: dict[str, float], keep_epochs: bool
    ) -> None:
        epoch = self.epochs_run
        weights = self.optimiser.weights
        metrics = {
            f"{stage}/{name}": value
            for stage, values in (("train", train), ("val", val))
            for name, value in values.items()
        }
        log_folder = EPOCH_FOLDER % (self.phase.name, self.label, epoch)
        header = ",".join(metrics)
        values = ",".join(map(repr, metrics.values()))
        self.folder.write(f"{log_folder}/{EPOCH_FILE}", f"{header}\n{values}\n")
        if keep_epochs:
            save_checkpoint(
                self.folder, f"{log_folder}/{EPOCH_WEIGHTS}", weights=weights
            )

        self.epochs_run += 1
        self.stopping.record(epoch, metrics["val/loss"])
        if metrics["val/loss"] < self.best["loss"]:
            self.best = {
                "epoch": epoch,
                "loss": metrics["val/loss"],
                "weights": weights,
            }

    def _save(self) -> None:
        save_checkpoint(
            self.folder,
            self._file(LAST_CHECKPOINT),
            optimiser=vars(self.optimiser),
            stopping=vars(self.stopping),
            epochs_run=self.epochs_run,
            best=self.best,
        )


def _train_stacked_epoch(
    runs: Sequence[Run],
    shards: Sequence[RolloutObjective],
    validation: RolloutObjective,
    keep_epochs: bool = False,
) -> None:
    """Train and log one epoch for runs that have all completed the same number of epochs."""
    epoch = runs[0].epochs_run
    optimiser = AdamW.stacked([run.optimiser for run in runs])
    learning_rates = np.array(
        [
            [[cosine_learning_rate(run.rate, epoch, run.phase.max_epochs)]]
            for run in runs
        ]
    )
    shard_order = np.random.default_rng(epoch).permutation(len(shards))
    for index in shard_order:
        optimiser.update(shards[index].gradient(optimiser.weights), learning_rates)

    metrics = (
        objective.metrics_of_each(optimiser.weights)
        for objective in (shards[shard_order[-1]], validation)
    )
    for run, run_optimiser, train, val in zip(runs, optimiser.unstacked(), *metrics):
        run.optimiser = run_optimiser
        run._record_epoch(train, val, keep_epochs)


def train_stacked_runs(
    runs: Sequence[Run],
    shards: Sequence[RolloutObjective],
    validation: RolloutObjective,
) -> list[RunOutcome]:
    """Train runs that share data like :meth:`Run.finish`, vectorized over their stacked weights.

    A single run's matrices are so small that NumPy call overhead dominates. Each run keeps its own
    learning rate, early stopping, logs and checkpoints; the rolling one is saved every few epochs.
    """
    runs_by_progress = defaultdict(list)
    for run in runs:
        if run._begin(validation):
            runs_by_progress[run.epochs_run, run.optimiser.updates].append(run)
    for active_runs in runs_by_progress.values():
        while active_runs := [run for run in active_runs if run._has_epochs_left()]:
            _train_stacked_epoch(active_runs, shards, validation)
            should_checkpoint = (
                active_runs[0].epochs_run % _STACKED_EPOCHS_PER_CHECKPOINT == 0
            )
            for run in active_runs:
                if should_checkpoint or not run._has_epochs_left():
                    run._save()
    return [run.finish(shards, validation) for run in runs]


def run_sweep(
    data: TrainingData,
    phases: Sequence[Phase],
    folder: TextFolder,
    start: np.ndarray | None = None,
    spark: SparkSession | None = None,
) -> list[RunOutcome]:
    """Train all phases in order from the initial weights ``start`` (persistence by default).

    If ``spark`` is given, a phase's runs train in parallel, one task per learning rate.

    A phase is skipped if the train or val split has no complete window of its length. Skipped
    phases are recorded with the reason in ``training/skipped_phases.csv``.
    """
    outcomes = []
    skipped_lines = ["phase,steps,reason"]
    for phase in phases:
        shards, validation = (
            data.objectives(split, phase.steps) for split in ("train", "val")
        )
        if not (shards and validation):
            log.warning(
                "%s has no complete windows of %d steps", phase.name, phase.steps
            )
            split = "val" if shards else "train"
            skipped_lines.append(
                f"{phase.name},{phase.steps},no_complete_{split}_window"
            )
            folder.write(
                SKIPPED_PHASES_FILE, "".join(f"{line}\n" for line in skipped_lines)
            )
            continue
        if start is None:
            start = np.zeros((STATE_SIZE, data.input_size))
        runs = [
            Run(folder, phase, learning_rate, start)
            for learning_rate in phase.learning_rates
        ]
        finish_run = partial(
            Run.finish, shards=shards, validation=validation[0], keep_epochs=True
        )
        if spark is None:
            phase_outcomes = list(map(finish_run, runs))
        else:
            phase_outcomes = (
                spark.sparkContext.parallelize(runs, len(runs))
                .map(finish_run)
                .collect()
            )
        best_outcome = min(phase_outcomes, key=lambda outcome: outcome.best_val_loss)
        best_outcome.is_winner = True
        start = load_checkpoint(folder, best_outcome.checkpoint_path)["weights"]
        outcomes += phase_outcomes
    return outcomes
