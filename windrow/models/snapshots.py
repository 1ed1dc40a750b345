"""Per-epoch model snapshots from a sweep, and their errors on the validation windows.

Training only uses second moments, from which absolute error cannot be derived. One extra pass over
the windows computes it for all epochs at once.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from windrow.functions.naming import EPOCH_FOLDER, EPOCH_WEIGHTS, format_rate
from windrow.models import step_model
from windrow.models.arrays import count_complete_steps, iter_window_chunks
from windrow.models.sweep import RunOutcome, load_checkpoint
from windrow.settings import MODELLED_COLUMNS, WIND_COLUMNS, Phase, WindowShape
from windrow.sources.text_files import TextFolder

_WIND_INDICES = [MODELLED_COLUMNS.index(name) for name in WIND_COLUMNS]
_KEY = ["phase", "learning_rate", "epoch", "step"]
_TOTALS_SCHEMA = (
    "phase string, learning_rate double, epoch long, step long, "
    "windows double, squared double, absolute double"
)


@dataclass(frozen=True)
class Snapshot:
    """Model weights at the end of an epoch, named after that epoch's folder."""

    name: str
    phase: Phase
    learning_rate: float
    epoch: int
    weights: np.ndarray


def load_snapshots(
    folder: TextFolder, phases: Sequence[Phase], runs: Sequence[RunOutcome]
) -> list[Snapshot]:
    """Load one snapshot per run and epoch. The count is bounded by the phases, not data volume."""
    phases_by_name = {phase.name: phase for phase in phases}
    snapshots = []
    for run in runs:
        for epoch in range(run.epochs_run):
            name = EPOCH_FOLDER % (run.phase, format_rate(run.learning_rate), epoch)
            weights = load_checkpoint(folder, f"{name}/{EPOCH_WEIGHTS}")["weights"]
            learning_rate = float(run.learning_rate)
            snapshots.append(
                Snapshot(name, phases_by_name[run.phase], learning_rate, epoch, weights)
            )
    return snapshots


def compute_wind_errors(
    blocks: DataFrame, snapshots: Sequence[Snapshot], history: int
) -> DataFrame:
    """Compute wind ``rmse`` and ``mae`` per snapshot and step.

    Only windows that are complete for the snapshot's phase are scored and counted in ``windows``.
    Each task emits one row of partial sums per snapshot and step, regardless of its input size.
    """
    shape = WindowShape(
        history, horizon=max((s.phase.steps for s in snapshots), default=1)
    )
    keys = [
        (s.phase.name, s.learning_rate, s.epoch, step + 1)
        for s in snapshots
        for step in range(s.phase.steps)
    ]

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = [np.zeros((3, snapshot.phase.steps)) for snapshot in snapshots]
        for windows in iter_window_chunks(batches):
            inputs = step_model.build_initial_inputs(windows, history)
            targets = windows.values(MODELLED_COLUMNS, shape.target_offsets)
            valid_steps = count_complete_steps(targets) * np.isfinite(inputs).all(
                axis=1
            )
            samples_by_horizon = {
                steps: (
                    inputs[valid_steps >= steps],
                    targets[valid_steps >= steps, :steps][..., _WIND_INDICES],
                )
                for steps in {snapshot.phase.steps for snapshot in snapshots}
            }
            for snapshot, (count, squared_error_sum, abs_error_sum) in zip(
                snapshots, totals
            ):
                valid_inputs, observed = samples_by_horizon[snapshot.phase.steps]
                predicted = step_model.predict(
                    snapshot.weights, valid_inputs, snapshot.phase.steps
                )
                errors = predicted[..., _WIND_INDICES] - observed
                count += len(errors)
                squared_error_sum += np.square(errors).sum(axis=(0, 2))
                abs_error_sum += np.abs(errors).sum(axis=(0, 2))
        if snapshots:
            columns = [*map(pa.array, zip(*keys)), *np.hstack(totals)]
            yield pa.record_batch(
                columns, names=[*_KEY, "windows", "squared", "absolute"]
            )

    sums = (
        blocks.mapInArrow(compute_partial_sums, _TOTALS_SCHEMA)
        .groupBy(_KEY)
        .sum("windows", "squared", "absolute")
    )
    return sums.toDF(*_KEY, "windows", "squared", "absolute").selectExpr(
        "phase",
        "learning_rate",
        "int(epoch) AS epoch",
        "int(step) AS step",
        "bigint(windows) AS windows",
        "sqrt(try_divide(squared, windows)) AS rmse",
        "try_divide(absolute, windows) AS mae",
    )
