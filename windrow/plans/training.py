"""Jobs that train models on the observations and persist them."""

from collections.abc import Sequence
from dataclasses import astuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windrow.models import (
    network,
    regression,
    snapshots,
    step_model,
    sweep,
    wind_forecaster,
)
from windrow.operators.diagnostics import compute_skill_by_step
from windrow.operators.forecasts import build_wind_pairs
from windrow.operators.rollout import (
    as_forecast_rows,
    roll_out_points,
    build_initial_states,
)
from windrow.operators.time_axis import TimeAxis
from windrow.plans import scoring
from windrow.plans.datasets import read_observations_with_axis
from windrow.settings import (
    PHASES,
    POINT_COLUMNS,
    WIND_COLUMNS,
    ComparisonModels,
    Phase,
    SplitFractions,
    WindowShape,
)
from windrow.sources.inputs import read_forecasts
from windrow.sources.tables import publish_snapshot, publish_if_absent
from windrow.sources.text_files import TextFolder
from windrow.workspace import create_local_dataframe, generate_scratch_path, tasks_for


def _run_sweep(
    observations: DataFrame,
    axis: TimeAxis,
    folder: TextFolder,
    phases: Sequence[Phase],
    history: int,
    start: np.ndarray | None = None,
) -> list[sweep.RunOutcome]:
    horizons = [phase.steps for phase in phases]
    blocks = step_model.build_training_blocks(
        observations, axis, history, max(horizons)
    )
    moments = step_model.compute_training_moments(blocks, history, horizons)
    return sweep.run_sweep(moments, phases, folder, start, observations.sparkSession)


def train_phased_sweep(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    phases: Sequence[Phase] = PHASES,
    history: int = WindowShape.history,
    shares: SplitFractions = SplitFractions(),
    start_from: str | None = None,
) -> DataFrame:
    """Train a step model with a phased learning rate sweep and early stopping.

    The first phase is initialized from the persistence baseline, or from the checkpoint file
    ``start_from``. Writes ``training`` logs and ``checkpoints`` to the experiment directory
    ``out_dir``. Returns one row per run, with the best run of each phase flagged. A run that never
    beats the baseline reports the baseline loss and epoch 0, and is flagged as ``is_fallback`` in
    the ``runs`` table.
    """
    folder = TextFolder(spark, out_dir or generate_scratch_path(spark, "sweep"))
    initial_weights = None
    if start_from:
        initial_weights = sweep.load_checkpoint(*TextFolder.holding(spark, start_from))[
            "weights"
        ]
    outcomes = _run_sweep(
        *read_observations_with_axis(spark, data_dir, shares),
        folder,
        phases,
        history,
        initial_weights,
    )
    runs = create_local_dataframe(spark, map(astuple, outcomes), sweep.OUTCOME_FIELDS)
    publish_snapshot(runs.coalesce(1), f"{folder.uri}/runs")
    return runs.drop("checkpoint_path", "is_fallback")


def review_sweep_epochs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    phases: Sequence[Phase] = PHASES,
    history: int = WindowShape.history,
    shares: SplitFractions = SplitFractions(),
) -> DataFrame:
    """Compute validation wind RMSE and MAE by step for every epoch of a sweep.

    Completes the sweep in ``out_dir`` first, then writes the metrics to ``epoch_errors``. Each
    epoch's forecast for step 1 of the first validation window is written to ``snapshots``, which
    can be passed as ``rollout_dir`` to :func:`scoring.validation_comparison_map`.
    """
    folder = TextFolder(spark, out_dir or generate_scratch_path(spark, "sweep"))
    dataset = read_observations_with_axis(spark, data_dir, shares)
    epochs = snapshots.load_snapshots(
        folder, phases, _run_sweep(*dataset, folder, phases, history)
    )
    if epochs:
        shape = WindowShape(history, horizon=1)
        first_window = build_initial_states(*dataset, shape, "val", fill=None).filter(
            "window_idx = 0"
        )
        models = {
            epoch.name: network.Network.linear(epoch.weights, history)
            for epoch in epochs
        }
        forecasts = as_forecast_rows(
            roll_out_points(first_window, models, shape), F.col("model_name")
        )
        publish_snapshot(forecasts, f"{folder.uri}/snapshots/forecasts")
    max_steps = max(phase.steps for phase in phases)
    blocks = step_model.build_training_blocks(*dataset, history, max_steps, ["val"])
    return publish_snapshot(
        snapshots.compute_wind_errors(blocks, epochs, history),
        f"{folder.uri}/epoch_errors",
    )


def train_and_test_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    phases: Sequence[Phase] = PHASES,
    history: int = WindowShape.history,
    shares: SplitFractions = SplitFractions(),
) -> DataFrame:
    """Run an end-to-end experiment: sweep, forecast the test windows and score the forecasts.

    The best run of the last phase is the tuned model and that of the first phase is the base model,
    so the scores measure the gain from training on long rollouts. If no phase has a best run, both
    fall back to the persistence baseline. Writes the sweep's files, ``forecasts`` and ``results``
    to ``out_dir``; a rerun repeats only the scoring.
    """
    out_dir = out_dir or generate_scratch_path(spark, "experiment")
    folder = TextFolder(spark, out_dir)
    shape = WindowShape(history, horizon=phases[-1].steps)

    def train_and_forecast() -> DataFrame:
        dataset = read_observations_with_axis(spark, data_dir, shares)
        best_runs = [
            run
            for run in _run_sweep(*dataset, folder, phases, history)
            if run.is_winner
        ]
        heads = [
            sweep.load_checkpoint(folder, run.checkpoint_path)["weights"]
            for run in best_runs
        ]
        heads = heads or [np.zeros((step_model.STATE_SIZE, step_model.INPUT_SIZE))]
        tuned, base = (
            network.Network.linear(head, history) for head in (heads[-1], heads[0])
        )
        models = {ComparisonModels.tuned: tuned, ComparisonModels.base: base}
        return network.forecast(models, *dataset, shape.steps)

    publish_if_absent(spark, f"{out_dir}/forecasts", train_and_forecast)
    return scoring.evaluate_forecasts(
        spark, data_dir, out_dir, out_dir, shape=shape, shares=shares
    )


def fit_affine_step_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    history: int = WindowShape.history,
    shares: SplitFractions = SplitFractions(),
) -> DataFrame:
    """Fit a linear two-state step model per variable on the train split and evaluate it on val.

    Writes ``coefficients``; :func:`regression.as_affine_steps` converts them to a rollout model.
    """
    coefficients = regression.fit_step_model(
        *read_observations_with_axis(spark, data_dir, shares), history
    )
    return publish_snapshot(
        coefficients,
        f"{out_dir or generate_scratch_path(spark, 'step-model')}/coefficients",
    )


def fit_point_step_models(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    penalty: float = 1.0,
    shape: WindowShape = WindowShape(),
    shares: SplitFractions = SplitFractions(),
) -> DataFrame:
    """Fit a local wind model for every point, component and step, and write ``coefficients``."""
    coefficients = regression.fit_point_models(
        *read_observations_with_axis(spark, data_dir, shares), shape, penalty
    )
    return publish_snapshot(
        coefficients,
        f"{out_dir or generate_scratch_path(spark, 'point-models')}/coefficients",
    )


def fit_forecast_bias_correction(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    fit_percent: int = 70,
) -> DataFrame:
    """Fit linear wind ``corrections`` per model on earlier init times; evaluate on later ones."""
    forecasts = read_forecasts(spark, data_dir)
    observations, axis = read_observations_with_axis(spark, data_dir)
    with tasks_for(forecasts, observations):
        pairs = build_wind_pairs(forecasts, observations, axis)
        corrections = regression.fit_bias_corrections(pairs, fit_percent)
        return publish_snapshot(
            corrections,
            f"{out_dir or generate_scratch_path(spark, 'bias')}/corrections",
        )


def learned_wind_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    shape: WindowShape = WindowShape(),
    shares: SplitFractions = SplitFractions(),
) -> DataFrame:
    """Fit a wind forecaster using the train and val splits, and forecast every test window.

    Writes the ``model``, the ``forecasts`` generated from the saved model, and their per-step
    ``skill`` against the persistence baseline.
    """
    out_dir = out_dir or generate_scratch_path(spark, "wind-model")
    observations, axis = read_observations_with_axis(spark, data_dir, shares)
    null_columns = dict.fromkeys(["t2m", "msl"], F.lit(None).cast("double"))
    with tasks_for(observations):
        model = publish_snapshot(
            wind_forecaster.fit(observations, axis, shape), f"{out_dir}/model"
        )
        predictions = wind_forecaster.forecast(model, observations, axis, shape)
        forecast_rows = as_forecast_rows(
            predictions.withColumns(null_columns), "learned_wind"
        )
        forecasts = publish_snapshot(forecast_rows, f"{out_dir}/forecasts")
    with tasks_for(forecasts, observations):
        pairs = build_wind_pairs(
            forecasts, observations, axis, shape, with_persistence=True
        )
        publish_snapshot(compute_skill_by_step(pairs), f"{out_dir}/skill")
    return forecasts.select("init_time", "step", *POINT_COLUMNS, *WIND_COLUMNS)
