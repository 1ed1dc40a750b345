"""Pretraining, fine-tuning, inference and evaluation jobs for neural step models.

The training jobs share a ``model_dir``, which holds the pretrained network and a directory of
checkpoints and logs per experiment. Inference and evaluation do no training: they load saved
weights from the ``pretrained_networks`` and ``checkpoint_weights`` tables.
"""

import logging
import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windrow.functions.naming import CHECKPOINT_SUFFIX
from windrow.models import finetuning, step_model, stored_networks
from windrow.models.network import (
    PRETRAINED_FILE,
    Network,
    PretrainingConfig,
    forecast,
    pretrain,
)
from windrow.operators import rollout
from windrow.operators.evaluation import Evaluation
from windrow.operators.time_axis import TimeAxis
from windrow.plans import scoring
from windrow.plans.datasets import read_observations_with_axis
from windrow.settings import (
    FORECAST_KEY,
    MODELLED_COLUMNS,
    ComparisonModels,
    SplitFractions,
    WindowShape,
)
from windrow.sources.catalog import read_table
from windrow.sources.tables import publish_snapshot
from windrow.sources.text_files import TextFolder
from windrow.workspace import (
    create_local_dataframe,
    materialize,
    generate_scratch_path,
    tasks_for,
)

log = logging.getLogger(__name__)

_TEST_SUMMARY_SCHEMA = (
    "step int, file_id bigint, checkpoint_path string, rmse_tuned double, rmse_base double, "
    "rmse_persist double, mae_tuned double, skill_vs_persist double, skill_vs_base double"
)


def pretrain_network(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    pretraining: PretrainingConfig = PretrainingConfig(),
    shares: SplitFractions = SplitFractions(),
) -> DataFrame:
    """Train a new network on single steps of the train split, save it and return per-epoch loss.

    Raises ``FileExistsError`` if ``model_dir`` already has a network, as checkpoints depend on it.
    """
    folder = TextFolder(spark, model_dir or generate_scratch_path(spark, "network"))
    if folder.exists(PRETRAINED_FILE):
        raise FileExistsError(f"{folder.uri} holds a pretrained network already")
    observations_with_axis = read_observations_with_axis(spark, data_dir, shares)
    blocks = step_model.build_training_blocks(
        *observations_with_axis, pretraining.history, 1, ["train"]
    )
    network, epoch_metrics = pretrain(materialize(blocks), pretraining)
    network.save(folder)
    return create_local_dataframe(
        spark, epoch_metrics, "epoch int, windows bigint, train_loss double"
    )


def _prepare_finetuning_data(
    observations: DataFrame,
    axis: TimeAxis,
    folder: TextFolder,
    pretraining: PretrainingConfig,
    horizons: Sequence[int],
) -> step_model.TrainingData:
    """Encode the windows with the network in ``folder``, pretraining one on them if none exists."""
    network = Network.load(folder) if folder.exists(PRETRAINED_FILE) else None
    history = (network or pretraining).history
    horizons = [
        steps for steps in horizons if axis.splits["val"].windows(history + steps)
    ] or [1]
    blocks = step_model.build_training_blocks(
        observations, axis, history, max(horizons)
    )
    if network is None:
        log.info("%s holds no network yet; pretraining one", folder.uri)
        blocks = materialize(blocks)
        network, _ = pretrain(blocks.filter(F.col("split") == "train"), pretraining)
        network.save(folder)
    return step_model.compute_training_moments(
        blocks, history, horizons, network.encode
    )


def finetune_pretrained_network(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    pretraining: PretrainingConfig = PretrainingConfig(),
    shares: SplitFractions = SplitFractions(),
) -> DataFrame:
    """Fine-tune the pretrained network for every planned run, in phase order.

    Runs use early stopping, keep their best and last checkpoints, and are skipped or resumed on
    restart. Writes ``runs`` with each plan's outcome or skip reason, flagging the best runs.
    """
    folder = TextFolder(spark, model_dir or generate_scratch_path(spark, "network"))
    run_plans = read_table(spark, data_dir, "run_plans")
    observations, axis = read_observations_with_axis(spark, data_dir, shares)
    feasible_plans = run_plans.filter(
        F.col("forecast_hours").between(1, axis.splits["val"].size)
    )
    (horizons,) = feasible_plans.agg(F.collect_set("forecast_hours")).first()
    with tasks_for(observations):
        training_data = _prepare_finetuning_data(
            observations, axis, folder, pretraining, horizons
        )
    return publish_snapshot(
        finetuning.finetune(run_plans, training_data, folder), f"{folder.uri}/runs"
    )


def roll_out_finetuned(
    spark: SparkSession,
    data_dir: str,
    model_dir: str,
    checkpoint_path: str,
    out_dir: str,
    steps: int = WindowShape.horizon,
    shares: SplitFractions = SplitFractions(),
) -> DataFrame:
    """Write test-split ``forecasts`` for a checkpoint in ``model_dir`` and for its base network."""
    folder = TextFolder(spark, model_dir)
    tuned = Network.load(folder, checkpoint_path)
    base = Network.load(folder)
    networks = {ComparisonModels.tuned: tuned, ComparisonModels.base: base}
    forecasts = forecast(
        networks, *read_observations_with_axis(spark, data_dir, shares), steps
    )
    return publish_snapshot(forecasts, f"{out_dir}/forecasts")


def _build_comparison_forecasts(
    initial_states: DataFrame,
    tuned: stored_networks.StoredNetwork | rollout.GridStepModel | None,
    base: stored_networks.StoredNetwork | None,
    models: ComparisonModels,
    shape: WindowShape,
) -> DataFrame:
    """Build forecast table rows for the tuned and base models, skipping any that is missing."""
    models_by_name = {models.tuned: tuned, models.base: base}
    networks = {
        name: model
        for name, model in models_by_name.items()
        if model and not callable(model)
    }
    forecasts = rollout.roll_out_points(initial_states, networks, shape)
    if callable(tuned):
        grid_forecasts = rollout.roll_out_grids(initial_states, tuned, shape.steps)
        forecasts = forecasts.unionByName(
            grid_forecasts.withColumn("model_name", F.lit(models.tuned))
        )
    return rollout.as_forecast_rows(forecasts, F.col("model_name"))


def network_rollout_inference(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    checkpoint: int | str | None = None,
    grid_model: rollout.GridStepModel | None = None,
    models: ComparisonModels = ComparisonModels(),
    shape: WindowShape = WindowShape(),
    shares: SplitFractions = SplitFractions(),
) -> DataFrame:
    """Roll out the best checkpoint and the base network for every test window and point.

    ``checkpoint`` selects a different checkpoint by file id or path; ``grid_model`` replaces it.
    If no tuned model is available, logs this and runs only the base network. Writes ``forecasts``.
    """
    selected_checkpoint = (
        None
        if grid_model
        else stored_networks.find_checkpoint(spark, data_dir, checkpoint)
    )
    tuned = selected_checkpoint.network if selected_checkpoint else grid_model
    base = stored_networks.load_pretrained_network(spark, data_dir)
    initial_states = rollout.build_initial_states(
        *read_observations_with_axis(spark, data_dir, shares), shape
    )
    forecasts = _build_comparison_forecasts(initial_states, tuned, base, models, shape)
    snapshot = publish_snapshot(
        forecasts,
        f"{out_dir or generate_scratch_path(spark, 'network-forecasts')}/forecasts",
    )
    return snapshot.select(*FORECAST_KEY, *MODELLED_COLUMNS)


def evaluate_best_checkpoint(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    checkpoint: int | str | None = None,
    shape: WindowShape = WindowShape(),
    shares: SplitFractions = SplitFractions(),
) -> DataFrame:
    """Evaluate a stored checkpoint against the base network and persistence on the test split.

    Uses the best checkpoint unless ``checkpoint`` gives a file id or path. Writes batch scores to
    ``results/test_results_<checkpoint name>.csv`` and the summary to ``results/metrics.txt``. If
    there is no checkpoint, logs this, writes nothing and returns an empty DataFrame.
    """
    empty_summary = create_local_dataframe(spark, [], _TEST_SUMMARY_SCHEMA)
    selected_checkpoint = stored_networks.find_checkpoint(spark, data_dir, checkpoint)
    if selected_checkpoint is None:
        return empty_summary
    observations, axis = read_observations_with_axis(spark, data_dir, shares)
    initial_states = rollout.build_initial_states(observations, axis, shape)
    base = stored_networks.load_pretrained_network(spark, data_dir)
    forecasts = _build_comparison_forecasts(
        initial_states, selected_checkpoint.network, base, ComparisonModels(), shape
    )

    out_dir = out_dir or generate_scratch_path(spark, "checkpoint-test")
    name = posixpath.basename(selected_checkpoint.path).removesuffix(CHECKPOINT_SUFFIX)
    batch_scores = scoring.write_detail(
        Evaluation(forecasts, observations, axis, shape), out_dir, name
    )
    lineage_columns = {
        "file_id": F.lit(selected_checkpoint.file_id).cast("long"),
        "checkpoint_path": F.lit(selected_checkpoint.path),
    }
    return (
        scoring.write_summary(batch_scores, out_dir, name)
        .withColumns(lineage_columns)
        .select(empty_summary.columns)
    )
