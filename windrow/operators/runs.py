"""Summarize training run logs: epoch metrics, best epochs, best runs and early stopping."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from windrow.functions.naming import EPOCH_FILE, EPOCH_FOLDER, rate_label
from windrow.operators.dedup import keep_latest
from windrow.operators.early_stopping import EPOCHS_PER_STRETCH, compute_stopping_states
from windrow.settings import MIN_LEARNING_RATE
from windrow.sources.epoch_logs import RUN_KEYS, extract_latest_epoch_metrics
from windrow.workspace import materialize


def with_lr_label(run_plans: DataFrame) -> DataFrame:
    """Add the ``lr_label`` used in each planned run's file paths."""
    return run_plans.withColumn("lr_label", rate_label("learning_rate"))


def roll_up_epochs(batch_logs: DataFrame, run_plans: DataFrame) -> DataFrame:
    """Aggregate batch logs per planned run, epoch and metric, and add the output ``folder``.

    Validation metrics are means weighted by batch size; training metrics come from the last batch.
    """
    group_keys = ["run_id", "epoch", "metric"]
    is_validation = F.col("metric").startswith("val/")
    logs = batch_logs.filter(is_validation | F.col("metric").startswith("train/"))
    weighted_mean = F.try_divide(
        F.sum(F.col("metric_value") * F.col("batch_rows")), F.sum("batch_rows")
    )
    epoch_value = F.when(is_validation, weighted_mean).otherwise(
        F.max_by("metric_value", "batch_idx")
    )
    folder = F.format_string(EPOCH_FOLDER, "phase", "lr_label", "epoch")
    return (
        keep_latest(logs, [*group_keys, "batch_idx"], "log_id")
        .filter(F.isnotnull("metric_value"))
        .groupBy(group_keys)
        .agg(epoch_value.alias("metric_value"), F.count("*").alias("batches"))
        .join(with_lr_label(run_plans), "run_id")
        .select(
            *group_keys,
            "experiment_id",
            folder.alias("folder"),
            "metric_value",
            "batches",
        )
    )


def render_epoch_csvs(epochs: DataFrame) -> DataFrame:
    """Render each epoch as a one-row CSV file. If runs share a folder, keep the latest run's file."""
    formatted_value = F.expr("lower(replace(string(metric_value), 'Infinity', 'inf'))")
    cells = F.sort_array(
        F.collect_list(F.struct("metric", formatted_value.alias("number")))
    )
    header, values = (
        F.array_join(f"cells.{name}", ",") for name in ("metric", "number")
    )
    csv_files = (
        epochs.groupBy("run_id", "experiment_id", "folder")
        .agg(cells.alias("cells"))
        .select(
            F.concat_ws("/", "experiment_id", "folder", F.lit(EPOCH_FILE)).alias(
                "file_path"
            ),
            F.format_string("%s\n%s\n", header, values).alias("text"),
            "run_id",
        )
    )
    return keep_latest(csv_files, ["file_path"], "run_id")


def find_best_epochs(epoch_files: DataFrame) -> DataFrame:
    """Return each logged run's epoch count, last epoch and best epoch.

    The best epoch is the earliest one with the lowest validation loss.
    """
    epochs = extract_latest_epoch_metrics(
        epoch_files, val_loss="val/loss", val_rmse_step_1="val/rmse_step_1"
    )
    candidate = F.when(
        F.isnotnull("val_loss"), F.struct("val_loss", "epoch", "val_rmse_step_1")
    )
    best = F.min(candidate)
    return epochs.groupBy(*RUN_KEYS).agg(
        F.count("*").alias("logged_epochs"),
        F.max("epoch").alias("last_epoch"),
        best["epoch"].alias("best_epoch"),
        best["val_loss"].alias("best_val_loss"),
        best["val_rmse_step_1"].alias("val_rmse_step_1"),
    )


def find_best_runs(epoch_files: DataFrame, run_plans: DataFrame) -> DataFrame:
    """Return the lowest-loss planned run per experiment and phase, with the runner-up's loss."""
    group_keys = ["experiment_id", "phase"]
    best_run_columns = ["run_id", "lr_label", "best_epoch", "best_val_loss"]
    best_epochs = find_best_epochs(epoch_files).filter(F.isnotnull("best_val_loss"))
    runs = with_lr_label(run_plans).join(best_epochs, list(RUN_KEYS))
    rank_window = Window.partitionBy(group_keys).orderBy("best_val_loss", "run_id")
    # Filtering to the top two first lets Spark drop the other runs before the shuffle.
    return (
        runs.withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= 2)
        .withColumn("runner_up_loss", F.lead("best_val_loss").over(rank_window))
        .filter(F.col("place") == 1)
        .join(
            runs.groupBy(group_keys).agg(F.count("*").alias("competitors")), group_keys
        )
        .select(*group_keys, *best_run_columns, "competitors", "runner_up_loss")
    )


def replay_early_stopping(
    epoch_files: DataFrame, run_plans: DataFrame, patience: int
) -> DataFrame:
    """Compute each planned run's early stopping epoch and the number of epochs logged after it."""
    plans = with_lr_label(run_plans)
    join_keys = [*RUN_KEYS, "min_delta"]
    losses = extract_latest_epoch_metrics(epoch_files, val_loss="val/loss")
    return (
        compute_stopping_states(
            losses.join(plans.select(join_keys).distinct(), list(RUN_KEYS)),
            RUN_KEYS,
            patience,
        )
        .join(plans, join_keys)
        .select("run_id", "best_epoch", "best_val_loss", "stop_epoch", "wasted_epochs")
    )


def _with_running_min_loss(epochs: DataFrame) -> DataFrame:
    """Add the running minimum of ``val_loss``, chunking each run to bound the size of each sort."""
    chunk_keys = [*RUN_KEYS, "stretch"]
    epochs = epochs.withColumn("stretch", F.floor(F.col("epoch") / EPOCHS_PER_STRETCH))
    preceding_window = (
        Window.partitionBy(*RUN_KEYS)
        .orderBy("stretch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    chunk_minima = epochs.groupBy(chunk_keys).agg(F.min("val_loss").alias("lowest"))
    chunk_minima = chunk_minima.select(
        *chunk_keys, F.min("lowest").over(preceding_window).alias("carried")
    )
    chunk_running_min = F.min("val_loss").over(
        Window.partitionBy(chunk_keys).orderBy("epoch")
    )
    return epochs.join(chunk_minima, chunk_keys).withColumn(
        "best_so_far", F.least("carried", chunk_running_min)
    )


def build_loss_curves(epoch_files: DataFrame, run_plans: DataFrame) -> DataFrame:
    """Return the training and validation loss per planned run and logged epoch.

    Each row also has the running minimum validation loss and the cosine-annealed learning rate.
    """
    angle = math.pi * F.col("epoch") / F.col("max_epochs")
    decay_term = (F.col("learning_rate") - MIN_LEARNING_RATE) * (1 + F.cos(angle)) / 2
    epochs = materialize(
        extract_latest_epoch_metrics(
            epoch_files, train_loss="train/loss", val_loss="val/loss"
        )
    )
    return (
        _with_running_min_loss(epochs)
        .join(with_lr_label(run_plans), list(RUN_KEYS))
        .withColumn(
            "scheduled_rate",
            F.when(F.col("max_epochs") > 0, MIN_LEARNING_RATE + decay_term),
        )
        .select(
            "run_id", "epoch", "train_loss", "val_loss", "best_so_far", "scheduled_rate"
        )
    )
