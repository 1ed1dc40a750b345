"""Jobs that process training experiment artifacts: logs, checkpoints and test results."""

from pyspark.sql import DataFrame, SparkSession

from windrow.operators import checkpoints, results, runs
from windrow.settings import EARLY_STOPPING_PATIENCE
from windrow.sources import epoch_logs
from windrow.sources.catalog import has_table, read_whole_file_table, read_table
from windrow.sources.tables import publish_snapshot
from windrow.sources.text_files import write_documents
from windrow.workspace import materialize, generate_scratch_path


def _read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def _read_logs_and_plans(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_whole_file_table(spark, data_dir, "epoch_files"), read_table(
        spark, data_dir, "run_plans"
    )


def write_epoch_metrics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate batch logs by epoch and write one wide-format metrics file per run and epoch.

    Files are written to ``<experiment_id>/training/<phase>/lr_<label>/epoch_<NN>/`` under
    ``out_dir``, overwriting any existing file for the same epoch.
    """
    epoch_metrics = materialize(
        runs.roll_up_epochs(*_read_tables(spark, data_dir, "batch_logs", "run_plans"))
    )
    write_documents(
        runs.render_epoch_csvs(epoch_metrics),
        out_dir or generate_scratch_path(spark, "experiments"),
    )
    return epoch_metrics


def parse_epoch_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot all per-epoch metric files into one long-format table, regardless of their schemas."""
    return epoch_logs.unpivot_epoch_metrics(read_table(spark, data_dir, "epoch_files"))


def best_epoch_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the epoch with the lowest validation loss for each logged run."""
    return runs.find_best_epochs(read_whole_file_table(spark, data_dir, "epoch_files"))


def phase_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best learning rate for each experiment and phase."""
    return runs.find_best_runs(*_read_logs_and_plans(spark, data_dir))


def early_stop_replay(
    spark: SparkSession, data_dir: str, patience: int = EARLY_STOPPING_PATIENCE
) -> DataFrame:
    """Replay early stopping on logged losses to find each run's stopping epoch and wasted epochs."""
    return runs.replay_early_stopping(*_read_logs_and_plans(spark, data_dir), patience)


def learning_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-epoch training and validation loss, running best and scheduled learning rate."""
    return runs.build_loss_curves(*_read_logs_and_plans(spark, data_dir))


def best_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the checkpoint to test per experiment and folder, based on the loss in its filename."""
    return checkpoints.get_best_per_folder(
        read_table(spark, data_dir, "checkpoint_files")
    )


def checkpoint_retention_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which checkpoints to retain and which are superseded. No files are deleted."""
    return checkpoints.plan_retention(read_table(spark, data_dir, "checkpoint_files"))


def sweep_resume_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan whether to skip, resume or start each run of a stopped sweep, and from which checkpoint."""
    return checkpoints.plan_resume_actions(
        *_read_tables(spark, data_dir, "run_plans", "checkpoint_files")
    )


def phase_handover_checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a completed run's checkpoint to warm-start each phase of an experiment."""
    return checkpoints.get_warm_start_checkpoints(
        *_read_tables(spark, data_dir, "run_plans", "checkpoint_files")
    )


def report_latest_results(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export each experiment's latest test results by step as chart data.

    Writes ``<experiment_id>/charts/<result file>`` under ``out_dir``. Experiments that have other
    files or planned runs, but no results, are listed in ``experiments_without_results``.
    """
    out_dir = out_dir or generate_scratch_path(spark, "report")
    result_files = read_table(spark, data_dir, "result_files")
    charts = materialize(results.build_latest_charts(result_files))
    write_documents(results.render_chart_csvs(charts), out_dir)

    experiment_ids = result_files.select("experiment_id")
    if has_table(spark, data_dir, "run_plans"):
        planned_ids = read_table(spark, data_dir, "run_plans").select("experiment_id")
        experiment_ids = experiment_ids.union(planned_ids)
    untested_experiments = results.experiments_without_results(
        result_files, experiment_ids
    )
    publish_snapshot(untested_experiments, f"{out_dir}/experiments_without_results")
    return charts.drop("file_path")


def mae_dispersion_by_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of the tuned model's batch MAE per result file and step."""
    return results.compute_box_plot_stats(
        read_whole_file_table(spark, data_dir, "result_files"), "mae_tuned"
    )


def rank_result_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all experiments' tested checkpoints at each step by skill score against persistence."""
    return results.rank_by_skill(read_whole_file_table(spark, data_dir, "result_files"))
