"""Tests that job output files are readable by downstream jobs."""

from pathlib import Path

import pytest
from tests.support import hour, write_table
from windrow.plans import experiments, training
from windrow.plans.registry import discover_jobs
from windrow.sources.tables import read_snapshot


def test_report_lists_experiments_without_results(spark, odd_dir, out_dir):
    experiments.report_latest_results(spark, odd_dir, out_dir)
    no_results_df = read_snapshot(spark, f"{out_dir}/experiments_without_results")
    assert 9 in {row.experiment_id for row in no_results_df.collect()} <= {8, 9}


def test_write_epoch_metrics_overwrites_existing_file(spark, tmp_path, out_dir):
    plan = {"run_id": 1, "experiment_id": 2, "phase": "fase1", "learning_rate": 5e-5}
    log = {
        "log_id": 1,
        "run_id": 1,
        "epoch": 3,
        "batch_idx": 0,
        "batch_rows": 2,
        "logged_at": hour(0),
    }
    for metric, value in (("train/loss", 1.5), ("val/loss", float("-inf"))):
        input_dir = tmp_path / metric
        write_table(input_dir, "run_plans", [plan])
        data_dir = write_table(
            input_dir, "batch_logs", [log | {"metric": metric, "metric_value": value}]
        )
        experiments.write_epoch_metrics(spark, data_dir, out_dir)
    (output_file,) = (path for path in Path(out_dir).rglob("*") if path.is_file())
    assert (
        str(output_file.relative_to(out_dir))
        == "2/training/fase1/lr_5e-5/epoch_03/metricas.csv"
    )
    assert output_file.read_text() == "val/loss\n-inf\n"


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [name for name in discover_jobs() if f"`{name}`" not in readme] == []
