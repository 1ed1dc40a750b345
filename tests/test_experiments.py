"""Tests for chunked processing of long training runs and for duplicate CSV columns."""

import math
import random

from tests.support import assert_matches_sql, assert_same_rows, write_table
from windrow.models.stopping import EarlyStopping
from windrow.operators import runs
from windrow.operators.early_stopping import compute_stopping_states
from windrow.plans import experiments
from windrow.workspace import create_local_dataframe


def test_chunked_early_stopping_matches_training_loop(spark):
    rng, rows, expected = random.Random(5), [], []
    for run in range(40):
        stopper = EarlyStopping(rng.choice([-0.5, 0.0, 0.5]), patience=3)
        stop_epoch = None
        wasted_epochs = 0
        for epoch in sorted(rng.sample(range(32), rng.randint(1, 25))):
            loss = rng.choice([None, *3 * [rng.gauss(-epoch / 4, 1)]])
            rows.append((run, stopper.min_delta, epoch, loss))
            wasted_epochs += stopper.stopped
            stopper.record(epoch, math.nan if loss is None else loss)
            if stopper.stopped and not wasted_epochs:
                stop_epoch = epoch
        final_state = (
            stopper.best_epoch,
            stopper.best_loss,
            stopper.waited,
            stop_epoch,
            wasted_epochs,
        )
        expected.append((run, stopper.min_delta, *final_state))
    epochs = create_local_dataframe(
        spark, rows, "run int, min_delta double, epoch int, val_loss double"
    )
    assert_same_rows(
        compute_stopping_states(epochs, ["run"], patience=3, stretch=8), expected
    )


def test_best_loss_propagates_across_epoch_chunks(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(runs, "EPOCHS_PER_STRETCH", 7)
    assert_matches_sql(
        experiments.learning_curves(spark, odd_dir), "learning_curves", odd_dir
    )


def test_duplicate_metric_columns_keep_first_occurrence(spark, tmp_path):
    csv_text = "val/a_step_00,val/a,x,val/a_step_010,val/a_step_10,val/a_step_10_step_0\n1,2,3,4,5,6"
    path = "training/fase1/lr_1e-4/epoch_00/metricas.csv"
    epoch_file = {
        "file_id": 1,
        "experiment_id": 1,
        "file_path": path,
        "csv_text": csv_text,
    }
    metrics_df = experiments.parse_epoch_logs(
        spark, write_table(tmp_path, "epoch_files", [epoch_file])
    )
    expected = [("a", 0, 1.0), ("a", 10, 4.0), ("a_step_10", 0, 6.0)]
    assert_same_rows(metrics_df.select("metric", "step", "metric_value"), expected)
