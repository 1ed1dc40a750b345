"""Check hand-computed results for jobs that are otherwise tested only against reference SQL."""

import math
from datetime import date

from tests.support import assert_same_rows, hour, make_observation, write_table
from windrow.plans import experiments, forecasting, scoring, store
from windrow.settings import SplitFractions, WindowShape

# With eight timestamps, the last four are the test split: windows start at hours 5 and 6, in one batch.
HALF_SPLIT_PARAMS = {
    "shape": WindowShape(history=1, horizon=1),
    "shares": SplitFractions(test=0.5, train=1.0),
}


def forecast(number: int, model: str, start: int, latitude=40.0, **values) -> dict:
    key = {
        "model_name": model,
        "init_time": hour(start),
        "latitude": latitude,
        "longitude": 0.0,
    }
    return {"forecast_id": number, "step": 1} | key | values


def make_file_record(number: int, path: str, **extra_fields) -> dict:
    record = {
        "file_id": number,
        "experiment_id": 1,
        "file_path": path,
        "modified_at": hour(number),
    }
    return record | extra_fields


def test_composite_loss(spark, tmp_path):
    baseline = {"t2m": 280.0, "u10": 0.0, "v10": 0.0, "msl": 1e5}
    write_table(
        tmp_path, "observations", [make_observation(n, n, **baseline) for n in range(8)]
    )
    rows = [
        forecast(1, "m", 5, **baseline | {"u10": 99.0}),
        forecast(2, "m", 5, t2m=282.0, u10=3.0, v10=4.0, msl=101_000.0),
        forecast(3, "m", 6, **baseline | {"v10": -1.0}),
    ]
    data_dir = write_table(tmp_path, "forecasts", rows)
    # Wind loss: (25 + 1) / 2. Temperature and pressure loss: (2 ** 2 + (1000 / 500) ** 2 + 0) / 2.
    losses_df = scoring.composite_loss_by_batch(spark, data_dir, **HALF_SPLIT_PARAMS)
    assert_same_rows(losses_df, [("m", 0, 1, 13.0, 4.0, 13.4)])


def test_climatology_error(spark, tmp_path):
    u10_values = [1.0, 3.0, None, 2.0, 9.0, 9.0, 5.0, None]
    rows = [make_observation(n, n, u10=u10) for n, u10 in enumerate(u10_values)]
    data_dir = write_table(tmp_path, "observations", rows)
    # The train mean is 2. Targets are 0 and 2 in train, and 5 and 0 in test.
    expected = [("train", 1, math.sqrt(2), 1.0), ("test", 1, math.sqrt(6.5), 2.5)]
    assert_same_rows(
        forecasting.climatology_rmse_by_step(spark, data_dir, **HALF_SPLIT_PARAMS),
        expected,
    )


def test_leaderboard(spark, tmp_path):
    keys = [(0, 40.0), (3, 40.0), (3, 41.0)]
    observation_rows = [
        make_observation(n, *key, u10=0.0, v10=0.0) for n, key in enumerate(keys)
    ]
    write_table(tmp_path, "observations", observation_rows)
    rows = [
        forecast(1, "both", 0, u10=1.0, v10=0.0),
        forecast(2, "both", 0, 41.0, u10=0.0, v10=7.0),
        forecast(3, "Tied", 0, u10=3.0, v10=4.0),
        forecast(4, "best", 0, 41.0, u10=0.0, v10=2.0),
        forecast(5, "best", 0, u10=math.nan, v10=0.0),
    ]
    leaderboard_df = scoring.model_leaderboard(
        spark, write_table(tmp_path, "forecasts", rows)
    )
    expected = [
        ("best", 1, 2.0, 0.5, 1),
        ("Tied", 1, 5.0, 0.5, 2),
        ("both", 2, 5.0, 1.0, 3),
    ]
    assert_same_rows(leaderboard_df, [(hour(0), 1, *row) for row in expected])


def test_late_row_audit(spark, tmp_path):
    loads = [(0, 2), (0, 10), (1, 2), (1, 4), (1, 4), (1, 11)]
    rows = [
        make_observation(n, valid_hour, loaded_at=hour(24 * day))
        for n, (day, valid_hour) in enumerate(loads)
    ]
    audit_df = store.late_row_audit(spark, write_table(tmp_path, "observations", rows))
    expected = [
        (date(2024, 1, 1), None, 2, 0, 0, None),
        (date(2024, 1, 2), hour(10), 4, 3, 1, 8),
    ]
    assert_same_rows(audit_df, expected)


def test_box_plot_statistics(spark, tmp_path):
    text = "mae_tuned,step\n" + "".join(
        f"{mae},1\n" for mae in (4, 1, 50, 2, "inf", 3, 5)
    )
    data_dir = write_table(
        tmp_path, "result_files", [make_file_record(1, "results/a.csv", csv_text=text)]
    )
    expected = [(1, 1, 6, 2.25, 3.5, 4.75, 1.0, 5.0, 1)]
    assert_same_rows(experiments.mae_dispersion_by_step(spark, data_dir), expected)


def test_skill_scores_match_published_table(spark, tmp_path):
    # Published columns: step, RMSE (tuned, base, persistence), skill score (vs. persistence, vs. base).
    published_rows = [
        (1, 0.703461, 3.899097, 0.767749, 8.373624, 81.958361),
        (6, 1.955199, 5.289304, 2.708818, 27.820947, 63.034852),
        (12, 3.066860, 5.085809, 3.726123, 17.692996, 39.697697),
    ]
    lines = [
        "step,rmse_tuned,rmse_base,rmse_persist",
        *(",".join(map(str, r[:4])) for r in published_rows),
    ]
    record = make_file_record(1, "results/a.csv", csv_text="\n".join(lines))
    report_df = experiments.report_latest_results(
        spark, write_table(tmp_path, "result_files", [record])
    )
    skill_scores_df = report_df.select("step", "skill_vs_persist", "skill_vs_base")
    assert_same_rows(
        skill_scores_df, [(row[0], *row[4:]) for row in published_rows], tolerance=2e-5
    )


def test_resume_plan_and_retention(spark, tmp_path):
    expected_verdicts = {
        "lr_1e-4/model-01-10.5.ckpt": "surplus",
        "lr_1e-4/model-02-9.5.ckpt": "best",
        "lr_1e-4/last.ckpt": "rolling",
        "lr_5e-5/last.ckpt": "rolling",
        "lr_5e-5/model-08-nan.ckpt": "unscored",
    }
    paths = [
        f"checkpoints/fase1/{name}"
        for name in (*expected_verdicts, "lr_1e-4/completed.txt")
    ]
    write_table(
        tmp_path,
        "checkpoint_files",
        [make_file_record(*id_and_path) for id_and_path in enumerate(paths)],
    )
    plans = [
        {
            "run_id": run_id,
            "experiment_id": 1,
            "phase": "fase1",
            "learning_rate": learning_rate,
        }
        for run_id, learning_rate in enumerate([9.7e-5, 5e-5, 1e-6])
    ]
    data_dir = write_table(tmp_path, "run_plans", plans)
    assert_same_rows(
        experiments.sweep_resume_plan(spark, data_dir).drop("run_id", "experiment_id"),
        [
            ("1e-4", "skip", paths[1]),
            ("5e-5", "resume", paths[3]),
            ("1e-6", "start", None),
        ],
    )
    retention_df = experiments.checkpoint_retention_plan(spark, data_dir)
    assert_same_rows(
        retention_df.select("file_path", "verdict"),
        zip(paths, expected_verdicts.values()),
    )
