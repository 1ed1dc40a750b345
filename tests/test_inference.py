"""Tests for inference from stored weights against a per-point reference rollout."""

import math
import re
from collections import defaultdict
from datetime import timedelta
from pathlib import Path

import numpy as np
import pytest

from tests.support import assert_same_rows, crashing_at, run_sql, sql_rows, write_table
from windrow.plans import network, scoring, streams
from windrow.settings import MODELLED_COLUMNS, WindowShape
from windrow.sources.catalog import read_table
from windrow.sources.tables import read_snapshot

_READINGS_SELECT = "SELECT valid_time, latitude, longitude, t2m, u10, v10, msl, z, lsm"


def list_checkpoints(data_dir: str) -> list[dict]:
    query = "FROM checkpoint_files JOIN checkpoint_weights USING (file_id)"
    return run_sql(data_dir, query).to_pylist()


def get_comparison_checkpoints(data_dir: str) -> dict[str, dict]:
    path_pattern = re.compile(r"checkpoints/fase3/[^/]+/model-\d+-(\d+\.\d+)\.ckpt")
    candidates = {
        (float(match[1]), -checkpoint["file_id"]): checkpoint
        for checkpoint in list_checkpoints(data_dir)
        if (match := path_pattern.fullmatch(checkpoint["file_path"]))
    }
    pretrained_versions = run_sql(
        data_dir, "FROM pretrained_networks ORDER BY network_id"
    ).to_pylist()
    return {"tuned": candidates[min(candidates)], "base": pretrained_versions[-1]}


def reference_rollout(
    weights: dict, past_state, init_state, terrain, point, init_time
) -> list[tuple]:
    previous, current, terrain = (
        np.array([v or 0.0 for v in row]) for row in (past_state, init_state, terrain)
    )
    rows = []
    for step in range(1, 13):
        solar_angle = math.radians(point[1] + 15 * (init_time.hour + step))
        inputs = np.array(
            [
                *previous,
                *current,
                *terrain,
                point[0],
                math.sin(solar_angle),
                math.cos(solar_angle),
            ]
        )
        scaled = np.clip((inputs - weights["center"]) / weights["spread"], -4, 4)
        delta = np.dot(
            weights["w2"], np.tanh(np.dot(weights["w1"], scaled) + weights["b1"])
        )
        previous = current
        current = current + weights["unit"] * (delta + weights["b2"])
        rows.append((init_time, step, *point, *current.tolist()))
    return rows


def reference_forecasts(data_dir: str, models: dict[str, dict]) -> list[tuple]:
    readings = defaultdict(lambda: 6 * [None])
    readings.update(
        (row[:3], row[3:])
        for row in sql_rows(data_dir, f"{_READINGS_SELECT} FROM readings")
    )
    times = sorted(
        sql_rows(data_dir, "SELECT valid_time FROM times WHERE split = 'test'")
    )
    rows = []
    for point in sql_rows(data_dir, "FROM points"):
        for past_key, init_key in zip(times, times[24:-12]):
            inputs = (
                readings[past_key + point][:4],
                readings[init_key + point][:4],
                readings[times[0] + point][4:],
            )
            for name, weights in models.items():
                rows += [
                    (name, *row)
                    for row in reference_rollout(weights, *inputs, point, *init_key)
                ]
    return rows


def reference_issued_forecasts(data_dir: str) -> list[tuple]:
    stored_rows = sql_rows(
        data_dir, f"{_READINGS_SELECT}, loaded_at::DATE, obs_id FROM stored"
    )
    weights = get_comparison_checkpoints(data_dir)["tuned"]
    rows = []
    latest_time = None
    for load_date in sorted({row[-2] for row in stored_rows}):
        readings = {
            r[:3]: r[3:9]
            for r in sorted(stored_rows, key=lambda r: r[-1])
            if r[-2] <= load_date
        }
        times = sorted({key[0] for key in readings})
        if len(times) >= 25 and times[-1] != latest_time:
            for point in {key[1:] for key in readings}:
                previous, current = (
                    readings.get((times[idx], *point), 6 * (None,)) for idx in (-25, -1)
                )
                imputed_count = (previous[:4] + current[:4]).count(None)
                rollout = reference_rollout(
                    weights, previous[:4], current[:4], current[4:], point, times[-1]
                )
                rows += [
                    (*row[:4], load_date, *row[4:], imputed_count) for row in rollout
                ]
        latest_time = times[-1]
    return rows


@pytest.mark.parametrize("data", ["odd_dir", "tiny_dir"])
def test_both_networks_forecast_every_window_and_point(spark, request, out_dir, data):
    data_dir = request.getfixturevalue(data)
    forecasts = network.network_rollout_inference(spark, data_dir, out_dir)
    assert_same_rows(
        forecasts, reference_forecasts(data_dir, get_comparison_checkpoints(data_dir))
    )
    stored_df = read_snapshot(spark, f"{out_dir}/forecasts")
    assert stored_df.dtypes == read_table(spark, data_dir, "forecasts").dtypes
    assert scoring.forecast_coverage_audit(spark, data_dir, out_dir).isEmpty()


def test_inference_accepts_custom_checkpoint_or_grid_model(spark, odd_dir):
    custom_checkpoint = min(
        list_checkpoints(odd_dir), key=lambda checkpoint: checkpoint["file_path"]
    )
    checkpoint_forecasts = network.network_rollout_inference(
        spark, odd_dir, checkpoint=custom_checkpoint["file_id"]
    )
    is_tuned = "model_name = 'tuned'"
    assert_same_rows(
        checkpoint_forecasts.filter(is_tuned),
        reference_forecasts(odd_dir, {"tuned": custom_checkpoint}),
    )
    grid_forecasts = network.network_rollout_inference(
        spark, odd_dir, grid_model=lambda previous, current: 7.0
    )
    assert_same_rows(
        grid_forecasts.filter(is_tuned).select(*MODELLED_COLUMNS).distinct(),
        [4 * [7.0]],
    )


def test_checkpoint_evaluation_matches_forecast_scores(
    spark, odd_dir, tmp_path, out_dir
):
    best = get_comparison_checkpoints(odd_dir)["tuned"]
    network.network_rollout_inference(spark, odd_dir, str(tmp_path))
    scores = scoring.evaluate_forecasts(
        spark, odd_dir, rollout_dir=str(tmp_path)
    ).collect()
    expected = [
        (row.step, best["file_id"], best["file_path"], *row[1:]) for row in scores
    ]
    assert_same_rows(
        network.evaluate_best_checkpoint(spark, odd_dir, out_dir), expected
    )
    output_files = {path.name for path in Path(out_dir, "results").iterdir()}
    assert output_files == {
        f"test_results_{Path(best['file_path']).stem}.csv",
        "metrics.txt",
    }


def test_steps_beyond_twelve_are_scored(spark, odd_dir):
    summary = network.evaluate_best_checkpoint(
        spark, odd_dir, shape=WindowShape(3, 2, 30)
    )
    assert sorted(row.step for row in summary.dropna().collect()) == list(range(1, 16))


def test_missing_checkpoint_is_logged(spark, odd_dir, out_dir, caplog):
    assert network.evaluate_best_checkpoint(
        spark, odd_dir, out_dir, "no/such.ckpt"
    ).isEmpty()
    assert "no checkpoint 'no/such.ckpt'" in caplog.text and not Path(out_dir).exists()


def test_issued_forecasts_are_point_in_time_correct_after_crash(
    spark, odd_dir, out_dir
):
    with crashing_at("/recent/", after=1):
        streams.stream_issue_forecasts(spark, odd_dir, out_dir)
    assert_same_rows(
        streams.stream_issue_forecasts(spark, odd_dir, out_dir),
        reference_issued_forecasts(odd_dir),
    )


def test_rerun_completes_partially_loaded_date(spark, odd_dir, tmp_path, out_dir):
    for table in ("checkpoint_files", "checkpoint_weights"):
        (tmp_path / f"{table}.parquet").symlink_to(f"{odd_dir}/{table}.parquet")
    rows = run_sql(odd_dir, "FROM observations ORDER BY loaded_at").to_pylist()
    cutoff = rows[0]["loaded_at"].replace(hour=12) + timedelta(days=6)
    for loaded_rows in ([row for row in rows if row["loaded_at"] < cutoff], rows):
        data_dir = write_table(tmp_path, "observations", loaded_rows)
        forecasts = streams.stream_issue_forecasts(
            spark, data_dir, out_dir, deliveries=1
        )
    assert_same_rows(forecasts, reference_issued_forecasts(odd_dir))
