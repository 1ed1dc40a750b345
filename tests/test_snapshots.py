"""Tests for the per-epoch evaluation of a sweep."""

import csv
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest

from tests.support import sql_rows
from windrow.functions.naming import EPOCH_FILE, EPOCH_FOLDER, format_rate
from windrow.plans import scoring, training
from windrow.settings import PHASES

SHORT_PHASES = [replace(phase, max_epochs=2) for phase in PHASES]


def test_every_epoch_matches_logged_rmse_and_has_comparison_map(
    spark, tiny_dir, out_dir
):
    rows = training.review_sweep_epochs(
        spark, tiny_dir, out_dir, SHORT_PHASES
    ).collect()
    assert len(rows) == 3 * 2 * (1 + 6 + 12)
    model_names = set()
    for row in rows:
        model_names.add(
            name := EPOCH_FOLDER
            % (row.phase, format_rate(row.learning_rate), row.epoch)
        )
        (logged,) = csv.DictReader(
            Path(out_dir, name, EPOCH_FILE).read_text().splitlines()
        )
        assert row.rmse == pytest.approx(float(logged[f"val/rmse_step_{row.step}"]))
    maps_df = scoring.validation_comparison_map(
        spark, tiny_dir, rollout_dir=f"{out_dir}/snapshots"
    )
    cells = maps_df.collect()
    assert {cell.model_name for cell in cells} == model_names
    assert all(cell.predicted_u10 is not None for cell in cells)


def test_zero_learning_rate_matches_persistence_mae(spark, odd_dir):
    query = """SELECT latitude, longitude, split_pos, u10, v10
               FROM readings JOIN times USING (valid_time)
               WHERE split = 'val' AND t2m + u10 + v10 + msl IS NOT NULL"""
    winds = {row[:3]: np.array(row[3:]) for row in sql_rows(odd_dir, query)}
    errors = [
        np.abs(winds[lat, lon, pos + 1] - wind).sum()
        for (lat, lon, pos), wind in winds.items()
        if (lat, lon, pos - 24) in winds and (lat, lon, pos + 1) in winds
    ]
    zero_lr_phase = replace(PHASES[0], learning_rates=(0.0,), max_epochs=1)
    (row,) = training.review_sweep_epochs(
        spark, odd_dir, phases=[zero_lr_phase]
    ).collect()
    assert (row.windows, row.mae) == (len(errors), pytest.approx(np.mean(errors)))


def test_empty_input_returns_no_epochs(spark, empty_dir):
    assert training.review_sweep_epochs(spark, empty_dir).isEmpty()
