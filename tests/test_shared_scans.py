"""Tests that stages reuse table metadata from earlier stages to avoid redundant scans."""

from tests.support import (
    assert_same_rows,
    hour,
    make_observation,
    measure_row_counts,
    write_table,
)
from windrow.operators.forecasts import with_status
from windrow.operators.readings import profile_observations
from windrow.plans import chain, datasets
from windrow.plans.processing import IncrementalRunResult, ProcessedStore
from windrow.sources.catalog import read_table
from windrow.sources.inputs import ACCEPTED_FORECASTS, count_forecasts, read_forecasts
from windrow.sources.tables import publish_snapshot


def test_pipeline_builds_time_axis_once(spark, odd_dir, monkeypatch):
    axes = []
    original_build = datasets.build_time_axis

    def spy_build_time_axis(*args):
        axes.append(original_build(*args))
        return axes[-1]

    monkeypatch.setattr(datasets, "build_time_axis", spy_build_time_axis)
    chain.deliveries_to_scores(spark, odd_dir)
    assert len(axes) == 1


def test_status_from_profile_matches_table_for_null_keys_and_duplicate_ids(
    spark, tmp_path
):
    write_table(
        tmp_path,
        "observations",
        2 * [make_observation(1, 0), make_observation(2, 1, latitude=None)],
    )
    values = dict.fromkeys(("t2m", "u10", "v10", "msl", "longitude"), 0.0)
    valid_row = {
        "model_name": "m",
        "init_time": hour(0),
        "step": 1,
        "latitude": 40.0,
    } | values
    rows = [valid_row, *(valid_row | {column: None} for column in valid_row)]
    rows = 2 * [
        row | {"forecast_id": forecast_id} for forecast_id, row in enumerate(rows)
    ]
    data_dir = write_table(tmp_path, "forecasts", rows)
    profile = profile_observations(
        *datasets.read_observations_with_axis(spark, data_dir)
    )
    tables = read_forecasts(spark, data_dir), profile.observations
    assert_same_rows(with_status(*tables, outline=profile), with_status(*tables))


def test_counts_accepted_forecasts_without_metadata(spark, out_dir):
    publish_snapshot(spark.range(3), f"{out_dir}/{ACCEPTED_FORECASTS}")
    assert count_forecasts(spark, out_dir) == 3


def test_processing_scans_input_twice(spark, tmp_path, out_dir):
    rows = [make_observation(n, n) for n in range(500)]
    rows += [rows[0], make_observation(500, -1, latitude=None)]
    observations = read_table(
        spark, write_table(tmp_path, "observations", rows), "observations"
    )
    store = ProcessedStore(spark, out_dir)
    run_results = []
    row_counts = measure_row_counts(
        spark, lambda: run_results.append(store.process(observations))
    )
    assert row_counts["read"] // len(rows) == 2
    assert run_results == [IncrementalRunResult(502, 500, 2)]
    assert store.time_range() == (hour(-1), hour(499))
