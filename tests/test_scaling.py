"""Tests for the query plan properties needed to scale to large datasets."""

import re

import pytest
from pyspark.sql import functions as F

from tests.support import assert_matches_sql, hour, make_observation, write_table
from windrow import workspace
from windrow.operators import series
from windrow.operators.forecasts import build_wind_pairs
from windrow.operators.readings import get_latest_readings
from windrow.plans import datasets, scoring, store
from windrow.plans.registry import discover_jobs
from windrow.sources.catalog import read_table
from windrow.sources.inputs import is_compacted, read_observations


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.fixture
def nothing_is_small(spark, many_partitions, monkeypatch):
    """Disable broadcast joins so that every join is planned as if both sides were large."""
    monkeypatch.setattr(workspace, "MAX_BROADCAST_ROWS", -1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize(
    "job",
    [
        "standardized_anomalies",
        "supervised_windows",
        "skill_against_all_baselines",
        "validation_comparison_map",
        "useful_horizon_by_point",
        "model_leaderboard",
        "worst_forecast_windows",
        "upsert_observations",
        "rank_result_files",
    ],
)
def test_results_match_sql_with_broadcast_disabled(
    spark, odd_dir, nothing_is_small, capsys, job
):
    result_df = discover_jobs()[job](spark, odd_dir)
    assert not re.search(
        "Broadcast|Cartesian|BatchEvalPython", get_query_plan(result_df, capsys)
    )
    assert_matches_sql(result_df, job, odd_dir)


def count_forecast_shuffles(df, capsys) -> int:
    """Count the shuffles between the forecasts scan and the query result."""
    df.explain()
    plan = capsys.readouterr().out
    assert plan.count("FileScan parquet [forecast_id") == 1
    return plan.partition("FileScan parquet [forecast_id")[0].count("Exchange")


@pytest.mark.parametrize("with_persistence", [False, True])
def test_wind_pair_join_shuffles_forecasts_once(
    spark, odd_dir, nothing_is_small, monkeypatch, capsys, with_persistence
):
    # Allow broadcasting the time axis, which stays small regardless of the number of points.
    observations, axis = datasets.read_observations_with_axis(spark, odd_dir)
    monkeypatch.setattr(workspace, "MAX_BROADCAST_ROWS", axis.size)
    forecasts = read_table(spark, odd_dir, "forecasts")
    pairs = build_wind_pairs(
        forecasts, observations, axis, with_persistence=with_persistence
    )
    assert "SortMergeJoin" in get_query_plan(pairs, capsys)
    assert count_forecast_shuffles(pairs, capsys) == 1


@pytest.fixture
def little_is_skewed(spark):
    config_keys = [
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    ]
    for key in config_keys:
        spark.conf.set(f"spark.sql.adaptive.{key}", "1k")
    yield
    for key in config_keys:
        spark.conf.unset(f"spark.sql.adaptive.{key}")


def test_wind_pair_join_handles_skewed_keys_and_block_boundaries(
    spark, tmp_path, nothing_is_small, little_is_skewed, capsys
):
    hours = range(series.BLOCK_SIZE + 9)
    readings = [make_observation(t, t, u10=float(t), v10=t / 2) for t in hours]
    write_table(tmp_path, "static_points", [])
    write_table(tmp_path, "observations", readings)
    forecast_keys = [(t, step) for t in hours[-20:] for step in (1, 12)] + [
        (hours[-10], 3)
    ] * 3000
    common_fields = {
        "model_name": "tuned",
        "latitude": 40.0,
        "longitude": 0.0,
        "v10": 1.0,
    }
    rows = [
        common_fields
        | {
            "forecast_id": forecast_id,
            "init_time": hour(t),
            "step": step,
            "u10": forecast_id / 7,
        }
        for forecast_id, (t, step) in enumerate(forecast_keys)
    ]
    data_dir = write_table(tmp_path, "forecasts", rows)
    result_df = scoring.skill_by_terrain(spark, data_dir)
    assert_matches_sql(result_df, "skill_by_terrain", data_dir)
    assert "skew=true" in get_query_plan(result_df, capsys)


def test_deduplication_uses_partial_aggregation_before_shuffle(spark, odd_dir, capsys):
    plan = get_query_plan(
        get_latest_readings(read_table(spark, odd_dir, "observations"), ["u10"]), capsys
    )
    operators = re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)
    assert operators[:5] == [
        "Scan",
        "Project",
        "HashAggregate",
        "Exchange",
        "HashAggregate",
    ]
    assert "t2m" not in plan


def test_up_to_date_compacted_store_avoids_deduplication_shuffle(
    spark, odd_dir, tmp_path, capsys
):
    data_dir = str(tmp_path)
    observations = read_table(spark, odd_dir, "observations")
    (tmp_path / "forecasts.parquet").symlink_to(f"{odd_dir}/forecasts.parquet")
    observations.filter("obs_id < 900").write.parquet(
        f"{data_dir}/observations.parquet"
    )
    store.compact_observations(spark, data_dir, data_dir)
    observations.filter("obs_id >= 900").write.parquet(
        f"{data_dir}/observations.parquet", "append"
    )
    stats_after_append = datasets.normalization_stats(spark, data_dir)
    assert_matches_sql(stats_after_append, "normalization_stats", odd_dir)

    store.compact_observations(spark, data_dir, data_dir)
    for job in (
        datasets.cell_climatology,
        datasets.supervised_windows,
        datasets.dense_grid_fill,
    ):
        result_df = job(spark, data_dir)
        assert "max_by" not in get_query_plan(result_df, capsys)
        assert_matches_sql(result_df, job.__name__, odd_dir)
    assert_matches_sql(
        scoring.forecast_error_map(spark, data_dir), "forecast_error_map", odd_dir
    )


def test_stale_compacted_copy_is_ignored_after_source_rewrite(spark, tmp_path):
    data_dir = write_table(tmp_path, "observations", [make_observation(1, 0)])
    store.compact_observations(spark, data_dir, data_dir)
    assert is_compacted(read_observations(spark, data_dir))
    write_table(tmp_path, "observations", [make_observation(1, 0, z=9.0)])
    assert read_observations(spark, data_dir).first().z == 9.0


def test_scoring_pushes_down_test_period_filters(spark, odd_dir, capsys, monkeypatch):
    # Skip checkpointing so that the observations scan stays visible in the plan.
    monkeypatch.setattr(series, "counted", lambda df, weight: (df, 0))
    plan = get_query_plan(scoring.composite_loss_by_batch(spark, odd_dir), capsys)
    pushed_filters = " ".join(re.findall("PushedFilters: .*", plan))
    assert (
        "GreaterThanOrEqual(valid_time" in pushed_filters
        and "GreaterThanOrEqual(init_time" in pushed_filters
    )


@pytest.mark.parametrize(
    "job",
    [
        "supervised_windows",
        "persistence_rmse_by_step",
        "skill_against_all_baselines",
        "forecast_coverage_audit",
        "skill_by_terrain",
    ],
)
def test_codegen_method_size_is_below_jit_limit(spark, odd_dir, capsys, job):
    result_df = discover_jobs()[job](spark, odd_dir)
    result_df.collect()
    result_df.explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert 0 < max(map(int, method_sizes)) < 8000


def test_lookup_is_broadcast_only_within_row_limit(
    spark, nothing_is_small, monkeypatch, capsys
):
    monkeypatch.setattr(workspace, "MAX_BROADCAST_ROWS", 5)
    for size in (5, 6):
        lookup = workspace.materialize_lookup(
            spark.range(100).select((F.col("id") % size).alias("id")).distinct()
        )
        assert (
            "Broadcast" in get_query_plan(spark.range(9).join(lookup, "id"), capsys)
        ) == (size == 5)
