"""Tests that task count, not task size, scales with table size regardless of session config."""

import math
import uuid
from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F

from tests.support import assert_matches_sql, assert_same_rows
from windrow import workspace
from windrow.functions.scores import absolute_error
from windrow.operators.forecasts import build_wind_pairs
from windrow.plans.datasets import read_observations_with_axis
from windrow.plans.registry import discover_jobs
from windrow.sources.catalog import read_table

# Greater than the session's shuffle partition count.
TASKS = 13


@contextmanager
def expecting_tasks_for(spark, rows: int):
    """Assert that the block splits ``rows`` rows across ``TASKS`` tasks and restores the config."""
    context = spark.sparkContext
    job_group = uuid.uuid4().hex
    original_conf = spark.conf.getAll
    context.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(workspace, "ROWS_PER_TASK", math.ceil(rows / TASKS))
            yield
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    assert TASKS in {stage.numTasks for stage in stages if stage}
    assert spark.conf.getAll == original_conf


def assert_near_exact_ranks(spark, quantiles_df, data_dir: str) -> None:
    """Check approximate quantiles against the sorted errors, as they have no reference SQL."""
    pairs_df = build_wind_pairs(
        read_table(spark, data_dir, "forecasts"),
        *read_observations_with_axis(spark, data_dir),
    )
    exact_df = pairs_df.groupBy("model_name", "step").agg(
        F.sort_array(F.collect_list(absolute_error()))
    )
    for row, (*key, errors) in zip(
        *(sorted(df.collect()) for df in (quantiles_df, exact_df))
    ):
        count = len(errors)
        assert row[:3] == (*key, count)
        for percentile in (25, 50, 75, 99):
            min_rank = max(1, math.floor((percentile - 0.5) / 100 * count))
            max_rank = min(count, math.ceil((percentile + 0.5) / 100 * count) + 1)
            assert errors[min_rank - 1] <= row[f"p{percentile}"] <= errors[max_rank - 1]
    assert quantiles_df.count() == exact_df.count()


def test_learned_wind_task_count_scales_with_row_count(
    spark, tiny_dir, many_partitions
):
    job = discover_jobs()["learned_wind_forecast"]
    expected = job(spark, tiny_dir).collect()
    with expecting_tasks_for(spark, len(expected)):
        assert_same_rows(job(spark, tiny_dir), expected)


def test_useful_horizon_task_count_scales_with_selected_model_rows(
    spark, tiny_dir, many_partitions
):
    job_name = "useful_horizon_by_point"
    forecasts_df = read_table(spark, tiny_dir, "forecasts")
    with expecting_tasks_for(
        spark, forecasts_df.filter("model_name = 'tuned'").count()
    ):
        assert_matches_sql(
            discover_jobs()[job_name](spark, tiny_dir), job_name, tiny_dir
        )
