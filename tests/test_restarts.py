"""Tests for the outputs, idempotency and crash recovery of jobs that write data."""

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    crashing_at,
    hour,
    make_observation,
    sql_rows,
    write_table,
)
from windrow.plans import forecasting, processing, store
from windrow.plans.processing import IncrementalRunResult, ProcessedStore
from windrow.sources.catalog import read_table
from windrow.sources.tables import read_snapshot


def commits(folder: str) -> list[Path]:
    return sorted(Path(folder).glob("**/commit=*"))


def test_processing_appends_only_newer_rows_with_stable_ids(spark, tmp_path, out_dir):
    first_batch = [
        make_observation(1, 5, latitude=41.0),
        make_observation(2, 7, latitude=40.0),
    ]
    second_batch = [
        make_observation(3, 6, latitude=30.0),
        make_observation(4, 9, latitude=39.0),
        make_observation(5, 10),
    ]

    def process(run_name: str, rows: list[dict]) -> IncrementalRunResult:
        observations = read_table(
            spark,
            write_table(tmp_path / run_name, "observations", rows),
            "observations",
        )
        return ProcessedStore(spark, out_dir).process(observations)

    assert process("nothing", []) == IncrementalRunResult(0, 0, 0)
    assert not Path(out_dir).exists()
    assert process("first", first_batch) == IncrementalRunResult(2, 2, 2)
    with crashing_at("/processed/"):
        process("crash", first_batch + second_batch)
    assert ProcessedStore(spark, out_dir).rows.read().count() == 2
    assert process("second", first_batch + second_batch).rows_inserted == 2
    assert process("third", first_batch + second_batch) == IncrementalRunResult(0, 0, 0)
    processed_df = (
        ProcessedStore(spark, out_dir)
        .rows.read()
        .select("obs_id", "run_no", "time_idx", "location_id")
    )
    assert_same_rows(
        processed_df, [(1, 1, 0, 0), (2, 1, 2, 1), (4, 2, 4, 2), (5, 2, 5, 1)]
    )


def test_empty_run_increments_run_number(spark, odd_dir):
    processed_df = processing.append_processed_increments(
        spark, odd_dir, earlier_runs=[datetime(2020, 1, 1)]
    )
    assert_same_rows(processed_df.select("run_no").distinct(), [(2,)])


def test_run_number_increments_across_calls(spark, tmp_path, out_dir):
    for count in (1, 2, 3):
        rows = [make_observation(n, n) for n in range(count)]
        data_dir = write_table(tmp_path / str(count), "observations", rows)
        processed_df = processing.append_processed_increments(spark, data_dir, out_dir)
    assert_same_rows(processed_df.select("obs_id", "run_no"), [(0, 1), (1, 2), (2, 3)])


def test_upsert_observations_is_idempotent_and_preserves_static_fields(
    spark, odd_dir, out_dir
):
    with crashing_at("/readings/", after=1):
        store.upsert_observations(spark, odd_dir, out_dir)
    merged_df = store.upsert_observations(spark, odd_dir, out_dir)
    assert_matches_sql(merged_df, "upsert_observations", odd_dir)
    commits_before = commits(f"{out_dir}/readings")

    rerun_df = store.upsert_observations(spark, odd_dir, out_dir)
    assert_same_rows(rerun_df.drop("outcome"), merged_df.drop("outcome"))
    assert_same_rows(rerun_df.select("outcome").distinct(), [("kept",), ("unchanged",)])
    assert commits(f"{out_dir}/readings") == commits_before
    columns = ["valid_time", "latitude", "longitude", "z", "lsm"]
    query = f"""SELECT {', '.join(columns)}
                FROM merged LEFT JOIN readings USING (valid_time, latitude, longitude)"""
    assert_same_rows(
        store.merged_readings(spark, out_dir).select(columns), sql_rows(odd_dir, query)
    )


def test_upsert_static_fields_is_idempotent(spark, odd_dir, out_dir):
    first_df, second_df = (
        store.upsert_static_fields(spark, odd_dir, out_dir) for _ in range(2)
    )
    assert_same_rows(
        first_df.select(first_df.columns[:4]), second_df.select(second_df.columns[:4])
    )
    assert_same_rows(
        second_df.select("outcome").distinct(), [("kept",), ("unchanged",)]
    )


def test_backfill_keeps_every_row(spark, odd_dir, out_dir):
    store.backfill_observation_statics(spark, odd_dir, out_dir)
    backfilled_df = read_snapshot(spark, f"{out_dir}/repaired")
    assert_same_rows(
        backfilled_df.drop("z", "lsm"),
        read_table(spark, odd_dir, "observations").drop("z", "lsm"),
    )
    query = "SELECT * FROM points ANTI JOIN statics USING (latitude, longitude)"
    assert_same_rows(
        read_snapshot(spark, f"{out_dir}/points_without_statics"),
        sql_rows(odd_dir, query),
    )


def test_extract_without_watermark_is_complete_and_sorted(spark, odd_dir, out_dir):
    store.observations_after_mark(spark, odd_dir, out_dir)
    part_files = sorted(Path(out_dir).glob("**/part-*"))
    written_times = [
        time
        for path in part_files
        for time in pq.ParquetFile(path).read()["valid_time"].to_pylist()
    ]
    assert written_times == sorted(
        time for (time,) in sql_rows(odd_dir, "SELECT valid_time FROM observations")
    )
    assert store.observations_after_mark(spark, odd_dir, mark=hour(99_999)).isEmpty()


def test_refresh_skips_completed_stages_on_restart(spark, odd_dir, out_dir):
    with crashing_at("step_summary"):
        forecasting.refresh_store_to_baseline(spark, odd_dir, out_dir)
    commits_before = commits(out_dir)
    summary = forecasting.refresh_store_to_baseline(spark, odd_dir, out_dir)
    assert_matches_sql(summary, "refresh_store_to_baseline", odd_dir)
    new_stages = [
        path.parent.name for path in commits(out_dir) if path not in commits_before
    ]
    assert new_stages == ["step_summary"]
