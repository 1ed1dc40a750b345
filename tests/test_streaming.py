"""Tests that streaming results match batch results regardless of arrival order or crashes."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    crashing_at,
    hour,
    make_observation,
    write_table,
)
from windrow.plans import streams
from windrow.sources.catalog import read_table
from windrow.streaming.observations import (
    CompletenessStream,
    ProcessingStream,
    ProgressStream,
    ReadingStream,
)
from windrow.streaming.replay import replay
from windrow.streaming.training import EarlyStopMonitor
from windrow.streaming.verification import VerificationStream

# Job name -> (stream class, table whose second commit crashes, ID column of each input).
CASES = {
    "stream_dedup_observations": (
        ReadingStream,
        "readings",
        {"observations": "obs_id"},
    ),
    "stream_point_progress": (
        ProgressStream,
        "point_progress",
        {"observations": "obs_id"},
    ),
    "stream_hourly_completeness": (
        CompletenessStream,
        "completeness",
        {"observations": "obs_id"},
    ),
    "stream_early_stop_monitor": (
        EarlyStopMonitor,
        "run_status",
        {"epoch_files": "file_id"},
    ),
    "stream_forecast_verification": (
        VerificationStream,
        "scores",
        {"observations": "obs_id", "forecasts": "forecast_id"},
    ),
}


def ingest_batch(job, out_dir: str, table: str, rows: list[dict]) -> None:
    inbox = Path(out_dir, "inbox", table)
    write_table(inbox / str(len(list(inbox.glob("*")))), table, rows)
    job.catch_up()


@pytest.mark.parametrize("name", CASES)
def test_matches_batch_after_out_of_order_arrival_and_crash(
    spark, odd_dir, out_dir, name
):
    stream_cls, crash_table, id_columns = CASES[name]
    static_dfs = (
        [read_table(spark, odd_dir, "static_points")]
        if stream_cls is CompletenessStream
        else []
    )
    arrival_order = {source: F.hash(column) for source, column in id_columns.items()}
    with crashing_at(f"/{crash_table}/", after=1):
        replay(stream_cls(spark, out_dir, *static_dfs), odd_dir, 3, **arrival_order)
    assert_matches_sql(
        replay(stream_cls(spark, out_dir, *static_dfs), odd_dir, 3, **arrival_order),
        name,
        odd_dir,
    )
    assert len(list(Path(out_dir, "progress", "commits").glob("[0-9]"))) == 3


@pytest.mark.parametrize("files", [1, 2, 6])
def test_rerun_ingests_new_files_for_any_initial_file_count(
    spark, odd_dir, tmp_path, out_dir, files
):
    observations_df = read_table(spark, odd_dir, "observations")
    for predicate, num_files in (("obs_id % 4 <> 0", files), ("obs_id % 4 = 0", 1)):
        writer = observations_df.filter(predicate).repartition(num_files).write
        writer.parquet(f"{tmp_path}/observations.parquet", mode="append")
        progress_df = streams.stream_point_progress(
            spark, str(tmp_path), out_dir, deliveries=1
        )
    assert_matches_sql(progress_df, "stream_point_progress", odd_dir)


def test_rewritten_file_adds_only_new_rows(spark, tmp_path, out_dir):
    for num_rows in (2, 5):
        rows = [make_observation(n, n) for n in range(num_rows)]
        data_dir = write_table(tmp_path, "observations", rows)
        progress_df = streams.stream_point_progress(
            spark, data_dir, out_dir, deliveries=1
        )
    assert progress_df.first().stored_rows == 5


def test_partitioned_source_preserves_partition_columns(
    spark, odd_dir, tmp_path, out_dir
):
    name = "stream_forecast_verification"
    path = f"{tmp_path}/forecasts.parquet"
    read_table(spark, odd_dir, "forecasts").write.partitionBy("step").parquet(path)
    read_table(spark, odd_dir, "observations").write.parquet(
        f"{tmp_path}/observations.parquet"
    )
    replayed_df = streams.stream_forecast_verification(
        spark, str(tmp_path), deliveries=1
    )
    assert_matches_sql(replayed_df, name, odd_dir)

    live_stream = VerificationStream(spark, out_dir)
    for table in ("forecasts", "observations"):
        live_stream.follow(table, f"{tmp_path}/{table}.parquet", files_per_batch=100)
    live_stream.catch_up()
    assert_matches_sql(live_stream.result(), name, odd_dir)


@pytest.mark.parametrize(
    "kind", [ReadingStream, CompletenessStream, VerificationStream]
)
def test_late_row_rewrites_only_its_date_and_zone_partition(
    spark, tmp_path, out_dir, kind
):
    keys = [(valid_hour, lat) for valid_hour in (1, 30) for lat in (5.0, 45.0, 46.0)]
    rows = [make_observation(n, *key, u10=1.0, v10=1.0) for n, key in enumerate(keys)]
    points = [row | {"static_id": row["obs_id"], "z": 0.0, "lsm": 0.0} for row in rows]
    points_df = read_table(
        spark, write_table(tmp_path, "static_points", points), "static_points"
    )
    job = kind(spark, out_dir, *[points_df] * (kind is CompletenessStream))
    if kind is VerificationStream:
        forecasts = [
            row
            | {
                "forecast_id": n,
                "model_name": "m",
                "init_time": hour(valid_hour - 1),
                "step": 1,
            }
            for n, (row, (valid_hour, _)) in enumerate(zip(rows, keys))
        ]
        ingest_batch(job, out_dir, "forecasts", forecasts)
    ingest_batch(job, out_dir, "observations", rows[:2] + rows[3:])
    initial_partitions = set(Path(out_dir).glob("*/commit=*/part=*_*"))
    ingest_batch(job, out_dir, "observations", rows[2:3])
    rewritten_partitions = (
        set(Path(out_dir).glob("*/commit=*/part=*_*")) - initial_partitions
    )
    assert len({path.name for path in initial_partitions}) == 4
    assert {path.name for path in rewritten_partitions} == {"part=2024-01-01_4"}


def test_epoch_file_rewrites_only_its_experiment_partition(spark, out_dir):
    def make_epoch_file(experiment_id: int, epoch: int) -> dict:
        path = f"training/fase1/lr_1e-4/epoch_{epoch:02d}/metricas.csv"
        content = {"file_path": path, "csv_text": f"val/loss\n{1 + epoch}"}
        return {
            "file_id": 10 * epoch + experiment_id,
            "experiment_id": experiment_id,
        } | content

    job = EarlyStopMonitor(spark, out_dir)
    ingest_batch(
        job,
        out_dir,
        "epoch_files",
        [make_epoch_file(experiment_id, 0) for experiment_id in range(3)],
    )
    ingest_batch(job, out_dir, "epoch_files", [make_epoch_file(1, 1)])
    assert {path.name for path in Path(out_dir).glob("*/commit=*1/part=*")} == {
        "part=1"
    }
    assert_same_rows(
        job.result().select("experiment_id", "waited"), [(0, 0), (1, 1), (2, 0)]
    )


def test_revised_observation_retracts_scored_pair(spark, out_dir):
    job = VerificationStream(spark, out_dir)
    forecast = {
        "forecast_id": 1,
        "model_name": "m",
        "init_time": hour(0),
        "step": 2,
        "u10": 3.0,
        "v10": 4.0,
    }
    ingest_batch(
        job, out_dir, "forecasts", [forecast | {"latitude": 40.0, "longitude": 0.0}]
    )
    assert job.result().isEmpty()
    ingest_batch(
        job, out_dir, "observations", [make_observation(5, 2, u10=0.0, v10=0.0)]
    )
    assert_same_rows(job.result(), [("m", 2, hour(2).date(), 1, 5.0, 7.0)])
    ingest_batch(job, out_dir, "observations", [make_observation(6, 2, u10=0.0)])
    assert job.result().isEmpty()


def test_daily_runs_match_single_backfill(spark, tmp_path, out_dir):
    hours_by_day = [[1, 3, 3], [0, 3, 4], [2], [4, 9]]
    daily_loads = [
        [
            make_observation(
                10 * day + i, valid_hour, latitude=40.0 - day, loaded_at=hour(24 * day)
            )
            for i, valid_hour in enumerate(valid_hours)
        ]
        for day, valid_hours in enumerate(hours_by_day)
    ]
    for rows in daily_loads:
        ingest_batch(ProcessingStream(spark, out_dir), out_dir, "observations", rows)
    daily_job = ProcessingStream(spark, out_dir)
    backfill_job = ProcessingStream(spark, str(tmp_path))
    ingest_batch(backfill_job, str(tmp_path), "observations", sum(daily_loads, []))

    for job in (daily_job, backfill_job):
        processed_df = job.result().select("obs_id", "time_idx", "location_id")
        assert_same_rows(processed_df, [(0, 0, 0), (2, 2, 0), (12, 3, 1), (31, 8, 2)])
        assert_same_rows(job.late.read().select("obs_id"), [(10,), (11,), (20,), (30,)])


def test_load_date_can_span_multiple_batches(spark, out_dir):
    job = ProcessingStream(spark, out_dir)
    for day, batch in [
        (0, {1: 5, 4: 6}),
        (0, {2: 3, 3: 6}),
        (1, {5: 9}),
        (1, {6: 4, 7: 8, 8: 9}),
    ]:
        rows = [
            make_observation(obs_id, valid_hour, loaded_at=hour(24 * day))
            for obs_id, valid_hour in batch.items()
        ]
        ingest_batch(job, out_dir, "observations", rows)
    processed_df = job.result().select("obs_id", "time_idx")
    assert_same_rows(processed_df, [(2, 0), (1, 2), (4, 3), (7, 5), (8, 6)])
    assert_same_rows(job.late.read().select("obs_id"), [(6,)])


def test_watermark_is_recovered_after_crash(spark, odd_dir, out_dir):
    with crashing_at("/processed/", after=1):
        streams.stream_processed_features(spark, odd_dir, out_dir)
    result_df = streams.stream_processed_features(spark, odd_dir, out_dir)
    assert_matches_sql(result_df, "stream_processed_features", odd_dir)
