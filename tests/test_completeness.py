"""Test that the completeness stream computes exact ready times while shuffling few rows."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.support import (
    START,
    assert_same_rows,
    hour,
    make_observation,
    measure_row_counts,
    write_table,
)
from tests.test_streaming import ingest_batch
from windrow.functions.keys import point_key
from windrow.operators import dedup
from windrow.sources.catalog import read_table
from windrow.streaming.observations import CompletenessStream
from windrow.workspace import create_local_dataframe


def second(offset: float) -> datetime:
    return START + timedelta(days=3, seconds=offset)


def make_wind_observation(point: int, load_offset: float, at: int = 0) -> dict:
    """Build a wind observation for hour ``at``, loaded at ``second(load_offset)``.

    Odd-numbered points fall in a separate zone.
    """
    coords = {"latitude": 40.0 + 10 * (point % 2), "longitude": point / 4}
    return make_observation(
        point, at, **coords, u10=1.0, v10=1.0, loaded_at=second(load_offset)
    )


def make_completeness_stream(
    spark, out_dir: str, num_points: int, percent: int = 90
) -> CompletenessStream:
    coords = [
        (row["latitude"], row["longitude"])
        for row in (make_wind_observation(n, 0) for n in range(num_points))
    ]
    static_points_df = create_local_dataframe(
        spark, coords, "latitude double, longitude double"
    )
    return CompletenessStream(spark, out_dir, static_points_df, percent)


def test_rows_for_a_new_date_are_shuffled_once(spark, tmp_path, out_dir):
    rows = [
        make_wind_observation(point, point / 2, valid_hour)
        for point in range(600)
        for valid_hour in range(2)
    ]
    observations_df = read_table(
        spark, write_table(tmp_path, "observations", rows), "observations"
    )
    batch_df = observations_df.withColumns(
        {"key": point_key(), "arrived_at": F.col("loaded_at")}
    )
    job = make_completeness_stream(spark, out_dir, 600)
    assert measure_row_counts(spark, lambda: job.store(batch_df, 0))[
        "shuffled"
    ] < 1.5 * len(rows)
    assert_same_rows(
        job.result(),
        [(hour(valid_hour), 600, 0, second(269.5)) for valid_hour in range(2)],
    )


@pytest.mark.parametrize(
    "percent, ready", [(0, (50, 5)), (75, (61, 60)), (100, (200, 61))]
)
def test_earlier_arrival_in_one_zone_updates_ready_time(spark, out_dir, percent, ready):
    job = make_completeness_stream(spark, out_dir, 4, percent)
    first_batch = [
        make_wind_observation(point, load_offset)
        for point, load_offset in enumerate((50, 61, 60, 200))
    ]
    for rows, ready_offset in zip(
        (first_batch, [make_wind_observation(3, 5), make_wind_observation(1, 300)]),
        ready,
    ):
        ingest_batch(job, out_dir, "observations", rows)
        assert_same_rows(job.result(), [(hour(0), 4, 0, second(ready_offset))])


def test_null_keys_duplicates_and_empty_batches_add_no_points(spark, out_dir):
    job = make_completeness_stream(spark, out_dir, 2)
    invalid_rows = [
        make_wind_observation(1, 0) | {name: None}
        for name in ("valid_time", "latitude", "loaded_at", "u10")
    ]
    ingest_batch(job, out_dir, "observations", [])
    assert job.result().isEmpty()
    ingest_batch(
        job,
        out_dir,
        "observations",
        2
        * [
            make_wind_observation(0, 1),
            *invalid_rows,
            make_wind_observation(7, 0, at=1),
        ],
    )
    assert_same_rows(job.result(), [(hour(0), 1, 1, None), (hour(1), 0, 2, None)])
    ingest_batch(
        job, out_dir, "observations", [*invalid_rows, make_wind_observation(1, 9)]
    )
    assert_same_rows(job.result(), [(hour(0), 2, 0, second(9)), (hour(1), 0, 2, None)])


def test_skewed_point_keeps_earliest_arrival(spark, out_dir, monkeypatch):
    monkeypatch.setattr(dedup, "_MIN_ROWS_PER_TASK", 1)
    job = make_completeness_stream(spark, out_dir, 2)
    duplicates = [
        make_wind_observation(0, load_offset) for load_offset in range(500, 6, -1)
    ]
    ingest_batch(
        job,
        out_dir,
        "observations",
        [
            *duplicates,
            make_wind_observation(0, 0) | {"u10": None},
            make_wind_observation(1, 3),
        ],
    )
    assert_same_rows(job.result(), [(hour(0), 2, 0, second(7))])


def test_supports_stored_counts_with_sub_minute_granularity(spark, out_dir):
    job = make_completeness_stream(spark, out_dir, 4, 50)
    ingest_batch(
        job,
        out_dir,
        "observations",
        [make_wind_observation(0, 10), make_wind_observation(2, 30)],
    )
    per_second_counts = [
        (hour(0), second(load_offset), 4, 1) for load_offset in (10, 30)
    ]
    job.tallies.replace_partitions(
        create_local_dataframe(spark, per_second_counts, job.tallies.schema)
    )
    ingest_batch(job, out_dir, "observations", [make_wind_observation(1, 20)])
    assert_same_rows(job.result(), [(hour(0), 3, 1, second(20))])
