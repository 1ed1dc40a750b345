"""Tests for how many times the verification stream scans each micro-batch and its stored rows."""

from pathlib import Path

from tests.support import (
    assert_same_rows,
    hour,
    make_observation,
    measure_row_counts,
    write_table,
)
from tests.test_streaming import ingest_batch
from windrow.operators import dedup
from windrow.sources.tables import PartitionedTable
from windrow.streaming.verification import VerificationStream
from windrow.workspace import create_local_dataframe


def forecast(forecast_id: int | None, **values) -> dict:
    default_key = {"init_time": hour(0), "step": 2, "latitude": 40.0, "longitude": 0.0}
    return (
        {"forecast_id": forecast_id, "model_name": "m", "u10": 3.0, "v10": 4.0}
        | default_key
        | values
    )


def test_batch_is_scanned_once_for_counts_and_once_per_join_side(spark, out_dir):
    job = VerificationStream(spark, out_dir)
    batch_metrics = []
    original_store = job.store
    job.store = lambda *args: batch_metrics.append(
        measure_row_counts(spark, lambda: original_store(*args))
    )
    forecasts = [forecast(n, longitude=n / 4) for n in range(250)]
    observations = [make_observation(n, 30, longitude=n / 4) for n in range(250)]
    write_table(Path(out_dir, "inbox", "forecasts"), "forecasts", forecasts)
    ingest_batch(job, out_dir, "observations", observations)
    assert [
        metrics["read"] // len(forecasts + observations) for metrics in batch_metrics
    ] == [3]


def test_partition_with_all_or_no_merge_candidates_is_scanned_twice(spark, out_dir):
    schema = "day int, point int, id int"
    key_columns = ["day", "point"]
    table = PartitionedTable(spark, out_dir, schema, "day div 10")
    existing_rows = [(day, point, 1) for day in (1, 11) for point in range(250)]
    table.keep_latest(
        create_local_dataframe(spark, existing_rows, schema), key_columns, "id", ["day"]
    )
    new_rows = [(1, 0, 2), (12, 0, 2)]
    updates_df = create_local_dataframe(spark, new_rows, schema)
    metrics = measure_row_counts(
        spark, lambda: table.keep_latest(updates_df, key_columns, "id", ["day"])
    )
    assert metrics["read"] // len(existing_rows) == 2
    assert_same_rows(table.read(), existing_rows[1:] + new_rows)


def test_skewed_group_is_pre_deduplicated(spark):
    df = spark.range(200_000).selectExpr("id", "least(id, 2) AS point", "'all' AS part")
    deduped_df, group_sizes = dedup.pre_deduplicate_if_skewed(
        df, ["point"], "id", df.groupBy("part").count()
    )
    assert deduped_df.count() == group_sizes["all"] == 3


def test_null_keys_duplicate_ids_and_empty_batches_add_no_pairs(spark, out_dir):
    job = VerificationStream(spark, out_dir)
    zero_wind = {"u10": 0.0, "v10": 0.0}
    forecasts = [forecast(1), forecast(None, step=3), forecast(2, init_time=None)]
    observations = [
        make_observation(1, 2, **zero_wind),
        make_observation(2, 3, **zero_wind),
        make_observation(None, 2),
    ]
    ingest_batch(job, out_dir, "forecasts", [])
    ingest_batch(
        job, out_dir, "forecasts", 2 * [*forecasts, forecast(3, latitude=None)]
    )
    ingest_batch(
        job,
        out_dir,
        "observations",
        2 * [*observations, make_observation(3, 2, valid_time=None)],
    )
    ingest_batch(job, out_dir, "forecasts", forecasts)
    assert_same_rows(job.result(), [("m", 2, hour(2).date(), 1, 5.0, 7.0)])
