"""Test the shuffle count and on-disk size of table writes."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import assert_matches_sql, assert_same_rows, hour, write_table
from windrow import workspace
from windrow.operators import dedup
from windrow.plans import streams
from windrow.plans.handover import ObservationStore
from windrow.sources.tables import PartitionedTable, Table, publish_snapshot
from windrow.workspace import create_local_dataframe


@pytest.fixture
def write_plans(monkeypatch, capsys) -> dict[str, str]:
    """Capture the physical plan of the first write to each table, keyed by table directory name."""
    plans, original_write = {}, Table._write

    def capture_plan_and_write(table: Table, df, by=()):
        df.explain()
        plans.setdefault(Path(table.folder.uri).name, capsys.readouterr().out)
        return original_write(table, df, by)

    monkeypatch.setattr(Table, "_write", capture_plan_and_write)
    return plans


def assert_single_shuffle_dedup(plan: str) -> None:
    assert plan.count("- Exchange") == 1 and "row_number" in plan


def test_store_deduplicates_and_partitions_in_one_shuffle(
    spark, odd_dir, out_dir, write_plans
):
    ObservationStore(spark, odd_dir, out_dir).caught_up_readings()
    assert_single_shuffle_dedup(write_plans["readings"])


def test_keeps_highest_id_across_tasks_and_batches(spark, out_dir, monkeypatch):
    monkeypatch.setattr(dedup, "_MIN_ROWS_PER_TASK", 1)
    schema = "day int, point int, id int, value string"
    table = PartitionedTable(spark, out_dir, schema, "day div 10")
    batches = (
        [
            (1, 1, 5, "a"),
            (1, 1, 4, "b"),
            (1, 2, 6, "c"),
            (2, 1, 7, "d"),
            (11, 1, 8, "e"),
        ],
        [(1, 1, 3, "f"), (1, 2, 9, None), (21, 1, 1, "g")],
    )
    for rows in batches:
        batch_df = create_local_dataframe(spark, rows, schema)
        affected_partitions = table.keep_latest(
            batch_df, ["day", "point"], "id", ["day"]
        )
    assert affected_partitions == {"0", "2"}
    expected = [(5, "a"), (9, None), (7, "d"), (8, "e"), (1, "g")]
    assert_same_rows(table.read().select("id", "value"), expected)


def test_skewed_key_is_pre_deduplicated(spark):
    skewed_df = spark.range(200_000).selectExpr(
        "id", "least(id, 2) AS point", "'all' AS part"
    )
    deduplicated_df, partition_sizes = dedup.pre_deduplicate_if_skewed(
        skewed_df, ["point"], "id"
    )
    assert_same_rows(deduplicated_df.select("id"), [(0,), (1,), (199_999,)])
    assert partition_sizes == {"all": 3}


def test_overlapping_windows_add_little_storage_overhead(spark, out_dir):
    num_windows, num_steps, num_cells = 200, 12, 1792
    grid_expr = f"transform(sequence(1, {num_cells}), cell -> float(pmod(hash(at, cell), 3000) / 100))"
    targets = F.expr(
        f"transform(sequence(id + 1, id + {num_steps}), at -> {grid_expr}) AS targets"
    )
    publish_snapshot(spark.range(0, num_windows, 1, 1).select(targets), out_dir)
    bytes_written = sum(
        path.stat().st_size for path in Path(out_dir).rglob("*.parquet")
    )
    assert bytes_written < 3 * (num_windows + num_steps) * num_cells


def test_large_upsert_does_not_shuffle_unaffected_series(spark, out_dir, monkeypatch):
    key_columns = ["valid_time", "point"]
    schema = "valid_time int, point int, value string"
    table = PartitionedTable(spark, out_dir, schema, "valid_time div 10")
    old_rows = [
        (valid_time, point, "old") for point in range(3) for valid_time in range(5)
    ]
    new_rows = [(valid_time, 0, "new") for valid_time in range(1, 7)]
    table.upsert(create_local_dataframe(spark, old_rows, schema), key_columns)
    monkeypatch.setattr(workspace, "MAX_BROADCAST_ROWS", 2)
    updates_df = create_local_dataframe(spark, new_rows, schema)
    assert_same_rows(
        table._near_and_far(updates_df, len(new_rows), {"0"}, key_columns)[1],
        old_rows[5:],
    )
    assert_same_rows(table.matching(updates_df, key_columns), old_rows[1:5])
    table.upsert(updates_df, key_columns)
    assert_same_rows(table.read(), [old_rows[0], *new_rows, *old_rows[5:]])


def test_verification_writes_forecasts_and_observations_with_one_shuffle_each(
    spark, odd_dir, write_plans
):
    scores_df = streams.stream_forecast_verification(spark, odd_dir, deliveries=1)
    assert_matches_sql(scores_df, "stream_forecast_verification", odd_dir)
    assert_single_shuffle_dedup(write_plans["issued"])
    assert_single_shuffle_dedup(write_plans["observed"])


def test_streamed_readings_are_written_with_one_shuffle(spark, odd_dir, write_plans):
    readings_df = streams.stream_dedup_observations(spark, odd_dir, deliveries=1)
    assert_matches_sql(readings_df, "stream_dedup_observations", odd_dir)
    assert_single_shuffle_dedup(write_plans["readings"])
