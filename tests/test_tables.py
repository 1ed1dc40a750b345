"""Tests for storage: atomic commits, partition upserts, text files and the checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, crashing_at
from windrow import workspace
from windrow.sources.catalog import SchemaMismatch, read_validated_table, read_table
from windrow.sources.filesystem import Folder
from windrow.sources.tables import (
    AppendTable,
    PartitionedTable,
    SnapshotTable,
    publish_snapshot,
    publish_routed,
    read_snapshot,
)
from windrow.sources.text_files import TextFolder, write_csv
from windrow.workspace import create_local_dataframe


def test_interrupted_write_preserves_previous_snapshot(spark, out_dir):
    publish_snapshot(spark.range(3), out_dir)
    with crashing_at("commit="):
        publish_snapshot(spark.range(9), out_dir)
    assert read_snapshot(spark, out_dir).count() == 3
    assert publish_snapshot(spark.range(5), out_dir).count() == 5
    table = SnapshotTable(spark, out_dir, "id bigint")
    assert table.superseded() == [f"file:{out_dir}/commit=00000000"]


def test_append_batch_is_idempotent(spark, out_dir):
    table = AppendTable(spark, out_dir, "id bigint")
    assert table.read().isEmpty()
    for batch_id in (0, 1, 1):
        table.append_batch(spark.range(2), batch_id)
    assert table.append(spark.range(3)) == 3
    assert table.read().count() == spark.read.parquet(out_dir).count() == 7


def test_upsert_rewrites_only_affected_partitions(spark, out_dir):
    schema = "id int, value string"
    table = PartitionedTable(spark, out_dir, schema, "floor(id / 10)")
    table.upsert(
        create_local_dataframe(spark, [(-1, "a"), (1, "b"), (2, "c")], schema), ["id"]
    )
    assert table.upsert(
        create_local_dataframe(spark, [(2, None), (30, "d")], schema), ["id"]
    ) == {"0", "3"}
    assert_same_rows(table.read(), [(-1, "a"), (1, "b"), (2, None), (30, "d")])
    assert len(list(Path(out_dir).glob("*/part=-1"))) == 1
    assert table.superseded() == [f"file:{out_dir}/commit=00000000/part=0"]


def test_keep_highest_rewrites_only_changed_partitions(spark, out_dir):
    schema = "id int, version int"
    table = PartitionedTable(spark, out_dir, schema, "id div 10")
    for rows in (
        [(1, 5), (2, 5), (11, 5)],
        [(1, 6), (11, 4), (21, 1)],
        [(1, 6), (11, 5), (21, 0)],
    ):
        batch_partitions = table.keep_highest(
            create_local_dataframe(spark, rows, schema), ["id"], F.col("version")
        )
    assert batch_partitions == table.partitions() == {"0", "1", "2"}
    assert_same_rows(table.read(), [(1, 6), (2, 5), (11, 5), (21, 1)])
    assert_same_rows(table.read({"1"}), [(11, 5)])
    assert table.commits() == [0, 1] and len(list(Path(out_dir).glob("*/part=1"))) == 1


def test_upsert_does_not_list_previous_commits(spark, out_dir, monkeypatch):
    table = PartitionedTable(spark, out_dir, "id bigint", "id div 10")
    table.upsert(spark.range(30), ["id"])
    original_glob, patterns = Folder.glob, []
    monkeypatch.setattr(
        Folder, "glob", lambda *args: patterns.append(args[1]) or original_glob(*args)
    )
    table.upsert(spark.range(29, 31), ["id"])
    assert table.read().count() == 31
    assert all(pattern.startswith("_pending") for pattern in patterns)


def test_unmatched_route_publishes_empty_table(spark, out_dir):
    routes = {"low": F.col("id") < 2, "none": F.col("id") < 0, "rest": F.lit(True)}
    assert [df.count() for df in publish_routed(spark.range(5), out_dir, routes)] == [
        2,
        0,
        3,
    ]
    assert read_snapshot(spark, f"{out_dir}/none").isEmpty()


def test_csv_preserves_order_nulls_and_precision(spark, tmp_path):
    folder = tmp_path / "with space"
    df = spark.range(0, 500, 1, 4).select(
        "id", F.try_divide(F.lit(1), "id").alias("share")
    )
    assert_same_rows(write_csv(df, str(folder), "a/b.csv", ["id"]), df, tolerance=0)
    lines = (folder / "a/b.csv").read_text().splitlines()
    assert lines[:2] == ["id,share", "0,"]
    assert [int(line.partition(",")[0]) for line in lines[1:]] == list(range(500))


def test_text_folder_rejects_path_traversal(spark, out_dir):
    with pytest.raises(ValueError, match="outside"):
        TextFolder(spark, out_dir).write("training/../../x", "")


def test_external_table_schema_is_validated_on_read(spark, tiny_dir, out_dir):
    forecasts_df = read_table(spark, tiny_dir, "forecasts").drop("msl")
    forecasts_df.withColumn("step", F.lit("1")).write.parquet(
        f"{out_dir}/forecasts.parquet"
    )
    with pytest.raises(
        SchemaMismatch, match="step must be int but is string; msl .* missing"
    ):
        read_validated_table(spark, out_dir, "forecasts")


def session_stub(master: str, conf: dict) -> SimpleNamespace:
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=str
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_cluster_requires_explicit_checkpoint_dir():
    configured_session = session_stub(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert workspace.get_checkpoint_dir(configured_session) == "hdfs:///shared"
    assert Path(workspace.get_checkpoint_dir(session_stub("local[2]", {}))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(session_stub("yarn", {}))
