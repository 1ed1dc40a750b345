"""Tests for time axes, windows, tiles and epoch shuffling with non-default parameters."""

import random
from collections import defaultdict
from datetime import date
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    hour,
    make_observation,
    sql_rows,
    write_table,
)
from windrow.functions.keys import series_from_key, series_key
from windrow.operators.numbering import expand_over_positions, number_rows
from windrow.operators.series import (
    values_at_offsets,
    explode_windows,
    build_split_blocks,
)
from windrow.operators.time_axis import build_time_axis
from windrow.plans import datasets
from windrow.settings import SPLITS, SplitFractions, WindowShape
from windrow.sources.tables import read_snapshot
from windrow.workspace import create_local_dataframe


def test_split_counts_for_two_years_of_hourly_data(spark, tmp_path):
    data_dir = write_table(
        tmp_path, "observations", (make_observation(n, n) for n in range(17_544))
    )
    counts = datasets.split_window_counts(spark, data_dir).filter("forecast_hours = 12")
    assert_same_rows(
        counts.select("split", "times", "first_time", "windows", "batches"),
        [
            ("train", 10_439, hour(0), 10_403, 5_202),
            ("val", 4_474, hour(10_439), 4_438, 2_219),
            ("test", 2_631, hour(14_913), 2_595, 1_298),
        ],
    )


def test_row_numbers_are_consecutive_across_partitions(spark, many_partitions):
    df = spark.range(2000).select(
        "id", (F.col("id") % 3 == 0).alias("hot"), F.hash("id").alias("h")
    )
    numbered = sorted(
        number_rows(df, "n", ["hot", "h", "id"]).collect(), key=lambda r: (r.hot, r.h)
    )
    assert [row.n for row in numbered] == list(range(2000))


@pytest.mark.parametrize("count", [0, 1, 128, 300])
def test_expand_over_positions_emits_each_position_once(spark, count):
    expected = [(row, position) for row in range(2) for position in range(count)]
    assert_same_rows(expand_over_positions(spark.range(2), "position", count), expected)


@pytest.mark.parametrize("block_size", [1, 4, 256])
def test_windows_do_not_depend_on_block_size(spark, block_size):
    rng = random.Random(1)
    cases = [
        (series, t) for t in range(60) for series in (0, 1) if series == 0 or t % 7 == 0
    ]
    values = {case: rng.random() for case in cases}
    schema = "id int, valid_time timestamp_ntz, x double"
    df = create_local_dataframe(
        spark, [(series, hour(t), x) for (series, t), x in values.items()], schema
    )
    axis = build_time_axis(df)
    base_key = series_key(F.col("id"))
    df = axis.place(df).select((base_key + F.col("t_pos")).alias("key"), "x")
    series_keys_df = spark.range(3).select(base_key.alias("key"))
    blocks = build_split_blocks(
        df, axis, ["x"], SPLITS, 5, members=series_keys_df, block_size=block_size
    )
    expected = [
        (
            series,
            name,
            window,
            [values.get((series, split.start + window + n)) for n in range(6)],
        )
        for series in range(3)
        for name, split in axis.splits.items()
        for window in range(split.size - 5)
    ]
    windows = explode_windows(blocks).select(
        series_from_key(), "split", "window_idx", values_at_offsets("x", range(6))
    )
    assert_same_rows(windows, expected)


def test_small_tile_samples_match_point_windows(spark, odd_dir, out_dir):
    shape = WindowShape(history=5, stride=3, horizon=7)
    fractions = SplitFractions(test=0.1, train=0.5)
    samples = datasets.export_model_samples(
        spark, odd_dir, out_dir, shape, fractions, rows=3, columns=4
    )
    tiles = {
        (t.split, t.tile_row, t.tile_col): t
        for t in read_snapshot(spark, f"{out_dir}/tiles").collect()
    }
    assert len(tiles) == 3 * 3 * 2
    assert tiles["val", 0, 0].latitudes == [90.0, 43.12, 0.5]
    assert tiles["val", 0, 0].longitudes == [0.0, 180.0, 359.62, 359.75]
    shapes = {
        name: np.shape(field) for name, field in tiles["val", 2, 1].upper_air.items()
    }
    assert shapes == dict.fromkeys("zuvtq", (4, 1, 2))
    partition_dirs = sorted(
        path.name for path in Path(out_dir).glob("samples/*/split=*")
    )
    assert partition_dirs == sorted(f"split={s}" for s in SPLITS)

    expected = defaultdict(lambda: [0.0] * 4)
    for w in datasets.supervised_windows(spark, odd_dir, shape, fractions).collect():
        key = (
            w.split,
            w.window_idx,
            w.latitude,
            round(w.longitude % 360, 2),
            int(w.longitude > 0),
        )
        expected[key] = [w.past_state[1], w.now_state[1], *w.u10_targets]
    unmatched_keys = set(expected)
    for sample in samples.filter("variable = '10u'").collect():
        tile = tiles[sample.split, sample.tile_row, sample.tile_col]
        grids = np.array(sample.inputs + sample.targets)
        for row, col in np.ndindex(grids.shape[1:]):
            cell = tile.latitudes[row], tile.longitudes[col], tile.tile_col
            key = sample.split, sample.window_idx, *cell
            assert (grids[:, row, col] == np.float32(expected[key])).all()
            unmatched_keys.discard(key)
    assert not unmatched_keys


def test_strided_targets_skip_positions(spark, tmp_path):
    data_dir = write_table(
        tmp_path,
        "observations",
        (make_observation(n, n, u10=float(n)) for n in range(9)),
    )
    shape = WindowShape(history=2, stride=3, horizon=7)
    windows = datasets.supervised_windows(
        spark, data_dir, shape, SplitFractions(test=0, train=1)
    )
    assert_same_rows(
        windows.select("window_idx", "init_time", "u10_targets"),
        [(0, hour(2), [5.0, 8.0])],
    )


def test_each_epoch_is_a_distinct_deterministic_permutation(spark, tiny_dir):
    rows = sorted(datasets.shuffled_train_batches(spark, tiny_dir).collect())
    window_starts = sorted(
        sql_rows(
            tiny_dir, "SELECT window_idx, init_time FROM starts WHERE split = 'train'"
        )
    )
    assert [tuple(row)[:3] for row in rows] == [
        (epoch, *start) for epoch in range(25) for start in window_starts
    ]
    assert all(
        (row.batch_idx, row.update_idx) == (row.slot // 2, row.slot // 384)
        for row in rows
    )
    slots = np.reshape([row.slot for row in rows], (25, -1))
    assert (np.sort(slots) == np.arange(len(window_starts))).all()
    assert len(np.unique(slots, axis=0)) == 25
    assert all(
        abs(np.corrcoef(order, np.arange(len(order)))[0, 1]) < 0.25 for order in slots
    )
    assert sorted(datasets.shuffled_train_batches(spark, tiny_dir).collect()) == rows
