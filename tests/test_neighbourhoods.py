"""Tests that results computed on overlapping tiles match full-grid results."""

import random
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F

from examples.onnx_step import OnnxStep
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_observation,
    sql_rows,
    write_table,
)
from windrow.operators import rollout
from windrow.operators.gap_fill import fill_wind
from windrow.plans import datasets, forecasting
from windrow.settings import MODELLED_COLUMNS, POINT_COLUMNS, WindowShape
from windrow.sources.catalog import read_table
from windrow.sources.tables import read_snapshot


def reference_fill(data_dir: str) -> list[tuple]:
    """Fill missing wind values breadth-first from neighbouring points, per timestamp."""
    points = sql_rows(data_dir, "FROM points")
    fields_by_time = {
        time: {} for (time,) in sql_rows(data_dir, "SELECT valid_time FROM times")
    }
    query = "SELECT valid_time, latitude, longitude, u10, v10 FROM winds"
    for time, *point, u10, v10 in sql_rows(data_dir, query):
        fields_by_time[time][tuple(point)] = (u10, v10, 0)
    for field in fields_by_time.values():
        for iteration in range(1, len(points) + 1):
            newly_filled = {}
            for y, x in set(points) - field.keys():
                neighbours = [
                    (y + 0.25, x),
                    (y - 0.25, x),
                    (y, x + 0.25),
                    (y, x - 0.25),
                ]
                neighbours = [
                    field.get((round(y, 2), round(x, 2))) for y, x in neighbours
                ]
                if sources := list(filter(None, neighbours)):
                    newly_filled[y, x] = (
                        fmean(s[0] for s in sources),
                        fmean(s[1] for s in sources),
                        iteration,
                    )
            if not newly_filled:
                break
            field |= newly_filled
    return [
        (time, *p, *field.get(p, 3 * [None]))
        for time, field in fields_by_time.items()
        for p in points
    ]


@pytest.mark.parametrize("data", ["odd_dir", "small_dir"])
def test_gap_fill_matches_breadth_first_reference(spark, request, data):
    data_dir = request.getfixturevalue(data)
    assert_same_rows(
        datasets.fill_gaps_from_neighbours(spark, data_dir), reference_fill(data_dir)
    )


def test_large_gaps_are_filled_across_tiles_and_passes(spark, tmp_path):
    rng = random.Random(3)
    points = [
        (0.1 + y / 4, x / 4 - 1)
        for y in range(7)
        for x in range(9)
        if rng.random() < 0.85
    ]
    rows = [
        make_observation(
            3 * n + t,
            t,
            *point,
            u10=rng.random(),
            v10=rng.random() if has_wind else None,
        )
        for n, point in enumerate(points)
        for t, has_wind in enumerate([n == 0, n % 17 == 0, False])
    ]
    data_dir = write_table(tmp_path, "observations", rows)
    expected = reference_fill(data_dir)
    assert max(row[-1] or 0 for row in expected) > 12
    assert_same_rows(
        fill_wind(
            *datasets.read_observations_with_axis(spark, data_dir), depth=4, tile_size=3
        ),
        expected,
    )


@pytest.fixture(scope="module")
def states(spark, odd_dir):
    return rollout.build_initial_states(
        *datasets.read_observations_with_axis(spark, odd_dir), WindowShape()
    )


def test_tiled_rollout_matches_full_grid_rollout(spark, tmp_path):
    rng = random.Random(4)
    points = [
        (y / 4, x / 4) for y in range(2) for x in range(40) if rng.random() < 0.95
    ]
    cases = [
        (t, *point) for t in range(255) for point in (points if t > 215 else points[:1])
    ]
    rows = [
        make_observation(n, *case, u10=rng.random(), msl=1e5)
        for n, case in enumerate(cases)
    ]
    data_dir = write_table(tmp_path, "observations", rows)
    initial_states = rollout.build_initial_states(
        *datasets.read_observations_with_axis(spark, data_dir), WindowShape()
    )
    predictions = rollout.roll_out_grids(
        initial_states, rollout.NeighbourBlend(), 12, tile_size=7
    )
    assert not predictions.isEmpty()
    assert_matches_sql(predictions, "spatial_rollout", data_dir)


def test_affine_grid_and_dataframe_rollouts_match(states):
    class Extrapolation:
        reach = 0

        def __call__(self, previous, current):
            return 1.5 * current - 0.5 * previous + 2

    def extrapolate(previous, current):
        joined_df = current.join(
            previous.select(
                *rollout.ROLLOUT_KEY, F.struct(*MODELLED_COLUMNS).alias("old")
            ),
            [*rollout.ROLLOUT_KEY],
        )
        return joined_df.withColumns(
            {n: 1.5 * F.col(n) - 0.5 * F.col(f"old.{n}") + 2 for n in MODELLED_COLUMNS}
        ).drop("old")

    expected = rollout.roll_out_affine(
        states, rollout.AffineStep(1.5, -0.5, 2), 3
    ).collect()
    assert expected
    assert_same_rows(rollout.roll_out_grids(states, Extrapolation(), 3), expected)
    assert_same_rows(rollout.roll_out_frames(states, extrapolate, 3), expected)


def test_plain_function_receives_full_grid_regardless_of_width(spark, tmp_path):
    cases = [(t, x) for t in range(255) for x in range(290 if t > 215 else 1)]
    rows = [
        make_observation(n, t, 0.0, x / 4, u10=float(x))
        for n, (t, x) in enumerate(cases)
    ]

    def domain_mean(previous, current):
        return current.mean(axis=(2, 3), keepdims=True)

    data_dir = write_table(tmp_path, "observations", rows)
    predictions = forecasting.spatial_rollout(spark, data_dir, model=domain_mean)
    assert_same_rows(predictions.groupBy("u10").count(), [(144.5, 2 * 12 * 290)])


@pytest.mark.parametrize("reach", [None, 0])
def test_model_context_provides_terrain_coordinates_and_time(states, reach):
    def echo_context(previous, current, context):
        hour = context.init_time.astype("datetime64[h]").astype(int) % 24 + context.step
        spatial_features = context.z + context.lsm, context.latitude, context.longitude
        return np.concatenate([*spatial_features, hour], axis=1)

    echo_context.reach = reach
    expected = states.selectExpr("*", "explode(array(1, 2)) AS step").selectExpr(
        "init_time",
        "step",
        *POINT_COLUMNS,
        "z + lsm",
        *POINT_COLUMNS,
        "double(hour(init_time) + step)",
    )
    assert states.filter("z <> 0").count() > 0
    assert_same_rows(rollout.roll_out_grids(states, echo_context, 2), expected)


def build_onnx_difference_model() -> bytes:
    """Encode an ONNX model of ``next = current - previous`` as short length-delimited protobuf fields."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_float_tensor_info(name: bytes) -> bytes:
        return encode_field(1, name) + encode_field(2, encode_field(1, b"\x08\x01"))

    node = (
        encode_field(1, b"current")
        + encode_field(1, b"previous")
        + encode_field(2, b"next")
        + encode_field(4, b"Sub")
    )
    inputs = encode_field(11, encode_float_tensor_info(b"previous")) + encode_field(
        11, encode_float_tensor_info(b"current")
    )
    graph = (
        encode_field(1, node)
        + encode_field(2, b"step")
        + inputs
        + encode_field(12, encode_float_tensor_info(b"next"))
    )
    ir_version_8 = b"\x08\x08"
    opset_13 = encode_field(8, b"\x10\x0d")
    return ir_version_8 + encode_field(7, graph) + opset_13


def test_onnx_rollout_runs_on_executors(spark, states, tmp_path):
    pytest.importorskip("onnxruntime")
    (tmp_path / "step.onnx").write_bytes(build_onnx_difference_model())
    model = OnnxStep(spark, f"{tmp_path}/step.onnx", reach=0)
    predictions = rollout.roll_out_grids(states, model, 2)
    expected = rollout.roll_out_affine(states, rollout.AffineStep(1.0, -1.0), 2)
    # Exclude msl: float32 has too few significant digits for pressure differences.
    assert_same_rows(predictions.drop("msl"), expected.drop("msl"), tolerance=1e-4)


def test_onnx_step_requires_reach_argument(spark, tmp_path):
    (tmp_path / "step.onnx").write_bytes(build_onnx_difference_model())
    with pytest.raises(TypeError, match="reach"):
        OnnxStep(spark, f"{tmp_path}/step.onnx")


def test_rollouts_are_stored_with_forecast_schema_and_unique_ids(
    spark, odd_dir, out_dir
):
    forecasting.affine_rollout(spark, odd_dir, out_dir, shape=WindowShape(horizon=2))
    stored_df = read_snapshot(spark, f"{out_dir}/forecasts")
    assert stored_df.dtypes == read_table(spark, odd_dir, "forecasts").dtypes
    assert stored_df.select("forecast_id").distinct().count() == stored_df.count()
    assert_same_rows(
        stored_df.select("model_name", "step").distinct(),
        [("affine", 1), ("affine", 2)],
    )
