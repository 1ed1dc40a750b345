"""Tests for column expressions."""

import math
from datetime import datetime
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from windrow.functions import coordinates, keys, naming, parsing, scores, times
from windrow.workspace import create_local_dataframe

X = "x"


def assert_expression_results(spark, data_type: str, expression, cases: dict) -> None:
    df = create_local_dataframe(
        spark, [(value,) for value in cases], f"{X} {data_type}"
    )
    assert (
        dict(zip(cases, (row[0] for row in df.select(expression).collect()))) == cases
    )


def test_snap_rounds_half_to_even(spark):
    cases = {
        43.249998: 43.25,
        43.125: 43.12,
        43.875: 43.88,
        -0.375: -0.38,
        0.1249: 0.12,
        None: None,
    }
    assert_expression_results(spark, "double", coordinates.snap_coordinate(X), cases)
    assert_expression_results(
        spark,
        "double",
        coordinates.snap_coordinate(X).cast("string"),
        {-0.0003: "0.0", -0.0: "0.0"},
    )


def test_snap_matches_exact_decimal_rounding(spark):
    thousandths_df = spark.range(-180_000, 180_001).select(
        (F.col("id") / 1000).alias(X)
    )
    perturbed = F.array(
        *(F.col(X) * factor for factor in (1 - 2**-52, 1.0, 1 + 2**-52))
    )
    cases = thousandths_df.select(F.explode(perturbed).alias(X))
    assert cases.filter(coordinates.snap_coordinate(X) != F.bround(X, 2)).isEmpty()


def test_keys_round_trip_and_preserve_sort_order(spark):
    latitudes = (-90.0, -0.01, 0.0, 43.12, 90.0)
    longitudes = (-180.0, -0.07, 0.0, 180.0, 359.75)
    cases = list(product(latitudes, longitudes, (0, 1, 2**31 - 1)))
    df = create_local_dataframe(
        spark, reversed(cases), "latitude double, longitude double, position int"
    )
    keys_df = df.select((keys.point_key() + F.col("position")).alias("key")).orderBy(
        "key"
    )
    assert (
        keys_df.select(
            *keys.coordinates_from_key().values(), keys.position_from_key()
        ).collect()
        == cases
    )


def test_longitudes_wrap_and_nearest_grid_line_rounds_ties_up(spark):
    assert_expression_results(
        spark,
        "double",
        coordinates.wrap_longitude(X),
        {-10.0: 350, 4.0: 4, -0.07: 359.93, -180.0: 180},
    )
    assert_expression_results(
        spark,
        "double",
        coordinates.nearest_grid_line(F.col(X)),
        {0.125: 0.25, -0.125: 0, -0.13: -0.25},
    )


def test_parse_timestamp_rejects_malformed_and_invalid_values(spark):
    invalid_values = [
        "2023-02-29 00:00:00",
        "2024-01-01 23:59:60",
        "2024-01-01",
        "0000-01-01 00:00:00",
        "2024-01-01 00:00:00Z",
        None,
    ]
    cases = dict.fromkeys(invalid_values) | {
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30)
    }
    assert_expression_results(spark, "string", parsing.parse_timestamp(F.col(X)), cases)


def test_number_parsing_rejects_non_decimal_formats(spark):
    cases = dict.fromkeys(["1d", "1f", "0x1p3", "1_0", "1.2.3", ".", "", "1e"])
    cases |= {" -.5 ": -0.5, "1.E2": 100}
    assert_expression_results(
        spark, "string", parsing.parse_number(F.col(X)), cases | {"-inf": -math.inf}
    )
    assert_expression_results(
        spark,
        "string",
        parsing.parse_finite(F.col(X)),
        cases | dict.fromkeys(["inf", "NaN", "1e999"]),
    )


def test_hours_ignore_daylight_saving(spark):
    start = times.timestamp_literal(datetime(2024, 3, 10))
    cases = {datetime(2024, 3, 10, 2): 2, datetime(2024, 3, 10, 3, 59): 3}
    assert_expression_results(
        spark, "timestamp_ntz", times.hours_between(start, F.col(X)), cases
    )
    assert_expression_results(
        spark,
        "bigint",
        times.as_utc(F.timestamp_seconds(X)),
        {86_400: datetime(1970, 1, 2)},
    )


def test_rate_labels_round_exact_float_value(spark):
    cases = {
        5e-5: "5e-5",
        9.7e-5: "1e-4",
        1.5e-4: "1e-4",
        2.5e-5: "3e-5",
        0.25: "2e-1",
        1e-10: "1e-10",
    }
    assert_expression_results(spark, "double", naming.rate_label(X), cases)
    rates = [
        float(f"{mantissa}e{exponent}")
        for mantissa in range(10, 100)
        for exponent in range(-20, 0)
    ]
    assert_expression_results(
        spark,
        "double",
        naming.rate_label(X),
        {rate: naming.format_rate(rate) for rate in rates},
    )


def test_parent_folder_splits_at_last_slash(spark):
    assert_expression_results(
        spark,
        "string",
        naming.parent_folder(F.col(X)),
        {"a/b/c": "a/b", "c": "", "/c": "", "a/": "a"},
    )


def test_skill_is_percentage_error_reduction(spark):
    errors = create_local_dataframe(
        spark,
        [(0.703461, 0.767749), (3.0, 2.0), (1.0, 0.0)],
        "model double, base double",
    )
    skill_scores = [
        row[0] for row in errors.select(scores.skill("model", "base")).collect()
    ]
    assert skill_scores == [pytest.approx(8.3736, abs=1e-4), -50.0, None]
