"""Tests that approximate results stay within their documented error bounds."""

import math

import numpy as np
import pytest

from tests.support import sql_rows
from windrow.plans import datasets, scoring, store


@pytest.fixture(params=["odd_dir", "small_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_quantiles_within_tolerance(
    result_df, groups: list[tuple], probabilities: list[float]
) -> None:
    values_by_group = {(key1, key2): sorted(values) for key1, key2, values in groups}
    rows = result_df.collect()
    assert sorted(tuple(row)[:2] for row in rows) == sorted(values_by_group)
    for key1, key2, count, *quantiles in rows:
        values = values_by_group[key1, key2]
        assert count == len(values) and quantiles == sorted(quantiles)
        for probability, quantile in zip(probabilities, quantiles, strict=True):
            min_rank = max(1, math.floor((probability - 0.005) * count))
            max_rank = min(count, math.ceil((probability + 0.005) * count) + 1)
            assert values[min_rank - 1] <= quantile <= values[max_rank - 1]


def test_wind_quantiles(spark, data_dir):
    query = "SELECT latitude, longitude, list(sqrt(u10 * u10 + v10 * v10)) FROM winds GROUP BY ALL"
    result_df = datasets.approx_wind_quantiles(spark, data_dir)
    assert_quantiles_within_tolerance(
        result_df, sql_rows(data_dir, query), [0.5, 0.9, 0.99]
    )


def test_error_quantiles(spark, data_dir):
    query = "SELECT model_name, step, list(abs(du) + abs(dv)) FROM paired GROUP BY ALL"
    result_df = scoring.approx_error_quantiles(spark, data_dir)
    assert_quantiles_within_tolerance(
        result_df, sql_rows(data_dir, query), [0.25, 0.5, 0.75, 0.99]
    )


def test_store_cardinality(spark, data_dir):
    query = """SELECT valid_time::DATE, count(*), count(DISTINCT (latitude, longitude)),
                      count(DISTINCT (valid_time, latitude, longitude)) FROM stored GROUP BY 1"""
    estimates = sorted(store.approx_store_cardinality(spark, data_dir).collect())
    for estimate, exact in zip(
        estimates, sorted(sql_rows(data_dir, query)), strict=True
    ):
        assert estimate[:2] == exact[:2]
        assert estimate[2:] == pytest.approx(exact[2:], rel=0.05)
        assert max(estimate[2:]) <= estimate.stored_rows


def test_bootstrap_interval(spark, data_dir):
    query = """SELECT step, list(gain) FROM (
                   SELECT step, init_time, sqrt(avg(b.error)) - sqrt(avg(t.error)) AS gain
                   FROM paired t JOIN paired b USING (init_time, step, latitude, longitude)
                   WHERE t.model_name = 'tuned' AND b.model_name = 'base' GROUP BY ALL)
               GROUP BY step"""
    rows = sorted(scoring.rmse_gain_bootstrap(spark, data_dir).collect())
    for row, (step, gains) in zip(rows, sorted(sql_rows(data_dir, query)), strict=True):
        means = (
            np.random.default_rng(0)
            .choice(sorted(gains), (40_000, len(gains)))
            .mean(axis=1)
        )
        assert row[:3] == (step, len(gains), pytest.approx(np.mean(gains)))
        assert np.quantile(means, 0.01) <= row.gain_low <= np.quantile(means, 0.05)
        assert np.quantile(means, 0.95) <= row.gain_high <= np.quantile(means, 0.99)


def test_bootstrap_does_not_depend_on_partitioning(spark, odd_dir, request):
    expected = sorted(scoring.rmse_gain_bootstrap(spark, odd_dir).collect())
    request.getfixturevalue("many_partitions")
    assert sorted(scoring.rmse_gain_bootstrap(spark, odd_dir).collect()) == expected
