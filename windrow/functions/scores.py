"""Forecast error metrics and skill scores.

The wind metrics read the columns ``<prefix>du`` and ``<prefix>dv``: forecast minus observed wind
components. The aggregates ignore rows in which either is null.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return F.when(F.abs(value) < math.inf, value)


def all_finite(*names: str) -> Column:
    """Check that every named column holds a finite number. The result is never null."""
    checks = (f"{name} IS NOT NULL AND abs({name}) < double('inf')" for name in names)
    return F.expr(" AND ".join(checks))


def squared_error(prefix: str = "") -> Column:
    """Return the squared magnitude of the wind error vector."""
    return F.expr(f"{prefix}du * {prefix}du + {prefix}dv * {prefix}dv")


def absolute_error(prefix: str = "") -> Column:
    """Return the sum of the absolute errors of both wind components."""
    return F.expr(f"abs({prefix}du) + abs({prefix}dv)")


def wind_rmse(prefix: str = "") -> Column:
    """Return an aggregate for the root mean squared wind vector error."""
    return F.sqrt(F.avg(squared_error(prefix)))


def wind_mae(prefix: str = "") -> Column:
    """Return an aggregate for the sum of both wind components' mean absolute errors."""
    return F.avg(absolute_error(prefix))


def wind_scores() -> list[Column]:
    """Return the aggregate columns ``pairs``, ``rmse`` and ``mae``."""
    pair_count = F.count(squared_error())
    return [
        pair_count.alias("pairs"),
        wind_rmse().alias("rmse"),
        wind_mae().alias("mae"),
    ]


def pooled_scores() -> list[Column]:
    """Return aggregates that pool rows of :func:`wind_scores`, weighted by pair count."""
    return [
        F.expr("sum(pairs) AS pairs"),
        F.expr("sqrt(sum(rmse * rmse * pairs) / sum(pairs)) AS rmse"),
        F.expr("sum(mae * pairs) / sum(pairs) AS mae"),
    ]


def skill(error_col: str, baseline_error_col: str) -> Column:
    """Return the percent error reduction over the baseline, or null if the baseline error is 0."""
    baseline = F.col(baseline_error_col)
    return F.try_divide(100 * (baseline - F.col(error_col)), baseline)


def approx_quantiles(col_name: str, percents: Sequence[int]) -> list[Column]:
    """Return ``p<percent>`` aggregates from one mergeable sketch with at most 0.1% rank error."""
    quantiles = F.percentile_approx(
        col_name, [percent / 100 for percent in percents], 1000
    )
    return [
        quantiles[index].alias(f"p{percent}") for index, percent in enumerate(percents)
    ]
