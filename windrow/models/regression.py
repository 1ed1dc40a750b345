"""Small linear models, fitted in closed form for any number of groups at once.

A single aggregation computes per-group means and covariances for both the training and holdout
samples. The weights and holdout error are derived from these, so the samples are read only once.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windrow.functions.keys import (
    series_start_key,
    coordinates_from_key,
    position_from_key,
)
from windrow.functions.weather import row_per_variable
from windrow.operators.numbering import number_by_ranges
from windrow.operators.rollout import AffineStep
from windrow.operators.series import value_at_offset, explode_windows
from windrow.operators.time_axis import TimeAxis
from windrow.operators.windows import explode_steps, build_point_blocks, target
from windrow.settings import (
    MODELLED_COLUMNS,
    POINT_COLUMNS,
    SHORT_NAMES,
    WIND_COLUMNS,
    WindowShape,
)
from windrow.workspace import materialize, materialize_lookup

WEIGHT_COLUMNS = ("now_weight", "past_weight", "intercept")

# Inputs whose squared correlation is this close to 1 are collinear and have no unique weights.
_COLLINEARITY_TOLERANCE = 1e-12
_STARTS_PER_RANGE = 1024


def _compute_moments(
    samples: DataFrame, group_cols: Sequence[str], names: Sequence[str]
) -> DataFrame:
    """Compute per-group ``count``, means, ``_min``, ``_max`` and covariances ``<a>_<b>``."""
    agg_exprs = ["count(*) AS count"]
    for n in names:
        agg_exprs += [
            f"avg({n}) AS {n}",
            f"min({n}) AS {n}_min",
            f"max({n}) AS {n}_max",
        ]
    for a, b in combinations_with_replacement(names, 2):
        agg_exprs.append(f"covar_pop({a}, {b}) AS {a}_{b}")
    return samples.groupBy(*group_cols).agg(*map(F.expr, agg_exprs))


def _merge_moments(
    partials: DataFrame, group_cols: Sequence[str], names: Sequence[str]
) -> DataFrame:
    """Merge partial aggregates from :func:`_compute_moments` into one row per group."""

    def weighted_mean(value: Column) -> Column:
        return F.sum(value * F.col("count")) / F.sum("count")

    def deviation(name: str) -> Column:
        return F.col(name) - F.col(f"overall_{name}")

    group_means = partials.groupBy(*group_cols).agg(
        *(weighted_mean(F.col(n)).alias(f"overall_{n}") for n in names)
    )
    covariances = (
        weighted_mean(F.col(f"{a}_{b}") + deviation(a) * deviation(b)).alias(f"{a}_{b}")
        for a, b in combinations_with_replacement(names, 2)
    )
    grouped = partials.join(group_means, list(group_cols)).groupBy(*group_cols)
    return grouped.agg(
        F.sum("count").alias("count"),
        *(F.first(f"overall_{name}").alias(name) for name in names),
        *(F.min(f"{name}_min").alias(f"{name}_min") for name in names),
        *(F.max(f"{name}_max").alias(f"{name}_max") for name in names),
        *covariances,
    )


def _pivot_holdout_moments(moments: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Pivot on ``is_fit`` to one row per group, prefixing the holdout moments with ``held_``."""
    names = [name for name in moments.columns if name not in (*group_cols, "is_fit")]
    return moments.groupBy(*group_cols).agg(
        *(F.expr(f"max(if(is_fit, {name}, NULL)) AS {name}") for name in names),
        *(F.expr(f"max(if(is_fit, NULL, {name})) AS held_{name}") for name in names),
    )


def _has_variance(name: str) -> Column:
    return F.col(f"{name}_min") < F.col(f"{name}_max")


def _held_out_rmse(intercept: str = "0", **weights: str) -> Column:
    """Return the holdout RMSE of a linear model of ``target``. Arguments are SQL expressions."""
    terms = {**weights, "target": "-1"}
    bias = " + ".join(
        [intercept, *(f"held_{name} * {weight}" for name, weight in terms.items())]
    )
    variance = " + ".join(
        f"held_{a}_{b} * {terms[a]} * {terms[b]} * {1 if a == b else 2}"
        for a, b in combinations_with_replacement(terms, 2)
    )
    return F.expr(f"sqrt(greatest({variance}, 0) + pow({bias}, 2))")


def _build_step_samples(
    observations: DataFrame, axis: TimeAxis, shape: WindowShape, names: Sequence[str]
) -> DataFrame:
    """Build non-null (now, past, target) train and val samples per point, variable and step."""
    blocks = build_point_blocks(
        observations, axis, shape, names, ["train", "val"], min_steps=1
    )
    series = blocks.withColumn("is_fit", F.col("split") == "train").select(
        "*",
        row_per_variable(names, lambda name: {"value_block": F.col(f"{name}_block")}),
    )
    inputs = {
        "key": series_start_key(),
        "now": value_at_offset("value", shape.history),
        "past": value_at_offset("value", 0),
    }
    windows = (
        explode_windows(series)
        .withColumns(inputs)
        .filter("now IS NOT NULL AND past IS NOT NULL")
    )
    samples = explode_steps(windows, shape).withColumn("target", target("value", shape))
    return samples.filter(F.isnotnull("target"))


def _fit_ridge(
    samples: DataFrame, group_cols: Sequence[str], penalty: float
) -> DataFrame:
    """Fit a per-group ridge regression of target on now and past, with L2 strength ``penalty``."""
    ridge = penalty / F.col("count")
    var_now = F.col("now_now") + ridge
    var_past = F.col("past_past") + ridge
    cov_inputs = F.col("now_past")
    determinant = var_now * var_past - cov_inputs * cov_inputs
    if not penalty:
        is_full_rank = (
            _has_variance("now")
            & _has_variance("past")
            & (determinant > _COLLINEARITY_TOLERANCE * var_now * var_past)
        )
        determinant = F.when(is_full_rank, determinant)
    cov_now_target = F.col("now_target")
    cov_past_target = F.col("past_target")
    moments = _compute_moments(
        samples, [*group_cols, "is_fit"], ["now", "past", "target"]
    )
    return (
        _pivot_holdout_moments(moments, group_cols)
        .withColumn(
            "now_weight",
            (var_past * cov_now_target - cov_inputs * cov_past_target) / determinant,
        )
        .withColumn(
            "past_weight",
            (var_now * cov_past_target - cov_inputs * cov_now_target) / determinant,
        )
        .withColumn(
            "intercept", F.expr("target - now_weight * now - past_weight * past")
        )
        .select(
            *group_cols,
            *WEIGHT_COLUMNS,
            F.zeroifnull("count").alias("train_samples"),
            F.zeroifnull("held_count").alias("val_samples"),
            _held_out_rmse("intercept", now="now_weight", past="past_weight").alias(
                "val_rmse"
            ),
            _held_out_rmse(now="1").alias("persist_rmse"),
        )
    )


def fit_step_model(observations: DataFrame, axis: TimeAxis, history: int) -> DataFrame:
    """Fit one affine step model per variable; weights are null if there is no unique solution."""
    samples = _build_step_samples(
        observations, axis, WindowShape(history, horizon=1), MODELLED_COLUMNS
    )
    variables = observations.sparkSession.tvf.explode(F.lit(list(SHORT_NAMES.values())))
    return (
        variables.toDF("variable")
        .join(_fit_ridge(samples, ["variable"], penalty=0.0), "variable", "left")
        .fillna(0, ["train_samples", "val_samples"])
    )


def as_affine_steps(coefficients: DataFrame) -> dict[str, AffineStep]:
    """Collect the four rows of :func:`fit_step_model` as rollout models.

    Variables with null weights fall back to persistence.
    """
    rows = (
        coefficients.dropna(subset=WEIGHT_COLUMNS)
        .select("variable", *WEIGHT_COLUMNS)
        .collect()
    )
    models = {variable: AffineStep(*weights) for variable, *weights in rows}
    return {
        name: models.get(SHORT_NAMES[name], AffineStep(1.0, 0.0))
        for name in MODELLED_COLUMNS
    }


def fit_point_models(
    observations: DataFrame, axis: TimeAxis, shape: WindowShape, penalty: float
) -> DataFrame:
    """Fit a ridge model for every point, wind component and step that has training samples."""
    samples = _build_step_samples(observations, axis, shape, WIND_COLUMNS)
    return (
        _fit_ridge(samples, ["key", "variable", "step"], penalty)
        .filter(F.col("train_samples") > 0)
        .withColumns(coordinates_from_key())
        .select(
            *POINT_COLUMNS,
            "variable",
            "step",
            "train_samples",
            *WEIGHT_COLUMNS,
            "val_rmse",
        )
    )


def _find_training_cutoffs(init_positions: DataFrame, fit_percent: int) -> DataFrame:
    """Find each model's ``last_fitted`` position in the first ``fit_percent`` of its init times."""
    range_id = F.floor(F.col("init_pos") / _STARTS_PER_RANGE)
    return (
        number_by_ranges(
            init_positions, "start_no", ["init_pos"], range_id, ["model_name"]
        )
        .join(init_positions.groupBy("model_name").count(), "model_name")
        .filter(F.col("start_no") == F.floor(F.col("count") * fit_percent / 100) - 1)
        .select("model_name", F.col("init_pos").alias("last_fitted"))
    )


def fit_bias_corrections(pairs: DataFrame, fit_percent: int) -> DataFrame:
    """Fit a linear regression of observed on forecast wind per model, step and wind component.

    Each is fitted on the model's first ``fit_percent`` of init times and evaluated on the rest.
    The init times are only known after reading the pairs, so moments are pre-aggregated per init
    time and then merged.
    """

    def pair_columns(name: str) -> dict[str, Column]:
        return {"forecast": F.col(name), "target": F.col(f"observed_{name}")}

    group_cols = ["model_name", "step", "variable"]
    names = ["forecast", "target"]
    init_pos = position_from_key().alias("init_pos")
    samples = pairs.select(
        "model_name", "step", init_pos, row_per_variable(WIND_COLUMNS, pair_columns)
    )
    partials = materialize(_compute_moments(samples, [*group_cols, "init_pos"], names))
    cutoffs = _find_training_cutoffs(
        partials.select("model_name", "init_pos").distinct(), fit_percent
    )
    partials = partials.join(materialize_lookup(cutoffs), "model_name")
    partials = partials.withColumn("is_fit", F.col("init_pos") <= F.col("last_fitted"))
    return (
        _pivot_holdout_moments(
            _merge_moments(partials, [*group_cols, "is_fit"], names), group_cols
        )
        .filter(_has_variance("forecast"))
        .withColumn("slope", F.try_divide("forecast_target", "forecast_forecast"))
        .withColumn("intercept", F.expr("target - slope * forecast"))
        .select(
            *group_cols,
            F.col("count").alias("fit_pairs"),
            "slope",
            "intercept",
            _held_out_rmse(forecast="1").alias("rmse_before"),
            _held_out_rmse("intercept", forecast="slope").alias("rmse_after"),
        )
    )
