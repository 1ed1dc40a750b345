"""Deduplicate and validate forecasts, and join them to observations.

Forecasts are grouped and joined by ``key``, which encodes both the init time and the point. This
avoids skew: a single init time or model may account for a large share of all forecasts, but its
rows are distributed across all points.
"""

from collections.abc import Mapping, Sequence
from dataclasses import asdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windrow.functions.coordinates import snap_points
from windrow.functions.keys import coordinates_from_key, point_key
from windrow.functions.scores import all_finite
from windrow.functions.times import filter_time_range
from windrow.operators.dedup import keep_latest
from windrow.operators.readings import (
    ObservationProfile,
    get_latest_keyed_readings,
    point_keys,
)
from windrow.operators.series import BLOCK_SIZE, value_at_offset, build_unbounded_blocks
from windrow.operators.time_axis import TimeAxis
from windrow.settings import (
    MODELLED_COLUMNS,
    WIND_COLUMNS,
    ComparisonModels,
    WindowShape,
)
from windrow.workspace import (
    broadcast_if_small,
    is_broadcastable,
    materialize_lookup,
    materialize_as_parquet,
)

_DEDUP_KEY = ["key", "step", "model_name"]


def step_in_range(shape: WindowShape) -> Column:
    """Check whether a row's ``step`` is within the forecast horizon."""
    return F.col("step").between(1, shape.steps)


def _build_keyed_rows(
    forecasts: DataFrame, axis: TimeAxis, shape: WindowShape, value_cols: Sequence[str]
) -> DataFrame:
    keyed_forecasts = axis.keyed(forecasts.filter(step_in_range(shape)), "init_time")
    return keyed_forecasts.select(*_DEDUP_KEY, "forecast_id", *value_cols)


def get_latest_keyed_forecasts(
    forecasts: DataFrame, axis: TimeAxis, shape: WindowShape, value_cols: Sequence[str]
) -> DataFrame:
    """Return the latest ``value_cols`` for each ``model_name``, ``step`` and init-time ``key``."""
    return keep_latest(
        _build_keyed_rows(forecasts, axis, shape, value_cols), _DEDUP_KEY, "forecast_id"
    )


def pivot_models(
    forecasts: DataFrame,
    axis: TimeAxis,
    shape: WindowShape,
    value_cols: Sequence[str],
    models: ComparisonModels,
) -> DataFrame:
    """Pivot both models' latest forecasts into ``tuned_<name>`` and ``base_<name>`` columns.

    Compared with :func:`get_latest_keyed_forecasts`, this halves the rows to shuffle and join. A
    model's columns are null where it has no forecast.
    """
    model_name = F.col("model_name")
    roles = asdict(models)
    filtered = forecasts.filter(step_in_range(shape) & model_name.isin(*roles.values()))
    ids_by_role = {
        role: F.when(model_name == name, F.col("forecast_id"))
        for role, name in roles.items()
    }
    agg_exprs = (
        F.max_by(name, role).alias(f"{role}_{name}")
        for role in roles
        for name in value_cols
    )
    return (
        axis.keyed(filtered, "init_time")
        .withColumns(ids_by_role)
        .groupBy("key", "step")
        .agg(*agg_exprs)
    )


def comparison_errors(observed_cols: Sequence[Column]) -> dict[str, Column]:
    """Build the ``<role>_du`` and ``<role>_dv`` error columns for pivoted wind forecasts.

    A model's errors are null if either of its wind components is not finite.
    """
    errors = {}
    for role in asdict(ComparisonModels()):
        wind_cols = [f"{role}_{name}" for name in WIND_COLUMNS]
        for suffix, wind_col, observed in zip(("du", "dv"), wind_cols, observed_cols):
            errors[f"{role}_{suffix}"] = F.when(
                all_finite(*wind_cols), F.col(wind_col) - observed
            )
    return errors


def _get_observed_winds(
    forecasts: DataFrame, observations: DataFrame, axis: TimeAxis
) -> tuple[DataFrame, int]:
    """Return finite winds from the earliest init time on, and an upper bound on their row count."""
    valid_time = F.col("valid_time")
    times_in_range = axis.numbered.filter(
        valid_time >= forecasts.agg(F.min("init_time")).scalar()
    )
    min_time, max_rows = times_in_range.agg(
        F.min(valid_time), F.zeroifnull(F.sum("stored_rows"))
    ).first()
    winds = get_latest_keyed_readings(
        filter_time_range(observations, min_time), axis, WIND_COLUMNS
    )
    return (
        winds.filter(all_finite(*WIND_COLUMNS)).select("key", *WIND_COLUMNS),
        max_rows,
    )


def _join_winds(df: DataFrame, winds: DataFrame, leads: Mapping[str, str]) -> DataFrame:
    """Join the observed wind at each lead.

    ``leads`` maps an output column prefix to an offset from the init time, in axis positions.
    """
    for prefix, lead in leads.items():
        lead_winds = winds.toDF(
            "reached", *(f"{prefix}_{name}" for name in WIND_COLUMNS)
        )
        df = df.withColumn("reached", F.expr(f"key + {lead}")).join(
            lead_winds, "reached"
        )
    return df.drop("reached")


def _block() -> Column:
    return F.col("key").bitwiseAND(-BLOCK_SIZE)


def _join_block_winds(
    df: DataFrame, blocks: DataFrame, leads: Mapping[str, str]
) -> DataFrame:
    """Join winds like :func:`_join_winds`, using a single join on ``block`` for all leads."""
    wind_cols = {
        f"{prefix}_{name}": value_at_offset(name, lead)
        for prefix, lead in leads.items()
        for name in WIND_COLUMNS
    }
    return (
        df.withColumn("block", _block())
        .join(blocks.withColumnRenamed("key", "block"), "block")
        .withColumn("start_slot", F.expr("int(key - block)"))
        .withColumns(wind_cols)
        .select("block", *df.columns, *wind_cols)
    )


def _error_columns(prefix: str = "") -> dict[str, Column]:
    du, dv = (
        F.col(f"{prefix}{name}") - F.col(f"observed_{name}") for name in WIND_COLUMNS
    )
    return {f"{prefix}du": du, f"{prefix}dv": dv}


def _target_lead(shape: WindowShape) -> dict[str, str]:
    return {"observed": f"step * {shape.stride}"}


def build_wind_pairs(
    forecasts: DataFrame,
    observations: DataFrame,
    axis: TimeAxis,
    shape: WindowShape = WindowShape(),
    with_persistence: bool = False,
) -> DataFrame:
    """Join each valid wind forecast to the reading it predicts, without imputing missing values.

    Each pair has the forecast's columns, its ``key`` and ``block``, ``observed_u10``,
    ``observed_v10`` and the errors ``du`` and ``dv``. ``with_persistence`` also requires an
    observed wind at the init time and adds the persistence baseline's errors, ``persist_du`` and
    ``persist_dv``.

    The forecasts are shuffled once. A small wind table is broadcast and joined after deduplication.
    A large one is joined first, in per-point blocks of init times, and deduplication reuses the
    join's partitioning. With the settings in :mod:`windrow.session`, Spark splits skewed blocks.
    """
    winds, max_rows = _get_observed_winds(forecasts, observations, axis)
    leads, errors = _target_lead(shape), _error_columns()
    if with_persistence:
        leads, errors = leads | {"persist": "0"}, errors | _error_columns("persist_")

    keyed_forecasts = _build_keyed_rows(
        forecasts, axis, shape, ["init_time", *WIND_COLUMNS]
    )
    if is_broadcastable(max_rows):
        latest_forecasts = keep_latest(
            keyed_forecasts, _DEDUP_KEY, "forecast_id"
        ).withColumn("block", _block())
        pairs = _join_winds(latest_forecasts, F.broadcast(winds), leads)
    else:
        blocks = materialize_as_parquet(
            build_unbounded_blocks(winds, WIND_COLUMNS, shape.steps * shape.stride)
        )
        pairs = keep_latest(
            _join_block_winds(keyed_forecasts, blocks, leads),
            ["block", *_DEDUP_KEY],
            "forecast_id",
        )
        pairs = pairs.dropna(
            subset=[f"{prefix}_{name}" for prefix in leads for name in WIND_COLUMNS]
        )
    return pairs.filter(all_finite(*WIND_COLUMNS)).withColumns(
        errors | coordinates_from_key()
    )


def build_comparison_pairs(
    forecasts: DataFrame,
    observations: DataFrame,
    axis: TimeAxis,
    models: ComparisonModels,
    shape: WindowShape = WindowShape(),
) -> DataFrame:
    """Like :func:`build_wind_pairs`, with both models' :func:`comparison_errors` in one row."""
    winds = broadcast_if_small(*_get_observed_winds(forecasts, observations, axis))
    pivoted = pivot_models(forecasts, axis, shape, WIND_COLUMNS, models)
    errors = comparison_errors([F.col(f"observed_{name}") for name in WIND_COLUMNS])
    return _join_winds(pivoted, winds, _target_lead(shape)).withColumns(errors)


def _with_last_id(df: DataFrame) -> DataFrame:
    """Add ``last_id``, the highest ``forecast_id`` in each group of duplicate forecasts.

    Each rollout (one model, init time and point) is first aggregated to a row count and a bitmask
    of its steps. Only rollouts with more rows than set bits can contain duplicates, so only their
    rows are grouped by step.
    """
    rollout_key = ["key", "init_time", "model_name"]
    forecast_key = [*rollout_key, "step"]
    may_have_duplicates = F.expr(
        "count(*) > bit_count(bit_or(shiftleft(1L, step))) AS crowded"
    )
    candidate_keys = materialize_lookup(
        df.groupBy(rollout_key)
        .agg(may_have_duplicates)
        .filter("crowded")
        .select(rollout_key)
    )
    candidate_rows = materialize_as_parquet(
        df.join(candidate_keys, rollout_key, "left_semi")
    )
    candidates_with_last_id = candidate_rows.join(
        candidate_rows.groupBy(forecast_key).agg(F.max("forecast_id").alias("last_id")),
        forecast_key,
        "left",
    )
    unique_rows = df.join(candidate_keys, rollout_key, "left_anti")
    return unique_rows.unionByName(candidates_with_last_id, allowMissingColumns=True)


def with_status(
    forecasts: DataFrame,
    observations: DataFrame,
    shape: WindowShape = WindowShape(),
    outline: ObservationProfile | None = None,
) -> DataFrame:
    """Snap forecasts to the grid and add a ``status``: ``accepted`` or the first rejection reason.

    The keys of rollouts with duplicates are usually few enough to broadcast, which avoids shuffling
    the remaining rows. If the ``outline`` profile is provided, the observations are not scanned.
    """
    keyed_forecasts = _with_last_id(forecasts.withColumn("key", point_key()))
    time_source, point_source = (
        (outline.axis.numbered, outline.points) if outline else (observations,) * 2
    )
    times = time_source.selectExpr(
        "valid_time AS init_time", "true AS known_start"
    ).distinct()
    points = point_keys(point_source).withColumn("known_point", F.lit(True))
    status = (
        F.when(F.col("forecast_id") < F.col("last_id"), "superseded")
        .when(~step_in_range(shape), "bad_step")
        .when(F.isnull("known_start"), "unknown_start")
        .when(F.isnull("known_point"), "off_grid")
        .when(~all_finite(*MODELLED_COLUMNS), "bad_value")
        .otherwise("accepted")
    )
    joined = keyed_forecasts.join(materialize_lookup(times), "init_time", "left").join(
        materialize_lookup(points), "key", "left"
    )
    return snap_points(joined.select(*forecasts.columns, status.alias("status")))
