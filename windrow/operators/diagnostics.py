"""Forecast error diagnostics by location, time and model.

``pairs`` is the output of :func:`windrow.operators.forecasts.build_wind_pairs`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windrow.functions.keys import (
    series_start_key,
    coordinates_from_key,
    position_from_key,
    point_key,
)
from windrow.functions.scores import (
    absolute_error,
    approx_quantiles,
    pooled_scores,
    skill,
    squared_error,
    wind_rmse,
    wind_scores,
)
from windrow.functions.weather import terrain_class
from windrow.operators.time_axis import TimeAxis
from windrow.settings import POINT_COLUMNS, WindowShape

# Rankings ignore differences beyond nine decimals, which depend on the order of summation.
_RANKING_SCALE = 1e9


def _round_for_ranking(value: Column) -> Column:
    return F.rint(value * _RANKING_SCALE) / _RANKING_SCALE + 0.0


def _compare_with_persistence(pairs: DataFrame, *group_cols: str) -> DataFrame:
    errors = pairs.groupBy(*group_cols).agg(
        F.count("*").alias("pairs"),
        wind_rmse().alias("rmse_model"),
        wind_rmse("persist_").alias("rmse_persist"),
    )
    return errors.withColumn("skill", skill("rmse_model", "rmse_persist"))


def compute_skill_by_step(pairs: DataFrame) -> DataFrame:
    """Compare each model's pooled RMSE per step with persistence on the same pairs."""
    return _compare_with_persistence(pairs, "model_name", "step")


def terrain_skill(pairs: DataFrame, statics: DataFrame) -> DataFrame:
    """Compute the metrics of :func:`compute_skill_by_step` for each terrain class."""
    terrain = statics.select(
        point_key().alias("point"), terrain_class().alias("terrain")
    )
    pairs_with_terrain = pairs.join(
        terrain, series_start_key() == F.col("point"), "left"
    )
    pairs_with_terrain = pairs_with_terrain.fillna({"terrain": "unknown"})
    return _compare_with_persistence(
        pairs_with_terrain, "model_name", "terrain", "step"
    )


def errors_by_point(pairs: DataFrame) -> DataFrame:
    """Compute wind scores and the u and v bias per model, step and grid point."""
    return (
        pairs.groupBy("model_name", "step", series_start_key().alias("key"))
        .agg(*wind_scores(), F.avg("du").alias("bias_u"), F.avg("dv").alias("bias_v"))
        .withColumns(coordinates_from_key())
        .select(
            "model_name",
            "step",
            *POINT_COLUMNS,
            "pairs",
            "rmse",
            "mae",
            "bias_u",
            "bias_v"
        )
    )


def compute_errors_by_hour(
    pairs: DataFrame, axis: TimeAxis, shape: WindowShape
) -> DataFrame:
    """Compute wind scores per model, step and hour of day of the valid time."""
    by_init_time = pairs.groupBy(
        "model_name", "step", position_from_key().alias("init_pos")
    )
    target_pos = F.col("init_pos") + F.col("step") * shape.stride
    return (
        axis.with_time(by_init_time.agg(*wind_scores()), "valid_time", target_pos)
        .groupBy("model_name", "step", F.hour("valid_time").alias("hour_of_day"))
        .agg(*pooled_scores())
    )


def compute_error_quantiles(pairs: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """Compute approximate percentiles of the absolute wind error per model and step."""
    return (
        pairs.withColumn("error", absolute_error())
        .groupBy("model_name", "step")
        .agg(F.count("*").alias("pairs"), *approx_quantiles("error", percentiles))
    )


def find_worst_init_times(pairs: DataFrame, top_n: int) -> DataFrame:
    """Return each model's highest-RMSE initialization times, each with its worst step and point."""
    sort_key = (-_round_for_ranking(squared_error())).alias("order")
    worst_pair = F.min(F.struct(sort_key, F.col("step").alias("worst_step"), "key"))
    rank_window = Window.partitionBy("model_name").orderBy(
        _round_for_ranking(F.col("rmse")).desc(), "init_time"
    )
    return (
        pairs.groupBy("init_time", "model_name")
        .agg(
            F.count("*").alias("pairs"),
            wind_rmse().alias("rmse"),
            worst_pair.alias("worst"),
        )
        .select("*", "worst.*", F.row_number().over(rank_window).alias("place"))
        .filter(F.col("place") <= top_n)
        .withColumns(coordinates_from_key())
        .select(
            "model_name",
            "place",
            "init_time",
            "pairs",
            "rmse",
            "worst_step",
            *POINT_COLUMNS
        )
    )


def build_leaderboard(pairs: DataFrame, axis: TimeAxis) -> DataFrame:
    """Rank models by RMSE per initialization time and step, and report their point coverage."""
    # Count each point once, under its first model. This needs no shuffle for pairs joined by block.
    point_window = Window.partitionBy("key", "step", "block").orderBy("model_name")
    scores = (
        pairs.withColumn("is_first", F.row_number().over(point_window) == 1)
        .groupBy(position_from_key().alias("init_pos"), "step", "model_name")
        .agg(*wind_scores(), F.count_if("is_first").alias("points"))
    )
    init_step_window = Window.partitionBy("init_pos", "step")
    rank_window = init_step_window.orderBy(
        _round_for_ranking(F.col("rmse")), "model_name"
    )
    return axis.with_time(scores, "init_time", F.col("init_pos")).select(
        "init_time",
        "step",
        "model_name",
        "pairs",
        "rmse",
        (F.col("pairs") / F.sum("points").over(init_step_window)).alias("coverage"),
        F.row_number().over(rank_window).alias("place"),
    )


def useful_horizons(pairs: DataFrame) -> DataFrame:
    """Summarize, per point, the steps at which the single model in ``pairs`` beats persistence."""
    step = F.col("step")
    winning_step = F.when(F.col("gain") > 0, step)
    aggregates = {
        "scored_steps": F.count("*").cast("int"),
        "winning_steps": F.count(winning_step).cast("int"),
        "first_win": F.min(winning_step),
        "last_win": F.max(winning_step),
        "best_step": F.max_by(step, F.struct("gain", -step)),
        "best_gain": F.max("gain"),
    }
    return (
        pairs.groupBy(series_start_key().alias("key"), step)
        .agg(_round_for_ranking(wind_rmse("persist_") - wind_rmse()).alias("gain"))
        .groupBy("key")
        .agg(*(value.alias(name) for name, value in aggregates.items()))
        .withColumns(coordinates_from_key())
        .select(*POINT_COLUMNS, *aggregates)
    )


def compute_rmse_gains(comparison_pairs: DataFrame, axis: TimeAxis) -> DataFrame:
    """Compute base minus tuned RMSE per initialization time and step, on pairs both models cover."""
    gains = (
        comparison_pairs.filter(F.isnotnull("tuned_du") & F.isnotnull("base_du"))
        .groupBy(position_from_key().alias("init_pos"), "step")
        .agg((wind_rmse("base_") - wind_rmse("tuned_")).alias("gain"))
    )
    return axis.with_time(gains, "init_time", F.col("init_pos")).select(
        "init_time", "step", "gain"
    )


def build_point_report(
    processed_readings: DataFrame, pairs: DataFrame, axis: TimeAxis, shape: WindowShape
) -> DataFrame:
    """Summarize processed readings and the errors of pairs targeting them, per split and point."""
    group_cols = ["split", *POINT_COLUMNS]
    reading_stats = (
        axis.place(processed_readings)
        .groupBy(*group_cols, "location_id")
        .agg(
            F.count("*").alias("readings"),
            F.avg("elevacion_m").alias("mean_elevacion_m"),
            F.avg("u10").alias("mean_u10"),
        )
    )
    targets = pairs.withColumn(
        "t_pos", position_from_key() + F.col("step") * shape.stride
    )
    errors = (
        targets.withColumns(axis.in_split()).groupBy(group_cols).agg(*wind_scores()[:2])
    )
    return reading_stats.join(errors, group_cols, "left").fillna({"pairs": 0})
