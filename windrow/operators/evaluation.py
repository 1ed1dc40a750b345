"""Score a split's windows as a training loop would: per batch, with missing values zero-filled."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windrow.functions.coordinates import wrap_longitude
from windrow.functions.keys import (
    series_start_key,
    coordinates_from_key,
    position_from_key,
    point_key,
)
from windrow.functions.scores import (
    all_finite,
    finite_or_null,
    skill,
    wind_mae,
    wind_rmse,
)
from windrow.functions.times import timestamp_literal
from windrow.operators.baselines import score_block_persistence, score_climatology
from windrow.operators.dedup import keep_latest
from windrow.operators.forecasts import (
    comparison_errors,
    get_latest_keyed_forecasts,
    pivot_models,
)
from windrow.operators.numbering import expand_over_positions, number_rows
from windrow.operators.readings import point_keys
from windrow.operators.series import join_windows, materialize_blocks
from windrow.operators.time_axis import TimeAxis, window_batch_index
from windrow.operators.windows import build_dense_blocks, explode_steps, target
from windrow.settings import (
    MODELLED_COLUMNS,
    POINT_COLUMNS,
    PRESSURE_LOSS_UNIT,
    SECONDARY_LOSS_WEIGHT,
    WIND_COLUMNS,
    ComparisonModels,
    WindowShape,
)
from windrow.workspace import broadcast_if_small, counted

SCORE_COLUMNS = ("rmse_tuned", "rmse_base", "rmse_persist", "mae_tuned")

_BATCH_STEP_KEY = ["batch_idx", "step"]


def step_summary(batch_scores: DataFrame, *group_cols: str) -> DataFrame:
    """Average scores by ``group_cols`` and step, then compute tuned-model skill from the means."""
    means = batch_scores.groupBy(*group_cols, "step").agg(
        *(F.avg(name).alias(name) for name in SCORE_COLUMNS)
    )
    return means.withColumns(
        {
            "skill_vs_persist": skill("rmse_tuned", "rmse_persist"),
            "skill_vs_base": skill("rmse_tuned", "rmse_base"),
        }
    )


@dataclass(frozen=True)
class Evaluation:
    """Evaluation of forecasts against observations over the windows of one split.

    ``points`` optionally provides the precomputed ``key`` of each observed point.
    """

    forecasts: DataFrame
    observations: DataFrame
    axis: TimeAxis
    shape: WindowShape = WindowShape()
    split: str = "test"
    models: ComparisonModels = ComparisonModels()
    points: DataFrame | None = None

    def _issued(self) -> DataFrame:
        return self.axis.during(self.forecasts, [self.split], "init_time")

    def _with_truth(
        self, forecasts: DataFrame, value_cols: Sequence[str]
    ) -> tuple[DataFrame, DataFrame]:
        """Return keyed forecasts joined to their observation windows, and all window blocks.

        The blocks are dense, so the same join also filters out points that were never observed.
        """
        shape = self.shape
        split = self.axis.splits[self.split]
        ground_truth = build_dense_blocks(
            self.observations, self.axis, shape, value_cols, [self.split], self.points
        )
        blocks, lookup = materialize_blocks(ground_truth)
        windows = join_windows(forecasts, lookup, split.start, shape.history)
        return (
            windows.withColumn(
                "batch_idx", window_batch_index(F.col("window_idx"), shape)
            ),
            blocks,
        )

    def batch_scores(self) -> DataFrame:
        """Count windows and score both models and persistence for each batch and step."""
        forecasts = pivot_models(
            self._issued(), self.axis, self.shape, WIND_COLUMNS, self.models
        )
        windows, blocks = self._with_truth(forecasts, WIND_COLUMNS)
        model_scores = (
            windows.withColumns(
                comparison_errors([target(name, self.shape) for name in WIND_COLUMNS])
            )
            .groupBy(_BATCH_STEP_KEY)
            .agg(
                wind_rmse("tuned_").alias("rmse_tuned"),
                wind_rmse("base_").alias("rmse_base"),
                wind_mae("tuned_").alias("mae_tuned"),
            )
        )
        batch_size = self.shape.batch_size
        remaining = (
            self.axis.splits[self.split].windows(self.shape.span)
            - F.col("batch_idx") * batch_size
        )
        return (
            score_block_persistence(blocks, self.shape)
            .withColumnRenamed("rmse", "rmse_persist")
            .join(model_scores, _BATCH_STEP_KEY, "left")
            .select(
                *_BATCH_STEP_KEY,
                F.least(remaining, F.lit(batch_size)).cast("int").alias("windows"),
                *SCORE_COLUMNS,
            )
        )

    def skill_by_baseline(self) -> DataFrame:
        """Compute tuned-model skill per step versus persistence, climatology and the base model."""
        climatology = score_climatology(
            self.observations, self.axis, self.shape, [self.split]
        )
        climatology = climatology.groupBy("step").agg(
            F.avg("rmse").alias("climatology")
        )
        baselines = ["persistence", "climatology", "base"]
        return (
            step_summary(self.batch_scores())
            .withColumnsRenamed({"rmse_persist": "persistence", "rmse_base": "base"})
            .join(climatology, "step")
            .unpivot(["step", "rmse_tuned"], baselines, "baseline", "rmse_baseline")
            .select("step", "baseline", "rmse_tuned", "rmse_baseline")
            .withColumn("skill", skill("rmse_tuned", "rmse_baseline"))
        )

    def batch_losses(self) -> DataFrame:
        """Compute the training loss per model and batch as the sum of the step losses."""

        def squared(error: Column) -> Column:
            return error * error

        forecasts = get_latest_keyed_forecasts(
            self._issued(), self.axis, self.shape, MODELLED_COLUMNS
        )
        windows, _ = self._with_truth(
            forecasts.filter(all_finite(*MODELLED_COLUMNS)), MODELLED_COLUMNS
        )
        t2m, u10, v10, msl = map(F.col, MODELLED_COLUMNS)
        return (
            windows.withColumns(
                {
                    name: F.col(name) - target(name, self.shape)
                    for name in MODELLED_COLUMNS
                }
            )
            .groupBy("model_name", *_BATCH_STEP_KEY)
            .agg(
                F.avg(squared(u10) + squared(v10)).alias("wind"),
                F.avg(squared(t2m) + squared(msl / PRESSURE_LOSS_UNIT)).alias("other"),
            )
            .groupBy("model_name", "batch_idx")
            .agg(
                F.count("*").cast("int").alias("step_count"),
                F.sum("wind").alias("wind_loss"),
                F.sum("other").alias("other_loss"),
            )
            .withColumn(
                "loss", F.col("wind_loss") + SECONDARY_LOSS_WEIGHT * F.col("other_loss")
            )
        )

    def coverage_gaps(self) -> DataFrame:
        """Return the windows and steps where either model has missing points or invalid values."""
        points, num_points = counted(point_keys(self.observations).toDF("point"))
        roles = {name: role for role, name in asdict(self.models).items()}

        def build_gap_counts(model_name: str, role: str) -> Column:
            return F.struct(
                F.lit(model_name).alias("model_name"),
                (num_points - F.zeroifnull(f"{role}_points")).alias("absent_points"),
                F.zeroifnull(f"{role}_bad").alias("bad_points"),
            )

        flagged = self._issued().withColumn("is_bad", ~all_finite(*MODELLED_COLUMNS))
        point_counts = (
            pivot_models(flagged, self.axis, self.shape, ["is_bad"], self.models)
            .join(
                broadcast_if_small(points, num_points),
                series_start_key() == F.col("point"),
            )
            .groupBy(position_from_key().alias("init_pos"), "step")
            .agg(
                *(
                    F.count(f"{role}_is_bad").alias(f"{role}_points")
                    for role in roles.values()
                ),
                *(
                    F.count_if(f"{role}_is_bad").alias(f"{role}_bad")
                    for role in roles.values()
                ),
            )
        )
        point_counts = self.axis.with_time(point_counts, "init_time", F.col("init_pos"))
        expected_points = F.lit(num_points).cast("long").alias("expected_points")
        return (
            explode_steps(self.axis.windows(self.shape, [self.split]), self.shape)
            .join(point_counts, ["init_time", "step"], "left")
            .select(
                "init_time",
                "step",
                F.inline(F.array(*map(build_gap_counts, roles, roles.values()))),
            )
            .filter((F.col("absent_points") > 0) | (F.col("bad_points") > 0))
            .select(
                "model_name",
                "init_time",
                "step",
                expected_points,
                "absent_points",
                "bad_points",
            )
        )

    def first_step_maps(self) -> DataFrame:
        """Return predicted and observed eastward wind per model for step 1 of the first window."""
        split = self.axis.splits[self.split]
        init_pos = split.start + self.shape.history
        target_pos = init_pos + self.shape.stride
        time_by_pos = self.axis.times_at(
            [init_pos, target_pos] if target_pos < split.stop else []
        )
        forecasts = self.forecasts.filter(
            (F.col("init_time") == timestamp_literal(time_by_pos.get(init_pos)))
            & (F.col("step") == 1)
        ).select(point_key().alias("key"), "model_name", "forecast_id", "u10")
        target_obs_id = F.when(
            F.col("valid_time") == timestamp_literal(time_by_pos.get(target_pos)),
            F.col("obs_id"),
        )
        targets = self.observations.groupBy(point_key().alias("key")).agg(
            F.zeroifnull(F.max_by("u10", target_obs_id)).alias("target_u10")
        )
        model_names = forecasts.select("model_name").distinct()
        models, num_models = counted(
            number_rows(model_names, "model_no", ["model_name"])
        )
        join_keys = ["key", "model_name"]
        return (
            expand_over_positions(targets, "model_no", num_models)
            .join(broadcast_if_small(models, num_models), "model_no")
            .join(keep_latest(forecasts, join_keys, "forecast_id"), join_keys, "left")
            .withColumns(coordinates_from_key())
            .select(
                "model_name",
                *POINT_COLUMNS,
                wrap_longitude().alias("lon360"),
                "target_u10",
                finite_or_null(F.col("u10")).alias("predicted_u10"),
            )
        )
