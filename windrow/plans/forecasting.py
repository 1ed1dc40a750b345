"""Jobs for baseline forecasts and autoregressive rollouts of single-step models."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from windrow.operators import baselines, rollout
from windrow.operators.rollout import AffineStep, GridStepModel, NeighbourBlend
from windrow.operators.time_axis import build_time_axis, split_time_axis
from windrow.plans.datasets import read_observations_with_axis
from windrow.plans.store import merge_records, merged_readings
from windrow.settings import SplitFractions, WindowShape
from windrow.sources.inputs import read_observations
from windrow.sources.tables import publish_snapshot, publish_if_absent
from windrow.workspace import generate_scratch_path


def persistence_rmse_by_step(
    spark: SparkSession,
    data_dir: str,
    shape: WindowShape = WindowShape(),
    shares: SplitFractions = SplitFractions(),
) -> DataFrame:
    """Compute wind RMSE per split and step for the persistence (no-change) baseline."""
    scores = baselines.score_persistence(
        *read_observations_with_axis(spark, data_dir, shares), shape
    )
    return baselines.average_batch_scores(scores, "split", "step").drop("pairs")


def persistence_by_clock(
    spark: SparkSession, data_dir: str, max_lead_hours: int = 12
) -> DataFrame:
    """Compute persistence error by actual lead time over the full history, skipping missing data."""
    observations = read_observations(spark, data_dir)
    return baselines.score_persistence_by_lead_time(observations, max_lead_hours)


def climatology_rmse_by_step(
    spark: SparkSession,
    data_dir: str,
    shape: WindowShape = WindowShape(),
    shares: SplitFractions = SplitFractions(),
) -> DataFrame:
    """Compute wind RMSE per split and step, using each point's training mean as the forecast."""
    scores = baselines.score_climatology(
        *read_observations_with_axis(spark, data_dir, shares), shape
    )
    return baselines.average_batch_scores(scores, "split", "step").drop(
        "batches", "pairs"
    )


def _publish_forecasts(
    predictions: DataFrame, model_name: str, out_dir: str | None
) -> DataFrame:
    out_dir = out_dir or generate_scratch_path(predictions.sparkSession, "rollout")
    forecasts = rollout.as_forecast_rows(predictions, model_name)
    return publish_snapshot(forecasts, f"{out_dir}/forecasts").select(
        *rollout.PREDICTION_COLUMNS
    )


def affine_rollout(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model: AffineStep | Mapping[str, AffineStep] = AffineStep(),
    model_name: str = "affine",
    shape: WindowShape = WindowShape(),
    shares: SplitFractions = SplitFractions(),
) -> DataFrame:
    """Roll out a two-state affine model from every test window and write ``forecasts``."""
    initial_states = rollout.build_initial_states(
        *read_observations_with_axis(spark, data_dir, shares), shape
    )
    predictions = rollout.roll_out_affine(initial_states, model, shape.steps)
    return _publish_forecasts(predictions, model_name, out_dir)


def spatial_rollout(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model: GridStepModel = NeighbourBlend(),
    model_name: str = "spatial",
    shape: WindowShape = WindowShape(),
    shares: SplitFractions = SplitFractions(),
) -> DataFrame:
    """Roll out a full-grid model from every test window and write ``forecasts``.

    ``model`` is any function of two grids; see :data:`windrow.operators.rollout.GridStepModel`.
    """
    initial_states = rollout.build_initial_states(
        *read_observations_with_axis(spark, data_dir, shares), shape
    )
    predictions = rollout.roll_out_grids(initial_states, model, shape.steps)
    return _publish_forecasts(predictions, model_name, out_dir)


def refresh_store_to_baseline(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    refresh_id: str = "first",
    shape: WindowShape = WindowShape(),
    shares: SplitFractions = SplitFractions(),
) -> DataFrame:
    """Merge new records, recompute the splits and rescore the persistence baseline.

    Each stage writes its output under ``refreshes/<refresh_id>`` and is skipped if it already exists.
    Reuse a ``refresh_id`` to resume that refresh, or pass a new one to refresh the same store again.
    """
    out_dir = out_dir or generate_scratch_path(spark, "refresh")
    refresh_dir = f"{out_dir}/refreshes/{refresh_id}"

    def run_merge() -> DataFrame:
        return merge_records(spark, data_dir, out_dir).groupBy("outcome").count()

    def build_time_split() -> DataFrame:
        return build_time_axis(merged_readings(spark, out_dir), shares).times

    def score_baseline() -> DataFrame:
        axis = split_time_axis(indexed_times, indexed_times.count(), shares)
        scores = baselines.score_observed_persistence(
            merged_readings(spark, out_dir), axis, shape
        )
        return baselines.average_batch_scores(scores, "step").select(
            "step", "pairs", "rmse"
        )

    publish_if_absent(spark, f"{refresh_dir}/merge_outcomes", run_merge)
    indexed_times = publish_if_absent(
        spark, f"{refresh_dir}/time_split", build_time_split
    )
    return publish_if_absent(spark, f"{refresh_dir}/step_summary", score_baseline)
