"""Jobs that verify forecasts against the observations.

They score a store's accepted forecasts, falling back to the ``forecasts`` table. Jobs that take a
``rollout_dir`` can instead score a forecasting job's output in that directory.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windrow.functions.naming import RESULT_FILE
from windrow.operators import bootstrap, diagnostics
from windrow.operators.evaluation import Evaluation, step_summary
from windrow.operators.forecasts import build_comparison_pairs, build_wind_pairs
from windrow.operators.readings import (
    ObservationProfile,
    profile_observations,
    point_keys,
)
from windrow.operators.station_check import station_errors
from windrow.operators.time_axis import TimeAxis
from windrow.plans.datasets import read_observations_with_axis
from windrow.plans.handover import read_statics
from windrow.settings import ComparisonModels, SplitFractions, WindowShape
from windrow.sources import stations
from windrow.sources.catalog import read_whole_file_table
from windrow.sources.inputs import count_forecasts, read_forecasts, read_observations
from windrow.sources.tables import read_snapshot
from windrow.sources.text_files import write_csv, write_report
from windrow.workspace import (
    build_with_sized_partitions,
    generate_scratch_path,
    tasks_for,
)


def _inputs(
    spark: SparkSession,
    data_dir: str,
    rollout_dir: str | None,
    shares: SplitFractions = SplitFractions(),
    outline: ObservationProfile | None = None,
) -> tuple[DataFrame, DataFrame, TimeAxis]:
    """Load the forecasts, observations and time axis."""
    if rollout_dir:
        forecasts = read_snapshot(spark, f"{rollout_dir}/forecasts")
    else:
        forecasts = read_forecasts(spark, data_dir)
    if outline:
        return forecasts, outline.observations, outline.axis
    return forecasts, *read_observations_with_axis(spark, data_dir, shares)


def _build_pair_report(
    inputs: tuple[DataFrame, DataFrame, TimeAxis],
    shape: WindowShape,
    report_fn: Callable[[DataFrame], DataFrame],
    with_persistence: bool = False,
) -> DataFrame:
    """Apply ``report_fn`` to forecast-observation wind pairs, keeping partition sizes bounded."""
    return build_with_sized_partitions(
        lambda: report_fn(build_wind_pairs(*inputs, shape, with_persistence)),
        *inputs[:2],
    )


def write_detail(evaluation: Evaluation, out_dir: str, name: str) -> DataFrame:
    """Write the batch scores to the results CSV for ``name`` and return them as read back."""
    batch_scores = evaluation.batch_scores()
    return write_csv(
        batch_scores, out_dir, RESULT_FILE % name, order=["batch_idx", "step"]
    )


def write_summary(batch_scores: DataFrame, out_dir: str, name: str) -> DataFrame:
    """Aggregate the batch scores by step, write the summary as a report and return it."""
    summary = step_summary(batch_scores)
    title = f"Test scores of {name} by forecast step (errors in m/s, skill in percent)"
    write_report(summary, out_dir, "results/metrics.txt", title, order=["step"])
    return summary


def evaluation_batch_detail(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rollout_dir: str | None = None,
    models: ComparisonModels = ComparisonModels(),
    shape: WindowShape = WindowShape(),
    shares: SplitFractions = SplitFractions(),
    outline: ObservationProfile | None = None,
) -> DataFrame:
    """Compute wind errors for both models and persistence per test batch and step.

    Writes them to ``results/test_results_<tuned model>.csv`` and returns them as read back. Pass
    ``outline`` to reuse a precomputed observation profile; it must be split by the same ``shares``.
    """
    out_dir = out_dir or generate_scratch_path(spark, "evaluation")
    forecasts, observations, axis = inputs = _inputs(
        spark, data_dir, rollout_dir, shares, outline
    )
    outline = outline or profile_observations(observations, axis)
    forecast_count = (
        forecasts.count() if rollout_dir else count_forecasts(spark, data_dir)
    )
    evaluation = Evaluation(
        *inputs, shape, models=models, points=point_keys(outline.points)
    )
    with tasks_for(
        forecasts, observations, rows=max(forecast_count, outline.row_count)
    ):
        return write_detail(evaluation, out_dir, models.tuned)


def evaluate_forecasts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rollout_dir: str | None = None,
    models: ComparisonModels = ComparisonModels(),
    shape: WindowShape = WindowShape(),
    shares: SplitFractions = SplitFractions(),
    outline: ObservationProfile | None = None,
) -> DataFrame:
    """Compare the tuned model's test wind error per step with the base model and persistence.

    Writes the detailed CSV file and, alongside it, the summary as ``results/metrics.txt``. For
    ``outline``, see :func:`evaluation_batch_detail`.
    """
    out_dir = out_dir or generate_scratch_path(spark, "evaluation")
    batch_scores = evaluation_batch_detail(
        spark, data_dir, out_dir, rollout_dir, models, shape, shares, outline
    )
    return write_summary(batch_scores, out_dir, models.tuned)


def skill_against_all_baselines(
    spark: SparkSession,
    data_dir: str,
    rollout_dir: str | None = None,
    models: ComparisonModels = ComparisonModels(),
    shape: WindowShape = WindowShape(),
    shares: SplitFractions = SplitFractions(),
) -> DataFrame:
    """Compute tuned-model skill per step against persistence, climatology and the base model."""
    inputs = _inputs(spark, data_dir, rollout_dir, shares)
    return Evaluation(*inputs, shape, models=models).skill_by_baseline()


def composite_loss_by_batch(
    spark: SparkSession,
    data_dir: str,
    rollout_dir: str | None = None,
    shape: WindowShape = WindowShape(),
    shares: SplitFractions = SplitFractions(),
) -> DataFrame:
    """Compute the training loss over wind, temperature and pressure per model and test batch."""
    inputs = _inputs(spark, data_dir, rollout_dir, shares)
    return build_with_sized_partitions(
        Evaluation(*inputs, shape).batch_losses, *inputs[:2]
    )


def forecast_coverage_audit(
    spark: SparkSession,
    data_dir: str,
    rollout_dir: str | None = None,
    models: ComparisonModels = ComparisonModels(),
    shape: WindowShape = WindowShape(),
    shares: SplitFractions = SplitFractions(),
) -> DataFrame:
    """Find test windows and steps with missing or incomplete forecasts, as a pre-scoring check."""
    inputs = _inputs(spark, data_dir, rollout_dir, shares)
    return Evaluation(*inputs, shape, models=models).coverage_gaps()


def validation_comparison_map(
    spark: SparkSession,
    data_dir: str,
    shape: WindowShape = WindowShape(),
    shares: SplitFractions = SplitFractions(),
    rollout_dir: str | None = None,
) -> DataFrame:
    """Return forecast and observed eastward wind maps for each training snapshot.

    Only the first validation window is included.
    """
    inputs = _inputs(spark, data_dir, rollout_dir, shares)
    return Evaluation(*inputs, shape, split="val").first_step_maps()


def forecast_error_map(
    spark: SparkSession,
    data_dir: str,
    rollout_dir: str | None = None,
    shape: WindowShape = WindowShape(),
) -> DataFrame:
    """Compute wind error and bias per model, grid point and step."""
    return _build_pair_report(
        _inputs(spark, data_dir, rollout_dir), shape, diagnostics.errors_by_point
    )


def error_by_hour_of_day(
    spark: SparkSession,
    data_dir: str,
    rollout_dir: str | None = None,
    shape: WindowShape = WindowShape(),
) -> DataFrame:
    """Compute each model's wind error by the UTC hour of the forecast's valid time."""
    *_, axis = inputs = _inputs(spark, data_dir, rollout_dir)
    return _build_pair_report(
        inputs,
        shape,
        lambda pairs: diagnostics.compute_errors_by_hour(pairs, axis, shape),
    )


def approx_error_quantiles(
    spark: SparkSession,
    data_dir: str,
    rollout_dir: str | None = None,
    percents: Sequence[int] = (25, 50, 75, 99),
    shape: WindowShape = WindowShape(),
) -> DataFrame:
    """Compute approximate percentiles of pointwise wind error per model and step."""
    inputs = _inputs(spark, data_dir, rollout_dir)
    return _build_pair_report(
        inputs,
        shape,
        lambda pairs: diagnostics.compute_error_quantiles(pairs, percents),
    )


def skill_by_terrain(
    spark: SparkSession,
    data_dir: str,
    rollout_dir: str | None = None,
    shape: WindowShape = WindowShape(),
) -> DataFrame:
    """Compute each model's skill against persistence over sea, lowland and highland."""
    inputs = _inputs(spark, data_dir, rollout_dir)
    report_fn = partial(
        diagnostics.terrain_skill, statics=read_statics(spark, data_dir)
    )
    return _build_pair_report(inputs, shape, report_fn, with_persistence=True)


def worst_forecast_windows(
    spark: SparkSession,
    data_dir: str,
    rollout_dir: str | None = None,
    places: int = 10,
    shape: WindowShape = WindowShape(),
) -> DataFrame:
    """Find each model's worst forecast init times and the point with the largest error in each."""
    inputs = _inputs(spark, data_dir, rollout_dir)
    return _build_pair_report(
        inputs, shape, lambda pairs: diagnostics.find_worst_init_times(pairs, places)
    )


def model_leaderboard(
    spark: SparkSession,
    data_dir: str,
    rollout_dir: str | None = None,
    shape: WindowShape = WindowShape(),
) -> DataFrame:
    """Rank all models and training snapshots that forecast the same init time and step."""
    *_, axis = inputs = _inputs(spark, data_dir, rollout_dir)
    return _build_pair_report(
        inputs, shape, lambda pairs: diagnostics.build_leaderboard(pairs, axis)
    )


def useful_horizon_by_point(
    spark: SparkSession,
    data_dir: str,
    rollout_dir: str | None = None,
    model_name: str = ComparisonModels.tuned,
    shape: WindowShape = WindowShape(),
) -> DataFrame:
    """Find the steps at which a model outperforms persistence for each grid point."""
    forecasts, observations, axis = _inputs(spark, data_dir, rollout_dir)
    inputs = forecasts.filter(F.col("model_name") == model_name), observations, axis
    return _build_pair_report(
        inputs, shape, diagnostics.useful_horizons, with_persistence=True
    )


def rmse_gain_bootstrap(
    spark: SparkSession,
    data_dir: str,
    rollout_dir: str | None = None,
    models: ComparisonModels = ComparisonModels(),
    confidence: float = 0.95,
    resamples: int = 2000,
    seed: int = 0,
    shape: WindowShape = WindowShape(),
) -> DataFrame:
    """Bootstrap a confidence interval for the RMSE reduction from fine-tuning at each step."""
    forecasts, observations, axis = _inputs(spark, data_dir, rollout_dir)
    pairs = build_comparison_pairs(forecasts, observations, axis, models, shape)
    gains = diagnostics.compute_rmse_gains(pairs, axis)
    return bootstrap.bootstrap_gain_intervals(gains, confidence, resamples, seed)


def station_grid_comparison(
    spark: SparkSession, data_dir: str, min_readings: int = 18
) -> DataFrame:
    """Compute the daily wind bias and error of the nearest grid point against each station."""
    decoded_payloads = stations.decode_payloads(
        read_whole_file_table(spark, data_dir, "station_payloads")
    )
    observations = read_observations(spark, data_dir)
    return station_errors(
        stations.daily_reports(decoded_payloads), observations, min_readings
    )
