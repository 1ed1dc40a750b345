"""The end-to-end data pipeline for a single store."""

from pyspark.sql import DataFrame, SparkSession

from windrow.operators.diagnostics import build_point_report
from windrow.operators.forecasts import build_wind_pairs
from windrow.operators.readings import profile_observations
from windrow.plans import datasets, loading, processing, scoring, store
from windrow.plans.handover import ObservationStore
from windrow.settings import ComparisonModels, SplitFractions, WindowShape
from windrow.sources.inputs import count_forecasts, read_forecasts
from windrow.workspace import (
    build_with_sized_partitions,
    generate_scratch_path,
    tasks_for,
)


def deliveries_to_scores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    models: ComparisonModels = ComparisonModels(),
    shape: WindowShape = WindowShape(),
    shares: SplitFractions = SplitFractions(),
) -> DataFrame:
    """Run the pipeline from file ingestion to model samples and the test report, in ``out_dir``.

    Each job reads upstream outputs and is idempotent, so rerun the pipeline to resume after an
    interruption or to process new files. Returns a summary of the processed readings and the tuned
    model's wind error per split and point.
    """
    out_dir = out_dir or generate_scratch_path(spark, "chain")
    store.upsert_static_fields(spark, data_dir, out_dir)
    with tasks_for(ObservationStore(spark, data_dir, out_dir).raw_rows()):
        loading.ingest_point_downloads(spark, data_dir, out_dir)
        store.merge_records(spark, data_dir, out_dir)
        store.backfill_observation_statics(spark, data_dir, out_dir)
        processing.build_processed_observations(spark, data_dir, out_dir)

    # Downstream jobs don't modify the processed table, so they reuse its axis, points and row count.
    observations, axis = datasets.read_observations_with_axis(spark, out_dir, shares)
    profile = profile_observations(observations, axis)
    datasets.export_model_samples(
        spark, out_dir, out_dir, shape, shares, outline=profile
    )
    loading.ingest_forecasts(spark, data_dir, out_dir, shape, profile)
    scoring.evaluate_forecasts(
        spark,
        out_dir,
        out_dir,
        models=models,
        shape=shape,
        shares=shares,
        outline=profile,
    )

    processed_readings = processing.ProcessedStore(spark, out_dir).rows.read()
    forecasts = read_forecasts(spark, out_dir)
    tuned_forecasts = forecasts.filter(forecasts["model_name"] == models.tuned)

    def build_report() -> DataFrame:
        return build_point_report(
            processed_readings,
            build_wind_pairs(tuned_forecasts, processed_readings, axis, shape),
            axis,
            shape,
        )

    row_count = max(count_forecasts(spark, out_dir), profile.row_count)
    return build_with_sized_partitions(
        build_report, forecasts, processed_readings, rows=row_count
    )
