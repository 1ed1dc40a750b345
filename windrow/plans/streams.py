"""Streaming jobs that replay the full stored history.

Each job replays its input tables in batches, set by ``deliveries``, and returns the final table.
Rerunning with the same ``out_dir`` ingests only newly arrived data. The same directory can also
back a live stream: see :class:`windrow.streaming.job.StreamJob`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windrow.models.stored_networks import find_checkpoint
from windrow.settings import MODELLED_COLUMNS, POINT_COLUMNS, READING_KEY, WIND_COLUMNS
from windrow.sources.catalog import read_table
from windrow.streaming.deliveries import DownloadStream, RecordStream
from windrow.streaming.issuing import ForecastIssuingStream
from windrow.streaming.observations import (
    CompletenessStream,
    ProcessingStream,
    ProgressStream,
    ReadingStream,
)
from windrow.streaming.replay import replay
from windrow.streaming.training import EarlyStopMonitor
from windrow.streaming.verification import VerificationStream
from windrow.workspace import generate_scratch_path

DEFAULT_DELIVERY_COUNT = 3


def stream_ingest_downloads(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    deliveries: int = DEFAULT_DELIVERY_COUNT,
) -> DataFrame:
    """Unpack incoming archives into a typed table of readings and report invalid archives."""
    job = DownloadStream(
        spark, out_dir or generate_scratch_path(spark, "download-stream")
    )
    return replay(job, data_dir, deliveries, point_downloads=F.col("fetched_at"))


def stream_enrich_records(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    deliveries: int = DEFAULT_DELIVERY_COUNT,
) -> DataFrame:
    """Validate and deduplicate incoming records and enrich them with static fields."""
    static_points = read_table(spark, data_dir, "static_points")
    job = RecordStream(
        spark, out_dir or generate_scratch_path(spark, "record-stream"), static_points
    )
    return replay(job, data_dir, deliveries, point_records=F.col("received_at"))


def stream_dedup_observations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    deliveries: int = DEFAULT_DELIVERY_COUNT,
) -> DataFrame:
    """Maintain a deduplicated table of readings as duplicates, updates and late rows arrive."""
    job = ReadingStream(
        spark, out_dir or generate_scratch_path(spark, "reading-stream")
    )
    return replay(job, data_dir, deliveries, observations=F.col("loaded_at"))


def stream_processed_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    deliveries: int = DEFAULT_DELIVERY_COUNT,
) -> DataFrame:
    """Process each daily load against the high-water mark, storing late rows separately."""
    job = ProcessingStream(
        spark, out_dir or generate_scratch_path(spark, "processing-stream")
    )
    processed = replay(
        job, data_dir, deliveries, observations=F.col("loaded_at").cast("date")
    )
    return processed.select(
        *READING_KEY, "obs_id", "load_date", *WIND_COLUMNS, "elevacion_m", "time_idx"
    )


def stream_point_progress(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    deliveries: int = DEFAULT_DELIVERY_COUNT,
) -> DataFrame:
    """Maintain each point's high-water mark for the download planner."""
    job = ProgressStream(
        spark, out_dir or generate_scratch_path(spark, "progress-stream")
    )
    return replay(job, data_dir, deliveries, observations=F.col("loaded_at"))


def stream_hourly_completeness(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    deliveries: int = DEFAULT_DELIVERY_COUNT,
) -> DataFrame:
    """Track grid completeness per hour and when each hour became complete enough to forecast."""
    static_points = read_table(spark, data_dir, "static_points")
    job = CompletenessStream(
        spark, out_dir or generate_scratch_path(spark, "arrival-stream"), static_points
    )
    return replay(job, data_dir, deliveries, observations=F.col("loaded_at"))


def stream_forecast_verification(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    deliveries: int = DEFAULT_DELIVERY_COUNT,
) -> DataFrame:
    """Score forecasts continuously as their matching observations arrive."""
    job = VerificationStream(
        spark, out_dir or generate_scratch_path(spark, "verification-stream")
    )
    arrival_columns = {
        "forecasts": F.col("written_at"),
        "observations": F.col("loaded_at"),
    }
    return replay(job, data_dir, deliveries, **arrival_columns)


def stream_early_stop_monitor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    deliveries: int = DEFAULT_DELIVERY_COUNT,
) -> DataFrame:
    """Flag training runs for early stopping as their epoch files arrive."""
    job = EarlyStopMonitor(
        spark, out_dir or generate_scratch_path(spark, "epoch-stream")
    )
    return replay(job, data_dir, deliveries, epoch_files=F.col("modified_at"))


def stream_issue_forecasts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    deliveries: int = DEFAULT_DELIVERY_COUNT,
    checkpoint: int | str | None = None,
) -> DataFrame:
    """Forecast from each day's latest hour with the best checkpoint, using point-in-time data."""
    selected_checkpoint = find_checkpoint(spark, data_dir, checkpoint)
    out_dir = out_dir or generate_scratch_path(spark, "issuing-stream")
    job = ForecastIssuingStream(
        spark, out_dir, selected_checkpoint.network if selected_checkpoint else None
    )
    forecasts = replay(
        job, data_dir, deliveries, observations=F.col("loaded_at").cast("date")
    )
    return forecasts.select(
        "init_time",
        "step",
        *POINT_COLUMNS,
        "load_date",
        *MODELLED_COLUMNS,
        "filled_values"
    )
