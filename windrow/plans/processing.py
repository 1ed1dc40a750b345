"""Incremental processing of raw observations into the processed table."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windrow.functions.coordinates import snap_points
from windrow.functions.times import timestamp_literal
from windrow.operators.features import FEATURE_FIELDS, FEATURE_COLUMNS, with_features
from windrow.operators.readings import filter_after_high_water_mark, get_latest_readings
from windrow.plans.handover import ObservationStore
from windrow.settings import POINT_COLUMNS, READING_KEY
from windrow.sources.catalog import READING_FIELDS
from windrow.sources.inputs import PROCESSED
from windrow.sources.locations import LocationTable
from windrow.sources.tables import AppendTable
from windrow.workspace import materialize, generate_scratch_path

log = logging.getLogger(__name__)

PROCESSED_FIELDS = f"{READING_FIELDS}, {FEATURE_FIELDS}, obs_id bigint, run_no int"


@dataclass(frozen=True)
class IncrementalRunResult:
    """Row and location counts for one run of the processing job."""

    rows_read: int
    rows_inserted: int
    new_locations: int


class ProcessedStore:
    """The ``processed`` and ``locations`` tables in one directory."""

    def __init__(self, spark: SparkSession, path: str):
        self.rows = AppendTable(spark, f"{path}/{PROCESSED}", PROCESSED_FIELDS)
        self.locations = LocationTable(spark, f"{path}/locations")

    def time_range(self) -> tuple[datetime | None, datetime | None]:
        """Return the base time and high-water mark from the latest commit's metadata."""
        metadata = self.rows.note()
        return (
            tuple(map(datetime.fromisoformat, metadata["times"]))
            if metadata
            else (None, None)
        )

    def last_run_no(self) -> int:
        """Return the number of the last run that appended rows, or 0 if there is none."""
        return self.rows.note().get("run_no", 0)

    def process(
        self, observations: DataFrame, run_no: int | None = None
    ) -> IncrementalRunResult:
        """Append readings newer than the high-water mark, or all readings if the table is empty.

        Location ids are committed first, so if the run fails afterwards, the next run reuses them.
        ``run_no`` labels the new rows and defaults to the last run number plus one.
        """
        base_time, high_water_mark = self.time_range()
        new_observations = filter_after_high_water_mark(observations, high_water_mark)
        valid_time = F.col("valid_time")
        point_stats = materialize(
            snap_points(new_observations)
            .groupBy(*POINT_COLUMNS)
            .agg(
                F.count("*").alias("rows"),
                F.min(valid_time).alias("valid_time"),
                F.max(valid_time).alias("last"),
            )
        )
        rows_read, min_time, max_time = point_stats.agg(
            F.sum("rows"), F.min(valid_time), F.max("last")
        ).first()
        if not rows_read:
            log.info("no observations are newer than %s", high_water_mark)
            return IncrementalRunResult(0, 0, 0)

        new_location_count = self.locations.register(point_stats)
        base_time = base_time or min_time
        run_no = run_no or self.last_run_no() + 1
        processed = with_features(
            get_latest_readings(new_observations), base_time, self.locations.lookup()
        )
        metadata = {"times": [str(base_time), str(max_time)], "run_no": run_no}
        rows_inserted = self.rows.append(
            processed.withColumn("run_no", F.lit(run_no)), note=metadata
        )
        result = IncrementalRunResult(rows_read, rows_inserted, new_location_count)
        log.info("processed %s", result)
        return result


def build_processed_observations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the processed table with new readings, adding elevation, hour index and location id.

    Reads the output of the load, merge and backfill jobs from ``out_dir`` when available.
    """
    out_dir = out_dir or generate_scratch_path(spark, "processing")
    store = ProcessedStore(spark, out_dir)
    store.process(ObservationStore(spark, data_dir, out_dir).repaired_rows())
    return store.rows.read().drop("obs_id", "run_no")


def append_processed_increments(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    earlier_runs: Sequence[datetime] = (),
) -> DataFrame:
    """Process the store as of each timestamp in ``earlier_runs``, then in its current state.

    The result shows which run inserted each row. Late rows behind the high-water mark are skipped.
    """
    out_dir = out_dir or generate_scratch_path(spark, "increments")
    store = ProcessedStore(spark, out_dir)
    observations = ObservationStore(spark, data_dir, out_dir).raw_rows()
    as_of_views = [
        observations.filter(F.col("loaded_at") < timestamp_literal(cutoff))
        for cutoff in sorted(earlier_runs)
    ]
    for run_no, df in enumerate([*as_of_views, observations], store.last_run_no() + 1):
        store.process(df, run_no)
    return store.rows.read().select(*READING_KEY, "obs_id", "run_no", *FEATURE_COLUMNS)


def increments_since_january_20_2024(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the processed table after one run as of 2024-01-20 00:00 and one on current data."""
    return append_processed_increments(
        spark, data_dir, earlier_runs=[datetime(2024, 1, 20)]
    )
