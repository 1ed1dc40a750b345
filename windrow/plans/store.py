"""Jobs that maintain the observation store and report on its state."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windrow.functions.coordinates import snap_points
from windrow.functions.weather import wind_speed
from windrow.operators import grid, merging, readings, records, statics, store_health
from windrow.operators.time_axis import build_time_axis
from windrow.plans.handover import ObservationStore, read_statics
from windrow.settings import (
    GRID_SPACING,
    MEASURED_COLUMNS,
    MODELLED_COLUMNS,
    POINT_COLUMNS,
    READING_KEY,
    STATIC_COLUMNS,
)
from windrow.sources import static_grids
from windrow.sources.catalog import read_table
from windrow.sources.inputs import COMPACTED, get_observations_fingerprint
from windrow.sources.tables import publish_snapshot
from windrow.workspace import materialize, generate_scratch_path, tasks_for

log = logging.getLogger(__name__)


def compact_observations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate the store by time and point and publish it as a new ``compacted`` snapshot.

    When ``out_dir`` is ``data_dir``, the dataset, training and scoring jobs read that snapshot
    while it is up to date, instead of each deduplicating the observations.
    """
    out_dir = out_dir or generate_scratch_path(spark, "compaction")
    fingerprint = get_observations_fingerprint(spark, data_dir)
    observations = read_table(spark, data_dir, "observations")
    with tasks_for(observations):
        return publish_snapshot(
            readings.compact_readings(observations),
            f"{out_dir}/{COMPACTED}",
            note=fingerprint,
        )


def merge_records(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Upsert incoming records into ``readings`` and return the classified changes.

    The target table holds the raw store's readings. Only changed date partitions are rewritten,
    and invalid records are written to ``quarantine``.
    """
    target_table = ObservationStore(spark, data_dir, out_dir).caught_up_readings()
    point_records = read_table(spark, data_dir, "point_records")
    publish_snapshot(
        records.get_invalid_records(records.deduplicate_records(point_records)),
        f"{out_dir}/quarantine",
    )

    incoming_readings = materialize(
        records.get_latest_delivered_readings(point_records)
    )
    existing_readings = target_table.matching(incoming_readings, READING_KEY)
    changes = materialize(
        merging.classify_changes(existing_readings, incoming_readings, READING_KEY)
    )
    rewritten_partitions = target_table.upsert(
        merging.filter_changes_to_write(changes), READING_KEY
    )
    log.info("the merge changed %d dates", len(rewritten_partitions))
    return changes


def merged_readings(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the table maintained by :func:`merge_records`."""
    return ObservationStore(spark, out_dir, out_dir).readings.read()


def upsert_observations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert incoming hourly readings and return the full table with each row's merge outcome."""
    out_dir = out_dir or generate_scratch_path(spark, "merge")
    changes = merge_records(spark, data_dir, out_dir)
    merged = merging.with_outcomes(
        merged_readings(spark, out_dir), changes, READING_KEY
    )
    return merged.select(*READING_KEY, *MEASURED_COLUMNS, "outcome")


def upsert_static_fields(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the latest static grid files into ``static_lookup`` and return old and new values.

    The table is initialized from ``static_points``. Invalid files go to ``invalid_grids``.
    """
    out_dir = out_dir or generate_scratch_path(spark, "static-merge")
    target_table = ObservationStore(spark, data_dir, out_dir).static_lookup
    if not target_table.exists():
        static_points = read_table(spark, data_dir, "static_points")
        target_table.replace_partitions(statics.get_latest_statics(static_points))
    grids = read_table(spark, data_dir, "static_grids")
    publish_snapshot(static_grids.invalid_grids(grids), f"{out_dir}/invalid_grids")

    incoming_statics = static_grids.get_latest_grid_points(grids).drop("grid_id")
    changes = materialize(
        merging.classify_changes(target_table.read(), incoming_statics, POINT_COLUMNS)
    )
    target_table.upsert(merging.filter_changes_to_write(changes), POINT_COLUMNS)
    old_values = F.when(
        F.col("outcome") == "kept", F.struct(*STATIC_COLUMNS)
    ).otherwise(F.col("old"))
    return merging.with_outcomes(target_table.read(), changes, POINT_COLUMNS).select(
        *POINT_COLUMNS,
        *STATIC_COLUMNS,
        *(old_values[name].alias(f"old_{name}") for name in STATIC_COLUMNS),
        "outcome",
    )


def backfill_observation_statics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill static fields that were missing at load time and return the rows that lacked them.

    Uses the store and lookup in ``out_dir`` when available. Writes the full store to ``repaired``
    and points with no lookup match to ``points_without_statics``. Complete rows are copied
    without a shuffle.
    """
    out_dir = out_dir or generate_scratch_path(spark, "backfill")
    store = ObservationStore(spark, data_dir, out_dir)
    observations = store.merged_rows()
    lookup = read_statics(spark, data_dir, out_dir)
    backfill_rows = materialize(statics.repair_statics(observations, lookup))
    complete_rows = observations.filter(~statics.has_missing_statics())
    store.publish_repaired(complete_rows.unionByName(backfill_rows.drop("repaired")))
    unmatched_points = readings.distinct_points(
        backfill_rows.filter(~F.col("repaired"))
    )
    publish_snapshot(unmatched_points, f"{out_dir}/points_without_statics")
    return snap_points(backfill_rows).select(
        "obs_id", *READING_KEY, *STATIC_COLUMNS, "repaired"
    )


def observations_after_mark(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    mark: datetime | None = None,
) -> DataFrame:
    """Write rows newer than ``mark`` (all rows if it is ``None``) to ``extract``, oldest first."""
    out_dir = out_dir or generate_scratch_path(spark, "extract")
    new_observations = readings.filter_after_high_water_mark(
        read_table(spark, data_dir, "observations"), mark
    )
    # Including obs_id in the sort key lets Spark split a skewed timestamp across partitions.
    sorted_rows = new_observations.orderBy("valid_time", "obs_id").select(
        *READING_KEY, *MEASURED_COLUMNS, *STATIC_COLUMNS
    )
    return publish_snapshot(sorted_rows, f"{out_dir}/extract")


def observations_after_january_2024(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the observations after the last hour of January 2024."""
    return observations_after_mark(spark, data_dir, mark=datetime(2024, 1, 31, 23))


def time_slice_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observed field, including wind speed, at every forecast init time."""
    init_times = read_table(spark, data_dir, "forecasts").select("init_time")
    time_slices = readings.filter_by_times(
        read_table(spark, data_dir, "observations"), init_times
    )
    latest_readings = readings.get_latest_readings(time_slices, MODELLED_COLUMNS)
    return latest_readings.select(
        *READING_KEY, *MODELLED_COLUMNS, wind_speed().alias("wind_speed")
    )


def static_point_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one static entry per grid point, with elevation and a conflicting-duplicates flag."""
    return statics.build_audited_lookup(read_table(spark, data_dir, "static_points"))


def regular_grid_coverage(
    spark: SparkSession, data_dir: str, spacing: float = GRID_SPACING
) -> DataFrame:
    """Compute data coverage for each point of a regular grid over the store's bounding box."""
    observations = read_table(spark, data_dir, "observations")
    return grid.compute_grid_coverage(
        observations, grid.find_grid_axes(observations).bounds(spacing)
    )


def point_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each point's high-water mark, latest wind and lag behind the store."""
    return store_health.summarize_progress_by_point(
        read_table(spark, data_dir, "observations")
    )


def store_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily health report: row counts, duplicates, missing values and load times."""
    return store_health.build_daily_summary(read_table(spark, data_dir, "observations"))


def approx_store_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily row and approximate distinct counts to cheaply find dates to compact."""
    return store_health.estimate_daily_cardinality(
        read_table(spark, data_dir, "observations")
    )


def point_time_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each point's hourly time series and flag those shared by all points."""
    observations = read_table(spark, data_dir, "observations")
    return store_health.find_series_gaps(observations, build_time_axis(observations))


def stuck_wind_days(
    spark: SparkSession, data_dir: str, min_readings: int = 18
) -> DataFrame:
    """Find points whose wind is constant for whole days, which understates persistence error."""
    return store_health.find_stuck_winds(
        read_table(spark, data_dir, "observations"), min_readings
    )


def late_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize, per load date, the late rows that a high-water-mark load would silently drop."""
    return store_health.summarize_late_arrivals(
        read_table(spark, data_dir, "observations")
    )
