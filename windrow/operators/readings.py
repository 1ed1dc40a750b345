"""Deduplicate the append-only observation store into readings: one row per time and grid point."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windrow.functions.coordinates import snap_points
from windrow.functions.keys import point_key
from windrow.functions.times import filter_time_range, timestamp_literal
from windrow.operators.dedup import keep_latest
from windrow.operators.time_axis import TimeAxis
from windrow.settings import (
    MEASURED_COLUMNS,
    POINT_COLUMNS,
    READING_KEY,
    STATIC_COLUMNS,
)
from windrow.sources.inputs import is_compacted
from windrow.workspace import counted, materialize_lookup


@dataclass(frozen=True)
class ObservationProfile:
    """Observations with their time axis, distinct grid ``points`` and ``row_count``.

    Consecutive jobs on the same table can share a profile to avoid repeated scans.
    """

    observations: DataFrame
    axis: TimeAxis
    points: DataFrame
    row_count: int


def profile_observations(observations: DataFrame, axis: TimeAxis) -> ObservationProfile:
    """Compute the distinct grid points and the row count in one scan of the coordinates."""
    counts_per_point = (
        snap_points(observations)
        .groupBy(*POINT_COLUMNS)
        .agg(F.count("*").alias("stored_rows"))
    )
    points, row_count = counted(counts_per_point, "stored_rows")
    return ObservationProfile(
        observations, axis, points.select(*POINT_COLUMNS), row_count
    )


def get_latest_readings(
    observations: DataFrame,
    value_columns: Sequence[str] = (*MEASURED_COLUMNS, *STATIC_COLUMNS),
    **aggregations: Column
) -> DataFrame:
    """Return the latest ``obs_id`` and ``value_columns`` per time and point, including nulls."""
    snapped = snap_points(observations.select(*READING_KEY, "obs_id", *value_columns))
    if is_compacted(observations) and not aggregations:
        return snapped
    return keep_latest(snapped, READING_KEY, "obs_id", **aggregations)


def get_latest_keyed_readings(
    observations: DataFrame, axis: TimeAxis, value_columns: Sequence[str]
) -> DataFrame:
    """Like :func:`get_latest_readings`, but with time and point encoded in ``key``."""
    keyed = axis.keyed(observations).select("key", "obs_id", *value_columns)
    return (
        keyed if is_compacted(observations) else keep_latest(keyed, ["key"], "obs_id")
    )


def distinct_keys(observations: DataFrame) -> DataFrame:
    """Return the distinct combinations of time and grid point."""
    return snap_points(observations.select(*READING_KEY)).distinct()


def distinct_points(df: DataFrame) -> DataFrame:
    """Return the distinct grid points."""
    return snap_points(df.select(*POINT_COLUMNS)).distinct()


def point_keys(df: DataFrame) -> DataFrame:
    """Return the ``key`` of each distinct grid point."""
    return df.select(point_key().alias("key")).distinct()


def point_count(df: DataFrame) -> Column:
    """Return a scalar subquery for the number of distinct grid points."""
    return distinct_points(df).agg(F.count("*")).scalar()


def high_water_mark(observations: DataFrame) -> Column:
    """Return a scalar subquery for the store's high-water mark, its maximum ``valid_time``."""
    return observations.agg(F.max("valid_time")).scalar()


def filter_after_high_water_mark(
    observations: DataFrame, cutoff: datetime | None
) -> DataFrame:
    """Return the rows strictly newer than ``cutoff``, or all rows if it is None."""
    if cutoff is None:
        return observations
    return filter_time_range(observations, cutoff).filter(
        F.col("valid_time") > timestamp_literal(cutoff)
    )


def filter_by_times(observations: DataFrame, times: DataFrame) -> DataFrame:
    """Return the rows whose ``valid_time`` appears in the single column of ``times``."""
    time_lookup = materialize_lookup(times.toDF("valid_time").distinct())
    return observations.join(time_lookup, "valid_time", "left_semi")


def has_conflicting_values(names: Sequence[str]) -> Column:
    """Return an aggregate that checks whether rows differ in any of the given numeric columns.

    Null counts as a distinct value. Rows are compared by a 64-bit hash to avoid shuffling all
    their values.
    """
    row_hash = F.xxhash64(*(F.coalesce(name, F.lit(math.nan)) for name in names))
    return F.min(row_hash) != F.max(row_hash)


def compact_readings(observations: DataFrame) -> DataFrame:
    """Return the latest readings with their number of stored ``copies`` and a ``revised`` flag."""
    return get_latest_readings(
        observations,
        copies=F.count("*"),
        revised=has_conflicting_values(MEASURED_COLUMNS),
    )
