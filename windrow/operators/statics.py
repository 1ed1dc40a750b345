"""Static fields of the grid points: terrain geopotential ``z`` and land fraction ``lsm``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windrow.functions.coordinates import snap_coordinate, snap_points
from windrow.functions.weather import elevation_m
from windrow.operators.dedup import keep_latest
from windrow.operators.readings import has_conflicting_values
from windrow.settings import POINT_COLUMNS, STATIC_COLUMNS
from windrow.workspace import materialize_lookup


def get_latest_statics(static_points: DataFrame) -> DataFrame:
    """Return the latest ``z`` and ``lsm`` for each grid point."""
    return keep_latest(snap_points(static_points), POINT_COLUMNS, "static_id").select(
        *POINT_COLUMNS, *STATIC_COLUMNS
    )


def static_lookup(static_points: DataFrame) -> DataFrame:
    """Materialize the result of :func:`get_latest_statics` as a lookup table for joins."""
    return materialize_lookup(get_latest_statics(static_points))


def build_audited_lookup(static_points: DataFrame) -> DataFrame:
    """Build the lookup with each point's elevation, number of ``copies`` and ``conflicting`` flag."""
    aggregations = {
        "copies": F.count("*"),
        "conflicting": has_conflicting_values(STATIC_COLUMNS),
    }
    lookup = keep_latest(
        snap_points(static_points), POINT_COLUMNS, "static_id", **aggregations
    )
    elevation = elevation_m().alias("elevacion_m")
    return lookup.select(
        *POINT_COLUMNS, "static_id", *STATIC_COLUMNS, elevation, *aggregations
    )


def with_statics(df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Left join ``z`` and ``lsm`` onto rows already snapped to the grid; null if unmatched."""
    return df.join(lookup, list(POINT_COLUMNS), "left").select(
        *df.columns, *STATIC_COLUMNS
    )


def has_missing_statics() -> Column:
    """Return a condition that is true when ``z`` or ``lsm`` is null."""
    return F.isnull("z") | F.isnull("lsm")


def repair_statics(observations: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return the rows with a null static field, backfilled from the lookup.

    ``repaired`` flags the rows that matched a lookup entry. Existing values and coordinates are
    preserved.
    """
    prefixed_lookup = lookup.toDF(*(f"known_{name}" for name in lookup.columns))
    join_conditions = [
        snap_coordinate(axis) == F.col(f"known_{axis}") for axis in POINT_COLUMNS
    ]
    return (
        observations.filter(has_missing_statics())
        .join(prefixed_lookup, join_conditions, "left")
        .withColumns(
            {name: F.coalesce(name, f"known_{name}") for name in STATIC_COLUMNS}
        )
        .select(*observations.columns, F.isnotnull("known_latitude").alias("repaired"))
    )
