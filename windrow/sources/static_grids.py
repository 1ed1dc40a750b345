"""Decoded terrain and land-sea mask files, whose fields are indexed [latitude][longitude]."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windrow.functions.coordinates import snap_points
from windrow.operators.dedup import keep_latest
from windrow.settings import POINT_COLUMNS, STATIC_COLUMNS


def _land_sea_mask() -> Column:
    return F.coalesce("lsm", "land_sea_mask")


def _shape_matches_axes(field: Column) -> Column:
    row_lengths_match = F.forall(
        field, lambda row: F.array_size(row).eqNullSafe(F.size("longitudes"))
    )
    return (F.size(field) == F.size("latitudes")) & row_lengths_match


def _rejection_reason() -> Column:
    return (
        F.when(F.isnull("z"), "no_z")
        .when(_land_sea_mask().isNull(), "no_mask")
        .when(~_shape_matches_axes(F.col("z")), "z_shape")
        .when(~_shape_matches_axes(_land_sea_mask()), "mask_shape")
    )


def invalid_grids(grids: DataFrame) -> DataFrame:
    """Return ``grid_id`` and ``reason`` for each grid with a missing field or a shape mismatch."""
    return grids.select("grid_id", _rejection_reason().alias("reason")).filter(
        F.isnotnull("reason")
    )


def get_latest_grid_points(grids: DataFrame) -> DataFrame:
    """Return each grid point's last complete record from the latest valid file that has one."""
    rows = F.arrays_zip(
        F.col("latitudes").alias("latitude"), "z", _land_sea_mask().alias("lsm")
    )
    cells = F.arrays_zip(
        F.col("longitudes").alias("longitude"),
        *(F.col(f"row.{n}").alias(n) for n in STATIC_COLUMNS),
    )
    points = (
        grids.filter(_rejection_reason().isNull())
        .select("grid_id", "longitudes", F.posexplode(rows).alias("i", "row"))
        .select("grid_id", "i", "row.latitude", F.posexplode(cells).alias("j", "cell"))
        .select("latitude", "cell.*", "grid_id", "i", "j")
        .dropna()
    )
    return keep_latest(snap_points(points), POINT_COLUMNS, "grid_id", "i", "j").drop(
        "i", "j"
    )
