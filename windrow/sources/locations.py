"""Stable integer surrogate keys for grid points."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windrow.functions.coordinates import snap_points
from windrow.operators.numbering import number_rows
from windrow.settings import POINT_COLUMNS
from windrow.sources.catalog import POINT_FIELDS
from windrow.sources.tables import AppendTable
from windrow.workspace import broadcast_if_small, counted


class LocationTable(AppendTable):
    """Maps each grid point to a ``location_id``. Ids are contiguous from 0 and never change."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, f"{POINT_FIELDS}, location_id int")

    def lookup(self) -> DataFrame:
        """Return the lookup table for joins, with a broadcast hint if it is small enough."""
        locations = self.read()
        return broadcast_if_small(locations, locations.count())

    def register(self, observations: DataFrame) -> int:
        """Assign ids to new points in order of first observation and return the number added."""
        existing_locations = self.read()
        points = (
            snap_points(observations)
            .groupBy(*POINT_COLUMNS)
            .agg(F.min("valid_time").alias("first"))
        )
        new_points, new_count = counted(
            points.join(existing_locations, list(POINT_COLUMNS), "left_anti")
        )
        if not new_count:
            return 0
        location_id = (F.col("number") + existing_locations.count()).cast("int")
        numbered_points = number_rows(new_points, "number", ["first", *POINT_COLUMNS])
        return self.append(numbered_points.withColumn("location_id", location_id))
