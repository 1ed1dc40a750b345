"""Derived feature columns added to readings during processing."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windrow.functions.times import timestamp_literal, hours_between
from windrow.functions.weather import elevation_m
from windrow.settings import POINT_COLUMNS

FEATURE_COLUMNS = ("elevacion_m", "time_idx", "location_id")
FEATURE_FIELDS = "elevacion_m float, time_idx int, location_id int"


def with_features(
    readings: DataFrame, base_time: datetime, locations: DataFrame
) -> DataFrame:
    """Add the elevation, the hours elapsed since ``base_time`` and the point's location ID."""
    elapsed_hours = hours_between(
        timestamp_literal(base_time), F.col("valid_time")
    ).cast("int")
    enriched = readings.withColumns(
        {"elevacion_m": elevation_m(), "time_idx": elapsed_hours}
    )
    return enriched.join(locations, list(POINT_COLUMNS))
