"""Determine which point time series still need to be downloaded."""

from datetime import datetime, time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windrow.functions.coordinates import snap_points
from windrow.functions.keys import point_key
from windrow.functions.parsing import parse_timestamp
from windrow.functions.times import hour_interval, timestamp_literal, hours_between
from windrow.operators.grid import build_regular_grid
from windrow.operators.numbering import explode_range
from windrow.operators.readings import high_water_mark
from windrow.settings import POINT_COLUMNS, READING_KEY, Period, Region

# Formats the data services expect for a date range and its inclusive start and end timestamps.
REQUEST_RANGE = "%s/%s"
RANGE_FROM = "%sT00:00:00UTC"
RANGE_TO = "%sT23:59:59UTC"


def _get_high_water_marks(reading_keys: DataFrame) -> DataFrame:
    return reading_keys.groupBy(*POINT_COLUMNS).agg(
        F.max("valid_time").alias("last_time")
    )


def _expand_to_blocks(points: DataFrame, period: Period) -> DataFrame:
    start = F.date_add(F.lit(period.start), F.col("block") * period.block_days)
    end = F.least(F.date_add(start, period.block_days - 1), F.lit(period.end))
    blocks = points.withColumn("block", explode_range(0, period.blocks - 1))
    return blocks.withColumns({"block_start": start, "block_end": end})


def _block_start_timestamp() -> Column:
    return F.col("block_start").cast("timestamp_ntz")


def find_pending_downloads(
    observations: DataFrame, region: Region, period: Period
) -> DataFrame:
    """Return the blocks that start after each point's high-water mark, with their request strings.

    Covers both the points in ``region`` and those already stored. This check is cheap but skips
    partially loaded blocks; use :func:`find_incomplete_blocks` to detect those.
    """
    reading_keys = snap_points(observations.select(*READING_KEY))
    grid_points = build_regular_grid(observations.sparkSession, region).select(
        *POINT_COLUMNS
    )
    high_water_marks = _get_high_water_marks(
        reading_keys.unionByName(grid_points, allowMissingColumns=True)
    )
    start, end = (F.col(name).cast("string") for name in ("block_start", "block_end"))
    return (
        _expand_to_blocks(high_water_marks, period)
        .filter(F.isnull("last_time") | (F.col("last_time") < _block_start_timestamp()))
        .select(
            *POINT_COLUMNS,
            "block_start",
            "block_end",
            "last_time",
            F.format_string(REQUEST_RANGE, start, end).alias("request_range"),
            F.format_string(RANGE_FROM, start).alias("range_from"),
            F.format_string(RANGE_TO, end).alias("range_to"),
        )
    )


def find_incomplete_blocks(observations: DataFrame, period: Period) -> DataFrame:
    """Return each stored point's blocks with missing hours, up to the global high-water mark."""
    reading_keys = snap_points(observations.select(*READING_KEY))
    period_start = timestamp_literal(datetime.combine(period.start, time.min))
    hour = F.col("hour")
    block_hours = period.block_days * 24
    # The set collected per point and block is bounded by the number of hours in a block.
    present_hours = (
        observations.withColumn(
            "hour", hours_between(period_start, F.col("valid_time"))
        )
        .filter(
            (hour >= 0) & (F.col("valid_time") == period_start + hour_interval(hour))
        )
        .groupBy((point_key() + F.floor(hour / block_hours)).alias("key"))
        .agg(F.collect_set(hour % block_hours).alias("present"))
    )
    final_hour = F.least(
        F.col("block_end").cast("timestamp_ntz") + hour_interval(23), "newest"
    )
    expected_offsets = F.sequence(F.lit(0), F.col("expected_hours") - 1)
    return (
        _expand_to_blocks(_get_high_water_marks(reading_keys), period)
        .withColumn("newest", high_water_mark(observations))
        .filter(_block_start_timestamp() <= F.col("newest"))
        .withColumn(
            "expected_hours", hours_between(_block_start_timestamp(), final_hour) + 1
        )
        .withColumn("key", point_key() + F.col("block"))
        .join(present_hours, "key", "left")
        .withColumn(
            "missing",
            F.array_except(expected_offsets, F.coalesce("present", F.array())),
        )
        .filter(F.size("missing") > 0)
        .select(
            *POINT_COLUMNS,
            "block_start",
            "expected_hours",
            F.size("missing").cast("long").alias("missing_hours"),
            (_block_start_timestamp() + hour_interval(F.array_min("missing"))).alias(
                "first_missing"
            ),
            (_block_start_timestamp() + hour_interval(F.array_max("missing"))).alias(
                "last_missing"
            ),
            (F.col("last_time") >= _block_start_timestamp()).alias(
                "skipped_on_restart"
            ),
        )
    )


def compute_request_coverage(downloads: DataFrame, lines: DataFrame) -> DataFrame:
    """Count the requested hours, delivered hours and ``stray_lines`` for each download.

    ``stray_lines`` counts lines that do not match both the requested point and a whole hour in the
    requested date range.
    """
    requests = snap_points(downloads).select(
        "download_id",
        F.struct(*POINT_COLUMNS).alias("asked"),
        _block_start_timestamp().alias("opening"),
        ((F.datediff("block_end", "block_start").cast("long") + 1) * 24).alias(
            "requested_hours"
        ),
    )
    valid_time = F.col("valid_time")
    hour = F.col("hour")
    matches_request = (
        (F.struct(*POINT_COLUMNS) == F.col("asked"))
        & (valid_time == F.col("opening") + hour_interval(hour))
        & hour.between(0, F.col("requested_hours") - 1)
    )
    return (
        snap_points(lines)
        .withColumn("valid_time", parse_timestamp(valid_time))
        .join(requests, "download_id", "right")
        .withColumn("hour", hours_between(F.col("opening"), valid_time))
        .withColumn("hour", F.when(matches_request, hour))
        .groupBy("download_id", "requested_hours")
        .agg(
            F.count_distinct(hour).alias("delivered_hours"),
            (F.count("line_no") - F.count(hour)).alias("stray_lines"),
        )
    )
