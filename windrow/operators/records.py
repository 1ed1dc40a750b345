"""Validate and deduplicate delivered records: raw lines that are already split into fields."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windrow.functions.coordinates import snap_points
from windrow.functions.parsing import parse_timestamp
from windrow.operators.dedup import keep_latest
from windrow.settings import MEASURED_COLUMNS, READING_KEY

RECORD_KEY = ("block_id", "line_no")


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Drop duplicate records. Redeliveries are exact copies, so any one of them can be kept."""
    return records.distinct()


def _parse_valid_time() -> Column:
    return parse_timestamp(F.col("valid_time"))


def _rejection_reason() -> Column:
    return (
        F.when(F.isnull("valid_time") | (F.col("valid_time") == ""), "no_time")
        .when(_parse_valid_time().isNull(), "bad_time")
        .when(F.isnull("latitude") | F.isnull("longitude"), "no_point")
    )


def get_invalid_records(records: DataFrame) -> DataFrame:
    """Return the raw records that lack a valid time or point, with a rejection ``reason``."""
    return records.withColumn("reason", _rejection_reason()).filter(
        F.isnotnull("reason")
    )


def get_valid_records(records: DataFrame) -> DataFrame:
    """Return the records that have a valid time and point, with ``valid_time`` parsed."""
    return records.withColumn("valid_time", _parse_valid_time()).dropna(
        subset=READING_KEY
    )


def snap_records_to_grid(records: DataFrame) -> DataFrame:
    """Snap the valid records to the grid and select their key, time, point and measurements."""
    return snap_points(get_valid_records(records)).select(
        *RECORD_KEY, *READING_KEY, *MEASURED_COLUMNS
    )


def get_latest_delivered_readings(records: DataFrame) -> DataFrame:
    """Return the latest valid reading per time and grid point, by block and then line number."""
    return keep_latest(snap_records_to_grid(records), READING_KEY, *RECORD_KEY).drop(
        *RECORD_KEY
    )


def validate_blocks(records: DataFrame) -> DataFrame:
    """Return one validation result per block. Any invalid timestamp rejects the whole block."""
    has_invalid_time = F.isnull("valid_time")
    lines = records.select(
        *RECORD_KEY, _parse_valid_time().alias("valid_time")
    ).distinct()
    return lines.groupBy("block_id").agg(
        F.count("*").alias("line_count"),
        F.count_if(has_invalid_time).alias("bad_times"),
        F.min(F.when(has_invalid_time, F.col("line_no"))).alias("first_bad_line"),
        F.every(~has_invalid_time).alias("accepted"),
        F.min("valid_time").alias("first_time"),
        F.max("valid_time").alias("last_time"),
    )


def get_accepted_block_records(
    records: DataFrame, validation_results: DataFrame
) -> DataFrame:
    """Return the deduplicated records of the accepted blocks, with ``valid_time`` parsed."""
    rejected_blocks = validation_results.filter(~F.col("accepted"))
    parsed_records = records.withColumn("valid_time", _parse_valid_time())
    return deduplicate_records(
        parsed_records.join(rejected_blocks, "block_id", "left_anti")
    )
