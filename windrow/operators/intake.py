"""Identify the downloaded readings to append to the observation store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windrow.functions.coordinates import snap_points
from windrow.functions.times import filter_time_range
from windrow.operators.dedup import keep_latest
from windrow.operators.numbering import number_by_ranges
from windrow.settings import READING_KEY, VALID_DATE
from windrow.workspace import broadcast_if_small, counted, materialize

# New rows are numbered and written by date. Only large batches split each date into hash buckets.
_ROWS_PER_SPLIT = 1_000_000
_MAX_SPLITS = 1024


def find_new_observations(
    lines: DataFrame, existing: DataFrame, next_id: int
) -> tuple[DataFrame, int, int]:
    """Return the readings not in ``existing``, the input line count and an ID above all new IDs.

    Deduplication keeps the last line of the latest download. The store is scanned only over the
    incoming time range, and is not shuffled if the incoming keys are few enough to broadcast.
    """
    key_cols = list(READING_KEY)
    valid_time = F.col("valid_time")
    incoming, num_rows = counted(
        keep_latest(lines, key_cols, "download_id", "line_no", lines=F.count("*"))
    )
    num_lines, min_time, max_time = incoming.agg(
        F.sum("lines"), F.min(valid_time), F.max(valid_time)
    ).first()

    existing_keys = snap_points(
        filter_time_range(existing, min_time, max_time).select(key_cols)
    )
    matched_keys = existing_keys.join(
        broadcast_if_small(incoming.select(key_cols), num_rows), key_cols, "left_semi"
    )
    new_rows = incoming.join(
        broadcast_if_small(matched_keys.distinct(), num_rows), key_cols, "left_anti"
    )
    new_rows = materialize(new_rows.withColumn(VALID_DATE, valid_time.cast("date")))

    num_buckets = min(_MAX_SPLITS, num_rows // _ROWS_PER_SPLIT + 1)
    bucket = F.unix_date(VALID_DATE).cast("long") * num_buckets + F.pmod(
        F.xxhash64(*key_cols), num_buckets
    )
    metadata_cols = {"obs_id": next_id + F.col("row"), "loaded_at": F.col("fetched_at")}
    numbered = number_by_ranges(new_rows, "row", key_cols, bucket).withColumns(
        metadata_cols
    )
    return numbered, num_lines or 0, next_id + num_rows
