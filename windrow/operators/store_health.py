"""Completeness, freshness and data quality reports for the observation store."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windrow.functions.coordinates import snap_points
from windrow.functions.keys import series_start_key, position_from_key
from windrow.functions.scores import all_finite
from windrow.functions.times import hour_interval, hours_between
from windrow.operators.readings import (
    has_conflicting_values,
    distinct_keys,
    get_latest_readings,
    high_water_mark,
)
from windrow.operators.statics import has_missing_statics
from windrow.operators.time_axis import TimeAxis
from windrow.settings import POINT_COLUMNS, READING_KEY, STATIC_COLUMNS, WIND_COLUMNS

# 2**14 registers per HyperLogLog sketch give a standard error of 0.8%.
_SKETCH_PRECISION = 14
# Gap detection processes each series in chunks of 2**10 positions.
_CHUNK_BITS = 10


def _valid_date() -> Column:
    return F.col("valid_time").cast("date").alias("valid_date")


def summarize_progress_by_point(observations: DataFrame) -> DataFrame:
    """Return each point's time range, row counts, latest wind and lag behind the high-water mark."""
    return (
        get_latest_readings(observations, WIND_COLUMNS, copies=F.count("*"))
        .groupBy(*POINT_COLUMNS)
        .agg(
            F.min("valid_time").alias("first_time"),
            F.max("valid_time").alias("last_time"),
            F.sum("copies").alias("stored_rows"),
            F.count("*").alias("stored_times"),
            *(
                F.max_by(name, "valid_time").alias(f"last_{name}")
                for name in WIND_COLUMNS
            ),
        )
        .withColumn(
            "hours_behind",
            hours_between(F.col("last_time"), high_water_mark(observations)),
        )
    )


def count_points_per_time(observations: DataFrame) -> DataFrame:
    """Count the distinct ``points`` observed at each timestamp."""
    return (
        distinct_keys(observations)
        .groupBy("valid_time")
        .agg(F.count("*").alias("points"))
    )


def build_daily_summary(observations: DataFrame) -> DataFrame:
    """Summarize row counts, duplicates, missing values and load times per observation date.

    Distinct counts are aggregated in two stages, per point and then per date, so no single task
    processes all the rows for a date.
    """
    agg_functions = {
        "stored_rows": F.sum,
        "readings": F.sum,
        "null_wind": F.sum,
        "null_static": F.sum,
        "first_loaded": F.min,
        "last_loaded": F.max,
    }
    agg_exprs = [agg_fn(name).alias(name) for name, agg_fn in agg_functions.items()]
    readings = get_latest_readings(
        observations,
        (*WIND_COLUMNS, *STATIC_COLUMNS, "loaded_at"),
        stored_rows=F.count("*"),
        first_loaded=F.min("loaded_at"),
        last_loaded=F.max("loaded_at"),
    ).withColumns(
        {
            "readings": F.lit(1),
            "null_wind": (F.isnull("u10") | F.isnull("v10")).cast("int"),
            "null_static": has_missing_statics().cast("int"),
        }
    )
    time_counts = observations.groupBy(_valid_date()).agg(
        F.count_distinct("valid_time").alias("times")
    )
    return (
        readings.groupBy(_valid_date(), *POINT_COLUMNS)
        .agg(*agg_exprs)
        .groupBy("valid_date")
        .agg(F.count("*").alias("points"), *agg_exprs)
        .join(time_counts, "valid_date")
        .select(
            "valid_date", "stored_rows", "points", "times", *list(agg_functions)[1:]
        )
    )


def estimate_daily_cardinality(observations: DataFrame) -> DataFrame:
    """Estimate distinct points and readings per date, shuffling only per-task HLL sketches."""

    def estimate_distinct(key_columns: tuple[str, ...]) -> Column:
        sketch = F.hll_sketch_agg(F.xxhash64(*key_columns), _SKETCH_PRECISION)
        return F.least(F.hll_sketch_estimate(sketch), F.count("*"))

    return (
        snap_points(observations)
        .groupBy(_valid_date())
        .agg(
            F.count("*").alias("stored_rows"),
            estimate_distinct(POINT_COLUMNS).alias("approx_points"),
            estimate_distinct(READING_KEY).alias("approx_readings"),
        )
    )


def find_series_gaps(observations: DataFrame, axis: TimeAxis) -> DataFrame:
    """Find every range of missing hours between consecutive readings of a point.

    Each series is sorted in chunks of bounded size. Gaps between chunks are detected from each
    chunk's first and last keys.
    """
    chunks = (
        axis.keyed(observations)
        .groupBy(F.shiftright("key", _CHUNK_BITS))
        .agg(F.sort_array(F.collect_set("key")).alias("keys"))
    )
    intra_chunk_pairs = chunks.select(
        F.inline(F.arrays_zip("keys", F.slice("keys", 2, F.size("keys"))))
    )
    boundary_pairs = chunks.selectExpr(
        "array_min(keys) AS first", "array_max(keys) AS key"
    ).select(
        "key",
        F.lead("first").over(Window.partitionBy(series_start_key()).orderBy("key")),
    )
    adjacent_pairs = axis.unkeyed(
        intra_chunk_pairs.union(boundary_pairs).toDF("key", "next_key"), "before_gap"
    )
    position_delta = F.col("next_key") - F.col("key")
    before_gap = F.col("before_gap")
    after_gap = F.col("after_gap")
    return (
        axis.with_time(
            adjacent_pairs, "after_gap", position_from_key() + position_delta
        )
        .filter(after_gap - before_gap > hour_interval(1))
        .select(
            *POINT_COLUMNS,
            before_gap,
            after_gap,
            hours_between(
                before_gap, after_gap - F.expr("INTERVAL 1 MICROSECOND")
            ).alias("missing_hours"),
            (position_delta == 1).alias("everywhere"),
        )
    )


def find_stuck_winds(observations: DataFrame, min_readings: int) -> DataFrame:
    """Summarize the days with constant wind values for each affected point.

    Only days with at least ``min_readings`` finite wind readings are evaluated.
    """
    stuck_date = F.when(~F.col("varies"), F.col("valid_date"))
    return (
        get_latest_readings(observations, WIND_COLUMNS)
        .filter(all_finite(*WIND_COLUMNS))
        .groupBy(*POINT_COLUMNS, _valid_date())
        .agg(
            F.count("*").alias("readings"),
            has_conflicting_values(WIND_COLUMNS).alias("varies"),
        )
        .filter(F.col("readings") >= min_readings)
        .groupBy(*POINT_COLUMNS)
        .agg(
            F.count("*").alias("judged_days"),
            F.count(stuck_date).alias("stuck_days"),
            F.min(stuck_date).alias("first_stuck"),
            F.max(stuck_date).alias("last_stuck"),
        )
        .filter(F.col("stuck_days") > 0)
    )


def summarize_late_arrivals(observations: DataFrame) -> DataFrame:
    """Summarize, per load date, the late data a daily job using a high-water mark would skip."""
    snapped_df = snap_points(observations).withColumn(
        "load_date", F.col("loaded_at").cast("date")
    )
    arrival_key = ["load_date", "valid_time"]
    row_counts = snapped_df.groupBy(arrival_key).agg(F.count("*").alias("rows"))
    new_reading_counts = (
        snapped_df.groupBy(*READING_KEY)
        .agg(F.min("load_date").alias("load_date"))
        .groupBy(arrival_key)
        .agg(F.count("*").alias("new_readings"))
    )
    # An unpartitioned window is safe here: it sorts only one row per calendar date.
    prior_dates_window = Window.orderBy("load_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    high_water_marks = (
        snapped_df.groupBy("load_date")
        .agg(F.max("valid_time").alias("newest"))
        .select("load_date", F.max("newest").over(prior_dates_window).alias("mark"))
    )
    is_late = F.col("valid_time") <= F.col("mark")
    hours_late = hours_between(F.col("valid_time"), F.col("mark"))
    return (
        row_counts.join(new_reading_counts, arrival_key, "left")
        .join(high_water_marks, "load_date")
        .groupBy("load_date", "mark")
        .agg(
            F.sum("rows").alias("loaded_rows"),
            F.zeroifnull(F.sum(F.when(is_late, F.col("rows")))).alias("late_rows"),
            F.zeroifnull(F.sum(F.when(is_late, F.col("new_readings")))).alias(
                "lost_readings"
            ),
            F.max(F.when(is_late, hours_late)).alias("max_late_hours"),
        )
    )
