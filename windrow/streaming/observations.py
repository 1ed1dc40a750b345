"""Streaming jobs for observations.

Data can arrive late or be revised long afterwards, and such rows must not be dropped, so none of
these jobs uses a watermark. State is either bounded by the grid size or stored in tables
partitioned by date and latitude zone, from which a micro-batch reads only the affected dates.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from windrow.functions.coordinates import snap_points
from windrow.functions.keys import coordinates_from_key, point_key
from windrow.functions.scores import all_finite
from windrow.functions.times import (
    truncate_to_minute,
    descending_time_key,
    timestamp_literal,
)
from windrow.operators.features import FEATURE_FIELDS, FEATURE_COLUMNS, with_features
from windrow.operators.readings import get_latest_readings, point_keys
from windrow.settings import (
    MEASURED_COLUMNS,
    POINT_COLUMNS,
    READING_KEY,
    STATIC_COLUMNS,
    WIND_COLUMNS,
)
from windrow.sources.catalog import (
    MEASURED_FIELDS,
    POINT_FIELDS,
    SCHEMAS,
    STATIC_FIELDS,
)
from windrow.sources.locations import LocationTable
from windrow.sources.tables import (
    PARTITION_BY_DATE,
    PARTITION_BY_DATE_AND_ZONE,
    PARTITION_BY_ZONE,
    AppendTable,
    PartitionedTable,
    SnapshotTable,
)
from windrow.streaming.job import NON_WIND_COLUMNS, StreamJob
from windrow.workspace import broadcast_if_small, counted

_KEY_FIELDS = f"valid_time timestamp_ntz, {POINT_FIELDS}"
_CURRENT_READINGS_SCHEMA = (
    f"{_KEY_FIELDS}, obs_id bigint, {MEASURED_FIELDS}, {STATIC_FIELDS}"
)


class ReadingStream(StreamJob):
    """Maintains ``readings``, deduplicated by time and point to the highest ``obs_id``."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.readings = PartitionedTable(
            spark,
            f"{path}/readings",
            _CURRENT_READINGS_SCHEMA,
            PARTITION_BY_DATE_AND_ZONE,
        )

    def stream(self) -> DataFrame:
        return snap_points(self.arrivals("observations"))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.readings.keep_latest(batch_df, READING_KEY, "obs_id", by=["valid_time"])

    def result(self) -> DataFrame:
        return self.readings.read()


class ProgressStream(StreamJob):
    """Tracks each point's time range, last load time and row count in ``point_progress``."""

    output_mode = "update"
    unused_columns = ("obs_id", *MEASURED_COLUMNS, *STATIC_COLUMNS)

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        schema = (
            f"{POINT_FIELDS}, first_time timestamp_ntz, last_time timestamp_ntz, "
            "last_loaded timestamp_ntz, stored_rows bigint"
        )
        self.progress = PartitionedTable(
            spark, f"{path}/point_progress", schema, PARTITION_BY_ZONE
        )

    def stream(self) -> DataFrame:
        return (
            snap_points(self.arrivals("observations"))
            .groupBy(*POINT_COLUMNS)
            .agg(
                F.min("valid_time").alias("first_time"),
                F.max("valid_time").alias("last_time"),
                F.max("loaded_at").alias("last_loaded"),
                F.count("*").alias("stored_rows"),
            )
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.progress.upsert(batch_df, POINT_COLUMNS)

    def result(self) -> DataFrame:
        return self.progress.read()


class CompletenessStream(StreamJob):
    """Tracks in ``completeness`` how many expected points have reported wind per valid time.

    A valid time is ready once ``ready_percent`` of the points have reported. ``arrived`` stores
    each point's first arrival, and ``tallies`` counts those per zone and minute. The counts
    identify the minute in which the threshold was reached, so only its arrivals need sorting.
    """

    unused_columns = ("obs_id", *NON_WIND_COLUMNS)

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        static_points: DataFrame,
        ready_percent: int = 90,
    ):
        super().__init__(spark, path)
        self.expected, self.expected_count = counted(point_keys(static_points))
        self.ready_percent = ready_percent
        time_fields = "valid_time timestamp_ntz, arrived_at timestamp_ntz"
        self.arrived = PartitionedTable(
            spark,
            f"{path}/arrived",
            f"{time_fields}, key bigint, latitude double",
            PARTITION_BY_DATE_AND_ZONE,
        )
        self.tallies = PartitionedTable(
            spark,
            f"{path}/tallies",
            f"{time_fields}, zone bigint, points bigint",
            f"concat({PARTITION_BY_DATE}, '_', zone)",
        )
        self.completeness = PartitionedTable(
            spark,
            f"{path}/completeness",
            "valid_time timestamp_ntz, arrived_points bigint, missing_points bigint, "
            "ready_at timestamp_ntz",
            f"trunc({PARTITION_BY_DATE}, 'month')",
        )

    def stream(self) -> DataFrame:
        expected_df = self.expected.withColumn("expected", F.lit(True))
        arrived_at = F.when(
            F.col("expected") & all_finite(*WIND_COLUMNS), F.col("loaded_at")
        )
        return (
            self.arrivals("observations")
            .withColumn("key", point_key())
            .join(broadcast_if_small(expected_df, self.expected_count), "key", "left")
            .select("valid_time", "key", arrived_at.alias("arrived_at"))
        )

    def _file(self, batch_df: DataFrame) -> set[str]:
        """Upsert the earliest arrival per time and point, and return the batch's partitions.

        Only rows in existing partitions can conflict with stored rows. The rest are written with
        a single shuffle.
        """
        key, by = ["valid_time", "key"], ["valid_time"]
        arrival_rank = descending_time_key(
            F.coalesce("arrived_at", timestamp_literal(datetime.max))
        )
        df = batch_df.filter(F.isnotnull("valid_time")).withColumns(
            coordinates_from_key()
        )
        df = df.withColumn("part", F.expr(PARTITION_BY_DATE_AND_ZONE))
        group_counts_df = self.arrived.count_groups(df, by)
        affected_parts = {
            part for (part,) in group_counts_df.select("part").distinct().collect()
        }
        existing_parts = affected_parts & self.arrived.partitions()
        is_new = ~F.col("part").isin(sorted(existing_parts))
        if affected_parts - existing_parts:
            self.arrived.keep_latest(
                df.filter(is_new), key, arrival_rank, by, group_counts_df.filter(is_new)
            )
        if existing_parts:
            earliest_df = (
                df.filter(~is_new)
                .groupBy(key)
                .agg(F.min("arrived_at").alias("arrived_at"))
            )
            self.arrived.keep_highest(
                earliest_df.withColumns(coordinates_from_key()), key, arrival_rank
            )
        return affected_parts

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        affected_parts = self._file(batch_df)
        self.tallies.replace_partitions(
            self.arrived.read(affected_parts)
            .withColumn("arrived_at", truncate_to_minute(F.col("arrived_at")))
            .groupBy(
                "valid_time", "arrived_at", F.expr(PARTITION_BY_ZONE).alias("zone")
            )
            .agg(F.count("arrived_at").alias("points"))
        )
        dates = tuple({part.partition("_")[0] for part in affected_parts})
        all_zone_parts = {
            part for part in self.tallies.partitions() if part.startswith(dates)
        }
        completeness_df = self._assess(
            self.tallies.read(all_zone_parts), self.arrived.read(all_zone_parts)
        )
        self.completeness.upsert(completeness_df, ["valid_time"])

    def _is_ready(self, prior_count: Column | int = 0) -> Column:
        """Check whether the running total of ``points`` plus ``prior_count`` meets the threshold."""
        # The window is bounded: a valid time has at most one first arrival per expected point.
        running_total = F.sum("points").over(
            Window.partitionBy("valid_time").orderBy("arrived_at")
        )
        return (
            running_total + prior_count
        ) * 100 >= self.expected_count * self.ready_percent

    def _assess(self, counts_df: DataFrame, arrivals_df: DataFrame) -> DataFrame:
        minute = truncate_to_minute(F.col("arrived_at"))
        first_ready_at = F.min(F.when(F.col("ready"), F.col("arrived_at")))
        # Stored counts may have sub-minute granularity.
        summary_df, time_count = counted(
            counts_df.withColumn("arrived_at", minute)
            .withColumn("ready", self._is_ready())
            .groupBy("valid_time")
            .agg(
                F.sum("points").alias("arrived_points"),
                (self.expected_count - F.sum("points")).alias("missing_points"),
                first_ready_at.alias("minute"),
                F.sum(F.when(F.col("ready"), 0).otherwise(F.col("points"))).alias(
                    "earlier"
                ),
            )
        )
        ready_minutes_df = broadcast_if_small(
            summary_df.select("valid_time", "minute", "earlier"), time_count
        )
        ready_times_df = (
            arrivals_df.withColumn("minute", minute)
            .join(ready_minutes_df, ["valid_time", "minute"])
            .groupBy("valid_time", "earlier", "arrived_at")
            .agg(F.count("*").alias("points"))
            .withColumn("ready", self._is_ready(F.col("earlier")))
            .groupBy("valid_time")
            .agg(first_ready_at.alias("ready_at"))
        )
        return summary_df.join(
            broadcast_if_small(ready_times_df, time_count), "valid_time", "left"
        )

    def result(self) -> DataFrame:
        return self.completeness.read()


class ProcessingStream(StreamJob):
    """Streaming processing job that writes new readings to ``processed``, late rows to ``late``.

    Each ``loaded_at`` date is one load, and a row is late if its valid time is at or before the
    high-water mark of earlier loads. A micro-batch spanning several dates, as in a backfill, is
    evaluated date by date, so the result matches that of a daily job. The latest date stays open
    for more rows, including any that arrive after their own date has closed. ``loads`` has one row
    per date, with its time range and high-water mark.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        schema = f"{_CURRENT_READINGS_SCHEMA}, {FEATURE_FIELDS}, load_date date"
        self.processed = PartitionedTable(
            spark, f"{path}/processed", schema, PARTITION_BY_DATE_AND_ZONE
        )
        self.late = AppendTable(
            spark, f"{path}/late", f"{SCHEMAS['observations']}, mark timestamp_ntz"
        )
        self.loads = SnapshotTable(
            spark,
            f"{path}/loads",
            "load_date date, first_batch bigint, first_time timestamp_ntz, "
            "last_time timestamp_ntz, mark timestamp_ntz",
        )
        self.locations = LocationTable(spark, f"{path}/locations")

    def stream(self) -> DataFrame:
        return self.arrivals("observations")

    def _record_loads(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Extend each load's time range to cover ``df``. The update is idempotent."""
        ranges_df = df.selectExpr(
            "load_date", f"{batch_id}L", "valid_time", "valid_time"
        )
        loads_df = (
            self.loads.read()
            .drop("mark")
            .union(ranges_df)
            .groupBy("load_date")
            .agg(
                F.min("first_batch").alias("first_batch"),
                F.min("first_time").alias("first_time"),
                F.max("last_time").alias("last_time"),
            )
        )
        prior_loads_window = Window.orderBy("load_date").rowsBetween(
            Window.unboundedPreceding, -1
        )
        self.loads.replace(
            loads_df.withColumn("mark", F.max("last_time").over(prior_loads_window))
        )
        return self.loads.read()

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        prior_loads_df = self.loads.read().filter(F.col("first_batch") < batch_id)
        prior_load_count, open_date = prior_loads_df.agg(
            F.count("*"), F.max("load_date")
        ).first()
        df = batch_df.withColumn(
            "load_date", F.greatest(F.to_date("loaded_at"), F.lit(open_date))
        )
        loads_df = self._record_loads(df, batch_id)
        load_count, base_time = loads_df.agg(
            F.count("*"), F.min_by("first_time", "load_date")
        ).first()
        df = df.join(
            broadcast_if_small(loads_df.select("load_date", "mark"), load_count),
            "load_date",
        )
        self.late.append_batch(df.filter("valid_time <= mark"), batch_id)

        on_time_df = df.filter("mark IS NULL OR valid_time > mark")
        self.locations.register(on_time_df)
        locations = self.locations.lookup()
        if prior_load_count == 1:
            # While the first load is open, its earliest time can change and shift every hour index.
            existing_df = self.processed.read().drop(*FEATURE_COLUMNS)
            self.processed.replace_partitions(
                with_features(existing_df, base_time, locations)
            )
        readings_df = get_latest_readings(
            on_time_df, (*MEASURED_COLUMNS, *STATIC_COLUMNS, "load_date")
        )
        features_df = with_features(readings_df, base_time, locations)
        self.processed.keep_highest(features_df, READING_KEY, F.col("obs_id"))

    def result(self) -> DataFrame:
        return self.processed.read()
