"""Access to the intermediate tables passed between jobs that share an ``out_dir``."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windrow.functions.coordinates import snap_points
from windrow.operators.statics import static_lookup
from windrow.settings import POINT_COLUMNS, READING_KEY, STATIC_COLUMNS, VALID_DATE
from windrow.sources.catalog import (
    POINT_FIELDS,
    READING_FIELDS,
    SCHEMAS,
    STATIC_FIELDS,
    read_table,
    table_path,
)
from windrow.sources.inputs import (
    PROCESSED,
    read_observations,
    get_observations_fingerprint,
)
from windrow.sources.tables import (
    PARTITION_BY_DATE,
    PARTITION_BY_ZONE,
    AppendTable,
    PartitionedTable,
    has_snapshot,
    publish_snapshot,
    read_snapshot_metadata,
    read_snapshot,
)
from windrow.workspace import broadcast_if_small

log = logging.getLogger(__name__)

_RAW_FIELDS = f"{SCHEMAS['observations']}, download_id bigint, {VALID_DATE} date"


def _static_table(spark: SparkSession, path: str) -> PartitionedTable:
    schema = f"{POINT_FIELDS}, {STATIC_FIELDS}"
    return PartitionedTable(spark, f"{path}/static_lookup", schema, PARTITION_BY_ZONE)


def read_statics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read ``static_lookup``, falling back to ``static_fields`` and then ``static_points``."""
    for base_dir in filter(None, (out_dir, data_dir)):
        if has_snapshot(spark, f"{base_dir}/static_lookup"):
            lookup = _static_table(spark, base_dir).read()
        elif has_snapshot(spark, f"{base_dir}/static_fields"):
            lookup = read_snapshot(spark, f"{base_dir}/static_fields").select(
                *POINT_COLUMNS, *STATIC_COLUMNS
            )
        else:
            continue
        return broadcast_if_small(lookup, lookup.count())
    return static_lookup(read_table(spark, data_dir, "static_points"))


class ObservationStore:
    """A directory's observation tables for the load, merge, backfill and processing stages.

    Each ``*_rows`` method returns the output of one stage. If that stage has not run, it falls back
    to the previous stage, and ultimately to the ``observations`` table in ``data_dir``.
    """

    def __init__(self, spark: SparkSession, data_dir: str, path: str):
        self.spark = spark
        self.data_dir = data_dir
        self.path = path
        self.static_lookup = _static_table(spark, path)
        self.raw = AppendTable(spark, table_path(path, "observations"), _RAW_FIELDS)
        schema = f"{READING_FIELDS}, obs_id bigint"
        self.readings = PartitionedTable(
            spark, f"{path}/readings", schema, PARTITION_BY_DATE
        )

    def raw_rows(self) -> DataFrame:
        if self.raw.exists():
            return self.raw.read()
        return read_table(self.spark, self.data_dir, "observations")

    def caught_up_readings(self) -> PartitionedTable:
        """Sync the merge target table with all raw data loaded so far and return it."""
        table = self.readings
        latest_commit = self.raw.newest_commit()
        marker_files = table.folder.glob("_loaded-*")
        synced_commit = max(
            (int(name.partition("-")[2]) for name in marker_files), default=0
        )
        if not table.exists():
            table.keep_latest(
                snap_points(self.raw_rows()), READING_KEY, "obs_id", ["valid_time"]
            )
        elif latest_commit > synced_commit:
            table.insert_missing(
                self.raw.read(range(synced_commit + 1, latest_commit + 1)), READING_KEY
            )
        table.folder.create(f"_loaded-{max(latest_commit, 0)}")
        return table

    def merged_rows(self) -> DataFrame:
        if not self.readings.exists():
            return self.raw_rows()
        # Readings sourced only from records have no obs_id. They have no duplicates to rank
        # against, so defaulting to 0 is safe.
        dedup_columns = {"obs_id": F.zeroifnull("obs_id"), "copies": F.lit(1)}
        return self.caught_up_readings().read().withColumns(dedup_columns)

    def _version(self) -> dict:
        if self.raw.exists() or self.readings.exists():
            return {
                "commits": [self.raw.newest_commit(), self.readings.newest_commit()]
            }
        return get_observations_fingerprint(self.spark, self.data_dir)

    def publish_repaired(self, df: DataFrame) -> None:
        """Publish a snapshot of the repaired :meth:`merged_rows` output."""
        publish_snapshot(df, f"{self.path}/repaired", note=self._version())

    def repaired_rows(self) -> DataFrame:
        path = f"{self.path}/repaired"
        if has_snapshot(self.spark, path):
            if read_snapshot_metadata(self.spark, path) == self._version():
                return read_snapshot(self.spark, path)
            log.warning("%s is behind the store and is not used; backfill again", path)
        return self.merged_rows()

    def processed_rows(self) -> DataFrame:
        if has_snapshot(self.spark, f"{self.path}/{PROCESSED}"):
            return read_observations(self.spark, self.path)
        return self.repaired_rows()
