"""Streaming ingestion of downloaded archives and delivered records."""

from pyspark.sql import DataFrame, SparkSession

from windrow.operators import records
from windrow.operators.dedup import keep_latest
from windrow.operators.statics import static_lookup, with_statics
from windrow.settings import READING_KEY
from windrow.sources import archives
from windrow.sources.catalog import (
    MEASURED_FIELDS,
    POINT_FIELDS,
    READING_FIELDS,
    SCHEMAS,
)
from windrow.sources.tables import AppendTable, PartitionedTable
from windrow.streaming.job import StreamJob, cached

# Blocks that are delivered together have adjacent IDs and so share a partition.
_PARTITION_BY_BLOCK_RANGE = "pmod(block_id div 4096, 65536)"


class DownloadStream(StreamJob):
    """Unpacks archives into ``readings`` and routes invalid ones to ``rejected_downloads``."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        schema = f"download_id bigint, valid_time timestamp_ntz, {POINT_FIELDS}, {MEASURED_FIELDS}"
        self.readings = AppendTable(spark, f"{path}/readings", schema)
        self.rejected = AppendTable(
            spark, f"{path}/rejected_downloads", "download_id bigint, status string"
        )

    def stream(self) -> DataFrame:
        return self.arrivals("point_downloads")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        # Archives are cheap to shuffle but expensive to parse, so rebalance them by size first.
        with cached(
            archives.unpack_downloads(batch_df.hint("rebalance"))
        ) as unpacked_df:
            self.rejected.append_batch(
                archives.rejected_downloads(unpacked_df), batch_id
            )
            lines_df = archives.get_loadable_lines(unpacked_df)
            readings_df = keep_latest(
                lines_df, ["download_id", *READING_KEY], "line_no"
            )
            self.readings.append_batch(readings_df, batch_id)

    def result(self) -> DataFrame:
        return self.readings.read()


class RecordStream(StreamJob):
    """Writes unique valid records, with static fields, to ``records``; invalid to ``quarantine``.

    A record can be redelivered at any time, so deduplication uses the stored keys rather than
    streaming state that could never be evicted. Only the batch's partitions are read.
    """

    def __init__(self, spark: SparkSession, path: str, static_points: DataFrame):
        super().__init__(spark, path)
        self.lookup = static_lookup(static_points)
        schema = f"block_id bigint, line_no int, {READING_FIELDS}"
        self.records = PartitionedTable(
            spark, f"{path}/records", schema, _PARTITION_BY_BLOCK_RANGE
        )
        self.quarantine = PartitionedTable(
            spark,
            f"{path}/quarantine",
            f"{SCHEMAS['point_records']}, reason string",
            _PARTITION_BY_BLOCK_RANGE,
        )

    def stream(self) -> DataFrame:
        return self.arrivals("point_records")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        valid_df = with_statics(
            records.deduplicate_records(records.snap_records_to_grid(batch_df)),
            self.lookup,
        )
        invalid_df = records.deduplicate_records(records.get_invalid_records(batch_df))
        self.quarantine.insert_missing(invalid_df, records.RECORD_KEY)
        self.records.insert_missing(valid_df, records.RECORD_KEY)

    def result(self) -> DataFrame:
        return self.records.read()
