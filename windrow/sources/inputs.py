"""Resolve the input tables for the dataset, training and scoring jobs.

The data directory may contain raw tables, or be the ``out_dir`` of the loading and processing jobs.
"""

import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession

from windrow.sources.catalog import read_validated_table, read_table, table_path
from windrow.sources.filesystem import list_file_metadata
from windrow.sources.tables import has_snapshot, read_snapshot_metadata, read_snapshot

log = logging.getLogger(__name__)

COMPACTED = "compacted"
PROCESSED = "processed"
ACCEPTED_FORECASTS = "accepted_forecasts"


def is_compacted(observations: DataFrame) -> bool:
    """Return whether the rows are known to be unique by timestamp and grid point."""
    return not {"copies", "location_id"}.isdisjoint(observations.columns)


def get_observations_fingerprint(spark: SparkSession, data_dir: str) -> dict:
    """Return a hash of the path, size and modification time of every ``observations`` file."""
    file_metadata = sorted(
        list_file_metadata(spark, table_path(data_dir, "observations")).items()
    )
    return {"files": hashlib.sha256(repr(file_metadata).encode()).hexdigest()}


def read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the processed table if it exists, falling back to the observations.

    The compacted snapshot is used instead of the raw observations if their files are unchanged.
    """
    if has_snapshot(spark, f"{data_dir}/{PROCESSED}"):
        return spark.read.parquet(f"{data_dir}/{PROCESSED}")
    compacted_path = f"{data_dir}/{COMPACTED}"
    if has_snapshot(spark, compacted_path):
        if read_snapshot_metadata(
            spark, compacted_path
        ) == get_observations_fingerprint(spark, data_dir):
            return read_snapshot(spark, compacted_path)
        log.warning(
            "%s was made from other files and is not used; compact again",
            compacted_path,
        )
    return read_table(spark, data_dir, "observations")


def read_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the forecasts accepted at ingestion if available, falling back to the raw table."""
    if has_snapshot(spark, f"{data_dir}/{ACCEPTED_FORECASTS}"):
        return read_snapshot(spark, f"{data_dir}/{ACCEPTED_FORECASTS}").drop("status")
    return read_validated_table(spark, data_dir, "forecasts")


def count_forecasts(spark: SparkSession, data_dir: str) -> int:
    """Count the rows of :func:`read_forecasts`, skipping the scan if the metadata has the count."""
    metadata = read_snapshot_metadata(spark, f"{data_dir}/{ACCEPTED_FORECASTS}")
    return (
        metadata["rows"]
        if "rows" in metadata
        else read_forecasts(spark, data_dir).count()
    )
