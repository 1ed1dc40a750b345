"""The input tables and their declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from windrow.settings import VALID_DATE
from windrow.sources.filesystem import Folder
from windrow.workspace import get_parallelism

POINT_FIELDS = "latitude double, longitude double"
MODELLED_FIELDS = "t2m double, u10 double, v10 double, msl double"
MEASURED_FIELDS = f"{MODELLED_FIELDS}, sp double, d2m double"
STATIC_FIELDS = "z double, lsm double"
READING_FIELDS = (
    f"valid_time timestamp_ntz, {POINT_FIELDS}, {MEASURED_FIELDS}, {STATIC_FIELDS}"
)
_FILE_LISTING_FIELDS = (
    "file_id bigint, experiment_id bigint, file_path string, modified_at timestamp_ntz"
)
_MATRIX_TYPE = "array<array<double>>"
_WEIGHT_FIELDS = (
    f"center array<double>, spread array<double>, w1 {_MATRIX_TYPE}, b1 array<double>, "
    f"w2 {_MATRIX_TYPE}, b2 array<double>, unit array<double>"
)

SCHEMAS = {
    "observations": f"obs_id bigint, {READING_FIELDS}, loaded_at timestamp_ntz",
    "forecasts": (
        "forecast_id bigint, model_name string, init_time timestamp_ntz, step int, "
        f"{POINT_FIELDS}, {MODELLED_FIELDS}, written_at timestamp_ntz"
    ),
    "point_downloads": (
        f"download_id bigint, {POINT_FIELDS}, block_start date, block_end date, "
        "fetched_at timestamp_ntz, zip_bytes binary"
    ),
    "point_records": (
        f"block_id bigint, line_no int, valid_time string, {POINT_FIELDS}, {MEASURED_FIELDS}, "
        "received_at timestamp_ntz"
    ),
    "static_points": f"static_id bigint, {POINT_FIELDS}, {STATIC_FIELDS}",
    "static_grids": (
        "grid_id bigint, latitudes array<double>, longitudes array<double>, "
        f"z {_MATRIX_TYPE}, lsm {_MATRIX_TYPE}, land_sea_mask {_MATRIX_TYPE}"
    ),
    "station_payloads": (
        "payload_id bigint, fetched_at timestamp_ntz, content_type string, body binary"
    ),
    "run_plans": (
        "run_id bigint, experiment_id bigint, phase string, learning_rate double, "
        "max_epochs int, forecast_hours int, min_delta double"
    ),
    "batch_logs": (
        "log_id bigint, run_id bigint, epoch int, batch_idx int, batch_rows int, metric string, "
        "metric_value double, logged_at timestamp_ntz"
    ),
    "epoch_files": f"{_FILE_LISTING_FIELDS}, csv_text string",
    "checkpoint_files": f"{_FILE_LISTING_FIELDS}, size_bytes bigint",
    "result_files": f"{_FILE_LISTING_FIELDS}, csv_text string",
    "pretrained_networks": f"network_id bigint, {_WEIGHT_FIELDS}",
    "checkpoint_weights": f"file_id bigint, {_WEIGHT_FIELDS}",
}


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from a stored table or has a different type."""


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table's Parquet file or directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the table exists in ``data_dir``."""
    return Folder(spark, data_dir).has(f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job.

    Tables partitioned by ``valid_date`` also include that column to allow partition pruning.
    """
    schema = StructType.fromDDL(SCHEMAS[name])
    df = spark.read.schema(schema).parquet(table_path(data_dir, name))
    return df.selectExpr(*schema.names, *{VALID_DATE}.intersection(df.columns))


def read_whole_file_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Like :func:`read_table`, for tables whose rows are whole files that are expensive to parse.

    Spark partitions the scan by size in bytes. The table is repartitioned by its id only if that
    yields too few partitions to use all cores.
    """
    df = read_table(spark, data_dir, name)
    if df.rdd.getNumPartitions() >= get_parallelism(spark):
        return df
    return df.repartition(get_parallelism(spark), df.columns[0])


def read_validated_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Like :func:`read_table`, for externally written tables: fail fast on a schema mismatch."""
    actual_types = dict(spark.read.parquet(table_path(data_dir, name)).dtypes)
    expected_types = {
        f.name: f.dataType.simpleString() for f in StructType.fromDDL(SCHEMAS[name])
    }
    mismatches = [
        f"{column} must be {data_type} but is {actual_types.get(column, 'missing')}"
        for column, data_type in expected_types.items()
        if actual_types.get(column) != data_type
    ]
    if mismatches:
        raise SchemaMismatch(f"table {name}: {'; '.join(mismatches)}")
    return read_table(spark, data_dir, name)
