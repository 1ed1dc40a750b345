"""Read directories of raw files into the input table schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from windrow.functions.naming import EPOCH_FILE
from windrow.functions.times import as_utc
from windrow.operators.numbering import number_rows
from windrow.sources.catalog import SCHEMAS
from windrow.sources.filesystem import Folder

# Maps each table to its file name glob and its subdirectory within an experiment.
_EXPERIMENT_FILES = {
    "epoch_files": (EPOCH_FILE, "training/"),
    "checkpoint_files": ("*", "checkpoints/"),
    "result_files": ("*.csv", "results/"),
}
EXPERIMENT_TABLES = tuple(_EXPERIMENT_FILES)


def _files(spark: SparkSession, path: str, names: str) -> DataFrame:
    """Recursively load files matching the glob ``names``, with a ``number`` in modification order.

    A file's ``content`` is read only if a query uses it.
    """
    root = Folder(spark, path).uri
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter=names
    )
    files = reader.load(root).withColumns(
        {
            "path": F.substr("path", F.lit(len(root) + 2)),
            "modified_at": as_utc(F.col("modificationTime")),
        }
    )
    sort_keys = ["modified_at", "path"]
    return files.join(
        number_rows(files.select(sort_keys), "number", sort_keys), sort_keys
    )


def _conform_to_schema(files: DataFrame, table: str, **expressions: str) -> DataFrame:
    """Project ``files`` to the table schema using SQL ``expressions``; unmapped columns are null."""
    schema = StructType.fromDDL(SCHEMAS[table])
    return files.select(
        *(
            F.expr(expressions.get(f.name, "NULL")).cast(f.dataType).alias(f.name)
            for f in schema
        )
    )


def read_downloads(spark: SparkSession, path: str) -> DataFrame:
    """Read the ZIP archives under ``path`` as ``point_downloads``."""
    column_mapping = {
        "download_id": "number",
        "fetched_at": "modified_at",
        "zip_bytes": "content",
    }
    return _conform_to_schema(
        _files(spark, path, "*.{zip,ZIP}"), "point_downloads", **column_mapping
    )


def read_station_responses(
    spark: SparkSession, path: str, content_type: str
) -> DataFrame:
    """Read the JSON files under ``path`` as ``station_payloads`` with the given ``content_type``."""
    files = _files(spark, path, "*.json").withColumn("kind", F.lit(content_type))
    column_mapping = {
        "payload_id": "number",
        "fetched_at": "modified_at",
        "body": "content",
    }
    return _conform_to_schema(
        files, "station_payloads", content_type="kind", **column_mapping
    )


def read_experiment_files(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read one of ``EXPERIMENT_TABLES`` from a directory with a subdirectory per experiment id."""
    file_glob, subdir = _EXPERIMENT_FILES[table]
    files = _conform_to_schema(
        _files(spark, path, file_glob),
        table,
        file_id="number",
        experiment_id="try_cast(substring_index(path, '/', 1) AS bigint)",
        file_path="get(split(path, '/', 2), 1)",
        modified_at="modified_at",
        size_bytes="length",
        csv_text="make_valid_utf8(string(content))",
    )
    return files.filter(
        F.isnotnull("experiment_id") & F.col("file_path").startswith(subdir)
    )
