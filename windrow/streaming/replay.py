"""Replay stored tables through a streaming job in arrival order."""

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from windrow.sources.catalog import SCHEMAS, table_path
from windrow.sources.filesystem import (
    Folder,
    list_file_metadata,
    escape_glob,
    generate_staging_name,
)
from windrow.sources.tables import create_parquet_writer
from windrow.streaming.job import StreamJob
from windrow.workspace import (
    ROWS_PER_TASK,
    get_parallelism,
    concurrent_partition_writes,
)

# Accuracy for percentile_approx. Delivery sizes may vary by about 1 / accuracy.
_QUANTILE_ACCURACY = 100
# Write one file per core for each delivery, unless the files would have fewer rows than this.
_MIN_ROWS_PER_FILE = 50_000
# Each open file holds a buffer, so a task writing more deliveries than this falls back to sorting.
_MAX_OPEN_DELIVERIES = 4
# Snapshot of the source tables' file listings, saved with each intake (ingestion run).
_MANIFEST_FILE = "_files.json"


def _with_delivery_number(
    df: DataFrame, arrival_time: Column, deliveries: int
) -> DataFrame:
    """Add a ``delivery`` number by arrival time quantile, keeping ties in the same delivery."""
    quantiles = [i / deliveries for i in range(1, deliveries + 1)]
    upper_bounds = df.agg(
        F.percentile_approx(arrival_time, quantiles, _QUANTILE_ACCURACY)
    ).scalar()
    delivery = sum(
        (arrival_time > F.get("ends", i)).cast("int") for i in range(deliveries)
    )
    return (
        df.withColumn("ends", upper_bounds)
        .withColumn("delivery", delivery)
        .drop("ends")
    )


def _read_new_rows(
    job: StreamJob, path: str, table: str, current_files: dict, previous_files: dict
) -> DataFrame:
    """Read new or modified files, excluding rows that the job has already ingested."""
    schema = StructType.fromDDL(SCHEMAS[table])
    root = Folder(job.spark, path).uri
    changed_files = [
        escape_glob(file) for file, _ in current_files.items() - previous_files.items()
    ]
    # Spark only discovers partition columns here if basePath is set to the table directory.
    reader = job.spark.read.schema(schema).options(
        **{} if root in current_files else {"basePath": root}
    )
    df = reader.parquet(*changed_files).select(schema.names)
    if previous_files.items() <= current_files.items():
        return df
    ingested_paths = [
        job.folder.path(name) for name in job.folder.glob(f"inbox/{table}/intake-*")
    ]
    ingested_df = job.spark.read.schema(schema).parquet(*ingested_paths)
    return df.drop(*job.unused_columns).exceptAll(ingested_df.drop(*job.unused_columns))


def _enqueue_new_rows(
    job: StreamJob, data_dir: str, deliveries: int, arrival_times: dict[str, Column]
) -> None:
    """Stage the rows added since the last intake and commit them to the backlog in one rename."""
    folder = job.folder
    staging_dir = generate_staging_name()
    intakes = folder.glob("backlog/intake-*")
    manifest = folder.read_json(f"{intakes[-1]}/{_MANIFEST_FILE}") if intakes else {}
    listings = {
        table: list_file_metadata(job.spark, table_path(data_dir, table))
        for table in arrival_times
    }
    changed_tables = [
        table
        for table in listings
        if listings[table].items() - manifest.get(table, {}).items()
    ]
    if not changed_tables:
        return
    for table in changed_tables:
        path = table_path(data_dir, table)
        df = _read_new_rows(job, path, table, listings[table], manifest.get(table, {}))
        rows_per_file = max(
            _MIN_ROWS_PER_FILE, df.count() // (deliveries * get_parallelism(job.spark))
        )
        df = _with_delivery_number(df, arrival_times[table], deliveries).drop(
            *job.unused_columns
        )
        writer = create_parquet_writer(df).option(
            "maxRecordsPerFile", min(rows_per_file, ROWS_PER_TASK)
        )
        with concurrent_partition_writes(job.spark, _MAX_OPEN_DELIVERIES):
            writer.partitionBy("delivery").parquet(
                folder.path(f"{staging_dir}/{table}")
            )
        folder.create(f"inbox/{table}")
    folder.write_json(
        f"{staging_dir}/{_MANIFEST_FILE}",
        manifest | {table: listings[table] for table in changed_tables},
    )
    folder.create("backlog")
    folder.rename(staging_dir, f"backlog/intake-{len(intakes):08d}")


def _process_backlog(job: StreamJob) -> None:
    """Move the backlog to the inbox and process it, one delivery at a time across all tables."""
    moves_by_delivery = defaultdict(dict)
    for source_path in job.folder.glob("backlog/*/*/delivery=*"):
        _, intake, table, delivery_dir = source_path.split("/")
        delivery_number = int(delivery_dir.partition("=")[2])
        moves_by_delivery[intake, delivery_number][
            source_path
        ] = f"inbox/{table}/{intake}-{delivery_number}"
    for delivery_key in sorted(moves_by_delivery):
        for source_path, target_path in moves_by_delivery[delivery_key].items():
            job.folder.rename(source_path, target_path)
        job.catch_up()


def replay(
    job: StreamJob, data_dir: str, deliveries: int, **arrival_times: Column
) -> DataFrame:
    """Run ``job`` over the unprocessed rows of stored tables and return its result.

    Each keyword argument maps a table name to its arrival time column. Rows are split by arrival
    time into ``deliveries`` micro-batches, regardless of file layout. Subsequent calls first finish
    any interrupted replay, then read only the files added or rewritten since the previous one.
    """
    if job.folder.has("backlog"):
        job.catch_up()
        _process_backlog(job)
    _enqueue_new_rows(job, data_dir, deliveries, arrival_times)
    _process_backlog(job)
    return job.result()
