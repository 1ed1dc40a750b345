"""Manage intermediate results and default outputs in the shared checkpoint directory."""

import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from windrow.sources.filesystem import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Twice the points of a global quarter-degree grid: about 200 MB of narrow rows in a hash table.
MAX_BROADCAST_ROWS = 2_100_000

# A task needs a few hundred megabytes to sort or group this many observations or forecasts.
ROWS_PER_TASK = 1_000_000

_SHUFFLE_PARTITION_CONF_KEYS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
)

_MATERIALIZE_CONF = {
    # Shuffle files are never reused after the table is written, so clean them up immediately.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="windrow-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def generate_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/windrow/{purpose}-{uuid.uuid4().hex}"


def get_parallelism(spark: SparkSession) -> int:
    """Return the default parallelism, used as the task count for small, compute-heavy inputs."""
    return spark.sparkContext.defaultParallelism


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so the result survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def _override_conf(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def estimate_partition_count(rows: int) -> int:
    """Estimate the number of partitions needed to sort or group this many rows in memory."""
    return math.ceil(rows / ROWS_PER_TASK)


@contextmanager
def tasks_for(*tables: DataFrame, rows: int | None = None) -> Iterator[bool]:
    """Temporarily raise scan and shuffle partition counts to fit the largest of ``tables``.

    Spark sizes partitions by compressed bytes, but weather rows are tens of times larger in a hash
    table. Unless ``rows`` gives the largest row count, each table is counted and should therefore
    be a plain scan. Yields whether the session configuration had to be overridden. The original
    settings are restored on exit.
    """
    spark = tables[0].sparkSession
    required_partitions = estimate_partition_count(
        max(df.count() for df in tables) if rows is None else rows
    )
    current_partitions = max(
        int(spark.conf.get(key) or 0) for key in _SHUFFLE_PARTITION_CONF_KEYS
    )
    needs_resize = required_partitions > min(get_parallelism(spark), current_partitions)
    overrides = dict.fromkeys(
        _SHUFFLE_PARTITION_CONF_KEYS, str(max(required_partitions, current_partitions))
    ) | {
        "spark.sql.files.minPartitionNum": str(required_partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    }
    with _override_conf(spark, overrides if needs_resize else {}):
        yield needs_resize


def build_with_sized_partitions(
    build: Callable[[], DataFrame], *tables: DataFrame, rows: int | None = None
) -> DataFrame:
    """Call ``build`` under :func:`tasks_for`; materialize the result if partitions were resized."""
    with tasks_for(*tables, rows=rows) as resized:
        return materialize_as_parquet(build()) if resized else build()


def concurrent_partition_writes(
    spark: SparkSession, folders: int
) -> AbstractContextManager[None]:
    """Let each task write up to ``folders`` output partitions concurrently to avoid a sort."""
    return _override_conf(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": str(folders + 1)}
    )


def materialize_as_parquet(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a temporary Parquet table that is deleted on application exit.

    Compared with :func:`materialize`, Parquet is compact, supports column pruning and gives Spark
    accurate size statistics for join planning.
    """
    spark = rows.sparkSession
    folder = Folder(spark, generate_scratch_path(spark, "table"))
    with _override_conf(spark, _MATERIALIZE_CONF):
        rows.write.parquet(folder.uri)
    folder.remove_at_exit()
    return spark.read.schema(rows.schema).parquet(folder.uri)


def counted(rows: DataFrame, weight: str = "1") -> tuple[DataFrame, int]:
    """Materialize and count ``rows`` in one pass, weighted by the SQL expression ``weight``."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, F.expr(f"zeroifnull(sum({weight})) AS rows"))
    )
    return materialized_df, observation.get["rows"]


def is_broadcastable(count: int) -> bool:
    """Return whether ``count`` narrow rows fit within the broadcast threshold."""
    return count <= MAX_BROADCAST_ROWS


def broadcast_if_small(rows: DataFrame, count: int) -> DataFrame:
    """Add a broadcast hint if ``count`` is within the threshold; otherwise leave it to a shuffle.

    ``count`` is an upper bound on the number of rows, which are assumed to be narrow.
    """
    return F.broadcast(rows) if is_broadcastable(count) else rows


def materialize_lookup(lookup_df: DataFrame) -> DataFrame:
    """Materialize and count a narrow lookup table, adding a broadcast hint if it is small.

    Spark estimates an aggregate to be as large as its input, so it would otherwise shuffle the
    other side of the join before discovering that the lookup can be broadcast.
    """
    return broadcast_if_small(*counted(lookup_df))


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so Spark knows its size and needs no Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
