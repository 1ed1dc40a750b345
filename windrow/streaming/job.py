"""Base class and shared helpers for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from windrow.settings import MEASURED_COLUMNS, STATIC_COLUMNS, WIND_COLUMNS
from windrow.sources.catalog import SCHEMAS
from windrow.sources.filesystem import Folder

NON_WIND_COLUMNS = tuple(
    name for name in (*MEASURED_COLUMNS, *STATIC_COLUMNS) if name not in WIND_COLUMNS
)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse across writes. Partitions lost with an executor are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


class StreamJob(ABC):
    """Reads Parquet files from ``inbox/<table>`` and updates the tables next to the inbox.

    Spark checkpoints processed files under ``progress``. After a crash it replays the unfinished
    micro-batch, so :meth:`store` must be idempotent.
    """

    output_mode = "append"
    unused_columns: tuple[str, ...] = ()

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self._followed: dict[str, dict] = {}

    @abstractmethod
    def stream(self) -> DataFrame:
        """Build the streaming DataFrame from :meth:`arrivals`."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of :meth:`stream` to the output tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    def follow(self, table: str, path: str, files_per_batch: int) -> None:
        """Read a table's files from an upstream output directory instead of the inbox."""
        if self.folder.glob(f"inbox/{table}/*"):
            raise ValueError(
                f"the job has had {table} through its inbox and would count it twice"
            )
        self._followed[table] = {"path": path, "maxFilesPerTrigger": files_per_batch}

    def arrivals(self, table: str) -> DataFrame:
        """Return a table's input stream. Move files in only once they are fully written."""
        self.folder.create(f"inbox/{table}")
        inbox_options = {
            "path": self.folder.path(f"inbox/{table}"),
            "recursiveFileLookup": True,
        }
        schema = StructType.fromDDL(SCHEMAS[table])
        reader = self.spark.readStream.format("parquet").schema(schema)
        # By default Spark ignores a file that is a week older than the newest one it has seen.
        stream_df = reader.load(
            maxFileAge="36500d", **self._followed.get(table, inbox_options)
        )
        return stream_df.select(schema.names).drop(*self.unused_columns)

    def start(self, **trigger) -> StreamingQuery:
        """Start from the checkpoint with the given trigger, e.g. ``processingTime="5 seconds"``."""
        return (
            self.stream()
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self.folder.path("progress"))
            .foreachBatch(self.store)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> None:
        """Process all available input, then stop."""
        self.start(availableNow=True).awaitTermination()
