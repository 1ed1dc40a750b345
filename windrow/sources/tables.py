"""Parquet tables with atomic commits, so an interrupted job never exposes a partial write.

Spark writes each change to a hidden staging directory, which is then renamed to
``commit=<number>``. Readers therefore see a change entirely or not at all. Data is never
overwritten or deleted, and a table supports one writer at a time.
"""

from collections import Counter
from collections.abc import Callable, Collection, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from windrow.operators.dedup import keep_latest_by_partition, pre_deduplicate_if_skewed
from windrow.sources.filesystem import Folder, generate_staging_name
from windrow.workspace import (
    ROWS_PER_TASK,
    broadcast_if_small,
    counted,
    is_broadcastable,
    create_local_dataframe,
    materialize,
    materialize_lookup,
    tasks_for,
    concurrent_partition_writes,
)

# Partition expressions for time series and grid points: calendar date and 10-degree latitude zone.
PARTITION_BY_DATE = "CAST(valid_time AS date)"
PARTITION_BY_ZONE = "floor(latitude / 10)"
PARTITION_BY_DATE_AND_ZONE = f"concat({PARTITION_BY_DATE}, '_', {PARTITION_BY_ZONE})"

_METADATA_FILE = "_note.json"


def _format_commit_name(number: int) -> str:
    return f"commit={number:08d}"


def _parse_partition_value(name: str) -> str:
    return name.rpartition("=")[2]


def create_parquet_writer(df: DataFrame) -> DataFrameWriter:
    """Return a zstd-compressed Parquet writer that caps each file at ``ROWS_PER_TASK`` rows.

    Dictionary encoding is disabled for schemas with arrays, because bit packing would keep the
    compressor from finding the sequences that overlapping windows share.
    """
    has_arrays = any(isinstance(field.dataType, ArrayType) for field in df.schema)
    writer = df.write.options(compression="zstd", maxRecordsPerFile=ROWS_PER_TASK)
    return writer.option("parquet.enable.dictionary", not has_arrays)


class Table:
    """Base class for commit-based tables. Subclasses differ in which commits they read."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._newest: int | None = None

    def commits(self) -> list[int]:
        """Return the completed commit numbers, oldest first."""
        return [
            int(_parse_partition_value(name)) for name in self.folder.glob("commit=*")
        ]

    def newest_commit(self) -> int:
        """Return the latest commit number, or -1. Only the first call lists the directory."""
        if self._newest is None:
            self._newest = max(self.commits(), default=-1)
        while self.folder.has(_format_commit_name(self._newest + 1)):
            self._newest += 1
        return self._newest

    def exists(self) -> bool:
        return self.newest_commit() >= 0

    def note(self) -> dict:
        """Return the latest commit's metadata, which lets the next writer avoid a scan."""
        return self.folder.read_json(
            f"{_format_commit_name(self.newest_commit())}/{_METADATA_FILE}"
        )

    def _scan(self, names: Iterable[str]) -> DataFrame:
        paths = [self.folder.path(name) for name in names]
        if not paths:
            return create_local_dataframe(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.folder.uri)
        return reader.parquet(*paths).selectExpr(*self.schema.names)

    def _write(self, df: DataFrame, by: Sequence[str] = ()) -> tuple[str, int]:
        staging_dir = generate_staging_name()
        observation = Observation()
        columns = dict.fromkeys([*self.schema.names, *by])
        observed_df = df.selectExpr(*columns).observe(
            observation, F.count("*").alias("rows")
        )
        create_parquet_writer(observed_df).partitionBy(*by).parquet(
            self.folder.path(staging_dir)
        )
        return staging_dir, observation.get["rows"]

    def _commit(
        self, staging_dir: str, note: dict | None = None, number: int | None = None
    ) -> None:
        if note:
            self.folder.write_json(f"{staging_dir}/{_METADATA_FILE}", note)
        number = self.newest_commit() + 1 if number is None else number
        self.folder.rename(staging_dir, _format_commit_name(number))
        self._newest = number


class AppendTable(Table):
    """Append-only table spanning all commits. Any Parquet reader can read its directory."""

    def append(
        self, df: DataFrame, by: Sequence[str] = (), note: dict | None = None
    ) -> int:
        """Append ``df``, partitioned on the ``by`` columns, and return the row count."""
        staging_dir, row_count = self._write(df, by)
        self._commit(staging_dir, note)
        return row_count

    def append_batch(self, df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch idempotently, skipping it if it was committed before a restart."""
        if not self.folder.has(_format_commit_name(batch_id)):
            self._commit(self._write(df)[0], number=batch_id)

    def read(self, commits: Iterable[int] | None = None) -> DataFrame:
        """Read the whole table, or only the rows added by ``commits``."""
        return self._scan(
            map(_format_commit_name, self.commits() if commits is None else commits)
        )


class SnapshotTable(Table):
    """Table in which each commit is a full snapshot and the latest one is current."""

    def replace(
        self, df: DataFrame, by: Sequence[str] = (), note: dict | None = None
    ) -> int:
        """Commit ``df`` as a snapshot partitioned on the ``by`` columns; return the row count."""
        staging_dir, row_count = self._write(df, by)
        self._commit(staging_dir, note)
        return row_count

    def read(self, commit: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the snapshot at ``commit``."""
        commit = self.newest_commit() if commit is None else commit
        return self._scan([_format_commit_name(commit)] if commit >= 0 else [])

    def superseded(self) -> list[str]:
        """Return the paths of superseded snapshots. Retention is left to the caller."""
        return [
            self.folder.path(_format_commit_name(number))
            for number in self.commits()[:-1]
        ]


class PartitionedTable(Table):
    """Copy-on-write table in which each commit rewrites only the affected partitions.

    ``partition_expr`` is a SQL expression that must never be null. Each commit's metadata records
    the paths of all current partitions, so reads do not have to list older commits.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_expr: str,
    ):
        super().__init__(spark, path, schema)
        self._partition = F.expr(partition_expr).cast("string")

    def partitions(self) -> set[str]:
        """Return the non-empty partitions."""
        return set(self.note())

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions."""
        partition_dirs = self.note()
        selected_parts = (
            partition_dirs if partitions is None else partition_dirs.keys() & partitions
        )
        return self._scan(partition_dirs[part] for part in sorted(selected_parts))

    def superseded(self) -> list[str]:
        """Return the paths of superseded partition versions. Retention is left to the caller."""
        all_dirs = set(self.folder.glob("commit=*/part=*"))
        return sorted(map(self.folder.path, all_dirs.difference(self.note().values())))

    def replace_partitions(
        self, df: DataFrame, prepartitioned_df: DataFrame | None = None
    ) -> None:
        """Replace the partitions present in ``df`` with its rows.

        ``prepartitioned_df`` is already partitioned, so it is written alongside without a shuffle.
        """
        partitioned_df = df.select(*self.schema.names, self._partition.alias("part"))
        partitioned_df = partitioned_df.hint("rebalance", "part")
        if prepartitioned_df is not None:
            partitioned_df = partitioned_df.unionByName(
                prepartitioned_df.withColumn("part", self._partition)
            )
        self._replace(partitioned_df)

    def _replace(self, partitioned_df: DataFrame) -> None:
        staging_dir, _ = self._write(partitioned_df, ["part"])
        commit = _format_commit_name(self.newest_commit() + 1)
        parts = map(_parse_partition_value, self.folder.glob(f"{staging_dir}/part=*"))
        self._commit(
            staging_dir, self.note() | {part: f"{commit}/part={part}" for part in parts}
        )

    def _measure(self, df: DataFrame) -> tuple[DataFrame, int, set[str]]:
        """Materialize ``df`` and collect its row count and partitions in the same pass."""
        observation = Observation()
        metrics = F.count("*").alias("rows"), F.collect_set(self._partition).alias(
            "parts"
        )
        df = materialize(df.select(self.schema.names).observe(observation, *metrics))
        return df, observation.get["rows"], set(observation.get["parts"])

    def _near_and_far(
        self,
        df: DataFrame,
        row_count: int,
        affected_parts: set[str],
        key: Sequence[str],
    ) -> tuple[DataFrame, DataFrame]:
        """Split the affected partitions into rows that may share a key with ``df`` and the rest.

        Even when there are too many keys to broadcast, they may belong to only a few series. In
        that case only those series need a shuffle.
        """
        existing_df = self.read(affected_parts)
        if not is_broadcastable(row_count):
            series_hash = F.xxhash64(
                self._partition, *(name for name in key if name != "valid_time")
            )
            series_df, series_count = counted(
                df.select(series_hash.alias("reached")).distinct()
            )
            if is_broadcastable(series_count):
                join_args = F.broadcast(series_df), series_hash == F.col("reached")
                return existing_df.join(*join_args, "left_semi"), existing_df.join(
                    *join_args, "left_anti"
                )
        return existing_df, existing_df.limit(0)

    def _put(
        self,
        df: DataFrame,
        row_count: int,
        affected_parts: set[str],
        key: Sequence[str],
    ) -> None:
        if affected_parts:
            keys_df = broadcast_if_small(df.select(*key), row_count)
            candidates_df, unaffected_df = self._near_and_far(
                df, row_count, affected_parts, key
            )
            self.replace_partitions(
                df,
                candidates_df.join(keys_df, list(key), "left_anti").unionByName(
                    unaffected_df
                ),
            )

    def matching(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return the existing rows whose ``key`` appears in ``df``."""
        row_count, affected_parts = df.agg(
            F.count("*"), F.collect_set(self._partition)
        ).first()
        keys_df = broadcast_if_small(df.select(*key), row_count)
        candidates_df, _ = self._near_and_far(df, row_count, set(affected_parts), key)
        return candidates_df.join(keys_df, list(key), "left_semi")

    def upsert(self, updates_df: DataFrame, key: Sequence[str]) -> set[str]:
        """Upsert ``updates_df``, which must be unique on ``key``; return the affected partitions."""
        updates_df, row_count, affected_parts = self._measure(updates_df)
        self._put(updates_df, row_count, affected_parts, key)
        return affected_parts

    def keep_highest(
        self, incoming_df: DataFrame, key: Sequence[str], rank: Column
    ) -> set[str]:
        """Like :meth:`upsert`, but only for rows that are new or exceed the existing ``rank``.

        Partitions without such rows are not rewritten. Returns the partitions of all incoming rows.
        """
        df, row_count, incoming_parts = updates = self._measure(incoming_df)
        if incoming_parts & self.partitions():
            ranks_df = broadcast_if_small(
                df.select(*key, rank.alias("offered_rank")), row_count
            )
            retained_df = (
                self.read(incoming_parts)
                .join(ranks_df, list(key))
                .filter(rank >= F.col("offered_rank"))
            )
            stale_keys_df = broadcast_if_small(retained_df.select(*key), row_count)
            updates = self._measure(df.join(stale_keys_df, list(key), "left_anti"))
        self._put(*updates, key)
        return incoming_parts

    def count_groups(self, incoming_df: DataFrame, by: Sequence[str]) -> DataFrame:
        """Materialize the row ``count`` grouped by ``part`` and the ``by`` columns."""
        return materialize(
            incoming_df.groupBy(self._partition.alias("part"), *by).count()
        )

    def _read_parted(self, partitions: Collection[str]) -> DataFrame:
        return self.read(partitions).withColumn("part", self._partition)

    def _count_rivals(
        self, partitions: set[str], group_keys_df: DataFrame
    ) -> tuple[Counter, Counter]:
        """Count rows that do and do not match ``group_keys_df`` per partition, omitting zeros."""
        flags_df = group_keys_df.withColumn("is_rival", F.lit(True))
        existing_df = self._read_parted(partitions).join(
            flags_df, group_keys_df.columns, "left"
        )
        part_counts = (
            existing_df.groupBy("part").agg(F.count("is_rival"), F.count("*")).collect()
        )
        matched_counts = Counter(
            {part: count for part, count, _ in part_counts if count}
        )
        return (
            matched_counts,
            Counter({part: count for part, _, count in part_counts}) - matched_counts,
        )

    def keep_latest(
        self,
        incoming_df: DataFrame,
        key: Sequence[str],
        row_id: Column | str,
        by: Sequence[str],
        groups: DataFrame | None = None,
    ) -> set[str]:
        """Merge rows, keeping the highest ``row_id`` per ``key``; return the affected partitions.

        ``incoming_df`` may contain duplicate keys. It is scanned more than once and usually
        shuffled once. ``by`` is a low-cardinality subset of the key: existing rows whose ``by``
        values are absent from the input cannot conflict and are copied without a shuffle. If its
        :meth:`count_groups` result is passed as ``groups``, the input is usually scanned only once.
        """
        partitioned_df = incoming_df.select(
            *self.schema.names, self._partition.alias("part")
        )
        df, part_sizes = pre_deduplicate_if_skewed(partitioned_df, key, row_id, groups)
        affected_parts = set(part_sizes)
        if not affected_parts and self.exists():
            return affected_parts
        unmatched_df = self._read_parted([])
        existing_count = 0
        if affected_parts & self.partitions():
            group_keys_df = materialize_lookup(
                (incoming_df if groups is None else groups).select(*by).distinct()
            )
            matched_counts, unmatched_counts = self._count_rivals(
                affected_parts, group_keys_df
            )
            df = df.unionByName(
                self._read_parted(matched_counts).join(group_keys_df, list(by), "semi")
            )
            unmatched_df = self._read_parted(unmatched_counts).join(
                group_keys_df, list(by), "anti"
            )
            part_sizes.update(matched_counts)
            existing_count = matched_counts.total() + unmatched_counts.total()
        with tasks_for(unmatched_df, rows=existing_count):
            self._replace(
                unmatched_df.unionByName(
                    keep_latest_by_partition(df, key, row_id, part_sizes)
                )
            )
        return affected_parts

    def insert_missing(self, incoming_df: DataFrame, key: Sequence[str]) -> None:
        """Insert the rows whose ``key`` is not already in the table."""
        self.keep_highest(incoming_df, key, F.lit(0))


def publish_snapshot(
    df: DataFrame, path: str, by: Sequence[str] = (), note: dict | None = None
) -> DataFrame:
    """Write ``df`` as the latest snapshot at ``path`` and read it back."""
    table = SnapshotTable(df.sparkSession, path, df.schema)
    table.replace(df, by, note)
    return table.read()


def read_snapshot_metadata(spark: SparkSession, path: str) -> dict:
    """Return the metadata of the latest snapshot at ``path``, or an empty dict if there is none."""
    return SnapshotTable(spark, path, StructType()).note()


def publish_routed(
    df: DataFrame, path: str, routes: dict[str, Column]
) -> list[DataFrame]:
    """Publish several tables under ``path`` in one pass, routing each row to its first match.

    All tables share a commit number, so the last table's latest commit always identifies a
    complete set. Each table records its row count under ``rows`` in the commit metadata.
    """
    spark = df.sparkSession
    staging_dir = generate_staging_name()
    observation = Observation()
    folder = Folder(spark, path)
    route = F.coalesce(
        *(F.when(condition, number) for number, condition in enumerate(routes.values()))
    )
    counts = (
        F.count_if(F.col("route") == index).alias(name)
        for index, name in enumerate(routes)
    )
    with concurrent_partition_writes(spark, len(routes)):
        writer = create_parquet_writer(
            df.withColumn("route", route).observe(observation, *counts)
        )
        writer.partitionBy("route").parquet(folder.path(staging_dir))
    tables = {
        name: SnapshotTable(spark, folder.path(name), df.schema) for name in routes
    }
    commit = max(table.newest_commit() for table in tables.values()) + 1
    for number, name in enumerate(tables):
        route_dir = f"{staging_dir}/route={number}"
        if not folder.has(route_dir):
            df.limit(0).write.parquet(folder.path(route_dir))
        folder.write_json(
            f"{route_dir}/{_METADATA_FILE}", {"rows": observation.get[name]}
        )
        folder.create(name)
        folder.rename(route_dir, f"{name}/{_format_commit_name(commit)}")
    return [table.read(commit) for table in tables.values()]


def read_routed(
    spark: SparkSession, path: str, names: Iterable[str], schema: str
) -> DataFrame:
    """Read all rows from the last completed :func:`publish_routed`; empty if there is none."""
    tables = [SnapshotTable(spark, f"{path}/{name}", schema) for name in names]
    return reduce(
        DataFrame.union, (table.read(tables[-1].newest_commit()) for table in tables)
    )


def has_snapshot(spark: SparkSession, path: str) -> bool:
    """Return whether a snapshot exists at ``path``."""
    return bool(Folder(spark, path).glob("commit=*"))


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest snapshot at ``path``."""
    folder = Folder(spark, path)
    commits = folder.glob("commit=*")
    if not commits:
        raise FileNotFoundError(f"nothing has been published at {path}")
    return spark.read.parquet(folder.path(commits[-1]))


def publish_if_absent(
    spark: SparkSession, path: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Return the snapshot of a restartable job stage, calling ``build`` only if it is missing."""
    return (
        read_snapshot(spark, path)
        if has_snapshot(spark, path)
        else publish_snapshot(build(), path)
    )
