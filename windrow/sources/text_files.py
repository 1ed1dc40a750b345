"""Small files with fixed names, for the people and tools that read experiment folders.

Spark's writers choose their own file names, so these files go through Arrow's file systems, which
also work on executors.
"""

import copy
import posixpath
import shutil
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from windrow.sources.filesystem import Folder, generate_staging_name
from windrow.workspace import get_parallelism, generate_scratch_path


class TextFolder:
    """A folder whose files are replaced atomically. Serializable for use on executors."""

    def __init__(self, spark: SparkSession, path: str):
        self.uri = Folder(spark, path).uri
        arrow_uri = quote(self.uri, safe=":/@").replace("s3a://", "s3://", 1)
        self._files, self._root = fs.FileSystem.from_uri(arrow_uri)

    @classmethod
    def holding(cls, spark: SparkSession, file_path: str) -> tuple["TextFolder", str]:
        """Return the parent folder and base name of an existing file."""
        path, name = posixpath.split(file_path)
        folder = cls(spark, path or ".")
        if not folder.exists(name):
            raise FileNotFoundError(file_path)
        return folder, name

    def _path(self, name: str) -> str:
        if ".." in name.split("/"):
            raise ValueError(f"{name!r} points outside {self.uri}")
        return f"{self._root}/{name}"

    def subfolder(self, name: str | int) -> "TextFolder":
        child = copy.copy(self)
        child.uri, child._root = f"{self.uri}/{name}", self._path(str(name))
        return child

    def exists(self, name: str) -> bool:
        return self._files.get_file_info(self._path(name)).is_file

    def names(self) -> list[str]:
        """List the folder's file names in sorted order, without recursing."""
        entries = self._files.get_file_info(
            fs.FileSelector(self._root, allow_not_found=True)
        )
        return sorted(entry.base_name for entry in entries if entry.is_file)

    def open(self, name: str) -> pa.NativeFile:
        """Open a seekable stream of the file's raw bytes."""
        return self._files.open_input_file(self._path(name))

    def read(self, name: str) -> str:
        with self.open(name) as source:
            return source.read().decode()

    @contextmanager
    def writing(self, name: str) -> Iterator[pa.NativeFile]:
        """Yield a stream to a staging file, which is renamed to ``name`` if the block succeeds."""
        parent_dir = posixpath.dirname(self._path(name))
        staging_path = f"{parent_dir}/{generate_staging_name()}"
        self._files.create_dir(parent_dir)
        with self._files.open_output_stream(staging_path) as sink:
            yield sink
        self._files.move(staging_path, self._path(name))

    def write(self, name: str, text: str) -> None:
        with self.writing(name) as sink:
            sink.write(text.encode())


def write_documents(documents_df: DataFrame, path: str) -> None:
    """Write each row's ``text`` to its ``file_path`` under ``path``, in parallel.

    Writes are idempotent, so task retries are safe.
    """
    spark = documents_df.sparkSession
    folder = TextFolder(spark, path)

    def write_partition(rows) -> None:
        for file_path, text in rows:
            folder.write(file_path, text)

    # Each file needs its own request, so even small inputs benefit from using all cores.
    repartitioned_df = documents_df.select("file_path", "text").repartition(
        get_parallelism(spark), "file_path"
    )
    repartitioned_df.foreachPartition(write_partition)


def format_csv_line(columns: Sequence[str]) -> Column:
    """Format ``columns`` as an unquoted CSV line, with nulls as empty fields."""
    return F.array_join(
        F.array(*(F.col(name).cast("string") for name in columns)), ",", ""
    )


def write_lines(
    lines_df: DataFrame, path: str, name: str, header_lines: Sequence[str] = ()
) -> str:
    """Write a sorted text column to a single file ``name`` under ``path`` and return its URI.

    Spark writes part files in parallel. They are then streamed into the file, not held in memory.
    """
    spark = lines_df.sparkSession
    parts_folder = TextFolder(spark, generate_scratch_path(spark, "parts"))
    folder = TextFolder(spark, path)
    lines_df.write.text(parts_folder.uri, compression="none")
    with folder.writing(name) as sink:
        sink.write("".join(f"{line}\n" for line in header_lines).encode())
        for part_name in parts_folder.names():
            if part_name.startswith("part-"):
                with parts_folder.open(part_name) as source:
                    shutil.copyfileobj(source, sink)
    return f"{folder.uri}/{name}"


def write_csv(df: DataFrame, path: str, name: str, order: Sequence[str]) -> DataFrame:
    """Write a numeric report as a single CSV file with a header and read it back."""
    lines_df = df.orderBy(*order).select(format_csv_line(df.columns))
    output_uri = write_lines(lines_df, path, name, [",".join(df.columns)])
    return df.sparkSession.read.csv(output_uri, df.schema, header=True)


def write_report(
    df: DataFrame, path: str, name: str, title: str, order: Sequence[str]
) -> None:
    """Write a human-readable report as a fixed-width table."""
    width = max(12, *map(len, df.columns)) + 2

    def format_cell(column: str, data_type: str) -> Column:
        text = F.format_string("%.6f" if data_type == "double" else "%s", column)
        return F.format_string(
            f" %{width - 1}s", F.when(F.isnull(column), "-").otherwise(text)
        )

    header = "".join(column.rjust(width) for column in df.columns)
    lines_df = df.orderBy(*order).select(
        F.concat(*(format_cell(*column) for column in df.dtypes))
    )
    write_lines(lines_df, path, name, [title, "", header, "-" * len(header)])
