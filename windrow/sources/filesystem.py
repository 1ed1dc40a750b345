"""Listing, renaming and JSON metadata helpers for any file system that Spark can resolve."""

import json
import re
import uuid
from contextlib import closing

from pyspark.sql import SparkSession


def generate_staging_name() -> str:
    """Return a unique name for staged output. Spark readers skip underscore-prefixed names."""
    return f"_pending-{uuid.uuid4().hex}"


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def list_file_metadata(spark: SparkSession, path: str) -> dict[str, str]:
    """Return the size and modification time of each data file at or under ``path``."""
    files = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    metadata_expr = "concat(length, '@', unix_micros(modificationTime))"
    return dict(files.selectExpr("path", metadata_expr).collect())


class Folder:
    """A directory that may not exist yet. All names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop = spark._jvm.org.apache.hadoop
        self._to_path = self._hadoop.fs.Path
        root = self._to_path(path)
        self._files = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri = self._files.makeQualified(root).toString()

    def path(self, name: str) -> str:
        return f"{self.uri}/{name}"

    def _entry(self, name: str):
        return self._to_path(self.path(name))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match ``pattern``."""
        statuses = self._files.globStatus(
            self._to_path(f"{escape_glob(self.uri)}/{pattern}")
        )
        if not statuses:
            return []
        paths = self._hadoop.fs.FileUtil.stat2Paths(statuses)
        return sorted(path.toString()[len(self.uri) + 1 :] for path in paths)

    def has(self, name: str) -> bool:
        return self._files.exists(self._entry(name))

    def write_json(self, name: str, content: dict) -> None:
        """Create a small JSON file. It is safe to read only after its directory is renamed."""
        with closing(self._files.create(self._entry(name), False)) as stream:
            stream.write(json.dumps(content).encode())

    def read_json(self, name: str) -> dict:
        """Read a file written by :meth:`write_json`, or return an empty dict if it is missing."""
        if not self.has(name):
            return {}
        with closing(self._files.open(self._entry(name))) as stream:
            return json.loads(stream.readAllBytes())

    def create(self, name: str = ".") -> None:
        """Create a subdirectory, or the directory itself, if it does not exist."""
        self._files.mkdirs(self._entry(name))

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry in a single operation. The destination must not exist."""
        if self._files.exists(self._entry(new_name)):
            raise FileExistsError(self.path(new_name))
        if not self._files.rename(self._entry(name), self._entry(new_name)):
            raise OSError(f"could not rename {self.path(name)} to {new_name}")

    def remove_at_exit(self) -> None:
        """Mark a scratch directory created by this application for deletion on exit."""
        self._files.deleteOnExit(self._to_path(self.uri))
