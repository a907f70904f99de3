"""File operations that the DataFrame API lacks, implemented with the session's Hadoop FileSystem API."""

import json
from collections.abc import Iterator
from functools import cached_property
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class Location:
    """A path on HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def __repr__(self) -> str:
        return self.path

    @property
    def name(self) -> str:
        return self.path.rsplit("/", 1)[-1]

    def exists(self) -> bool:
        fs, path = self._resolved
        return fs.exists(path)

    def children(self) -> list[str]:
        """List the entry names in this directory, or return an empty list if it does not exist."""
        fs, path = self._resolved
        return (
            [status.getPath().getName() for status in fs.listStatus(path)]
            if fs.exists(path)
            else []
        )

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme."""
        fs, path = self._resolved
        return fs.makeQualified(path).toString()

    def file_sizes(self) -> Iterator[tuple[str, int]]:
        """Recursively yield (relative path, size) for each file Spark would read, listing one directory at a time."""
        fs, path = self._resolved
        if not fs.exists(path):
            return
        if (root_status := fs.getFileStatus(path)).isFile():
            yield "", root_status.getLen()
            return
        for status in fs.listStatus(path):
            name = status.getPath().getName()
            if name.startswith(("_", ".")):
                continue
            if status.isFile():
                yield name, status.getLen()
            else:
                yield from (
                    (f"{name}/{subpath}", size)
                    for subpath, size in (self / name).file_sizes()
                )

    def data_files(self) -> Iterator["Location"]:
        """Iterate over the files at or below this path that Spark would read."""
        return (self / name for name, _ in self.file_sizes())

    def row_groups(self) -> int:
        """Return this Parquet file's row group count, or 0 if its footer is unreadable (a scan will report that)."""
        reader_class = getattr(
            self.spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader"
        )
        try:
            reader = reader_class.open(
                self.spark._jsc.hadoopConfiguration(), self._resolved[1]
            )
        except Py4JJavaError:
            return 0
        try:
            return reader.getRowGroups().size()
        finally:
            reader.close()

    def make_folder(self) -> None:
        fs, path = self._resolved
        fs.mkdirs(path)

    def move_to(self, target: "Location") -> None:
        fs, path = self._resolved
        if not fs.rename(path, target._resolved[1]):
            raise OSError(f"Could not move {self} to {target}")

    def remove(self) -> None:
        """Delete this path recursively. Use only on directories that the caller created in the same run."""
        fs, path = self._resolved
        fs.delete(path, True)

    def read_json(self) -> dict:
        fs, path = self._resolved
        stream = fs.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, content: dict) -> None:
        """Write a small JSON file atomically by renaming a temporary file."""
        temp_file = Location(self.spark, f"{self.path}.{uuid4().hex}.pending")
        fs, path = temp_file._resolved
        stream = fs.create(path, False)
        try:
            stream.write(json.dumps(content, indent=1).encode())
        finally:
            stream.close()
        temp_file.move_to(self)

    @cached_property
    def _resolved(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
