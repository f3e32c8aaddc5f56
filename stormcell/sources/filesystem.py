"""Path operations for any Hadoop-compatible file system (local, HDFS or an object store)."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


class Location:
    """A file or directory, resolved using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = path

    def absolute_path(self) -> str:
        """Return the absolute path, without scheme or host."""
        return self._system.makeQualified(self._path).toUri().getPath().rstrip("/")

    def qualified(self) -> str:
        """Return the fully qualified path, with scheme and host, so it resolves the same way on every node."""
        return self._system.makeQualified(self._path).toString()

    def uri(self) -> str:
        """Return the fully qualified path as a percent-encoded URI."""
        return self._system.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def child_names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        )

    def partition_values(self, column: str) -> list[str]:
        """Return the partition values of the ``<column>=<value>`` subdirectories."""
        prefix = f"{column}="
        return [
            name.removeprefix(prefix)
            for name in self.child_names()
            if name.startswith(prefix)
        ]

    def matches(self) -> list[str]:
        """Expand this path as a glob and return the matching absolute paths."""
        return [
            entry.getPath().toUri().getPath().rstrip("/")
            for entry in self._system.globStatus(self._path) or ()
        ]

    def parent(self) -> Location:
        return Location(
            self._spark, self._system.makeQualified(self._path).getParent().toString()
        )

    def move_to(self, target: Location) -> None:
        """Rename to ``target``, which must not exist. On HDFS and local disks this is atomic."""
        if target.exists():
            raise FileExistsError(target.path)
        target.parent().make_folder()
        if not self._system.rename(self._path, target._path):
            raise OSError(f"could not move {self.path} to {target.path}")

    @contextmanager
    def temporary_child(self, prefix: str) -> Iterator[str]:
        """Create a temporary subdirectory, yield its path and delete it on exit."""
        temp_dir = Location(self._spark, f"{self.path}/{prefix}-{uuid.uuid4().hex}")
        temp_dir.make_folder()
        try:
            yield temp_dir.path
        finally:
            temp_dir._system.delete(temp_dir._path, True)

    def read_text(self) -> str:
        """Return the contents of a small UTF-8 file."""
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create a small UTF-8 file, failing if it already exists."""
        stream = self._system.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()


class UniqueFolder:
    """A uniquely named directory under ``parent``, guaranteed to contain only this run's output."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self._spark = spark
        self.name = uuid.uuid4().hex
        self.path = f"{parent}/{self.name}"

    def remove(self, subdir: str) -> None:
        """Recursively delete a subdirectory."""
        if ".." in subdir.split("/"):
            raise ValueError(f"{subdir} is not below {self.path}")
        target = Location(self._spark, f"{self.path}/{subdir}")
        target._system.delete(target._path, True)


def list_input_files(scan: DataFrame) -> DataFrame:
    """Return all input files of a scan, including empty ones, in a ``uri`` column.

    Equivalent to ``scan.inputFiles()``, but avoids fetching the names into Python with one Py4J call per file.
    """
    spark = scan.sparkSession
    uris = getattr(spark._jvm, "scala.collection.immutable.ArraySeq").unsafeWrapArray(
        scan._jdf.inputFiles()
    )
    encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(uris, encoder).toDF(), spark
    ).toDF("uri")
