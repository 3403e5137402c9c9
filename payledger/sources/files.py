"""Metadata files and temporary tables on any Hadoop-compatible file system."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from payledger.session import get_checkpoint_dir


class Folder:
    """File operations scoped to one directory. An instance can only delete paths it created."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.location = folder.rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._folder = self._path(folder)
        self._fs = self._folder.getFileSystem(spark._jsc.hadoopConfiguration())
        self._created: set[str] = set()

    def exists(self, name: str) -> bool:
        """Return whether the file or directory exists."""
        return self._fs.exists(self._file(name))

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name matching a glob pattern, or `None`."""
        statuses = self._fs.globStatus(self._file(pattern))
        return statuses[-1].getPath().getName() if statuses else None

    def modified_times(self) -> dict[str, float]:
        """Return each file's modification time in seconds, according to the file system's clock."""
        return {
            status.getPath().getName(): status.getModificationTime() / 1000
            for status in self._fs.listStatus(self._folder)
        }

    def read(self, name: str) -> str:
        """Read a file as text."""
        stream = self._fs.open(self._file(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def reserve(self) -> str:
        """Reserve a unique temporary name for a file or directory that the caller will create."""
        name = f"tmp-{uuid.uuid4().hex}"
        self._created.add(name)
        return name

    def create(self, text: str = "") -> str:
        """Write a small text file under a unique temporary name and return the name."""
        name = self.reserve()
        self._write(name, text, overwrite=False)
        return name

    def touch(self, name: str) -> None:
        """Update the modification time of an empty file written by `create`."""
        self._require_own(name)
        self._write(name, "", overwrite=True)

    def withdraw(self, name: str) -> None:
        """Delete a reserved file or directory."""
        self._require_own(name)
        self._fs.delete(self._file(name), True)
        self._created.discard(name)

    def publish(self, temp_name: str, name: str) -> bool:
        """Rename a reserved path to `name`, or delete it and return `False` if `name` exists.

        This relies on rename, which is atomic on HDFS and POSIX file systems but not object stores.
        """
        self._require_own(temp_name)
        self._fs.mkdirs(self._file(name).getParent())
        if self.exists(name) or not self._fs.rename(
            self._file(temp_name), self._file(name)
        ):
            self.withdraw(temp_name)
            return False
        self._created.discard(temp_name)
        return True

    def publish_table(self, df: DataFrame, name: str) -> None:
        """Stage `df` as Parquet and rename it to `name`, unless an earlier attempt already did."""
        if not self.exists(name):
            temp_name = self.reserve()
            df.write.parquet(f"{self.location}/{temp_name}")
            self.publish(temp_name, name)

    def _require_own(self, name: str) -> None:
        top_level, *subpath_parts = name.split("/")
        if top_level not in self._created or ".." in subpath_parts:
            raise PermissionError(f"{name} was not made by this run")

    def _write(self, name: str, text: str, overwrite: bool) -> None:
        stream = self._fs.create(self._file(name), overwrite)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def _file(self, name: str):
        return self._path(self._folder, name)


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that materializes a DataFrame as Parquet in the checkpoint directory.

    Unlike checkpoints, these tables support column pruning and give Spark accurate size statistics.
    They are deleted when the context exits, so nothing that outlives it may depend on them.
    """
    folder = Folder(spark, get_checkpoint_dir(spark))
    temp_names = []

    def materialize_table(df: DataFrame) -> DataFrame:
        name = folder.reserve()
        temp_names.append(name)
        df.write.parquet(f"{folder.location}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder.location}/{name}")

    try:
        yield materialize_table
    finally:
        for name in temp_names:
            folder.withdraw(name)
