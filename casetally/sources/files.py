"""Lightweight metadata operations on any Hadoop-compatible file system (HDFS, S3, local, ...)."""

import uuid

from pyspark.sql import SparkSession


class Location:
    """A file or folder path, resolved using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def children(self) -> list[str]:
        """List entry names that Spark does not treat as hidden; empty if the folder is missing."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        self.create(text.encode())

    def create(self, content: bytes) -> None:
        """Create this file atomically. It must not already exist."""
        temp_path = Location(
            self._spark, f"{self._path.getParent()}/_draft-{uuid.uuid4().hex}"
        )._path
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists() or not self._system.rename(temp_path, self._path):
            raise FileExistsError(str(self._path))

    def discard_file(self) -> None:
        """Delete this file non-recursively. Use only for files written by the current run."""
        self._system.delete(self._path, False)

    def create_scratch_folder(self) -> None:
        """Create this folder and delete it on application exit. It must not already exist."""
        if self.exists():
            raise FileExistsError(str(self._path))
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)
