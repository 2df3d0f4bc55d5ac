"""File system metadata operations that Spark's readers and writers do not provide."""

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class HadoopPath:
    """A path on any file system supported by the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self._as_path = getattr(spark.sparkContext._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._as_path(location)
        self._files = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def qualified(self) -> str:
        """Return the fully qualified path, including the scheme, as Spark's file sources use it."""
        return self._files.makeQualified(self._path).toString()

    def is_folder(self) -> bool:
        return self.exists() and self._files.getFileStatus(self._path).isDirectory()

    def size_bytes(self) -> int:
        return self._files.getContentSummary(self._path).getLength()

    def matches(self, pattern: str) -> list[str]:
        """Return the paths in this directory that match a glob pattern."""
        statuses = self._files.globStatus(self._as_path(self._path, pattern))
        return [status.getPath().toString() for status in statuses or []]

    def read_bytes(self) -> bytes:
        with closing(self._files.open(self._path)) as stream:
            return bytes(stream.readAllBytes())

    def publish(self, text: str) -> None:
        """Atomically create a file containing ``text``; fail if it already exists."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        with closing(self._files.create(temp_path, False)) as stream:
            stream.write(bytearray(text.encode()))
        if self.exists() or not self._files.rename(temp_path, self._path):
            self._files.delete(temp_path, False)
            raise FileExistsError(self._path.toString())

    def create_temporary(self) -> None:
        """Create a new directory that is deleted when the application ends."""
        if self.exists():
            raise FileExistsError(self._path.toString())
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    def delete_temporary(self) -> None:
        """Immediately delete a directory created by ``create_temporary``; no-op for other paths."""
        if self._files.cancelDeleteOnExit(self._path):
            self._files.delete(self._path, True)

    def delete(self) -> None:
        self._files.delete(self._path, True)
