"""File operations on Spark's configured Hadoop file system. This module never deletes data."""

import re

from pyspark.sql import SparkSession


class Folder:
    """A path wrapper providing file operations that Spark's readers and writers lack."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._at("").getFileSystem(spark._jsc.hadoopConfiguration())

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def _matches(self, pattern: str):
        escaped_path = re.sub(r"([*?\[\]{}\\])", r"\\\1", self.path)
        return (
            self._files.globStatus(self._hadoop_path(f"{escaped_path}/{pattern}")) or []
        )

    def is_local(self) -> bool:
        """Return whether the path is on a local file system rather than HDFS or an object store."""
        return self._files.getUri().getScheme() == "file"

    def exists(self, name: str) -> bool:
        """Return whether ``name`` exists in the folder."""
        return self._files.exists(self._at(name))

    def count(self, pattern: str) -> int:
        """Count the entries matching a glob pattern."""
        return len(self._matches(pattern))

    def names(self, pattern: str) -> list[str]:
        """Return the base names of the entries matching a glob pattern."""
        return [match.getPath().getName() for match in self._matches(pattern)]

    def last(self, pattern: str) -> str | None:
        """Return the full path of the last glob match in sort order, or None if nothing matches."""
        matches = self._matches(pattern)
        return matches[len(matches) - 1].getPath().toString() if len(matches) else None

    def make(self, name: str) -> None:
        """Create a subfolder if it does not exist."""
        if not self.exists(name):
            self._files.mkdirs(self._at(name))

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry, failing if the destination already exists."""
        if self.exists(new_name) or not self._files.rename(
            self._at(name), self._at(new_name)
        ):
            raise FileExistsError(f"could not create {self.path}/{new_name}")

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        stream = self._files.create(self._at(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        """Return the contents of a small text file."""
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()
