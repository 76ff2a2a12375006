"""File operations used by tables and streams, on any Hadoop-compatible file system."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Folder:
    """A Hadoop FileSystem wrapper that resolves file and subdirectory names relative to `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._root = self._path(root)
        self._system = self._root.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    @property
    def full_path(self) -> str:
        """The root's absolute path, without scheme and host."""
        return self._system.makeQualified(self._root).toUri().getPath()

    def children(self, name: str = ".") -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it does not exist."""
        statuses = self._system.listStatus(self._at(name)) if self.exists(name) else []
        return sorted(status.getPath().getName() for status in statuses)

    def exists(self, name: str) -> bool:
        return self._system.exists(self._at(name))

    def size(self, name: str) -> int:
        return self._system.getContentSummary(self._at(name)).getLength()

    def create(self, name: str, text: str = "") -> None:
        """Write a new file. Fails if it exists, so two writers cannot claim the same directory."""
        stream = self._system.create(self._at(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read(self, name: str) -> str:
        stream = self._system.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, staging_name: str, name: str) -> None:
        """Rename a fully written staging file or directory to its final name."""
        if not self._system.rename(self._at(staging_name), self._at(name)):
            raise OSError(f"Could not publish {self._at(name)}")

    def remove(self, name: str) -> None:
        self._system.delete(self._at(name), True)

    def _at(self, name: str):
        return self._path(self._root, name)
