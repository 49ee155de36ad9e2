"""Small-file operations on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Files:
    """Hadoop FileSystem wrapper for ``path``. For metadata only: table data goes through Spark."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._system = self._path(path).getFileSystem(hadoop_conf)

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Qualify ``path`` with its scheme and authority, so it resolves the same on every node."""
        return self._system.makeQualified(self._path(path)).toString()

    def uri(self, path: str) -> str:
        return self._system.makeQualified(self._path(path)).toUri().toASCIIString()

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def entries(self, directory: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        statuses = self._system.listStatus(self._path(directory))
        return sorted(status.getPath().getName() for status in statuses)

    def names(self, directory: str) -> list[str]:
        """Return ``entries``, excluding the hidden names that Spark also ignores."""
        return [
            name for name in self.entries(directory) if not name.startswith(("_", "."))
        ]

    def make_folder(self, directory: str) -> None:
        if not self.exists(directory):
            self._system.mkdirs(self._path(directory))

    def move(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, which must not already exist."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"Could not move {source} to {target}.")

    def remove(self, path: str) -> None:
        self._system.delete(self._path(path), True)

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        self.create(path, text.encode())

    def create(self, path: str, content: bytes) -> None:
        """Create a file atomically, so that readers never see a partial write."""
        temp_path = f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_path, path)
