"""Operations on Hadoop-compatible file systems that Spark has no API for."""

from __future__ import annotations

from collections.abc import Iterable
from hashlib import sha256
from uuid import uuid4

from pyspark.sql import SparkSession


def join_path(base_path: str, *segments: str) -> str:
    return "/".join([str(base_path).rstrip("/"), *segments])


def compute_files_fingerprint(spark: SparkSession, locations: Iterable[str]) -> str:
    """Hash the path, size and modification time of all files at or under ``locations``."""
    path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    pending = [path_class(location) for location in locations]
    file_stats = []
    while pending:
        path = pending.pop()
        for status in path.getFileSystem(hadoop_conf).listStatus(path):
            if status.isDirectory():
                pending.append(status.getPath())
            else:
                file_stats.append(
                    (
                        str(status.getPath()),
                        status.getLen(),
                        status.getModificationTime(),
                    )
                )
    return sha256(repr(sorted(file_stats)).encode()).hexdigest()[:16]


class Folder:
    """A directory on shared storage. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        root_path = self._path_class(str(location))
        self._files = root_path.getFileSystem(hadoop_conf)
        # Qualify the path, since Spark's catalog resolves relative paths against the warehouse.
        self.location = self._files.makeQualified(root_path).toString()

    def path(self, name: str) -> str:
        return join_path(self.location, name)

    def exists(self, name: str) -> bool:
        return self._files.exists(self._hadoop_path(name))

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._files.getContentSummary(self._hadoop_path(name)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._hadoop_path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically, never overwriting an existing file."""
        temp_path = self._hadoop_path(f"{name}.{uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(name) or not self._files.rename(
            temp_path, self._hadoop_path(name)
        ):
            raise FileExistsError(self.path(name))

    def remove(self) -> None:
        """Delete the directory recursively. Use only on scratch directories created in this run."""
        self._files.delete(self._path_class(self.location), True)

    def _hadoop_path(self, name: str):
        return self._path_class(self.path(name))
