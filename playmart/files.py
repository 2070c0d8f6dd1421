"""Access to small metadata files through the cluster's Hadoop FileSystem API."""

from __future__ import annotations

import copy
import uuid

from pyspark.sql import SparkSession


class SharedPath:
    """A path accessible from every node in the cluster, such as an HDFS or object-store URI.

    Used for marker files and settings. Table data is only ever read and written by Spark jobs.
    """

    def __init__(self, spark: SparkSession, uri: str) -> None:
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        path = self._new_path(uri)
        self._fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._point_at(self._fs.makeQualified(path).toString())

    def __truediv__(self, name: str) -> SharedPath:
        return copy.copy(self)._point_at(f"{self.uri.rstrip('/')}/{name}")

    def _point_at(self, uri: str) -> SharedPath:
        self.uri = uri
        self._path = self._new_path(uri)
        self._is_temporary = False
        return self

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._path)
        )

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str = "") -> None:
        """Write this file atomically, creating parent directories. Raise if it already exists."""
        if self.exists():
            raise FileExistsError(self.uri)
        write_path = (
            copy.copy(self)._point_at(f"{self.uri}.{uuid.uuid4().hex}")
            if text
            else self
        )
        stream = self._fs.create(write_path._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if text:
            write_path.move_to(self)

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def make_temporary_folder(self) -> None:
        """Create this directory and mark it for deletion on exit. Raise if it already exists."""
        if self.exists():
            raise FileExistsError(self.uri)
        self.make_folder()
        self._fs.deleteOnExit(self._path)
        self._is_temporary = True

    def remove_temporary_folder(self) -> None:
        """Delete the directory created by ``make_temporary_folder`` without waiting for exit."""
        if not self._is_temporary:
            raise PermissionError(f"{self.uri} is not a temporary folder of this run")
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)

    def move_to(self, target: SharedPath) -> None:
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not move {self.uri} to {target.uri}")
