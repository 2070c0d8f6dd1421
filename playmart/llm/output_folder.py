"""Manifest-based commit protocol for output files written directly by tasks.

Each task writes to a temporary file and renames it on completion. Retries are idempotent: they
write the same bytes to the same name. Readers rely on the manifest, which is committed last with a
single rename, so they see either all of a run's output or none of it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession

from playmart.files import SharedPath

_BUFFER_BYTES = 2**20


def create_output_folder(spark: SparkSession, folder: str) -> str:
    """Create ``folder``, which must be new or empty, and return its full URI."""
    path = SharedPath(spark, str(folder))
    if path.names():
        raise FileExistsError(f"{path.uri} is not empty")
    path.make_folder()
    return path.uri


def commit_manifest(manifest: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``manifest`` to the folder, commit it by renaming it to ``name`` and read it back."""
    spark = manifest.sparkSession
    root = SharedPath(spark, folder)
    temp_path = root / _make_temp_name(name)
    manifest.write.parquet(temp_path.uri)
    temp_path.move_to(root / name)
    return read_manifest(spark, folder, name)[1]


def read_manifest(spark: SparkSession, folder: str, name: str) -> tuple[str, DataFrame]:
    """Return the full URI and the manifest of a committed folder."""
    root = SharedPath(spark, str(folder))
    if not (root / name).exists():
        raise FileNotFoundError(
            f"{root.uri} has no {name}; it was not written to the end"
        )
    return root.uri, spark.read.parquet((root / name).uri)


class TaskFileSystem:
    """Task-side access to the output folder, on any file system that pyarrow supports."""

    def __init__(self, uri: str) -> None:
        if uri.startswith("file:"):
            self._files = LocalFileSystem()
            self._root = uri.removeprefix("file:")
        else:
            self._files, self._root = FileSystem.from_uri(
                uri.replace("s3a://", "s3://", 1)
            )

    def open(self, name: str) -> pa.NativeFile:
        return self._files.open_input_file(f"{self._root}/{name}")

    @contextmanager
    def create(self, name: str) -> Iterator[pa.NativeFile]:
        """Yield a stream to a temporary file, renamed to ``name`` only if the block succeeds."""
        temp_path = f"{self._root}/{_make_temp_name(name)}"
        try:
            with self._files.open_output_stream(
                temp_path, None, _BUFFER_BYTES
            ) as stream:
                yield stream
        except BaseException:
            with suppress(OSError):
                self._files.delete_file(temp_path)
            raise
        self._files.move(temp_path, f"{self._root}/{name}")


def _make_temp_name(name: str) -> str:
    return f"{name}.{uuid.uuid4().hex}.tmp"
