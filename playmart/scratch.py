"""Materialize, cache and checkpoint intermediate results in ways that tolerate executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from playmart.files import SharedPath
from playmart.session import run_concurrently

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scratch_tables: WeakKeyDictionary[DataFrame, SharedPath] = WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Where nothing is configured, a single-machine session gets a temporary folder. A cluster gets
    an error, since its executors could not see each other's files.
    """
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if not folder:
        if context.master != "local" and not context.master.startswith("local["):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="playmart-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession, purpose: str) -> SharedPath:
    """Create an empty folder under the shared folder, deleted when the application exits."""
    folder = SharedPath(
        spark, f"{get_shared_folder(spark)}/playmart-{purpose}-{uuid.uuid4().hex}"
    )
    folder.make_temporary_folder()
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and read them back.

    This truncates the lineage and lets Spark plan later joins with actual sizes, not estimates.
    """
    spark = rows.sparkSession
    folder = create_scratch_folder(spark, "step")
    rows.write.mode("append").parquet(folder.uri)
    materialized_df = spark.read.schema(rows.schema).parquet(folder.uri)
    _scratch_tables[materialized_df] = folder
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the scratch tables of DataFrames returned by ``materialize``, ignoring any others.

    DataFrames derived from a released DataFrame can no longer be computed.
    """
    for df in dfs:
        if folder := _scratch_tables.pop(df, None):
            folder.remove_temporary_folder()


def materialize_and_release(previous_df: DataFrame, next_df: DataFrame) -> DataFrame:
    """Materialize the next state of an iterative computation, then release the previous one."""
    materialized_df = materialize(next_df)
    release(previous_df)
    return materialized_df


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, [partial(materialize, df) for df in dfs]
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed.

    This leaves no files behind, so it suits repeated work in a long-running stream.
    """
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared folder, preserving partitioning and ordering."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()
