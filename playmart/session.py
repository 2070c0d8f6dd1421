"""SparkSession helpers. Only the CLI creates a session; the library accepts any session."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

Result = TypeVar("Result")

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Start a session. Master, memory and shuffle partitions are left to ``spark-submit``."""
    settings = {**SESSION_SETTINGS, **(overrides or {})}
    spark = SparkSession.builder.appName("playmart").config(map=settings).getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def clone_session(spark: SparkSession) -> SparkSession:
    """Return an isolated session with the same tables and configuration."""
    return SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before AQE coalesces small ones."""
    static = spark.conf.get("spark.sql.shuffle.partitions")
    adaptive = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return max(int(static), int(adaptive or 0))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if broadcasts are turned off."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, as shown by ``explain("cost")``. No job is run."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_plain_scan(df: DataFrame) -> bool:
    """Return whether ``df`` only filters and projects a file scan (no join, shuffle or cache)."""
    plan = df._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    return plan.nodeName() == "LogicalRelation"


def set_table_columns(spark: SparkSession, table: str, schema: StructType) -> None:
    """Replace a Parquet table's data schema in the catalog, which no SQL command supports."""
    state = spark._jsparkSession.sessionState()
    table_id = state.sqlParser().parseTableIdentifier(table)
    state.catalog().alterTableDataSchema(
        table_id, spark._jsparkSession.parseDataType(schema.json())
    )
    spark.catalog.refreshTable(table)


@contextmanager
def started_together(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> Iterator[list[Future[Result]]]:
    """Submit independent Spark actions concurrently, yield their futures and wait on exit."""
    with ThreadPoolExecutor() as pool:
        yield [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with started_together(spark, actions) as futures:
        return [future.result() for future in futures]
