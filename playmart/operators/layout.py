"""Partitioning helpers that distribute rows across tasks and output files before a write."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DatetimeType, IntegralType

from playmart.functions.times import epoch_micros
from playmart.session import is_plain_scan, shuffle_partitions

_SAMPLES_PER_RANGE = 200
_MAX_SAMPLE_SIZE = 1_000_000
# Minimum rows per range when splitting for parallelism, and target rows per output file.
_ROWS_PER_TASK = 20_000
_ROWS_PER_FILE = 2_000_000


def with_origin(rows: DataFrame) -> DataFrame:
    """Add ``_origin``, a hash based on each row's source position, for salting hot keys.

    Unlike a random salt, it is deterministic across task retries. File scans have a stable row
    order, so each block of 1,024 rows gets its own value. After a shuffle only the partition id is
    stable, so it is combined with a hash of the row's integer and datetime columns.
    """
    if is_plain_scan(rows):
        return rows.withColumn(
            "_origin", F.hash(F.shiftright(F.monotonically_increasing_id(), 10))
        )
    exact_types = (IntegralType, DatetimeType)
    hash_cols = [
        field.name for field in rows.schema if isinstance(field.dataType, exact_types)
    ]
    return rows.withColumn(
        "_origin", F.hash(F.lit(0), *hash_cols).bitwiseXOR(F.spark_partition_id())
    )


def partition_by_range(
    rows: DataFrame, *order: Column | str, parts: int | None = None
) -> DataFrame:
    """Range-partition ``rows`` by ``order``. Partitions overlap only at their boundary values.

    ``_origin`` breaks ties, so a hot value is split across tasks like any other range. Spark
    evaluates ``rows`` twice, first to sample the boundaries; ``TimeRanges`` avoids that.
    """
    partition_args = [] if parts is None else [parts]
    return (
        with_origin(rows)
        .repartitionByRange(*partition_args, *order, "_origin")
        .drop("_origin")
    )


class TimeRanges:
    """A range partitioner based on sampled quantiles of a timestamp column in ``reference_df``.

    Use it to partition an expensive DataFrame using a cheap one with a similar time distribution.
    """

    def __init__(self, reference_df: DataFrame, column: str) -> None:
        spark = reference_df.sparkSession
        n_rows = reference_df.count()
        parallelism = min(
            spark.sparkContext.defaultParallelism, n_rows // _ROWS_PER_TASK
        )
        n_partitions = min(
            shuffle_partitions(spark),
            max(parallelism, math.ceil(n_rows / _ROWS_PER_FILE)),
        )
        self._position = F.coalesce(epoch_micros(column), F.lit(-(2**63)))
        self._bounds = np.empty(0, np.int64)
        if n_partitions > 1:
            fraction = (
                min(_SAMPLES_PER_RANGE * n_partitions, _MAX_SAMPLE_SIZE, n_rows)
                / n_rows
            )
            sample = np.sort(
                reference_df.sample(fraction, seed=1)
                .select(self._position)
                .toArrow()[0]
            )
            self._bounds = sample[
                len(sample) * np.arange(1, n_partitions) // n_partitions
            ]

    @property
    def has_hot_moment(self) -> bool:
        """Whether a single timestamp, or null, fills at least one whole range."""
        return len(np.unique(self._bounds)) < len(self._bounds)

    def split(self, rows: DataFrame) -> DataFrame:
        """Repartition by range, nulls first. Only hot timestamps span multiple partitions."""
        n_bounds = len(self._bounds)
        partition_id = F.col("_part")
        position = F.col("_position")
        bounds = _numeric_array_literal(self._bounds)
        assigned = rows.withColumns({"_position": self._position, "_part": F.lit(0)})
        # Binary search for the number of bounds below each row's timestamp.
        for step in reversed([2**bit for bit in range(n_bounds.bit_length())]):
            above_bound = F.get(bounds, partition_id + (step - 1)) < position
            assigned = assigned.withColumn(
                "_part", partition_id + F.when(above_bound, step).otherwise(0)
            )
        if self.has_hot_moment:
            n_equal = np.searchsorted(self._bounds, self._bounds, "right") - np.arange(
                n_bounds
            )
            salt = F.pmod(
                "_origin", F.get(_numeric_array_literal(n_equal), partition_id) + 1
            ).cast("int")
            offset = F.when(F.get(bounds, partition_id) == position, salt).otherwise(0)
            assigned = with_origin(assigned).withColumn("_part", partition_id + offset)
        return (
            assigned.select(*rows.columns, partition_id)
            .repartitionById(n_bounds + 1, partition_id)
            .drop("_part")
        )


def _numeric_array_literal(values: np.ndarray) -> Column:
    """Build an array literal from a delimited string to avoid one JVM call per element."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<long>")


def partition_by_group(rows: DataFrame, group: Column) -> DataFrame:
    """Rebalance into evenly sized partitions by ``group``, splitting only oversized groups."""
    return rows.withColumn("_group", group).hint("rebalance", "_group").drop("_group")


def bucket_number(key: str, buckets: int) -> Column:
    """Return the bucket id that Spark assigns to ``key`` in a bucketed table."""
    return F.pmod(F.hash(key), F.lit(buckets))
