"""Range partitioning into shards of equal byte size, using histogram sort.

Each round computes exact byte counts between candidate boundaries across all partitions, and
refines only the intervals where no boundary is within tolerance yet. The rounds read only keys and
sizes; full rows are shuffled once, at the end. There is no sampling, so the shards are
deterministic regardless of input partitioning.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playmart.llm.columns import column
from playmart.operators.relational import create_literal_df
from playmart.scratch import materialize, release
from playmart.session import shuffle_partitions

# Maximum number of intervals refined per round, and the number of subintervals for each.
_INTERVALS_PER_ROUND = 1024
_FANOUT = 256
# Relative size tolerance for ranges that are only used to balance load across tasks.
_TASK_TOLERANCE = 0.2


class RangeBoundary(NamedTuple):
    """A split point between key ranges, with the number of rows that have a smaller key."""

    key: bytes
    rows_below: int


class _Interval(NamedTuple):
    low: bytes
    high: bytes
    n_rows: int
    n_bytes: int


class Histogram:
    """Row sizes by binary key, materialized separately from the rows until the context exits.

    A null key is treated as empty, and a null or negative size as zero.
    """

    def __init__(self, rows: DataFrame, key: Column, size: Column) -> None:
        weight = F.greatest(size.cast("long"), F.lit(0))
        self._sizes = materialize(
            rows.select(_to_binary_key(key).alias("key"), weight.alias("size"))
        )
        self._whole = self._count([])
        self.n_bytes = sum(interval.n_bytes for interval in self._whole)

    def __enter__(self) -> Histogram:
        return self

    def __exit__(self, *exc_info: object) -> None:
        release(self._sizes)

    def splitters(self, targets: Sequence[tuple[float, float]]) -> list[RangeBoundary]:
        """Find a boundary for each ``(quantile, tol)`` target, with quantiles weighted by bytes.

        The error is at most ``tol``, as a fraction of total bytes, or else half the bytes of a
        single key.
        """
        if not self._whole:
            return [RangeBoundary(b"", 0)] * len(targets)
        resolved: dict[int, RangeBoundary] = {}
        intervals = self._whole
        while to_refine := self._settle(targets, intervals, resolved):
            probes = {
                edge
                for low, high, *_ in to_refine
                for edge in (low, _successor_key(high))
            }
            for low, high, *_ in to_refine[:_INTERVALS_PER_ROUND]:
                probes.update(_interpolate_keys(low, high))
            intervals = self._count(sorted(probes))
        return [resolved[target_idx] for target_idx in range(len(targets))]

    def even_keys(self, n_ranges: int) -> list[bytes]:
        """Return boundary keys that roughly balance the load across ``n_ranges`` tasks."""
        targets = [
            (i / n_ranges, _TASK_TOLERANCE / n_ranges / 2) for i in range(1, n_ranges)
        ]
        return sorted({splitter.key for splitter in self.splitters(targets)})

    def _settle(
        self,
        targets: Sequence[tuple[float, float]],
        intervals: list[_Interval],
        resolved: dict[int, RangeBoundary],
    ) -> list[_Interval]:
        """Record satisfied targets in ``resolved`` and return the intervals left to refine."""
        edges = [
            *(interval.low for interval in intervals),
            _successor_key(intervals[-1].high),
        ]
        rows_below = [0, *accumulate(interval.n_rows for interval in intervals)]
        bytes_below = [0, *accumulate(interval.n_bytes for interval in intervals)]
        to_refine = set()
        for target_idx, (quantile, tol) in enumerate(targets):
            if target_idx in resolved:
                continue
            target_bytes = quantile * self.n_bytes
            i = min(bisect_right(bytes_below, target_bytes), len(intervals)) - 1
            error, edge = min(
                (abs(bytes_below[edge] - target_bytes), edge) for edge in (i, i + 1)
            )
            if error <= tol * self.n_bytes or intervals[i].low == intervals[i].high:
                resolved[target_idx] = RangeBoundary(edges[edge], rows_below[edge])
            else:
                to_refine.add(intervals[i])
        return sorted(to_refine)

    def _count(self, probes: list[bytes]) -> list[_Interval]:
        """Return the non-empty intervals between probes, each narrowed to its min and max key."""
        interval = assign_range_index(F.col("key"), probes).alias("interval")
        aggs = [F.min("key"), F.max("key"), F.count("*"), F.sum("size")]
        stats = (
            self._sizes.select(interval, "*").groupBy("interval").agg(*aggs).collect()
        )
        return sorted(
            _Interval(bytes(low), bytes(high), *sums) for _, low, high, *sums in stats
        )


def assign_range_index(key: Column, boundaries: Sequence[bytes]) -> Column:
    """Return the number of sorted ``boundaries`` less than or equal to a non-null binary key."""
    if not boundaries:
        return F.lit(0)
    boundary_array = np.array(boundaries, object)

    def search(keys: pa.Array) -> pa.Array:
        indices = np.searchsorted(
            boundary_array, keys.to_numpy(zero_copy_only=False), "right"
        )
        return pa.array(indices, pa.int32())

    return F.arrow_udf(search, "int")(key)


def shard_by_bytes(
    rows: DataFrame, n_shards: int, key: Column, size: Column, tolerance: float = 0.01
) -> DataFrame:
    """Range-partition rows by ``key`` into sorted shards of equal total ``size``.

    Adds ``shard`` and ``slot``, the row's position in its shard. Both are zero-based and
    contiguous. Each shard is within ``tolerance`` of the mean size, unless the rows of a single key
    exceed that margin: ties and duplicate rows get adjacent slots in the same shard. Append an id
    to the key to allow a large group to be split. Small inputs may leave some shards empty.
    Null keys sort first, and null sizes count as zero.

    Each shard is sorted in several partitions, to keep parallelism high when there are few shards.

    Args:
        key: a string or binary column; use ``columns.sort_key`` to build one from integers.
    """
    if n_shards < 1 or not 0 <= tolerance < 1:
        raise ValueError(
            "n_shards must be positive, and tolerance at least 0 and below 1"
        )
    spark = rows.sparkSession
    parts_per_shard = math.ceil(shuffle_partitions(spark) / n_shards)
    n_parts = n_shards * parts_per_shard
    shard_targets = [
        (i / n_shards, tolerance / n_shards / 2) for i in range(1, n_shards)
    ]
    intra_shard_splits = (i for i in range(n_parts) if i % parts_per_shard)
    part_targets = [
        (i / n_parts, _TASK_TOLERANCE / n_parts / 2) for i in intra_shard_splits
    ]
    with Histogram(rows, key, size) as histogram:
        splitters = histogram.splitters([*shard_targets, *part_targets])

    shard_starts = [
        0,
        *sorted(splitter.rows_below for splitter in splitters[: len(shard_targets)]),
    ]
    sorted_splitters = sorted(set(splitters))
    partitions = []
    for part_id, start in enumerate(
        [0, *(splitter.rows_below for splitter in sorted_splitters)]
    ):
        shard = bisect_right(shard_starts, start) - 1
        partitions.append((part_id, shard, start - shard_starts[shard]))
    layout_df = create_literal_df(
        spark, partitions, StructType.fromDDL("part int, shard int, first long")
    )

    data_cols = rows.drop("shard", "slot").columns
    keyed_df = rows.select(
        F.struct(*map(column, data_cols)).alias("row"), _to_binary_key(key).alias("key")
    )
    part_id = assign_range_index(
        F.col("key"), [splitter.key for splitter in sorted_splitters]
    )
    shuffled_df = keyed_df.withColumn("part", part_id).repartitionById(
        len(partitions), "part"
    )
    row_idx = F.row_number().over(Window.partitionBy("part").orderBy("key")) - 1
    # The layout has only one row per task, so it is small enough to broadcast.
    ranked_df = shuffled_df.withColumn("place", row_idx).join(
        F.broadcast(layout_df), "part", "left"
    )
    return ranked_df.select(
        "row.*", "shard", (F.col("first") + F.col("place")).alias("slot")
    )


def _to_binary_key(key: Column) -> Column:
    return F.coalesce(key.cast("binary"), F.lit(b""))


def _successor_key(key: bytes) -> bytes:
    return key + b"\0"


def _interpolate_keys(low: bytes, high: bytes) -> list[bytes]:
    """Return evenly spaced keys in ``(low, high]``, treating keys as base-256 fractions."""
    width = max(len(low), len(high))
    start, end = (int.from_bytes(key.ljust(width, b"\0")) for key in (low, high))
    steps = (end - (end - start) * step // _FANOUT for step in range(1, _FANOUT))
    return [min(step.to_bytes(width), high) for step in steps]
