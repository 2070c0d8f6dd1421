"""Scalable id generation and ranking that avoid moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.operators.joins import lookup_join
from playmart.operators.layout import partition_by_range
from playmart.scratch import checkpoint, materialize
from playmart.session import shuffle_partitions

# monotonically_increasing_id() stores a row's position within its partition in the lower 33 bits.
_POSITION_MASK = 2**33 - 1


def _position_in_partition() -> Column:
    return F.monotonically_increasing_id().bitwiseAND(_POSITION_MASK)


def with_unique_ids(shuffled: DataFrame, id_col: str, after: int = 0) -> DataFrame:
    """Add unique ids greater than ``after`` to a freshly shuffled DataFrame, with no extra pass.

    Ids are interleaved across partitions, so there are few gaps when partitions are similarly
    sized. A retried task reuses its partition's id sequence, so ids are unique but not reproducible.
    """
    stride = shuffle_partitions(shuffled.sparkSession)
    partition_id = F.spark_partition_id()
    partition_error = F.raise_error(f"ids need a frame of at most {stride} partitions")
    offset = F.when(partition_id < stride, partition_id).otherwise(partition_error)
    return shuffled.withColumn(
        id_col, _position_in_partition() * stride + offset + (after + 1)
    )


def with_row_numbers(
    df: DataFrame,
    output_col: str,
    order: Sequence[Column | str],
    keys: Sequence[str] = (),
    after: int = 0,
    arranged: bool = False,
) -> DataFrame:
    """Number the rows in each group of non-null ``keys`` by ``order``, starting at ``after + 1``.

    Equivalent to ``row_number()`` over a window, but a group may be as large as the table: rows are
    range-partitioned and sorted, then offset by the row counts of preceding partitions. The sorted
    partitions are checkpointed, because recomputing them could sample different boundaries.

    Args:
        arranged: whether ``df`` is already range-partitioned by ``keys`` and ``order``.
    """
    partitioned = df if arranged else partition_by_range(df, *keys, *order)
    partitioned = partitioned.sortWithinPartitions(*keys, *order)
    indexed = checkpoint(
        partitioned.withColumns(
            {"_range": F.spark_partition_id(), "_place": _position_in_partition()}
        )
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rows_before = F.coalesce(F.sum(F.count("*")).over(preceding_window), F.lit(0))
    offsets = indexed.groupBy(*keys, "_range").agg(
        (rows_before - F.min("_place")).alias("_shift")
    )
    if keys:
        with_offsets = lookup_join(indexed, materialize(offsets), [*keys, "_range"])
    else:
        # Safe to broadcast: there is only one offset per shuffle partition.
        with_offsets = indexed.join(F.broadcast(offsets), "_range")
    row_number = F.col("_place") + F.col("_shift") + (after + 1)
    return with_offsets.select(*df.columns, row_number.alias(output_col))


def top_per_group(
    df: DataFrame,
    rank_col: str,
    order: Sequence[Column | str],
    keys: Sequence[str],
    limit: int,
) -> DataFrame:
    """Return the first ``limit`` rows per group by ``order``, with a 1-based rank in ``rank_col``.

    Spark applies the limit in every task before the shuffle, so skewed groups stay small.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, rank).filter(F.col(rank_col) <= limit)
