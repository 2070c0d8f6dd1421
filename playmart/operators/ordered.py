"""Window computations over groups that are too large for one task.

A standard window sends all rows for a key, such as a shared account, to one task. Here each key's
rows are split into *blocks* along the sort order, such as hours of event time. Windows run within
each block, and only per-block summaries go through the window over the whole key. ``block`` must be
non-decreasing in ``order``, and both ``block`` and the keys must be non-null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_previous(
    df: DataFrame, keys: Sequence[str], block: Column, order: str, value_col: str
) -> DataFrame:
    """Add ``previous_<value_col>``, the lagged value per key (null for each key's first row)."""
    lag_col = f"previous_{value_col}"
    block_window = Window.partitionBy(*keys, "_block").orderBy(order)
    lagged = df.withColumn("_block", block).withColumns(
        {
            lag_col: F.lag(value_col).over(block_window),
            "_opens": F.lag("_block").over(block_window).isNull(),
            "_closes": F.lead("_block").over(block_window).isNull(),
        }
    )
    boundary_rows = lagged.filter(F.col("_opens") | F.col("_closes"))
    lagged_boundaries = boundary_rows.withColumn(
        lag_col, F.lag(value_col).over(Window.partitionBy(*keys).orderBy(order))
    )
    combined = lagged.filter(~F.col("_opens")).unionByName(
        lagged_boundaries.filter("_opens")
    )
    return combined.select(*df.columns, lag_col)


def with_running(
    df: DataFrame,
    keys: Sequence[str],
    block: Column,
    order: Sequence[Column | str],
    sums: Sequence[str] = (),
    maxima: Sequence[str] = (),
) -> DataFrame:
    """Add ``running_<column>``, the cumulative sum or maximum per key, including the current row.

    ``df`` is read twice, so materialize it first if it is expensive to compute.
    """
    aggregates = {**dict.fromkeys(sums, F.sum), **dict.fromkeys(maxima, F.max)}
    with_blocks = df.withColumn("_block", block)
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_aggs = with_blocks.groupBy(*keys, "_block").agg(
        *(
            agg_fn(agg_fn(name)).over(preceding_window).alias(f"_{name}")
            for name, agg_fn in aggregates.items()
        )
    )
    running_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_exprs = {
        **{
            n: F.zeroifnull(f"_{n}") + F.zeroifnull(F.sum(n).over(running_window))
            for n in sums
        },
        **{n: F.greatest(f"_{n}", F.max(n).over(running_window)) for n in maxima},
    }
    return with_blocks.join(preceding_aggs, [*keys, "_block"]).select(
        *df.columns,
        *(expr.alias(f"running_{name}") for name, expr in running_exprs.items()),
    )
