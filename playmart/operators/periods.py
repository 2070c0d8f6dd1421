"""Date range filters for the days in a batch, built to allow predicate pushdown."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.numbers import floor_div
from playmart.functions.times import DAY_MS, epoch_micros, from_epoch_micros

# Maximum number of date ranges per filter. Above this limit, the closest ranges are merged.
MAX_RANGES = 32


def epoch_day_filter(delivery: DataFrame, name: str = "ts") -> Column:
    """Build an epoch-millisecond filter covering at least the days in ``delivery``."""
    return _build_day_filter(delivery, name, F.col(name), DAY_MS, lambda ms: ms)


def timestamp_day_filter(delivery: DataFrame, name: str = "start_time") -> Column:
    """Build a timestamp filter covering at least the days in ``delivery``."""
    return _build_day_filter(
        delivery, name, epoch_micros(name), DAY_MS * 1000, from_epoch_micros
    )


def _build_day_filter(
    delivery: DataFrame,
    name: str,
    epoch_col: Column,
    units_per_day: int,
    from_epoch: Callable[[Column], Column],
) -> Column:
    """Build a date range predicate. Nulls match only if ``delivery`` contains a null."""
    days = {
        day
        for (day,) in delivery.select(floor_div(epoch_col, units_per_day))
        .distinct()
        .collect()
    }
    sorted_days = sorted(days - {None})
    gaps = [pair for pair in zip(sorted_days, sorted_days[1:]) if pair[1] - pair[0] > 1]
    largest_gaps = sorted(
        sorted(gaps, key=lambda pair: pair[0] - pair[1])[: MAX_RANGES - 1]
    )
    bounds = [
        *sorted_days[:1],
        *(day for gap in largest_gaps for day in gap),
        *sorted_days[-1:],
    ]

    def to_bound(epoch_value: int) -> Column:
        return from_epoch(
            F.lit(min(max(epoch_value, -(2**63)), 2**63 - 1)).cast("long")
        )

    range_filters = [
        F.col(name).between(
            to_bound(first * units_per_day), to_bound((last + 1) * units_per_day - 1)
        )
        for first, last in zip(bounds[::2], bounds[1::2])
    ]
    return reduce(or_, range_filters, F.isnull(name) if None in days else F.lit(False))
