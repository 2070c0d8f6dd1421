"""Shared model evaluation utilities: holdout periods and results with their metrics."""

from __future__ import annotations

import sys
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.numbers import floor_div
from playmart.functions.times import DAY_MS


class NotConvergedError(RuntimeError):
    """Raised when training reaches the iteration limit without converging."""


@dataclass(frozen=True)
class EvaluationResult:
    """A model's output ``rows`` with model and baseline ``metric`` values; ``None`` if undefined."""

    rows: DataFrame
    metric: str
    value: float | None
    baseline: float | None

    def reported(self) -> DataFrame:
        """Print the model and baseline metrics to stderr and return the rows."""
        print(
            f"{self.metric}: {self.value} (baseline: {self.baseline})", file=sys.stderr
        )
        return self.rows


def epoch_day() -> Column:
    """Return an event's UTC date as days since the Unix epoch."""
    return floor_div("ts", DAY_MS)


def get_holdout_start_day(events: DataFrame, holdout_days: int) -> int:
    """Return the first ``epoch_day`` of a holdout period that ends on the latest event's date."""
    return events.agg(F.zeroifnull(F.max(epoch_day()))).first()[0] - holdout_days + 1
