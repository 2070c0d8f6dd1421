"""Constraint checks that fail a job. Parquet does not enforce ``NOT NULL``, so writers must."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_VIOLATION_PREFIX = "row refused: "


class RefusedWriteError(ValueError):
    """A row violated a constraint, so the entire write was rejected. The table is unchanged."""


def raise_violation(*message_cols: Column | str) -> Column:
    """Return an expression that fails the job with a message built from ``message_cols``."""
    return F.raise_error(
        F.concat(F.lit(_VIOLATION_PREFIX), F.concat_ws(" ", *message_cols))
    )


@contextmanager
def refusals_of(table_name: str) -> Iterator[None]:
    """Re-raise Spark job failures caused by ``raise_violation`` as ``RefusedWriteError``."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        violation = re.search(f"{_VIOLATION_PREFIX}(.*?) SQLSTATE", str(error))
        if violation:
            raise RefusedWriteError(f"{table_name}: {violation[1]}") from error
        raise


def require_not_null(df: DataFrame, column: str) -> DataFrame:
    """Add a lazy check that fails the job when a null in ``column`` is evaluated."""
    null_error = raise_violation(F.lit(f"null value in required column {column}"))
    return df.withColumn(column, F.coalesce(column, null_error))


def count_null_violations(df: DataFrame, column: str | None) -> DataFrame:
    """Return one row counting input rows (``offered``) and nulls in ``column`` (``violations``)."""
    is_violation = F.isnull(column) if column else F.lit(False)
    return df.agg(
        F.count("*").alias("offered"), F.count_if(is_violation).alias("violations")
    )
