"""Column helpers that are safe to use with arbitrary column names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_ID = 2**63 - 1


def column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def to_utf8_bytes(name: str) -> Column:
    """Cast a text column to binary, replacing nulls with empty bytes."""
    return F.coalesce(column(name).cast("binary"), F.lit(b""))


def sort_key(*int_cols: Column) -> Column:
    """Build an order-preserving binary key from integer columns, treating null as ``MAX_ID``."""
    filled = (F.coalesce(value.cast("long"), F.lit(MAX_ID)) for value in int_cols)
    unsigned = (value.bitwiseXOR(-MAX_ID - 1) for value in filled)
    return F.concat(*(F.unhex(F.lpad(F.hex(value), 16, "0")) for value in unsigned))


def with_struct_fields(
    df: DataFrame, struct_col: Column, given: str | None = None
) -> DataFrame:
    """Add each field of ``struct_col`` as a column, replacing any column of the same name.

    Args:
        given: the name of a struct column holding the columns to keep; by default all are kept.
    """
    original = F.col(given) if given else F.struct("*")
    nested = df.select(original.alias("given"), struct_col.alias("result"))
    passthrough_cols = (
        nested.select("given.*").drop(*nested.schema["result"].dataType.names).columns
    )
    return nested.select(
        *(F.col("given")[name].alias(name) for name in passthrough_cols), "result.*"
    )
