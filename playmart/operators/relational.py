"""DataFrame helpers for projection, counting and deduplication by key."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import and_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from playmart.functions.numbers import round_to_integer
from playmart.schemas import DECIMAL, DOUBLE


def all_not_null(*col_names: str) -> Column:
    """Return a predicate that is true when none of the given columns is null."""
    return reduce(and_, (F.col(name).isNotNull() for name in col_names))


def null_safe_join_condition(left: str, right: str, keys: Sequence[str]) -> Column:
    """Build a null-safe equality condition on ``keys`` for two aliased DataFrames."""
    return reduce(
        and_, (F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}")) for k in keys)
    )


def null_safe_anti_join(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows of ``df`` with no null-safe match on ``keys`` in ``other_df``."""
    keys_df = other_df.select(*keys).alias("known")
    return df.alias("offered").join(
        keys_df, null_safe_join_condition("offered", "known", keys), "left_anti"
    )


def explode_columns(**values: Sequence[Column | int]) -> Column:
    """Explode parallel sequences into rows, where row i holds the i-th value of each sequence."""
    rows = zip(*values.values(), strict=True)
    structs = [
        F.struct(*(F.lit(v).alias(name) for name, v in zip(values, row)))
        for row in rows
    ]
    return F.inline(F.array(*structs))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_labelled(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames, prepending a ``label_col`` column with each DataFrame's name."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType
) -> DataFrame:
    """Create a small DataFrame, such as a report, via Arrow so executors need no Python workers."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def project(df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Select and rename columns using a source-to-target name mapping."""
    return df.select(*column_mapping).toDF(*column_mapping.values())


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of ``schema`` by name and cast them to its types."""
    source_types = {field.name: field.dataType for field in df.schema}

    def cast_column(name: str, dtype: DataType) -> Column | str:
        if source_types.get(name) == dtype:
            return name
        value = (
            round_to_integer(name)
            if (source_types.get(name), dtype) == (DOUBLE, DECIMAL)
            else F.col(name)
        )
        return value.cast(dtype).alias(name)

    return df.select(*(cast_column(field.name, field.dataType) for field in schema))


def count_rows(df: DataFrame) -> DataFrame:
    """Return a single-row DataFrame with the row count in ``total``."""
    return df.agg(F.count("*").alias("total"))


def max_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return each key with its maximum ``order_cols`` tuple, ordering nulls first.

    Uses an aggregate instead of a window so that hot keys are reduced before the shuffle.
    """
    return (
        df.groupBy(*keys)
        .agg(F.max(F.struct(*order_cols)).alias("best"))
        .select(*keys, "best.*")
    )


def min_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return each key with its minimum ``order_cols`` tuple, ordering nulls last."""
    if len(order_cols) == 1:
        return df.groupBy(*keys).agg(F.min(order_cols[0]).alias(order_cols[0]))
    sort_fields = [
        part
        for name in order_cols
        for part in (F.isnull(name).alias(f"no_{name}"), name)
    ]
    min_df = df.groupBy(*keys).agg(F.min(F.struct(*sort_fields)).alias("best"))
    return min_df.select(*keys, *(f"best.{name}" for name in order_cols))


def unseen_rows(
    incoming_df: DataFrame,
    existing_df: DataFrame | None,
    keys: Sequence[str],
    order_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the minimum incoming row for each key not in ``existing_df`` (null-safe).

    Uses a single aggregation over both inputs. Deduplicating and anti-joining would take three
    shuffles and send all rows with the same key to a single task.
    """
    existing_key_dfs = (
        []
        if existing_df is None
        else [existing_df.select(*keys, F.lit(False).alias("is_new"))]
    )
    combined_df = union_all(
        [incoming_df.withColumn("is_new", F.lit(True)), *existing_key_dfs]
    )
    return (
        min_per_key(combined_df, keys, ["is_new", *order_cols])
        .where("is_new")
        .drop("is_new")
    )
