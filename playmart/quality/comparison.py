"""Row-level comparison of two star schemas, used to validate a migration or a reload."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.times import epoch_micros
from playmart.operators.relational import union_labelled
from playmart.operators.short_texts import DictionaryEncoder
from playmart.operators.star import PLAY_CONTEXT_COLUMNS
from playmart.schemas import BIGINT, DIMENSION_KEYS, SONGPLAYS, TEXT, TableSpec, columns
from playmart.scratch import materialize_all

COMPARED_KEYS = {**DIMENSION_KEYS, "songplays": "start_time"}

DIFFERING_ROWS = TableSpec(
    "differing_rows",
    columns(
        table_name=TEXT, key_value=TEXT, row_json=TEXT, old_rows=BIGINT, new_rows=BIGINT
    ),
)

_COUNT_COLUMNS = ("old_rows", "new_rows")
_JSON_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def count_old_and_new_rows(
    old_tables: Mapping[str, DataFrame],
    new_tables: Mapping[str, DataFrame],
    reused: bool = False,
) -> DataFrame:
    """Count occurrences of each distinct row per table as ``old_rows`` and ``new_rows``.

    The comparison is null-safe and ignores the fact table's surrogate key. ``key_value`` is the
    row's key cast to a string, with timestamps in epoch microseconds. ``row_json`` is null unless
    the counts differ.

    Args:
        reused: Materialize the counts eagerly, for a result that is read several times. Rows are
            materialized before serialization, as typed columns take far less space than JSON.
    """
    count_dfs = [
        _count_row_occurrences(old_tables[name], new_tables[name])
        for name in COMPARED_KEYS
    ]
    if reused:
        count_dfs = materialize_all(*count_dfs)
    serialized_dfs = map(_serialize_rows, count_dfs, COMPARED_KEYS.values())
    return union_labelled("table_name", dict(zip(COMPARED_KEYS, serialized_dfs)))


def _count_row_occurrences(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    combined_df = union_labelled("side", dict(zip(_COUNT_COLUMNS, (old_df, new_df))))
    compared_columns = combined_df.drop("side", SONGPLAYS.identity).columns
    count_exprs = [
        F.count_if(F.col("side") == side).alias(side) for side in _COUNT_COLUMNS
    ]
    if not set(PLAY_CONTEXT_COLUMNS) <= set(compared_columns):
        return combined_df.groupBy(*compared_columns).agg(*count_exprs)
    encoder = DictionaryEncoder(combined_df, PLAY_CONTEXT_COLUMNS)
    return encoder.restore(
        encoder.shorten(combined_df).groupBy(*compared_columns).agg(*count_exprs)
    )


def _serialize_rows(counted: DataFrame, key: str) -> DataFrame:
    key_value = (epoch_micros(key) if key == "start_time" else F.col(key)).cast(
        "string"
    )
    counts_differ = F.col("old_rows") != F.col("new_rows")
    row_json = F.when(
        counts_differ,
        F.to_json(
            F.struct(*counted.drop(*_COUNT_COLUMNS).columns), _JSON_TIMESTAMP_OPTIONS
        ),
    )
    return counted.select(
        key_value.alias("key_value"), row_json.alias("row_json"), *_COUNT_COLUMNS
    )


def differing_rows(counts_df: DataFrame) -> DataFrame:
    """Return the rows from ``count_old_and_new_rows`` whose old and new counts differ."""
    return counts_df.filter(F.col("old_rows") != F.col("new_rows"))


def find_differing_keys(counts_df: DataFrame) -> DataFrame:
    """Return the old, new and common row counts for each key with at least one differing row."""
    common_rows_expr = F.sum(F.least(*_COUNT_COLUMNS)).alias("common_rows")
    total_exprs = [F.sum(side).alias(side) for side in _COUNT_COLUMNS]
    key_counts_df = counts_df.groupBy("table_name", "key_value").agg(
        *total_exprs, common_rows_expr
    )
    return key_counts_df.filter(F.greatest(*_COUNT_COLUMNS) > F.col("common_rows"))
