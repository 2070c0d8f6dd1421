"""Data quality checks on raw, unparsed JSON input."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from playmart.schemas import BIGINT, TEXT, TableSpec, columns
from playmart.sources.formats import RecordFormat
from playmart.sources.json_records import (
    is_invalid_record,
    parse_json_object,
    parse_records,
)

LOAD_ERRORS = TableSpec(
    "load_errors",
    columns(
        source=TEXT,
        file_path=TEXT,
        line_no=BIGINT,
        reason=TEXT,
        field_name=TEXT,
        body=TEXT,
    ),
)

_JSON_STRING = r'"((?:[^"\\]++|\\.)*+)"'


def bad_records(raw_df: DataFrame, record_format: RecordFormat) -> DataFrame:
    """Return the raw records that would fail a strict load, with ``reason`` and ``field_name``."""
    records = parse_records(raw_df, record_format)
    return records.filter(is_invalid_record()).select(
        *raw_df.columns, "reason", "field_name"
    )


def profile_json_keys(raw_df: DataFrame, record_format: RecordFormat) -> DataFrame:
    """Count the records and files that contain each top-level key, by JSON value type."""
    # Prefix every string, keys included, with "s" to distinguish 7 from "7" once parsed as text.
    tagged = F.regexp_replace("body", _JSON_STRING, '"s$1"')
    records = raw_df.select(
        "file_path", parse_json_object(tagged, MapType(TEXT, TEXT)).alias("record")
    )
    entries = records.select(
        "file_path", F.inline(_deduplicate_map_entries(F.col("record")))
    )
    by_file = entries.groupBy(
        "key", _infer_json_type(F.col("value")).alias("value_type"), "file_path"
    )
    json_key = F.substr("key", F.lit(2)).alias("json_key")
    return (
        by_file.count()
        .groupBy(json_key, "value_type")
        .agg(F.sum("count").alias("n_records"), F.count("*").alias("n_files"))
        .withColumn(
            "is_declared",
            F.col("json_key").isin([path.key for path in record_format.paths]),
        )
    )


def _deduplicate_map_entries(record: Column) -> Column:
    keys = F.array_distinct(F.map_keys(record))
    first_entries = F.transform(
        keys, lambda key: F.struct(key.alias("key"), record[key].alias("value"))
    )
    return F.when(F.size(keys) == F.size(record), F.map_entries(record)).otherwise(
        first_entries
    )


def _infer_json_type(value: Column) -> Column:
    first_char = F.left(value, F.lit(1))
    return (
        F.when(value.isNull(), "null")
        .when(first_char == "s", "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )
