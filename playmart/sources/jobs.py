"""Built-in jobs that parse raw JSON without loading it, as a dry run of staging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.schemas import STAGING_EVENTS
from playmart.sources.dataset import Dataset
from playmart.sources.formats import RecordFormat, log_format, read_mapping, song_format
from playmart.sources.json_records import is_invalid_record, parse_records, read_records
from playmart.sources.landing import land_json, write_log_mapping


def load_json_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid log records, mapping fields to columns with a JSONPaths file."""
    record_format = log_format(read_mapping(spark, write_log_mapping(spark)))
    return _parse_valid_records(
        Dataset(spark, data_dir).read("log_lines"), record_format
    )


def load_json_auto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid song records, mapping fields to columns by name."""
    return _parse_valid_records(
        Dataset(spark, data_dir).read("song_files"), song_format()
    )


def coerce_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast all log records to the declared types, with file, line and any rejection reason."""
    records = parse_records(Dataset(spark, data_dir).read("log_lines"), log_format())
    return records.select(
        "file_path", "line_no", *STAGING_EVENTS.schema.names, "reason"
    )


def _parse_valid_records(raw_df: DataFrame, record_format: RecordFormat) -> DataFrame:
    records = read_records(raw_df.sparkSession, land_json(raw_df), record_format)
    return records.filter(~is_invalid_record()).select(*record_format.schema.names)
