"""Data quality jobs that audit a dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.operators.relational import union_labelled
from playmart.quality import deliveries, keys, matching, raw_json
from playmart.quality.profile import profile_columns
from playmart.sources.dataset import Dataset
from playmart.sources.formats import log_format, song_format
from playmart.warehouse import scratch_warehouse


def load_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each record that would fail a load to an error table, with its location and reason."""
    dataset = Dataset(spark, data_dir)
    song_lines = dataset.read("song_files").withColumn("line_no", F.lit(1))
    errors = {
        "log_lines": raw_json.bad_records(dataset.read("log_lines"), log_format()),
        "song_files": raw_json.bad_records(song_lines, song_format()),
    }
    table = scratch_warehouse(spark).table(raw_json.LOAD_ERRORS)
    table.append(union_labelled("source", errors))
    return table.read().drop("body")


def json_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find schema drift: which JSON keys and value types occur, and which keys the load ignores."""
    dataset = Dataset(spark, data_dir)
    formats = {"log_lines": log_format(), "song_files": song_format()}
    profiles = {
        name: raw_json.profile_json_keys(dataset.read(name), fmt)
        for name, fmt in formats.items()
    }
    return union_labelled("source", profiles)


def profile_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each source column: nulls, empty strings, distinct and most frequent values."""
    dataset = Dataset(spark, data_dir)
    sources = ("activity_log", "song_catalog")
    profiles = {
        name: profile_columns(dataset.read(name).drop("file_date")) for name in sources
    }
    return union_labelled("table_name", profiles)


def delivery_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late-arriving and redelivered log rows per delivery date."""
    return deliveries.summarize_delivery_delays(
        Dataset(spark, data_dir).read("activity_log")
    )


def lost_event_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect events lost before staging by finding gaps in each session's item numbers."""
    return deliveries.find_missing_item_ranges(Dataset(spark, data_dir).events())


def dimension_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure duplicate dimension keys and the fan-out they would cause in a join to the facts."""
    dataset = Dataset(spark, data_dir)
    return keys.profile_duplicate_keys(
        dataset.prior("songplays"), dataset.prior_dimensions()
    )


def referential_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the facts whose foreign key has no matching dimension row."""
    dataset = Dataset(spark, data_dir)
    return keys.find_orphan_keys(dataset.prior("songplays"), dataset.prior_dimensions())


def daily_match_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile plays with facts per day: unmatched plays, join fan-out and rounding effects."""
    dataset = Dataset(spark, data_dir)
    return matching.reconcile_daily_counts(
        dataset.read("activity_log"), dataset.read("song_catalog")
    )


def unmatched_play_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the played tracks missing from the fact table, with the reason each failed to match."""
    dataset = Dataset(spark, data_dir)
    return matching.find_unmatched_tracks(dataset.events(), dataset.catalog())


def recover_unmatched_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest fuzzy song matches for tracks that differ by case, spacing, a typo or a few seconds."""
    dataset = Dataset(spark, data_dir)
    return matching.find_fuzzy_matches(dataset.events(), dataset.catalog())
