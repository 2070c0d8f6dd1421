"""Built-in jobs that parse a dataset's timestamps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.functions import times
from playmart.operators.relational import all_not_null
from playmart.sources.dataset import Dataset


def format_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the digits of each event's ``ts`` as a datetime string."""
    events = Dataset(spark, data_dir).events()
    return events.select("ts", times.format_digits("ts").alias("masked"))


def event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's ``ts`` with the ``start_time`` that the load derives from it."""
    events = Dataset(spark, data_dir).events()
    return events.select("ts", times.event_time("ts").alias("start_time"))


def extract_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the six calendar fields from the ``start_time`` of each existing fact row."""
    facts = Dataset(spark, data_dir).prior("songplays")
    return facts.select(
        "songplay_id", "start_time", *times.calendar_parts("start_time")
    )


def digit_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct ``ts`` with both encodings to show which one the log uses."""
    timestamps = (
        Dataset(spark, data_dir)
        .events()
        .filter(all_not_null("ts"))
        .select("ts")
        .distinct()
    )
    return timestamps.withColumn("masked", times.format_digits("ts")).select(
        "*",
        times.epoch_seconds(times.parse_timestamp("masked")).alias("mask_seconds"),
        times.from_epoch_ms("ts").alias("epoch_time"),
    )
