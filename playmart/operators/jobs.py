"""Predefined jobs that each demonstrate a single step of the load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.operators import joins, plays, relational, star
from playmart.sources.dataset import Dataset


def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the catalog's artist columns and rename them to match the artist dimension."""
    return relational.project(Dataset(spark, data_dir).catalog(), star.ARTIST_COLUMNS)


def filter_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the activity log to play events."""
    return plays.plays(Dataset(spark, data_dir).read("activity_log"))


def match_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each play to every catalog row with the same title, artist name and duration."""
    dataset = Dataset(spark, data_dir)
    matched = plays.match_plays(dataset.events(), dataset.catalog())
    return matched.select(
        "ts", "user_id", "session_id", *plays.TRACK_KEY, "song_id", "artist_id"
    )


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the catalog's songs, keeping rows that differ in any column."""
    return star.build_songs(Dataset(spark, data_dir).catalog())


def distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct ids in the user dimension."""
    return joins.get_existing_keys(Dataset(spark, data_dir).prior("users"), "user_id")


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the activity log."""
    return relational.count_rows(Dataset(spark, data_dir).read("activity_log"))
