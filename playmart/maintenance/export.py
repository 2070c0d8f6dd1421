"""Denormalize the star schema into a wide table with one row per fact."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.joins import lookup_join
from playmart.operators.relational import project, min_per_key
from playmart.schemas import (
    BIGINT,
    DATE,
    DECIMAL,
    DIMENSION_KEYS,
    INT,
    TEXT,
    TIMESTAMP,
    TableSpec,
    columns,
)

# Source-to-export column mapping for each dimension.
_DIMENSION_COLUMNS = {
    "users": {"first_name": "first_name", "last_name": "last_name", "gender": "gender"},
    "songs": {"title": "title", "year": "release_year", "duration": "duration"},
    "artists": {"name": "artist_name", "location": "artist_location"},
    "time": {"week": "week", "weekday": "weekday"},
}

WIDE_PLAYS = TableSpec(
    "wide_plays",
    columns(
        songplay_id=BIGINT,
        start_time=TIMESTAMP,
        user_id=BIGINT,
        level=TEXT,
        song_id=TEXT,
        artist_id=TEXT,
        first_name=TEXT,
        last_name=TEXT,
        gender=TEXT,
        title=TEXT,
        release_year=INT,
        duration=DECIMAL,
        artist_name=TEXT,
        artist_location=TEXT,
        week=INT,
        weekday=INT,
        play_date=DATE,
    ),
    partition_key="play_date",
)


def wide_plays(facts: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Left join facts to each dimension's minimum row per key, returning exactly one row per fact."""
    denormalized = facts
    for name, column_mapping in _DIMENSION_COLUMNS.items():
        join_key = DIMENSION_KEYS[name]
        dimension = project(dimensions[name], {join_key: join_key, **column_mapping})
        deduplicated = min_per_key(dimension, [join_key], list(column_mapping.values()))
        denormalized = lookup_join(
            denormalized, deduplicated, [join_key], "left", skewed_like=facts
        )
    return denormalized.withColumn("play_date", F.to_date("start_time")).select(
        *WIDE_PLAYS.schema.names
    )
