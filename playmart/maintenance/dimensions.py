"""Maintain dimensions that track changes and have one row per key, so joins do not fan out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.numbers import floor_div
from playmart.functions.text import null_if_empty
from playmart.functions.times import HOUR_MS, from_epoch_ms
from playmart.operators.joins import lookup_join
from playmart.operators.ordered import with_previous, with_running
from playmart.operators.plays import plays
from playmart.operators.relational import all_not_null, max_per_key, union_labelled
from playmart.operators.star import USER_PRECEDENCE
from playmart.schemas import (
    ARTISTS,
    BIGINT,
    BOOLEAN,
    DIMENSION_KEYS,
    INT,
    TEXT,
    TIMESTAMP,
    TableSpec,
    alter_schema,
    columns,
)
from playmart.scratch import materialize
from playmart.warehouse import Table

# Tie-breaker columns for a song's rows from the same day; the row with the highest values is kept.
SONG_PRECEDENCE = ["year", "duration", "title", "artist_id"]

BEST_ARTISTS = TableSpec(
    "best_artists",
    alter_schema(ARTISTS.schema, n_songs=BIGINT),
    required="artist_id",
    sort_key="artist_id",
)

USER_LEVELS = TableSpec(
    "user_levels",
    columns(
        user_id=BIGINT,
        version_no=INT,
        level=TEXT,
        valid_from=TIMESTAMP,
        valid_to=TIMESTAMP,
        is_current=BOOLEAN,
    ),
    required="user_id",
)


def deduplicate_users(users: DataFrame) -> DataFrame:
    return max_per_key(users, ["user_id"], USER_PRECEDENCE)


def deduplicate_songs(songs: DataFrame) -> DataFrame:
    return max_per_key(songs, ["song_id"], SONG_PRECEDENCE)


def merge_users(users: Table, events: DataFrame) -> DataFrame:
    """Upsert the attributes from each user's latest play, leaving one row per user."""
    latest = max_per_key(
        plays(events, "user_id", "ts"), ["user_id"], ["ts", *USER_PRECEDENCE]
    )
    return _upsert_dimension(
        users, deduplicate_users(users.read()), latest, without_incoming="unchanged"
    )


def merge_songs(songs: Table, catalog: DataFrame) -> DataFrame:
    """Upsert the attributes from each song's latest catalog record, leaving one row per song."""
    valid_songs = catalog.filter(all_not_null("song_id"))
    latest = max_per_key(valid_songs, ["song_id"], ["file_date", *SONG_PRECEDENCE])
    return _upsert_dimension(
        songs, deduplicate_songs(songs.read()), latest, without_incoming="not_delivered"
    )


def _upsert_dimension(
    table: Table, existing: DataFrame, incoming: DataFrame, without_incoming: str
) -> DataFrame:
    """Upsert whole rows from ``incoming`` into ``existing`` and overwrite the dimension table.

    The merge is fully materialized before the table is replaced, so a failure leaves the existing
    rows readable.

    Returns:
        The merged rows with an ``outcome``: ``inserted``, ``updated``, ``unchanged`` or, for keys
        with no incoming row, the value of ``without_incoming``.
    """
    key = DIMENSION_KEYS[table.spec.name]
    attributes = F.struct(*(name for name in table.spec.schema.names if name != key))
    joined = existing.select(key, attributes.alias("old")).join(
        incoming.select(key, attributes.alias("new")), key, "full"
    )
    outcome = (
        F.when(F.isnull("old"), "inserted")
        .when(F.isnull("new"), without_incoming)
        .when(F.col("old") == F.col("new"), "unchanged")
        .otherwise("updated")
    )
    resolved = joined.select(
        key, F.coalesce("new", "old").alias("row"), outcome.alias("outcome")
    )
    merged = materialize(resolved.select(key, "row.*", "outcome"))
    table.replace(merged)
    return merged


def best_artist_rows(catalog: DataFrame) -> DataFrame:
    """Return one row per artist id, using the most frequent catalog value of each attribute."""
    valid_rows = catalog.filter(all_not_null("artist_id"))

    def select_non_null(**values: Column) -> DataFrame:
        return (
            valid_rows.withColumns(values)
            .select("artist_id", *values)
            .filter(all_not_null(*values))
        )

    attribute_values = union_labelled(
        "subject",
        {
            "name": select_non_null(text=null_if_empty("artist_name")),
            "location": select_non_null(text=null_if_empty("artist_location")),
            "position": select_non_null(
                lat=F.col("artist_latitude"), lon=F.col("artist_longitude")
            ),
            "song": valid_rows.select("artist_id", F.col("song_id").alias("text")),
        },
    )

    def get_most_frequent(attribute: str, *value_cols: str) -> Column:
        return F.min(
            F.when(
                F.col("subject") == attribute, F.struct(-F.col("count"), *value_cols)
            )
        )

    position = get_most_frequent("position", "lat", "lon")
    return (
        attribute_values.groupBy(*attribute_values.columns)
        .count()
        .groupBy("artist_id")
        .agg(
            get_most_frequent("name", "text")["text"].alias("name"),
            get_most_frequent("location", "text")["text"].alias("location"),
            position["lat"].alias("lattitude"),
            position["lon"].alias("longitude"),
            F.count_if((F.col("subject") == "song") & all_not_null("text")).alias(
                "n_songs"
            ),
        )
    )


def _get_level_change_candidates(events: DataFrame) -> DataFrame:
    """Return each user's level at every timestamp where it may have changed.

    Hours in which a user has a single level keep only their first event, which drops most of the log.
    """
    level_events = events.filter(all_not_null("user_id", "ts", "level")).select(
        "user_id", floor_div("ts", HOUR_MS).alias("hour"), "level", "ts"
    )
    first_events = materialize(
        level_events.groupBy("user_id", "hour", "level").agg(F.min("ts").alias("ts"))
    )
    mixed_hours = (
        first_events.groupBy("user_id", "hour")
        .count()
        .filter(F.col("count") > 1)
        .drop("count")
    )
    mixed_hour_events = lookup_join(
        level_events, materialize(mixed_hours), ["user_id", "hour"], "left_semi"
    )
    grouped_events = first_events.unionByName(mixed_hour_events).groupBy(
        "user_id", "ts"
    )
    return grouped_events.agg(F.max("level").alias("level"))


def build_level_history(events: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each user's subscription level, as contiguous numbered versions."""
    hour = floor_div("ts", HOUR_MS)
    lagged = with_previous(
        _get_level_change_candidates(events), ["user_id"], hour, "ts", "level"
    )
    changes = materialize(
        lagged.filter(~F.col("level").eqNullSafe(F.col("previous_level"))).select(
            "user_id", "ts", "level", F.lit(1).alias("changes")
        )
    )
    versions = with_running(changes, ["user_id"], hour, ["ts"], sums=["changes"])
    reversed_versions = versions.withColumn("age", -F.col("ts"))
    return with_previous(reversed_versions, ["user_id"], -hour, "age", "ts").select(
        "user_id",
        F.col("running_changes").cast("int").alias("version_no"),
        "level",
        from_epoch_ms("ts").alias("valid_from"),
        from_epoch_ms("previous_ts").alias("valid_to"),
        F.isnull("previous_ts").alias("is_current"),
    )
