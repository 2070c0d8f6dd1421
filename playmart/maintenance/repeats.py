"""Deduplication of events and facts across redeliveries, multiple catalog matches and reloads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.joins import partial_broadcast_join
from playmart.operators.periods import timestamp_day_filter
from playmart.operators.plays import TRACK_KEY, get_catalog_tracks, plays
from playmart.operators.relational import min_per_key, unseen_rows
from playmart.operators.short_texts import DictionaryEncoder
from playmart.operators.star import PLAY_CONTEXT_COLUMNS, to_fact_rows, get_play_times
from playmart.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    STAGING_EVENTS,
    TableSpec,
    alter_schema,
)
from playmart.warehouse import Table

CLEAN_EVENTS = TableSpec(
    "clean_events",
    alter_schema(
        STAGING_EVENTS.schema,
        length=DOUBLE,
        ts=BIGINT,
        first_file_date=DATE,
        copies=BIGINT,
    ),
)

# The log has no event id, so a play is identified by its timestamp, user and session.
FACT_NATURAL_KEY = ["start_time", "user_id", "session_id"]
_FACT_ATTRIBUTES = ["song_id", "artist_id", "level", "location", "user_agent"]


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Return one row per event with its ``first_file_date`` and occurrence count (``copies``)."""
    dedup_columns = [name for name in events.columns if name != "file_date"]
    return events.groupBy(*dedup_columns).agg(
        F.min("file_date").alias("first_file_date"), F.count("*").alias("copies")
    )


def deduplicate_facts(facts: DataFrame) -> DataFrame:
    """Deduplicate facts by natural key, keeping the row with the lowest ``songplay_id``."""
    return min_per_key(facts, FACT_NATURAL_KEY, ["songplay_id", *_FACT_ATTRIBUTES])


def merge_facts(songplays: Table, events: DataFrame, catalog: DataFrame) -> str:
    """Insert one fact per matched play not already in the table and return the load id.

    The merge is idempotent. A play with multiple matches takes the lowest song and artist id.
    Only existing facts on the incoming play dates are checked for duplicates.
    """
    id_columns = ["song_id", "artist_id"]
    song_lookup = min_per_key(
        get_catalog_tracks(catalog, *id_columns), TRACK_KEY, id_columns
    )
    encoder = DictionaryEncoder(events, PLAY_CONTEXT_COLUMNS)
    incoming_facts = to_fact_rows(
        partial_broadcast_join(encoder.shorten(plays(events)), song_lookup, TRACK_KEY)
    )
    existing_facts = songplays.read().filter(
        timestamp_day_filter(get_play_times(events))
    )
    return songplays.append(
        unseen_rows(incoming_facts, existing_facts, FACT_NATURAL_KEY, _FACT_ATTRIBUTES),
        texts=encoder,
    )
