"""Filter play events and match them to the song catalog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.operators.joins import partial_broadcast_join
from playmart.operators.relational import all_not_null

# Page values logged for track starts and subscription events.
PLAY_PAGE = "NextSong"
OFFER_PAGE = "Upgrade"
UPGRADE_PAGE = "Submit Upgrade"
DOWNGRADE_PAGE = "Submit Downgrade"
CANCEL_PAGE = "Cancel Account"

# Session ids are not unique across users, so sessions need a composite key.
SESSION_KEY = ["user_id", "session_id"]

# Maps catalog columns to log columns. The log has no song id, so these three form the join key.
TRACK_COLUMNS = {"title": "song", "artist_name": "artist", "duration": "length"}
TRACK_KEY = list(TRACK_COLUMNS.values())


def is_play() -> Column:
    """Return a predicate for track start events. The page must match exactly."""
    return F.col("page") == PLAY_PAGE


def plays(events: DataFrame, *required_cols: str) -> DataFrame:
    """Return play events, dropping rows with a null in any of ``required_cols``."""
    return events.filter(
        is_play() & all_not_null(*required_cols) if required_cols else is_play()
    )


def play_and_listener_counts() -> list[Column]:
    """Return the aggregates ``plays`` (row count) and ``listeners`` (distinct user count)."""
    return [F.count("*").alias("plays"), F.count_distinct("user_id").alias("listeners")]


def get_catalog_tracks(catalog: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``TRACK_KEY`` and ``extra_cols`` from catalog rows with non-null join keys."""
    join_keys = [F.col(name).alias(key) for name, key in TRACK_COLUMNS.items()]
    return catalog.filter(all_not_null(*TRACK_COLUMNS)).select(*join_keys, *extra_cols)


def match_plays(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Join play events to the catalog to add ``song_id`` and ``artist_id``.

    Title, artist name and duration must be exactly equal and not null. Unmatched plays are
    dropped, and duplicate join keys on either side multiply rows.
    """
    songs_df = get_catalog_tracks(catalog, "song_id", "artist_id")
    return partial_broadcast_join(plays(events), songs_df, TRACK_KEY)
