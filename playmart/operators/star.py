"""Build the star schema's dimension and fact rows from staged events and songs.

Dimensions are insert-only: keys already in the ``existing`` table are skipped, even if their
attributes changed. A single load can insert several rows for a new key unless ``unique`` is set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from playmart.functions.numbers import parse_number
from playmart.functions.times import calendar_parts, event_time
from playmart.operators.joins import filter_new_keys
from playmart.operators.layout import TimeRanges
from playmart.operators.numbering import with_row_numbers
from playmart.operators.periods import timestamp_day_filter
from playmart.operators.plays import match_plays, plays
from playmart.operators.relational import max_per_key, project, min_per_key
from playmart.schemas import BIGINT, SONGPLAYS, SONGS, USERS

# Maps catalog columns to artist dimension columns.
ARTIST_COLUMNS = {
    "artist_id": "artist_id",
    "artist_name": "name",
    "artist_location": "location",
    "artist_latitude": "lattitude",
    "artist_longitude": "longitude",
}

# Tie-breakers for a user's rows with the same timestamp. The row with the highest values is kept.
USER_PRECEDENCE = ["level", "last_name", "first_name", "gender"]

FACT_COLUMNS = [name for name in SONGPLAYS.schema.names if name != SONGPLAYS.identity]

# Low-cardinality string columns whose values repeat across many fact rows.
PLAY_CONTEXT_COLUMNS = ["level", "location", "user_agent"]

# Sort order for gapless fact ids. It covers every column, so only identical facts tie.
FACT_ORDER = [
    "start_time",
    "user_id",
    "session_id",
    "song_id",
    "artist_id",
    "level",
    "location",
    "user_agent",
]


def build_users(
    events: DataFrame, existing: DataFrame | None = None, unique: bool = False
) -> DataFrame:
    """Return one row per play for each new user, or only their latest if ``unique`` is set."""
    users_df = filter_new_keys(
        plays(events).select(*USERS.schema.names, "ts"), existing, "user_id"
    )
    if unique:
        parsed_df = users_df.withColumn("ts", parse_number("ts", BIGINT))
        users_df = max_per_key(parsed_df, ["user_id"], ["ts", *USER_PRECEDENCE])
    return users_df.select(*USERS.schema.names)


def build_songs(
    catalog: DataFrame, existing: DataFrame | None = None, unique: bool = False
) -> DataFrame:
    """Return distinct rows for each new song id, or only the minimum row if ``unique`` is set."""
    return _get_new_dimension_rows(
        catalog.select(*SONGS.schema.names), existing, unique
    )


def build_artists(
    catalog: DataFrame, existing: DataFrame | None = None, unique: bool = False
) -> DataFrame:
    """Return distinct rows for each new artist id, or only the minimum row if ``unique`` is set."""
    return _get_new_dimension_rows(project(catalog, ARTIST_COLUMNS), existing, unique)


def _get_new_dimension_rows(
    df: DataFrame, existing: DataFrame | None, unique: bool
) -> DataFrame:
    key, *attributes = df.columns
    new_df = filter_new_keys(df, existing, key)
    return min_per_key(new_df, [key], attributes) if unique else new_df.distinct()


def build_time(
    events: DataFrame,
    existing: DataFrame | None = None,
    unique: bool = False,
    encoding: str = "epoch_ms",
) -> DataFrame:
    """Return the timestamp and calendar fields of every event, regardless of page.

    If ``unique`` is set, deduplicate timestamps and exclude those already in ``existing``. The
    lookup in ``existing`` is pruned to the events' date ranges.
    """
    times_df = get_event_times(events, encoding)
    if unique and existing is not None:
        existing_times_df = (
            existing.filter(timestamp_day_filter(times_df))
            .select("start_time")
            .distinct()
        )
        times_df = times_df.distinct().join(existing_times_df, "start_time", "anti")
    elif unique:
        times_df = times_df.distinct()
    return times_df.select("start_time", *calendar_parts("start_time"))


def build_range_partitioned_time(
    events: DataFrame, encoding: str = "epoch_ms"
) -> DataFrame:
    """Build time rows range-partitioned by timestamp, adding calendar fields after the shuffle."""
    times_df = get_event_times(events, encoding)
    partitioned_df = TimeRanges(times_df, "start_time").split(times_df)
    return partitioned_df.select("start_time", *calendar_parts("start_time"))


def get_event_times(events: DataFrame, encoding: str = "epoch_ms") -> DataFrame:
    """Return the ``start_time`` of each event."""
    return events.select(event_time("ts", encoding).alias("start_time"))


def get_play_times(events: DataFrame, encoding: str = "epoch_ms") -> DataFrame:
    """Return the ``start_time`` that each play's facts will have, without joining the catalog."""
    return get_event_times(plays(events), encoding)


def to_fact_rows(matched_df: DataFrame, encoding: str = "epoch_ms") -> DataFrame:
    """Convert plays with a ``song_id`` and ``artist_id`` to fact rows without surrogate keys."""
    return matched_df.withColumn("start_time", event_time("ts", encoding)).select(
        *FACT_COLUMNS
    )


def build_songplays(
    events: DataFrame, catalog: DataFrame, encoding: str = "epoch_ms"
) -> DataFrame:
    """Return one fact per play and matching catalog row. The table assigns ids on write."""
    return to_fact_rows(match_plays(events, catalog), encoding)


def assign_fact_ids(
    facts_df: DataFrame, ranges: TimeRanges, after: int = 0
) -> DataFrame:
    """Assign gapless ids starting at ``after + 1``, independent of input order and partitioning.

    The result is range-partitioned by ``start_time``, so it can be written without a shuffle.
    A skewed timestamp must be split on the other columns, which requires sampling the facts.
    """
    partition_by_time = not ranges.has_hot_moment
    facts_df = ranges.split(facts_df) if partition_by_time else facts_df
    return with_row_numbers(
        facts_df,
        SONGPLAYS.identity,
        FACT_ORDER,
        after=after,
        arranged=partition_by_time,
    )
