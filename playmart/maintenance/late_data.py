"""Backfills and restatements for late-arriving catalog records and play events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.times import event_time, utc_date
from playmart.operators.joins import lookup_join
from playmart.operators.periods import epoch_day_filter
from playmart.operators.plays import (
    TRACK_KEY,
    get_catalog_tracks,
    plays,
    play_and_listener_counts,
)
from playmart.operators.relational import all_not_null, min_per_key
from playmart.operators.star import to_fact_rows
from playmart.schemas import BIGINT, DATE, DECIMAL, TEXT, TableSpec, columns
from playmart.scratch import materialize
from playmart.warehouse import Table, Warehouse

PENDING_PLAYS = TableSpec(
    "pending_plays",
    columns(
        song=TEXT,
        artist=TEXT,
        length=DECIMAL,
        ts=BIGINT,
        user_id=BIGINT,
        level=TEXT,
        session_id=BIGINT,
        location=TEXT,
        user_agent=TEXT,
        file_date=DATE,
    ),
)

DAILY_PLAYS = TableSpec(
    "daily_plays",
    columns(plays=BIGINT, listeners=BIGINT, play_date=DATE),
    partition_key="play_date",
)


def backfill_plays(
    warehouse: Warehouse,
    events: DataFrame,
    catalog: DataFrame,
    load_id: str = "backfill",
) -> DataFrame:
    """Backfill facts for plays whose song first arrived after the play's file date.

    Plays that are still unmatched are written to ``pending_plays``. When the catalog has grown,
    rerun with the same events and ``load_id`` to replace both outputs.

    Returns:
        The recovered plays with ``filed_on``, ``resolved_on`` and ``wait_days``.
    """
    lookup_columns = [F.col("file_date").alias("resolved_on"), "song_id", "artist_id"]
    songs = get_catalog_tracks(catalog.filter(all_not_null("song_id")), *lookup_columns)
    earliest_songs = min_per_key(
        songs, TRACK_KEY, ["resolved_on", "song_id", "artist_id"]
    )
    plays_df = plays(events).select(*PENDING_PLAYS.schema.names)
    is_late = F.col("resolved_on") > F.col("file_date")
    is_unmatched = F.isnull("resolved_on")
    joined_df = lookup_join(plays_df, earliest_songs, TRACK_KEY, "left")
    missed_df = materialize(joined_df.filter(is_late | is_unmatched))

    recovered_df = missed_df.filter(is_late)
    warehouse["songplays"].append(to_fact_rows(recovered_df), load_id)
    warehouse.table(PENDING_PLAYS).append(missed_df.filter(is_unmatched), load_id)
    return recovered_df.select(
        event_time("ts").alias("start_time"),
        "user_id",
        "session_id",
        "song_id",
        F.col("file_date").alias("filed_on"),
        "resolved_on",
        F.datediff("resolved_on", "file_date").alias("wait_days"),
    )


def get_play_dates(events: DataFrame) -> DataFrame:
    """Return the distinct UTC dates of the plays in ``events``."""
    return plays(events, "ts").select(utc_date("ts").alias("play_date")).distinct()


def restate_days(
    summary: Table, events: DataFrame, delivery: DataFrame | None = None
) -> None:
    """Recompute the ``DAILY_PLAYS`` partitions for the play dates in ``delivery``.

    Distinct listener counts are not additive, so each affected date is recomputed from ``events``,
    which must include the delivery. Other partitions are unchanged. If ``delivery`` is omitted,
    all dates in ``events`` are recomputed.
    """
    plays_df = plays(events, "ts").withColumn("play_date", utc_date("ts"))
    if delivery is not None:
        plays_df = plays_df.filter(epoch_day_filter(plays(delivery, "ts")))
        # Safe to broadcast: there is at most one row per calendar date.
        plays_df = plays_df.join(
            F.broadcast(get_play_dates(delivery)), "play_date", "left_semi"
        )
    summary.replace_partitions(
        plays_df.groupBy("play_date").agg(*play_and_listener_counts())
    )
