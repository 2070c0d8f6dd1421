"""Streaming loads for the staging table, the fact table and the song dimension."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from playmart.functions.times import event_time
from playmart.operators.joins import make_batch_lookup_join, lookup_join
from playmart.operators.layout import TimeRanges
from playmart.operators.plays import TRACK_KEY, get_catalog_tracks, plays
from playmart.operators.relational import (
    all_not_null,
    union_all,
    union_labelled,
    unseen_rows,
)
from playmart.operators.star import to_fact_rows, get_play_times
from playmart.plans.load import store_records
from playmart.schemas import (
    BIGINT,
    DATE,
    DECIMAL,
    INT,
    TEXT,
    TIMESTAMP,
    TableSpec,
    columns,
)
from playmart.scratch import materialize
from playmart.session import run_concurrently
from playmart.sources.formats import log_format
from playmart.sources.json_records import stream_raw_records
from playmart.streaming.sink import batch_writer, compact_batches
from playmart.warehouse import Table, Warehouse

SONG_ARRIVALS = TableSpec("song_arrivals", columns(song_id=TEXT, file_date=DATE))

_TRACK_TYPES = {"song": TEXT, "artist": TEXT, "length": DECIMAL}
_PLAY_TYPES = {"start_time": TIMESTAMP, "user_id": BIGINT, "session_id": BIGINT}
SEEN_PLAYS = TableSpec(
    "seen_plays",
    columns(**_TRACK_TYPES, **_PLAY_TYPES, play_filed=DATE),
    day_key="play_filed",
)
SEEN_SONGS = TableSpec(
    "seen_songs", columns(**_TRACK_TYPES, song_id=TEXT, artist_id=TEXT, song_filed=DATE)
)
JOINED_PLAYS = TableSpec(
    "met_plays", columns(**_PLAY_TYPES, song_id=TEXT, artist_id=TEXT, wait_days=INT)
)


def stage_log_files(
    uri: str,
    staging: Table,
    quarantine: Table | None,
    paths: Sequence[str] | None = None,
) -> DataStreamWriter:
    """Stage JSON logs arriving under ``uri``. Without a quarantine, a bad line fails the query."""
    record_format = log_format(paths, staging.spec.schema)

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        for table in filter(None, (staging, quarantine)):
            compact_batches(table, load_id)
        store_records(batch_df, record_format, staging, quarantine, load_id)

    return batch_writer(
        stream_raw_records(staging.spark, uri), staging, "log-stream", write_batch
    )


def append_facts(
    events: DataFrame, catalog: DataFrame, songplays: Table
) -> DataStreamWriter:
    """Join an event stream to a catalog snapshot taken at the first batch, and append the facts.

    The join runs per batch rather than as a stream-static join, so that hot keys can be salted and
    the catalog is not shuffled. IDs continue from the previous batch; the full table is scanned
    for the maximum ID only at startup.
    """
    # Load ID of this run's previous batch, and the maximum fact ID before that batch.
    prev_batch: tuple[str, int] | None = None

    @cache
    def get_catalog_join() -> Callable[[DataFrame], DataFrame]:
        tracks_df = materialize(get_catalog_tracks(catalog, "song_id", "artist_id"))
        return make_batch_lookup_join(tracks_df, TRACK_KEY)

    def get_max_id_before(load_id: str) -> int:
        if prev_batch is None:
            return songplays.largest_id(songplays.read_others(load_id))
        return max(prev_batch[1], songplays.largest_id(songplays.read(prev_batch[0])))

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        nonlocal prev_batch
        facts_df, time_ranges, max_id = run_concurrently(
            batch_df.sparkSession,
            [
                lambda: to_fact_rows(get_catalog_join()(batch_df)),
                lambda: TimeRanges(get_play_times(batch_df), "start_time"),
                lambda: get_max_id_before(load_id),
            ],
        )
        prev_batch = load_id, max_id
        compact_batches(songplays, load_id)
        songplays.append(
            time_ranges.split(facts_df), load_id, arranged=True, ids_after=max_id
        )

    input_cols = [
        "page",
        "ts",
        "user_id",
        "level",
        "session_id",
        "location",
        "user_agent",
        *TRACK_KEY,
    ]
    return batch_writer(
        plays(events).select(*input_cols), songplays, "fact-stream", write_batch
    )


def append_new_songs(catalog: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Append the distinct rows from the earliest ``file_date`` of each new song ID.

    The stream must be in ``file_date`` order. ``song_arrivals`` stores each new ID's first-seen
    date, because more rows for that date can arrive in a later batch.
    """
    songs = warehouse["songs"]
    arrivals = warehouse.table(SONG_ARRIVALS)

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        for table in (songs, arrivals):
            compact_batches(table, load_id)
        existing_df = songs.read_others(load_id)
        first_seen_df = batch_df.groupBy("song_id").agg(
            F.min("file_date").alias("file_date")
        )
        if existing_df is not None:
            first_seen_df = first_seen_df.join(
                existing_df.select("song_id").distinct(), "song_id", "left_anti"
            )
        arrivals.append(first_seen_df, load_id)

        candidates_df = lookup_join(
            batch_df, arrivals.read(), ["song_id", "file_date"], "left_semi"
        )
        songs.append(
            unseen_rows(candidates_df, existing_df, songs.spec.schema.names), load_id
        )

    incoming_df = catalog.filter(all_not_null("song_id")).select(
        *songs.spec.schema.names, "file_date"
    )
    return batch_writer(incoming_df, songs, "song-stream", write_batch)


def join_play_and_song_streams(
    events: DataFrame, catalog: DataFrame, warehouse: Warehouse, max_wait_days: int = 7
) -> DataStreamWriter:
    """Join plays to songs whose ``file_date`` is at most ``max_wait_days`` after the play's.

    Each match is written by the batch in which its second side arrives. Songs never expire and
    either stream may be late, so both are kept in state tables. A batch scans only the play
    partitions that can still match, and shuffles only the songs that its plays reference.
    """
    target = warehouse.table(JOINED_PLAYS)
    seen_plays = warehouse.table(SEEN_PLAYS)
    seen_songs = warehouse.table(SEEN_SONGS)
    wait_days = F.datediff("song_filed", "play_filed")

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        for table in (seen_plays, seen_songs, target):
            compact_batches(table, load_id)
        run_concurrently(
            warehouse.spark,
            [
                lambda: seen_plays.append(
                    batch_df.filter(F.col("side") == "play"), load_id
                ),
                lambda: seen_songs.append(
                    batch_df.filter(F.col("side") == "song"), load_id
                ),
            ],
        )
        matched_dfs = [
            make_batch_lookup_join(seen_songs.read(), TRACK_KEY)(
                seen_plays.read(load_id)
            )
        ]
        prior_plays_df = seen_plays.read_others(load_id)
        new_songs_df = seen_songs.read(load_id)
        if prior_plays_df is not None:
            cutoff_date = new_songs_df.agg(
                F.date_sub(F.min("song_filed"), max_wait_days)
            ).first()[0]
            candidates_df = prior_plays_df.filter(F.col("play_filed") >= cutoff_date)
            matched_dfs.append(lookup_join(candidates_df, new_songs_df, TRACK_KEY))
        joined_df = union_all(matched_dfs).filter(wait_days <= max_wait_days)
        target.append(
            joined_df.withColumn("wait_days", F.greatest(wait_days, F.lit(0))), load_id
        )

    streams = {
        "play": plays(events, *TRACK_KEY)
        .withColumns({"start_time": event_time("ts"), "play_filed": F.col("file_date")})
        .select(*SEEN_PLAYS.schema.names),
        "song": get_catalog_tracks(
            catalog, "song_id", "artist_id", F.col("file_date").alias("song_filed")
        ),
    }
    return batch_writer(
        union_labelled("side", streams), target, "meeting-stream", write_batch
    )
