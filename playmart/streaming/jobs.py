"""End-to-end streaming jobs. Each replays a dataset in deliveries, with restarts between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.operators.plays import TRACK_KEY
from playmart.schemas import LOAD_ID_COLUMN, REJECTED_RECORDS
from playmart.sources.dataset import Dataset
from playmart.streaming import loading, spells, summaries
from playmart.streaming.replay import NUM_DELIVERIES, Feed, by_file_date, replay
from playmart.warehouse import scratch_warehouse
from playmart.warehouse.database import IMPORT_LOAD_ID


def stream_stage_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage JSON log files as they arrive and count the staged and quarantined rows per file."""
    lines_df = (
        Dataset(spark, data_dir)
        .read("log_lines")
        .withColumn("log", F.sha2("file_path", 256))
    )
    delivery = F.pmod(F.hash("log"), F.lit(NUM_DELIVERIES))
    feed = Feed(lines_df.select("log", "body"), delivery, text_by="log")
    warehouse = scratch_warehouse(spark)
    staging = warehouse["staging_events"].create()
    quarantine = warehouse.table(REJECTED_RECORDS)
    replay(lambda: loading.stage_log_files(feed.watched.uri, staging, quarantine), feed)

    # Each archived file lands in a partition directory named after the hash of its original path.
    path_hash = F.regexp_extract("file_path", r"/log=(\w+)/[^/]*$", 1).alias("log")
    stored_df = staging.read_stored().unionByName(
        quarantine.read(), allowMissingColumns=True
    )
    counts_df = stored_df.groupBy(path_hash).agg(
        F.count_if(F.isnull("reason")).alias("rows_staged"),
        F.count("reason").alias("rows_quarantined"),
    )
    return (
        lines_df.select("log", "file_path")
        .distinct()
        .join(counts_df, "log")
        .drop("log")
    )


def stream_fact_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load the fact table by joining an event stream to the static catalog."""
    data = Dataset(spark, data_dir)
    feed = _build_event_feed(
        data, *TRACK_KEY, "level", "session_id", "location", "user_agent"
    )
    songplays = scratch_warehouse(spark)["songplays"].create()
    replay(lambda: loading.append_facts(feed.stream, data.catalog(), songplays), feed)
    return songplays.read()


def stream_new_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new songs from a catalog stream to the song dimension and return the inserted rows."""
    data = Dataset(spark, data_dir)
    feed = Feed(data.catalog(), by_file_date(data.catalog()))
    warehouse = scratch_warehouse(spark).import_tables({"songs": data.prior("songs")})
    replay(lambda: loading.append_new_songs(feed.stream, warehouse), feed)
    inserted_df = (
        warehouse["songs"].read_stored().filter(F.col(LOAD_ID_COLUMN) != IMPORT_LOAD_ID)
    )
    return inserted_df.drop(LOAD_ID_COLUMN)


def stream_plays_meet_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the play and song streams, allowing a song to be dated up to a week after its play."""
    data = Dataset(spark, data_dir)
    event_feed = _build_event_feed(data, *TRACK_KEY, "session_id")
    song_feed = Feed(data.catalog(), by_file_date(data.catalog()))
    warehouse = scratch_warehouse(spark)
    replay(
        lambda: loading.join_play_and_song_streams(
            event_feed.stream, song_feed.stream, warehouse
        ),
        event_feed,
        song_feed,
    )
    return warehouse.table(loading.JOINED_PLAYS).read()


def stream_current_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain one row per user with their current level and running totals."""
    feed = _build_event_feed(Dataset(spark, data_dir), "level")
    warehouse = scratch_warehouse(spark)
    replay(lambda: summaries.keep_current_users(feed.stream, warehouse), feed)
    return summaries.current_users(warehouse)


def stream_hourly_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays per event-time hour and level, deduplicating redelivered events."""
    feed = _build_event_feed(
        Dataset(spark, data_dir), "session_id", "item_in_session", "level"
    )
    warehouse = scratch_warehouse(spark)
    replay(lambda: summaries.build_hourly_plays_writer(feed.stream, warehouse), feed)
    return warehouse.table(summaries.HOURLY_PLAYS).read().drop("month")


def stream_trending_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten most played tracks over a 24-hour window that slides by six hours."""
    feed = _build_event_feed(Dataset(spark, data_dir), "artist", "song")
    warehouse = scratch_warehouse(spark)
    replay(lambda: summaries.build_trending_tracks_writer(feed.stream, warehouse), feed)
    return warehouse.table(summaries.TRENDING_TRACKS).read().drop("month")


def stream_listening_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's plays using a 30-minute inactivity gap."""
    feed = _build_event_feed(Dataset(spark, data_dir))
    warehouse = scratch_warehouse(spark)
    replay(lambda: spells.keep_listening_spells(feed.stream, warehouse), feed)
    return spells.listening_spells(warehouse)


def _build_event_feed(data: Dataset, *extra_cols: str) -> Feed:
    """Build a feed of log events in ``file_date`` order, with only the columns the job reads."""
    events_df = data.events().select("page", "ts", "user_id", "file_date", *extra_cols)
    return Feed(events_df, by_file_date(events_df))
