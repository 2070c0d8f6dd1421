"""Incremental aggregations over a stream with out-of-order and duplicate events."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from playmart.functions.numbers import floor_div
from playmart.functions.times import DAY_MS, HOUR_MS, from_epoch_ms, month_start
from playmart.operators.numbering import top_per_group
from playmart.operators.plays import is_play, plays
from playmart.operators.relational import all_not_null, max_per_key, unseen_rows
from playmart.schemas import BIGINT, DATE, INT, TEXT, TIMESTAMP, TableSpec, columns
from playmart.streaming.sink import batch_writer, compact_batches
from playmart.warehouse import Warehouse

# One row per user for each batch that updated them. The latest version has the highest n_events.
USER_VERSIONS = TableSpec(
    "user_versions",
    columns(
        user_id=BIGINT,
        level=TEXT,
        first_seen=TIMESTAMP,
        last_seen=TIMESTAMP,
        n_events=BIGINT,
        plays=BIGINT,
    ),
)

# These columns form the deduplication key for redelivered plays.
COUNTED_PLAYS = TableSpec(
    "counted_plays",
    columns(
        day=BIGINT,
        ts=BIGINT,
        user_id=BIGINT,
        session_id=BIGINT,
        item_in_session=INT,
        level=TEXT,
    ),
    sort_key="day",
)
HOURLY_PLAYS = TableSpec(
    "hourly_plays",
    columns(
        hour_start=TIMESTAMP,
        level=TEXT,
        plays=BIGINT,
        anonymous_plays=BIGINT,
        month=DATE,
    ),
    partition_key="month",
)

SLOT_PLAYS = TableSpec(
    "slot_plays",
    columns(slot=BIGINT, artist=TEXT, song=TEXT, plays=BIGINT),
    sort_key="slot",
)
TRENDING_TRACKS = TableSpec(
    "trending_tracks",
    columns(
        window_start=TIMESTAMP,
        chart_rank=INT,
        artist=TEXT,
        song=TEXT,
        plays=BIGINT,
        month=DATE,
    ),
    partition_key="month",
)

# Approximate maximum number of (track, window) counts that one task aggregates and ranks.
COUNTS_PER_TASK = 500_000


def current_users(warehouse: Warehouse) -> DataFrame:
    """Return one row per user with their latest level and running totals."""
    return _get_latest_user_versions(warehouse.table(USER_VERSIONS).read())


def _get_latest_user_versions(versions: DataFrame) -> DataFrame:
    order_by = ["n_events", "plays", "level", "first_seen", "last_seen"]
    return max_per_key(versions, ["user_id"], order_by).select(
        *USER_VERSIONS.schema.names
    )


def keep_current_users(events: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain the table that ``current_users`` reads.

    Each batch appends only the users it updates. Compaction removes superseded rows.
    """
    table = warehouse.table(USER_VERSIONS)
    totals_df = (
        events.filter(all_not_null("user_id", "ts"))
        .groupBy("user_id")
        .agg(
            F.max(F.when(all_not_null("level"), F.struct("ts", "level")))[
                "level"
            ].alias("level"),
            from_epoch_ms(F.min("ts")).alias("first_seen"),
            from_epoch_ms(F.max("ts")).alias("last_seen"),
            F.count("*").alias("n_events"),
            F.count_if(is_play()).alias("plays"),
        )
    )

    def write_batch(updates_df: DataFrame, load_id: str) -> None:
        compact_batches(table, load_id, _get_latest_user_versions)
        table.append(updates_df, load_id)

    return batch_writer(totals_df, table, "user-stream", write_batch).outputMode(
        "update"
    )


def build_hourly_plays_writer(
    events: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Upsert deduplicated play counts per hour and level into ``hourly_plays``.

    Each batch reads ``counted_plays`` only for the affected days and recomputes their counts.
    """
    table = warehouse.table(HOURLY_PLAYS)
    counted_plays = warehouse.table(COUNTED_PLAYS)
    dedup_cols = COUNTED_PLAYS.schema.names

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        compact_batches(counted_plays, load_id)
        is_affected_day = F.col("day").isin(_collect_distinct_periods(batch_df, "day"))
        prior_df = counted_plays.read_others(load_id)
        existing_df = None if prior_df is None else prior_df.filter(is_affected_day)
        counted_plays.append(
            unseen_rows(batch_df, existing_df, dedup_cols), load_id, arranged=True
        )

        counts_df = (
            counted_plays.read()
            .filter(is_affected_day)
            .groupBy(floor_div("ts", HOUR_MS).alias("hour"), "level")
            .agg(
                F.count("*").alias("plays"),
                F.count_if(F.isnull("user_id")).alias("anonymous_plays"),
            )
            .withColumn("hour_start", from_epoch_ms(F.col("hour") * HOUR_MS))
            .withColumn("month", month_start("hour_start"))
        )
        table.upsert(counts_df, ["hour_start", "level"])

    plays_df = (
        plays(events, "ts")
        .withColumn("day", floor_div("ts", DAY_MS))
        .select(*dedup_cols)
    )
    return batch_writer(plays_df, table, "hourly-stream", write_batch)


def build_trending_tracks_writer(
    events: DataFrame,
    warehouse: Warehouse,
    size: int = 10,
    slot_hours: int = 6,
    num_slots: int = 4,
) -> DataStreamWriter:
    """Upsert the top ``size`` tracks per sliding window into ``trending_tracks``.

    A window spans ``num_slots`` time slots. Each batch stores its play counts per track and slot,
    and the rankings of the affected windows are recomputed from the stored counts.
    """
    table = warehouse.table(TRENDING_TRACKS)
    slot_plays = warehouse.table(SLOT_PLAYS)
    slot = F.col("slot")
    slot_ms = slot_hours * HOUR_MS

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        compact_batches(slot_plays, load_id)
        batch_counts_df = batch_df.groupBy(*batch_df.columns).agg(
            F.count("*").alias("plays")
        )
        slot_plays.append(batch_counts_df, load_id, arranged=True)
        affected_windows = {
            s - n
            for s in _collect_distinct_periods(slot_plays.read(load_id), "slot")
            for n in range(num_slots)
        }
        required_slots = {
            window + n for window in affected_windows for n in range(num_slots)
        }
        slot_counts_df = slot_plays.read().filter(slot.isin(required_slots))
        # A track has one count per slot and batch. Repartition before exploding into windows so
        # each is shuffled once. Set the task count explicitly, as Spark would ignore the fan-out.
        num_tasks = math.ceil(slot_counts_df.count() * num_slots / COUNTS_PER_TASK)
        num_cores = table.spark.sparkContext.defaultParallelism
        window_counts_df = (
            slot_counts_df.repartition(max(num_tasks, num_cores), "artist", "song")
            .withColumn("window", F.explode(F.sequence(slot - (num_slots - 1), slot)))
            .filter(F.col("window").isin(affected_windows))
            .groupBy("window", "artist", "song")
            .agg(F.sum("plays").alias("plays"))
        )
        order_by = [F.desc("plays"), "artist", "song"]
        top_tracks_df = (
            top_per_group(window_counts_df, "chart_rank", order_by, ["window"], size)
            .withColumn("window_start", from_epoch_ms(F.col("window") * slot_ms))
            .withColumn("month", month_start("window_start"))
        )
        table.upsert(top_tracks_df, ["window_start", "chart_rank"])

    plays_df = plays(events, "artist", "song", "ts").select(
        floor_div("ts", slot_ms).alias("slot"), "artist", "song"
    )
    return batch_writer(plays_df, table, "trending-stream", write_batch)


def _collect_distinct_periods(rows: DataFrame, name: str) -> list[int]:
    """Collect a column's distinct days or slots. Their low cardinality makes this safe."""
    return [period for (period,) in rows.select(name).distinct().collect()]
