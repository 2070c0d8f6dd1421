"""Groups each user's plays into listening sessions (spells) separated by an inactivity gap."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from playmart.functions.numbers import floor_div
from playmart.functions.times import MINUTE_MS, from_epoch_ms
from playmart.operators.plays import plays
from playmart.schemas import BIGINT, TIMESTAMP, TableSpec, columns
from playmart.streaming.sink import batch_writer, compact_batches
from playmart.warehouse import Warehouse

SESSION_GAP_MINUTES = 30

# Sessions computed per batch. Rows from different batches may belong to the same session.
PARTIAL_SESSIONS = TableSpec(
    "spell_parts",
    columns(user_id=BIGINT, spell_start=TIMESTAMP, spell_end=TIMESTAMP, plays=BIGINT),
)


def _minutes(count: int) -> Column:
    return F.lit(timedelta(minutes=count))


def build_partial_sessions(plays_df: DataFrame, pause_minutes: int) -> DataFrame:
    """Pre-aggregate plays into one partial session per user and ``pause_minutes`` time slot.

    Plays within a slot always belong to the same session, so this is lossless. It also limits
    skew, as even the most active user has at most one row per slot.
    """
    slot = floor_div("ts", pause_minutes * MINUTE_MS).alias("slot")
    sessions_df = plays_df.groupBy("user_id", slot).agg(
        from_epoch_ms(F.min("ts")).alias("spell_start"),
        from_epoch_ms(F.max("ts")).alias("spell_end"),
        F.count("*").alias("plays"),
    )
    return sessions_df.drop("slot")


def merge_sessions(sessions_df: DataFrame, pause_minutes: int) -> DataFrame:
    """Merge each user's sessions that overlap or are at most ``pause_minutes`` apart."""
    user_window = Window.partitionBy("user_id").orderBy("spell_start")
    max_prev_end = F.max("spell_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions_df.withColumn(
            "after_pause", F.col("spell_start") > max_prev_end + _minutes(pause_minutes)
        )
        .withColumn("spell_no", F.count_if("after_pause").over(user_window))
        .groupBy("user_id", "spell_no")
        .agg(
            F.min("spell_start").alias("spell_start"),
            F.max("spell_end").alias("spell_end"),
            F.sum("plays").alias("plays"),
        )
        .drop("spell_no")
    )


def listening_spells(
    warehouse: Warehouse, pause_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Return all sessions, including open ones. ``pause_minutes`` must be at least the stream's."""
    return merge_sessions(warehouse.table(PARTIAL_SESSIONS).read(), pause_minutes)


def keep_listening_spells(
    events: DataFrame, warehouse: Warehouse, pause_minutes: int = SESSION_GAP_MINUTES
) -> DataStreamWriter:
    """Maintain the table that ``listening_spells`` reads. Late plays extend or merge sessions.

    Sessions can be merged in any order, so each batch appends its own without reading the others,
    however late its plays are. Sessions are merged across batches during compaction and on read.
    """
    table = warehouse.table(PARTIAL_SESSIONS)

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        compact_batches(table, load_id, lambda df: merge_sessions(df, pause_minutes))
        table.append(
            merge_sessions(
                build_partial_sessions(batch_df, pause_minutes), pause_minutes
            ),
            load_id,
        )

    plays_df = plays(events, "user_id", "ts").select("user_id", "ts")
    return batch_writer(plays_df, table, "spell-stream", write_batch)
