"""Reports on free-to-paid conversion."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.numbers import floor_div
from playmart.functions.times import HOUR_MS, WEEK_MS, from_epoch_ms
from playmart.operators.joins import lookup_join
from playmart.operators.ordered import with_running
from playmart.operators.plays import OFFER_PAGE, UPGRADE_PAGE, is_play, plays
from playmart.operators.relational import all_not_null, explode_columns, union_all
from playmart.scratch import materialize


def funnel(events: DataFrame) -> DataFrame:
    """Return when each free listener first reached each stage, at or after the previous stage."""
    stages = {
        "free_play_at": is_play() & (F.col("level") == "free"),
        "viewed_at": F.col("page") == OFFER_PAGE,
        "submitted_at": F.col("page") == UPGRADE_PAGE,
        "paid_play_at": is_play() & (F.col("level") == "paid"),
    }
    stage_dfs, previous_stage = {}, None
    for stage, condition in stages.items():
        df = events.filter(condition & all_not_null("user_id", "ts")).select(
            "user_id", "ts"
        )
        if previous_stage:
            df = lookup_join(df, stage_dfs[previous_stage], ["user_id"])
            df = df.filter(F.col("ts") >= F.col(previous_stage))
        stage_dfs[stage] = materialize(
            df.groupBy("user_id").agg(F.min("ts").alias(stage))
        )
        previous_stage = stage
    return (
        union_all(stage_dfs.values())
        .groupBy("user_id")
        .agg(
            *(from_epoch_ms(F.min(stage)).alias(stage) for stage in stages),
            F.count("*").cast("int").alias("stages_reached"),
        )
    )


def listening_before_upgrades(events: DataFrame) -> DataFrame:
    """Return the user's latest play and trailing 7-day play count as of each upgrade.

    This computes an as-of join and a range count without joining upgrades to plays. Two boundary
    rows per upgrade are unioned into the user's timeline to capture its running aggregates.
    """
    upgrades = (
        events.filter((F.col("page") == UPGRADE_PAGE) & all_not_null("user_id", "ts"))
        .select("user_id", F.col("ts").alias("upgrade_ts"))
        .distinct()
    )
    upgraded_users = upgrades.select("user_id").distinct()
    play_counts = (
        lookup_join(
            plays(events, "ts", "artist", "song"),
            upgraded_users,
            ["user_id"],
            "left_semi",
        )
        .groupBy("user_id", "ts")
        .agg(
            F.count("*").alias("plays"),
            F.max(F.struct("ts", "artist", "song")).alias("play"),
        )
    )
    exclusive_start = F.col("upgrade_ts") - WEEK_MS - 1
    window_bounds = explode_columns(
        ts=[F.col("upgrade_ts"), exclusive_start], sign=[1, -1]
    )
    boundary_rows = upgrades.select("user_id", "upgrade_ts", window_bounds)
    timeline = with_running(
        materialize(union_all([play_counts, boundary_rows])),
        ["user_id"],
        block=floor_div("ts", HOUR_MS),
        order=["ts", all_not_null("sign")],
        sums=["plays"],
        maxima=["play"],
    )
    last_play = F.max("running_play")
    return (
        timeline.filter(all_not_null("sign"))
        .groupBy("user_id", from_epoch_ms("upgrade_ts").alias("upgraded_at"))
        .agg(
            last_play["artist"].alias("artist"),
            last_play["song"].alias("song"),
            from_epoch_ms(last_play["ts"]).alias("played_at"),
            F.sum(F.col("sign") * F.col("running_plays")).alias("plays_7d"),
        )
    )
