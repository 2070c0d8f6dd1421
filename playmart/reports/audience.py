"""User activity, retention and platform usage reports.

Plays are deduplicated to one row per user and day or week before any window function, so even the
most active user's window partition holds at most one row per calendar day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.text import extract_platform
from playmart.functions.times import from_epoch_ms, utc_date, week_start
from playmart.operators.plays import is_play, plays


def _get_listening_days(events: DataFrame) -> DataFrame:
    return (
        plays(events, "user_id", "ts")
        .select("user_id", utc_date("ts").alias("day"))
        .distinct()
    )


def user_profiles(events: DataFrame) -> DataFrame:
    """Return each user's listening totals, artist count, activity dates and most played artist."""
    user_plays = plays(events, "user_id")
    seconds = F.when(F.col("length") > 0, F.col("length").cast("long")).otherwise(0)
    play_stats = user_plays.groupBy("user_id").agg(
        F.count("*").alias("plays"),
        F.count_if(F.col("level") == "paid").alias("paid_plays"),
        F.sum(seconds).alias("seconds"),
        F.count_distinct(utc_date("ts")).alias("active_days"),
        from_epoch_ms(F.min("ts")).alias("first_play"),
        from_epoch_ms(F.max("ts")).alias("last_play"),
    )
    artist_stats = (
        plays(events, "user_id", "artist")
        .groupBy("user_id", "artist")
        .count()
        .groupBy("user_id")
        .agg(
            F.count("*").alias("n_artists"),
            F.min(F.struct(-F.col("count"), "artist"))["artist"].alias("top_artist"),
        )
    )
    return play_stats.join(artist_stats, "user_id", "left").select(
        "user_id",
        "plays",
        "paid_plays",
        "seconds",
        F.zeroifnull("n_artists").alias("n_artists"),
        "active_days",
        "first_play",
        "last_play",
        "top_artist",
    )


def rolling_listeners(
    events: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Return exact distinct listener counts over each trailing window, for every day in the log.

    On any date, a user is counted only via their latest active day. Each active day is therefore
    valid until the user's next one, which turns distinct counts into plain sums.
    """
    max_window_days = max(window_days)
    next_day = F.lead("day").over(Window.partitionBy("user_id").orderBy("day"))
    valid_days = F.least(F.datediff(next_day, "day"), F.lit(max_window_days))
    spans = (
        _get_listening_days(events)
        .withColumn("lasts", valid_days)
        .groupBy("day", "lasts")
        .count()
    )

    # At most `max_window_days` rows per day remain, so a single task can fill in the missing dates.
    date_window = Window.orderBy("day", "lasts")
    last_day = F.max("day").over(Window.partitionBy())
    gap_days = F.datediff(F.lead("day").over(date_window), "day")
    max_offset = F.least(F.greatest("lasts", gap_days) - 1, F.datediff(last_day, "day"))
    exploded = spans.withColumn("reach", max_offset).withColumn(
        "age", F.explode(F.sequence(F.lit(0), "reach"))
    )

    def count_listeners(days: int) -> Column:
        in_window = F.col("age") < F.least("lasts", F.lit(days))
        return F.sum(F.when(in_window, F.col("count")).otherwise(0)).alias(
            f"listeners_{days}d"
        )

    return exploded.groupBy(F.date_add("day", "age").alias("play_date")).agg(
        *map(count_listeners, window_days)
    )


def weekly_retention(events: DataFrame, facts: DataFrame) -> DataFrame:
    """Compute weekly retention, with cohorts based on each user's first play in events or facts."""
    event_days = plays(events).select("user_id", utc_date("ts").alias("day"))
    fact_days = facts.select("user_id", F.to_date("start_time").alias("day"))
    user_weeks = (
        event_days.union(fact_days)
        .dropna()
        .select("user_id", week_start("day").alias("week"))
    )
    cohort_week = F.min("week").over(Window.partitionBy("user_id"))
    weeks_since = (F.datediff("week", "cohort_week") / 7).cast("int")
    # Every member is active in the cohort's first week, so the maximum is the cohort size.
    cohort_size = F.max("retained").over(Window.partitionBy("cohort_week"))
    return (
        user_weeks.distinct()
        .withColumn("cohort_week", cohort_week)
        .groupBy("cohort_week", weeks_since.alias("weeks_since"))
        .agg(F.count("*").alias("retained"))
        .select(
            "cohort_week",
            "weeks_since",
            cohort_size.alias("cohort_size"),
            "retained",
            (F.col("retained") / cohort_size).alias("retention"),
        )
    )


def streaks(events: DataFrame) -> DataFrame:
    """Return each user's number of daily listening streaks, longest streak and current streak."""
    listening_days = _get_listening_days(events)
    # Gaps and islands: the date minus the row number is constant within a streak.
    streak_key = F.date_sub(
        "day", F.row_number().over(Window.partitionBy("user_id").orderBy("day"))
    )
    user_streaks = (
        listening_days.withColumn("run", streak_key)
        .groupBy("user_id", "run")
        .agg(F.min("day").alias("start"), F.count("*").cast("int").alias("days"))
    )
    latest_date = plays(events, "user_id").agg(utc_date(F.max("ts"))).scalar()
    current_days = F.when(
        F.date_add("start", "days") > latest_date, F.col("days")
    ).otherwise(0)
    return (
        user_streaks.withColumn("going", current_days)
        .groupBy("user_id")
        .agg(
            F.count("*").cast("int").alias("n_streaks"),
            F.max("days").alias("longest_days"),
            F.min(F.struct(-F.col("days"), "start"))["start"].alias("longest_start"),
            F.max("going").alias("current_days"),
        )
    )


def platforms(events: DataFrame) -> DataFrame:
    """Count requests, plays, users and failed requests by platform, parsed from the user agent."""
    return (
        events.groupBy(extract_platform("user_agent").alias("platform"))
        .agg(
            F.count("*").alias("requests"),
            F.count_if(is_play()).alias("plays"),
            F.count_distinct("user_id").alias("n_users"),
            F.count_if(F.col("status") >= 400).alias("failures"),
        )
        .withColumn("failure_rate", F.col("failures") / F.col("requests"))
    )
