"""Rankings of songs, tracks and artists. Ties are broken lexicographically, by code point."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.times import month_start, utc_date, week_start
from playmart.operators.joins import lookup_join
from playmart.operators.numbering import top_per_group, with_row_numbers
from playmart.operators.plays import (
    TRACK_KEY,
    get_catalog_tracks,
    plays,
    play_and_listener_counts,
)
from playmart.operators.relational import all_not_null, union_all
from playmart.scratch import materialize


def _get_song_tracks(catalog: DataFrame) -> DataFrame:
    """Return the distinct pairs of track join key and song id."""
    return get_catalog_tracks(
        catalog.filter(all_not_null("song_id")), "song_id"
    ).distinct()


def _count_plays_by_song_track(events: DataFrame, catalog: DataFrame) -> DataFrame:
    play_counts = plays(events).groupBy(*TRACK_KEY).agg(F.count("*").alias("plays"))
    tracks = get_catalog_tracks(catalog)
    return lookup_join(
        _get_song_tracks(catalog),
        materialize(play_counts),
        TRACK_KEY,
        skewed_like=tracks,
    )


def _count_listeners(play_events: DataFrame, *keys: str) -> DataFrame:
    """Count distinct users per key. This shuffles a row per user, so pass chart entries only."""
    return play_events.groupBy(*keys).agg(
        F.count_distinct("user_id").alias("listeners")
    )


def song_chart(events: DataFrame, catalog: DataFrame, top_n: int = 100) -> DataFrame:
    """Return the ``top_n`` most played songs. A play counts once for each matching song id."""
    order_by = [F.desc("plays"), "song_id"]
    label = F.min(
        F.struct(F.col("song").alias("title"), F.col("artist").alias("artist_name"))
    )
    top_songs = materialize(
        _count_plays_by_song_track(events, catalog)
        .groupBy("song_id")
        .agg(label.alias("label"), F.sum("plays").alias("plays"))
        .orderBy(*order_by)
        .limit(top_n)
        .withColumn("chart_rank", F.row_number().over(Window.orderBy(*order_by)))
    )
    top_tracks = _get_song_tracks(
        catalog.join(F.broadcast(top_songs), "song_id", "left_semi")
    )
    listeners = _count_listeners(
        lookup_join(plays(events), materialize(top_tracks), TRACK_KEY), "song_id"
    )
    return top_songs.join(listeners, "song_id").select(
        "chart_rank", "song_id", "label.*", "plays", "listeners"
    )


def weekly_top_artists(events: DataFrame, top_n: int = 20) -> DataFrame:
    """Return each week's ``top_n`` most played artists, with their previous week's overall rank."""
    keys = ["week_start", "artist"]
    play_events = plays(events, "artist", "ts").withColumn(
        "week_start", week_start(utc_date("ts"))
    )
    counts = play_events.groupBy(*keys).agg(F.count("*").alias("plays"))
    ranked = with_row_numbers(
        counts, "rank", [F.desc("plays"), "artist"], keys=["week_start"]
    )
    previous_ranks = ranked.select(
        F.date_add("week_start", 7).alias("week_start"),
        "artist",
        F.col("rank").alias("previous_rank"),
    )
    chart = ranked.filter(F.col("rank") <= top_n)

    def filter_to_chart(df: DataFrame) -> DataFrame:
        # Safe to broadcast: the chart has at most `top_n` rows per week.
        return df.join(F.broadcast(chart.select(*keys)), keys, "left_semi")

    return (
        chart.join(_count_listeners(filter_to_chart(play_events), *keys), keys)
        .join(filter_to_chart(previous_ranks), keys, "left")
        .withColumn("chart_rank", F.col("rank").cast("int"))
        .select(*keys, "chart_rank", "plays", "listeners", "previous_rank")
    )


def tracks_by_location(events: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each location's ``top_n`` tracks, ranked by listeners and then by plays."""
    play_events = plays(events, "artist", "song", "user_id").filter(
        F.col("location") != ""
    )
    counts = play_events.groupBy("location", "artist", "song").agg(
        *play_and_listener_counts()
    )
    order_by = [F.desc("listeners"), F.desc("plays"), "artist", "song"]
    return top_per_group(counts, "chart_rank", order_by, ["location"], top_n).select(
        "location", "chart_rank", "artist", "song", "listeners", "plays"
    )


def long_tail(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rank every catalog song by play count, with the cumulative share of all plays.

    Songs with the same play count form a tier, within which the running total is derived from the
    rank. The global window therefore only covers the tiers: at most sqrt(2N) + 1 rows for N plays.
    """
    zero_counts = catalog.filter(all_not_null("song_id")).select(
        "song_id", F.lit(0).alias("plays")
    )
    play_counts = _count_plays_by_song_track(events, catalog).select("song_id", "plays")
    songs = (
        union_all([play_counts, zero_counts])
        .groupBy("song_id")
        .agg(F.sum("plays").alias("plays"))
    )
    ranked = with_row_numbers(songs, "song_rank", [F.desc("plays"), "song_id"])

    preceding_window = Window.orderBy(F.desc("plays")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    full_window = preceding_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    tiers = ranked.groupBy("plays").agg(
        F.zeroifnull(F.sum(F.count("*")).over(preceding_window)).alias("songs_above"),
        F.zeroifnull(F.sum(F.sum("plays")).over(preceding_window)).alias("plays_above"),
        F.sum(F.sum("plays")).over(full_window).alias("all_plays"),
    )
    running_total = F.col("plays_above") + (
        F.col("song_rank") - F.col("songs_above")
    ) * F.col("plays")
    return ranked.join(F.broadcast(tiers), "plays").select(
        "song_id",
        "plays",
        "song_rank",
        F.try_divide(running_total, "all_plays").alias("running_share"),
    )


def paid_listening_shares(events: DataFrame) -> DataFrame:
    """Compute each artist's monthly share of paid listening time under two revenue models.

    ``pooled_share`` (pro rata) divides by the month's total seconds, so heavy listeners weigh more.
    ``per_user_share`` (user-centric) weights users equally and divides by each user's own seconds.
    """
    paid_plays = plays(events, "user_id", "artist", "ts").filter(
        (F.col("level") == "paid") & (F.col("length") >= 1)
    )
    month = month_start(utc_date("ts")).alias("month_start")
    user_artist_totals = materialize(
        paid_plays.groupBy(month, "user_id", "artist").agg(
            F.sum(F.col("length").cast("long")).alias("seconds")
        )
    )
    user_totals = user_artist_totals.groupBy("month_start", "user_id").agg(
        F.sum("seconds").alias("user_seconds")
    )
    month_totals = user_totals.groupBy("month_start").agg(
        F.sum("user_seconds").alias("month_seconds"), F.count("*").alias("n_users")
    )
    artist_totals = (
        lookup_join(user_artist_totals, user_totals, ["month_start", "user_id"])
        .groupBy("month_start", "artist")
        .agg(
            F.sum("seconds").alias("seconds"),
            F.sum(F.col("seconds") / F.col("user_seconds")).alias("fractions"),
        )
    )
    return artist_totals.join(F.broadcast(month_totals), "month_start").select(
        "month_start",
        "artist",
        "seconds",
        (F.col("seconds") / F.col("month_seconds")).alias("pooled_share"),
        (F.col("fractions") / F.col("n_users")).alias("per_user_share"),
    )
