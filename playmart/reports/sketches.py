"""Approximate aggregations using mergeable sketches, whose size is bounded for any row count."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.times import month_start, utc_date, week_start
from playmart.operators.plays import plays
from playmart.reports.sessions import session_spans
from playmart.schemas import BIGINT, BINARY, DATE, TEXT, TableSpec, columns

# 2**14 HyperLogLog registers: at most 16 KB, with a standard error of 0.8%.
_HLL_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000

LISTENER_SKETCHES = TableSpec(
    "listener_sketches",
    columns(location=TEXT, play_date=DATE, plays=BIGINT, listeners=BINARY),
)


def _play_count_and_listener_sketch() -> list[Column]:
    return [
        F.count("*").alias("plays"),
        F.hll_sketch_agg("user_id", _HLL_BITS).alias("listeners"),
    ]


def monthly_artist_listeners(events: DataFrame) -> DataFrame:
    """Return exact play counts and estimated distinct listeners per month and artist."""
    return (
        plays(events, "artist", "user_id", "ts")
        .groupBy(month_start(utc_date("ts")).alias("month_start"), "artist")
        .agg(*_play_count_and_listener_sketch())
        .withColumn("listeners", F.hll_sketch_estimate("listeners"))
    )


def daily_listener_sketches(events: DataFrame) -> DataFrame:
    """Build ``LISTENER_SKETCHES`` rows: a play count and user HLL sketch per location and day."""
    day = utc_date("ts").alias("play_date")
    return (
        plays(events, "user_id", "ts")
        .groupBy("location", day)
        .agg(*_play_count_and_listener_sketch())
    )


def rolling_listener_estimates(sketches: DataFrame, window_days: int = 28) -> DataFrame:
    """Merge sketches to estimate listeners over the last ``window_days``, per location and day."""
    window = Window.partitionBy("location").orderBy(F.unix_date("play_date"))
    merged = F.hll_union_agg("listeners").over(window.rangeBetween(1 - window_days, 0))
    estimate = F.hll_sketch_estimate(merged).alias(f"listeners_{window_days}d")
    return sketches.select("location", "play_date", "plays", estimate)


def weekly_session_quantiles(events: DataFrame) -> DataFrame:
    """Return each week's session count and approximate p50, p90 and p99 session duration."""
    percentiles = (50, 90, 99)
    duration = F.col("last_ts") - F.col("first_ts")
    quantiles = F.percentile_approx(
        duration, [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    return (
        session_spans(events)
        .groupBy(week_start(utc_date("first_ts")).alias("week_start"))
        .agg(
            F.count("*").alias("n_sessions"),
            *(quantiles[i].alias(f"p{p}_ms") for i, p in enumerate(percentiles)),
        )
    )


def heavy_hitter_tracks(events: DataFrame, inverse_support: int = 1000) -> DataFrame:
    """Return the tracks with at least N / ``inverse_support`` plays, where N is the total.

    Each task keeps a frequent-items sketch instead of a count for every track, and the sketches
    are merged in two stages. The error in each count is less than N / (4 * ``inverse_support``),
    and the result may include false positives with as few as half the required plays.
    """
    # A sketch that tracks k items has an error of at most 3.5 * N / k.
    max_items_tracked = F.lit(16 * inverse_support)
    track_key = F.concat(F.length("artist"), F.lit(":"), "artist", "song")
    partial_sketches = (
        plays(events, "artist", "song")
        .withColumn("part", F.spark_partition_id() % 256)
        .groupBy("part")
        .agg(
            F.call_function(
                "approx_top_k_accumulate", track_key, max_items_tracked
            ).alias("sketch"),
            F.count("*").alias("plays"),
        )
    )
    # Group by a constant to exclude empty partitions, whose sketches the merge cannot handle.
    merged = partial_sketches.groupBy(F.lit("all")).agg(
        F.call_function(
            "approx_top_k_combine", F.col("sketch"), max_items_tracked
        ).alias("sketch"),
        F.sum("plays").alias("total_plays"),
    )
    top_items = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(2 * inverse_support)
    )
    artist_length = F.split("item", ":", 2)[0].cast("int")
    artist_and_song = F.split("item", ":", 2)[1]
    return (
        merged.select(F.inline(top_items), "total_plays")
        .filter(F.col("count") >= F.col("total_plays") * 0.75 / inverse_support)
        .select(
            F.left(artist_and_song, artist_length).alias("artist"),
            F.substr(artist_and_song, artist_length + 1).alias("song"),
            F.col("count").alias("plays"),
            "total_plays",
        )
    )
