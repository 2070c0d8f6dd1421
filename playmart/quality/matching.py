"""Audits of the catalog join, which silently drops unmatched plays and duplicates others.

Plays and catalog rows are pre-aggregated by join key, so popular tracks do not cause skew in the
joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.numbers import round_to_integer
from playmart.functions.text import normalize, one_edit_blocking_keys
from playmart.functions.times import utc_date
from playmart.operators.joins import lookup_join, tiled_join
from playmart.operators.plays import (
    TRACK_KEY,
    get_catalog_tracks,
    plays,
    play_and_listener_counts,
)
from playmart.operators.relational import all_not_null
from playmart.scratch import materialize, materialize_all


def reconcile_daily_counts(
    activity_log: DataFrame, song_catalog: DataFrame
) -> DataFrame:
    """Count each day's plays with zero, one or multiple catalog matches, and the resulting facts.

    Both inputs must be unrounded so that ``fact_rows_unrounded`` shows the effect of rounding.
    """
    rounded_length = round_to_integer("length").alias("length")
    exact_counts = (
        get_catalog_tracks(song_catalog)
        .groupBy(*TRACK_KEY)
        .agg(F.count("*").alias("matches"))
    )
    rounded_counts = exact_counts.groupBy("song", "artist", rounded_length).agg(
        F.sum("matches").alias("matches")
    )
    daily_plays = (
        plays(activity_log)
        .groupBy(*TRACK_KEY, utc_date("ts").alias("play_date"))
        .count()
    )
    play_count = F.col("count")
    match_count = F.zeroifnull("matches")

    def count_plays_where(condition: Column) -> Column:
        return F.sum(F.when(condition, play_count).otherwise(0))

    return (
        daily_plays.join(exact_counts, TRACK_KEY, "left")
        .groupBy("song", "artist", rounded_length, "play_date")
        .agg(
            F.sum(play_count).alias("count"),
            F.sum(play_count * match_count).alias("unrounded"),
        )
        .join(rounded_counts, TRACK_KEY, "left")
        .groupBy("play_date")
        .agg(
            F.sum(play_count).alias("plays"),
            count_plays_where(match_count == 0).alias("unmatched"),
            count_plays_where(match_count == 1).alias("matched_once"),
            count_plays_where(match_count > 1).alias("matched_many"),
            F.sum(play_count * match_count).alias("fact_rows"),
            F.sum("unrounded").alias("fact_rows_unrounded"),
        )
    )


def _filter_unmatched(play_counts: DataFrame, catalog: DataFrame) -> DataFrame:
    # Use a left join: Spark may push an anti join below the aggregation, where hot keys cause skew.
    catalog_tracks = (
        get_catalog_tracks(catalog).distinct().withColumn("listed", F.lit(True))
    )
    return (
        play_counts.join(catalog_tracks, TRACK_KEY, "left")
        .filter(F.isnull("listed"))
        .drop("listed")
    )


def find_unmatched_tracks(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return played tracks with no catalog match, giving the first failed check as the reason."""
    play_counts = plays(events).groupBy(*TRACK_KEY).agg(*play_and_listener_counts())
    artist_titles = catalog.select(
        F.col("artist_name").alias("artist"), F.col("title").alias("song")
    )
    catalog_titles = artist_titles.distinct().withColumn("title_known", F.lit(True))
    catalog_artists = (
        artist_titles.select("artist")
        .distinct()
        .withColumn("artist_known", F.lit(True))
    )
    unmatched_df = _filter_unmatched(play_counts, catalog)
    unmatched_df = unmatched_df.join(catalog_titles, ["artist", "song"], "left")
    reason = (
        F.when(~all_not_null(*TRACK_KEY), "null_field")
        .when(F.isnull("artist_known"), "unknown_artist")
        .when(F.isnull("title_known"), "unknown_title")
        .otherwise("other_duration")
    )
    return lookup_join(
        unmatched_df, catalog_artists, ["artist"], "left", skewed_like=play_counts
    ).select(
        "artist",
        "song",
        F.col("length").cast("long").alias("length_seconds"),
        reason.alias("reason"),
        "plays",
        "listeners",
    )


def find_fuzzy_matches(
    events: DataFrame, catalog: DataFrame, tolerance_seconds: int = 3
) -> DataFrame:
    """Return the closest catalog song for each played track that has no exact match.

    After normalizing case, accents and whitespace, a candidate must have the same artist, a title
    within edit distance 1 and a duration within ``tolerance_seconds``. Candidates are ranked by
    edit distance, then duration difference, then song id, all ascending. Every join is an
    equi-join, so cost scales with the number of near matches rather than quadratically with an
    artist's song count.
    """
    normalized_columns = {"name": normalize("artist"), "title": normalize("song")}
    length_seconds = F.col("length").cast("long")
    play_counts = (
        plays(events, *TRACK_KEY).groupBy(*TRACK_KEY).agg(F.count("*").alias("plays"))
    )
    unmatched_df = _filter_unmatched(play_counts, catalog)
    catalog_tracks = (
        get_catalog_tracks(catalog, "song_id")
        .filter(all_not_null("song_id"))
        .withColumns(normalized_columns)
    )
    catalog_tracks = catalog_tracks.groupBy(
        "name", "title", length_seconds.alias("duration")
    ).agg(F.min("song_id").alias("song_id"))
    normalized_unmatched = unmatched_df.withColumns(
        {**normalized_columns, "length_seconds": length_seconds}
    )
    normalized_unmatched, songs = materialize_all(normalized_unmatched, catalog_tracks)

    offset = F.explode(F.sequence(F.lit(-tolerance_seconds), F.lit(tolerance_seconds)))
    candidates = (
        lookup_join(
            normalized_unmatched,
            _find_similar_titles(normalized_unmatched, songs),
            ["name", "title"],
        )
        .withColumn("offset", offset)
        .withColumns(
            {
                "title": F.col("known_title"),
                "duration": F.col("length_seconds") + F.col("offset"),
            }
        )
    )
    ranking_key = F.struct(
        "title_edits", F.abs("offset").alias("seconds_off"), "song_id"
    )
    track_columns = ["artist", "song", "length_seconds"]
    return (
        candidates.join(songs, ["name", "title", "duration"])
        .groupBy(*track_columns, "plays")
        .agg(F.min(ranking_key).alias("best"))
        .select(
            *track_columns,
            "best.song_id",
            "best.title_edits",
            "best.seconds_off",
            "plays",
        )
    )


def _find_similar_titles(unmatched_df: DataFrame, songs: DataFrame) -> DataFrame:
    """Pair each unmatched ``title`` with every same-artist ``known_title`` within one edit."""

    def hash_distinct_titles(df: DataFrame, title_column: str) -> DataFrame:
        distinct_df = df.select("name", F.col("title").alias(title_column)).distinct()
        return distinct_df.withColumn(
            f"{title_column}_hash", F.xxhash64("name", title_column)
        )

    def explode_blocking_keys(df: DataFrame, title_column: str) -> DataFrame:
        return df.select(
            f"{title_column}_hash",
            F.explode(one_edit_blocking_keys(title_column, "name")).alias("key"),
        )

    # A title has one blocking key per character, so shuffle its hash instead of the full string.
    unmatched_titles = hash_distinct_titles(unmatched_df, "title")
    catalog_titles = hash_distinct_titles(songs, "known_title")
    join_inputs = explode_blocking_keys(
        unmatched_titles, "title"
    ), explode_blocking_keys(catalog_titles, "known_title")
    key_matches = tiled_join(*join_inputs, ["key"], ("title_hash", "known_title_hash"))
    candidate_pairs = key_matches.drop("key").distinct()
    return materialize(
        candidate_pairs.join(unmatched_titles, "title_hash")
        .join(catalog_titles, ["known_title_hash", "name"])
        .withColumn("title_edits", F.levenshtein("title", "known_title", 1))
        .filter(F.col("title_edits") >= 0)
        .select("name", "title", "known_title", "title_edits")
    )
