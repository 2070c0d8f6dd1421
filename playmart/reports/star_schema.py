"""Reports on the stored star schema.

Dimension keys are not unique, so each dimension is deduplicated by key before joining to facts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.numbers import floor_div
from playmart.operators.joins import lookup_join
from playmart.operators.plays import play_and_listener_counts
from playmart.operators.relational import all_not_null


def _floor_to_ten(value: Column) -> Column:
    return (floor_div(value.cast("long"), 10) * 10).cast("int")


def weekly_rhythm(facts: DataFrame, time_dim: DataFrame) -> DataFrame:
    """Count plays and listeners by weekday, hour and level, with the share of the level's plays."""
    time_lookup = time_dim.select("start_time", "weekday", "hour").distinct()
    joined = lookup_join(facts, time_lookup, ["start_time"], "left")
    counts = joined.groupBy("weekday", "hour", "level").agg(*play_and_listener_counts())
    level_plays = F.sum("plays").over(Window.partitionBy("level"))
    return counts.withColumn("share_of_level", F.col("plays") / level_plays)


def level_gender_decade_cube(
    facts: DataFrame, users: DataFrame, songs: DataFrame
) -> DataFrame:
    """Aggregate plays, listeners and seconds over a cube of level, gender and release decade.

    ``rolled_up`` is the grouping ID bitmask: 4 if level is rolled up, 2 for gender, 1 for decade.
    """
    genders = users.groupBy("user_id").agg(F.min("gender").alias("gender"))
    song_lookup = songs.groupBy("song_id").agg(
        _floor_to_ten(F.max(F.when(F.col("year") > 0, F.col("year")))).alias("decade"),
        F.max("duration").cast("long").alias("duration"),
    )
    # Pre-aggregate per user, because the cube expands each row into eight grouping sets.
    user_totals = (
        lookup_join(facts, song_lookup, ["song_id"], "left")
        .groupBy("user_id", "level", "decade")
        .agg(
            F.count("*").alias("plays"),
            F.sum(F.zeroifnull("duration")).alias("seconds"),
        )
    )
    return (
        user_totals.join(genders, "user_id", "left")
        .cube("level", "gender", "decade")
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            F.sum("plays").alias("plays"),
            F.count_distinct("user_id").alias("listeners"),
            F.sum("seconds").alias("seconds"),
        )
        .select(
            "rolled_up", "level", "gender", "decade", "plays", "listeners", "seconds"
        )
    )


def artist_location_grid(facts: DataFrame, artists: DataFrame) -> DataFrame:
    """Count artists and plays per ten-degree grid cell, grouping unknown locations under null."""
    has_valid_coords = F.col("lattitude").between(-90, 90) & F.col("longitude").between(
        -180, 180
    )
    locations = (
        artists.filter(all_not_null("artist_id"))
        .groupBy("artist_id")
        .agg(
            F.min(F.when(has_valid_coords, F.struct("lattitude", "longitude"))).alias(
                "place"
            )
        )
        .withColumn("listed", F.lit(True))
    )
    return (
        locations.join(facts.groupBy("artist_id").count(), "artist_id", "full")
        .groupBy(
            _floor_to_ten(F.col("place.lattitude")).alias("cell_lat"),
            _floor_to_ten(F.col("place.longitude")).alias("cell_lon"),
        )
        .agg(
            F.count("listed").alias("n_artists"),
            F.zeroifnull(F.sum("count")).alias("plays"),
        )
    )
