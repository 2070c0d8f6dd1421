"""Similar-listener search using MinHash LSH with exact Jaccard verification.

Two users become a candidate pair only if all MinHash values in a band match. Sharing a popular
track or two is not enough, so candidates grow roughly linearly with users. Buckets are not capped.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.joins import tiled_join
from playmart.operators.layout import partition_by_range
from playmart.operators.plays import plays
from playmart.scratch import materialize
from playmart.session import shuffle_partitions


def find_similar_listeners(
    events: DataFrame,
    threshold: float = 0.5,
    min_tracks: int = 5,
    recall: float = 0.98,
    band_width: int = 5,
) -> DataFrame:
    """Find user pairs whose track sets have a Jaccard similarity of at least ``threshold``.

    Similarities are exact. A pair at the threshold is found with probability ``recall``, more
    similar pairs almost certainly, and pairs with identical sets always.

    Args:
        band_width: number of hashes per LSH band. Wider bands produce fewer false positive
            candidates but require more bands for the same recall.
    """
    user_tracks = materialize(get_user_tracks(events))
    n_bands = (
        math.ceil(math.log(1 - recall, 1 - threshold**band_width))
        if threshold < 1
        else 1
    )
    collisions = find_band_collisions(user_tracks, min_tracks, n_bands, band_width)
    candidates = materialize(
        collisions.filter(F.col("size_a") >= threshold * F.col("size_b")).distinct()
    )

    # For each pair, probe the larger track set with the tracks of the smaller one.
    probes = tiled_join(
        candidates, user_tracks.toDF("user_a", "track"), ["user_a"], ("user_b", "track")
    )
    overlap_counts = (
        probes.join(
            user_tracks.toDF("user_b", "track"), ["user_b", "track"], "left_semi"
        )
        .groupBy(*candidates.columns)
        .agg(F.count("*").alias("shared_tracks"))
    )
    union_size = F.col("size_a") + F.col("size_b") - F.col("shared_tracks")
    return overlap_counts.select(
        F.least("user_a", "user_b").alias("user_a"),
        F.greatest("user_a", "user_b").alias("user_b"),
        "shared_tracks",
        (F.col("shared_tracks") / union_size).alias("similarity"),
    ).filter(F.col("similarity") >= threshold)


def get_user_tracks(events: DataFrame) -> DataFrame:
    """Return distinct ``(user, track)`` pairs, where ``track`` is a hash of artist and song."""
    plays_df = plays(events, "user_id", "artist", "song")
    return (
        plays_df.select("user_id", F.xxhash64("artist", "song"))
        .toDF("user", "track")
        .distinct()
    )


def find_band_collisions(
    user_tracks: DataFrame, min_tracks: int, n_bands: int, band_width: int
) -> DataFrame:
    """Return one row per user pair and matching band, with set sizes; ``a`` has the smaller set."""
    min_hashes = [
        F.min(F.xxhash64("track", "band", F.lit(hash_index)))
        for hash_index in range(band_width)
    ]
    # Range partitioning co-locates a user's tracks, so hashes are aggregated before the shuffle,
    # while still splitting a very active user's tracks across tasks.
    bands = materialize(
        partition_by_range(
            user_tracks,
            "user",
            "track",
            parts=shuffle_partitions(user_tracks.sparkSession),
        )
        .withColumn("band", F.explode(F.sequence(F.lit(1), F.lit(n_bands))))
        .groupBy("user", "band")
        .agg(F.count("*").alias("size"), F.xxhash64(*min_hashes).alias("bucket"))
        .filter(F.col("size") >= min_tracks)
        .drop("band")
    )
    left, right = (
        bands.toDF(f"user_{side}", f"size_{side}", "bucket") for side in "ab"
    )
    left_sort_key, right_sort_key = (
        F.array(f"size_{side}", f"user_{side}") for side in "ab"
    )
    collisions = tiled_join(left, right, ["bucket"], ("user_a", "user_b"))
    return collisions.filter(left_sort_key < right_sort_key).drop("bucket")
