"""Detection of genre-like communities in the bipartite user-artist graph."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.joins import lookup_join, repeated_lookups
from playmart.operators.plays import plays
from playmart.scratch import materialize_and_release, materialize, release

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Communities:
    """The ``community`` assignment of each ``user_id`` and each ``artist``.

    ``modularity`` is the fraction of edge weight within communities, minus the fraction expected
    by chance.
    """

    users: DataFrame
    artists: DataFrame
    modularity: float


def count_user_artist_plays(events: DataFrame) -> DataFrame:
    """Count ``plays`` per user and artist."""
    grouped = plays(events, "user_id", "artist").groupBy("user_id", "artist")
    return materialize(grouped.agg(F.count("*").alias("plays")))


def find_communities(play_counts: DataFrame, min_gain: float = 0.02) -> Communities:
    """Cluster the ``count_user_artist_plays`` graph by bipartite modularity (Barber, 2007).

    Each artist starts in its own community. Each iteration assigns all users, then all artists, to
    the community with the highest modularity gain. Artist pairs are never generated, so an iteration
    is linear in the number of edges. The loop stops once the relative gain is at most ``min_gain``.
    It always converges, because modularity never decreases and cannot exceed 1.
    """
    # The square root dampens repeated plays. Integer weights keep sums, and thus ties, deterministic.
    weight = F.round(F.sqrt("plays") * 100).cast("long").alias("weight")
    edges = weighted_edges = play_counts.select("user_id", "artist", weight)
    total_weight = float(weighted_edges.agg(F.sum("weight")).first()[0] or 1)
    strengths = {
        node_col: weighted_edges.groupBy(node_col).agg(
            F.sum("weight").alias("strength")
        )
        for node_col in ("user_id", "artist")
    }
    for node_col, strength_df in strengths.items():
        renamed_df = strength_df.withColumnRenamed("strength", f"{node_col}_strength")
        edges = lookup_join(edges, renamed_df, [node_col], skewed_like=weighted_edges)
    edges = materialize(edges)

    artists = strengths["artist"].withColumn("community", F.xxhash64("artist"))
    users = strengths["user_id"]
    modularity = float("-inf")
    with (
        repeated_lookups(edges, ["artist"], strengths["artist"]) as join_on_artist,
        repeated_lookups(edges, ["user_id"], strengths["user_id"]) as join_on_user,
    ):
        while True:
            users = materialize_and_release(
                users,
                _assign_communities("user_id", artists, join_on_artist, total_weight),
            )
            artists = materialize_and_release(
                artists,
                _assign_communities("artist", users, join_on_user, total_weight),
            )
            prev_modularity, modularity = (
                modularity,
                (artists.agg(F.sum("gain")).first()[0] or 0) / total_weight,
            )
            if modularity - prev_modularity <= min_gain * abs(modularity):
                break
    release(edges)
    log.info("found communities with a modularity of %.3f", modularity)
    return Communities(
        users.select("user_id", "community"),
        artists.select("artist", "community"),
        modularity,
    )


def _assign_communities(
    node_col: str,
    neighbors: DataFrame,
    join_edges: Callable[[DataFrame], DataFrame],
    total_weight: float,
) -> DataFrame:
    """Assign each node in ``node_col`` to the neighboring community with the highest modularity gain."""
    volumes = neighbors.groupBy("community").agg(F.sum("strength").alias("volume"))
    community_weights = (
        join_edges(
            lookup_join(neighbors, volumes, ["community"]).drop("strength", "gain")
        )
        .groupBy(
            node_col,
            F.col(f"{node_col}_strength").alias("strength"),
            "community",
            "volume",
        )
        .agg(F.sum("weight").alias("weight"))
    )
    gain = (F.col("weight") - F.col("volume") / total_weight * F.col("strength")).alias(
        "gain"
    )
    assignments = community_weights.groupBy(node_col, "strength").agg(
        F.max(F.struct(gain, "community")).alias("best")
    )
    return assignments.select(node_col, "strength", "best.*")


def summarize_artist_communities(events: DataFrame) -> DataFrame:
    """Return each artist's listener count and community, labeled by the member with most listeners."""
    play_counts = count_user_artist_plays(events)
    listener_counts = play_counts.groupBy("artist").agg(F.count("*").alias("listeners"))
    members = materialize(
        find_communities(play_counts).artists.join(listener_counts, "artist")
    )
    top_artists = members.groupBy("community").agg(
        F.min(F.struct(-F.col("listeners"), "artist"))["artist"].alias("leader"),
        F.count("*").alias("community_size"),
    )
    return lookup_join(members, top_artists, ["community"]).select(
        "artist", F.col("leader").alias("community"), "community_size", "listeners"
    )
