"""Artist co-occurrence across sessions.

This is an overlap join with prefix filtering: two sets with k common elements still share one
after each drops its last k - 1 under a global ordering. Ordering the largest sessions last keeps
them out of candidate generation; they are only probed for candidates from other sessions.
No qualifying pair is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.joins import lookup_join, tiled_join
from playmart.operators.numbering import top_per_group
from playmart.operators.plays import SESSION_KEY, plays
from playmart.operators.relational import union_all
from playmart.scratch import materialize, materialize_all

# Sessions with at most this many artists generate a bounded number of candidate pairs per row.
SESSION_SKEW_THRESHOLD = 128

_ARTIST_PAIR_COLUMNS = ("artist_a", "artist_b")
_SESSION_ARTIST_KEY = [*SESSION_KEY, "artist"]


def _side(df: DataFrame, suffix: str, *columns: str) -> DataFrame:
    return df.withColumnsRenamed({name: f"{name}_{suffix}" for name in columns})


def find_cooccurring_artists(events: DataFrame, min_sessions: int = 3) -> DataFrame:
    """Return artist pairs that share at least ``min_sessions`` sessions, with their lift."""
    session_artists = materialize(
        plays(events, *_SESSION_ARTIST_KEY).select(*_SESSION_ARTIST_KEY).distinct()
    )
    session_sizes = session_artists.groupBy(*SESSION_KEY).agg(
        F.count("*").alias("size")
    )
    artists = session_artists.groupBy("artist").agg(F.count("*").alias("sessions"))
    session_sizes, artists = materialize_all(
        session_sizes, artists.filter(F.col("sessions") >= min_sessions)
    )
    frequent_artist_rows = lookup_join(
        session_artists, artists, ["artist"], "left_semi"
    )

    pair_counts = _count_shared_sessions(
        frequent_artist_rows, session_sizes, min_sessions
    )
    enriched = pairs = materialize(
        pair_counts.filter(F.col("sessions_both") >= min_sessions)
    )
    for suffix in "ab":
        artist_counts = _side(artists, suffix, "artist", "sessions")
        enriched = lookup_join(
            enriched, artist_counts, [f"artist_{suffix}"], skewed_like=pairs
        )
    expected_count = (
        F.col("sessions_a")
        / session_sizes.agg(F.count("*")).scalar()
        * F.col("sessions_b")
    )
    lift = (F.col("sessions_both") / expected_count).alias("lift")
    return enriched.select(
        *_ARTIST_PAIR_COLUMNS, "sessions_both", "sessions_a", "sessions_b", lift
    )


def _count_shared_sessions(
    session_artists: DataFrame, session_sizes: DataFrame, min_sessions: int
) -> DataFrame:
    """Compute exact ``sessions_both`` for a superset of the pairs that reach ``min_sessions``."""
    skewed_sessions = session_sizes.filter(F.col("size") > SESSION_SKEW_THRESHOLD)
    if skewed_sessions.isEmpty():
        return _count_cooccurrences(session_artists)

    skewed_rows = materialize(
        lookup_join(session_artists, skewed_sessions, SESSION_KEY)
    )
    order = [F.desc("size"), *SESSION_KEY]
    largest_sessions = top_per_group(
        skewed_rows, "rank", order, ["artist"], min_sessions - 1
    )
    suffix_rows = materialize(largest_sessions.select(*_SESSION_ARTIST_KEY))
    candidates = materialize(
        _count_cooccurrences(
            session_artists.join(suffix_rows, _SESSION_ARTIST_KEY, "left_anti")
        )
    )

    def find_suffix_matches(
        side: str, other_side: str, other_sessions: DataFrame
    ) -> DataFrame:
        probes = lookup_join(
            candidates, _side(suffix_rows, side, "artist"), [f"artist_{side}"]
        )
        other_artists = _side(
            other_sessions.select(*_SESSION_ARTIST_KEY), other_side, "artist"
        )
        matches = lookup_join(
            probes, other_artists, [*SESSION_KEY, f"artist_{other_side}"], "left_semi"
        )
        return matches.select(*_ARTIST_PAIR_COLUMNS, F.lit(1).alias("sessions_both"))

    skewed_prefix_rows = skewed_rows.join(suffix_rows, _SESSION_ARTIST_KEY, "left_anti")
    counts = [
        candidates,
        find_suffix_matches("a", "b", skewed_rows),
        find_suffix_matches("b", "a", skewed_prefix_rows),
    ]
    return (
        union_all(counts)
        .groupBy(*_ARTIST_PAIR_COLUMNS)
        .agg(F.sum("sessions_both").alias("sessions_both"))
    )


def _count_cooccurrences(session_artists: DataFrame) -> DataFrame:
    session_artists = materialize(session_artists)
    left, right = (_side(session_artists, suffix, "artist") for suffix in "ab")
    return (
        tiled_join(left, right, SESSION_KEY, _ARTIST_PAIR_COLUMNS)
        .filter(F.col("artist_a") < F.col("artist_b"))
        .groupBy(*_ARTIST_PAIR_COLUMNS)
        .agg(F.count("*").alias("sessions_both"))
    )
