"""Track embeddings learned from co-occurrence within listening sessions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.models.block_solver import BlockSolver
from playmart.models.factorisation import factorise
from playmart.operators.joins import lookup_join, tiled_join
from playmart.operators.numbering import with_row_numbers
from playmart.operators.plays import plays
from playmart.operators.relational import all_not_null, explode_columns
from playmart.scratch import materialize

_TRACK_KEY = ["artist", "song"]

_CONFIDENCE = 20.0
_REGULARISATION = 0.1

# Items per bucket in the session self-join. This affects data distribution, not the result.
_SCALE_FACTOR = 32


def dot(left: Column | str, right: Column | str) -> Column:
    """Return the dot product of two arrays, which equals cosine similarity for unit vectors."""
    return F.aggregate(
        F.zip_with(left, right, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x
    )


def build_track_embeddings(
    events: DataFrame,
    dimensions: int = 16,
    window_size: int = 3,
    blocks: int = 8,
    tolerance: float = 0.005,
    max_iterations: int = 200,
) -> DataFrame:
    """Return each track's ``plays`` and unit ``vector``, which is null without co-occurrences.

    The vectors factorise the co-occurrence matrix of tracks at most ``window_size`` items apart in
    a session. Alternating least squares keeps them distributed, whereas Word2Vec would hold the
    vectors of all tracks on every machine.

    Args:
        blocks: the number of tasks the vectors are partitioned across. Increase it with the number
            of tracks; it also determines the random initialization.
        tolerance: convergence threshold for the relative decrease in loss per iteration.

    Raises:
        NotConvergedError: if training does not converge within ``max_iterations``.
    """
    plays_df = plays(events, *_TRACK_KEY)
    play_counts = plays_df.groupBy(*_TRACK_KEY).agg(F.count("*").alias("plays"))
    tracks = materialize(with_row_numbers(play_counts, "id", _TRACK_KEY))
    cooccurrences = _compute_cooccurrence_weights(
        _build_session_sequences(plays_df, tracks), window_size
    )
    solver = BlockSolver(dimensions, blocks, _CONFIDENCE, _REGULARISATION)
    factors = factorise(cooccurrences, solver, tolerance, max_iterations, seed=1)
    # Each stored row packs many vectors, so Spark underestimates their size and may broadcast them.
    track_factors = tracks.join(factors.hint("merge"), "id", "left")
    unit_vector = F.transform("features", lambda value: value / F.col("norm"))
    return track_factors.withColumn("norm", F.sqrt(dot("features", "features"))).select(
        *_TRACK_KEY, "plays", F.when(F.col("norm") > 0, unit_vector).alias("vector")
    )


def _build_session_sequences(plays_df: DataFrame, tracks: DataFrame) -> DataFrame:
    """Return the distinct track ``id`` values at each ``item`` position of each ``session``."""
    # Deduplicate redelivered rows, but keep plays by users who share a session id separate.
    session = F.xxhash64("user_id", "session_id").alias("session")
    item = F.col("item_in_session").cast("long").alias("item")
    session_plays = plays_df.filter(
        all_not_null("session_id", "item_in_session")
    ).select(*_TRACK_KEY, session, item)
    plays_with_ids = lookup_join(session_plays, tracks.drop("plays"), _TRACK_KEY)
    return materialize(plays_with_ids.select("session", "item", "id").distinct())


def _compute_cooccurrence_weights(sequences: DataFrame, window_size: int) -> DataFrame:
    """Compute log-scaled co-occurrence counts per track pair, weighted by inverse distance."""

    def item_bucket(offset: int) -> Column:
        return F.floor((F.col("item") + offset) / _SCALE_FACTOR)

    distance = F.col("later_item") - F.col("item")
    later_plays = sequences.withColumn("stretch", item_bucket(0))
    cooccurrences = tiled_join(
        sequences.withColumn(
            "stretch", F.explode(F.sequence(item_bucket(1), item_bucket(window_size)))
        ),
        later_plays.withColumnsRenamed({"id": "later", "item": "later_item"}),
        ["session", "stretch"],
        ("id", "later"),
    ).filter(distance.between(1, window_size) & (F.col("id") != F.col("later")))
    low_id = F.least("id", "later").alias("low")
    high_id = F.greatest("id", "later").alias("high")
    pair_weights = cooccurrences.groupBy(low_id, high_id).agg(
        F.log1p(F.sum(1 / distance)).alias("weight")
    )
    symmetric_pairs = explode_columns(
        id=[F.col("low"), F.col("high")], neighbour=[F.col("high"), F.col("low")]
    )
    return pair_weights.select(symmetric_pairs, "weight")


def find_similar_tracks(
    embeddings: DataFrame, artist: str, song: str, size: int = 10
) -> DataFrame:
    """Return a track's ``size`` nearest neighbours in the output of ``build_track_embeddings``."""
    is_seed = (F.col("artist") == artist) & (F.col("song") == song)
    seed_track = embeddings.filter(is_seed & all_not_null("vector")).first()
    if seed_track is None:
        raise LookupError(f"there is no vector for {song!r} by {artist!r}")
    candidates = embeddings.filter(~is_seed & all_not_null("vector"))
    scored_df = candidates.select(
        *_TRACK_KEY, dot("vector", F.lit(seed_track.vector)).alias("similarity")
    )
    return scored_df.orderBy(F.desc("similarity"), *_TRACK_KEY).limit(size)
