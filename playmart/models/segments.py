"""Listener segmentation by time-of-day listening profile."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.numbers import floor_div
from playmart.functions.times import DAY_MS
from playmart.models.evaluation import NotConvergedError
from playmart.operators.plays import plays
from playmart.scratch import materialize

_DAY_PARTS = 6
_SHARE_COLUMNS = [f"share_{part}" for part in range(_DAY_PARTS)]


def build_time_of_day_profiles(events: DataFrame) -> DataFrame:
    """Return each user's play count and share of plays per four-hour bucket of the UTC day."""
    day_part = F.pmod(floor_div("ts", DAY_MS // _DAY_PARTS), F.lit(_DAY_PARTS))
    shares = [
        (F.count_if(day_part == i) / F.count("*")).alias(name)
        for i, name in enumerate(_SHARE_COLUMNS)
    ]
    per_user = plays(events, "user_id", "ts").groupBy("user_id")
    return per_user.agg(F.count("*").alias("plays"), *shares)


def segment_by_time_of_day(
    events: DataFrame, n_segments: int = 4, n_init: int = 2, max_iterations: int = 1000
) -> DataFrame:
    """Return each user's k-means ``segment`` and the ``distance`` to its centroid.

    K-means can converge to a poor local optimum, so the lowest-cost of ``n_init`` runs is used.

    Raises:
        NotConvergedError: if any run does not converge within ``max_iterations``.
    """
    profiles = materialize(build_time_of_day_profiles(events))
    vectors = profiles.withColumn("features", array_to_vector(F.array(*_SHARE_COLUMNS)))
    if profiles.isEmpty():
        assigned = profiles.withColumn("segment", F.lit(0))
    else:
        # Unlike the block solver, the row solver handles fewer distinct profiles than segments.
        kmeans = KMeans(
            k=n_segments,
            maxIter=max_iterations + 1,
            tol=1e-3,
            solver="row",
            predictionCol="segment",
        )
        models = [kmeans.setSeed(seed).fit(vectors) for seed in range(n_init)]
        if any(model.summary.numIter > max_iterations for model in models):
            raise NotConvergedError(
                f"k-means did not settle in {max_iterations} iterations"
            )
        assigned = min(models, key=lambda model: model.summary.trainingCost).transform(
            vectors
        )

    centroids = assigned.groupBy("segment").agg(
        *(F.avg(n).alias(f"mean_{n}") for n in _SHARE_COLUMNS)
    )
    squared_distance = sum(
        (F.col(name) - F.col(f"mean_{name}")) ** 2 for name in _SHARE_COLUMNS
    )
    return assigned.join(F.broadcast(centroids), "segment").select(
        "user_id", "plays", "segment", F.sqrt(squared_distance).alias("distance")
    )
