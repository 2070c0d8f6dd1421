"""Imputation of missing song release years."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.text import null_if_empty
from playmart.models.evaluation import EvaluationResult
from playmart.operators.joins import lookup_join
from playmart.operators.relational import all_not_null
from playmart.scratch import materialize

# Smoothing weight of the parent group's estimate, expressed as a pseudo-count of songs.
_PRIOR_WEIGHT = 0.1


def estimate_years(catalog: DataFrame) -> EvaluationResult:
    """Return each song's ``known_year`` and a ``predicted_year`` based only on other songs.

    The estimate is a hierarchically smoothed mean: global, then by artist name, then by artist id.
    A song's own year is excluded from each mean, so the error on known years is a true
    leave-one-out error. The baseline is the median year.
    """
    songs = materialize(
        catalog.filter(all_not_null("song_id"))
        .groupBy("song_id")
        .agg(
            F.max(F.when(F.col("year") > 0, F.col("year"))).alias("known_year"),
            F.min(null_if_empty(F.lower(F.trim("artist_name")))).alias("artist_name"),
            F.min("artist_id").alias("artist_id"),
        )
    )
    year = F.col("known_year")
    own_year = F.zeroifnull(year)
    own_count = year.isNotNull().cast("int")
    total, count, median = songs.agg(F.sum(year), F.count(year), F.median(year)).first()

    joined = songs
    estimate = F.try_divide(F.lit(total) - own_year, F.lit(count) - own_count)
    for group_col in ("artist_name", "artist_id"):
        group_stats = songs.groupBy(group_col).agg(
            F.sum(year).alias(f"{group_col}_total"),
            F.count(year).alias(f"{group_col}_count"),
        )
        joined = lookup_join(
            joined, group_stats, [group_col], "left", skewed_like=songs
        )
        others_total = F.zeroifnull(F.col(f"{group_col}_total") - own_year)
        others_count = F.zeroifnull(F.col(f"{group_col}_count") - own_count)
        estimate = (others_total + estimate * _PRIOR_WEIGHT) / (
            others_count + _PRIOR_WEIGHT
        )

    predictions = joined.select(
        "song_id", year, F.round(estimate, 3).alias("predicted_year")
    )
    errors = predictions.agg(
        F.avg(F.abs(F.col("predicted_year") - year)), F.avg(F.abs(year - median))
    )
    return EvaluationResult(
        predictions, "mean absolute error in years", *errors.first()
    )
