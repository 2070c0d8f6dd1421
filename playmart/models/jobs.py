"""Predefined model jobs for a dataset. Jobs with a metric report it alongside a baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.models import (
    embeddings,
    forecast,
    propensity,
    recommendations,
    release_years,
)
from playmart.models.segments import segment_by_time_of_day
from playmart.sources.dataset import Dataset
from playmart.warehouse import scratch_warehouse


def recommend_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ten new-artist recommendations per user, evaluated on the log's last two weeks."""
    table = scratch_warehouse(spark).table(recommendations.RECOMMENDATIONS)
    table.replace(
        recommendations.recommend(Dataset(spark, data_dir).events()).reported()
    )
    return table.read()


def predict_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict which listeners have no plays in the log's last two weeks."""
    return propensity.churn(Dataset(spark, data_dir).events()).reported()


def predict_upgrade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict which free users upgrade in the log's last two weeks."""
    return propensity.upgrade(Dataset(spark, data_dir).events()).reported()


def segment_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listeners into four segments by their time-of-day listening profile."""
    return segment_by_time_of_day(Dataset(spark, data_dir).events())


def forecast_hourly_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast hourly plays per level for the log's last week, using the preceding weeks."""
    return forecast.hourly_plays(Dataset(spark, data_dir).events()).reported()


def impute_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate every song's release year from the rest of the catalog."""
    return release_years.estimate_years(Dataset(spark, data_dir).catalog()).reported()


def track_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn track embeddings from play sequences, for use in radio and playlists."""
    return embeddings.build_track_embeddings(Dataset(spark, data_dir).events())
