"""Built-in graph jobs that run on a dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.graphs import communities, flow, identity, listeners, pairs
from playmart.sources.dataset import Dataset


def artist_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group artist ids that are transitively linked by shared names, as merge candidates."""
    return identity.group_artists_by_name(Dataset(spark, data_dir).catalog())


def artist_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score artists by PageRank over artist-to-artist transitions within sessions."""
    return flow.compute_artist_page_rank(Dataset(spark, data_dir).events())


def artist_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect genre-like communities of artists based on shared listeners."""
    return communities.summarize_artist_communities(Dataset(spark, data_dir).events())


def artists_played_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find artist pairs that co-occur in sessions and compute their lift."""
    return pairs.find_cooccurring_artists(Dataset(spark, data_dir).events())


def approx_similar_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nearly all user pairs whose track sets have a Jaccard similarity of at least 0.5."""
    return listeners.find_similar_listeners(Dataset(spark, data_dir).events())
