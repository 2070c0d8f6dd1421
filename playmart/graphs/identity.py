"""Artist entity resolution: group ids that are transitively linked by shared names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.text import null_if_empty
from playmart.operators.joins import lookup_join
from playmart.operators.relational import all_not_null
from playmart.scratch import materialize_and_release, materialize


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Link every node directly to the smallest node in its connected component.

    Uses the large-star/small-star algorithm (Kiveris et al., 2014). The edge count never exceeds
    that of the input, and the number of iterations grows logarithmically with path length.

    Args:
        edges: pairs of a ``node`` and a smaller ``parent``.
    """
    edges = materialize(edges.select("node", "parent").distinct())
    while not _is_star_forest(edges):
        edges = materialize_and_release(edges, _large_star(edges))
        edges = materialize_and_release(edges, _small_star(edges))
    return edges


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    grandparents = _get_min_parents(edges).withColumnRenamed("node", "parent")
    joined_df = lookup_join(edges, grandparents, ["parent"], "left")
    return joined_df.select("node", F.coalesce("lowest", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    child = F.when(F.col("parent") == F.col("lowest"), F.col("node")).otherwise(
        F.col("parent")
    )
    joined_df = lookup_join(edges, _get_min_parents(edges), ["node"])
    return joined_df.select(
        child.alias("node"), F.col("lowest").alias("parent")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child node has exactly one parent and is not itself a parent."""
    endpoints = edges.select("node").union(edges.select("parent").distinct())
    return endpoints.groupBy("node").count().filter(F.col("count") > 1).isEmpty()


def group_artists_by_name(catalog: DataFrame) -> DataFrame:
    """Return each artist id with its ``group_id`` (the group's smallest id) and ``group_size``.

    Two ids are linked if they share a name, ignoring case and surrounding spaces.
    """
    name = null_if_empty(F.lower(F.trim("artist_name"))).alias("name")
    artist_names = materialize(
        catalog.filter(all_not_null("artist_id")).select("artist_id", name).distinct()
    )
    min_ids = artist_names.groupBy("name").agg(F.min("artist_id").alias("parent"))
    edges = lookup_join(artist_names, min_ids, ["name"]).filter(
        F.col("artist_id") != F.col("parent")
    )
    members = find_connected_components(edges.withColumnRenamed("artist_id", "node"))
    members = members.toDF("artist_id", "group_id")

    artist_groups = (
        artist_names.select("artist_id").distinct().join(members, "artist_id", "left")
    )
    artist_groups = artist_groups.withColumn(
        "group_id", F.coalesce("group_id", "artist_id")
    )
    non_root_counts = members.groupBy("group_id").count()
    return lookup_join(
        artist_groups, non_root_counts, ["group_id"], "left", skewed_like=members
    ).select("artist_id", "group_id", (F.zeroifnull("count") + 1).alias("group_size"))
