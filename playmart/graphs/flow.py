"""Artist transition graph, built from consecutive plays within sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.graphs.page_rank import page_rank
from playmart.operators.joins import lookup_join, tiled_join
from playmart.operators.numbering import with_row_numbers
from playmart.operators.plays import plays
from playmart.operators.relational import union_all
from playmart.scratch import materialize, materialize_all

# A step with more nodes than this on both sides is skewed and is not expanded into pairwise edges.
STEP_SKEW_THRESHOLD = 8

_STEP_KEY = ["session_id", "item"]


def compute_artist_page_rank(
    events: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each artist's PageRank ``score`` and ``in_weight`` (transitions from other artists)."""
    item = F.col("item_in_session").cast("long").alias("item")
    plays_df = plays(events, "session_id", "item_in_session", "artist")
    artists = materialize(
        with_row_numbers(plays_df.select("artist").distinct(), "node", ["artist"])
    )
    items = (
        lookup_join(plays_df, artists, ["artist"])
        .select("session_id", item, "node")
        .distinct()
    )
    ranks = page_rank(
        count_transitions(materialize(items)), artists.count(), iterations, damping
    )
    return artists.join(ranks, "node").drop("node")


def count_transitions(items: DataFrame) -> list[DataFrame]:
    """Count transitions between distinct nodes, returned as matrix factors for ``page_rank``.

    A *step* connects consecutive items in a session. It normally has one node on each side, but a
    session id shared by many users can have thousands, giving a quadratic number of edges. Such a
    step is routed through a virtual node (``junction``) with a negative id. A node on both sides
    gets a self-loop of weight -1 to cancel its path to itself through the virtual node.
    """
    prev_item = F.col("item") - 1
    next_items = items.withColumn("item", prev_item).withColumnRenamed(
        "node", "follower"
    )
    hot_keys = (
        items.groupBy(*_STEP_KEY)
        .count()
        .filter(F.col("count") > STEP_SKEW_THRESHOLD)
        .select(*_STEP_KEY)
    )
    skewed_steps = materialize(
        hot_keys.intersect(hot_keys.withColumn("item", prev_item))
    )

    def build_direct_edges(source_items: DataFrame) -> DataFrame:
        pairs = tiled_join(source_items, next_items, _STEP_KEY, ("node", "follower"))
        return _build_edges(
            pairs.filter(F.col("node") != F.col("follower")), "node", "follower"
        )

    if skewed_steps.isEmpty():
        return materialize_all(build_direct_edges(items))

    numbered_steps = with_row_numbers(skewed_steps, "junction", _STEP_KEY)
    virtual_nodes = numbered_steps.withColumn("junction", -F.col("junction"))
    inbound_df, outbound_df = materialize_all(
        lookup_join(items, virtual_nodes, _STEP_KEY),
        lookup_join(next_items, virtual_nodes, _STEP_KEY),
    )
    first_hop_edges = [
        build_direct_edges(lookup_join(items, skewed_steps, _STEP_KEY, "left_anti")),
        _build_edges(inbound_df, "node", "junction"),
        _build_edges(inbound_df.intersect(outbound_df), "node", "node", weight=-1),
    ]
    second_hop_edges = [
        _build_edges(outbound_df, "junction", "follower"),
        _build_edges(items.select("node").distinct(), "node", "node"),
    ]
    return materialize_all(union_all(first_hop_edges), union_all(second_hop_edges))


def _build_edges(
    df: DataFrame, source_col: str, target_col: str, weight: int = 1
) -> DataFrame:
    grouped = df.groupBy(
        F.col(source_col).alias("source"), F.col(target_col).alias("target")
    )
    return grouped.agg((F.count("*") * weight).alias("weight"))
