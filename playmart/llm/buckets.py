"""Self-join hashed items on their bucket without materializing all of a bucket's pairs.

Items that share a bucket are grouped into tiles of bounded size, and a task compares a tile's two
sides in one vectorized operation. A skewed bucket is split into many tiles that together cover each
pair exactly once, so no bucket is truncated and no task processes a whole skewed bucket. Each task
emits only a spanning forest of the edges it finds.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.graphs.identity import find_connected_components
from playmart.llm.batches import iter_slices_by_size, lengths_to_offsets
from playmart.operators.joins import lookup_join
from playmart.scratch import materialize_and_release, materialize
from playmart.session import shuffle_partitions

# Approximate number of items on each side of a tile.
STRIP_ITEMS = 512
_PAIRS_PER_BATCH = 2**19

Matcher = Callable[[slice, slice], np.ndarray]


def filter_shared_buckets(
    entries: DataFrame, bucket: Sequence[str], distinct_col: str
) -> DataFrame:
    """Keep entries whose bucket has more than one distinct value of ``distinct_col``.

    Requires a ``node`` column. Adds the bucket's ``size`` and its minimum node as ``first``.
    """
    aggregates = [F.count("*").alias("size"), F.min("node").alias("first")]
    has_multiple_values = (F.min(distinct_col) < F.max(distinct_col)).alias("varied")
    shared_buckets = (
        entries.groupBy(*bucket)
        .agg(*aggregates, has_multiple_values)
        .filter("varied")
        .drop("varied")
    )
    return lookup_join(entries, materialize(shared_buckets), bucket)


def exclude_clique_pairs(
    entries: DataFrame, bucket: Sequence[str], cliques: DataFrame
) -> DataFrame:
    """Flag entries so that ``tiles_of`` skips pairs within each bucket's largest clique.

    Args:
        cliques: maps each ``node`` to a ``clique`` whose internal edges are already known.
    """
    with_cliques = entries.join(cliques, "node", "left")
    clique_sizes = (
        with_cliques.filter(F.isnotnull("clique")).groupBy(*bucket, "clique").count()
    )
    largest = clique_sizes.groupBy(*bucket).agg(
        F.max(F.struct("count", "clique")).alias("largest")
    )
    flagged = lookup_join(
        with_cliques, materialize(largest), bucket, "left", skewed_like=entries
    )
    is_known = F.coalesce(F.col("clique") == F.col("largest.clique"), F.lit(False))
    flagged = flagged.withColumns(
        {"n_known": F.zeroifnull("largest.count"), "is_known": is_known}
    )
    return flagged.filter(F.col("n_known") < F.col("size")).drop("largest")


def tiles_of(
    entries: DataFrame, bucket: Sequence[str], item: Sequence[Column | str]
) -> DataFrame:
    """Return each tile's ``left`` and ``right`` items. An empty right side means a self-join.

    Args:
        entries: the output of ``filter_shared_buckets`` or ``exclude_clique_pairs``.
        item: the item fields needed for the comparison.
    """
    if "is_known" not in entries.columns:
        entries = entries.withColumns({"n_known": F.lit(0), "is_known": F.lit(False)})
    # The known clique's strips are numbered last and are paired only with non-clique strips.
    n_non_clique_strips = F.ceil((F.col("size") - F.col("n_known")) / STRIP_ITEMS)
    n_clique_strips = F.ceil(F.col("n_known") / STRIP_ITEMS)
    node_hash = F.hash("node")
    is_known = F.col("is_known")
    strip = F.when(
        is_known, n_non_clique_strips + F.pmod(node_hash, n_clique_strips)
    ).otherwise(F.pmod(node_hash, n_non_clique_strips))
    n_partners = F.when(is_known, n_non_clique_strips).otherwise(
        n_non_clique_strips + n_clique_strips
    )
    partner = F.explode(F.sequence(F.lit(0), n_partners - 1))
    strip_cols = [strip.alias("strip"), partner.alias("partner")]
    replicated = entries.select(
        *bucket, F.struct(*item).alias("item"), *strip_cols
    ).withColumns(
        {"low": F.least("strip", "partner"), "high": F.greatest("strip", "partner")}
    )
    tile_key = [*bucket, "low", "high"]
    is_left = F.col("strip") == F.col("low")
    # A fixed partition count stops AQE from coalescing tiles, which are small but costly to compare.
    partitioned = replicated.repartition(
        shuffle_partitions(entries.sparkSession), *tile_key
    )
    tiles = partitioned.groupBy(*tile_key).agg(
        F.collect_list(F.when(is_left, F.col("item"))).alias("left"),
        F.collect_list(F.when(~is_left, F.col("item"))).alias("right"),
    )
    has_pairs = (F.col("low") == F.col("high")) | (
        F.least(F.size("left"), F.size("right")) > 0
    )
    return tiles.filter(has_pairs).select("left", "right")


def iter_matching_pairs(
    tiles: Iterator[pa.RecordBatch], build_matcher: Callable[[pa.StructArray], Matcher]
) -> Iterator[tuple[pa.StructArray, np.ndarray, np.ndarray]]:
    """Yield the items of each chunk of tiles, with the two item indices of every matching pair.

    Args:
        build_matcher: takes the items and returns a function that computes the match matrix for
            two slices of them.
    """
    for batch in tiles:
        n_left, n_right = (
            side.value_lengths().to_numpy().astype(int) for side in batch.columns
        )
        for chunk in iter_slices_by_size(
            n_left * np.maximum(n_left, n_right), _PAIRS_PER_BATCH
        ):
            items = pa.concat_arrays([side[chunk].flatten() for side in batch.columns])
            offsets = lengths_to_offsets([*n_left[chunk], *n_right[chunk]]).tolist()
            side_slices = list(map(slice, offsets, offsets[1:]))
            matcher = build_matcher(items)
            pairs = [np.empty((0, 2), int)]
            for left, right in zip(side_slices, side_slices[len(side_slices) // 2 :]):
                right = right if right.stop > right.start else left
                pairs.append(
                    np.argwhere(matcher(left, right)) + (left.start, right.start)
                )
            left_idx, right_idx = np.concatenate(pairs).T
            yield items, left_idx[left_idx < right_idx], right_idx[left_idx < right_idx]


def find_component_roots(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return an edge list's sorted nodes and the minimum node in each one's connected component."""
    nodes, endpoints = np.unique([src, dst], return_inverse=True)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != (compressed := roots[roots])).any():
            roots = compressed
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return nodes, nodes[roots]


def with_component_representatives(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Set the ``leader`` of each ``node`` to the minimum leader in its connected component.

    Args:
        edges: pairs of a ``node`` and a smaller ``parent``.
    """
    components = find_connected_components(edges)
    members = components.union(
        components.select("parent").distinct().select("parent", "parent")
    )
    members = materialize_and_release(
        components, members.join(nodes.select("node", "leader"), "node")
    )
    min_leaders = members.groupBy("parent").agg(F.min("leader").alias("smallest"))
    representatives = lookup_join(members, min_leaders, ["parent"]).select(
        "node", "smallest"
    )
    joined = nodes.join(representatives, "node", "left")
    return joined.withColumn("leader", F.coalesce("smallest", "leader")).drop(
        "smallest"
    )
