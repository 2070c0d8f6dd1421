"""Near-duplicate vector detection using p-stable LSH candidates and exact cosine verification.

Pairwise verification is quadratic for a large cluster of near-duplicates. However, by the triangle
inequality, all vectors within half the threshold angle of a centroid match each other. The core of
each dense LSH cluster is therefore treated as a clique and compared only with vectors outside it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType
from xxhash import xxh3_128_digest

from playmart.llm.batches import to_list_array
from playmart.llm.buckets import (
    Matcher,
    filter_shared_buckets,
    iter_matching_pairs,
    find_component_roots,
    tiles_of,
    with_component_representatives,
    exclude_clique_pairs,
)
from playmart.llm.columns import column
from playmart.llm.projections import LshTables, flatten_vectors, flatten_unit_vectors
from playmart.operators.joins import lookup_join
from playmart.scratch import materialize

# Buckets with more vectors than this are considered skewed and searched for a clique.
BUCKET_SKEW_THRESHOLD = 32
# Prevents rounding errors from admitting a vector on the boundary of a clique.
_COSINE_MARGIN = 1e-9

_BUCKET_KEY = ["label", "length", "table", "key"]


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.98,
    recall: float = 0.999,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str | None = "label",
) -> DataFrame:
    """Group near-duplicate vectors into connected components.

    Two rows are linked if they have the same label and dimension and their double-precision cosine
    similarity is at least ``threshold``. There are no false positives. A pair exactly at the
    threshold is found with probability ``recall``, and a more similar pair almost certainly.
    Identical vectors are deduplicated before LSH, so they are always linked.

    A row has no links if its label is null, or if its vector is null, empty, zero or contains a
    null or non-finite element. Duplicate rows are linked to each other and are all returned.
    Other input columns are ignored.

    Args:
        label_col: the column to group comparisons by, or None to compare all rows.

    Returns:
        ``vec_id``, ``n_links``, ``component_id`` (the smallest id in the component) and ``kept``
        for each row. ``kept`` is true when the id equals ``component_id``; for a null id, that
        requires a component with no non-null ids.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError(
            "threshold must be above 0 and at most 1, and recall between 0 and 1"
        )
    label = F.lit(0) if label_col is None else column(label_col)
    inputs = vectors.select(column(id_col), label, column(vector_col)).toDF(
        "id", "label", "vector"
    )
    if getattr(inputs.schema["vector"].dataType, "elementType", None) != FloatType():
        inputs = inputs.withColumn("vector", F.col("vector").cast("array<double>"))
    rows = materialize(
        inputs.withColumn("digest", F.when(F.isnotnull("label"), _hash_vector()))
    )

    dedup_aggs = [F.min("id").alias("leader"), F.count("*").alias("n_copies")]
    valid_groups = rows.filter(F.isnotnull("digest")).groupBy("label", "digest")
    distinct = valid_groups.agg(*dedup_aggs, F.first("vector").alias("vector"))
    distinct = materialize(distinct.withColumn("node", F.monotonically_increasing_id()))

    tables = LshTables.for_recall(threshold, recall, distinct.count())
    links = materialize(_find_links(distinct, tables, threshold))
    degrees = links.groupBy("node").agg(F.sum("n_links").alias("n_others"))
    edges = links.filter(F.col("node") != F.col("parent"))
    components = with_component_representatives(distinct.drop("vector"), edges)

    node_stats = components.join(degrees, "node", "left")
    joined = lookup_join(rows.drop("vector"), node_stats, ["label", "digest"], "left")
    component_id = F.coalesce("leader", "id")
    return joined.select(
        F.col("id").alias("vec_id"),
        (F.zeroifnull(F.col("n_copies") - 1) + F.zeroifnull("n_others")).alias(
            "n_links"
        ),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("id")).alias("kept"),
    )


def _hash_vector() -> Column:
    """Hash the vector's elements, returning null for a null, empty, zero or non-finite vector."""

    def compute_digests(vectors: pa.Array) -> pa.Array:
        values, offsets = flatten_vectors(vectors)
        rows = np.split(values, offsets[1:-1])
        is_invalid = np.array(
            [not (row.any() and np.isfinite(row).all()) for row in rows]
        )
        return pa.array(list(map(xxh3_128_digest, rows)), pa.binary(), mask=is_invalid)

    return F.arrow_udf(compute_digests, "binary")("vector")


def _compute_lsh_keys(tables: LshTables) -> Column:
    def compute_keys(vectors: pa.Array) -> pa.Array:
        normalised, offsets = flatten_unit_vectors(vectors)
        lengths = np.diff(offsets)
        keys = np.empty((len(vectors), tables.n_tables), np.int64)
        for length in np.unique(lengths):
            mask = lengths == length
            keys[mask] = tables.keys(
                normalised[np.repeat(mask, lengths)].reshape(-1, length)
            )
        return to_list_array([tables.n_tables] * len(vectors), keys.ravel())

    return F.arrow_udf(compute_keys, "array<long>")("vector")


def _find_links(distinct: DataFrame, tables: LshTables, threshold: float) -> DataFrame:
    """Return rows of ``node``, a connected ``parent`` <= ``node``, and a partial ``n_links``."""
    length = F.size("vector").alias("length")
    keyed = materialize(
        distinct.select(
            "node", "label", length, _compute_lsh_keys(tables).alias("keys")
        )
    )
    entries = keyed.select(
        "node", "label", "length", F.posexplode("keys").alias("table", "key")
    )
    collisions = materialize(filter_shared_buckets(entries, _BUCKET_KEY, "node"))
    vectors = distinct.select("node", "vector", "n_copies")
    cliques = materialize(_find_cliques(collisions, vectors, threshold))

    # Defer joining the vectors until most bucket entries have been filtered out.
    candidates = exclude_clique_pairs(
        collisions, _BUCKET_KEY, cliques.select("node", "clique")
    )
    items = candidates.join(vectors, "node").join(keyed.select("node", "keys"), "node")
    earlier_keys = F.slice("keys", 1, F.col("table")).alias("earlier_keys")
    clique = F.coalesce("clique", -1 - F.col("node")).alias("clique")
    tiles = tiles_of(
        items, _BUCKET_KEY, ["node", "n_copies", "vector", earlier_keys, clique]
    )
    links = tiles.mapInArrow(
        partial(_verify_candidates, threshold), "node long, parent long, n_links long"
    )

    clique_aggs = [F.min("node").alias("parent"), F.sum("n_copies").alias("n_members")]
    members = lookup_join(
        cliques, cliques.groupBy("clique").agg(*clique_aggs), ["clique"]
    )
    return links.union(
        members.select("node", "parent", F.col("n_members") - F.col("n_copies"))
    )


def _find_cliques(
    collisions: DataFrame, vectors: DataFrame, threshold: float
) -> DataFrame:
    """Return ``node``, ``n_copies`` and ``clique`` for vectors near their cluster's centroid.

    A vector's cluster id is the smallest node in any skewed bucket that contains the vector.
    """
    clusters = (
        collisions.filter(F.col("size") > BUCKET_SKEW_THRESHOLD)
        .groupBy("node")
        .agg(F.min("first").alias("clique"))
    )
    members = materialize(clusters.join(vectors, "node"))
    means = (
        members.select("clique", F.posexplode("vector"))
        .groupBy("clique", "pos")
        .avg("col")
    )
    sorted_means = F.sort_array(
        F.collect_list(F.struct("pos", F.col("avg(col)").alias("mean")))
    )
    centroids = materialize(
        means.groupBy("clique").agg(sorted_means["mean"].alias("centre"))
    )

    def cosine_similarity(left: pa.Array, right: pa.Array) -> pa.Array:
        with np.errstate(invalid="ignore"):
            (u, offsets), (v, _) = flatten_unit_vectors(left), flatten_unit_vectors(
                right
            )
        return pa.array(np.nan_to_num(np.add.reduceat(u * v, offsets[:-1])))

    half_angle_cosine = math.sqrt((1 + threshold) / 2) + _COSINE_MARGIN
    is_near = (
        F.arrow_udf(cosine_similarity, "double")("vector", "centre")
        >= half_angle_cosine
    )
    return (
        lookup_join(members, centroids, ["clique"])
        .filter(is_near)
        .drop("vector", "centre")
    )


def _build_matcher(threshold: float, items: pa.StructArray) -> Matcher:
    """Build a matcher for similar pairs that are not in the same clique.

    Each pair is matched only in the first LSH table where it collides.
    """
    cliques = items.field("clique").to_numpy()
    normalised, offsets = flatten_unit_vectors(items.field("vector"))
    earlier_keys = items.field("earlier_keys")
    keys = earlier_keys.values.to_numpy()
    key_offsets = earlier_keys.offsets.to_numpy()

    def to_matrix(values: np.ndarray, bounds: np.ndarray, rows: slice) -> np.ndarray:
        return values[bounds[rows.start] : bounds[rows.stop]].reshape(
            rows.stop - rows.start, -1
        )

    def match_pairs(left: slice, right: slice) -> np.ndarray:
        is_match = (
            to_matrix(normalised, offsets, left)
            @ to_matrix(normalised, offsets, right).T
            >= threshold
        )
        is_match &= cliques[left, None] != cliques[right]
        left_idx, right_idx = np.nonzero(is_match)
        for left_keys, right_keys in zip(
            *(to_matrix(keys, key_offsets, side).T for side in (left, right))
        ):
            if not len(left_idx):
                break
            already_seen = left_keys[left_idx] == right_keys[right_idx]
            is_match[left_idx[already_seen], right_idx[already_seen]] = False
            left_idx = left_idx[~already_seen]
            right_idx = right_idx[~already_seen]
        return is_match

    return match_pairs


def _verify_candidates(
    threshold: float, tiles: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for items, left_idx, right_idx in iter_matching_pairs(
        tiles, partial(_build_matcher, threshold)
    ):
        ids, n_copies = (items.field(name).to_numpy() for name in ("node", "n_copies"))
        nodes, parents = find_component_roots(ids[left_idx], ids[right_idx])
        node_idx = np.searchsorted(nodes, ids)
        n_links = np.zeros(len(nodes), np.int64)
        np.add.at(n_links, node_idx[left_idx], n_copies[right_idx])
        np.add.at(n_links, node_idx[right_idx], n_copies[left_idx])
        yield pa.record_batch({"node": nodes, "parent": parents, "n_links": n_links})
