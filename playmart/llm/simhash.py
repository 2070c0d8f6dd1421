"""Near-duplicate detection with SimHash, using deletion-variant signatures as join keys.

Fingerprints are split into ``k // 2 + 1`` segments, so any pair within Hamming distance ``k`` has a
segment that differs by at most one bit. Each segment is indexed once per bit, with that bit as a
wildcard. Near-duplicates therefore share a signature, and these candidate pairs are then verified.
Segments are twice as long as in an exact-match scheme, so false positives are far rarer.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from playmart.llm.batches import map_texts
from playmart.llm.buckets import (
    Matcher,
    filter_shared_buckets,
    iter_matching_pairs,
    find_component_roots,
    tiles_of,
    with_component_representatives,
)
from playmart.llm.columns import column, to_utf8_bytes
from playmart.operators.joins import lookup_join
from playmart.scratch import materialize
from playmart.session import shuffle_partitions

HASH_SEED = 42
BITS = 64

_SHINGLES_PER_BATCH = 2**15


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Compute a text's SimHash: the bits set in more than half of its shingle hashes.

    The text is ASCII-lowercased and split on ASCII whitespace. A text shorter than
    ``shingle_words`` is treated as a single shingle, and a text with no words hashes to zero.
    """
    words = text.lower().split()
    shingles = zip(
        *(islice(words, i, None) for i in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), ">u8"
    )
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * bit_counts > len(hashes)))


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the ``doc_id``, ``fingerprint`` (as a long) and ``component_id`` of each row.

    A group is a connected component of fingerprints within Hamming distance ``max_distance``,
    labeled with its smallest id. Null, empty and blank texts have fingerprint zero and are matched
    like any other. Duplicate rows are preserved, and ``component_id`` is null only if every id in
    the group is null. Other columns are ignored.
    """
    hashed_df, components_df = _cluster_fingerprints(
        docs, shingle_words, max_distance, id_col, text_col
    )
    labeled_df = lookup_join(hashed_df, components_df, ["node"]).select(
        "key.id", "node", "leader.id"
    )
    return labeled_df.toDF("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from ``find_near_duplicate_groups``.

    The row with the smallest id is kept (nulls last). Ties are broken by a hash of the text.
    """
    _, components_df = _cluster_fingerprints(
        docs, shingle_words, max_distance, id_col, text_col
    )
    representatives_df = components_df.select(F.col("leader").alias("key")).distinct()
    key = _row_key(id_col, text_col).cast(representatives_df.schema["key"].dataType)
    keyed_df = docs.select(F.struct("*").alias("row"), key.alias("key"))
    # Spark keeps one row per key in each task before this shuffle, which the join then reuses.
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    deduped_df = keyed_df.withColumn("copy", row_number).filter(F.col("copy") == 1)
    return deduped_df.join(representatives_df.hint("merge"), "key", "left_semi").select(
        "row.*"
    )


def _row_key(id_col: str, text_col: str) -> Column:
    doc_id = column(id_col)
    text_hash = F.xxhash64(to_utf8_bytes(text_col))
    key = F.struct(
        F.isnull(doc_id).alias("no_id"), doc_id.alias("id"), text_hash.alias("text")
    )
    return key.alias("key")


def _cluster_fingerprints(
    docs: DataFrame, shingle_words: int, max_distance: int, id_col: str, text_col: str
) -> tuple[DataFrame, DataFrame]:
    """Fingerprint the documents and cluster the fingerprints into connected components.

    Returns one DataFrame with each row's ``key`` and fingerprint (``node``), and one that maps each
    node to its component's representative (``leader``).
    """
    if shingle_words < 1 or not 0 <= max_distance < BITS:
        raise ValueError(
            f"shingle_words must be positive, and max_distance from 0 to {BITS - 1}"
        )

    def compute_fingerprints(texts: list[bytes]) -> pa.Array:
        unsigned = np.array(
            [fingerprint(text, shingle_words) for text in texts], np.uint64
        )
        return pa.array(unsigned.view(np.int64))

    node = map_texts(to_utf8_bytes(text_col), compute_fingerprints, "long").alias(
        "node"
    )
    hashed_df = materialize(docs.select(_row_key(id_col, text_col), node))
    nodes_df = materialize(hashed_df.groupBy("node").agg(F.min("key").alias("leader")))
    return hashed_df, with_component_representatives(
        nodes_df, find_near_duplicate_edges(nodes_df, max_distance)
    )


def find_near_duplicate_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges from a ``node`` to a smaller ``parent`` in the same near-duplicate group.

    The edges have the same connected components as the graph of all pairs within ``max_distance``.

    Args:
        fingerprints: distinct values of ``node``.
    """
    n_partitions = shuffle_partitions(fingerprints.sparkSession)
    nodes_df = fingerprints.select("node").repartition(n_partitions, "node")
    candidates_df = filter_shared_buckets(
        _build_signatures(nodes_df, max_distance), ["signature"], "variant"
    )
    tiles = tiles_of(candidates_df, ["signature"], ["node"])
    return tiles.mapInArrow(
        partial(_verify_candidates, max_distance), "node long, parent long"
    )


def _build_signatures(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Emit one row per bit, holding the ``signature`` of its segment with that bit masked out.

    Fingerprints with an identical segment share all its signatures but only need comparing on the
    first. For the other signatures, a bucket matters only if the masked bit takes both values.
    The ``variant`` column encodes this.
    """
    n_segments = max_distance // 2 + 1
    mask_pairs = []
    for segment in np.array_split(np.int64(1) << np.arange(BITS), n_segments):
        segment_mask = np.bitwise_or.reduce(segment)
        mask_pairs += [
            (segment_mask ^ bit, -1 if bit == segment[0] else bit) for bit in segment
        ]
    signature_masks, variant_masks = (
        F.lit(masks) for masks in np.array(mask_pairs, np.int64).T
    )
    exploded_df = fingerprints.select(
        "node", F.posexplode(signature_masks).alias("bit", "mask")
    )
    return exploded_df.select(
        "node",
        F.xxhash64("bit", F.col("node").bitwiseAND(F.col("mask"))).alias("signature"),
        F.col("node").bitwiseAND(variant_masks[F.col("bit")]).alias("variant"),
    )


def _verify_candidates(
    max_distance: int, tiles: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def build_matcher(items: pa.StructArray) -> Matcher:
        bits = items.field("node").to_numpy().view(np.uint64)
        return (
            lambda left, right: np.bitwise_count(bits[left, None] ^ bits[right])
            <= max_distance
        )

    for items, left_idx, right_idx in iter_matching_pairs(tiles, build_matcher):
        fingerprints = items.field("node").to_numpy()
        nodes, parents = find_component_roots(
            fingerprints[left_idx], fingerprints[right_idx]
        )
        yield pa.record_batch({"node": nodes, "parent": parents}).filter(
            nodes != parents
        )
