"""Tests for near-duplicate vector detection using p-stable locality-sensitive hashing (LSH)."""

import math

import numpy as np
import pytest

from playmart.llm import buckets, embeddings, jobs
from playmart.llm.embeddings import find_near_duplicate_vectors
from playmart.llm.projections import LshTables
from tests.helpers import to_multiset, create_df
from tests.llm.corpus import find_connected_components, add_conflicting_columns

VECTORS_SCHEMA = "vec_id long, embedding array<double>, label int"


def normalize_vectors(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def deduplicate_brute_force(rows):
    ids, vectors, labels = map(np.array, zip(*rows))
    adjacency = (normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.98) & (
        labels[:, None] == labels
    )
    components = find_connected_components(
        range(len(rows)), lambda a, b: adjacency[a, b]
    )
    return [
        (ids[n], adjacency[n].sum() - 1, ids[components[n]], components[n] == n)
        for n in range(len(rows))
    ]


def test_job_matches_brute_force(spark, sample_dir):
    rows = sorted(jobs.read_table(spark, sample_dir, "embeddings").collect())
    assert to_multiset(jobs.embedding_groups(spark, sample_dir)) == to_multiset(
        deduplicate_brute_force(rows)
    )


def test_clusters_chains_and_duplicates_match_brute_force(
    spark, monkeypatch, no_broadcast
):
    monkeypatch.setattr(buckets, "STRIP_ITEMS", 16)
    rng = np.random.default_rng(1)
    noise_scales = rng.choice([0.04, 0.1, 0.13], (300, 1))
    cluster = rng.standard_normal(32) + noise_scales * rng.standard_normal((300, 32))
    chain = rng.standard_normal(32) + np.cumsum(
        0.2 * rng.standard_normal((80, 32)), axis=0
    )
    matrix = np.vstack(
        [cluster, chain, rng.standard_normal((200, 32)), cluster[:9], 3 * chain[:9]]
    )
    labels = rng.choice(2, len(matrix), p=[0.9, 0.1]).tolist()
    rows = list(zip(range(len(matrix)), rng.permutation(matrix).tolist(), labels))
    result_df = find_near_duplicate_vectors(
        create_df(spark, VECTORS_SCHEMA, rows), recall=1 - 1e-7
    )
    assert to_multiset(result_df) == to_multiset(deduplicate_brute_force(rows))


def test_dense_cluster_is_counted_without_pairwise_comparison(spark, monkeypatch):
    def assert_no_tiles(*args):
        tiles_df = buckets.tiles_of(*args)
        assert tiles_df.isEmpty()
        return tiles_df

    monkeypatch.setattr(embeddings, "tiles_of", assert_no_tiles)
    cluster = 1 + 0.02 * np.random.default_rng(3).standard_normal((5000, 16))
    rows = [(n, vector, 1) for n, vector in enumerate(cluster.tolist())]
    result_df = find_near_duplicate_vectors(create_df(spark, VECTORS_SCHEMA, rows))
    assert to_multiset(result_df) == to_multiset(
        (n, 4999, 0, n == 0) for n in range(5000)
    )


@pytest.mark.parametrize("n_vectors", [10**3, 10**10])
def test_lsh_keys_collide_at_threshold_but_not_for_unrelated_pairs(n_vectors):
    rng = np.random.default_rng(2)
    anchors, unrelated = (
        normalize_vectors(rng.standard_normal((5000, 64))) for _ in range(2)
    )
    orthogonal = normalize_vectors(
        unrelated - anchors * (anchors * unrelated).sum(axis=1, keepdims=True)
    )
    neighbors = 0.98 * anchors + math.sqrt(1 - 0.98**2) * orthogonal
    tables = LshTables.for_recall(0.98, 0.999, n_vectors)
    assert (tables.keys(anchors) == tables.keys(neighbors)).any(axis=1).mean() >= 0.997
    assert (tables.keys(anchors) == tables.keys(unrelated)).mean() < 1 / n_vectors


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors, 100)]
    rows += [(200, [1.0, 2.0], None), (201, [1.0, 2.0], None), (202, [1.0, 2.0], 2)]
    rows += [(203, [1.0, 2.0, 0.0], 1), (204, [-1.0, -2.0], 1), (None, [5.0, -1.0], 1)]
    expected = [(vec_id, 0, vec_id, True) for vec_id, *_ in rows]
    duplicates = [
        (5, [1.0, 2.0]),
        (5, [1.0, 2.0]),
        (None, [1e300, 2e300]),
        (7, [1e-320, 2e-320]),
    ]
    rows += [(vec_id, vector, 1) for vec_id, vector in duplicates]
    expected += [(vec_id, 3, 5, vec_id == 5) for vec_id, _ in duplicates]
    vectors_df = add_conflicting_columns(
        create_df(spark, VECTORS_SCHEMA, rows), "id", "vector", "kept", "n_links"
    )
    assert to_multiset(find_near_duplicate_vectors(vectors_df)) == to_multiset(expected)


def test_handles_empty_input(spark):
    assert (
        find_near_duplicate_vectors(create_df(spark, VECTORS_SCHEMA, [])).collect()
        == []
    )
