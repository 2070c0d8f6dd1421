"""Tests for near-duplicate detection with SimHash."""

import random
import re

import pytest
from xxhash import xxh64_intdigest

from playmart.llm import buckets, jobs, simhash
from tests.helpers import to_multiset, create_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    find_connected_components,
    documents,
    generate_text,
    add_conflicting_columns,
)


def compute_reference_simhash(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [words[n : n + 3] for n in range(len(words) - 2)] or [words] * bool(
        words
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def test_fingerprints_match_reference_implementation():
    for text in [
        *EDGE_CASE_TEXTS,
        "a b c d",
        "É B c",
        generate_text(40_000, 1),
        "la " * 70_000,
    ]:
        assert simhash.fingerprint((text or "").encode()) == compute_reference_simhash(
            text
        )


def test_job_matches_all_pairs_comparison(spark, sample_dir):
    docs = jobs.read_table(spark, sample_dir, "documents").collect()
    hashes = {row.doc_id: compute_reference_simhash(row.text) for row in docs}
    components = find_connected_components(
        hashes, lambda a, b: (hashes[a] ^ hashes[b]).bit_count() <= 3
    )
    expected = [
        (doc_id, f"{value:016x}", components[doc_id])
        for doc_id, value in hashes.items()
    ]
    assert to_multiset(jobs.simhash_groups(spark, sample_dir)) == to_multiset(expected)


@pytest.mark.parametrize("max_distance", [0, 1, 3, 4])
def test_edges_yield_same_components_as_brute_force(
    spark, monkeypatch, no_broadcast, max_distance
):
    monkeypatch.setattr(buckets, "STRIP_ITEMS", 20)
    rng = random.Random(max_distance)
    fingerprints = {0, 2**63, 2**64 - 1}
    for _ in range(60):
        fingerprint = rng.getrandbits(64)
        for _ in range(6):
            fingerprint ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, 5))
            )
            fingerprints.add(fingerprint)
    fingerprints.update(rng.getrandbits(20) for _ in range(200))
    nodes = [fingerprint - 2**63 for fingerprint in fingerprints]

    edges_df = simhash.find_near_duplicate_edges(
        create_df(spark, "node long", [(n,) for n in nodes]), max_distance
    )
    edges = set(map(tuple, edges_df.collect()))
    expected = find_connected_components(
        nodes, lambda a, b: ((a ^ b) % 2**64).bit_count() <= max_distance
    )
    assert (
        find_connected_components(nodes, lambda a, b: (max(a, b), min(a, b)) in edges)
        == expected
    )


def test_keeps_one_row_per_group_with_edge_case_input(spark, no_broadcast):
    long_text = generate_text(30_000, 1)
    pairs = [
        (9, long_text),
        (4, f"{long_text} more"),
        (None, long_text.upper()),
        (7, None),
        (8, ""),
        (6, " \n"),
    ]
    pairs += [
        (1, "twice the same"),
        (1, "twice the same"),
        (1, "same id only"),
        (None, "no id"),
    ]
    docs = add_conflicting_columns(
        documents(spark, pairs), "fingerprint", "copy", "leader"
    )

    groups_df = simhash.find_near_duplicate_groups(docs).select(
        "doc_id", "component_id"
    )
    expected_component_ids = [4, 4, 4, 6, 6, 6, 1, 1, 1, None]
    assert to_multiset(groups_df) == to_multiset(
        zip((doc_id for doc_id, _ in pairs), expected_component_ids)
    )
    deduped_rows = simhash.drop_near_duplicates(docs).collect()
    assert to_multiset(row[:2] for row in deduped_rows) == to_multiset(
        [pairs[1], pairs[5], *pairs[7:]]
    )
    assert_conflicting_columns_preserved(deduped_rows)


def test_handles_empty_input(spark):
    assert simhash.find_near_duplicate_groups(documents(spark, [])).collect() == []
