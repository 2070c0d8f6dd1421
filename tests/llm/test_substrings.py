"""Tests for substring deduplication across documents."""

import random

import pytest

from playmart.llm import blocks, jobs, sql, substrings
from playmart.llm.substrings import deduplicate_substrings
from tests.helpers import assert_matches_sql, to_multiset, get_executed_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    add_conflicting_columns,
    words,
)


def deduplicate_brute_force(pairs, width):
    """Yield (doc_id, word count, removed word count, remaining words) for each document."""
    rows = [(doc_id, tuple((text or "").encode().split())) for doc_id, text in pairs]
    ranks = [float("inf") if doc_id is None else doc_id for doc_id, _ in rows]
    min_rank = {}
    for rank, (_, tokens) in sorted(zip(ranks, rows), key=lambda ranked: ranked[0]):
        for start in range(len(tokens) - width + 1):
            min_rank.setdefault(tokens[start : start + width], rank)
    for rank, (doc_id, tokens) in zip(ranks, rows):
        starts = (
            n
            for n in range(len(tokens) - width + 1)
            if min_rank[tokens[n : n + width]] < rank
        )
        removed = {pos for start in starts for pos in range(start, start + width)}
        yield doc_id, len(tokens), len(removed), tuple(
            w for n, w in enumerate(tokens) if n not in removed
        )


def assert_matches_brute_force(spark, pairs, width):
    rows = deduplicate_substrings(documents(spark, pairs), width).collect()
    remaining_tokens = (tuple((row.text or "").encode().split()) for row in rows)
    actual = [
        (row.doc_id, row.n_words, row.n_removed, tokens)
        for row, tokens in zip(rows, remaining_tokens)
    ]
    assert to_multiset(actual) == to_multiset(deduplicate_brute_force(pairs, width))
    assert any(row.n_removed for row in rows)


def test_job_matches_sql_and_shuffles_texts_once(spark, sample_dir):
    result = jobs.substring_dedup(spark, sample_dir)
    assert_matches_sql(result, sql.WORDS_AFTER_SUBSTRING_DEDUP, sample_dir)
    assert get_executed_plan(result).split("== Initial Plan")[0].count("FileScan") == 1


@pytest.mark.parametrize("width", [1, 2, 7, 8])
def test_handles_frequent_duplicates_with_tied_and_null_ids(spark, monkeypatch, width):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 1000)
    monkeypatch.setattr(blocks, "PIECE_BYTES", 500)
    monkeypatch.setattr(substrings, "_MERGE_AFTER", 16)
    monkeypatch.setattr(substrings, "_BYTES_PER_INDEX", 500)
    monkeypatch.setattr(substrings, "_BYTES_PER_COMPARISON", 200)
    rng = random.Random(width)
    ids = [None, *range(-20, 60)]
    pairs = [
        (rng.choice(ids), generate_text(rng.randrange(40), n, 3)) for n in range(150)
    ]
    assert_matches_brute_force(spark, pairs + pairs[:10], width)


def test_minimum_match_length_applies_at_every_alignment(spark):
    pairs = []
    for offset in range(26):
        for length in (49, 50):
            passage = words(length, f"{offset} {length}")
            for prefix_length in (offset, 3):
                text = " ".join(
                    [*words(prefix_length, len(pairs)), *passage, f"end{len(pairs)}"]
                )
                pairs.append((len(pairs), text))
    assert_matches_brute_force(spark, pairs, 50)


def test_finds_duplicate_when_its_only_anchor_first_occurs_elsewhere(spark):
    anchor = words(25, "anchor")
    prefix = words(12, "before")
    suffix = words(13, "after")
    texts = [
        anchor + words(40, 0),
        words(13, 1) + prefix + anchor + suffix,
        prefix + anchor + suffix,
    ]
    assert_matches_brute_force(spark, list(enumerate(map(" ".join, texts))), 50)


def test_handles_common_passages_long_texts_and_edge_cases(spark):
    common_passage = generate_text(70, "common")
    long_text = generate_text(150_000, "long")
    texts = [
        f"{generate_text(n % 30, n)} {common_passage} {generate_text(9, -n)}"
        for n in range(1, 400)
    ]
    texts += [
        long_text,
        f"x {long_text[500_000:]}",
        "la " * 5000,
        "la " * 60,
        *EDGE_CASE_TEXTS,
    ]
    assert_matches_brute_force(spark, list(enumerate(texts)), 50)


def test_removes_maximal_spans_and_preserves_remaining_whitespace(spark):
    texts = ["a b c", "c d e", "x\ta b c d e\ny  z a b c ", None, "", " a b c"]
    docs = add_conflicting_columns(documents(spark, texts), "N_WORDS", "block")
    rows = sorted(deduplicate_substrings(docs, 3).collect())
    assert [row.text for row in rows] == ["a b c", "c d e", "x\ty  z", None, "", ""]
    assert (rows[2].n_words, rows[2].removed_spans) == (11, [(1, 6), (8, 11)])
    assert_conflicting_columns_preserved(rows)


def test_handles_empty_input(spark):
    assert deduplicate_substrings(documents(spark, [])).collect() == []
