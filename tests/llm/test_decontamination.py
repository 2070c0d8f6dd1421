"""Tests for detecting and removing benchmark contamination in training data."""

import math

import pytest

from playmart.llm import jobs, sql
from playmart.llm.decontamination import OverlapThresholds, decontaminate, find_overlaps
from playmart.llm.suffix_automaton import SuffixAutomaton
from tests.helpers import assert_matches_sql, to_multiset, create_df, get_executed_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    add_conflicting_columns,
    words,
)


def benchmark(spark, items):
    return create_df(spark, "item_id long, text string", items)


def get_ngrams(sequence, size):
    return [
        tuple(sequence[start : start + size])
        for start in range(len(sequence) - size + 1)
    ]


def test_job_matches_sql_without_shuffle(spark, sample_dir):
    result_df = jobs.benchmark_overlaps(spark, sample_dir)
    assert_matches_sql(result_df, sql.BENCHMARK_HITS, sample_dir)
    assert "Exchange" not in get_executed_plan(result_df)


@pytest.mark.parametrize("seed", range(20))
def test_suffix_automaton_tracks_longest_match(seed):
    items = [words(n % 13, f"{seed} {n}", 2 + seed % 3) for n in range(seed + 2)]
    automaton = SuffixAutomaton([(n, item, len(item)) for n, item in enumerate(items)])
    item_ngrams = {
        ngram
        for item in items
        for size in range(1, 13)
        for ngram in get_ngrams(item, size)
    }
    text = words(300, seed, 5)
    indexed_ngrams = (
        entry for size in range(1, 13) for entry in enumerate(get_ngrams(text, size))
    )
    longest_matches = {
        start + len(ngram): len(ngram)
        for start, ngram in indexed_ngrams
        if ngram in item_ngrams
    }
    assert {
        stop: length for stop, length, _ in automaton.matches(text)
    } == longest_matches


@pytest.mark.parametrize(
    "limits",
    [
        OverlapThresholds(6),
        OverlapThresholds(6, 0.7),
        OverlapThresholds(6, automaton_bytes=1000),
    ],
)
def test_overlaps_match_brute_force_ngram_search(spark, limits):
    items = [(n, words(3 + n % 11, f"item {n}", 4)) for n in range(30)]
    items += [
        (30, items[9][1]),
        (9, items[9][1]),
        (31, items[10][1][2:6]),
        (None, ["w4", "w4"]),
    ]
    texts = [words(n, n, 5) for n in range(150)]
    expected = []
    for doc_id, text in enumerate(texts):
        matched_positions, matched_ids = set(), set()
        for item_id, item in items:
            size = min(limits.min_words, math.ceil(limits.item_share * len(item)))
            for start, ngram in enumerate(get_ngrams(text, size)):
                if ngram in get_ngrams(item, size):
                    matched_positions.update(range(start, start + size))
                    matched_ids.add(item_id)
        expected.append(
            (
                doc_id,
                len(text),
                len(matched_positions),
                tuple(sorted(map(str, matched_ids - {None}))),
            )
        )

    docs_df = documents(spark, [" ".join(text) for text in texts])
    benchmark_df = benchmark(
        spark, [(item_id, " ".join(item)) for item_id, item in items]
    )
    rows = find_overlaps(docs_df, benchmark_df, limits).collect()
    assert to_multiset(
        (r.doc_id, r.n_words, r.n_hit, tuple(r.item_ids)) for r in rows
    ) == to_multiset(expected)


@pytest.mark.parametrize(
    "limits", [OverlapThresholds(), OverlapThresholds(automaton_bytes=110)]
)
def test_removes_contaminated_spans_and_preserves_clean_texts(spark, limits):
    items = [(1, "What is 2+2, Émile?"), (2, "red green blue"), (3, None), (4, "?!")]
    long_text = generate_text(200_000, 1)
    expected_by_input = {
        "So: WHAT is\n2 + 2 Émile! No one can tell us.": "So: No one can tell us.",
        f"{long_text} red_green-blue": long_text,
        **{text: text for text in [*EDGE_CASE_TEXTS, "what is 2 2 émile", "red green"]},
    }
    dropped_texts = ["red green blue indeed", "a b c d e red green red green blue blue"]
    docs_df = add_conflicting_columns(
        documents(
            spark,
            [
                (None, text)
                for text in [*expected_by_input, *expected_by_input, *dropped_texts]
            ],
        ),
        "rest",
    )
    rows = decontaminate(docs_df, benchmark(spark, items), limits).collect()
    assert to_multiset((row.text,) for row in rows) == to_multiset(
        (text,) for text in [*expected_by_input.values()] * 2
    )
    assert_conflicting_columns_preserved(rows)
    null_text_df = add_conflicting_columns(documents(spark, [None]), "n_hit")
    assert_conflicting_columns_preserved(
        find_overlaps(null_text_df, benchmark(spark, items)).collect()
    )


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        decontaminate(documents(spark, []), benchmark(spark, [(1, "a")])).collect()
        == []
    )
    assert to_multiset(
        decontaminate(documents(spark, ["a"]), benchmark(spark, []))
    ) == to_multiset([(0, "a")])
