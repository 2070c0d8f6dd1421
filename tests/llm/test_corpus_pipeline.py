"""Tests for the corpus pipeline, from raw documents to token IDs."""

import pytest

import corpus_pipeline
from playmart.llm.decontamination import find_overlaps
from playmart.llm.jobs import CLEAN_GRADE, read_graded_labels, read_table
from playmart.llm.simhash import fingerprint
from playmart.scratch import materialize
from tests.helpers import to_multiset, create_df
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    find_connected_components,
    generate_text,
    add_conflicting_columns,
)
from tests.llm.test_substrings import deduplicate_brute_force

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
STAGES = [stage for _, stage in corpus_pipeline.STAGES]


def test_each_stage_processes_previous_stage_output(spark, sample_dir, tokenizer):
    stage_dfs = [read_table(spark, sample_dir, "documents")]
    for stage in STAGES[:-1]:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], sample_dir)))
        assert stage_dfs[-1].dtypes == stage_dfs[0].dtypes
        assert stage_dfs[-1].filter("n_chars != length(text)").isEmpty()
    _, clean, deduped, substring_deduped, decontaminated = (
        dict(df["doc_id", "text"].collect()) for df in stage_dfs
    )

    labels = read_graded_labels(spark, sample_dir).collect()
    n_correct = sum(
        (doc_id in clean) == (grade == CLEAN_GRADE) for doc_id, grade in labels
    )
    assert n_correct > 0.97 * len(labels)

    simhashes = {doc_id: fingerprint(text.encode()) for doc_id, text in clean.items()}
    canonical_ids = find_connected_components(
        simhashes, lambda a, b: (simhashes[a] ^ simhashes[b]).bit_count() <= 3
    ).values()
    assert deduped == {doc_id: clean[doc_id] for doc_id in canonical_ids} != clean

    expected_words = {
        doc_id: words
        for doc_id, _, _, words in deduplicate_brute_force(deduped.items(), 50)
        if words
    }
    assert {
        doc_id: tuple(text.encode().split())
        for doc_id, text in substring_deduped.items()
    } == expected_words

    benchmark_df = read_table(spark, sample_dir, "benchmark")
    overlap_dfs = (find_overlaps(df, benchmark_df) for df in stage_dfs[3:])
    hits_before, hits_after = (df.filter("n_hit > 0").collect() for df in overlap_dfs)
    assert {
        n for n in substring_deduped if decontaminated.get(n) != substring_deduped[n]
    } == {row.doc_id for row in hits_before} and hits_before
    assert not hits_after

    rows = corpus_pipeline.run(spark, sample_dir).collect()
    assert to_multiset((row.doc_id, row.text) for row in rows) == to_multiset(
        decontaminated.items()
    )
    assert all(row.ids == tokenizer.encode(row.text).ids for row in rows)


def test_quality_filter_is_consistent_for_labeled_and_unlabeled_documents(
    spark, sample_dir
):
    labeled_df = read_table(spark, sample_dir, "documents")
    unlabeled_df = labeled_df.withColumn("doc_id", -1 - labeled_df.doc_id)
    clean_labeled, clean_unlabeled = (
        to_multiset(
            corpus_pipeline.select_clean(spark, docs_df, sample_dir)
            .select("text")
            .collect()
        )
        for docs_df in (labeled_df, unlabeled_df)
    )
    assert (
        clean_unlabeled
        == clean_labeled
        != to_multiset(labeled_df.select("text").collect())
    )


@pytest.mark.parametrize("stage", STAGES, ids=lambda stage: stage.__name__)
def test_stage_handles_edge_case_rows(spark, sample_dir, stage):
    sample_text = read_table(spark, sample_dir, "documents").first().text
    pairs = [
        (-1, None),
        (-2, ""),
        (-3, sample_text),
        (-3, sample_text),
        (None, generate_text(100_000, 1)),
    ]
    docs_df = create_df(
        spark, DOCUMENTS_SCHEMA, [(*pair, None, None, None) for pair in pairs]
    )
    extra_names = ["keep", "n_words", "n_removed", "n_hit", "others", "ids"]
    result_df = stage(spark, add_conflicting_columns(docs_df, *extra_names), sample_dir)
    rows = result_df.collect()
    expected = {
        corpus_pipeline.select_clean: pairs[2:],
        corpus_pipeline.drop_near_copies: [pairs[1], *pairs[3:]],
        corpus_pipeline.tokenize: [(-1, ""), *pairs[1:]],
    }
    assert to_multiset((row.doc_id, row.text) for row in rows) == to_multiset(
        expected.get(stage, pairs)
    )
    if stage is not STAGES[-1]:
        assert result_df.dtypes == add_conflicting_columns(docs_df, *extra_names).dtypes
        assert_conflicting_columns_preserved(rows)


@pytest.mark.parametrize("stage", STAGES, ids=lambda stage: stage.__name__)
def test_stage_handles_empty_input(spark, sample_dir, stage):
    assert (
        stage(spark, create_df(spark, DOCUMENTS_SCHEMA, []), sample_dir).collect() == []
    )
