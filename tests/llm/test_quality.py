"""Tests for quality grading with ordinal regression, using synthetic rated texts."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from playmart.llm import jobs, ordinal, quality
from playmart.llm.quality import fit_grade_model, grade_texts, select_by_grade
from playmart.llm.text_features import extract_hashed_features
from tests.helpers import to_multiset, create_df, get_executed_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    add_conflicting_columns,
)

RATINGS_SCHEMA = "doc_id long, grade int"
GRADE_KEYWORDS = {1: "dreadful", 3: "middling", 4: "splendid"}


def rated(grade, seed, n_words=30):
    return " ".join(
        [generate_text(n_words, seed, 200), *[GRADE_KEYWORDS[grade]] * (n_words // 30)]
    )


def training_data(spark):
    grades = [*GRADE_KEYWORDS] * 40
    texts = [
        *enumerate(map(rated, grades, range(120))),
        (200, None),
        (201, ""),
        (None, "dreadful"),
    ]
    ratings = [
        *enumerate(grades),
        (0, 4),
        (1, None),
        (None, 9),
        (200, 9),
        (201, 9),
        (999, 9),
    ]
    docs = add_conflicting_columns(
        documents(spark, texts + texts[:5]), "grade", "hash", "size", "id"
    )
    return docs, create_df(spark, RATINGS_SCHEMA, ratings)


@pytest.fixture(scope="module")
def model(spark):
    return fit_grade_model(*training_data(spark))


def test_ordinal_regression_recovers_known_parameters():
    rng = np.random.default_rng(1)
    dense = rng.standard_normal((20_000, 3))
    weights = [2, -1, 0]
    thresholds = [-1.5, 0, 2]
    levels = np.searchsorted(
        thresholds, dense @ weights + rng.logistic(size=len(dense))
    )
    features = ordinal.SparseMatrix(len(dense), *np.nonzero(dense), dense.ravel())
    fitted = ordinal.fit_cumulative_link(features, 3, levels, l2=0.01)
    assert np.concatenate(fitted) == pytest.approx([*weights, *thresholds], abs=0.06)


def test_held_out_documents_are_selected_accurately(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    docs = jobs.read_table(spark, data_dir, "documents")
    labels = jobs.read_graded_labels(spark, data_dir)
    is_held_out = F.xxhash64("text") % 4 == 0
    graded_df = grade_texts(
        docs.filter(is_held_out), fit_grade_model(docs.filter(~is_held_out), labels), 2
    )
    keep_rates_df = (
        graded_df.join(labels, "doc_id")
        .groupBy("grade")
        .agg(F.avg(F.col("keep").cast("int")))
    )
    keep_rates = dict(keep_rates_df.collect())
    assert keep_rates[2] >= 0.99 and keep_rates[1] <= 0.05 and keep_rates[0] <= 0.01


def test_job_grades_every_document(spark, sample_dir):
    rows = jobs.quality_grades(spark, sample_dir).collect()
    docs = jobs.read_table(spark, sample_dir, "documents")
    assert to_multiset(row[:1] for row in rows) == to_multiset(docs.select("doc_id"))
    assert all(
        0 <= r.expected_grade <= 2 and r.keep == (r.tail_probability >= 0.5)
        for r in rows
    )


def test_grades_unseen_texts_regardless_of_length(spark, model):
    assert (
        list(model.grades) == [*GRADE_KEYWORDS]
        and model.thresholds[0] < model.thresholds[1]
    )
    pairs = [
        (grade, rated(grade, "new", n_words))
        for grade in GRADE_KEYWORDS
        for n_words in (30, 600_000)
    ]
    for row in grade_texts(documents(spark, pairs), model, min_grade=2).collect():
        assert row.expected_grade == pytest.approx(row.doc_id, abs=0.1)
        assert row.tail_probability == pytest.approx(float(row.doc_id >= 2), abs=0.05)


def test_drops_blank_texts_and_preserves_input_columns(spark, model):
    good_text = rated(4, "good")
    pairs = [(None, text) for text in (None, "", " \n", good_text, good_text)]
    docs = add_conflicting_columns(documents(spark, pairs), "keep")
    blank_df = grade_texts(docs, model, 1, min_probability=0).filter(
        F.isnull("expected_grade")
    )
    assert to_multiset(blank_df.select("tail_probability", "keep")) == to_multiset(
        [(0, False)] * 3
    )
    selected_df = select_by_grade(docs, model, 4)
    assert to_multiset(selected_df.select("text", "keep")) == to_multiset(
        [(good_text, "keep")] * 2
    )
    assert get_executed_plan(selected_df).count("ArrowEvalPython") == 1
    assert_conflicting_columns_preserved(selected_df.collect())


def test_features_are_independent_of_other_texts_in_batch():
    texts = [(text or "").encode() for text in [*EDGE_CASE_TEXTS, "same", "same same"]]
    batch_features = extract_hashed_features(texts)
    for i, text in enumerate(texts):
        single_features = extract_hashed_features([text])
        assert np.array_equal(
            batch_features.columns[batch_features.rows == i], single_features.columns
        )
        assert np.array_equal(
            batch_features.values[batch_features.rows == i], single_features.values
        )


def test_training_sample_is_bounded_and_deterministic(spark, model, monkeypatch):
    docs, ratings = training_data(spark)
    assert np.array_equal(
        fit_grade_model(docs.repartition(3), ratings).weights, model.weights
    )
    monkeypatch.setattr(quality, "_fit", lambda examples, grades: examples.num_rows)
    assert fit_grade_model(docs, ratings, max_rows=50) == 50
    assert fit_grade_model(docs, ratings, max_bytes=3000) in range(15, 25)


def test_handles_insufficient_training_data_and_empty_input(spark, model):
    docs = documents(spark, ["some text"])
    for ratings, expected in [([], (None, 1, True)), ([(0, 1)], (1, 0, False))]:
        graded_df = grade_texts(
            docs,
            fit_grade_model(docs, create_df(spark, RATINGS_SCHEMA, ratings)),
            min_grade=2,
        )
        assert graded_df.first()[2:] == expected
    assert grade_texts(documents(spark, []), model, 2).collect() == []
