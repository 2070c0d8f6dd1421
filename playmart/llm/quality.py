"""Document quality grading using ordinal regression on hashed text features.

A single weight vector scores each text, and ordered thresholds convert the score into the
probability of reaching each grade. This gives an expected grade for ranking and a tail probability
for filtering.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.batches import to_list_array, map_texts
from playmart.llm.columns import column, to_utf8_bytes, with_struct_fields
from playmart.llm.ordinal import SparseMatrix, fit_cumulative_link, tail_probabilities
from playmart.llm.text_features import N_FEATURES, extract_hashed_features

MAX_TRAINING_ROWS = 20_000
MAX_TRAINING_BYTES = 32 * 2**20

# Critical value for the feature selection G-test at p = 0.001.
_CHI_SQUARED_THRESHOLD = 10.83
_L2 = 0.01

_FEATURES_TYPE = "struct<columns: array<int>, values: array<float>>"
_RESULT_TYPE = "struct<expected_grade: double, tail_probability: double, keep: boolean>"


class GradeModel(NamedTuple):
    """Ascending ``grades``, the ``thresholds`` between them, and selected features' ``weights``."""

    grades: np.ndarray
    thresholds: np.ndarray
    features: np.ndarray
    weights: np.ndarray


def fit_grade_model(
    docs: DataFrame,
    ratings: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    max_bytes: int = MAX_TRAINING_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
    grade_col: str = "grade",
) -> GradeModel:
    """Fit a model on the documents that have an integer grade in ``ratings``.

    Training uses a hash-based sample of full texts, limited to ``max_rows`` rows and ``max_bytes``
    in total. Identical texts are deduplicated, keeping the lowest grade. Rows with a null id, a
    null grade, or null or empty text are ignored. If the sample has only one distinct grade, the
    model always predicts it; if it has none, the model predicts null.
    """
    text = to_utf8_bytes(text_col)
    texts = docs.select(column(id_col), F.xxhash64(text), F.length(text), text)
    texts = texts.toDF("id", "hash", "size", "text")
    lowest_grade = F.min(column(grade_col)).alias("grade")
    labels = ratings.groupBy(column(id_col).alias("id")).agg(lowest_grade)
    sample = _sample_training_set(
        texts.drop("text"), labels.filter(F.isnotnull("grade")), max_rows, max_bytes
    )
    grades = np.unique(sample["grade"].to_numpy())
    if len(grades) < 2:
        return GradeModel(grades, np.empty(0), np.empty(0, int), np.empty(0))

    # Safe to broadcast: the sample has at most max_rows rows.
    sample_df = F.broadcast(docs.sparkSession.createDataFrame(sample))
    examples = texts.join(sample_df, ["id", "hash"]).dropDuplicates(["hash"])
    features = map_texts(F.col("text"), _extract_features, _FEATURES_TYPE).alias(
        "features"
    )
    return _fit(examples.select("hash", "grade", features).toArrow(), grades)


def grade_texts(
    docs: DataFrame,
    model: GradeModel,
    min_grade: int,
    min_probability: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Add ``expected_grade``, ``tail_probability`` and ``keep``, computed over each full text.

    The tail probability is ``P(grade >= min_grade)``, and ``keep`` is true if it is at least
    ``min_probability``. Null, empty or blank texts get a null grade and probability 0, and are not
    kept. A model with no grades cannot reject any other text, so it assigns a null grade and
    probability 1. Each result depends only on the text, so duplicate rows get identical results.
    """

    def grade_batch(texts: list[bytes]) -> pa.Array:
        features = extract_hashed_features(texts)
        weights = np.zeros(N_FEATURES, np.float32)
        weights[model.features] = model.weights
        tail_probs = tail_probabilities(features.times(weights), model.thresholds)
        is_blank = np.bincount(features.rows, minlength=len(texts)) == 0
        level = np.searchsorted(model.grades, min_grade)
        tail_prob = np.where(
            is_blank, 0.0, tail_probs[:, level] if level < tail_probs.shape[1] else 0.0
        )
        expected = (
            tail_probs[:, : len(model.grades)] * np.diff(model.grades, prepend=0)
        ).sum(axis=1)
        fields = {
            "expected_grade": pa.array(
                expected, mask=is_blank | (len(model.grades) == 0)
            ),
            "tail_probability": tail_prob,
            "keep": ~is_blank & (tail_prob >= min_probability),
        }
        return pa.record_batch(fields).to_struct_array()

    return with_struct_fields(
        docs, map_texts(to_utf8_bytes(text_col), grade_batch, _RESULT_TYPE)
    )


def select_by_grade(
    docs: DataFrame,
    model: GradeModel,
    min_grade: int,
    min_probability: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Filter to the rows that ``grade_texts`` flags as ``keep``, preserving the input columns."""
    rows = docs.select(F.struct("*").alias("row"), column(text_col).alias("text"))
    return (
        grade_texts(rows, model, min_grade, min_probability)
        .filter("keep")
        .select("row.*")
    )


def _sample_training_set(
    texts: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> pa.Table:
    """Sample distinct training texts and return a ``hash``, ``id`` and ``grade`` for each."""
    labelled = texts.filter(F.col("size").between(1, max_bytes)).join(labels, "id")
    min_aggs = (F.min(name).alias(name) for name in ("id", "grade", "size"))
    sample = (
        labelled.groupBy("hash")
        .agg(*min_aggs)
        .orderBy("hash")
        .limit(max_rows)
        .toArrow()
    )
    return sample.filter(np.cumsum(sample["size"].to_numpy()) <= max_bytes).drop("size")


def _extract_features(texts: list[bytes]) -> pa.Array:
    features = extract_hashed_features(texts)
    lengths = np.bincount(features.rows, minlength=len(texts))
    columns = to_list_array(lengths, features.columns.astype(np.int32))
    values = to_list_array(lengths, features.values.astype(np.float32))
    return pa.StructArray.from_arrays([columns, values], ["columns", "values"])


def _fit(examples: pa.Table, grades: np.ndarray) -> GradeModel:
    order = np.argsort(examples["hash"].to_numpy())
    levels = np.searchsorted(grades, examples["grade"].to_numpy()[order])
    vectors = [examples["features"][int(i)] for i in order]
    columns, values = (
        [vector[field].values.to_numpy() for vector in vectors] for field in (0, 1)
    )

    features, scales = _select_features(columns, levels)
    feature_index = np.full(N_FEATURES, -1, np.int32)
    feature_index[features] = np.arange(len(features))
    is_selected = [feature_index[row] >= 0 for row in columns]
    indices = np.concatenate(
        [feature_index[row[mask]] for row, mask in zip(columns, is_selected)]
    )
    scaled = (
        np.concatenate([row[mask] for row, mask in zip(values, is_selected)])
        * scales[indices]
    )
    rows = np.repeat(np.arange(len(vectors)), [mask.sum() for mask in is_selected])
    matrix = SparseMatrix(len(vectors), rows, indices.astype(np.intp), scaled)
    weights, thresholds = fit_cumulative_link(matrix, len(features), levels, _L2)
    return GradeModel(grades, thresholds, features, weights * scales)


def _select_features(
    columns: list[np.ndarray], levels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features that separate any grade from higher ones, and their log-count ratios.

    Scaling a feature by this ratio (Wang and Manning, 2012) lets a few rare words outweigh
    hundreds of neutral ones, even with few training examples.
    """
    doc_freq = np.zeros(N_FEATURES, np.int32)
    scales = np.zeros(N_FEATURES, np.float32)
    for level in range(levels.max(), -1, -1):
        higher_doc_freq = doc_freq.copy()
        for i in np.flatnonzero(levels == level):
            doc_freq[columns[i]] += 1
        class_sizes = np.array([[np.sum(levels == level)], [np.sum(levels > level)]])
        if class_sizes.all():
            seen = np.flatnonzero(doc_freq > 1)
            counts = np.stack(
                [doc_freq[seen] - higher_doc_freq[seen], higher_doc_freq[seen]]
            )
            g_statistic = _deviance(counts, class_sizes) + _deviance(
                class_sizes - counts, class_sizes
            )
            log_ratios = np.abs(
                np.subtract(*np.log(counts / class_sizes + 1 / class_sizes.sum()))
            )
            scales[seen] = np.maximum(
                scales[seen], log_ratios * (g_statistic > _CHI_SQUARED_THRESHOLD)
            )
    return np.flatnonzero(scales), scales[scales > 0].astype(float)


def _deviance(observed: np.ndarray, class_sizes: np.ndarray) -> np.ndarray:
    expected = np.maximum(observed.sum(axis=0), 1) * class_sizes / class_sizes.sum()
    return 2 * (observed * np.log(np.maximum(observed, 1) / expected)).sum(axis=0)
