"""Tests that track embedding training matches Spark ALS while avoiding its shuffles."""

import itertools
import math
import random
import subprocess
import sys
from collections import Counter

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.ml.recommendation import ALS

from playmart.models import block_solver, embeddings, factorisation
from playmart.models.block_solver import BlockSolver
from playmart.scratch import materialize
from playmart.sources.dataset import EVENTS_SCHEMA
from tests.helpers import create_df
from tests.listening_data import play

INTERACTIONS_SCHEMA = "id int, neighbour int, weight double"
SOLVER = BlockSolver(dimensions=4, blocks=3, confidence=20.0, regularisation=0.1)


@pytest.fixture
def cells(spark):
    """Return a symmetric matrix with non-contiguous IDs, where one ID is adjacent to most others."""
    rng = random.Random(3)
    ids = rng.sample(range(2, 90), 60)
    pairs = {(1, neighbour) for neighbour in ids[:45]}
    pairs |= {tuple(sorted(rng.sample(ids, 2))) for _ in range(80)}
    rows = [(a, b, rng.uniform(0.2, 3)) for a, b in sorted(pairs)]
    return create_df(
        spark, INTERACTIONS_SCHEMA, rows + [(b, a, weight) for a, b, weight in rows]
    )


def test_iterations_do_not_shuffle_vectors(spark):
    events = [play(1, 1, item, f"A{item * item % 23}") for item in range(40)]
    next_shuffle_id = spark.sparkContext._jsc.sc().newShuffleId
    first_shuffle_id = next_shuffle_id()
    vectors = embeddings.build_track_embeddings(
        create_df(spark, EVENTS_SCHEMA, events), blocks=2, tolerance=1
    )
    assert sum(row.vector is not None for row in vectors.collect()) == 12
    # Shuffling both factor matrices in runs of 6 and 12 iterations would alone reach this limit.
    assert next_shuffle_id() - first_shuffle_id < 2 * (6 + 12)


def test_vectors_match_spark_als(cells, monkeypatch):
    monkeypatch.setattr(factorisation, "_IDS_PER_PIECE", 8)
    monkeypatch.setattr(block_solver, "_CELLS_AT_ONCE", 7)
    actual = dict(factorisation.factorise(cells, SOLVER, 1, 12, seed=1).collect())

    als = ALS(rank=4, maxIter=12, implicitPrefs=True, alpha=20, regParam=0.1, seed=1)
    model = als.setNumBlocks(3).fit(cells.toDF("user", "item", "rating"))
    expected = dict(model.userFactors.collect())
    assert actual == {
        key: pytest.approx(vector, abs=1e-5) for key, vector in expected.items()
    }


def test_als_step_stores_each_vector_once_and_computes_loss(cells):
    chunks = factorisation._write_matrix_chunks(cells, SOLVER)
    als_step = factorisation._make_als_step(chunks, SOLVER)
    col_factors_df = materialize(
        als_step(factorisation._initialize_factors(chunks, SOLVER, 1))
    )
    row_factors_df = materialize(als_step(col_factors_df))
    assert len(row_factors_df.inputFiles()) == SOLVER.blocks

    weights = cells.toPandas().pivot(index="id", columns="neighbour").fillna(0)
    factor_dfs = [
        df.mapInArrow(SOLVER.unwrap, block_solver.FACTOR_SCHEMA)
        for df in (row_factors_df, col_factors_df)
    ]
    (ids, row_factors), (_, col_factors) = (
        map(np.array, zip(*sorted(df.collect()))) for df in factor_dfs
    )
    assert list(ids) == list(weights.index)

    weights = weights.to_numpy()
    weighted_error = (
        (1 + 20 * weights) * ((weights > 0) - row_factors @ col_factors.T) ** 2
    ).sum()
    l2_penalty = (
        0.1 * (weights > 0).sum(axis=1) @ (row_factors**2 + col_factors**2).sum(axis=1)
    )
    assert factorisation._compute_loss(row_factors_df, col_factors_df) == pytest.approx(
        weighted_error + l2_penalty
    )


@pytest.mark.parametrize("reach", [3, 70])
def test_cooccurrence_weights_match_brute_force_in_long_sessions(spark, reach):
    rng = random.Random(4)
    plays = {(n % 2, rng.randrange(-40, 100), rng.randrange(20)) for n in range(300)}
    weights = Counter()
    for (session_a, pos_a, a), (session_b, pos_b, b) in itertools.product(
        plays, repeat=2
    ):
        if session_a == session_b and a != b and 1 <= pos_b - pos_a <= reach:
            weights.update(dict.fromkeys([(a, b), (b, a)], 1 / (pos_b - pos_a)))

    plays_df = create_df(spark, "session long, item long, id long", sorted(plays))
    rows = sorted(embeddings._compute_cooccurrence_weights(plays_df, reach).collect())
    assert rows == [
        (*pair, pytest.approx(math.log1p(weights[pair]))) for pair in sorted(weights)
    ]


def test_solver_unpickles_without_package_installed():
    script = "import pickle, sys; sys.modules['playmart'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(SOLVER.solve),
        check=True,
    )
