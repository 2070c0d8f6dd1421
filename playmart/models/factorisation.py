"""Implicit alternating least squares (Hu et al., 2008) for a symmetric matrix.

Given the same initial factors, this performs the same updates as Spark's ALS. Spark's version
shuffles a copy of each vector to every block that needs it, and cannot be resumed to check for
convergence. Here each step writes a vector once, tagged with its destination blocks, and also
computes the loss terms.

Each block scans the stored vectors and keeps only those of its ids' neighbours. More blocks
therefore mean less memory per task, but more scans.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.models.block_solver import (
    FACTOR_SCHEMA,
    MESSAGE_SCHEMA,
    PARTITION_SCHEMA,
    ROUTING_SCHEMA,
    BlockSolver,
)
from playmart.models.evaluation import NotConvergedError
from playmart.scratch import (
    materialize_and_release,
    materialize,
    release,
    create_scratch_folder,
)
from playmart.session import clone_session

_INITIAL_ITERATIONS = 6
_IDS_PER_PIECE = 8192
_SOLVER_INPUT_COLUMNS = ["ids", "vectors", "piece", "gram"]


def factorise(
    cells: DataFrame,
    solver: BlockSolver,
    tolerance: float,
    max_iterations: int,
    seed: int,
) -> DataFrame:
    """Fit ``features`` for each ``id``, checking convergence when the iteration count doubles.

    Args:
        cells: ``id``, ``neighbour`` and a positive ``weight``; each pair once in each order.
        tolerance: convergence threshold for the relative decrease in loss per iteration.

    Raises:
        NotConvergedError: if training does not converge within ``max_iterations``.
    """
    chunks = _write_matrix_chunks(cells, solver)
    if chunks.isEmpty():
        return cells.sparkSession.createDataFrame([], FACTOR_SCHEMA)
    row_factors = _initialize_factors(chunks, solver, seed)
    als_step = _make_als_step(chunks, solver)
    iterations = 0
    next_check = _INITIAL_ITERATIONS
    previous_loss = float("inf")
    while next_check <= max_iterations:
        column_factors = materialize_and_release(row_factors, als_step(row_factors))
        row_factors = materialize(als_step(column_factors))
        iterations += 1
        if iterations == next_check:
            loss = _compute_loss(row_factors, column_factors)
            if previous_loss - loss <= tolerance * loss * iterations / 2:
                release(column_factors)
                return row_factors.mapInArrow(solver.unwrap, FACTOR_SCHEMA)
            next_check, previous_loss = 2 * iterations, loss
        release(column_factors)
    release(row_factors)
    raise NotConvergedError(
        f"the vectors did not settle in {max_iterations} iterations"
    )


def _write_matrix_chunks(cells: DataFrame, solver: BlockSolver) -> DataFrame:
    """Write the matrix in chunks of whole rows, partitioned by block to avoid further shuffles."""
    downcast_df = cells.selectExpr(
        "int(id) id", "int(neighbour) neighbour", "float(weight) weight"
    )
    row_id = F.col("id")
    chunk_start_id = (
        row_id - row_id % (solver.blocks * _IDS_PER_PIECE) + row_id % solver.blocks
    )
    # Use a lambda: with the bound method, Spark would count ``self`` and also pass the group key.
    chunks = downcast_df.groupBy(chunk_start_id).applyInArrow(
        lambda chunk: solver.pack(chunk), PARTITION_SCHEMA
    )
    matrix_uri = create_scratch_folder(cells.sparkSession, "matrix").uri
    chunks.write.mode("append").partitionBy("block").parquet(matrix_uri)
    return (
        _create_training_session(cells.sparkSession)
        .read.schema(PARTITION_SCHEMA)
        .parquet(matrix_uri)
    )


def _create_training_session(spark: SparkSession) -> SparkSession:
    session = clone_session(spark)
    # Otherwise a union of single-partition DataFrames would run as a single task.
    session.conf.set("spark.sql.unionOutputPartitioning", "false")
    session.conf.set("spark.sql.parquet.compression.codec", "zstd")
    return session


def _initialize_factors(chunks: DataFrame, solver: BlockSolver, seed: int) -> DataFrame:
    """Materialize Spark ALS's random initial factors as messages; cell values don't affect them."""
    routing_df = materialize(chunks.mapInArrow(solver.list_readers, ROUTING_SCHEMA))
    als = ALS(rank=solver.dimensions, maxIter=0, numUserBlocks=solver.blocks, seed=seed)
    initial_factors = als.fit(
        routing_df.selectExpr("id AS user", "id AS item", "1 AS rating")
    ).userFactors
    return materialize_and_release(
        routing_df,
        routing_df.join(initial_factors.hint("merge"), "id").mapInArrow(
            solver.wrap, MESSAGE_SCHEMA
        ),
    )


def _make_als_step(
    chunks: DataFrame, solver: BlockSolver
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that solves for one side's factor messages given the other side's."""
    matrix_df = chunks.selectExpr(
        "cells", *(f"binary(NULL) AS {name}" for name in _SOLVER_INPUT_COLUMNS)
    )
    block_dfs = [
        matrix_df.filter(f"block = {block_id}") for block_id in range(solver.blocks)
    ]

    def als_step(fixed_factors: DataFrame) -> DataFrame:
        messages = fixed_factors.selectExpr(
            "binary(NULL) AS cells", *_SOLVER_INPUT_COLUMNS
        )
        task_inputs = (
            block_df.union(
                messages.filter(
                    f"readers IS NULL OR array_contains(readers, {block_id})"
                )
            ).coalesce(1)
            for block_id, block_df in enumerate(block_dfs)
        )
        return reduce(DataFrame.union, task_inputs).mapInArrow(
            solver.solve, MESSAGE_SCHEMA
        )

    return als_step


def _compute_loss(rows: DataFrame, columns: DataFrame) -> float:
    """Compute the ALS objective over all pairs; ``rows`` must have been solved from ``columns``."""
    return (
        rows.select("misfit")
        .union(columns.select("penalty"))
        .agg(F.sum("misfit"))
        .first()[0]
    )
