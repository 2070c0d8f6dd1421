"""PageRank on a graph whose weights are given as a product of sparse matrices.

Each *factor* is a DataFrame of ``source``, ``target`` and ``weight``. An ordinary graph has one
factor. With two, m nodes can link to n others through a virtual node, in m + n rows instead of m * n.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.joins import lookup_join, repeated_lookups
from playmart.operators.relational import create_literal_df, union_all
from playmart.schemas import BIGINT, DOUBLE, columns
from playmart.scratch import materialize_and_release, materialize, materialize_all

# Virtual node holding the score that is distributed uniformly. Real node ids start at 1.
_TELEPORT_NODE = 0
_JOINS_PER_JOB = 5


def page_rank(
    factors: Sequence[DataFrame], n_nodes: int, iterations: int, damping: float
) -> DataFrame:
    """Compute the ``score`` and total ``in_weight`` of each ``node`` from 1 to ``n_nodes``.

    Score lost to damping and dangling nodes is routed to an extra teleport node. An iteration
    therefore needs no global aggregation, only one join and one sum per factor.
    """
    spark = factors[0].sparkSession
    nodes = spark.range(1, n_nodes + 1).toDF("node")
    in_weights, out_weights = materialize_all(
        _sum_path_weights(factors, "source", "target", "in_weight"),
        _sum_path_weights(factors[::-1], "target", "source", "out_weight"),
    )
    node_edges = _normalize_edge_weights(factors[0], nodes, out_weights, damping)
    # All nodes share the teleport score equally, so its outgoing weights are the average of theirs.
    teleport_edges = node_edges.groupBy("target").agg(
        (F.sum("weight") / n_nodes).alias("weight")
    )
    first_factor = materialize(
        union_all(
            [node_edges, teleport_edges.withColumn("source", F.lit(_TELEPORT_NODE))]
        )
    )
    self_loop = create_literal_df(
        spark, [(_TELEPORT_NODE, _TELEPORT_NODE, 1)], factors[0].schema
    )
    transitions = [
        first_factor,
        *(factor.unionByName(self_loop) for factor in factors[1:]),
    ]

    initial_scores = create_literal_df(
        spark, [(_TELEPORT_NODE, 1.0)], columns(source=BIGINT, amount=DOUBLE)
    )
    scores = _propagate_scores(
        initial_scores, transitions, iterations
    ).withColumnRenamed("source", "node")
    teleport_score = (
        scores.filter(F.col("node") == _TELEPORT_NODE).agg(F.sum("amount")).scalar()
    )
    return (
        nodes.join(scores, "node", "left")
        .join(in_weights, "node", "left")
        .select(
            "node",
            (F.zeroifnull("amount") + teleport_score / n_nodes).alias("score"),
            F.zeroifnull("in_weight").alias("in_weight"),
        )
    )


def _normalize_edge_weights(
    factor: DataFrame, nodes: DataFrame, out_weights: DataFrame, damping: float
) -> DataFrame:
    """Normalize and damp the first factor's weights, sending the remainder to the teleport node."""
    non_dangling_nodes = out_weights.filter(F.col("out_weight") > 0).withColumnRenamed(
        "node", "source"
    )
    damped_edges = lookup_join(factor, non_dangling_nodes, ["source"]).select(
        "source",
        "target",
        (F.col("weight") * damping / F.col("out_weight")).alias("weight"),
    )
    teleport_weight = (
        F.when(F.isnull("out_weight"), 1.0).otherwise(1 - damping).alias("weight")
    )
    sources = nodes.toDF("source").join(non_dangling_nodes, "source", "left")
    return damped_edges.union(
        sources.select("source", F.lit(_TELEPORT_NODE), teleport_weight)
    )


def _sum_path_weights(
    factors: Sequence[DataFrame], start_col: str, end_col: str, output_col: str
) -> DataFrame:
    """Sum the weights of all paths through the factors, per final ``node`` in ``end_col``."""
    sums = factors[0].groupBy(end_col).agg(F.sum("weight").alias(output_col))
    for factor in factors[1:]:
        joined_df = lookup_join(
            factor, sums.withColumnRenamed(end_col, start_col), [start_col]
        )
        sums = joined_df.groupBy(end_col).agg(
            F.sum(F.col(output_col) * F.col("weight")).alias(output_col)
        )
    return sums.withColumnRenamed(end_col, "node")


def _propagate_scores(
    scores: DataFrame, factors: Sequence[DataFrame], iterations: int
) -> DataFrame:
    """Propagate the ``amount`` of each ``source`` through all factors, ``iterations`` times."""
    with ExitStack() as stack:
        joins = [
            stack.enter_context(
                repeated_lookups(factor, ["source"], factor.select("source").distinct())
            )
            for factor in factors
        ]
        materialized_df = scores
        for join_count, join in enumerate(joins * iterations):
            if join_count and join_count % _JOINS_PER_JOB == 0:
                scores = materialized_df = materialize_and_release(
                    materialized_df, scores
                )
            contributions = join(scores).groupBy(F.col("target").alias("source"))
            scores = contributions.agg(
                F.sum(F.col("amount") * F.col("weight")).alias("amount")
            )
        return materialize_and_release(materialized_df, scores)
