"""Key uniqueness and referential integrity audits. The star schema's tables enforce neither."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.joins import lookup_join
from playmart.operators.relational import all_not_null, union_all
from playmart.schemas import DIMENSION_KEYS


def profile_duplicate_keys(
    facts: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Count each dimension's duplicate and conflicting keys, and the rows in its join to the facts.

    The join size is the sum of the products of per-key counts, so the row-level join never runs.
    """
    return union_all(
        _profile_dimension_keys(facts, name, df) for name, df in dimensions.items()
    )


def _profile_dimension_keys(
    facts: DataFrame, table_name: str, dimension: DataFrame
) -> DataFrame:
    key = DIMENSION_KEYS[table_name]
    versions = dimension.groupBy(*dimension.columns).count()
    key_counts = versions.groupBy(key).agg(
        F.sum("count").alias("rows"), F.count("*").alias("versions")
    )
    fact_counts = facts.groupBy(key).agg(F.count("*").alias("facts"))
    has_key = all_not_null(key)
    row_count = F.col("rows")
    return key_counts.join(fact_counts, key, "left").agg(
        F.lit(table_name).alias("table_name"),
        F.zeroifnull(F.sum(row_count)).alias("n_rows"),
        F.count(key).alias("n_keys"),
        F.count_if(has_key & (row_count > 1)).alias("repeated_keys"),
        F.count_if(has_key & (F.col("versions") > 1)).alias("conflicting_keys"),
        F.zeroifnull(F.max(F.when(has_key, row_count))).alias("max_rows_per_key"),
        F.zeroifnull(F.sum(row_count * F.col("facts"))).alias("joined_rows"),
    )


def find_orphan_keys(
    facts: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row per fact and dimension where the foreign key is null or has no match."""
    return union_all(
        _find_orphans_for_dimension(facts, name, df) for name, df in dimensions.items()
    )


def _find_orphans_for_dimension(
    facts: DataFrame, table_name: str, dimension: DataFrame
) -> DataFrame:
    key = DIMENSION_KEYS[table_name]
    existing_keys = dimension.select(key).distinct()
    return lookup_join(
        facts.select("songplay_id", key), existing_keys, [key], "left_anti"
    ).select(
        "songplay_id",
        F.lit(table_name).alias("table_name"),
        F.when(all_not_null(key), "missing").otherwise("null_key").alias("problem"),
    )
