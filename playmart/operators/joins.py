"""Join strategies that keep tasks balanced when join keys are skewed."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    StructField,
    StructType,
    TimestampNTZType,
)

from playmart.operators.layout import with_origin
from playmart.operators.relational import (
    all_not_null,
    create_literal_df,
    union_labelled,
)
from playmart.schemas import BIGINT, INT, columns
from playmart.scratch import cached, materialize
from playmart.session import (
    get_broadcast_threshold,
    estimate_size_bytes,
    shuffle_partitions,
)

# Maximum uncompressed size of a lookup table that may be broadcast.
MAX_BROADCAST_BYTES = 64 * 2**20
# Spark estimates sizes from compressed files, so the actual size can be larger by this factor.
_ESTIMATE_MARGIN = 16

# Hot keys are detected by sampling. The sample affects partitioning only, never the join result.
HOT_KEY_SAMPLE_FRACTION = 0.01
MIN_SAMPLED_ROWS = 10
# Any key beyond this limit has under 0.01% of the rows, and is left to Spark's adaptive skew join.
MAX_HOT_KEYS = 10_000

TILE_ROWS = 1000

# Maximum number of key hashes (eight bytes each) to broadcast when pre-filtering a lookup.
MAX_FILTER_KEYS = 2_000_000

# Frequent keys are also detected by sampling, which likewise only affects where rows are joined.
FREQUENT_KEY_SAMPLE_FRACTION = 0.1
MAX_POPULAR_KEYS = 200_000


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether both the estimated and measured size of ``rows`` allow a broadcast."""
    if estimate_size_bytes(rows) > get_broadcast_threshold(rows.sparkSession):
        return False
    return _is_within_broadcast_limit(rows)


def _is_within_broadcast_limit(rows: DataFrame) -> bool:
    size_bytes = rows.agg(F.sum(sum(map(_estimate_field_bytes, rows.schema)))).first()[
        0
    ]
    return (size_bytes or 0) <= MAX_BROADCAST_BYTES


def _estimate_field_bytes(field: StructField) -> Column:
    if isinstance(
        field.dataType, (NumericType, BooleanType, DateType, TimestampNTZType)
    ):
        return F.lit(8)
    return F.zeroifnull(F.octet_length(F.col(field.name).cast("string"))) + 8


def hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find the keys that fill more than half a shuffle partition.

    Returns each key's hash (``_key``) and the number of salt buckets to split it into (``_ways``).
    The result has at most ``MAX_HOT_KEYS`` rows, regardless of input size.
    """
    spark = rows.sparkSession
    sampled = rows.select(F.xxhash64(*keys).alias("_key")).sample(
        HOT_KEY_SAMPLE_FRACTION, seed=1
    )
    counts = sampled.rollup("_key").count().filter(F.col("count") >= MIN_SAMPLED_ROWS)
    top_counts = dict(counts.orderBy(F.desc("count")).take(MAX_HOT_KEYS))
    total = top_counts.pop(None, 1)
    bucket_size = total / (2 * shuffle_partitions(spark))
    salt_counts = [
        (key, math.ceil(count / bucket_size))
        for key, count in top_counts.items()
        if count > bucket_size
    ]
    return create_literal_df(spark, salt_counts, columns(_key=BIGINT, _ways=INT))


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Equi-join ``rows``, whose keys may be heavily skewed, to a ``lookup`` of any size.

    A tiny lookup is left to Spark's planner, and one that is measured to be small is broadcast.
    Otherwise each hot key is salted across several tasks, and only the lookup rows for those keys
    are replicated per salt value.

    Args:
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        skewed_like: a DataFrame with the same key distribution as ``rows`` that is cheaper to scan.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would repeat the copied lookup rows")
    if estimate_size_bytes(lookup) * _ESTIMATE_MARGIN <= get_broadcast_threshold(
        lookup.sparkSession
    ):
        return rows.join(lookup, list(keys), how)
    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), list(keys), how)
    salt_counts = hot_keys(rows if skewed_like is None else skewed_like, keys)
    replicated = _replicate_per_salt(lookup, rows.select(*keys).schema, salt_counts)
    return (
        _add_salt(rows, keys, salt_counts)
        .join(replicated, [*keys, "_salt"], how)
        .drop("_salt")
    )


def partial_broadcast_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run an inner ``lookup_join`` for wide rows that mostly match a small subset of the lookup.

    If the full lookup is too large to broadcast, its rows for the most frequent keys are broadcast
    and only rows with the remaining keys are shuffled. Both sides are read several times.
    """
    if (
        not 0
        <= get_broadcast_threshold(lookup.sparkSession)
        < estimate_size_bytes(lookup)
    ):
        return lookup_join(rows, lookup, keys)
    key_hash = _key_hash(rows.select(*keys).schema)
    frequency = F.col("_demand")
    sampled = rows.select(key_hash).sample(FREQUENT_KEY_SAMPLE_FRACTION, seed=1)
    counts = sampled.groupBy("_key").agg(F.count("*").alias("_demand"))
    frequent_keys = materialize(
        counts.orderBy(frequency.desc(), "_key").limit(MAX_POPULAR_KEYS)
    )
    candidates = materialize(
        lookup.select("*", key_hash)
        .join(F.broadcast(frequent_keys), "_key")
        .drop("_key")
    )
    min_count = 1
    while not _is_within_broadcast_limit(
        broadcast_df := candidates.filter(frequency >= min_count).drop("_demand")
    ):
        min_count *= 2

    def exclude_broadcast_keys(df: DataFrame) -> DataFrame:
        broadcast_keys = F.broadcast(
            frequent_keys.filter(frequency >= min_count).select("_key")
        )
        return df.join(broadcast_keys, key_hash == broadcast_keys["_key"], "left_anti")

    broadcast_joined = rows.join(F.broadcast(broadcast_df), list(keys))
    return broadcast_joined.unionByName(
        lookup_join(exclude_broadcast_keys(rows), exclude_broadcast_keys(lookup), keys)
    )


def make_batch_lookup_join(
    lookup: DataFrame, keys: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Return an inner ``lookup_join`` function for batches much smaller than a stored ``lookup``.

    The lookup size is measured once. If it is too large to broadcast, it is filtered to the batch's
    keys during the scan, so only matching rows are shuffled or sorted.
    """
    if fits_broadcast(lookup):
        return lambda rows: rows.join(F.broadcast(lookup), list(keys))

    def join_batch(rows: DataFrame) -> DataFrame:
        key_hash = _key_hash(rows.select(*keys).schema)
        batch_keys = rows.select(key_hash).distinct()
        if batch_keys.count() > MAX_FILTER_KEYS:
            return lookup_join(rows, lookup, keys)
        filtered = lookup.select("*", key_hash).join(
            F.broadcast(batch_keys), "_key", "left_semi"
        )
        return lookup_join(rows, filtered.drop("_key"), keys)

    return join_batch


@contextmanager
def repeated_lookups(
    rows: DataFrame, keys: Sequence[str], sized_like: DataFrame
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield an inner ``lookup_join`` function that joins ``rows`` to a new lookup per iteration.

    The lookups must have no more rows than ``sized_like``. If that is too large to broadcast,
    ``rows`` is salted, repartitioned and sorted once, so each join only shuffles the lookup.
    """
    if fits_broadcast(sized_like):
        yield lambda lookup: rows.join(F.broadcast(lookup), list(keys))
        return
    salt_counts = hot_keys(rows, keys)
    join_keys = [*keys, "_salt"]
    key_schema = rows.select(*keys).schema
    salted = _add_salt(rows, keys, salt_counts).repartition(
        shuffle_partitions(rows.sparkSession), *join_keys
    )
    with cached(salted.sortWithinPartitions(*join_keys)) as cached_df:
        yield lambda lookup: cached_df.join(
            _replicate_per_salt(lookup, key_schema, salt_counts), join_keys
        ).drop("_salt")


def _key_hash(key_schema: StructType) -> Column:
    """Hash keys cast to ``key_schema``, since equal numbers of different types hash differently."""
    return F.xxhash64(*(F.col(f.name).try_cast(f.dataType) for f in key_schema)).alias(
        "_key"
    )


def _with_salt_count(
    df: DataFrame, key_schema: StructType, salt_counts: DataFrame
) -> DataFrame:
    joined = df.select("*", _key_hash(key_schema)).join(
        F.broadcast(salt_counts), "_key", "left"
    )
    return joined.drop("_key").withColumn("_ways", F.coalesce("_ways", F.lit(1)))


def _add_salt(
    rows: DataFrame, keys: Sequence[str], salt_counts: DataFrame
) -> DataFrame:
    with_counts = _with_salt_count(
        with_origin(rows), rows.select(*keys).schema, salt_counts
    )
    return with_counts.withColumn("_salt", F.pmod("_origin", "_ways")).drop(
        "_origin", "_ways"
    )


def _replicate_per_salt(
    lookup: DataFrame, key_schema: StructType, salt_counts: DataFrame
) -> DataFrame:
    salts = F.explode(F.sequence(F.lit(0), F.col("_ways") - 1))
    # Use a sort-merge join, which spills to disk where a hash join would run out of memory.
    return (
        _with_salt_count(lookup, key_schema, salt_counts)
        .withColumn("_salt", salts)
        .drop("_ways")
        .hint("merge")
    )


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], ids: tuple[str, str]
) -> DataFrame:
    """Inner equi-join on keys that may be skewed on either or both sides. Reads each side twice.

    A hot key's rows are hashed into buckets by their side's column in ``ids``. Each pair of buckets
    (a tile) is joined independently, so no single task has to produce all rows for the key.
    """
    all_keys = union_labelled(
        "_side", {"_row": left.select(*keys), "_column": right.select(*keys)}
    )
    bucket_count_exprs = [
        F.ceil(F.count_if(F.col("_side") == side) / TILE_ROWS).alias(f"{side}s")
        for side in ("_row", "_column")
    ]
    bucket_counts = all_keys.groupBy(*keys).agg(*bucket_count_exprs)
    skewed_keys = materialize(bucket_counts.filter(F.greatest("_rows", "_columns") > 1))
    tile_keys = [*keys, "_row", "_column"]

    def assign_tiles(
        df: DataFrame, id_col: str, hash_axis: str, replica_axis: str
    ) -> DataFrame:
        n_buckets, n_replicas = (
            F.greatest(f"{name}s", F.lit(1)) for name in (hash_axis, replica_axis)
        )
        return (
            lookup_join(df, skewed_keys, keys, "left")
            .withColumn(hash_axis, F.pmod(F.xxhash64(id_col), n_buckets))
            .withColumn(replica_axis, F.explode(F.sequence(F.lit(0), n_replicas - 1)))
            .drop("_rows", "_columns")
            # A fixed partition count stops AQE coalescing tiles with small input but large output.
            .repartition(shuffle_partitions(df.sparkSession), *tile_keys)
        )

    left_tiles = assign_tiles(left, ids[0], "_row", "_column")
    right_tiles = assign_tiles(right, ids[1], "_column", "_row")
    return left_tiles.join(right_tiles.hint("merge"), tile_keys).drop("_row", "_column")


def get_existing_keys(target: DataFrame, key: str) -> DataFrame:
    """Return the distinct values of ``key`` in ``target``, including null."""
    return target.select(key).distinct()


def filter_new_keys(rows: DataFrame, target: DataFrame | None, key: str) -> DataFrame:
    """Return the rows whose ``key`` is ``NOT IN`` the target, using SQL's three-valued logic.

    If the target is empty or missing, all rows are returned, including null keys. If it contains a
    null key, no rows are returned. Otherwise, rows with a new, non-null key are returned. Spark's
    native ``NOT IN`` broadcasts the target regardless of size; this version can use a shuffle join.
    """
    n_rows, n_non_null = (
        (0, 0) if target is None else target.agg(F.count("*"), F.count(key)).first()
    )
    if n_rows == 0:
        return rows
    if n_non_null < n_rows:
        return rows.filter(F.lit(False))
    new_rows = lookup_join(
        rows.filter(all_not_null(key)),
        get_existing_keys(target, key),
        [key],
        "left_anti",
    )
    return new_rows.select(*rows.columns)


def build_new_keys_report(rows: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Return a one-row dry-run summary of the rows ``filter_new_keys`` selects for ``target``."""
    target_key_count = get_existing_keys(target, key).agg(F.count("*")).scalar()
    summary = filter_new_keys(rows.select(key), target, key).agg(
        F.count("*").alias("admitted_rows"),
        F.count_if(F.isnull(key)).alias("admitted_null_rows"),
        F.count_distinct(key).alias("admitted_keys"),
    )
    return summary.select(target_key_count.alias("target_keys"), "*")
