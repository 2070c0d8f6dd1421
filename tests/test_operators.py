"""Test the operators against the equivalent plain joins and window functions."""

import random
import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from playmart.functions.times import epoch_micros, from_epoch_ms
from playmart.operators import joins, layout, numbering, ordered, relational
from playmart.scratch import (
    materialize_and_release,
    materialize,
    release,
    get_shared_folder,
)
from tests.helpers import to_multiset, record_calls, create_df, get_executed_plan


@pytest.fixture
def skewed(spark):
    """60,000 rows in 12 partitions: a third have key 0, and a sixth have a null key."""
    row_id = F.col("id")
    key = F.when(row_id % 3 == 0, 0).when(row_id % 6 != 1, row_id % 500)
    return spark.range(60_000, numPartitions=12).withColumn("key", key)


@pytest.fixture
def timeline(spark):
    rng = random.Random(3)
    rows = [
        (rng.choice("aaab"), ts, rng.choice([None, -2, 1, 5]))
        for ts in rng.sample(range(-500, 500), 400)
    ]
    return create_df(spark, "key string, at long, value long", [*rows, ("c", 0, None)])


def get_max_partition_size(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, skewed, no_broadcast, how):
    lookup = create_df(
        spark, "key long, name string", [(0, "a"), (0, "b"), (7, "c"), (None, "d")]
    )
    salted = joins.lookup_join(skewed, lookup, ["key"], how)
    assert to_multiset(salted) == to_multiset(skewed.join(lookup, "key", how))


@pytest.mark.parametrize("limit", [10**6, 200, 0])
def test_partial_broadcast_join_avoids_shuffling_hot_keys(
    spark, skewed, tiny_broadcasts, monkeypatch, limit
):
    monkeypatch.setattr(joins, "MAX_POPULAR_KEYS", 50)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    lookup_join_calls = record_calls(monkeypatch, joins, "lookup_join")
    entries = [
        (0, "again"),
        (None, "none"),
        *((key, str(key)) for key in range(0, 900, 2)),
    ]
    lookup = create_df(spark, "key int, name string", entries)
    joined = joins.partial_broadcast_join(skewed, lookup, ["key"])
    assert to_multiset(joined) == to_multiset(skewed.join(lookup, "key"))
    [(remaining_df, _, _)] = lookup_join_calls
    assert remaining_df.filter("key = 0").count() == (
        0 if limit else skewed.filter("key = 0").count()
    )


def test_salting_distributes_identical_rows(
    spark, skewed, no_broadcast, many_partitions
):
    joined = joins.lookup_join(
        skewed.select("key"), spark.range(500).toDF("key"), ["key"], "left"
    )
    assert joins.hot_keys(skewed, ["key"]).count() == 2
    assert get_max_partition_size(joined) < 20_000


def test_duplicates_in_single_file_are_redistributed(
    spark, no_broadcast, many_partitions
):
    duplicates = materialize(
        spark.range(90_000, numPartitions=1).select(F.lit(0).alias("key"))
    )
    joined = joins.lookup_join(
        duplicates.filter("key = 0"), spark.range(9).toDF("key"), ["key"]
    )
    assert get_max_partition_size(joined) < 45_000
    assert get_max_partition_size(layout.partition_by_range(duplicates, "key")) < 20_000


def test_with_origin_is_independent_of_row_order_after_shuffle(skewed):
    shuffled = materialize(skewed).repartition(3, "key")
    first_df, second_df = (
        layout.with_origin(shuffled.sortWithinPartitions(F.rand(seed)))
        for seed in (1, 2)
    )
    assert to_multiset(first_df) == to_multiset(second_df)


def test_hot_key_in_single_partition_is_redistributed(
    spark, skewed, no_broadcast, many_partitions
):
    partitioned = skewed.repartition(3, "key")
    joined = joins.lookup_join(partitioned, spark.range(500).toDF("key"), ["key"])
    assert get_max_partition_size(joined) < 20_000


def test_salted_join_supports_different_key_types(spark, skewed, no_broadcast):
    lookup = create_df(spark, "key int", [(0,), (7,)])
    assert (
        joins.lookup_join(skewed, lookup, ["key"]).count()
        == skewed.join(lookup, "key").count()
    )


def test_batch_lookup_join_shuffles_only_matching_lookup_rows(spark, no_broadcast):
    join = joins.make_batch_lookup_join(
        materialize(spark.range(10_000).toDF("key")), ["key"]
    )
    joined = join(create_df(spark, "key int", [(7,), (7,), (None,), (-1,)]))
    assert to_multiset(joined) == to_multiset([(7,), (7,)])
    semi_join_before_shuffle = (
        r"(?s)Exchange hashpartitioning.*BroadcastHashJoin[^\n]*LeftSemi"
    )
    assert re.search(semi_join_before_shuffle, get_executed_plan(joined))


@pytest.mark.parametrize("hot", [False, True])
def test_time_range_partitions_are_ordered_and_balanced(spark, hot):
    row_id = F.col("id")
    ms = (
        F.when(row_id % 3 == 0, 0).when(row_id % 6 != 1, row_id - 500)
        if hot
        else row_id - 500
    )
    timestamps = materialize(spark.range(180_000).select(from_epoch_ms(ms).alias("at")))
    ranges = layout.TimeRanges(timestamps, "at")
    sort_key = F.coalesce(epoch_micros("at"), F.lit(-(10**9)))
    partitions = ranges.split(timestamps).groupBy(F.spark_partition_id())
    partition_stats = partitions.agg(F.min(sort_key), F.max(sort_key), F.count("*"))
    _, lows, highs, sizes = zip(*sorted(partition_stats.collect()))
    assert all(high <= low for high, low in zip(highs, lows[1:]))
    assert sum(sizes) == 180_000 and max(sizes) < 2 * 180_000 / len(sizes)


def test_large_compressible_lookup_is_not_broadcast(spark, skewed, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 10 * 2**20)
    padded = spark.range(300_000).select(
        F.col("id").alias("key"), F.lit("x" * 100).alias("name")
    )
    assert "SortMergeJoin" in get_executed_plan(
        joins.lookup_join(skewed, materialize(padded), ["key"])
    )


def test_repeated_lookups_match_plain_joins(spark, skewed, no_broadcast):
    lookups = [spark.range(start, 9).toDF("key") for start in (0, 5)]
    with joins.repeated_lookups(skewed, ["key"], lookups[0]) as join:
        for lookup in lookups:
            assert to_multiset(join(lookup)) == to_multiset(skewed.join(lookup, "key"))


def test_tiled_join_finds_each_pair_once(spark, monkeypatch):
    monkeypatch.setattr(joins, "TILE_ROWS", 7)
    left = create_df(
        spark, "key int, a int", [(1, n) for n in range(30)] + [(2, 0), (None, 0)]
    )
    right = left.withColumnRenamed("a", "b")
    tiled = joins.tiled_join(left, right, ["key"], ("a", "b"))
    assert to_multiset(tiled) == to_multiset(left.join(right, "key"))


@pytest.mark.parametrize(
    ("target", "admitted"),
    [
        ([], ["a", "b", "b", None]),
        (["a", "a"], ["b", "b"]),
        (["a", None], []),
        ([None], []),
    ],
)
def test_new_keys_follow_three_valued_logic(spark, target, admitted):
    def create_keys_df(values):
        return create_df(spark, "key string", [(value,) for value in values])

    source_df = create_keys_df(["a", "b", "b", None])
    assert to_multiset(
        joins.filter_new_keys(source_df, create_keys_df(target), "key")
    ) == to_multiset(create_keys_df(admitted))
    expected_report = (
        len(set(target)),
        len(admitted),
        admitted.count(None),
        len(set(admitted) - {None}),
    )
    assert to_multiset(
        joins.build_new_keys_report(source_df, create_keys_df(target), "key")
    ) == to_multiset([expected_report])


def test_range_partitioning_splits_hot_key(skewed, many_partitions):
    assert get_max_partition_size(layout.partition_by_range(skewed, "key")) < 12_000


@pytest.mark.parametrize("keys", [[], ["side"]])
def test_row_numbers_match_window_function(skewed, many_partitions, keys):
    df = skewed.select("key", (F.col("id") % 7 == 0).alias("side"))
    order = [F.desc("key"), "side"]
    window = Window.partitionBy(*keys).orderBy(*order)
    expected = df.withColumn("n", F.row_number().over(window) + 9)
    assert to_multiset(
        numbering.with_row_numbers(df, "n", order, keys, after=9)
    ) == to_multiset(expected)


def test_unique_ids_are_nearly_dense(skewed, many_partitions):
    numbered = numbering.with_unique_ids(
        layout.partition_by_range(skewed, "id"), "n", after=10**12
    )
    distinct_count, min_id, max_id = numbered.agg(
        F.count_distinct("n"), F.min("n"), F.max("n")
    ).first()
    assert (distinct_count, min_id) == (60_000, 10**12 + 1)
    assert max_id < 10**12 + 2 * 60_000


def test_with_previous_matches_lag_across_blocks(timeline):
    actual = ordered.with_previous(
        timeline, ["key"], F.floor(F.col("at") / 10), "at", "value"
    )
    lagged = F.lag("value").over(Window.partitionBy("key").orderBy("at"))
    assert to_multiset(actual) == to_multiset(timeline.withColumn("previous", lagged))


def test_running_aggregates_match_window_across_blocks(timeline):
    df = timeline.withColumn("other", F.col("value") * F.col("at"))
    window = Window.partitionBy("key").orderBy("at")
    running_sum = F.zeroifnull(F.sum("value").over(window))
    running_max = F.max("other").over(window)
    block = F.floor(F.col("at") / 10)
    actual = ordered.with_running(
        df, ["key"], block, ["at"], sums=["value"], maxima=["other"]
    )
    assert to_multiset(actual) == to_multiset(df.select("*", running_sum, running_max))


def test_min_and_max_per_key_sort_nulls_last(spark):
    df = create_df(
        spark, "key int, a string, b int", [(1, None, 9), (1, "x", None), (1, "x", 2)]
    )
    assert to_multiset(relational.min_per_key(df, ["key"], ["a", "b"])) == to_multiset(
        [(1, "x", 2)]
    )
    assert to_multiset(relational.max_per_key(df, ["key"], ["b", "a"])) == to_multiset(
        [(1, 9, None)]
    )


def test_unseen_rows_uses_null_safe_equality(spark):
    source_df = create_df(
        spark, "key int, a int", [(None, 1), (1, 1), (2, 5), (2, 3), (2, None)]
    )
    existing_df = create_df(spark, "key int", [(None,), (1,), (1,), (3,)])
    assert to_multiset(
        relational.unseen_rows(source_df, existing_df, ["key"], ["a"])
    ) == to_multiset([(2, 3)])


def test_release_deletes_only_scratch_tables(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "given"))
    source_df = spark.read.parquet(str(tmp_path / "given"))
    first_df = materialize_and_release(source_df, source_df.filter("id > 0"))
    files = [Path(name.removeprefix("file://")) for name in first_df.inputFiles()]
    assert all(file.exists() for file in files)
    second_df = materialize_and_release(first_df, first_df.filter("id > 1"))
    release(source_df, first_df)
    assert (source_df.count(), second_df.count()) == (3, 1) and not any(
        file.exists() for file in files
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
