"""Tests for byte-balanced sharding with histogram sort."""

import random
import zlib
from itertools import groupby

import numpy as np
from pyspark.sql import functions as F

from playmart.llm import jobs, sharding
from playmart.llm.columns import sort_key
from playmart.llm.sharding import shard_by_bytes
from tests.helpers import to_multiset, create_df, get_executed_plan
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    add_conflicting_columns,
)


def collect_in_shard_order(sharded_df):
    """Collect rows sorted by shard and slot, asserting each shard's slots are contiguous from 0."""
    rows = sorted(sharded_df.collect(), key=lambda row: (row.shard, row.slot))
    for _, shard_rows in groupby(rows, lambda row: row.shard):
        assert all(row.slot == i for i, row in enumerate(shard_rows))
    return rows


def test_job_shards_all_documents_evenly_in_one_shuffle(spark, sample_dir):
    result = jobs.byte_shards(spark, sample_dir)
    rows = collect_in_shard_order(result)
    docs = jobs.read_table(spark, sample_dir, "documents").collect()
    texts = {row.doc_id: row.text.encode() for row in docs}
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "bytes")
        for doc_id, text in texts.items()
    ]
    assert to_multiset(row[:4] for row in rows) == to_multiset(expected)
    sizes = np.bincount([row.shard for row in rows], [row.size for row in rows])
    assert len(sizes) == 24 and np.abs(sizes - sizes.mean()).max() <= max(
        r.size for r in rows
    )
    assert (
        get_executed_plan(result).split("== Initial Plan")[0].count("- Exchange") == 1
    )


def test_skewed_group_is_split_within_tolerance_regardless_of_partitioning(
    spark, monkeypatch
):
    rng = random.Random(1)
    groups = [
        7 if n % 3 == 0 else rng.randrange(-(2**63), 2**63) for n in range(12_000)
    ]
    rows = [(group, n - 500, rng.randrange(1, 9)) for n, group in enumerate(groups)]
    df = create_df(spark, "grp long, id long, n long", rows)
    key = sort_key(F.col("grp"), F.col("id"))

    sharded_rows = collect_in_shard_order(
        shard_by_bytes(df, 5, key, F.col("n"), tolerance=0.002)
    )
    assert [row[:3] for row in sharded_rows] == sorted(rows)
    sizes = np.bincount(
        [row.shard for row in sharded_rows], [row.n for row in sharded_rows]
    )
    assert len(sizes) == 5 and np.abs(sizes / sizes.mean() - 1).max() <= 0.002

    monkeypatch.setattr(sharding, "shuffle_partitions", lambda spark: 23)
    assert (
        collect_in_shard_order(
            shard_by_bytes(df.repartition(3), 5, key, F.col("n"), 0.002)
        )
        == sharded_rows
    )


def test_handles_string_keys_with_nulls_ties_and_oversized_row(spark):
    texts = [
        None,
        None,
        "",
        "a",
        "a\0",
        "a\0\0",
        "same",
        "same",
        "same",
        "x" * 100_000,
        "é",
    ]
    docs = add_conflicting_columns(
        documents(spark, texts), "shard", "SLOT", "place", "first"
    )
    rows = collect_in_shard_order(
        shard_by_bytes(docs, 6, F.col("text"), F.least(F.length("text"), F.lit(9)), 0)
    )
    assert [row.text or "" for row in rows] == sorted(text or "" for text in texts)
    assert len({row.shard for row in rows if row.text == "same"}) == 1
    assert {row.shard for row in rows} <= set(range(6))
    assert_conflicting_columns_preserved(rows)


def test_handles_empty_input_and_null_sizes(spark):
    assert (
        shard_by_bytes(documents(spark, []), 3, F.col("text"), F.lit(1)).collect() == []
    )
    null_size_df = shard_by_bytes(
        documents(spark, ["a", "b"]), 3, F.col("text"), F.lit(None)
    )
    assert len(collect_in_shard_order(null_size_df)) == 2
