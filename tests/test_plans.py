"""Tests for physical plan properties that affect job scalability."""

import re

import pytest

from playmart import Load, LoadOptions
from playmart.functions.times import DAY_MS
from playmart.maintenance import late_data, repeats
from playmart.operators import joins, layout, periods, star
from playmart.reports import jobs
from playmart.sources.dataset import CATALOG_SCHEMA, EVENTS_SCHEMA, Dataset
from playmart.warehouse import Table
from tests.helpers import to_multiset, record_calls, create_df, get_executed_plan
from tests.listening_data import generate_skewed_plays


@pytest.fixture
def written(spark, monkeypatch):
    """Stub out table writes and capture the physical plan of each DataFrame instead."""
    plans = []
    monkeypatch.setattr(
        Table, "_write", lambda table, df, *_: plans.append(get_executed_plan(df))
    )
    spark.conf.set("spark.sql.maxMetadataStringLength", "5000")
    yield plans
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_facts_are_partitioned_without_sampling_join_output(
    spark, warehouse, data_root, written
):
    data = Dataset(spark, str(data_root / "sf0.1"))
    Load(warehouse).load_songplays(data.events(), data.catalog())
    [plan] = written
    assert "shufflepartitionidpassthrough" in plan and "rangepartitioning" not in plan


def test_hot_track_facts_are_encoded_and_shuffled_once(
    spark, warehouse, tiny_broadcasts, monkeypatch
):
    log, catalog = generate_skewed_plays()
    events = create_df(spark, EVENTS_SCHEMA, log[::-1])
    split_calls = record_calls(monkeypatch, layout.TimeRanges, "split")
    hot_keys_calls = record_calls(monkeypatch, joins, "hot_keys")
    Load(warehouse).load_songplays(events, create_df(spark, CATALOG_SCHEMA, catalog))
    assert [df.count() for df, _ in hot_keys_calls] == [0]
    assert [len(df.first().user_agent) for _, df in split_calls] == [4]
    context_cols = ["level", "location", "user_agent"]
    assert to_multiset(
        warehouse["songplays"].read().select(context_cols)
    ) == to_multiset(events.select(context_cols))
    stored = (
        warehouse["songplays"]
        .read_placed()
        .orderBy("file_name", "row_in_file")
        .collect()
    )
    assert stored == sorted(stored, key=lambda row: (row.file_name, row.start_time))


def test_dimension_with_key_filter_skips_rejects_pass(
    spark, warehouse, messy_dir, request
):
    data = Dataset(spark, messy_dir)
    warehouse["users"].append(data.prior("users"))
    plans = request.getfixturevalue("written")
    Load(warehouse).load_users(data.events())
    assert len(plans) == 1


def test_merges_push_down_batch_date_filters(spark, warehouse, messy_dir, request):
    data = Dataset(spark, messy_dir)
    warehouse.import_tables({name: data.prior(name) for name in ("time", "songplays")})
    plans = request.getfixturevalue("written")
    repeats.merge_facts(warehouse["songplays"], data.events(), data.catalog())
    Load(warehouse, options=LoadOptions(strict=True, unique=True)).load_time(
        data.events()
    )
    late_data.restate_days(
        warehouse.table(late_data.DAILY_PLAYS), data.events(), data.events()
    )
    for plan, name in zip(plans, ("start_time", "start_time", "ts"), strict=True):
        assert re.search(
            rf"PushedFilters: [^\]]*GreaterThanOrEqual\({name}.*LessThanOrEqual", plan
        )


def test_day_filter_keeps_full_days_and_merges_closest_ranges(spark, monkeypatch):
    def create_ts_df(*values):
        return create_df(spark, "ts long", [(value,) for value in values])

    monkeypatch.setattr(periods, "MAX_RANGES", 3)
    batch = create_ts_df(None, -1, DAY_MS + 5, 50 * DAY_MS, 2**63 - 1)
    in_range = [None, -DAY_MS, 0, 2 * DAY_MS - 1, 51 * DAY_MS - 1, 2**63 - 1]
    stored = create_ts_df(
        *in_range, -DAY_MS - 1, 2 * DAY_MS, 50 * DAY_MS - 1, 51 * DAY_MS
    )
    assert to_multiset(stored.filter(periods.epoch_day_filter(batch))) == to_multiset(
        create_ts_df(*in_range)
    )
    assert stored.filter(periods.epoch_day_filter(create_ts_df())).isEmpty()


def test_songplays_join_pushes_down_filter_and_prunes_columns(
    spark, messy_dir, no_broadcast
):
    data = Dataset(spark, messy_dir)
    plan = get_executed_plan(star.build_songplays(data.events(), data.catalog()))
    assert "EqualTo(page,NextSong)" in plan
    assert "first_name" not in plan and "artist_location" not in plan
    assert re.search(r"SortMergeJoin \[song#\d+, artist#\d+, length#\d+, _salt", plan)


def test_time_dimension_reads_one_column_without_shuffle(spark, messy_dir):
    plan = get_executed_plan(star.build_time(Dataset(spark, messy_dir).events()))
    assert "ReadSchema: struct<ts:bigint>" in plan and "Exchange" not in plan


def test_anti_join_does_not_broadcast_large_dimension(spark, messy_dir, no_broadcast):
    data = Dataset(spark, messy_dir)
    plan = get_executed_plan(star.build_users(data.events(), data.prior("users")))
    assert re.search("SortMergeJoin .* LeftAnti", plan)


def test_top_n_limit_is_applied_before_shuffle(spark, messy_dir):
    plan = get_executed_plan(jobs.top_tracks_by_location(spark, messy_dir))
    assert re.search("WindowGroupLimit .* Partial", plan)


@pytest.mark.parametrize(
    "job",
    [jobs.active_listeners, jobs.tracks_before_upgrade, jobs.peak_concurrent_plays],
)
def test_range_queries_avoid_nested_loop_joins(spark, messy_dir, job):
    assert not re.search(
        "Cartesian|NestedLoop|Python", get_executed_plan(job(spark, messy_dir))
    )
