"""Tests for merges, late-arriving data, user erasure and exports."""

import shutil
from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from playmart import Warehouse
from playmart.functions.times import DAY_MS
from playmart.maintenance import dimensions, erasure, jobs, late_data, repeats, sql
from playmart.operators import joins
from playmart.sources.dataset import (
    CATALOG_SCHEMA,
    DATASET_SCHEMAS,
    EVENTS_SCHEMA,
    Dataset,
)
from playmart.warehouse import Table
from tests.helpers import (
    assert_matches_sql,
    to_multiset,
    record_calls,
    create_df,
    parametrize_jobs,
    open_unregistered_copy,
)
from tests.listening_data import play, generate_skewed_plays
from tests.messy_data import FIRST_DAY, FIRST_MS


@parametrize_jobs(
    {
        jobs.upsert_users: sql.MERGED_USERS,
        jobs.upsert_songs: sql.MERGED_SONGS,
        jobs.user_level_history: sql.LEVEL_HISTORY,
        jobs.consolidate_artists: sql.CONSOLIDATED_ARTISTS,
        jobs.dedupe_activity_log: sql.DEDUPLICATED_EVENTS,
        jobs.merge_facts_once: sql.DEDUPLICATED_FACTS,
        jobs.backfill_late_songs: sql.RECOVERED_PLAYS,
        jobs.restate_late_days: sql.RESTATED_DAYS,
        jobs.erase_cancelled_users: sql.ERASURE_RECEIPT,
        jobs.export_wide_plays: sql.WIDE_ROWS,
        jobs.expire_old_facts: sql.PLAYS_AFTER_EXPIRY,
        jobs.migrate_staging_schema: sql.MIGRATED_EVENTS,
        jobs.restage_quarantine: sql.LINES_AFTER_RESTAGING,
    }
)
def test_job_matches_reference_sql(spark, data_dir, job, statement):
    assert_matches_sql(job(spark, data_dir), statement, data_dir)


def test_merge_users_is_idempotent(spark, warehouse, messy_dir):
    data = Dataset(spark, messy_dir)
    users = warehouse["users"]
    users.append(data.prior("users"))
    merged_df = dimensions.merge_users(users, data.events())
    assert_matches_sql(merged_df, sql.MERGED_USERS, messy_dir)
    assert to_multiset(users.read()) == to_multiset(merged_df.drop("outcome"))

    rerun_df = dimensions.merge_users(users, data.events())
    assert to_multiset(rerun_df) == to_multiset(
        merged_df.withColumn("outcome", F.lit("unchanged"))
    )


def test_failed_merge_leaves_table_unchanged(spark, warehouse, messy_dir):
    data = Dataset(spark, messy_dir)
    songs = warehouse["songs"]
    songs.replace(dimensions.deduplicate_songs(data.prior("songs")))
    before = to_multiset(songs.read())
    with pytest.raises(PySparkException, match="DIVIDE_BY_ZERO"):
        dimensions.merge_songs(
            songs, data.catalog().withColumn("year", 1 / F.col("year"))
        )
    assert to_multiset(songs.read()) == before


@pytest.mark.parametrize("name", ["users", "songs"])
def test_merge_is_atomic_on_crash(spark, warehouse, messy_dir, crash, name):
    data = Dataset(spark, messy_dir)

    def merge(table):
        if name == "users":
            return dimensions.merge_users(table, data.events())
        return dimensions.merge_songs(table, data.catalog())

    warehouse[name].append(data.prior(name))
    is_committed = crash()
    with pytest.raises(InterruptedError):
        merge(warehouse[name])
    reopened = open_unregistered_copy(warehouse)
    visible_rows = [
        to_multiset(instance[name].read()) for instance in (warehouse, reopened)
    ]
    merged_rows = to_multiset(merge(reopened[name]).drop("outcome"))
    assert (
        visible_rows
        == [merged_rows if is_committed else to_multiset(data.prior(name))] * 2
    )
    assert (
        to_multiset(reopened[name].read())
        == to_multiset(spark.table(reopened[name].name).drop("load_id"))
        == merged_rows
    )


def test_restate_days_rewrites_only_affected_partitions(spark, warehouse, tmp_path):
    existing = [play(1, 1, 0, "A"), play(1, 1, 0, "A", ts=FIRST_MS + DAY_MS)]
    late = [play(1, 2, 0, "A"), play(2, 3, 0, "A"), play(None, 4, 0, "A")]
    summary = warehouse.table(late_data.DAILY_PLAYS)
    late_data.restate_days(summary, create_df(spark, EVENTS_SCHEMA, existing))
    first_day_file, second_day_file = sorted(tmp_path.rglob("*.parquet"))

    for _ in range(2):
        events, late_events = (
            create_df(spark, EVENTS_SCHEMA, rows) for rows in (existing + late, late)
        )
        late_data.restate_days(summary, events, late_events)
        assert to_multiset(summary.read().drop("play_date")) == to_multiset(
            [(4, 2), (1, 1)]
        )
    assert second_day_file.exists() and not first_day_file.exists()


def test_backfills_pending_plays_for_late_arriving_songs(spark, warehouse):
    def make_song(artist, days_late):
        track = {"title": "Only Song", "artist_name": artist, "duration": Decimal(9)}
        return {
            **track,
            "song_id": f"SO-{artist}",
            "file_date": FIRST_DAY + timedelta(days_late),
        }

    log = [
        play(1, 1, 0, artist, length=Decimal(9))
        for artist in ("OnTime", "Late", "Later")
    ]
    songs = [make_song("OnTime", 0), make_song("Late", 2), make_song("Later", 9)]
    stages = [(2, ["SO-Late"], ["Later"]), (3, ["SO-Late", "SO-Later"], [])]
    for n_songs, expected_facts, expected_pending in stages:
        catalog = create_df(spark, CATALOG_SCHEMA, songs[:n_songs])
        late_data.backfill_plays(
            warehouse, create_df(spark, EVENTS_SCHEMA, log), catalog
        )
        assert (
            sorted(row.song_id for row in warehouse["songplays"].read().collect())
            == expected_facts
        )
        pending_rows = warehouse.table(late_data.PENDING_PLAYS).read().collect()
        assert [row.artist for row in pending_rows] == expected_pending


def test_erasure_resumes_and_deletes_only_cancelled_users(
    spark, warehouse, messy_dir, monkeypatch
):
    data = Dataset(spark, messy_dir)
    prior_tables = {name: data.prior(name) for name in ("users", "songplays")}
    warehouse.import_tables({"staging_events": data.events(), **prior_tables})
    before = {
        name: warehouse[name].read().collect() for name in erasure.RECEIPT_COLUMNS
    }

    def erase():
        cancelled = erasure.get_cancelled_users(warehouse["staging_events"].read())
        return erasure.erase_users(warehouse, cancelled, "january").collect()

    original_delete = Table.delete
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="rows behind"
    ):
        patch.setattr(
            Table,
            "delete",
            lambda t, *args: t.spec.identity or original_delete(t, *args),
        )
        erase()
    receipt = erase()

    erased_ids = {row.user_id for row in receipt}
    for name, column in erasure.RECEIPT_COLUMNS.items():
        retained_rows = [row for row in before[name] if row.user_id not in erased_ids]
        assert to_multiset(warehouse[name].read()) == to_multiset(retained_rows)
        assert sum(row[column] for row in receipt) == len(before[name]) - len(
            retained_rows
        )


def test_erasure_after_reopen_detects_orphan_files_and_preserves_other_rows(
    spark, tmp_path
):
    def create_events_df(*user_ids):
        rows = [
            {"user_id": n, "length": 200.4321, "file_date": FIRST_DAY} for n in user_ids
        ]
        return create_df(spark, DATASET_SCHEMAS["activity_log"], rows)

    original = Warehouse(spark, str(tmp_path / "first"), decimal_scale=5).create()
    original["staging_events"].append(create_events_df(1, 2), "shared")
    original["staging_events"].append(create_events_df(1), "alone")
    reopened = open_unregistered_copy(original)
    users = create_df(spark, "user_id long", [(1,)])

    with pytest.raises(erasure.ErasedRowsRemainError) as exc_info:
        erasure.erase_users(reopened, users, "january")
    orphan_dir = f"{reopened.root.uri}/staging_events/load_id=alone"
    assert exc_info.value.folders == reopened.leftovers() == [orphan_dir]
    shutil.rmtree(orphan_dir.removeprefix("file:"))
    assert to_multiset(erasure.erase_users(reopened, users, "january")) == to_multiset(
        [(1, 2, 0, 0)]
    )

    reopened["staging_events"].append(create_events_df(3))
    retained_df = Dataset(spark, reopened.root.uri).read("activity_log")
    assert to_multiset(retained_df) == to_multiset(create_events_df(2, 3))


def test_merge_facts_shuffles_narrow_rows_and_keeps_min_strings(
    spark, warehouse, tiny_broadcasts, monkeypatch
):
    log, catalog = generate_skewed_plays()
    duplicates = [
        row | {"user_agent": agent}
        for row, agent in zip(log, ["Earlier", "Zeroth", None])
    ]
    events = create_df(spark, EVENTS_SCHEMA, log + duplicates)
    table = warehouse["songplays"]
    hot_keys_calls = record_calls(monkeypatch, joins, "hot_keys")
    unseen_rows_calls = record_calls(monkeypatch, repeats, "unseen_rows")
    repeats.merge_facts(table, events, create_df(spark, CATALOG_SCHEMA, catalog))
    assert [df.count() for df, _ in hot_keys_calls] == [0]
    assert [
        df.filter(F.length("user_agent") > 4).count() for df, *_ in unseen_rows_calls
    ] == [2]
    expected = {("Earlier",): 1, (log[0]["user_agent"],): len(log) - 1}
    assert to_multiset(table.read().select("user_agent")) == expected
