"""Tests for streaming jobs."""

from contextlib import suppress

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from playmart.cli import main
from playmart.plans.sql import FACTS
from playmart.schemas import REJECTED_RECORDS
from playmart.sources.dataset import EVENTS_SCHEMA
from playmart.streaming import jobs, loading, replay, sink, spells, sql, summaries
from playmart.streaming.sink import batch_writer, catch_up
from tests.helpers import (
    assert_facts_match_sql,
    assert_matches_sql,
    to_multiset,
    record_calls,
    create_df,
    parametrize_jobs,
)
from tests.listening_data import play
from tests.messy_data import FIRST_DAY, FIRST_MS

STATEMENTS = {
    jobs.stream_stage_logs: sql.LINES_PER_FILE,
    jobs.stream_fact_songplays: FACTS,
    jobs.stream_new_songs: sql.FIRST_DAY_SONGS,
    jobs.stream_plays_meet_songs: sql.PLAYS_MATCHED_WITHIN_WEEK,
    jobs.stream_current_users: sql.USER_TOTALS,
    jobs.stream_hourly_plays: sql.HOURLY_COUNTS,
    jobs.stream_trending_tracks: sql.SLIDING_CHARTS,
    jobs.stream_listening_spells: sql.LISTENING_SESSIONS,
}


def check(result, statement, data_dir):
    assert_matches = (
        assert_facts_match_sql if statement is FACTS else assert_matches_sql
    )
    assert_matches(result, statement, data_dir)


@parametrize_jobs(STATEMENTS)
def test_job_matches_reference_sql(spark, data_root, job, statement):
    data_dir = str(data_root / "sf0.01")
    check(job(spark, data_dir), statement, data_dir)


@parametrize_jobs(STATEMENTS)
def test_job_tolerates_crashes_and_out_of_order_data(
    spark, messy_dir, monkeypatch, job, statement
):
    """Fail each stream once, after its second micro-batch is written but before it is committed.

    The third micro-batch compacts the previous two.
    """
    monkeypatch.setattr(sink, "MERGE_SPANS", (2,))
    crashed_load_ids = []

    def build_crashing_writer(stream, target, name, write_batch):
        def write_then_crash(batch, load_id):
            write_batch(batch, load_id)
            if load_id.endswith("1") and not crashed_load_ids:
                crashed_load_ids.append(load_id)
                raise InterruptedError("made-up crash")

        return batch_writer(stream, target, name, write_then_crash)

    def catch_up_ignoring_failure(writer):
        with suppress(StreamingQueryException):
            catch_up(writer)

    def assign_batch_by_hash(df):
        return F.pmod(F.xxhash64(*df.columns), F.lit(replay.NUM_DELIVERIES))

    def assign_batch_by_partial_day(df):
        day = (
            F.datediff("file_date", F.lit(FIRST_DAY))
            + (assign_batch_by_hash(df) % 2) / 2
        )
        return F.when(day <= 0, 0).when(day <= 11, 1).otherwise(2)

    for module in (loading, spells, summaries):
        monkeypatch.setattr(module, "batch_writer", build_crashing_writer)
    monkeypatch.setattr(replay, "catch_up", catch_up_ignoring_failure)
    requires_date_order = job is jobs.stream_new_songs
    monkeypatch.setattr(
        jobs,
        "by_file_date",
        assign_batch_by_partial_day if requires_date_order else assign_batch_by_hash,
    )

    check(job(spark, messy_dir), statement, messy_dir)
    assert crashed_load_ids


@pytest.mark.parametrize(
    ("keep", "read", "spec"),
    [
        (
            summaries.keep_current_users,
            summaries.current_users,
            summaries.USER_VERSIONS,
        ),
        (
            spells.keep_listening_spells,
            spells.listening_spells,
            spells.PARTIAL_SESSIONS,
        ),
    ],
)
def test_small_batch_appends_only_its_own_rows(
    spark, warehouse, tmp_path, monkeypatch, keep, read, spec
):
    monkeypatch.setattr(sink, "MERGE_SPANS", (2, 4))
    table = warehouse.table(spec)
    landing_dir = str(tmp_path / "landing")

    def ingest_batch(users, ts):
        plays = create_df(
            spark, EVENTS_SCHEMA, [play(user, 1, 0, "A", ts=ts) for user in users]
        )
        plays.write.mode("append").parquet(landing_dir)
        catch_up(
            keep(spark.readStream.schema(EVENTS_SCHEMA).parquet(landing_dir), warehouse)
        )
        return set((tmp_path / "warehouse").rglob("*.parquet"))

    assert ingest_batch(range(500), FIRST_MS) < ingest_batch([7], FIRST_MS - 1)
    assert table.read().count() == 501
    for lateness_ms in (2, 3, 4):
        ingest_batch([7], FIRST_MS - lateness_ms)
    assert (len(table.loads()), table.read().count()) == (2, 501)
    expected = [(user, 5 if user == 7 else 1) for user in range(500)]
    assert to_multiset(read(warehouse).select("user_id", "plays")) == to_multiset(
        expected
    )


def test_large_batch_is_ranked_in_bounded_partitions(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(summaries, "COUNTS_PER_TASK", 400)
    ranking_calls = record_calls(monkeypatch, summaries, "top_per_group")
    landing_dir = str(tmp_path / "landing")
    log = [play(1, 1, 0, f"A{number:04d}") for number in [*range(2000), 1999]]
    create_df(spark, EVENTS_SCHEMA, log).write.parquet(landing_dir)
    stream = spark.readStream.schema(EVENTS_SCHEMA).parquet(landing_dir)
    catch_up(summaries.build_trending_tracks_writer(stream, warehouse, size=2))

    [(counts, *_)] = ranking_calls
    assert max(to_multiset(counts.select(F.spark_partition_id())).values()) < 600
    charts = warehouse.table(summaries.TRENDING_TRACKS).read()
    expected = {(1, "A1999", 2): 4, (2, "A0000", 1): 4}
    assert to_multiset(charts.select("chart_rank", "artist", "plays")) == expected


def test_watch_command_stages_each_file_once(spark, warehouse, tmp_path):
    log_dir = str(tmp_path / "logs")
    command = [
        "watch",
        "--once",
        "--warehouse",
        warehouse.root.uri,
        "--log-data",
        log_dir,
    ]
    for month in ("01", "02"):
        # Synthetic JSON lines, including a deliberately truncated record.
        (tmp_path / "logs" / month).mkdir(parents=True)
        (tmp_path / "logs" / month / "a.json").write_text(
            '{"userId": "1"}\n{"userId": "1"}\n{"us'
        )
        main(command, spark)
    main(command, spark)
    files = [
        row.file_path for row in warehouse["staging_events"].read_stored().collect()
    ]
    assert sorted(name[-9:] for name in files) == ["01/a.json"] * 2 + ["02/a.json"] * 2
    assert warehouse.table(REJECTED_RECORDS).read().count() == 2
