"""Tests for maintenance jobs that modify multiple loads or tables. All records are synthetic."""

import json
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from playmart import Load
from playmart.cli import main
from playmart.maintenance import jobs, retention
from playmart.maintenance.compaction import compact
from playmart.maintenance.restaging import restage_logs
from playmart.schemas import REJECTED_RECORDS
from playmart.sources.dataset import Dataset
from playmart.sources.formats import default_log_paths
from tests.helpers import to_multiset, open_unregistered_copy
from tests.messy_data import FIRST_DAY, FIRST_MS


@pytest.fixture
def facts(spark, messy_dir):
    return Dataset(spark, messy_dir).prior("songplays")


@pytest.fixture
def delivery(tmp_path):
    """Write one song, a matching play and a truncated log line; return the log and song directories."""
    song = {
        "song_id": "SO1",
        "artist_id": "AR1",
        "title": "A",
        "artist_name": "B",
        "duration": 9,
    }
    event = {
        "page": "NextSong",
        "song": "A",
        "artist": "B",
        "length": 9,
        "ts": FIRST_MS,
    }
    event |= {"userId": 1, "sessionId": 1}
    texts = {"logs": json.dumps(event) + "\n{", "songs": json.dumps(song)}
    for name, text in texts.items():
        (tmp_path / name).mkdir()
        (tmp_path / name / "a.json").write_text(text)
    return [str(tmp_path / name) for name in texts]


def assert_sorted_files(rows):
    times_by_file = {}
    for row in sorted(rows, key=lambda row: row.row_in_file):
        times_by_file.setdefault(row.file_name, []).append(str(row.start_time or ""))
    start_times = [
        ts for file_times in sorted(times_by_file.values()) for ts in file_times
    ]
    assert start_times == sorted(start_times)
    return len(times_by_file)


def test_compaction_job_writes_all_facts_to_one_sorted_file(spark, data_dir):
    rows = jobs.compact_facts(spark, data_dir).collect()
    assert to_multiset(row[:9] for row in rows) == to_multiset(
        Dataset(spark, data_dir).prior("songplays")
    )
    assert assert_sorted_files(rows) == 1
    assert rows[0].files_before >= len({row.songplay_id % 24 for row in rows})


def test_compaction_limits_rows_sorted_per_task(warehouse, facts):
    table = warehouse["songplays"]
    rows_per_file = facts.count() // 3 + 1
    table.append(facts)
    compact(table, file_rows=rows_per_file)
    compacted_df = table.read_placed()
    assert assert_sorted_files(compacted_df.collect()) == 3 and to_multiset(
        table.read()
    ) == to_multiset(facts)
    assert (
        max(to_multiset(compacted_df.select("file_name")).values())
        < 1.3 * rows_per_file
    )


def test_interrupted_compaction_preserves_facts(warehouse, facts, crash):
    for bucket, load_id in enumerate(
        ["one", "fact-stream-0000000000", "fact-stream-0000000001"]
    ):
        batch_df = facts.filter(F.pmod(F.hash("songplay_id"), F.lit(3)) == bucket)
        warehouse["songplays"].append(batch_df, load_id)
    crash()
    with pytest.raises(InterruptedError):
        compact(warehouse["songplays"])
    reopened = open_unregistered_copy(warehouse)
    table = reopened["songplays"]
    assert to_multiset(table.read()) == to_multiset(facts)

    compact(table, file_bytes=2000)
    [merged_load_id] = table.loads() - {"fact-stream-0000000001"}
    compacted_df = table.read_placed().join(
        table.read(merged_load_id), "songplay_id", "left_semi"
    )
    assert assert_sorted_files(compacted_df.collect()) > 1 and to_multiset(
        table.read()
    ) == to_multiset(facts)
    table.append(facts.drop("songplay_id"))
    assert table.read().select("songplay_id").distinct().count() == 2 * facts.count()
    for operation in (Load(reopened, "one").undo, lambda: table.append(facts, "one")):
        with pytest.raises(ValueError, match="merged"):
            operation()


def test_interrupted_expiry_counts_each_fact_exactly_once(
    spark, warehouse, messy_dir, facts, crash
):
    time_df = Dataset(spark, messy_dir).prior("time")
    warehouse.import_tables({"songplays": facts, "time": time_df})
    today = FIRST_DAY + timedelta(20)
    crash()
    with pytest.raises(InterruptedError):
        retention.expire_facts(warehouse, today, 15)
    reopened = open_unregistered_copy(warehouse)
    main(
        [
            "expire",
            "--warehouse",
            reopened.root.uri,
            f"--today={today}",
            "--keep-days=10",
        ],
        spark,
    )

    is_retained = F.coalesce(F.datediff(F.lit(today), "start_time") < 10, F.lit(True))
    assert to_multiset(reopened["songplays"].read()) == to_multiset(
        facts.filter(is_retained)
    )
    assert to_multiset(reopened["time"].read()) == to_multiset(
        time_df.filter(is_retained)
    )
    archived_count = (
        reopened.table(retention.ARCHIVED_PLAYS).read().agg(F.sum("plays")).first()[0]
    )
    assert archived_count == facts.filter(~is_retained).count()


def test_interrupted_restaging_moves_each_line_exactly_once(warehouse, delivery, crash):
    bad_json_paths = [path.replace("length", "song") for path in default_log_paths()]
    Load(warehouse).stage_logs(delivery[0], bad_json_paths)
    Load(warehouse).stage_songs(delivery[0])
    crash()
    with pytest.raises(InterruptedError):
        restage_logs(warehouse)
    reopened = open_unregistered_copy(warehouse)
    restage_logs(reopened)
    assert to_multiset(
        reopened["staging_events"].read().select("song", "length")
    ) == to_multiset([("A", 9)])
    rejected_df = reopened.table(REJECTED_RECORDS).read().select("table_name", "body")
    assert to_multiset(rejected_df) == to_multiset(
        [("staging_events", "{"), ("staging_songs", "{")]
    )
