"""Tests for data quality audits."""

import json

import pyarrow.parquet as pq

from playmart.quality import comparison, jobs, sql
from playmart.schemas import STAR_TABLES
from tests.helpers import assert_matches_sql, to_multiset, create_df, parametrize_jobs
from tests.listening_data import play
from tests.messy_data import write_dataset


@parametrize_jobs(
    {
        jobs.load_error_report: sql.BAD_RECORDS,
        jobs.json_key_drift: sql.JSON_KEY_PROFILE,
        jobs.profile_staging: sql.COLUMN_PROFILES,
        jobs.delivery_delay_report: sql.DELIVERY_DELAYS,
        jobs.lost_event_ranges: sql.MISSING_ITEM_RANGES,
        jobs.dimension_key_audit: sql.DUPLICATE_KEY_PROFILE,
        jobs.referential_audit: sql.ORPHAN_KEYS,
        jobs.daily_match_reconciliation: sql.DAILY_RECONCILIATION,
        jobs.unmatched_play_reasons: sql.UNMATCHED_TRACKS,
        jobs.recover_unmatched_plays: sql.FUZZY_MATCHES,
    }
)
def test_job_matches_reference_sql(spark, data_dir, job, statement):
    assert_matches_sql(job(spark, data_dir), statement, data_dir)


def test_detects_gaps_at_word_and_block_boundaries(spark, tmp_path):
    sessions = [
        range(200),
        [*range(63), *range(64, 127), *range(129, 140)],
        [63, 64, 65_535, 65_536, 65_538, 2**31 - 2, 2**31 - 1],
    ]
    log = [
        play(1, session_id, item, "A")
        for session_id, items in enumerate(sessions)
        for item in items
    ]
    gaps = jobs.lost_event_ranges(spark, write_dataset(tmp_path, activity_log=log))
    assert sorted(map(tuple, gaps.drop("n_missing").collect())) == [
        (1, 63, 63),
        (1, 127, 128),
        (2, 0, 62),
        (2, 65, 65_534),
        (2, 65_537, 65_537),
        (2, 65_539, 2**31 - 3),
    ]


def test_fuzzy_match_handles_typo_at_end_of_long_title(spark, tmp_path):
    prefix = "la " * 600
    songs = [
        {
            "song_id": song_id,
            "artist_name": "Bé",
            "title": prefix + suffix,
            "duration": duration,
        }
        for song_id, suffix, duration in [("SO1", "end", 104.0), ("SO2", "and", 97.0)]
    ]
    log = [
        play(1, 1, 0, "BE\u0301 ", song=prefix + suffix, length=100.0)
        for suffix in ("End", "xyd")
    ]
    data_dir = write_dataset(tmp_path, activity_log=log, song_catalog=songs)
    (recovered,) = jobs.recover_unmatched_plays(spark, data_dir).collect()
    assert recovered[1:] == (prefix + "End", 100, "SO2", 1, 3, 1)


def test_reused_comparison_materializes_rows_without_json(spark):
    def create_star_tables(*facts):
        rows = {"songplays": facts}
        return {
            t.name: create_df(spark, t.schema, rows.get(t.name, []))
            for t in STAR_TABLES
        }

    base_row = {"level": "paid", "location": "Nowhere, XX", "user_agent": "Made-up/1.0"}
    changed_row = base_row | {"user_agent": ""}
    unchanged_row = base_row | {"user_agent": None}
    old = create_star_tables(*[base_row] * 2000, unchanged_row)
    new = create_star_tables(*[base_row] * 1999, changed_row, unchanged_row)
    counts = comparison.count_old_and_new_rows(old, new, reused=True)
    diff_rows = comparison.differing_rows(counts).orderBy("old_rows").collect()
    assert [
        (json.loads(row.row_json), row.old_rows, row.new_rows) for row in diff_rows
    ] == [
        (changed_row, 0, 1),
        (base_row, 2000, 1999),
    ]
    assert to_multiset(comparison.find_differing_keys(counts)) == to_multiset(
        [("songplays", None, 2001, 2001, 2000)]
    )
    stored_cols = {
        name for uri in counts.inputFiles() for name in pq.read_schema(uri).names
    }
    assert "user_agent" in stored_cols and "row_json" not in stored_cols
