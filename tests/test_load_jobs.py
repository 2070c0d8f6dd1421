"""Tests for the built-in load jobs against their reference SQL."""

from itertools import groupby, pairwise

from playmart import Load
from playmart.functions import jobs as function_jobs
from playmart.functions import sql as function_sql
from playmart.operators import jobs as operator_jobs
from playmart.operators import sql as operator_sql
from playmart.plans import jobs, sql
from playmart.plans.file_loads import load_clean_files
from playmart.schemas import SONGS, STAR_TABLES
from playmart.sources import jobs as source_jobs
from playmart.sources import sql as source_sql
from playmart.sources.dataset import Dataset
from tests.helpers import (
    assert_facts_match_sql,
    assert_matches_sql,
    to_multiset,
    parametrize_jobs,
)


@parametrize_jobs(
    {
        source_jobs.load_json_paths: source_sql.VALID_LOG_RECORDS,
        source_jobs.load_json_auto: source_sql.VALID_SONG_RECORDS,
        source_jobs.coerce_types: source_sql.TYPED_LOG_RECORDS,
        function_jobs.format_digits: function_sql.MASKED_DIGITS,
        function_jobs.event_time: function_sql.EVENT_TIMES,
        function_jobs.extract_parts: function_sql.FACT_CALENDAR_PARTS,
        function_jobs.digit_timestamps: function_sql.BOTH_DECODINGS,
        operator_jobs.project_rename: operator_sql.CATALOG_ARTISTS,
        operator_jobs.filter_plays: operator_sql.PLAY_EVENTS,
        operator_jobs.match_plays: operator_sql.MATCHED_PLAYS,
        operator_jobs.distinct_rows: operator_sql.SONG_VERSIONS,
        operator_jobs.distinct_keys: operator_sql.KNOWN_USER_IDS,
        operator_jobs.count_rows: operator_sql.LOG_ROW_COUNT,
        jobs.reset_warehouse: sql.RESET_REPORT,
        jobs.create_tables: sql.COUNTS_AFTER_CREATE,
        jobs.drop_tables: sql.DROP_REPORT,
        jobs.insert_append: sql.STAGED_EVENTS,
        jobs.stage_log_json: source_sql.VALID_LOG_RECORDS,
        jobs.stage_song_json: source_sql.VALID_SONG_RECORDS,
        jobs.stage_sources: sql.STAGING_REPORT,
        jobs.strict_file_loads: sql.FILE_VALIDATION_REPORT,
        jobs.load_star_schema: sql.FIRST_LOAD_REPORT,
        jobs.load_star_incremental: sql.INCREMENTAL_LOAD_REPORT,
        jobs.audit_row_counts: sql.ARCHIVED_ROW_COUNTS,
        jobs.rebuild_warehouse: sql.COUNTS_FROM_JSON,
        jobs.resume_stopped_load: sql.COUNTS_AFTER_RESTART,
        jobs.rerun_without_reset: sql.COUNTS_OF_TWO_LOADS,
        jobs.load_monthly_batches: sql.MONTHLY_LOAD_COUNTS,
        jobs.undo_load: sql.ROLLBACK_COUNTS,
        jobs.publish_audited_loads: sql.MONTHLY_AUDIT_RESULTS,
        jobs.diff_warehouses: sql.RELOAD_CHANGED_KEYS,
        jobs.dim_users: sql.NEW_USERS,
        jobs.dim_songs: sql.NEW_SONGS,
        jobs.dim_artists: sql.NEW_ARTISTS,
        jobs.dim_time: sql.EVENT_TIME_ROWS,
        jobs.merge_time_dimension: sql.NEW_TIME_ROWS,
        jobs.surrogate_key: sql.NUMBERED_FACTS,
        jobs.not_null_check: sql.STRICT_WRITE_REPORT,
    }
)
def test_job_matches_reference_sql(spark, data_dir, job, statement):
    assert_matches_sql(job(spark, data_dir), statement, data_dir)


@parametrize_jobs(
    {jobs.fact_songplays: sql.FACTS, jobs.etl_json_to_star: sql.FACTS_FROM_JSON}
)
def test_facts_match_reference_sql(spark, data_dir, job, statement):
    assert_facts_match_sql(job(spark, data_dir), statement, data_dir)


def group_rows_by_file(layout_df):
    rows = sorted(layout_df.collect(), key=lambda row: (row.file_name, row.row_in_file))
    return [list(group) for _, group in groupby(rows, lambda row: row.file_name)]


def test_sorted_write_produces_files_with_disjoint_time_ranges(
    spark, data_dir, many_partitions
):
    layout_df = jobs.sorted_write(spark, data_dir)
    expected_df = (
        Dataset(spark, data_dir).prior("songplays").select("songplay_id", "start_time")
    )
    assert to_multiset(layout_df.select(*expected_df.columns)) == to_multiset(
        expected_df
    )

    files = sorted(
        [str(row.start_time or "") for row in rows]
        for rows in group_rows_by_file(layout_df)
    )
    assert len(files) > 1
    assert all(times == sorted(times) for times in files)
    assert all(earlier[-1] <= later[0] for earlier, later in pairwise(files))


def test_bucketed_write_assigns_each_artist_to_one_bucket(spark, data_dir):
    layout_df = jobs.bucketed_write(spark, data_dir)
    assert to_multiset(layout_df.select(*SONGS.schema.names)) == to_multiset(
        Dataset(spark, data_dir).prior("songs")
    )

    for rows in group_rows_by_file(layout_df):
        assert len({row.bucket_no for row in rows}) == 1
        assert [row.song_id for row in rows] == sorted(row.song_id for row in rows)
    artist_buckets = {(row.artist_id, row.bucket_no) for row in layout_df.collect()}
    assert len(artist_buckets) == len(dict(artist_buckets))
    assert len(set(dict(artist_buckets).values())) > 1


def test_load_writes_star_tables_in_sort_key_order(
    spark, warehouse, messy_dir, many_partitions
):
    data = Dataset(spark, messy_dir)
    load = Load(warehouse)
    load.stage_rows("staging_events", data.events())
    load.stage_rows("staging_songs", data.catalog())
    load.load_star()
    for spec in STAR_TABLES:
        files = group_rows_by_file(warehouse[spec.name].read_placed())
        assert len(files) > 1
        for rows in files:
            keys = [
                row[spec.sort_key] for row in rows if row[spec.sort_key] is not None
            ]
            assert keys == sorted(keys), spec.name


def test_loads_rows_only_from_clean_files(spark, warehouse, messy_dir):
    staging = warehouse["staging_events"]
    files = load_clean_files(
        Dataset(spark, messy_dir).read("log_lines"), staging
    ).collect()
    assert 0 < sum(file.rows_loaded for file in files) == staging.read().count()
    assert any(file.bad_records for file in files)
