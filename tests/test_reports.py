"""Tests for listening reports."""

from datetime import timedelta

import pytest

from playmart.functions.times import DAY_MS, SECOND_MS
from playmart.reports import jobs, sql
from tests.helpers import assert_matches_sql, to_multiset, parametrize_jobs
from tests.listening_data import play
from tests.messy_data import FIRST_DAY, FIRST_MS, ms_to_datetime, write_dataset


@parametrize_jobs(
    {
        jobs.top_songs: sql.SONG_CHART,
        jobs.weekly_artist_chart: sql.WEEKLY_TOP_ARTISTS,
        jobs.top_tracks_by_location: sql.TOP_TRACKS_BY_LOCATION,
        jobs.catalog_long_tail: sql.LONG_TAIL,
        jobs.artist_listening_share: sql.PAID_LISTENING_SHARES,
        jobs.plays_by_weekday_hour: sql.PLAYS_BY_WEEKDAY_HOUR,
        jobs.listening_cube: sql.LEVEL_GENDER_DECADE_CUBE,
        jobs.artist_origin_grid: sql.ARTIST_LOCATION_GRID,
        jobs.listener_profiles: sql.USER_PROFILES,
        jobs.active_listeners: sql.ROLLING_LISTENERS,
        jobs.cohort_retention: sql.WEEKLY_RETENTION,
        jobs.listening_streaks: sql.LISTENING_STREAKS,
        jobs.platform_usage: sql.PLATFORM_USAGE,
        jobs.session_summary: sql.SESSION_SUMMARIES,
        jobs.track_skip_rates: sql.SKIP_RATES,
        jobs.peak_concurrent_plays: sql.DAILY_PEAK_CONCURRENCY,
        jobs.shared_account_sessions: sql.OVERLAPPING_SESSIONS,
        jobs.upgrade_funnel: sql.FUNNEL,
        jobs.tracks_before_upgrade: sql.LISTENING_BEFORE_UPGRADES,
    }
)
def test_job_matches_reference_sql(spark, data_dir, job, statement):
    assert_matches_sql(job(spark, data_dir), statement, data_dir)


def ms(day, second=0):
    return FIRST_MS + day * DAY_MS + second * SECOND_MS


def at(day, second=0):
    return ms_to_datetime(ms(day, second))


def date_from_offset(day):
    return FIRST_DAY + timedelta(day)


# User 1 skips a track, upgrades, and returns on days 1 and 3. User 2 has a single play.
SMALL_LOG = [
    play(1, 10, 0, "A", ts=ms(0), length=100.0, level="free"),
    play(1, 10, 1, "B", ts=ms(0, 29), length=71.0, level="free"),
    play(1, 10, 2, None, ts=ms(0, 59), page="Upgrade"),
    play(1, 10, 3, None, ts=ms(0, 60), page="Submit Upgrade"),
    play(1, 11, 0, "A", ts=ms(1), length=100.0, level="paid"),
    play(1, 12, 0, "A", ts=ms(3), length=100.0, level="paid"),
    play(2, 20, 0, "A", ts=ms(0, 100), length=100.0, level="free"),
]

EXPECTED_RESULTS = {
    jobs.active_listeners: [
        (date_from_offset(0), 2, 2, 2),
        (date_from_offset(1), 1, 2, 2),
        (date_from_offset(2), 0, 2, 2),
        (date_from_offset(3), 1, 2, 2),
    ],
    jobs.listening_streaks: [
        (1, 2, 2, date_from_offset(0), 1),
        (2, 1, 1, date_from_offset(0), 0),
    ],
    jobs.cohort_retention: [(date_from_offset(0), 0, 2, 2, 1.0)],
    jobs.track_skip_rates: [
        ("A", "Only Song", 4, 1, 1, 1.0),
        ("B", "Only Song", 1, 1, 0, 0.0),
    ],
    jobs.peak_concurrent_plays: [
        (date_from_offset(0), 2, at(0, 29)),
        (date_from_offset(1), 1, at(1)),
        (date_from_offset(3), 1, at(3)),
    ],
    jobs.upgrade_funnel: [
        (1, at(0), at(0, 59), at(0, 60), at(1), 4),
        (2, at(0, 100), None, None, None, 1),
    ],
    jobs.session_summary: [
        (1, 10, at(0), at(0, 60), 4, 2, "NextSong", "Submit Upgrade"),
        (1, 11, at(1), at(1), 1, 1, "NextSong", "NextSong"),
        (1, 12, at(3), at(3), 1, 1, "NextSong", "NextSong"),
        (2, 20, at(0, 100), at(0, 100), 1, 1, "NextSong", "NextSong"),
    ],
}


@pytest.mark.parametrize("job", EXPECTED_RESULTS, ids=lambda job: job.__name__)
def test_job_matches_hand_computed_results(spark, tmp_path, job):
    result = job(spark, write_dataset(tmp_path, activity_log=SMALL_LOG))
    assert to_multiset(result) == to_multiset(EXPECTED_RESULTS[job])
