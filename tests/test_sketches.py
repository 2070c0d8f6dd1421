"""Test sketch estimates against exact results, on inputs large enough to force approximation."""

import numpy as np
import pandas as pd
import pytest

from playmart.functions.times import DAY_MS
from playmart.reports import jobs, sketches
from tests.helpers import run_sql
from tests.listening_data import play
from tests.messy_data import FIRST_DAY, FIRST_MS, write_dataset


@pytest.fixture(scope="module")
def log():
    rng = np.random.default_rng(7)
    num_rows = 200_000
    pdf = pd.DataFrame(
        {
            "page": "NextSong",
            "user_id": rng.integers(0, 60_000, num_rows),
            "session_id": 1,
            "ts": FIRST_MS + rng.integers(0, 35 * DAY_MS, num_rows),
            "artist": np.char.add("7:A", rng.zipf(1.1, num_rows).astype(str)),
            "song": "x:y",
            "location": rng.choice(
                np.array(["Oslo", "Rome", None]), num_rows, p=[0.8, 0.1, 0.1]
            ),
        }
    )
    return pdf.assign(day=pd.to_datetime(pdf.ts, unit="ms").dt.date)


@pytest.fixture
def events(spark, log, tmp_path):
    log.to_parquet(tmp_path / "log.parquet")
    return spark.read.parquet(str(tmp_path / "log.parquet")).repartition(3)


def test_artist_listeners(events, log):
    months = log.day.map(lambda day: day.replace(day=1))
    exact = log.groupby([months, "artist"]).user_id.agg(["size", "nunique"])
    estimates = sketches.monthly_artist_listeners(events).toArrow().to_pandas()
    estimates = estimates.set_index(["month_start", "artist"]).loc[exact.index]
    assert (estimates.plays == exact["size"]).all()
    assert (
        (estimates.listeners - exact["nunique"]).abs() <= 0.05 * exact["nunique"]
    ).all()


def test_rolling_listeners(events, log):
    rows = sketches.rolling_listener_estimates(
        sketches.daily_listener_sketches(events)
    ).collect()
    users = log.fillna("").groupby(["location", "day"]).user_id.agg(list)
    assert len(rows) == len(users)
    for location, day, plays, estimate in rows:
        users_by_day = users[location or ""]
        recent_users = set().union(
            *(ids for d, ids in users_by_day.items() if 0 <= (day - d).days < 28)
        )
        assert (plays, estimate) == (
            len(users_by_day[day]),
            pytest.approx(len(recent_users), rel=0.05),
        )


def test_session_quantiles(events, log):
    sessions = log.groupby("user_id").ts.agg(["min", "max"])
    weeks = (
        pd.to_datetime(sessions["min"], unit="ms")
        .dt.to_period("W")
        .dt.start_time.dt.date
    )
    rows = sketches.weekly_session_quantiles(events).collect()
    assert len(rows) == weeks.nunique()
    for week, n_sessions, *values in rows:
        durations = (sessions["max"] - sessions["min"])[weeks == week]
        assert n_sessions == len(durations)
        for quantile, value in zip((0.5, 0.9, 0.99), values):
            assert (durations < value).mean() <= quantile + 0.005
            assert (durations <= value).mean() >= quantile - 0.005


def test_heavy_hitter_tracks(events, log):
    exact, total = log.artist.value_counts(), len(log)
    rows = sketches.heavy_hitter_tracks(events).collect()
    assert set(exact.index[exact >= total / 1000]) <= {row.artist for row in rows}
    for artist, song, plays, total_plays in rows:
        assert (song, total_plays) == ("x:y", total)
        assert abs(plays - exact[artist]) <= total / 2000 <= exact[artist]
    assert sketches.heavy_hitter_tracks(events.where("ts < 0")).collect() == []


@pytest.mark.parametrize(
    ("job", "needed"),
    [
        (jobs.approx_artist_listeners, ["artist", "user_id", "ts"]),
        (jobs.approx_rolling_listeners, ["user_id", "ts"]),
        (jobs.approx_heavy_tracks, ["artist", "song"]),
    ],
)
def test_jobs_count_all_plays_with_required_fields(spark, messy_dir, job, needed):
    not_null_filter = " AND ".join(f"{name} IS NOT NULL" for name in needed)
    plays = run_sql(
        f"FROM activity_log WHERE page = 'NextSong' AND {not_null_filter}", messy_dir
    )
    assert sum(row.plays for row in job(spark, messy_dir).collect()) == plays.num_rows


def test_quantiles_ignore_duplicates_and_incomplete_rows(spark, tmp_path):
    session_bounds = [
        (1, 1, 0),
        (1, 1, 10),
        (1, 1, 10),
        (2, 1, 5),
        (1, 2, 0),
        (1, 2, 8 * DAY_MS),
    ]
    log = [
        play(user, session, 0, "A", ts=FIRST_MS + ms)
        for user, session, ms in session_bounds
    ]
    log += [play(None, 3, 0, "A"), play(1, None, 0, "A"), play(1, 4, 0, "A", ts=None)]
    data_dir = write_dataset(tmp_path, activity_log=log)
    (week,) = jobs.approx_session_quantiles(spark, data_dir).collect()
    assert tuple(week) == (FIRST_DAY, 3, 10, 8 * DAY_MS, 8 * DAY_MS)
