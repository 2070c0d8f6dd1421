"""Tests for model accuracy on held-out data and for data leakage."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from playmart.functions.times import DAY_MS, HOUR_MS
from playmart.graphs import communities
from playmart.models import (
    embeddings,
    forecast,
    jobs,
    propensity,
    recommendations,
    release_years,
)
from playmart.models.evaluation import NotConvergedError
from playmart.models.segments import segment_by_time_of_day
from playmart.sources.dataset import CATALOG_SCHEMA, EVENTS_SCHEMA, Dataset
from tests.helpers import to_multiset, create_df
from tests.listening_data import get_artist_genre, generate_genre_plays, play
from tests.messy_data import (
    FIRST_MS,
    generate_messy_tables,
    ms_to_datetime,
    write_dataset,
)


@pytest.fixture
def large(spark, data_root):
    return Dataset(spark, str(data_root / "sf0.1"))


def test_recommendations_exclude_played_artists_and_beat_popularity_baseline(spark):
    cutoff = FIRST_MS + 28 * DAY_MS
    log = generate_genre_plays()
    valid_plays = [
        row for row in log if None not in (row["user_id"], row["artist"], row["ts"])
    ]
    known_artists = sorted({row["artist"] for row in valid_plays if row["ts"] < cutoff})
    # This user has played all but three artists.
    heavy_user_plays = [play(999, 0, 0, artist) for artist in known_artists[3:]]
    train = defaultdict(set)
    holdout = defaultdict(set)
    for row in valid_plays + heavy_user_plays:
        (train if row["ts"] < cutoff else holdout)[row["user_id"]].add(row["artist"])

    result = recommendations.recommend(
        create_df(spark, EVENTS_SCHEMA, log + heavy_user_plays)
    )
    recs_by_user = defaultdict(list)
    for row in result.rows.orderBy("rec_rank").collect():
        recs_by_user[row.user_id].append(row)
    assert recs_by_user.keys() == train.keys()
    for user, rows in recs_by_user.items():
        unplayed = set(known_artists) - train[user]
        assert [row.rec_rank for row in rows] == list(
            range(1, min(10, len(unplayed)) + 1)
        )
        assert len({row.artist for row in rows} & unplayed) == len(rows)
        assert [row.score for row in rows] == sorted(
            (row.score for row in rows), reverse=True
        )

    listener_counts = Counter(
        artist for artists in train.values() for artist in artists
    )
    popular = sorted(known_artists, key=lambda artist: -listener_counts[artist])
    eval_users = [
        user for user in train if holdout[user] & set(known_artists) - train[user]
    ]
    hits = [
        any(row.artist in holdout[user] for row in recs_by_user[user])
        for user in eval_users
    ]
    baseline_recs = {
        user: [artist for artist in popular if artist not in train[user]]
        for user in eval_users
    }
    baseline_hits = [
        bool(holdout[user] & set(baseline_recs[user][:10])) for user in eval_users
    ]
    assert (result.value, result.baseline) == pytest.approx(
        (np.mean(hits), np.mean(baseline_hits))
    )
    assert result.value > result.baseline + 0.1


@pytest.mark.parametrize(
    ("model", "outcome", "least"),
    [(propensity.churn, "churned", 0.7), (propensity.upgrade, "upgraded", 0.65)],
)
def test_propensity_models_meet_min_auc_without_leakage(large, model, outcome, least):
    events = large.events()
    result = model(events)
    rows = result.rows.toPandas().set_index("user_id").sort_index()
    positives, negatives = (
        rows.probability[rows[outcome] == value].to_numpy() for value in (True, False)
    )
    assert rows.probability.between(0, 1).all()
    assert result.value == pytest.approx(
        (positives[:, None] > negatives).mean(), abs=1e-3
    )
    assert result.value >= least

    max_ts = events.agg(F.max("ts")).first()[0]
    is_holdout = F.col("ts") >= (max_ts // DAY_MS - 13) * DAY_MS
    masked_events = events.withColumn(
        "user_id", F.when(is_holdout, -1).otherwise(F.col("user_id"))
    )
    masked_rows = model(masked_events).rows.toPandas().set_index("user_id").sort_index()
    assert (masked_rows[outcome] == (outcome == "churned")).all()
    assert masked_rows.probability.to_dict() == pytest.approx(
        rows.probability.to_dict(), abs=1e-6
    )


def get_timestamped_events():
    rows = (
        defaultdict(lambda: None, row)
        for row in generate_messy_tables()["activity_log"]
    )
    return [row for row in rows if row["ts"] is not None]


def split_at_cutoff(rows):
    """Return rows before the final 14-day holdout, grouped by user, and the holdout rows."""
    rows = [row for row in rows if row["user_id"] is not None]
    cutoff = (max(row["ts"] for row in rows) // DAY_MS - 13) * DAY_MS
    history = defaultdict(list)
    for row in rows:
        if row["ts"] < cutoff:
            history[row["user_id"]].append(row)
    return history, [row for row in rows if row["ts"] >= cutoff]


def test_churn_outcomes_match_python_reference(spark, messy_dir):
    history, holdout = split_at_cutoff(
        row for row in get_timestamped_events() if row["page"] == "NextSong"
    )
    retained_users = {row["user_id"] for row in holdout}
    expected = [
        (user, len(rows), user not in retained_users) for user, rows in history.items()
    ]
    predicted = jobs.predict_churn(spark, messy_dir).where(
        "probability BETWEEN 0 AND 1"
    )
    assert to_multiset(predicted.drop("probability")) == to_multiset(expected)


def test_upgrade_outcomes_match_python_reference(spark, messy_dir):
    history, holdout = split_at_cutoff(get_timestamped_events())
    upgraded_users = {
        row["user_id"] for row in holdout if row["page"] == "Submit Upgrade"
    }
    expected = [
        (user, len(rows), user in upgraded_users)
        for user, rows in history.items()
        if max([(r["ts"], r["level"]) for r in rows if r["level"]], default=(0, None))[
            1
        ]
        == "free"
    ]
    predicted = jobs.predict_upgrade(spark, messy_dir).where(
        "probability BETWEEN 0 AND 1"
    )
    assert to_multiset(predicted.drop("probability")) == to_multiset(expected)


def test_propensity_models_learn_synthetic_patterns(spark):
    """In this data, churn is permanent and users who view the Upgrade page tend to upgrade."""
    rng = random.Random(8)
    log = []
    for user in range(300):
        pages = ["NextSong"] * 4 + ["Upgrade", "Submit Upgrade"] * (user % 3 == 0)
        for day in range(min(rng.randrange(5, 110), 70)):
            overrides = {
                "ts": FIRST_MS + day * DAY_MS,
                "page": rng.choice(pages),
                "level": "free",
            }
            log.append(play(user, day, 0, "A", **overrides))
    events = create_df(spark, EVENTS_SCHEMA, log)
    assert propensity.churn(events).value > 0.9
    assert propensity.upgrade(events).value > 0.9


def test_forecast_actuals_match_python_reference(spark, messy_dir):
    plays = [row for row in get_timestamped_events() if row["page"] == "NextSong"]
    plays = [row for row in plays if row["level"] in forecast.LEVELS]
    counts = Counter((row["level"], row["ts"] // HOUR_MS) for row in plays)
    end_hour = (max(row["ts"] for row in plays) // DAY_MS + 1) * 24
    expected = [
        (level, ms_to_datetime(hour * HOUR_MS), counts[level, hour])
        for level in forecast.LEVELS
        for hour in range(end_hour - 168, end_hour)
    ]
    rows = jobs.forecast_hourly_plays(spark, messy_dir).where("forecast >= 0")
    assert to_multiset(rows.drop("forecast")) == to_multiset(expected)


def test_imputes_one_release_year_per_song(spark, messy_dir):
    years = defaultdict(int)
    for song in generate_messy_tables()["song_catalog"]:
        years[song.get("song_id")] = max(
            years[song.get("song_id")], song.get("year") or 0
        )
    expected = [
        (song_id, year or None)
        for song_id, year in years.items()
        if song_id is not None
    ]
    rows = jobs.impute_release_year(spark, messy_dir).where(
        "predicted_year BETWEEN 1999 AND 2011"
    )
    assert to_multiset(rows.drop("predicted_year")) == to_multiset(expected)


def test_segments_have_low_inertia_and_exact_centroid_distances(spark, tmp_path):
    rng = random.Random(6)
    hours = {u: [(u % 4 * 6 + rng.randrange(4)) for _ in range(12)] for u in range(160)}
    log = [
        play(u, 1, 0, "A", ts=FIRST_MS + hour * HOUR_MS)
        for u in hours
        for hour in hours[u]
    ]
    log += [play(None, 1, 0, "A"), play(999, 1, 0, "A", ts=None)]
    rows = jobs.segment_listeners(
        spark, write_dataset(tmp_path, activity_log=log)
    ).toPandas()

    counts = [
        np.bincount(np.array(hours[user]) // 4, minlength=6) for user in rows.user_id
    ]
    profiles = np.array(counts) / 12
    centroids = np.array(
        [profiles[rows.segment == segment].mean(axis=0) for segment in range(4)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert len(rows) == 160 and (rows.plays == 12).all()
    assert (distances.argmin(axis=1) == rows.segment).all()
    assert rows.distance.to_numpy() == pytest.approx(distances.min(axis=1))
    assert (rows.distance**2).sum() < 0.2 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()


def test_forecast_beats_mean_baseline(large):
    result = forecast.hourly_plays(large.events())
    rows = result.rows.toPandas()
    assert len(rows) == 336 and (rows.forecast >= 0).all()
    assert result.value == pytest.approx((rows.forecast - rows.actual).abs().mean())
    assert result.value <= 0.9 * result.baseline


def test_forecast_captures_seasonality_and_ignores_holdout_week(spark):
    def make_play(day, hour):
        return play(
            1, 1, 0, "A", ts=FIRST_MS + day * DAY_MS + hour * HOUR_MS, level="free"
        )

    log = [
        make_play(day, 20) for day in range(21) for _ in range(6 if day % 7 == 5 else 2)
    ]
    result = forecast.hourly_plays(
        create_df(spark, EVENTS_SCHEMA, log + [make_play(27, 3)] * 50)
    )
    nonzero_rows = result.rows.where("forecast > 0").orderBy("hour_start").collect()
    assert [(row.level, row.hour_start.hour) for row in nonzero_rows] == [
        ("free", 20)
    ] * 7
    assert [row.forecast for row in nonzero_rows] == pytest.approx(
        [2, 2, 2, 2, 2, 6, 2]
    )


def test_forecast_uses_full_history_and_reports_mae(spark, capsys):
    log = [
        play(1, 1, 0, "A", ts=FIRST_MS + day * DAY_MS, level="paid")
        for day in (0, 1000)
    ]
    rows = forecast.hourly_plays(create_df(spark, EVENTS_SCHEMA, log)).reported()
    weights = [0.5 ** (age / 28) for age in range(993 % 7, 994, 7)]
    [nonzero_row] = rows.where("forecast > 0").collect()
    assert nonzero_row.forecast == pytest.approx(
        weights[-1] / sum(weights), rel=1e-9, abs=0
    )
    assert "mean absolute error" in capsys.readouterr().err


def test_feature_snapshots_cover_full_history_unless_limited(spark):
    days = {user: range(0, 210 if user % 2 else 7, 3) for user in range(20)}
    log = [
        play(user, 1, 0, "A", ts=FIRST_MS + day * DAY_MS)
        for user in days
        for day in days[user]
    ]
    events = create_df(spark, EVENTS_SCHEMA, log)
    cutoff = FIRST_MS // DAY_MS + 196
    for weeks, expected in ((None, 26), (3, 3)):
        snapshots = propensity._build_feature_snapshots(
            events, cutoff, 14, weeks
        ).where("user_id = 0")
        as_of = {row.as_of for row in snapshots.collect()}
        assert as_of == {cutoff, *(cutoff - 14 - 7 * week for week in range(expected))}


def test_recommendations_run_community_detection_with_default_options(
    spark, monkeypatch
):
    def find_communities_spy(user_artists, **options):
        assert not options
        return communities.find_communities(user_artists)

    monkeypatch.setattr(recommendations, "find_communities", find_communities_spy)
    recommendations.recommend(create_df(spark, EVENTS_SCHEMA, []))


def test_training_raises_when_not_converged(spark):
    rng = random.Random(9)
    log = [
        play(n % 90, 1, n, f"A{n % 7}", ts=rng.randrange(DAY_MS)) for n in range(900)
    ]
    with pytest.raises(NotConvergedError):
        segment_by_time_of_day(create_df(spark, EVENTS_SCHEMA, log), max_iterations=1)
    with pytest.raises(NotConvergedError):
        embeddings.build_track_embeddings(
            create_df(spark, EVENTS_SCHEMA, generate_genre_plays()), max_iterations=6
        )


def test_embeds_all_tracks_with_tied_session_positions(spark):
    log = [
        play(None, 1, item, artist)
        for item, artist in [(0, "A"), (0, "B"), (1, "C"), (1, "D")]
    ]
    vectors = embeddings.build_track_embeddings(
        create_df(spark, EVENTS_SCHEMA, log), blocks=1, tolerance=0.1
    )
    assert vectors.where("vector IS NOT NULL").count() == 4


def test_release_year_estimates_beat_median_baseline(large):
    result = release_years.estimate_years(large.catalog())
    rows = result.rows.toPandas()
    assert rows.predicted_year.between(
        rows.known_year.min(), rows.known_year.max()
    ).all()
    assert result.value == pytest.approx(
        (rows.predicted_year - rows.known_year).abs().mean()
    )
    median = rows.known_year.median()
    assert result.baseline == pytest.approx((rows.known_year - median).abs().mean())
    assert result.value <= 0.7 * result.baseline


def test_release_year_estimate_has_no_target_leakage(spark):
    other_songs = [
        ("SO2", "AR1", 1990),
        ("SO3", "AR2", 2010),
        ("SO4", None, -1),
        (None, "AR1", 1900),
    ]

    def predict_year(year):
        songs = [("SO1", "AR1", year), ("SO1", "AR2", year), *other_songs]
        rows = [dict(zip(("song_id", "artist_id", "year"), song)) for song in songs]
        estimates = release_years.estimate_years(
            create_df(spark, CATALOG_SCHEMA, rows)
        ).rows
        return estimates.where("song_id = 'SO1'").first().predicted_year

    assert 1990 < predict_year(0) == predict_year(1950) == predict_year(2020) < 1992


def test_same_genre_tracks_have_similar_embeddings(spark, tmp_path):
    log = [*generate_genre_plays(), play(1, -1, 0, "Loner")]
    vectors = jobs.track_embeddings(spark, write_dataset(tmp_path, activity_log=log))
    assert to_multiset(vectors.where("vector IS NULL").select("artist")) == to_multiset(
        [("Loner",)]
    )

    rows = [
        row for row in vectors.collect() if get_artist_genre(row.artist) is not None
    ]
    matrix = np.array([row.vector for row in rows])
    genres = np.array([get_artist_genre(row.artist) for row in rows])
    nearest = (matrix @ matrix.T - 2 * np.eye(len(rows))).argmax(axis=1)
    assert np.linalg.norm(matrix, axis=1) == pytest.approx(1)
    assert (genres[nearest] == genres).mean() > 0.9

    similar = embeddings.find_similar_tracks(
        vectors, "G2-0", "Only Song", size=5
    ).collect()
    assert [get_artist_genre(row.artist) for row in similar] == [2] * 5


@pytest.mark.parametrize(
    ("job", "rows_after_one_play"),
    [
        (jobs.recommend_artists, 0),
        (jobs.predict_churn, 0),
        (jobs.segment_listeners, 1),
        (jobs.forecast_hourly_plays, 336),
        (jobs.impute_release_year, 0),
        (jobs.track_embeddings, 1),
    ],
)
def test_models_handle_insufficient_training_data(
    spark, tmp_path, job, rows_after_one_play
):
    data_dir = write_dataset(tmp_path, activity_log=[play(1, 1, 0, "A", level="free")])
    assert len(job(spark, data_dir).collect()) == rows_after_one_play
