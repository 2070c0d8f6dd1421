"""Tests for graph jobs, including worst-case inputs."""

import random

import pytest

from playmart.graphs import jobs, listeners, pairs, sql
from playmart.sources.dataset import Dataset
from tests.helpers import assert_matches_sql, parametrize_jobs, run_sql
from tests.listening_data import get_artist_genre, generate_genre_plays, play
from tests.messy_data import write_dataset


@parametrize_jobs(
    {
        jobs.artist_identity_groups: sql.ARTIST_NAME_GROUPS,
        jobs.artist_flow_rank: sql.ARTIST_PAGE_RANK,
        jobs.artists_played_together: sql.COOCCURRING_ARTISTS,
    }
)
def test_job_matches_reference_sql(spark, data_dir, job, statement):
    assert_matches_sql(job(spark, data_dir), statement, data_dir)


def test_long_name_chain_forms_one_connected_component(spark, tmp_path):
    ids = [f"AR{number:03d}" for number in range(200)]
    random.Random(1).shuffle(ids)
    catalog = [
        {"artist_id": artist_id, "artist_name": name}
        for index, artist_id in enumerate(ids)
        for name in (f"Éva {index}", f" ÉVA {index + 1}")
    ]
    groups = jobs.artist_identity_groups(
        spark, write_dataset(tmp_path, song_catalog=catalog)
    )
    assert sorted(map(tuple, groups.collect())) == [
        (member_id, "AR000", 200) for member_id in sorted(ids)
    ]


def test_flow_rank_is_exact_with_many_plays_per_session_position(spark, tmp_path):
    rng = random.Random(2)
    tied_plays = [
        play(1, 1, rng.randrange(4), f"A{rng.randrange(40)}") for _ in range(150)
    ]
    sequential_plays = [
        play(2, 2 + n // 30, n % 30, f"A{rng.randrange(60)}") for n in range(60)
    ]
    data_dir = write_dataset(
        tmp_path, activity_log=[*tied_plays, *sequential_plays, play(1, 1, 4, "Last")]
    )
    assert_matches_sql(
        jobs.artist_flow_rank(spark, data_dir), sql.ARTIST_PAGE_RANK, data_dir
    )


def test_cooccurrence_includes_sessions_above_skew_threshold(spark, tmp_path):
    rng = random.Random(3)
    sizes = [pairs.SESSION_SKEW_THRESHOLD + extra for extra in (1, 1, 20, 40, 60)] + [
        3,
        10,
        25,
    ] * 20
    log = [
        play(session % 3, session // 3, 0, f"A{artist}")
        for session, size in enumerate(sizes)
        for artist in rng.sample(range(250), size)
    ]
    data_dir = write_dataset(tmp_path, activity_log=log)
    result = jobs.artists_played_together(spark, data_dir)
    assert_matches_sql(result, sql.COOCCURRING_ARTISTS, data_dir)


def assert_finds_similar_listeners(similar_df, data_dir):
    """Assert no false positives, at least 97% recall, and no missed pairs with identical sets."""
    expected = {
        tuple(row.values())
        for row in run_sql(sql.SIMILAR_LISTENERS, data_dir).to_pylist()
    }
    actual = list(map(tuple, similar_df.collect()))
    missed = expected.difference(actual)
    assert len(actual) == len(expected) - len(missed)
    assert len(missed) <= 0.03 * len(expected) and all(pair[-1] < 1 for pair in missed)


def test_finds_similar_listeners(spark, data_dir):
    assert_finds_similar_listeners(
        jobs.approx_similar_listeners(spark, data_dir), data_dir
    )


def test_listener_comparisons_scale_roughly_linearly(spark, data_root):
    def count_comparisons(dataset):
        user_tracks = listeners.get_user_tracks(
            Dataset(spark, str(data_root / dataset)).events()
        )
        return listeners.find_band_collisions(
            user_tracks, 5, n_bands=124, band_width=5
        ).count()

    assert count_comparisons("sf0.1") < 15 * count_comparisons("sf0.01")


def test_finds_pairs_at_similarity_threshold(spark, tmp_path):
    rng = random.Random(4)
    log = [
        play(user, 1, 0, f"A{track}")
        for user in range(120)
        for track in [
            0,
            100 + user % 90,
            *rng.sample(range(1, 14), rng.randrange(2, 12)),
        ]
    ]
    data_dir = write_dataset(tmp_path, activity_log=log)
    similar_df = jobs.approx_similar_listeners(spark, data_dir)
    assert not similar_df.filter("similarity = 0.5").isEmpty()
    assert_finds_similar_listeners(similar_df, data_dir)


def test_communities_recover_synthetic_genres(spark, tmp_path):
    data_dir = write_dataset(tmp_path, activity_log=generate_genre_plays())
    rows = jobs.artist_communities(spark, data_dir).collect()
    artists = [row for row in rows if get_artist_genre(row.artist) is not None]
    pair_labels = [
        (
            a.community == b.community,
            get_artist_genre(a.artist) == get_artist_genre(b.artist),
        )
        for a in artists
        for b in artists
    ]
    true_positives = sum(predicted and actual for predicted, actual in pair_labels)
    assert true_positives / sum(
        predicted for predicted, _ in pair_labels
    ) == pytest.approx(1, abs=0.1)
    assert true_positives / sum(actual for _, actual in pair_labels) == pytest.approx(
        1, abs=0.1
    )
