"""Synthetic listening logs with known patterns that a model should learn."""

import random

from playmart.functions.times import DAY_MS, MINUTE_MS
from tests.messy_data import FIRST_DAY, FIRST_MS

NUM_GENRES = 4


def play(
    user: int | None, session: int, item: int, artist: str | None, **overrides
) -> dict:
    return {
        "page": "NextSong",
        "user_id": user,
        "session_id": session,
        "item_in_session": item,
        "artist": artist,
        "song": "Only Song",
        "ts": FIRST_MS,
        "file_date": FIRST_DAY,
        **overrides,
    }


def get_artist_genre(artist: str) -> int | None:
    return int(artist[1]) if artist.startswith("G") else None


def generate_genre_plays() -> list[dict]:
    """Generate six weeks of plays with a preferred genre per user and one globally popular hit."""
    rng = random.Random(5)
    events = [
        play(None, 0, 0, "Hit"),
        play(1, 0, 0, None),
        play(1, 0, 1, "Hit", ts=None),
    ]
    for session in range(1, 1200):
        user = rng.randrange(200)
        start_ms = FIRST_MS + rng.randrange(42) * DAY_MS
        for item in range(6):
            genre = (
                user % NUM_GENRES if rng.random() < 0.9 else rng.randrange(NUM_GENRES)
            )
            artist = "Hit"
            if rng.random() >= 0.3:
                artist = f"G{genre}-{int(rng.triangular(0, 40, 0))}"
            events.append(
                play(user, session, item, artist, ts=start_ms + item * MINUTE_MS)
            )
    return events + events[:100]


def generate_skewed_plays(n_plays: int = 3000) -> tuple[list[dict], list[dict]]:
    """Generate repeated plays of one track from one user agent, and the matching song catalog."""
    context = {
        "level": "paid",
        "location": "Nowhere, XX",
        "user_agent": "Made-up/1.0 " * 8,
    }
    events = [
        play(1, 1, n, "A", ts=FIRST_MS + n, length=9, **context) for n in range(n_plays)
    ]
    song = {
        "song_id": "SO1",
        "artist_id": "AR1",
        "title": "Only Song",
        "artist_name": "A",
    }
    return events, [song | {"duration": 9}]
