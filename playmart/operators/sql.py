"""DuckDB reference queries that the tests use to verify this package's jobs."""

from playmart.sources.sql import ROUNDED_SOURCE_CTES

# Join condition between plays (p) and the catalog (c).
MATCH_CONDITION = (
    "p.song = c.title AND p.artist = c.artist_name AND p.length = c.duration"
)

ARTIST_COLUMNS = """artist_id, artist_name AS name, artist_location AS location,
    artist_latitude AS lattitude, artist_longitude AS longitude"""

CATALOG_ARTISTS = f"WITH {ROUNDED_SOURCE_CTES} SELECT {ARTIST_COLUMNS} FROM cat"

PLAY_EVENTS = "SELECT * FROM activity_log WHERE page = 'NextSong'"

MATCHED_PLAYS = f"""
WITH {ROUNDED_SOURCE_CTES}
SELECT ts, user_id, session_id, song, artist, length, song_id, artist_id
FROM plays p JOIN cat c ON {MATCH_CONDITION}"""

SONG_VERSIONS = f"WITH {ROUNDED_SOURCE_CTES} SELECT DISTINCT song_id, title, artist_id, year, duration FROM cat"

KNOWN_USER_IDS = "SELECT DISTINCT user_id FROM prior_users"

LOG_ROW_COUNT = "SELECT count(*) AS total FROM activity_log"
