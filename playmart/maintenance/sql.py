"""DuckDB reference queries that the tests compare with the maintenance jobs' output."""

from playmart.operators.sql import MATCH_CONDITION
from playmart.sources.sql import (
    LOG_FIELDS,
    PARSED_RECORDS_CTES,
    ROUNDED_SOURCE_CTES,
    typed_records_query,
)


def _first_per_key_sql(table: str, key: str, order_by: str) -> str:
    return f"(FROM {table} QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order_by}) = 1)"


def _upsert_sql(
    target: str, incoming: str, key: str, attributes: str, target_only_outcome: str
) -> str:
    is_unchanged = " AND ".join(
        f"t.{a} IS NOT DISTINCT FROM i.{a}" for a in attributes.split(", ")
    )
    return f"""
    SELECT {key}, {", ".join(f"i.{a}" for a in attributes.split(", "))},
           CASE WHEN t.{key} IS NULL THEN 'inserted' WHEN {is_unchanged} THEN 'unchanged'
                ELSE 'updated' END AS outcome
    FROM {incoming} i LEFT JOIN {target} t USING ({key})
    UNION ALL
    SELECT {key}, {attributes}, '{target_only_outcome}'
    FROM {target} ANTI JOIN {incoming} USING ({key})"""


_USER_ORDER = "level DESC, last_name DESC, first_name DESC, gender DESC"
_SONG_ORDER = "year DESC, duration DESC, title DESC, artist_id DESC"

MERGED_USERS = f"WITH {ROUNDED_SOURCE_CTES}" + _upsert_sql(
    _first_per_key_sql("prior_users", "user_id", _USER_ORDER),
    _first_per_key_sql(
        "plays WHERE user_id NOT NULL AND ts NOT NULL",
        "user_id",
        f"ts DESC, {_USER_ORDER}",
    ),
    "user_id",
    "first_name, last_name, gender, level",
    "unchanged",
)

MERGED_SONGS = f"WITH {ROUNDED_SOURCE_CTES}" + _upsert_sql(
    _first_per_key_sql("prior_songs", "song_id", _SONG_ORDER),
    _first_per_key_sql(
        "cat WHERE song_id NOT NULL", "song_id", f"file_date DESC, {_SONG_ORDER}"
    ),
    "song_id",
    "title, artist_id, year, duration",
    "not_delivered",
)

LEVEL_HISTORY = f"""
WITH {ROUNDED_SOURCE_CTES},
moments AS (
    SELECT user_id, moment, max(level) AS level FROM ev
    WHERE user_id NOT NULL AND ts NOT NULL AND level NOT NULL GROUP BY ALL),
changes AS (
    FROM moments
    QUALIFY level IS DISTINCT FROM lag(level) OVER (PARTITION BY user_id ORDER BY moment))
SELECT user_id, (row_number() OVER w)::INT AS version_no, level, moment AS valid_from,
       lead(moment) OVER w AS valid_to, lead(moment) OVER w IS NULL AS is_current
FROM changes WINDOW w AS (PARTITION BY user_id ORDER BY moment)"""


def _majority_vote_sql(columns: str, predicate: str) -> str:
    votes = f"(SELECT artist_id, {columns}, count(*) AS n FROM cat WHERE {predicate} GROUP BY ALL)"
    return _first_per_key_sql(votes, "artist_id", f"n DESC, {columns}")


CONSOLIDATED_ARTISTS = f"""
WITH {ROUNDED_SOURCE_CTES}
SELECT artist_id, artist_name AS name, artist_location AS location, artist_latitude AS lattitude,
       artist_longitude AS longitude, n_songs
FROM (SELECT artist_id, count(DISTINCT song_id) AS n_songs FROM cat
      WHERE artist_id NOT NULL GROUP BY 1)
LEFT JOIN {_majority_vote_sql("artist_name", "artist_name <> ''")} USING (artist_id)
LEFT JOIN {_majority_vote_sql("artist_location", "artist_location <> ''")} USING (artist_id)
LEFT JOIN {
    _majority_vote_sql("artist_latitude, artist_longitude", "artist_latitude + artist_longitude NOT NULL")
} USING (artist_id)"""

DEDUPLICATED_EVENTS = """
SELECT * EXCLUDE (file_date), min(file_date) AS first_file_date, count(*) AS copies
FROM activity_log GROUP BY ALL"""

DEDUPLICATED_FACTS = f"""
WITH {ROUNDED_SOURCE_CTES},
offered AS (
    SELECT start_time, user_id, session_id, song_id, artist_id, 'prior' AS origin, songplay_id
    FROM prior_songplays
    UNION ALL
    SELECT moment, user_id, session_id, song_id, artist_id, 'new', NULL
    FROM plays p JOIN cat c ON {MATCH_CONDITION})
SELECT * EXCLUDE (songplay_id)
FROM {_first_per_key_sql("offered", "start_time, user_id, session_id", "songplay_id, song_id, artist_id")}"""

RECOVERED_PLAYS = f"""
WITH {ROUNDED_SOURCE_CTES}
SELECT moment AS start_time, user_id, session_id, song_id, p.file_date AS filed_on,
       c.file_date AS resolved_on, (c.file_date - p.file_date)::INT AS wait_days
FROM plays p
JOIN {_first_per_key_sql("cat WHERE song_id NOT NULL", "title, artist_name, duration", "file_date, song_id")} c
  ON {MATCH_CONDITION} AND c.file_date > p.file_date"""

RESTATED_DAYS = f"""
WITH {ROUNDED_SOURCE_CTES}
SELECT day AS play_date, count(*) FILTER (NOT is_new) AS plays_before, count(*) AS plays,
       count(DISTINCT user_id) AS listeners, bool_or(is_new) AS rewritten
FROM (SELECT *, file_date >= (SELECT max(file_date) - 6 FROM ev) AS is_new FROM plays)
WHERE ts NOT NULL GROUP BY day"""

ERASURE_RECEIPT = """
SELECT user_id, (SELECT count(*) FROM activity_log t WHERE t.user_id = u.user_id) AS events_deleted,
       (SELECT count(*) FROM prior_users t WHERE t.user_id = u.user_id) AS user_rows_deleted,
       (SELECT count(*) FROM prior_songplays t WHERE t.user_id = u.user_id) AS facts_deleted
FROM (SELECT DISTINCT user_id FROM activity_log
      WHERE page = 'Cancel Account' AND user_id NOT NULL) u"""

WIDE_ROWS = f"""
SELECT songplay_id, f.start_time, f.user_id, f.level, f.song_id, f.artist_id, first_name, last_name,
       gender, title, s.year AS release_year, duration, name AS artist_name,
       a.location AS artist_location, week, weekday
FROM prior_songplays f
LEFT JOIN {_first_per_key_sql("prior_users", "user_id", "first_name, last_name, gender")} u
  ON u.user_id = f.user_id
LEFT JOIN {_first_per_key_sql("prior_songs", "song_id", "title, year, duration")} s ON s.song_id = f.song_id
LEFT JOIN {_first_per_key_sql("prior_artists", "artist_id", "name, location")} a ON a.artist_id = f.artist_id
LEFT JOIN {_first_per_key_sql("prior_time", "start_time", "week, weekday")} t ON t.start_time = f.start_time"""

PLAYS_AFTER_EXPIRY = """
WITH aged AS (
    SELECT *, coalesce(max(start_time::DATE) OVER () - start_time::DATE >= 14, false) AS expired
    FROM prior_songplays)
SELECT date_trunc('month', start_time)::DATE AS play_month, song_id, level,
       count(*) FILTER (expired) AS archived_plays, count(*) FILTER (NOT expired) AS live_plays
FROM aged GROUP BY ALL"""

_LOG_COLUMNS = ", ".join(name for name, _, _ in LOG_FIELDS)


def _log_records_sql(
    length_spec: tuple[str, str], *extra_fields: tuple[str, str, str]
) -> str:
    fields = [
        ("length", *length_spec) if field[0] == "length" else field
        for field in LOG_FIELDS
    ]
    return typed_records_query("log_lines", "line_no", [*fields, *extra_fields])


MIGRATED_EVENTS = f"""
WITH {ROUNDED_SOURCE_CTES}
SELECT * EXCLUDE (file_date, moment, day)
         REPLACE (ts::VARCHAR AS ts, length::DECIMAL(23, 5) AS length),
       NULL::BOOLEAN AS offline, NULL::INTEGER AS device_volume
FROM ev
UNION ALL
SELECT {_LOG_COLUMNS}, (doc ->> '$.offline') = 'true', device_volume
FROM ({_log_records_sql(("length", "DECIMAL(23, 5)"), ("device_volume", "device.volume", "INTEGER"))})
WHERE reason IS NULL AND coalesce(json_type(doc, '$.offline'), 'NULL') IN ('NULL', 'BOOLEAN')"""

LINES_AFTER_RESTAGING = f"""
WITH {PARSED_RECORDS_CTES},
first_load AS (FROM ({_log_records_sql(("song", "DECIMAL(18, 0)"))}) WHERE reason IS NULL),
others AS (FROM log_records ANTI JOIN first_load USING (file_path, line_no))
SELECT 'first_load' AS outcome, {_LOG_COLUMNS} FROM first_load
UNION ALL BY NAME
SELECT 'restaged' AS outcome, {_LOG_COLUMNS} FROM others WHERE reason IS NULL
UNION ALL BY NAME
SELECT 'quarantined' AS outcome, body
FROM others JOIN log_lines USING (file_path, line_no) WHERE reason IS NOT NULL"""
