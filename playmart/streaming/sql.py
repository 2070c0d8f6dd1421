"""DuckDB reference queries that the tests compare this package's job output against."""

from playmart.operators.sql import MATCH_CONDITION
from playmart.sources.sql import PARSED_RECORDS_CTES, ROUNDED_SOURCE_CTES

LINES_PER_FILE = f"""
WITH {PARSED_RECORDS_CTES}
SELECT file_path, count(*) - count(reason) AS rows_staged, count(reason) AS rows_quarantined
FROM log_records GROUP BY 1"""

FIRST_DAY_SONGS = f"""
WITH {ROUNDED_SOURCE_CTES}
SELECT DISTINCT song_id, title, artist_id, year, duration
FROM cat ANTI JOIN prior_songs USING (song_id) WHERE song_id NOT NULL
QUALIFY file_date = min(file_date) OVER (PARTITION BY song_id)"""

PLAYS_MATCHED_WITHIN_WEEK = f"""
WITH {ROUNDED_SOURCE_CTES}
SELECT moment AS start_time, user_id, session_id, song_id, artist_id,
       greatest(c.file_date - p.file_date, 0)::INT AS wait_days
FROM plays p JOIN cat c ON {MATCH_CONDITION} AND c.file_date <= p.file_date + 7"""

USER_TOTALS = f"""
WITH {ROUNDED_SOURCE_CTES}
SELECT user_id, first(level ORDER BY ts DESC, level DESC) FILTER (level NOT NULL) AS level,
       min(moment) AS first_seen, max(moment) AS last_seen, count(*) AS n_events,
       count(*) FILTER (page = 'NextSong') AS plays
FROM ev WHERE user_id NOT NULL AND ts NOT NULL GROUP BY 1"""

HOURLY_COUNTS = f"""
WITH {ROUNDED_SOURCE_CTES}
SELECT date_trunc('hour', moment) AS hour_start, level, count(*) AS plays,
       count(*) - count(user_id) AS anonymous_plays
FROM (SELECT DISTINCT moment, user_id, session_id, item_in_session, level FROM plays)
WHERE moment NOT NULL GROUP BY 1, 2"""

SLIDING_CHARTS = f"""
WITH {ROUNDED_SOURCE_CTES},
windowed AS (
    SELECT time_bucket(INTERVAL 6 HOUR, moment) - to_hours(unnest([0, 6, 12, 18])) AS window_start,
           artist, song
    FROM plays WHERE artist NOT NULL AND song NOT NULL AND ts NOT NULL)
SELECT window_start,
       (row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, artist, song))::INT
           AS chart_rank,
       artist, song, count(*) AS plays
FROM windowed GROUP BY window_start, artist, song QUALIFY chart_rank <= 10"""

LISTENING_SESSIONS = f"""
WITH {ROUNDED_SOURCE_CTES},
moments AS (
    SELECT user_id, moment, count(*) AS n,
           moment > lag(moment) OVER (PARTITION BY user_id ORDER BY moment) + INTERVAL 30 MINUTE
               AS after_pause
    FROM plays WHERE user_id NOT NULL AND ts NOT NULL GROUP BY 1, 2),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY user_id ORDER BY moment) AS spell_no
    FROM moments)
SELECT user_id, min(moment) AS spell_start, max(moment) AS spell_end, sum(n)::BIGINT AS plays
FROM numbered GROUP BY user_id, spell_no"""
