"""Reference DuckDB queries that tests use to verify the output of the report jobs."""

from playmart.operators.sql import MATCH_CONDITION
from playmart.sources.sql import ROUNDED_SOURCE_CTES

_SONG_PLAYS_CTES = f"""{ROUNDED_SOURCE_CTES},
song_plays AS (
    SELECT song_id, title, artist_name, user_id
    FROM plays p JOIN (SELECT DISTINCT song_id, title, artist_name, duration FROM cat) c
      ON {MATCH_CONDITION} AND song_id NOT NULL)"""

_LISTENING_DAYS_CTES = f"""{ROUNDED_SOURCE_CTES},
days AS (SELECT DISTINCT user_id, day FROM plays WHERE user_id NOT NULL AND ts NOT NULL)"""

SONG_CHART = f"""
WITH {_SONG_PLAYS_CTES}
SELECT (row_number() OVER (ORDER BY count(*) DESC, song_id))::INT AS chart_rank, song_id,
       min(title) AS title, first(artist_name ORDER BY title, artist_name) AS artist_name,
       count(*) AS plays, count(DISTINCT user_id) AS listeners
FROM song_plays GROUP BY song_id QUALIFY chart_rank <= 100"""

WEEKLY_TOP_ARTISTS = f"""
WITH {ROUNDED_SOURCE_CTES},
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY week_start ORDER BY plays DESC, artist) AS place
    FROM (SELECT date_trunc('week', day)::DATE AS week_start, artist, count(*) AS plays,
                 count(DISTINCT user_id) AS listeners
          FROM plays WHERE artist NOT NULL AND ts NOT NULL GROUP BY ALL))
SELECT r.week_start, r.artist, r.place::INT AS chart_rank, r.plays, r.listeners,
       b.place AS previous_rank
FROM ranked r LEFT JOIN ranked b ON b.artist = r.artist AND b.week_start = r.week_start - 7
WHERE r.place <= 20"""

TOP_TRACKS_BY_LOCATION = f"""
WITH {ROUNDED_SOURCE_CTES}
SELECT location, (row_number() OVER (
           PARTITION BY location ORDER BY listeners DESC, plays DESC, artist, song))::INT
           AS chart_rank,
       artist, song, listeners, plays
FROM (SELECT location, artist, song, count(DISTINCT user_id) AS listeners, count(*) AS plays
      FROM plays WHERE artist NOT NULL AND song NOT NULL AND user_id NOT NULL AND location <> ''
      GROUP BY ALL)
QUALIFY chart_rank <= 5"""

LONG_TAIL = f"""
WITH {_SONG_PLAYS_CTES}
SELECT song_id, plays, row_number() OVER w AS song_rank,
       sum(plays) OVER w / nullif(sum(plays) OVER (), 0) AS running_share
FROM (SELECT song_id, count(title) AS plays
      FROM (SELECT DISTINCT song_id FROM cat WHERE song_id NOT NULL)
      LEFT JOIN song_plays USING (song_id) GROUP BY 1)
WINDOW w AS (ORDER BY plays DESC, song_id)"""

PAID_LISTENING_SHARES = f"""
WITH {ROUNDED_SOURCE_CTES},
paid AS (
    SELECT date_trunc('month', day)::DATE AS month_start, artist, length::BIGINT AS s,
           sum(s) OVER (PARTITION BY month_start, user_id) AS of_user,
           sum(s) OVER (PARTITION BY month_start) AS of_month,
           count(DISTINCT user_id) OVER (PARTITION BY month_start) AS n_users
    FROM plays
    WHERE level = 'paid' AND user_id NOT NULL AND artist NOT NULL AND ts NOT NULL AND length >= 1)
SELECT month_start, artist, sum(s)::BIGINT AS seconds, sum(s) / max(of_month) AS pooled_share,
       sum(s / of_user) / max(n_users) AS per_user_share
FROM paid GROUP BY ALL"""

PLAYS_BY_WEEKDAY_HOUR = """
SELECT weekday, hour, level, count(*) AS plays, count(DISTINCT user_id) AS listeners,
       count(*) / sum(count(*)) OVER (PARTITION BY level) AS share_of_level
FROM prior_songplays LEFT JOIN (SELECT DISTINCT * FROM prior_time) USING (start_time)
GROUP BY weekday, hour, level"""

LEVEL_GENDER_DECADE_CUBE = """
SELECT grouping(level, gender, decade)::INT AS rolled_up, level, gender, decade, count(*) AS plays,
       count(DISTINCT user_id) AS listeners, coalesce(sum(duration), 0)::BIGINT AS seconds
FROM prior_songplays
LEFT JOIN (SELECT user_id, min(gender) AS gender FROM prior_users GROUP BY 1) USING (user_id)
LEFT JOIN (SELECT song_id, max(year) FILTER (year > 0) // 10 * 10 AS decade,
                  max(duration) AS duration
           FROM prior_songs GROUP BY 1) USING (song_id)
GROUP BY CUBE (level, gender, decade) HAVING count(*) > 0"""

ARTIST_LOCATION_GRID = """
SELECT (floor(place[1] / 10) * 10)::INT AS cell_lat, (floor(place[2] / 10) * 10)::INT AS cell_lon,
       count(DISTINCT a.artist_id) AS n_artists, count(songplay_id) AS plays
FROM (SELECT artist_id,
             min([lattitude, longitude]) FILTER (abs(lattitude) <= 90 AND abs(longitude) <= 180)
                 AS place
      FROM prior_artists WHERE artist_id NOT NULL GROUP BY 1) a
FULL JOIN prior_songplays f ON f.artist_id = a.artist_id
GROUP BY 1, 2"""

USER_PROFILES = f"""
WITH {ROUNDED_SOURCE_CTES}
SELECT user_id, count(*) AS plays, count(*) FILTER (level = 'paid') AS paid_plays,
       coalesce(sum(length) FILTER (length > 0), 0)::BIGINT AS seconds,
       count(DISTINCT artist) AS n_artists, count(DISTINCT day) AS active_days,
       min(moment) AS first_play, max(moment) AS last_play,
       first(artist ORDER BY n DESC, artist) AS top_artist
FROM (SELECT *, count(artist) OVER (PARTITION BY user_id, artist) AS n FROM plays)
WHERE user_id NOT NULL GROUP BY 1"""

ROLLING_LISTENERS = f"""
WITH {_LISTENING_DAYS_CTES},
calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS play_date FROM days)
SELECT play_date, count(DISTINCT user_id) FILTER (day = play_date) AS listeners_1d,
       count(DISTINCT user_id) FILTER (day > play_date - 7) AS listeners_7d,
       count(DISTINCT user_id) AS listeners_28d
FROM calendar LEFT JOIN days ON day BETWEEN play_date - 27 AND play_date GROUP BY 1"""

WEEKLY_RETENTION = f"""
WITH {ROUNDED_SOURCE_CTES},
weeks AS (
    SELECT DISTINCT user_id, date_trunc('week', moment)::DATE AS week
    FROM (SELECT user_id, moment FROM plays UNION SELECT user_id, start_time FROM prior_songplays)
    WHERE user_id NOT NULL AND moment NOT NULL),
members AS (
    SELECT user_id, min(week) AS cohort_week, count(*) OVER (PARTITION BY min(week)) AS cohort_size
    FROM weeks GROUP BY 1)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_since, cohort_size,
       count(*) AS retained, count(*) / cohort_size AS retention
FROM weeks JOIN members USING (user_id) GROUP BY 1, 2, 3"""

LISTENING_STREAKS = f"""
WITH {_LISTENING_DAYS_CTES},
runs AS (
    SELECT user_id, min(day) AS first_day, max(day) AS last_day, count(*)::INT AS n
    FROM (SELECT *, day - (row_number() OVER (PARTITION BY user_id ORDER BY day))::INT AS run
          FROM days)
    GROUP BY user_id, run)
SELECT user_id, count(*)::INT AS n_streaks, max(n) AS longest_days,
       first(first_day ORDER BY n DESC, first_day) AS longest_start,
       coalesce(max(n) FILTER (last_day = (SELECT max(day) FROM days)), 0) AS current_days
FROM runs GROUP BY 1"""

PLATFORM_USAGE = r"""
SELECT coalesce(nullif(trim(regexp_extract(user_agent, '\(([^;)]*)', 1), ' '), ''), 'unknown')
           AS platform,
       count(*) AS requests, count(*) FILTER (page = 'NextSong') AS plays,
       count(DISTINCT user_id) AS n_users, count(*) FILTER (status >= 400) AS failures,
       failures / requests AS failure_rate
FROM activity_log GROUP BY 1"""

SESSION_SUMMARIES = f"""
WITH {ROUNDED_SOURCE_CTES}
SELECT user_id, session_id, min(moment) AS start_time, max(moment) AS end_time,
       count(*) AS n_events, count(*) FILTER (page = 'NextSong') AS plays,
       first(page ORDER BY moment, item_in_session NULLS FIRST, page NULLS FIRST) AS entry_page,
       first(page ORDER BY moment DESC, item_in_session DESC, page DESC) AS exit_page
FROM (SELECT DISTINCT user_id, session_id, moment, item_in_session, page FROM ev)
WHERE user_id NOT NULL AND session_id NOT NULL AND moment NOT NULL GROUP BY 1, 2"""

SKIP_RATES = """
WITH started AS (
    SELECT DISTINCT session_id, item_in_session::BIGINT AS item, ts, artist, song FROM activity_log
    WHERE page = 'NextSong' AND session_id NOT NULL AND item_in_session NOT NULL AND ts NOT NULL
      AND artist NOT NULL AND song NOT NULL),
gaps AS (
    SELECT artist, song, (
        SELECT min(n.ts) FROM activity_log n
        WHERE n.session_id = p.session_id AND n.item_in_session = p.item + 1 AND n.ts >= p.ts
    ) - ts AS gap
    FROM started p)
SELECT artist, song, count(*) AS plays, count(gap) AS followed,
       count(*) FILTER (gap < 30000) AS skipped, skipped / nullif(followed, 0) AS skip_rate
FROM gaps GROUP BY 1, 2"""

DAILY_PEAK_CONCURRENCY = f"""
WITH {ROUNDED_SOURCE_CTES},
runs AS (
    SELECT ts, ts + length::BIGINT * 1000 AS stop FROM plays WHERE ts NOT NULL AND length >= 1),
steps(ms, step) AS (
    SELECT ts, 1 FROM runs UNION ALL SELECT stop, -1 FROM runs
    UNION ALL
    SELECT unnest(generate_series(min(ts) // 86400000, max(stop) // 86400000)) * 86400000, 0
    FROM runs),
levels AS (
    SELECT make_timestamp(ms * 1000) AS moment, sum(sum(step)) OVER (ORDER BY ms) AS playing
    FROM steps GROUP BY ms)
SELECT moment::DATE AS play_date, max(playing)::BIGINT AS peak_plays,
       first(moment ORDER BY playing DESC, moment) AS peak_at
FROM levels WHERE playing > 0 GROUP BY 1"""

OVERLAPPING_SESSIONS = """
WITH timed AS (FROM activity_log WHERE user_id NOT NULL AND session_id NOT NULL AND ts NOT NULL),
spans AS (SELECT user_id, session_id, min(ts) AS lo, max(ts) AS hi FROM timed GROUP BY ALL),
judged AS (
    SELECT a.user_id, a.session_id, count(*) > 1 AS shared,
           count(*) FILTER (b.lo <= a.lo) AS open_at_start
    FROM spans a JOIN spans b ON a.user_id = b.user_id AND a.lo <= b.hi AND b.lo <= a.hi
    GROUP BY 1, 2)
SELECT user_id, count(DISTINCT session_id) AS n_sessions,
       count(DISTINCT session_id) FILTER (shared) AS overlapping_sessions,
       max(open_at_start) AS peak_sessions,
       count(DISTINCT location) FILTER (shared AND location <> '') AS n_locations
FROM judged JOIN timed USING (user_id, session_id) GROUP BY 1 HAVING bool_or(shared)"""


def _funnel_stage_subquery(name: str, previous: str, condition: str) -> str:
    return f"""(SELECT min(moment) FROM ev
        WHERE ev.user_id = u.user_id AND moment >= {previous} AND {condition}) AS {name}"""


FUNNEL = f"""
WITH {ROUNDED_SOURCE_CTES},
s1 AS (SELECT user_id, min(moment) AS free_play_at FROM plays
       WHERE level = 'free' AND user_id NOT NULL AND ts NOT NULL GROUP BY 1),
s2 AS (SELECT *, {_funnel_stage_subquery("viewed_at", "free_play_at", "page = 'Upgrade'")} FROM s1 u),
s3 AS (SELECT *, {_funnel_stage_subquery("submitted_at", "viewed_at", "page = 'Submit Upgrade'")} FROM s2 u),
s4 AS (
    SELECT *, {_funnel_stage_subquery("paid_play_at", "submitted_at", "page = 'NextSong' AND level = 'paid'")}
    FROM s3 u)
SELECT *, list_count([free_play_at, viewed_at, submitted_at, paid_play_at])::INT AS stages_reached
FROM s4"""

LISTENING_BEFORE_UPGRADES = f"""
WITH {ROUNDED_SOURCE_CTES}
SELECT u.user_id, upgraded_at, artist, song, moment AS played_at,
       count(moment) FILTER (moment >= upgraded_at - INTERVAL 168 HOUR) OVER w AS plays_7d
FROM (SELECT DISTINCT user_id, moment AS upgraded_at FROM ev
      WHERE page = 'Submit Upgrade' AND user_id NOT NULL AND ts NOT NULL) u
LEFT JOIN (FROM plays WHERE artist NOT NULL AND song NOT NULL) p
  ON p.user_id = u.user_id AND moment <= upgraded_at
WINDOW w AS (PARTITION BY u.user_id, upgraded_at)
QUALIFY row_number() OVER (w ORDER BY moment DESC, artist DESC, song DESC) = 1"""
