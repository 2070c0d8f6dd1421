"""DuckDB reference queries that give the expected output of this package's jobs in tests.

Fact queries omit ``songplay_id`` where any unique value is valid.
"""

from playmart.operators.sql import ARTIST_COLUMNS, MATCH_CONDITION
from playmart.sources.sql import (
    PARSED_RECORDS_CTES,
    ROUNDED_SOURCE_CTES,
    parse_number_sql,
)

_STAR_TABLE_NAMES = ("users", "songs", "artists", "time", "songplays")

# Parse the raw JSON sources into the same CTE names that ROUNDED_SOURCE_CTES uses for typed ones.
_DECODED_JSON_CTES = f"""{PARSED_RECORDS_CTES},
ev AS (SELECT *, make_timestamp({parse_number_sql("ts", "BIGINT")} * 1000) AS moment FROM good_logs),
plays AS (SELECT * FROM ev WHERE page = 'NextSong'),
cat AS (SELECT * FROM good_songs)"""

# Candidate rows for each table, before null and existing keys are filtered out.
_CANDIDATE_ROWS_CTES = f"""
for_users AS (SELECT user_id, first_name, last_name, gender, level FROM plays),
for_songs AS (SELECT DISTINCT song_id, title, artist_id, year, duration FROM cat),
for_artists AS (SELECT DISTINCT {ARTIST_COLUMNS} FROM cat),
for_time AS (
    SELECT moment AS start_time, hour(moment)::INT AS hour, day(moment)::INT AS day,
           week(moment)::INT AS week, month(moment)::VARCHAR AS month, year(moment)::INT AS year,
           dayofweek(moment)::INT AS weekday
    FROM ev),
for_songplays AS (
    SELECT moment AS start_time, user_id, level, song_id, artist_id, session_id, location,
           user_agent
    FROM plays p JOIN cat c ON {MATCH_CONDITION}),
offers(table_name, required_column, offered, total, distinct_keys) AS (
    SELECT 'users', 'user_id', count(*), count(user_id), count(DISTINCT user_id) FROM for_users
    UNION ALL
    SELECT 'songs', 'song_id', count(*), count(song_id), count(DISTINCT song_id) FROM for_songs
    UNION ALL
    SELECT 'artists', NULL, count(*), count(*), count(DISTINCT artist_id) FROM for_artists
    UNION ALL
    SELECT 'time', 'start_time', count(*), count(start_time), count(DISTINCT start_time)
    FROM for_time
    UNION ALL
    SELECT 'songplays', NULL, count(*), count(*), count(*) FROM for_songplays),
first_load AS (
    SELECT table_name, total FROM offers
    UNION ALL SELECT 'staging_events', count(*) FROM ev
    UNION ALL SELECT 'staging_songs', count(*) FROM cat)"""

# Rows that an incremental load inserts on top of the prior tables.
_NEW_ROWS_CTES = """
new_users AS (
    SELECT * FROM for_users
    WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM prior_users)),
new_songs AS (
    SELECT * FROM for_songs
    WHERE song_id IS NOT NULL AND song_id NOT IN (SELECT song_id FROM prior_songs)),
new_artists AS (
    SELECT * FROM for_artists WHERE artist_id NOT IN (SELECT artist_id FROM prior_artists)),
new_time AS (SELECT * FROM for_time WHERE start_time IS NOT NULL),
new_songplays AS (SELECT * FROM for_songplays)"""

_LOAD_CTES = f"WITH {ROUNDED_SOURCE_CTES}, {_CANDIDATE_ROWS_CTES}, {_NEW_ROWS_CTES}"
_JSON_LOAD_CTES = f"WITH {_DECODED_JSON_CTES}, {_CANDIDATE_ROWS_CTES}"

_PRIOR_COUNTS = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS total FROM prior_{name}"
    for name in _STAR_TABLE_NAMES
)

_PRIOR_ROWS = " ".join(
    f"UNION ALL BY NAME SELECT '{name}' AS table_name, * FROM prior_{name}"
    for name in _STAR_TABLE_NAMES
)

ARCHIVED_ROW_COUNTS = f"""
{_PRIOR_COUNTS}
UNION ALL SELECT 'staging_events', count(*) FROM activity_log
UNION ALL SELECT 'staging_songs', count(*) FROM song_catalog"""

RESET_REPORT = f"""
SELECT table_name, column_names, required_column, total AS rows_before, 0::BIGINT AS rows_after
FROM ({ARCHIVED_ROW_COUNTS}) JOIN (VALUES
    ('staging_events', 'artist,auth,first_name,gender,item_in_session,last_name,length,level,'
        || 'location,method,page,registration,session_id,song,status,ts,user_agent,user_id', NULL),
    ('staging_songs', 'num_songs,artist_id,artist_latitude,artist_longitude,artist_location,'
        || 'artist_name,song_id,title,duration,year', NULL),
    ('users', 'user_id,first_name,last_name,gender,level', 'user_id'),
    ('songs', 'song_id,title,artist_id,year,duration', 'song_id'),
    ('artists', 'artist_id,name,location,lattitude,longitude', NULL),
    ('time', 'start_time,hour,day,week,month,year,weekday', 'start_time'),
    ('songplays', 'songplay_id,start_time,user_id,level,song_id,artist_id,session_id,location,'
        || 'user_agent', NULL)
) declared(table_name, column_names, required_column) USING (table_name)"""

COUNTS_AFTER_CREATE = f"""
{_PRIOR_COUNTS} UNION ALL SELECT 'staging_events', 0 UNION ALL SELECT 'staging_songs', 0"""

DROP_REPORT = f"""
SELECT table_name, total AS rows_dropped, false AS still_exists
FROM ({_PRIOR_COUNTS}
      UNION ALL SELECT 'staging_events', NULL UNION ALL SELECT 'staging_songs', NULL)"""

STAGED_EVENTS = f"""
WITH {ROUNDED_SOURCE_CTES} SELECT * EXCLUDE (file_date, moment, day) REPLACE (ts::VARCHAR AS ts) FROM ev"""

STAGING_REPORT = f"""
WITH {PARSED_RECORDS_CTES},
counts(table_name, rows_before, rows_loaded, rows_rejected) AS (
    SELECT 'staging_events', (SELECT count(*) FROM activity_log), count(*) - count(reason),
           count(reason)
    FROM log_records
    UNION ALL
    SELECT 'staging_songs', (SELECT count(*) FROM song_catalog), count(*) - count(reason),
           count(reason)
    FROM song_records)
SELECT *, rows_before + rows_loaded AS rows_after FROM counts"""

FILE_VALIDATION_REPORT = f"""
WITH {PARSED_RECORDS_CTES}
SELECT file_path, count(line_no) AS n_records, count(reason) AS bad_records,
       min(line_no) FILTER (reason IS NOT NULL) AS first_bad_line,
       CASE WHEN count(reason) = 0 THEN count(line_no) ELSE 0 END AS rows_loaded
FROM (SELECT DISTINCT file_path FROM log_lines) LEFT JOIN log_records USING (file_path)
GROUP BY file_path"""

FIRST_LOAD_REPORT = f"""
{_LOAD_CTES} SELECT table_name, total, offered - total AS rejected, distinct_keys FROM offers"""

INCREMENTAL_LOAD_REPORT = f"""
{_LOAD_CTES}
SELECT table_name, total AS rows_before, rows_added, total + rows_added AS rows_after
FROM ({_PRIOR_COUNTS}) JOIN (
    {" UNION ALL ".join(f"SELECT '{name}', count(*) FROM new_{name}" for name in _STAR_TABLE_NAMES)}
) gains(table_name, rows_added) USING (table_name)"""

FACTS = f"{_LOAD_CTES} SELECT * FROM for_songplays"

FACTS_FROM_JSON = f"{_JSON_LOAD_CTES} SELECT * FROM for_songplays"

COUNTS_FROM_JSON = f"{_JSON_LOAD_CTES} SELECT * FROM first_load"

COUNTS_AFTER_RESTART = f"""
{_LOAD_CTES}
SELECT table_name, CASE WHEN table_name IN ('time', 'songplays') THEN 2 ELSE 1 END
       AS finished_in_run, total
FROM first_load"""

COUNTS_OF_TWO_LOADS = f"""
{_LOAD_CTES}
SELECT 1 AS run_no, table_name, total FROM first_load
UNION ALL
SELECT 2, table_name, total * CASE WHEN table_name LIKE 'staging%' THEN 2
    WHEN table_name = 'time' THEN 3 WHEN table_name = 'songplays' THEN 5 ELSE 1 END
FROM first_load"""


def _monthly_inserts_ctes(onto_prior: bool) -> str:
    """Return CTEs defining ``gains``: the keys of each star schema row a monthly load inserts."""
    return f"""{ROUNDED_SOURCE_CTES},
known_artists AS (SELECT artist_id FROM prior_artists WHERE {onto_prior}),
e AS (SELECT *, date_trunc('month', file_date)::DATE AS m FROM ev),
c AS (SELECT *, date_trunc('month', file_date)::DATE AS m FROM cat),
p AS (SELECT * FROM e WHERE page = 'NextSong'),
gains(table_name, m, user_id, song_id, artist_id, start_time) AS (
    SELECT 'users', m, user_id, NULL, NULL, NULL FROM p
    WHERE user_id IS NOT NULL
      AND user_id NOT IN (SELECT user_id FROM prior_users WHERE {onto_prior})
    QUALIFY m = min(m) OVER (PARTITION BY user_id)
    UNION ALL
    SELECT 'songs', m, NULL, song_id, NULL, NULL
    FROM (SELECT DISTINCT m, song_id, title, artist_id, year, duration FROM c)
    WHERE song_id IS NOT NULL
      AND song_id NOT IN (SELECT song_id FROM prior_songs WHERE {onto_prior})
    QUALIFY m = min(m) OVER (PARTITION BY song_id)
    UNION ALL
    SELECT 'artists', m, NULL, NULL, artist_id, NULL
    FROM (SELECT DISTINCT m, {ARTIST_COLUMNS} FROM c) WHERE artist_id NOT IN (FROM known_artists)
    QUALIFY m = (SELECT min(m) FROM c) OR (
        artist_id IS NOT NULL AND m = min(m) OVER (PARTITION BY artist_id)
        AND (EXISTS (FROM known_artists)
             OR NOT EXISTS (FROM c WHERE artist_id IS NULL AND m = (SELECT min(m) FROM c))))
    UNION ALL
    SELECT 'time', m, NULL, NULL, NULL, moment FROM e WHERE ts IS NOT NULL
    UNION ALL
    SELECT 'songplays', p.m, user_id, song_id, artist_id, moment
    FROM p JOIN c ON {MATCH_CONDITION} AND c.m <= p.m)"""


ROLLBACK_COUNTS = f"""
WITH {_monthly_inserts_ctes(onto_prior=True)},
stored AS (
    SELECT coalesce(strftime(m, '%Y-%m'), 'prior') AS load_name, * FROM (
        FROM gains
        UNION ALL BY NAME SELECT 'staging_events' AS table_name, m FROM e
        UNION ALL BY NAME SELECT 'staging_songs' AS table_name, m FROM c
        {_PRIOR_ROWS})),
months AS (SELECT DISTINCT load_name FROM stored WHERE m IS NOT NULL),
undone AS (SELECT coalesce(max(load_name), '') FROM (FROM months ORDER BY load_name LIMIT 2)),
keys AS (
    SELECT load_name, table_name, unnest(['users', 'songs', 'artists', 'time']) AS dimension,
           unnest([user_id::VARCHAR, song_id, artist_id, start_time::VARCHAR]) AS key
    FROM stored),
lost AS (
    SELECT dimension, key FROM keys WHERE table_name = dimension
    GROUP BY ALL HAVING bool_and(load_name = (FROM undone))),
counted(load_name, table_name, n_rows, n_orphaned) AS (
    SELECT load_name, table_name, 1, 0 FROM stored
    UNION ALL
    SELECT load_name, dimension, 0, 1 FROM keys JOIN lost USING (dimension, key)
    WHERE table_name = 'songplays' AND load_name <> (FROM undone)
    UNION ALL
    SELECT load_name, unnest({[*_STAR_TABLE_NAMES, "staging_events", "staging_songs"]}), 0, 0
    FROM (FROM months UNION ALL SELECT 'prior'))
SELECT load_name, table_name, sum(n_rows)::BIGINT AS rows_before,
       if(load_name = (FROM undone), 0, rows_before) AS rows_after,
       sum(n_orphaned)::BIGINT AS orphaned_facts
FROM counted GROUP BY load_name, table_name"""

# Each month's audit result depends on earlier ones, so a recursive CTE processes months in order.
MONTHLY_AUDIT_RESULTS = f"""
WITH RECURSIVE {ROUNDED_SOURCE_CTES},
e AS (SELECT *, date_trunc('month', file_date)::DATE AS m FROM ev),
p AS (SELECT * FROM e WHERE page = 'NextSong'),
f AS (SELECT m, moment AS start_time, user_id, session_id FROM p JOIN cat c ON {MATCH_CONDITION}),
months AS (SELECT m, row_number() OVER (ORDER BY m) AS turn FROM (SELECT DISTINCT m FROM e)),
seen AS (
    SELECT start_time, user_id, session_id, list(coalesce(turn, 0)) AS turns
    FROM (FROM f JOIN months USING (m) UNION ALL BY NAME FROM prior_songplays) GROUP BY ALL),
drafts AS (
    SELECT m, turn, turns, f.m IS NOT NULL AS is_fact
    FROM months LEFT JOIN f USING (m) LEFT JOIN seen USING (start_time, user_id, session_id)),
verdicts(turn, m, draft_facts, repeated_facts, published, shown) AS (
    SELECT 0::BIGINT, NULL::DATE, 0::BIGINT, 0::BIGINT, true, [0::BIGINT]
    UNION ALL
    SELECT turn, m, n, r, 200 * r <= n, if(200 * r <= n, list_append(shown, turn), shown)
    FROM (
        SELECT d.turn, d.m, shown, count(*) FILTER (is_fact) AS n,
               count(*) FILTER (list_has_any(turns, shown)) AS r
        FROM verdicts v JOIN drafts d ON d.turn = v.turn + 1 GROUP BY ALL)),
kept AS (FROM e SEMI JOIN (FROM verdicts WHERE published) USING (m)),
new_users AS (
    SELECT m FROM kept ANTI JOIN prior_users USING (user_id)
    WHERE page = 'NextSong' AND user_id IS NOT NULL QUALIFY m = min(m) OVER (PARTITION BY user_id))
SELECT m AS batch_month, draft_facts, repeated_facts, published,
       (SELECT count(*) FROM kept WHERE m <= v.m) AS events_total,
       (SELECT count(*) FROM new_users WHERE m <= v.m)
           + (SELECT count(*) FROM prior_users) AS users_total,
       (SELECT count(ts) FROM kept WHERE m <= v.m)
           + (SELECT count(*) FROM prior_time) AS time_total,
       (sum(if(published, draft_facts, 0)) OVER (ORDER BY m))::BIGINT
           + (SELECT count(*) FROM prior_songplays) AS facts_total
FROM verdicts v WHERE turn > 0"""

MONTHLY_LOAD_COUNTS = f"""
WITH {_monthly_inserts_ctes(onto_prior=False)},
slots AS (
    SELECT m, unnest({list(_STAR_TABLE_NAMES)}) AS table_name
    FROM (SELECT m FROM e UNION SELECT m FROM c))
SELECT m AS batch_month, table_name, coalesce(n, 0) AS rows_added,
       (sum(coalesce(n, 0)) OVER (PARTITION BY table_name ORDER BY m))::BIGINT AS total
FROM slots
LEFT JOIN (SELECT table_name, m, count(*) AS n FROM gains GROUP BY ALL) USING (table_name, m)"""

NEW_USERS = f"{_LOAD_CTES} SELECT * FROM new_users"

NEW_SONGS = f"{_LOAD_CTES} SELECT * FROM new_songs"

NEW_ARTISTS = f"{_LOAD_CTES} SELECT * FROM new_artists"

EVENT_TIME_ROWS = f"{_LOAD_CTES} SELECT * FROM new_time"

NEW_TIME_ROWS = f"{_LOAD_CTES} SELECT DISTINCT * FROM new_time ANTI JOIN prior_time USING (start_time)"

NUMBERED_FACTS = f"""
{_LOAD_CTES}
SELECT (SELECT coalesce(max(songplay_id), 0) FROM prior_songplays) + row_number() OVER (
           ORDER BY start_time NULLS FIRST, user_id NULLS FIRST, session_id NULLS FIRST,
                    song_id NULLS FIRST, artist_id NULLS FIRST) AS songplay_id,
       start_time, user_id, session_id, song_id, artist_id
FROM for_songplays"""

STRICT_WRITE_REPORT = f"""
{_LOAD_CTES}
SELECT table_name, required_column, offered, offered - total AS violations,
       CASE WHEN offered = total THEN total ELSE 0 END AS rows_written
FROM offers WHERE table_name <> 'songplays'"""


def _key_diff_query(
    table: str, key: str, required: str = "true", ignored: str = ""
) -> str:
    return f"""
    SELECT '{table}' AS table_name, {key}::VARCHAR AS key_value, sum(n_old)::BIGINT AS old_rows,
           sum(n_new)::BIGINT AS new_rows, sum(least(n_old, n_new))::BIGINT AS common_rows
    FROM (
        SELECT * EXCLUDE (is_old), sum(is_old) AS n_old, sum(1 - is_old) AS n_new
        FROM (SELECT * {ignored}, 1 AS is_old FROM prior_{table}
              UNION ALL SELECT *, 0 FROM for_{table} WHERE {required} IS NOT NULL)
        GROUP BY ALL)
    GROUP BY ALL HAVING greatest(old_rows, new_rows) > common_rows"""


RELOAD_CHANGED_KEYS = _LOAD_CTES + " UNION ALL ".join(
    [
        _key_diff_query("users", "user_id", "user_id"),
        _key_diff_query("songs", "song_id", "song_id"),
        _key_diff_query("artists", "artist_id"),
        _key_diff_query("time", "epoch_us(start_time)", "start_time"),
        _key_diff_query(
            "songplays", "epoch_us(start_time)", ignored="EXCLUDE (songplay_id)"
        ),
    ]
)
