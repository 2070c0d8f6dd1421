"""DuckDB reference queries that give the expected output of this package's jobs in tests."""

from playmart.operators.sql import MATCH_CONDITION
from playmart.schemas import DIMENSION_KEYS
from playmart.sources.sql import (
    LOG_FIELDS,
    PARSED_RECORDS_CTES,
    ROUNDED_SOURCE_CTES,
    SONG_FIELDS,
)

BAD_RECORDS = f"""
WITH {PARSED_RECORDS_CTES}
SELECT 'log_lines' AS source, file_path, line_no, reason, field_name
FROM log_records WHERE reason IS NOT NULL
UNION ALL
SELECT 'song_files', file_path, line_no, reason, field_name
FROM song_records WHERE reason IS NOT NULL"""

JSON_KEY_PROFILE = f"""
WITH {PARSED_RECORDS_CTES},
docs AS (
    SELECT 'log_lines' AS source, file_path, doc, {[key for _, key, _ in LOG_FIELDS]} AS declared
    FROM log_records
    UNION ALL
    SELECT 'song_files', file_path, doc, {[key for _, key, _ in SONG_FIELDS]} FROM song_records)
SELECT source, json_key,
       CASE json_type(doc, '/' || json_key) WHEN 'VARCHAR' THEN 'string' WHEN 'NULL' THEN 'null'
            WHEN 'BOOLEAN' THEN 'boolean' WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object'
            ELSE 'number' END AS value_type,
       count(*) AS n_records, count(DISTINCT file_path) AS n_files,
       list_contains(declared, json_key) AS is_declared
FROM (SELECT *, unnest(list_distinct(json_keys(doc))) AS json_key FROM docs)
GROUP BY ALL"""

COLUMN_PROFILES = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{name}' AS column_name,
           coalesce(sum(n), 0)::BIGINT AS n_rows,
           coalesce(sum(n) FILTER (v IS NULL), 0)::BIGINT AS n_null,
           coalesce(sum(n) FILTER (v::VARCHAR = ''), 0)::BIGINT AS n_empty,
           count(v) AS n_distinct, coalesce(max(n) FILTER (v IS NOT NULL), 0) AS top_count
    FROM (SELECT {name} AS v, count(*) AS n FROM {table} GROUP BY 1)"""
    for table, fields in (("activity_log", LOG_FIELDS), ("song_catalog", SONG_FIELDS))
    for name, _, _ in fields
)

DELIVERY_DELAYS = f"""
SELECT file_date, count(*) AS n_rows, count(*) - count(ts) AS undated_rows,
       count(*) FILTER (delay >= 1) AS late_rows, max(delay)::INT AS max_delay_days,
       count(*) FILTER (file_date > first_filed) AS redelivered_rows
FROM (
    SELECT *, file_date - make_timestamp(ts * 1000)::DATE AS delay,
           min(file_date) OVER (PARTITION BY {", ".join(name for name, _, _ in LOG_FIELDS)})
               AS first_filed
    FROM activity_log)
GROUP BY file_date"""

MISSING_ITEM_RANGES = """
SELECT session_id, expected AS first_missing, item - 1 AS last_missing, item - expected AS n_missing
FROM (
    SELECT *, lag(item, 1, -1) OVER (PARTITION BY session_id ORDER BY item) + 1 AS expected
    FROM (SELECT DISTINCT session_id, item_in_session AS item FROM activity_log
          WHERE session_id IS NOT NULL AND item_in_session >= 0))
WHERE item > expected"""

DUPLICATE_KEY_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS table_name, (SELECT count(*) FROM prior_{name}) AS n_rows,
           count(*) AS n_keys, count(*) FILTER (n > 1) AS repeated_keys,
           count(*) FILTER (versions > 1) AS conflicting_keys,
           coalesce(max(n), 0) AS max_rows_per_key,
           (SELECT count(*) FROM prior_songplays JOIN prior_{name} USING ({key})) AS joined_rows
    FROM (SELECT count(*) AS n, count(DISTINCT d) AS versions FROM prior_{name} d
          WHERE {key} IS NOT NULL GROUP BY {key})"""
    for name, key in DIMENSION_KEYS.items()
)

ORPHAN_KEYS = " UNION ALL ".join(
    f"""
    SELECT songplay_id, '{name}' AS table_name,
           CASE WHEN {key} IS NULL THEN 'null_key' ELSE 'missing' END AS problem
    FROM prior_songplays ANTI JOIN prior_{name} USING ({key})"""
    for name, key in DIMENSION_KEYS.items()
)

DAILY_RECONCILIATION = f"""
WITH {ROUNDED_SOURCE_CTES},
counted AS (SELECT day, (SELECT count(*) FROM cat c WHERE {MATCH_CONDITION}) AS n FROM plays p),
unrounded AS (
    SELECT make_timestamp(ts * 1000)::DATE AS day, count(*) AS n
    FROM activity_log p JOIN song_catalog c ON {MATCH_CONDITION} WHERE page = 'NextSong' GROUP BY 1)
SELECT counted.day AS play_date, count(*) AS plays, count(*) FILTER (counted.n = 0) AS unmatched,
       count(*) FILTER (counted.n = 1) AS matched_once,
       count(*) FILTER (counted.n > 1) AS matched_many, sum(counted.n)::BIGINT AS fact_rows,
       coalesce(max(unrounded.n), 0) AS fact_rows_unrounded
FROM counted LEFT JOIN unrounded ON counted.day IS NOT DISTINCT FROM unrounded.day
GROUP BY 1"""

UNMATCHED_TRACKS = f"""
WITH {ROUNDED_SOURCE_CTES}
SELECT artist, song, length::BIGINT AS length_seconds,
       CASE WHEN artist IS NULL OR song IS NULL OR length IS NULL THEN 'null_field'
            WHEN NOT EXISTS (FROM cat WHERE artist_name = artist) THEN 'unknown_artist'
            WHEN NOT EXISTS (FROM cat WHERE artist_name = artist AND title = song)
                THEN 'unknown_title'
            ELSE 'other_duration' END AS reason,
       plays, listeners
FROM (SELECT artist, song, length, count(*) AS plays, count(DISTINCT user_id) AS listeners
      FROM plays p ANTI JOIN cat c ON {MATCH_CONDITION} GROUP BY ALL)"""

_NORMALIZE_TEMPLATE = (
    r"trim(regexp_replace(lower(nfc_normalize({})), '[\t-\r\x85\pZ]+', ' ', 'g'))"
)

# DuckDB's levenshtein counts bytes, so check for a single edit explicitly on code points.
_WITHIN_ONE_EDIT = """list_bool_or(list_transform(range(0, greatest(length(a), length(b))), lambda i:
    left(a, i) = left(b, i) AND (substr(a, i + 2) IN (substr(b, i + 1), substr(b, i + 2))
                                 OR substr(a, i + 1) = substr(b, i + 2))))"""

FUZZY_MATCHES = f"""
WITH {ROUNDED_SOURCE_CTES},
missed AS (
    SELECT artist, song, length::BIGINT AS length_seconds, count(*) AS plays,
           {_NORMALIZE_TEMPLATE.format("artist")} AS name, {_NORMALIZE_TEMPLATE.format("song")} AS a
    FROM plays p ANTI JOIN cat c ON {MATCH_CONDITION} GROUP BY ALL),
songs AS (
    SELECT song_id, duration, {_NORMALIZE_TEMPLATE.format("artist_name")} AS name,
           {_NORMALIZE_TEMPLATE.format("title")} AS b
    FROM cat WHERE song_id IS NOT NULL AND title IS NOT NULL)
SELECT artist, song, length_seconds, song_id, (a <> b)::INT AS title_edits,
       abs(duration - length_seconds)::INT AS seconds_off, plays
FROM missed JOIN songs USING (name)
WHERE abs(duration - length_seconds) <= 3 AND (a = b OR {_WITHIN_ONE_EDIT})
QUALIFY row_number() OVER (
    PARTITION BY artist, song, length_seconds ORDER BY title_edits, seconds_off, song_id) = 1"""
