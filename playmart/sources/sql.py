"""DuckDB reference queries that the tests compare this package's job output against."""

from __future__ import annotations

# CTEs for the dataset's events and catalog, with numeric columns rounded.
ROUNDED_SOURCE_CTES = """
ev AS (
    SELECT * REPLACE (TRY_CAST(round(length) AS DECIMAL(18, 0)) AS length),
           make_timestamp(ts * 1000) AS moment, make_timestamp(ts * 1000)::DATE AS day
    FROM activity_log),
plays AS (SELECT * FROM ev WHERE page = 'NextSong'),
cat AS (
    SELECT * REPLACE (
        TRY_CAST(round(artist_latitude) AS DECIMAL(18, 0)) AS artist_latitude,
        TRY_CAST(round(artist_longitude) AS DECIMAL(18, 0)) AS artist_longitude,
        TRY_CAST(round(duration) AS DECIMAL(18, 0)) AS duration)
    FROM song_catalog)"""

# (column name, JSON key, SQL type) for each field of the log and song records.
LOG_FIELDS = [
    ("artist", "artist", "VARCHAR"),
    ("auth", "auth", "VARCHAR"),
    ("first_name", "firstName", "VARCHAR"),
    ("gender", "gender", "VARCHAR"),
    ("item_in_session", "itemInSession", "INTEGER"),
    ("last_name", "lastName", "VARCHAR"),
    ("length", "length", "DECIMAL(18, 0)"),
    ("level", "level", "VARCHAR"),
    ("location", "location", "VARCHAR"),
    ("method", "method", "VARCHAR"),
    ("page", "page", "VARCHAR"),
    ("registration", "registration", "DOUBLE"),
    ("session_id", "sessionId", "BIGINT"),
    ("song", "song", "VARCHAR"),
    ("status", "status", "INTEGER"),
    ("ts", "ts", "VARCHAR"),
    ("user_agent", "userAgent", "VARCHAR"),
    ("user_id", "userId", "BIGINT"),
]
SONG_FIELDS = [
    ("num_songs", "num_songs", "INTEGER"),
    ("artist_id", "artist_id", "VARCHAR"),
    ("artist_latitude", "artist_latitude", "DECIMAL(18, 0)"),
    ("artist_longitude", "artist_longitude", "DECIMAL(18, 0)"),
    ("artist_location", "artist_location", "VARCHAR"),
    ("artist_name", "artist_name", "VARCHAR"),
    ("song_id", "song_id", "VARCHAR"),
    ("title", "title", "VARCHAR"),
    ("duration", "duration", "DECIMAL(18, 0)"),
    ("year", "year", "INTEGER"),
]


def parse_number_sql(expr: str, sql_type: str) -> str:
    """Build SQL that casts ``expr`` to the numeric ``sql_type``, yielding null if it is invalid."""
    is_valid = (
        rf"regexp_full_match(trim({expr}), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')"
    )
    is_valid += f" AND isfinite(TRY_CAST({expr} AS DOUBLE))"
    if sql_type in ("INTEGER", "BIGINT"):
        is_valid += f" AND TRY_CAST({expr} AS DOUBLE) % 1 = 0"
    return f"CASE WHEN {is_valid} THEN TRY_CAST(trim({expr}) AS {sql_type}) END"


def typed_records_query(
    table: str, line_no: str, fields: list[tuple[str, str, str]]
) -> str:
    """Build a query that parses raw records into typed ``fields`` plus any rejection reason."""
    select_exprs, bad_key_exprs = [], []
    for name, key, sql_type in fields:
        text = f"json_extract_string(doc, '$.{key}')"
        value = text if sql_type == "VARCHAR" else parse_number_sql(text, sql_type)
        select_exprs.append(f"{value} AS {name}")
        if sql_type != "VARCHAR":
            bad_key_exprs.append(
                f"CASE WHEN trim({text}) <> '' AND ({value}) IS NULL THEN '{key}' END"
            )
    too_long = "length(gender) > 1" if table == "log_lines" else "false"
    return f"""
    SELECT *,
           CASE WHEN doc IS NULL THEN 'not_json_object' WHEN bad_key IS NOT NULL THEN 'bad_number'
                WHEN {too_long} THEN 'too_long' END AS reason,
           coalesce(bad_key, CASE WHEN {too_long} THEN 'gender' END) AS field_name
    FROM (
        SELECT file_path, {line_no} AS line_no, doc, {", ".join(select_exprs)},
               list_min([{", ".join(bad_key_exprs)}]) AS bad_key
        FROM (
            SELECT *, CASE WHEN json_valid(body) THEN
                      CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS doc
            FROM {table} WHERE trim(body) <> ''))"""


# CTEs for all parsed records with their rejection reason, and for the valid records only.
PARSED_RECORDS_CTES = f"""
log_records AS ({typed_records_query("log_lines", "line_no", LOG_FIELDS)}),
song_records AS ({typed_records_query("song_files", "1::BIGINT", SONG_FIELDS)}),
good_logs AS (
    SELECT {", ".join(field[0] for field in LOG_FIELDS)} FROM log_records WHERE reason IS NULL),
good_songs AS (
    SELECT {", ".join(field[0] for field in SONG_FIELDS)} FROM song_records WHERE reason IS NULL)"""

VALID_LOG_RECORDS = f"WITH {PARSED_RECORDS_CTES} SELECT * FROM good_logs"

VALID_SONG_RECORDS = f"WITH {PARSED_RECORDS_CTES} SELECT * FROM good_songs"

TYPED_LOG_RECORDS = f"WITH {PARSED_RECORDS_CTES} SELECT * EXCLUDE (doc, bad_key, field_name) FROM log_records"
