"""DuckDB reference queries that the tests compare with the output of this package's jobs."""

_MASKED = r"""CASE WHEN ts BETWEEN 0 AND 99999999999999 THEN regexp_replace(
    lpad(ts::VARCHAR, 14, '0'), '(....)(..)(..)(..)(..)(..)', '\1-\2-\3 \4:\5:\6') END"""

MASKED_DIGITS = f"SELECT ts, {_MASKED} AS masked FROM activity_log"

EVENT_TIMES = "SELECT ts, make_timestamp(ts * 1000) AS start_time FROM activity_log"

FACT_CALENDAR_PARTS = """
SELECT songplay_id, start_time, hour(start_time)::INT AS hour, day(start_time)::INT AS day,
       week(start_time)::INT AS week, month(start_time)::INT AS month,
       year(start_time)::INT AS year, dayofweek(start_time)::INT AS weekday
FROM prior_songplays"""

BOTH_DECODINGS = f"""
SELECT ts, masked,
       CASE WHEN masked NOT LIKE '0000%'
            THEN epoch(try_strptime(masked, '%Y-%m-%d %H:%M:%S'))::BIGINT END AS mask_seconds,
       make_timestamp(ts * 1000) AS epoch_time
FROM (SELECT DISTINCT ts, {_MASKED} AS masked FROM activity_log WHERE ts IS NOT NULL)"""
