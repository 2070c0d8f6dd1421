"""DuckDB reference queries that the tests use to verify this package's job outputs."""

ARTIST_NAME_GROUPS = """
WITH RECURSIVE named AS (
    SELECT DISTINCT artist_id, nullif(lower(trim(artist_name, ' ')), '') AS name
    FROM song_catalog WHERE artist_id NOT NULL),
reach(artist_id, other) AS (
    SELECT artist_id, artist_id FROM named
    UNION
    SELECT r.artist_id, b.artist_id
    FROM reach r JOIN named a ON a.artist_id = r.other JOIN named b ON b.name = a.name)
SELECT artist_id, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY 1"""

ARTIST_PAGE_RANK = """
WITH RECURSIVE items AS (
    SELECT DISTINCT session_id, item_in_session::BIGINT AS item, artist FROM activity_log
    WHERE page = 'NextSong' AND session_id NOT NULL AND item NOT NULL AND artist NOT NULL),
edges AS MATERIALIZED (
    SELECT a.artist, b.artist AS follower, count(*) AS weight,
           count(*) / sum(count(*)) OVER (PARTITION BY a.artist) AS share
    FROM items a JOIN items b ON b.session_id = a.session_id AND b.item = a.item + 1
    WHERE a.artist <> b.artist GROUP BY 1, 2),
scores(pass, artist, score, n) AS (
    SELECT 0, artist, 1 / count(*) OVER (), count(*) OVER () FROM items GROUP BY artist
    UNION ALL
    SELECT pass + 1, s.artist,
           0.15 / n + 0.85 * (coalesce(received, 0) + (
               SELECT coalesce(sum(score), 0) FROM scores ANTI JOIN edges USING (artist)) / n), n
    FROM scores s LEFT JOIN (
        SELECT follower, sum(score * share) AS received
        FROM scores JOIN edges USING (artist) GROUP BY 1) ON follower = s.artist
    WHERE pass < 20)
SELECT artist, score,
       (SELECT coalesce(sum(weight), 0) FROM edges WHERE follower = s.artist)::BIGINT AS in_weight
FROM scores s WHERE pass = 20"""

COOCCURRING_ARTISTS = """
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY artist) AS sessions
    FROM (SELECT DISTINCT user_id, session_id, artist FROM activity_log
          WHERE page = 'NextSong' AND user_id NOT NULL AND session_id NOT NULL AND artist NOT NULL))
SELECT a.artist AS artist_a, b.artist AS artist_b, count(*) AS sessions_both,
       a.sessions AS sessions_a, b.sessions AS sessions_b,
       count(*) * (SELECT count(DISTINCT (user_id, session_id)) FROM members)
           / (a.sessions * b.sessions) AS lift
FROM members a JOIN members b USING (user_id, session_id) WHERE a.artist < b.artist
GROUP BY 1, 2, 4, 5 HAVING count(*) >= 3"""

SIMILAR_LISTENERS = """
WITH heard AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS n
    FROM (SELECT DISTINCT user_id, artist, song FROM activity_log
          WHERE page = 'NextSong' AND user_id NOT NULL AND artist NOT NULL AND song NOT NULL)
    QUALIFY n >= 5)
SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS shared_tracks,
       count(*) / (a.n + b.n - count(*)) AS similarity
FROM heard a JOIN heard b USING (artist, song) WHERE a.user_id < b.user_id
GROUP BY 1, 2, a.n, b.n HAVING similarity >= 0.5"""
