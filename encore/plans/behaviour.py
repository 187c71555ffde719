"""Sessions, habits, listening graphs and approximate reports over the activity log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import graph, listening, sequences, similarity, sketches
from encore.plans.inputs import listen_events


def sessionize_by_gap(spark: SparkSession, root: str) -> DataFrame:
    """Listening sessions derived from 30-minute inactivity gaps per account."""
    return sequences.sessionize_by_gap(listen_events(spark, root))


def session_length_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact nearest-rank median, 90th and 99th percentile and mean of logged-in session lengths."""
    sessions = sequences.logged_in_sessions(listen_events(spark, root)).select("length_ms").persist()
    stats = sessions.agg(F.count(F.lit(1)).alias("n"), F.avg("length_ms").alias("mean")).first()
    n = stats.n
    if n == 0:
        values = [None, None, None]
    else:
        ranks = [sequences.nearest_rank(n, p) for p in (50, 90, 99)]
        values = [v / 1000.0 for v in sequences.exact_rank_values(sessions, "length_ms", ranks)]
    sessions.unpersist()
    row = [(n, *values, None if stats.mean is None else stats.mean / 1000.0)]
    return spark.createDataFrame(row, "sessions bigint, p50 double, p90 double, p99 double, mean double")


def listening_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Each account's longest run of consecutive days with plays."""
    return sequences.listening_streaks(listen_events(spark, root))


def user_level_history(spark: SparkSession, root: str) -> DataFrame:
    """Free and paid periods of every account, as a slowly changing dimension."""
    return sequences.user_level_history(listen_events(spark, root))


def page_flow_rank(spark: SparkSession, root: str) -> DataFrame:
    """Random-walk score of app pages over page-to-page moves within sessions."""
    return graph.page_flow_rank(listen_events(spark, root))


def artist_transition_rank(spark: SparkSession, root: str) -> DataFrame:
    """Random-walk score of artists over artist changes within sessions."""
    return graph.artist_transition_rank(listen_events(spark, root))


def coplay_components(spark: SparkSession, root: str) -> DataFrame:
    """Clusters of titles connected through shared sessions."""
    return graph.coplay_components(listen_events(spark, root))


def coplayed_song_pairs(spark: SparkSession, root: str, min_sessions: int = 3) -> DataFrame:
    """Pairs of titles heard in the same sessions, at least `min_sessions` times."""
    return graph.coplayed_song_pairs(listen_events(spark, root), min_sessions)


def approx_listeners_per_song(spark: SparkSession, root: str) -> DataFrame:
    """Plays and estimated distinct listeners of every played title."""
    return sketches.approx_listeners_per_song(listen_events(spark, root))


def approx_daily_unique_users(spark: SparkSession, root: str) -> DataFrame:
    """Events and estimated distinct active accounts per day."""
    return sketches.approx_daily_unique_users(listen_events(spark, root))


def approx_session_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles and tail percentiles of logged-in session length."""
    return sketches.approx_session_length_quantiles(listen_events(spark, root))


def approx_heavy_hitter_titles(spark: SparkSession, root: str) -> DataFrame:
    """Titles with at least a thousandth of all plays, with estimated play counts."""
    return sketches.approx_heavy_hitter_titles(listen_events(spark, root))


def session_funnel(spark: SparkSession, root: str) -> DataFrame:
    """How far each session gets from the home page to a play to a thumbs-up."""
    return listening.session_funnel(listen_events(spark, root))


def song_completion(spark: SparkSession, root: str) -> DataFrame:
    """How much of each title listeners hear before they move on."""
    return listening.song_completion(listen_events(spark, root))


def peak_concurrent_listeners(spark: SparkSession, root: str) -> DataFrame:
    """The most accounts listening in one second of each day, and the first such second."""
    return listening.peak_concurrent_listeners(listen_events(spark, root))


def artist_similarity(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """For each artist, the k artists whose listeners overlap most with its own."""
    return similarity.artist_similarity(listen_events(spark, root), k)


# Reference SQL (DuckDB, tables as views named after them) ----------------------------------

SESSIONIZE_BY_GAP_SQL = """
WITH r AS (SELECT userId, ts, page, lag(ts) OVER (PARTITION BY userId ORDER BY ts) AS pts
           FROM listen_events WHERE userId IS NOT NULL),
f AS (SELECT *, CASE WHEN pts IS NULL OR ts - pts > 1800000 THEN 1 ELSE 0 END AS o FROM r),
g AS (SELECT *, sum(o) OVER (PARTITION BY userId ORDER BY ts, o DESC ROWS UNBOUNDED PRECEDING) AS seq FROM f)
SELECT CAST(userId AS BIGINT) AS user_id, CAST(seq AS INTEGER) AS session_seq, min(ts) AS start_ts, max(ts) AS end_ts,
       count(*) AS events, count(*) FILTER (WHERE page = 'NextSong') AS plays
FROM g GROUP BY userId, seq
"""

SESSION_LENGTH_PERCENTILES_SQL = """
WITH s AS (SELECT max(ts) - min(ts) AS ms FROM listen_events WHERE userId IS NOT NULL GROUP BY userId, sessionId),
r AS (SELECT ms, row_number() OVER (ORDER BY ms) AS rn, count(*) OVER () AS n FROM s)
SELECT CAST(max(n) AS BIGINT) AS sessions,
       min(ms) FILTER (WHERE rn >= (50 * n + 99) // 100) / 1000.0 AS p50,
       min(ms) FILTER (WHERE rn >= (90 * n + 99) // 100) / 1000.0 AS p90,
       min(ms) FILTER (WHERE rn >= (99 * n + 99) // 100) / 1000.0 AS p99,
       avg(ms) / 1000.0 AS mean
FROM r
"""

LISTENING_STREAKS_SQL = """
WITH d AS (SELECT DISTINCT userId, CAST(make_timestamp((ts // 1000) * 1000000) AS DATE) AS d
           FROM listen_events WHERE page = 'NextSong' AND userId IS NOT NULL),
g AS (SELECT userId, d, d - CAST(row_number() OVER (PARTITION BY userId ORDER BY d) AS INTEGER) AS grp FROM d),
s AS (SELECT userId, grp, count(*) AS len, min(d) AS start FROM g GROUP BY 1, 2),
b AS (SELECT *, row_number() OVER (PARTITION BY userId ORDER BY len DESC, start) AS rn FROM s),
a AS (SELECT userId, count(*) AS active_days FROM d GROUP BY 1)
SELECT CAST(b.userId AS BIGINT) AS user_id, CAST(a.active_days AS INTEGER) AS active_days,
       CAST(b.len AS INTEGER) AS longest_streak, b.start AS streak_start
FROM b JOIN a ON a.userId = b.userId WHERE b.rn = 1
"""

USER_LEVEL_HISTORY_SQL = """
WITH r AS (SELECT userId, ts, level, lag(level) OVER (PARTITION BY userId ORDER BY ts, level) AS pl
           FROM listen_events WHERE userId IS NOT NULL AND level IS NOT NULL),
s AS (SELECT userId, ts, level, make_timestamp((ts // 1000) * 1000000) AS vf FROM r WHERE pl IS NULL OR pl <> level)
SELECT CAST(userId AS BIGINT) AS user_id, level, vf AS valid_from,
       lead(vf) OVER (PARTITION BY userId ORDER BY ts, level) AS valid_to,
       lead(vf) OVER (PARTITION BY userId ORDER BY ts, level) IS NULL AS is_current
FROM s
"""

COPLAYED_SONG_PAIRS_SQL = """
WITH s AS (SELECT DISTINCT userId, sessionId, song FROM listen_events
           WHERE page = 'NextSong' AND userId IS NOT NULL AND song IS NOT NULL)
SELECT a.song AS song_a, b.song AS song_b, count(*) AS sessions, count(DISTINCT a.userId) AS listeners
FROM s AS a JOIN s AS b ON a.userId = b.userId AND a.sessionId = b.sessionId AND a.song < b.song
GROUP BY 1, 2 HAVING count(*) >= 3
"""

SESSION_FUNNEL_SQL = """
WITH h AS (SELECT sessionId, userId, min(ts) FILTER (WHERE page = 'Home') AS home_ts FROM listen_events GROUP BY ALL),
p AS (SELECT h.*, (SELECT min(ts) FROM listen_events e WHERE page = 'NextSong' AND e.sessionId = h.sessionId
                   AND e.userId IS NOT DISTINCT FROM h.userId AND ts >= home_ts) AS play_ts FROM h),
t AS (SELECT p.*, (SELECT min(ts) FROM listen_events e WHERE page = 'Thumbs Up' AND e.sessionId = p.sessionId
                   AND e.userId IS NOT DISTINCT FROM p.userId AND ts >= play_ts) AS thumbs_up_ts FROM p)
SELECT CAST(sessionId AS BIGINT) AS session_id, CAST(userId AS BIGINT) AS user_id,
       CAST(CASE WHEN home_ts IS NULL THEN 0 WHEN play_ts IS NULL THEN 1 WHEN thumbs_up_ts IS NULL THEN 2 ELSE 3 END
            AS INTEGER) AS steps_reached, home_ts, play_ts, thumbs_up_ts
FROM t
"""

SONG_COMPLETION_SQL = """
WITH p AS (SELECT userId, sessionId, ts, song, length,
                  min(ts) OVER (PARTITION BY userId, sessionId ORDER BY ts
                                RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_ts
           FROM listen_events WHERE page = 'NextSong' AND userId IS NOT NULL),
m AS (SELECT song, length, least((next_ts - ts) / 1000.0, length) AS heard FROM p
      WHERE next_ts IS NOT NULL AND song IS NOT NULL AND length > 0 AND isfinite(length))
SELECT song, count(*) AS plays, sum(heard) AS heard_seconds, sum(heard) / sum(length) AS heard_share
FROM m GROUP BY song
"""

PEAK_CONCURRENT_LISTENERS_SQL = """
WITH p AS (SELECT userId, ts // 1000 AS s, length FROM listen_events WHERE page = 'NextSong' AND userId IS NOT NULL),
heard AS (SELECT DISTINCT userId, unnest(range(s, s + CAST(ceil(length) AS BIGINT))) AS s FROM p
          WHERE length > 0 AND isfinite(length)),
n AS (SELECT s, count(*) AS n FROM heard GROUP BY s),
best AS (SELECT CAST(make_timestamp(s * 1000000) AS DATE) AS d, max(n) AS peak, arg_min(s, (-n, s)) AS first_s FROM n GROUP BY d)
SELECT d.d AS event_date, coalesce(peak, 0) AS peak_listeners, make_timestamp(first_s * 1000000) AS peak_time
FROM (SELECT DISTINCT CAST(make_timestamp(s * 1000000) AS DATE) AS d FROM p) d LEFT JOIN best ON best.d = d.d
"""

ARTIST_SIMILARITY_SQL = """
WITH l AS (SELECT DISTINCT artist, userId FROM listen_events
           WHERE page = 'NextSong' AND userId IS NOT NULL AND artist IS NOT NULL),
n AS (SELECT artist, count(*) AS n FROM l GROUP BY artist),
p AS (SELECT a.artist AS a, b.artist AS b, count(*) AS shared FROM l a JOIN l b USING (userId)
      WHERE a.artist <> b.artist GROUP BY 1, 2),
s AS (SELECT a, b, shared, shared / CAST(x.n + y.n - shared AS DOUBLE) AS score
      FROM p JOIN n x ON x.artist = a JOIN n y ON y.artist = b)
SELECT a AS artist, CAST(rank AS INTEGER) AS rank, b AS related_artist, shared AS shared_listeners, score
FROM (SELECT *, row_number() OVER (PARTITION BY a ORDER BY score DESC, b) AS rank FROM s) WHERE rank <= 10
"""
