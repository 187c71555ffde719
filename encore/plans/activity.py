"""Listening and activity reports over the activity log (listen_events)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.operators import accounts
from encore.operators import activity as ops
from encore.plans.inputs import listen_events


def plays_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Plays and distinct listeners per hour of day."""
    return ops.plays_by_hour(listen_events(spark, root))


def plays_by_weekday_hour(spark: SparkSession, root: str) -> DataFrame:
    """Plays per weekday (Sunday 0) and hour: a weekly heat map."""
    return ops.plays_by_weekday_hour(listen_events(spark, root))


def daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Active accounts, listening accounts, plays and events per day."""
    return ops.daily_active_users(listen_events(spark, root))


def monthly_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Active and listening accounts and plays per calendar month."""
    return ops.monthly_active_users(listen_events(spark, root))


def dau_mau_stickiness(spark: SparkSession, root: str) -> DataFrame:
    """Average daily active accounts over monthly active accounts, per month."""
    return ops.dau_mau_stickiness(listen_events(spark, root))


def plays_by_level_month(spark: SparkSession, root: str) -> DataFrame:
    """Free versus paid listening per month: plays, listeners, seconds."""
    return ops.plays_by_level_month(listen_events(spark, root))


def user_listening_profile(spark: SparkSession, root: str) -> DataFrame:
    """One profile row per account: events, plays, distinct songs and artists, time, sessions."""
    return ops.user_listening_profile(listen_events(spark, root))


def top_songs_per_location(spark: SparkSession, root: str) -> DataFrame:
    """The three most played titles in each listener location."""
    return ops.top_songs_per_location(listen_events(spark, root))


def top_users_by_plays(spark: SparkSession, root: str) -> DataFrame:
    """The ten accounts with the most plays and their share of all plays."""
    return ops.top_users_by_plays(listen_events(spark, root))


def song_repeat_listens(spark: SparkSession, root: str) -> DataFrame:
    """Plays, listeners and replays per listener for every played title."""
    return ops.song_repeat_listens(listen_events(spark, root))


def ad_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Adverts, plays and adverts per play per day and level."""
    return ops.ad_exposure(listen_events(spark, root))


def error_rate_by_page(spark: SparkSession, root: str) -> DataFrame:
    """Events, 404s, redirects and failure rate per page."""
    return ops.error_rate_by_page(listen_events(spark, root))


def listening_seconds_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Listening time per day and level from reported song lengths."""
    return ops.listening_seconds_by_day(listen_events(spark, root))


def rolling_7day_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Daily and trailing seven-day distinct active accounts for every date."""
    return ops.rolling_7day_active_users(listen_events(spark, root))


def user_top_artist(spark: SparkSession, root: str) -> DataFrame:
    """Each account's most played artist."""
    return ops.user_top_artist(listen_events(spark, root))


def plays_by_platform(spark: SparkSession, root: str) -> DataFrame:
    """Plays and listeners per client platform taken from the user agent."""
    return ops.plays_by_platform(listen_events(spark, root))


def plays_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Plays, listeners and locations per region code of the listener's location."""
    return ops.plays_by_region(listen_events(spark, root))


def new_users_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Accounts first seen on each day, with the running total."""
    return ops.new_users_per_day(listen_events(spark, root))


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Events per delivery-file date and days between event date and delivery."""
    return ops.late_arrival_report(listen_events(spark, root))


def duplicate_event_report(spark: SparkSession, root: str) -> DataFrame:
    """Events delivered more than once, with copy and file counts."""
    return ops.duplicate_event_report(listen_events(spark, root))


def churn_summary(spark: SparkSession, root: str) -> DataFrame:
    """Accounts confirming cancellation per month and level, beside the month's active accounts."""
    return ops.churn_summary(listen_events(spark, root))


def upgrade_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Monthly upgrade funnel: viewers, submitters, converted and conversion rate."""
    return ops.upgrade_funnel(listen_events(spark, root))


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Share of each first-week cohort active in each following week."""
    return ops.cohort_retention(listen_events(spark, root))


def session_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row per app session: account, start, end, events, plays, listening seconds."""
    return ops.session_summary(listen_events(spark, root))


def account_day_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Level, recent listening and days since last seen, for every account and day, quiet days included."""
    return accounts.day_snapshots(listen_events(spark, root))


def artist_payouts(spark: SparkSession, root: str) -> DataFrame:
    """What part of each month's fees of paying accounts goes to each artist they played."""
    return accounts.artist_payouts(listen_events(spark, root))


# Reference SQL (DuckDB, tables as views named after them) ----------------------------------

ST = "make_timestamp((ts // 1000) * 1000000)"
PLAY = "page = 'NextSong'"

PLAYS_BY_HOUR_SQL = f"""
SELECT CAST(hour({ST}) AS INTEGER) AS hour, count(*) AS plays, count(DISTINCT userId) AS listeners
FROM listen_events WHERE {PLAY} GROUP BY 1
"""

PLAYS_BY_WEEKDAY_HOUR_SQL = f"""
SELECT CAST(dayofweek({ST}) AS INTEGER) AS weekday, CAST(hour({ST}) AS INTEGER) AS hour, count(*) AS plays
FROM listen_events WHERE {PLAY} GROUP BY 1, 2
"""

DAILY_ACTIVE_USERS_SQL = f"""
SELECT CAST({ST} AS DATE) AS event_date, count(DISTINCT userId) AS active_users,
       count(DISTINCT CASE WHEN {PLAY} THEN userId END) AS listening_users,
       count(*) FILTER (WHERE {PLAY}) AS plays, count(*) AS events
FROM listen_events GROUP BY 1
"""

MONTHLY_ACTIVE_USERS_SQL = f"""
SELECT CAST(year({ST}) AS INTEGER) AS year, CAST(month({ST}) AS INTEGER) AS month,
       count(DISTINCT userId) AS active_users,
       count(DISTINCT CASE WHEN {PLAY} THEN userId END) AS listening_users,
       count(*) FILTER (WHERE {PLAY}) AS plays
FROM listen_events GROUP BY 1, 2
"""

DAU_MAU_STICKINESS_SQL = f"""
WITH d AS (SELECT DISTINCT CAST({ST} AS DATE) AS d, userId FROM listen_events WHERE userId IS NOT NULL),
daily AS (SELECT d, count(*) AS dau FROM d GROUP BY d),
m AS (SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
             CAST(count(*) AS INTEGER) AS active_days, avg(dau) AS avg_dau FROM daily GROUP BY 1, 2),
u AS (SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
             count(DISTINCT userId) AS mau FROM d GROUP BY 1, 2)
SELECT m.year, m.month, m.active_days, m.avg_dau, u.mau, m.avg_dau / u.mau AS stickiness
FROM m JOIN u ON m.year = u.year AND m.month = u.month
"""

PLAYS_BY_LEVEL_MONTH_SQL = f"""
SELECT CAST(year({ST}) AS INTEGER) AS year, CAST(month({ST}) AS INTEGER) AS month, level,
       count(*) AS plays, count(DISTINCT userId) AS listeners, coalesce(sum(length), 0.0) AS seconds
FROM listen_events WHERE {PLAY} GROUP BY 1, 2, 3
"""

USER_LISTENING_PROFILE_SQL = f"""
SELECT CAST(userId AS BIGINT) AS user_id, count(*) AS events, count(*) FILTER (WHERE {PLAY}) AS plays,
       count(DISTINCT CASE WHEN {PLAY} THEN song END) AS distinct_songs,
       count(DISTINCT CASE WHEN {PLAY} THEN artist END) AS distinct_artists,
       coalesce(sum(CASE WHEN {PLAY} THEN length END), 0.0) AS seconds,
       count(DISTINCT sessionId) AS sessions, min({ST}) AS first_seen, max({ST}) AS last_seen
FROM listen_events WHERE userId IS NOT NULL GROUP BY 1
"""

TOP_SONGS_PER_LOCATION_SQL = f"""
WITH c AS (SELECT location, song, count(*) AS plays FROM listen_events
           WHERE {PLAY} AND location IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY location ORDER BY plays DESC, song ASC NULLS FIRST) AS INTEGER) AS rank
      FROM c)
SELECT location, rank, song, plays FROM r WHERE rank <= 3
"""

TOP_USERS_BY_PLAYS_SQL = f"""
WITH c AS (SELECT CAST(userId AS BIGINT) AS user_id, count(*) AS plays FROM listen_events
           WHERE {PLAY} AND userId IS NOT NULL GROUP BY 1),
t AS (SELECT sum(plays) AS total FROM c)
SELECT CAST(row_number() OVER (ORDER BY plays DESC, user_id) AS INTEGER) AS rank, user_id, plays,
       CAST(plays AS DOUBLE) / total AS share
FROM c, t ORDER BY plays DESC, user_id LIMIT 10
"""

SONG_REPEAT_LISTENS_SQL = f"""
WITH u AS (SELECT song, userId, count(*) AS n FROM listen_events WHERE {PLAY} AND userId IS NOT NULL GROUP BY 1, 2)
SELECT song, CAST(sum(n) AS BIGINT) AS plays, count(*) AS listeners,
       CAST(sum(n) AS DOUBLE) / count(*) AS plays_per_listener, max(n) AS max_user_plays
FROM u GROUP BY song
"""

AD_EXPOSURE_SQL = f"""
SELECT CAST({ST} AS DATE) AS event_date, level,
       count(*) FILTER (WHERE page = 'Roll Advert') AS adverts, count(*) FILTER (WHERE {PLAY}) AS plays,
       count(DISTINCT CASE WHEN page IN ('Roll Advert', 'NextSong') THEN userId END) AS users,
       CASE WHEN count(*) FILTER (WHERE {PLAY}) > 0
            THEN count(*) FILTER (WHERE page = 'Roll Advert') / count(*) FILTER (WHERE {PLAY}) END AS adverts_per_play
FROM listen_events WHERE userId IS NOT NULL GROUP BY 1, 2
"""

ERROR_RATE_BY_PAGE_SQL = """
SELECT page, count(*) AS events, count(*) FILTER (WHERE status = 404) AS not_found,
       count(*) FILTER (WHERE status = 307) AS redirects,
       count(*) FILTER (WHERE status = 404) / count(*) AS error_rate
FROM listen_events GROUP BY page
"""

LISTENING_SECONDS_BY_DAY_SQL = f"""
SELECT CAST({ST} AS DATE) AS event_date, level, count(*) AS plays,
       coalesce(sum(length), 0.0) AS seconds, coalesce(sum(length), 0.0) / 3600 AS hours
FROM listen_events WHERE {PLAY} GROUP BY 1, 2
"""

ROLLING_7DAY_ACTIVE_USERS_SQL = f"""
WITH d AS (SELECT DISTINCT CAST({ST} AS DATE) AS d, userId FROM listen_events WHERE userId IS NOT NULL),
b AS (SELECT min(CAST({ST} AS DATE)) AS lo, max(CAST({ST} AS DATE)) AS hi FROM listen_events),
cal AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS event_date FROM b)
SELECT cal.event_date,
       (SELECT count(*) FROM d WHERE d.d = cal.event_date) AS dau,
       (SELECT count(DISTINCT userId) FROM d WHERE d.d BETWEEN cal.event_date - 6 AND cal.event_date) AS wau
FROM cal
"""

USER_TOP_ARTIST_SQL = f"""
WITH c AS (SELECT userId, artist, count(*) AS n FROM listen_events
           WHERE {PLAY} AND userId IS NOT NULL AND artist IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY userId ORDER BY n DESC, artist) AS rn,
             sum(n) OVER (PARTITION BY userId) AS total FROM c)
SELECT CAST(userId AS BIGINT) AS user_id, artist AS top_artist, n AS artist_plays, CAST(total AS BIGINT) AS total_plays
FROM r WHERE rn = 1
"""

PLAYS_BY_PLATFORM_SQL = f"""
SELECT CASE WHEN userAgent IS NULL THEN 'unknown'
            WHEN contains(userAgent, 'iPhone') THEN 'iOS'
            WHEN contains(userAgent, 'Android') THEN 'Android'
            WHEN contains(userAgent, 'Macintosh') THEN 'macOS'
            WHEN contains(userAgent, 'Windows') THEN 'Windows'
            WHEN contains(userAgent, 'Linux') THEN 'Linux'
            ELSE 'other' END AS platform,
       count(*) AS plays, count(DISTINCT userId) AS listeners
FROM listen_events WHERE {PLAY} GROUP BY 1
"""

PLAYS_BY_REGION_SQL = f"""
SELECT regexp_replace(string_split(location, ',')[-1], '^\\s+|\\s+$', '', 'g') AS region,
       count(*) AS plays, count(DISTINCT userId) AS listeners, count(DISTINCT location) AS locations
FROM listen_events WHERE {PLAY} GROUP BY 1
"""

NEW_USERS_PER_DAY_SQL = """
WITH f AS (SELECT userId, min(ts) AS ts FROM listen_events WHERE userId IS NOT NULL GROUP BY 1),
d AS (SELECT CAST(make_timestamp((ts // 1000) * 1000000) AS DATE) AS first_date, count(*) AS new_users FROM f GROUP BY 1)
SELECT first_date, new_users, CAST(sum(new_users) OVER (ORDER BY first_date) AS BIGINT) AS cumulative_users FROM d
"""

LATE_ARRIVAL_REPORT_SQL = f"""
WITH e AS (SELECT CAST(regexp_extract(log_file, '(\\d{{4}}-\\d{{2}}-\\d{{2}})-events', 1) AS DATE) AS file_date,
                  CAST({ST} AS DATE) AS ed FROM listen_events)
SELECT file_date, CAST(file_date - ed AS INTEGER) AS days_late, count(*) AS events FROM e GROUP BY 1, 2
"""

EVENT_COLUMNS = ("artist, auth, firstName, gender, itemInSession, lastName, length, level, location, method, "
                 "page, registration, sessionId, song, status, ts, userAgent, userId")

DUPLICATE_EVENT_REPORT_SQL = f"""
SELECT userId, sessionId, itemInSession, ts, page, count(*) AS copies, count(DISTINCT log_file) AS files
FROM listen_events GROUP BY {EVENT_COLUMNS} HAVING count(*) >= 2
"""

CHURN_SUMMARY_SQL = f"""
WITH c AS (SELECT userId, ts, level, row_number() OVER (PARTITION BY userId ORDER BY ts, level NULLS FIRST) AS rn
           FROM listen_events WHERE userId IS NOT NULL AND page = 'Cancellation Confirmation'),
f AS (SELECT userId, level, {ST} AS st FROM c WHERE rn = 1),
per AS (SELECT CAST(year(st) AS INTEGER) AS year, CAST(month(st) AS INTEGER) AS month, level, count(*) AS churned_users
        FROM f GROUP BY 1, 2, 3),
act AS (SELECT CAST(year({ST}) AS INTEGER) AS year, CAST(month({ST}) AS INTEGER) AS month,
               count(DISTINCT userId) AS active_users FROM listen_events WHERE userId IS NOT NULL GROUP BY 1, 2)
SELECT per.year, per.month, per.level, per.churned_users, act.active_users
FROM per LEFT JOIN act ON per.year = act.year AND per.month = act.month
"""

UPGRADE_FUNNEL_SQL = f"""
WITH e AS (SELECT CAST(year({ST}) AS INTEGER) AS year, CAST(month({ST}) AS INTEGER) AS month, userId, page, ts
           FROM listen_events WHERE userId IS NOT NULL),
u AS (SELECT year, month, userId, min(CASE WHEN page = 'Upgrade' THEN ts END) AS v,
             max(CASE WHEN page = 'Submit Upgrade' THEN ts END) AS s FROM e GROUP BY 1, 2, 3)
SELECT year, month, count(v) AS viewers, count(s) AS submitters, count(*) FILTER (WHERE s >= v) AS converted,
       CASE WHEN count(v) > 0 THEN count(*) FILTER (WHERE s >= v) / count(v) END AS conversion
FROM u GROUP BY 1, 2
"""

COHORT_RETENTION_SQL = f"""
WITH w AS (SELECT DISTINCT userId, CAST(date_trunc('week', CAST({ST} AS DATE)) AS DATE) AS wk
           FROM listen_events WHERE userId IS NOT NULL),
c AS (SELECT userId, min(wk) AS cohort_week FROM w GROUP BY 1),
s AS (SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY 1),
a AS (SELECT c.cohort_week, CAST((w.wk - c.cohort_week) // 7 AS INTEGER) AS week_offset, count(*) AS active_users
      FROM w JOIN c ON w.userId = c.userId GROUP BY 1, 2)
SELECT a.cohort_week, a.week_offset, s.cohort_size, a.active_users, a.active_users / s.cohort_size AS retention
FROM a JOIN s ON a.cohort_week = s.cohort_week
"""

SESSION_SUMMARY_SQL = f"""
SELECT CAST(sessionId AS BIGINT) AS session_id, CAST(userId AS BIGINT) AS user_id,
       make_timestamp((min(ts) // 1000) * 1000000) AS start_time, make_timestamp((max(ts) // 1000) * 1000000) AS end_time,
       count(*) AS events, count(*) FILTER (WHERE {PLAY}) AS plays,
       coalesce(sum(CASE WHEN {PLAY} THEN length END), 0.0) AS listened_seconds
FROM listen_events GROUP BY sessionId, userId
"""

ACCOUNT_DAY_SNAPSHOT_SQL = """
WITH e AS (SELECT userId AS user_id, CAST(make_timestamp(ts // 1000 * 1000000) AS DATE) AS d, ts, level, page = 'NextSong' AS play
           FROM listen_events WHERE userId IS NOT NULL),
days AS (SELECT user_id, d, arg_min(level, (-ts, level)) AS level, count(*) FILTER (WHERE play) AS plays FROM e GROUP BY ALL),
grid AS (SELECT user_id, CAST(unnest(generate_series(min(d), (SELECT max(d) FROM e), INTERVAL 1 DAY)) AS DATE) AS d FROM e GROUP BY user_id),
g AS (SELECT user_id, d, days.level, plays, days.user_id IS NOT NULL AS active FROM grid LEFT JOIN days USING (user_id, d))
SELECT CAST(user_id AS BIGINT) AS user_id, d AS snapshot_date, last_value(level IGNORE NULLS) OVER w AS level, coalesce(plays, 0) AS plays,
       CAST(coalesce(sum(plays) OVER (w ROWS 6 PRECEDING), 0) AS BIGINT) AS plays_7d,
       CAST(coalesce(sum(plays) OVER (w ROWS 27 PRECEDING), 0) AS BIGINT) AS plays_28d,
       CAST(count(*) FILTER (WHERE active) OVER (w ROWS 27 PRECEDING) AS INTEGER) AS active_days_28d,
       CAST(d - max(CASE WHEN active THEN d END) OVER w AS INTEGER) AS days_since_seen
FROM g WINDOW w AS (PARTITION BY user_id ORDER BY d)
"""

ARTIST_PAYOUTS_SQL = """
WITH p AS (SELECT DISTINCT * EXCLUDE (log_file) FROM listen_events
           WHERE page = 'NextSong' AND level = 'paid' AND userId IS NOT NULL AND artist IS NOT NULL),
c AS (SELECT CAST(year(make_timestamp(ts // 1000 * 1000000)) AS INTEGER) AS year, CAST(month(make_timestamp(ts // 1000 * 1000000)) AS INTEGER) AS month,
             userId, artist, count(*) AS n FROM p GROUP BY ALL),
s AS (SELECT *, n / sum(n) OVER (PARTITION BY year, month, userId) AS part FROM c)
SELECT year, month, artist, sum(part) AS fees, count(*) AS payers,
       sum(part) / (SELECT count(DISTINCT userId) FROM c WHERE c.year = s.year AND c.month = s.month) AS share
FROM s GROUP BY year, month, artist
"""
