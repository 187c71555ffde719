"""Audits, catalogue diagnostics and fact-based charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.operators import charts, quality, spelling, star
from encore.plans.inputs import listen_events, read_table, song_catalog, staged_events
from encore.plans.star import BUILD_DIM_ARTIST_SQL, BUILD_DIM_TIME_SQL, BUILD_DIM_USER_SQL, FACT_ROWS_SQL
from encore.schemas import LISTEN_EVENTS, SONG_REQUIRED


def null_count_report(spark: SparkSession, root: str) -> DataFrame:
    """Nulls per column of the staged events and songs, flagging required columns."""
    events = quality.null_counts(listen_events(spark, root), "listen_events", [])
    songs = quality.null_counts(song_catalog(spark, root), "song_catalog", SONG_REQUIRED)
    return events.unionByName(songs)


def _dimensions(spark: SparkSession, root: str):
    events, songs = staged_events(spark, root), song_catalog(spark, root)
    return events, songs, {
        "dim_user": star.build_dim_user(events),
        "dim_song": star.build_dim_song(songs),
        "dim_artist": star.build_dim_artist(songs),
        "dim_time": star.build_dim_time(events),
    }


def primary_key_audit(spark: SparkSession, root: str) -> DataFrame:
    """Key values held by more than one row of the four dimensions."""
    _, _, dims = _dimensions(spark, root)
    parts = [
        quality.duplicate_keys(dims["dim_user"], "dim_user", "user_id", quality.key_text),
        quality.duplicate_keys(dims["dim_song"], "dim_song", "song_id", quality.key_text),
        quality.duplicate_keys(dims["dim_artist"], "dim_artist", "artist_id", quality.key_text),
        quality.duplicate_keys(dims["dim_time"], "dim_time", "start_time", quality.time_text),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def foreign_key_audit(spark: SparkSession, root: str) -> DataFrame:
    """Fact references (time, user, song, artist) that match no dimension key."""
    events, songs, dims = _dimensions(spark, root)
    fact = star.fact_rows(events, songs)
    parents = {
        "start_time": dims["dim_time"].select("start_time"),
        "user_id": dims["dim_user"].select("user_id"),
        "song_id": dims["dim_song"].select("song_id"),
        "artist_id": dims["dim_artist"].select("artist_id"),
    }
    return quality.orphan_references(fact, parents)


def title_fanout_report(spark: SparkSession, root: str) -> DataFrame:
    """Titles shared by several catalogue rows and the extra fact rows they cause."""
    return quality.title_fanout(listen_events(spark, root), song_catalog(spark, root))


def unmatched_play_titles(spark: SparkSession, root: str) -> DataFrame:
    """Played titles with no exact catalogue match, flagged when a loose match exists."""
    return quality.unmatched_titles(listen_events(spark, root), song_catalog(spark, root))


def conflicting_artist_records(spark: SparkSession, root: str) -> DataFrame:
    """Artist ids whose catalogue records disagree on name, location or coordinates."""
    return quality.conflicting_artists(song_catalog(spark, root))


def catalog_stats_by_artist(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue profile per artist: songs, records, titles, mean duration, year range."""
    return quality.catalog_stats(song_catalog(spark, root))


def top_artists(spark: SparkSession, root: str) -> DataFrame:
    """The ten artists with the most fact rows, with distinct listeners."""
    events, songs = staged_events(spark, root), song_catalog(spark, root)
    return charts.top_artists(star.fact_rows(events, songs), star.build_dim_artist(songs))


def artist_reach(spark: SparkSession, root: str) -> DataFrame:
    """Plays, listeners, songs, sessions and play share of every matched artist."""
    return charts.artist_reach(star.fact_rows(staged_events(spark, root), song_catalog(spark, root)))


def plays_by_release_decade(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows and listeners per release decade of the matched record."""
    fact = star.fact_rows(staged_events(spark, root), song_catalog(spark, root), extra=("year",))
    return charts.plays_by_release_decade(fact)


def weekly_chart(spark: SparkSession, root: str) -> DataFrame:
    """Top ten songs per week with their rank in the previous week."""
    return charts.weekly_chart(star.fact_rows(staged_events(spark, root), song_catalog(spark, root)))


def genre_charts(spark: SparkSession, root: str) -> DataFrame:
    """The ten most played songs of every genre per week."""
    return charts.genre_charts(star.fact_rows(listen_events(spark, root), song_catalog(spark, root)), read_table(spark, root, "song_genres"))


def repair_unmatched_plays(spark: SparkSession, root: str) -> DataFrame:
    """The catalogue song that each played title without an exact match most likely means."""
    return spelling.repair_unmatched(listen_events(spark, root), song_catalog(spark, root))


# Reference SQL (DuckDB, tables as views named after them) ----------------------------------


def _null_sql(table: str, columns: list[str], required: list[str]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS total_rows, "
        f"count(*) FILTER (WHERE \"{c}\" IS NULL) AS null_rows, {'TRUE' if c in required else 'FALSE'} AS required "
        f"FROM {table}"
        for c in columns
    )


NULL_COUNT_REPORT_SQL = (
    _null_sql("listen_events", LISTEN_EVENTS.names, [])
    + "\nUNION ALL\n"
    + _null_sql("song_catalog", ["song_id", "title", "artist_id", "artist_name", "artist_location",
                                 "artist_latitude", "artist_longitude", "duration", "year", "num_songs"], SONG_REQUIRED)
)

PRIMARY_KEY_AUDIT_SQL = f"""
SELECT 'dim_user' AS table_name, CAST(user_id AS VARCHAR) AS key_value, count(*) AS rows
FROM ({BUILD_DIM_USER_SQL}) GROUP BY user_id HAVING count(*) > 1
UNION ALL
SELECT 'dim_song', song_id, count(*) FROM song_catalog WHERE song_id IS NOT NULL GROUP BY song_id HAVING count(*) > 1
UNION ALL
SELECT 'dim_artist', artist_id, count(*) FROM ({BUILD_DIM_ARTIST_SQL}) GROUP BY artist_id HAVING count(*) > 1
UNION ALL
SELECT 'dim_time', strftime(start_time, '%Y-%m-%d %H:%M:%S'), count(*) FROM ({BUILD_DIM_TIME_SQL})
GROUP BY start_time HAVING count(*) > 1
"""

FOREIGN_KEY_AUDIT_SQL = f"""
WITH f AS ({FACT_ROWS_SQL}), du AS ({BUILD_DIM_USER_SQL}), da AS ({BUILD_DIM_ARTIST_SQL}), dt AS ({BUILD_DIM_TIME_SQL})
SELECT 'start_time' AS column_name, strftime(start_time, '%Y-%m-%d %H:%M:%S') AS value, count(*) AS fact_rows
FROM f WHERE start_time IS NOT NULL AND start_time NOT IN (SELECT start_time FROM dt) GROUP BY 2
UNION ALL
SELECT 'user_id', CAST(user_id AS VARCHAR), count(*) FROM f
WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM du) GROUP BY 2
UNION ALL
SELECT 'song_id', song_id, count(*) FROM f
WHERE song_id IS NOT NULL AND song_id NOT IN (SELECT song_id FROM song_catalog WHERE song_id IS NOT NULL) GROUP BY 2
UNION ALL
SELECT 'artist_id', artist_id, count(*) FROM f
WHERE artist_id IS NOT NULL AND artist_id NOT IN (SELECT artist_id FROM da) GROUP BY 2
"""

TITLE_FANOUT_REPORT_SQL = """
WITH s AS (SELECT title, count(*) AS records, count(DISTINCT song_id) AS songs, count(DISTINCT artist_id) AS artists
           FROM song_catalog WHERE title IS NOT NULL GROUP BY title HAVING count(*) >= 2),
p AS (SELECT song AS title, count(*) AS plays FROM listen_events WHERE page = 'NextSong' GROUP BY song)
SELECT s.title, s.records, s.songs, s.artists, coalesce(p.plays, 0) AS plays,
       coalesce(p.plays, 0) * (s.records - 1) AS extra_rows
FROM s LEFT JOIN p ON p.title = s.title
"""

CONFLICTING_ARTIST_RECORDS_SQL = """
SELECT artist_id, count(*) AS records, count(DISTINCT artist_name) AS names,
       count(DISTINCT coalesce(artist_location, chr(0) || 'null')) AS locations,
       count(DISTINCT coalesce(CAST(artist_latitude AS VARCHAR), 'null') || '|' || coalesce(CAST(artist_longitude AS VARCHAR), 'null')) AS coordinates
FROM song_catalog WHERE artist_id IS NOT NULL GROUP BY artist_id
HAVING count(DISTINCT artist_name) > 1 OR count(DISTINCT coalesce(artist_location, chr(0) || 'null')) > 1
    OR count(DISTINCT coalesce(CAST(artist_latitude AS VARCHAR), 'null') || '|' || coalesce(CAST(artist_longitude AS VARCHAR), 'null')) > 1
"""

CATALOG_STATS_BY_ARTIST_SQL = """
SELECT artist_id, count(*) AS records, count(DISTINCT song_id) AS songs, count(DISTINCT title) AS distinct_titles,
       avg(duration) AS avg_duration,
       CAST(min(CASE WHEN year <> 0 THEN year END) AS INTEGER) AS first_year,
       CAST(max(CASE WHEN year <> 0 THEN year END) AS INTEGER) AS last_year
FROM song_catalog WHERE artist_id IS NOT NULL GROUP BY artist_id
"""

TOP_ARTISTS_SQL = f"""
WITH f AS ({FACT_ROWS_SQL}),
c AS (SELECT artist_id, count(*) AS plays, count(DISTINCT user_id) AS listeners FROM f
      WHERE artist_id IS NOT NULL GROUP BY 1),
h AS (SELECT *, CAST(row_number() OVER (ORDER BY plays DESC, artist_id) AS INTEGER) AS rank
      FROM c ORDER BY plays DESC, artist_id LIMIT 10),
a AS ({BUILD_DIM_ARTIST_SQL})
SELECT h.rank, h.artist_id, a.name AS artist_name, h.plays, h.listeners
FROM h LEFT JOIN a ON a.artist_id = h.artist_id ORDER BY h.rank
"""

ARTIST_REACH_SQL = f"""
WITH f AS ({FACT_ROWS_SQL}),
c AS (SELECT artist_id, count(*) AS plays, count(DISTINCT user_id) AS listeners, count(DISTINCT song_id) AS songs,
             count(DISTINCT session_id) AS sessions FROM f WHERE artist_id IS NOT NULL GROUP BY 1)
SELECT artist_id, plays, listeners, songs, sessions, CAST(plays AS DOUBLE) / (SELECT sum(plays) FROM c) AS share FROM c
"""

PLAYS_BY_RELEASE_DECADE_SQL = """
WITH f AS (SELECT e.userId, s.song_id, s.year FROM listen_events e JOIN song_catalog s ON s.title = e.song
           WHERE e.page = 'NextSong')
SELECT CAST(CASE WHEN year IS NULL OR year = 0 THEN NULL ELSE year - year % 10 END AS INTEGER) AS decade,
       count(*) AS plays, count(DISTINCT userId) AS listeners
FROM f WHERE song_id IS NOT NULL GROUP BY 1
"""

WEEKLY_CHART_SQL = f"""
WITH f AS ({FACT_ROWS_SQL}),
c AS (SELECT CAST(date_trunc('week', CAST(start_time AS DATE)) AS DATE) AS week_start, song_id, count(*) AS plays
      FROM f WHERE song_id IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY week_start ORDER BY plays DESC, song_id) AS INTEGER) AS rank FROM c),
t AS (SELECT * FROM r WHERE rank <= 10)
SELECT t.week_start, t.rank, t.song_id, t.plays, p.rank AS prev_rank
FROM t LEFT JOIN t AS p ON p.song_id = t.song_id AND p.week_start = t.week_start - 7
"""

UNMATCHED_PLAY_TITLES_SQL = """
WITH p AS (SELECT song, userId FROM listen_events WHERE page = 'NextSong' AND song IS NOT NULL),
m AS (SELECT song, count(*) AS plays, count(DISTINCT userId) AS listeners FROM p
      WHERE song NOT IN (SELECT title FROM song_catalog WHERE title IS NOT NULL) GROUP BY song),
l AS (SELECT DISTINCT lower(regexp_replace(nfc_normalize(title), '^\\s+|\\s+$', '', 'g')) AS t
      FROM song_catalog WHERE title IS NOT NULL)
SELECT song, plays, listeners,
       lower(regexp_replace(nfc_normalize(song), '^\\s+|\\s+$', '', 'g')) IN (SELECT t FROM l) AS near_match
FROM m
"""

GENRE_CHARTS_SQL = """
WITH f AS (SELECT CAST(date_trunc('week', make_timestamp(ts // 1000 * 1000000)) AS DATE) AS week_start, song_id
           FROM listen_events JOIN song_catalog ON title = song WHERE page = 'NextSong' AND song_id IS NOT NULL),
g AS (SELECT DISTINCT song_id, lower(trim(nfc_normalize(genre), chr(32) || chr(9) || chr(10) || chr(13))) AS genre FROM song_genres),
c AS (SELECT week_start, genre, song_id, count(*) AS plays FROM f LEFT JOIN g USING (song_id) GROUP BY ALL)
SELECT week_start, genre, CAST(row_number() OVER (PARTITION BY week_start, genre ORDER BY plays DESC, song_id) AS INTEGER) AS rank, song_id, plays,
       CAST(sum(plays) OVER (PARTITION BY week_start, genre) AS BIGINT) AS genre_plays
FROM c QUALIFY rank <= 10
"""
