"""Jobs that build and query the star schema from the staged events and songs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.checkpoints import checkpointed

from encore.operators import star
from encore.operators.ranking import top_k
from encore.plans.inputs import song_catalog, staged_events, listen_events, work_dir
from encore.schemas import SORT_KEYS
from encore.sources.store import sorted_for_storage


def _written(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """Write a star table in its storage order to a new folder and read it back."""
    path = f"{work_dir(spark, name)}/{name}"
    sorted_for_storage(df, SORT_KEYS.get(name)).write.parquet(path)
    return spark.read.parquet(path)


def write_fact(fact_rows: DataFrame, path: str, id_base: int = 0) -> None:
    """Write fact rows sorted by user_id, numbering them in the writing stage.

    The order covers all columns, so a retried task numbers the same rows the same way.
    """
    from encore.operators.keys import with_row_ids

    numbered = with_row_ids(star.in_fact_order(fact_rows), "songplay_id", id_base)
    numbered.write.parquet(path)


def build_dim_user(spark: SparkSession, root: str) -> DataFrame:
    """User dimension: latest name, gender and level of every account, written by user_id."""
    return _written(spark, "dim_user", star.build_dim_user(staged_events(spark, root)))


def build_dim_song(spark: SparkSession, root: str) -> DataFrame:
    """Song dimension: every catalogue record with an id, written by song_id."""
    return _written(spark, "dim_song", star.build_dim_song(song_catalog(spark, root)))


def build_dim_artist(spark: SparkSession, root: str) -> DataFrame:
    """Artist dimension: one whole record per artist id, written by artist_id."""
    return _written(spark, "dim_artist", star.build_dim_artist(song_catalog(spark, root)))


def build_dim_time(spark: SparkSession, root: str) -> DataFrame:
    """Time dimension: every distinct event second with its calendar parts."""
    return _written(spark, "dim_time", star.build_dim_time(staged_events(spark, root)))


def build_fact_songplay(spark: SparkSession, root: str) -> DataFrame:
    """Song-play fact: plays joined to the catalogue by exact title, with row ids."""
    rows = star.fact_rows(staged_events(spark, root), song_catalog(spark, root), checked=True)
    path = f"{work_dir(spark, 'fact_songplay')}/fact_songplay"
    write_fact(rows, path)
    return spark.read.parquet(path)


def match_by_title_and_artist(spark: SparkSession, root: str) -> DataFrame:
    """Stricter fact: plays matched on title and artist name."""
    return star.match_by_title_and_artist(staged_events(spark, root), song_catalog(spark, root))


def dedupe_song_catalog(spark: SparkSession, root: str) -> DataFrame:
    """One whole catalogue record per song id."""
    out = star.one_record_per_song(song_catalog(spark, root))
    return out.select(
        "song_id", "title", "artist_id", "artist_name", "artist_location",
        "artist_latitude", "artist_longitude", "duration", "year", "num_songs",
    )


def dedupe_events(spark: SparkSession, root: str) -> DataFrame:
    """The activity log with repeated deliveries removed, keeping the earliest file, as a new table."""
    return _written(spark, "events", star.dedupe_events(listen_events(spark, root)))


def enriched_songplays(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows with user, song and artist attributes, never multiplied."""
    return star.enriched_songplays(staged_events(spark, root), song_catalog(spark, root))


def song_titles_and_artists(songs: DataFrame, song_ids: DataFrame) -> DataFrame:
    """(song_id, title, artist_name) for `song_ids`: one record's title and its artist's dimension name.

    `song_ids` is a short list (a top-k result), shipped to every task. Only the records of
    those songs and of their artists are read, but the artist name is chosen among all
    records of the artist, as the artist dimension does.
    """
    rec = star.one_record_per_song(songs.join(F.broadcast(song_ids), "song_id", "left_semi")).select(
        "song_id", "title", "artist_id")
    artist_records = songs.join(F.broadcast(rec.select("artist_id")), "artist_id", "left_semi")
    art = star.build_dim_artist(artist_records).select(F.col("artist_id").alias("_aid"), F.col("name").alias("artist_name"))
    return rec.join(art, rec["artist_id"] == art["_aid"], "left").select("song_id", "title", "artist_name")


def top_songs(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k songs with the most fact rows, with title and artist name."""
    events, songs = staged_events(spark, root), song_catalog(spark, root)
    # Plays are counted per title before they meet the catalogue, so the join reads one row per title.
    titles = star.plays(events).groupBy("song").agg(F.count(F.lit(1)).alias("n"))
    matched = titles.join(star.title_matches(songs), F.col("song") == F.col("_title"))
    counts = matched.where(F.col("song_id").isNotNull()).groupBy("song_id").agg(F.sum("n").alias("plays"))
    head = checkpointed(top_k(counts, k, [F.desc("plays"), F.asc("song_id")]))
    names = song_titles_and_artists(songs, head.select("song_id"))
    out = head.join(F.broadcast(names), "song_id", "left")
    return out.select("rank", "song_id", "title", "artist_name", "plays").orderBy("rank")


# Reference SQL (DuckDB, tables as views named after them) ----------------------------------

START_TIME = "make_timestamp((ts // 1000) * 1000000)"

BUILD_DIM_USER_SQL = """
SELECT CAST(userId AS BIGINT) AS user_id, firstName AS first_name, lastName AS last_name, gender, level
FROM (
  SELECT *, row_number() OVER (PARTITION BY userId ORDER BY ts DESC NULLS LAST,
         firstName DESC NULLS LAST, lastName DESC NULLS LAST, gender DESC NULLS LAST, level DESC NULLS LAST) AS rn
  FROM listen_events WHERE userId IS NOT NULL
) WHERE rn = 1
"""

BUILD_DIM_SONG_SQL = """
SELECT song_id, title, artist_id, CAST(year AS INTEGER) AS year, CAST(duration AS DOUBLE) AS duration
FROM song_catalog WHERE song_id IS NOT NULL
"""

BUILD_DIM_ARTIST_SQL = """
SELECT artist_id, artist_name AS name, artist_location AS location,
       artist_latitude AS latitude, artist_longitude AS longitude
FROM (
  SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY artist_name NULLS FIRST,
         artist_location NULLS FIRST, artist_latitude NULLS FIRST, artist_longitude NULLS FIRST) AS rn
  FROM song_catalog WHERE artist_id IS NOT NULL
) WHERE rn = 1
"""

BUILD_DIM_TIME_SQL = f"""
SELECT start_time,
       CAST(hour(start_time) AS INTEGER) AS hour, CAST(day(start_time) AS INTEGER) AS day,
       CAST(week(start_time) AS INTEGER) AS week, CAST(month(start_time) AS INTEGER) AS month,
       CAST(year(start_time) AS INTEGER) AS year, CAST(dayofweek(start_time) AS INTEGER) AS weekday
FROM (SELECT DISTINCT {START_TIME} AS start_time FROM listen_events)
"""

FACT_ROWS_SQL = f"""
SELECT {START_TIME} AS start_time, CAST(e.userId AS BIGINT) AS user_id, e.level, s.song_id, s.artist_id,
       CAST(e.sessionId AS BIGINT) AS session_id, e.location, e.userAgent AS user_agent
FROM listen_events e LEFT JOIN song_catalog s ON s.title = e.song
WHERE e.page = 'NextSong'
"""

MATCH_BY_TITLE_AND_ARTIST_SQL = f"""
WITH pairs AS (SELECT DISTINCT title, artist_name, song_id, artist_id FROM song_catalog)
SELECT {START_TIME} AS start_time, CAST(e.userId AS BIGINT) AS user_id, e.level, s.song_id, s.artist_id,
       CAST(e.sessionId AS BIGINT) AS session_id, e.location, e.userAgent AS user_agent
FROM listen_events e LEFT JOIN pairs s ON s.title = e.song AND s.artist_name = e.artist
WHERE e.page = 'NextSong'
"""

DEDUPE_EVENTS_SQL = """
SELECT artist, auth, firstName, gender, itemInSession, lastName, length, level, location, method, page,
       registration, sessionId, song, status, ts, userAgent, userId, min(log_file) AS log_file
FROM listen_events
GROUP BY ALL
"""

TOP_SONGS_SQL = f"""
WITH f AS ({FACT_ROWS_SQL}),
counts AS (SELECT song_id, count(*) AS plays FROM f WHERE song_id IS NOT NULL GROUP BY song_id),
head AS (SELECT *, CAST(row_number() OVER (ORDER BY plays DESC, song_id) AS INTEGER) AS rank
         FROM counts ORDER BY plays DESC, song_id LIMIT 10),
rec AS (SELECT song_id, title, artist_id FROM (
          SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY title NULLS FIRST, artist_id NULLS FIRST,
                 artist_name NULLS FIRST, artist_location NULLS FIRST, artist_latitude NULLS FIRST,
                 artist_longitude NULLS FIRST, duration NULLS FIRST, year NULLS FIRST, num_songs NULLS FIRST) AS rn
          FROM song_catalog) WHERE rn = 1),
art AS ({BUILD_DIM_ARTIST_SQL})
SELECT head.rank, head.song_id, rec.title, art.name AS artist_name, head.plays
FROM head LEFT JOIN rec ON rec.song_id = head.song_id LEFT JOIN art ON art.artist_id = rec.artist_id
ORDER BY head.rank
"""

ONE_RECORD_PER_SONG_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY title NULLS FIRST, artist_id NULLS FIRST,
         artist_name NULLS FIRST, artist_location NULLS FIRST, artist_latitude NULLS FIRST,
         artist_longitude NULLS FIRST, duration NULLS FIRST, year NULLS FIRST, num_songs NULLS FIRST) AS rn
  FROM song_catalog WHERE song_id IS NOT NULL
) WHERE rn = 1
"""

DEDUPE_SONG_CATALOG_SQL = f"""
SELECT song_id, title, artist_id, artist_name, artist_location, artist_latitude, artist_longitude,
       duration, year, num_songs
FROM ({ONE_RECORD_PER_SONG_SQL})
"""

ENRICHED_SONGPLAYS_SQL = f"""
WITH f AS ({FACT_ROWS_SQL}), du AS ({BUILD_DIM_USER_SQL}), rec AS ({ONE_RECORD_PER_SONG_SQL}),
da AS ({BUILD_DIM_ARTIST_SQL})
SELECT f.start_time, f.user_id, f.level, f.song_id, f.artist_id, f.session_id, f.location, f.user_agent,
       du.first_name, du.last_name, du.gender, du.level AS user_level, rec.title,
       CAST(rec.year AS INTEGER) AS year, CAST(rec.duration AS DOUBLE) AS duration,
       da.name AS artist_name, da.location AS artist_location
FROM f LEFT JOIN du ON du.user_id = f.user_id LEFT JOIN rec ON rec.song_id = f.song_id
LEFT JOIN da ON da.artist_id = f.artist_id
"""
