"""The star schema: four dimensions and the song-play fact, built from staging tables.

Staging events carry the 18 log columns (userId, sessionId, ts, page, song, ...); staging
songs carry one catalogue record per row with the artist inlined.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType

from encore.functions.timeparts import start_time, time_parts
from encore.operators.keys import frequent_values, latest_per_key, not_null_guard, numbers_for_values, one_per_key, values_for_numbers, with_row_ids

PLAY_PAGE = "NextSong"


def plays(events: DataFrame) -> DataFrame:
    """Events whose page is exactly 'NextSong'."""
    return events.where(F.col("page") == PLAY_PAGE)


def build_dim_user(events: DataFrame, with_last_ts: bool = False) -> DataFrame:
    """One row per non-null userId with name, gender and level of its latest event (any page).

    Ties on ts are broken by the four values themselves, so they always come from one row.
    """
    users = events.where(F.col("userId").isNotNull())
    latest = latest_per_key(users, ["userId"], ["ts"], ["firstName", "lastName", "gender", "level"])
    cols = [
        F.col("userId").cast("long").alias("user_id"),
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        F.col("gender"),
        F.col("level"),
    ]
    if with_last_ts:
        cols.append(F.col("_order_ts").alias("last_ts"))
    return latest.select(*cols)


def build_dim_song(songs: DataFrame) -> DataFrame:
    """Every catalogue record with a song_id; duplicates kept. Null title or artist_id fails."""
    out = songs.where(F.col("song_id").isNotNull()).select(
        "song_id", "title", "artist_id", F.col("year").cast("int"), F.col("duration").cast("double")
    )
    return not_null_guard(out, ["title", "artist_id"], "dim_song")


def build_dim_artist(songs: DataFrame) -> DataFrame:
    """One row per artist_id; name, location and coordinates all from one catalogue record."""
    records = songs.where(F.col("artist_id").isNotNull()).select(
        "artist_id",
        F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"),
        F.col("artist_longitude").alias("longitude"),
    )
    out = one_per_key(records, ["artist_id"], ["name", "location", "latitude", "longitude"])
    return not_null_guard(out, ["name"], "dim_artist")


def build_dim_time(events: DataFrame) -> DataFrame:
    """One row per distinct second of any event, with its calendar parts. A null ts fails."""
    seconds = events.select(start_time("ts").alias("start_time")).distinct()
    seconds = not_null_guard(seconds, ["start_time"], "dim_time")
    return seconds.select("start_time", *time_parts(F.col("start_time")))


def title_matches(songs: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """The (title, song_id, artist_id, extra...) projection of the catalogue for the title join."""
    return songs.where(F.col("title").isNotNull()).select(
        F.col("title").alias("_title"), "song_id", "artist_id", *extra
    )


def in_fact_order(fact: DataFrame, bucket: Column | None = None, arriving: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Fact rows by account, then time: the order in which the fact table is written; by `bucket` before that.

    `arriving` is applied to the rows between their shuffle and the sort.

    Ranges are cut on time and session as well, so the rows of a heavy account spread over
    tasks. Sorting on every column makes a retried task see the same rows in the same order.
    """
    keys = ["user_id", "start_time", "session_id"]
    first = keys if bucket is None else [bucket, *keys]
    dealt = fact.repartitionByRange(*first)
    return (arriving(dealt) if arriving else dealt).sortWithinPartitions(*first, *[c for c in fact.columns if c not in keys])


def fact_rows(events: DataFrame, songs: DataFrame, extra: tuple[str, ...] = (), checked: bool = False,
              kept: tuple[str, ...] = ()) -> DataFrame:
    """Song-play fact rows without ids: every play joined to catalogue records by exact title.

    A title shared by n records gives n rows; a play without a match keeps one row with null
    song_id and artist_id. With `checked`, as when the fact table is written, a play with null
    userId, userAgent or ts fails the job; reports leave it unchecked. `extra` catalogue
    columns of the matched record ride along at the end, then the `kept` columns of the event.
    """
    p = plays(events).select("ts", "userId", "level", "sessionId", "location", "userAgent", "song", *kept)
    if checked:
        p = not_null_guard(p, ["ts", "userId", "userAgent"], "fact_songplay")
    catalogue = title_matches(songs, extra)
    joined = p.join(catalogue, p["song"] == catalogue["_title"], "left")
    return joined.select(
        start_time("ts").alias("start_time"),
        F.col("userId").cast("long").alias("user_id"),
        "level",
        "song_id",
        "artist_id",
        F.col("sessionId").cast("long").alias("session_id"),
        "location",
        F.col("userAgent").alias("user_agent"),
        *extra,
        *kept,
    )


def stored_fact_rows(events: DataFrame, songs: DataFrame, bucket: Column | None = None) -> DataFrame:
    """The rows of `fact_rows`, checked, in the order of `in_fact_order`, with less to shuffle.

    Plays carry numbers for frequent user agents and locations until they have arrived. Equal catalogue records of a title
    give a play one row, which is repeated after the sort.
    """
    agents, places = (frequent_values(plays(events), c) for c in ("userAgent", "location"))
    short = numbers_for_values(numbers_for_values(plays(events), "userAgent", agents), "location", places)
    records = songs.where(F.col("title").isNotNull()).groupBy("title", "song_id", "artist_id").agg(F.count("*").alias("copies"))
    rows = fact_rows(short, records, ("copies",), checked=True)
    ordered = in_fact_order(rows, bucket, lambda r: values_for_numbers(values_for_numbers(r, "user_agent", agents), "location", places))
    return ordered.withColumn("copies", F.explode(F.sequence(F.lit(1), F.coalesce("copies", F.lit(1))))).drop("copies")


def build_fact_songplay(events: DataFrame, songs: DataFrame, id_base: int = 0) -> DataFrame:
    """The song-play fact with a unique non-negative songplay_id per row."""
    return with_row_ids(fact_rows(events, songs, checked=True), "songplay_id", id_base)


def match_by_title_and_artist(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Fact rows matching plays to catalogue songs on both title and artist name.

    Each play meets the distinct (song_id, artist_id) pairs of records with an equal title and
    artist_name, so repeated catalogue records do not multiply plays.
    """
    pairs = (
        songs.where(F.col("title").isNotNull() & F.col("artist_name").isNotNull())
        .select(F.col("title").alias("_title"), F.col("artist_name").alias("_artist"), "song_id", "artist_id")
        .distinct()
    )
    p = plays(events)
    joined = p.join(
        pairs, (p["song"] == pairs["_title"]) & (p["artist"] == pairs["_artist"]), "left"
    )
    return joined.select(
        start_time("ts").alias("start_time"),
        F.col("userId").cast("long").alias("user_id"),
        "level",
        "song_id",
        "artist_id",
        F.col("sessionId").cast("long").alias("session_id"),
        "location",
        F.col("userAgent").alias("user_agent"),
    )


def one_record_per_song(songs: DataFrame) -> DataFrame:
    """Exactly one whole catalogue record per non-null song_id (the least record)."""
    values = [c for c in songs.columns if c != "song_id"]
    return one_per_key(songs.where(F.col("song_id").isNotNull()), ["song_id"], values)


def enriched_songplays(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Fact rows with user, song and artist attributes, one output row per fact row.

    Every joined side is reduced to one row per key first, so no duplicate multiplies facts. Songs and
    artists join the catalogue before plays meet it, so plays are only joined by account and by title.
    """
    users = build_dim_user(events).select(
        F.col("user_id").alias("_uid"), "first_name", "last_name", F.col("gender").alias("user_gender"), F.col("level").alias("user_level")
    )
    song = one_record_per_song(songs).select(
        F.col("song_id").alias("_sid"), F.col("title").alias("song_title"), F.col("year").cast("int"), F.col("duration").cast("double")
    )
    artist = build_dim_artist(songs).select(
        F.col("artist_id").alias("_aid"), F.col("name").alias("artist_name"), F.col("location").alias("artist_location")
    )
    records = songs.select("title", "song_id", "artist_id")
    records = records.join(song, records["song_id"] == song["_sid"], "left").join(artist, records["artist_id"] == artist["_aid"], "left")
    p = plays(events).select("page", "ts", "userId", "level", "sessionId", "location", "userAgent", "song")
    of_users = p.join(users, p["userId"].cast("long") == users["_uid"], "left")
    out = fact_rows(of_users, records, extra=("song_title", "year", "duration", "artist_name", "artist_location"),
                    kept=("first_name", "last_name", "user_gender", "user_level"))
    return out.select(
        "start_time", "user_id", "level", "song_id", "artist_id", "session_id", "location", "user_agent",
        "first_name", "last_name", F.col("user_gender").alias("gender"), "user_level", F.col("song_title").alias("title"),
        "year", "duration", "artist_name", "artist_location",
    )


def copies_together(events: DataFrame, file_col: str = "log_file") -> GroupedData:
    """Events grouped into those equal in every column but the file (nulls equal nulls).

    Nearly all events come once, so grouping them before the shuffle would fill memory and join nothing; they are dealt out
    first. Fractions do not take part in that, as 0.0 and -0.0 are equal.
    """
    cols = [c for c in events.columns if c != file_col]
    whole = [c for c in cols if not isinstance(events.schema[c].dataType, FractionalType)]
    return (events.repartition(*whole) if whole else events).groupBy(*cols)


def dedupe_events(events: DataFrame, file_col: str = "log_file") -> DataFrame:
    """One row per event delivered one or more times, with its least delivery file."""
    return copies_together(events, file_col).agg(F.min(file_col).alias(file_col))
