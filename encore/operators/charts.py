"""Charts and reach measures over song-play fact rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.checkpoints import checkpointed

from encore.functions.text import loose_title
from encore.functions.timeparts import week_start
from encore.operators.ranking import top_k, top_k_per_group


def top_artists(fact: DataFrame, dim_artist: DataFrame, k: int = 10) -> DataFrame:
    matched = fact.where(F.col("artist_id").isNotNull())
    counts = matched.groupBy("artist_id").agg(
        F.count(F.lit(1)).alias("plays"), F.countDistinct("user_id").alias("listeners")
    )
    # The k-row head is materialized once (checkpoint) and shipped to the name lookup.
    head = checkpointed(top_k(counts, k, [F.desc("plays"), F.asc("artist_id")]))
    names = dim_artist.select(F.col("artist_id").alias("_aid"), F.col("name").alias("artist_name"))
    names = names.join(F.broadcast(head.select(F.col("artist_id").alias("_aid"))), "_aid", "left_semi")
    out = head.join(F.broadcast(names), head["artist_id"] == names["_aid"], "left")
    return out.select("rank", "artist_id", "artist_name", "plays", "listeners").orderBy("rank")


def artist_reach(fact: DataFrame) -> DataFrame:
    matched = fact.where(F.col("artist_id").isNotNull())
    total = matched.agg(F.count(F.lit(1))).scalar()
    per = matched.groupBy("artist_id").agg(
        F.count(F.lit(1)).alias("plays"),
        F.countDistinct("user_id").alias("listeners"),
        F.countDistinct("song_id").alias("songs"),
        F.countDistinct("session_id").alias("sessions"),
    )
    return per.select("artist_id", "plays", "listeners", "songs", "sessions", (F.col("plays") / total).alias("share"))


def plays_by_release_decade(fact_with_year: DataFrame) -> DataFrame:
    matched = fact_with_year.where(F.col("song_id").isNotNull())
    y = F.col("year")
    decade = F.when(y.isNull() | (y == 0), F.lit(None)).otherwise(y - y % 10).cast("int")
    return matched.groupBy(decade.alias("decade")).agg(
        F.count(F.lit(1)).alias("plays"), F.countDistinct("user_id").alias("listeners")
    )


def weekly_chart(fact: DataFrame, k: int = 10) -> DataFrame:
    """Top k songs per Monday-starting week, with each song's rank in the previous week's chart."""
    counts = (
        fact.where(F.col("song_id").isNotNull())
        .groupBy(week_start(F.col("start_time").cast("date")).alias("week_start"), "song_id")
        .agg(F.count(F.lit(1)).alias("plays"))
    )
    chart = (
        top_k_per_group(counts, k, ["week_start"], [F.desc("plays"), F.asc("song_id")])
    )
    prev = chart.select(
        F.date_add("week_start", 7).alias("week_start"), "song_id", F.col("rank").alias("prev_rank")
    )
    out = chart.join(prev, ["week_start", "song_id"], "left")
    return out.select("week_start", "rank", "song_id", "plays", "prev_rank")


def song_genres(tags: DataFrame) -> DataFrame:
    """(song_id, genre): the different genres of each song, with names in one form."""
    names = tags.select("genre").distinct().select("genre", loose_title(F.col("genre")).alias("name"))
    return tags.join(names, "genre").select("song_id", F.col("name").alias("genre")).distinct()


def genre_charts(fact: DataFrame, tags: DataFrame, k: int = 10) -> DataFrame:
    """Top k songs of every genre per Monday-starting week, with all plays of the genre in that week.

    A song counts fully in each of its genres, and one without any in the null genre.
    """
    week = week_start(F.col("start_time").cast("date")).alias("week_start")
    songs = fact.where("song_id is not null").groupBy(week, "song_id").agg(F.count("*").alias("plays"))
    tagged = songs.join(song_genres(tags), "song_id", "left")
    total = tagged.groupBy("week_start", F.col("genre").alias("of")).agg(F.sum("plays").alias("genre_plays"))
    chart = top_k_per_group(tagged, k, ["week_start", "genre"], [F.desc("plays"), F.asc("song_id")]).alias("c")
    both = (F.col("c.week_start") == total["week_start"]) & F.col("genre").eqNullSafe(F.col("of"))
    return chart.join(total, both).select("c.week_start", "genre", "rank", "song_id", "plays", "genre_plays")
