"""Data-quality audits of staged inputs and star tables, and catalogue diagnostics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.text import loose_title
from encore.operators.star import plays


def null_counts(df: DataFrame, table: str, required: list[str]) -> DataFrame:
    """(table_name, column_name, total_rows, null_rows, required) for every column, in one scan."""
    aggs = [F.count(F.lit(1)).alias("_total")]
    aggs += [F.count(F.when(F.col(c).isNull(), F.lit(1))).alias(f"_n{i}") for i, c in enumerate(df.columns)]
    one = df.agg(*aggs)
    pairs = ", ".join(f"'{c}', _n{i}" for i, c in enumerate(df.columns))
    long = one.selectExpr("_total", f"stack({len(df.columns)}, {pairs}) AS (column_name, null_rows)")
    return long.select(
        F.lit(table).alias("table_name"),
        "column_name",
        F.col("_total").alias("total_rows"),
        F.col("null_rows").cast("long").alias("null_rows"),
        F.col("column_name").isin(*required).alias("required") if required else F.lit(False).alias("required"),
    )


def duplicate_keys(df: DataFrame, table: str, key: str, as_text) -> DataFrame:
    """(table_name, key_value, rows) for key values held by two or more rows."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)
    return counts.select(F.lit(table).alias("table_name"), as_text(F.col(key)).alias("key_value"), "rows")


def key_text(c):
    """A key as text: ids as they are, numbers in decimal, times as 'yyyy-MM-dd HH:mm:ss'."""
    return c.cast("string")


def time_text(c):
    return F.date_format(c, "yyyy-MM-dd HH:mm:ss")


def orphan_references(fact: DataFrame, parents: dict[str, DataFrame]) -> DataFrame:
    """(column_name, value, fact_rows) of non-null fact references without a parent key.

    The fact is scanned once: each row is unpivoted into (column, value) pairs, counted, and
    the counts are anti-joined to the union of parent keys tagged by column.
    """
    texts = {c: (time_text(F.col(c)) if c == "start_time" else key_text(F.col(c))) for c in parents}
    pairs = ", ".join(f"'{c}', _t_{c}" for c in parents)
    refs = fact.select(*[texts[c].alias(f"_t_{c}") for c in parents]).selectExpr(
        f"stack({len(parents)}, {pairs}) AS (column_name, value)"
    )
    counts = refs.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("fact_rows")
    )
    keys = None
    for c, parent in parents.items():
        k = parent.select(F.lit(c).alias("column_name"), texts[c].alias("value")).distinct()
        keys = k if keys is None else keys.unionByName(k)
    return counts.join(keys, ["column_name", "value"], "left_anti")


def title_fanout(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Titles held by several catalogue rows and the extra fact rows the title join makes."""
    shared = (
        songs.where(F.col("title").isNotNull())
        .groupBy("title").agg(
            F.count(F.lit(1)).alias("records"),
            F.countDistinct("song_id").alias("songs"),
            F.countDistinct("artist_id").alias("artists"),
        )
        .where(F.col("records") >= 2)
    )
    play_counts = plays(events).groupBy(F.col("song").alias("title")).agg(F.count(F.lit(1)).alias("plays"))
    out = shared.join(play_counts, "title", "left").withColumn("plays", F.coalesce("plays", F.lit(0)).cast("long"))
    return out.select("title", "records", "songs", "artists", "plays",
                      (F.col("plays") * (F.col("records") - 1)).alias("extra_rows"))


def unmatched_titles(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Played titles with no exact catalogue title, and whether a loose comparison matches."""
    titles = songs.where(F.col("title").isNotNull()).select(F.col("title").alias("song")).distinct()
    p = plays(events).where(F.col("song").isNotNull())
    missing = p.join(titles, "song", "left_anti").groupBy("song").agg(
        F.count(F.lit(1)).alias("plays"), F.countDistinct("userId").alias("listeners")
    )
    loose_catalogue = titles.select(loose_title(F.col("song")).alias("_loose")).distinct()
    loose_missing = missing.select("song", loose_title(F.col("song")).alias("_loose"))
    near = loose_missing.join(loose_catalogue, "_loose", "left_semi").select(
        "song", F.lit(True).alias("near_match")
    )
    out = missing.join(near, "song", "left")
    return out.select("song", "plays", "listeners", F.coalesce("near_match", F.lit(False)).alias("near_match"))


def conflicting_artists(songs: DataFrame) -> DataFrame:
    """Artist ids whose records disagree on name, location or coordinates (nulls count as values)."""
    per = songs.where(F.col("artist_id").isNotNull()).groupBy("artist_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.countDistinct(F.struct("artist_name")).alias("names"),
        F.countDistinct(F.struct("artist_location")).alias("locations"),
        F.countDistinct(F.struct("artist_latitude", "artist_longitude")).alias("coordinates"),
    )
    return per.where((F.col("names") > 1) | (F.col("locations") > 1) | (F.col("coordinates") > 1))


def catalog_stats(songs: DataFrame) -> DataFrame:
    """Per artist: records, distinct songs and titles, mean duration and release-year range."""
    known_year = F.when((F.col("year") != 0) & F.col("year").isNotNull(), F.col("year"))
    return songs.where(F.col("artist_id").isNotNull()).groupBy("artist_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.countDistinct("song_id").alias("songs"),
        F.countDistinct("title").alias("distinct_titles"),
        F.avg("duration").alias("avg_duration"),
        F.min(known_year).cast("int").alias("first_year"),
        F.max(known_year).cast("int").alias("last_year"),
    )
