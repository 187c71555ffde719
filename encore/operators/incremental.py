"""Incremental maintenance of the star: user upserts, new time rows, new songs and artists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.timeparts import start_time, time_parts
from encore.operators.keys import latest_per_key, one_per_key
from encore.operators.star import build_dim_user

USER_VALUES = ["first_name", "last_name", "gender", "level"]


def merge_users(stored: DataFrame, events: DataFrame) -> DataFrame:
    """Upsert a user dimension (with last_ts) with the latest state per account in `events`.

    A stored account is replaced only when the batch holds a row with a greater ts; accounts
    new to the dimension are inserted. Both sides meet in one aggregate over user_id, so no
    join and no window is needed, and a heavy account is combined before the shuffle.
    """
    return merge_changes(stored, build_dim_user(events, with_last_ts=True))


def merge_changes(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert a user dimension with user states (of the same columns), several per account if need be."""
    batch = changes.withColumn("_src", F.lit(0))
    current = stored.select("user_id", *USER_VALUES, "last_ts").withColumn("_src", F.lit(1))
    both = batch.unionByName(current)
    # Equal ts keeps the stored row (_src 1 sorts above the batch's 0).
    merged = latest_per_key(both, ["user_id"], ["last_ts", "_src"], USER_VALUES)
    return merged.select("user_id", *USER_VALUES, F.col("_order_last_ts").alias("last_ts"))


def latest_states(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """The latest of several user states (with last_ts) per account, as if all had been built at once."""
    latest = latest_per_key(stored.unionByName(changes), ["user_id"], ["last_ts"], USER_VALUES)
    return latest.select("user_id", *USER_VALUES, F.col("_order_last_ts").alias("last_ts"))


def new_time_rows(stored_time: DataFrame, events: DataFrame) -> DataFrame:
    """Time-dimension rows for event seconds not yet stored."""
    seconds = events.select(start_time("ts").alias("start_time")).distinct()
    fresh = seconds.join(stored_time.select("start_time"), "start_time", "left_anti")
    return fresh.select("start_time", *time_parts(F.col("start_time")))


def new_songs(stored_songs: DataFrame, records: DataFrame) -> DataFrame:
    """Song-dimension rows of records whose song_id is not stored (all records of a new id)."""
    fresh = records.where(F.col("song_id").isNotNull()).join(
        stored_songs.select("song_id").distinct(), "song_id", "left_anti"
    )
    return fresh.select("song_id", "title", "artist_id", F.col("year").cast("int"), F.col("duration").cast("double"))


def new_artists(stored_artists: DataFrame, records: DataFrame) -> DataFrame:
    """One artist row per artist id not stored, all values from one of its records."""
    cand = records.where(F.col("artist_id").isNotNull()).select(
        "artist_id",
        F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"),
        F.col("artist_longitude").alias("longitude"),
    )
    fresh = cand.join(stored_artists.select("artist_id"), "artist_id", "left_anti")
    return one_per_key(fresh, ["artist_id"], ["name", "location", "latitude", "longitude"])
