"""Measures per account: daily snapshots, and how each account's fee is shared among artists."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.timeparts import event_date
from encore.operators.star import PLAY_PAGE, dedupe_events, plays


def day_snapshots(events: DataFrame) -> DataFrame:
    """State and recent listening of every account on every date from its first to the log's last.

    Events become one row per account and date before any ordering, so an account's window holds at most one row
    for each day of the log.
    """
    own = events.where("userId is not null").select(
        F.col("userId").cast("long").alias("user_id"), event_date("ts").alias("snapshot_date"), "ts", "level",
        (F.col("page") == PLAY_PAGE).cast("int").alias("play"))
    days = own.groupBy("user_id", "snapshot_date").agg(
        F.min(F.struct((-F.col("ts")).alias("before"), "level"))["level"].alias("level"), F.sum("play").alias("plays"), F.lit(1).alias("active"))
    last = own.agg(F.max("snapshot_date")).scalar()
    calendar = own.groupBy("user_id").agg(F.min("snapshot_date").alias("first")).select(
        "user_id", F.explode(F.sequence("first", last)).alias("snapshot_date"))
    so_far = Window.partitionBy("user_id").orderBy("snapshot_date")
    recent = lambda column, n: F.coalesce(F.sum(column).over(so_far.rowsBetween(1 - n, 0)), F.lit(0))
    seen = F.last(F.when(F.col("active") == 1, F.struct("level", F.col("snapshot_date").alias("date"))), ignorenulls=True).over(so_far)
    return calendar.join(days, ["user_id", "snapshot_date"], "left").withColumn("seen", seen).select(
        "user_id", "snapshot_date", F.col("seen.level").alias("level"), F.coalesce("plays", F.lit(0)).alias("plays"),
        recent("plays", 7).alias("plays_7d"), recent("plays", 28).alias("plays_28d"), recent("active", 28).cast("int").alias("active_days_28d"),
        F.datediff("snapshot_date", F.col("seen.date")).alias("days_since_seen"))


def artist_payouts(log: DataFrame) -> DataFrame:
    """Per month and artist: fees, payers and share, when each paying account's fee of 1 goes to the artists it played.

    An artist gets the part of the fee that its plays are of all the account's plays. Repeated deliveries of a play count once.
    """
    paid = dedupe_events(plays(log).where("level = 'paid' and userId is not null and artist is not null"))
    month = ["year", "month"]
    day = event_date("ts")
    counts = paid.groupBy(F.year(day).alias("year"), F.month(day).alias("month"), "userId", "artist").agg(F.count("*").alias("plays"))
    accounts = counts.groupBy(*month, "userId").agg(F.sum("plays").alias("all_plays"))
    payers = accounts.groupBy(*month).agg(F.count("*").alias("accounts"))
    parts = counts.join(accounts, [*month, "userId"]).groupBy(*month, "artist").agg(
        F.sum(F.col("plays") / F.col("all_plays")).alias("fees"), F.count("*").alias("payers"))
    return parts.join(payers, month).select(*month, "artist", "fees", "payers", (F.col("fees") / F.col("accounts")).alias("share"))
