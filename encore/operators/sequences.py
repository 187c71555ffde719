"""Ordered per-account sequences: gap sessions, session lengths, streaks and level periods.

Accounts are never ordered row by row in one task: rows are either combined per stretch of time
first, or ordered with `previous_in_order`, which windows them per (account, hour) and stitches
hour boundaries through a small per-hour summary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.timeparts import event_date, start_time
from encore.operators.keys import previous_in_order
from encore.operators.ranking import top_k_per_group
from encore.operators.star import PLAY_PAGE, plays

HOUR_MS = 3_600_000
SESSION_GAP_MS = 1_800_000


def hour_bucket(ts: Column) -> Column:
    return F.floor(ts / HOUR_MS).cast("long")


def sessionize_by_gap(events: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """One row per derived session: user_id, session_seq, start_ts, end_ts, events, plays.

    Rows of an account less than one gap apart share a session, so all rows within one slot of
    gap_ms do. They are combined into one row per slot before anything is ordered; an account
    then has at most one row per slot of the log's time span, however active it is.
    """
    slots = events.where(F.col("userId").isNotNull()).groupBy("userId", slot(gap_ms).alias("_slot")).agg(
        *[part.alias(name) for name, part in slot_parts().items()])
    return joined_slots(slots, F.lit(gap_ms))


def slot(gap_ms: int) -> Column:
    """The stretch of gap_ms in which an event lies."""
    return F.floor(F.col("ts") / gap_ms)


def slot_parts() -> dict[str, Column]:
    """What is told of an account's events within one slot."""
    return {
        "start_ts": F.min("ts"),
        "end_ts": F.max("ts"),
        "events": F.count(F.lit(1)),
        "plays": F.count(F.when(F.col("page") == PLAY_PAGE, F.lit(1))),
    }


def joined_slots(slots: DataFrame, gap_ms: Column) -> DataFrame:
    """Sessions of slots (userId, start_ts, end_ts, events, plays), at most one row per account and slot."""
    w = Window.partitionBy("userId").orderBy("start_ts")
    before = F.lag("end_ts").over(w)
    opens = slots.withColumn("_opens", (before.isNull() | (F.col("start_ts") - before > gap_ms)).cast("int"))
    return opens.withColumn("session_seq", F.sum("_opens").over(w).cast("int")).groupBy(
        F.col("userId").alias("user_id"), "session_seq"
    ).agg(
        F.min("start_ts").alias("start_ts"),
        F.max("end_ts").alias("end_ts"),
        F.sum("events").alias("events"),
        F.sum("plays").alias("plays"),
    )


def logged_in_sessions(events: DataFrame) -> DataFrame:
    """(userId, sessionId, length_ms) of every session of a non-null account."""
    return (
        events.where(F.col("userId").isNotNull())
        .groupBy("userId", "sessionId")
        .agg((F.max("ts") - F.min("ts")).alias("length_ms"))
    )


def exact_rank_values(values: DataFrame, column: str, ranks: list[int], buckets: int = 4096) -> list[int]:
    """Exact k-th smallest values (1-based ranks) of a bigint column, by histogram narrowing.

    Each pass counts, for every target, the values in its current range by `buckets` equal
    sub-ranges in one distributed aggregate; only those counts (at most buckets per target)
    reach the driver, which picks the sub-range holding the rank. A range of width W is
    resolved in log_buckets(W) passes, whatever the number of rows.
    """
    v = values.select(F.col(column).cast("long").alias("v")).where(F.col("v").isNotNull())
    lo_hi = v.agg(F.min("v"), F.max("v")).first()
    state = [[lo_hi[0], lo_hi[1], 0, r] for r in ranks]  # lo, hi, rows below lo, rank
    while any(s[0] < s[1] for s in state):
        parts = []
        for i, (lo, hi, _, _) in enumerate(state):
            width = max(1, -(-(hi - lo + 1) // buckets))
            parts.append(
                v.where((F.col("v") >= lo) & (F.col("v") <= hi)).select(
                    F.lit(i).alias("t"), ((F.col("v") - lo) / width).cast("long").alias("b")
                )
            )
        union = parts[0]
        for p in parts[1:]:
            union = union.unionByName(p)
        counts = {}
        for row in union.groupBy("t", "b").count().collect():
            counts.setdefault(row.t, []).append((row.b, row["count"]))
        for i, s in enumerate(state):
            lo, hi, below, rank = s
            if lo == hi:
                continue
            width = max(1, -(-(hi - lo + 1) // buckets))
            acc = below
            for b, c in sorted(counts.get(i, [])):
                if acc + c >= rank:
                    s[0], s[1], s[2] = lo + b * width, min(hi, lo + (b + 1) * width - 1), acc
                    break
                acc += c
    return [s[0] for s in state]


def nearest_rank(n: int, pct: int) -> int:
    """1-based rank of the nearest-rank percentile: ceil(pct * n / 100), at least 1."""
    return max(1, -(-(pct * n) // 100))


def listening_streaks(events: DataFrame) -> DataFrame:
    """Per account with plays: active days, longest run of consecutive play days and its start."""
    days = (
        plays(events).where(F.col("userId").isNotNull())
        .select("userId", event_date().alias("d")).distinct()
    )
    w = Window.partitionBy("userId").orderBy("d")
    runs = days.select("userId", "d", F.date_sub("d", F.row_number().over(w).cast("int")).alias("_grp"))
    streaks = runs.groupBy("userId", "_grp").agg(F.count(F.lit(1)).alias("len"), F.min("d").alias("start"))
    best = top_k_per_group(streaks, 1, ["userId"], [F.desc("len"), F.asc("start")])
    active = days.groupBy("userId").agg(F.count(F.lit(1)).cast("int").alias("active_days"))
    out = best.join(active, "userId")
    return out.select(F.col("userId").alias("user_id"), "active_days",
                      F.col("len").cast("int").alias("longest_streak"), F.col("start").alias("streak_start"))


def user_level_history(events: DataFrame) -> DataFrame:
    """Periods of each account on one level, with validity range and current flag."""
    rows = events.where(F.col("userId").isNotNull() & F.col("level").isNotNull()).select("userId", "ts", "level")
    prev = previous_in_order(rows, ["userId"], ["ts", "level"], ["level"], hour_bucket(F.col("ts")))
    starts = prev.where(F.col("prev_level").isNull() | (F.col("prev_level") != F.col("level")))
    starts = starts.select("userId", "ts", "level", start_time("ts").alias("valid_from"))
    w = Window.partitionBy("userId").orderBy("ts", "level")
    nxt = F.lead("valid_from").over(w)
    return starts.select(
        F.col("userId").alias("user_id"), "level", "valid_from",
        nxt.alias("valid_to"), nxt.isNull().alias("is_current"),
    )
