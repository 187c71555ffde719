"""How listeners use the app: session funnels, how much of a song is heard, and peak audiences."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.timeparts import epoch_seconds, event_date, start_time
from encore.operators.keys import previous_in_order
from encore.operators.sequences import hour_bucket
from encore.operators.star import PLAY_PAGE, plays

HOUR_S = 3600


def session_funnel(events: DataFrame) -> DataFrame:
    """One row per (session, account): when it first reached Home, then a play, then a thumbs-up.

    Each step counts only at or after the step before it. Rows of a null account form a group of
    their own per session. Every step is a minimum, combined before its shuffle, so repeated rows
    change nothing and a very long session is not held in one task.
    """
    sessions = events.groupBy("sessionId", "userId").agg(F.min(F.when(F.col("page") == "Home", F.col("ts"))).alias("home_ts"))

    def first_after(page: str, reached: DataFrame, since: str, name: str) -> DataFrame:
        e = events.where(F.col("page") == page).select("sessionId", "userId", "ts").alias("e")
        r = reached.where(F.col(since).isNotNull()).alias("r")
        same = F.col("e.sessionId").eqNullSafe(F.col("r.sessionId")) & F.col("e.userId").eqNullSafe(F.col("r.userId"))
        return e.join(r, same & (F.col("e.ts") >= F.col(f"r.{since}"))).groupBy("r.sessionId", "r.userId").agg(
            F.min("e.ts").alias(name))

    played = first_after(PLAY_PAGE, sessions, "home_ts", "play_ts")
    liked = first_after("Thumbs Up", played, "play_ts", "thumbs_up_ts")
    out = sessions.alias("s")
    for step, df in (("p", played), ("t", liked)):
        same = F.col("s.sessionId").eqNullSafe(F.col(f"{step}.sessionId")) & F.col("s.userId").eqNullSafe(F.col(f"{step}.userId"))
        out = out.join(df.alias(step), same, "left")
    steps = [F.col(c).isNotNull().cast("int") for c in ("home_ts", "play_ts", "thumbs_up_ts")]
    return out.select(F.col("s.sessionId").cast("long").alias("session_id"), F.col("s.userId").cast("long").alias("user_id"),
                      (steps[0] + steps[1] + steps[2]).alias("steps_reached"), "home_ts", "play_ts", "thumbs_up_ts")


def song_completion(events: DataFrame) -> DataFrame:
    """Per title: measured plays, seconds heard, and their share of the songs' full length.

    A play is heard until the next later play of the same account and session starts, but at most
    for its length. Plays without a later one, a title or a finite positive length are not measured.
    """
    p = plays(events).where(F.col("userId").isNotNull()).select("userId", "sessionId", "ts", "song", "length")
    moments = p.select("userId", "sessionId", "ts").distinct()
    ends = previous_in_order(moments, ["userId", "sessionId"], ["ts"], ["ts"], hour_bucket(F.col("ts"))).where(
        F.col("prev_ts").isNotNull()).select(
        F.col("userId").alias("_user"), F.col("sessionId").alias("_session"), "prev_ts", F.col("ts").alias("_next"))
    measured = p.where(F.col("song").isNotNull() & (F.col("length") > 0) & (F.col("length") < float("inf"))).join(
        ends, (F.col("userId") == F.col("_user")) & F.col("sessionId").eqNullSafe(F.col("_session")) & (F.col("ts") == F.col("prev_ts")))
    heard = F.least((F.col("_next") - F.col("ts")) / 1000.0, F.col("length"))
    return measured.groupBy("song").agg(
        F.count(F.lit(1)).alias("plays"), F.sum(heard).alias("heard_seconds"), (F.sum(heard) / F.sum("length")).alias("heard_share"))


def peak_concurrent_listeners(events: DataFrame) -> DataFrame:
    """Per day on which a play starts: the most accounts listening in one second, and the first such second.

    Plays are cut at full hours, which makes every hour a task of its own size: within it, overlapping
    plays of an account are merged and the audience is a running sum over at most 3600 seconds.
    """
    p = plays(events).where(F.col("userId").isNotNull() & F.col("ts").isNotNull()).select("userId", "ts", "length")
    start = epoch_seconds("ts")
    # Nobody asks about seconds after the last day with a play, so even an endless play has an end.
    last = p.agg((F.floor(F.max(start) / 86400) + 1) * 86400).scalar()
    spans = p.where((F.col("length") > 0) & ~F.isnan("length")).select(
        "userId", start.alias("from"), (start + F.ceil(F.least("length", (last - start).cast("double")))).alias("to"))
    hours = F.sequence(F.floor(F.col("from") / HOUR_S), F.floor((F.col("to") - 1) / HOUR_S))
    cut = spans.select("userId", "from", "to", F.explode(hours).alias("hour")).select(
        "userId", "hour", F.greatest("from", F.col("hour") * HOUR_S).alias("from"),
        F.least("to", (F.col("hour") + 1) * HOUR_S).alias("to")).groupBy("userId", "hour", "from").agg(F.max("to").alias("to"))
    earlier = Window.partitionBy("userId", "hour").orderBy("from").rowsBetween(Window.unboundedPreceding, -1)
    fresh = cut.withColumn("from", F.greatest("from", F.max("to").over(earlier))).where(F.col("from") < F.col("to"))
    changes = fresh.select("hour", F.inline(F.array(
        F.struct(F.col("from").alias("second"), F.lit(1).alias("change")),
        F.struct(F.col("to").alias("second"), F.lit(-1).alias("change")))))
    audience = changes.groupBy("hour", "second").agg(F.sum("change").alias("change")).select(
        "second", F.sum("change").over(Window.partitionBy("hour").orderBy("second")).alias("listeners"))
    peaks = audience.where(F.col("listeners") > 0).groupBy(event_date(F.col("second") * 1000).alias("event_date")).agg(
        F.max(F.struct("listeners", (-F.col("second")).alias("earliest"))).alias("peak"))
    days = p.select(event_date().alias("event_date")).distinct()
    return days.join(peaks, "event_date", "left").select(
        "event_date", F.coalesce("peak.listeners", F.lit(0)).cast("long").alias("peak_listeners"),
        start_time(-F.col("peak.earliest") * 1000).alias("peak_time"))
