"""Listening and activity reports over the activity log.

Inputs are log rows with the listen_events columns. Every report groups with hash
aggregates, so Spark combines partial counts before the shuffle; distinct counts first
group on (key, user), which also spreads a heavy account over the key's tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.text import platform, region
from encore.functions.timeparts import event_date, start_time, weekday, week_start
from encore.operators.ranking import top_k, top_k_per_group
from encore.operators.star import PLAY_PAGE, copies_together, plays


def _is_play() -> Column:
    return F.col("page") == PLAY_PAGE


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def plays_by_hour(events: DataFrame) -> DataFrame:
    p = plays(events).select(F.hour(start_time()).cast("int").alias("hour"), "userId")
    return p.groupBy("hour").agg(F.count(F.lit(1)).alias("plays"), F.countDistinct("userId").alias("listeners"))


def plays_by_weekday_hour(events: DataFrame) -> DataFrame:
    t = start_time()
    p = plays(events).select(weekday(t).alias("weekday"), F.hour(t).cast("int").alias("hour"))
    return p.groupBy("weekday", "hour").agg(F.count(F.lit(1)).alias("plays"))


def _per_account_then_key(e: DataFrame, keys: list[str]) -> DataFrame:
    """Active accounts, listening accounts, plays and events per key, in two hash aggregates.

    Rows are first combined per (key, account) (partial aggregation keeps a heavy account's
    rows in map-side buffers), then per key; no row expansion for the two distinct counts.
    """
    per = e.groupBy(*keys, "userId").agg(
        F.count(F.lit(1)).alias("_events"), _count_if(F.col("_play")).alias("_plays")
    )
    return per.groupBy(*keys).agg(
        F.count("userId").alias("active_users"),
        F.count(F.when(F.col("userId").isNotNull() & (F.col("_plays") > 0), F.lit(1))).alias("listening_users"),
        F.sum("_plays").alias("plays"),
        F.sum("_events").alias("events"),
    )


def daily_active_users(events: DataFrame) -> DataFrame:
    e = events.select(event_date().alias("event_date"), "userId", _is_play().alias("_play"))
    return _per_account_then_key(e, ["event_date"])


def monthly_active_users(events: DataFrame) -> DataFrame:
    t = start_time()
    e = events.select(F.year(t).cast("int").alias("year"), F.month(t).cast("int").alias("month"),
                      "userId", _is_play().alias("_play"))
    return _per_account_then_key(e, ["year", "month"]).drop("events")


def dau_mau_stickiness(events: DataFrame) -> DataFrame:
    days = (
        events.where(F.col("userId").isNotNull())
        .select(event_date().alias("d"), "userId").distinct()
    )
    daily = days.groupBy("d").agg(F.count(F.lit(1)).alias("dau"))
    daily = daily.groupBy(F.year("d").cast("int").alias("year"), F.month("d").cast("int").alias("month")).agg(
        F.count(F.lit(1)).cast("int").alias("active_days"), F.avg("dau").alias("avg_dau")
    )
    monthly = days.groupBy(F.year("d").cast("int").alias("year"), F.month("d").cast("int").alias("month")).agg(
        F.countDistinct("userId").alias("mau")
    )
    out = daily.join(monthly, ["year", "month"])
    return out.select("year", "month", "active_days", "avg_dau", "mau", (F.col("avg_dau") / F.col("mau")).alias("stickiness"))


def plays_by_level_month(events: DataFrame) -> DataFrame:
    t = start_time()
    p = plays(events).select(F.year(t).cast("int").alias("year"), F.month(t).cast("int").alias("month"),
                             "level", "userId", "length")
    return p.groupBy("year", "month", "level").agg(
        F.count(F.lit(1)).alias("plays"),
        F.countDistinct("userId").alias("listeners"),
        F.coalesce(F.sum("length"), F.lit(0.0)).alias("seconds"),
    )


def user_listening_profile(events: DataFrame) -> DataFrame:
    e = events.where(F.col("userId").isNotNull()).select(
        "userId", "sessionId", "song", "artist", "length", _is_play().alias("_play"), start_time().alias("t")
    )
    play = F.col("_play")
    return e.groupBy(F.col("userId").alias("user_id")).agg(
        F.count(F.lit(1)).alias("events"),
        _count_if(play).alias("plays"),
        F.countDistinct(F.when(play, F.col("song"))).alias("distinct_songs"),
        F.countDistinct(F.when(play, F.col("artist"))).alias("distinct_artists"),
        F.coalesce(F.sum(F.when(play, F.col("length"))), F.lit(0.0)).alias("seconds"),
        F.countDistinct("sessionId").alias("sessions"),
        F.min("t").alias("first_seen"),
        F.max("t").alias("last_seen"),
    )


def top_songs_per_location(events: DataFrame, k: int = 3) -> DataFrame:
    counts = (
        plays(events).where(F.col("location").isNotNull())
        .groupBy("location", "song").agg(F.count(F.lit(1)).alias("plays"))
    )
    top = top_k_per_group(counts, k, ["location"], [F.desc("plays"), F.asc_nulls_first("song")])
    return top.select("location", "rank", "song", "plays")


def top_users_by_plays(events: DataFrame, k: int = 10) -> DataFrame:
    p = plays(events).where(F.col("userId").isNotNull())
    counts = p.groupBy(F.col("userId").alias("user_id")).agg(F.count(F.lit(1)).alias("plays"))
    total = p.agg(F.count(F.lit(1))).scalar()
    head = top_k(counts, k, [F.desc("plays"), F.asc("user_id")])
    return head.select("rank", "user_id", "plays", (F.col("plays") / total).alias("share"))


def song_repeat_listens(events: DataFrame) -> DataFrame:
    per_user = (
        plays(events).where(F.col("userId").isNotNull())
        .groupBy("song", "userId").agg(F.count(F.lit(1)).alias("n"))
    )
    out = per_user.groupBy("song").agg(
        F.sum("n").alias("plays"), F.count(F.lit(1)).alias("listeners"), F.max("n").alias("max_user_plays")
    )
    return out.select("song", "plays", "listeners", (F.col("plays") / F.col("listeners")).alias("plays_per_listener"),
                      "max_user_plays")


def ad_exposure(events: DataFrame) -> DataFrame:
    e = events.where(F.col("userId").isNotNull()).select(
        event_date().alias("event_date"), "level", "userId", "page"
    )
    ad, play = F.col("page") == "Roll Advert", _is_play()
    out = e.groupBy("event_date", "level").agg(
        _count_if(ad).alias("adverts"),
        _count_if(play).alias("plays"),
        F.countDistinct(F.when(ad | play, F.col("userId"))).alias("users"),
    )
    return out.select("event_date", "level", "adverts", "plays", "users",
                      F.when(F.col("plays") > 0, F.col("adverts") / F.col("plays")).alias("adverts_per_play"))


def error_rate_by_page(events: DataFrame) -> DataFrame:
    out = events.groupBy("page").agg(
        F.count(F.lit(1)).alias("events"),
        _count_if(F.col("status") == 404).alias("not_found"),
        _count_if(F.col("status") == 307).alias("redirects"),
    )
    return out.select("page", "events", "not_found", "redirects", (F.col("not_found") / F.col("events")).alias("error_rate"))


def listening_seconds_by_day(events: DataFrame) -> DataFrame:
    p = plays(events).select(event_date().alias("event_date"), "level", "length")
    out = p.groupBy("event_date", "level").agg(
        F.count(F.lit(1)).alias("plays"), F.coalesce(F.sum("length"), F.lit(0.0)).alias("seconds")
    )
    return out.select("event_date", "level", "plays", "seconds", (F.col("seconds") / 3600).alias("hours"))


def rolling_7day_active_users(events: DataFrame, days: int = 7) -> DataFrame:
    """Distinct accounts active on a day and the days-1 before it, for every date in range.

    Each distinct (account, date) pair is spread over the `days` dates whose window holds it,
    then counted per date: a distinct count, with no per-date set held in one place.
    """
    all_dates = events.select(event_date().alias("d"))
    bounds = all_dates.agg(F.min("d").alias("lo"), F.max("d").alias("hi"))
    calendar = bounds.select(F.explode(F.sequence("lo", "hi")).alias("event_date"))
    pairs = events.where(F.col("userId").isNotNull()).select(event_date().alias("d"), "userId").distinct()
    dau = pairs.groupBy(F.col("d").alias("event_date")).agg(F.count(F.lit(1)).alias("dau"))
    spread = pairs.select(
        F.explode(F.sequence(F.col("d"), F.date_add(F.col("d"), days - 1))).alias("event_date"), "userId"
    )
    wau = spread.groupBy("event_date").agg(F.countDistinct("userId").alias("wau"))
    out = calendar.join(dau, "event_date", "left").join(wau, "event_date", "left")
    return out.select(
        "event_date",
        F.coalesce("dau", F.lit(0)).cast("long").alias("dau"),
        F.coalesce("wau", F.lit(0)).cast("long").alias("wau"),
    )


def user_top_artist(events: DataFrame) -> DataFrame:
    counts = (
        plays(events).where(F.col("userId").isNotNull() & F.col("artist").isNotNull())
        .groupBy("userId", "artist").agg(F.count(F.lit(1)).alias("n"))
    )
    totals = counts.groupBy("userId").agg(F.sum("n").alias("total_plays"))
    best = top_k_per_group(counts, 1, ["userId"], [F.desc("n"), F.asc("artist")])
    out = best.join(totals, "userId")
    return out.select(F.col("userId").alias("user_id"), F.col("artist").alias("top_artist"),
                      F.col("n").alias("artist_plays"), "total_plays")


def plays_by_platform(events: DataFrame) -> DataFrame:
    p = plays(events).select(platform(F.col("userAgent")).alias("platform"), "userId")
    return p.groupBy("platform").agg(F.count(F.lit(1)).alias("plays"), F.countDistinct("userId").alias("listeners"))


def plays_by_region(events: DataFrame) -> DataFrame:
    p = plays(events).select(region(F.col("location")).alias("region"), "location", "userId")
    return p.groupBy("region").agg(
        F.count(F.lit(1)).alias("plays"),
        F.countDistinct("userId").alias("listeners"),
        F.countDistinct("location").alias("locations"),
    )


def new_users_per_day(events: DataFrame) -> DataFrame:
    first = events.where(F.col("userId").isNotNull()).groupBy("userId").agg(F.min("ts").alias("_ts"))
    per_day = first.groupBy(event_date("_ts").alias("first_date")).agg(F.count(F.lit(1)).alias("new_users"))
    w = Window.orderBy("first_date").rowsBetween(Window.unboundedPreceding, 0)
    # One row per date: the running total runs over a table of dates, not of events.
    return per_day.select("first_date", "new_users", F.sum("new_users").over(w).cast("long").alias("cumulative_users"))


def late_arrival_report(events: DataFrame) -> DataFrame:
    from encore.functions.timeparts import file_date

    e = events.select(file_date().alias("file_date"), event_date().alias("_ed"))
    e = e.select("file_date", F.datediff("file_date", "_ed").cast("int").alias("days_late"))
    return e.groupBy("file_date", "days_late").agg(F.count(F.lit(1)).alias("events"))


def duplicate_event_report(events: DataFrame, file_col: str = "log_file") -> DataFrame:
    groups = copies_together(events, file_col).agg(
        F.count(F.lit(1)).alias("copies"), F.countDistinct(file_col).alias("files")
    )
    return groups.where(F.col("copies") >= 2).select(
        "userId", "sessionId", "itemInSession", "ts", "page", "copies", "files"
    )


def month_of(t: Column) -> list[Column]:
    return [F.year(t).cast("int").alias("year"), F.month(t).cast("int").alias("month")]


def churn_summary(events: DataFrame) -> DataFrame:
    cancels = events.where(F.col("userId").isNotNull() & (F.col("page") == "Cancellation Confirmation"))
    # Earliest confirmation per account; equal ts resolve to the lesser level.
    first = cancels.groupBy("userId").agg(F.min(F.struct("ts", "level")).alias("_c"))
    churned = first.select("userId", F.col("_c.level").alias("level"), *month_of(start_time(F.col("_c.ts"))))
    per = churned.groupBy("year", "month", "level").agg(F.count(F.lit(1)).alias("churned_users"))
    active = (
        events.where(F.col("userId").isNotNull())
        .select(*month_of(start_time()), "userId")
        .groupBy("year", "month").agg(F.countDistinct("userId").alias("active_users"))
    )
    out = per.join(active, ["year", "month"], "left")
    return out.select("year", "month", "level", "churned_users", "active_users")


def upgrade_funnel(events: DataFrame) -> DataFrame:
    e = events.where(F.col("userId").isNotNull()).select("userId", "page", "ts", *month_of(start_time()))
    per_user = e.groupBy("year", "month", "userId").agg(
        F.min(F.when(F.col("page") == "Upgrade", F.col("ts"))).alias("first_view"),
        F.max(F.when(F.col("page") == "Submit Upgrade", F.col("ts"))).alias("last_submit"),
    )
    out = per_user.groupBy("year", "month").agg(
        F.count("first_view").alias("viewers"),
        F.count("last_submit").alias("submitters"),
        _count_if(F.col("last_submit") >= F.col("first_view")).alias("converted"),
    )
    return out.select("year", "month", "viewers", "submitters", "converted",
                      F.when(F.col("viewers") > 0, F.col("converted") / F.col("viewers")).alias("conversion"))


def cohort_retention(events: DataFrame) -> DataFrame:
    weeks = (
        events.where(F.col("userId").isNotNull())
        .select("userId", week_start(event_date()).alias("wk")).distinct()
    )
    cohort = weeks.groupBy("userId").agg(F.min("wk").alias("cohort_week"))
    sizes = cohort.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = weeks.join(cohort, "userId").select(
        "cohort_week", (F.datediff("wk", "cohort_week") / 7).cast("int").alias("week_offset")
    )
    counts = active.groupBy("cohort_week", "week_offset").agg(F.count(F.lit(1)).alias("active_users"))
    out = counts.join(sizes, "cohort_week")
    return out.select("cohort_week", "week_offset", "cohort_size", "active_users",
                      (F.col("active_users") / F.col("cohort_size")).alias("retention"))


def session_summary(events: DataFrame) -> DataFrame:
    e = events.select("sessionId", "userId", "ts", "length", _is_play().alias("_play"))
    out = e.groupBy(F.col("sessionId").alias("session_id"), F.col("userId").alias("user_id")).agg(
        F.min("ts").alias("_lo"), F.max("ts").alias("_hi"),
        F.count(F.lit(1)).alias("events"),
        _count_if(F.col("_play")).alias("plays"),
        F.coalesce(F.sum(F.when(F.col("_play"), F.col("length"))), F.lit(0.0)).alias("listened_seconds"),
    )
    return out.select("session_id", "user_id", start_time("_lo").alias("start_time"), start_time("_hi").alias("end_time"),
                      "events", "plays", "listened_seconds")
