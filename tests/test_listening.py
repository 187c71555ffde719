"""Listening reports on small made-up logs with known answers."""

from __future__ import annotations

import datetime

from encore.operators import listening
from encore.operators.sequences import sessionize_by_gap
from encore.operators.similarity import artist_similarity

SCHEMA = "userId int, sessionId int, ts long, page string, song string, length double"
HOUR = 3_600_000


def log(spark, *rows):
    return spark.createDataFrame(list(rows), SCHEMA)


def test_audience_merges_overlaps_and_crosses_hours_and_days(spark):
    late = 24 * HOUR - 2000
    got = listening.peak_concurrent_listeners(log(
        spark,
        (1, 1, late, "NextSong", "a", 10.0), (1, 1, late, "NextSong", "a", 10.0), (1, 2, late + 1000, "NextSong", "b", 9.0),
        (2, 3, late + 1999, "NextSong", "a", 0.5), (2, 3, 24 * HOUR + 5000, "NextSong", "a", float("inf")),
        (3, 4, 49 * HOUR, "NextSong", "a", None), (None, 5, late, "NextSong", "a", 10.0), (4, 5, late, "Home", None, None)))
    day = datetime.datetime(1970, 1, 1)
    assert sorted(map(tuple, got.collect())) == [
        (day.date(), 2, day + datetime.timedelta(seconds=86399)),
        (datetime.date(1970, 1, 2), 2, day + datetime.timedelta(seconds=86405)),
        (datetime.date(1970, 1, 3), 1, day + datetime.timedelta(days=2)),
    ]


def test_day_without_listening_has_no_peak_time(spark):
    got = listening.peak_concurrent_listeners(log(spark, (1, 1, 0, "NextSong", "a", float("nan")), (1, 1, 5, "NextSong", "a", -1.0)))
    assert [r[1:] for r in map(tuple, got.where("peak_listeners = 0").collect())] == [(0, None)]


def test_completion_stops_at_the_next_later_play(spark):
    got = listening.song_completion(log(
        spark,
        (1, 1, 0, "NextSong", "a", 100.0), (1, 1, 0, "NextSong", "a", 20.0), (1, 1, 10_000, "Home", None, None),
        (1, 1, 2 * HOUR, "NextSong", None, 5.0), (1, 1, 2 * HOUR + 30_000, "NextSong", "b", 60.0), (1, 2, 3 * HOUR, "NextSong", "b", 60.0)))
    assert [tuple(r) for r in got.collect()] == [("a", 2, 120.0, 1.0)]


def test_funnel_needs_the_step_before(spark):
    got = listening.session_funnel(log(
        spark,
        (1, 1, 5, "NextSong", "a", 1.0), (1, 1, 10, "Home", None, None), (1, 1, 10, "NextSong", "a", 1.0), (1, 1, 9, "Thumbs Up", None, None),
        (None, 1, 3, "Home", None, None), (2, 2, 1, "NextSong", "a", 1.0)))
    assert sorted((tuple(r) for r in got.collect()), key=str) == [
        (1, 1, 2, 10, 10, None), (1, None, 1, 3, None, None), (2, 2, 0, None, None, None)]


def test_gap_sessions_join_over_slot_edges(spark):
    gap = 1_800_000
    got = sessionize_by_gap(log(
        spark, *[(1, 1, t, "NextSong", "a", 1.0) for t in (gap - 1, gap, 2 * gap, 2 * gap, 3 * gap + 1, 6 * gap)]))
    assert sorted(map(tuple, got.collect())) == [
        (1, 1, gap - 1, 2 * gap, 4, 4), (1, 2, 3 * gap + 1, 3 * gap + 1, 1, 1), (1, 3, 6 * gap, 6 * gap, 1, 1)]


def test_related_artists_need_a_common_listener(spark):
    events = spark.createDataFrame(
        [("NextSong", 1, "a"), ("NextSong", 1, "b"), ("NextSong", 2, "b"), ("NextSong", 2, "b"), ("NextSong", 3, "c"),
         ("Home", 3, "a"), ("NextSong", None, "a"), ("NextSong", 1, None)], "page string, userId long, artist string")
    assert sorted(map(tuple, artist_similarity(events).collect())) == [("a", 1, "b", 1, 0.5), ("b", 1, "a", 1, 0.5)]
    assert artist_similarity(events.limit(0)).count() == 0


def test_related_artists_of_many_accounts_equal_all_pairs(spark):
    heard = {a: {u for u in range(40) if u < 3 or (u * 7 + a * a) % (a % 5 + 3) == 0} for a in range(30)}
    events = spark.createDataFrame([("NextSong", u, f"{a:02}") for a, us in heard.items() for u in us],
                                   "page string, userId long, artist string")
    want = []
    for a, mine in heard.items():
        near = sorted((-len(mine & us) / len(mine | us), b) for b, us in heard.items() if b != a and mine & us)[:4]
        want += [(f"{a:02}", i + 1, f"{b:02}", -s) for i, (s, b) in enumerate(near)]
    got = artist_similarity(events, k=4).drop("shared_listeners").collect()
    assert sorted(map(tuple, got)) == sorted(want)
