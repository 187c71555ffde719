"""Star tables on a small hand-built log: ties, duplicates, fan-out, week and year edges.

All rows are made up for the test. The session runs in America/Los_Angeles, so a result
that depended on the session time zone would differ from the expected UTC wall-clock values.
"""

from __future__ import annotations

import datetime as dt

import pytest

from encore.operators import star
from encore.schemas import STAGING_EVENTS, STAGING_SONGS


def _event(user, level, page, song, ts, session, item):
    row = dict.fromkeys(STAGING_EVENTS.names)
    row.update(userId=user, level=level, page=page, song=song, ts=ts, sessionId=session, itemInSession=item,
               userAgent="ua")
    return tuple(row[n] for n in STAGING_EVENTS.names)


EVENTS = [
    _event(1, "free", "NextSong", "Harbour", 1541289599001, 10, 0),
    _event(1, "free", "NextSong", "Harbour", 1541289599001, 10, 0),
    _event(1, "free", "NextSong", "Echo", 1541289599999, 10, 1),
    _event(1, "paid", "Home", None, 1541289600000, 10, 2),
    _event(2, "free", "NextSong", "harbour", 1541376000000, 20, 0),
    _event(None, "free", "Home", None, 1546214400000, 30, 0),
    _event(3, "free", "NextSong", None, 1609459200000, 40, 0),
    _event(3, "paid", "Home", None, 1609459200000, 40, 1),
]


def _song(song_id, title, artist_id, name, location, year):
    row = dict.fromkeys(STAGING_SONGS.names)
    row.update(song_id=song_id, title=title, artist_id=artist_id, artist_name=name, artist_location=location,
               year=year)
    return tuple(row[n] for n in STAGING_SONGS.names)


SONGS = [
    _song("so1", "Harbour", "ar1", "Alpha", None, 0),
    _song("so2", "Echo", "ar1", "Alpha and Gamma", "Oslo", 2001),
    _song("so3", "Echo", "ar2", "Beta", "Lima", 1999),
    _song("so4", "Quiet", "ar2", "Beta", "Lima", 2005),
    _song("so4", "Quiet", "ar2", "Beta", "Lima", 2005),
]


@pytest.fixture(scope="module")
def inputs(spark):
    return spark.createDataFrame(EVENTS, STAGING_EVENTS), spark.createDataFrame(SONGS, STAGING_SONGS)


def test_dim_user_takes_latest_event_on_any_page(inputs):
    events, _ = inputs
    rows = {r.user_id: r.level for r in star.build_dim_user(events).collect()}
    assert rows[1] == "paid" and rows[2] == "free" and rows[3] in ("free", "paid")
    assert sorted(rows) == [1, 2, 3]


def test_dim_song_keeps_duplicates(inputs):
    _, songs = inputs
    ids = sorted(r.song_id for r in star.build_dim_song(songs).collect())
    assert ids == ["so1", "so2", "so3", "so4", "so4"]


def test_dim_artist_never_mixes_records(inputs):
    _, songs = inputs
    rows = {r.artist_id: (r.name, r.location) for r in star.build_dim_artist(songs).collect()}
    assert rows["ar2"] == ("Beta", "Lima")
    assert rows["ar1"] in {("Alpha", None), ("Alpha and Gamma", "Oslo")}


def test_dim_time_parts_in_any_session_zone(inputs):
    events, _ = inputs
    got = {r.start_time: tuple(r)[1:] for r in star.build_dim_time(events).collect()}
    expected = {
        dt.datetime(2018, 11, 3, 23, 59, 59): (23, 3, 44, 11, 2018, 6),
        dt.datetime(2018, 11, 4, 0, 0, 0): (0, 4, 44, 11, 2018, 0),
        dt.datetime(2018, 11, 5, 0, 0, 0): (0, 5, 45, 11, 2018, 1),
        dt.datetime(2018, 12, 31, 0, 0, 0): (0, 31, 1, 12, 2018, 1),
        dt.datetime(2021, 1, 1, 0, 0, 0): (0, 1, 53, 1, 2021, 5),
    }
    assert got == expected


def test_fact_fans_out_on_shared_titles_and_keeps_unmatched(inputs):
    events, songs = inputs
    rows = star.build_fact_songplay(events, songs).collect()
    assert len(rows) == 6
    assert len({r.songplay_id for r in rows}) == 6 and all(r.songplay_id >= 0 for r in rows)
    pairs = sorted((r.user_id, r.song_id or "", r.artist_id or "") for r in rows)
    assert pairs == [(1, "so1", "ar1"), (1, "so1", "ar1"), (1, "so2", "ar1"), (1, "so3", "ar2"),
                     (2, "", ""), (3, "", "")]
    assert {r.start_time for r in rows if r.user_id == 1} == {dt.datetime(2018, 11, 3, 23, 59, 59)}


def test_fact_fails_on_play_without_user(spark, inputs):
    _, songs = inputs
    bad = spark.createDataFrame([_event(None, "free", "NextSong", "Echo", 1541289599999, 10, 1)], STAGING_EVENTS)
    with pytest.raises(Exception, match="NULL in required column"):
        star.build_fact_songplay(bad, songs).collect()


def test_time_dimension_fails_on_null_ts(spark):
    bad = spark.createDataFrame([_event(1, "free", "Home", None, None, 1, 0)], STAGING_EVENTS)
    with pytest.raises(Exception, match="NULL in required column"):
        star.build_dim_time(bad).collect()


def test_song_dimension_fails_on_null_title(spark):
    bad = spark.createDataFrame([_song("so9", None, "ar9", "Nine", None, 0)], STAGING_SONGS)
    with pytest.raises(Exception, match="NULL in required column"):
        star.build_dim_song(bad).collect()


def test_dedupe_events_keeps_least_file(spark):
    from encore.schemas import LISTEN_EVENTS

    base = _event(1, "free", "Home", None, 5, 1, 0)
    rows = [base + ("b.json",), base + ("a.json",), _event(1, "free", "Home", None, 6, 1, 1) + ("c.json",)]
    out = star.dedupe_events(spark.createDataFrame(rows, LISTEN_EVENTS)).collect()
    assert sorted((r.ts, r.log_file) for r in out) == [(5, "a.json"), (6, "c.json")]
