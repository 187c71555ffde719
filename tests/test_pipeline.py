"""Table lifecycle: resumable refresh, append runs, daily increments and failed writes.

Inputs are the small made-up rows of test_golden plus late and repeated deliveries.
"""

from __future__ import annotations

import pytest

from encore.operators import incremental, star
from encore.plans import pipeline
from encore.schemas import ALL_TABLES, LISTEN_EVENTS, STAGING_EVENTS, STAGING_SONGS, STAR_TABLES
from test_golden import EVENTS, SONGS, _song


@pytest.fixture(scope="module")
def staged(spark):
    return spark.createDataFrame(EVENTS, STAGING_EVENTS), spark.createDataFrame(SONGS, STAGING_SONGS)


def _counts(df):
    return {r.table_name: r.row_count for r in df.collect()}


def test_refresh_counts(spark, staged):
    store = pipeline.new_store(spark, "t-refresh")
    counts = _counts(pipeline.refresh_star(store, *staged))
    assert counts == {"dim_user": 3, "dim_song": 5, "dim_artist": 2, "dim_time": 5, "fact_songplay": 6}
    again = _counts(pipeline.refresh_star(store, *staged))
    assert again == counts


def test_stopped_refresh_resumes_without_duplicates(spark, staged):
    store = pipeline.new_store(spark, "t-restart")
    pipeline.refresh_star(store, *staged, run_id="r1", steps=["dim_user", "dim_song"])
    done = [t for t in STAR_TABLES if store.completed_in_run(t, "r1")]
    assert done == ["dim_user", "dim_song"]
    counts = _counts(pipeline.refresh_star(store, *staged, run_id="r1"))
    assert counts == {"dim_user": 3, "dim_song": 5, "dim_artist": 2, "dim_time": 5, "fact_songplay": 6}
    assert [e.action for e in store.entries() if e.table_name == "dim_user"] == ["replace"]


def test_two_append_runs(spark, staged):
    store = pipeline.new_store(spark, "t-append")
    store.reset(ALL_TABLES)
    for _ in range(2):
        pipeline.append_from_staged(store, *staged)
    counts = {t: store.row_count(t) for t in ALL_TABLES}
    assert counts == {"staging_events": 16, "staging_songs": 10, "dim_user": 6, "dim_song": 15, "dim_artist": 4,
                      "dim_time": 10, "fact_songplay": 26}
    ids = [r.songplay_id for r in store.read("fact_songplay").collect()]
    assert len(set(ids)) == 26


def test_first_append_of_a_new_store_counts_once(spark, staged):
    store = pipeline.new_store(spark, "t-first")
    store.write("staging_songs", staged[1])
    assert store.row_count("staging_songs") == staged[1].count() == store.read("staging_songs").count()


def test_failed_write_leaves_table_unchanged(spark, staged):
    events, songs = staged
    store = pipeline.new_store(spark, "t-fail")
    store.write("dim_song", star.build_dim_song(songs), "replace")
    bad = spark.createDataFrame([_song("so9", None, "ar9", "Nine", None, 0)], STAGING_SONGS)
    with pytest.raises(Exception):
        store.write("dim_song", star.build_dim_song(bad), "replace")
    assert store.row_count("dim_song") == 5 and store.read("dim_song").count() == 5


def test_daily_increments_equal_full_rebuild(spark, staged):
    events, songs = staged
    files = ["log_data/2018/11/2018-11-03-events-000.json", "log_data/2018/11/2018-11-05-events-000.json"]
    # Made-up deliveries: every event once in its own day's file, every third also redelivered late.
    rows = [e + (files[i % 2],) for i, e in enumerate(EVENTS)] + [e + (files[1],) for e in EVENTS[::3]]
    log = spark.createDataFrame(rows, LISTEN_EVENTS)
    store = pipeline.new_store(spark, "t-daily")
    store.schemas["dim_user"] = pipeline.DIM_USER_WITH_TS
    counts = _counts(pipeline.process_days(store, log, songs))
    full = _counts(pipeline.refresh_star(pipeline.new_store(spark, "t-daily-full"), log.drop("log_file"), songs))
    assert counts == full
    again = _counts(pipeline.process_days(store, log, songs))
    assert again == counts


def test_backlog_is_written_in_few_steps_with_ids_in_day_order(spark, staged, monkeypatch):
    """Twelve made-up delivery days, five at a time: three commits, and each day's ids lie above those of the day before."""
    monkeypatch.setattr(pipeline, "DAYS_AT_ONCE", 5)
    days = [f"2018-11-{d:02}" for d in range(1, 13)]
    log = spark.createDataFrame([e + (f"log_data/2018/11/{d}-events-000.json",) for d in days for e in EVENTS], LISTEN_EVENTS)
    store = pipeline.new_store(spark, "t-backlog")
    store.schemas["dim_user"] = pipeline.DIM_USER_WITH_TS
    commits, commit = [], store.commit
    monkeypatch.setattr(store, "commit", lambda rows: (commits.append(rows), commit(rows)))
    assert _counts(pipeline.process_days(store, log, staged[1]))["fact_songplay"] == 12 * 6
    assert sum(any(r[1] == "mark" for r in rows) for rows in commits) == 3 and store.marks("processed_day") == days
    ids = [sorted(r[0] for r in spark.read.parquet(p).select("songplay_id").collect()) for p in store.current_locations("fact_songplay")]
    assert len(ids) == 12 and all(len(i) == 6 for i in ids) and sum(ids, []) == sorted(set(sum(ids, [])))


def test_merge_users_keeps_newer_state(spark):
    stored = spark.createDataFrame([(1, "A", "B", "F", "free", 100), (2, "C", "D", "M", "paid", 50)],
                                   pipeline.DIM_USER_WITH_TS)
    batch = spark.createDataFrame([
        (None, None, "A", "F", 0, "B", None, "paid", None, None, "Home", None, 1, None, 200, 90, "ua", 1),
        (None, None, "C", "M", 0, "D", None, "free", None, None, "Home", None, 1, None, 200, 60, "ua", 2),
        (None, None, "E", "F", 0, "G", None, "free", None, None, "Home", None, 1, None, 200, 10, "ua", 3),
    ], STAGING_EVENTS)
    got = {r.user_id: (r.level, r.last_ts) for r in incremental.merge_users(stored, batch).collect()}
    assert got == {1: ("free", 100), 2: ("free", 60), 3: ("free", 10)}


def test_dense_ids_are_a_permutation(spark):
    from encore.operators.keys import dense_ids

    df = spark.range(0, 5000).selectExpr("CAST(id % 1234 AS STRING) AS k").repartition(7)
    ids = sorted(r.i for r in dense_ids(df, "k", "i").collect())
    assert ids == list(range(1234))
