"""Lasting tables after new files land or accounts are erased equal tables built at once."""

from __future__ import annotations

import os
from functools import reduce

import pytest
from pyspark.sql import DataFrame

from encore.operators import quality
from encore.plans import audits, lasting, pipeline
from encore.plans.inputs import  song_catalog, staged_events
from encore.schemas import ALL_TABLES, STAR_TABLES
from table_checks import data_root


@pytest.fixture
def store(spark):
    store = pipeline.new_store(spark, "t-lasting")
    events, songs = staged_events(spark, data_root("sf0.001")), song_catalog(spark, data_root("sf0.001"))
    store.write("staging_events", events)
    store.write("staging_songs", songs)
    pipeline.refresh_star(store, events, songs)
    return store


def assert_built_at_once(spark, store):
    built = pipeline.star_tables(store.read("staging_events"), store.read("staging_songs"))
    for table in STAR_TABLES:
        got, want = store.read(table).drop("songplay_id"), built[table]
        if table in ("dim_artist", "dim_user"):  # which of several equal candidates gives the values is open
            got, want = got.select(got.columns[0]), want.select(want.columns[0])
        assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty(), table
    ids = store.read("fact_songplay").select("songplay_id")
    assert ids.distinct().count() == ids.count()


def test_erased_accounts_leave_no_row_and_no_file(spark, store):
    ids = {r.songplay_id: r for r in store.read("fact_songplay").collect()}
    old = store.current_locations("staging_events")
    counts = {r.table_name: r for r in lasting.erase_accounts(store, spark.createDataFrame([(1,), (None,)], "userId long")).collect()}
    assert store.read("staging_events").where("userId = 1").isEmpty() and not any(os.path.exists(p.removeprefix("file:")) for p in old)
    assert_built_at_once(spark, store)
    assert all(ids[r.songplay_id] == r for r in store.read("fact_songplay").collect())
    assert counts["dim_user"].rows_before == counts["dim_user"].rows_after + 1
    again = lasting.erase_accounts(store, spark.createDataFrame([(1,), (-5,)], "userId long")).collect()
    assert {r.table_name for r in again} == set(ALL_TABLES) and all(r.rows_before == r.rows_after for r in again)


def test_erasure_shuffles_no_events_for_a_few_accounts(spark, store, monkeypatch):
    plans, stage = {}, store.stage
    monkeypatch.setattr(store, "stage", lambda t, df, *rest: plans.update({t: df._jdf.queryExecution().executedPlan().toString()}) or stage(t, df, *rest))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "4k")  # far less than the events, far more than the accounts
    try:
        lasting.erase_accounts(store)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in plans["staging_events"] and "SortMergeJoin" not in plans["staging_events"]


def test_erasure_reaches_quarantined_lines(spark, store):
    # Made-up rejected lines of two accounts.
    lines = spark.createDataFrame([("f", 1, '{"userId": "1", "ts": "x"}', "bad_value"), ("f", 2, '{"userId":12, "ts"', "malformed")], lasting.QUARANTINE)
    store.schemas |= lasting.HELPERS
    store.write("quarantine", lines)
    lasting.erase_accounts(store, spark.createDataFrame([(1,)], "userId long"))
    assert [r.line_no for r in store.read("quarantine").collect()] == [2]


def test_audits_read_only_new_folders(spark, store):
    def check():
        fact = store.read("fact_songplay")
        parents = {key: store.read(t).select(key) for t, key in audits.DIMENSION_KEYS.items()}
        want = [quality.orphan_references(fact, parents)]
        want.append(reduce(DataFrame.union, [quality.duplicate_keys(store.read(t), t, k, quality.time_text if k == "start_time" else quality.key_text)
                                             for t, k in audits.DIMENSION_KEYS.items()]))
        got = [audits.orphan_references(store), audits.duplicate_keys(store)]
        assert [sorted(g.collect()) for g in got] == [sorted(w.collect()) for w in want]
        return [g.count() for g in got]

    check()
    done = store.current_locations("key_counts")
    store.write("dim_user", store.read("dim_user").limit(3))
    lone = store.read("fact_songplay").limit(2).selectExpr("songplay_id + 1000000000000 AS songplay_id", "start_time", "-7L AS user_id", "level",
                                                           "'none' AS song_id", "artist_id", "session_id", "location", "user_agent")
    store.write("fact_songplay", lone)
    orphans, doubles = check()
    assert orphans == 2 and doubles >= 3 and store.current_locations("key_counts")[: len(done)] == done
    assert len(store.current_locations("key_counts")) == len(done) + 2
