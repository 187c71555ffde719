"""Physical plans: filters reach the scan, one-row-per-key uses aggregates, small sides broadcast."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

from table_checks import data_root
from encore.operators import activity, sequences, star
from encore.plans.inputs import listen_events, song_catalog, staged_events


def _plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_play_filter_and_columns_reach_the_scan(spark):
    root = data_root("sf0.001")
    plan = _plan(activity.plays_by_hour(listen_events(spark, root)))
    assert "EqualTo(page,NextSong)" in plan
    assert "ReadSchema: struct<page:string,ts:bigint,userId:bigint>" in plan


def test_latest_user_state_is_an_aggregate_not_a_window(spark):
    plan = _plan(star.build_dim_user(staged_events(spark, data_root("sf0.001"))))
    assert "Window" not in plan
    assert plan.count("Aggregate") >= 2  # partial and final


def test_title_join_broadcasts_the_checked_catalogue(spark):
    root = data_root("sf0.001")
    plan = _plan(star.fact_rows(staged_events(spark, root), song_catalog(spark, root)))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_gap_sessions_combine_rows_before_ordering_an_account(spark):
    plan = _plan(sequences.sessionize_by_gap(listen_events(spark, data_root("sf0.001"))))
    # Rows first meet by two keys, account and slot of time, already combined; only slots are windowed per account.
    first = plan[plan.index("(1) Scan") :]
    shuffles = [line for line in first.splitlines() if "hashpartitioning(" in line]
    assert shuffles[0].count("#") == 2 and "partial_min(ts#" in first[: first.index(shuffles[0])]
    assert first.index("Window") > first.index(shuffles[0])
    assert len(shuffles) == 2
