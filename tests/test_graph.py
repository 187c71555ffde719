"""Listening graphs and sequences checked against brute-force Python on the odd tables."""

from __future__ import annotations

import os

import numpy as np
import pytest

from table_checks import data_root
from encore.operators import graph, sequences
from encore.plans.inputs import listen_events


@pytest.fixture(scope="module")
def odd(spark):
    if not os.path.isdir(data_root("odd")):
        pytest.skip("no odd tables beside the scale folders")
    return listen_events(spark, data_root("odd")).cache()


def _pagerank(nodes, edges, d=0.85, iters=2000):
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for s, t, c in edges:
        w[idx[s], idx[t]] += c
    out = w.sum(axis=1)
    x = np.full(n, 1.0 / n)
    for _ in range(iters):
        dangling = x[out == 0].sum()
        flow = (x[out > 0, None] * (w[out > 0] / out[out > 0, None])).sum(axis=0)
        x = (1 - d) / n + d * (flow + dangling / n)
    return dict(zip(nodes, x))


def test_pagerank_fails_when_it_does_not_settle(spark):
    nodes = spark.createDataFrame([("a",), ("b",), ("c",)], "node string")
    edges = spark.createDataFrame([("a", "b", 1), ("b", "a", 1), ("c", "a", 1)], "src string, dst string, weight bigint")
    with pytest.raises(RuntimeError):
        graph.pagerank(nodes, edges, max_iter=2)


def test_long_chain_of_titles_is_one_cluster(spark):
    # Made-up sessions: each plays two neighbouring titles of a chain.
    rows = [("NextSong", 1, s, f"t{s + k:03d}") for s in range(120) for k in (0, 1)]
    events = spark.createDataFrame(rows, "page string, userId long, sessionId long, song string")
    got = graph.coplay_components(events).collect()
    assert {(r.component_id, r.component_size) for r in got} == {("t000", 121)} and len(got) == 121


def test_clusters_link_numbers_not_titles(spark, monkeypatch):
    # Made-up plays: one title is alone in its session, one session has no number, and one play has no title.
    rows = [("NextSong", 1, 1, "c"), ("NextSong", 1, 1, "b"), ("NextSong", 2, None, "c"), ("NextSong", 2, None, "d"),
            ("NextSong", 2, 3, "a"), ("NextSong", 2, 3, None), ("Home", 2, 3, "b")]
    events = spark.createDataFrame(rows, "page string, userId long, sessionId long, song string")
    linked, find = [], graph.connected_components
    monkeypatch.setattr(graph, "connected_components", lambda edges, *ends: linked.append(edges) or find(edges, *ends))
    got = sorted(tuple(r) for r in graph.coplay_components(events).collect())
    assert got == [("a", "a", 1), ("b", "b", 3), ("c", "b", 3), ("d", "b", 3)]
    assert [t for _, t in linked[0].dtypes] == ["bigint", "bigint"]


def test_pagerank_on_made_up_graph(spark):
    nodes = spark.createDataFrame([(c,) for c in "abcd"], "node string")
    edges = spark.createDataFrame([("a", "b", 2), ("b", "c", 1), ("c", "a", 1), ("a", "c", 1)],
                                  "src string, dst string, weight bigint")
    got = {r.node: r.score for r in graph.pagerank(nodes, edges).collect()}
    want = _pagerank(list("abcd"), [("a", "b", 2), ("b", "c", 1), ("c", "a", 1), ("a", "c", 1)])
    assert sum(got.values()) == pytest.approx(1.0)
    for k in want:
        assert got[k] == pytest.approx(want[k], rel=1e-7)


def test_page_flow_rank_matches_brute_force(odd):
    pdf = odd.select("sessionId", "userId", "ts", "itemInSession", "page").toPandas()
    pdf["u"] = pdf["userId"].fillna(-1)
    pdf = pdf.sort_values(["sessionId", "u", "ts", "itemInSession"], kind="stable")
    edges = {}
    for _, g in pdf.groupby(["sessionId", "u"], dropna=False):
        pages = list(g["page"])
        for a, b in zip(pages, pages[1:]):
            edges[(a, b)] = edges.get((a, b), 0) + 1
    want = _pagerank(sorted(pdf["page"].unique()), [(a, b, c) for (a, b), c in edges.items()])
    got = {r.page: (r.score, r.visits) for r in graph.page_flow_rank(odd).collect()}
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k][0] == pytest.approx(v, rel=1e-6)
    assert sum(v[1] for v in got.values()) == len(pdf)


def test_coplay_components_match_union_find(odd):
    pdf = graph.session_songs(odd).toPandas()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for _, g in pdf.groupby(["userId", "sessionId"]):
        songs = list(g["song"])
        for s in songs[1:]:
            a, b = find(songs[0]), find(s)
            if a != b:
                parent[max(a, b)] = min(a, b)
    for s in pdf["song"]:
        find(s)
    comps = {}
    for s in parent:
        comps.setdefault(find(s), []).append(s)
    want = {s: (min(m, key=lambda t: t.encode()), len(m)) for m in comps.values() for s in m}
    got = {r.song: (r.component_id, r.component_size) for r in graph.coplay_components(odd).collect()}
    assert got == want


def test_exact_rank_values_match_sorting(spark):
    values = [5, 1, 9, 9, 3, 7, 1_000_000, 0, 42, 42, 42]
    df = spark.createDataFrame([(v,) for v in values], "v long")
    ranks = [1, 3, 6, len(values)]
    assert sequences.exact_rank_values(df, "v", ranks, buckets=4) == [sorted(values)[r - 1] for r in ranks]


def test_gap_sessions_spread_hot_account_but_equal_plain_window(odd):
    got = sorted(map(tuple, sequences.sessionize_by_gap(odd).collect()))
    pdf = odd.where("userId IS NOT NULL").select("userId", "ts", "page").toPandas().sort_values(["userId", "ts"])
    want = []
    for uid, g in pdf.groupby("userId"):
        seq, start, last, ev, pl = 0, None, None, 0, 0
        for ts, page in zip(g["ts"], g["page"]):
            if last is None or ts - last > 1_800_000:
                if last is not None:
                    want.append((uid, seq, start, last, ev, pl))
                seq, start, ev, pl = seq + 1, ts, 0, 0
            last, ev, pl = ts, ev + 1, pl + (page == "NextSong")
        want.append((uid, seq, start, last, ev, pl))
    assert got == sorted(want)
