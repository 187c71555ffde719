"""Pairs of titles and of artists are counted where they arise. All plays are made up."""

import itertools
import random
import re
from collections import defaultdict

from encore.operators import graph, similarity
from encore.schemas import STAGING_EVENTS


def _plays(spark):
    rng = random.Random(3)
    rows = [{"page": "NextSong", "userId": u, "sessionId": s, "song": f"s{rng.randrange(12)}", "artist": f"a{rng.randrange(30)}"}
            for u in range(20) for s in range(3) for _ in range(rng.randrange(1, 7))]
    return rows, spark.createDataFrame([tuple(r.get(n) for n in STAGING_EVENTS.names) for r in rows], STAGING_EVENTS)


def _dealt_by(df, *columns):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return len(re.findall("hashpartitioning\\(" + ", ".join(rf"{c}#\d+L?" for c in columns), plan))


def test_titles_of_sessions(spark):
    rows, events = _plays(spark)
    songs, met = defaultdict(set), defaultdict(list)
    for r in rows:
        songs[r["userId"], r["sessionId"]].add(r["song"])
    for (user, _), own in songs.items():
        for pair in itertools.combinations(sorted(own), 2):
            met[pair].append(user)
    got = graph.coplayed_song_pairs(events, 3)
    assert not _dealt_by(got, "song_a", "song_b")
    assert {tuple(r) for r in got.collect()} == {(*p, len(u), len(set(u))) for p, u in met.items() if len(u) >= 3}


def test_artists_of_accounts(spark):
    rows, events = _plays(spark)
    heard = defaultdict(set)
    for r in rows:
        heard[r["artist"]].add(r["userId"])
    want = set()
    for a in heard:
        near = sorted((-len(heard[a] & heard[b]) / len(heard[a] | heard[b]), b) for b in heard if b != a and heard[a] & heard[b])
        want |= {(a, i, b, len(heard[a] & heard[b])) for i, (_, b) in enumerate(near[:4], 1)}
    got = similarity.artist_similarity(events, 4)
    assert _dealt_by(got, "a", "b") <= 1  # the few candidates, not the pairs
    assert {tuple(r)[:4] for r in got.collect()} == want
