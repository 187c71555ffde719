"""Changelog sinks with snapshots, and sessions joined in steps, against doing all at once. All rows are made up."""

import random

import pandas as pd
from pyspark.sql import functions as F

from encore.streaming import sinks


def test_snapshots_change_no_result(spark, tmp_path):
    rng, path, want = random.Random(8), str(tmp_path / "log"), {}
    write = sinks.changelog_writer(path, ["k"], every=3)
    for batch in range(8):
        rows = {rng.randrange(6): rng.randrange(100) for _ in range(4)}
        want |= rows
        for _ in range(1 + (batch in (2, 4))):  # some batches are replayed
            write(spark.createDataFrame(list(rows.items()), "k long, v long"), batch)
        assert {r.k: r.v for r in sinks.latest_per_key(spark, path, ["k"]).collect()} == want
    assert sinks.last_snapshot(spark, path) == 5


def test_totals_add_up_over_batches(spark, tmp_path):
    rng, path, want = random.Random(5), str(tmp_path / "log"), {}
    how = {"n": "sum", "last": "max"}
    write = sinks.totals_writer(path, ["k"], {"n": F.count("*"), "last": F.max("v")}, how, every=3)
    for batch in range(8):
        rows = [(rng.choice([None, 1, 2, 3]), rng.randrange(100)) for _ in range(6)]
        for k, v in rows:
            n, last = want.get(k, (0, v))
            want[k] = (n + 1, max(last, v))
        for _ in range(1 + (batch in (2, 4))):  # some batches are replayed
            write(spark.createDataFrame(rows, "k long, v long"), batch)
        assert {r.k: (r.n, r.last) for r in sinks.totals(spark, path, ["k"], how).collect()} == want
