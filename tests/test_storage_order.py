"""Order and spread of written fact rows, and JSON values that are refused."""

import statistics

import pytest
from pyspark.sql import functions as F

from encore.operators.star import fact_rows, in_fact_order, stored_fact_rows


def test_heavy_account_spreads_and_files_are_ordered(spark):
    rows = spark.range(40_000).select(
        F.when(F.col("id") % 4 == 0, 1).otherwise(F.col("id") % 997).alias("user_id"), F.col("id").alias("start_time"),
        (F.col("id") % 50).alias("session_id"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        parts = in_fact_order(rows).withColumn("p", F.spark_partition_id()).toPandas().groupby("p")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    sizes = [len(g) for _, g in parts]
    assert len(sizes) > 4 and max(sizes) < 2 * statistics.median(sizes)
    assert all(g["user_id"].is_monotonic_increasing for _, g in parts)


def test_stored_fact_rows_are_all_fact_rows_and_travel_short(spark, monkeypatch):
    monkeypatch.setattr("encore.operators.keys.FREQUENT_ROWS", 10)
    # Made-up agents and places: frequent ones, rare ones, and texts that look like the numbers and marks of frequent ones.
    texts = ["agent " * 20] * 30 + ["1", "=1", "=", "", "2"]
    plays = [("NextSong", i % 7, i % 5, "free", i % 3, None if i % 4 == 0 else t, t, f"title {i % 6}" if i % 9 else None)
             for i, t in enumerate(texts)]
    events = spark.createDataFrame(plays * 2 + [("Home", 1, 1, "free", 1, None, None, None)],
                                   "page string, ts long, userId long, level string, sessionId long, location string, userAgent string, song string")
    songs = spark.createDataFrame([("title 1", "S1", "A1")] * 3 + [("title 1", "S2", "A1"), ("title 2", None, "A2"), (None, "S3", "A3")],
                                  "title string, song_id string, artist_id string")
    stored, plain = stored_fact_rows(events, songs), fact_rows(events, songs)
    assert stored.columns == plain.columns
    assert sorted(map(str, stored.collect())) == sorted(map(str, plain.collect()))
    # Repeats of a record are made after rows have been dealt out in storage order.
    plan = stored._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate explode") < plan.index("Sort [") < plan.index("RepartitionByExpression")
