"""Jobs whose answer is not unique, checked by the laws their results must obey."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

from table_checks import data_root
from encore.operators import star
from encore.operators.activity import duplicate_event_report
from encore.plans import pipeline
from encore.plans import star as star_plans
from encore.plans.inputs import song_catalog, staged_events
from encore.schemas import LISTEN_EVENTS, STAGING_EVENTS, STAGING_SONGS


@pytest.fixture(scope="module")
def odd(spark):
    if not os.path.isdir(data_root("odd")):
        pytest.skip("no odd tables beside the scale folders")
    return data_root("odd")


def test_enriched_songplays_one_row_per_fact_row(spark, odd):
    events, songs = staged_events(spark, odd), song_catalog(spark, odd)
    fact = star.fact_rows(events, songs)
    enriched = star_plans.enriched_songplays(spark, odd)
    assert enriched.count() == fact.count()
    base = enriched.select(*fact.columns)
    assert base.exceptAll(fact).count() == 0 and fact.exceptAll(base).count() == 0
    users = star.build_dim_user(events).select("user_id", F.col("first_name").alias("dim_first_name"))
    joined = enriched.where("user_id IS NOT NULL").join(users, "user_id")
    assert joined.where(~F.col("first_name").eqNullSafe(F.col("dim_first_name"))).count() == 0


def test_enriched_songplays_joins_plays_by_account_and_title_only(spark):
    """All rows are made up."""
    row = lambda names, **values: tuple(values.get(n) for n in names)
    events = spark.createDataFrame([
        row(STAGING_EVENTS.names, page="NextSong", userId=1, ts=5000, song=song, firstName="Ann", gender="F", level="free") for song in ("x", "y", None)],
        STAGING_EVENTS)
    songs = spark.createDataFrame([
        row(STAGING_SONGS.names, song_id="S", title=title, artist_id="A", artist_name="Band", year=1999) for title in ("x", "w")], STAGING_SONGS)
    out = star.enriched_songplays(events, songs)
    wide = [line for line in out._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join LeftOuter" in line]
    assert sum("userId" in line or "song#" in line for line in wide) == 2 and len(wide) == 4
    got = out.select("song_id", "first_name", "gender", "title", "year", "artist_name").collect()
    assert sorted(map(tuple, got), key=str) == [("S", "Ann", "F", "w", 1999, "Band"), *[(None, "Ann", "F", None, None, None)] * 2]


@pytest.mark.parametrize("job", [star.dedupe_events, duplicate_event_report])
def test_copies_are_dealt_out_before_they_are_grouped(spark, job):
    """All rows are made up."""
    rows = [(1, 0.0, "b"), (1, -0.0, "a"), (1, 2.5, "a"), (None, None, "a")]
    events = spark.createDataFrame([tuple({"ts": ts, "length": length, "log_file": f}.get(n) for n in LISTEN_EVENTS.names) for ts, length, f in rows],
                                   LISTEN_EVENTS)
    out = job(events)
    steps = re.findall("Exchange|Aggregate", out._jdf.queryExecution().executedPlan().toString())
    assert steps.count("Exchange") == 1 and steps[-1] == "Exchange"
    assert out.count() == (3 if job is star.dedupe_events else 1)


def test_dedupe_song_catalog_keeps_whole_records(spark, odd):
    songs = song_catalog(spark, odd)
    out = star_plans.dedupe_song_catalog(spark, odd)
    assert out.count() == songs.select("song_id").where("song_id IS NOT NULL").distinct().count()
    assert out.exceptAll(songs.select(*out.columns)).count() == 0


def test_merge_song_files_inserts_only_new_ids(spark, odd):
    merged = pipeline.merge_song_files(spark, odd)
    catalog_ids = song_catalog(spark, odd).select("song_id").distinct()
    files = merged.where("source = 'files'")
    assert files.join(catalog_ids, "song_id", "left_semi").count() == 0
    assert merged.where("source = 'catalog'").count() == song_catalog(spark, odd).where("song_id IS NOT NULL").count()


def _auc(rows):
    pos = [s for label, s in rows if label == 1]
    neg = [s for label, s in rows if label == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg)), len(pos), len(neg)
