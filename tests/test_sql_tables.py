"""Lasting tables under their names in Spark SQL, and the load jobs run again on the same tables.

All rows and files are made up for the test.
"""

from __future__ import annotations

import json
import uuid

import pytest
from pyspark.sql import functions as F

from encore.operators import star
from encore.plans import lasting, pipeline
from encore.plans.inputs import listen_events, song_catalog
from encore.schemas import ALL_TABLES, STAGING_EVENTS, STAGING_SONGS, STAR_TABLES, TABLE_SCHEMAS
from encore.sources.store import TableStore
from test_golden import EVENTS, SONGS
from table_checks import data_root

PATHS = [f"$.{name}" for name in STAGING_EVENTS.names]
COUNTS = {"staging_events": 8, "staging_songs": 5, "dim_user": 3, "dim_song": 5, "dim_artist": 2, "dim_time": 5, "fact_songplay": 6}


@pytest.fixture
def database(spark):
    name = f"music_{uuid.uuid4().hex}"
    yield name
    spark.sql(f"DROP DATABASE IF EXISTS {name} CASCADE")


@pytest.fixture
def landing(tmp_path):
    """Log lines and song records in nested folders; returns the two prefixes."""
    for i, row in enumerate(EVENTS):
        path = tmp_path / f"log/2018/{i % 3}/{i % 2}-events.json"
        path.parent.mkdir(parents=True, exist_ok=True)
        with path.open("a") as file:
            file.write(json.dumps(dict(zip(STAGING_EVENTS.names, row))) + "\n\n")
    for i, row in enumerate(SONGS):
        path = tmp_path / f"songs/A/{i % 2}/{i}.json"
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(json.dumps(dict(zip(STAGING_SONGS.names, row))))
    return str(tmp_path / "log"), str(tmp_path / "songs")


def _sql_counts(spark, database):
    return {t: spark.sql(f"SELECT count(*) FROM {database}.{t}").first()[0] for t in ALL_TABLES}


def test_refresh_from_files_runs_twice_on_the_same_tables(spark, database, landing, tmp_path):
    store = pipeline.new_store(spark, "t-sql", str(tmp_path / "tables"), database)
    store.create(ALL_TABLES)
    assert _sql_counts(spark, database) == dict.fromkeys(ALL_TABLES, 0)
    assert all(spark.table(f"{database}.{t}").schema == TABLE_SCHEMAS[t] for t in ALL_TABLES)
    for _ in range(2):
        counts = lasting.rebuild_from_files(store, landing[0], PATHS, landing[1])
        assert {r.table_name: r.row_count for r in counts.collect()} == _sql_counts(spark, database) == COUNTS
    store.create(ALL_TABLES)
    assert _sql_counts(spark, database) == COUNTS
    spark.sql(f"DROP DATABASE {database} CASCADE")  # as after a session without a metastore
    again = pipeline.new_store(spark, "t-sql", str(tmp_path / "tables"), database)
    assert _sql_counts(spark, database) == COUNTS
    assert spark.table(f"{database}.fact_songplay").exceptAll(again.read("fact_songplay")).isEmpty()
    with pytest.raises(ValueError, match="does not belong"):
        pipeline.new_store(spark, "t-sql", str(tmp_path / "others"), database).create(["dim_user"])


def test_joins_of_bucketed_tables_do_not_shuffle(spark, database, tmp_path):
    buckets = {"dim_user": ("user_id", 4), "fact_songplay": ("user_id", 4)}
    store = pipeline.new_store(spark, "t-buckets", str(tmp_path / "tables"), database, buckets)
    staged = spark.createDataFrame(EVENTS, STAGING_EVENTS), spark.createDataFrame(SONGS, STAGING_SONGS)
    pipeline.refresh_star(store, *staged)
    store.write("fact_songplay", store.read("fact_songplay").withColumn("songplay_id", F.col("songplay_id") + 10**12))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        both = spark.sql(f"SELECT first_name, count(*) AS plays FROM {database}.fact_songplay JOIN {database}.dim_user USING (user_id) GROUP BY user_id, first_name")
        assert sum(r.plays for r in both.collect()) == 12
        plan = both._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Exchange" not in plan
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    with pytest.raises(ValueError, match="need a database"):
        TableStore(spark, str(tmp_path), {}, buckets=buckets)


def test_appends_go_by_column_name(spark, tmp_path):
    store = pipeline.new_store(spark, "t-names", str(tmp_path / "tables"))
    songs = star.build_dim_song(spark.createDataFrame(SONGS, STAGING_SONGS))
    store.write("dim_song", songs.select(*reversed(songs.columns)))
    store.write("dim_song", songs.drop("year"))
    assert store.read("dim_song").where("year is null").drop("year").exceptAll(songs.drop("year")).isEmpty()
    entries = len(store.entries())
    for wrong, fault in [(songs.drop("title"), "title is missing"), (songs.withColumn("note", F.lit(1)), "note is not declared"),
                         (songs.withColumn("year", F.col("year").cast("string")), "year is string, not int")]:
        with pytest.raises(ValueError, match=fault):
            store.write("dim_song", wrong)
    assert len(store.entries()) == entries and store.row_count("dim_song") == 10


def test_stopped_refresh_goes_on_without_a_run_id(spark, monkeypatch, tmp_path):
    root, tables = data_root("sf0.001"), str(tmp_path / "tables")

    def broken(*_, **__):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(TableStore, "_save", lambda self, table, *a, save=TableStore._save: broken() if table == "dim_artist" else save(self, table, *a))
        with pytest.raises(RuntimeError, match="stopped"):
            pipeline.restart_refresh(spark, root, tables=tables)
    counts = pipeline.restart_refresh(spark, root, tables=tables).collect()
    assert sorted(counts) == sorted(pipeline.refresh_from_staged(spark, root).collect())

    def writes():
        entries = pipeline.new_store(spark, "t", tables).entries()
        return [sum(e.table_name == t and e.action == "replace" for e in entries) for t in STAR_TABLES]

    assert writes() == [1] * 5
    pipeline.restart_refresh(spark, root, tables=tables)  # the run has ended, so this is a new one
    assert writes() == [2] * 5


def test_full_refresh_and_load_keep_their_tables(spark, tmp_path):
    root, tables = data_root("sf0.001"), str(tmp_path / "tables")
    first = sorted(pipeline.full_refresh(spark, root, tables=tables).collect())
    assert sorted(pipeline.full_refresh(spark, root, tables=tables).collect()) == first
    added = {r.table_name: r.row_count for r in pipeline.load_and_build(spark, root, tables=tables).collect()}
    assert added["staging_events"] == 2 * dict(map(tuple, first))["staging_events"]


def test_daily_files_go_on_from_lasting_tables(spark, tmp_path):
    root, few = str(tmp_path), "log_file rlike '2026-10-0[1-3]-events'"
    listen_events(spark, data_root("sf0.001")).where(few).write.parquet(f"{root}/listen_events.parquet")
    song_catalog(spark, data_root("sf0.001")).write.parquet(f"{root}/song_catalog.parquet")
    first = sorted(pipeline.append_daily_files(spark, root, tables=f"{root}/tables").collect())
    assert first == sorted(pipeline.refresh_from_staged(spark, root).collect())
    entries = len(pipeline.new_store(spark, "t", f"{root}/tables").entries())
    assert sorted(pipeline.append_daily_files(spark, root, tables=f"{root}/tables").collect()) == first
    assert len(pipeline.new_store(spark, "t", f"{root}/tables").entries()) == entries
