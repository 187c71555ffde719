"""Star-schema pipelines: full refresh, load-and-build, resumable refresh and daily increments.

Tables live in a TableStore (see encore.sources.store) under a fresh folder of the shared
checkpoint location; each job returns (table_name, row_count) or the table it maintains.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor, wait

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from encore.functions.timeparts import file_date
from encore.operators import incremental, star
from encore.operators.keys import with_row_ids
from encore.plans.inputs import listen_events, read_table, song_catalog, work_dir
from encore.schemas import ALL_TABLES, SORT_KEYS, STAR_TABLES, TABLE_SCHEMAS
from encore.sources import raw_json
from encore.sources.store import TableStore, max_value

DIM_USER_WITH_TS = StructType(TABLE_SCHEMAS["dim_user"].fields + [StructField("last_ts", LongType(), True)])

#: Delivery days of a backlog that are written together; a stopped run repeats no more than these.
DAYS_AT_ONCE = 32


def new_store(spark: SparkSession, purpose: str, tables: str | None = None, database: str | None = None,
              buckets: dict[str, tuple[str, int]] | None = None) -> TableStore:
    """The lasting tables in folder `tables`, or new ones in a folder of their own; see TableStore for the rest."""
    return TableStore(spark, tables or work_dir(spark, purpose), dict(TABLE_SCHEMAS), database, buckets)


def numbered_fact(fact_rows: DataFrame, id_base: int, bucket: Column | None = None) -> DataFrame:
    """Fact rows in storage order with ids from id_base; rows of one `bucket` stay together.

    Ids are taken after the sort, in the writing stage, so a retried task renumbers the same
    rows identically.
    """
    return with_row_ids(star.in_fact_order(fact_rows, bucket), "songplay_id", id_base).select(*TABLE_SCHEMAS["fact_songplay"].names)


def star_tables(events: DataFrame, songs: DataFrame) -> dict[str, DataFrame]:
    """The four dimensions and the id-less fact rows over staged events and songs."""
    return {
        "dim_user": star.build_dim_user(events),
        "dim_song": star.build_dim_song(songs),
        "dim_artist": star.build_dim_artist(songs),
        "dim_time": star.build_dim_time(events),
        "fact_songplay": star.fact_rows(events, songs, checked=True),
    }


def stage_in_parallel(store: TableStore, writes: list[tuple]) -> list:
    """Write several tables at once (one Spark job per table, submitted from threads).

    `writes` holds (table, df, mode, sort_keys, run_id, range_partition). Returns one future
    per write, in the given order; each yields the manifest row that publishes the write.
    """
    pool = ThreadPoolExecutor(max_workers=max(1, len(writes)))
    futures = [pool.submit(store.stage, *w) for w in writes]
    pool.shutdown(wait=False)
    return futures


def publish_in_order(store: TableStore, futures: list, atomic: bool, extra: list | None = None) -> None:
    """Publish finished writes in their order; stop at the first failure.

    Tables before the failing one are published (or, when `atomic`, none is), tables after
    it stay unpublished, exactly as if the writes had run one after another.
    """
    done = []
    try:
        for f in futures:
            entry = f.result()
            if atomic:
                done.append(entry)
            else:
                store.commit([entry])
    finally:
        for f in futures:
            f.cancel()
        wait(futures)  # no write is still running when a failure is raised
    if atomic or extra:
        store.commit(done + (extra or []))


def write_star(store: TableStore, events: DataFrame, songs: DataFrame, mode: str,
               run_id: str | None = None, steps: list[str] | None = None, atomic: bool = False) -> None:
    """Write the five star tables (user, song, artist, time, fact), published in that order.

    mode 'replace' rebuilds each table; 'append' adds rows and continues fact ids after the
    current greatest. The five writes run concurrently; each table is published in order as
    its write finishes, unless `atomic`, where all five become visible together at the end
    (a failure then leaves every table as it was). With a run_id, tables that run already
    completed are skipped, so a stopped run resumes where it stopped. `steps` limits the run
    to some tables.
    """
    built = star_tables(events, songs)
    writes = []
    for name in STAR_TABLES:
        if steps is not None and name not in steps:
            continue
        if run_id is not None and store.completed_in_run(name, run_id):
            continue
        df = built[name]
        if name == "fact_songplay":
            base = 0 if mode == "replace" else max_value(store.read(name), "songplay_id") + 1
            fact = with_row_ids(star.stored_fact_rows(events, songs, store.bucket(name)), "songplay_id", base)
            writes.append((name, fact, mode, None, run_id, True))
        else:
            writes.append((name, df, mode, SORT_KEYS[name], run_id, True))
    publish_in_order(store, stage_in_parallel(store, writes), atomic)


def build_from_raw(store: TableStore, lines: DataFrame, paths: list[str], song_files: DataFrame, fresh: bool) -> DataFrame:
    """Load raw log lines and song files into the staging tables and build the star from them.

    With `fresh`, all seven tables are emptied first, so a repeated run gives the same tables. Otherwise rows are added to
    what they hold, in staging and star alike. Any bad line or record fails the run; tables written before that keep their
    rows. Returns (table_name, row_count).
    """
    raw_json.check_paths(paths)
    if fresh:
        store.reset(ALL_TABLES)
    else:
        store.create(ALL_TABLES)
    load_staging(store, lines, paths, song_files)
    write_star(store, store.read("staging_events"), store.read("staging_songs"), "replace" if fresh else "append")
    return store.counts(ALL_TABLES)


def load_staging(store: TableStore, lines: DataFrame, paths: list[str], song_files: DataFrame) -> None:
    """Strictly load raw event lines and song files, appending to the staging tables."""
    store.write("staging_events", raw_json.load_event_lines(lines, paths), "append")
    store.write("staging_songs", raw_json.load_song_objects(song_files), "append")


def _raw_inputs(spark: SparkSession, root: str, event_prefix: str, song_prefix: str):
    lines = raw_json.with_prefix(read_table(spark, root, "clean_event_json"), "log_file", event_prefix)
    paths = raw_json.ordered_paths(read_table(spark, root, "jsonpaths"))
    songs = raw_json.with_prefix(read_table(spark, root, "clean_song_json"), "path", song_prefix)
    return lines, paths, songs


def full_refresh(spark: SparkSession, root: str, event_prefix: str = "", song_prefix: str = "", tables: str | None = None) -> DataFrame:
    """Reset all seven tables, load both staging tables from raw JSON, build the star.

    `tables` names the folder of lasting tables, whose content is replaced.
    """
    return build_from_raw(new_store(spark, "full_refresh", tables), *_raw_inputs(spark, root, event_prefix, song_prefix), fresh=True)


def load_and_build(spark: SparkSession, root: str, event_prefix: str = "", song_prefix: str = "", tables: str | None = None) -> DataFrame:
    """Append loaded staging rows, then the five star tables built from all staged rows.

    Starts from empty tables, unless `tables` names the folder of lasting ones.
    """
    return build_from_raw(new_store(spark, "load_and_build", tables), *_raw_inputs(spark, root, event_prefix, song_prefix), fresh=False)


def reset_star_schema(store: TableStore) -> DataFrame:
    """Leave all seven tables present and empty, with their declared columns, whatever was there.

    Returns table_name, rows_before, rows_after and column_names, one row per table.
    """
    before = {t: store.row_count(t) for t in ALL_TABLES}
    store.reset(ALL_TABLES)
    rows = [(t, before[t], store.row_count(t), ",".join(store.read(t).columns)) for t in ALL_TABLES]
    return store.spark.createDataFrame(
        rows, "table_name string, rows_before long, rows_after long, column_names string")


def refresh_star(store: TableStore, events: DataFrame, songs: DataFrame,
                 run_id: str | None = None, steps: list[str] | None = None) -> DataFrame:
    """Replace the five star tables from staged inputs; resumable under one run_id.

    Without a run_id the five tables are replaced together in one commit.
    """
    write_star(store, events, songs, "replace", run_id=run_id, steps=steps, atomic=run_id is None)
    return store.counts(STAR_TABLES)


def refresh_from_staged(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the five star tables from the staged events and songs; safe to repeat."""
    store = new_store(spark, "refresh")
    events, songs = listen_events(spark, root).drop("log_file"), song_catalog(spark, root)
    return refresh_star(store, events, songs)


def unfinished_run(store: TableStore) -> str:
    """The id of the last refresh that began and did not end, or that of a new one, which begins now."""
    begun, ended = store.marks("refresh_begun"), set(store.marks("refresh_ended"))
    if begun and begun[-1] not in ended:
        return begun[-1]
    run_id = uuid.uuid4().hex
    store.mark("refresh_begun", run_id)
    return run_id


def restart_refresh(spark: SparkSession, root: str, run_id: str | None = None, tables: str | None = None) -> DataFrame:
    """Run the refresh of the lasting tables in folder `tables`, or resume the one that stopped there.

    Started again after a stop, with the same inputs, it writes only the tables still missing, so every table ends with
    exactly one complete version. A `run_id` names a run to resume or begin; without one, the last run that did not end goes on.
    """
    store = new_store(spark, "restart_refresh", tables)
    events, songs = listen_events(spark, root).drop("log_file"), song_catalog(spark, root)
    run_id = run_id or unfinished_run(store)
    counts = refresh_star(store, events, songs, run_id=run_id)
    store.mark("refresh_ended", run_id)
    return counts


def append_from_staged(store: TableStore, events: DataFrame, songs: DataFrame) -> None:
    """One load-and-build pass over staged inputs: append staging rows, then star rows."""
    store.write("staging_events", events, "append")
    store.write("staging_songs", songs, "append")
    write_star(store, store.read("staging_events"), store.read("staging_songs"), "append")


def load_and_build_append(spark: SparkSession, root: str, runs: int = 2) -> DataFrame:
    """Run the appending load-and-build `runs` times without reset and report the row counts."""
    store = new_store(spark, "append_runs")
    store.reset(ALL_TABLES)
    events, songs = listen_events(spark, root).drop("log_file"), song_catalog(spark, root)
    for _ in range(runs):
        append_from_staged(store, events, songs)
    return store.counts(ALL_TABLES)


def merge_dim_user(spark: SparkSession, root: str, cutoff: str | None = None) -> DataFrame:
    """Upsert the user dimension built from files before `cutoff` with the later files.

    The default cutoff is the last delivery date, so the last day's files form the batch.
    """
    log = listen_events(spark, root).withColumn("_file_date", file_date())
    cut = F.lit(cutoff).cast("date") if cutoff else log.agg(F.max("_file_date")).scalar()
    store = TableStore(spark, work_dir(spark, "merge_dim_user"), {"dim_user": DIM_USER_WITH_TS})
    stored = star.build_dim_user(log.where(F.col("_file_date") < cut), with_last_ts=True)
    store.write("dim_user", stored, "replace", ["user_id"])
    batch = log.where(~(F.col("_file_date") < cut) | F.col("_file_date").isNull())
    merged = incremental.merge_users(store.read("dim_user"), batch)
    store.write("dim_user", merged, "replace", ["user_id"])
    return store.read("dim_user")


def merge_song_files(spark: SparkSession, root: str, prefix: str = "") -> DataFrame:
    """Insert songs and artists of newly landed valid song files that the dimensions lack."""
    songs = song_catalog(spark, root)
    files = raw_json.with_prefix(read_table(spark, root, "song_json"), "path", prefix)
    store = new_store(spark, "merge_song_files")
    store.schemas["dim_song"] = StructType([*TABLE_SCHEMAS["dim_song"].fields, StructField("source", StringType())])
    store.write("dim_song", star.build_dim_song(songs).withColumn("source", F.lit("catalog")), "replace", ["song_id"])
    store.write("dim_artist", star.build_dim_artist(songs), "replace", ["artist_id"])
    records = raw_json.accepted_song_objects(files)
    store.write("dim_song", incremental.new_songs(store.read("dim_song"), records).withColumn("source", F.lit("files")),
                "append", ["song_id"])
    store.write("dim_artist", incremental.new_artists(store.read("dim_artist"), records), "append", ["artist_id"])
    return store.read("dim_song")


def append_daily_files(spark: SparkSession, root: str, tables: str | None = None) -> DataFrame:
    """Build the star one delivery day at a time, ending equal to a full rebuild.

    Song and artist dimensions come from the catalogue once. Each delivery day then appends
    its fact rows (ids continuing), inserts unseen seconds into the time dimension and
    upserts its users. Each finished day is recorded, so a rerun on the same folder `tables` skips it.
    """
    store = new_store(spark, "append_daily", tables)
    store.schemas["dim_user"] = DIM_USER_WITH_TS
    songs = song_catalog(spark, root)
    return process_days(store, listen_events(spark, root), songs)


def process_days(store: TableStore, log: DataFrame, songs: DataFrame) -> DataFrame:
    """Apply each not yet processed delivery day of `log` to the star, in date order.

    Each day appends its fact rows as a folder of its own, with ids above those of every earlier day, and is recorded. The days of
    a backlog are written DAYS_AT_ONCE at a time, with the seconds that the time dimension lacks and the latest states of their
    users, and published in one manifest commit. The states then reach the user dimension in one merge, so a day's work
    does not grow with the history.
    """
    store.schemas["user_changes"] = DIM_USER_WITH_TS
    if not store.completed_in_run("dim_song", "catalog"):
        store.write("dim_song", star.build_dim_song(songs), "replace", ["song_id"], run_id="catalog")
        store.write("dim_artist", star.build_dim_artist(songs), "replace", ["artist_id"], run_id="catalog")
    dated = log.withColumn("file_day", F.coalesce(file_date().cast("string"), F.lit("None")))
    done = set(store.marks("processed_day"))
    days = sorted({r[0] for r in dated.select("file_day").distinct().collect()} - done)
    catalogue = songs.where(F.col("title").isNotNull()).select("title", "song_id", "artist_id")
    next_id = max_value(store.read("fact_songplay"), "songplay_id") + 1
    for begin in range(0, len(days), DAYS_AT_ONCE):
        some = days[begin : begin + DAYS_AT_ONCE]
        rows = dated.where(F.col("file_day").isin(some))
        fact = star.in_fact_order(star.fact_rows(rows, catalogue, checked=True, kept=("file_day",)), F.col("file_day"))
        with ThreadPoolExecutor(max_workers=1) as pool:
            appended = pool.submit(store.stage_each, "fact_songplay", with_row_ids(fact, "songplay_id", next_id), "file_day")
            others = stage_in_parallel(store, [
                ("dim_time", incremental.new_time_rows(store.read("dim_time"), rows), "append", ["start_time"], None, False),
                ("user_changes", star.build_dim_user(rows, with_last_ts=True), "append", None, None, False),
            ])
            wait([appended, *others])  # no write is still running when a failure is raised
        facts = appended.result()
        progress = [e for day in some for e in (facts.get(day), ("processed_day", "mark", None, None, None, day)) if e]
        store.commit([f.result() for f in others] + progress)
        if facts:
            next_id = max_value(store.spark.read.parquet(facts[max(facts)][2]), "songplay_id") + 1
        store.compact("dim_time", max_parts=32, sort_keys=["start_time"])
    if store.current_locations("user_changes"):
        users = incremental.merge_changes(store.read("dim_user"), store.read("user_changes"))
        store.commit([store.stage("dim_user", users, "replace", ["user_id"]), ("user_changes", "reset", None, None, None, None)])
    return store.counts(STAR_TABLES)


# Reference SQL (DuckDB, tables as views named after them) ----------------------------------

_STAR_COUNTS = """
WITH p AS (SELECT song FROM listen_events WHERE page = 'NextSong'),
t AS (SELECT title, count(*) AS m FROM song_catalog WHERE title IS NOT NULL GROUP BY title)
SELECT 'dim_user' AS table_name, (SELECT count(DISTINCT userId) FROM listen_events) * {k} AS row_count
UNION ALL SELECT 'dim_song', (SELECT count(*) FROM song_catalog WHERE song_id IS NOT NULL) * {ks}
UNION ALL SELECT 'dim_artist', (SELECT count(DISTINCT artist_id) FROM song_catalog) * {k}
UNION ALL SELECT 'dim_time', (SELECT count(DISTINCT ts // 1000) FROM listen_events) * {k}
UNION ALL SELECT 'fact_songplay', (SELECT {fact} FROM p LEFT JOIN t ON t.title = p.song)
"""

REFRESH_FROM_STAGED_SQL = "SELECT table_name, CAST(row_count AS BIGINT) AS row_count FROM (" + _STAR_COUNTS.format(
    k=1, ks=1, fact="sum(greatest(1, coalesce(m, 0)))") + ")"

RESTART_REFRESH_SQL = REFRESH_FROM_STAGED_SQL

APPEND_DAILY_FILES_SQL = REFRESH_FROM_STAGED_SQL

LOAD_AND_BUILD_APPEND_SQL = (
    "SELECT table_name, CAST(row_count AS BIGINT) AS row_count FROM ("
    + _STAR_COUNTS.format(k=2, ks=3, fact="sum(greatest(1, coalesce(m, 0)) + 2 * greatest(1, 2 * coalesce(m, 0)))")
    + " UNION ALL SELECT 'staging_events', (SELECT 2 * count(*) FROM listen_events)"
    + " UNION ALL SELECT 'staging_songs', (SELECT 2 * count(*) FROM song_catalog))"
)

MERGE_DIM_USER_SQL = """
SELECT CAST(userId AS BIGINT) AS user_id, firstName AS first_name, lastName AS last_name, gender, level, ts AS last_ts
FROM (
  SELECT *, row_number() OVER (PARTITION BY userId ORDER BY ts DESC NULLS LAST,
         firstName DESC NULLS LAST, lastName DESC NULLS LAST, gender DESC NULLS LAST, level DESC NULLS LAST) AS rn
  FROM listen_events WHERE userId IS NOT NULL
) WHERE rn = 1
"""


def _merge_song_files_sql() -> str:
    from encore.plans.ingest import VALIDATE_SONG_FILES_SQL

    def text(name: str) -> str:
        return f"json_extract_string(line, '$.\"{name}\"')"

    year = f"CASE WHEN trim({text('year')}) = '' THEN NULL ELSE CAST(TRY_CAST(trim({text('year')}) AS DECIMAL(38,18)) AS INTEGER) END"
    duration = f"CASE WHEN trim({text('duration')}) = '' THEN NULL ELSE TRY_CAST(trim({text('duration')}) AS DOUBLE) END"
    return f"""
WITH bad AS ({VALIDATE_SONG_FILES_SQL}),
s AS (SELECT path, unnest(string_split(body, chr(10))) AS line FROM song_json
      WHERE path NOT IN (SELECT path FROM bad)),
r AS (SELECT {text('song_id')} AS song_id, {text('title')} AS title, {text('artist_id')} AS artist_id,
             {year} AS year, {duration} AS duration
      FROM s WHERE NOT regexp_matches(line, '^\\s*$'))
SELECT song_id, title, artist_id, CAST(year AS INTEGER) AS year, CAST(duration AS DOUBLE) AS duration,
       'catalog' AS source
FROM song_catalog WHERE song_id IS NOT NULL
UNION ALL
SELECT song_id, title, artist_id, year, duration, 'files' FROM r
WHERE song_id NOT IN (SELECT song_id FROM song_catalog WHERE song_id IS NOT NULL)
"""


MERGE_SONG_FILES_SQL = _merge_song_files_sql()
