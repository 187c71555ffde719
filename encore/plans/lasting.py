"""Upkeep of lasting tables: adding newly landed files and erasing accounts.

Both work on the staging and star tables of a TableStore, write new folders beside the old ones and
publish them in one commit, so a stopped run leaves every table as it was.
"""

from __future__ import annotations

import hashlib
import warnings

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from encore.checkpoints import staged
from encore.functions.timeparts import file_date, start_time
from encore.operators import incremental, star
from encore.operators.keys import with_row_ids
from encore.plans.pipeline import (
    DIM_USER_WITH_TS, build_from_raw, numbered_fact, publish_in_order, stage_in_parallel, star_tables)
from encore.schemas import ALL_TABLES, LISTEN_EVENTS, SORT_KEYS, STAGING_EVENTS, STAGING_SONGS
from encore.sources import raw_json
from encore.sources.store import TableStore, max_value

LOADED_FILES = StructType().add("path", "string")
QUARANTINE = StructType().add("path", "string").add("line_no", "long").add("text", "string").add("reason", "string")
PLAYED_TITLES = StructType().add("song", "string").add("folder", "string")
HELPERS = {"loaded_files": LOADED_FILES, "quarantine": QUARANTINE, "played_titles": PLAYED_TITLES, "user_state": DIM_USER_WITH_TS}
#: What the fact needs to know of an event.
PLAY_COLUMNS = ["page", "ts", "userId", "level", "sessionId", "location", "userAgent", "song"]
#: Tables that other jobs fill from the others again, and that hold account ids.
DERIVED = ["user_state", "key_counts"]


def _missing() -> Column:
    """Why a well-formed event cannot join the star: no time, or a play without account or agent."""
    play = F.col("page").eqNullSafe(star.PLAY_PAGE)
    return F.when(F.col("ts").isNull() | (play & (F.col("userId").isNull() | F.col("userAgent").isNull())), "missing_required")


def add_landed_files(store: TableStore, lines: DataFrame, paths: list[str], song_files: DataFrame) -> DataFrame:
    """Add log and song files that the tables do not hold yet; returns the whole fact without its ids.

    `lines` (log_file, line_no, line) and `song_files` (path, body) may name files loaded before; those are
    skipped. Afterwards the tables equal those built from all staged rows at once. Bad lines, and song files with any bad
    record, go to the table `quarantine` with a reason.

    A run reads what has landed, not the history. The table `user_state` remembers when each account's state was
    seen, and `played_titles` which folder of staged events has plays of a title. Old plays are read only from folders that
    hold a new song's title. What other jobs change in the staged events is noticed, and the two tables then catch up.
    """
    store.schemas |= HELPERS
    seen = store.read("loaded_files")
    lines = lines.join(seen, F.col("log_file") == F.col("path"), "left_anti")
    song_files = song_files.join(seen, "path", "left_anti")
    landed = staged(lines.select(F.col("log_file").alias("path")).union(song_files.select("path")).distinct(), "landed")
    if not landed.isEmpty():
        _add(store, landed, lines, paths, song_files)
    return store.read("fact_songplay").drop("songplay_id")


def _add(store: TableStore, landed: DataFrame, lines: DataFrame, paths: list[str], song_files: DataFrame) -> None:
    judged = staged(raw_json.classify_event_lines(lines, paths).withColumn("reason", F.coalesce("reason", _missing())), "lines")
    records = staged(raw_json.classify_song_lines(song_files), "song_records")
    bad_songs = staged(raw_json.first_problems(records), "bad_song_files")
    events = judged.where("reason is null").select(*STAGING_EVENTS.names)
    songs = staged(records.join(bad_songs, "path", "left_anti").select(*STAGING_SONGS.names), "songs")
    rejected = judged.where("reason is not null").select(F.col("log_file").alias("path"), "line_no", F.col("line").alias("text"), "reason")
    rejected = rejected.unionByName(song_files.join(bad_songs, "path").select(
        "path", F.lit(None).cast("long").alias("line_no"), F.col("body").alias("text"), "reason"))

    titles = catch_up_titles(store)
    known = store.current_locations("staging_events")
    added = store.stage("staging_events", events)
    states = store.stage("user_state", incremental.latest_states(
        user_states(store), star.build_dim_user(events, with_last_ts=True)), "replace")
    states = (*states[:5], _covers([*known, added[2]]))
    users = store.spark.read.schema(DIM_USER_WITH_TS).parquet(states[2]).drop("last_ts")
    fact = _fact_changes(store, titles, events, added[2], songs)
    writes = stage_in_parallel(store, [
        ("staging_songs", songs), ("quarantine", rejected), ("loaded_files", landed),
        ("played_titles", _titles(events, added[2]), "append", None, added[2]),
        ("dim_user", users, "replace", SORT_KEYS["dim_user"]),
        ("dim_song", star.build_dim_song(songs), "append", SORT_KEYS["dim_song"]),
        ("dim_artist", incremental.new_artists(store.read("dim_artist"), songs), "append", SORT_KEYS["dim_artist"]),
        ("dim_time", incremental.new_time_rows(store.read("dim_time"), events), "append", SORT_KEYS["dim_time"])])
    publish_in_order(store, writes, atomic=True, extra=[added, states, *fact])


def _covers(folders: list[str]) -> str:
    """A short text for the folders of staged events that a table was made from."""
    return hashlib.sha256("\n".join(sorted(folders)).encode()).hexdigest()


def user_states(store: TableStore) -> DataFrame:
    """The latest state of each account in the staged events, with its time: as remembered, if that is up to date."""
    told = [e for e in store.entries() if e.table_name == "user_state"]
    if told and told[-1].note == _covers(store.current_locations("staging_events")):
        return store.read("user_state")
    return star.build_dim_user(store.read("staging_events"), with_last_ts=True)


def _titles(events: DataFrame, folder: str) -> DataFrame:
    return star.plays(events).where("song is not null").select("song", F.lit(folder).alias("folder")).distinct()


def catch_up_titles(store: TableStore) -> DataFrame:
    """(song, folder): the titles played in each current folder of staged events; folders not listed yet are read once."""
    current = store.current_locations("staging_events")
    listed = {e.run_id for e in store.entries() if e.table_name == "played_titles" and e.location in store.current_locations("played_titles")}
    missing = [folder for folder in current if folder not in listed]
    store.commit([store.stage("played_titles", _titles(store.spark.read.parquet(f), f), run_id=f) for f in missing])
    return store.read("played_titles").where(F.col("folder").isin(current))


def read_folders(spark: SparkSession, folders: list[str]) -> DataFrame:
    """Staged events of some folders."""
    return spark.read.schema(STAGING_EVENTS).parquet(*folders)


def _fact_changes(store: TableStore, titles: DataFrame, events: DataFrame, added: str, songs: DataFrame) -> list[tuple]:
    """Manifest rows that bring the fact up to date.

    New plays meet all songs, and old plays the new songs. An old play that had no match until now loses
    its unmatched row. Unmatched rows lie in folders of their own, named in the manifest with the staged events they come from, so
    only those of folders that hold a new title are read and rewritten.
    """
    title, old_songs = F.col("title").alias("song"), store.read("staging_songs")
    new_titles = songs.select(title).distinct()
    holding = [r.folder for r in titles.join(new_titles, "song", "left_semi").select("folder").distinct().collect()]  # folders of one table
    old = read_folders(store.spark, holding) if holding else store.spark.createDataFrame([], STAGING_EVENTS)
    replayed = staged(star.plays(old).select(*PLAY_COLUMNS).join(new_titles, "song", "left_semi"), "replayed")
    fresh = star.fact_rows(events, old_songs.unionByName(songs), checked=True).unionByName(star.fact_rows(replayed, songs, checked=True))
    first_id = max_value(store.read("fact_songplay"), "songplay_id") + 1
    matched, order = F.col("song_id").isNotNull(), ["user_id", "start_time"]
    changes = store.stage_by("fact_songplay", numbered_fact(fresh, first_id, store.bucket("fact_songplay")), matched, order, run_id=added)

    first_match = replayed.join(old_songs.select(title), "song", "left_anti")
    same = ["start_time", "user_id", "level", "session_id", "location", "user_agent"]
    settled = star.fact_rows(first_match, songs.limit(0)).groupBy(*same).agg(F.count("*").alias("plays")).alias("s")
    # A folder that another job wrote does not say which events it comes from.
    current = set(store.current_locations("fact_songplay"))
    source = {e.location: e.run_id for e in store.entries() if e.table_name == "fact_songplay" and e.location in current}
    staged_now = set(store.current_locations("staging_events"))
    places = [loc for loc, run in source.items() if holding and not loc.endswith("_side=true") and (run in holding or run not in staged_now)]
    if not places:
        return changes
    unmatched = store.spark.read.parquet(*places).where("song_id is null").select("*", F.col("_metadata.file_path").alias("file")).alias("f")
    on = [F.col(f"f.{c}").eqNullSafe(F.col(f"s.{c}")) for c in same]
    nth = F.row_number().over(Window.partitionBy(*[f"f.{c}" for c in same]).orderBy("songplay_id"))
    gone = staged(unmatched.join(settled, on).select("songplay_id", "file", "plays", nth.alias("nth")).where("nth <= plays"), "settled")
    files = gone.select(F.regexp_extract("file", r"^(.*)/[^/]*$", 1).alias("folder")).distinct()
    touched = [r["folder"] for r in files.collect()]  # at most one row per folder of the table
    for place in places:
        if any(t.endswith(place.removeprefix(store.root)) for t in touched):
            kept = store.spark.read.parquet(place).join(gone.select("songplay_id"), "songplay_id", "left_anti")
            changes += store.stage_by("fact_songplay", kept, matched, order, run_id=source[place])
            changes.append(("fact_songplay", "remove", place, None, None, None))
    return changes


def rebuild_from_files(store: TableStore, log_prefix: str, paths: list[str], song_prefix: str) -> DataFrame:
    """Replace all seven tables by what the files under two storage prefixes give; returns (table_name, row_count).

    Every file counts, nested folders included. A bad line or record fails the run. Running again gives the same tables.
    """
    lines = raw_json.read_raw_lines(store.spark, log_prefix, numbered=False)
    return build_from_raw(store, lines, paths, raw_json.read_song_files(store.spark, song_prefix), fresh=True)


def reload_period(store: TableStore, lines: DataFrame, paths: list[str], first: str, last: str) -> DataFrame:
    """Replace the staged events of files dated from `first` to `last` by corrected ones; returns the fact without its ids.

    The staged events keep their `log_file`. Corrected `lines` (log_file, line_no, line) outside the period play no part. The
    user and time dimensions and the fact are built anew from the remaining events, and all tables change in one commit. A
    rejected line fails the run before that, and running again changes nothing.
    """
    dated = file_date().between(F.lit(first).cast("date"), F.lit(last).cast("date"))
    corrected = raw_json.load_event_lines(lines.where(dated), paths, keep=["log_file"])
    stays = store.read("staging_events").where(~F.coalesce(dated, F.lit(False)))
    events = store.stage("staging_events", stays.unionByName(corrected), "replace")
    remaining = store.spark.read.schema(LISTEN_EVENTS).parquet(events[2])
    built = star_tables(remaining, store.read("staging_songs"))
    fact = star.stored_fact_rows(remaining, store.read("staging_songs"), store.bucket("fact_songplay"))
    writes = stage_in_parallel(store, [
        ("dim_user", built["dim_user"], "replace", SORT_KEYS["dim_user"]),
        ("dim_time", built["dim_time"], "replace", SORT_KEYS["dim_time"]),
        ("fact_songplay", with_row_ids(fact, "songplay_id"), "replace")])
    publish_in_order(store, writes, atomic=True, extra=[events])
    return store.read("fact_songplay").drop("songplay_id")


def erase_accounts(store: TableStore, accounts: DataFrame | None = None) -> DataFrame:
    """Remove accounts (a column userId) from all tables; by default those that confirmed their cancellation.

    Rows without an account stay, and remaining fact rows keep their ids. Returns table_name, rows_before and rows_after.
    Replaced folders that this store object wrote are deleted. A warning names older ones, which their owner has to delete.
    Quarantined lines that name an erased userId go as well.
    """
    store.schemas |= HELPERS
    before = {t: store.row_count(t) for t in ALL_TABLES}
    events, fact, users = (store.read(t) for t in ("staging_events", "fact_songplay", "dim_user"))
    if accounts is None:
        accounts = events.where("page = 'Cancellation Confirmation'")
    # Kept in memory, not in a file, and counted: Spark then knows how few they are and need not shuffle the tables to find them.
    gone = accounts.where("userId is not null").select(F.col("userId").alias("_gone")).distinct().persist()
    gone.count()
    left = events.join(gone, F.col("userId") == F.col("_gone"), "left_anti")
    times = store.read("dim_time").join(left.select(start_time("ts").alias("start_time")).distinct(), "start_time", "left_semi")
    by_user = F.col("user_id") == F.col("_gone")
    named = F.regexp_extract("text", r'"userId"\s*:\s*"?\s*([0-9.eE+]+)', 1).try_cast("double").try_cast("long")
    publish_in_order(store, stage_in_parallel(store, [
        ("staging_events", left, "replace"),
        ("dim_user", users.join(gone, by_user, "left_anti"), "replace", SORT_KEYS["dim_user"]),
        ("dim_time", times, "replace", SORT_KEYS["dim_time"]),
        ("quarantine", store.read("quarantine").join(gone, named == F.col("_gone"), "left_anti"), "replace"),
        ("fact_songplay", star.in_fact_order(fact.join(gone, by_user, "left_anti"), store.bucket("fact_songplay")), "replace")]), atomic=True,
        extra=[(t, "reset", None, None, None, None) for t in DERIVED])
    gone.unpersist()
    older = store.delete_replaced(["staging_events", "dim_user", "dim_time", "fact_songplay", "quarantine", *DERIVED])
    if older:
        warnings.warn("these folders still hold erased accounts and must be deleted: " + ", ".join(older), stacklevel=2)
    return store.spark.createDataFrame([(t, before[t], store.row_count(t)) for t in ALL_TABLES],
                                       "table_name string, rows_before long, rows_after long")
