"""Key audits of stored tables that read only what was added since the last audit.

Every folder of a table is summarized once: how many rows hold each value of its key columns. Audits combine the
summaries of the folders that make up the tables now.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from encore.operators.quality import key_text, time_text
from encore.sources.store import TableStore

KEY_COUNTS = StructType().add("table_name", "string").add("column_name", "string").add("value", "string").add("rows", "long").add("folder", "string")
#: Keys of the dimensions, which the fact's columns of the same name refer to. Fact ids are unique by the way they are given.
DIMENSION_KEYS = {"dim_user": "user_id", "dim_song": "song_id", "dim_artist": "artist_id", "dim_time": "start_time"}
FACT = "fact_songplay"


def key_counts(store: TableStore) -> DataFrame:
    """The summaries of all current folders of the dimensions and the fact, after summarizing those that are new."""
    store.schemas |= {"key_counts": KEY_COUNTS}
    used = set(store.current_locations("key_counts"))
    done = {e.run_id for e in store.entries() if e.table_name == "key_counts" and e.location in used}
    columns = {table: [key] for table, key in DIMENSION_KEYS.items()} | {FACT: list(DIMENSION_KEYS.values())}
    current = [(table, folder) for table in columns for folder in store.current_locations(table)]
    added = [(t, f) for t, f in current if f not in done]
    store.commit([store.stage("key_counts", _count(store.spark.read.parquet(f), columns[t], t, f), run_id=f) for t, f in added])
    return store.read("key_counts").where(F.col("folder").isin([f for _, f in current]))


def _count(rows: DataFrame, columns: list[str], table: str, folder: str) -> DataFrame:
    texts = [(time_text if c == "start_time" else key_text)(F.col(c)) for c in columns]
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), t.alias("value")) for c, t in zip(columns, texts)])).alias("pair")
    counted = rows.select(pairs).where("pair.value is not null").groupBy("pair.column_name", "pair.value").agg(F.count("*").alias("rows"))
    return counted.select(F.lit(table).alias("table_name"), "column_name", "value", "rows", F.lit(folder).alias("folder"))


def duplicate_keys(store: TableStore) -> DataFrame:
    """(table_name, key_value, rows): key values that several rows of a stored dimension hold."""
    counts = key_counts(store).where(F.col("table_name") != FACT)
    total = counts.groupBy("table_name", F.col("value").alias("key_value")).agg(F.sum("rows").alias("rows"))
    return total.where("rows > 1")


def orphan_references(store: TableStore) -> DataFrame:
    """(column_name, value, fact_rows): references of the stored fact that no dimension row answers."""
    counts = key_counts(store)
    told = counts.where(F.col("table_name") == FACT).groupBy("column_name", "value").agg(F.sum("rows").alias("fact_rows"))
    return told.join(counts.where(F.col("table_name") != FACT), ["column_name", "value"], "left_anti")
