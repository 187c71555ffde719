"""A folder of Parquet tables with reset, append and replace, safe against failed writes.

Every write goes to a fresh sub-folder of the table and becomes visible only when a row
naming it is appended to the store's manifest (itself a Parquet table). A write that dies
part-way therefore never shows up as table content, an overwrite never leaves a table empty,
and a resumed job can ask which tables a run already completed. Readers take the
locations listed after a table's last reset or replace.

Old sub-folders stay, as a query that started before a replace can still read them. Only
`delete_replaced` deletes some: those that the same store object wrote.

A store that names a database also keeps its tables in Spark's catalogue, so SQL finds them by name with
their declared columns. Each commit moves them to the new content. Without a metastore the catalogue lasts as long
as the session; opening the store again brings the tables back.

One job at a time may write to a store, as each reads the manifest once.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from encore.schemas import REQUIRED

MANIFEST = StructType(
    [
        StructField("seq", LongType(), False),
        StructField("table_name", StringType(), False),
        StructField("action", StringType(), False),  # reset | append | replace | remove | mark
        StructField("location", StringType(), True),
        StructField("row_count", LongType(), True),
        StructField("run_id", StringType(), True),
        StructField("note", StringType(), True),
    ]
)


def sorted_for_storage(df: DataFrame, keys: list[str] | None, first: Column | None = None) -> DataFrame:
    """Range-partition and sort rows on `keys`, so each file covers a narrow key range; `first` goes before them."""
    if not keys:
        return df
    order = keys if first is None else [first, *keys]
    return df.repartitionByRange(*order).sortWithinPartitions(*order)


def declared(df: DataFrame, schema: StructType, required: list[str], table: str) -> DataFrame:
    """The columns of `df` by name in the order of `schema`; optional ones that it lacks are null.

    Fails on a missing required column, on one that the schema lacks and on one of another type.
    """
    given = {f.name: f.dataType for f in df.schema.fields}
    faults = [f"{c} is missing" for c in required if c not in given]
    faults += [f"{c} is not declared" for c in given if c not in schema.names]
    faults += [f"{f.name} is {given[f.name].simpleString()}, not {f.dataType.simpleString()}"
               for f in schema.fields if f.name in given and given[f.name] != f.dataType]
    if faults:
        raise ValueError(f"cannot write to {table}: " + "; ".join(faults))
    return df.select(*[F.col(f"`{f.name}`") if f.name in given else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])


class TableStore:
    """Tables under `root`; see the module docstring for the layout.

    `buckets` maps tables to a key column and a number of buckets. Tables bucketed alike join on that key without a
    shuffle, one task per bucket. So it does not suit keys of which one holds a large share of all rows. It needs a `database`, and
    has to be the same each time the store is opened.
    """

    def __init__(self, spark: SparkSession, root: str, schemas: dict | None = None, database: str | None = None,
                 buckets: dict[str, tuple[str, int]] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schemas = schemas or {}
        self.database, self.buckets = database, buckets or {}
        self._manifest_path = f"{self.root}/_manifest"
        self._entries: list | None = None
        self._written: set[str] = set()
        self._deleted: set[str] = set()
        if self.buckets and not database:
            raise ValueError("bucketed tables need a database")
        if database:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
            self.show_in_sql([t for t in self.schemas if self.exists(t)])

    # manifest -----------------------------------------------------------------------
    def entries(self) -> list:
        """All manifest rows in commit order (a small metadata table, read once per store)."""
        if self._entries is None:
            try:
                rows = self.spark.read.schema(MANIFEST).parquet(self._manifest_path).collect()
            except Exception as exc:  # no manifest yet
                if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                    raise
                rows = []
            self._entries = sorted(rows, key=lambda r: r.seq)
        return self._entries

    def _record(self, table: str, action: str, location=None, rows=None, run_id=None, note=None) -> None:
        self.commit([(table, action, location, rows, run_id, note)])

    def commit(self, pending: list[tuple]) -> None:
        """Append manifest rows (table, action, location, rows, run_id, note) in one write.

        Everything in one commit becomes visible together.
        """
        if not pending:
            return
        base = time.time_ns()
        rows = [(base + i, *p) for i, p in enumerate(pending)]
        known = self.entries()  # read before the write, which would add the new rows to it
        df = self.spark.createDataFrame(rows, MANIFEST)
        df.coalesce(1).write.mode("append").parquet(self._manifest_path)
        known.extend(Row(**dict(zip(MANIFEST.names, r))) for r in rows)
        if self.database:
            self.show_in_sql([t for t in dict.fromkeys(p[0] for p in pending if p[1] != "mark") if t in self.schemas])

    def show_in_sql(self, tables: list[str]) -> None:
        """Let the database's tables of these names show the current content."""
        for table in tables:
            name, columns = f"`{self.database}`.`{table}`", self.schemas[table]
            folders = [loc.removeprefix(f"{self.root}/{table}/") for loc in self.current_locations(table)]
            place = f"{self.root}/{table}/" + ("{" + ",".join(folders) + "}" if len(folders) > 1 else folders[0] if folders else "empty")
            place = place if "://" in place or place.startswith("file:") else f"file://{place}"
            if self.spark.catalog.tableExists(name):
                told = {r.col_name: r.data_type for r in self.spark.sql(f"DESCRIBE EXTENDED {name}").collect()}
                if told.get("Type") != "EXTERNAL" or f"{self.root.split(':')[-1].lstrip('/')}/{table}/" not in told.get("Location", ""):
                    raise ValueError(f"{name} exists and does not belong to this store")
                if self.spark.table(name).schema == columns:
                    self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{place}'")
                    self.spark.catalog.refreshTable(name)
                    continue
                self.spark.sql(f"DROP TABLE {name}")  # its files stay
            listed = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in columns.fields)
            key, count = self.buckets.get(table, (None, 0))
            clustered = f"CLUSTERED BY (`{key}`) INTO {count} BUCKETS" if key else ""
            self.spark.sql(f"CREATE TABLE {name} ({listed}) USING parquet {clustered} LOCATION '{place}'")

    def current_locations(self, table: str) -> list[str]:
        locs: list[str] = []
        for e in self.entries():
            if e.table_name != table:
                continue
            if e.action == "reset":
                locs = []
            elif e.action == "replace":
                locs = [e.location]
            elif e.action == "append":
                locs.append(e.location)
            elif e.action == "remove":
                locs.remove(e.location)
        return locs

    def marks(self, table: str, run_id: str | None = None) -> list[str]:
        """Notes recorded with `mark` for a table (optionally only for one run)."""
        return [
            e.note
            for e in self.entries()
            if e.table_name == table and e.action == "mark" and (run_id is None or e.run_id == run_id)
        ]

    def mark(self, table: str, note: str, run_id: str | None = None) -> None:
        """Record a progress note (for example a processed day) without data."""
        self._record(table, "mark", run_id=run_id, note=note)

    def completed_in_run(self, table: str, run_id: str) -> bool:
        return any(
            e.table_name == table and e.action in ("replace", "append") and e.run_id == run_id
            for e in self.entries()
        )

    # tables -------------------------------------------------------------------------
    def exists(self, table: str) -> bool:
        return any(e.table_name == table for e in self.entries())

    def reset(self, tables: list[str]) -> None:
        """Make the tables present and empty."""
        self.commit([(t, "reset", None, None, None, None) for t in tables])

    def create(self, tables: list[str]) -> None:
        """Make the tables present, with what they hold already."""
        absent = [t for t in tables if not self.exists(t)]
        if absent:
            self.reset(absent)

    def read(self, table: str) -> DataFrame:
        locs = self.current_locations(table)
        if not locs:
            schema = self.schemas.get(table)
            if schema is None:
                raise ValueError(f"table {table} is empty and has no declared schema")
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(*locs)

    def read_latest(self, table: str) -> DataFrame:
        """Only the most recently written folder of a table."""
        return self.spark.read.parquet(self.current_locations(table)[-1])

    def row_count(self, table: str) -> int:
        return self.read(table).count() if self.current_locations(table) else 0

    def _new_location(self, table: str) -> str:
        return f"{self.root}/{table}/v{time.time_ns()}-{uuid.uuid4().hex[:8]}"

    def stage(
        self,
        table: str,
        df: DataFrame,
        mode: str = "append",
        sort_keys: list[str] | None = None,
        run_id: str | None = None,
        range_partition: bool = True,
    ) -> tuple:
        """Write `df` to a new folder of `table`; return the manifest row that would publish it.

        Columns go by name; see declared() for what fails.
        """
        if mode not in ("append", "replace"):
            raise ValueError(mode)
        if table in self.schemas:
            df = declared(df, self.schemas[table], REQUIRED.get(table, []), table)
        location = self._new_location(table)
        if sort_keys and not range_partition:
            df = df.sortWithinPartitions(*sort_keys)
        elif sort_keys:
            df = sorted_for_storage(df, sort_keys, self.bucket(table))
        self._save(table, df, location)
        self._written.add(location)
        # Row counts are taken from the written files when asked for (row_count).
        return (table, mode, location, None, run_id, None)

    def bucket(self, table: str) -> Column | None:
        """The bucket of each row of a bucketed table."""
        key, count = self.buckets.get(table, (None, 0))
        return F.pmod(F.hash(key), F.lit(count)) if key else None

    def _save(self, table: str, df: DataFrame, location: str, *parts: str) -> None:
        writer = df.write.option("compression", "zstd")
        writer = writer.partitionBy(*parts) if parts else writer
        if table not in self.buckets:
            writer.parquet(location)
            return
        key, count = self.buckets[table]
        # Spark buckets only what it saves as a table; dropping that table leaves its files.
        name = f"`{self.database}`.`{table}_{uuid.uuid4().hex}`"
        writer.bucketBy(count, key).option("path", location).saveAsTable(name)
        self.spark.sql(f"DROP TABLE {name}")

    def stage_by(self, table: str, df: DataFrame, condition: Column, sort_keys: list[str], run_id: str | None = None) -> list[tuple]:
        """Write rows that meet `condition` and the others to two new folders; return the manifest rows that append them.

        Files are sorted on `sort_keys`. A folder without rows is left out.
        """
        location = self._new_location(table)
        df = declared(df, self.schemas[table], REQUIRED.get(table, []), table)
        self._save(table, df.withColumn("_side", condition).sortWithinPartitions("_side", *sort_keys), location, "_side")
        schema = StructType([*df.schema.fields, StructField("_side", BooleanType())])
        sides = self.spark.read.schema(schema).parquet(location).select("_side").distinct().collect()
        folders = [f"{location}/_side={str(r[0]).lower()}" for r in sides]
        self._written.update(folders)
        return [(table, "append", f, None, run_id, None) for f in folders]

    def stage_each(self, table: str, df: DataFrame, part: str) -> dict[str, tuple]:
        """Write the rows of each value of the text column `part` to a new folder of their own; return the manifest row of each.

        A value may hold letters, digits and hyphens. The rows of `df` keep their order.
        """
        location = self._new_location(table)
        kept = declared(df.drop(part), self.schemas[table], REQUIRED.get(table, []), table).columns
        self._save(table, df.select(*kept, part), location, part)
        schema = StructType([*df.select(*kept).schema.fields, StructField(part, StringType())])
        values = [r[0] for r in self.spark.read.schema(schema).parquet(location).select(part).distinct().collect()]
        folders = {v: f"{location}/{part}={v}" for v in values}
        self._written.update(folders.values())
        return {v: (table, "append", f, None, None, None) for v, f in folders.items()}

    def delete_replaced(self, tables: list[str]) -> list[str]:
        """Delete folders that the tables no longer use, if this object wrote them; return the others."""
        current = {loc for t in tables for loc in self.current_locations(t)}
        old = {e.location for e in self.entries() if e.table_name in tables and e.location} - current
        for location in old & self._written:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(location)
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
            self._deleted.add(location)
        return sorted(old - self._deleted)

    def write(
        self,
        table: str,
        df: DataFrame,
        mode: str = "append",
        sort_keys: list[str] | None = None,
        run_id: str | None = None,
    ) -> None:
        """Write `df` as new content of `table` (mode 'append' or 'replace').

        The rows are committed to a new folder first; only then does the manifest name it.
        """
        self.commit([self.stage(table, df, mode, sort_keys, run_id)])

    def compact(self, table: str, max_parts: int = 8, sort_keys: list[str] | None = None,
                run_id: str | None = None) -> None:
        """Rewrite a table made of more than `max_parts` appended folders as one version."""
        if len(self.current_locations(table)) > max_parts:
            self.write(table, self.read(table), "replace", sort_keys, run_id=run_id)

    def register_views(self, tables: list[str]) -> None:
        """Expose the current content of tables as temporary views for Spark SQL."""
        for t in tables:
            self.read(t).createOrReplaceTempView(t)

    def counts(self, tables: list[str]) -> DataFrame:
        """(table_name, row_count) for the given tables."""
        data = [(t, int(self.row_count(t))) for t in tables]
        return self.spark.createDataFrame(data, "table_name string, row_count bigint")


def max_value(df: DataFrame, column: str, default: int = -1) -> int:
    """Greatest value of a numeric column, or `default` when empty."""
    v = df.agg(F.max(column)).first()[0]
    return default if v is None else int(v)
