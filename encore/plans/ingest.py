"""Raw JSON ingest jobs: strict loads, validation, quarantine and schema drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from encore.plans.inputs import read_table, work_dir
from encore.sources import raw_json


def _event_inputs(spark: SparkSession, root: str, prefix: str, table: str = "event_json"):
    lines = raw_json.with_prefix(read_table(spark, root, table), "log_file", prefix)
    paths = raw_json.ordered_paths(read_table(spark, root, "jsonpaths"))
    return lines, paths


def _song_files(spark: SparkSession, root: str, prefix: str, table: str = "song_json") -> DataFrame:
    return raw_json.with_prefix(read_table(spark, root, table), "path", prefix)


def load_event_log(spark: SparkSession, root: str, prefix: str = "") -> DataFrame:
    """Load raw log lines under `prefix` into the staging events table, all or nothing.

    Staging column i takes the value at JSON path i. Any malformed line or uncoercible
    value fails the job before the table is committed.
    """
    lines, paths = _event_inputs(spark, root, prefix, "clean_event_json")
    path = f"{work_dir(spark, 'staging_events')}/staging_events"
    raw_json.load_event_lines(lines, paths).write.parquet(path)
    return spark.read.parquet(path)


def validate_event_log(spark: SparkSession, root: str, prefix: str = "") -> DataFrame:
    """Every raw log line the strict load would reject, with reason and column."""
    lines, paths = _event_inputs(spark, root, prefix)
    return raw_json.validate_event_lines(lines, paths)


def load_event_log_quarantine(spark: SparkSession, root: str, prefix: str = "") -> DataFrame:
    """Load accepted lines into staging and set rejected lines aside.

    One write parses each line once. Accepted and rejected lines are the two partitions of the written table.
    """
    lines, paths = _event_inputs(spark, root, prefix)
    path = f"{work_dir(spark, 'event_load')}/event_lines"
    classified = raw_json.classify_event_lines(lines, paths)
    # The text of an accepted line is in its columns already.
    rejected = F.col("reason").isNotNull()
    classified.withColumn("line", F.when(rejected, F.col("line"))).withColumn("rejected", rejected).write.partitionBy(
        "rejected").parquet(path)
    schema = StructType([*classified.schema.fields, StructField("rejected", BooleanType())])
    return raw_json.split_classified(spark.read.schema(schema).parquet(path).where("not rejected"))[0]


def schema_drift_report(spark: SparkSession, root: str, prefix: str = "") -> DataFrame:
    """Keys of raw log lines that the path mapping does not name, and mapped keys lines lack."""
    lines, paths = _event_inputs(spark, root, prefix)
    return raw_json.schema_drift(lines, paths)


def load_song_files(spark: SparkSession, root: str, prefix: str = "") -> DataFrame:
    """Load song files under `prefix` into the staging songs table, all or nothing."""
    files = _song_files(spark, root, prefix, "clean_song_json")
    path = f"{work_dir(spark, 'staging_songs')}/staging_songs"
    raw_json.load_song_objects(files).write.parquet(path)
    return spark.read.parquet(path)


def validate_song_files(spark: SparkSession, root: str, prefix: str = "") -> DataFrame:
    """Every song file the strict load would reject, with its first problem."""
    return raw_json.validate_song_objects(_song_files(spark, root, prefix))


# Reference SQL (DuckDB, tables as views named after them) ----------------------------------
# It names each staging column's key directly, as the path mapping of the log does.


def _validate_sql() -> str:
    from pyspark.sql.types import DoubleType, IntegerType, LongType

    from encore.schemas import STAGING_EVENTS

    checks = []
    for f in STAGING_EVENTS.fields:
        t = f"(CASE WHEN ok THEN json_extract_string(line, '$.\"{f.name}\"') END)"
        if isinstance(f.dataType, (IntegerType, LongType)):
            target = "INTEGER" if isinstance(f.dataType, IntegerType) else "BIGINT"
            d = f"TRY_CAST(trim({t}) AS DECIMAL(38,18))"
            checks.append((f.name, f"({t} IS NOT NULL AND trim({t}) <> '' AND ({d} IS NULL OR {d} <> floor({d}) "
                                   f"OR TRY_CAST({d} AS {target}) IS NULL))"))
        elif isinstance(f.dataType, DoubleType):
            checks.append((f.name, f"({t} IS NOT NULL AND trim({t}) <> '' AND TRY_CAST(trim({t}) AS DOUBLE) IS NULL)"))
    first = "CASE " + " ".join(f"WHEN {bad} THEN '{name}'" for name, bad in checks) + " END"
    return f"""
WITH l AS (SELECT log_file, line_no, line FROM event_json WHERE NOT regexp_matches(line, '^\\s*$')),
v AS (SELECT log_file, line_no, line, json_valid(line) AS valid FROM l),
c AS (SELECT log_file, line_no, line,
             coalesce(CASE WHEN valid THEN json_type(line) = 'OBJECT' END, false) AND ltrim(line) LIKE '{{%' AS ok
      FROM v)
SELECT log_file, line_no, CASE WHEN NOT ok THEN 'malformed' ELSE 'bad_value' END AS reason,
       CASE WHEN ok THEN {first} END AS column_name
FROM c WHERE NOT ok OR ({first}) IS NOT NULL
"""


VALIDATE_EVENT_LOG_SQL = _validate_sql()


def _validate_songs_sql() -> str:
    from pyspark.sql.types import DoubleType, IntegerType, LongType

    from encore.schemas import SONG_REQUIRED, STAGING_SONGS

    def text(name: str) -> str:
        return f"(CASE WHEN ok THEN json_extract_string(line, '$.\"{name}\"') END)"

    missing = "CASE " + " ".join(f"WHEN {text(k)} IS NULL THEN '{k}'" for k in SONG_REQUIRED) + " END"
    bad = []
    for f in STAGING_SONGS.fields:
        t = text(f.name)
        if isinstance(f.dataType, (IntegerType, LongType)):
            target = "INTEGER" if isinstance(f.dataType, IntegerType) else "BIGINT"
            d = f"TRY_CAST(trim({t}) AS DECIMAL(38,18))"
            bad.append((f.name, f"({t} IS NOT NULL AND trim({t}) <> '' AND ({d} IS NULL OR {d} <> floor({d}) "
                                f"OR TRY_CAST({d} AS {target}) IS NULL))"))
        elif isinstance(f.dataType, DoubleType):
            bad.append((f.name, f"({t} IS NOT NULL AND trim({t}) <> '' AND TRY_CAST(trim({t}) AS DOUBLE) IS NULL)"))
    first_bad = "CASE " + " ".join(f"WHEN {b} THEN '{n}'" for n, b in bad) + " END"
    return f"""
WITH s AS (SELECT path, unnest(string_split(body, chr(10))) AS line,
                  unnest(range(1, len(string_split(body, chr(10))) + 1)) AS idx FROM song_json),
l AS (SELECT path, idx, line, json_valid(line) AS valid FROM s WHERE NOT regexp_matches(line, '^\\s*$')),
c AS (SELECT path, idx, line,
             coalesce(CASE WHEN valid THEN json_type(line) = 'OBJECT' END, false) AND ltrim(line) LIKE '{{%' AS ok
      FROM l),
p AS (SELECT path, idx,
             CASE WHEN NOT ok THEN 'malformed' WHEN ({missing}) IS NOT NULL THEN 'missing_required'
                  WHEN ({first_bad}) IS NOT NULL THEN 'bad_value' END AS reason,
             CASE WHEN NOT ok THEN NULL WHEN ({missing}) IS NOT NULL THEN ({missing}) ELSE ({first_bad}) END AS key_name
      FROM c),
r AS (SELECT *, row_number() OVER (PARTITION BY path ORDER BY idx) AS rn FROM p WHERE reason IS NOT NULL)
SELECT path, reason, key_name FROM r WHERE rn = 1
"""


VALIDATE_SONG_FILES_SQL = _validate_songs_sql()


def _quarantine_load_sql() -> str:
    from pyspark.sql.types import DoubleType, IntegerType, LongType

    from encore.schemas import STAGING_EVENTS

    cols = []
    for f in STAGING_EVENTS.fields:
        t = f"json_extract_string(line, '$.\"{f.name}\"')"
        if isinstance(f.dataType, (IntegerType, LongType)):
            target = "INTEGER" if isinstance(f.dataType, IntegerType) else "BIGINT"
            cols.append(f"CASE WHEN trim({t}) = '' THEN NULL "
                        f"ELSE CAST(TRY_CAST(trim({t}) AS DECIMAL(38,18)) AS {target}) END AS \"{f.name}\"")
        elif isinstance(f.dataType, DoubleType):
            cols.append(f"CASE WHEN trim({t}) = '' THEN NULL ELSE TRY_CAST(trim({t}) AS DOUBLE) END AS \"{f.name}\"")
        else:
            cols.append(f"{t} AS \"{f.name}\"")
    rejected = VALIDATE_EVENT_LOG_SQL
    return f"""
WITH bad AS ({rejected}),
ok AS (SELECT e.log_file, e.line_no, e.line FROM event_json e
       WHERE NOT regexp_matches(e.line, '^\\s*$')
         AND NOT EXISTS (SELECT 1 FROM bad b WHERE b.log_file = e.log_file AND b.line_no = e.line_no))
SELECT log_file, line_no, {", ".join(cols)} FROM ok
"""


LOAD_EVENT_LOG_QUARANTINE_SQL = _quarantine_load_sql()
