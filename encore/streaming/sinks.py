"""Sinks for streaming jobs and the views that read their final state.

Aggregations run in update mode and append every updated row, tagged with its micro-batch
id, to a changelog folder. The current result is the row with the greatest batch id per
key. A replayed micro-batch appends the same rows with the same id again, which the view
absorbs, so the sink is effectively exactly-once.

Counts and other figures that can be put together from parts need no state between micro-batches: `totals_writer` appends what
each micro-batch adds, and `totals` puts the parts together, however late an event came.

Every so many micro-batches the current rows are written out as a snapshot, and a line in the folder `_snapshots` says up to which
batch. Readers then take the last snapshot and the rows of later batches, so their work does not grow with the log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Micro-batches between two snapshots.
SNAPSHOT_BATCHES = 100


def changelog_writer(path: str, keys: list[str] | None = None, every: int = SNAPSHOT_BATCHES):
    """foreachBatch function appending a batch's rows with their batch id; with `keys`, it also writes snapshots."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(path)
        if keys and (batch_id + 1) % every == 0:
            snapshot(batch.sparkSession, path, keys, batch_id)

    return write


def totals_writer(path: str, keys: list[str], parts: dict[str, Column], how: dict[str, str], every: int = SNAPSHOT_BATCHES):
    """foreachBatch function appending, per key, the `parts` that a micro-batch's rows add; `how` (sum, min or max) joins parts."""

    def write(batch: DataFrame, batch_id: int) -> None:
        added = batch.groupBy(*keys).agg(*[part.alias(name) for name, part in parts.items()])
        added.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(path)
        if (batch_id + 1) % every == 0:
            snapshot(batch.sparkSession, path, keys, batch_id, how)

    return write


def snapshot(spark: SparkSession, path: str, keys: list[str], batch_id: int, how: dict[str, str] | None = None) -> None:
    """Write the current rows up to a batch, then make them known; a batch that has a snapshot gets no other."""
    if batch_id > last_snapshot(spark, path):
        _current(spark, path, keys, how).write.mode("overwrite").parquet(_place(path, batch_id))
        spark.createDataFrame([(batch_id,)], "batch_id long").coalesce(1).write.mode("append").parquet(f"{path}/_snapshots")


def last_snapshot(spark: SparkSession, path: str) -> int:
    """The last batch that a snapshot covers, or -1."""
    try:
        return spark.read.schema("batch_id long").parquet(f"{path}/_snapshots").agg(F.max("batch_id")).first()[0]
    except Exception as exc:  # no snapshot yet
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return -1


def _place(path: str, batch_id: int) -> str:
    return f"{path}/_rows/{batch_id}"


def _current(spark: SparkSession, path: str, keys: list[str], how: dict[str, str] | None = None) -> DataFrame:
    log, covered = spark.read.parquet(path), last_snapshot(spark, path)
    if covered >= 0:  # the batch id's range in each file lets the scan skip what the snapshot covers
        log = log.where(F.col("batch_id") > covered).unionByName(spark.read.schema(log.schema).parquet(_place(path, covered)))
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    if how:  # a replayed micro-batch has written its rows twice, which count once
        once = log.repartition(*keys).groupBy(*keys, "batch_id").agg(*[F.max(v).alias(v) for v in values])
        return once.groupBy(*keys).agg(*[getattr(F, how[v])(v).alias(v) for v in values], F.max("batch_id").alias("batch_id"))
    packed = F.max(F.struct("batch_id", *values)).alias("_r")
    return log.groupBy(*keys).agg(packed).select(*keys, *[F.col(f"_r.{v}").alias(v) for v in [*values, "batch_id"]])


def latest_per_key(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """Current rows of a changelog: per key, the row of the greatest batch id."""
    return _current(spark, path, keys).drop("batch_id")


def totals(spark: SparkSession, path: str, keys: list[str], how: dict[str, str]) -> DataFrame:
    """Figures per key over all micro-batches that `totals_writer` has written."""
    return _current(spark, path, keys, how).drop("batch_id")
