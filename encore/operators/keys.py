"""Per-key row choice, row ids and skew-safe ordered neighbours.

Choosing one row per key is written as an aggregate of a struct (max or min), not as a
row_number window, so Spark combines partial results before the shuffle and a key that
holds a large share of all rows never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

#: Pairs that one task counts, which bounds its memory.
PAIRS_PER_TASK = 2_000_000
#: A text is frequent if at least one in so many rows has it, so a column never has more frequent texts than this.
FREQUENT_ROWS = 20_000


def latest_per_key(df: DataFrame, keys: list[str], order: list[str], values: list[str]) -> DataFrame:
    """One row per key: the values of the row that is greatest by `order`.

    Ties on `order` are broken by the value columns themselves, so the values always come
    together from one input row. Nulls in `order` sort lowest.
    """
    packed = F.max(F.struct(*[F.col(c) for c in order], *[F.col(v).alias(f"_v_{v}") for v in values]))
    out = df.groupBy(*keys).agg(packed.alias("_pick"))
    return out.select(*keys, *[F.col(f"_pick._v_{v}").alias(v) for v in values],
                      *[F.col(f"_pick.{o}").alias(f"_order_{o}") for o in order])


def one_per_key(df: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """One whole row per key, the least by its value columns; columns never mix rows."""
    packed = F.min(F.struct(*[F.col(v).alias(v) for v in values]))
    out = df.groupBy(*keys).agg(packed.alias("_pick"))
    return out.select(*keys, *[F.col(f"_pick.{v}").alias(v) for v in values])


def frequent_values(df: DataFrame, column: str) -> DataFrame:
    """(value, number): the frequent texts of a column, numbered in their order."""
    counts = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count("*").alias("rows"))
    often = counts.where(F.col("rows") * FREQUENT_ROWS >= counts.agg(F.sum("rows")).scalar())
    return often.select("value", F.row_number().over(Window.orderBy("value")).cast("string").alias("number"))


def numbers_for_values(df: DataFrame, column: str, values: DataFrame) -> DataFrame:
    """`df` with the number of each text that `values` holds, and other texts behind an equals sign."""
    told = df.join(F.broadcast(values), F.col(column) == F.col("value"), "left")
    return told.withColumn(column, F.coalesce("number", F.concat(F.lit("="), column))).drop("value", "number")


def values_for_numbers(df: DataFrame, column: str, values: DataFrame) -> DataFrame:
    """Undo `numbers_for_values`."""
    told = df.join(F.broadcast(values), F.col(column) == F.col("number"), "left")
    return told.withColumn(column, F.coalesce("value", F.substring(column, 2, 2**31 - 1))).drop("value", "number")


def with_row_ids(df: DataFrame, id_col: str, base: int | Column = 0) -> DataFrame:
    """Add a unique non-negative bigint id per row, starting at `base`.

    Ids are partition index * 2^33 + position, assigned in the stage that computes `df`
    (no shuffle, no single-partition step). Sort rows within partitions first when the
    ids must survive a task retry unchanged.
    """
    base_col = base if isinstance(base, Column) else F.lit(base).cast("long")
    return df.select((base_col + F.monotonically_increasing_id()).alias(id_col), *df.columns)


def dense_ids(df: DataFrame, key: str, id_col: str) -> DataFrame:
    """(key, id): dense 0-based ids for the distinct values of `key`, without a one-task step.

    The distinct values are materialized once (checkpoint), each partition is counted, the
    small per-partition table gets running offsets, and each row's id is its partition's
    offset plus its position in the partition.
    """
    from encore.checkpoints import checkpointed

    distinct = checkpointed(df.select(key).distinct())
    tagged = distinct.select(key, F.spark_partition_id().alias("_p"), F.monotonically_increasing_id().alias("_m"))
    sizes = tagged.groupBy("_p").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_p", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_off"))
    local = F.col("_m") - F.shiftleft(F.col("_p").cast("long"), 33)
    return tagged.join(F.broadcast(offsets), "_p").select(key, (F.col("_off") + local).cast("int").alias(id_col))


def ordered_ids(values: DataFrame, column: str) -> DataFrame:
    """`values`, one row per value of `column`, as a stored table with an `id` (long) in ascending order of the column."""
    from encore.checkpoints import staged

    return staged(values.orderBy(column).withColumn("id", F.monotonically_increasing_id()), "ids")


def dealt_for_pairs(lists: DataFrame, key: str, pairs: int | None) -> DataFrame:
    """`lists` dealt out by `key` to so many tasks that each makes about PAIRS_PER_TASK of all `pairs`, as short lists give many pairs."""
    tasks = max((pairs or 0) // PAIRS_PER_TASK + 1, lists.sparkSession.sparkContext.defaultParallelism)
    return lists.repartition(tasks, key)


def _null_safe_keys(df: DataFrame, keys: list[str]) -> tuple[list[Column], list[str]]:
    """Key columns made null-safe for equi-joins: the value with nulls replaced, plus an is-null flag."""
    cols, names = [], []
    for i, k in enumerate(keys):
        dtype = df.schema[k].dataType
        filler = F.lit("") if isinstance(dtype, StringType) else F.lit(0).cast(dtype)
        cols.append(F.coalesce(F.col(k), filler).alias(f"_k{i}"))
        cols.append(F.col(k).isNull().alias(f"_n{i}"))
        names += [f"_k{i}", f"_n{i}"]
    return cols, names


def previous_in_order(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    carry: list[str],
    bucket: Column,
    prefix: str = "prev_",
) -> DataFrame:
    """For each row, the `carry` columns of the row just before it within its key.

    Rows of a key are ordered by `order` (ascending). Instead of one window per key, which
    would put a hot key into one task, rows are windowed per (key, bucket), where `bucket`
    is a coarse ordered value such as the hour of the event. The first row of a bucket takes
    its predecessor from the last row of the key's previous non-empty bucket, found on the
    small per-bucket summary. Null keys form their own group.
    """
    kcols, knames = _null_safe_keys(df, keys)
    base = df.select("*", *kcols, bucket.alias("_b"))
    w = Window.partitionBy(*knames, "_b").orderBy(*order)
    lagged = base.select(
        "*",
        *[F.lag(c).over(w).alias(f"{prefix}{c}") for c in carry],
        (F.row_number().over(w) == 1).alias("_first"),
    )
    last = base.groupBy(*knames, "_b").agg(
        F.max(F.struct(*[F.col(o) for o in order], *[F.col(c).alias(f"_c_{c}") for c in carry])).alias("_last")
    )
    wb = Window.partitionBy(*knames).orderBy("_b")
    carried = last.select(*knames, "_b", F.lag("_last").over(wb).alias("_carry"))
    joined = lagged.join(carried, on=knames + ["_b"], how="left")
    fixed = [
        F.when(F.col("_first"), F.col(f"_carry._c_{c}")).otherwise(F.col(f"{prefix}{c}")).alias(f"{prefix}{c}")
        for c in carry
    ]
    return joined.select(*df.columns, *fixed)


def fail_when(df: DataFrame, checks: list[tuple[Column, str]]) -> DataFrame:
    """Keep all rows, but fail the query that reads `df` when any check condition holds.

    The checks form a filter, which column pruning never removes, so any plan that reads
    these rows runs them. `checks` holds (condition, message) pairs, tested in order.
    """
    if not checks:
        return df
    expr = None
    for cond, msg in checks:
        expr = F.when(cond, F.raise_error(F.lit(msg))) if expr is None else expr.when(cond, F.raise_error(F.lit(msg)))
    return df.where(expr.otherwise(F.lit(True)))


def not_null_guard(df: DataFrame, columns: list[str], table: str) -> DataFrame:
    """Fail the query that reads `df` when a required column holds NULL."""
    return fail_when(df, [(F.col(c).isNull(), f"{table}: NULL in required column {c}") for c in columns])
