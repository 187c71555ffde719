"""Mixing sources to target weights by capped water-filling, with seeded repetitions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.checkpoints import staged

#: Slots that a source's documents are dealt to; the last partial repetition takes whole slots,
#: so a source misses its target by about one part in this many, or by one document.
SLOTS = 1 << 10
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def water_fill(sources: DataFrame, total: Column, max_epochs: float) -> DataFrame:
    """`sources` (source, weight, source_size) with `target`: shares of `total` by weight.

    No target exceeds max_epochs times its source's size; what a full source cannot take goes to
    the others by weight. Sources fill up in order of capacity per weight, so one ordered pass
    over the sources finds the level at which the repeated redistribution comes to rest.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    fill = F.when(F.col("weight") > 0, cap / F.col("weight"))
    before = Window.orderBy(F.col("fill").asc_nulls_last(), F.col("source").asc_nulls_first())
    earlier, later = before.rowsBetween(Window.unboundedPreceding, -1), before.rowsBetween(0, Window.unboundedFollowing)
    level = F.try_divide(total - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0)), F.sum("weight").over(later))
    levels = sources.withColumns({"cap": cap, "fill": fill}).withColumn("level", level)
    first = F.min(F.when(F.col("fill") > F.col("level"), F.struct("fill", "level"))).over(Window.partitionBy())
    target = F.when(F.col("weight") > 0, F.least("cap", F.coalesce(first["level"] * F.col("weight"), "cap")))
    return levels.select(
        "source", "weight", "source_size", F.greatest(F.coalesce(target, F.lit(0.0)), F.lit(0.0)).alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, max_epochs: float = 2,
                doc_id: str = "doc_id", source: str = "source", size: str = "size", seed: int = 0) -> DataFrame:
    """`docs` with source_size, target and copies: how often the mix takes each document.

    `size` is a column with each document's size, such as word_count(). `weights` go to the sources by code
    point, null last, starting again when they run out. The mix holds `share` times the size of all documents,
    unless the caps forbid it. Every document is taken whole for each full epoch of its source; a seeded choice
    of documents fills the last, partial one, and depends only on id, source and seed. Repeated rows, and a
    source's rows without an id, are chosen together. A null size counts as 0. Columns named like a result are replaced.
    """
    slot = F.pmod(F.xxhash64(F.lit(seed), F.col(doc_id), F.col(source)), F.lit(SLOTS))
    slots = staged(docs.groupBy(F.col(source).alias("source"), slot.alias("slot")).agg(
        F.coalesce(F.sum(size), F.lit(0)).alias("size")), "slots")
    totals = slots.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weighted = totals.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1))
    total = F.sum("source_size").over(Window.partitionBy()) * F.lit(float(share))
    targets = water_fill(weighted.withColumn("total", total), F.col("total"), max_epochs)

    # Whole repetitions first; then slots in order until the words still missing are reached.
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    parts = staged(targets.withColumn("whole", whole.cast("long")).withColumn(
        "missing", F.col("target") - F.col("whole") * F.col("source_size")), "targets")
    running = F.sum("size").over(Window.partitionBy("source").orderBy("slot"))
    filled = slots.withColumn("middle", running - F.col("size") / 2).withColumnRenamed("source", "from")
    reached = F.max(F.when((F.col("middle") <= F.col("missing")) & (F.col("missing") > 0), F.col("slot")))
    cut = staged(parts.join(filled, F.col("source").eqNullSafe(F.col("from"))).groupBy(
        F.col("source").alias("__source"), "source_size", "target", "whole").agg(reached.alias("__last")), "cut")
    named = docs.drop("source_size", "target", "copies").withColumn("__slot", slot)
    cut = cut.withColumnRenamed("whole", "__whole")
    copies = F.col("__whole") + F.coalesce((F.col("__slot") <= F.col("__last")).cast("long"), F.lit(0))
    return named.join(cut, named[source].eqNullSafe(cut["__source"])).withColumn("copies", copies).drop(
        "__source", "__slot", "__last", "__whole")
