"""How document filters interact: what each removes in every order they could run in.

A document's failures form a bit combination. The few combinations, counted once over all documents, tell the
outcome of every order, so no filter ever runs twice.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from encore.checkpoints import staged

#: Copies of one text that are compared in the same group; larger groups are split.
GROUP_COPIES = 256


def text_failures(text: Column, least_words: int = 100, distinct_percent: int = 80, capital_percent: int = 10,
                  signs: str = "[#$%&*|]") -> dict[str, Column]:
    """Conditions under which a text fails: A too short, B repetitive, C in capitals, D holding code-like signs.

    Words are runs of anything but ASCII white space. An empty text is only too short.
    """
    words = F.regexp_extract_all(text, F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0))
    return {"A": F.size(words) < least_words,
            "B": F.size(F.array_distinct(words)) * 100 < F.size(words) * distinct_percent,
            "C": F.regexp_count(text, F.lit("[A-Z]")) * 100 > F.length(text) * capital_percent,
            "D": text.rlike(signs)}


def later_copies(docs: DataFrame) -> DataFrame:
    """The rows of (doc_id, digest, text, ...) whose text some row with a smaller doc_id has too, without the text.

    `digest` is a hash of the text. Only texts with a repeated hash are compared. Rows without an id are no copies and have none.
    """
    repeated = staged(docs.groupBy("digest").agg(F.count("*").alias("copies")).where("copies > 1"), "repeated")
    shares = F.ceil(F.col("copies") / GROUP_COPIES).cast("int")
    texts = staged(docs.join(repeated, "digest").withColumn("shares", shares), "texts")
    # Some smaller id exists where the smallest is smaller. Each share of a large group meets its text once.
    first = texts.groupBy("digest", "text", "shares").agg(F.min("doc_id").alias("first")).select(
        "digest", "text", "first", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("share"))
    dealt = texts.withColumn("share", F.pmod(F.xxhash64("doc_id"), F.col("shares")).cast("int")).alias("d")
    same = [F.col(f"d.{c}") == F.col(f"f.{c}") for c in ("digest", "share", "text")]
    return dealt.join(first.alias("f"), [*same, F.col("f.first") < F.col("d.doc_id")], "left_semi").drop("text", "share", "shares", "copies")


def outcomes(spark: SparkSession, filters: str) -> DataFrame:
    """What every step of every order does to a document that fails a given combination of filters.

    Rows: fails (bits in the order of `filters`), filter_order, step, filter, and 0 or 1 in kept, removed, redundant, unique_fails.
    """
    rows = []
    for fails in range(1 << len(filters)):
        failing = {f for i, f in enumerate(filters) if fails >> i & 1}
        for order in permutations(filters):
            gone = False
            for step, f in enumerate(order, 1):
                removed, redundant = f in failing and not gone, f in failing and gone
                gone |= removed
                rows.append((fails, "".join(order), step, f, int(not gone), int(removed), int(redundant), int(failing == {f})))
    return spark.createDataFrame(
        rows, "fails int, filter_order string, step int, filter string, kept int, removed int, redundant int, unique_fails int")


def audit_filters(docs: DataFrame, failures: dict[str, Column], labels: DataFrame, part: str, copies: str = "E", doc_id: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """Counts of documents for every part, order of the filters and step.

    `failures` maps one-letter names to conditions on `docs`, null meaning no failure; the filter named `copies` fails documents whose text
    one with a smaller id has too, whether that one stays or not. `labels` (doc_id, good, toxic) marks some documents; repeated
    labels count if any of them is true. Each row of `docs` counts; null texts are empty, and a null part is the empty string.

    Per part, filter_order and step: kept (after it), removed (by it), redundant (fail its filter, but went before),
    unique_fails (fail its filter only), good_lost and toxic_lost (of those removed), and shapley (what its filter removes,
    summed over all orders). Few filters only: the rows of a part grow with the factorial of their number.
    """
    names = [*failures, copies]
    bits = sum((F.when(c, 1 << i).otherwise(0) for i, c in enumerate(failures.values())), F.lit(0))
    filled = F.coalesce(F.col(text), F.lit(""))
    row = [F.col(doc_id).alias("doc_id"), F.xxhash64(filled).alias("digest"), F.coalesce(F.col(part), F.lit("")).alias("part")]
    failed = docs.select(*row, bits.alias("fails"), F.lit(1).alias("docs"))
    copied = later_copies(docs.select(*row, filled.alias("text"))).select(
        "doc_id", "digest", "part", F.lit(1 << len(failures)).alias("fails"), F.lit(0).alias("docs"))
    # Rows that share id and text fail alike.
    each = failed.union(copied).groupBy("doc_id", "digest", "part").agg(F.bit_or("fails").alias("fails"), F.sum("docs").alias("docs"))
    told = labels.groupBy("doc_id").agg(F.max("good").alias("good"), F.max("toxic").alias("toxic"))
    counted = each.join(told, "doc_id", "left").groupBy("part", "fails").agg(
        F.sum("docs").alias("docs"), F.sum(F.when(F.col("good"), F.col("docs")).otherwise(0)).alias("good"),
        F.sum(F.when(F.col("toxic"), F.col("docs")).otherwise(0)).alias("toxic"))

    sums = [F.sum(F.col("docs") * F.col(c)).alias(c) for c in ("kept", "removed", "redundant", "unique_fails")]
    lost = [F.sum(F.col(c) * F.col("removed")).alias(f"{c}_lost") for c in ("good", "toxic")]
    steps = staged(counted, "combinations").join(outcomes(docs.sparkSession, "".join(names)), "fails").groupBy(
        "part", "filter_order", "step", "filter").agg(*sums, *lost)
    share = F.sum("removed").over(Window.partitionBy("part", "filter"))
    return steps.withColumn("shapley", share).drop("filter")
