"""Corpus preparation: from raw documents to packed training sequences, stage by stage."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.checkpoints import staged
from encore.llm.line_runs import drop_repeated_lines
from encore.llm.mixing import mix_sources, word_count
from encore.llm.packing import pack
from encore.llm.queries import held_out, vocabulary
from encore.llm.simhash import near_duplicates
from encore.llm.toxicity import fit, score
from encore.plans.inputs import read_table


def beside(docs: DataFrame, names: list[str], operate: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What `operate` makes of the documents, with their own columns of these names, which it would replace, put back."""
    away = {c: f"__own_{c}" for c in docs.columns if c in names}
    return operate(docs.withColumnsRenamed(away)).drop(*names).withColumnsRenamed({new: old for old, new in away.items()})


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier does not find toxic. Null and empty texts are not toxic, and repeated rows fare alike."""
    model = fit(docs, read_table(spark, sf_dir, "labels").where(~held_out()))
    return score(docs, model, name="__score").where("__score < 0.5").select(*docs.columns)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that several of them share, but for one place of each line.

    No document goes; a null text becomes an empty one. Rows without an id keep all lines, and rows that repeat an id count as one document.
    """
    kept = beside(docs, ["n_lines", "n_dropped"], drop_repeated_lines)
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id. Those without an id stay."""
    groups = near_duplicates(docs).where("doc_id is not null").groupBy("doc_id").agg(
        F.first("component_id").alias("component_id"), F.count("*").alias("rows"))
    groups = staged(groups.where("doc_id != component_id or rows > 1"), "near_copies")
    once = docs.join(groups.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi")
    return docs.join(groups.select("doc_id"), "doc_id", "left_anti").select(*docs.columns).union(
        once.dropDuplicates(["doc_id"]).select(*docs.columns))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them; those it does not take go.

    Null and empty texts have no size and are taken as often as others of their source. Repeated rows are taken together.
    """
    def taken(sized: DataFrame) -> DataFrame:
        times = F.explode(F.sequence(F.lit(1).cast("long"), "copies"))
        return mix_sources(sized, size="__size").where("copies > 0").withColumn("__copy", times)

    sized = docs.withColumn("__size", word_count(F.col("text")))
    return beside(sized, ["source_size", "target", "copies"], taken).select(*docs.columns)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of tokenised documents that fill sequences of 2048 tokens. A null or empty text is its end mark alone."""
    return pack(docs, vocabulary())


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
STAGES: list[tuple[str, Stage]] = [
    ("toxicity", toxicity),
    ("line_dedup", line_dedup),
    ("simhash_near_dedup", near_dedup),
    ("mixing", mix),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order over the documents table; each stage's result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name)
    return docs
