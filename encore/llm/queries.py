"""Jobs over a folder of tables: (spark, root) to a DataFrame over the whole of the table they name."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.checkpoints import shared_dir, staged
from encore.llm.filter_audit import audit_filters, text_failures
from encore.llm.hard_negatives import hard_negatives, labelled_vectors
from encore.llm.hilbert import nearest
from encore.llm.licences import scan_licences
from encore.llm.line_runs import drop_repeated_lines
from encore.llm.mixing import mix_sources, word_count
from encore.llm.packing import pack
from encore.llm.simhash import near_duplicates
from encore.llm.site_style import main_text
from encore.llm.token_files import read_tokens, write_tokens
from encore.llm.toxicity import fit, score
from encore.llm.url_rules import Rule, host_of, judge_urls, page_links
from encore.llm.vector_file import integer_vectors, top_k
from encore.plans.inputs import read_table

URL_RULES = [
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
]

def vocabulary() -> str:
    """The tokenizer file that the environment's TOKENIZER_DIR holds."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def held_out(doc_id: str = "doc_id"):
    """True for the fifth of all ids that toxicity models never learn from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page, with its length in code points."""
    pages = read_table(spark, root, "pages")
    return main_text(pages, host_of(F.col("url"))).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten highest inner products for every hundredth vector, exact in integers."""
    vectors = integer_vectors(read_table(spark, root, "embeddings"), "vec_id", "embedding")
    return top_k(vectors, vectors.where("vec_id % 100 = 0"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is toxic, learned from four fifths of the labels."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    model = fit(docs, labels.where(~held_out()))
    return score(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """What dropping lines that several documents share leaves of each document."""
    kept = drop_repeated_lines(read_table(spark, root, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block for every page's url, with blocks carried along redirects and canonical links."""
    pages = read_table(spark, root, "pages")
    return judge_urls(pages.select("page_id", "url"), URL_RULES, page_links(pages)).select(
        "page_id", "host", "path", "rule", "verdict")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each tokenised document lies in sequences of 2048 tokens."""
    return pack(read_table(spark, root, "documents"), vocabulary()).select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicates(read_table(spark, root, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def licence_notices(spark: SparkSession, root: str) -> DataFrame:
    """Every licence notice in the documents, with its family."""
    return scan_licences(read_table(spark, root, "documents"))


def neighbour_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors found for every hundredth vector."""
    return nearest(read_table(spark, root, "embeddings"), "vec_id % 100 = 0")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words the mix takes from each document."""
    docs = read_table(spark, root, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return mix_sources(staged(docs, "sizes")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def stored_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Place and checksum of every document's token ids, read back from a compact token file."""
    path = f"{shared_dir(spark).rstrip('/')}/tokens-{uuid.uuid4().hex}"
    write_tokens(read_table(spark, root, "documents"), path, vocabulary())
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What five quality filters remove from each language, in every order they could run in."""
    labels = read_table(spark, root, "labels").select("doc_id", F.expr("quality = 1").alias("good"), F.expr("toxic = 1").alias("toxic"))
    failures = text_failures(F.coalesce(F.col("text"), F.lit("")))
    return audit_filters(read_table(spark, root, "documents"), failures, labels, "lang")


def mined_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Three hard negatives for each of the five best positives of every fiftieth vector.

    The label of every seventh vector moves on by one, so that some anchors have positives that are far from them.
    """
    label = F.expr("CASE WHEN vec_id % 7 = 0 THEN (label + 1) % 10 ELSE label END")
    return hard_negatives(labelled_vectors(read_table(spark, root, "embeddings"), label), "vec_id % 50 = 0")
