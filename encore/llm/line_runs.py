"""Repeated lines, found with levelled sorted runs of line hashes.

Documents arrive in batches, highest ids first. A run is a table of line hashes in sorted order. A
new batch is merged against the runs: hashes that are settled there are skipped, the others form a
new run. When a level holds enough runs, they are merged into one run of the next level.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.checkpoints import staged
from encore.functions import ship_package_to_workers

BLANKS = b" \t\n\x0b\x0c\r"
HASHES = "h1 long, h2 long"


def line_keys(text: str | None, min_chars: int) -> list[bytes | None]:
    """128-bit hash of each line's key, or None for keys under `min_chars` code points.

    A key is the line without outer ASCII white space, with A-Z in lower case.
    """
    keys = []
    for line in (text or "").encode().lower().split(b"\n"):
        key = line.strip(BLANKS)
        long = len(key) >= 4 * min_chars or len(key) >= min_chars and len(key.decode()) >= min_chars
        keys.append(xxhash.xxh3_128_digest(key) if long else None)
    return keys


class LineRuns:
    """Line hashes of all documents added so far: how many hold each (up to `min_docs`), and the first to."""

    def __init__(self, min_chars: int = 20, min_docs: int = 3, fanout: int = 3):
        self.min_chars, self.min_docs, self.fanout = min_chars, min_docs, fanout
        self.levels: list[list[DataFrame]] = [[]]

    def lines(self, docs: DataFrame, doc_id: str, text: str) -> DataFrame:
        """(doc_id, h1, h2): every different key of each document that has an id."""
        ship_package_to_workers()
        least = self.min_chars

        def split(batches):
            for batch in batches:
                ids, found = [], []
                for i, t in zip(batch["doc_id"], batch["text"]):
                    own = {k for k in line_keys(t, least) if k}
                    ids += [i] * len(own)
                    found += own
                pair = np.frombuffer(b"".join(found), "<i8").reshape(-1, 2)
                yield pd.DataFrame({"doc_id": np.array(ids, "int64"), "h1": pair[:, 0], "h2": pair[:, 1]})

        named = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
        return named.where("doc_id is not null").mapInPandas(split, f"doc_id long, {HASHES}")

    def add(self, lines: DataFrame) -> None:
        """Add a batch of lines() whose ids are all below those of earlier batches."""
        own = lines.distinct().groupBy("h1", "h2").agg(F.max("doc_id").alias("keeper"), F.count("*").alias("docs"))
        if any(self.levels):
            own = own.join(self.settled(), ["h1", "h2"], "left_anti")
        self.levels[0].append(self._sorted(own))
        for level, runs in enumerate(self.levels):
            if len(runs) >= self.fanout:
                if level + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[level + 1].append(self._sorted(self._merged(runs)))
                runs.clear()

    def settled(self) -> DataFrame:
        """(h1, h2, keeper): hashes in at least `min_docs` documents, with the largest id holding them."""
        runs = [run for level in self.levels for run in level]
        return self._merged(runs).where(F.col("docs") >= self.min_docs).select("h1", "h2", "keeper")

    def _merged(self, runs: list[DataFrame]) -> DataFrame:
        return reduce(DataFrame.union, runs).groupBy("h1", "h2").agg(
            F.max("keeper").alias("keeper"), F.least(F.sum("docs"), F.lit(self.min_docs)).alias("docs"))

    def _sorted(self, run: DataFrame) -> DataFrame:
        return staged(run.select("h1", "h2", "keeper", "docs").sortWithinPartitions("h1", "h2"), "lines")


def drop_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_chars: int = 20,
                        min_docs: int = 3, batches: int = 4) -> DataFrame:
    """`docs` with `text` rid of repeated lines, and n_lines (before) and n_dropped.

    Lines whose key has at least `min_chars` code points and is found in at least `min_docs` documents
    go, except in the largest id holding it. A null or empty text is one empty line. Documents without
    an id keep all lines and do not count; rows that repeat an id count as one document. Other columns
    are kept, but for any named n_lines or n_dropped.
    """
    runs = LineRuns(min_chars, min_docs)
    lines = staged(runs.lines(docs, doc_id, text), "all_lines")
    cuts = lines.approxQuantile("doc_id", [i / batches for i in range(1, batches)], 0.01) if batches > 1 else []
    edges = [None, *sorted({int(c) for c in cuts}, reverse=True), None]
    for above, below in zip(edges, edges[1:]):
        batch = lines if above is None else lines.where(F.col("doc_id") <= above)
        runs.add(batch if below is None else batch.where(F.col("doc_id") > below))

    settled = staged(runs.settled(), "settled")
    repeated = lines.join(settled, ["h1", "h2"]).where("doc_id < keeper").groupBy("doc_id").agg(
        F.collect_set(F.struct("h1", "h2")).alias("hashes"))
    gone = staged(repeated.select(F.col("doc_id").alias("__id"), F.col("hashes.h1").alias("__h1"),
                                  F.col("hashes.h2").alias("__h2")), "repeated")

    @F.pandas_udf("text string, n_lines long, n_dropped long")
    def cleaned(texts: pd.Series, h1: pd.Series, h2: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([without_lines(*row, min_chars) for row in zip(texts, h1, h2)],
                            columns=["text", "n_lines", "n_dropped"])

    out = docs.drop("n_lines", "n_dropped").join(gone, F.col(doc_id) == F.col("__id"), "left")
    out = out.withColumn("__new", cleaned(F.col(text), "__h1", "__h2"))
    return out.withColumns({text: F.col("__new.text"), "n_lines": F.col("__new.n_lines"),
                            "n_dropped": F.col("__new.n_dropped")}).drop("__id", "__h1", "__h2", "__new")


def without_lines(text: str | None, h1, h2, min_chars: int) -> tuple[str, int, int]:
    """The text without lines that have one of the given hashes, its lines before and those dropped."""
    lines = (text or "").split("\n")
    if h1 is None or not len(h1):
        return text or "", len(lines), 0
    gone = {row.tobytes() for row in np.stack([h1, h2], axis=1).astype("<i8")}
    kept = [line for line, key in zip(lines, line_keys(text, min_chars)) if key not in gone]
    return "\n".join(kept), len(lines), len(lines) - len(kept)
