"""Hard negatives: rows of another label that score nearly as high for an anchor as its own positives.

Scores are integer inner products. Several candidates are packed into one wide integer, each in a bit field of
its own, so that one multiplication per component of the anchor serves all of them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.checkpoints import staged
from encore.llm.parts import parts_for, search_parts

#: A double holds whole numbers of so many bits exactly; wider ones become Python integers.
EXACT_BITS, WIDE_BITS = 53, 256
#: Scores that a task computes at a time.
BLOCK_SCORES = 1 << 21
LEAST = np.iinfo(np.int64).min


class Packed:
    """Integer vectors of one part, several to a number.

    Components are biased to be non-negative, and so are those of the anchors. No sum of products then leaves
    its field, and what the biases add to it is known.
    """

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.low = int(vectors.min())
        self.span = int(vectors.max()) - self.low
        self.sums = vectors.sum(1)
        self.fields: dict[int, np.ndarray] = {}

    def scores(self, anchors: np.ndarray, begin: int, end: int) -> np.ndarray:
        """Inner products of each anchor with the vectors from `begin` to `end`, exact if they fit into 64 bits."""
        low, size = int(anchors.min()), anchors.shape[1]
        bits = max(1, (size * self.span * (int(anchors.max()) - low)).bit_length())
        exact = bits <= EXACT_BITS
        each = EXACT_BITS // bits if exact else max(1, WIDE_BITS // bits)
        if bits not in self.fields:
            self.fields[bits] = self._pack(bits, each, np.float64 if exact else object)
        first = begin // each
        biased = anchors.astype(np.int64 if exact else object) - low
        products = biased.astype(np.float64 if exact else object) @ self.fields[bits][:, first : -(-end // each)]
        if exact:
            products = products.astype(np.int64)
        field = (1 << bits) - 1
        unpacked = np.stack([products >> bits * i & field for i in range(each)], axis=2).reshape(len(anchors), -1)
        unpacked = unpacked[:, begin - first * each : end - first * each]
        # (a - low) * (v - self.low) sums to a * v less these terms.
        sums = anchors.astype(biased.dtype).sum(1)
        known = self.low * (sums - size * low)[:, None] + low * self.sums[begin:end].astype(biased.dtype)
        return (unpacked + known).astype(np.int64)

    def _pack(self, bits: int, each: int, kind: type) -> np.ndarray:
        biased = self.vectors.astype(np.int64 if kind is np.float64 else object) - self.low
        biased = np.concatenate([biased, np.zeros((-len(biased) % each, biased.shape[1]), biased.dtype)])
        return sum(biased[i::each] << bits * i for i in range(each)).astype(kind).T


def highest(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the k highest scores of each row, earlier columns first among equals; LEAST is no score."""
    if scores.shape[1] > k:
        limit = np.partition(scores, -k, axis=1)[:, -k, None]
        above, equal = scores > limit, scores == limit
        chosen = above | equal & (np.cumsum(equal, axis=1) <= k - above.sum(1, keepdims=True))
    else:
        chosen = np.ones(scores.shape, bool)
    return np.nonzero(chosen & (scores > LEAST))


class Part:
    """Rows of one part, by vector length and in the order of label and id."""

    def __init__(self, rows: pd.DataFrame):
        self.sizes = {}
        for size, same in rows.groupby(rows["v"].map(len)):
            same = same.sort_values(["label", "vec_id"])
            self.sizes[size] = Packed(np.stack(same["v"].to_numpy())), same["label"].to_numpy(), same["vec_id"].to_numpy("int64")

    def blocks(self, anchors: pd.DataFrame):
        """(anchors of one label and length, their vectors, packed rows, where that label begins and ends, ids)."""
        for (label, size), same in anchors.groupby(["label", anchors["v"].map(len)]):
            if size in self.sizes:
                packed, labels, ids = self.sizes[size]
                begin, end = np.searchsorted(labels, label), np.searchsorted(labels, label, side="right")
                step = max(1, BLOCK_SCORES // len(ids))
                for i in range(0, len(same), step):
                    block = same.iloc[i : i + step]
                    yield block, np.stack(block["v"].to_numpy()), packed, begin, end, ids


def best_positives(part: Part, anchors: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k best rows of each anchor's own label in one part."""
    found = [(np.empty(0, "int64"),) * 3]
    for block, vectors, packed, begin, end, ids in part.blocks(anchors):
        if begin < end:
            own = block["vec_id"].to_numpy("int64")
            scores = packed.scores(vectors, begin, end)
            scores[own[:, None] == ids[begin:end]] = LEAST
            row, column = highest(scores, k)
            found.append((own[row], ids[begin:end][column], scores[row, column]))
    return pd.DataFrame(dict(zip(["anchor_id", "positive_id", "positive_score"], map(np.concatenate, zip(*found)))))


def best_negatives(part: Part, anchors: pd.DataFrame, k: int, low: int, high: int) -> pd.DataFrame:
    """For each anchor and positive, the k best rows of other labels in one part whose scores lie in the window."""
    found = [(np.empty(0, "int64"),) * 5]
    for block, vectors, packed, begin, end, ids in part.blocks(anchors):
        scores = packed.scores(vectors, 0, len(ids))
        scores[:, begin:end] = LEAST
        by_id = np.argsort(ids, kind="stable")  # among equals, over all labels
        scores, ids = scores[:, by_id], ids[by_id]
        own = block["vec_id"].to_numpy("int64")
        positives = [[(p["positive_id"], p["positive_score"]) for p in row] for row in block["positives"]]
        for nth in range(max(map(len, positives))):
            has = np.flatnonzero([len(p) > nth for p in positives])
            ids_of, top = np.array([positives[i][nth] for i in has], "int64").T
            # Whole numbers from -(-low * top // 100) to high * top // 100 meet both conditions.
            least, most = ([f(int(t)) for t in top] for f in (lambda t: -(-low * t // 100), lambda t: high * t // 100))
            among = scores[has]
            inside = (among >= np.array(least, "int64")[:, None]) & (among <= np.array(most, "int64")[:, None])
            row, column = highest(np.where(inside, among, LEAST), k)
            found.append((own[has][row], ids_of[row], ids[column], top[row], among[row, column]))
    names = ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"]
    return pd.DataFrame(dict(zip(names, map(np.concatenate, zip(*found)))))


def labelled_vectors(table: DataFrame, label: Column, vec_id: str = "vec_id", vector: str = "embedding", scale: int = 256) -> DataFrame:
    """(vec_id, label, v): floor(scale * x) of each component, for rows that can take part.

    Rows without id or label, null and empty vectors, and vectors with a null or non-finite component are left out. Of
    repeated ids the row with the smallest vector, then label, stays.
    """
    x = F.col(vector).cast("array<double>")
    finite = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))))
    whole = F.transform(x, lambda c: F.floor(c * F.lit(float(scale))).cast("long"))
    rows = table.where(F.col(vec_id).isNotNull() & label.isNotNull() & (F.size(x) > 0) & finite)
    least = F.min(F.struct(whole.alias("v"), label.alias("label")))
    return rows.groupBy(F.col(vec_id).alias("vec_id")).agg(least.alias("row")).select("vec_id", "row.label", "row.v")


def hard_negatives(vectors: DataFrame, anchors: str, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score): hard negatives of each anchor's positives.

    `vectors` holds (vec_id, label, v) with whole components, see labelled_vectors(); `anchors` is a condition on vec_id. An
    anchor's positives are the rows of its label that score highest, itself left out. The negatives of a positive are
    the highest scoring rows of other labels with between `low` and `high` per cent of its score. Ties go to the
    smaller id. An anchor without positives, and a positive without such rows, give no row. Vectors of another
    length are not compared. Scores must fit into 64 bits.
    """
    rows = staged(vectors.select("vec_id", "label", "v"), "labelled")
    asked, parts = rows.where(anchors), parts_for(rows)

    def positives_of(held: pd.DataFrame):
        part = Part(held)
        return lambda batch: best_positives(part, batch, positives)

    def negatives_of(held: pd.DataFrame):
        part = Part(held)
        return lambda batch: best_negatives(part, batch, negatives, low, high)

    found = search_parts(rows, asked, parts, "vec_id", positives_of, "anchor_id long, positive_id long, positive_score long")
    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    best = found.withColumn("place", F.row_number().over(order)).where(f"place <= {positives}")
    told = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    met = search_parts(
        rows, staged(asked.join(told, "vec_id"), "anchors"), parts, "vec_id", negatives_of,
        "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return met.withColumn("rank", F.row_number().over(order)).where(f"rank <= {negatives}").select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
