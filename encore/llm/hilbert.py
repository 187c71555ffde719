"""Approximate nearest neighbours from windows on shifted Hilbert curves."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.checkpoints import staged
from encore.functions import ship_package_to_workers

CURVES = 8
#: Share of all rows that a query reads on each curve. Where vectors have no cluster structure a
#: narrower window loses neighbours; 0.2 kept over nine tenths of them on such data.
WINDOW = 0.2
DIMENSIONS, LEVELS = 8, 7
#: Rows of a stretch of a curve, and queries answered in it at a time.
STRETCH_ROWS, BLOCK_QUERIES = 2048, 512


def hilbert_keys(cells: np.ndarray, levels: int) -> np.ndarray:
    """Position along the Hilbert curve of each row of integer coordinates below 2**levels.

    Works down from the coarsest level: at each one the curve's quadrant gives one bit per
    dimension, and the finer coordinates are reflected or swapped into that quadrant's frame.
    """
    x = cells.astype(np.int64).T.copy()
    for level in range(levels - 1, 0, -1):
        finer = (1 << level) - 1
        for axis in x:
            upper = (axis >> level & 1).astype(bool)
            swap = np.where(upper, 0, (x[0] ^ axis) & finer)
            x[0] ^= np.where(upper, finer, swap)
            axis ^= swap
    x = np.bitwise_xor.accumulate(x, axis=0)
    turns = np.zeros(x.shape[1], np.int64)
    for level in range(levels - 1, 0, -1):
        turns ^= np.where(x[-1] >> level & 1, (1 << level) - 1, 0)
    x ^= turns
    key = np.zeros(x.shape[1], np.int64)
    for level in range(levels - 1, -1, -1):
        for axis in x:
            key = key << 1 | (axis >> level & 1)
    return key


def curve_keys(vectors: np.ndarray, curves: int, seed: int) -> np.ndarray:
    """Keys of each row on every curve; each has its own random projection and shift.

    Rows are scaled to length 1 first, so one grid over -1 to 1 serves every table.
    """
    rng = np.random.default_rng(seed)
    largest = np.abs(vectors).max(axis=1, keepdims=True)
    unit = vectors / largest
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    width = vectors.shape[1]
    out = []
    for _ in range(curves):
        axes = np.linalg.qr(rng.normal(size=(width, min(width, DIMENSIONS))))[0]
        spread = 4 / np.sqrt(width)  # nearly all projections of unit vectors lie within this
        place = (unit @ axes / spread + 1) / 2 + rng.uniform(0, 0.5, axes.shape[1])
        out.append(hilbert_keys(np.clip(place / 1.5 * 2**LEVELS, 0, 2**LEVELS - 1), LEVELS))
    return np.stack(out, axis=1)


def nearest(table: DataFrame, queries: str, k: int = 10, vec_id: str = "vec_id", vector: str = "embedding",
            curves: int = CURVES, window: float = WINDOW, seed: int = 0) -> DataFrame:
    """(query_id, rank, vec_id, score): the k nearest rows found for the rows where `queries` holds.

    `queries` is a condition on vec_id. All vectors are sorted along `curves` Hilbert curves of random
    projections, each range-partitioned into stretches. A query reads the stretches around its own place
    on each curve, a share `window` of all rows, and exact Euclidean distances of what it meets there
    are merged and ranked, ties to the smaller id. Of equal vectors only the k + 1 smallest ids can be
    among the results, so the others are not indexed; every other row is, on every curve. Null, empty
    and zero vectors and vectors with null or non-finite components take no part; vectors of another
    length are not compared. Of repeated ids the smallest vector stays.
    """
    ship_package_to_workers()
    x = F.col(vector).cast("array<double>")
    usable = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))) & F.exists(
        x, lambda c: c != 0)
    rows = table.where(F.col(vec_id).isNotNull() & usable).groupBy(F.col(vec_id).alias("vec_id")).agg(
        F.min(x).alias("v")).withColumn("width", F.size("v"))

    def placed(batches):
        for batch in batches:
            for _, same in batch.groupby("width"):
                same = same.reset_index(drop=True)
                same["keys"] = list(curve_keys(np.stack(same["v"].to_numpy()), curves, seed))
                yield same[["vec_id", "width", "v", "place", "keys"]]

    rows = staged(rows, "vectors")
    alike = Window.partitionBy("v").orderBy("vec_id")
    useful = rows.withColumn("place", F.row_number().over(alike)).where(f"place <= {k + 1}")
    keyed = staged(useful.mapInPandas(placed, "vec_id long, width int, v array<double>, place int, keys array<long>"), "keyed")
    total = keyed.count()
    asked_total = rows.where(queries).count()
    per_curve = max(round(4 / window), -(-total // STRETCH_ROWS))
    spread = keyed.select("vec_id", "width", "v", "place", F.posexplode("keys").alias("curve", "key"))
    stretches = staged(spread.repartitionByRange(curves * per_curve, "width", "curve", "key", F.xxhash64("vec_id"))
                       .withColumn("stretch", F.spark_partition_id()), "curves")

    used = stretches.agg(F.max("stretch")).first()[0] or 0
    side = max(1, round(window * (used + 1) / curves / 2))
    blocks = max(1, -(-asked_total // BLOCK_QUERIES))
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block")
    around = F.explode(F.sequence(F.col("stretch") - side, F.col("stretch") + side)).alias("stretch")
    # Queries that are not indexed start where the first of their equals lies.
    others = rows.where(queries).join(keyed.select("vec_id"), "vec_id", "left_anti").select("vec_id", "v")
    starts = stretches.where("place = 1").select("width", "curve", "stretch", "v")
    asked = staged(stretches.where(queries).select("width", "curve", "stretch", "vec_id", "v").unionByName(
        others.join(starts, "v")), "asked").select("width", "curve", around, block, "vec_id", "v")
    read = stretches.select("width", "curve", "stretch", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
                            "vec_id", "v")
    keys = ["width", "curve", "stretch", "block"]
    met = asked.groupBy(*keys).cogroup(read.groupBy(*keys)).applyInPandas(
        lambda q, r: closest(q, r, k), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return met.groupBy("query_id", "vec_id").agg(F.min("score").alias("score")).withColumn(
        "rank", F.row_number().over(order)).where(f"rank <= {k}").select("query_id", "rank", "vec_id", "score")


def closest(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k rows nearest to each query, with exact distances."""
    if not len(queries) or not len(rows):
        return pd.DataFrame({"query_id": pd.Series(dtype="int64"), "vec_id": pd.Series(dtype="int64"),
                             "score": pd.Series(dtype="float64")})
    ids, x = rows["vec_id"].to_numpy("int64"), np.stack(rows["v"].to_numpy())
    asked = np.stack(queries["v"].to_numpy())
    squares = (x**2).sum(1)
    rough = (asked**2).sum(1)[:, None] + squares - 2 * asked @ x.T
    out = []
    for query_id, q, near in zip(queries["vec_id"], asked, rough):
        near[ids == query_id] = np.inf
        # Rows that rounding could have put on the wrong side of the k-th are measured as well.
        limit = np.partition(near, k - 1)[k - 1] if len(near) > k else np.inf
        chosen = np.flatnonzero((near <= limit + 1e-9 * (squares.max() + q @ q)) & (ids != query_id))
        exact = np.sqrt(((x[chosen] - q) ** 2).sum(1))
        best = np.lexsort((ids[chosen], exact))[:k]
        out.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[chosen][best], "score": exact[best]}))
    return pd.concat(out, ignore_index=True)
