"""Exact top-k search by inner product with vector-approximation files."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.checkpoints import staged
from encore.functions import ship_package_to_workers

#: Candidates in one file and queries in one block: what a task holds at a time.
FILE_ROWS = 2048
BLOCK_QUERIES = 512
CELLS = 256


def integer_vectors(table: DataFrame, vec_id: str, vector: str, scale: int = 1024) -> DataFrame:
    """(vec_id, v): floor(scale * x) of each component; one vector of each id.

    Null or empty vectors and vectors with a null or non-finite component are left out. Of
    repeated ids the smallest vector stays.
    """
    x = F.col(vector).cast("array<double>")
    finite = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))))
    whole = F.transform(x, lambda c: F.floor(c * F.lit(float(scale))).cast("long"))
    return table.where(F.col(vec_id).isNotNull() & (F.size(x) > 0) & finite).groupBy(
        F.col(vec_id).alias("vec_id")).agg(F.min(whole).alias("v"))


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """(query_id, rank, vec_id, score): the k highest inner products of each query, ties to smaller ids.

    `vectors` and `queries` hold (vec_id, v) with integer components; a query is never its own
    result, and vectors of another length are not compared. Candidates are dealt to files of bounded size and
    queries to blocks; every file answers every block, and the best of all files are merged. Of equal
    vectors only the k + 1 smallest ids can be among the results, so the others are left out first.
    Scores must fit into 64 bits.
    """
    ship_package_to_workers()
    alike = Window.partitionBy("v").orderBy("vec_id")
    useful = staged(vectors.withColumn("place", F.row_number().over(alike)).where(f"place <= {k + 1}").drop("place"),
                    "vectors")
    asked = staged(queries.select("vec_id", "v"), "queries")
    files = max(1, -(-useful.count() // FILE_ROWS))
    blocks = max(1, -(-asked.count() // BLOCK_QUERIES))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    filed = useful.select(F.pmod(F.xxhash64("vec_id"), F.lit(files)).cast("int").alias("file"),
                          every(blocks).alias("block"), F.size("v").alias("width"), "vec_id", "v")
    blocked = asked.select(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"),
                           every(files).alias("file"), F.size("v").alias("width"), "vec_id", "v")
    keys = ["file", "block", "width"]
    found = blocked.groupBy(*keys).cogroup(filed.groupBy(*keys)).applyInPandas(
        lambda q, x: search_file(q, x, k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(f"rank <= {k}").select(
        "query_id", "rank", "vec_id", "score")


def search_file(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k best rows of one file for each query.

    Every component is known by its cell of a per-component grid. The cells bound each row's score
    from above; rows are then read exactly in the order of these bounds, until the k-th best exact
    score exceeds the bound of all rows that are left.
    """
    if not len(queries) or not len(rows):
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
    rows = rows.sort_values("vec_id")
    ids, exact = rows["vec_id"].to_numpy("int64"), np.stack(rows["v"].to_numpy()).astype("int64")
    low, high = exact.min(0), exact.max(0)
    width = (high - low) // CELLS + 1
    cells = ((exact - low) // width).astype(np.uint8)
    edges = low + cells.astype(np.float64) * width
    asked = np.stack(queries["v"].to_numpy()).astype("int64")
    slack = np.maximum(asked, 0).astype(float) @ (width - 1.0)
    rounding = 1e-9 * (np.abs(asked).astype(float) @ (np.abs(edges).max(0) + width)) + 1  # hides no row
    bounds = asked.astype(float) @ edges.T + (slack + rounding)[:, None]
    out = []
    for query_id, q, bound in zip(queries["vec_id"], asked, bounds):
        order = np.argsort(-bound, kind="stable")
        order = order[ids[order] != query_id]
        best_ids, best = np.empty(0, "int64"), np.empty(0, "int64")
        step = 4 * k
        for i in range(0, len(order), step):
            if len(best) == k and best[-1] > bound[order[i]]:
                break
            read = order[i : i + step]
            best_ids, best = np.append(best_ids, ids[read]), np.append(best, exact[read] @ q)
            keep = np.lexsort((best_ids, -best))[:k]
            best_ids, best = best_ids[keep], best[keep]
        out.append(pd.DataFrame({"query_id": query_id, "vec_id": best_ids, "score": best}))
    return pd.concat(out, ignore_index=True)
