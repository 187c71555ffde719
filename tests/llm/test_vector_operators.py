"""Vector searches against brute force over made-up vectors, odd ones included."""

import numpy as np
import pytest

from encore.llm.hilbert import hilbert_keys, nearest
from encore.llm.vector_file import integer_vectors, top_k


@pytest.fixture(scope="module")
def table(spark):
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(size=16).round(3).tolist(), 0) for i in range(1500)]
    rows += [(2000 + i, [0.5] * 16, 1) for i in range(200)]  # one vector many times
    rows += [(3000, None, 0), (3100, [None] * 16, 0), (3200, [float("nan")] * 16, 0), (3300, [0.0] * 16, 0), (3400, [], 0)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, rank int")


def _usable(table, zero):
    rows = [(r.vec_id, r.embedding) for r in table.collect() if r.embedding and None not in r.embedding and r.embedding[0] == r.embedding[0]]
    rows = [r for r in rows if zero or any(r[1])]
    return np.array([r[0] for r in rows]), np.array([r[1] for r in rows])


def test_exact_search(table):
    vectors = integer_vectors(table, "vec_id", "embedding")
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in top_k(vectors, vectors.where("vec_id % 100 = 0")).collect()}
    ids, x = _usable(table, zero=True)
    v = np.floor(1024 * x).astype(int)
    want = {}
    for i in np.flatnonzero(ids % 100 == 0):
        score = v @ v[i]
        order = [j for j in np.lexsort((ids, -score)) if j != i][:10]
        want |= {(ids[i], n + 1): (ids[j], score[j]) for n, j in enumerate(order)}
    assert got == want


def test_curve_visits_neighbours():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    walk = grid[np.argsort(hilbert_keys(grid, 3))]
    assert (np.abs(np.diff(walk, axis=0)).sum(1) == 1).all()


def test_nearest_recall(table):
    found = nearest(table, "vec_id % 100 = 0").toPandas()
    ids, x = _usable(table, zero=False)
    recall = []
    for i in np.flatnonzero(ids % 100 == 0):
        far = np.sqrt(((x - x[i]) ** 2).sum(1))
        want = [ids[j] for j in np.lexsort((ids, far)) if j != i][:10]
        own = found[found.query_id == ids[i]].sort_values("rank")
        assert own["score"].to_numpy() == pytest.approx([far[list(ids).index(j)] for j in own.vec_id]) and len(own) == 10
        recall.append(len(set(want) & set(own.vec_id)) / 10)
    assert np.mean(recall) >= 0.9
    assert nearest(table.limit(0), "vec_id % 100 = 0").count() == 0


def test_nearest_keeps_smallest_ids_of_equal_vectors(spark):
    rng = np.random.default_rng(2)
    rows = [(i, [0.5] * 16 if i % 3 == 0 else rng.normal(size=16).tolist()) for i in range(3000)]
    found = nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "vec_id % 150 = 0").toPandas()
    assert found.query_id.nunique() == 20
    for i, own in found.sort_values("rank").groupby("query_id"):
        assert own.vec_id.tolist() == [j for j in range(0, 36, 3) if j != i][:10] and not own.score.any()
