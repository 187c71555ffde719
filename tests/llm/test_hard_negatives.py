"""Hard negatives against brute force over made-up vectors, odd ones included."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from encore.llm import parts
from encore.llm.hard_negatives import Packed, hard_negatives, labelled_vectors


def _brute(rows, anchors):
    ids, labels = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    v = np.array([r[2] for r in rows])
    want = set()
    for a in np.flatnonzero(ids % anchors == 0):
        score = v @ v[a]
        order = [j for j in np.lexsort((ids, -score)) if j != a]
        for p in [j for j in order if labels[j] == labels[a]][:5]:
            fits = [j for j in order if labels[j] != labels[a] and 50 * score[p] <= 100 * score[j] <= 95 * score[p]][:3]
            want |= {(ids[a], ids[p], n + 1, ids[j], score[p], score[j]) for n, j in enumerate(fits)}
    return want


@pytest.mark.parametrize("part_rows", [parts.PART_ROWS, 150])
def test_hard_negatives(spark, monkeypatch, part_rows):
    monkeypatch.setattr(parts, "PART_ROWS", part_rows)
    rng = np.random.default_rng(3)
    rows = [(i, int(i % 4), rng.normal(size=8).round(2).tolist(), 0) for i in range(600)]
    rows += [(1000 + i, i % 3, [0.5] * 8, 1) for i in range(300)]  # one vector many times
    rows += [(2000, 1, None, 0), (2050, None, [1.0] * 8, 0), (2100, 1, [None] * 8, 0), (2150, 1, [float("inf")] * 8, 0), (2200, 1, [], 0),
             (2250, 7, [0.25] * 8, 0), (2300, 1, [0.0] * 8, 0), (2350, 2, [1.0, 2.0], 0), (None, 1, [1.0] * 8, 0), (0, 0, [9.0] * 8, 0)]
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>, rank int")
    vectors = labelled_vectors(table, F.col("label"))
    used = [(r.vec_id, r.label, r.v) for r in vectors.collect()]
    assert len(used) == 903 and all(r[2] == [int(np.floor(256 * x)) for x in rows[r[0]][2]] for r in used if 0 < r[0] < 600)
    got = [tuple(r) for r in hard_negatives(vectors, "vec_id % 50 = 0").collect()]
    want = _brute([r for r in used if len(r[2]) == 8], 50)
    assert len(got) == len(want) > 100 and set(got) == want
    assert hard_negatives(vectors.limit(0), "vec_id % 50 = 0").count() == 0


@pytest.mark.parametrize("largest", [1, 100, 10**5, 10**8])
def test_packed_scores_are_exact(largest):
    rng = np.random.default_rng(4)
    rows, anchors = rng.integers(-largest, largest, (23, 30), endpoint=True), rng.integers(-largest, 2 * largest, (5, 30))
    packed = Packed(rows)
    assert (packed.scores(anchors, 0, 23) == anchors @ rows.T).all() and (packed.scores(anchors, 5, 16) == anchors @ rows[5:16].T).all()
