import math

import numpy as np

from trendmatch.llm.metric_search import MetricTree, exact_top_k


def plain(rows, every, k=5):
    vectors = {}
    for i, v in rows:
        if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v):
            own = [math.floor(256 * x) for x in v]
            vectors[i] = min(vectors.get(i, own), own)
    out = []
    for q in vectors:
        if q % every == 0:
            scores = sorted((-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q)[:k]
            out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores)]
    return sorted(out)


def test_tree_equals_brute_force():
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(20, 8)) * 100
    vectors = np.floor(centres[rng.integers(0, 20, 3000)] + rng.normal(size=(3000, 8)) * 3).astype(np.int64)
    vectors[:700] = vectors[0]
    tree = MetricTree(np.arange(3000), vectors)
    for q in range(0, 3000, 97):
        scores = vectors @ vectors[q]
        expected = sorted((-int(s), i) for i, s in enumerate(scores) if i != q)[:5]
        assert tree.search(vectors[q], q, 5) == [(-s, i) for s, i in expected]


def test_table_with_odd_rows(spark):
    rng = np.random.default_rng(4)
    rows = [(n, [float(x) for x in rng.normal(size=6)]) for n in range(400)]
    rows += [(n, rows[7][1]) for n in range(400, 460)]
    rows += [(500, None), (501, [1.0, None]), (502, [float("nan")]), (503, [float("inf"), 1.0]), (504, []), (505, [2.0]), (None, [1.0] * 6), (6, rows[6][1]), (10, [0.1] * 6)]
    table = spark.createDataFrame([(i, v, 1, [2]) for i, v in rows], "vec_id long, embedding array<double>, score int, vector array<int>")
    found = exact_top_k(table, every=10)
    assert sorted(map(tuple, found.collect())) == plain(rows, 10)
    assert exact_top_k(table.limit(0), every=10).count() == 0
    assert exact_top_k(table.filter("vec_id = 10"), every=10).count() == 0
