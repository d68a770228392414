import math

import numpy as np

from trendmatch.llm.hard_negatives import VerticalBlock, hard_negatives


def plain(rows, every, lowest=30, highest=90):
    known = {}
    for i, v, label in rows:
        if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v):
            own = ([math.floor(256 * x) for x in v], label)
            known[i] = min(known.get(i, own), own)
    out = []
    for a, (anchor, label) in known.items():
        if a % every:
            continue
        scores = sorted((-sum(x * y for x, y in zip(anchor, v)), i, other) for i, (v, other) in known.items() if i != a)
        for s, p, _ in [x for x in scores if x[2] == label][:5]:
            near = [(i, -n) for n, i, other in scores if other != label and lowest * -s <= 100 * -n <= highest * -s][:10]
            out += [(a, p, r + 1, i, -s, n) for r, (i, n) in enumerate(near)]
    return sorted(out)


def test_table_with_odd_rows(spark):
    rng = np.random.default_rng(4)
    rows = [(n, [float(x) for x in rng.normal(size=20)], int(rng.integers(3))) for n in range(600)]
    rows += [(n, rows[40][1], n % 3) for n in range(600, 660)]
    rows += [(700, None, 1), (710, [1.0, None], 1), (720, [float("nan")], 1), (730, [float("inf"), 1.0], 0), (740, [], 1), (750, [2.0], 2),
             (None, [1.0] * 6, 1), (760, [1.0] * 20, None), (60, rows[60][1], 2), (70, [0.1] * 6, 0), (770, [1.0], 9)]
    table = spark.createDataFrame([(i, v, x, 1, [2]) for i, v, x in rows],
                                  "vec_id long, embedding array<double>, label int, score int, windows array<int>")
    expected = plain(rows, 10)
    assert len(expected) > 1000
    for block, anchors in ((1 << 13, 512), (100, 7)):
        found = hard_negatives(table, every=10, block=block, anchor_block=anchors)
        assert sorted(map(tuple, found.collect())) == expected
    assert hard_negatives(table.limit(0)).count() == 0
    assert hard_negatives(table.filter("vec_id = 10"), every=10).count() == 0


def test_numbers_beyond_doubles(spark):
    big = 2.0 ** 21
    rows = [(n, [big + n, big - 3 * n, 1.0], n % 2) for n in range(40)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = hard_negatives(table, every=10, lowest=0, highest=100)
    assert sorted(map(tuple, found.collect())) == plain(rows, 10, 0, 100)


def test_bounds_leave_few_vectors_to_read():
    rng = np.random.default_rng(1)
    columns = np.floor(rng.normal(size=(64, 4000)) * 20 * np.linspace(3, 0.1, 64)[:, None])
    block, left = VerticalBlock(np.arange(4000), np.zeros(4000, int), columns), []

    def stays(least, most):
        left.append(len(least))
        return most >= np.partition(least, -5)[-5]

    rows, scores = block.scan(columns[:, 7], np.ones(4000, bool), stays)
    assert left[-1] < 100
    exact = columns[:, 7] @ columns
    assert set(np.argsort(-exact)[:5]) <= set(rows) and (exact[rows] == scores).all()
