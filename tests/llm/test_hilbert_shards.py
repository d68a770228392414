import itertools
import zlib
from collections import defaultdict

from trendmatch.llm.hilbert_shards import assign_shards, hilbert_index, with_grid_cell


def test_curve_visits_neighbours(spark):
    for n, bits in ((2, 4), (3, 3), (4, 2), (1, 3)):
        axes = [f"x{i}" for i in range(n)]
        cells = [*itertools.product(range(1 << bits), repeat=n)]
        frame = spark.createDataFrame(cells, ", ".join(f"{a} int" for a in axes))
        curve = sorted((place, tuple(cell)) for *cell, place in frame.select(*axes, hilbert_index(axes, bits)).collect())
        assert [p for p, _ in curve] == [*range(len(cells))]
        assert all(sum(abs(a - b) for a, b in zip(x, y)) == 1 for (_, x), (_, y) in zip(curve, curve[1:]))


def test_shards(spark):
    rows = [(n, None if n % 50 == 0 else "é" * (n % 40), ["en", "fr", None][n % 3], "src0" if n % 2 else f"src{n % 20}", n * 37 % 1000, n) for n in range(1003)]
    rows += [(None, "x", None, None, None, 1), rows[4], rows[4]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, shard int")
    found = assign_shards(docs, ["lang", "source", "n_chars"]).collect()
    texts = sorted((str(i), len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t, *_ in rows)
    assert sorted((str(r["id"]), r["size"], r["text_crc32"]) for r in found) == texts
    slots = defaultdict(list)
    for r in found:
        slots[r["shard"]].append(r["slot"])
    assert sorted(slots) == [*range(16)]
    assert all(sorted(s) == [*range(len(s))] for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert assign_shards(docs.limit(0), ["lang", "n_chars"]).count() == 0
    assert sorted(r["shard"] for r in assign_shards(docs.limit(3), ["lang"]).collect()) == [0, 5, 10]


def test_shards_span_small_ranges(spark):
    docs = spark.range(20000).selectExpr("id as doc_id", "'t' as text", "xxhash64(id) % 1000 as a", "xxhash64(id, 1) % 1000 as b")
    found = {r["id"]: r["shard"] for r in assign_shards(docs, ["a", "b"]).collect()}
    spans = defaultdict(lambda: ([], []))
    for r in docs.collect():
        for kept, value in zip(spans[found[r["doc_id"]]], (r["a"], r["b"])):
            kept.append(value)
    # each of 16 shards is about a quarter of the range wide and a quarter high
    assert sum(max(x) - min(x) for pair in spans.values() for x in pair) / 32 < 0.35 * 2000


def test_texts_that_start_alike_are_told_apart(spark):
    docs = spark.range(3200).selectExpr("id as doc_id", "'t' as text", "concat('https://www.example.com/', id % 16) as source")
    sources = defaultdict(set)
    for r in assign_shards(docs, ["source"]).collect():
        sources[r["shard"]].add(r["id"] % 16)
    assert [len(s) for s in sources.values()] == [1] * 16


def test_each_row_gets_the_shard_of_its_place_on_the_curve(spark):
    rows = [(n * 5 % 2048, "t", n * 7 % 90, n // 64) for n in range(2048)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, a int, b int")
    cells = with_grid_cell(docs, ["a", "b"], 5).select("doc_id", "x0", "x1", hilbert_index(["x0", "x1"], 5).alias("place")).collect()
    assert len({(r["x0"], r["x1"]) for r in cells}) > 900
    ordered = sorted((r["place"], r["doc_id"]) for r in cells)
    expected = {i: (n // 128, n % 128) for n, (_, i) in enumerate(ordered)}
    assert {r["id"]: (r["shard"], r["slot"]) for r in assign_shards(docs, ["a", "b"]).collect()} == expected
