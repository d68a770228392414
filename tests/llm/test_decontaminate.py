import itertools
import random
import time

from trendmatch.llm import decontaminate as dc


def plain_hit(text, item):
    """Compares the item with the text at every shift."""
    doc, own = dc._WORD.findall((text or "").lower()), dc._WORD.findall(item.lower())
    size = min(len(own), dc.WINDOW)
    if size < dc.SHORTEST:
        return False
    for shift in range(-len(own), len(doc)):
        same = [0 <= n + shift < len(doc) and doc[n + shift] == w for n, w in enumerate(own)]
        if any(sum(same[max(n, 0):n + dc.WINDOW]) >= size - dc.replaced(size) for n in range(-dc.WINDOW, len(own))):
            return True
    return False


def test_some_mask_fits_whatever_words_are_replaced():
    for size in range(dc.SHORTEST, dc.WINDOW + 1):
        for gone in itertools.combinations(range(size), dc.replaced(size)):
            assert any(not {n + o for o in mask} & {*gone} for mask in dc.MASKS for n in range(size - mask[-1])), (size, gone)


def test_against_all_windows(spark):
    # invented words
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(60)]
    items = [" ".join(rng.choices(words, k=k)) for k in (5, 8, 12, 15, 16, 17, 40, 60)]
    texts = []
    for n in range(400):
        passage = items[n % len(items)].split()
        start = rng.randrange(max(len(passage) - 16, 1))
        passage = passage[start:start + rng.choice([14, 16, 18, 60])]
        for _ in range(rng.randrange(6)):
            passage[rng.randrange(len(passage))] = rng.choice(words)
        texts.append(" ".join(rng.choices(words, k=rng.randrange(20))) + ",\n" + " ".join(passage).upper() + "! " + " ".join(rng.choices(words, k=rng.randrange(20))))
    rows = [(n, t, 0) for n, t in enumerate([None, "", "one", *texts])] + [(None, items[6], 0), (3, texts[0], 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id int")
    bench = spark.createDataFrame([*enumerate([None, "", *items, items[5]])], "item_id long, text string")
    expected = sorted((str(i), [n + 2 for n, item in enumerate(items) if plain_hit(t, item)]) for i, t, _ in rows)
    for size in (1 << 20, 300):  # in one block and in several
        found = dc.with_passages(docs, bench, "passages", block_bytes=size).collect()
        assert sorted((str(r["doc_id"]), sorted(p["item_id"] for p in r["passages"])) for r in found) == expected
    assert sum(bool(e[1]) for e in expected) > 100
    assert all(not r["passages"] for r in dc.with_passages(docs, bench.limit(0), "passages").collect())
    assert dc.with_passages(docs.limit(0), bench, "passages").count() == 0


def test_passage_is_located(spark):
    item = " ".join(f"w{n}" for n in range(30))
    docs = spark.createDataFrame([(1, "a b c " + item + " d e")], "doc_id long, text string")
    bench = spark.createDataFrame([(9, item)], "item_id long, text string")
    (passage,) = dc.with_passages(docs, bench, "p").first()["p"]
    assert passage["item_id"] == 9
    # up to three words around a passage may count as replaced ones
    assert 0 <= passage["first_word"] <= 3 and 32 <= passage["last_word"] <= 34


def test_repeated_words_are_compared_once_for_each_shift():
    # as in tables of numbers
    start = time.perf_counter()
    assert dc.Benchmark.build([(1, "0 " * 200)]).find("0 " * 2000) == {0: (0, 1999)}
    assert dc.Benchmark.build([(1, "0 1 7 " * 100)]).find("x " * 20 + "0 1 7 " * 1000) == {0: (17, 3019)}
    assert time.perf_counter() - start < 1
