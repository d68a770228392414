import random
import re

import numpy as np
import pytest
import xxhash

from trendmatch.llm import simhash
from trendmatch.llm.components import connected_components


def plain_fingerprint(text, shingle=4):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not words:
        return 0
    shingles = [" ".join(words[i:i + shingle]) for i in range(max(len(words) - shingle + 1, 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(pairs, nodes):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in pairs:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {n: root(n) for n in nodes}


@pytest.mark.parametrize("text", ["", "  \n", "One", "a b c", "a b c d", "A b C d e f", "été ÉTÉ x y z w", "w " * 3000, "tab\tand\vline\fend\r\n x"])
def test_fingerprint(text):
    assert simhash.text_fingerprint(text.encode()) == plain_fingerprint(text)


def test_links_within_and_between_tiles():
    rng = np.random.default_rng(1)
    centres = rng.integers(0, 1 << 63, 300, np.uint64)
    prints = np.unique(np.concatenate([centres ^ (np.uint64(1) << rng.integers(0, 64, 300, np.uint64)) for _ in range(8)]))
    rng.shuffle(prints)
    left, right = prints[:1200], prints[1200:]
    for a, b in ((left, right), (prints, None)):
        whole = a if b is None else np.concatenate([a, b])
        near = np.bitwise_count(whole[:, None] ^ whole[None]) <= 2
        if b is not None:
            near[:len(a), :len(a)] = near[len(a):, len(a):] = False
        expected = plain_components(np.argwhere(near).tolist(), range(len(whole)))
        found = plain_components(zip(*(x.tolist() for x in simhash.link_tiles(a, b, 2))), range(len(whole)))
        assert found == expected


def test_components(spark):
    rng = random.Random(2)
    pairs = [(n, n + 1) for n in range(40)] + [(100, n) for n in range(101, 160)] + [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(80)] + [(7, 7), (3, 2)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    expected = plain_components(pairs, {n for p in pairs for n in p})
    linked = {n for p in pairs if p[0] != p[1] for n in p}
    assert found == {n: c for n, c in expected.items() if n in linked}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_documents_against_all_pairs(spark):
    # invented words; near copies differ in one of many
    rng = random.Random(5)
    base = [" ".join("".join(rng.choices("abcdefg", k=4)) for _ in range(400)) for _ in range(12)]
    texts = [None, "", "One two", "one TWO"] + base + base[:3] + [t.rsplit(" ", 1)[0] + " end" for t in base for _ in (0, 1)]
    rows = [(n * 3 % 101, t, "x", t) for n, t in enumerate(texts)] + [(None, base[0], "x", "y"), (0, None, "x", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, id string, fingerprint string")
    found = simhash.near_duplicates(docs).collect()
    prints = {n: plain_fingerprint(t) for n, t, *_ in rows if n is not None}
    expected = plain_components([(a, b) for a in prints for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4], prints)
    assert len(found) == len(rows)
    assert {r["id"]: (r["fingerprint"] % (1 << 64), r["component"]) for r in found if r["id"] is not None} == {
        n: (prints[n], expected[n]) for n in prints}
    kept = simhash.keep_one_of_each(docs).collect()
    assert {r["doc_id"] for r in kept} == {None, *expected.values()}
    assert len(kept) == len(set(expected.values())) + 2  # one row comes twice
    assert kept[0].asDict().keys() == set(docs.columns)
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
