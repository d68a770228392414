import hashlib
from itertools import groupby

from pyspark.sql import functions as F

from trendmatch.llm import merkle


def h(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def plain_tree(leaves):
    """The top of a tree and each leaf's siblings on the way there."""
    proofs, level, below = [[] for _ in leaves], leaves, [[n] for n in range(len(leaves))]
    while len(level) > 1:
        runs = [range(k, min(k + 3, len(level))) for k in range(0, len(level), 3)]
        for run in runs:
            for n in run:
                for leaf in below[n]:
                    proofs[leaf].append(([level[m] for m in run if m < n], [level[m] for m in run if m > n]))
        level, below = [h(*[level[n] for n in run]) for run in runs], [[x for n in run for x in below[n]] for run in runs]
    return level[0], proofs


def plain(rows):
    def encoded(value):
        return "-" if value is None else f"{len(str(value).encode())}:{value}"

    leaves = sorted(((s is not None, (s or "").encode()), (i is not None, i or 0), h(*map(encoded, (i, s, t)))) for i, s, t in rows)
    groups = [[*g] for _, g in groupby(leaves, key=lambda r: r[0])]
    trees = [plain_tree([leaf for *_, leaf in g]) for g in groups]
    root, upper = plain_tree([top for top, _ in trees])
    out = []
    for g, (subroot, proofs), above in zip(groups, trees, upper):
        for (_, key, leaf), proof in zip(g, proofs):
            out.append((str(key[1] if key[0] else None), leaf, subroot, root, h(*[x for left, right in proof + above for x in left + right])))
    return sorted(out)


def test_against_a_plain_tree(spark):
    rows = [(n * 7 % 301, "hot" if n % 3 else f"s{n % 11}", f"text {n}\né") for n in range(301)]
    rows += [(None, None, None), (400, None, ""), (401, "S", "alone"), (402, "é", None), rows[5], rows[5], (None, "hot", "x")]
    for some in (rows, rows[:1], rows[:4], [r for r in rows if r[1] == "hot"][:28]):
        docs = spark.createDataFrame([(*r, 1, "x") for r in some], "doc_id long, source string, text string, node int, root string")
        leaves = docs.withColumn("leaf", merkle.leaf_digest("doc_id", "source", "text"))
        found = merkle.with_proofs(leaves).withColumn("folded", merkle.folded_root("leaf", "proof")).withColumn(
            "changed", merkle.folded_root(F.sha2(F.lit("other"), 256), "proof")).withColumn("p", merkle.proof_digest("proof"))
        got = found.collect()
        assert sorted((str(r["doc_id"]), r["leaf"], r["subroot"], r["root"], r["p"]) for r in got) == plain(some)
        assert all(r["folded"] == r["root"] != r["changed"] and r["node"] == 1 for r in got)
    assert merkle.with_proofs(leaves.limit(0)).count() == 0
