import base64
import random
import re

from pyspark.sql import functions as F

from trendmatch.llm import quality_rules as rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(text):
    words = WORD.findall(text or "")
    runs = [tuple(words[n:n + 5]) for n in range(len(words) - 4)]
    repeated = {n + k for n, r in enumerate(runs) if runs.count(r) > 1 for k in range(5)}
    seen, again = set(), 0
    for line in (text or "").split("\n"):
        again += line in seen
        if WORD.search(line):
            seen.add(line)
    return len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"), again, len(repeated)


def test_counts_equal_plain_ones(spark):
    rng = random.Random(2)
    texts = [None, "", " \n\t ", "é" * 300, "a b c d e", "a b c d e a b c d e", "x\x1cy\x85z w v", "same\n \n \nsame\nsame\r\n", "# a|b <c>\v$5"]
    texts += ["".join(rng.choice("ab日") + rng.choice([" ", "\n", "", "\t"]) for _ in range(rng.randrange(90))) for _ in range(200)]
    texts += ["word " * 3000]
    docs = spark.createDataFrame([(n, t, 0) for n, t in enumerate(texts)], "doc_id long, text string, n_words int")
    found = docs.select("doc_id", rules.measures_column(docs).alias("m")).select("doc_id", "m.*").collect()
    expected = [plain(t) for t in texts[:-1]] + [(3000, 12000, 0, 0, 3000)]
    assert [tuple(r)[1:6] for r in sorted(found)] == expected
    assert docs.limit(0).select(rules.measures_column(docs)).count() == 0


def test_bands(spark):
    # invented prose, and data of no meaning
    rng = random.Random(3)
    words = ["".join(rng.choices("etaoinshrdlu", k=rng.randrange(1, 9))) for _ in range(4000)]

    def prose(n):
        return " ".join(words[min(int(rng.paretovariate(0.6)), len(words)) - 1] for _ in range(n))

    def noise(n):
        return "\n".join(base64.b64encode(rng.randbytes(57)).decode() for _ in range(n))

    texts = {"short": "ok then", "prose": prose(200), "long": prose(30000), "noise": noise(30), "same": "buy now " * 400,
             "half noise": prose(4000) + noise(300), "half same": prose(20000) + "buy now " * 12000, "a bit of noise": prose(9000) + noise(100)}
    docs = spark.createDataFrame([*texts.items()], "doc_id string, text string")
    found = docs.select("doc_id", rules.within_bands(rules.measures_column(docs)).alias("ok"))
    assert {r["doc_id"] for r in found.filter(~F.col("ok")).collect()} == {"noise", "same", "half noise", "half same"}
