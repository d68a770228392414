import random

from trendmatch.llm.line_windows import remove_repeated_lines


def plain(docs):
    """The same in one loop: documents by id, windows in order."""
    seen, out = {}, {}
    keys = sorted(set(docs), key=lambda d: (d[0] is not None, d[0] or 0))
    for doc_id, text in keys:
        lines = (text or "").split("\n")
        full = [n for n, line in enumerate(lines) if line.strip(" \t\r")]
        drop = set()
        for a, b, c in zip(full, full[1:], full[2:]):
            window = tuple(lines[n].strip(" \t\r") for n in (a, b, c))
            if window in seen:
                drop.update(range(a, c + 1))
            seen.setdefault(window, doc_id)
        out[doc_id, text] = text if not drop else "\n".join(x for n, x in enumerate(lines) if n not in drop)
    return out


def test_against_a_loop(spark):
    rng = random.Random(1)
    rows = [(n, "\n".join(rng.choices(["a", "b ", "c", " d", "", "e e"], k=rng.randrange(12)))) for n in range(300)]
    rows += [(300, None), (301, ""), (302, "\n\n\n"), (303, "x\ny"), (304, "q\n" * 3000), (None, "a\nb\nc\nz"), (5, rows[5][1])]
    docs = spark.createDataFrame([(i, t, "w", 1) for i, t in rows], "doc_id long, text string, windows string, h1 int")
    found = remove_repeated_lines(docs, count_col="cut")
    assert found.columns == [*docs.columns, "cut"]
    expected = plain(rows)
    assert sorted((str(r["doc_id"]), str(r["text"])) for r in found.collect()) == sorted(
        (str(i), str(expected[i, t])) for i, t in rows)
    assert remove_repeated_lines(docs.limit(0)).count() == 0


def test_passage_shared_by_many_documents(spark):
    # invented licence lines
    passage = "Free to use.\n\nNo promise is made.\r\nKeep this note."
    docs = spark.range(500).selectExpr("id as doc_id", f"concat('own ', id, '\\n', {passage!r}, '\\nlast ', id) as text")
    texts = dict(remove_repeated_lines(docs).collect())
    assert passage in texts[0]
    assert all(texts[n] == f"own {n}\nlast {n}" for n in range(1, 500))


def test_lines_that_differ_by_a_tab(spark):
    docs = spark.createDataFrame([(1, "a\tb\nc\td\ne\tf"), (2, "a b\nc d\ne f"), (3, "\ta\tb \nc\td\r\ne\tf")], "doc_id long, text string")
    texts = dict(remove_repeated_lines(docs).collect())
    assert texts == {1: "a\tb\nc\td\ne\tf", 2: "a b\nc d\ne f", 3: ""}
