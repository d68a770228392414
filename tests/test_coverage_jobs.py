"""Gaps, repeated articles, spellings, relevance and stage counts against hand-worked values and plain loops."""

import datetime as dt
import json
import math
import os
import random
import re
from collections import Counter

from trendmatch.operators import enrich, relevance, reports, spelling
from trendmatch.plans import enrichment, matching

DAY = dt.date(2025, 3, 2)
LATER = dt.date(2025, 3, 9)
CATALOG = "run_date date, row_ord long, article_no string, name string, category string, seo_keyword string"


def catalog(spark):
    return spark.createDataFrame([
        (DAY, 0, "a", "A", "Lits", "lit, lit bébé"), (DAY, 1, "b", "B", "lits", "['Lit']"), (DAY, 2, "c", "C", None, "lit"),
        (DAY, 3, "d", "D", "Tables", "Lit,lit"), (DAY, 4, "e", "E", "tables", None), (LATER, 0, "a", "A", "lit", "")], CATALOG)


def scores(spark, rows):
    return spark.createDataFrame(rows, "run_date date, geo string, date date, keyword string, trend_score long")


def test_stage_counts(spark):
    found = scores(spark, [(DAY, "FR", DAY, "LIT", 5), (DAY, "FR", LATER, "lit", 0), (DAY, "FR", DAY, "lit", None), (DAY, "FR", DAY, "tables", 9)])
    pairs = spark.createDataFrame([(DAY, "FR"), (DAY, "BE"), (LATER, "FR"), (dt.date(2024, 1, 1), "FR")], "run_date date, geo string")
    got = {}
    for r in reports.run_counts(catalog(spark), pairs, found).collect():
        got.setdefault((r["run_date"], r["geo"]), {})[r["stage"]] = r["n"]
    # raw tokens equal to lit: one of row 0, none of row 1 (its marks stay), one of row 2, two of row 3; two scores each
    first = {"snapshot_rows": 5, "clean_tokens": 6, "terms_selected": 4}
    assert got == {(DAY, "FR"): first | {"score_rows": 4, "matched_rows": 8, "documents": 8},
                   (DAY, "BE"): first | {"score_rows": 0, "matched_rows": 0, "documents": 0},
                   (LATER, "FR"): {"snapshot_rows": 1, "clean_tokens": 0, "terms_selected": 1, "score_rows": 0, "matched_rows": 0, "documents": 0}}


def test_interest_by_kind_of_term(spark):
    kinds = spark.createDataFrame([(DAY, "lit", "both"), (DAY, "table", "keyword"), (DAY, "chaise", "keyword"), (DAY, "tapis", "category")],
                                  "run_date date, term string, kind string")
    pairs = spark.createDataFrame([(DAY, "FR"), (DAY, "BE")], "run_date date, geo string")
    found = scores(spark, [(DAY, "FR", DAY, "Table", 10), (DAY, "FR", LATER, "table", 0), (DAY, "FR", DAY, "chaise", 50), (DAY, "FR", DAY, "lit", None)])
    got = {tuple(r)[1:] for r in reports.keyword_interest_by_category(kinds, pairs, found).collect()}
    assert got == {("FR", "both", 1, 0, None), ("FR", "keyword", 2, 2, 20.0), ("FR", "category", 1, 0, None),
                   ("BE", "both", 1, 0, None), ("BE", "keyword", 2, 0, None), ("BE", "category", 1, 0, None)}


def test_quality_by_model(spark):
    at = dt.datetime(2025, 3, 2)
    long = "un deux trois quatre cinq six"
    # answers made up for the test
    rows = [(1, 0, 4, 1, "old", "no answer"), (2, 0, 4, 2, "new", json.dumps({"1": "lit", "2": long, "3": None, "4": "lit, table"})),
            (3, 4, 3, 1, "old", json.dumps({"1": "x", "01": " 'table basse' ,", "9": "y"})), (4, 7, 2, 1, "old", "{"), (5, 9, 1, 1, "none", None)]
    replies = spark.createDataFrame([(i, DAY, start, n, attempt, m, reply, at) for i, start, n, attempt, m, reply in rows],
                                    "reply_id long, feed_date date, batch_start long, batch_rows int, attempt int, model string, reply string, "
                                    "received_at timestamp_ntz")
    assert {tuple(r) for r in enrich.keyword_quality_by_model(replies).collect()} == {
        ("new", 1, 1, 4, 3, 1), ("old", 2, 1, 5, 1, 1), ("none", 1, 0, 1, 0, 0)}


ANSWERS = [(0, "a", None), (1, "b", "lit"), (2, "a", ""), (3, "a", "x"), (4, "b", None), (5, "c", None), (6, "c", None), (7, "b", "z")]


def once(spark, rows, known=()):
    found = enrich.enrich_once_per_article(spark.createDataFrame(rows, "row_ord long, article_no string, seo_keyword string"),
                                           spark.createDataFrame(list(known), "article_no string, seo_keyword string"))
    return {r["row_ord"]: (r["asked"], r["seo_keyword"]) for r in found.collect()}


def test_articles_are_asked_until_they_have_a_keyword(spark):
    whole = once(spark, ANSWERS)
    assert whole == {0: (True, None), 1: (True, "lit"), 2: (True, ""), 3: (False, ""), 4: (False, "lit"), 5: (True, None),
                     6: (True, None), 7: (False, "lit")}
    assert once(spark, ANSWERS[:3]) | once(spark, ANSWERS[3:], [("a", ""), ("b", "lit")]) == whole


def test_a_feed_that_comes_again_asks_nothing_about_known_articles(spark, small, scratch):
    store = os.path.join(scratch, "keywords")
    first = {r["row_ord"]: r for r in enrichment.enrich_once_per_article(spark, small, store).collect()}
    again = enrichment.enrich_once_per_article(spark, small, store).collect()
    known = {r["article_no"] for r in first.values() if r["seo_keyword"] is not None}
    assert known and all(r["asked"] == (r["article_no"] not in known) for r in again)


def test_similar_texts_equal_a_plain_loop(spark):
    random.seed(5)
    texts = list({"".join(random.choices("abé ", k=random.randint(1, 9))) for _ in range(250)}) + ["canapé", "canape", "canapés", "𝄞𝄞𝄞", "𝄞𝄞𝄞𝄞"]
    one, other = texts[::2], texts[1::2] + texts[:20]

    def cut(t):
        return {t[n:n + 3] for n in range(len(t) - 2)}

    expected = {(a, b): len(cut(a) & cut(b)) / len(cut(a) | cut(b)) for a in one for b in other if cut(a) | cut(b)}
    for least in (0.5, 0.8):
        found = spelling.similar_texts(*[spark.createDataFrame([(t,) for t in side], "term string") for side in (one, other)], least)
        assert {(r["term"], r["other"]): r["similarity"] for r in found.collect()} == {p: s for p, s in expected.items() if s >= least}
    assert "Cross" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_relevance_equals_scoring_every_text(spark):
    random.seed(6)
    vocabulary = ["de"] * 30 + ["lit"] * 9 + ["table", "bébé"] * 4 + [f"w{n}" for n in range(30)]
    texts = {f"{n:03d}": " ".join(random.choices(vocabulary, k=random.randint(0, 14))) for n in range(300)} | {"x": "Lit! LIT", "y": ""}
    terms = ["de", "lit de bébé", "bébé de lit", "w3 de lit", "table w1 w2", "de de", "nothing", "...", "w7 nothing"]

    def words(t):
        return re.findall(r"\w+", t.lower())

    cut = {a: words(t) for a, t in texts.items()}
    mean = sum(map(len, cut.values())) / len(cut)
    holding = Counter(w for ws in cut.values() for w in set(ws))
    expected = set()
    for term in terms:
        found = []
        for a, ws in cut.items():
            shared = set(words(term)) & set(ws)
            if shared:
                value = sum(math.log(1 + (len(cut) - holding[w] + 0.5) / (holding[w] + 0.5)) * ws.count(w)
                            / (ws.count(w) + 1.2 * (0.25 + 0.75 * len(ws) / mean)) for w in shared)
                found.append((-round(value, 6), a))
        expected |= {(term, rank, a, -value) for rank, (value, a) in enumerate(sorted(found)[:4], 1)}
    got = relevance.best_texts(spark.createDataFrame([(t,) for t in terms], "term string"),
                               spark.createDataFrame(list(texts.items()), "article_no string, text string"), k=4)
    assert {tuple(r) for r in got.collect()} == expected
    nothing = spark.createDataFrame([], "article_no string, text string")
    assert relevance.best_texts(spark.createDataFrame([("lit",)], "term string"), nothing).count() == 0


def test_groups_of_texts_and_terms_give_the_best_of_all(spark, monkeypatch):
    random.seed(7)
    texts = [(f"{n:02d}" if n else None, " ".join(random.choices(["lit", "table", "bébé", "de"], k=n % 4))) for n in range(60)]
    texts = spark.createDataFrame(texts, "article_no string, text string")
    terms = spark.createDataFrame([(t,) for t in ("lit de bébé", "table", "de table", "lit", "bébé", "nothing")], "term string")
    whole = {tuple(r) for r in relevance.best_texts(terms, texts, k=3).collect()}
    for name, size in (("GROUP_TEXTS", 9), ("GROUP_TERMS", 2), ("SLICE", 4)):
        monkeypatch.setattr(relevance, name, size)
    assert {tuple(r) for r in relevance.best_texts(terms, texts, k=3).collect()} == whole and len(whole) == 15


def test_gaps_are_filled_from_recorded_answers(spark, scratch):
    root, out = os.path.join(scratch, "tables"), os.path.join(scratch, "out")
    at = dt.datetime(2025, 3, 2)
    answers = [(1, run, geo, "LIT", run, s, False, at) for run, geo, s in
               [(DAY, "FR", 40.0), (DAY, "BE", 60.0), (DAY, "CH", 1.0), (LATER, "BE", None)]]
    file = json.dumps([{"date": "2025-03-02", "lit": 7}])
    tables = {
        "markets": ([("FR", True), ("BE", True), ("CH", False)], "geo string, active boolean"),
        "catalog_snapshots": (catalog(spark).collect(), CATALOG),
        "interest_scores": (answers, "request_id long, run_date date, geo string, term string, obs_date date, score double, "
                                     "is_partial boolean, fetched_at timestamp_ntz"),
        # the Belgian file is cut off
        "trend_files": ([(1, DAY, "FR", "p", file, at), (2, DAY, "BE", "q", file[:-4], at)],
                        "file_id long, run_date date, geo string, path string, body string, written_at timestamp_ntz")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(root, f"{name}.parquet"))
    history = matching.backfill_match_history(spark, root, out).collect()
    for _ in range(2):  # a second run changes nothing
        filled = matching.fill_match_gaps(spark, root, out).collect()
        assert Counter((r["geo"], r["name"], r["trend_score"], r["date"]) for r in filled) == {
            ("BE", "A", 60, "2025-03-02"): 1, ("BE", "C", 60, "2025-03-02"): 1, ("BE", "D", 60, "2025-03-02"): 2}
        stored = spark.read.parquet(os.path.join(out, "rows"))
        assert sorted(r["trend_score"] for r in stored.filter("geo = 'FR'").collect()) == [r["trend_score"] for r in history] == [7] * 4
    still_open = {(r["run_date"], r["geo"]) for r in spark.read.json(os.path.join(out, "open_gaps")).collect()}
    assert still_open == {("2025-03-09", "FR"), ("2025-03-09", "BE")}
