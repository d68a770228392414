"""Operators on small hand-made rows with the awkward cases spelled out."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from trendmatch.operators import matching, publish, reports, terms
from trendmatch.operators.scores import merge_responses
from trendmatch.sources import replies, trend_files

RUN = dt.date(2024, 3, 2)

CATALOG = [
    (0, "ALDER", "Chairs", "Chaise"),
    (1, "BIRCH", "Chairs", "chaise,fauteuil"),
    (2, "CEDAR", "Beds", "lit, chaise"),
    (3, "DOGWOOD", "Café furniture", "['Étagère', 'tv']"),
    (4, "ELM", "Beds", None),
    (5, "FIR", "TV", "ÉTAGÈRE"),
    (6, "GORSE", None, "fauteuil,fauteuil,"),
    (7, "HAZEL", "Children's furniture", "table d'appoint"),
]

WIDE_BODY = """[
  {"date": "2024-03-01", "chaise": 100, "fauteuil": 40, "étagère": 0, "lit": null, "table dappoint": 3, "beds": 100},
  {"date": "2024-03-02", "chaise": 90, "fauteuil": null, "étagère": 0, "lit": 55, "table dappoint": 4, "beds": 80}
]"""


@pytest.fixture(scope="module")
def catalog(spark):
    return spark.createDataFrame(
        [(o, RUN, f"{o:03d}.000.00", n, c, k) for o, n, c, k in CATALOG],
        "row_ord bigint, run_date date, article_no string, name string, category string, seo_keyword string")


def _files(spark, bodies, run_date=RUN, geo="FR"):
    rows = [(i, run_date, geo, f"raw/{i}.json", b, dt.datetime(2024, 3, 2, 12, 0, i)) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "file_id bigint, run_date date, geo string, path string, body string, "
                                       "written_at timestamp_ntz")


@pytest.fixture(scope="module")
def scores(spark):
    return trend_files.format_trends(_files(spark, [WIDE_BODY]))


def test_clean_and_raw_tokens(catalog):
    clean = terms.clean_keyword_tokens(catalog)
    assert clean.count() == 11
    assert clean.where(F.length("term") >= 3).count() == 10
    raw = terms.raw_keyword_tokens(catalog)
    tokens = [r.token for r in raw.collect()]
    assert len(tokens) == 12
    assert " chaise" in tokens and "['étagère'" in tokens and tokens.count("") == 1
    assert raw.where(F.col("row_ord") == 4).count() == 0


def test_term_selection(catalog):
    top = terms.top_keywords(terms.keyword_counts(terms.clean_keyword_tokens(catalog)))
    assert [(r.term, r.n) for r in top.orderBy("rank").collect()] == [
        ("chaise", 3), ("fauteuil", 3), ("étagère", 2), ("lit", 1), ("table dappoint", 1)]
    cats = terms.first_categories(catalog)
    assert [r.category_term for r in cats.orderBy("rank").collect()] == [
        "chairs", "beds", "café furniture", "children's furniture"]
    sel = terms.select_search_terms(catalog).orderBy("term_ord").collect()
    assert len(sel) == 9
    assert [r.request_id for r in sel] == [0] * 5 + [1] * 4
    assert [r.term for r in sel] == sorted(r.term for r in sel)


def test_first_categories_keeps_first_not_most_frequent(spark):
    rows = [(i, RUN, "x", "n", c, "k") for i, c in enumerate(
        ["Lits", "lits", "lits ", "Sofas", "ab", "Tables", "Chairs", "Desks", "Lits", "Lits", "Lamps"])]
    df = spark.createDataFrame(rows, "row_ord bigint, run_date date, article_no string, name string, "
                                     "category string, seo_keyword string")
    got = [r.category_term for r in terms.first_categories(df).orderBy("rank").collect()]
    assert got == ["lits", "lits ", "sofas", "tables", "chairs"]


def test_unpivot_keeps_nulls(scores):
    assert scores.count() == 12
    assert scores.where(F.col("trend_score").isNull()).count() == 2


def test_join_and_match(catalog, scores):
    assert matching.join_keywords_scores(catalog, scores).count() == 19
    matched = matching.match_products(catalog, scores)
    got = sorted((r.name, r.matched_keyword, r.trend_score) for r in matched.collect())
    assert got == sorted([
        ("ALDER", "chaise", 100), ("ALDER", "chaise", 90), ("BIRCH", "chaise", 100), ("BIRCH", "chaise", 90),
        ("BIRCH", "fauteuil", 40), ("CEDAR", "lit", 55), ("FIR", "étagère", 0), ("FIR", "étagère", 0),
        ("GORSE", "fauteuil", 40), ("GORSE", "fauteuil", 40)])
    assert {r.date for r in matched.collect()} == {"2024-03-02"}
    assert matching.match_products(catalog, scores, tokenizer="clean").count() == 16


def test_document_ids(catalog, scores):
    docs = publish.search_documents(matching.match_products(catalog, scores), "2024-03-02")
    ids = sorted(r._id for r in docs.collect())
    assert ids == sorted(f"2024-03-02_{i}" for i in range(10))
    again = publish.search_documents(matching.match_products(catalog, scores).repartition(3), "2024-03-02")
    assert sorted(map(tuple, docs.collect())) == sorted(map(tuple, again.collect()))


def test_nested_layout_and_odd_field_names(spark):
    nested = '{"date": "2024-02-01", "keywords_interest": {"chaise": 100, "bed 1.5 m": 7, "cabinets & cupboards": 0}}'
    wide = '[{"date": "2024-02-01", "bed 1.5 m": 2.0, "gone": null, "x": 5}, {"date": "2024-02-02", "gone": null}]'
    files = _files(spark, [nested, wide], run_date=dt.date(2024, 2, 1))
    n = trend_files.parse_trends_nested(files).collect()
    assert sorted((r.keyword, r.trend_score) for r in n) == [("bed 1.5 m", 7), ("cabinets & cupboards", 0),
                                                            ("chaise", 100)]
    assert {r.date for r in n} == {dt.date(2024, 2, 1)}
    w = trend_files.parse_trends_wide(files).collect()
    assert sorted((r.record_pos, r.keyword, r.trend_score) for r in w) == [
        (0, "bed 1.5 m", 2), (0, "gone", None), (0, "x", 5), (1, "gone", None)]


@pytest.mark.parametrize("body, readable", [
    ("[]", True),
    ("", False),
    ("   ", False),
    ('[{"date": "2024-02-01", "a": 1}', False),
    ('[{"date": "2024-02-01", "a": 1}] trailing', False),
    ("<html></html>", False),
    ('[{"date": "2024-02-01", "a": 1, "date": 7}]', False),
    ('[{"date": "2024-2-1", "a": 1}]', False),
    ('[{"date": "2024-02-01", "a": "7"}]', False),
    ("[{'date': '2024-02-01'}]", False),
    ('{"date": "2024-02-01", "keywords_interest": {"a": 1, "b": null}}', True),
    ('{"date": "2024-02-01", "keywords_interest": [1]}', False),
    ('{"date": "2024-02-30", "keywords_interest": {"a": 1}}', False),
    ('[1, 2]', False),
])
def test_quarantine_rules(spark, body, readable):
    bad = trend_files.quarantine_bad_trend_files(_files(spark, [body])).count()
    assert bad == (0 if readable else 1)


FENCE = "```"
REPLY_CASES = [
    ('{"1":"a","3":"c"}', [(250, "a"), (252, "c")]),
    ('["a","b"]', [(250, "a"), (251, "b")]),
    (FENCE + 'json {"2":"b"} ' + FENCE, [(251, "b")]),
    ('{"2":"b"} ' + FENCE, [(251, "b")]),
    (FENCE + ' {"2":"b"} ' + FENCE, []),
    ('{"x":"a","-1":"b","02":"c"}', [(251, "c")]),
    ('{"1":"a","1":"z"}', [(250, "a"), (250, "z")]),
    ('{"1":null}', [(250, None)]),
    ("42", []), ('{"1":"a",', []), ("{'1':'a'}", []), ('{"1":"a"} thanks', []), ("", []), (None, []),
    ('{"0":"a","4":"d"}', []),
    ('{"1":["a","b"]}', [(250, "a,b")]),
    ('  \n' + FENCE + 'json\n{"3": "é, ü"}\n' + FENCE + '  ', [(252, "é, ü")]),
]


@pytest.mark.parametrize("reply, expected", REPLY_CASES)
def test_reply_parsing(spark, reply, expected):
    df = spark.createDataFrame([(1, 250, 3, reply)], "reply_id bigint, batch_start bigint, batch_rows int, reply string")
    got = [(r.row_ord, r.seo_keyword) for r in replies.parse_model_replies(df).orderBy("entry_pos").collect()]
    assert got == expected


def test_repeated_key_last_wins_in_merge(spark):
    from trendmatch.operators.enrich import merge_reply_mappings
    df = spark.createDataFrame(
        [(1, dt.date(2024, 1, 1), 250, 3, 1, "m", '{"1":"a","1":"z"}', dt.datetime(2024, 1, 1))],
        "reply_id bigint, feed_date date, batch_start bigint, batch_rows int, attempt int, model string, "
        "reply string, received_at timestamp_ntz")
    assert [(r.row_ord, r.seo_keyword) for r in merge_reply_mappings(df).collect()] == [(250, "z")]


MATCHES = [
    ("2024-03-02", "FR", "Beds", "CEDAR", "lit", 55),
    ("2024-03-02", "FR", "Beds", "CEDAR", "chaise", 90),
    ("2024-03-02", "FR", "Beds", "ELM", "chaise", 90),
    ("2024-03-02", "FR", "Beds", None, "chaise", 90),
    ("2024-03-02", "FR", "Chairs", "ALDER", "chaise", 90),
    ("2024-03-02", "BE", "Chairs", "ALDER", "chaise", 10),
]


@pytest.fixture(scope="module")
def matches(spark):
    return spark.createDataFrame(
        MATCHES, "date string, geo string, category string, name string, matched_keyword string, trend_score bigint")


def test_product_interest_values(matches):
    got = {(r.geo, r.category, r.name): (r.avg_score, r.max_score, r.n) for r in reports.product_interest(matches).collect()}
    assert got == {("FR", "Beds", "CEDAR"): (72.5, 90, 2), ("FR", "Beds", "ELM"): (90.0, 90, 1), ("FR", "Beds", None): (90.0, 90, 1),
                   ("FR", "Chairs", "ALDER"): (90.0, 90, 1), ("BE", "Chairs", "ALDER"): (10.0, 10, 1)}


def test_category_rollup_values(matches):
    got = {(r.level, r.geo, r.category): (r["rows"], r.avg_score, r.max_score)
           for r in reports.category_interest_rollup(matches).collect()}
    assert got == {("category", "FR", "Beds"): (4, 81.25, 90), ("category", "FR", "Chairs"): (1, 90.0, 90),
                   ("category", "BE", "Chairs"): (1, 10.0, 10), ("geo", "FR", None): (5, 83.0, 90),
                   ("geo", "BE", None): (1, 10.0, 10), ("all", None, None): (6, 425 / 6, 90)}


def test_top_products_break_ties_by_name(matches):
    got = {(r.geo, r.category, r.rank): r.name for r in reports.top_products_per_category(matches, k=2).collect()}
    assert got == {("FR", "Beds", 1): "CEDAR", ("FR", "Beds", 2): "ELM", ("FR", "Chairs", 1): "ALDER", ("BE", "Chairs", 1): "ALDER"}


def test_response_grid_values(spark):
    before = RUN - dt.timedelta(days=1)
    early, late = dt.datetime(2024, 3, 2, 8), dt.datetime(2024, 3, 2, 9)
    rows = [(1, RUN, "FR", "lit", before, 10, early), (2, RUN, "FR", "lit", before, 20, late), (3, RUN, "FR", "lit", before, 30, late),
            (1, RUN, "FR", "tv", RUN, None, early), (1, RUN, "FR", "table", None, 5, early), (4, RUN, "BE", "lit", RUN, 7, early)]
    clean = spark.createDataFrame(rows, "request_id bigint, run_date date, geo string, term string, obs_date date, "
                                        "trend_score bigint, fetched_at timestamp_ntz")
    got = {(r.geo, r.obs_date, r.term): r.trend_score for r in merge_responses(clean).collect()}
    assert got == {("FR", before, "lit"): 30, ("FR", RUN, "lit"): None, ("FR", before, "tv"): None, ("FR", RUN, "tv"): None,
                   ("FR", before, "table"): None, ("FR", RUN, "table"): None, ("BE", RUN, "lit"): 7}
