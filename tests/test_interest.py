"""Scaled interest, forecasts and phrases against plain loops and hand-worked values."""

import datetime as dt
import re

import pytest

from trendmatch.operators import forecast, interest, phrases

WORD = re.compile(r"[^\W_]+")
DAY = dt.date(2025, 3, 1)
SCORES = ("request_id long, run_date date, geo string, term string, obs_date date, score double, is_partial boolean, "
          "fetched_at timestamp_ntz")


def answers(spark, rows):
    at = dt.datetime(2025, 3, 2)
    return spark.createDataFrame([(r, DAY, "FR", t, DAY, s, False, at) for r, t, s in rows], SCORES)


def test_scores_are_scaled_by_the_anchor(spark):
    rows = answers(spark, [(1, "lit", 50.0), (1, "Sofa", 100.0), (2, "LIT", 100.0), (2, "sofa", 40.0), (2, "sofa", 40.0),
                           (3, "sofa", 90.0), (4, "lit", 0.0), (4, "sofa", 9.0), (5, "lit", None), (5, "table", 5.0)])
    got = {r["term"]: (r["relative_interest"], r["requests"]) for r in interest.anchor_scaled_scores(rows, "Lit").collect()}
    assert got == {"lit": (100.0, 2), "sofa": ((200 + 40) / 2, 2)}
    # four requests hold sofa and as many lit: the first by code point
    assert interest.most_asked_term(rows) == "lit"
    assert interest.most_asked_term(rows.union(answers(spark, [(6, "sofa", 1.0)]))) == "sofa"
    assert interest.anchor_scaled_scores(rows.limit(0)).count() == 0


def test_more_scores_are_dealt_over_more_tasks(spark, monkeypatch):
    rows = answers(spark, [(r, t, s) for r in range(20) for t, s in (("lit", 50.0), ("sofa", 100.0))])
    monkeypatch.setattr(interest, "TASK_ROWS", 4)
    found = interest.anchor_scaled_scores(rows, "lit")
    assert re.search(r"hashpartitioning\(request_id#\d+L, 11\)", found._jdf.queryExecution().executedPlan().toString())
    assert {r["term"]: (r["relative_interest"], r["requests"]) for r in found.collect()} == {"lit": (100.0, 20), "sofa": (200.0, 20)}


def test_requests_per_term_are_counted_in_more_tasks_for_more_scores(spark, monkeypatch):
    rows = answers(spark, [(r, t, 50.0) for r in range(20) for t in ("lit", "LIT", "sofa")[r % 2:]])
    monkeypatch.setattr(interest, "TASK_ROWS", 5)
    found = interest.requests_per_term(rows)
    plan = found._jdf.queryExecution().executedPlan().toString()
    dealt = re.search(r"hashpartitioning\(request_id#\d+L, 11\)", plan)
    assert dealt and "Aggregate" not in plan[dealt.end():]  # nothing is gathered while the files are read
    assert {r["term"]: r["requests"] for r in found.collect()} == {"lit": 20, "sofa": 20}


def test_rows_are_divided_before_they_are_dealt_over_many_tasks(spark, monkeypatch):
    rows = answers(spark, [(r, t, s) for r in range(20) for t, s in (("lit", 50.0), ("sofa", 100.0))])
    monkeypatch.setattr(interest, "TASK_ROWS", 4)
    for most, steps in ((11, ["11"]), (3, ["11", "3"])):
        monkeypatch.setattr(interest, "DIRECT_TASKS", most)
        found = interest.anchor_scaled_scores(rows, "lit")
        for dealt in (found, interest.requests_per_term(rows)):
            plan = dealt._jdf.queryExecution().executedPlan().toString()
            assert re.findall(r"hashpartitioning\(request_id#\d+L, (\d+)\)", plan) == steps
        assert {r["term"]: (r["relative_interest"], r["requests"]) for r in found.collect()} == {"lit": (100.0, 20), "sofa": (200.0, 20)}


def series(spark, values, geo="FR", term="lit"):
    return spark.createDataFrame([(geo, term, DAY + dt.timedelta(days=n), float(v), 1) for n, v in values],
                                 "geo string, term string, obs_date date, relative_interest double, requests long")


def test_later_values_change_no_forecast(spark):
    past = [(n, 10 + n % 3) for n in range(70)]
    last = DAY + dt.timedelta(days=97)
    one = series(spark, past + [(n, 11) for n in range(70, 98)]).union(series(spark, [(80, 5), (97, 5)], term="new"))
    other = series(spark, past + [(n, 500 + n) for n in range(70, 98)])
    found = [{r["obs_date"]: r["forecast"] for r in forecast.backtest(s, last).collect()} for s in (one, other)]
    assert found[0] == found[1] and len(found[0]) == 28 and set(found[0].values()) == {11.0}
    coming = forecast.coming_weeks(one, last).filter("term = 'lit'").collect()
    assert {r["obs_date"] for r in coming} == {last + dt.timedelta(days=n) for n in range(1, 29)}


def test_the_best_window_is_taken(spark):
    # a step up eight weeks ago: the last weeks say more than all days do
    jump = series(spark, [(n, 5 if n < 100 else 50) for n in range(160)])
    assert {r["forecast"] for r in forecast.backtest(jump, DAY + dt.timedelta(days=159)).collect()} == {50.0}


def mentions(text, term):
    text, term = (WORD.findall((x or "").lower()) for x in (text, term))
    return bool(term) and any(text[n:n + len(term)] == term for n in range(len(text)))


def test_missed_terms_equal_a_plain_loop(spark):
    texts = [None, "", "Un lit, bébé! Et LITERIE", "lit-bébé lit", "table de nuit / table  de\nchevet", "canapé d'angle", "d angle"]
    keywords = [None, "lit", "Lit BÉBÉ", "table", "canapé"]
    lines = [(n, "a", t, k) for n, (t, k) in enumerate((t, k) for t in texts for k in keywords)]
    terms = ["lit", "lit bébé", "lit bebe", "table de", "de nuit table", "d'angle", "...", "", "literie"]
    enriched = spark.createDataFrame(lines, "row_ord long, article_no string, short_description string, seo_keyword string")
    found = phrases.missed_search_terms(enriched, spark.createDataFrame([(t, 1.0) for t in terms], "term string, relative_interest double"))
    assert sorted((r["row_ord"], r["term"]) for r in found.collect()) == sorted(
        (n, t) for n, _, text, k in lines for t in terms if mentions(text, t) and not mentions(k, t))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Cross" not in plan and "Join Inner, (_phrase" in plan
    assert phrases.missed_search_terms(enriched, spark.createDataFrame([], "term string")).count() == 0


@pytest.mark.parametrize("few", [100, 0])
def test_phrases_of_all_lines_are_never_broadcast(spark, monkeypatch, few):
    monkeypatch.setattr(phrases, "FEW_TERMS", few)
    # by Spark's estimate, these lines are small and the terms are not
    lines = spark.range(3).selectExpr("id as row_ord", "'a' as article_no", "'un lit double' as short_description", "'sofa' as seo_keyword")
    found = phrases.missed_search_terms(lines, spark.createDataFrame([("lit",), ("sofa",)], "term string"))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "BuildLeft" not in plan and ("BuildRight" if few else "SortMergeJoin") in plan
    assert sorted((r["row_ord"], r["term"]) for r in found.collect()) == [(n, "lit") for n in range(3)]


def test_suggestions(spark):
    lines = [(n, f"{k} confortable, modèle {n}", k) for n, k in enumerate(["lit double", "table basse", "lit double", "chaise"] * 15)]
    lines += [(100, "Une TABLE basse en pin", None), (101, "modèle inconnu", " , "), (102, None, None), (103, "", None), (110, "chaise", "x")]
    enriched = spark.createDataFrame(lines, "row_ord long, short_description string, seo_keyword string")
    got = {r["row_ord"]: tuple(r)[1:] for r in phrases.suggest_keywords(enriched).collect()}
    assert set(got) == {0, 10, 20, 30, 40, 50, 100, 101, 103, 110}
    assert all(actual == suggested for held, actual, suggested in (got[n] for n in range(0, 60, 10)))
    assert got[100] == (False, None, "table basse") and got[103] == (False, None, "lit double") and got[110] == (True, "x", "chaise")
    assert phrases.suggest_keywords(enriched.filter("row_ord = 100")).collect()[0]["suggested"] is None


@pytest.mark.parametrize("job", ["forecast_interest", "missed_search_terms", "suggest_missing_keywords"])
def test_jobs_run_on_odd_tables(spark, odd, job):
    from trendmatch.plans import interest as jobs

    found = getattr(jobs, job)(spark, odd)
    keys = [c for c in ("geo", "row_ord", "term", "obs_date") if c in found.columns]
    assert found.count() == found.select(*keys).distinct().count() > 0
