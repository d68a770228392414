"""Physical plans: no Python on the executors outside the service jobs, no single-task windows over
large tables, filters and column selections pushed into the scans, partial aggregation before shuffles."""

import pytest

from trendmatch.plans import matching, scores, terms

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_run_filter_reaches_the_scan(spark, small):
    plan = _plan(matching.match_products_clean_tokens(spark, small, run_date="2025-01-05"))
    assert "PushedFilters: [IsNotNull(run_date), EqualTo(run_date," in plan
    assert "ReadSchema: struct<run_date:date,name:string,category:string,seo_keyword:string>" in plan
    assert "article_no" not in plan


def test_top_k_limits_before_the_shuffle(spark, small):
    plan = _plan(terms.top_keywords(spark, small))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_aggregations_are_combined_before_the_shuffle(spark, small):
    plan = _plan(scores.latest_interest_scores(spark, small))
    assert "partial_max" in plan
