"""Jobs over provider answers and the provider call log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmatch.operators import approx, provider, reports, scores, terms
from trendmatch.plans.inputs import (DEFAULT_GEO, clean_scores, latest_run_with_scores, parse_run_date,
                                     scores_with_repeats, snapshots)
from trendmatch.session import work_dir
from trendmatch.sinks.upsert import Ledger, has_table, read_store, upsert
from trendmatch.sources.tables import read_table

LATEST_COLUMNS = ["geo", "term", "obs_date", "trend_score", "fetched_at", "request_id"]


def clean_interest_scores(spark: SparkSession, root: str) -> DataFrame:
    """Distinct provider rows, lower-case terms, BIGINT scores, no partial flag."""
    return clean_scores(spark, root)


def lookback_scores(spark: SparkSession, root: str, days: int = 1) -> DataFrame:
    """Provider rows observed on their run date or up to ``days`` before."""
    return scores.lookback_scores(clean_scores(spark, root), days)


def latest_interest_scores(spark: SparkSession, root: str) -> DataFrame:
    """One current score per (geo, term, obs_date): the latest non-NULL delivery.

    A repeated delivery cannot change the latest row, so repeats are not removed first.
    """
    return scores.latest_scores(scores_with_repeats(spark, root)).select(*LATEST_COLUMNS)


def keyword_score_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per (geo, term): counts, range, mean and observed days of delivered scores."""
    return scores.keyword_score_stats(clean_scores(spark, root))


def keyword_trend_change(spark: SparkSession, root: str) -> DataFrame:
    """Day-over-day score change of each term within each request."""
    return scores.keyword_trend_change(clean_scores(spark, root))


def late_interest_rows(spark: SparkSession, root: str) -> DataFrame:
    """Per (run_date, geo): rows delivered after the run's day was over."""
    return scores.late_interest_rows(clean_scores(spark, root))


def restated_scores(spark: SparkSession, root: str) -> DataFrame:
    """Market-term-days delivered with more than one distinct score (repeats cannot change the result)."""
    return scores.restated_scores(scores_with_repeats(spark, root))


def merge_responses(spark: SparkSession, root: str) -> DataFrame:
    """Per run and market, the day-by-term grid of latest delivered scores (gaps NULL).

    Repeated deliveries cannot change the grid or a cell's latest score, so they are not removed first.
    """
    return scores.merge_responses(scores_with_repeats(spark, root))


def pivot_trends(spark: SparkSession, root: str, run_date=None, geo: str = DEFAULT_GEO) -> DataFrame:
    """One run's scores as one row per observed day and one column per selected term.

    The columns are the run's selected search terms (at most 25 by
    construction), read first so the pivot is planned with explicit columns;
    a term without scores gives a column of NULLs.  Default run: the latest
    stored run with provider rows for ``geo``.
    """
    day = parse_run_date(run_date) if run_date is not None else latest_run_with_scores(spark, root, geo)
    selected = terms.select_search_terms(snapshots(spark, root).where(F.col("run_date") == F.lit(day)))
    term_list = sorted(r["term"] for r in selected.select("term").collect())
    clean = scores_with_repeats(spark, root).where((F.col("geo") == geo) & (F.col("run_date") == F.lit(day)))
    grid = scores.merge_responses(clean).where(F.col("term").isin(term_list))
    return scores.pivot_scores(grid, term_list)


def provider_retry_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per provider request: attempts, rate limits, waits, final outcome and whether scores arrived."""
    out = provider.provider_retry_audit(read_table(spark, root, "provider_calls"),
                                        read_table(spark, root, "interest_scores"))
    return out.drop("calls")


def rate_limit_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per (run_date, geo): how often the provider rate-limited and how many requests were given up."""
    return provider.rate_limit_daily(read_table(spark, root, "provider_calls"))


def approx_distinct_terms_per_geo(spark: SparkSession, root: str) -> DataFrame:
    """Per geo: exact rows and an estimate of distinct terms."""
    return approx.approx_distinct_terms(clean_scores(spark, root))


def approx_score_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per (geo, term): approximate median and 90th percentile of delivered scores."""
    return approx.approx_score_quantiles(clean_scores(spark, root))


def merge_interest_history(spark: SparkSession, root: str, store: str | None = None,
                           runs_per_merge: int = 128) -> DataFrame:
    """Merge each run's scores into a history table keyed by (geo, term, obs_date).

    Run dates are merged in order, ``runs_per_merge`` at a time, as keyed
    upserts where the later (fetched_at, request_id) wins.  A ledger records each
    merged run date with its number of rows and latest fetch, so a restarted job
    resumes after the last merged group, and a run date that has got more
    answers since is merged again.  Returns the history table.
    """
    store = store or work_dir(spark, "interest_history")
    clean = scores_with_repeats(spark, root).where(F.col("trend_score").isNotNull())
    ledger = Ledger(spark, store + "/_ledger", "run_date date, rows bigint, latest timestamp_ntz")
    state = clean.groupBy("run_date").agg(F.count("*").alias("rows"), F.max("fetched_at").alias("latest"))
    pending = state.join(ledger.done(), ["run_date", "rows", "latest"], "left_anti").orderBy("run_date").collect()
    for i in range(0, len(pending), runs_per_merge):
        part = pending[i:i + runs_per_merge]
        group = [r["run_date"] for r in part]
        batch = clean.where(F.col("run_date").isin(group)).select(*LATEST_COLUMNS)
        upsert(batch, store + "/table", ["geo", "term", "obs_date"], ["fetched_at", "request_id"])
        ledger.record(spark.createDataFrame(part, ledger.schema))
    if not has_table(spark, store + "/table"):
        return spark.createDataFrame([], "geo string, term string, obs_date date, trend_score bigint, "
                                         "fetched_at timestamp_ntz, request_id bigint")
    return read_store(spark, store + "/table", LATEST_COLUMNS)


def selected_term_coverage(spark: SparkSession, root: str, days: int = 1) -> DataFrame:
    """Per run and market asked: selected terms, how many got provider rows in the window, how many a score.

    Markets of which nothing came back show 0.
    """
    asked = read_table(spark, root, "provider_calls").select("run_date", "geo").distinct()
    selection = terms.select_search_terms(snapshots(spark, root)).select("run_date", "term")
    return reports.selected_term_coverage(
        selection, scores.lookback_scores(scores_with_repeats(spark, root), days), asked)


def request_scale_check(spark: SparkSession, root: str) -> DataFrame:
    """Per provider request: terms, scored rows, top score and whether the request is scaled to 100."""
    return scores.request_scale_check(clean_scores(spark, root))
