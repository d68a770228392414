"""Jobs over stored catalog runs: keyword tokens and search-term selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmatch.operators import approx, terms
from trendmatch.plans.inputs import parse_run_date, snapshots


def clean_keyword_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned lower-case keyword tokens of every stored catalog row."""
    return terms.clean_keyword_tokens(snapshots(spark, root))


def raw_keyword_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Raw lower-case tokens (split on ',' only) of every stored catalog row."""
    return terms.raw_keyword_tokens(snapshots(spark, root))


def keyword_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per run, occurrences of each clean keyword of 3+ code points and where it first occurs."""
    return terms.keyword_counts(terms.clean_keyword_tokens(snapshots(spark, root)))


def top_keywords(spark: SparkSession, root: str, k: int = terms.TOP_KEYWORDS) -> DataFrame:
    """Per run, the k most frequent clean keywords, ties to the first seen."""
    return terms.top_keywords(keyword_counts(spark, root), k)


def first_categories(spark: SparkSession, root: str, k: int = terms.FIRST_CATEGORIES) -> DataFrame:
    """Per run, the first k distinct lower-cased categories in catalog order."""
    return terms.first_categories(snapshots(spark, root), k)


def term_selection_history(spark: SparkSession, root: str) -> DataFrame:
    """The search terms of every stored run, each run computed from its own snapshot."""
    return terms.select_search_terms(snapshots(spark, root))


def select_search_terms(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """One run's search terms (at most 25) cut into requests of 5; default run: the latest stored."""
    snap = snapshots(spark, root)
    if run_date is None:
        run_date = snap.agg(F.max("run_date")).first()[0]
    day = parse_run_date(run_date)
    return terms.select_search_terms(snap.where(F.col("run_date") == F.lit(day)))


def term_churn_between_runs(spark: SparkSession, root: str) -> DataFrame:
    """Terms added to or dropped from the selection between consecutive stored runs."""
    snap = snapshots(spark, root)
    return terms.term_churn(terms.select_search_terms(snap), snap.select("run_date"))


def approx_top_catalog_keywords(spark: SparkSession, root: str, share: float = 0.005) -> DataFrame:
    """Keywords holding at least ``share`` of all clean tokens (3+ code points) over all runs."""
    toks = terms.clean_keyword_tokens(snapshots(spark, root)).where(F.length("term") >= terms.MIN_TERM_LENGTH)
    return approx.heavy_hitters(toks, share)
