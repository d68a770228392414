"""Jobs on interest that can be compared across requests, and what they say about the catalog."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmatch.operators import forecast, interest, phrases, relevance, reports, spelling
from trendmatch.operators.terms import MIN_TERM_LENGTH, clean_keyword_tokens, keyword_counts, selected_kinds
from trendmatch.plans.enrichment import enriched_catalog
from trendmatch.plans.inputs import DEFAULT_GEO, active_markets, clean_scores, feed, formatted_trends, snapshots
from trendmatch.session import checkpoint_root, work_dir
from trendmatch.sinks.upsert import best_per_key
from trendmatch.sources.tables import read_table


def anchor_scaled_scores(spark: SparkSession, root: str, anchor: str | None = None) -> DataFrame:
    """Interest per market, term and day in percent of an anchor term's, by default the one that most requests hold."""
    return interest.anchor_scaled_scores(read_table(spark, root, "interest_scores"), anchor)


def _latest_run(spark: SparkSession, root: str) -> DataFrame:
    runs = snapshots(spark, root)
    return runs.where(F.col("run_date") == F.lit(runs.agg(F.max("run_date")).first()[0]))


def catalog_interest_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Per run and market, whether the catalog carries more products for the terms that are searched more."""
    return interest.catalog_interest_correlation(snapshots(spark, root), anchor_scaled_scores(spark, root))


def category_seasonality(spark: SparkSession, root: str) -> DataFrame:
    """Per market and category of the latest catalog, the months in which its keywords are searched most."""
    return interest.category_seasonality(_latest_run(spark, root), anchor_scaled_scores(spark, root))


def interest_spikes(spark: SparkSession, root: str) -> DataFrame:
    """Days on which a term was searched at least twice as much as in the four weeks before."""
    scores = read_table(spark, root, "interest_scores")
    anchor = interest.most_asked_term(scores)
    return interest.interest_spikes(_latest_run(spark, root), interest.anchor_scaled_scores(scores, anchor), anchor)


def missed_search_terms(spark: SparkSession, root: str, geo: str = DEFAULT_GEO) -> DataFrame:
    """Feed lines whose description mentions a term searched in ``geo`` that their keyword lacks, with its interest."""
    scored = clean_scores(spark, root).where((F.col("geo") == geo) & F.col("trend_score").isNotNull()).select("term").distinct()
    means = interest.mean_interest(anchor_scaled_scores(spark, root).where(F.col("geo") == geo)).drop("geo")
    terms = scored.join(means, "term", "left").checkpoint(eager=True)
    return phrases.missed_search_terms(enriched_catalog(spark, root), terms)


def suggest_missing_keywords(spark: SparkSession, root: str) -> DataFrame:
    """A keyword for each described feed line that the model left without one, and for held-out lines to judge by."""
    checkpoint_root(spark)
    return phrases.suggest_keywords(enriched_catalog(spark, root).checkpoint(eager=True))


def forecast_interest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store each term's forecast for the next four weeks in ``out``; returns forecasts of the last four beside what came."""
    checkpoint_root(spark)
    scores = read_table(spark, root, "interest_scores")
    anchor = interest.most_asked_term(scores)
    scaled = interest.anchor_scaled_scores(scores, anchor).checkpoint(eager=True)
    last_day = scaled.agg(F.max("obs_date")).first()[0]
    path = os.path.join(out or work_dir(spark, "forecasts"), "next_weeks")
    if last_day is None:
        return scaled.selectExpr("geo", "term", "obs_date", "relative_interest as actual", "relative_interest as forecast")
    series = scaled.where(F.col("term") != F.lit(anchor))
    forecast.coming_weeks(series, last_day).write.mode("overwrite").parquet(path)
    return forecast.backtest(series, last_day)

def _latest_keywords(spark: SparkSession, root: str) -> DataFrame:
    """The latest catalog's keywords, with the number of products that carry each."""
    tokens = clean_keyword_tokens(_latest_run(spark, root)).where(F.length("term") >= MIN_TERM_LENGTH)
    return tokens.groupBy("term").agg(F.countDistinct("row_ord").alias("products"))


def plan_score_requests(spark: SparkSession, root: str) -> DataFrame:
    """Requests that get every catalog keyword scored in every active market on the anchor's scale, longest unscored first."""
    scores = read_table(spark, root, "interest_scores")
    anchor = interest.most_asked_term(scores)
    keywords = _latest_keywords(spark, root).where(~F.col("term").eqNullSafe(F.lit(anchor)))
    last = (scores.where(F.col("score").isNotNull()).groupBy("geo", F.lower("term").alias("term"))
            .agg(F.max("obs_date").alias("last_scored")))
    return interest.plan_score_requests(active_markets(spark, root, keywords), last)


def closest_scored_terms(spark: SparkSession, root: str) -> DataFrame:
    """For each catalog keyword and active market without interest, the scored term spelled most like it, to repair spellings."""
    checkpoint_root(spark)
    scored = interest.mean_interest(anchor_scaled_scores(spark, root)).checkpoint(eager=True)
    keywords = active_markets(spark, root, _latest_keywords(spark, root).select("term"))
    return spelling.closest_terms(keywords.join(scored, ["geo", "term"], "left_anti").select("geo", "term"), scored)


def landing_products(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """For each searched term, the ``k`` current products whose name, category and description fit it best."""
    terms = read_table(spark, root, "interest_scores").select(F.lower("term").alias("term")).distinct()
    current = best_per_key(feed(spark, root), ["article_no"], ["feed_date", "row_ord"])
    texts = current.select("article_no", F.concat_ws(" ", "name", "category", "short_description").alias("text"))
    return relevance.best_texts(terms, texts, k)


def keyword_interest_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Per run and market, how the selected terms that are categories score against those that are keywords."""
    catalog = snapshots(spark, root)
    kinds = selected_kinds(keyword_counts(clean_keyword_tokens(catalog)), catalog)
    pairs = read_table(spark, root, "trend_files").select("run_date", "geo").distinct()
    return reports.keyword_interest_by_category(kinds, pairs, formatted_trends(spark, root))
