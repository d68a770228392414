"""Products joined to the interest scores of their keywords.

The product side is the large one: every stored catalog row explodes into
its keyword tokens.  The score side is one trend file per run and market.
The join is an equi-join on (run_date, token); Spark's adaptive execution
measures the score side at run time and broadcasts it when it is small, and
otherwise keeps a shuffle join whose skewed partitions (the hottest keyword)
it splits.  No size is assumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendmatch.operators.terms import clean_keyword_tokens, raw_keyword_tokens

COMBINED_COLUMNS = ["name", "category", "seo_keyword", "matched_keyword", "trend_score", "date"]


def _score_keys(scores: DataFrame, key_cols: list[str]) -> DataFrame:
    return scores.select(*key_cols, F.lower("keyword").alias("_key"), "date", "trend_score")


def join_keywords_scores(catalog: DataFrame, scores: DataFrame) -> DataFrame:
    """Left join of every raw token of each run to that run's score rows (no date condition).

    ``catalog``: stored catalog rows (run_date, row_ord, seo_keyword).
    ``scores``: long rows (run_date, keyword, date, trend_score) of one market.
    Output: run_date, row_ord, pos, token, date, trend_score; unmatched tokens keep NULLs.
    """
    tokens = raw_keyword_tokens(catalog)
    sc = _score_keys(scores, ["run_date"])
    joined = tokens.join(sc, (tokens["run_date"] == sc["run_date"]) & (tokens["token"] == sc["_key"]), "left")
    return joined.select(tokens["run_date"], "row_ord", "pos", "token", "date", "trend_score")


def match_products(catalog: DataFrame, scores: DataFrame, tokenizer: str = "raw",
                   score_keys: tuple[str, ...] = ("run_date",), keep: tuple[str, ...] = ()) -> DataFrame:
    """Give each product row the non-NULL scores of its keyword tokens.

    ``scores`` holds run_date, keyword, date (the observed day), trend_score and
    any extra ``score_keys`` (e.g. geo).  One output row per (product row,
    token, matching score row); repeats stay.  ``date`` is the run date as
    yyyy-MM-dd text, so the observed day is not in the output.  With
    ``tokenizer="clean"`` the tokens are the cleaned form used to pick terms.
    """
    base = catalog.select("run_date", "row_ord", "name", "category", "seo_keyword")
    if tokenizer == "raw":
        tokens = raw_keyword_tokens(base, keys=("run_date", "row_ord", "name", "category", "seo_keyword"))
    elif tokenizer == "clean":
        tokens = clean_keyword_tokens(base, keys=("run_date", "row_ord", "name", "category", "seo_keyword")) \
            .withColumnRenamed("term", "token")
    else:
        raise ValueError("tokenizer must be 'raw' or 'clean'")
    extra = [k for k in score_keys if k != "run_date"]
    sc = (scores.where(F.col("trend_score").isNotNull())
          .select("run_date", *extra, F.lower("keyword").alias("token"), F.col("trend_score")))
    joined = tokens.join(sc, ["run_date", "token"], "inner")
    return joined.select(
        *extra, *keep, "row_ord", "run_date",
        "name", "category", F.lower("seo_keyword").alias("seo_keyword"),
        F.col("token").alias("matched_keyword"), "trend_score",
        F.date_format("run_date", "yyyy-MM-dd").alias("date"))


def unmatched_keywords(catalog: DataFrame, scores: DataFrame, min_len: int = 3) -> DataFrame:
    """Clean keywords of the catalog with no non-NULL score, with product and occurrence counts."""
    terms = clean_keyword_tokens(catalog).where(F.length("term") >= min_len)
    scored = (scores.where(F.col("trend_score").isNotNull())
              .select("run_date", F.lower("keyword").alias("term")).distinct())
    return (terms.join(scored, ["run_date", "term"], "left_anti")
            .groupBy("term").agg(F.countDistinct("row_ord").alias("products"),
                                 F.count(F.lit(1)).alias("occurrences")))


def products_without_match(catalog: DataFrame, scores: DataFrame) -> DataFrame:
    """Stored catalog rows none of whose raw tokens found a non-NULL score (NULL keywords included)."""
    matched = match_products(catalog, scores).select("run_date", "row_ord").distinct()
    return (catalog.join(matched, ["run_date", "row_ord"], "left_anti")
            .select("row_ord", "article_no", "name", "category", "seo_keyword"))
