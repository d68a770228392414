"""Keyword tokens and search-term selection.

Two tokenizers exist on purpose.  Term selection uses *clean* tokens
(brackets and apostrophes deleted, white space stripped, lower case, empty
pieces dropped); the product/score join uses *raw* tokens (lower case and a
split on ',', nothing else).  Both keep repeated tokens.

Selection per run: the 20 most frequent clean keywords (ties to the one seen
first) and the first 5 distinct lower-cased categories in catalog order, each
limited before a distinct union, sorted by code point and cut into provider
requests of 5 terms.  Top-k steps use ``row_number`` windows with a constant
limit, which Spark plans as a partial per-task limit before the shuffle, so a
run's many distinct terms are never sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendmatch.functions.text import clean_keyword_cell, ustrip

TOP_KEYWORDS = 20
FIRST_CATEGORIES = 5
MIN_TERM_LENGTH = 3
REQUEST_SIZE = 5


def clean_keyword_tokens(catalog: DataFrame, column: str = "seo_keyword",
                         keys: tuple[str, ...] = ("run_date", "row_ord")) -> DataFrame:
    """One row per kept clean piece: keys, pos (1-based, counted before dropping), term."""
    pieces = catalog.select(*keys, F.posexplode(F.split(clean_keyword_cell(F.col(column)), ",")).alias("pos", "_p"))
    return (pieces.select(*keys, (F.col("pos") + 1).cast("int").alias("pos"), F.lower(ustrip(F.col("_p"))).alias("term"))
            .where(F.col("term") != ""))


def raw_keyword_tokens(catalog: DataFrame, column: str = "seo_keyword",
                       keys: tuple[str, ...] = ("run_date", "row_ord")) -> DataFrame:
    """One row per raw piece: keys, pos (1-based), token; an empty cell gives one empty token."""
    return (catalog.select(*keys, F.posexplode(F.split(F.lower(F.col(column)), ",")).alias("pos", "token"))
            .select(*keys, (F.col("pos") + 1).cast("int").alias("pos"), "token"))


def keyword_counts(clean_tokens: DataFrame, min_len: int = MIN_TERM_LENGTH) -> DataFrame:
    """Per (run_date, term): occurrences n and the first (row_ord, pos) where it occurs."""
    first = F.min(F.struct("row_ord", "pos"))
    return (clean_tokens.where(F.length("term") >= min_len)
            .groupBy("run_date", "term")
            .agg(F.count(F.lit(1)).alias("n"), first.alias("_f"))
            .select("run_date", "term", "n", F.col("_f.row_ord").alias("first_row_ord"),
                    F.col("_f.pos").alias("first_pos")))


def top_keywords(counts: DataFrame, k: int = TOP_KEYWORDS) -> DataFrame:
    """Per run, the k most frequent terms; ties go to the one seen first."""
    w = Window.partitionBy("run_date").orderBy(F.desc("n"), "first_row_ord", "first_pos", "term")
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("run_date", F.col("rank").cast("int").alias("rank"), "term", "n"))


def distinct_categories(catalog: DataFrame) -> DataFrame:
    """Per run, each distinct lower-cased category with the smallest row_ord carrying it."""
    return (catalog.where(F.col("category").isNotNull())
            .groupBy("run_date", F.lower("category").alias("category_term"))
            .agg(F.min("row_ord").alias("first_row_ord")))


def first_categories(catalog: DataFrame, k: int = FIRST_CATEGORIES, min_len: int = MIN_TERM_LENGTH) -> DataFrame:
    """Per run, the first k distinct lower-cased categories in catalog order (not the most frequent)."""
    cats = distinct_categories(catalog).where(F.length("category_term") >= min_len)
    w = Window.partitionBy("run_date").orderBy("first_row_ord", "category_term")
    return (cats.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("run_date", F.col("rank").cast("int").alias("rank"), "category_term", "first_row_ord"))


def select_search_terms(catalog: DataFrame, k_keywords: int = TOP_KEYWORDS, k_categories: int = FIRST_CATEGORIES,
                        request_size: int = REQUEST_SIZE) -> DataFrame:
    """Per run: run_date, term, term_ord (code-point order), request_id = term_ord div request_size."""
    kw = top_keywords(keyword_counts(clean_keyword_tokens(catalog)), k_keywords).select("run_date", "term")
    cats = first_categories(catalog, k_categories).select("run_date", F.col("category_term").alias("term"))
    terms = kw.unionByName(cats).distinct()
    w = Window.partitionBy("run_date").orderBy("term")
    terms = terms.withColumn("term_ord", (F.row_number().over(w) - 1).cast("bigint"))
    return terms.select("run_date", "term", "term_ord",
                        F.floor(F.col("term_ord") / request_size).cast("bigint").alias("request_id"))


def selected_kinds(counts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per run, each selected term and why it was selected: as ``keyword``, as ``category`` or as ``both``.

    ``counts`` are the run's keyword counts.
    """
    kw = top_keywords(counts).select("run_date", "term", F.lit("keyword").alias("kind"))
    cats = first_categories(catalog).select("run_date", F.col("category_term").alias("term"), F.lit("category").alias("kind"))
    return kw.unionByName(cats).groupBy("run_date", "term").agg(
        F.when(F.count(F.lit(1)) > 1, F.lit("both")).otherwise(F.min("kind")).alias("kind"))


def term_churn(selection: DataFrame, run_dates: DataFrame) -> DataFrame:
    """Terms added or dropped between each run date and the latest earlier one.

    ``run_dates`` holds the distinct run dates on record (one small row each).
    """
    w = Window.orderBy("run_date")
    pairs = run_dates.select("run_date").distinct().withColumn("prev_run_date", F.lag("run_date").over(w))
    cur = selection.select("run_date", "term")
    prev = selection.select(F.col("run_date").alias("prev_run_date"), F.col("term"))
    with_prev = cur.join(pairs, "run_date")
    added = with_prev.join(prev, ["prev_run_date", "term"], "left_anti").select(
        "run_date", "term", F.lit("added").alias("change"))
    dropped = (prev.join(pairs.where(F.col("prev_run_date").isNotNull()), "prev_run_date")
               .join(cur, ["run_date", "term"], "left_anti")
               .select("run_date", "term", F.lit("dropped").alias("change")))
    return added.unionByName(dropped)
