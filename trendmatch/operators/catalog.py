"""Catalog maintenance: current products, changes between runs, duplicate listings, review samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendmatch.operators.ordering import with_dense_index
from trendmatch.sources.feed import FEED_COLUMNS


def catalog_changes(snapshots: DataFrame) -> DataFrame:
    """Per article and run: what changed since the article's latest earlier run.

    An article is represented in a run by its row with the smallest row_ord.
    The window is partitioned by article, so a group holds one row per run.
    """
    rep = (snapshots.groupBy("article_no", "run_date")
           .agg(F.min(F.struct("row_ord", "name", "category", "seo_keyword")).alias("_r"))
           .select("article_no", "run_date", "_r.name", "_r.category", "_r.seo_keyword"))
    w = Window.partitionBy("article_no").orderBy("run_date")
    prev = rep.select(
        "*",
        F.lag("run_date").over(w).alias("prev_run_date"),
        F.lag("name").over(w).alias("_pn"),
        F.lag("category").over(w).alias("_pc"),
        F.lag("seo_keyword").over(w).alias("prev_seo_keyword"))
    out = prev.where(F.col("prev_run_date").isNotNull()).select(
        "article_no", "run_date", "prev_run_date",
        (~F.col("name").eqNullSafe(F.col("_pn"))).alias("name_changed"),
        (~F.col("category").eqNullSafe(F.col("_pc"))).alias("category_changed"),
        (~F.col("seo_keyword").eqNullSafe(F.col("prev_seo_keyword"))).alias("keyword_changed"),
        "seo_keyword", "prev_seo_keyword")
    return out.where(F.col("name_changed") | F.col("category_changed") | F.col("keyword_changed"))


def duplicate_listings(feed: DataFrame) -> DataFrame:
    """Articles on two or more feed lines, with how their copies differ."""
    return (feed.groupBy("article_no").agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("short_description").alias("distinct_descriptions"),
        F.countDistinct("price").alias("distinct_prices"),
        F.min("row_ord").alias("first_row_ord"),
        F.max("row_ord").alias("last_row_ord"),
        F.min("feed_date").alias("first_feed_date"),
        F.max("feed_date").alias("last_feed_date"),
    ).where(F.col("lines") >= 2))


def sample_per_category(feed: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Exactly max(1, round(fraction * c)) random lines of each category of c lines.

    Each line gets a seeded hash as its random key; lines are ranked by
    (category, key) with ``with_dense_index`` (range-partitioned, so the
    largest category is spread over many tasks) and the first k of each
    category are kept.  Only these keys are sorted, not the lines.  Same seed and input, same rows.
    """
    keyed = feed.select("category", "row_ord", F.xxhash64(F.lit(seed), F.col("row_ord")).alias("_r"))
    sizes = keyed.groupBy("category").agg(F.count(F.lit(1)).alias("_c"))
    ranked = with_dense_index(keyed, [F.col("category").asc_nulls_first(), "_r", "row_ord"], "_g")
    starts = ranked.groupBy("category").agg(F.min("_g").alias("_start"))
    keep = F.greatest(F.lit(1), F.round(F.lit(fraction) * F.col("_c")).cast("bigint"))
    joined = (ranked.join(starts, ranked["category"].eqNullSafe(starts["category"]))
              .drop(starts["category"]))
    joined = joined.join(sizes, joined["category"].eqNullSafe(sizes["category"])).drop(sizes["category"])
    chosen = joined.where(F.col("_g") - F.col("_start") < keep)
    return feed.join(chosen.select("row_ord"), "row_ord", "left_semi").select(*FEED_COLUMNS)
