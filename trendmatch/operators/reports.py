"""Dashboard tables over matched rows.

Scores of different provider requests are on different scales; these
reports average them as delivered and say so rather than rescale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendmatch.operators.terms import MIN_TERM_LENGTH, clean_keyword_tokens, raw_keyword_tokens, selected_kinds


def keyword_timeline(matches: DataFrame) -> DataFrame:
    """Per (date, geo, matched_keyword): average score and matched rows."""
    return matches.groupBy("date", "geo", "matched_keyword").agg(
        F.avg("trend_score").alias("avg_score"), F.count(F.lit(1)).alias("n"))


def product_interest(matches: DataFrame) -> DataFrame:
    """Per (date, geo, category, name): average and best score, and matched rows."""
    return matches.groupBy("date", "geo", "category", "name").agg(
        F.avg("trend_score").alias("avg_score"), F.max("trend_score").alias("max_score"),
        F.count(F.lit(1)).alias("n"))


def category_interest_rollup(matches: DataFrame) -> DataFrame:
    """Scores rolled up by (geo, category), by geo, and overall, with the level named."""
    agg = matches.rollup("geo", "category").agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("rows"), F.avg("trend_score").alias("avg_score"),
        F.max("trend_score").alias("max_score"))
    level = F.when(F.col("_gid") == 0, "category").when(F.col("_gid") == 1, "geo").otherwise("all")
    return agg.select(level.alias("level"), "geo", "category", "rows", "avg_score", "max_score")


def top_products_per_category(matches: DataFrame, k: int = 3) -> DataFrame:
    """Per (date, geo, category): the k names with the best score (ties by name, NULL last)."""
    best = matches.groupBy("date", "geo", "category", "name").agg(F.max("trend_score").alias("best_score"))
    w = Window.partitionBy("date", "geo", "category").orderBy(F.desc("best_score"), F.asc_nulls_last("name"))
    return (best.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("date", "geo", "category", F.col("rank").cast("int").alias("rank"), "name", "best_score"))


def selected_term_coverage(selection: DataFrame, lookback_rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per (run_date, geo): how many of the run's selected terms got provider rows and scores.

    ``selection``: (run_date, term) of each run; ``lookback_rows``: clean provider
    rows inside each run's window (run_date, geo, term, trend_score); ``pairs``: the
    (run_date, geo) pairs that the provider was asked for.
    """
    asked = selection.groupBy("run_date").agg(F.count(F.lit(1)).alias("selected"))
    got = (lookback_rows.join(selection.select("run_date", "term"), ["run_date", "term"])
           .groupBy("run_date", "geo").agg(
               F.countDistinct("term").alias("with_rows"),
               F.countDistinct(F.when(F.col("trend_score").isNotNull(), F.col("term"))).alias("with_score")))
    return (pairs.join(asked, "run_date").join(got, ["run_date", "geo"], "left").fillna(0, ["with_rows", "with_score"])
            .select("run_date", "geo", "selected", "with_rows", "with_score",
                    (F.col("with_score") / F.col("selected")).alias("score_share")))


def category_match_rate(catalog: DataFrame, matches: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per (run date, geo, category): stored products, products with at least one match, and the share.

    ``pairs`` lists the (run_date, geo) pairs to report; ``matches`` carries
    run_date, geo and row_ord of matched product rows.
    """
    products = catalog.groupBy("run_date", "category").agg(F.count(F.lit(1)).alias("products"))
    matched = (matches.select("run_date", "geo", "row_ord").distinct()
               .join(catalog.select("run_date", "row_ord", "category"), ["run_date", "row_ord"])
               .groupBy("run_date", "geo", "category").agg(F.count(F.lit(1)).alias("matched")))
    base = pairs.join(products, "run_date")
    joined = base.join(matched, (base["run_date"] == matched["run_date"]) & (base["geo"] == matched["geo"])
                       & base["category"].eqNullSafe(matched["category"]), "left")
    return joined.select(
        F.date_format(base["run_date"], "yyyy-MM-dd").alias("date"), base["geo"], base["category"],
        base["products"], F.coalesce(matched["matched"], F.lit(0)).alias("matched"),
        (F.coalesce(matched["matched"], F.lit(0)) / base["products"]).alias("match_share"))


def run_counts(catalog: DataFrame, pairs: DataFrame, scores: DataFrame) -> DataFrame:
    """Rows at each stage of the daily job for each run of ``catalog`` and market in ``pairs``; empty stages count 0.

    Many products share a category and a keyword cell.  They are counted once, which reads each input once; all stages follow
    from these counts, so no matched row is built.
    """
    cells = (catalog.groupBy("run_date", "category", "seo_keyword")
             .agg(F.count(F.lit(1)).alias("n"), F.min("row_ord").alias("row_ord")).checkpoint(eager=True))
    scored = (scores.groupBy("run_date", "geo", F.lower("keyword").alias("token"))
              .agg(F.count(F.lit(1)).alias("rows"), F.count("trend_score").alias("scored")).checkpoint(eager=True))
    clean = clean_keyword_tokens(cells, keys=("run_date", "row_ord", "n"))
    first = F.min(F.struct(F.col("row_ord").alias("first_row_ord"), F.col("pos").alias("first_pos")))
    counts = (clean.where(F.length("term") >= MIN_TERM_LENGTH).groupBy("run_date", "term")
              .agg(F.sum("n").alias("n"), first.alias("_f")).select("run_date", "term", "n", "_f.*"))
    tokens = raw_keyword_tokens(cells, keys=("run_date", "n")).groupBy("run_date", "token").agg(F.sum("n").alias("n"))
    matched = (tokens.join(scored, ["run_date", "token"]).groupBy("run_date", "geo")
               .agg(F.sum(F.col("n") * F.col("scored")).alias("matched_rows")))
    stages = (pairs.join(cells.groupBy("run_date").agg(F.sum("n").alias("snapshot_rows")), "run_date")
              .join(clean.groupBy("run_date").agg(F.sum("n").alias("clean_tokens")), "run_date", "left")
              .join(selected_kinds(counts, cells).groupBy("run_date").agg(F.count(F.lit(1)).alias("terms_selected")), "run_date", "left")
              .join(scored.groupBy("run_date", "geo").agg(F.sum("rows").alias("score_rows")), ["run_date", "geo"], "left")
              .join(matched, ["run_date", "geo"], "left")
              .withColumn("documents", F.col("matched_rows")))  # every matched row becomes one search document
    return (stages.na.fill(0).unpivot(["run_date", "geo"], stages.columns[2:], "stage", "n")
            .select("run_date", "geo", "stage", F.col("n").cast("bigint").alias("n")))


def keyword_interest_by_category(kinds: DataFrame, pairs: DataFrame, scores: DataFrame) -> DataFrame:
    """Per run, market and kind of selected term: terms, those with a score, and the mean of all their scores as delivered."""
    found = (scores.groupBy("run_date", "geo", F.lower("keyword").alias("term"))
             .agg(F.sum("trend_score").alias("_sum"), F.count("trend_score").alias("_n")))
    return (kinds.join(pairs, "run_date").join(found, ["run_date", "geo", "term"], "left").groupBy("run_date", "geo", "kind").agg(
        F.count(F.lit(1)).alias("terms"), F.count_if(F.col("_n") > 0).alias("scored_terms"),
        F.try_divide(F.sum("_sum"), F.sum("_n")).alias("avg_score")))
