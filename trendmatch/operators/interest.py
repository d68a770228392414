"""Interest on one scale for all requests, and what it says about the catalog.

The provider scales each request by itself, so its scores can't be compared with those of
another.  Many requests ask for the same popular term, though; dividing by that
anchor's score of the same request and day gives values that can: 100 means as much
interest as the anchor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendmatch.operators.ordering import with_dense_index
from trendmatch.operators.scores import normalize_interest_scores
from trendmatch.operators.terms import REQUEST_SIZE

SERIES = ["geo", "term"]
SAME = 1e-9  # values closer than this are equal
TASK_ROWS = 250_000  # score rows that one task holds at a time
DIRECT_TASKS = 200  # up to so many tasks, Spark by default writes rows straight to each one's file; for more, it gathers them in memory


def _dealt_by_request(rows: DataFrame) -> DataFrame:
    """``rows`` with each request in one task; more rows are dealt over more tasks, so a task's memory stays the same.

    A part of a file can hold many millions of rows.  Before they are dealt over many tasks, they are therefore divided among fewer.
    """
    tasks = rows.count() // TASK_ROWS + 1
    if tasks > DIRECT_TASKS:
        # always true; without a step between them, Spark would drop the first of two repartitions
        rows = rows.repartition(DIRECT_TASKS, "request_id").where(F.spark_partition_id() >= 0)
    return rows.repartition(tasks, "request_id")


def requests_per_term(interest_scores: DataFrame) -> DataFrame:
    """Per term, in lower case: the distinct requests that hold it.

    A request's repeated terms are removed after its rows are brought together: a part of a file can hold many millions of requests.
    """
    held = _dealt_by_request(interest_scores.select("request_id", F.lower("term").alias("term"))).distinct()
    return held.groupBy("term").agg(F.count("request_id").alias("requests"))


def most_asked_term(interest_scores: DataFrame) -> str | None:
    """The term, in lower case, that the most requests hold; ties go to the first by code point."""
    row = requests_per_term(interest_scores).orderBy(F.desc("requests"), "term").first()
    return row and row["term"]


def anchor_scaled_scores(interest_scores: DataFrame, anchor: str | None = None) -> DataFrame:
    """Per (geo, term, obs_date): the mean score in percent of the anchor's, and the requests that it rests on.

    Only rows with a score count whose request has an anchor score above 0 for that market and day.
    The rows of a request are brought together once; removing repeated deliveries and finding
    the anchor's score then need no further shuffle.
    """
    anchor = most_asked_term(interest_scores) if anchor is None else anchor.lower()
    rows = normalize_interest_scores(_dealt_by_request(interest_scores).dropDuplicates())
    asked = Window.partitionBy("request_id", "geo", "obs_date")
    own = F.when((F.col("term") == F.lit(anchor)) & (F.col("trend_score") > 0), F.col("trend_score"))
    ratio = 100.0 * F.col("trend_score") / F.col("_anchor")
    by_request = (rows.withColumn("_anchor", F.max(own).over(asked)).where(ratio.isNotNull())
                  .groupBy(*SERIES, "obs_date", "request_id").agg(F.sum(ratio).alias("_sum"), F.count(F.lit(1)).alias("_n")))
    return by_request.groupBy(*SERIES, "obs_date").agg(
        (F.sum("_sum") / F.sum("_n")).alias("relative_interest"), F.count(F.lit(1)).alias("requests"))


def mean_interest(scaled: DataFrame) -> DataFrame:
    """Per (geo, term): the mean over its days."""
    return scaled.groupBy(*SERIES).agg(F.avg("relative_interest").alias("relative_interest"))


def _distinct_tokens() -> Column:
    return F.array_distinct(F.split(F.lower("seo_keyword"), ","))


def catalog_interest_correlation(catalog: DataFrame, scaled: DataFrame) -> DataFrame:
    """Per (run_date, geo): whether terms that more products carry are searched more that day (Pearson).

    A run lists each product once, so its tokens are made distinct within the row, without a shuffle.
    """
    carried = (catalog.select("run_date", F.explode(_distinct_tokens()).alias("term"))
               .groupBy("run_date", "term").agg(F.count(F.lit(1)).alias("products")))
    met = carried.join(scaled.select(F.col("obs_date").alias("run_date"), *SERIES, "relative_interest"), ["run_date", "term"])

    def varies(c: str, least: float) -> Column:
        return F.max(c) - F.min(c) >= least

    # corr() itself fails on constant values in ANSI mode
    correlation = F.try_divide(F.covar_pop("products", "relative_interest"),
                               F.stddev_pop("products") * F.stddev_pop("relative_interest"))
    return met.groupBy("run_date", "geo").agg(
        F.count(F.lit(1)).alias("terms"),
        F.when(varies("products", 1) & varies("relative_interest", SAME), correlation).alias("correlation"))


def category_seasonality(catalog: DataFrame, scaled: DataFrame) -> DataFrame:
    """Per (geo, category, month): how much the keywords of the category's products are searched, also against its other months.

    ``catalog`` is one run.  Products of a category with the same keywords are counted first, and days are summed up by
    month, so that a popular keyword doesn't multiply its products by all days and markets.
    """
    alike = (catalog.select(F.lower("category").alias("category"), F.array_sort(_distinct_tokens()).alias("tokens"))
             .groupBy("category", "tokens").agg(F.count(F.lit(1)).alias("products")))
    month = F.trunc("obs_date", "month").alias("month")
    by_month = scaled.groupBy(*SERIES, month).agg(F.sum("relative_interest").alias("total"), F.count(F.lit(1)).alias("days"))
    met = alike.withColumn("term", F.explode("tokens")).join(by_month, "term")
    found = (met.groupBy("geo", "category", "month", "tokens", "products").agg(F.sum("total").alias("total"), F.sum("days").alias("days"))
             .groupBy("geo", "category", "month").agg(
                 F.sum("products").alias("products"),
                 (F.sum(F.col("products") * F.col("total")) / F.sum(F.col("products") * F.col("days"))).alias("avg_interest")))
    usual = F.avg("avg_interest").over(Window.partitionBy("geo", "category"))
    return found.withColumn("season_index", F.try_divide("avg_interest", usual))


def interest_spikes(catalog: DataFrame, scaled: DataFrame, anchor: str, days: int = 28, least_days: int = 7,
                    factor: float = 2.0) -> DataFrame:
    """Days on which a term was searched at least ``factor`` times as much as usual, with the products of ``catalog`` that carry it.

    Usual is the median of the ``days`` days before, of which ``least_days`` must be known.  ``catalog`` is one run.
    """
    at = F.datediff("obs_date", F.lit("1970-01-01"))
    before = Window.partitionBy(*SERIES).orderBy(at).rangeBetween(-days, -1)
    known = scaled.where(F.col("term") != F.lit(anchor)).select(
        *SERIES, "obs_date", "relative_interest", F.collect_list("relative_interest").over(before).alias("_past"))
    past = F.array_sort("_past")
    n = F.size("_past")
    middle = (F.get(past, F.floor((n - 1) / 2).cast("int")) + F.get(past, F.floor(n / 2).cast("int"))) / 2
    spikes = (known.where(n >= least_days).withColumn("usual_interest", middle)
              .where((F.col("relative_interest") > 0) & (F.col("relative_interest") - factor * F.col("usual_interest") > -SAME)))
    carried = (catalog.select(F.explode(_distinct_tokens()).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("products")))
    return spikes.join(carried, "term", "left").select(
        *SERIES, "obs_date", "relative_interest", "usual_interest", F.coalesce("products", F.lit(0)).cast("bigint").alias("products"))


def plan_score_requests(terms: DataFrame, scored: DataFrame, size: int = REQUEST_SIZE) -> DataFrame:
    """Cut each market's ``terms`` (geo, term, products) into requests of ``size`` terms, one of which is a shared anchor.

    Terms that were never scored come first, then those scored longest ago (``scored``: geo, term, last_scored), those of more products first.
    Positions count over all markets, less the market's first one, so that no task has to sort a whole market.
    """
    known = terms.join(scored, SERIES, "left")
    order = ["geo", F.col("last_scored").asc_nulls_first(), F.desc("products"), "term"]
    placed = with_dense_index(known, order, "_at")
    starts = placed.groupBy("geo").agg(F.min("_at").alias("_start"))
    return placed.join(starts, "geo").select(
        *SERIES, F.floor((F.col("_at") - F.col("_start")) / (size - 1)).cast("bigint").alias("request_no"), "products", "last_scored")
