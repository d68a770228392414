"""Provider score rows in long form.

Scores are relative within one provider request (each request's highest is
100), so nothing here rescales or compares scores across requests; jobs that
pick one score per market-term-day take the latest delivery.

All per-key choices are aggregations of ``max(struct(...))``: Spark combines
them on the map side, so a hot term (one holds about a tenth of all rows)
shrinks to one row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CLEAN_COLUMNS = ["request_id", "run_date", "geo", "term", "obs_date", "trend_score", "fetched_at"]


def normalize_interest_scores(interest_scores: DataFrame) -> DataFrame:
    """Provider rows with terms lower-cased, scores as BIGINT, the partial flag dropped; repeats kept.

    Jobs whose result a repeated delivery cannot change (latest or extreme
    values per key, distinct counts) read this form and skip the shuffle
    that removing repeats costs.
    """
    return interest_scores.select("request_id", "run_date", "geo", F.lower("term").alias("term"), "obs_date",
                                  F.col("score").cast("bigint").alias("trend_score"), "fetched_at")


def clean_interest_scores(interest_scores: DataFrame) -> DataFrame:
    """Distinct provider rows with terms lower-cased, scores as BIGINT, the partial flag dropped."""
    return normalize_interest_scores(interest_scores.dropDuplicates())


def lookback_scores(clean: DataFrame, days: int = 1) -> DataFrame:
    """Rows observed from run_date - days to run_date, both included."""
    return clean.where(F.col("obs_date").between(F.date_sub("run_date", days), F.col("run_date")))


def latest_scores(clean: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Per key (default geo, term, obs_date): the non-NULL score of the latest fetch (ties: largest request_id)."""
    keys = keys or ["geo", "term", "obs_date"]
    best = F.max(F.struct("fetched_at", "request_id", "trend_score"))
    return (clean.where(F.col("trend_score").isNotNull()).groupBy(*keys).agg(best.alias("_m"))
            .select(*keys, "_m.trend_score", "_m.fetched_at", "_m.request_id"))


def keyword_score_stats(clean: DataFrame) -> DataFrame:
    """Per (geo, term): row counts, score range, mean and distinct observed days."""
    return clean.groupBy("geo", "term").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("trend_score").alias("scored_rows"),
        F.min("trend_score").alias("min_score"),
        F.max("trend_score").alias("max_score"),
        F.avg("trend_score").alias("avg_score"),
        F.countDistinct("obs_date").alias("days"),
    )


def keyword_trend_change(clean: DataFrame) -> DataFrame:
    """Day-over-day change of each term inside one request, where scores are comparable.

    The window is partitioned by (request_id, term): a request covers at most
    a few days, so every window group is small whatever the term.
    """
    w = Window.partitionBy("request_id", "term").orderBy("obs_date")
    prev = F.lag("trend_score").over(w)
    return (clean.withColumn("prev_score", prev)
            .select("request_id", "term", "obs_date", "run_date", "geo", "trend_score", "prev_score",
                    (F.col("trend_score") - F.col("prev_score")).alias("change")))


def late_interest_rows(clean: DataFrame) -> DataFrame:
    """Per (run_date, geo): rows, rows fetched after the run day, their requests and the longest delay."""
    late = F.col("fetched_at") >= F.date_add("run_date", 1).cast("timestamp_ntz")
    delay = F.datediff(F.to_date("fetched_at"), F.col("run_date"))
    return clean.groupBy("run_date", "geo").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(late, 1)).alias("late_rows"),
        F.countDistinct(F.when(late, F.col("request_id"))).alias("late_requests"),
        F.coalesce(F.max(F.when(late, delay)), F.lit(0)).cast("int").alias("max_delay_days"),
    )


def restated_scores(clean: DataFrame) -> DataFrame:
    """Market-term-days scored more than once with different values."""
    scored = clean.where(F.col("trend_score").isNotNull())
    return (scored.groupBy("geo", "term", "obs_date").agg(
        F.countDistinct("request_id").alias("requests"),
        F.min("trend_score").alias("min_score"),
        F.max("trend_score").alias("max_score"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    ).where(F.col("min_score") != F.col("max_score")))


def merge_responses(clean: DataFrame) -> DataFrame:
    """Per (run_date, geo): the grid of its observed days by its returned terms.

    Each cell holds the latest delivered score for that run, day and term
    (NULL for a gap).  The grid's size is the answer's size: days of the run's
    requests times the terms they returned.  A run's terms can be many, its
    days are few (the span of its requests), so a term keeps its scores by day,
    and the run's days are read off the same reduced rows: the provider rows
    are scanned and shuffled once.
    """
    run_keys = ["run_date", "geo"]
    best = F.max(F.struct("fetched_at", "request_id", "trend_score"))
    cell = F.when(F.col("obs_date").isNotNull(), F.struct("obs_date", "_m.trend_score"))
    by_term = (clean.groupBy(*run_keys, "obs_date", "term").agg(best.alias("_m"))
               .groupBy(*run_keys, "term").agg(F.map_from_entries(F.collect_list(cell)).alias("_scores")))
    days = (by_term.select(*run_keys, F.explode("_scores").alias("obs_date", "_score"))
            .groupBy(*run_keys).agg(F.collect_set("obs_date").alias("_days")))
    grid = by_term.join(days, run_keys).withColumn("obs_date", F.explode("_days"))
    return grid.select(*run_keys, "obs_date", "term", F.col("_scores")[F.col("obs_date")].alias("trend_score"))


def pivot_scores(cells: DataFrame, terms: list[str], index: list[str] | None = None) -> DataFrame:
    """One row per day with one column per term (export to wide readers).

    ``terms`` is the run's term list, given explicitly so Spark plans the pivot
    without a pass to discover column names.
    """
    index = index or ["run_date", "geo", "obs_date"]
    clash = set(terms) & set(index)
    if clash:
        raise ValueError(f"terms clash with index columns: {sorted(clash)}")
    return cells.groupBy(*index).pivot("term", terms).agg(F.max("trend_score")).orderBy(*index)


def request_scale_check(rows: DataFrame) -> DataFrame:
    """Per provider request: distinct terms, scored rows, highest score and whether it is 100.

    Scores are relative within a request, whose highest score should be 100;
    a request without a score, or whose top is below 100, was cut short or
    rescaled and its scores should not be trusted.  ``rows`` should be free of
    repeated deliveries, which would count twice.
    """
    return (rows.groupBy("request_id").agg(
        F.min("run_date").alias("run_date"), F.min("geo").alias("geo"),
        F.countDistinct("term").alias("terms"), F.count("trend_score").alias("scored_rows"),
        F.max("trend_score").alias("max_score"))
        .withColumn("normalised", F.coalesce(F.col("max_score") == 100, F.lit(False))))


def recorded_run_scores(interest_scores: DataFrame, selected: DataFrame) -> DataFrame:
    """What collecting the ``selected`` terms (run_date, term) of each run gave: the run day and the day before, latest delivery.

    Columns: run_date, geo, date, keyword, trend_score.
    """
    answers = (interest_scores.where(F.col("obs_date").between(F.date_sub("run_date", 1), F.col("run_date")))
               .withColumn("term", F.lower("term")).join(selected.select("run_date", "term"), ["run_date", "term"]))
    latest = F.max(F.struct("fetched_at", "request_id", "score"))
    return (answers.groupBy("run_date", "geo", "term", "obs_date").agg(latest.alias("_m"))
            .select("run_date", "geo", F.col("obs_date").alias("date"), F.col("term").alias("keyword"),
                    F.col("_m.score").cast("bigint").alias("trend_score")))
