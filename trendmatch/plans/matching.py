"""Jobs that give products their keywords' scores, publish them and report on them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from trendmatch.operators import matching, publish, reports
from trendmatch.operators.scores import recorded_run_scores
from trendmatch.operators.terms import select_search_terms
from trendmatch.plans.inputs import (DEFAULT_GEO, active_markets, iso, latest_run_with_scores, latest_run_with_trends,
                                     parse_run_date, snapshots)
from trendmatch.plans.trends import match_main_terms_scores
from trendmatch.session import checkpoint_root, work_dir
from trendmatch.sinks.files import replace_partitions, write_snapshot
from trendmatch.sinks.upsert import Ledger, has_table
from trendmatch.sources import trend_files as tf
from trendmatch.sources.tables import read_table

HISTORY_COLUMNS = ["geo"] + matching.COMBINED_COLUMNS
STORED_HISTORY = ("name string, category string, seo_keyword string, matched_keyword string, trend_score bigint, date string, "
                  "run_date date, geo string")


def _run_inputs(spark: SparkSession, root: str, run_date, geo: str):
    """The run's date, catalog and scores; asking for a run without a stored catalog is an error."""
    day = parse_run_date(run_date) if run_date is not None else latest_run_with_trends(spark, root, geo)
    files = read_table(spark, root, "trend_files").where((F.col("run_date") == F.lit(day)) & (F.col("geo") == geo))
    catalog = snapshots(spark, root).where(F.col("run_date") == F.lit(day))
    if run_date is not None and catalog.isEmpty():
        raise FileNotFoundError(f"no stored catalog for run {day}: {root}")
    return day, catalog, tf.format_trends(files)


def match_rows(spark: SparkSession, root: str, run_date=None, geo: str = DEFAULT_GEO,
               tokenizer: str = "raw") -> DataFrame:
    """Matched rows of one run and market, with row_ord and run_date kept for later steps."""
    _, catalog, scores = _run_inputs(spark, root, run_date, geo)
    return matching.match_products(catalog, scores, tokenizer=tokenizer)


def match_products(spark: SparkSession, root: str, run_date=None, geo: str = DEFAULT_GEO,
                   out: str | None = None) -> DataFrame:
    """Match one run's products to its scores, store the run's combined rows and count them.

    The run's directory is replaced even when there are no rows.  Default
    run: the latest stored run with a trend file for ``geo``.
    """
    day = parse_run_date(run_date) if run_date is not None else latest_run_with_trends(spark, root, geo)
    counted = Observation("matched")
    rows = match_rows(spark, root, day, geo).select(*matching.COMBINED_COLUMNS)
    rows = rows.observe(counted, F.count(F.lit(1)).alias("matched_rows"))
    out = out or work_dir(spark, "combined")
    path = write_snapshot(rows.withColumn("run_date", F.lit(day)), out, f"combined/geo={geo}", iso(day))
    spark.createDataFrame([(iso(day), geo, counted.get["matched_rows"])],
                          "run_date string, geo string, matched_rows bigint") \
        .write.mode("overwrite").json(os.path.join(out, "counts", f"geo={geo}", f"run_date={iso(day)}"))
    return spark.read.parquet(path).select(*matching.COMBINED_COLUMNS)


def match_products_clean_tokens(spark: SparkSession, root: str, run_date=None, geo: str = DEFAULT_GEO) -> DataFrame:
    """As ``match_products`` but joining on the cleaned tokens used to pick the terms."""
    return match_rows(spark, root, run_date, geo, tokenizer="clean").select(*matching.COMBINED_COLUMNS)


def join_keywords_scores(spark: SparkSession, root: str, run_date=None, geo: str = DEFAULT_GEO) -> DataFrame:
    """Every raw token of one run left-joined to the run's scores."""
    _, catalog, scores = _run_inputs(spark, root, run_date, geo)
    return matching.join_keywords_scores(catalog, scores).drop("run_date")


def unmatched_keywords(spark: SparkSession, root: str, run_date=None, geo: str = DEFAULT_GEO) -> DataFrame:
    """One run's clean keywords without a score, with how many products carry each."""
    _, catalog, scores = _run_inputs(spark, root, run_date, geo)
    return matching.unmatched_keywords(catalog, scores)


def products_without_match(spark: SparkSession, root: str, run_date=None, geo: str = DEFAULT_GEO) -> DataFrame:
    """One run's products whose raw tokens matched no score."""
    _, catalog, scores = _run_inputs(spark, root, run_date, geo)
    return matching.products_without_match(catalog, scores)


def match_main_terms(spark: SparkSession, root: str, run_date=None, geo: str = DEFAULT_GEO) -> DataFrame:
    """Which products match a run's selected terms, scored from recorded provider answers; writes nothing."""
    day = parse_run_date(run_date) if run_date is not None else latest_run_with_scores(spark, root, geo)
    catalog = snapshots(spark, root).where(F.col("run_date") == F.lit(day))
    scores = match_main_terms_scores(spark, root, day, geo)
    return matching.match_products(catalog, scores).select(*matching.COMBINED_COLUMNS)


def match_history(spark: SparkSession, root: str) -> DataFrame:
    """Matched rows of every (run_date, geo) pair on record, in one plan.

    Tokens of all runs join the formatted scores of all markets on
    (run_date, token), so each product row meets the score rows of every
    market that has a file for its run.
    """
    scores = tf.format_trends(read_table(spark, root, "trend_files"))
    return matching.match_products(snapshots(spark, root), scores, score_keys=("run_date", "geo"))


def backfill_match_history(spark: SparkSession, root: str, out: str | None = None,
                           runs_per_batch: int = 64) -> DataFrame:
    """Run the product match for every (run_date, geo) pair on record, resumable.

    A ledger records each finished pair with its trend file and the state of its catalog.  Pairs that it
    lacks, or whose file or catalog is another by now, are matched in one plan per
    ``runs_per_batch`` run dates, written as one directory per (run_date, geo)
    and then recorded, so a stopped job goes on where it stopped.
    Returns every stored row.
    """
    out = out or work_dir(spark, "match_history")
    state = ["file_id", "catalog_rows", "catalog_hash"]
    ledger = Ledger(spark, os.path.join(out, "_ledger"), "run_date date, geo string, file_id bigint, catalog_rows bigint, "
                                                         "catalog_hash bigint, finished_at timestamp")
    finished = (ledger.done().groupBy("run_date", "geo").agg(F.max(F.struct("finished_at", *state)).alias("_m"))
                .select("run_date", "geo", "_m.*").drop("finished_at"))
    files = tf.latest_trend_files(read_table(spark, root, "trend_files"))
    catalog = snapshots(spark, root).select("run_date", "row_ord", "name", "category", "seo_keyword")
    catalogs = catalog.groupBy("run_date").agg(F.count(F.lit(1)).alias("catalog_rows"), F.bit_xor(F.xxhash64(*catalog.columns)).alias("catalog_hash"))
    pairs = catalogs.join(files.select("run_date", "geo", "file_id").distinct(), "run_date")
    pending = pairs.join(finished, ["run_date", "geo", *state], "left_anti").checkpoint(eager=True)
    days = sorted(r["run_date"] for r in pending.select("run_date").distinct().collect())
    path = os.path.join(out, "rows")
    for i in range(0, len(days), runs_per_batch):
        batch = pending.where(F.col("run_date").isin(days[i:i + runs_per_batch]))
        batch_files = files.join(batch, ["run_date", "geo"], "left_semi")
        scores = tf.format_trends(batch_files)
        # only the runs of this batch are exploded into tokens
        catalog = snapshots(spark, root).join(batch.select("run_date").distinct(), "run_date", "left_semi")
        rows = matching.match_products(catalog, scores, score_keys=("run_date", "geo"))
        replace_partitions(rows.select(*matching.COMBINED_COLUMNS, "run_date", "geo"), batch, path, ["run_date", "geo"])
        ledger.record(batch.select("run_date", "geo", *state, F.current_timestamp().alias("finished_at")))
    if not has_table(spark, path):
        return spark.createDataFrame([], "geo string, name string, category string, seo_keyword string, "
                                         "matched_keyword string, trend_score bigint, date string")
    return spark.read.parquet(path).select(*HISTORY_COLUMNS)


def fill_match_gaps(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Match the runs whose trend file is missing, unreadable or without scores, using recorded provider answers.

    Every stored run should have scores for every active market.  The rows of pairs that lack them go to ``out/rows``, laid out
    as ``backfill_match_history`` does, so both can share a folder; other pairs' rows there stay as they are.
    Pairs for which the provider recorded nothing usable either are listed in ``out/open_gaps``.
    Returns the recovered rows.
    """
    checkpoint_root(spark)
    out = out or work_dir(spark, "filled_gaps")
    pair = ["run_date", "geo"]
    catalog = snapshots(spark, root)
    scored = tf.format_trends(read_table(spark, root, "trend_files")).where(F.col("trend_score").isNotNull()).select(*pair)
    expected = active_markets(spark, root, catalog.select("run_date").distinct())
    gaps = expected.join(scored.distinct(), pair, "left_anti").checkpoint(eager=True)

    catalog = catalog.join(gaps.select("run_date").distinct(), "run_date", "left_semi")
    answers = read_table(spark, root, "interest_scores").join(gaps, pair, "left_semi")
    scores = recorded_run_scores(answers, select_search_terms(catalog))
    rows = matching.match_products(catalog, scores, score_keys=("run_date", "geo"))
    path = os.path.join(out, "rows")
    replace_partitions(rows.select(*matching.COMBINED_COLUMNS, *pair), gaps, path, pair)
    stored = spark.read.schema(STORED_HISTORY).parquet(path).join(gaps, pair, "left_semi")
    gaps.join(stored.select(*pair).distinct(), pair, "left_anti").write.mode("overwrite").json(os.path.join(out, "open_gaps"))
    return stored.select(*HISTORY_COLUMNS)


def publish_documents(spark: SparkSession, root: str, run_date=None, geo: str = DEFAULT_GEO,
                      index: str = publish.DEFAULT_INDEX, tokenizer: str = "raw") -> DataFrame:
    """Search documents of one run's matched rows with stable ids."""
    day = parse_run_date(run_date) if run_date is not None else latest_run_with_trends(spark, root, geo)
    rows = match_rows(spark, root, day, geo, tokenizer=tokenizer)
    return publish.search_documents(rows, iso(day), index)


def export_bulk_documents(spark: SparkSession, root: str, run_date=None, geo: str = DEFAULT_GEO,
                          index: str = publish.DEFAULT_INDEX, out: str | None = None) -> DataFrame:
    """One run's documents as bulk NDJSON text: each action line right before its source line."""
    lines = publish.bulk_lines(publish_documents(spark, root, run_date, geo, index)).checkpoint(eager=True)
    out = out or work_dir(spark, "bulk")
    lines.select(F.concat_ws("\n", "action", "source").alias("value")).write.mode("overwrite").text(out)
    return lines


def _history(spark: SparkSession, root: str, history: DataFrame | None) -> DataFrame:
    """Matched rows of every pair: the given stored history, or computed in the same plan."""
    return history if history is not None else match_history(spark, root)


def keyword_timeline(spark: SparkSession, root: str, history: DataFrame | None = None) -> DataFrame:
    """Per run date, market and matched keyword: average score and matched rows.

    ``history`` may be the stored output of ``backfill_match_history``; without
    it the matched rows of every pair are computed in the same plan.
    """
    return reports.keyword_timeline(_history(spark, root, history))


def product_interest(spark: SparkSession, root: str, history: DataFrame | None = None) -> DataFrame:
    """Per run date, market and product: average and best score."""
    return reports.product_interest(_history(spark, root, history))


def category_interest_rollup(spark: SparkSession, root: str, history: DataFrame | None = None) -> DataFrame:
    """Matched scores by (geo, category), by geo and overall."""
    return reports.category_interest_rollup(_history(spark, root, history))


def top_products_per_category(spark: SparkSession, root: str, k: int = 3,
                              history: DataFrame | None = None) -> DataFrame:
    """Per run date, market and category: the k best-scoring products."""
    return reports.top_products_per_category(_history(spark, root, history), k)


def run_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows at each stage of the daily job per (run_date, geo) pair on record; empty stages count 0."""
    checkpoint_root(spark)
    files = read_table(spark, root, "trend_files")
    return reports.run_counts(snapshots(spark, root), files.select("run_date", "geo").distinct(), tf.format_trends(files))


def category_match_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per run date, market and category: stored products and the share with at least one match."""
    snap = snapshots(spark, root)
    files = read_table(spark, root, "trend_files")
    pairs = snap.select("run_date").distinct().join(files.select("run_date", "geo").distinct(), "run_date")
    return reports.category_match_rate(snap, match_history(spark, root), pairs)
