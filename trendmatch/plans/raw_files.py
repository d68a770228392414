"""The chain from a user's own files, and the runs for which files or catalogs are missing."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmatch.operators import matching
from trendmatch.operators.enrich import enrich_catalog
from trendmatch.plans.enrichment import prepare_snapshot_rows
from trendmatch.plans.inputs import DEFAULT_GEO, formatted_trends, iso, parse_run_date, snapshots
from trendmatch.sinks.files import write_csv, write_snapshot
from trendmatch.sources.feed import read_catalog_csv
from trendmatch.sources.tables import path_exists, read_table
from trendmatch.sources.trend_files import format_trends, read_trend_files


def match_from_raw_files(spark: SparkSession, catalog_csv: str, trend_folder: str, keyword_replies: DataFrame, run_date, out: str,
                         geo: str = DEFAULT_GEO) -> DataFrame:
    """Match one run's products to its scores, from a catalog CSV and ``<trend_folder>/<run date>/data.json``.

    The CSV holds the feed's columns, with ``row_ord`` as the position that the recorded model answers refer to.
    Stores under ``out`` the enriched catalog (``enriched_csv``), and the run's ``catalog``, ``trends`` and ``combined`` rows; a
    run stored before is replaced, others stay.  Without a trend file for the run nothing is written.
    """
    day = parse_run_date(run_date)
    path = os.path.join(trend_folder, iso(day), "data.json")
    if not path_exists(spark, path):
        raise FileNotFoundError(f"no trend file for run {iso(day)}: {path}")
    trend_file = read_trend_files(spark, path, geo)
    feed = read_catalog_csv(spark, catalog_csv)
    feed = feed.withColumns({"row_ord": F.col("row_ord").cast("bigint"), "feed_date": F.col("feed_date").cast("date")})

    enriched = enrich_catalog(feed, keyword_replies).checkpoint(eager=True)
    write_csv(enriched, os.path.join(out, "enriched_csv"))
    stored = write_snapshot(prepare_snapshot_rows(enriched, day), out, "catalog", iso(day))
    catalog = spark.read.parquet(stored).withColumn("run_date", F.lit(day))
    stored = write_snapshot(format_trends(trend_file), out, f"trends/geo={geo}", iso(day))
    scores = spark.read.parquet(stored).withColumn("run_date", F.lit(day))
    rows = matching.match_products(catalog, scores).select(*matching.COMBINED_COLUMNS)
    return spark.read.parquet(write_snapshot(rows, out, f"combined/geo={geo}", iso(day)))


def missing_runs(spark: SparkSession, root: str) -> DataFrame:
    """Days and active markets without a stored catalog or readable scores, from the first run day to the last.

    The calendar has a row per day and market, so days on which nothing at all was stored appear as well.
    """
    catalogs = snapshots(spark, root).select("run_date").distinct()
    files = read_table(spark, root, "trend_files").select("run_date", "geo").distinct()
    first, last = catalogs.union(files.select("run_date")).agg(F.min("run_date"), F.max("run_date")).first()
    days = F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))).alias("run_date")
    calendar = read_table(spark, root, "markets").where("active").select(days, "geo").distinct()
    scored = formatted_trends(spark, root).where(F.col("trend_score").isNotNull()).select("run_date", "geo").distinct()

    def known(rows: DataFrame, name: str) -> DataFrame:
        return rows.withColumn(name, F.lit(True))

    found = (calendar.join(known(catalogs, "has_snapshot"), "run_date", "left").join(known(files, "has_file"), ["run_date", "geo"], "left")
             .join(known(scored, "has_scores"), ["run_date", "geo"], "left").na.fill(False))
    return found.where(~(F.col("has_snapshot") & F.col("has_scores"))).select("run_date", "geo", "has_snapshot", "has_file", "has_scores")
