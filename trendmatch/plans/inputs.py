"""Shared inputs of the jobs: tables, cleaned forms and default parameters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmatch.operators.scores import clean_interest_scores, normalize_interest_scores
from trendmatch.sources.feed import load_catalog_feed
from trendmatch.sources.tables import read_table
from trendmatch.sources.trend_files import format_trends

DEFAULT_GEO = "FR"


def feed(spark: SparkSession, root: str) -> DataFrame:
    return load_catalog_feed(read_table(spark, root, "products"))


def snapshots(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "catalog_snapshots")


def clean_scores(spark: SparkSession, root: str) -> DataFrame:
    return clean_interest_scores(read_table(spark, root, "interest_scores"))


def scores_with_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Clean score rows without removing repeated deliveries, for jobs that repeats cannot change."""
    return normalize_interest_scores(read_table(spark, root, "interest_scores"))


def formatted_trends(spark: SparkSession, root: str) -> DataFrame:
    return format_trends(read_table(spark, root, "trend_files"))


def active_markets(spark: SparkSession, root: str, rows: DataFrame) -> DataFrame:
    """Each of ``rows`` once per active market (column ``geo``).  Markets are a fixed list of locales."""
    geos = sorted({r["geo"] for r in read_table(spark, root, "markets").where("active").select("geo").collect()})
    return rows.withColumn("geo", F.explode(F.array(*[F.lit(g) for g in geos]).cast("array<string>")))


def parse_run_date(value: str | dt.date) -> dt.date:
    """A run date given as text (yyyy-M-d accepted) or a date; anything else raises."""
    if isinstance(value, dt.date):
        return value
    try:
        return dt.datetime.strptime(str(value).strip(), "%Y-%m-%d").date()
    except ValueError as exc:
        raise ValueError(f"invalid run date: {value!r}") from exc


def latest_run_with_trends(spark: SparkSession, root: str, geo: str = DEFAULT_GEO) -> dt.date:
    """The latest stored catalog run that has a trend file for ``geo`` (the default run of per-run jobs)."""
    runs = snapshots(spark, root).select("run_date").distinct()
    files = read_table(spark, root, "trend_files").where(F.col("geo") == geo).select("run_date").distinct()
    value = runs.join(files, "run_date").agg(F.max("run_date")).first()[0]
    if value is None:
        value = runs.agg(F.max("run_date")).first()[0]
    return value


def latest_run_with_scores(spark: SparkSession, root: str, geo: str = DEFAULT_GEO) -> dt.date:
    """The latest stored catalog run that has provider rows for ``geo``."""
    runs = snapshots(spark, root).select("run_date").distinct()
    scored = read_table(spark, root, "interest_scores").where(F.col("geo") == geo).select("run_date").distinct()
    value = runs.join(scored, "run_date").agg(F.max("run_date")).first()[0]
    if value is None:
        value = runs.agg(F.max("run_date")).first()[0]
    return value


def iso(d: dt.date) -> str:
    return d.strftime("%Y-%m-%d")
