"""Jobs over the raw catalog feed and the recorded model answers."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmatch.operators import catalog, enrich
from trendmatch.plans.inputs import feed, iso, parse_run_date, snapshots
from trendmatch.session import checkpoint_root, work_dir
from trendmatch.sinks.files import read_csv_text, write_csv, write_snapshot
from trendmatch.sinks.upsert import has_table, read_store, upsert
from trendmatch.sources import replies
from trendmatch.sources.feed import FEED_COLUMNS, read_catalog_csv, with_feed_order
from trendmatch.sources.tables import addition_path, is_file, path_exists, read_table, table_path

ENRICHED_COLUMNS = FEED_COLUMNS + ["seo_keyword"]
SNAPSHOT_COLUMNS = ["row_ord", "run_date", "article_no", "name", "category", "seo_keyword"]


def load_catalog_feed(spark: SparkSession, root: str) -> DataFrame:
    """Feed lines with the usual missing-value tokens read as NULL."""
    return feed(spark, root)


def number_catalog_rows(spark: SparkSession, root: str) -> DataFrame:
    """Dense 0-based position of every feed line in row_ord order."""
    return enrich.number_rows(read_table(spark, root, "products"))


def batch_products(spark: SparkSession, root: str, size: int = enrich.BATCH_SIZE) -> DataFrame:
    """Each day's feed cut into consecutive batches of ``size`` lines."""
    return enrich.batch_products(read_table(spark, root, "products"), size)


def build_prompts(spark: SparkSession, root: str, size: int = enrich.BATCH_SIZE) -> DataFrame:
    """One numbered prompt body per batch."""
    lines = feed(spark, root)
    return enrich.build_prompts(lines, enrich.batch_products(lines, size))


def parse_model_replies(spark: SparkSession, root: str) -> DataFrame:
    """(catalog line, keyword) entries of every recorded model answer."""
    return replies.parse_model_replies(read_table(spark, root, "keyword_replies"))


def merge_reply_mappings(spark: SparkSession, root: str) -> DataFrame:
    """One keyword per catalog line from the batches' chosen answers."""
    return enrich.merge_reply_mappings(read_table(spark, root, "keyword_replies"))


def enrichment_attempt_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per enrichment batch: attempts, deliveries and whether a usable answer arrived."""
    return enrich.enrichment_attempt_audit(read_table(spark, root, "keyword_replies"))


def retry_failed_batches(spark: SparkSession, root: str, rounds: int = 3) -> DataFrame:
    """Replay recorded attempts round by round and report where each batch settled."""
    return enrich.retry_failed_batches(read_table(spark, root, "keyword_replies"), rounds)


def enrichment_cost(spark: SparkSession, root: str) -> DataFrame:
    """Per feed day, the prompts, retries and characters that enrichment sent to the model."""
    return enrich.enrichment_cost(feed(spark, root), read_table(spark, root, "keyword_replies"))


def enriched_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Feed lines with the keyword of their batch's chosen answer (no file written)."""
    return enrich.enrich_catalog(feed(spark, root), read_table(spark, root, "keyword_replies"))


def enrich_catalog(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Enrich every feed line with its keyword and write the result as a headed CSV.

    Batches without a usable answer keep NULL keywords; the row count equals
    the feed's.  Returns the enriched rows (typed), not the CSV text.
    """
    rows = enriched_catalog(spark, root).checkpoint(eager=True)
    write_csv(rows, out or work_dir(spark, "enriched_csv"))
    return rows


def export_catalog_csv(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the enriched catalog as a headed CSV and read it back with every column as text."""
    out = out or work_dir(spark, "catalog_csv")
    write_csv(enriched_catalog(spark, root), out)
    return read_csv_text(spark, out, ENRICHED_COLUMNS)


def keyword_coverage_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Per category: feed lines, lines with a keyword and the share."""
    return enrich.keyword_coverage_by_category(enriched_catalog(spark, root))


def resume_enrichment(spark: SparkSession, root: str, size: int = enrich.BATCH_SIZE) -> DataFrame:
    """Lines still without a keyword, cut into fresh batches for another pass."""
    return enrich.resume_enrichment(enriched_catalog(spark, root), size)


def keyword_quality_by_model(spark: SparkSession, root: str) -> DataFrame:
    """How many lines each language model gave a keyword, and how many of these keep to the prompt's rules."""
    return enrich.keyword_quality_by_model(read_table(spark, root, "keyword_replies"))


def enrich_once_per_article(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Enrich the feed asking the model only about articles without a keyword; re-listed articles get the one they have.

    Each article's keyword is kept in ``store`` for later feeds, so a feed that comes again asks nothing about these.
    """
    checkpoint_root(spark)
    store = store or work_dir(spark, "article_keywords")
    answers = enriched_catalog(spark, root).select("row_ord", "article_no", "seo_keyword")
    known = read_store(spark, store) if path_exists(spark, store) else answers.limit(0)
    rows = enrich.enrich_once_per_article(answers, known).checkpoint(eager=True)
    # the greatest order value wins an upsert: here the first line
    fresh = rows.where(F.col("asked") & F.col("seo_keyword").isNotNull()).select("article_no", "seo_keyword", (-F.col("row_ord")).alias("first"))
    upsert(fresh, store, ["article_no"], ["first"])
    return rows


def prepare_snapshot_rows(enriched: DataFrame, run_date) -> DataFrame:
    """Project enriched lines delivered on or before the run date to the snapshot columns."""
    day = parse_run_date(run_date)
    missing = {"name", "category", "seo_keyword"} - set(enriched.columns)
    if missing:
        raise ValueError(f"enriched catalog lacks columns: {sorted(missing)}")
    return (enriched.where(F.col("feed_date") <= F.lit(day))
            .select("row_ord", F.lit(day).alias("run_date"), "article_no", "name", "category", "seo_keyword"))


def prepare_catalog_snapshot(spark: SparkSession, root: str, run_date=None, out: str | None = None) -> DataFrame:
    """Store the enriched catalog's snapshot for one run date and return it as stored.

    The run date is validated and normalised first, so a bad date fails
    before anything is written.  Default run: the latest feed date.
    """
    enriched = enriched_catalog(spark, root)
    if run_date is None:
        run_date = enriched.agg(F.max("feed_date")).first()[0]
    day = parse_run_date(run_date)
    out = out or work_dir(spark, "snapshots")
    path = write_snapshot(prepare_snapshot_rows(enriched, day), out, "catalog", iso(day))
    return spark.read.parquet(path).select("row_ord", F.lit(day).alias("run_date"), "article_no", "name",
                                           "category", "seo_keyword")


def write_run_snapshot(spark: SparkSession, root: str, run_date=None, out: str | None = None) -> DataFrame:
    """Replace one run of a store with freshly prepared rows.

    A store that doesn't exist yet is filled with the stored catalog runs first.
    Only the run's directory is overwritten; the store is read back after the
    write.  Default run: the latest stored run date.
    """
    snap = snapshots(spark, root)
    if run_date is None:
        run_date = snap.agg(F.max("run_date")).first()[0]
    day = parse_run_date(run_date)
    out = out or work_dir(spark, "snapshot_store")
    store = os.path.join(out, "catalog")
    if not has_table(spark, store):
        snap.hint("rebalance", "run_date").write.partitionBy("run_date").parquet(store)
    write_snapshot(prepare_snapshot_rows(enriched_catalog(spark, root), day), out, "catalog", iso(day))
    stored = spark.read.parquet(store)
    return stored.select("row_ord", F.col("run_date").cast("date"), "article_no", "name", "category", "seo_keyword")


def catalog_latest_products(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Upsert the feed into a current-products table keyed by article_no and return the table.

    The latest feed_date wins, ties to the largest row_ord, so replays and
    any order of feed days end in the same table.
    """
    store = store or work_dir(spark, "current_products")
    lines = feed(spark, root)
    upsert(lines, store, ["article_no"], ["feed_date", "row_ord"])
    if not has_table(spark, store):
        return lines.limit(0)
    return read_store(spark, store, FEED_COLUMNS)


def catalog_changes(spark: SparkSession, root: str) -> DataFrame:
    """How each stored article's name, category and keyword change between runs."""
    return catalog.catalog_changes(snapshots(spark, root))


def duplicate_listings(spark: SparkSession, root: str) -> DataFrame:
    """Articles listed on several feed lines and how the copies differ."""
    return catalog.duplicate_listings(feed(spark, root))


def sample_products_per_category(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible stratified sample of feed lines for manual keyword review."""
    return catalog.sample_per_category(feed(spark, root), fraction, seed)


def import_catalog_csv(spark: SparkSession, csv_path: str, root: str, feed_date) -> DataFrame:
    """Append a raw catalog CSV to the ``products`` table in ``root`` as one day's feed; returns the added lines.

    Lines keep the file's order behind those already there; columns that the file lacks are NULL.
    """
    day = parse_run_date(feed_date)
    rows = with_feed_order(read_catalog_csv(spark, csv_path, null_tokens=False))
    path = table_path(root, "products")
    known = has_table(spark, path)
    last = read_table(spark, root, "products").agg(F.max("row_ord")).first()[0] if known else None
    lines = rows.select(
        (F.col("row_ord") + (0 if last is None else last + 1)).alias("row_ord"), F.lit(day).alias("feed_date"),
        *[(F.col(c) if c in rows.columns else F.lit(None).cast("string")).alias(c) for c in FEED_COLUMNS[2:]])
    lines = lines.checkpoint(eager=True)
    lines.write.mode("append").parquet(addition_path(root, "products") if known and is_file(spark, path) else path)
    return lines


def snapshot_from_csv(spark: SparkSession, csv_path: str, run_date, out: str) -> DataFrame:
    """Store an enriched catalog CSV (name, category, seo_keyword, …) as one run's snapshot.

    Lines are numbered in file order (``row_ord``), NULL tokens become NULL,
    and the run date is validated before anything is written.
    """
    day = parse_run_date(run_date)
    rows = with_feed_order(read_catalog_csv(spark, csv_path))
    missing = {"name", "category", "seo_keyword"} - set(rows.columns)
    if missing:
        raise ValueError(f"enriched catalog lacks columns: {sorted(missing)}")
    cols = ["row_ord"] + (["article_no"] if "article_no" in rows.columns else []) + ["name", "category", "seo_keyword"]
    path = write_snapshot(rows.select(*cols), out, "catalog", iso(day))
    return spark.read.parquet(path).withColumn("run_date", F.lit(day))
