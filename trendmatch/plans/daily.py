"""The daily job as one Spark application any scheduler can call."""

from __future__ import annotations

import os
import time
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmatch.clients import model as model_client
from trendmatch.clients import search
from trendmatch.clients.provider import TableProvider
from trendmatch.operators import enrich, matching, publish, terms
from trendmatch.operators.trends_json import trends_json
from trendmatch.plans.enrichment import prepare_snapshot_rows
from trendmatch.plans.inputs import DEFAULT_GEO, feed, iso, latest_run_with_scores, parse_run_date
from trendmatch.plans.trends import collect_scores
from trendmatch.session import work_dir
from trendmatch.sinks.files import write_csv, write_snapshot, write_text_partitioned
from trendmatch.sinks.upsert import has_table
from trendmatch.sources import trend_files as tf
from trendmatch.sources.tables import read_table


def daily_run(spark: SparkSession, root: str, run_date=None, geo: str = DEFAULT_GEO,
              model_client_factory: Callable[[], object] | None = None, model: str = "default",
              provider=None, search_client_factory: Callable[[], object] | None = None,
              out: str | None = None, sleep: Callable[[float], None] = time.sleep) -> DataFrame:
    """Run the whole chain for one date and return the row count of every stage.

    1. enrichment of the lines delivered up to the date: recorded answers and
       those of earlier runs in ``out`` first; lines still without a keyword
       are renumbered, batched and sent to the model when a client is given;
    2. the run's catalog snapshot (lines delivered on or before the run date);
    3. term selection and score fetch (recorded provider rows by default);
       no scores fails the run before anything else is written;
    4. the raw trend file is written, read back and formatted;
    5. products are matched to the scores and the run's rows stored;
    6. documents get stable ids and are bulk-loaded (NDJSON files by default).
    """
    day = parse_run_date(run_date) if run_date is not None else latest_run_with_scores(spark, root, geo)
    out = out or work_dir(spark, "daily")
    counts: list[tuple[str, int]] = []

    lines = feed(spark, root).where(F.col("feed_date") <= F.lit(day))
    mappings = enrich.merge_reply_mappings(read_table(spark, root, "keyword_replies")).where(F.col("seo_keyword").isNotNull())
    kept = os.path.join(out, "model_keywords")
    if has_table(spark, kept):  # answers of earlier runs
        mappings = mappings.unionByName(
            spark.read.parquet(kept).groupBy("row_ord").agg(F.max("seo_keyword").alias("seo_keyword"))
            .join(mappings, "row_ord", "left_anti"))
    pending = enrich.resume_enrichment(enrich.attach_keywords(lines, mappings)).checkpoint(eager=True)
    counts.append(("pending_lines", pending.count()))
    if model_client_factory is not None and not pending.isEmpty():
        stored = model_client.recorded_answers(enrich.pending_prompts(pending), model_client_factory, model,
                                               os.path.join(out, "model_replies"), sleep=sleep)
        fresh = (enrich.map_answers_by_position(stored, pending).where(F.col("seo_keyword").isNotNull())
                 .checkpoint(eager=True))
        fresh.write.mode("append").parquet(kept)
        mappings = mappings.unionByName(fresh)
    enriched = enrich.attach_keywords(lines, mappings).checkpoint(eager=True)
    write_csv(enriched, os.path.join(out, "processed", "catalog_enriched"))
    counts.append(("enriched_lines", enriched.count()))
    counts.append(("lines_with_keyword", enriched.where(F.col("seo_keyword").isNotNull()).count()))

    snap_path = write_snapshot(prepare_snapshot_rows(enriched, day), out, "formatted/catalog", iso(day))
    snapshot = spark.read.parquet(snap_path).withColumn("run_date", F.lit(day))
    counts.append(("snapshot_rows", snapshot.count()))
    counts.append(("terms_selected", terms.select_search_terms(snapshot).count()))

    provider = provider or TableProvider(read_table(spark, root, "interest_scores"))
    scores = collect_scores(snapshot, provider, day, geo).checkpoint(eager=True)
    if scores.isEmpty():
        raise RuntimeError(f"no scores came back for run {day} and geo {geo}")
    raw_dir = os.path.join(out, "raw", "trends")
    write_text_partitioned(trends_json(scores), raw_dir, "json", ["geo", "run_date"])
    formatted = tf.format_trends(tf.read_trend_files(spark, os.path.join(raw_dir, f"geo={geo}", f"run_date={iso(day)}")))
    formatted_path = write_snapshot(formatted, out, f"formatted/trends/geo={geo}", iso(day))
    trends_long = spark.read.parquet(formatted_path).withColumn("run_date", F.lit(day))
    counts.append(("score_rows", trends_long.count()))

    matched = matching.match_products(snapshot, trends_long)
    combined_path = write_snapshot(matched.select(*matching.COMBINED_COLUMNS), out, f"combined/geo={geo}", iso(day))
    combined = spark.read.parquet(combined_path)
    counts.append(("matched_rows", combined.count()))

    docs = publish.search_documents(combined, iso(day))
    if search_client_factory is None:
        report = search.write_bulk_files(docs, os.path.join(out, "search_bulk", f"geo={geo}", f"run_date={iso(day)}"))
    else:
        report = search.bulk_index(docs, search_client_factory).checkpoint(eager=True)
    counts.append(("documents_loaded", search.loaded_count(report)))

    return spark.createDataFrame([(day, geo, s, int(n)) for s, n in counts],
                                 "run_date date, geo string, stage string, n bigint")
