"""Jobs that call outside services through caller-given clients.

Clients are built on the executors by factories the caller passes in, so
credentials never travel with the data.  Every answer from a service is
written out once before anything uses it.
"""

from __future__ import annotations

import os
import time
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmatch.clients import model as model_client
from trendmatch.clients import search
from trendmatch.clients.provider import LiveProvider
from trendmatch.operators import enrich, publish, terms
from trendmatch.plans.inputs import DEFAULT_GEO, feed, iso, parse_run_date, snapshots
from trendmatch.plans.matching import publish_documents
from trendmatch.session import work_dir
from trendmatch.sources.tables import read_table


def call_model(spark: SparkSession, root: str, client_factory: Callable[[], object], model: str,
               out: str | None = None, tries: int = 3, delay_s: float = 5.0, concurrency: int = 5,
               sleep: Callable[[float], None] = time.sleep) -> DataFrame:
    """Send every batch prompt of the feed to the model and return the recorded answers.

    Run again with the same ``out`` after a failure, it sends only the prompts that are left.
    """
    lines = feed(spark, root)
    prompts = enrich.build_prompts(lines, enrich.batch_products(lines))
    return model_client.recorded_answers(prompts, client_factory, model, out or work_dir(spark, "model_replies"), tries=tries,
                                         delay_s=delay_s, concurrency=concurrency, sleep=sleep)


def generate_keywords_with_model(spark: SparkSession, root: str, client_factory: Callable[[], object], model: str,
                                 out: str | None = None, **call_options) -> DataFrame:
    """Enrich the whole feed with keywords from a live model: prompts, calls, parsing, merge, attach.

    Each day's lines are batched in feed order; an answer's positions are
    mapped back through the batch's (position → row_ord) list, since a day's
    lines need not be consecutive row_ords.
    """
    lines = feed(spark, root)
    batches = enrich.batch_products(lines)
    prompts = enrich.build_prompts(lines, batches)
    recorded = model_client.recorded_answers(prompts, client_factory, model, out or work_dir(spark, "model_replies"), **call_options)
    positions = (batches.join(prompts.select("feed_date", "batch_no", "first_row_ord"), ["feed_date", "batch_no"])
                 .select(F.col("first_row_ord").alias("batch_id"), "pos", "row_ord"))
    return enrich.attach_keywords(lines, enrich.map_answers_by_position(recorded, positions))


def fetch_with_backoff(spark: SparkSession, root: str, client_factory: Callable[[], object], run_date=None,
                       days: int = 1, out: str | None = None, tries: int = 3,
                       sleep: Callable[[float], None] = time.sleep, seed: int | None = None,
                       concurrency: int = 1) -> DataFrame:
    """Fetch one run's selected terms for every active market from a live provider.

    Requests hold at most 5 terms; rate-limited calls are retried up to
    ``tries`` times, waiting 10 × attempt plus 0–5 seconds.  Answers and the
    log of every call are recorded once (``interest_scores`` and
    ``provider_calls`` under the output folder); the stored answers are returned.
    """
    snap = snapshots(spark, root)
    if run_date is None:
        run_date = snap.agg(F.max("run_date")).first()[0]
    day = parse_run_date(run_date)
    requests = terms.select_search_terms(snap.where(F.col("run_date") == F.lit(day)))
    # markets is a fixed list of locales, read once; each term group is asked for every active market
    geos = sorted(r["geo"] for r in read_table(spark, root, "markets").where(F.col("active")).select("geo").collect())
    asked = requests.withColumn("geo", F.explode(F.array(*[F.lit(g) for g in geos]))) if geos else requests.limit(0)
    provider = LiveProvider(client_factory, tries=tries, concurrency=concurrency, sleep=sleep, seed=seed)
    fetched, calls = provider.fetch_logged(asked.select("geo", "request_id", "term"), day, days=days)
    path = out or work_dir(spark, "provider_answers")
    calls.write.mode("append").parquet(os.path.join(path, "provider_calls"))
    fetched.withColumn("run_date", F.lit(day)).write.mode("append").parquet(os.path.join(path, "interest_scores"))
    return spark.read.parquet(os.path.join(path, "interest_scores"))


def bulk_index_documents(spark: SparkSession, root: str, client_factory: Callable[[], object] | None = None,
                         run_date=None, geo: str = DEFAULT_GEO, index: str = publish.DEFAULT_INDEX,
                         chunk_size: int = 500, out: str | None = None) -> DataFrame:
    """Bulk-load one run's documents through the client; one report row per chunk sent.

    Without a client the documents go to NDJSON files for offline loading.
    Documents replace equal ids; ids of a larger earlier run stay unless
    ``prune_stale_documents`` is run.
    """
    docs = publish_documents(spark, root, run_date, geo, index)
    if client_factory is None:
        return search.write_bulk_files(docs, out or work_dir(spark, "bulk_files"))
    return search.bulk_index(docs, client_factory, chunk_size).checkpoint(eager=True)


def prune_stale_documents(previous: DataFrame, current: DataFrame, run_date, client_factory: Callable[[], object],
                          chunk_size: int = 500) -> DataFrame:
    """Delete the run's ids that the index holds (``previous``) but ``current`` no longer produces."""
    stale = search.stale_ids(previous, current, iso(parse_run_date(run_date)))
    return search.delete_documents(stale, client_factory, chunk_size).checkpoint(eager=True)


def publish_matches(spark: SparkSession, root: str, run_date=None, geo: str = DEFAULT_GEO,
                    index: str = publish.DEFAULT_INDEX, client_factory: Callable[[], object] | None = None,
                    out: str | None = None) -> DataFrame:
    """Turn one run's matched rows into documents with stable ids, bulk-load them and report the count.

    The documents are checkpointed first, so the load and the returned rows
    are the same documents; equal ids replace earlier documents in the index.
    The report (run date, market, index, documents, loaded) is stored under
    ``out/report``.  Returns the documents.
    """
    out = out or work_dir(spark, "publish")
    docs = publish_documents(spark, root, run_date, geo, index).checkpoint(eager=True)
    loaded = search.loaded_count(search.bulk_index(docs, client_factory) if client_factory
                                 else search.write_bulk_files(docs, os.path.join(out, "bulk")))
    day = docs.select(F.split("_id", "_")[0].alias("d")).first()
    report = spark.createDataFrame(
        [(day["d"] if day else None, geo, index, docs.count(), loaded)],
        "run_date string, geo string, index string, documents bigint, loaded bigint")
    report.write.mode("overwrite").json(os.path.join(out, "report"))
    return docs
