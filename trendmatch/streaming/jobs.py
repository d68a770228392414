"""The streaming jobs.

``run_*`` functions start a query with ``trigger(availableNow=True)``, wait for
it to drain what has arrived and return the maintained result.  The same
queries run continuously with another trigger.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmatch.operators.enrich import merge_reply_mappings
from trendmatch.plans.trends import read_formatted
from trendmatch.session import work_dir
from trendmatch.sinks.files import replace_partitions
from trendmatch.sinks.upsert import has_table, read_store, upsert
from trendmatch.sources import trend_files as tf

LATEST_COLUMNS = ["geo", "term", "obs_date", "trend_score", "fetched_at", "request_id"]


def read_table_stream(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    """What lands in ``root`` as ``<name>*.parquet``, files or folders of part files, read as a stream."""
    pattern = os.path.join(root, f"{name}*.parquet")
    reader = spark.readStream.schema(spark.read.parquet(pattern).schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(pattern)


def _run(query_builder, checkpoint: str):
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q


def stream_latest_interest(stream: DataFrame, store: str, checkpoint: str, trigger_now: bool = True):
    """Keep the latest non-NULL score per (geo, lower-cased term, obs_date) in a keyed store."""
    rows = stream.where(F.col("score").isNotNull()).select(
        "geo", F.lower("term").alias("term"), "obs_date", F.col("score").cast("bigint").alias("trend_score"),
        "fetched_at", "request_id")

    def apply(batch: DataFrame, batch_id: int) -> None:
        upsert(batch, store, ["geo", "term", "obs_date"], ["fetched_at", "request_id"])

    writer = rows.writeStream.foreachBatch(apply)
    return _run(writer, checkpoint)


def run_stream_latest_interest(spark: SparkSession, root: str, out: str | None = None,
                               max_files: int | None = None) -> DataFrame:
    """Stream provider answers into the latest-score table and return it."""
    out = out or work_dir(spark, "stream_latest_interest")
    stream_latest_interest(read_table_stream(spark, root, "interest_scores", max_files),
                           os.path.join(out, "table"), os.path.join(out, "_checkpoint"))
    path = os.path.join(out, "table")
    if not has_table(spark, path):
        return spark.createDataFrame([], "geo string, term string, obs_date date, trend_score bigint, "
                                         "fetched_at timestamp_ntz, request_id bigint")
    return read_store(spark, path, LATEST_COLUMNS)


def run_stream_reply_keywords(spark: SparkSession, root: str, out: str | None = None,
                              max_files: int | None = None) -> DataFrame:
    """Keep each batch's chosen answer current as answers stream in; return the line keywords.

    The store holds one chosen answer per batch (highest attempt, then latest
    received_at, then largest reply_id); a better answer replaces the batch's
    entries, so lines it no longer maps disappear from the result.
    """
    out = out or work_dir(spark, "stream_reply_keywords")
    store = os.path.join(out, "chosen")

    def apply(batch: DataFrame, batch_id: int) -> None:
        upsert(batch, store, ["batch_start"], ["attempt", "received_at", "reply_id"])

    stream = read_table_stream(spark, root, "keyword_replies", max_files)
    _run(stream.writeStream.foreachBatch(apply), os.path.join(out, "_checkpoint"))
    columns = [c for c in stream.columns]
    if not has_table(spark, store):
        return spark.createDataFrame([], "row_ord bigint, seo_keyword string")
    return merge_reply_mappings(read_store(spark, store, columns))


def daily_interest_counts(rows: DataFrame) -> DataFrame:
    """Per (obs_date, geo): distinct rows, distinct requests and distinct rows with a score."""
    return rows.groupBy("obs_date", "geo").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("request_id").alias("requests"),
        F.count("score").alias("scored_rows"))


def run_stream_daily_interest_counts(spark: SparkSession, root: str, out: str | None = None,
                                     max_files: int | None = None) -> DataFrame:
    """Count provider rows per observed day and market as they stream in, late rows included.

    The stream appends all rows through the exactly-once file sink and keeps no
    state.  Repeated deliveries are exact copies sharing (request_id, term,
    obs_date); they are dropped when the sink is counted.
    """
    out = out or work_dir(spark, "stream_daily_counts")
    sink = os.path.join(out, "rows")
    stream = read_table_stream(spark, root, "interest_scores", max_files)
    _run(stream.writeStream.format("parquet").option("path", sink).outputMode("append"),
         os.path.join(out, "_checkpoint"))
    return daily_interest_counts(spark.read.schema(stream.schema).parquet(sink)
                                 .dropDuplicates(["request_id", "term", "obs_date"]))


def run_stream_trend_files_to_long(spark: SparkSession, root: str, out: str | None = None,
                                   max_files: int | None = None) -> DataFrame:
    """Format trend files as they land; a newer file for a (run_date, geo) replaces the run's rows.

    The chosen file per (run_date, geo) lives in a keyed store (latest
    written_at, then largest file_id, even when it arrives first); each batch
    rewrites the long rows of the pairs it touched, and unreadable files go
    to a quarantine folder; a pair whose newest file is unreadable has no rows.
    Returns the stored long rows.
    """
    out = out or work_dir(spark, "stream_trend_files")
    store = os.path.join(out, "chosen")
    long_path = os.path.join(out, "trends")
    quarantine = os.path.join(out, "quarantine")

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.checkpoint(eager=True)
        tf.quarantine_bad_trend_files(batch).write.mode("append").parquet(quarantine)
        upsert(batch, store, ["run_date", "geo"], ["written_at", "file_id"])
        chosen = read_store(batch.sparkSession, store).join(batch.select("run_date", "geo").distinct(),
                                                             ["run_date", "geo"], "left_semi")
        replace_partitions(tf.format_trends(chosen), chosen, long_path, ["run_date", "geo"])

    stream = read_table_stream(spark, root, "trend_files", max_files)
    _run(stream.writeStream.foreachBatch(apply), os.path.join(out, "_checkpoint"))
    if not has_table(spark, store):
        return spark.createDataFrame([], "run_date date, geo string, date date, keyword string, trend_score bigint")
    return read_formatted(spark, long_path)
