"""Provider call log: per-request retry audit and daily rate-limit health."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def provider_retry_audit(provider_calls: DataFrame, interest_scores: DataFrame) -> DataFrame:
    """Per request: attempts, rate limits, seconds waited, final outcome, and whether scores arrived."""
    final = F.max(F.struct("attempt", "called_at", "call_id", "outcome"))
    audit = provider_calls.groupBy("request_id").agg(
        F.min("run_date").alias("run_date"),
        F.min("geo").alias("geo"),
        F.max("attempt").alias("attempts"),
        F.count(F.when(F.col("outcome") == "rate_limited", 1)).alias("rate_limited"),
        F.sum("wait_s").alias("waited_s"),
        F.count(F.lit(1)).alias("calls"),
        final.alias("_f"))
    scored = interest_scores.select("request_id").distinct().withColumn("_scored", F.lit(True))
    return (audit.join(scored, "request_id", "left")
            .select("request_id", "run_date", "geo", F.col("attempts").cast("int").alias("attempts"),
                    "rate_limited", "waited_s", F.col("_f.outcome").alias("final_outcome"),
                    F.coalesce("_scored", F.lit(False)).alias("scored"), "calls"))


def rate_limit_daily(provider_calls: DataFrame) -> DataFrame:
    """Per (run_date, geo): requests, calls, rate-limited calls, requests given up and the rate-limited share."""
    final = F.max(F.struct("attempt", "called_at", "call_id", "outcome"))
    per_request = provider_calls.groupBy("request_id", "run_date", "geo").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count(F.when(F.col("outcome") == "rate_limited", 1)).alias("rl"),
        final.alias("_f"))
    return (per_request.groupBy("run_date", "geo").agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum("calls").alias("calls"),
        F.sum("rl").alias("rate_limited_calls"),
        F.count(F.when(F.col("_f.outcome") != "ok", 1)).alias("given_up"))
        .withColumn("rate_limited_share", F.col("rate_limited_calls") / F.col("calls")))
