"""Bounded-memory estimates: distinct terms, score quantiles and heavy-hitter keywords."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_terms(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per geo: exact row count and a HyperLogLog++ estimate of distinct terms."""
    return clean.groupBy("geo").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("term", rsd).alias("approx_terms"))


def approx_score_quantiles(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per (geo, term): exact count of scores and approximate median and 90th percentile.

    ``percentile_approx`` keeps a bounded summary per group (its rank error is
    at most n / accuracy) and always returns a delivered score.
    """
    scored = clean.where(F.col("trend_score").isNotNull())
    q = F.percentile_approx("trend_score", [0.5, 0.9], accuracy)
    return (scored.groupBy("geo", "term").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("geo", "term", "n", F.col("_q")[0].cast("bigint").alias("p50"),
                    F.col("_q")[1].cast("bigint").alias("p90")))


def heavy_hitters(terms: DataFrame, share: float = 0.005) -> DataFrame:
    """Terms holding at least ``share`` of all tokens, with their counts.

    Counting is a distributed aggregation combined on the map side, so task
    memory is bounded by the distinct terms of one partition and spills
    beyond it; the reported counts are exact.  The threshold needs the total,
    a single number.
    """
    counts = terms.groupBy("term").agg(F.count(F.lit(1)).alias("approx_count"))
    total = terms.agg(F.count(F.lit(1))).first()[0]
    return counts.where(F.col("approx_count") >= F.lit(share * total))
