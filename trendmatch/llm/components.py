"""Connected components of a graph that may have any number of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendmatch.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) of every node on a link of ``links`` (``a``, ``b``).

    Each pass ties every node to the smallest one that it knows of, first among
    its larger neighbours and then among its smaller ones, until only stars are
    left.  The number of passes grows with the logarithm of the longest chain.
    """
    stars = stored(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low"))
                   .filter("node != low").distinct(), "links")
    seen = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return stars.select("node", F.col("low").alias("component")).union(stars.select("low", "low").distinct())
        seen = state
        both = stars.union(stars.select("low", "node"))
        lowest = both.groupBy("node").agg(F.least("node", F.min("low")).alias("target"))
        large = (both.filter("low > node").join(lowest, "node")
                 .select(F.col("low").alias("node"), F.col("target").alias("low")).distinct())
        lowest = large.groupBy("node").agg(F.min("low").alias("target"))
        small = large.join(lowest, "node").filter("low != target").select(F.col("low").alias("node"), "target")
        stars = stored(small.union(lowest).toDF("node", "low").distinct(), "links")
