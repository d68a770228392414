"""Texts that are spelled alike, by the three-letter pieces that they share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendmatch.session import checkpoint_root

PIECE = 3


def pieces(text: str) -> Column:
    """The distinct runs of three code points in a column; none for shorter texts."""
    starts = F.when(F.length(text) >= PIECE, F.sequence(F.lit(1), F.length(text) - (PIECE - 1))).otherwise(F.array().cast("array<int>"))
    return F.array_distinct(F.transform(starts, lambda i: F.substring(F.col(text), i, F.lit(PIECE))))


def similar_texts(texts: DataFrame, others: DataFrame, least: float = 0.5) -> DataFrame:
    """All pairs of a ``term`` of ``texts`` and one of ``others`` (as ``other``) whose ``similarity`` is at least ``least``.

    Similarity is the share of common pieces among all distinct pieces of both.  Two texts that are alike enough must share
    one of their rarest pieces, so only these are joined: of n pieces, all but the ``least`` * n most frequent ones, plus one.
    """
    checkpoint_root(texts.sparkSession)
    sides = (texts.select("term", F.lit(True).alias("_asks")).distinct()
             .unionByName(others.select("term", F.lit(False).alias("_asks")).distinct())
             .select("term", "_asks", pieces("term").alias("_pieces"))
             .select("term", "_asks", F.size("_pieces").alias("_size"), F.explode("_pieces").alias("_piece")).checkpoint(eager=True))
    often = sides.groupBy("_piece").agg(F.count(F.lit(1)).alias("_often"))
    rarest_first = F.array_sort(F.collect_list(F.struct("_often", "_piece")))
    ordered = (sides.join(often, "_piece").groupBy("term", "_asks", "_size").agg(rarest_first.alias("_found"))
               .select("term", "_asks", "_size", F.col("_found._piece").alias("_pieces")).checkpoint(eager=True))
    kept = F.slice("_pieces", F.lit(1), F.col("_size") - F.ceil(F.col("_size") * least).cast("int") + 1)
    rare = ordered.select("term", "_asks", "_size", "_pieces", F.explode(kept).alias("_piece"))
    asking = rare.where("_asks").drop("_asks")
    offered = rare.where("not _asks").select("_piece", *[F.col(c).alias("other" + c.removeprefix("term")) for c in ("term", "_size", "_pieces")])
    common = F.size(F.array_intersect("_pieces", "other_pieces"))
    near_in_size = (F.col("other_size") >= least * F.col("_size")) & (F.col("_size") >= least * F.col("other_size"))
    return (asking.join(offered, "_piece").where(near_in_size)
            .select("term", "other", (common / (F.col("_size") + F.col("other_size") - common)).alias("similarity"))
            .where(F.col("similarity") >= least).distinct())


def closest_terms(open_terms: DataFrame, scored: DataFrame, least: float = 0.5) -> DataFrame:
    """Per (geo, term) of ``open_terms``: the market's scored term that is spelled most like it, and that one's interest.

    ``scored`` holds geo, term and relative_interest.  Ties go to the first term by code point; without a
    term that is alike enough, the row stays with NULLs.  Texts are compared once, not once per market.
    """
    alike = similar_texts(open_terms, scored, least)
    offers = scored.withColumnRenamed("term", "other").join(alike, "other")
    best = F.min(F.struct((-F.col("similarity")).alias("_far"), F.col("other").alias("closest_term"), "similarity", "relative_interest"))
    chosen = offers.groupBy("geo", "term").agg(best.alias("_m")).select("geo", "term", "_m.closest_term", "_m.similarity", "_m.relative_interest")
    return open_terms.join(chosen, ["geo", "term"], "left")
