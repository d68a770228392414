"""Word sequences in texts: which phrases a text mentions, and which keyword its phrases suggest.

Texts are cut into words (runs of letters, marks and numbers, in lower case); every run of
a few words is a phrase.  Phrases of texts and of terms meet in an equi-join, so
no text is compared with every term.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendmatch.operators.terms import clean_keyword_tokens

FEW_TERMS = 200_000  # so many take some tens of MB in each task


def words(text: Column | str) -> Column:
    """The words of a text in order; NULL for a missing text."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), F.lit(0))


def phrases(of: Column, lengths: list[int]) -> Column:
    """All distinct runs of so many ``lengths`` words, joined by spaces.

    ``of`` should be a column of its own: an expression would be computed again for every run.
    """
    def runs(n: int) -> Column:
        starts = F.when(F.size(of) >= n, F.sequence(F.lit(1), F.size(of) - (n - 1))).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.array_join(F.slice(of, i, n), " "))

    return F.array_distinct(F.flatten(F.array(*[runs(n) for n in lengths])))


def missed_search_terms(enriched: DataFrame, terms: DataFrame) -> DataFrame:
    """Lines whose description mentions a term that their keyword doesn't.

    ``terms`` holds distinct ``term`` values and columns to carry along.  Terms without words are never mentioned.
    """
    asked = terms.withColumn("_words", words("term")).where(F.size("_words") > 0)
    counts = asked.groupBy(F.size("_words").alias("length")).count().collect()  # a few: terms are short
    lengths = sorted(r["length"] for r in counts) or [1]
    asked = asked.withColumn("_phrase", F.array_join("_words", " ")).drop("_words")
    # Spark can't tell how many phrases the lines hold, and might send all of these to every task
    asked = asked.hint("broadcast" if sum(r["count"] for r in counts) <= FEW_TERMS else "merge")

    def padded(text: Column) -> Column:
        return F.concat(F.lit(" "), text, F.lit(" "))

    lines = (enriched.where(F.col("short_description").isNotNull())
             .select("row_ord", "article_no", "seo_keyword", padded(F.array_join(words("seo_keyword"), " ")).alias("_known"),
                     words("short_description").alias("_words"))
             .select("row_ord", "article_no", "seo_keyword", "_known", F.explode(phrases(F.col("_words"), lengths)).alias("_phrase")))
    missing = ~F.coalesce(F.contains("_known", padded(F.col("_phrase"))), F.lit(False))
    return lines.join(asked, "_phrase").where(missing).drop("_phrase", "_known")


def suggest_keywords(enriched: DataFrame, longest: int = 4, held_out: int = 10) -> DataFrame:
    """Suggest a keyword for each line without one, and for every ``held_out``-th line with one, to see how good that is.

    From the other lines every phrase learns the keyword that it most often goes with, and how sure that is: the share
    of its lines, counting one more so that rare phrases are less sure.  A line follows its surest phrase, or
    else the most frequent keyword.  Ties go to the phrase seen more often, then to the later keyword by code point.
    """
    first = (clean_keyword_tokens(enriched, keys=("row_ord",)).groupBy("row_ord")
             .agg(F.min(F.struct("pos", "term")).alias("_m")).select("row_ord", F.col("_m.term").alias("actual")))
    found = phrases(F.col("_words"), [*range(1, longest + 1)])
    lines = (enriched.where(F.col("short_description").isNotNull()).select("row_ord", words("short_description").alias("_words"))
             .join(first, "row_ord", "left"))
    learned = F.col("actual").isNotNull() & (F.col("row_ord") % held_out != 0)
    best = F.max(F.struct("n", "actual"))
    taught = lines.where(learned)
    rules = (taught.select("actual", F.explode(found).alias("_phrase")).groupBy("_phrase", "actual").agg(F.count(F.lit(1)).alias("n"))
             .groupBy("_phrase").agg(F.sum("n").alias("lines"), best.alias("_m"))
             .select("_phrase", F.struct((F.col("_m.n") / (F.col("lines") + 1)).alias("sure"), "lines",
                                         F.col("_m.actual").alias("suggested")).alias("rule")))
    usual = taught.groupBy("actual").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "actual").first()
    asked = lines.where(~learned)
    chosen = (asked.select("row_ord", F.explode(found).alias("_phrase")).join(rules, "_phrase")
              .groupBy("row_ord").agg(F.max("rule").alias("rule")))
    return asked.join(chosen, "row_ord", "left").select(
        "row_ord", F.col("actual").isNotNull().alias("held_out"), "actual",
        F.coalesce("rule.suggested", F.lit(usual and usual["actual"]).cast("string")).alias("suggested"))
