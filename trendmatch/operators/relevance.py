"""Which products a search term fits best, by the BM25 weight of the words that they share."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendmatch.operators.phrases import words
from trendmatch.session import checkpoint_root, ship_package

SATURATION = 1.2  # how fast repeated words stop adding (k1)
LENGTH_SHARE = 0.75  # how much longer texts count for less (b)
GROUP_TEXTS = 10_000  # about so many texts and terms are scored against each other in one go
GROUP_TERMS = 4_000
SLICE = 500  # texts whose scores are held at a time
SLACK = 1e-6  # more than rounding can change


def word_weights(cut: DataFrame, wanted: DataFrame) -> DataFrame:
    """Per ``wanted`` word and text (article_no, _words): what the word adds to the text's relevance."""
    cut = cut.withColumn("_length", F.size("_words"))
    size = cut.agg(F.count(F.lit(1)).alias("texts"), F.avg("_length").alias("length")).first()
    found = (cut.select("article_no", "_length", F.explode("_words").alias("word")).join(wanted.select("word").distinct(), "word", "left_semi")
             .groupBy("word", "article_no", "_length").agg(F.count(F.lit(1)).alias("_f")).checkpoint(eager=True))
    rarity = found.groupBy("word").agg(F.count(F.lit(1)).alias("_n")).select(
        "word", F.log(1 + (size["texts"] - F.col("_n") + 0.5) / (F.col("_n") + 0.5)).alias("_rarity"))
    # without any word there are no rows to weigh
    damping = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * F.col("_length") / (size["length"] or 1.0))
    return found.join(rarity, "word").select("word", "article_no", (F.col("_rarity") * F.col("_f") / (F.col("_f") + damping)).alias("weight"))


def best_of_group(weights: pa.Table, asked: pa.Table, k: int) -> pa.Table:
    """For each term of ``asked`` (id, word), the ``k`` most relevant texts of ``weights`` (word, article_no, weight)."""
    vocabulary = pc.unique(asked["word"])
    weights = weights.filter(pc.is_in(weights["word"], value_set=vocabulary))
    articles = pc.unique(weights["article_no"])
    articles = articles.take(pc.sort_indices(articles, null_placement="at_start"))

    def codes(column: pa.ChunkedArray, known: pa.Array) -> np.ndarray:
        return pc.index_in(column, value_set=known).to_numpy().astype(np.int64)

    ids, term = np.unique(asked["id"].to_numpy(), return_inverse=True)
    word = codes(asked["word"], vocabulary)
    holders = np.split(term[np.argsort(word, kind="stable")], np.cumsum(np.bincount(word, minlength=len(vocabulary)))[:-1])
    # one weight per text and word, in the order of texts
    place, at = np.unique(codes(weights["article_no"], articles) * len(vocabulary) + codes(weights["word"], vocabulary), return_inverse=True)
    weight = np.bincount(at, weights["weight"].to_numpy(), len(place))
    text, word = np.divmod(place, max(len(vocabulary), 1))

    term, best, value = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
    least = np.full(len(ids), -1.0)  # a text must exceed this: of equals, the first stay
    for first in range(0, len(articles), SLICE):
        part = slice(*np.searchsorted(text, [first, first + SLICE]))
        scores = np.zeros((len(ids), SLICE))
        for w in np.unique(word[part]):
            of = word[part] == w
            scores[np.ix_(holders[w], text[part][of] - first)] += weight[part][of]
        t, x = np.nonzero((scores > 0) & (scores > least[:, None] - SLACK))
        v = np.round(scores[t, x], 6)
        new = v > least[t]
        term, best, value = np.append(term, t[new]), np.append(best, x[new] + first), np.append(value, v[new])
        order = np.lexsort((best, -value, term))
        term, best, value = term[order], best[order], value[order]
        rank = np.arange(len(term)) - np.searchsorted(term, term)
        least[term[rank == k - 1]] = value[rank == k - 1]
        term, best, value = term[rank < k], best[rank < k], value[rank < k]
    return pa.table({"id": ids[term], "article_no": articles.take(pa.array(best)), "relevance": value})


def best_texts(terms: DataFrame, texts: DataFrame, k: int = 10) -> DataFrame:
    """Per term, the ``k`` most relevant texts: term, rank, article_no, relevance.  Ties go to the first article by code point.

    A frequent word meets many texts and many terms, so most terms share a word with most texts.  These pairs are never
    rows: texts and terms are dealt into groups, and each group of texts only gives its ``k`` best for a term.
    """
    spark = terms.sparkSession
    checkpoint_root(spark)
    asked = (terms.distinct().select("term", F.monotonically_increasing_id().alias("id"), F.array_distinct(words("term")).alias("_wanted"))
             .checkpoint(eager=True))
    cut = texts.select("article_no", words("text").alias("_words")).checkpoint(eager=True)
    by_word = asked.select("id", F.explode("_wanted").alias("word"))
    text_groups, term_groups = cut.count() // GROUP_TEXTS + 1, asked.count() // GROUP_TERMS + 1

    def group(column: str, groups: int):
        return F.pmod(F.xxhash64(column), F.lit(groups)).cast("int")

    def each(groups: int):
        return F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))

    def dealt(rows: DataFrame, of_texts, of_terms):
        keys = ["_texts", "_terms"]
        rows = rows.withColumn("_texts", of_texts).withColumn("_terms", of_terms)
        return rows.repartition(text_groups * term_groups, *keys).groupBy(*keys)

    ship_package(spark)
    scored = (dealt(word_weights(cut, by_word), group("article_no", text_groups), each(term_groups))
              .cogroup(dealt(by_word, each(text_groups), group("id", term_groups)))
              .applyInArrow(lambda weights, wanted: best_of_group(weights, wanted, k), "id long, article_no string, relevance double"))
    order = Window.partitionBy("id").orderBy(F.desc("relevance"), "article_no")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return asked.join(ranked, "id").select("term", "rank", "article_no", "relevance")
