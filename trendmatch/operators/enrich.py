"""Keyword enrichment of the catalog feed.

The feed is cut into consecutive batches of 250 lines per delivery day; each
batch becomes one prompt; the model's answer maps batch positions to
keywords; answers are merged into one keyword per line and joined back to
the feed.  Batching and prompt building are aggregations bounded by the
batch size; positions come from ``with_dense_index`` so no window ever holds
a whole day in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendmatch.functions.text import clean_keyword_cell, count_words, ustrip
from trendmatch.operators.ordering import with_dense_index
from trendmatch.sources.replies import chosen_answers, reply_entries

BATCH_SIZE = 250


def number_rows(feed: DataFrame) -> DataFrame:
    """row_ord and line_no: the number of feed lines with a smaller row_ord."""
    return with_dense_index(feed.select("row_ord"), ["row_ord"], "line_no")


def batch_products(feed: DataFrame, size: int = BATCH_SIZE) -> DataFrame:
    """Per feed_date, lines in row_ord order cut into batches: row_ord, feed_date, batch_no, pos.

    The position within a day is the global position ordered by (feed_date,
    row_ord) minus the day's first position; the day starts are one small row
    per day.
    """
    numbered = with_dense_index(feed.select("row_ord", "feed_date"), ["feed_date", "row_ord"], "_g")
    starts = numbered.groupBy("feed_date").agg(F.min("_g").alias("_start"))
    day_pos = F.col("_g") - F.col("_start")
    return (numbered.join(starts, "feed_date")
            .select("row_ord", "feed_date",
                    F.floor(day_pos / size).cast("bigint").alias("batch_no"),
                    (day_pos % size + 1).cast("int").alias("pos")))


def build_prompts(feed: DataFrame, batches: DataFrame) -> DataFrame:
    """One prompt body per batch: lines ``pos: description`` joined by line feeds.

    A missing description is written ``nan``.  Each group holds at most one
    batch of lines, so ``collect_list`` is bounded by the batch size.
    """
    lines = (batches.join(feed.select("row_ord", "short_description"), "row_ord")
             .select("feed_date", "batch_no", "row_ord", "pos",
                     F.concat(F.col("pos").cast("string"), F.lit(": "),
                              F.coalesce(F.col("short_description"), F.lit("nan"))).alias("_line")))
    body = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("pos", "_line"))), lambda x: x["_line"]), "\n")
    return lines.groupBy("feed_date", "batch_no").agg(
        F.min("row_ord").alias("first_row_ord"),
        F.count(F.lit(1)).cast("int").alias("n"),
        body.alias("input_text"))


def merge_reply_mappings(keyword_replies: DataFrame) -> DataFrame:
    """One keyword per line from the chosen answers; the entry with the largest entry_pos wins."""
    entries = reply_entries(chosen_answers(keyword_replies), keep=["reply_id"])
    best = F.max(F.struct("entry_pos", "reply_id", "seo_keyword"))
    return entries.groupBy("row_ord").agg(best.alias("_m")).select("row_ord", F.col("_m.seo_keyword").alias("seo_keyword"))


def attach_keywords(feed: DataFrame, mappings: DataFrame) -> DataFrame:
    """Every feed line with its keyword (NULL when none); an existing seo_keyword is replaced."""
    base = feed.drop("seo_keyword") if "seo_keyword" in feed.columns else feed
    return base.join(mappings.select("row_ord", "seo_keyword"), "row_ord", "left")


def enrich_catalog(feed: DataFrame, keyword_replies: DataFrame) -> DataFrame:
    """The feed (missing-value tokens already NULL) plus the keyword of its batch's chosen answer."""
    return attach_keywords(feed, merge_reply_mappings(keyword_replies)).select(*feed.columns, "seo_keyword")


def keyword_coverage_by_category(enriched: DataFrame) -> DataFrame:
    """Per category as written: lines, lines with a keyword and their share."""
    return (enriched.groupBy("category")
            .agg(F.count(F.lit(1)).alias("lines"), F.count("seo_keyword").alias("with_keyword"))
            .withColumn("share", F.col("with_keyword") / F.col("lines")))


def resume_enrichment(enriched: DataFrame, size: int = BATCH_SIZE) -> DataFrame:
    """Lines still without a keyword, renumbered densely and cut into fresh batches."""
    pending = enriched.where(F.col("seo_keyword").isNull()).select("row_ord", "short_description")
    numbered = with_dense_index(pending, ["row_ord"], "_p")
    return numbered.select("row_ord", "short_description",
                           F.floor(F.col("_p") / size).cast("bigint").alias("batch_id"),
                           (F.col("_p") % size + 1).cast("int").alias("pos"))


def _usable(entries: DataFrame, key: str) -> DataFrame:
    return entries.groupBy(key).agg(F.countDistinct("row_ord").alias("mapped_lines"))


def enrichment_attempt_audit(keyword_replies: DataFrame) -> DataFrame:
    """Per batch: attempts, deliveries, whether the chosen answer is usable and lines it maps."""
    stats = keyword_replies.groupBy("batch_start").agg(
        F.max("batch_rows").alias("batch_rows"),
        F.max("attempt").alias("attempts"),
        F.count(F.lit(1)).alias("deliveries"))
    chosen = chosen_answers(keyword_replies)
    mapped = _usable(reply_entries(chosen, keep=["batch_start"]), "batch_start")
    return (stats.join(mapped, "batch_start", "left")
            .select("batch_start", "batch_rows", "attempts", "deliveries",
                    F.coalesce(F.col("mapped_lines") > 0, F.lit(False)).alias("usable"),
                    F.coalesce("mapped_lines", F.lit(0)).cast("bigint").alias("mapped_lines")))


def retry_failed_batches(keyword_replies: DataFrame, rounds: int = 3) -> DataFrame:
    """Replay the recorded attempts round by round and report where each batch settled.

    In round k every unsettled batch takes its attempt-k answer; it settles
    when that answer maps at least one line.  The rounds are evaluated at once:
    a batch settles in the first round whose answer is usable.
    """
    per_attempt = (keyword_replies.where(F.col("attempt").between(1, rounds))
                   .groupBy("batch_start", "attempt")
                   .agg(F.max(F.struct("received_at", "reply_id", "batch_rows", "reply")).alias("_m"))
                   .select("batch_start", "attempt", "_m.reply_id", "_m.batch_rows", "_m.reply"))
    mapped = (reply_entries(per_attempt, keep=["batch_start", "attempt"])
              .groupBy("batch_start", "attempt").agg(F.countDistinct("row_ord").alias("lines")))
    settled = (mapped.where(F.col("lines") > 0).groupBy("batch_start")
               .agg(F.min(F.struct("attempt", "lines")).alias("_s")))
    batches = keyword_replies.select("batch_start").distinct()
    return (batches.join(settled, "batch_start", "left")
            .select("batch_start", F.col("_s.attempt").cast("int").alias("settled_round"),
                    F.coalesce(F.col("_s.lines"), F.lit(0)).cast("bigint").alias("lines_mapped")))


def pending_prompts(pending: DataFrame) -> DataFrame:
    """Prompt bodies for renumbered pending lines (batch_id, pos, short_description).

    The batch id stands in for the batch start, so answers are mapped back
    by (batch_id, pos) rather than by row_ord arithmetic.
    """
    line = F.concat(F.col("pos").cast("string"), F.lit(": "), F.coalesce(F.col("short_description"), F.lit("nan")))
    body = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("pos", line.alias("_l")))),
                                    lambda x: x["_l"]), "\n")
    return (pending.groupBy("batch_id")
            .agg(F.count(F.lit(1)).cast("int").alias("n"), body.alias("input_text"))
            .select(F.lit(None).cast("date").alias("feed_date"), F.col("batch_id").alias("first_row_ord"),
                    "n", "input_text"))


def map_answers_by_position(replies: DataFrame, positions: DataFrame) -> DataFrame:
    """Keywords for lines from answers whose batch_start names a batch rather than a row_ord.

    ``positions`` maps (batch_id, pos) to row_ord; an answer's batch_start is
    its batch_id.  Use it when a batch's lines are not consecutive row_ords
    (per-day batches, renumbered pending lines).
    """
    chosen = chosen_answers(replies).withColumn("_batch_id", F.col("batch_start")).withColumn("batch_start", F.lit(0))
    entries = reply_entries(chosen, keep=["reply_id", "_batch_id"])
    best = F.max(F.struct("entry_pos", "reply_id", "seo_keyword"))
    by_pos = (entries.withColumn("pos", (F.col("row_ord") + 1).cast("int"))
              .groupBy("_batch_id", "pos").agg(best.alias("_m")))
    return (positions.join(by_pos, (positions["batch_id"] == by_pos["_batch_id"]) & (positions["pos"] == by_pos["pos"]))
            .select("row_ord", F.col("_m.seo_keyword").alias("seo_keyword")))


def enrichment_cost(feed: DataFrame, keyword_replies: DataFrame, span: int = BATCH_SIZE) -> DataFrame:
    """Per feed_date: prompts sent, retries, and characters of their numbered descriptions (missing-value tokens are NULL in ``feed``).

    A prompt's lines are known by their range of positions.  Ranges and lines meet in blocks of ``span`` positions, so the
    join is on equal blocks; attempts that sent the same range share its length.
    """
    prompts = (keyword_replies.groupBy("feed_date", "batch_start", "attempt").agg(F.max("batch_rows").alias("batch_rows")))
    last = F.col("batch_start") + F.col("batch_rows") - 1
    block = F.explode(F.sequence(F.floor(F.col("batch_start") / span), F.floor(last / span))).alias("_block")
    ranges = (prompts.where(F.col("batch_rows") > 0).select("batch_start", "batch_rows").distinct()
              .select("batch_start", "batch_rows", last.alias("_last"), block))
    lines = feed.select("row_ord", F.floor(F.col("row_ord") / span).alias("_block"),
                        F.length(F.coalesce("short_description", F.lit("nan"))).alias("_length"))
    position = (F.col("row_ord") - F.col("batch_start") + 1).cast("string")
    sent = (ranges.join(lines, "_block").where(F.col("row_ord").between(F.col("batch_start"), F.col("_last")))
            .groupBy("batch_start", "batch_rows")
            # each line has its position, ': ' and the line feed that parts it from the next
            .agg((F.sum(F.length(position) + 3 + F.col("_length")) - 1).alias("characters")))
    return (prompts.join(sent, ["batch_start", "batch_rows"], "left").groupBy("feed_date").agg(
        F.count(F.lit(1)).alias("prompts"), F.count_if(F.col("attempt") > 1).alias("retries"),
        F.coalesce(F.sum("characters"), F.lit(0)).cast("bigint").alias("characters_sent")))


def keyword_quality_by_model(keyword_replies: DataFrame, longest: int = 5) -> DataFrame:
    """Per model: batches whose chosen answer is its own, how many of them are readable, and lines asked, answered and answered to the brief.

    The prompt asks for one keyword of at most ``longest`` words.
    """
    chosen = chosen_answers(keyword_replies, keep=("model",))
    last = F.max(F.struct("entry_pos", "seo_keyword"))
    lines = (reply_entries(chosen, keep=["model", "batch_start"]).groupBy("model", "batch_start", "row_ord").agg(last.alias("_m"))
             .select("model", "batch_start", F.col("_m.seo_keyword").alias("_keyword")))
    kept = F.filter(F.transform(F.split(clean_keyword_cell(F.col("_keyword")), ","), ustrip), lambda piece: piece != "")
    brief = F.when(F.size(kept) == 1, count_words(F.get(kept, 0)) <= longest).otherwise(False)
    answered = lines.groupBy("model", "batch_start").agg(F.count("_keyword").alias("_lines"), F.count_if(brief).alias("_brief"))
    return (chosen.select("model", "batch_start", "batch_rows").join(answered.drop("model"), "batch_start", "left").groupBy("model").agg(
        F.count(F.lit(1)).alias("batches"), F.count("_lines").alias("usable_batches"), F.sum("batch_rows").alias("lines_asked"),
        F.coalesce(F.sum("_lines"), F.lit(0)).cast("bigint").alias("lines_with_keyword"),
        F.coalesce(F.sum("_brief"), F.lit(0)).cast("bigint").alias("lines_to_brief")))


def enrich_once_per_article(answers: DataFrame, known: DataFrame) -> DataFrame:
    """Which lines the model is asked about, if an article that has a keyword keeps it: row_ord, article_no, asked, seo_keyword.

    ``answers`` holds what the model says about each line (row_ord, article_no, seo_keyword), ``known`` the articles that
    had a keyword before (article_no, seo_keyword).  Of a new article, lines are asked until one gets an answer.
    """
    first = (answers.where(F.col("seo_keyword").isNotNull()).groupBy("article_no")
             .agg(F.min(F.struct("row_ord", "seo_keyword")).alias("_first")))
    lines = (answers.join(known.select("article_no", F.struct("seo_keyword").alias("_known")), "article_no", "left")
             .join(first, "article_no", "left"))
    asked = F.col("_known").isNull() & (F.col("_first").isNull() | (F.col("row_ord") <= F.col("_first.row_ord")))
    return lines.select("row_ord", "article_no", asked.alias("asked"),
                        F.when(asked, F.col("seo_keyword")).otherwise(F.coalesce("_known.seo_keyword", "_first.seo_keyword")).alias("seo_keyword"))
