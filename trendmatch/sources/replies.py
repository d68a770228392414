"""Recorded language-model answers read into (catalog line, keyword) entries.

An answer maps positions of its batch to keywords, either as a JSON object
``{"1": "kw", ...}`` (1-based positions) or as a JSON array (0-based items),
often wrapped in a code fence.  Reading is strict: after the fence is removed
the text must be exactly one JSON value with double quotes, and positions
outside the batch are ignored, so an answer can never write into a
neighbouring batch.  Parsing is a chain of built-in expressions; no Python
runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendmatch.functions import jsonx
from trendmatch.functions.text import ustrip

_WS = r"[\s\x{1c}-\x{1f}]"


def strip_code_fence(reply: Column) -> Column:
    """Trim, drop a leading ```json tag and a trailing ``` fence with the white space beside them."""
    t = ustrip(reply)
    t = F.regexp_replace(t, r"(?U)\A```json" + _WS + "*", "")
    return F.regexp_replace(t, r"(?U)" + _WS + r"*```\z", "")


def keyword_value(v: Column) -> Column:
    """A reply value as keyword text: strings as is, null as NULL, lists joined by ','."""
    ty = jsonx.variant_type(v)
    return (F.when(ty == "VOID", F.lit(None).cast("string"))
            .when(ty == "STRING", jsonx.variant_as_string(v))
            .when(ty.startswith("ARRAY"), F.array_join(F.try_variant_get(v, "$", "array<string>"), ","))
            .otherwise(jsonx.variant_as_string(v)))


def reply_entries(replies: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """All mapped entries of the given answers.

    ``replies`` needs reply_id, batch_start, batch_rows and reply.  Output:
    ``keep`` columns (default reply_id), entry_pos, row_ord, seo_keyword.
    """
    keep = keep or ["reply_id"]
    text = strip_code_fence(F.col("reply"))
    extra = [c for c in ("batch_start", "batch_rows") if c not in keep]
    df = replies.select(*keep, *extra, text.alias("_t"))
    first = F.substring("_t", 1, 1)
    strict = jsonx.is_strict_json(F.col("_t"))
    obj = F.when((first == "{") & strict, jsonx.parse_object(F.col("_t")))
    arr = F.when((first == "[") & strict, jsonx.parse_array(F.col("_t")))
    obj_entries = F.transform(
        F.map_entries(obj),
        lambda e: F.struct(
            F.when(e["key"].rlike(r"\A[0-9]+\z"), e["key"].try_cast("bigint") - 1).alias("idx"),
            e["value"].alias("value")))
    arr_entries = F.transform(arr, lambda x, i: F.struct(i.cast("bigint").alias("idx"), x.alias("value")))
    df = df.select(*keep, *extra,
                   F.posexplode(F.coalesce(obj_entries, arr_entries)).alias("entry_pos", "_e"))
    df = df.where((F.col("_e.idx") >= 0) & (F.col("_e.idx") < F.col("batch_rows")))
    return df.select(*keep, F.col("entry_pos").cast("int").alias("entry_pos"),
                     (F.col("batch_start") + F.col("_e.idx")).alias("row_ord"),
                     keyword_value(F.col("_e.value")).alias("seo_keyword"))


def parse_model_replies(keyword_replies: DataFrame) -> DataFrame:
    """Entries of every recorded answer: reply_id, entry_pos, row_ord, seo_keyword."""
    return reply_entries(keyword_replies)


def chosen_answers(keyword_replies: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Per batch_start, the answer with the highest attempt (ties: latest received_at, then largest reply_id).

    One aggregation; the answer text travels in the aggregate so no join back is needed.
    """
    best = F.max(F.struct("attempt", "received_at", "reply_id", "batch_rows", "reply", "feed_date", *keep))
    return (keyword_replies.groupBy("batch_start").agg(best.alias("_m"))
            .select("batch_start", "_m.attempt", "_m.received_at", "_m.reply_id",
                    "_m.batch_rows", "_m.reply", "_m.feed_date",
                    *[f"_m.{c}" for c in keep]))
