"""Runs' scores as JSON arrays of day records, one field per term.

A record is ``{"date": "yyyy-MM-dd", "<term>": score or null, ...}`` holding
every term of the run, so a day where a term has no score shows null.  Each
record is built from the run's term list (bounded by the terms asked in one
run) instead of a join of days against terms; records of a run (one per
observed day) are gathered in ascending date order.  Text is UTF-8 with
accents unescaped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def trends_json(long_rows: DataFrame, keys: tuple[str, ...] = ("run_date", "geo")) -> DataFrame:
    """``long_rows`` (keys, date, keyword, trend_score) → keys, json. A term named ``date`` raises."""
    keys = list(keys)
    checked = long_rows.withColumn(
        "keyword", F.when(F.col("keyword") == "date", F.raise_error(F.lit("a term named 'date' cannot be written"))
                          ).otherwise(F.col("keyword")))
    days = (checked.groupBy(*keys, "date")
            .agg(F.map_from_entries(F.collect_list(F.struct("keyword", "trend_score"))).alias("_m")))
    terms = checked.groupBy(*keys).agg(F.array_sort(F.collect_set("keyword")).alias("_terms"))
    record = F.to_json(F.map_from_entries(F.concat(
        F.array(F.struct(F.lit("date").alias("k"),
                         F.date_format("date", "yyyy-MM-dd").cast("variant").alias("v"))),
        F.transform("_terms", lambda t: F.struct(t.alias("k"), F.try_element_at("_m", t).cast("variant").alias("v"))),
    )))
    recs = days.join(terms, keys).select(*keys, "date", record.alias("_rec"))
    body = F.concat(F.lit("[\n  "),
                    F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("date", "_rec"))),
                                             lambda x: x["_rec"]), ",\n  "),
                    F.lit("\n]"))
    return recs.groupBy(*keys).agg(body.alias("json"))
