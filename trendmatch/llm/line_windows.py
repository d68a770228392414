"""Removal of line passages that occurred before, anywhere in the collection.

Every three consecutive lines form a window.  A window whose lines already
occurred, in a document with a smaller id or earlier in the same one, is
repeated; lines under a repeated window are removed, and overlapping windows
merge into one cut.

Lines are compared without white space at their ends; blank lines between them
are skipped and go with the cut around them.  Texts with fewer than three
lines that hold words stay as they are, as do null texts.  All rows are kept: a
text that is nothing but repeats becomes empty.  Rows that agree in id and text
count as one document; a null id comes before all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendmatch.llm.common import free_name, stored

WINDOW = 3


def _windows(lines: Column) -> Column:
    """(first line, last line, two hashes) of each window over the lines that aren't blank."""
    numbered = F.filter(
        F.transform(lines, lambda x, i: F.struct(i.alias("at"), F.xxhash64(F.btrim(x, F.lit(" \t\r"))).alias("h"),
                                                 (F.btrim(x, F.lit(" \t\r")) == "").alias("blank"))),
        lambda x: ~x["blank"])

    def build(full: Column) -> Column:
        def window(first: Column, i: Column) -> Column:
            hashes = [F.get(full, i + k)["h"] for k in range(WINDOW)]
            return F.struct(first["at"].alias("first"), F.get(full, i + WINDOW - 1)["at"].alias("last"),
                            F.xxhash64(*hashes).alias("h1"), F.xxhash64(F.lit(1), *hashes).alias("h2"))
        return F.filter(F.transform(full, window), lambda w: w["last"].isNotNull())

    # a one-element array binds the numbered lines to a name, so that they are computed once
    return F.flatten(F.transform(F.array(numbered), build))


def repeated_windows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Windows that occurred before: ``id``, ``text_hash``, ``first`` and ``last`` line (from 0)."""
    lines = F.split(text_col, "\n")
    found = (docs.filter(F.size(lines) >= WINDOW)
             .select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), F.inline(_windows(lines))))
    found = stored(found, "line-windows")
    place = F.struct("id", "text_hash", "first")
    origin = (found.groupBy("h1", "h2").agg(F.min(place).alias("origin"), F.max(place).alias("latest"))
              .filter("origin != latest").select("h1", "h2", "origin"))
    # Written first: the join then sees the true size, and can split a window that very many documents share.
    origin = stored(origin, "repeated-windows")
    return found.join(origin, ["h1", "h2"]).filter(place != F.col("origin")).select("id", "text_hash", "first", "last")


def _without(lines: Column, windows: Column) -> Column:
    """``lines`` without those under ``windows``, which are sorted by their first line."""
    starts = F.filter(windows, lambda w, i: (i == 0) | (w["first"] > F.get(windows, i - 1)["last"] + 1))
    ends = F.filter(windows, lambda w, i: (i == F.size(windows) - 1) | (F.get(windows, i + 1)["first"] > w["last"] + 1))

    def gap(k: Column) -> Column:
        begin = F.when(k == 0, 0).otherwise(F.get(ends, k - 1)["last"] + 1)
        end = F.when(k == F.size(starts), F.size(lines)).otherwise(F.get(starts, k)["first"])
        return F.slice(lines, begin + 1, end - begin)

    return F.flatten(F.transform(F.sequence(F.lit(0), F.size(starts)), gap))


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          count_col: str | None = None) -> DataFrame:
    """``docs`` with repeated passages cut from the texts; ``count_col``, if named, gets the lines removed."""
    cut_id, cut_hash, cut_windows, kept = (free_name(docs, x) for x in ("cut_id", "cut_hash", "cut_windows", "kept"))
    cuts = (repeated_windows(docs, id_col, text_col).distinct().groupBy("id", "text_hash")
            .agg(F.sort_array(F.collect_list(F.struct("first", "last"))))
            .toDF(cut_id, cut_hash, cut_windows))
    same = F.col(id_col).eqNullSafe(F.col(cut_id)) & (F.xxhash64(text_col) == F.col(cut_hash))
    lines = F.split(text_col, "\n")
    out = docs.join(stored(cuts, "line-cuts").hint("merge"), same, "left").withColumn(
        kept, F.when(F.col(cut_windows).isNotNull(), _without(lines, F.col(cut_windows))))
    text = F.when(F.col(kept).isNull(), F.col(text_col)).otherwise(F.array_join(kept, "\n")).alias(text_col)
    extra = [] if count_col is None else [
        F.when(F.col(kept).isNull(), 0).otherwise(F.size(lines) - F.size(kept)).alias(count_col)]
    return out.select(*[text if c == text_col else F.col(f"`{c}`") for c in docs.columns], *extra)
