"""Raw trend files: two stored JSON layouts read into long score rows.

* wide layout: a JSON array of day records ``{"date": "yyyy-MM-dd", "<term>": score, ...}``
  whose field names are data;
* nested layout: an object ``{"date": ..., "keywords_interest": {"<term>": score}}``.

The layout is chosen by the first non-blank character of the body.  Bodies
are parsed strictly (see ``trendmatch.functions.jsonx``), objects as
``map<string,variant>`` so that terms with dots, spaces, accents or the name
``date`` never have to become column names.  A repeated field follows JSON's
last-one-wins rule.  Everything is a per-row JVM expression: files are
processed in parallel, one row per file, with no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendmatch.functions import jsonx
from trendmatch.functions.text import is_iso_date_text, ustrip_leading

WIDE = "wide"
NESTED = "nested"


def read_trend_files(spark, path: str, geo: str = "FR") -> DataFrame:
    """Raw trend files under ``path`` as trend-file rows.

    Files lie in ``.../geo=<geo>/run_date=<date>/`` or in folders named by the run
    date alone (``<date>/data.json``); these belong to the market ``geo``.
    Each file is read whole (JSON bodies span lines), so one file is one task;
    file_id is a hash of the path and written_at the file's modification time.
    """
    raw = spark.read.option("recursiveFileLookup", True).text(path, wholetext=True)
    file_path = F.col("_metadata.file_path")
    named_geo = F.regexp_extract(file_path, r"/geo=([^/]+)/", 1)
    return raw.select(
        F.xxhash64(file_path).alias("file_id"),
        F.to_date(F.regexp_extract(file_path, r".*/(?:run_date=)?([0-9]{4}-[0-9]{2}-[0-9]{2})/", 1)).alias("run_date"),
        F.when(named_geo == "", F.lit(geo)).otherwise(named_geo).alias("geo"),
        F.col("_metadata.file_path").alias("path"), F.col("value").alias("body"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("written_at"))


def _date_value_ok(v: Column) -> Column:
    return F.coalesce(
        (jsonx.variant_type(v) == "STRING") & is_iso_date_text(jsonx.variant_as_string(v)), F.lit(False))


def _date_of(v: Column) -> Column:
    """The day as DATE when the variant is a yyyy-MM-dd string, else NULL."""
    return F.when(_date_value_ok(v), F.to_date(jsonx.variant_as_string(v), "yyyy-MM-dd"))


def _record_ok(record: Column) -> Column:
    entries = F.map_entries(record)
    date_ok = _date_value_ok(jsonx.last_value_of_key(entries, "date"))
    fields_ok = F.forall(entries, lambda e: (e["key"] == "date") | jsonx.variant_is_number_or_null(e["value"]))
    return date_ok & fields_ok


def classify_trend_files(trend_files: DataFrame) -> DataFrame:
    """Add the layout, the parsed body and whether the file is readable (with a reason if not)."""
    body = F.col("body")
    first = F.substring(ustrip_leading(body), 1, 1)
    strict = jsonx.is_strict_json(body)
    df = trend_files.withColumn("_first", first).withColumn("_strict", strict)
    df = df.withColumn(
        "_records", F.when((F.col("_first") == "[") & F.col("_strict"), jsonx.parse_array_of_objects(body)))
    df = df.withColumn(
        "_object", F.when((F.col("_first") == "{") & F.col("_strict"), F.from_json(
            body, "struct<date: variant, keywords_interest: map<string,variant>>", jsonx.STRICT_OPTIONS)))
    records_ok = F.col("_records").isNotNull() & ~F.exists("_records", lambda r: r.isNull())
    ki_map = F.col("_object.keywords_interest")
    nested_shape_ok = ki_map.isNotNull()
    layout = (F.when(records_ok, F.lit(WIDE))
              .when(nested_shape_ok, F.lit(NESTED)))
    wide_valid = F.forall("_records", _record_ok)
    nested_date_ok = _date_value_ok(F.col("_object.date"))
    nested_values_ok = F.forall(F.map_values(ki_map), jsonx.variant_is_number_or_null)
    reason = (
        F.when(F.length(F.trim(body)) == 0, F.lit("empty"))
        .when(~F.col("_strict"), F.lit("not_strict_json"))
        .when(~F.col("_first").isin("[", "{"), F.lit("not_array_or_object"))
        .when((F.col("_first") == "[") & ~records_ok, F.lit("array_of_non_objects"))
        .when((F.col("_first") == "[") & ~F.coalesce(wide_valid, F.lit(False)), F.lit("bad_date_or_score"))
        .when((F.col("_first") == "{") & ~nested_shape_ok, F.lit("missing_keywords_interest"))
        .when((F.col("_first") == "{") & ~F.coalesce(nested_date_ok, F.lit(False)), F.lit("bad_date"))
        .when((F.col("_first") == "{") & ~F.coalesce(nested_values_ok, F.lit(False)), F.lit("non_numeric_score"))
    )
    return (df.withColumn("layout", layout)
              .withColumn("_ki", ki_map)
              .withColumn("_date", _date_of(F.col("_object.date")))
              .withColumn("reason", reason)
              .withColumn("readable", F.col("reason").isNull())
              .drop("_first", "_strict"))


def _wide_entries() -> Column:
    """Per wide-layout file: array of (record_pos, date, keyword, trend_score), one per non-date field."""
    def record_rows(rec, i):
        entries = F.map_entries(rec)
        day = _date_of(jsonx.last_value_of_key(entries, "date"))
        fields = F.filter(jsonx.last_entries(entries), lambda e: e["key"] != "date")
        return F.transform(fields, lambda e: F.struct(
            i.alias("record_pos"), day.alias("date"), e["key"].alias("keyword"),
            jsonx.variant_as_bigint(e["value"]).alias("trend_score")))
    return F.flatten(F.transform("_records", record_rows))


def _nested_entries() -> Column:
    """Per nested-layout file: array of (record_pos 0, date, keyword, trend_score), one per score entry."""
    return F.transform(jsonx.last_entries(F.map_entries("_ki")), lambda e: F.struct(
        F.lit(0).alias("record_pos"), F.col("_date").alias("date"), e["key"].alias("keyword"),
        jsonx.variant_as_bigint(e["value"]).alias("trend_score")))


def _long_rows(classified: DataFrame, keep: list[str], layouts: tuple[str, ...] = (WIDE, NESTED)) -> DataFrame:
    """One row per score entry of the given layouts, from a single pass over each file."""
    entries = F.when((F.col("layout") == WIDE) & F.lit(WIDE in layouts), _wide_entries()) \
        .when((F.col("layout") == NESTED) & F.lit(NESTED in layouts), _nested_entries())
    rows = classified.select(*keep, F.explode(entries).alias("_e"))
    return rows.select(*keep, "_e.record_pos", "_e.date", "_e.keyword", "_e.trend_score")


def parse_trends_wide(trend_files: DataFrame) -> DataFrame:
    """Long rows of every wide-layout file, superseded ones included.

    Columns: file_id, record_pos, date, keyword, trend_score.
    """
    return _long_rows(classify_trend_files(trend_files), ["file_id"], (WIDE,))


def parse_trends_nested(trend_files: DataFrame) -> DataFrame:
    """Long rows of every nested-layout file, superseded ones included.

    Columns: file_id, date, keyword, trend_score.
    """
    return _long_rows(classify_trend_files(trend_files), ["file_id"], (NESTED,)).drop("record_pos")


def quarantine_bad_trend_files(trend_files: DataFrame) -> DataFrame:
    """Files readable in neither layout, with a short reason."""
    return (classify_trend_files(trend_files).where(~F.col("readable"))
            .select("file_id", "run_date", "geo", "path", "reason"))


def latest_trend_files(trend_files: DataFrame) -> DataFrame:
    """Per (run_date, geo), the file with the latest written_at (ties: largest file_id).

    The choice is an aggregation (partial on the map side), then a join on the
    unique file_id, so a hot (run_date, geo) pair never lands in one task whole.
    """
    chosen = (trend_files.groupBy("run_date", "geo")
              .agg(F.max(F.struct("written_at", "file_id")).alias("_m"))
              .select(F.col("_m.file_id").alias("file_id")))
    return trend_files.join(chosen, "file_id", "left_semi")


def format_trends(trend_files: DataFrame) -> DataFrame:
    """Long score rows of each run's latest trend file, in either layout.

    Columns: run_date, geo, date, keyword, trend_score.  An unreadable chosen
    file gives no rows (see ``quarantine_bad_trend_files``).
    """
    classified = classify_trend_files(latest_trend_files(trend_files)).where(F.col("readable"))
    return _long_rows(classified, ["run_date", "geo"]).select("run_date", "geo", "date", "keyword", "trend_score")
