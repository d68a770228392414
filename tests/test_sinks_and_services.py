"""Writers, keyed stores, dense positions and the service adapters with made-up services."""

import datetime as dt
import json
import os
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from trendmatch.clients import model as model_client
from trendmatch.clients import search
from trendmatch.clients.provider import LiveProvider, RateLimited
from trendmatch.operators.ordering import with_dense_index
from trendmatch.operators.trends_json import trends_json
from trendmatch.sinks import upsert


def test_upsert_is_idempotent_and_order_free(spark, scratch):
    schema = "k string, t bigint, v string"
    a = spark.createDataFrame([("x", 1, "old"), ("y", 5, "y5"), ("x", 3, "x3")], schema)
    b = spark.createDataFrame([("x", 2, "x2"), ("z", 1, "z1"), ("y", 4, "y4")], schema)
    one, two = os.path.join(scratch, "one"), os.path.join(scratch, "two")
    for batch in (a, b, a):
        upsert.upsert(batch, one, ["k"], ["t"], buckets=4)
    for batch in (b, a, b):
        upsert.upsert(batch, two, ["k"], ["t"], buckets=4)
    want = {("x", 3, "x3"), ("y", 5, "y5"), ("z", 1, "z1")}
    assert {tuple(r) for r in upsert.read_store(spark, one, ["k", "t", "v"]).collect()} == want
    assert {tuple(r) for r in upsert.read_store(spark, two, ["k", "t", "v"]).collect()} == want


@pytest.mark.parametrize("parts", [1, 4, 17])
def test_dense_index_does_not_depend_on_partitioning(spark, parts):
    df = spark.range(0, 500).select((F.col("id") * 7 % 1009).alias("row_ord")).repartition(parts)
    got = with_dense_index(df, ["row_ord"], "n", partitions=parts)
    pairs = sorted((r.row_ord, r.n) for r in got.collect())
    assert [n for _, n in pairs] == list(range(500))
    assert [o for o, _ in pairs] == sorted(o for o, _ in pairs)


def test_trends_json_records_every_term_per_day(spark):
    rows = [(dt.date(2024, 3, 2), "FR", dt.date(2024, 3, 1), "chaise", 100),
            (dt.date(2024, 3, 2), "FR", dt.date(2024, 3, 2), "chaise", None),
            (dt.date(2024, 3, 2), "FR", dt.date(2024, 3, 2), "étagère", 7)]
    df = spark.createDataFrame(rows, "run_date date, geo string, date date, keyword string, trend_score bigint")
    text = trends_json(df).first().json
    assert "étagère" in text
    assert json.loads(text) == [{"date": "2024-03-01", "chaise": 100, "étagère": None},
                                {"date": "2024-03-02", "chaise": None, "étagère": 7}]
    bad = df.withColumn("keyword", F.lit("date"))
    with pytest.raises(Exception):
        trends_json(bad).collect()


class FlakyModel:
    """Made up for the test: fails a given number of times, then answers every line with 'kw<pos>'."""

    failures = 2

    def __init__(self):
        self.calls = 0

    def generate(self, model, prompt):
        self.calls += 1
        if self.calls <= self.failures:
            raise RuntimeError("made-up failure")
        lines = [ln.split(": ", 1)[0] for ln in prompt.split("\n") if ": " in ln and ln.split(": ", 1)[0].isdigit()]
        return json.dumps({k: f"kw{k}" for k in lines})


class DeadModel(FlakyModel):
    failures = 99


def _prompts(spark):
    return spark.createDataFrame([(dt.date(2024, 1, 1), 0, 2, "1: a chair\n2: a bed")],
                                 "feed_date date, first_row_ord bigint, n int, input_text string")


def test_model_is_retried_until_it_answers(spark):
    out = model_client.call_model(_prompts(spark), FlakyModel, "m", instruction="", sleep=lambda s: None,
                                  concurrency=1).collect()
    assert [r.attempt for r in sorted(out, key=lambda r: r.attempt)] == [1, 2, 3]
    assert [r.reply is None for r in sorted(out, key=lambda r: r.attempt)] == [True, True, False]


def test_model_that_never_answers_leaves_nulls(spark):
    from trendmatch.operators.enrich import enrich_catalog
    out = model_client.call_model(_prompts(spark), DeadModel, "m", instruction="", sleep=lambda s: None,
                                  concurrency=1)
    assert out.count() == 3
    feed = spark.createDataFrame([(0, "x"), (1, "y")], "row_ord bigint, short_description string")
    enriched = enrich_catalog(feed, out).collect()
    assert len(enriched) == 2 and all(r.seo_keyword is None for r in enriched)


class Breakdown(BaseException):
    """Not an ``Exception``: it isn't tried again but ends the task."""


class LoggingModel:
    """Made up for the test: notes each prompt in a folder, and breaks down at the prompt about line 7 while a file says so."""

    def __init__(self, folder):
        self.folder = folder

    def generate(self, model, prompt):
        if "line 7" in prompt and os.path.exists(os.path.join(self.folder, "broken")):
            raise Breakdown
        with open(os.path.join(self.folder, "asked"), "a") as log:
            log.write(prompt + "\n")
        return None if "line 3" in prompt else '{"1": "lit"}'


def test_a_stopped_run_asks_only_for_the_rest(spark, scratch):
    path, broken = os.path.join(scratch, "answers"), os.path.join(scratch, "broken")
    prompts = spark.createDataFrame([(None, n, 1, f"line {n}") for n in range(10)], "feed_date date, first_row_ord long, n int, input_text string")

    def answers():
        return model_client.recorded_answers(prompts, lambda: LoggingModel(scratch), "m", path, instruction="", prompts_per_group=2,
                                             sleep=lambda s: None, concurrency=1).collect()

    def asked():
        with open(os.path.join(scratch, "asked")) as log:
            return Counter(log.read().splitlines())

    open(broken, "w").close()
    with pytest.raises(Exception):
        answers()
    stored = {r["batch_start"] for r in spark.read.parquet(path).collect()}
    assert 0 < len(stored) < 10
    os.remove(broken)
    found = answers()
    assert Counter(r["batch_start"] for r in found) == {n: 3 if n == 3 else 1 for n in range(10)}
    assert all(asked()[f"line {n}"] == 1 for n in stored - {3})
    before = asked()
    assert sorted(r["reply_id"] for r in answers()) == sorted(r["reply_id"] for r in found)
    assert asked() - before == {"line 3": 3}  # only the prompt that never got an answer


class RateLimitedProvider:
    """Made up for the test: answers every call with a rate limit."""

    def interest(self, terms, start, end, geo):
        raise RateLimited("429")


class BrokenProvider:
    """Made up for the test: fails with another error."""

    def interest(self, terms, start, end, geo):
        raise RuntimeError("500")


class EmptyProvider:
    """Made up for the test: answers with nothing."""

    def interest(self, terms, start, end, geo):
        return pd.DataFrame()


@pytest.mark.parametrize("provider, outcomes", [
    (RateLimitedProvider, ["rate_limited"] * 3), (BrokenProvider, ["error"]), (EmptyProvider, ["empty"])])
def test_provider_retries_only_rate_limits(spark, provider, outcomes):
    live = LiveProvider(provider, sleep=lambda s: None, seed=1, pause_s=0.0)
    req = spark.createDataFrame([(0, "chaise"), (0, "lit")], "request_id bigint, term string")
    scores, calls = live.fetch_logged(req, dt.date(2024, 3, 2), "FR")
    assert scores.count() == 0
    log = sorted(calls.collect(), key=lambda r: r.attempt)
    assert [r.outcome for r in log] == outcomes
    for r in log:
        if r.outcome == "rate_limited":
            assert 10 * r.attempt <= r.wait_s <= 10 * r.attempt + 5
        else:
            assert r.wait_s == 0


def test_prune_removes_only_ids_a_smaller_rerun_lacks(spark, scratch):
    def docs(n):
        return spark.createDataFrame([("idx", f"2024-03-02_{i}") for i in range(n)] + [("idx", "2024-03-01_9")],
                                     "_index string, _id string")
    stale = search.stale_ids(docs(10), docs(8), "2024-03-02")
    assert sorted(r._id for r in stale.collect()) == ["2024-03-02_8", "2024-03-02_9"]
    folder = os.path.join(scratch, "bulk")
    report = search.delete_documents(stale, lambda: search.NdjsonFolderClient(folder)).collect()
    assert sum(r.loaded for r in report) == 2
    lines = [ln for f in os.listdir(folder) for ln in open(os.path.join(folder, f), encoding="utf-8")]
    assert sorted(json.loads(ln)["delete"]["_id"] for ln in lines) == ["2024-03-02_8", "2024-03-02_9"]


def test_csv_dialect_and_snapshot_from_csv(spark, scratch):
    from trendmatch.plans.enrichment import snapshot_from_csv
    from trendmatch.sources.feed import read_catalog_csv

    path = os.path.join(scratch, "catalog.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('name,category,seo_keyword\nA,"12"" shelf, oak",NA\nB,"two\nlines",\nC,Lits,lit\n')
    rows = read_catalog_csv(spark, path).collect()
    assert [(r.name, r.category, r.seo_keyword) for r in rows] == [
        ("A", '12" shelf, oak', None), ("B", "two\nlines", None), ("C", "Lits", "lit")]
    raw = read_catalog_csv(spark, path, null_tokens=False).collect()
    assert raw[0].seo_keyword == "NA"
    snap = snapshot_from_csv(spark, path, "2024-1-5", os.path.join(scratch, "out"))
    assert sorted((r.row_ord, r.name) for r in snap.collect()) == [(0, "A"), (1, "B"), (2, "C")]
    assert {r.run_date for r in snap.collect()} == {dt.date(2024, 1, 5)}


def test_raw_csv_becomes_the_feed(spark, scratch):
    from trendmatch.plans.enrichment import import_catalog_csv, load_catalog_feed
    from trendmatch.sources.feed import read_catalog_csv

    path = os.path.join(scratch, "feed.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('name,price,stock,short_description\nA,NA,3,"12"" shelf"\nB,2.5,NA,nan\n')
    assert dict(read_catalog_csv(spark, path, infer_schema=True).dtypes) == {
        "name": "string", "price": "double", "stock": "bigint", "short_description": "string"}
    for day in ("2025-1-5", "2025-1-6"):
        import_catalog_csv(spark, path, scratch, day)
    lines = sorted((r.row_ord, str(r.feed_date), r.name, r.price, r.short_description) for r in load_catalog_feed(spark, scratch).collect())
    assert lines == [(0, "2025-01-05", "A", None, '12" shelf'), (1, "2025-01-05", "B", "2.5", None),
                     (2, "2025-01-06", "A", None, '12" shelf'), (3, "2025-01-06", "B", "2.5", None)]


def test_trend_files_in_folders_named_by_date(spark, scratch):
    from trendmatch.sources.trend_files import format_trends, read_trend_files

    bodies = {"2025-06-09": '{"date": "2025-06-09", "keywords_interest": {"lit": 1}}', "2025-09-22": '[{"date": "2025-09-21", "lit": 2.0}]'}
    for day, body in bodies.items():
        os.makedirs(os.path.join(scratch, day))
        with open(os.path.join(scratch, day, "data.json"), "w") as fh:
            fh.write(body)
    rows = format_trends(read_trend_files(spark, scratch, geo="BE")).collect()
    assert sorted((str(r.run_date), r.geo, str(r.date), r.trend_score) for r in rows) == [
        ("2025-06-09", "BE", "2025-06-09", 1), ("2025-09-22", "BE", "2025-09-21", 2)]


def test_offline_client_accepts_file_uris():
    assert search.local_folder("file:///tmp/x") == "/tmp/x"
    assert search.local_folder("file:/tmp/x") == "/tmp/x"
    assert search.local_folder("/tmp/x") == "/tmp/x"
    with pytest.raises(ValueError):
        search.local_folder("s3a://bucket/x")


class CountingProvider:
    """Made up for the test: answers every term with 50 for each day asked."""

    def interest(self, terms, start, end, geo):
        assert len(terms) <= 5
        days = pd.date_range(start, end).strftime("%Y-%m-%d")
        frame = pd.DataFrame({"date": days})
        for t in terms:
            frame[t] = 50
        return frame


def test_provider_splits_requests_over_five_terms(spark):
    live = LiveProvider(CountingProvider, sleep=lambda s: None, pause_s=0.0)
    req = spark.createDataFrame([(0, f"t{i}") for i in range(12)], "request_id bigint, term string")
    scores_df, calls = live.fetch_logged(req, dt.date(2024, 3, 2), "FR")
    assert calls.count() == 3
    assert scores_df.count() == 12 * 2


def test_feed_table_that_is_a_single_file_grows(spark, scratch, small):
    from trendmatch.plans.enrichment import import_catalog_csv, load_catalog_feed

    known = pd.read_parquet(os.path.join(small, "products.parquet"))
    known.to_parquet(os.path.join(scratch, "products.parquet"), coerce_timestamps="us")
    path = os.path.join(scratch, "feed.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("name,price\nA,1\nB,2\n")
    for n in (1, 2):
        import_catalog_csv(spark, path, scratch, "2026-1-5")
        lines = load_catalog_feed(spark, scratch).agg(F.count("*"), F.countDistinct("row_ord"), F.max("row_ord")).first()
        assert tuple(lines) == (len(known) + 2 * n, len(known) + 2 * n, known.row_ord.max() + 2 * n)


def test_upsert_that_fails_half_way_loses_nothing(spark, scratch, monkeypatch):
    schema = "k string, t bigint"
    path = os.path.join(scratch, "table")
    upsert.upsert(spark.createDataFrame([("x", 1), ("y", 1)], schema), path, ["k"], ["t"])

    def fail(*_):
        raise OSError("made-up crash")

    newer = spark.createDataFrame([("x", 2), ("z", 1)], schema)
    with monkeypatch.context() as m:
        m.setattr(upsert, "_publish", fail)
        with pytest.raises(OSError):
            upsert.upsert(newer, path, ["k"], ["t"])
    assert {tuple(r) for r in upsert.read_store(spark, path).collect()} == {("x", 1), ("y", 1)}
    upsert.upsert(newer, path, ["k"], ["t"])
    assert {tuple(r) for r in upsert.read_store(spark, path).collect()} == {("x", 2), ("y", 1), ("z", 1)}


def test_growing_store_gets_more_buckets(spark, scratch, monkeypatch):
    monkeypatch.setattr(upsert, "ROWS_PER_BUCKET", 10)
    for n in range(4):
        upsert.upsert(spark.range(100 * n, 100 * n + 100).selectExpr("id as k", "1 as t"), scratch, ["k"], ["t"])
    assert upsert.upsert(spark.range(3).selectExpr("id as k", "2 as t"), scratch, ["k"], ["t"]) <= 3
    rows = upsert.read_store(spark, scratch).collect()
    assert sorted(r.k for r in rows) == [*range(400)] and sum(r.t for r in rows) == 403
    # folders that no version needs any more are gone
    assert len(os.listdir(os.path.join(scratch, "_data"))) <= 3
