"""Whole jobs against plain-Python versions, plus restart and rerun behaviour."""

import datetime as dt
import json
import os
import re
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests import plain_python as ref
from tests.compare import normalized
from trendmatch.operators import enrich
from trendmatch.operators.matching import COMBINED_COLUMNS
from trendmatch.plans import enrichment, inputs, matching, scores, terms
from trendmatch.sources.tables import table_path
from trendmatch.streaming import jobs as streams


def _pdf(root, name):
    return pd.read_parquet(table_path(root, name))


@pytest.fixture(params=["medium", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


def test_enrichment_attempt_audit(spark, root):
    got = {r.batch_start: (r.batch_rows, r.attempts, r.deliveries, r.usable, r.mapped_lines)
           for r in enrichment.enrichment_attempt_audit(spark, root).collect()}
    assert got == ref.attempt_audit(_pdf(root, "keyword_replies"))


def test_retry_failed_batches(spark, root):
    got = {r.batch_start: (r.settled_round, r.lines_mapped)
           for r in enrichment.retry_failed_batches(spark, root).collect()}
    assert got == ref.retry_rounds(_pdf(root, "keyword_replies"))


def test_coverage_and_resume(spark, root):
    enriched = enrichment.enriched_catalog(spark, root).toPandas()
    cov = {r.category: (r.lines, r.with_keyword) for r in enrichment.keyword_coverage_by_category(spark, root).collect()}
    want = {}
    for cat, grp in enriched.groupby(enriched.category.fillna("<null-category>"), dropna=False):
        want[None if cat == "<null-category>" else cat] = (len(grp), int(grp.seo_keyword.notna().sum()))
    assert cov == want
    pending = sorted(int(o) for o in enriched[enriched.seo_keyword.isna()].row_ord)
    got = sorted((r.row_ord, r.batch_id, r.pos) for r in enrichment.resume_enrichment(spark, root).collect())
    assert got == [(o, i // 250, i % 250 + 1) for i, o in enumerate(pending)]


def test_export_catalog_csv_reads_back_unchanged(spark, root):
    enriched = enrichment.enriched_catalog(spark, root)
    back = {r.row_ord: tuple(r) for r in enrichment.export_catalog_csv(spark, root).collect()}
    for r in enriched.collect():
        want = tuple(None if v is None else (v.isoformat() if isinstance(v, dt.date) else str(v)) for v in r)
        assert back[str(r.row_ord)] == want
    assert len(back) == enriched.count()


def test_clean_token_jobs(spark, root):
    day, catalog, scores_df = matching._run_inputs(spark, root, None, "FR")
    cat = _pdf(root, "catalog_snapshots")
    cat = cat[cat.run_date == day]
    sc = [r for r in ref.format_trends(_pdf(root, "trend_files")) if r[0] == day and r[1] == "FR"]
    scored = {kw.lower() for *_, kw, s in sc if s is not None}
    occ, prods = Counter(), {}
    for p in cat.itertuples():
        for _, t in ref.clean_tokens(ref.none(p.seo_keyword)):
            if len(t) >= 3 and t not in scored:
                occ[t] += 1
                prods.setdefault(t, set()).add(p.row_ord)
    got = {r.term: (r.products, r.occurrences) for r in matching.unmatched_keywords(spark, root).collect()}
    assert got == {t: (len(prods[t]), n) for t, n in occ.items()}
    by_key = Counter()
    for *_, kw, s in sc:
        if s is not None:
            by_key[kw.lower()] += 1
    want = []
    for p in cat.itertuples():
        cell = ref.none(p.seo_keyword)
        for _, t in ref.clean_tokens(cell):
            want += [t] * by_key[t]
    got = [r.matched_keyword for r in matching.match_products_clean_tokens(spark, root).collect()]
    assert sorted(got) == sorted(want)
    matched_rows = set()
    for p in cat.itertuples():
        if any(by_key[t] for t in ref.raw_tokens(ref.none(p.seo_keyword))):
            matched_rows.add(p.row_ord)
    got = sorted(r.row_ord for r in matching.products_without_match(spark, root).collect())
    assert got == sorted(set(cat.row_ord) - matched_rows)


def test_document_ids_follow_sorted_rows(spark, root):
    docs = matching.publish_documents(spark, root).collect()
    day = inputs.latest_run_with_trends(spark, root)
    rows = [tuple(d[c] for c in COMBINED_COLUMNS[:5]) for d in docs]

    def key(row):
        return tuple((v is not None, v if not isinstance(v, str) else v.encode("utf-8")) for v in row)
    ordered = sorted(rows, key=key)
    by_id = {d._id: tuple(d[c] for c in COMBINED_COLUMNS[:5]) for d in docs}
    assert [by_id[f"{day.isoformat()}_{i}"] for i in range(len(docs))] == ordered


def test_reports_from_history(spark, root):
    hist = matching.match_history(spark, root).toPandas()
    tl = {(r.date, r.geo, r.matched_keyword): (round(r.avg_score, 6), r.n)
          for r in matching.keyword_timeline(spark, root).collect()}
    want = {k: (round(g.trend_score.mean(), 6), len(g)) for k, g in hist.groupby(["date", "geo", "matched_keyword"])}
    assert tl == want
    roll = {(r.level, r.geo, r.category): r.rows for r in matching.category_interest_rollup(spark, root).collect()}
    assert roll[("all", None, None)] == len(hist)
    assert sum(v for (lvl, _, _), v in roll.items() if lvl == "geo") == len(hist)
    assert sum(v for (lvl, _, _), v in roll.items() if lvl == "category") == len(hist)
    top = matching.top_products_per_category(spark, root).collect()
    assert all(1 <= r.rank <= 3 for r in top)


def test_run_counts_cover_every_stage(spark, root):
    counts = matching.run_counts(spark, root).toPandas()
    assert set(counts.stage) == {"snapshot_rows", "clean_tokens", "terms_selected", "score_rows", "matched_rows",
                                 "documents"}
    per_pair = counts.groupby(["run_date", "geo"]).size()
    assert (per_pair == 6).all()
    found = {stage: dict(zip(zip(c.run_date, c.geo), c.n)) for stage, c in counts.groupby("stage")}
    stored = Counter(_pdf(root, "catalog_snapshots").run_date)
    assert found["snapshot_rows"] == {(day, geo): stored[day] for day, geo in found["snapshot_rows"]}
    matched = Counter((r.run_date, r.geo) for r in matching.match_history(spark, root).select("run_date", "geo").collect())
    assert found["matched_rows"] == found["documents"] == {pair: matched[pair] for pair in found["documents"]}


def test_bulk_lines_are_json_pairs(spark, medium):
    lines = matching.export_bulk_documents(spark, medium).collect()
    for r in lines:
        action, source = json.loads(r.action), json.loads(r.source)
        assert action["index"]["_id"] == r._id
        assert set(source) == {"name", "category", "seo_keyword", "matched_keyword", "trend_score", "date"}


def _fail_on_second_call(monkeypatch, owner, name):
    calls, real = [], getattr(owner, name)

    def write(*args, **kwargs):
        calls.append(1)
        if len(calls) == 2:
            raise OSError("disk full")
        return real(*args, **kwargs)

    monkeypatch.setattr(owner, name, write)
    return calls


def test_backfill_resumes_after_a_failed_write(spark, root, scratch, monkeypatch):
    with monkeypatch.context() as m:
        _fail_on_second_call(m, matching, "replace_partitions")
        with pytest.raises(OSError):
            matching.backfill_match_history(spark, root, out=scratch, runs_per_batch=20)
    calls = _fail_on_second_call(monkeypatch, matching, "replace_partitions")
    calls += [1, 1]  # only counts from here on
    rows = normalized(tuple(r) for r in matching.backfill_match_history(spark, root, out=scratch, runs_per_batch=20).collect())
    done = len(calls)
    direct = matching.match_history(spark, root).select("geo", *COMBINED_COLUMNS)
    assert normalized(tuple(r) for r in direct.collect()) == rows
    matching.backfill_match_history(spark, root, out=scratch)
    assert len(calls) == done  # nothing left to do


def test_merge_history_takes_late_answers(spark, root, scratch):
    table = spark.read.parquet(f"{root}/interest_scores.parquet")
    early, late = os.path.join(scratch, "early"), os.path.join(scratch, "late")
    table.where("request_id % 3 > 0").write.parquet(f"{early}/interest_scores.parquet")
    table.write.parquet(f"{late}/interest_scores.parquet")
    store = os.path.join(scratch, "store")
    for folder in (early, late, late):
        got = scores.merge_interest_history(spark, folder, store=store, runs_per_merge=200)
        want = scores.latest_interest_scores(spark, folder)
        assert normalized(tuple(r) for r in got.collect()) == normalized(tuple(r) for r in want.collect())


def test_daily_run_of_two_dates_in_one_folder(spark, medium, scratch):
    from trendmatch.plans.daily import daily_run

    class Model:
        def generate(self, model, prompt):
            lines = prompt.split("\n\n", 1)[1]
            return json.dumps({n: "lit" for n in re.findall(r"(?m)^(\d+): ", lines)})

    days = [r[0] for r in spark.read.parquet(f"{medium}/interest_scores.parquet").where("geo = 'FR'").join(
        spark.read.parquet(f"{medium}/catalog_snapshots.parquet"), "run_date").select("run_date").distinct()
        .orderBy("run_date", ascending=False).limit(2).collect()]
    shared = os.path.join(scratch, "shared")
    for day in reversed(days):
        together = {r.stage: r.n for r in daily_run(spark, medium, day, out=shared, model_client_factory=Model).collect()}
    alone = {r.stage: r.n for r in daily_run(spark, medium, days[0], out=os.path.join(scratch, "alone"), model_client_factory=Model).collect()}
    assert together.pop("pending_lines") < alone.pop("pending_lines")
    assert together == alone
    assert alone["documents_loaded"] == alone["matched_rows"] > 0


def test_coverage_shows_markets_without_answers(spark, scratch):
    from trendmatch.operators.reports import selected_term_coverage

    selection = spark.createDataFrame([("d", "lit"), ("d", "chaise")], "run_date string, term string")
    rows = spark.createDataFrame([("d", "FR", "lit", 4)], "run_date string, geo string, term string, trend_score long")
    pairs = spark.createDataFrame([("d", "FR"), ("d", "BE")], "run_date string, geo string")
    got = sorted(map(tuple, selected_term_coverage(selection, rows, pairs).collect()))
    assert got == [("d", "BE", 2, 0, 0, 0.0), ("d", "FR", 2, 1, 1, 0.5)]


def test_write_run_snapshot_replaces_only_its_run(spark, root, scratch):
    snap = _pdf(root, "catalog_snapshots")
    day = max(snap.run_date)
    stored = enrichment.write_run_snapshot(spark, root, run_date=day, out=scratch).toPandas()
    others = stored[stored.run_date != day]
    assert len(others) == len(snap[snap.run_date != day])
    fresh = enrichment.prepare_catalog_snapshot(spark, root, run_date=day.isoformat()).count()
    assert len(stored[stored.run_date == day]) == fresh


def test_prepare_snapshot_validates_dates(spark, small, scratch):
    out = enrichment.prepare_catalog_snapshot(spark, small, run_date="2025-3-5", out=scratch)
    assert {r.run_date for r in out.select("run_date").distinct().collect()} == {dt.date(2025, 3, 5)}
    assert os.path.isdir(os.path.join(scratch, "catalog", "run_date=2025-03-05"))
    with pytest.raises(ValueError):
        enrichment.prepare_catalog_snapshot(spark, small, run_date="2025-02-30", out=scratch)


def test_latest_products_replay_any_order(spark, root, scratch):
    from trendmatch.sinks.upsert import read_store, upsert
    feed = inputs.feed(spark, root)
    days = sorted(r.feed_date for r in feed.select("feed_date").distinct().collect())
    chunks = [days[i::3] for i in range(3)]
    for chunk in reversed(chunks + chunks[:1]):
        upsert(feed.where(F.col("feed_date").isin(chunk)), scratch, ["article_no"], ["feed_date", "row_ord"])
    got = normalized(tuple(r) for r in read_store(spark, scratch, feed.columns).collect())
    want = normalized(tuple(r) for r in enrichment.catalog_latest_products(spark, root).collect())
    assert got == want


def test_stream_restart_applies_nothing_twice(spark, root, scratch):
    first = normalized(tuple(r) for r in streams.run_stream_daily_interest_counts(spark, root, out=scratch).collect())
    again = normalized(tuple(r) for r in streams.run_stream_daily_interest_counts(spark, root, out=scratch).collect())
    assert first == again


def test_sample_takes_fixed_share_of_each_category(spark, root):
    feed = inputs.feed(spark, root).toPandas()
    sample = enrichment.sample_products_per_category(spark, root, fraction=0.05, seed=3).toPandas()
    again = enrichment.sample_products_per_category(spark, root, fraction=0.05, seed=3).toPandas()
    assert sorted(sample.row_ord) == sorted(again.row_ord)
    sizes = feed.groupby(feed.category.fillna("<null-category>")).size()
    got = sample.groupby(sample.category.fillna("<null-category>")).size()
    import math
    for cat, c in sizes.items():
        assert got.get(cat, 0) == max(1, math.floor(0.05 * c + 0.5))
    assert sample.row_ord.is_unique


def test_estimates_stay_within_bounds(spark, root):
    clean = scores.clean_interest_scores(spark, root).toPandas()
    est = {r.geo: (r.rows, r.approx_terms) for r in scores.approx_distinct_terms_per_geo(spark, root).collect()}
    for geo, grp in clean.groupby("geo"):
        rows, approx = est[geo]
        assert rows == len(grp)
        assert abs(approx - grp.term.nunique()) <= 0.05 * grp.term.nunique()
    q = scores.approx_score_quantiles(spark, root).toPandas()
    scored = clean[clean.trend_score.notna()]
    import math
    for r in q.head(300).itertuples():
        vals = sorted(scored[(scored.geo == r.geo) & (scored.term == r.term)].trend_score)
        n = len(vals)
        assert r.n == n
        for qq, v in ((0.5, r.p50), (0.9, r.p90)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            tol = max(1, 0.01 * n)
            assert any(abs(k - math.ceil(qq * n)) <= tol for k in ranks)
    toks = terms.clean_keyword_tokens(spark, root).where(F.length("term") >= 3).toPandas()
    total = len(toks)
    counts = toks.term.value_counts()
    heavy = {r.term: r.approx_count for r in terms.approx_top_catalog_keywords(spark, root).collect()}
    for t, c in counts.items():
        if c >= 0.006 * total:
            assert t in heavy
        if c < 0.004 * total:
            assert t not in heavy
    for t, c in heavy.items():
        assert abs(c - counts[t]) <= 0.001 * total


def test_category_match_rate(spark, root):
    files = _pdf(root, "trend_files")
    cat = _pdf(root, "catalog_snapshots")
    scores_rows = ref.format_trends(files)
    want = {}
    runs = set(cat.run_date)
    for day, geo in {(r, g) for r, g in zip(files.run_date, files.geo) if r in runs}:
        keys = {kw.lower() for r, g, _, kw, s in scores_rows if r == day and g == geo and s is not None}
        for p in cat[cat.run_date == day].itertuples():
            k = (day.isoformat(), geo, ref.none(p.category))
            prods, matched = want.get(k, (0, 0))
            hit = any(t in keys for t in ref.raw_tokens(ref.none(p.seo_keyword)))
            want[k] = (prods + 1, matched + int(hit))
    got = {(r.date, r.geo, r.category): (r.products, r.matched) for r in matching.category_match_rate(spark, root).collect()}
    assert got == want


def test_reports_read_a_stored_history(spark, medium, scratch):
    stored = matching.backfill_match_history(spark, medium, out=scratch)
    direct = matching.keyword_timeline(spark, medium)
    from_store = matching.keyword_timeline(spark, medium, history=stored)
    assert normalized(map(tuple, direct.collect())) == normalized(map(tuple, from_store.collect()))


def test_match_of_a_missing_run_keeps_stored_rows(spark, small, scratch):
    kept = os.path.join(scratch, "combined", "geo=FR", "run_date=1999-01-01")
    spark.range(3).write.parquet(kept)
    with pytest.raises(FileNotFoundError, match="1999-01-01"):
        matching.match_products(spark, small, "1999-01-01", "FR", out=scratch)
    assert spark.read.parquet(kept).count() == 3


def test_backfill_notices_a_changed_catalog(spark, small, scratch):
    tables, out = os.path.join(scratch, "tables"), os.path.join(scratch, "out")
    os.makedirs(tables)
    for name in ("trend_files", "catalog_snapshots"):
        spark.read.parquet(table_path(small, name)).write.parquet(table_path(tables, name))
    first = matching.backfill_match_history(spark, tables, out=out).collect()
    catalog = spark.read.parquet(table_path(small, "catalog_snapshots"))
    for changed in (catalog.where("row_ord % 2 = 0"), catalog):
        changed.write.mode("overwrite").parquet(table_path(tables, "catalog_snapshots"))
        found = normalized(tuple(r) for r in matching.backfill_match_history(spark, tables, out=out).collect())
        assert found == normalized(tuple(r) for r in matching.backfill_match_history(spark, tables).collect())
    assert found == normalized(map(tuple, first))
