"""Property tests: random replies and trend files parse as the plain-Python rules say; pivoting loses no score."""

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import plain_python as ref
from tests.compare import normalized
from trendmatch.operators import scores
from trendmatch.sources import replies, trend_files

keys = st.one_of(st.integers(0, 6).map(str), st.sampled_from(["02", "x", "-1", "", "1 ", "٣"]))
values = st.one_of(st.none(), st.text(max_size=6), st.lists(st.text(max_size=4), max_size=3), st.integers(0, 9))


def _object_text(pairs):
    return "{" + ", ".join(json.dumps(k) + ": " + json.dumps(v, ensure_ascii=False) for k, v in pairs) + "}"


reply_text = st.one_of(
    st.lists(st.tuples(keys, values), max_size=6).map(_object_text),
    st.lists(values, max_size=6).map(lambda v: json.dumps(v, ensure_ascii=False)),
    st.text(max_size=12),
)
wrapped = st.tuples(st.sampled_from(["", "  ", "```json\n", "```json", "```\n", "\n"]), reply_text,
                    st.sampled_from(["", "\n```", "```", " thanks", "  ", "\n"])).map(lambda t: "".join(t))


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(wrapped, min_size=1, max_size=60))
def test_random_replies_parse_like_python(spark, texts):
    rows = [(i, 10 * i, 4, t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "reply_id bigint, batch_start bigint, batch_rows int, reply string")
    got = normalized(tuple(r) for r in replies.parse_model_replies(df).collect())
    want = []
    for rid, start, n, t in rows:
        want += [(rid, pos, row, kw) for pos, row, kw in ref.reply_entries(t, start, n)]
    assert got == normalized(want)


score = st.one_of(st.none(), st.integers(0, 100), st.integers(0, 100).map(float), st.just("7"), st.just(True))
day = st.sampled_from(["2024-03-01", "2024-03-02", "2024-3-2", "2024-02-30", 5])
record = st.dictionaries(st.sampled_from(["chaise", "lit", "a.b", "Étagère", "date"]), score, max_size=4)
wide_body = st.lists(st.tuples(day, record), max_size=3).map(
    lambda recs: json.dumps([{"date": d, **r} for d, r in recs], ensure_ascii=False))
nested_body = st.tuples(day, record).map(lambda t: json.dumps({"date": t[0], "keywords_interest": t[1]}))
body = st.one_of(wide_body, nested_body, st.sampled_from(["", "[]", "{", "[1]", "<html>"]))


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(body, min_size=1, max_size=30))
def test_random_trend_files_quarantine_like_python(spark, bodies):
    rows = [(i, dt.date(2024, 3, 2), f"G{i}", f"p{i}", b, dt.datetime(2024, 3, 2)) for i, b in enumerate(bodies)]
    df = spark.createDataFrame(rows, "file_id bigint, run_date date, geo string, path string, body string, "
                                     "written_at timestamp_ntz")
    bad = sorted(r.file_id for r in trend_files.quarantine_bad_trend_files(df).collect())
    assert bad == [i for i, b in enumerate(bodies) if ref.classify_trend_body(b)[0] is None]
    got = normalized(tuple(r) for r in trend_files.format_trends(df).collect())
    import pandas as pd
    want = ref.format_trends(pd.DataFrame(rows, columns=["file_id", "run_date", "geo", "path", "body", "written_at"]))
    assert got == normalized(want)


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(["chaise", "lit", "table d'appoint", "étagère"]),
                          st.integers(0, 3), st.one_of(st.none(), st.integers(0, 100))), min_size=1, max_size=40,
                unique_by=lambda t: (t[0], t[1])))
def test_pivot_then_unpivot_keeps_every_score(spark, cells):
    rows = [(dt.date(2024, 3, 2), "FR", dt.date(2024, 3, 1) + dt.timedelta(days=d), t, s) for t, d, s in cells]
    df = spark.createDataFrame(rows, "run_date date, geo string, obs_date date, term string, trend_score bigint")
    terms = sorted({t for t, _, _ in cells})
    wide = scores.pivot_scores(df, terms)
    back = wide.unpivot(["run_date", "geo", "obs_date"], terms, "term", "trend_score").where(
        F.col("trend_score").isNotNull())
    assert normalized(tuple(r) for r in back.collect()) == normalized(r for r in rows if r[4] is not None)
