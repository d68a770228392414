"""Streams fed in several files, out of order and with repeats, end where the batch jobs end."""

import os

import pyarrow.parquet as pq
import pytest

from tests.compare import normalized
from trendmatch.plans import enrichment, scores
from trendmatch.sources.tables import table_path
from trendmatch.streaming import jobs as streams


def _split(src_root, name, dest, key, parts=4, repeat_first=True):
    """Write ``name`` as several files in descending ``key`` order, the first one delivered twice."""
    table = pq.read_table(table_path(src_root, name)).sort_by([(key, "descending")])
    step = (table.num_rows + parts - 1) // parts
    chunks = [table.slice(i * step, step) for i in range(parts)]
    if repeat_first:
        chunks.append(chunks[0])
    for i, chunk in enumerate(chunks):
        pq.write_table(chunk, os.path.join(dest, f"{name}-{i:03d}.parquet"))
    return dest


@pytest.fixture()
def landing(scratch):
    path = os.path.join(scratch, "landing")
    os.makedirs(path)
    return path


def test_latest_interest_out_of_order(spark, odd, landing, scratch):
    _split(odd, "interest_scores", landing, "fetched_at")
    got = streams.run_stream_latest_interest(spark, landing, out=os.path.join(scratch, "s"), max_files=1)
    want = scores.latest_interest_scores(spark, odd)
    assert normalized(map(tuple, got.collect())) == normalized(map(tuple, want.collect()))


def test_daily_counts_out_of_order(spark, odd, landing, scratch):
    _split(odd, "interest_scores", landing, "obs_date")
    got = streams.run_stream_daily_interest_counts(spark, landing, out=os.path.join(scratch, "s"), max_files=2)
    clean = scores.clean_interest_scores(spark, odd)
    want = {}
    for r in clean.collect():
        rows, reqs, scored = want.get((r.obs_date, r.geo), (0, set(), 0))
        want[(r.obs_date, r.geo)] = (rows + 1, reqs | {r.request_id}, scored + (r.trend_score is not None))
    assert {(r.obs_date, r.geo): (r.rows, r.requests, r.scored_rows) for r in got.collect()} == \
        {k: (a, len(b), c) for k, (a, b, c) in want.items()}


def test_reply_keywords_out_of_order(spark, medium, landing, scratch):
    _split(medium, "keyword_replies", landing, "attempt", parts=3)
    got = streams.run_stream_reply_keywords(spark, landing, out=os.path.join(scratch, "s"), max_files=1)
    want = enrichment.merge_reply_mappings(spark, medium)
    assert normalized(map(tuple, got.collect())) == normalized(map(tuple, want.collect()))
