"""Interest-score providers.

``fetch(requests)`` takes rows (request_id, term) for one run and market and
returns long rows (request_id, term, obs_date, score, fetched_at).

* ``TableProvider`` answers from recorded provider rows (``interest_scores``),
  a semi-join that Spark can push down to the scan.
* ``LiveProvider`` calls an outside service once per request of at most 5
  terms, on few partitions to respect the service's rate limit, retrying a
  rate-limited call with growing random waits.  Calls run in ``mapInPandas``
  tasks; answers must be written out before use because a re-run task calls
  again.
"""

from __future__ import annotations

import datetime as dt
import random
import time
from typing import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendmatch.session import checkpoint_root, ship_package

LONG_SCHEMA = "geo string, request_id bigint, term string, obs_date date, score double, fetched_at timestamp_ntz"
CALL_LOG_SCHEMA = ("request_id bigint, attempt int, outcome string, http_status int, wait_s double, "
                   "called_at timestamp_ntz")


class TableProvider:
    """Answers from recorded provider rows of one run and market."""

    def __init__(self, interest_scores: DataFrame):
        self.rows = interest_scores

    def fetch(self, requests: DataFrame, run_date: dt.date, geo: str, days: int = 1) -> DataFrame:
        rows = (self.rows.where((F.col("run_date") == F.lit(run_date)) & (F.col("geo") == F.lit(geo))
                                & F.col("obs_date").between(F.lit(run_date - dt.timedelta(days=days)), F.lit(run_date)))
                .withColumn("_term", F.lower("term")))
        asked = requests.select(F.col("term").alias("_term"), F.col("request_id").alias("_asked_in"))
        return rows.join(asked, "_term").select(
            "geo", F.col("request_id"), F.col("_term").alias("term"), "obs_date", "score", "fetched_at")


MAX_TERMS = 5


class RateLimited(Exception):
    """Raised by a client when the service answers 429."""


def backoff_wait(attempt: int, rng: random.Random) -> float:
    """Seconds to wait after the given rate-limited attempt: 10 × attempt plus 0–5."""
    return 10.0 * attempt + rng.uniform(0, 5)


class LiveProvider:
    """Calls ``client_factory()`` objects with ``interest(terms, start, end, geo)`` per request.

    ``interest`` returns a pandas frame with a ``date`` column and one column
    per term (an optional ``isPartial`` column is dropped), raises
    ``RateLimited`` on a rate limit, or returns an empty frame.  A request is
    retried at most ``tries`` times on rate limits, waiting 10 × attempt plus
    0–5 seconds after each; any other error or an empty answer gives up the
    request.  Every attempt is logged like the stored call log.
    """

    def __init__(self, client_factory: Callable[[], object], tries: int = 3, concurrency: int = 1,
                 sleep: Callable[[float], None] = time.sleep, seed: int | None = None, pause_s: float = 1.0):
        self.client_factory, self.tries, self.concurrency = client_factory, tries, concurrency
        self.sleep, self.seed, self.pause_s = sleep, seed, pause_s

    def _call_partition(self, run_date: dt.date, days: int):
        factory, tries, sleep, seed, pause = self.client_factory, self.tries, self.sleep, self.seed, self.pause_s

        def now():
            return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            client = factory()
            rng = random.Random(seed)
            start = run_date - dt.timedelta(days=days)
            for pdf in batches:
                out = []
                for _, req in pdf.iterrows():
                    terms = list(req["terms"])
                    for attempt in range(1, tries + 1):
                        called = now()
                        outcome, status, wait, frame = "ok", 200, 0.0, None
                        try:
                            frame = client.interest(terms, start, run_date, req["geo"])
                        except RateLimited:
                            outcome, status, wait = "rate_limited", 429, backoff_wait(attempt, rng)
                        except Exception:
                            outcome, status = "error", 500
                        if outcome == "ok" and (frame is None or not len(frame)):
                            outcome = "empty"
                        out.append(pd.DataFrame([{"kind": "call", "geo": req["geo"], "request_id": req["request_id"],
                                                  "terms": terms, "attempt": attempt, "outcome": outcome,
                                                  "http_status": status, "wait_s": wait, "called_at": called}]))
                        if outcome == "ok":
                            frame = frame.drop(columns=["isPartial"], errors="ignore")
                            long = frame.melt(id_vars="date", var_name="term", value_name="score")
                            long["kind"] = "score"
                            long["request_id"] = req["request_id"]
                            long["geo"] = req["geo"]
                            long["obs_date"] = pd.to_datetime(long["date"]).dt.date
                            long["fetched_at"] = now().replace(microsecond=0)
                            long["score"] = pd.to_numeric(long["score"], errors="coerce").astype("float64")
                            out.append(long.drop(columns=["date"]))
                        if outcome != "rate_limited":
                            break
                        sleep(wait)
                    sleep(pause)
                if out:
                    frame = pd.concat(out, ignore_index=True).reindex(columns=_LOGGED_COLUMNS).astype(object)
                    yield frame.where(frame.notna(), None)
        return run

    def fetch_logged(self, requests: DataFrame, run_date: dt.date, geo: str | None = None,
                     days: int = 1) -> tuple[DataFrame, DataFrame]:
        """(long score rows, call log) of one pass of calls; the pass is checkpointed so it runs once."""
        if "geo" not in requests.columns:
            requests = requests.withColumn("geo", F.lit(geo))
        grouped = requests.groupBy("geo", "request_id").agg(F.array_sort(F.collect_list("term")).alias("terms"))
        # a request of more than MAX_TERMS terms is sent as several calls of at most MAX_TERMS
        chunks = F.transform(F.sequence(F.lit(0), F.floor((F.size("terms") - 1) / MAX_TERMS).cast("int")),
                             lambda i: F.slice("terms", i * MAX_TERMS + 1, MAX_TERMS))
        grouped = (grouped.select("geo", "request_id", F.explode(chunks).alias("terms"))
                   .repartition(self.concurrency))
        ship_package(requests.sparkSession)
        checkpoint_root(requests.sparkSession)
        logged = grouped.mapInPandas(self._call_partition(run_date, days), LOGGED_SCHEMA).checkpoint(eager=True)
        scores = logged.where(F.col("kind") == "score").select(*[c.split()[0] for c in LONG_SCHEMA.split(", ")])
        calls = logged.where(F.col("kind") == "call").select(
            "request_id", F.lit(run_date).alias("run_date"), "geo", "terms", "attempt", "outcome", "http_status",
            "wait_s", "called_at")
        return scores, calls

    def fetch(self, requests: DataFrame, run_date: dt.date, geo: str | None = None, days: int = 1) -> DataFrame:
        """Requests (request_id, term[, geo]) → long rows; at most 5 terms per request."""
        return self.fetch_logged(requests, run_date, geo, days)[0]


LOGGED_SCHEMA = ("kind string, geo string, request_id bigint, term string, obs_date date, score double, "
                 "fetched_at timestamp_ntz, terms array<string>, attempt int, outcome string, http_status int, "
                 "wait_s double, called_at timestamp_ntz")
_LOGGED_COLUMNS = [c.split()[0] for c in LOGGED_SCHEMA.split(", ")]
