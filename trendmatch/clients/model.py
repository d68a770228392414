"""Language-model calls for keyword enrichment.

A client object (built on the executors by ``client_factory``) answers
``generate(model, prompt) -> str | None``.  One call is made per batch
prompt; an error or an empty answer is retried up to ``tries`` times with
``delay_s`` seconds between tries, and every answer (failed ones as NULL)
is returned as one row, the same shape as recorded answers.  Calls run in
``mapInPandas`` on ``concurrency`` partitions, which caps concurrent calls.
Calls cost money and a re-run task calls again, so ``recorded_answers`` stores
them group by group: what fails half-way goes on with the prompts that are left.
"""

from __future__ import annotations

import datetime as dt
import time
from typing import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendmatch.session import checkpoint_root, ship_package
from trendmatch.sinks.upsert import has_table
from trendmatch.sources.replies import reply_entries

REPLY_SCHEMA = ("reply_id bigint, feed_date date, batch_start bigint, batch_rows int, attempt int, "
                "model string, reply string, received_at timestamp_ntz")
STORED_SCHEMA = REPLY_SCHEMA + ", prompt_key string, asked_at timestamp_ntz"


def keyword_instruction(language: str = "French") -> str:
    """What the model is told before a batch of numbered descriptions."""
    return (f"Shoppers search our catalog in {language}. The list below has one article per line, after its number. "
            "What would a shopper type to find it? Name the kind of article with its main trait, at most five words, and leave "
            'out sizes. Return JSON such as {"1": "...", "2": "..."} and nothing else.\n\n')


MAX_TRIES = 7


def call_model(prompts: DataFrame, client_factory: Callable[[], object], model: str,
               instruction: str | None = None, tries: int = 3, delay_s: float = 5.0,
               concurrency: int = 5, sleep: Callable[[float], None] = time.sleep) -> DataFrame:
    """One answer row per attempt for each prompt (feed_date, first_row_ord, n, input_text)."""
    if not 1 <= tries <= MAX_TRIES:
        raise ValueError(f"tries must be between 1 and {MAX_TRIES}")

    instruction = keyword_instruction() if instruction is None else instruction

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = client_factory()
        for pdf in batches:
            out = []
            for rec in pdf.itertuples(index=False):
                for attempt in range(1, tries + 1):
                    try:
                        reply = client.generate(model, instruction + rec.input_text)
                    except Exception:
                        reply = None
                    received = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
                    out.append((int(rec.first_row_ord) * (MAX_TRIES + 1) + attempt, rec.feed_date,
                                int(rec.first_row_ord), int(rec.n), attempt, model, reply, received))
                    if reply is not None and str(reply).strip():
                        break
                    if attempt < tries:
                        sleep(delay_s)
            if out:
                yield pd.DataFrame(out, columns=["reply_id", "feed_date", "batch_start", "batch_rows", "attempt",
                                                 "model", "reply", "received_at"])

    ship_package(prompts.sparkSession)
    work = prompts.select("feed_date", "first_row_ord", "n", "input_text").repartition(concurrency)
    return work.mapInPandas(run, REPLY_SCHEMA)


def recorded_answers(prompts: DataFrame, client_factory: Callable[[], object], model: str, path: str,
                     instruction: str | None = None, prompts_per_group: int = 500, **call_options) -> DataFrame:
    """The model's answers to the prompts, as stored in ``path``; only prompts without a useful answer there are sent.

    An answer is useful if it gives at least one line a keyword.  Answers are stored after every ``prompts_per_group`` prompts, so a
    failure costs at most one group's calls.  A prompt is known again by its batch, model, instruction and text; answers to
    other prompts in ``path`` stay there and don't mix with these.  Of a prompt sent again, the latest answers count.
    """
    spark = prompts.sparkSession
    checkpoint_root(spark)
    instruction = keyword_instruction() if instruction is None else instruction
    identity = F.sha2(F.to_json(F.array(F.lit(model), F.lit(instruction), F.col("input_text"))), 256)
    prompts = prompts.withColumn("prompt_key", identity).checkpoint(eager=True)
    key = ["batch_start", "prompt_key"]
    asked = prompts.select(F.col("first_row_ord").alias("batch_start"), "prompt_key")

    def stored() -> DataFrame:
        if not has_table(spark, path):
            return spark.createDataFrame([], STORED_SCHEMA)
        return spark.read.schema(STORED_SCHEMA).parquet(path)

    useful = reply_entries(stored(), keep=key).where(F.col("seo_keyword").isNotNull()).select(F.col("batch_start").alias("first_row_ord"), "prompt_key")
    left = prompts.join(useful.distinct(), ["first_row_ord", "prompt_key"], "left_anti").checkpoint(eager=True)
    groups = -(-left.count() // prompts_per_group)
    now = F.lit(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)).cast("timestamp_ntz")
    for n in range(groups):
        group = left.where(F.pmod(F.xxhash64("first_row_ord"), F.lit(groups)) == n)
        answers = call_model(group, client_factory, model, instruction, **call_options)
        (answers.join(asked, "batch_start").withColumn("asked_at", now).select(*answers.columns, "prompt_key", "asked_at")
         .write.mode("append").parquet(path))
    mine = stored().join(asked, key, "left_semi")
    latest = mine.groupBy(*key).agg(F.max("asked_at").alias("asked_at"))
    return mine.join(latest, [*key, "asked_at"], "left_semi").drop("prompt_key", "asked_at")
