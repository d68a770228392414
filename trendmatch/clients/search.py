"""Bulk loading into a search index.

A client (built on the executors by ``client_factory``) answers
``bulk(actions) -> number of successes`` where ``actions`` is a list of
``(action, source)`` dicts; an index action replaces a document with the
same id, a delete action carries no source.  Documents are sent in chunks
from every partition in parallel; the job reports what each chunk loaded.

``NdjsonFolderClient`` is an offline client: each bulk call becomes one
NDJSON file (action line, then source line) in a folder, ready for a bulk
loader.
"""

from __future__ import annotations

import json
import os
import uuid
from typing import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendmatch.operators.publish import DOC_COLUMNS, bulk_lines
from trendmatch.session import ship_package

REPORT_SCHEMA = "chunk string, sent bigint, loaded bigint"


def local_folder(path: str) -> str:
    """A ``file:`` URI or plain path as a local path; other schemes cannot be written with local file APIs."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    if "://" in path:
        raise ValueError(f"the NDJSON client writes local (or mounted) folders only, not {path}")
    return path


class NdjsonFolderClient:
    """Writes each bulk request as an NDJSON file into ``folder`` (a local or mounted folder)."""

    def __init__(self, folder: str):
        self.folder = local_folder(folder)

    def bulk(self, actions: list[tuple[dict, dict | None]]) -> int:
        os.makedirs(self.folder, exist_ok=True)
        path = os.path.join(self.folder, f"bulk-{uuid.uuid4().hex}.ndjson")
        with open(path, "w", encoding="utf-8") as fh:
            for action, source in actions:
                fh.write(json.dumps(action, ensure_ascii=False) + "\n")
                if source is not None:
                    fh.write(json.dumps(source, ensure_ascii=False) + "\n")
        return len(actions)


def _send(client_factory: Callable[[], object], chunk_size: int, build):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = client_factory()
        buffer: list = []
        reports = []

        def flush():
            if buffer:
                loaded = int(client.bulk(list(buffer)))
                reports.append((uuid.uuid4().hex, len(buffer), loaded))
                buffer.clear()

        for pdf in batches:
            for rec in pdf.to_dict("records"):
                buffer.append(build(rec))
                if len(buffer) >= chunk_size:
                    flush()
        flush()
        if reports:
            yield pd.DataFrame(reports, columns=["chunk", "sent", "loaded"])
    return run


def _plain(value):
    if value is None or (isinstance(value, float) and value != value):
        return None
    return value.item() if hasattr(value, "item") else value


def bulk_index(documents: DataFrame, client_factory: Callable[[], object], chunk_size: int = 500) -> DataFrame:
    """Send index actions for (_index, _id, fields...) documents; one report row per chunk."""
    def build(rec):
        return ({"index": {"_index": rec["_index"], "_id": rec["_id"]}},
                {c: _plain(rec[c]) for c in DOC_COLUMNS})
    ship_package(documents.sparkSession)
    return documents.mapInPandas(_send(client_factory, chunk_size, build), REPORT_SCHEMA)


def write_bulk_files(documents: DataFrame, folder: str) -> DataFrame:
    """Write the documents as bulk NDJSON with Spark, replacing earlier files in ``folder``; one report row per file."""
    lines = bulk_lines(documents).select(F.concat_ws("\n", "action", "source").alias("value"))
    lines.write.mode("overwrite").text(folder)
    written = documents.sparkSession.read.text(folder)
    loaded = (F.count("*") / 2).cast("bigint")  # an action and a source for each document
    return written.groupBy(F.col("_metadata.file_name").alias("chunk")).agg(loaded.alias("sent"), loaded.alias("loaded"))


def delete_documents(ids: DataFrame, client_factory: Callable[[], object], chunk_size: int = 500) -> DataFrame:
    """Send delete actions for (_index, _id) rows; one report row per chunk."""
    def build(rec):
        return ({"delete": {"_index": rec["_index"], "_id": rec["_id"]}}, None)
    ship_package(ids.sparkSession)
    return ids.select("_index", "_id").mapInPandas(_send(client_factory, chunk_size, build), REPORT_SCHEMA)


def stale_ids(previous: DataFrame, current: DataFrame, run_date: str) -> DataFrame:
    """Ids of one run that the index holds but the current documents no longer produce."""
    prefix = run_date + "_"
    prev = previous.where(F.col("_id").startswith(prefix)).select("_index", "_id")
    return prev.join(current.select("_index", "_id"), ["_index", "_id"], "left_anti")


def loaded_count(report: DataFrame) -> int:
    return int(report.agg(F.coalesce(F.sum("loaded"), F.lit(0))).first()[0])
