"""Keyed upsert into a Parquet table, without a table format.

The table is split into hash buckets of its key.  An upsert reduces the incoming
rows to the best row per key, joins them with the buckets that those keys fall
into and writes these buckets anew, under a new name.  Only then a small version file that
lists the folder of every bucket is put in place, and readers go by the latest
one: a write that fails half-way leaves the table as it was.

"Best" is the greatest ``order_cols`` value, so applying the same rows again,
or applying batches in any order, ends in the same table.  A table has one writer at a time.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKET = "bucket"
ROWS_PER_BUCKET = 1 << 22
_made: dict[str, list[str]] = {}  # by table: the folders that this process wrote and that are still there


def best_per_key(df: DataFrame, keys: list[str], order_cols: list[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order_cols`` (map-side combined)."""
    others = [c for c in df.columns if c not in keys and c not in order_cols]
    best = F.max(F.struct(*order_cols, *others))
    return df.groupBy(*keys).agg(best.alias("_m")).select(*keys, *[F.col(f"_m.{c}").alias(c) for c in order_cols + others])


def _store(spark: SparkSession, path: str):
    place = spark._jvm.org.apache.hadoop.fs.Path
    return place(path).getFileSystem(spark._jsc.hadoopConfiguration()), place


def _latest_version(spark: SparkSession, path: str) -> tuple[int, dict]:
    """The number and content of the latest version: ``buckets`` and, by bucket, its ``folders`` and ``rows``."""
    store, place = _store(spark, path)
    versions = f"{path}/versions"
    names = [s.getPath().getName() for s in store.listStatus(place(versions))] if store.exists(place(versions)) else []
    numbers = [int(n) for n in names if n.isdigit()]
    if not numbers:
        return 0, {"buckets": 0, "folders": {}, "rows": {}}
    text = spark.read.text(f"{versions}/{max(numbers)}", wholetext=True).first()[0]
    return max(numbers), json.loads(text)


def _publish(spark: SparkSession, path: str, number: int, version: dict) -> None:
    """Put a version in place under its final name in one step."""
    store, place = _store(spark, path)
    draft = place(f"{path}/versions/_{uuid.uuid4().hex}")
    out = store.create(draft, False)
    out.write(bytearray(json.dumps(version).encode()))
    out.close()
    if not store.rename(draft, place(f"{path}/versions/{number}")):
        raise OSError(f"version {number} of {path} could not be put in place")


def _clean_up(spark: SparkSession, path: str, in_use: set[str]) -> None:
    """Remove folders that this process wrote and that neither the current nor the former version uses."""
    store, place = _store(spark, path)
    made = _made.setdefault(path, [])
    for folder in [f for f in made if f not in in_use]:
        store.delete(place(f"{path}/{folder}"), True)
        made.remove(folder)


def upsert(batch: DataFrame, path: str, keys: list[str], order_cols: list[str], buckets: int = 1) -> int:
    """Merge ``batch`` into the table at ``path``; returns the number of buckets rewritten.

    A new table starts with ``buckets`` buckets and gets more as it grows.  Each is written by as many tasks as its size needs.
    """
    if batch.isEmpty():
        return 0
    spark, columns = batch.sparkSession, batch.columns
    number, version = _latest_version(spark, path)
    before, rows = version["buckets"], sum(version["rows"].values())
    count = before or buckets
    if rows > 4 * ROWS_PER_BUCKET * count:
        count = -(-rows // ROWS_PER_BUCKET)
    bucket = F.pmod(F.xxhash64(*keys), F.lit(count)).cast("int").alias(BUCKET)
    incoming = best_per_key(batch, keys, order_cols).select(*columns)
    touched = [*version["folders"]]
    if count > 1 and count == before:
        touched = [str(r[0]) for r in incoming.select(bucket).distinct().collect()]
    old = [f"{path}/{version['folders'][b]}/{BUCKET}={b}" for b in touched if b in version["folders"]]
    if old:
        incoming = best_per_key(spark.read.schema(batch.schema).parquet(*old).unionByName(incoming), keys, order_cols).select(*columns)

    folder = f"_data/{uuid.uuid4().hex}"
    _made.setdefault(path, []).append(folder)
    incoming.select(*columns, bucket).hint("rebalance", BUCKET).write.partitionBy(BUCKET).parquet(f"{path}/{folder}")
    written = spark.read.parquet(f"{path}/{folder}").groupBy(BUCKET).count().collect()
    kept = {b: f for b, f in version["folders"].items() if b not in touched}
    new = {"buckets": count, "folders": kept | {str(r[BUCKET]): folder for r in written},
           "rows": {b: version["rows"][b] for b in kept} | {str(r[BUCKET]): r["count"] for r in written}}
    _publish(spark, path, number + 1, new)
    _clean_up(spark, path, {*new["folders"].values(), *version["folders"].values()})
    return len(written)


def has_table(spark: SparkSession, path: str) -> bool:
    """True once a write has committed data to ``path`` (an empty folder holds no table)."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return False
    if fs.exists(jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")):
        return True
    return any(not st.getPath().getName().startswith(("_", ".")) for st in fs.listStatus(hpath))


def read_store(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """The table at ``path`` as of its latest version."""
    folders = _latest_version(spark, path)[1]["folders"]
    if not folders:
        raise FileNotFoundError(path)
    rows = spark.read.parquet(*[f"{path}/{folder}/{BUCKET}={b}" for b, folder in sorted(folders.items())])
    return rows.select(*columns) if columns else rows


class Ledger:
    """A record of finished units of work (e.g. merged run dates), one small file per entry."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark, self.path, self.schema = spark, path, schema

    def done(self) -> DataFrame:
        if has_table(self.spark, self.path):
            return self.spark.read.schema(self.schema).parquet(self.path)
        return self.spark.createDataFrame([], self.schema)

    def record(self, entries: DataFrame) -> None:
        entries.coalesce(1).write.mode("append").parquet(self.path)
