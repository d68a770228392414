"""Access to the stored tables of one data folder.

Each table is a Parquet dataset ``<root>/<name>.parquet``.  Reading goes
through ``spark.read.parquet`` so filters and column selections reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = ("markets", "products", "keyword_replies", "catalog_snapshots",
          "interest_scores", "provider_calls", "trend_files")


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def _stored(spark: SparkSession, path: str):
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place


def path_exists(spark: SparkSession, path: str) -> bool:
    store, place = _stored(spark, path)
    return store.exists(place)


def is_file(spark: SparkSession, path: str) -> bool:
    store, place = _stored(spark, path)
    return store.getFileStatus(place).isFile()


def addition_path(root: str, name: str) -> str:
    """Where rows go that are added to a table stored as a single file, which can't grow."""
    return os.path.join(root, f"{name}.added.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    added = addition_path(root, name)
    return spark.read.parquet(table_path(root, name), *[added] * path_exists(spark, added))
