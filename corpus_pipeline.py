"""Prepares a collection of documents for training, stage by stage.

Each stage is a function of (spark, docs, root) that returns a DataFrame; its result is written
and read again before the next one starts.  ``root`` is the folder with the tables
``documents``, ``labels`` and ``benchmark``.  All stages but the last return documents as they got them, with the same columns.

    python corpus_pipeline.py ROOT OUT
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmatch.llm import byte_bpe, decontaminate, line_windows, quality, simhash
from trendmatch.llm.common import folders_made, free_name, remove_folders, stored
from trendmatch.llm.queries import tokenizer_path


def keep_good_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that are good with a probability under 0.3, as the labelled ones teach."""
    column = free_name(docs, "statistics")
    described = stored(docs.withColumn(column, quality.statistics(docs)), "described")
    model = quality.fit_from_labels(described.select("doc_id", F.col(column).alias("statistics")),
                                    spark.read.parquet(f"{root}/labels.parquet"))
    return described.filter(quality.score_column(described, model, column) >= 0.3).drop(column)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages of three and more lines that occurred before; every document stays."""
    return line_windows.remove_repeated_lines(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    column = free_name(docs, "passages")
    found = decontaminate.with_passages(docs, spark.read.parquet(f"{root}/benchmark.parquet"), column)
    return found.filter(F.size(column) == 0).drop(column)


def encode_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Each document's token ids (little-endian unsigned 32-bit) and their number."""
    pairs = byte_bpe.BytePairs(byte_bpe.read_ranks(tokenizer_path("byte_bpe_multi_50k.tiktoken")))
    encoded = docs.select("doc_id", byte_bpe.token_ids(docs, pairs).alias("token_ids"))
    return encoded.withColumn("n_tokens", F.expr("octet_length(token_ids) div 4"))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("line dedup", cut_repeated_lines),
    ("SimHash near-dedup", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-level BPE encoding", encode_texts),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of ``root``; what a stage wrote goes once its result is stored."""
    docs, before = spark.read.parquet(f"{root}/documents.parquet"), folders_made()
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.lower().replace(" ", "-"))
        remove_folders(spark, before, but_last=1)
    return docs


if __name__ == "__main__":
    from trendmatch.session import build_session

    run(build_session(app_name="corpus-pipeline"), sys.argv[1]).write.parquet(sys.argv[2])
