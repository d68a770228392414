"""The operators over the tables in a folder: each function takes (spark, root)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmatch.llm import (byte_bpe, decontaminate, hilbert_shards, line_windows, metric_search, quality, quality_rules,
                            secret_scan, simhash, token_files, warc)
from trendmatch.llm.common import stored


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def exact_top_k(spark: SparkSession, root: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth vector."""
    found = metric_search.exact_top_k(_table(spark, root, "embeddings"), every=50)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold passages of benchmark items, with the items and where the passages are."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    found = decontaminate.with_passages(docs, _table(spark, root, "benchmark"), "passages")
    return found.select("doc_id", "passages").filter(F.size("passages") > 0)


def byte_pair_ids(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of each document's ids and of the bytes that they decode to."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    pairs = byte_bpe.BytePairs(byte_bpe.read_ranks(tokenizer_path("byte_bpe_multi_50k.tiktoken", tokenizer_dir)))
    return docs.select("doc_id", byte_bpe.round_trip(docs, pairs).alias("found")).select(
        "doc_id", F.expr("octet_length(found.ids) div 4").cast("long").alias("n_tokens"),
        F.sha2("found.ids", 256).alias("ids_sha256"), F.sha2("found.decoded", 256).alias("decoded_sha256"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Each document's probability of being good, learned from the labelled ones that aren't held out."""
    docs = _table(spark, root, "documents")
    described = stored(docs.select("doc_id", quality.statistics(docs).alias("statistics")), "statistics")
    model = quality.fit_from_labels(described, _table(spark, root, "labels"))
    scored = described.withColumn("score", quality.score_column(described, model, "statistics"))
    return scored.select("doc_id", (quality.fold("doc_id") == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document's fingerprint and the smallest id that near copies lead to."""
    found = simhash.near_duplicates(_table(spark, root, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        F.col("component").alias("component_id"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Sixteen shards of equally many documents, close together in language, source and length."""
    shards = hilbert_shards.assign_shards(_table(spark, root, "documents"), ["lang", "source", "n_chars"])
    return shards.select(F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """All pages written to archives of one stream each, normalised, and read back record by record."""
    archives = warc.normalise_archives(warc.write_archives(_table(spark, root, "pages")))
    return warc.read_pages(archives, payloads=False).select(
        F.col("id").alias("page_id"), "payload_bytes", F.col("digest").alias("payload_digest"), "record_type", "refers_to")


def packed_tokens(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents written to token files and read back from them."""
    files = token_files.write_token_files(_table(spark, root, "documents"), tokenizer_path("word_bpe_49k.json", tokenizer_dir))
    return token_files.read_token_files(files).select(
        F.col("id").alias("doc_id"), "start", F.expr("octet_length(tokens) div 4").cast("long").alias("n_tokens"),
        F.crc32("tokens").alias("ids_crc32"))


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """All documents, without line passages that occurred before, and how many lines that took."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    return line_windows.remove_repeated_lines(docs, count_col="lines_removed")


def found_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Each document's secrets: counts and digest of the patterns' findings, and all spans."""
    docs = _table(spark, root, "documents")
    found = stored(docs.select("doc_id", secret_scan.findings_column(docs).alias("findings")), "findings")
    net = secret_scan.train_on_findings(found)
    spans = found.select("doc_id", secret_scan.secrets_column(found, net).alias("spans"))

    def joined(column):
        return F.array_join(F.transform(column, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"] != "model")
    counts = [count(kind) for kind in ("assign", "access", "hex")]
    return spans.select("doc_id", *counts, F.sha2(joined(base).cast("binary"), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"))


def form_rules(spark: SparkSession, root: str) -> DataFrame:
    """Each document's counts for the form rules, and whether it keeps to them and compresses as prose does."""
    docs = _table(spark, root, "documents")
    found = docs.select("doc_id", quality_rules.measures_column(docs).alias("found"))
    failed = quality_rules.too_few_or_repeated(F.col("found"))
    return found.select("doc_id", "found.*", failed.alias("base_failed"),
                        (~failed & quality_rules.within_bands(F.col("found"))).alias("kept"))
