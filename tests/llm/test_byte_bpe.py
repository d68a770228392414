import random

import numpy as np
import pytest
import tiktoken

from trendmatch.llm import byte_bpe
from trendmatch.llm.queries import byte_pair_ids, tokenizer_path

ODD = ["", " ", "  ", "\n\n \t x", "a", "don't WE'LL", "é" * 300, "a" * 5000, "\x00\x1c \xa0|", "日本語のテキスト", "🙂🙃" * 9,
       "x" + " " * 50 + "y", "<|endoftext|>", "1234567890" * 20, "é ñ", "zzzzaaaazzzz"]


@pytest.fixture(scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"])
def coders(request):
    ranks = byte_bpe.read_ranks(tokenizer_path(request.param))
    own = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    return byte_bpe.BytePairs(ranks), own


def test_equals_the_merging_encoder(coders):
    pairs, own = coders
    rng = random.Random(3)
    vocabulary = [own.decode([rng.randrange(50000)]) for _ in range(3000)]
    texts = ODD + ["".join(rng.choices("abcdefgh étion", k=rng.randrange(40))) for _ in range(2000)]
    texts += ["".join(rng.choices(vocabulary, k=12)) for _ in range(500)]
    for text in texts:
        ids = pairs.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == own.encode_ordinary(text), text
        assert pairs.decode(ids) == text.encode()


def test_any_bytes_make_the_round_trip(coders):
    pairs, own = coders
    data = random.Random(4).randbytes(3000)
    assert own.decode_bytes(pairs.merge(data)) == data
    assert pairs.merge(b"\xff\xfe\xfd") == own._encode_bytes(b"\xff\xfe\xfd")


def test_column_over_odd_rows(spark):
    ranks = byte_bpe.read_ranks(tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    pairs = byte_bpe.BytePairs(ranks)
    rows = [(n, t) for n, t in enumerate([None, *ODD, ODD[5]])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = docs.withColumn("ids", byte_bpe.token_ids(docs, pairs))
    back = {r["doc_id"]: bytes(r["text"]) for r in found.select("doc_id", byte_bpe.decoded_bytes(found, pairs, "ids").alias("text")).collect()}
    assert back == {n: (t or "").encode() for n, t in rows}
    assert docs.limit(0).select(byte_bpe.token_ids(docs, pairs)).count() == 0


def test_documents_equal_the_merging_encoder(spark, small):
    import hashlib

    ranks = byte_bpe.read_ranks(tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    own = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = dict(spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text").collect())
    for r in byte_pair_ids(spark, small).collect():
        ids = np.array(own.encode_ordinary(texts[r["doc_id"]] or ""), "<u4")
        assert (r["n_tokens"], r["ids_sha256"]) == (len(ids), hashlib.sha256(ids.tobytes()).hexdigest())
        assert r["decoded_sha256"] == hashlib.sha256((texts[r["doc_id"]] or "").encode()).hexdigest()


def test_one_long_run(coders):
    pairs, own = coders
    for text in ("-" * 200_001, "ab" * 50_000):
        assert np.frombuffer(pairs.encode(text), "<u4").tolist() == own.encode_ordinary(text)
