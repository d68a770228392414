import gzip
import hashlib
import os
import random
import zlib

import numpy as np
import zstandard
from tokenizers import Tokenizer

from trendmatch.llm import token_files, warc
from trendmatch.llm.queries import tokenizer_path

TEXTS = [None, "", "One, two; THREE...", "á é İstanbul ΣΑΣ", "<|endoftext|> x<|startoftext|>y", " \n\t double  space x", "don't 'RE 12ab34",
         "mot " * 9000, "日本 語", "\x1c \x85|", "One, two; THREE..."]


def test_token_files_round_trip(spark, scratch):
    rows = [(n * 7 % 50, t, "p", 0) for n, t in enumerate(TEXTS * 4)] + [(None, "no id", "p", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, path string, start long")
    path = tokenizer_path("word_bpe_49k.json")
    files = token_files.write_token_files(docs, path, f"file:{scratch}/tokens")
    found = token_files.read_token_files(files).collect()
    tokenizer, start = Tokenizer.from_file(path), 0
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, (r[1] or "").encode()))
    assert len(found) == len(rows)
    for (doc_id, text, *_), r in zip(ordered, sorted(found, key=lambda r: r["start"])):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert (r["id"], r["start"], np.frombuffer(r["tokens"], "<u4").tolist()) == (doc_id, start, ids), text
        start += len(ids)
    # common tools read the files from end to end
    whole = b""
    for f in files.orderBy("start").collect():
        with open(f["path"].removeprefix("file:"), "rb") as packed:
            whole += zstandard.ZstdDecompressor().stream_reader(packed, read_across_frames=True).read()
    assert len(whole) == 4 * start
    empty = token_files.write_token_files(docs.limit(0), path)
    assert token_files.read_token_files(empty).count() == 0


def test_words_are_encoded_as_the_tokenizer_does():
    path = tokenizer_path("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as f:
        text = f.read()
    texts = ["plain words, with. signs!! after$$$ them'", "it's x'.s a.b.. don't' a|b| 3.5. <a>,", "İstanbul ǅ ſ ß, ªº ॐ नमस्ते. x²",
             "한국어 각각 ᄀ 가.", "..., '' a", "ΑΣ ΑΣ. aΣ,", "TÜRKİYE CUMHURİYETİ, İ. İ'x"]
    # words and signs of many scripts, at random
    rng = random.Random(8)
    letters = [chr(c) for c in (*range(33, 0x250), *range(0x370, 0x400), *range(0x5d0, 0x5eb), *range(0x900, 0x970), *range(0xe00, 0xe50),
                                *range(0x1e00, 0x1f00), *range(0x300, 0x330), *range(0x3040, 0x30a0))]
    mixed = ["".join(rng.choice([rng.choice(letters), rng.choice("aİıſßΣ.,'!- ")]) for _ in range(rng.randrange(40))) for _ in range(4000)]

    def plain(some):
        return [np.array(tokenizer.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in some]

    expected = plain(texts)
    assert [token_files.WordEncoder(text).encode([t])[0] for t in texts] == expected
    together = token_files.WordEncoder(text)
    assert together.encode(texts) == expected
    assert together.encode(texts) == expected  # now all words are known
    assert [t for t, a, b in zip(mixed, together.encode(mixed), plain(mixed)) if a != b] == []


def test_damaged_document_is_noticed(scratch):
    path = f"{scratch}/one.zst"
    writer = token_files.TokenFileWriter(path)
    for n in (3, None):
        writer.add(n, bytes([n or 9, 0, 0, 0]) * 50)
    writer.close()
    reader = token_files.TokenFileReader(path)
    assert [reader.doc_id(n) for n in range(len(reader))] == [3, None] and reader.tokens(1) == bytes([9, 0, 0, 0]) * 50
    reader.entries = reader.entries ^ np.array([0, 0, 1], "<u4")
    try:
        reader.tokens(0)
    except ValueError as e:
        assert "damaged" in str(e)
    else:
        raise AssertionError("a wrong checksum was accepted")


def test_archives_round_trip(spark, scratch):
    big = "<p>é" * 90000
    htmls = [None, "", "short", "short", "x" * 99, "x" * 99, "y" * 100, "y" * 100, big, big, big, "a\r\n\r\nWARC/1.1\r\n\r\n" * 20]
    rows = [(50 - n, f"http://a/{n}\r\nX: 1" if n % 3 else None, h, "d") for n, h in enumerate(htmls)]
    rows += [(None, "u", big, "d"), (None, "u", "z" * 200, "d"), (-4, "u", "z" * 200, "d"), rows[8], rows[8]]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest string")
    archives = warc.write_archives(pages, f"{scratch}/whole")
    normal = warc.normalise_archives(archives, f"{scratch}/single")
    found = warc.read_pages(normal).collect()

    def expected(page_id, html):
        data = (html or "").encode()
        same = [i for i, _, h, _ in rows if i is not None and h == html]
        first = min(same) if page_id is not None and len(data) >= 100 else page_id
        revisit = first != page_id
        return (str(page_id), len(data), hashlib.sha256(data).hexdigest(), "revisit" if revisit else "response", first if revisit else None)

    assert sorted((str(r["id"]), r["payload_bytes"], r["digest"], r["record_type"], r["refers_to"]) for r in found) == sorted(
        expected(i, h) for i, _, h, _ in rows)
    assert all(hashlib.sha256(r["payload"]).hexdigest() == r["digest"] for r in found if r["record_type"] == "response")
    for path in (r["path"] for r in normal.collect()):
        whole = gzip.open(path).read()
        with open(path, "rb") as f, open(f"{path}.idx") as index:
            packed = f.read()
            members = [line.split() for line in index]
        assert b"".join(zlib.decompress(packed[int(a):int(a) + int(n)], 31) for _, a, n in members) == whole
    assert warc.read_pages(warc.normalise_archives(warc.write_archives(pages.limit(0)))).count() == 0


def test_cut_off_archive_is_an_error(scratch):
    whole = gzip.compress(warc.record(1, "u", b"x" * 500, "0", None, "2025-01-01T00:00:00Z")[:-300])
    with open(f"{scratch}/cut.warc.gz", "wb") as f:
        f.write(whole)
    try:
        warc.normalise_archive(f"{scratch}/cut.warc.gz", os.path.join(scratch, "new.warc.gz"))
    except ValueError as e:
        assert "ends within" in str(e)
    else:
        raise AssertionError("a cut-off archive was accepted")
