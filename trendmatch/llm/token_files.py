"""Token files: the ids of many documents, each readable by itself.

A file holds one Zstandard frame per document, with its ids as little-endian
unsigned 32-bit numbers; then two frames that decompressors skip: the documents' ids, and the seek table
of the public seekable Zstandard format, with the sizes and a checksum of every frame.
A reader fetches the end of the file and then decompresses only the frames that
it wants; ``zstd -d`` gives all ids one after the other.

Documents are written in ascending order of their ids, null ids first, over as
many files as there are partitions.  Null and empty texts get just the end id.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from string import punctuation

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from trendmatch.llm.common import new_folder, stored
from trendmatch.llm.shared_files import create, new_name, read
from trendmatch.session import ship_package

_SKIP_DOCS, _SKIP_SEEK, _SEEK_END, _CHECKED = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1, 0x80
_MOST_WORDS = 1 << 20
_NO_ID = np.iinfo("<i8").min


def _u32(*values: int) -> bytes:
    return np.array(values, "<u4").tobytes()


class TokenFileWriter:
    """Writes documents one after the other; ``close`` adds the tables that readers need."""

    def __init__(self, path: str, level: int = 3):
        self.out = create(path)
        self.packer = zstandard.ZstdCompressor(level=level, write_content_size=True)
        self.ids: list[int] = []
        self.frames: list[tuple[int, int, int]] = []

    def add(self, doc_id: int | None, tokens: bytes) -> None:
        frame = self.packer.compress(tokens)
        self.out.write(frame)
        self.ids.append(_NO_ID if doc_id is None else doc_id)
        self.frames.append((len(frame), len(tokens), xxhash.xxh64_intdigest(tokens) & 0xFFFFFFFF))

    def close(self) -> None:
        ids = np.array(self.ids, "<i8").tobytes()
        self.out.write(_u32(_SKIP_DOCS, len(ids)) + ids)
        entries = np.array([*self.frames, (len(ids) + 8, 0, xxhash.xxh64_intdigest(b"") & 0xFFFFFFFF)], "<u4")
        table = entries.tobytes() + _u32(len(entries)) + bytes([_CHECKED]) + _u32(_SEEK_END)
        self.out.write(_u32(_SKIP_SEEK, len(table)) + table)
        self.out.close()


class TokenFileReader:
    """Reads single documents by their position in the file."""

    def __init__(self, path: str):
        self.file = read(path)
        size = self.file.size()
        count, end = np.frombuffer(self.file.read_at(4, size - 9) + self.file.read_at(4, size - 4), "<u4").tolist()
        if end != _SEEK_END:
            raise ValueError(f"{path} has no seek table")
        self.entries = np.frombuffer(self.file.read_at(12 * count, size - 9 - 12 * count), "<u4").reshape(-1, 3)
        self.starts = np.concatenate([[0], np.cumsum(self.entries[:, 0], dtype=np.int64)])
        self.ids = np.frombuffer(self.file.read_at(int(self.entries[-1, 0]) - 8, int(self.starts[-2]) + 8), "<i8")
        self.unpacker = zstandard.ZstdDecompressor()

    def __len__(self) -> int:
        return len(self.ids)

    def doc_id(self, n: int) -> int | None:
        return None if self.ids[n] == _NO_ID else int(self.ids[n])

    def tokens(self, n: int) -> bytes:
        packed, size, checksum = self.entries[n].tolist()
        tokens = self.unpacker.decompress(self.file.read_at(packed, int(self.starts[n])), max_output_size=size)
        if xxhash.xxh64_intdigest(tokens) & 0xFFFFFFFF != checksum:
            raise ValueError(f"document {self.doc_id(n)} is damaged")
        return tokens


class WordEncoder:
    """Encodes texts with a tokenizer that ignores case and white space, keeping what it learned of each word.

    ``tokenizer`` is the JSON text of a tokenizer file.  A text that may hold one of its special tokens goes to the
    tokenizer whole.
    """

    def __init__(self, tokenizer: str):
        self.json = tokenizer
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.words: dict[str, bytes] = {"": b""}
        suffix = json.loads(tokenizer)["model"].get("end_of_word_suffix")
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[n for token, n in vocabulary.items() if suffix and token.endswith(suffix)]] = True

    def __reduce__(self):
        return WordEncoder, (self.json,)

    def _learn(self, new: set[str]) -> None:
        # signs after a letter never share a token with it, but for letters that the tokenizer turns into one with a mark
        plain = self.tokenizer.normalizer.normalize_str
        stems = {w: stem for w in new if w[-1] in punctuation and (stem := w.rstrip(punctuation))[-1:].isalpha() and plain(stem[-1]).isalpha()}
        words = new.difference(stems) | {*stems.values(), *(w[len(stem):] for w, stem in stems.items())}.difference(self.words)
        letters = [w for w in words if w.isalpha()]
        ids = np.array(self.tokenizer.encode_batch_fast([" ".join(letters)], add_special_tokens=False)[0].ids, "<u4")
        ends = np.flatnonzero(self.ends_word[ids]) + 1
        if len(ends) == len(letters):  # each is a single word to the tokenizer too, so the words' last tokens part them
            self._keep(letters, ids, ends)
            words.difference_update(letters)
        others = [*words]
        found = self.tokenizer.encode(" ".join(others), add_special_tokens=False)
        at = np.array(found.offsets, np.int64).reshape(-1, 2)[:, 0]
        self._keep(others, np.array(found.ids, "<u4"), np.searchsorted(at, np.cumsum([len(w) + 1 for w in others])))
        self.words.update([(w, self.words[stem] + self.words[w[len(stem):]]) for w, stem in stems.items()])

    def _keep(self, words: list[str], ids: np.ndarray, ends: np.ndarray) -> None:
        packed, cuts = ids.tobytes(), [0, *(ends * 4).tolist()]
        self.words.update(zip(words, map(packed.__getitem__, map(slice, cuts, cuts[1:]))))

    def encode(self, texts: list[str]) -> list[bytes]:
        # the tokenizer ignores case; in ASCII that is sure not to depend on the letters around
        split = [None if any(s in t for s in self.special) else (t.lower() if t.isascii() else t).replace("\n", " ").split(" ")
                 for t in texts]
        out = []
        for k in range(0, len(texts), 256):
            if len(self.words) > _MOST_WORDS:
                self.words = {"": b""}
            new = set().union(*filter(None, split[k:k + 256])).difference(self.words)
            if new:
                self._learn(new)
            for text, words in zip(texts[k:k + 256], split[k:k + 256]):
                if words is None:
                    ids = self.tokenizer.encode(text, add_special_tokens=False).ids
                    out.append(np.array(ids, "<u4").tobytes())
                else:
                    out.append(b"".join([self.words[w] for w in words]))
        return out


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str | None = None, end_id: int = 1,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode all texts, each followed by ``end_id``, and write them to token files in ``folder``.

    Returns one row per file: ``path``, ``docs``, ``tokens`` and ``start``, the number of ids in the
    files before it.
    """
    spark = docs.sparkSession
    folder = folder or new_folder(spark, "token-files")
    with open(tokenizer_file, encoding="utf-8") as f:
        encoder = spark.sparkContext.broadcast(WordEncoder(f.read()))
    end = _u32(end_id)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
        part, writer, tokens = TaskContext.get().partitionId(), None, 0
        path = new_name(folder, part, ".zst")
        for batch in batches:
            writer = writer or TokenFileWriter(path)
            for k in range(0, len(batch), 1024):
                some = batch.slice(k, 1024)
                for doc_id, ids in zip(some.column("id").to_pylist(), encoder.value.encode(some.column("text").to_pylist())):
                    writer.add(doc_id, ids + end)
                    tokens += len(ids) // 4 + 1
        if writer:
            writer.close()
            yield pa.RecordBatch.from_pydict({"part": [part], "path": [path], "docs": [len(writer.ids)], "tokens": [tokens]})

    ship_package(spark)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    files = (rows.repartitionByRange("id").sortWithinPartitions("id", "text")
             .mapInArrow(write, "part long, path string, docs long, tokens long"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    return stored(files, "token-file-list").select(
        "path", "docs", "tokens", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))


def read_token_files(files: DataFrame) -> DataFrame:
    """All documents of the listed files: ``id``, ``start`` (ids of all documents before it) and ``tokens``."""
    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
                reader = TokenFileReader(path)
                for k in range(0, len(reader), 1024):
                    some = range(k, min(k + 1024, len(reader)))
                    tokens = [reader.tokens(n) for n in some]
                    starts = start + np.cumsum([0, *(len(t) // 4 for t in tokens)])
                    yield pa.RecordBatch.from_arrays([pa.array([reader.doc_id(n) for n in some], pa.int64()), pa.array(starts[:-1]),
                                                      pa.array(tokens, pa.binary())], ["id", "start", "tokens"])
                    start = int(starts[-1])

    ship_package(files.sparkSession)
    spread = files.select("path", "start").repartition(max(files.count(), 1))
    return spread.mapInArrow(documents, "id long, start long, tokens binary")
