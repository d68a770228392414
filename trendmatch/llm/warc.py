"""WARC archives of web pages, and a normaliser for those packed as a whole.

Tools often compress an archive as one gzip stream, and then a single record can't be
read without inflating all before it.  The normaliser inflates such a stream
once, writes every record as a gzip member of its own, and lists the members in a sidecar
file: a line with record id, offset and length for each.

A page is written as a ``response`` record, or as a ``revisit`` of the page with the
smallest id among those with an equal payload, if the payload has at least ``shortest`` bytes.
Record ids are UUIDs that hold the page's number.  A page without html has an empty payload; one without
an id is always a response; one without an address gets ``about:blank``.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendmatch.llm.common import new_folder, stored, text_bytes
from trendmatch.llm.shared_files import create, new_name, read
from trendmatch.session import ship_package

_GZIP = 31
_CHUNK = 1 << 20
_UNSAFE = re.compile(r"[\x00-\x20\x7f]")


def record_id(page_id: int | None) -> str:
    high, low = (1, uuid.uuid4().int >> 64) if page_id is None else (0, page_id % (1 << 64))
    return f"<urn:uuid:{uuid.UUID(int=high << 64 | low)}>"


def page_number(record: str) -> int | None:
    number = uuid.UUID(record.strip("<>")).int
    return None if number >> 64 else number - (number >> 63 << 64)


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One archive record; a revisit holds the response's HTTP header but not its payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    kind = "response" if refers_to is None else "revisit"
    revisit = "" if refers_to is None else (
        f"WARC-Refers-To: {record_id(refers_to)}\r\n"
        "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n")
    target = _UNSAFE.sub(lambda m: f"%{ord(m[0]):02X}", url or "about:blank")
    return (f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Record-ID: {record_id(page_id)}\r\nWARC-Date: {date}\r\n"
            f"WARC-Target-URI: {target}\r\nWARC-Payload-Digest: sha256:{digest}\r\n{revisit}"
            f"Content-Type: application/http;msgtype=response\r\nContent-Length: {len(block)}\r\n\r\n"
            ).encode("utf-8", "replace") + block + b"\r\n\r\n"


def headers(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def write_archives(pages: DataFrame, folder: str | None = None, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", shortest: int = 100, level: int = 1, date: str = "2025-01-01T00:00:00Z") -> DataFrame:
    """Write all pages to archives of one gzip stream each; returns their ``path``."""
    spark = pages.sparkSession
    folder = folder or new_folder(spark, "archives")
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), text_bytes(html_col).alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    keys = pages.select(F.col(id_col).cast("long").alias("id"), text_bytes(html_col).alias("payload"))
    firsts = (keys.filter(F.octet_length("payload") >= shortest).groupBy(F.sha2("payload", 256).alias("digest"))
              .agg(F.min("id").alias("first"), F.max("id").alias("last")).filter("first < last"))
    rows = rows.join(stored(firsts, "repeated-payloads").select("digest", "first").hint("merge"), "digest", "left")
    rows = rows.select("id", "url", "digest", "payload", F.when(F.col("id") > F.col("first"), F.col("first")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, out = new_name(folder, TaskContext.get().partitionId(), ".warc.gz"), None
        packer = zlib.compressobj(level, wbits=_GZIP)
        for batch in batches:
            out = out or create(path)
            for row in zip(*(batch.column(c).to_pylist() for c in ("id", "url", "payload", "digest", "refers_to"))):
                out.write(packer.compress(record(*row, date)))
        if out:
            out.write(packer.flush())
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path]})

    ship_package(spark)
    return stored(rows.mapInArrow(write, "path string"), "archive-list")


def _inflated(path: str) -> Iterator[bytes]:
    """The archive's bytes, piece by piece; it may have one gzip member or several."""
    stream = zlib.decompressobj(_GZIP)
    with read(path) as source:
        while data := source.read(_CHUNK):
            while data:
                piece = stream.decompress(data, _CHUNK)
                yield piece
                data = stream.unconsumed_tail
                if stream.eof:
                    data, stream = stream.unused_data, zlib.decompressobj(_GZIP)
    yield stream.flush()


def records(path: str) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and bytes of each record, holding one record at a time."""
    pieces, held = _inflated(path), bytearray()

    def fill(size: int) -> bool:
        while len(held) < size:
            piece = next(pieces, None)
            if piece is None:
                return False
            held.extend(piece)
        return True

    while fill(1):
        while (end := held.find(b"\r\n\r\n")) < 0:
            if not fill(len(held) + 1):
                raise ValueError(f"{path} ends within a record's header")
        fields = headers(bytes(held[:end]))
        size = end + 4 + int(fields["content-length"]) + 4
        if not fill(size):
            raise ValueError(f"{path} ends within a record")
        yield fields, bytes(held[:size])
        del held[:size]


def normalise_archive(source: str, target: str, level: int = 1) -> int:
    """Rewrite one archive with a gzip member per record, and its index beside it; returns the records."""
    offset = count = 0
    with create(target) as out, create(f"{target}.idx") as index:
        for fields, whole in records(source):
            packer = zlib.compressobj(level, wbits=_GZIP)
            member = packer.compress(whole) + packer.flush()
            out.write(member)
            index.write(f"{fields['warc-record-id']} {offset} {len(member)}\n".encode())
            offset, count = offset + len(member), count + 1
    return count


def normalise_archives(archives: DataFrame, folder: str | None = None, level: int = 1) -> DataFrame:
    """Normalise all archives of ``archives`` (``path``); returns the new ``path`` and its ``records``."""
    folder = folder or new_folder(archives.sparkSession, "normalised")

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for source in batch.column("path").to_pylist():
                target = new_name(folder, TaskContext.get().partitionId(), ".warc.gz")
                yield pa.RecordBatch.from_pydict({"path": [target], "records": [normalise_archive(source, target, level)]})

    return stored(_one_task_each(archives).mapInArrow(rewrite, "path string, records long"), "normalised-list")


def _one_task_each(archives: DataFrame) -> DataFrame:
    ship_package(archives.sparkSession)
    return archives.select("path").repartition(max(archives.count(), 1))


def read_record(archive, offset: int, length: int) -> tuple[dict[str, str], dict[str, str], bytes]:
    """Record header, HTTP header and payload of the member at ``offset`` of an open archive."""
    whole = zlib.decompress(archive.read_at(length, offset), _GZIP)
    head, _, rest = whole.partition(b"\r\n\r\n")
    http, _, payload = rest[:-4].partition(b"\r\n\r\n")
    return headers(head), headers(http), payload


def read_pages(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """All pages of normalised archives, read member by member through their indexes.

    Gives ``id``, ``payload_bytes``, ``digest``, ``record_type``, ``refers_to`` and ``payload`` (null for a
    revisit, and everywhere without ``payloads``).  A payload that doesn't have the digest in its header is an error.
    """
    schema = "id long, payload_bytes long, digest string, record_type string, refers_to long, payload binary"

    def pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch.column("path").to_pylist()):
            with read(path) as archive, read(f"{path}.idx") as index:
                members = [line.split() for line in index.read().splitlines()]
                for k in range(0, len(members), 256):
                    yield _as_batch([_page(path, payloads, *read_record(archive, int(offset), int(length)))
                                     for _, offset, length in members[k:k + 256]])

    return _one_task_each(archives).mapInArrow(pages, schema)


def _page(path: str, payloads: bool, head: dict[str, str], http: dict[str, str], payload: bytes) -> tuple:
    kind, digest, refers_to = head["warc-type"], head["warc-payload-digest"].removeprefix("sha256:"), head.get("warc-refers-to")
    if kind == "response" and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"{path}: the payload of {head['warc-record-id']} is damaged")
    return (page_number(head["warc-record-id"]), int(http["content-length"]), digest, kind,
            refers_to and page_number(refers_to), payload if payloads and kind == "response" else None)


def _as_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary())
    names = ("id", "payload_bytes", "digest", "record_type", "refers_to", "payload")
    return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), kinds)], names=[*names])
