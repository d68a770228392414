"""Near-duplicate documents by SimHash fingerprints, compared exactly.

A fingerprint has 64 bits.  Bit i is 1 if it is set in more than half of the
XXH64 hashes of the text's word shingles, repeats included.  Documents whose
fingerprints differ in at most ``radius`` bits are linked, and linked documents
form a component, named by its smallest id.

All pairs of different fingerprints are compared, in tiles.  The fingerprints of
a tile have the same number of set bits, so two tiles whose numbers differ by
more than ``radius`` hold no link and never meet.  Each comparison of two tiles
returns a spanning forest of its links: enough for the components, and never more
rows than fingerprints, however many near copies there are.

Null and empty texts have fingerprint 0 and are linked like others.  Rows
without an id get a fingerprint, and the component of an equal fingerprint if
there is one, but tie nothing together.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendmatch.llm.common import batch_function, free_name, stored, text_bytes
from trendmatch.llm.components import connected_components
from trendmatch.session import ship_package

_hash = partial(xxhash.xxh64_intdigest, seed=42)
_SIDE = 1024  # fingerprints compared at once, each with 1024 others: the 8 MB of differences stay in the cache


def text_fingerprint(text: bytes, shingle: int = 4) -> int:
    """The fingerprint of a text in UTF-8; letters A-Z count as lower case, ASCII white space parts words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle:
        return _hash(joined)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:-shingle].tolist()]
    hashes = np.array([_hash(joined[a:b]) for a, b in zip(starts, (ends[shingle - 1:] - 1).tolist())], "<u8")
    ones = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[k:k + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(docs: DataFrame, text_col: str = "text", shingle: int = 4) -> Column:
    """A column with each text's fingerprint as a signed 64-bit number."""
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([text_fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))

    return batch_function(docs, of, "long")(text_bytes(text_col))


def _tie(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the sets of each a and b; ``parent`` leads from every node straight to the smallest of its set."""
    while len(a):
        a, b = parent[a], parent[b]
        open_ = a != b
        a, b = a[open_], b[open_]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while (parent != (up := parent[parent])).any():
            parent[:] = up


def link_tiles(left: np.ndarray, right: np.ndarray | None, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of the links between two tiles, or within one, as positions in left + right."""
    offset = 0 if right is None else len(left)
    others = left if right is None else right
    parent = np.arange(offset + len(others))
    for i in range(0, len(left), _SIDE):
        for j in range(i if right is None else 0, len(others), _SIDE):
            differ = np.bitwise_count(left[i:i + _SIDE, None] ^ others[None, j:j + _SIDE])
            a, b = np.nonzero(differ <= radius)
            _tie(parent, a + i, b + j + offset)
    nodes = np.flatnonzero(parent != np.arange(len(parent)))
    return nodes, parent[nodes]


def fingerprint_links(prints: DataFrame, radius: int = 4, tile: int = 1 << 15) -> DataFrame:
    """Links (``a``, ``b``: ids) that connect all ids whose fingerprints differ in at most ``radius`` bits.

    ``prints`` has one row for each different ``fingerprint``, with an ``id``.
    """
    spark = prints.sparkSession
    ones = F.bit_count("fingerprint").cast("int")
    counts = dict(prints.groupBy(ones).count().collect())  # 65 at most
    # Tiles are numbered through by their set bits, so those that a tile has to meet are neighbours.
    parts = [-(-counts.get(n, 0) // tile) for n in range(65)]
    first = [sum(parts[:n]) for n in range(66)]
    lowest = [first[max(n - radius, 0)] for n in range(65)]
    highest = [first[min(n + radius, 64) + 1] for n in range(65)]
    n_pairs = sum(parts[n] * (highest[n] - first[n]) for n in range(65))
    if not n_pairs:
        return spark.createDataFrame([], "a long, b long")
    at = {name: F.get(F.array(*map(F.lit, values)), ones)
          for name, values in (("parts", parts), ("first", first), ("lowest", lowest), ("highest", highest))}
    tiles = (prints.withColumn("tile", (at["first"] + F.pmod(F.xxhash64("fingerprint"), at["parts"])).cast("int"))
             .groupBy("tile", at["lowest"].alias("lowest"), at["highest"].alias("highest"))
             .agg(F.collect_list(F.struct("fingerprint", "id")).alias("members")))
    meetings = tiles.select("tile", "members", F.explode(F.expr("sequence(lowest, highest - 1)")).alias("other"))
    meetings = meetings.select(F.least("tile", "other").alias("a"), F.greatest("tile", "other").alias("b"), "members")

    def compare(table: pa.Table) -> pa.Table:
        sides = [x.values.slice(x.offsets[0].as_py(), x.offsets[-1].as_py() - x.offsets[0].as_py())
                 for x in table.column("members").chunks]
        members = [s.slice(a, n) for s, x in zip(sides, table.column("members").chunks)
                   for a, n in _extents(x)]
        prints_ = [m.field("fingerprint").to_numpy(zero_copy_only=False).view(np.uint64) for m in members]
        ids = np.concatenate([m.field("id").to_numpy(zero_copy_only=False) for m in members])
        a, b = link_tiles(prints_[0], prints_[1] if len(prints_) > 1 else None, radius)
        return pa.table({"a": ids[a], "b": ids[b]})

    ship_package(spark)
    slots = min(n_pairs, max(int(spark.conf.get("spark.sql.shuffle.partitions")), n_pairs // 16))
    return meetings.repartition(slots, "a", "b").groupBy("a", "b").applyInArrow(compare, "a long, b long")


def _extents(lists: pa.ListArray) -> list[tuple[int, int]]:
    """Start and length of each list among the values from the first list on."""
    offsets = lists.offsets.to_numpy()
    return [*zip((offsets[:-1] - offsets[0]).tolist(), np.diff(offsets).tolist())]


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4,
                    radius: int = 4) -> DataFrame:
    """``id``, ``text_hash``, ``fingerprint`` (signed) and ``component`` of each row of ``docs``."""
    rows = stored(docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("text_hash"),
                              fingerprint(docs, text_col, shingle).alias("fingerprint")), "fingerprints")
    prints = stored(rows.filter("id is not null").groupBy("fingerprint").agg(F.min("id").alias("id")), "distinct-prints")
    found = connected_components(fingerprint_links(prints, radius))
    named = prints.join(found, prints["id"] == found["node"], "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component"))
    return rows.join(stored(named, "components"), "fingerprint", "left").select(
        "id", "text_hash", "fingerprint", "component")


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4,
                     radius: int = 4) -> DataFrame:
    """``docs`` with one document left of each component, the one with the smallest id.

    Rows that agree in id and text count as one document; rows without an id all stay.
    """
    found = near_duplicates(docs, id_col, text_col, shingle, radius)
    extra_id, extra_hash = free_name(docs, "extra_id"), free_name(docs, "extra_hash")
    extra = stored(found.filter("id != component").select("id", "text_hash").distinct().toDF(extra_id, extra_hash), "extra-copies")
    same = (F.col(id_col) == F.col(extra_id)) & (F.xxhash64(text_col) == F.col(extra_hash))
    return docs.join(extra.hint("merge"), same, "left_anti")
