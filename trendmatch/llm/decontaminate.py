"""Benchmark passages in training texts, found by spaced seeds.

A seed is a hash of some of the words in a short stretch: a fixed mask says which
positions count, and a replaced word at any other position does no harm.
The seeds of all benchmark items and of all texts are matched, and around each
match the words of both sides are compared one by one.

A text holds a benchmark passage if ``WINDOW`` words in a row agree with an item's
but for at most ``SUBSTITUTED`` replaced ones; the masks are chosen such that one of
them fits whatever words these are.  Words missing at the end of the text or item count as replaced.  Items shorter than the window have to appear whole, with
fewer replaced words; items under ``SHORTEST`` words are ignored, for
they say nothing about where a text comes from.

Words are runs of letters and digits in lower case.  Null and empty texts hold
no passage.  Equal items count once, under their smallest id.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendmatch.llm.common import batch_function, free_name, stored

WINDOW, SUBSTITUTED, SHORTEST = 16, 3, 8
MASKS = ((0, 1, 2, 3, 5, 6), (0, 1, 2, 4, 8, 9), (0, 2, 4, 5, 6, 7))
SPAN = max(m[-1] for m in MASKS) + 1


def replaced(size: int) -> int:
    """How many words of an item's passage of ``size`` words may be replaced."""
    return max(min((size - 10) // 2, SUBSTITUTED), 0)


_WORD = re.compile(r"[^\W_]+")
_FACTORS = np.random.default_rng(11).integers(1, 1 << 63, (len(MASKS), len(MASKS[0])), np.uint64) * 2 + 1
_FILTER_BITS = 24
_MOST_WORDS = 1 << 19


class _WordHashes(dict):
    def __missing__(self, word: str) -> int:
        if len(self) >= _MOST_WORDS:
            self.clear()
        # 0 and 1 fill up the ends of texts and items
        value = self[word] = max(xxhash.xxh64_intdigest(word.encode("utf-8", "surrogatepass")), 2)
        return value


_hashes = _WordHashes()


def word_hashes(text: str) -> np.ndarray:
    words = _WORD.findall(text.lower())
    return np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))


def seeds(words: np.ndarray, mask: int) -> np.ndarray:
    """The hash of each stretch of ``words`` under a mask."""
    offsets = MASKS[mask]
    n = max(len(words) - offsets[-1], 0)
    total = np.zeros(n, np.uint64)
    for offset, factor in zip(offsets, _FACTORS[mask]):
        total += words[offset:offset + n] * factor
    return total ^ (total >> np.uint64(29))


@dataclass
class Benchmark:
    """Words of all items with gaps between them, and where each seed occurs."""

    words: np.ndarray
    item: np.ndarray  # of each word
    needed: np.ndarray  # of each word: how many words of a window have to agree
    keys: list[np.ndarray]
    places: list[np.ndarray]
    starts: np.ndarray  # of each item: its first word, and its number of words
    sizes: np.ndarray
    present: np.ndarray  # for the last bits of each seed, whether any item has it

    @classmethod
    def build(cls, items: list[tuple[int, str]]) -> Benchmark:
        gap = np.ones(WINDOW, np.uint64)
        words, item, needed = [gap], [np.full(WINDOW, -1)], [np.zeros(WINDOW, int)]
        for n, (_, text) in enumerate(items):
            own = word_hashes(text)
            if len(own) >= SHORTEST:
                length = min(len(own), WINDOW)
                words += [own, gap]
                item += [np.full(len(own), n), np.full(WINDOW, -1)]
                needed += [np.full(len(own), length - replaced(length)), np.zeros(WINDOW, int)]
        all_words, of = np.concatenate(words), np.concatenate(item)
        keys, places, present = [], [], np.zeros(1 << _FILTER_BITS, bool)
        for m, mask in enumerate(MASKS):
            seed = seeds(all_words, m)
            inside = np.flatnonzero((of[:len(seed)] >= 0) & (of[:len(seed)] == of[mask[-1]:]))
            order = inside[np.argsort(seed[inside], kind="stable")]
            keys.append(seed[order])
            places.append(order)
            present[seed[order] & np.uint64(len(present) - 1)] = True
        known, starts, sizes = np.unique(of, return_index=True, return_counts=True)
        at = np.zeros((2, len(items)), int)
        at[:, known[1:]] = starts[1:], sizes[1:]  # the first are the gaps
        return cls(all_words, of, np.concatenate(needed), keys, places, *at, present)

    def find(self, text: str) -> dict[int, tuple[int, int]]:
        """For each item with a passage in ``text``, the first and last word of the windows that agree."""
        padding = np.zeros(WINDOW, np.uint64)
        words = np.concatenate([padding, word_hashes(text), padding])
        matches = []
        for m in range(len(MASKS)):
            seed = seeds(words, m)
            at = np.flatnonzero(self.present[seed & np.uint64(len(self.present) - 1)])
            at = at[(at >= WINDOW) & (at < len(words) - WINDOW)]
            low, high = (np.searchsorted(self.keys[m], seed[at], side) for side in ("left", "right"))
            hit = high > low
            if hit.any():
                matches.append((m, at[hit], low[hit], high[hit]))
        found: dict[int, tuple[int, int]] = {}
        for item, shifts in self._shifts(matches, len(words)):
            self._verify(words, item, shifts, found)
        return found

    def _shifts(self, matches: list, n_words: int) -> Iterator[tuple[int, np.ndarray]]:
        """The items that share seeds with a text, and where their first words may lie in it; each place once.

        Where words repeat, a few seeds match at so many pairs of places that all places of the item are fewer.
        """
        rows = [(m, p, a, b) for m, at, low, high in matches for p, a, b in zip(at.tolist(), low.tolist(), high.tolist())]
        if sum(b - a for *_, a, b in rows) <= 4096:  # nearly every text
            pairs = np.concatenate([np.stack([self.places[m][a:b], np.full(b - a, p)]) for m, p, a, b in rows], axis=1) if rows else np.zeros((2, 0), int)
            items = self.item[pairs[0]]
            shifts = np.unique(np.stack([items, pairs[1] - pairs[0] + self.starts[items]]), axis=1)
            for item in np.unique(shifts[0]).tolist():
                yield item, shifts[1][shifts[0] == item]
            return
        shared = [self.places[m][a:b] for m, a, b in {(m, a, b) for m, _, a, b in rows}]
        for item in np.unique(np.concatenate([np.unique(self.item[places]) for places in shared])).tolist():
            yield item, np.arange(WINDOW - self.sizes[item], n_words - WINDOW)

    def _verify(self, words: np.ndarray, item: int, shifts: np.ndarray, found: dict) -> None:
        """Compare an item with a text at each shift, window by window."""
        start, size = int(self.starts[item]), int(self.sizes[item])
        own = self.words[start - WINDOW:start + size + WINDOW]
        last = len(words) - 2 * WINDOW - 1
        padded = np.concatenate([np.zeros(size, np.uint64), words, np.zeros(size + WINDOW, np.uint64)])
        step = max((1 << 20) // len(own), 1)
        for k in range(0, len(shifts), step):
            some = shifts[k:k + step]
            same = np.zeros((len(some), len(own) + 1), np.int32)
            np.cumsum(padded[some[:, None] + np.arange(size - WINDOW, 2 * size + WINDOW)] == own, axis=1, out=same[:, 1:])
            row, window = np.nonzero(same[:, WINDOW:] - same[:, :-WINDOW] >= self.needed[start])
            if len(row):
                starts = some[row] + window - 2 * WINDOW  # without the padding of text and item
                first, end = max(int(starts.min()), 0), min(int(starts.max()) + WINDOW - 1, last)
                known = found.get(item, (first, end))
                found[item] = (min(first, known[0]), max(end, known[1]))


def benchmark_passages(docs: DataFrame, items: list[tuple[int, str]], text_col: str = "text") -> Column:
    """A column with the passages of each text: ``item_id`` and its ``first_word`` and ``last_word`` in the text."""
    shared = docs.sparkSession.sparkContext.broadcast((Benchmark.build(items), [i for i, _ in items]))

    def of(texts: pd.Series) -> pd.Series:
        benchmark, ids = shared.value
        return pd.Series([[{"item_id": ids[n], "first_word": a, "last_word": b}
                           for n, (a, b) in sorted(benchmark.find(t).items())] for t in texts])

    passage = "array<struct<item_id: long, first_word: int, last_word: int>>"
    return batch_function(docs, of, passage)(F.coalesce(F.col(text_col), F.lit("")))


def with_passages(docs: DataFrame, benchmark: DataFrame, into: str, text_col: str = "text", item_col: str = "item_id",
                  item_text_col: str = "text", block_bytes: int = 16 << 20) -> DataFrame:
    """``docs`` with the column ``into``: the benchmark passages in each text.

    The benchmark is handed to all executors in blocks of about ``block_bytes`` of text, each in
    a job of its own, so its size is bounded there, and a benchmark of any size is compared in full.
    """
    items = (benchmark.filter(F.col(item_text_col).isNotNull()).groupBy(F.col(item_text_col).alias("text"))
             .agg(F.min(item_col).cast("long").alias("item")))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // block_bytes)

    def block(k: int) -> list[tuple[int, str]]:
        rows = items.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == k).select("item", "text").collect()
        return sorted(((r["item"], r["text"]) for r in rows), key=str)

    none = F.array().cast("array<struct<item_id: long, first_word: int, last_word: int>>")
    if blocks < 2:
        return docs.withColumn(into, benchmark_passages(docs, block(0), text_col) if blocks else none)
    row, own, some = free_name(docs, "row"), free_name(docs, "own"), free_name(docs, "some")
    docs = stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered")
    found = [stored(docs.select(F.col(row).alias(own), benchmark_passages(docs, block(k), text_col).alias(some))
                    .filter(F.size(some) > 0), "passages") for k in range(blocks)]
    found = reduce(DataFrame.union, found).groupBy(own).agg(F.flatten(F.collect_list(some)).alias(some))
    return docs.join(found, F.col(row) == F.col(own), "left").withColumn(into, F.coalesce(some, none)).drop(row, own, some)
