"""Hard negatives: for an anchor and a positive, vectors of other labels that score close to the positive, but not too close.

Vectors are kept by dimension.  A search reads the dimensions in which the anchor is largest first
and adds up what each vector has scored so far.  What the other dimensions can still add lies between bounds
that their smallest and largest values set; vectors that can't reach a place in any of the asked
windows any more leave the set of candidates, and only those left are read on.

Components are compared as whole numbers, floor(``scale`` * x).  Rows whose id, label or vector is null, or whose vector holds a
null, NaN or infinite component, take no part; of rows that share an id the one with the smallest vector, then
label, counts.  Missing components at the end count as 0.  Inner products have to fit a long.
Higher scores come first, ties by the smaller id.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendmatch.llm.common import stored
from trendmatch.session import ship_package

STEP = 16  # dimensions read between two looks at the bounds


class VerticalBlock:
    """Some labelled vectors, stored by dimension (``columns``: dimensions x vectors)."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, columns: np.ndarray):
        self.ids, self.labels, self.columns = ids, labels, columns
        self.low, self.high = columns.min(axis=1).astype(float), columns.max(axis=1).astype(float)

    def scan(self, anchor: np.ndarray, alive: np.ndarray, stays: Callable) -> tuple[np.ndarray, np.ndarray]:
        """Positions and exact scores of the vectors in the bitmap ``alive`` that ``stays`` never turns down.

        ``stays`` gets the least and the highest score that each vector can still end with.
        """
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.stack([anchor * self.low, anchor * self.high])[:, order]
        slack = 1e-12 * np.abs(ends).max(axis=0).sum()
        least, most = (np.append(np.cumsum(x[::-1])[::-1], 0.0) for x in (ends.min(axis=0) - slack, ends.max(axis=0) + slack))
        rows, columns = np.flatnonzero(alive), self.columns
        if 2 * len(rows) < columns.shape[1]:
            columns, alive = columns[:, rows], np.ones(len(rows), bool)
        else:
            rows = np.arange(len(alive))
        scores = np.zeros(len(rows), columns.dtype)
        for k in range(0, len(order), STEP):
            dims = order[k:k + STEP]
            scores += anchor[dims] @ columns[dims]
            left = min(k + STEP, len(order))
            alive[alive] = stays(scores[alive] + least[left], scores[alive] + most[left])
            if 2 * alive.sum() < len(rows):  # then it pays to copy what is left
                rows, scores, columns = rows[alive], scores[alive], columns[:, alive]
                alive = np.ones(len(rows), bool)
        return rows[alive], scores[alive]

    def _first(self, rows: np.ndarray, scores: np.ndarray, k: int) -> list[tuple[int, int]]:
        order = np.lexsort((self.ids[rows], -scores))[:k]
        return [*zip(self.ids[rows[order]].tolist(), scores[order].astype(np.int64).tolist())]

    def positives(self, own_id: int, label: int, anchor: np.ndarray, k: int) -> list[tuple[int, int]]:
        """The ``k`` best (id, score) of the anchor's label, itself left out."""
        def stays(least: np.ndarray, most: np.ndarray) -> np.ndarray:
            return most >= (np.partition(least, -k)[-k] if len(least) > k else -np.inf)

        return self._first(*self.scan(anchor, (self.labels == label) & (self.ids != own_id), stays), k)

    def negatives(self, label: int, anchor: np.ndarray, windows: list[tuple[int, int]], k: int) -> list[list[tuple[int, int]]]:
        """For each window of scores, both ends included, the ``k`` best (id, score) of other labels within it."""
        def stays(least: np.ndarray, most: np.ndarray) -> np.ndarray:
            found = np.zeros(len(least), bool)
            for low, high in windows:
                sure = least[(least >= low) & (most <= high)]
                found |= (most >= (np.partition(sure, -k)[-k] if len(sure) > k else low)) & (least <= high)
            return found

        rows, scores = self.scan(anchor, self.labels != label, stays)
        inside = [(scores >= low) & (scores <= high) for low, high in windows]
        return [self._first(rows[i], scores[i], k) for i in inside]


def labelled_vectors(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                     scale: int = 256) -> DataFrame:
    """``id``, ``label`` and ``vector`` (whole numbers) of every row that takes part."""
    usable = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    whole = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale))
    return (table.filter(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull() & usable)
            .select(F.col(id_col).cast("long").alias("id"), F.struct(whole.alias("vector"), F.col(label_col).cast("long").alias("label")).alias("v"))
            .groupBy("id").agg(F.min("v").alias("v")).select("id", "v.label", "v.vector"))


def _columns(vectors: pa.ListArray, width: int, kind: type) -> np.ndarray:
    """The vectors by dimension; missing components at the end are 0."""
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((width, len(vectors)), kind)
    row = np.repeat(np.arange(len(vectors)), sizes)
    out[np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes), row] = vectors.flatten().to_numpy()
    return out


def _meet(vectors: DataFrame, anchors: DataFrame, find: Callable, returns: str, block: int, anchor_block: int) -> DataFrame:
    """``find(block, anchor's row, anchor's vector)`` for every anchor and every block of vectors.

    Each cell, a block of vectors with a block of anchors, is a task of its own, so none holds more than that.
    """
    size = vectors.agg(F.count("*"), F.max(F.size("vector")),
                       F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x.cast("double")))).first()
    across, down, width = -(-size[0] // block) or 1, -(-anchors.count() // anchor_block) or 1, size[1] or 0
    kind = float if (size[2] or 0) < 2 ** 52 else np.int64  # sums below that are exact as doubles, which are faster

    def dealt(rows: DataFrame, own: int, other: int, cell, **columns) -> DataFrame:
        mine = F.pmod(F.xxhash64("id"), F.lit(own)).cast("int")
        copies = rows.select("*", mine.alias("mine"), F.explode(F.sequence(F.lit(0), F.lit(other - 1))).alias("other"))
        return copies.select(cell(F.col("mine"), F.col("other")).alias("cell"), "id", "label", "vector",
                             *[c.alias(n) for n, c in columns.items()])

    empty = F.lit(None).cast(anchors.schema["windows"].dataType)
    both = (dealt(vectors, across, down, lambda v, a: v * down + a, anchor=F.lit(False), windows=empty)
            .union(dealt(anchors, down, across, lambda a, v: v * down + a, anchor=F.lit(True), windows=F.col("windows"))))

    def cell_results(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        is_anchor = rows["anchor"].to_numpy()
        matrix = _columns(rows["vector"].combine_chunks(), width, kind)
        if is_anchor.all() or not is_anchor.any():
            return
        ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
        searched = VerticalBlock(ids[~is_anchor], labels[~is_anchor], np.ascontiguousarray(matrix[:, ~is_anchor]))
        found = [r for n, w in zip(np.flatnonzero(is_anchor), rows["windows"].filter(rows["anchor"]).to_pylist())
                 for r in find(searched, int(ids[n]), int(labels[n]), matrix[:, n], w)]
        if found:
            names = [c.split()[0] for c in returns.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], names)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            cells = batch["cell"].to_numpy()
            for part in np.split(np.arange(len(cells)), np.flatnonzero(np.diff(cells)) + 1):
                piece = batch.slice(part[0], len(part))
                if waiting and waiting[0]["cell"][0] != piece["cell"][0]:
                    yield from cell_results(pa.Table.from_batches(waiting))
                    waiting = []
                waiting.append(piece)
        if waiting:
            yield from cell_results(pa.Table.from_batches(waiting))

    ship_package(vectors.sparkSession)
    return both.repartitionById(across * down, F.col("cell")).sortWithinPartitions("cell").mapInArrow(search, returns)


def hard_negatives(table: DataFrame, every: int = 100, positives: int = 5, negatives: int = 10, lowest: int = 30,
                   highest: int = 90, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                   scale: int = 256, block: int = 1 << 13, anchor_block: int = 1 << 9) -> DataFrame:
    """Hard negatives for the rows of ``table`` whose id is a multiple of ``every``, the anchors.

    An anchor's ``positives`` are the best other rows of its label.  For each of them, the first ``negatives`` rows of other labels
    that score from ``lowest`` to ``highest`` percent of the positive's score are returned: ``anchor_id``, ``positive_id``,
    ``rank`` from 1, ``negative_id``, ``positive_score`` and ``negative_score``.
    """
    vectors = stored(labelled_vectors(table, id_col, vector_col, label_col, scale), "labelled-vectors")
    anchors = vectors.filter(F.col("id") % every == 0)
    no_windows = F.array().cast("array<struct<id: long, score: long>>").alias("windows")

    def same_label(searched: VerticalBlock, own_id: int, label: int, anchor: np.ndarray, _) -> list:
        return [(own_id, i, s) for i, s in searched.positives(own_id, label, anchor, positives)]

    found = _meet(vectors, anchors.select("*", no_windows), same_label, "anchor_id long, id long, score long", block, anchor_block)
    best = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    chosen = (found.withColumn("n", F.row_number().over(best)).filter(F.col("n") <= positives)
              .groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("id", "score")).alias("windows")))
    chosen = stored(anchors.join(chosen, "id"), "positives")

    def other_labels(searched: VerticalBlock, own_id: int, label: int, anchor: np.ndarray, known: list[dict]) -> list:
        windows = [(-(-lowest * p["score"] // 100), highest * p["score"] // 100) for p in known]
        return [(own_id, p["id"], p["score"], i, s)
                for p, some in zip(known, searched.negatives(label, anchor, windows, negatives)) for i, s in some]

    found = _meet(vectors, chosen, other_labels, "anchor_id long, positive_id long, positive_score long, id long, score long",
                  block, anchor_block)
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score")))
