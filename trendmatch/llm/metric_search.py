"""Exact search for the vectors with the highest inner product, through M-trees.

One more component gives all vectors the same length; the inner product is then
the higher, the nearer a vector lies to the query, and a tree over distances can find it.
The vectors are dealt over many trees.  A node of a tree has a central vector and a
radius that covers all below it, and keeps the distance from its parent's centre.  A search takes
the node that may hold the nearest vectors first and stops when no other can hold
a better one; the stored distances rule out most nodes and vectors without computing theirs.

Components are compared as whole numbers, floor(``scale`` * x).  Vectors that are null, or hold a null, NaN or
infinite component, take no part, nor do rows without an id; of vectors that share an id
the smallest counts.  Missing components at the end count as 0.  Inner products have to fit a long.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendmatch.llm.common import stored
from trendmatch.session import ship_package

PAGE, FANOUT = 256, 16


@dataclass
class Node:
    centre: np.ndarray
    radius: float
    rows: np.ndarray | None = None  # of a page: its vectors, and their distances from the centre
    distances: np.ndarray | None = None  # of other nodes: the children's distances from the centre
    children: list[Node] | None = None
    radii: np.ndarray | None = None
    centres: np.ndarray | None = None


class MetricTree:
    """An M-tree over whole-number ``vectors`` with their ``ids``."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        exact = vectors.astype(float)
        squares = (exact ** 2).sum(axis=1)
        self.length = squares.max(initial=0.0)
        self.points = np.column_stack([exact, np.sqrt(self.length - squares)])
        # products of this size are whole numbers in floating point too, which is faster
        self.scored = exact if self.length < 2 ** 52 else vectors
        self.root = self._node(np.arange(len(ids))) if len(ids) else None

    def _distances(self, rows: np.ndarray, centre: np.ndarray) -> np.ndarray:
        return np.sqrt(((self.points[rows] - centre) ** 2).sum(axis=1))

    def _node(self, rows: np.ndarray) -> Node:
        mean = self.points[rows].mean(axis=0)
        centre = self.points[rows[np.argmin(self._distances(rows, mean))]]
        distances = self._distances(rows, centre)
        if len(rows) <= PAGE:
            return Node(centre, distances.max(), rows, distances)
        pivots = self.points[rows[np.linspace(0, len(rows) - 1, FANOUT).astype(int)]]
        nearest = np.argmin((pivots ** 2).sum(axis=1) - 2 * self.points[rows] @ pivots.T, axis=1)
        groups = [rows[nearest == k] for k in np.unique(nearest)]
        if max(map(len, groups)) > 0.9 * len(rows):  # copies of one vector can't be told apart
            groups = np.array_split(rows[np.argsort(distances, kind="stable")], FANOUT)
        children = [self._node(g) for g in groups]
        centres = np.array([c.centre for c in children])
        return Node(centre, distances.max(), None, np.sqrt(((centres - centre) ** 2).sum(axis=1)), children,
                    np.array([c.radius for c in children]), centres)

    def search(self, query: np.ndarray, own_id: int, k: int) -> list[tuple[int, int]]:
        """The ``k`` best (score, id) but for ``own_id``; of equal scores the smaller ids."""
        if self.root is None:
            return []
        asked = query.astype(self.scored.dtype)
        target = np.append(query.astype(float), 0.0)
        reach = float(target @ target) + self.length
        slack = 1e-9 * (1 + np.sqrt(reach))
        best: list[tuple[int, int]] = []
        limit = np.inf  # no better vector lies further away
        start = float(np.sqrt(((target - self.root.centre) ** 2).sum()))
        queue = [(max(start - self.root.radius, 0.0), 0, start, self.root)]
        pushed = 1
        while queue and queue[0][0] <= limit:
            _, _, from_centre, node = heapq.heappop(queue)
            gaps = np.abs(from_centre - node.distances)  # the triangle inequality: none can be nearer
            if node.children is None:
                rows = node.rows[gaps <= limit]
                scores = self.scored[rows] @ asked
                if len(best) == k:
                    good = scores >= best[-1][0]
                    rows, scores = rows[good], scores[good]
                found = [(int(s), int(i)) for s, i in zip(scores, self.ids[rows]) if i != own_id]
                if found:
                    best = sorted(best + found, key=lambda x: (-x[0], x[1]))[:k]
                    if len(best) == k:
                        limit = np.sqrt(max(reach - 2.0 * best[-1][0], 0.0)) + slack
                continue
            for n in np.flatnonzero(gaps - node.radii <= limit):
                distance = float(np.sqrt(((target - node.centres[n]) ** 2).sum()))
                nearest = max(distance - node.radii[n], 0.0)
                if nearest <= limit:
                    heapq.heappush(queue, (nearest, pushed, distance, node.children[n]))
                    pushed += 1
        return best


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width), np.int64)
    for row, v in zip(out, vectors):
        row[:len(v)] = v
    return out


def whole_vectors(table: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """``id`` and ``vector`` (whole numbers) of every row that takes part."""
    usable = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return (table.filter(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & usable)
            .select(F.col(id_col).cast("long").alias("id"),
                    F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale)).alias("vector"))
            .groupBy("id").agg(F.min("vector").alias("vector")))


def top_matches(vectors: DataFrame, queries: DataFrame, k: int = 5, tree_size: int = 1 << 13,
                block: int = 1 << 13) -> DataFrame:
    """The ``k`` best rows of ``vectors`` for each row of ``queries`` (both: ``id``, ``vector``), itself left out.

    Returns ``query_id``, ``rank`` from 1, ``id`` and ``score``.  Every tree of about ``tree_size`` vectors
    meets every block of queries in a task of its own.
    """
    trees = max(-(-vectors.count() // tree_size), 1)
    blocks = max(-(-queries.count() // block), 1)
    width = vectors.agg(F.max(F.size("vector"))).first()[0] or 0

    def dealt(rows: DataFrame, by: str, n: int, across: str, m: int) -> DataFrame:
        return rows.select(F.pmod(F.xxhash64("id"), F.lit(n)).cast("int").alias(by),
                           F.explode(F.sequence(F.lit(0), F.lit(m - 1))).alias(across), "id", "vector")

    def search(points: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        tree = MetricTree(points["id"].to_numpy(), _matrix(points["vector"], width))
        found = [(i, *match) for i, q in zip(asked["id"], _matrix(asked["vector"], width)) for match in tree.search(q, i, k)]
        return pd.DataFrame(found, columns=["query_id", "score", "id"], dtype="int64")

    ship_package(vectors.sparkSession)
    cells = trees * blocks
    left = dealt(vectors, "tree", trees, "block", blocks).repartition(cells, "tree", "block").groupBy("tree", "block")
    right = dealt(queries, "block", blocks, "tree", trees).repartition(cells, "tree", "block").groupBy("tree", "block")
    found = left.cogroup(right).applyInPandas(search, "query_id long, score long, id long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))


def exact_top_k(table: DataFrame, every: int, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding",
                scale: int = 256) -> DataFrame:
    """``top_matches`` for the rows of ``table`` whose id is a multiple of ``every``, against all rows."""
    vectors = stored(whole_vectors(table, id_col, vector_col, scale), "vectors")
    return top_matches(vectors, vectors.filter(F.col("id") % every == 0), k)
