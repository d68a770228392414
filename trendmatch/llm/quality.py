"""Text quality scores from document statistics.

Every text is reduced to a few statistics (shares of letter case, digits,
symbols, repeated words and lines, ...).  Random Fourier features of these
approximate a Gaussian kernel; ridge regression on them is fitted from normal
equations that each partition sums up by itself, and an isotonic curve turns the
fitted values into probabilities.

A missing text counts as an empty one, and both get a score.  Rows whose label
is null are not learned from; without any label every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendmatch.llm.common import batch_function, stored, text_bytes
from trendmatch.session import ship_package

N_STATISTICS = 12
_LOWER, _UPPER, _DIGIT, _SPACE, _STOP, _SYMBOL, _WIDE = range(7)


def _byte_classes() -> np.ndarray:
    kinds = np.full(256, _SYMBOL, np.uint8)
    kinds[128:] = _WIDE
    for kind, members in ((_LOWER, b"abcdefghijklmnopqrstuvwxyz"), (_UPPER, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
                          (_DIGIT, b"0123456789"), (_SPACE, b" \t\n\r\v\f"), (_STOP, b".,;:?'\"()-")):
        kinds[list(members)] = kind
    return kinds


_KINDS = _byte_classes()


def text_statistics(text: bytes) -> list[float]:
    """The statistics of one whole text; all are near the range 0 to 1."""
    size = max(len(text), 1)
    kinds = np.bincount(_KINDS[np.frombuffer(text, np.uint8)], minlength=7)
    letters = max(kinds[_LOWER] + kinds[_UPPER] + kinds[_WIDE], 1)
    words, lines = text.split(), text.split(b"\n")
    n_words = max(len(words), 1)
    distinct = len(set(words))
    return [
        np.log1p(len(text)) / 10,
        kinds[_UPPER] / letters,
        kinds[_WIDE] / letters,
        kinds[_DIGIT] / size,
        kinds[_SYMBOL] / size * 4,
        kinds[_STOP] / n_words,
        text.count(b"|") / n_words,
        np.log1p(distinct) / np.log1p(n_words),
        len(set(zip(words, words[1:]))) / n_words,
        min(size / n_words / 10, 3.0),
        len(set(lines)) / len(lines),
        min(len(lines) / n_words, 1.0),
    ]


def _statistics_of(texts: pd.Series) -> pd.Series:
    return pd.Series([text_statistics(t) for t in texts])


def statistics(docs: DataFrame, text_col: str = "text") -> Column:
    """A column with the statistics of each text of ``docs``."""
    return batch_function(docs, _statistics_of, "array<double>")(text_bytes(text_col))


@dataclass
class QualityModel:
    """Fitted weights; ``knots`` and ``levels`` describe the calibration curve."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    knots: np.ndarray
    levels: np.ndarray

    def features(self, rows: np.ndarray) -> np.ndarray:
        waves = np.cos((rows - self.mean) / self.scale @ self.directions + self.phases)
        return np.hstack([np.ones((len(rows), 1)), waves * np.sqrt(2 / len(self.phases))])

    def raw(self, rows: np.ndarray) -> np.ndarray:
        return self.features(rows) @ self.weights

    def score(self, rows: np.ndarray) -> np.ndarray:
        return np.clip(np.interp(self.raw(rows), self.knots, self.levels), 0.0, 1.0)


def _rows(values) -> np.ndarray:
    return np.array([*values], float).reshape(-1, N_STATISTICS)


def score_column(df: DataFrame, model: QualityModel, statistics_col: str) -> Column:
    """The probability, 0 to 1, that a text with these statistics is good."""
    shared = df.sparkSession.sparkContext.broadcast(model)
    return batch_function(df, lambda s: pd.Series(shared.value.score(_rows(s)), dtype=float), "double")(statistics_col)


def _normal_equations(rows: DataFrame, model: QualityModel) -> np.ndarray:
    """The sums of features x features and, in the last column, of features x label."""
    shared = rows.sparkSession.sparkContext.broadcast(model)
    width = len(model.phases) + 1

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width + 1))
        for batch in batches:
            x = shared.value.features(_rows(batch.column("statistics").to_pylist()))
            total += x.T @ np.column_stack([x, batch.column("label").to_numpy(zero_copy_only=False)])
        slot = TaskContext.get().partitionId() % 32
        yield pa.RecordBatch.from_pydict({"slot": pa.array([slot], pa.int32()), "sums": [total.tobytes()]})

    def add(parts: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(x) for x in parts["sums"])
        return pd.DataFrame({"sums": [total.tobytes()]})

    ship_package(rows.sparkSession)
    parts = rows.select("statistics", "label").mapInArrow(partial, "slot int, sums binary")
    slots = parts.groupBy("slot").applyInPandas(add, "sums binary").collect()  # 32 at most
    return sum((np.frombuffer(r["sums"]) for r in slots), np.zeros(width * (width + 1))).reshape(width, width + 1)


def isotonic(x: np.ndarray, good: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rising curve closest to the shares ``good / n`` at ``x`` (ascending), as knots and levels."""
    blocks: list[list[float]] = []  # sum of x * n, good, n
    for position, g, count in zip(x, good, n):
        blocks.append([position * count, g, count])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    b = np.array(blocks)
    return b[:, 0] / b[:, 2], b[:, 1] / b[:, 2]


def fit_quality(rows: DataFrame, n_features: int = 192, width: float = 3.0, ridge: float = 0.1,
                bins: int = 1000, seed: int = 7) -> QualityModel:
    """Fit on ``rows``: ``statistics``, ``label`` (0 or 1) and ``calibrate`` (boolean).

    Rows with ``calibrate`` shape only the isotonic curve, the others only the
    regression.  ``width`` is the kernel's width in standard deviations; the curve
    is fitted on counts in ``bins`` equal steps of the fitted value, so all rows
    count and the amount that reaches the driver stays fixed.
    """
    rows = rows.filter(F.col("label").isNotNull()).withColumn("label", F.col("label").cast("double"))
    learn = rows.filter(~F.col("calibrate"))
    moments = learn.agg(
        F.count("*").alias("n"), F.array(*[F.avg(F.col("statistics")[i]) for i in range(N_STATISTICS)]).alias("mean"),
        F.array(*[F.stddev_pop(F.col("statistics")[i]) for i in range(N_STATISTICS)]).alias("spread")).first()
    rng = np.random.default_rng(seed)
    model = QualityModel(np.zeros(N_STATISTICS), np.ones(N_STATISTICS),
                         rng.normal(size=(N_STATISTICS, n_features)) / width,
                         rng.uniform(0, 2 * np.pi, n_features), np.zeros(n_features + 1),
                         np.array([0.0, 1.0]), np.array([0.5, 0.5]))
    if not moments["n"]:
        return model
    model.mean = np.array(moments["mean"])
    model.scale = np.maximum(np.array(moments["spread"]), 1e-3)
    sums = _normal_equations(learn, model)
    penalty = np.diag([1e-9] + [ridge] * n_features)
    model.weights = np.linalg.solve(sums[:, :-1] + penalty, sums[:, -1])
    model.levels = np.array([0.0, 1.0])

    shared = rows.sparkSession.sparkContext.broadcast(model)
    place = batch_function(rows, lambda s: pd.Series(np.clip(shared.value.raw(_rows(s)) / 2 + 0.25, 0, 1) * bins,
                                                     dtype=float), "double")
    counts = (rows.filter("calibrate").select(F.round(place("statistics")).cast("int").alias("bin"), "label")
              .groupBy("bin").agg(F.sum("label").alias("good"), F.count("*").alias("n")).collect())  # bins + 1 at most
    if counts:
        at = np.array(sorted((r["bin"], r["good"], r["n"]) for r in counts), float)
        model.knots, model.levels = isotonic((at[:, 0] / bins - 0.25) * 2, at[:, 1], at[:, 2])
    return model


def fit_from_labels(described: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                    label_col: str = "quality", folds: int = 5) -> QualityModel:
    """Fit on the documents of ``described`` (id and ``statistics``) that ``labels`` covers.

    The CRC-32 of the id's digits, modulo ``folds``, deals out the documents:
    remainder 0 is never learned from, 1 calibrates, the others fit the regression.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label")).filter("id is not null")
    rows = described.select(F.col(id_col).alias("id"), "statistics").join(known, "id").withColumn("fold", fold("id", folds))
    rows = rows.filter("fold > 0").select("statistics", "label", (F.col("fold") == 1).alias("calibrate"))
    return fit_quality(stored(rows, "quality-rows"))


def fold(id_col: str, folds: int = 5) -> Column:
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds
