import random

import numpy as np
from pyspark.sql import functions as F

from trendmatch.llm import quality
from trendmatch.llm.queries import quality_scores


def test_isotonic_is_the_closest_rising_curve():
    x, good, n = np.arange(6.0), np.array([0, 3, 1, 2, 5, 4.0]), np.array([4, 4, 4, 4, 5, 5.0])
    knots, levels = quality.isotonic(x, good, n)
    assert (np.diff(levels) > 0).all() and (np.diff(knots) > 0).all()
    assert levels.tolist() == [0.0, 0.5, 0.9]


def test_statistics_take_any_text():
    for text in ("", " ", "\n\n", "a", "É" * 9, "x " * 100000, "\x00|||"):
        values = quality.text_statistics(text.encode())
        assert len(values) == quality.N_STATISTICS and np.isfinite(values).all()


def test_held_out_accuracy(spark, medium):
    labels = spark.read.parquet(f"{medium}/labels.parquet")
    rows = quality_scores(spark, medium).join(labels, "doc_id").filter("held_out").toPandas()
    good, bad = (rows.score[rows.quality == q].to_numpy() for q in (1, 0))
    assert (good[:, None] > bad).mean() + (good[:, None] == bad).mean() / 2 > 0.95
    assert (good >= 0.3).mean() > 0.97


def test_odd_rows(spark):
    # invented texts: sentences against symbols
    rng = random.Random(1)
    texts = [" ".join(rng.choices(["some", "words", "in", "a", "row."], k=30)) if n % 2 else "#$% " * rng.randrange(1, 30) for n in range(300)]
    rows = [(n, t, "x", 1.0) for n, t in enumerate([None, "", *texts, texts[0]])] + [(None, texts[0], "x", 1.0), (5, texts[3], "x", 1.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label string, score double")
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"), F.lit("x").alias("statistics"))
    labels = labels.union(spark.createDataFrame([(None, 1, "x"), (7, None, "x")], "doc_id long, quality int, statistics string"))
    described = docs.withColumn("statistics", quality.statistics(docs))
    model = quality.fit_from_labels(described, labels)
    scores = described.select("text", quality.score_column(described, model, "statistics").alias("s")).collect()
    assert len(scores) == len(rows) and all(0 <= r["s"] <= 1 for r in scores)
    assert all((r["s"] >= 0.5) == ("words" in r["text"] or "row" in r["text"]) for r in scores if r["text"])
    # without labels nothing is known
    model = quality.fit_from_labels(described, labels.limit(0))
    assert {r["s"] for r in described.select(quality.score_column(described, model, "statistics").alias("s")).collect()} == {0.5}
    assert described.limit(0).select(quality.score_column(described, model, "statistics")).count() == 0


def test_fit_equals_a_direct_one(spark):
    rng = np.random.default_rng(3)
    rows = rng.random((600, quality.N_STATISTICS))
    labels = (rows[:, 0] + rows[:, 1] > 1).astype(int)
    calibrate = np.arange(600) % 4 == 0
    frame = spark.createDataFrame([*zip(rows.tolist(), labels.tolist(), calibrate.tolist())],
                                  "statistics array<double>, label int, calibrate boolean").repartition(7)
    model = quality.fit_quality(frame, n_features=40)
    taught = rows[~calibrate]
    assert np.allclose(model.mean, taught.mean(axis=0)) and np.allclose(model.scale, taught.std(axis=0))
    x = model.features(taught)
    penalty = np.diag([1e-9] + [0.1] * 40)
    assert np.allclose(model.weights, np.linalg.solve(x.T @ x + penalty, x.T @ labels[~calibrate]), atol=1e-6)
    held = np.argsort(model.raw(rows[calibrate]))
    assert (np.diff(model.score(rows[calibrate])[held]) >= 0).all()
