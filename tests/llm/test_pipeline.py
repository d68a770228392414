import os

import corpus_pipeline as cp


def test_stages_take_effect_and_keep_the_columns(spark, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet")
    columns, count = docs.columns, docs.count()
    for name, stage in cp.STAGES[:-1]:
        after = cp.stored(stage(spark, docs, medium), "stage")
        assert after.columns == columns, name
        left = after.count()
        assert left == count if name == "line dedup" else left < count, name
        docs, count = after, left
    encoded = cp.STAGES[-1][1](spark, docs, medium)
    assert encoded.count() == count and encoded.filter("n_tokens * 4 != octet_length(token_ids)").count() == 0


def test_odd_table(spark, odd, scratch):
    docs = spark.read.parquet(f"{odd}/documents.parquet").selectExpr("*", "1 as statistics", "'x' as passages", "2 as kept", "3 as extra_id")
    nulls = docs.limit(2).selectExpr(*[f"cast(null as {kind}) as {name}" for name, kind in docs.dtypes])
    docs.union(nulls).write.parquet(f"{scratch}/documents.parquet")
    for table in ("labels", "benchmark"):
        spark.read.parquet(f"{odd}/{table}.parquet").write.parquet(f"{scratch}/{table}.parquet")
    folder = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    before = set(os.listdir(folder))
    assert cp.run(spark, scratch).count() > 0
    left = [x for x in set(os.listdir(folder)) - before if not x.startswith("rdd-")]
    assert len(left) == 1 and left[0].startswith("byte-level"), left


def test_empty_table(spark, medium, scratch):
    for table in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{medium}/{table}.parquet").limit(0).write.parquet(f"{scratch}/{table}.parquet")
    assert cp.run(spark, scratch).count() == 0
