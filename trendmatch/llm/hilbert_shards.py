"""Shards whose rows lie close together in several columns at once.

Every chosen column is cut into equally filled steps, which places each row in a
cell of a grid.  A Hilbert curve visits all cells, always going on to a neighbour; rows are sorted by
their cell's place on the curve and cut into runs of equal length.  Each run then spans a
small range of every column, so readers can skip most shards by the ranges in their footers.

Nulls take the first step of a column.  Text columns are ordered by their whole values.
Rows in one cell are ordered by id, null ids first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendmatch.llm.common import stored
from trendmatch.operators.ordering import with_dense_index


def _text_cuts(df: DataFrame, column: str, steps: int) -> list[str]:
    """The values, ``steps`` at most, with which a further equal share of the rows is reached."""
    counts = df.select(F.col(column).alias("value")).filter("value is not null").groupBy("value").count()
    # written first: the parts' sums and the sums within them have to see the same parts
    ranged = stored(counts.repartitionByRange("value").withColumn("part", F.spark_partition_id()), "value-counts")
    before, total = {}, 0
    for part, n in sorted(tuple(r) for r in ranged.groupBy("part").agg(F.sum("count")).collect()):
        before[part], total = total, total + n
    if not total:
        return []
    offset = F.create_map(*[F.lit(x) for pair in before.items() for x in pair])[F.col("part")]
    upto = offset + F.sum("count").over(Window.partitionBy("part").orderBy("value"))
    reached = ranged.select("value", "count", upto.alias("upto")).filter(
        F.expr(f"upto * {steps} div {total} > (upto - count) * {steps} div {total}"))
    return [r["value"] for r in reached.select("value").collect()]


def with_grid_cell(df: DataFrame, columns: list[str], bits: int) -> DataFrame:
    """Add ``x0``, ``x1``, ...: each column's step, from 0 to 2^bits - 1."""
    steps = 1 << bits
    texts = {c for c in columns if df.schema[c].dataType.typeName() == "string"}
    values = {c: F.col(c) if c in texts else F.col(c).cast("double") for c in columns}
    shares = [k / steps for k in range(1, steps)]
    numbers = [c for c in columns if c not in texts]
    found = df.agg(*[F.percentile_approx(values[c], shares, 10 * steps) for c in numbers]).first() if numbers else []
    bounds = dict(zip(numbers, found)) | {c: _text_cuts(df, c, steps) for c in texts}
    cells = {}
    for i, c in enumerate(columns):
        # the highest value of a text column can be a cut as well, which nothing passes
        passed = [(values[c] > cut).cast("int") for cut in sorted(set(bounds[c] or []))]
        cells[f"x{i}"] = F.coalesce(sum(passed, F.lit(0)), F.lit(0))
    return df.withColumns(cells)


def hilbert_index(axes: list[str], bits: int) -> Column:
    """The place on the Hilbert curve of the cell with the coordinates ``axes``.

    From the coarsest bit to the finest, the part of the curve within a half is turned the way
    in which the curve passes through it; the turned bits, in Gray code, are the digits of the place.
    """
    n = len(axes)
    steps = F.array(*[F.struct(F.lit(1 << bit).alias("half"), F.lit(axis).alias("axis"))
                      for bit in reversed(range(1, bits)) for axis in range(n)])

    def turn(cell: Column, step: Column) -> Column:
        half = step["half"]
        own = F.get(cell, step["axis"])
        swap = F.get(cell, F.lit(0)).bitwiseXOR(own).bitwiseAND(half - 1)
        return F.when(own.bitwiseAND(half) != 0,
                      F.transform(cell, lambda x, k: F.when(k == 0, x.bitwiseXOR(half - 1)).otherwise(x))
                      ).otherwise(F.transform(cell, lambda x, k: F.when((k == 0) | (k == step["axis"]), x.bitwiseXOR(swap)).otherwise(x)))

    def digits(cell: Column) -> Column:
        gray = [F.get(cell, F.lit(0))]
        for k in range(1, n):
            gray.append(gray[-1].bitwiseXOR(F.get(cell, F.lit(k))))
        flips = F.lit(0)
        for bit in range(1, bits):
            flips = flips.bitwiseXOR(F.when(gray[-1].bitwiseAND(1 << bit) != 0, (1 << bit) - 1).otherwise(0))
        return F.struct(F.array(*gray).alias("gray"), flips.alias("flips"))

    def place(found: Column) -> Column:
        total = F.lit(0).cast("long")
        for bit in reversed(range(bits)):
            for k in range(n):
                total = total * 2 + F.shiftright(F.get(found["gray"], F.lit(k)).bitwiseXOR(found["flips"]), bit).bitwiseAND(F.lit(1))
        return total

    # one-element arrays bind each part to a name, so that it is computed once
    turned = F.aggregate(steps, F.array(*axes), turn) if bits > 1 else F.array(*axes)
    return F.transform(F.transform(F.array(turned), digits), place)[0]


def assign_shards(docs: DataFrame, columns: list[str], shards: int = 16, bits: int = 5, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """``id``, ``size`` (UTF-8 bytes and 1), ``text_crc32``, ``shard`` and ``slot`` (place in it) of each row.

    The shards' row counts differ by one at most.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), *[F.col(c).alias(f"c{i}") for i, c in enumerate(columns)])
    cells = with_grid_cell(rows, [f"c{i}" for i in range(len(columns))], bits).drop(*[f"c{i}" for i in range(len(columns))])
    curve = cells.select("id", "size", "text_crc32", hilbert_index([f"x{i}" for i in range(len(columns))], bits).alias("place"))
    ordered = with_dense_index(curve, ["place", "id", "text_crc32"], "position")
    total = F.lit(ordered.count()).cast("long")
    shard = F.expr(f"position * {shards}").cast("long")
    return (ordered.withColumn("shard", F.floor(shard / total).cast("int"))
            .withColumn("slot", F.col("position") - F.ceil(F.col("shard") * total / shards))
            .select("id", "size", "text_crc32", "shard", "slot"))
