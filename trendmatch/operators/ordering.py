"""Dense positions at any scale.

A window without ``partitionBy`` sends every row to one task.  Instead the
rows are range-partitioned on the ordering key, checkpointed to the shared
checkpoint folder (range bounds are sampled, so the partitioning must be
fixed before it is counted), sorted inside each partition and numbered there
with ``monotonically_increasing_id`` (which restarts its record counter in
every partition).  The per-partition row counts, one number per partition,
give each partition its starting offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendmatch.session import checkpoint_root

_PID = "__pid"
_MID = "__mid"


def with_dense_index(df: DataFrame, order_by: list[Column | str], name: str = "line_no",
                     partitions: int | None = None, keys_may_repeat: bool = False) -> DataFrame:
    """Add ``name``: 0..n-1 in ``order_by`` order, no gaps, no repeats.

    Rows equal on ``order_by`` receive consecutive numbers in an unspecified
    order among themselves.  The result does not depend on the input
    partitioning.  With ``keys_may_repeat`` a row id is added as the last sort
    key, so a run of equal keys can be split across partitions instead of
    landing in one task.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order_by]
    if keys_may_repeat:
        df = df.withColumn("__tie", F.monotonically_increasing_id())
        order_cols = order_cols + [F.col("__tie")]
    ranged = df.repartitionByRange(n_parts, *order_cols).sortWithinPartitions(*order_cols)
    ranged = ranged.withColumn(_PID, F.spark_partition_id()).withColumn(_MID, F.monotonically_increasing_id())
    fixed = ranged.checkpoint(eager=True)
    counts = fixed.groupBy(_PID).count().collect()
    sizes = {r[_PID]: r["count"] for r in counts}
    offsets, running = [], 0
    for pid in range(max(sizes, default=-1) + 1):
        offsets.append(running)
        running += sizes.get(pid, 0)
    offset_of = F.element_at(F.array(*[F.lit(o).cast("bigint") for o in offsets] or [F.lit(0).cast("bigint")]),
                             F.col(_PID) + 1)
    local = F.col(_MID) - F.shiftleft(F.col(_PID).cast("bigint"), 33)
    return fixed.withColumn(name, offset_of + local).drop(_PID, _MID, "__tie")
