"""What several operators share: tables kept in the shared folder and free column names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmatch.session import ship_package, work_dir


_folders: list[str] = []  # that this process made for intermediate tables and files


def new_folder(spark: SparkSession, name: str) -> str:
    """A new folder beside the checkpoints, for what ``remove_folders`` may remove later."""
    _folders.append(work_dir(spark, name))
    return _folders[-1]


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder beside the checkpoints and read it back.

    Later steps then start from files that every executor can reach, so a lost
    executor repeats none of the work before this point.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def folders_made() -> int:
    """How many folders there are so far; ``remove_folders`` takes this to leave them alone."""
    return len(_folders)


def remove_folders(spark: SparkSession, since: int = 0, but_last: int = 0) -> None:
    """Remove the folders made after the first ``since``, but for the last ones.

    Results that still read them can't be computed any more, so write or collect these first.
    """
    for k in range(since, len(_folders) - but_last):
        if _folders[k]:
            path = spark._jvm.org.apache.hadoop.fs.Path(_folders[k])
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
            _folders[k] = ""


def free_name(df: DataFrame, base: str) -> str:
    """``base``, with underscores added until no column of ``df`` has that name in any case."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def text_bytes(column: str | Column) -> Column:
    """A text's UTF-8 bytes, none for a missing text."""
    text = F.col(column) if isinstance(column, str) else column
    return F.coalesce(text, F.lit("")).cast("binary")


def batch_function(df: DataFrame, function, returns: str):
    """A pandas function that runs on the executors of ``df``'s session, which get this package."""
    ship_package(df.sparkSession)
    return F.pandas_udf(function, returns)
