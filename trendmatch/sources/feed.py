"""The raw catalog feed.

The feed comes either as the stored ``products`` table or as a headed CSV.
Both readers keep the delivered schema and turn the usual missing-value
tokens into NULL; nothing else is changed (no trimming, no case change,
prices stay text).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from trendmatch.functions.text import null_if_token
from trendmatch.operators.ordering import with_dense_index

FEED_COLUMNS = ["row_ord", "feed_date", "article_no", "name", "category",
                "short_description", "price", "colors", "url_path"]


def null_tokens_to_null(df: DataFrame) -> DataFrame:
    """Replace missing-value tokens by NULL in every text column."""
    return df.select([
        null_if_token(F.col(f.name)).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name)
        for f in df.schema.fields
    ])


def load_catalog_feed(products: DataFrame) -> DataFrame:
    """The feed lines with missing-value tokens read as NULL."""
    return null_tokens_to_null(products)


def read_catalog_csv(spark: SparkSession, path: str, schema: str | None = None,
                     null_tokens: bool = True, infer_schema: bool = False) -> DataFrame:
    """Read a headed catalog CSV with quoted multi-line cells and doubled quotes.

    Every column is text unless a schema is given or ``infer_schema`` asks
    for numbers where all cells are numbers (an extra pass over the data).  With
    ``null_tokens`` the usual missing-value tokens become NULL first.  Multi-line CSV cannot be
    split inside a file, so a large feed should arrive as many files.
    """
    reader = (spark.read.option("header", True).option("multiLine", True)
              .option("escape", '"').option("quote", '"')
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
              .option("nullValue", None).option("emptyValue", ""))
    if schema:
        reader = reader.schema(schema)
    df = reader.csv(path)
    df = null_tokens_to_null(df) if null_tokens else df
    return _with_numbers(df) if infer_schema and not schema else df


def _with_numbers(df: DataFrame) -> DataFrame:
    """Turn text columns whose cells are all whole numbers into BIGINT, other all-number ones into DOUBLE."""
    kinds = ("bigint", "double")
    fits = df.agg(*[(F.count(c) == F.count(F.col(c).try_cast(k))).alias(f"{c} {k}") for c in df.columns for k in kinds],
                  *[F.count(c).alias(c) for c in df.columns]).first()
    chosen = {c: next((k for k in kinds if fits[c] and fits[f"{c} {k}"]), "string") for c in df.columns}
    return df.select([F.col(c).cast(chosen[c]).alias(c) for c in df.columns])


def with_feed_order(df: DataFrame, name: str = "row_ord") -> DataFrame:
    """Number rows densely from 0 in feed order: by file path, then by position in the file.

    A multi-line CSV file is read by one task in file order, so the record
    counter of ``monotonically_increasing_id`` follows the lines of each file.
    """
    staged = df.withColumn("__file", F.col("_metadata.file_path")).withColumn("__seq", F.monotonically_increasing_id())
    return with_dense_index(staged, ["__file", "__seq"], name).drop("__file", "__seq")
