"""Search documents for matched rows.

A document id is ``<run date>_<position>`` where the position is the row's
place when all rows are sorted by every column (NULLs first, text by code
point), so a rerun on the same rows yields the same ids and documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendmatch.operators.ordering import with_dense_index

DOC_COLUMNS = ["name", "category", "seo_keyword", "matched_keyword", "trend_score", "date"]
DEFAULT_INDEX = "product_trends"


def search_documents(matches: DataFrame, run_date: str, index: str = DEFAULT_INDEX) -> DataFrame:
    """_index, _id and the document fields for one run's matched rows."""
    order = [F.col(c).asc_nulls_first() for c in DOC_COLUMNS[:5]]
    numbered = with_dense_index(matches.select(*DOC_COLUMNS), order, "_pos", keys_may_repeat=True)
    return numbered.select(
        F.lit(index).alias("_index"),
        F.concat(F.lit(run_date), F.lit("_"), F.col("_pos").cast("string")).alias("_id"),
        *DOC_COLUMNS)


def bulk_lines(documents: DataFrame) -> DataFrame:
    """Per document: _id, the bulk action line and the source line (NULL fields written as null)."""
    action = F.to_json(F.struct(F.struct("_index", "_id").alias("index")))
    source = F.to_json(F.struct(*DOC_COLUMNS), {"ignoreNullFields": "false"})
    return documents.select("_id", action.alias("action"), source.alias("source"))
