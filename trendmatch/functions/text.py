"""Text clean-up expressions.

Everything here is a composition of Spark built-ins, so it runs inside
whole-stage code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cells that a CSV reader treats as missing by default (the usual pandas
# missing-value tokens), compared exactly and case-sensitively.
NULL_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
]

# Unicode white space plus the four information separators U+001C..U+001F:
# the characters a Python-style strip() removes.
_WS = r"[\s\x{1c}-\x{1f}]"
_STRIP_PATTERN = r"(?U)\A" + _WS + r"+|" + _WS + r"+\z"


def null_if_token(c: Column) -> Column:
    """NULL when the cell is one of the missing-value tokens, else the cell."""
    return F.when(c.isin(NULL_TOKENS), F.lit(None)).otherwise(c)


def ustrip(c: Column) -> Column:
    """Remove Unicode white space (and U+001C..U+001F) at both ends.

    ``trim`` only removes the ASCII space, so a regular expression is used.
    """
    return F.regexp_replace(c, _STRIP_PATTERN, "")


def ustrip_leading(c: Column) -> Column:
    return F.regexp_replace(c, r"(?U)\A" + _WS + r"+", "")


def count_words(c: Column) -> Column:
    """Number of runs of characters other than white space (as ``ustrip`` knows it)."""
    return F.size(F.filter(F.split(c, r"(?U)" + _WS + "+"), lambda w: w != ""))


def clean_keyword_cell(c: Column) -> Column:
    """Delete brackets and apostrophes, the marks of a list written as text."""
    return F.translate(c, "[]'", "")


def is_iso_date_text(c: Column) -> Column:
    """True for text of the exact form yyyy-MM-dd that is also a real date."""
    return c.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & F.try_to_date(c, "yyyy-MM-dd").isNotNull()
