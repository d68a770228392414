"""trendmatch: match a product catalog against search-interest scores with Spark.

The package is a set of DataFrame-to-DataFrame functions (``operators``), readers
(``sources``), writers (``sinks``), outside-service adapters (``clients``),
streaming jobs (``streaming``) and end-to-end jobs over a folder of tables
(``plans``).
"""

__all__ = ["session"]
