"""End-to-end jobs over a folder of stored tables.

Every function here takes ``(spark, root, ...)``: ``root`` is the folder
holding the tables (``<root>/<table>.parquet``); keyword arguments carry the
job's parameters with their defaults.  Jobs that store results write under a
fresh folder inside the shared checkpoint folder unless an output folder is
given.
"""
