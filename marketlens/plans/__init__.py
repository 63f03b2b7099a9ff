"""Named queries and end-to-end jobs over a folder of raw tables.

Every query is a function ``(spark, root) -> DataFrame`` that reads the tables it needs
from ``root`` (``root/<table>.parquet``) and returns its result lazily.
"""
