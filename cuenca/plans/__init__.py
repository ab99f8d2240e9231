"""Jobs: each reads the raw tables under a root folder and returns one result DataFrame.

Every job takes ``(spark, root)``; ``root`` holds one Parquet file or folder per
table (``readings.parquet``, ``neighborhoods.parquet`` and so on).
"""
