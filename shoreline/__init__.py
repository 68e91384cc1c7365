"""shoreline: a Spark-native JSON data lake.

Raw JSON objects land under keys in a raw zone; staging turns them into
date-partitioned Parquet, deriving the partition date from whichever time
column the data carries; curation summarises staging into row counts and
exact distinct counts over whichever dimensions exist; serving registers the
zones as tables and answers SQL over them. Everything runs as Spark
DataFrame, SQL and Structured Streaming plans.
"""

__version__ = "0.1.0"
