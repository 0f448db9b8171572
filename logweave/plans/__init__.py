"""Jobs: each function takes a SparkSession and the folder holding the
platform's tables (``<root>/<table>.parquet``) and returns a DataFrame.

Jobs that store data (shard tables, dead letters, archive, incidents) write it
under the session's checkpoint folder and return the stored rows read back.
"""
