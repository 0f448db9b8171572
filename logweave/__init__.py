"""logweave: a PySpark log analytics engine.

Many projects send JSON log envelopes through a message broker.  logweave parses
them into one fixed record, validates and enriches it, stores it in four
project-hashed, day-partitioned, clustered Parquet shard tables with a raw
archive beside them, and computes ingest counters, volume series, error rates
and alert incidents on top -- in batch or as Structured Streaming jobs.

Every stage is a ``DataFrame -> DataFrame`` function built from Spark's own
operators, so batch and streaming share one definition and Catalyst plans the
whole job.
"""

__version__ = "0.1.0"
