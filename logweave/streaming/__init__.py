"""Structured Streaming jobs over the broker's message stream."""

from logweave.streaming.jobs import (
    archive_raw, expire_raw_archive, ingest_batch_latency, ingest_published_logs, ingest_stream, stream_source, streaming_entries_over_time, streaming_error_rate,
    streaming_incidents, streaming_ingest_counters,
)

__all__ = [
    "archive_raw", "expire_raw_archive", "ingest_batch_latency", "ingest_published_logs", "ingest_stream", "stream_source", "streaming_entries_over_time", "streaming_error_rate",
    "streaming_incidents", "streaming_ingest_counters",
]
