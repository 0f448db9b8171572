"""Column functions shared by the ingest job, the stored-table reports and the alerts."""

from logweave.functions.ids import shard_number, shard_table_name, span_id_for, trace_path_for
from logweave.functions.severity import STANDARD_LEVELS, is_error, severity_rank, standard_level
from logweave.functions.text import error_pattern, truncate_message, utf8_bytes, was_truncated
from logweave.functions.time import (
    epoch_minute, iso_utc_text, parse_iso_timestamp, utc_date,
)

__all__ = [
    "STANDARD_LEVELS", "epoch_minute", "error_pattern", "is_error", "iso_utc_text",
    "parse_iso_timestamp", "severity_rank", "shard_number", "shard_table_name",
    "span_id_for", "standard_level", "trace_path_for", "truncate_message", "utc_date",
    "utf8_bytes", "was_truncated",
]
