"""UTC time helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_SECOND = 1_000_000

# Accepted event-time text: date, 'T' or one space, time, optional fraction of
# 1-6 digits, optional 'Z' or +hh:mm / -hh:mm offset, and nothing else.
ISO_TIMESTAMP_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?\z"
_ZONE_SUFFIX = r"(Z|[+-][0-9]{2}:[0-9]{2})\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def epoch_minute(ts, seconds: int = 60) -> Column:
    """Start of the epoch-aligned bucket of ``seconds`` holding ``ts``."""
    micros = F.unix_micros(_col(ts))
    width = seconds * MICROS_PER_SECOND
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(width)))


def plus_seconds(ts, seconds) -> Column:
    """``ts`` moved by a number of seconds (a literal or a column)."""
    s = F.lit(seconds) if isinstance(seconds, (int, float)) else _col(seconds)
    return F.timestamp_micros(F.unix_micros(_col(ts)) + (s.cast("double") * MICROS_PER_SECOND).cast("long"))


def seconds_between(later, earlier) -> Column:
    """``later - earlier`` in seconds with microsecond precision (DOUBLE)."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(float(MICROS_PER_SECOND))


def iso_utc_text(ts) -> Column:
    """Timestamp as ``YYYY-MM-DDThh:mm:ss.ffffffZ`` in UTC."""
    ntz = F.convert_timezone(F.current_timezone(), F.lit("UTC"), _col(ts).cast("timestamp_ntz"))
    return F.date_format(ntz, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")


def parse_iso_timestamp(text) -> Column:
    """Read ISO-8601 event-time text; NULL unless it is a well-formed real instant.

    Text without a zone is UTC.  Anything else -- a bare time of day, a date
    alone, extra text, an impossible date -- gives NULL.
    """
    t = _col(text)
    with_zone = F.when(t.rlike(_ZONE_SUFFIX), t).otherwise(F.concat(t, F.lit("Z")))
    return F.when(t.rlike(ISO_TIMESTAMP_PATTERN), with_zone.try_cast("timestamp"))
