"""Text helpers: message cut, byte lengths and error-pattern masking."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from logweave.config import MAX_MESSAGE_CHARS, TRUNCATION_MARKER
from logweave.functions.severity import WHITESPACE


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def truncate_message(message, limit: int = MAX_MESSAGE_CHARS, marker: str = TRUNCATION_MARKER) -> Column:
    """Cut text longer than ``limit`` code points to ``limit`` and append ``marker``.

    NULL stays NULL; shorter text is unchanged.  Lengths count code points, so
    an emoji is one character.
    """
    m = _col(message)
    return F.when(F.char_length(m) > limit, F.concat(F.substring(m, 1, limit), F.lit(marker))).otherwise(m)


def was_truncated(message, limit: int = MAX_MESSAGE_CHARS) -> Column:
    """True when ``truncate_message`` would cut the text."""
    return F.coalesce(F.char_length(_col(message)) > limit, F.lit(False))


def utf8_bytes(text) -> Column:
    """Length of text in UTF-8 bytes."""
    return F.octet_length(_col(text))


_WS_CLASS = "[" + "".join(
    "\\x{%x}" % ord(ch) for ch in WHITESPACE
) + "]"


def simple_lower(text) -> Column:
    """Lower case by Unicode's simple mapping, which turns each character into exactly one."""
    return F.lower(F.translate(_col(text), "\u0130\u03a3", "i\u03c3"))


def error_pattern(message) -> Column:
    """Message reduced to a pattern so repeats of one failure group together.

    White space is trimmed at both ends and every inner run becomes one space,
    every run of ASCII digits becomes ``#``, and the text is lower-cased.
    """
    m = _col(message)
    m = F.btrim(m, F.lit(WHITESPACE))
    m = F.regexp_replace(m, _WS_CLASS + "+", " ")
    m = F.regexp_replace(m, "[0-9]+", "#")
    return simple_lower(m)
