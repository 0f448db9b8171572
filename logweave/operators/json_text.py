"""Checks and field access on columns that hold JSON object text."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from logweave.operators.parse import SENTINEL, as_written


def parse_object_text(text) -> tuple[Column, Column]:
    """(is_object, value): whether text is exactly one JSON object, and its VARIANT.

    Uses the same single-value check as payload parsing: the text is wrapped
    as ``[<text>,"<sentinel>"]`` so trailing text cannot hide behind a valid
    prefix.  Meant for projections (not filters), so the parse runs once.
    """
    t = F.col(text) if isinstance(text, str) else text
    sentinel = SENTINEL
    wrapped = F.try_parse_json(F.concat(F.lit("["), t, F.lit(f',"{sentinel}"]')))
    single = ((F.try_variant_get(wrapped, "$[1]", "string") == F.lit(sentinel))
              & F.try_variant_get(wrapped, "$[2]", "variant").isNull())
    is_object = F.coalesce(single & t.rlike(r"^[ \t\r\n]*\{"), F.lit(False))
    return is_object, F.try_variant_get(wrapped, "$[0]", "variant")


def object_field_text(value: Column, key: str, text: str) -> Column:
    """A field of an object parsed from column ``text``: strings as is, other values as JSON text.

    NULL when the key is absent or holds JSON null.
    """
    return as_written(F.try_variant_get(value, f"$.{key}", "variant"), F.col(text), f"{key} string", key)
