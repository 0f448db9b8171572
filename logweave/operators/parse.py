"""Parse broker payloads into the normalized log record.

A payload is valid when its bytes are UTF-8 and hold exactly one JSON value
(RFC 8259: no NaN, single quotes, comments or trailing text) that is an
object, whose ``resource`` -- when present -- is an object, and whose
``resource.labels`` -- when present -- is an object.  Duplicate keys are
allowed and the last one counts.

Parsing stays inside the JVM: the bytes are checked with
``try_validate_utf8`` and parsed once into a VARIANT with ``try_parse_json``.
Spark's JSON reader stops after the first value, so the payload is wrapped as
``[<payload>,"<sentinel>"]``: the wrapper parses to a two-element array ending
in the sentinel only when the payload is exactly one value.  The sentinel is
random per process, so a payload cannot forge it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, functions as F

from logweave.config import PIPELINE_VERSION
from logweave.functions.text import truncate_message
from logweave.functions.time import parse_iso_timestamp

ENVELOPE = "_envelope"
VALID = "valid"

PARSE_ERROR = "parse_error"
INVALID_TIMESTAMP = "invalid_timestamp"


def _vget(env: Column, path: str, type_: str) -> Column:
    return F.try_variant_get(env, path, type_)


def _is_object(v: Column) -> Column:
    return _vget(v, "$", "map<string,variant>").isNotNull()


WRAPPED = "_wrapped"
TEXT = "_text"

# Random once per process: unknown to producers, so a payload cannot forge it,
# and identical across this process's plans, so Spark reuses generated code.
SENTINEL = "lw-" + uuid.uuid4().hex


def with_envelope(messages: DataFrame, data: str = "data") -> DataFrame:
    """Add ``valid`` and the parsed ``_envelope`` VARIANT to each message.

    The payload is parsed exactly once per row.  The parse is produced by a
    one-row ``inline`` generator: Catalyst does not push a predicate on a
    generator's output below it, so later filters on ``valid`` or on record
    fields read the parsed value instead of copying the parse into the filter.
    ``_envelope`` is meaningful only where ``valid``.
    """
    sentinel = SENTINEL
    text = F.try_validate_utf8(F.col(data).cast("string"))
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{sentinel}"]')))
    parsed = messages.select(
        "*", F.inline(F.array(F.struct(wrapped.alias(WRAPPED), text.alias(TEXT)))))
    w = F.col(WRAPPED)
    single_value = (_vget(w, "$[1]", "string") == F.lit(sentinel)) & _vget(w, "$[2]", "variant").isNull()
    # After a successful parse only JSON white space can precede the value.
    is_object = F.col(TEXT).rlike(r"^[ \t\r\n]*\{")
    envelope = _vget(w, "$[0]", "variant")
    resource = _vget(envelope, "$.resource", "variant")
    labels = _vget(envelope, "$.resource.labels", "variant")
    resource_ok = resource.isNull() | (_is_object(resource) & (labels.isNull() | _is_object(labels)))
    valid = F.coalesce(single_value & is_object & resource_ok, F.lit(False))
    return parsed.withColumns({VALID: valid, ENVELOPE: envelope}).drop(WRAPPED, TEXT)


# The fields that are text, as they lie in the envelope.
_TEXT_FIELDS = ("timestamp string, severity string, textPayload string, message string, trace string, spanId string, "
                "resource struct<type: string, labels: struct<project_id: string, container_name: string>>")


def as_written(value: Column, text: Column, schema: str, field: str) -> Column:
    """A JSON value as text: a string as it is, any other value as it lies in ``text``.

    Objects keep the order of their keys.  Fractions are printed as doubles: ``1.0`` stays, ``1e3``
    gives ``1000.0``.

    ``value`` is the parsed value.  ``text`` is parsed again, as ``schema``, only where that is no string.
    """
    kind = F.schema_of_variant(value)
    other = value.isNotNull() & ~kind.isin("STRING", "VOID")
    written = F.from_json(text, schema)
    for part in field.split("."):
        written = written[part]
    return F.when(other, written).otherwise(F.try_variant_get(value, "$", "string"))


def _text(env: Column, path: str, default: str | None = None, data: str = "data") -> Column:
    """A text field: strings as they are, other JSON values as their JSON text.

    A key holding JSON null gives NULL; ``default`` applies only when the key
    is absent.
    """
    parsed = _vget(env, path, "variant")
    value = as_written(parsed, F.col(data).cast("string"), _TEXT_FIELDS, path.removeprefix("$."))
    if default is None:
        return value
    return F.when(parsed.isNull(), F.lit(default)).otherwise(value)


def _json(env: Column, path: str, default: str) -> Column:
    """A JSON field kept as JSON text; ``default`` when the key is absent."""
    v = _vget(env, path, "variant")
    return F.when(v.isNull(), F.lit(default)).when(F.is_variant_null(v), F.lit(None)).otherwise(F.to_json(v))


def normalized_columns(env: Column) -> dict[str, Column]:
    """The ten normalized record columns of an envelope, timestamp still text."""
    text_payload = _vget(env, "$.textPayload", "variant")
    message = (
        F.when(text_payload.isNotNull(), _text(env, "$.textPayload"))
        .otherwise(_text(env, "$.message", ""))
    )
    return {
        "timestamp_text": _text(env, "$.timestamp"),
        "severity": _text(env, "$.severity", "INFO"),
        "message": message,
        "resource_type": _text(env, "$.resource.type", "unknown"),
        "project_id": _text(env, "$.resource.labels.project_id", "unknown"),
        "trace_id": _text(env, "$.trace"),
        "span_id": _text(env, "$.spanId"),
        "labels": _json(env, "$.labels", "{}"),
        "resource_name": _text(env, "$.resource.labels.container_name", ""),
        "source_location": _json(env, "$.sourceLocation", "{}"),
    }


def normalize(parsed: DataFrame) -> DataFrame:
    """Flatten each envelope into the normalized columns (drops the VARIANT)."""
    env = F.col(ENVELOPE)
    return parsed.withColumns(normalized_columns(env)).drop(ENVELOPE)


def enrich(records: DataFrame, now: Column | None = None, version: str = PIPELINE_VERSION) -> DataFrame:
    """Cut over-long messages and stamp ingestion time and pipeline version."""
    return records.withColumns({
        "message": truncate_message("message"),
        "ingestion_time": now if now is not None else F.current_timestamp(),
        "pipeline_version": F.lit(version),
    })


def conform(records: DataFrame) -> DataFrame:
    """Read ``timestamp_text`` as the required event time.

    Adds ``timestamp`` (NULL when rejected), ``accepted`` and ``reject_reason``
    ('invalid_timestamp' when the text is absent or not an ISO-8601 instant).
    """
    ts = parse_iso_timestamp("timestamp_text")
    return (
        records.withColumn("timestamp", ts)
        .withColumn("accepted", F.col("timestamp").isNotNull())
        .withColumn("reject_reason", F.when(~F.col("accepted"), F.lit(INVALID_TIMESTAMP)))
    )
