"""Brute-force, row-at-a-time statement of the ingest rules, used as a test oracle.

It re-implements parsing with Python's json module and the rules stated in
logweave's docstrings, independently of the Spark expressions under test.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import re

ISO = re.compile(r"(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,6}))?(Z|[+-]\d{2}:\d{2})?", re.ASCII)
MARK = "...[TRUNCATED]"


def _reject_constant(name):
    raise ValueError(name)


def parse(data: bytes):
    """The envelope dict, or None when the payload is not a valid envelope."""
    try:
        text = data.decode("utf-8")
        value = json.loads(text, parse_constant=_reject_constant)
    except (UnicodeDecodeError, ValueError, RecursionError):
        return None
    if not isinstance(value, dict):
        return None
    if "resource" in value:
        res = value["resource"]
        if not isinstance(res, dict):
            return None
        if "labels" in res and not isinstance(res["labels"], dict):
            return None
    return value


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def normalize(env: dict) -> dict:
    res = env.get("resource", {})
    labels = res.get("labels", {}) if isinstance(res, dict) else {}
    if "textPayload" in env:
        message = _text(env["textPayload"])
    elif "message" in env:
        message = _text(env["message"])
    else:
        message = ""
    return {
        "timestamp_text": _text(env.get("timestamp")),
        "severity": _text(env["severity"]) if "severity" in env else "INFO",
        "message": message,
        "resource_type": _text(res["type"]) if "type" in res else "unknown",
        "project_id": _text(labels["project_id"]) if "project_id" in labels else "unknown",
        "trace_id": _text(env.get("trace")),
        "span_id": _text(env.get("spanId")),
        "labels": json.dumps(env["labels"]) if "labels" in env and env["labels"] is not None
        else (None if "labels" in env else "{}"),
        "resource_name": _text(labels["container_name"]) if "container_name" in labels else "",
        "source_location": json.dumps(env["sourceLocation"]) if env.get("sourceLocation") is not None
        else (None if "sourceLocation" in env else "{}"),
    }


def parse_timestamp(text):
    if text is None:
        return None
    m = ISO.fullmatch(text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, zone = m.groups()
    try:
        micros = int((frac or "0").ljust(6, "0"))
        tz = dt.timezone.utc
        if zone and zone != "Z":
            sign = 1 if zone[0] == "+" else -1
            oh, om = int(zone[1:3]), int(zone[4:6])
            tz = dt.timezone(sign * dt.timedelta(hours=oh, minutes=om))
        return dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), micros, tzinfo=tz).astimezone(dt.timezone.utc)
    except ValueError:
        return None


def truncate(message):
    if message is not None and len(message) > 1000:
        return message[:1000] + MARK
    return message


def shard(project_id) -> int:
    h = hashlib.md5((project_id if project_id is not None else "").encode("utf-8")).hexdigest()
    return int(h[:8], 16) % 4 + 1


def classify(data: bytes) -> dict:
    """Outcome of one payload: reason ('parse_error', 'invalid_timestamp' or None) and record."""
    env = parse(data)
    if env is None:
        return {"reason": "parse_error"}
    rec = normalize(env)
    ts = parse_timestamp(rec["timestamp_text"])
    out = dict(rec, timestamp=ts, truncated=rec["message"] is not None and len(rec["message"]) > 1000)
    out["message"] = truncate(rec["message"])
    if ts is None:
        out["reason"] = "invalid_timestamp"
        return out
    out["reason"] = None
    out["shard"] = shard(rec["project_id"])
    out["log_date"] = ts.date()
    return out
