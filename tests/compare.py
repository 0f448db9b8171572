"""Order-insensitive comparison of Spark rows with DuckDB rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", round(v, 9))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", round(float(v), 9))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("bytes", bytes(v))
    return ("v", v)


def normalize(rows, columns):
    return Counter(tuple(_norm(r[c]) for c in columns) for r in rows)


def assert_same_rows(spark_df, duck_rows, duck_columns):
    cols = spark_df.columns
    assert [c.lower() for c in cols] == [c.lower() for c in duck_columns], (cols, duck_columns)
    got = normalize([r.asDict() for r in spark_df.collect()], cols)
    want = normalize([dict(zip(cols, r)) for r in duck_rows], cols)
    missing, extra = want - got, got - want
    assert not missing and not extra, (list(missing.items())[:3], list(extra.items())[:3])
