"""Vectors as exact whole numbers, and their rows in Arrow batches."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite(column: str) -> Column:
    """Whether the vector is there and holds only finite numbers."""
    each = F.forall(column, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(each, F.lit(False))


def whole_vectors(table: DataFrame, column: str, scale: int, name: str = "vector") -> DataFrame:
    """``table`` without unusable vectors; ``name`` holds their components times ``scale``, rounded down."""
    whole = F.transform(column, lambda x: F.floor(x.cast("double") * scale))
    kept = table.where(finite(column)).withColumn(name, whole)
    return kept if name == column else kept.drop(column)


def matrix(column: pa.Array | pa.ChunkedArray, width: int, kind: type = np.int64) -> np.ndarray:
    """The vectors as rows of ``width`` numbers, shorter ones filled up with zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    sizes = np.diff(column.offsets.to_numpy())
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(kind)
    if (sizes == width).all():
        return flat.reshape(len(sizes), width)
    rows = np.zeros((len(sizes), width), kind)
    rows[np.arange(width) < sizes[:, None]] = flat
    return rows
