"""Whitening of embeddings: their main components, each scaled to variance one and free of correlation.

Means and products of the components are summed over all vectors in whole numbers, so nothing is
lost to rounding however many vectors there are.  Variances and directions follow from the exact
characteristic polynomial of that matrix.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logweave.llm.characteristic import characteristic_polynomial, largest_roots, unit_vectors
from logweave.llm.tables import keep, read_corpus
from logweave.llm.vectors import matrix, whole_vectors

COMPONENTS = 8

_WHOLE = pa.decimal128(38, 0)


@dataclass
class Whitening:
    """Exact sums over ``count`` vectors, and the main directions with their share of the variance.

    ``roots`` are the directions' variances times ``count`` squared.
    """
    count: int
    sums: list[int]
    roots: np.ndarray
    directions: np.ndarray
    explained: np.ndarray


def exact_products(x: np.ndarray) -> np.ndarray:
    """``x.T @ x`` of whole numbers in Python's own integers; floats do the work where they are exact."""
    largest = int(np.abs(x).max(initial=1))
    rows = 2 ** 53 // largest ** 2
    if not rows:
        return x.astype(object).T.dot(x.astype(object))
    total = np.zeros((x.shape[1],) * 2, object)
    for i in range(0, len(x), rows):
        part = x[i:i + rows].astype(float)
        total += (part.T @ part).astype(np.int64).astype(object)
    return total


def learn_whitening(vectors: DataFrame, components: int = COMPONENTS, vector_column: str = "vector") -> Whitening:
    """The ``components`` directions of greatest variance of all ``vectors``, which hold whole numbers.

    Shorter vectors count as filled up with zeros; NULL ones are left out.  Directions without variance are
    left out too, so equal vectors, or no vectors, have none.
    """
    spark = vectors.sparkSession
    rows = vectors.where(F.col(vector_column).isNotNull()).select(F.col(vector_column).cast("array<long>").alias("vector"))
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 0

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1, width + 1), object)
        for batch in batches:
            x = matrix(batch.column(0), width)
            total += exact_products(np.column_stack([np.ones(len(x), np.int64), x]))
        a, b = np.triu_indices(width + 1)
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int32()), pa.array(b, pa.int32()), pa.array(total[a, b].tolist(), _WHOLE)],
                                         names=["a", "b", "total"])

    # The first row and column count the vectors and sum them; the rest are sums of products.
    found = rows.mapInArrow(add, "a int, b int, total decimal(38,0)").groupBy("a", "b").agg(F.sum("total")).collect()
    total = {(a, b): int(t) for a, b, t in found}
    count = total.get((0, 0), 0)
    sums = [total.get((0, i + 1), 0) for i in range(width)]
    # Covariances times count squared.
    scatter = [[count * total.get((min(i, j) + 1, max(i, j) + 1), 0) - sums[i] * sums[j] for j in range(width)] for i in range(width)]
    roots = largest_roots(characteristic_polynomial(spark, scatter), components)
    trace = sum(scatter[i][i] for i in range(width))
    return Whitening(count, sums, np.array(roots, float), unit_vectors(scatter, roots),
                     np.array([root / Decimal(trace) for root in roots], float))


def whiten_vectors(vectors: DataFrame, model: Whitening, vector_column: str = "vector",
                   whitened_column: str = "whitened", deviation_column: str = "deviation") -> DataFrame:
    """``vectors`` with their whitened components, and how far each is from the mean.

    The deviation is the exact squared distance between the vector times ``model.count`` and the sum of all vectors.  A NULL
    vector has neither.
    """
    shared = vectors.sparkSession.sparkContext.broadcast(model)
    rest = [c for c in vectors.columns if c != vector_column]
    kept = vectors.select(*rest, F.col(vector_column).cast("array<long>"))
    schema = T.StructType([*kept.schema.fields, T.StructField(whitened_column, T.ArrayType(T.DoubleType())),
                           T.StructField(deviation_column, T.DecimalType(38, 0))])

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        scaled = model.directions / np.sqrt(model.roots)[:, None]
        for batch in batches:
            column = batch.column(len(rest))
            x = matrix(column, len(model.sums))
            largest = model.count * int(np.abs(x).max(initial=0)) + max(map(abs, model.sums), default=0)
            kind = np.int64 if len(model.sums) * largest ** 2 < 2 ** 63 else object
            moved = x.astype(kind) * model.count - np.array(model.sums, kind)
            missing = column.is_null().to_numpy(zero_copy_only=False)
            far, white = (moved ** 2).sum(axis=1), moved.astype(float) @ scaled.T
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([None if m else w for m, w in zip(missing, white)], pa.list_(pa.float64())),
                 pa.array([None if m else int(f) for m, f in zip(missing, far)], _WHOLE)], names=schema.names)

    return kept.mapInArrow(whiten, schema)


def identity_error(whitened: DataFrame, components: int, column: str = "whitened") -> float | None:
    """Largest difference between the covariance of the whitened vectors and the identity; None without components."""
    if not components:
        return None
    each = [F.col(column)[i] for i in range(components)]
    means = whitened.agg(*(F.avg(x) for x in each)).first()
    pairs = [(i, j) for i in range(components) for j in range(i + 1)]
    found = whitened.agg(*(F.avg((each[i] - means[i]) * (each[j] - means[j])) for i, j in pairs)).first()
    return max(abs(x - (i == j)) for x, (i, j) in zip(found, pairs))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The eight main components of every embedding, whitened over all of them: one row for each.

    Components are rounded down to 1/1024.  Embeddings that are NULL or hold a component that is NULL,
    infinite or not a number are left out.  A deviation too great for 64 bits is NULL.
    """
    vectors = whole_vectors(read_corpus(spark, root, "embeddings").select("vec_id", "embedding"), "embedding", 1024)
    model = learn_whitening(vectors)
    rows = keep(whiten_vectors(vectors, model).drop("vector"), "whitened")
    error = identity_error(rows, len(model.roots))
    explained = F.array(*(F.lit(float(x)) for x in model.explained)).cast("array<double>")
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.count).cast("long").alias("n"),
        F.expr("try_cast(deviation AS long)").alias("deviation"), "whitened", F.get(explained, "at").alias("explained"),
        F.lit(error).cast("double").alias("identity_error"))
