"""Exact nearest vectors by inner product, through a Voronoi join.

A few pivots divide the vectors into cells.  A cell's summary, its pivot and radius, bounds the
score that a query can reach in it: ``q . x <= q . p + |q| * radius``.  A query is sent only to the
cells where that bound reaches the k-th best score it is known to have, and solved there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from logweave.llm.tables import bounded_sample, keep, read_corpus

PIVOTS = 64

# Vectors whose scores give each query its first bound; the pivots are among them.
SAMPLE_ROWS = 2_000

# Vectors and queries that meet in one task at most, on average.
BLOCK_ROWS = 20_000
QUERY_ROWS = 5_000


def _matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """The vectors as rows of ``width`` numbers, shorter ones filled up with zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    sizes = np.diff(column.offsets.to_numpy())
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    if (sizes == width).all():
        return flat.reshape(-1, width)
    rows = np.zeros((len(sizes), width))
    rows[np.arange(width) < sizes[:, None]] = flat
    return rows


def _best(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of the k highest scores above minus infinity in each row, equal ones by column."""
    k = min(k, scores.shape[1])
    least = np.partition(scores, scores.shape[1] - k, axis=1)[:, -k][:, None]
    over = (scores > least) & (scores > -np.inf)
    ties = (scores == least) & (scores > -np.inf)
    ties &= np.cumsum(ties, axis=1) <= k - over.sum(axis=1)[:, None]
    return np.nonzero(over | ties)


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5, id_column: str = "vec_id",
                    vector_column: str = "vector") -> DataFrame:
    """(query_id, rank, id, score): the ``k`` vectors with the highest inner product for each query.

    Queries are the rows of ``vectors`` where ``is_query`` holds; candidates are all rows but
    those with the query's own id.  Equal scores go to the smaller id.  Vectors hold whole numbers
    whose inner products stay below 2**53, so scores are exact.  A shorter vector counts as filled up
    with zeros.  Rows with a NULL id or vector take no part.  Rows with the same id count as one, which has
    the smallest of their vectors and is a query if any of them is.
    """
    spark = vectors.sparkSession
    rows = keep(vectors.where(F.col(id_column).isNotNull() & F.col(vector_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<long>").alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("query")).groupBy("id").agg(
            F.min("vector").alias("vector"), F.max("query").alias("query")), "vectors")
    n_queries, width = rows.agg(F.count(F.when(F.col("query"), 1)), F.max(F.size("vector"))).first()
    width = max(width or 0, 1)
    sample = bounded_sample(rows, "id", SAMPLE_ROWS).select("id", "vector").toArrow()
    known_ids, known = sample["id"].to_numpy(), _matrix(sample["vector"], width)
    _, first = np.unique(known, axis=0, return_index=True)
    pivots = known[np.sort(first)[:PIVOTS]] if len(known) else np.zeros((1, width))
    shared = spark.sparkContext.broadcast((known_ids, known, pivots))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pivots = shared.value[2]
        for batch in batches:
            x = _matrix(batch.column(1), width)
            squares = (x ** 2).sum(axis=1)[:, None] + (pivots ** 2).sum(axis=1) - 2 * x @ pivots.T
            cell = squares.argmin(axis=1)
            far = np.sqrt(np.maximum(squares[np.arange(len(x)), cell], 0)) if len(x) else np.zeros(0)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(cell, pa.int32()), pa.array(far)],
                names=["id", "vector", "cell", "far"])

    placed = keep(rows.select("id", "vector").mapInArrow(
        assign, "id long, vector array<long>, cell int, far double"), "vector-cells")
    cells = placed.groupBy("cell").agg(F.count("*"), F.max("far")).collect()
    blocks = {c: -(-n // BLOCK_ROWS) for c, n, _ in cells}
    radius = {c: far for c, _, far in cells}
    chunks = max(1, -(-n_queries // QUERY_ROWS))

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, known, pivots = shared.value
        numbers = np.array(sorted(radius))
        reach = np.array([radius[c] for c in sorted(radius)])
        for batch in batches:
            if not batch.num_rows:
                continue
            q, own = _matrix(batch.column(1), width), batch.column(0).to_numpy()
            scores = np.where(own[:, None] == ids, -np.inf, q @ known.T)
            least = np.partition(scores, -k, axis=1)[:, -k] if len(ids) >= k else np.full(len(q), -np.inf)
            # A little more than the bound, for the rounding of square roots.
            bound = q @ pivots[numbers].T + np.linalg.norm(q, axis=1)[:, None] * (reach + 1e-6) * (1 + 1e-9) + 1e-3
            at, cell = np.nonzero(bound >= least[:, None])
            for i in range(0, len(at), 10_000):
                part = at[i:i + 10_000]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(part)), batch.column(1).take(pa.array(part)),
                     pa.array(numbers[cell[i:i + 10_000]], pa.int32())], names=["id", "vector", "cell"])

    def spread(counts: dict[int, int]) -> Column:
        """The number of blocks of a row's cell."""
        held = F.create_map(*(F.lit(x) for pair in counts.items() for x in pair)) if counts else None
        return held[F.col("cell")] if counts else F.lit(1)

    own_block = F.pmod(F.xxhash64("id"), spread(blocks)).cast("int")
    own_chunk = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(chunks)).cast("int")
    data = placed.select("id", "vector", "cell", own_block.alias("block"),
                         F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))).alias("chunk"))
    asked = rows.where("query").select("id", "vector").mapInArrow(route, "id long, vector array<long>, cell int")
    asked = asked.select("id", "vector", "cell", F.explode(F.sequence(F.lit(0), (spread(blocks) - 1).cast("int"))).alias("block"),
                         own_chunk.alias("chunk"))

    def solve(held: pa.Table, queries: pa.Table) -> pa.Table:
        out: list[list[np.ndarray]] = [[np.zeros(0, np.int64)] * 3]
        if held.num_rows and queries.num_rows:
            held = held.sort_by("id")
            ids, x = held["id"].to_numpy(), _matrix(held["vector"], width).T
            own, q = queries["id"].to_numpy(), _matrix(queries["vector"], width)
            for i in range(0, len(q), 100):
                scores = q[i:i + 100] @ x
                scores[own[i:i + 100, None] == ids] = -np.inf
                row, column = _best(scores, k)
                out.append([own[i + row], ids[column], scores[row, column].astype(np.int64)])
        return pa.table([np.concatenate(c) for c in zip(*out)], names=["query_id", "id", "score"])

    keys = ["cell", "block", "chunk"]
    found = data.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(
        solve, "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_column), "score"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """For every fiftieth embedding, the five others with the highest inner product.

    Components are rounded down to 1/256.  Embeddings that are NULL, or hold a component that is
    NULL, infinite or not a number, take no part.
    """
    table = read_corpus(spark, root, "embeddings")
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    vectors = table.where(F.col("embedding").isNotNull() & finite).select("vec_id", whole.alias("vector"))
    return nearest_vectors(vectors, F.col("vec_id") % 50 == 0)
