"""Compression of vectors to a few bytes: each part of a vector becomes the number of its nearest codebook entry.

The codebooks are refined in rounds that look at every vector.  For that, the vectors' parts are
stored once in flat blocks of neighbours, sorted along a Hilbert curve.  A block keeps the box around
its parts and their sum.  The box's least and greatest distance to every entry leave a
shortlist of entries that can be nearest to anything inside.  If only one is left, the block's
sum goes to it without a look at the parts; otherwise a small kernel compares the
parts with the shortlist in exact whole numbers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.config import session_conf
from logweave.llm.tables import keep, read_corpus, unused_name
from logweave.llm.vectors import matrix, whole_vectors

PARTS = 4
ENTRIES = 256  # two hex digits name one
ROUNDS = 4

BLOCK_ROWS = 128
BATCH_BYTES = 16_000_000  # parts that a task holds at once

# Resolution of the Hilbert curve: this many bits for each component.
CURVE_BITS = 4


def hilbert_order(cells: np.ndarray, bits: int) -> list[bytes]:
    """Place of each row of ``cells`` (whole numbers of ``bits`` bits) on the Hilbert curve, as sortable bytes.

    By Skilling's transform: undo the curve's rotations from the highest bit to the lowest, then
    take the Gray code.
    """
    x = cells.astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for row in x:
            turned = (row >> bit & 1).astype(bool)
            swapped = np.where(turned, 0, (x[0] ^ row) & low)
            x[0] ^= np.where(turned, low, swapped)
            row ^= swapped
    x = np.bitwise_xor.accumulate(x, axis=0)
    flip = np.zeros(x.shape[1], np.int64)
    for bit in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= flip
    planes = x[None] >> np.arange(bits - 1, -1, -1)[:, None, None] & 1
    packed = np.packbits(planes.reshape(-1, x.shape[1]).T.astype(np.uint8), axis=1)
    return [row.tobytes() for row in packed]


def shortlists(low: np.ndarray, high: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """For each box, which ``entries`` may be nearest to a point inside it.

    An entry is out if even the box's nearest point is farther from it than the
    farthest point is from some other entry.
    """
    below, above = low[:, None] - entries, entries - high[:, None]
    least = (np.maximum(np.maximum(below, above), 0) ** 2).sum(axis=2)
    greatest = (np.maximum(-below, -above) ** 2).sum(axis=2)
    return least <= greatest.min(axis=1)[:, None]


def nearest_entries(block: np.ndarray, entries: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Number of the nearest of the ``chosen`` entries for each row, the lowest of equally near ones."""
    short = entries[chosen]
    return chosen[((short ** 2).sum(axis=1) - 2 * (block @ short.T)).argmin(axis=1)]


def _number_type(width: int, largest: int) -> type:
    """A type in which squared distances of ``width`` components are exact; floats are the faster one."""
    bound = 4 * width * (largest + 1) ** 2
    if bound >= 2 ** 63:
        raise ValueError(f"Squared distances of components up to {largest} don't fit 64 bits")
    return np.float64 if bound < 2 ** 53 else np.int64


class _Blocks:
    """Stored blocks of the vectors' parts."""

    def __init__(self, rows: DataFrame, width: int, largest: int, centre: float, spread: float):
        self.width, self.kind = width, _number_type(width, largest)
        self.spark = rows.sparkSession
        scale = (1 << CURVE_BITS) / (6 * spread or 1)

        def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                whole = matrix(batch.column(1), PARTS * width)
                for part in range(PARTS):
                    x = whole[:, part * width:(part + 1) * width]
                    cells = ((x - centre) * scale + (1 << CURVE_BITS) / 2).clip(0, (1 << CURVE_BITS) - 1)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(x), part, np.int32)), pa.array(hilbert_order(cells, CURVE_BITS), pa.binary()),
                         batch.column(0), _lists(x)], names=["part", "place", "row", "x"])

        def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                part = batch.column(0).to_numpy()
                ids, x = batch.column(1).to_numpy(), matrix(batch.column(2), width)
                borders = np.flatnonzero(np.diff(part)) + 1
                starts = np.unique(np.concatenate([
                    np.arange(a, b, BLOCK_ROWS) for a, b in zip([0, *borders], [*borders, len(part)])])).astype(int)
                if not len(part):
                    continue
                stops = np.append(starts[1:], len(part))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(part[starts]), pa.array([ids[a:b] for a, b in zip(starts, stops)], pa.list_(pa.int64())),
                     pa.array([x[a:b].ravel() for a, b in zip(starts, stops)], pa.list_(pa.int64())),
                     *(_lists(f.reduceat(x, starts, axis=0)) for f in (np.minimum, np.maximum, np.add))],
                    names=["part", "rows", "x", "low", "high", "total"])

        parts = rows.select("row", "vector").mapInArrow(cut, "part int, place binary, row long, x array<long>")
        # The row's own number splits groups of equal vectors over several tasks.
        ordered = parts.repartitionByRange("part", "place", "row").sortWithinPartitions("part", "place", "row")
        self.stored = keep(ordered.select("part", "row", "x").mapInArrow(
            join, "part int, rows array<long>, x array<long>, low array<long>, high array<long>, total array<long>"), "vector-blocks")

    def batches(self):
        """Session settings under which a task gets no more blocks at once than its memory holds."""
        rows = max(1, BATCH_BYTES // (8 * BLOCK_ROWS * max(self.width, 1)))
        return session_conf(self.spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(rows)})

    def totals(self, codebooks: np.ndarray) -> dict[tuple[int, int], tuple[int, list[int]]]:
        """For each (part, entry) that is nearest to any: how many parts, and their sum."""
        width, kind = self.width, self.kind
        shared = self.spark.sparkContext.broadcast(codebooks.astype(kind))

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            books = shared.value
            sums, counts = np.zeros(books.shape, np.int64), np.zeros(books.shape[:2], np.int64)
            for batch in batches:
                for part, chosen, total, _, x in _blocks(batch, books, width):
                    if len(chosen) == 1:
                        sums[part, chosen[0]] += total
                        counts[part, chosen[0]] += len(x)
                        continue
                    entry = nearest_entries(x, books[part], chosen)
                    order = np.argsort(entry, kind="stable")
                    used, first, held = np.unique(entry[order], return_index=True, return_counts=True)
                    sums[part, used] += np.add.reduceat(x[order], first, axis=0).astype(np.int64)
                    counts[part, used] += held
            part, entry = np.nonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(part, pa.int32()), pa.array(entry, pa.int32()), pa.array(counts[part, entry]), _lists(sums[part, entry])],
                names=["part", "entry", "held", "total"])

        with self.batches():
            found = self.stored.select("part", "rows", "x", "low", "high", "total").mapInArrow(
                add, "part int, entry int, held long, total array<long>").groupBy("part", "entry").agg(
                F.sum("held"), F.array(*(F.sum(F.col("total")[i]) for i in range(width)))).collect()
        return {(part, entry): (held, total) for part, entry, held, total in found}

    def codes(self, codebooks: np.ndarray) -> DataFrame:
        """(row, code, error) of every vector."""
        width, kind = self.width, self.kind
        shared = self.spark.sparkContext.broadcast(codebooks.astype(kind))

        def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            books = shared.value
            for batch in batches:
                for part, chosen, _, ids, x in _blocks(batch, books, width):
                    entry = nearest_entries(x, books[part], chosen)
                    far = ((x - books[part][entry]) ** 2).sum(axis=1).astype(np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids), pa.array(np.full(len(x), part, np.int32)), pa.array([f"{e:02x}" for e in entry], pa.string()),
                         pa.array(far)], names=["row", "part", "digits", "far"])

        with self.batches():
            each = keep(self.stored.mapInArrow(assign, "row long, part int, digits string, far long"), "part-codes")
        digits = F.transform(F.array_sort(F.collect_list(F.struct("part", "digits"))), lambda x: x.digits)
        return each.groupBy("row").agg(F.array_join(digits, "").alias("code"), F.sum("far").alias("error"))


def _lists(rows: np.ndarray) -> pa.ListArray:
    """A matrix as a column of lists."""
    starts = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(starts), pa.array(np.ascontiguousarray(rows).ravel()))


def _blocks(batch: pa.RecordBatch, books: np.ndarray, width: int) -> Iterator[tuple]:
    """(part, shortlist, total, rows, parts) of each block."""
    part = batch.column("part").to_numpy()
    low, high = (matrix(batch.column(c), width, books.dtype.type) for c in ("low", "high"))
    total = matrix(batch.column("total"), width)
    for i in range(len(part)):
        chosen = np.flatnonzero(shortlists(low[i:i + 1], high[i:i + 1], books[part[i]])[0])
        ids = batch.column("rows")[i].values.to_numpy()
        x = batch.column("x")[i].values.to_numpy().reshape(-1, width).astype(books.dtype)
        yield part[i], chosen, total[i], ids, x


def compress_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "vector",
                     code_column: str = "code", error_column: str = "error") -> tuple[DataFrame, np.ndarray]:
    """``vectors`` with each vector's code and squared error in its place, and the codebooks.

    Vectors hold whole numbers and are cut into ``PARTS`` equal parts; shorter ones count as filled up with zeros,
    as do all if the length can't be divided.  Rows with a NULL vector are left out.  The codebooks, of shape (parts,
    entries, components), start from the vectors with the smallest ids; rows without an id
    come after all others there, and repeated ids by their vectors.  Each round gives every entry the
    mean of the parts nearest to it, rounded down.  Equal distances go to the lower entry.
    An empty table gives no rows and codebooks without entries.
    """
    row = unused_name(vectors, "row")
    rows = keep(vectors.where(F.col(vector_column).isNotNull()).withColumn(row, F.monotonically_increasing_id()), "vectors")
    plain = rows.select(F.col(row).alias("row"), F.col(vector_column).cast("array<long>").alias("vector"))
    longest, least, most = plain.agg(F.max(F.size("vector")), F.min(F.array_min("vector")), F.max(F.array_max("vector"))).first()
    width = max(1, -(-(longest or 0) // PARTS))
    first = rows.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<long>").alias("vector")).orderBy(
        F.col("id").asc_nulls_last(), "vector").limit(ENTRIES).select("vector").toArrow()
    books = matrix(first["vector"], PARTS * width).reshape(-1, PARTS, width).swapaxes(0, 1)
    centre, spread = plain.select(F.explode("vector").alias("x")).agg(F.avg("x"), F.stddev_pop("x")).first()
    blocks = _Blocks(plain, width, max(abs(least or 0), abs(most or 0)), centre or 0.0, spread or 0.0)
    for _ in range(ROUNDS):
        books = books.copy()
        for (part, entry), (held, total) in blocks.totals(books).items():
            books[part, entry] = [x // held for x in total]
    codes = blocks.codes(books).select(F.col("row").alias(row), F.col("code").alias(code_column), F.col("error").alias(error_column))
    return rows.drop(vector_column).join(codes, row).drop(row), books


def embedding_codes(spark: SparkSession, root: str) -> DataFrame:
    """Four-byte code of every embedding, its error, and the errors of all embeddings with the same label.

    Components are rounded down to 1/1024.  Embeddings that are NULL or hold a component
    that is NULL, infinite or not a number are left out.
    """
    table = read_corpus(spark, root, "embeddings").select("vec_id", "label", "embedding")
    codes, books = compress_vectors(whole_vectors(table, "embedding", 1024))
    codes = keep(codes, "vector-codes")
    by_label = codes.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
