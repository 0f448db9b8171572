"""Near-duplicate texts by SimHash fingerprints that differ in few bits.

Fingerprints within ``max_bits`` of each other are found by the generalised pigeonhole
principle.  The 64 bits are cut into parts and part ``i`` gets its own threshold ``t_i``,
with ``sum(t_i + 1) = max_bits + 1``: two fingerprints that exceed the threshold in every part
differ in more than ``max_bits`` bits, so each true pair agrees within ``t_i`` bits on at least one
part and is found by probing that part's values.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from logweave.llm.components import connected_components
from logweave.llm.tables import keep, read_corpus, text_key, unused_name
from logweave.llm.words import spaced_words, utf8

BITS = 64
SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42

# Cost of one compared pair, in shuffled rows: used to weigh probes against candidates.
PAIR_COST = 0.05

# The bits of each byte value, highest first.
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def text_fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit SimHash: a bit is 1 if over half of the shingles' hashes have it.

    Repeated shingles count each time.  A text of fewer words is one shingle; a text
    without words has fingerprint 0.
    """
    words = spaced_words(text)
    if not words:
        return 0
    n = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(n))))
    digests = b"".join([xxhash.xxh64_digest(x, SEED) for x in shingles])
    places = np.frombuffer(digests, np.uint8).reshape(-1, 8) + np.arange(8) * 256
    seen = np.bincount(places.ravel(), minlength=8 * 256).reshape(8, 256)
    bits = (seen @ _BYTE_BITS).ravel() * 2 > len(places)
    return int(np.packbits(bits).view(">i8")[0])


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(id, fingerprint) of every row; a NULL text counts as empty."""
    schema = T.StructType([docs.schema[id_column], T.StructField("fingerprint", T.LongType())])

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text_fingerprint(x, shingle_words) for x in utf8(batch.column(1))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found, pa.int64())], names=schema.names)

    return docs.select(id_column, text_column).mapInArrow(of, schema)


def bit_agreement(prints: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and for each two bits how many fingerprints have both set."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = np.zeros((BITS, BITS))
        n = 0
        for batch in batches:
            values = batch.column(0).to_numpy().astype(">i8").view(np.uint8).reshape(-1, 8)
            bits = np.unpackbits(values, axis=1).astype(np.float32)
            both += bits.T @ bits
            n += len(bits)
        pair = np.append(np.arange(BITS * BITS), -1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(pair), pa.array(np.append(both.ravel(), n).astype(np.int64))],
            names=["pair", "rows"])

    totals = dict(prints.select("fingerprint").mapInArrow(sums, "pair long, rows long")
                  .groupBy("pair").agg(F.sum("rows")).collect())
    both = np.array([totals.get(i, 0) for i in range(BITS * BITS)], float)
    return totals.get(-1, 0), both.reshape(BITS, BITS)


def correlated_parts(n: int, both: np.ndarray, parts: int) -> list[list[int]]:
    """The bits in ``parts`` groups of nearly equal size, correlated bits together."""
    share = np.diag(both) / max(n, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    related = np.abs(both / max(n, 1) - np.outer(share, share)) / np.outer(spread, spread)
    left, groups = list(range(BITS)), []
    for part in range(parts):
        size = len(left) // (parts - part)
        group = [max(left, key=lambda i: related[i, left].sum())]
        left.remove(group[0])
        while len(group) < size:
            group.append(max(left, key=lambda i: related[i, group].sum()))
            left.remove(group[-1])
        groups.append(sorted(group))
    return groups


def part_costs(n: int, both: np.ndarray, group: list[int], max_bits: int) -> list[float]:
    """Estimated cost of thresholds -1 (part unused), 0, 1, ... ``max_bits`` for one part.

    It counts the probes of ``n`` fingerprints and the pairs expected to agree within the
    threshold, from how often each bit is set.
    """
    within = np.zeros(max_bits + 1)
    within[0] = 1.0
    for i in group:
        share = both[i, i] / max(n, 1)
        differs = 2 * share * (1 - share)
        within[1:] = within[1:] * (1 - differs) + within[:-1] * differs
        within[0] *= 1 - differs
    agree = np.cumsum(within)
    probes = np.cumsum([comb(len(group), r) for r in range(max_bits + 1)])
    return [0.0, *(n * probes + PAIR_COST * n * n / 2 * agree)]


def allocate_thresholds(costs: list[list[float]], max_bits: int) -> tuple[float, list[int]]:
    """Cheapest thresholds with ``sum(t + 1) = max_bits + 1``, by dynamic programming."""
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for part in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for used, (cost, chosen) in best.items():
            for units in range(max_bits + 2 - used):
                total = cost + part[units]
                if used + units not in step or total < step[used + units][0]:
                    step[used + units] = (total, [*chosen, units - 1])
        best = step
    return best[max_bits + 1]


def _signed(bits: list[int] | tuple[int, ...]) -> int:
    """Mask with the given bits set (0 is the highest), as a signed 64-bit number."""
    mask = sum(1 << (BITS - 1 - i) for i in bits)
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def near_pairs(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(a, b) with a < b: every two distinct fingerprints that differ in at most ``max_bits`` bits.

    ``prints`` holds each fingerprint once.  The number of parts and their thresholds are
    the cheapest by the estimate; every choice finds the same pairs.
    """
    n, both = bit_agreement(prints)
    plans = []
    for count in range(2, max_bits + 2):
        groups = correlated_parts(n, both, count)
        costs = [part_costs(n, both, g, max_bits) for g in groups]
        plans.append((*allocate_thresholds(costs, max_bits), groups))
    _, thresholds, groups = min(plans, key=lambda plan: plan[0])
    stored, probes = [], []
    for part, (group, threshold) in enumerate(zip(groups, thresholds)):
        if threshold < 0:
            continue
        value = F.col("fingerprint").bitwiseAND(F.lit(_signed(group)))
        flips = [[_signed(c) for c in combinations(group, r)] for r in range(threshold + 1)]
        every = F.array(*(F.lit(x).cast("long") for r in flips for x in r))
        # Values that differ in an odd number of bits have different parity, so it is enough
        # that the even one of two such values probes the other.
        even = F.array(*(F.lit(x).cast("long") for r in flips[::2] for x in r))
        flip = F.explode(F.when(F.bit_count(value) % 2 == 0, every).otherwise(even))
        stored.append(F.struct(F.lit(part).alias("part"), value.alias("value")))
        probes.append(prints.select(F.lit(part).alias("part"), value.alias("own"),
                                    F.col("fingerprint").alias("a"), flip.alias("flip"))
                      .select("part", F.col("own").bitwiseXOR(F.col("flip")).alias("value"), "a"))
    index = prints.select(F.col("fingerprint").alias("b"), F.inline(F.array(*stored)))
    probe = probes[0]
    for more in probes[1:]:
        probe = probe.union(more)
    apart = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    close = probe.join(
        index, (probe.part == index.part) & (probe.value == index.value)
        & (F.col("a") != F.col("b")) & (apart <= max_bits))
    return close.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          shingle_words: int = SHINGLE_WORDS,
                          max_bits: int = MAX_BITS) -> DataFrame:
    """(id, fingerprint, component_id): the smallest id reachable over near fingerprints.

    One row per row of ``docs``.  Texts without words, NULL included, share fingerprint 0 and
    are linked like any others.  Rows with a NULL id belong to a group but never name it; a
    group without any id has a NULL ``component_id``.  Copies are linked through their common
    fingerprint, so a large group of copies adds no pairs.
    """
    prints = keep(fingerprints(docs, id_column, text_column, shingle_words), "fingerprints")
    classes = keep(prints.groupBy("fingerprint").agg(F.min(id_column).alias("first_id")),
                   "fingerprint-classes")
    groups = connected_components(near_pairs(classes, max_bits), "fingerprint-groups")
    linked = classes.join(groups, classes.fingerprint == groups.node, "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    first = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = linked.join(first, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(id_column, "fingerprint", "component_id")


def keep_one_of_each_group(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                           shingle_words: int = SHINGLE_WORDS,
                           max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: that with the smallest id, if any has one.

    Rows are told apart by id and text, so different texts under one id are documents of their own,
    and copies without an id go like others.
    """
    key, place = unused_name(docs, "row_key"), unused_name(docs, "place")
    keyed = docs.withColumn(key, F.struct(
        F.col(id_column).isNull().alias("nameless"), F.col(id_column).alias("id"), text_key(text_column).alias("text")))
    groups = near_duplicate_groups(keyed, key, text_column, shingle_words, max_bits)
    copies = groups.where(F.col(key) != F.col("component_id")).select(key).distinct()
    repeats = Window.partitionBy(key).orderBy(F.lit(1))
    return (keyed.join(copies, key, "left_anti")
            .withColumn(place, F.row_number().over(repeats)).where(F.col(place) == 1).select(docs.columns))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document: doc_id, fingerprint in hexadecimal, component_id."""
    groups = near_duplicate_groups(read_corpus(spark, root, "documents"))
    text = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return groups.select("doc_id", text.alias("fingerprint"), "component_id")
