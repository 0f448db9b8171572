"""Benchmark passages in training documents, found through a positional inverted index.

The index is cut into segments.  A segment covers some whole documents and is one row: its
distinct words and, word by word, the sorted positions where each occurs.  Because a document
lies in one segment, searching needs no shuffle, and a stored index serves later benchmarks.

A phrase is looked up from its rarest word in the segment: that word's positions, less its
offset in the phrase, are the places where the phrase may start.  The next rarest word's list
is intersected with them, and so on.  With a tolerance, each word may lie that many places
from where the exact phrase would have it, which gives proximity matches.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logweave.llm.tables import keep, read_corpus, text_key, unused_name
from logweave.llm.words import alphanumeric_words, utf8

WINDOW_WORDS = 10
NEAR_PLACES = 3

# A segment is closed once its documents' texts reach this many bytes.
SEGMENT_BYTES = 4_000_000

# A benchmark is searched in blocks of at most this many bytes of text (or one longer item),
# so what is sent to the executors at a time is bounded.
BLOCK_BYTES = 8_000_000

_RANGES = T.ArrayType(T.StructType([T.StructField("first", T.LongType()), T.StructField("stop", T.LongType())]))


def build_index(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                segment_bytes: int = SEGMENT_BYTES) -> DataFrame:
    """One row per index segment over all words of ``docs``, to be stored before it is searched.

    ``ids`` and ``starts`` list the segment's documents and the position of each one's first
    word; one position between two documents stays free, so no phrase runs across them.
    ``words`` holds the distinct words, and ``ends`` where each one's part of ``positions`` stops
    (little-endian 32-bit numbers).  A NULL text has no words.
    """
    kind = docs.schema[id_column].dataType
    schema = T.StructType([
        T.StructField("segment", T.StringType()), T.StructField("ids", T.ArrayType(kind)), T.StructField("starts", T.BinaryType()),
        T.StructField("words", T.BinaryType()), T.StructField("ends", T.BinaryType()),
        T.StructField("positions", T.BinaryType())])

    def segment(ids: list, texts: list[bytes], id_type: pa.DataType) -> pa.RecordBatch:
        known: dict[bytes, int] = {}
        numbers: list[int] = []
        starts = [0]
        for text in texts:
            numbers += [known.setdefault(w, len(known)) for w in alphanumeric_words(text)]
            numbers.append(-1)
            starts.append(len(numbers))
        word = np.array(numbers, np.int32)
        order = np.argsort(word, kind="stable")[len(texts):]
        ends = np.cumsum(np.bincount(word[order], minlength=len(known)))
        blobs = (np.array(starts, "<i4").tobytes(), b" ".join(known), ends.astype("<i4").tobytes(),
                 order.astype("<i4").tobytes())
        columns = [pa.array([uuid.uuid4().hex]), pa.array([ids], pa.list_(id_type)),
                   *(pa.array([x], pa.binary()) for x in blobs)]
        return pa.RecordBatch.from_arrays(columns, names=schema.names)

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, size = [], [], 0
            for key, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1))):
                ids.append(key)
                texts.append(text)
                size += len(text)
                if size >= segment_bytes:
                    yield segment(ids, texts, batch.column(0).type)
                    ids, texts, size = [], [], 0
            if ids:
                yield segment(ids, texts, batch.column(0).type)

    return docs.select(id_column, text_column).mapInArrow(segments, schema)


class Phrases:
    """The windows of a block of benchmark items, ready to be looked up in a segment."""

    def __init__(self, items: list[tuple[int, bytes]], window_words: int):
        self.words: dict[bytes, int] = {}
        rows: dict[tuple[int, ...], list[int]] = {}
        for item, text in items:
            ids = [self.words.setdefault(w, len(self.words)) for w in alphanumeric_words(text)]
            size = min(window_words, len(ids))
            for i in range(len(ids) - size + 1 if ids else 0):
                rows.setdefault(tuple(ids[i:i + size]), []).append(item)
        self.items = [np.unique(x) for x in rows.values()]
        by_size: dict[int, list[int]] = {}
        phrases = list(rows)
        for i, phrase in enumerate(phrases):
            by_size.setdefault(len(phrase), []).append(i)
        self.groups = [(np.array(rows_), np.array([phrases[i] for i in rows_]))
                       for rows_ in by_size.values()]


class Segment:
    """A segment's position lists for the words of some phrases."""

    def __init__(self, row: dict, words: dict[bytes, int]):
        self.starts = np.frombuffer(row["starts"], "<i4").astype(np.int64)
        ends = np.frombuffer(row["ends"], "<i4").astype(np.int64)
        positions = np.frombuffer(row["positions"], "<i4").astype(np.int64)
        held = [(words[w], i) for i, w in enumerate(row["words"].split()) if w in words]
        self.first = np.zeros(len(words), np.int64)
        self.count = np.zeros(len(words), np.int64)
        self.span = int(self.starts[-1]) + 1
        held.sort()
        parts, at = [], 0
        for word, i in held:
            part = positions[ends[i - 1] if i else 0:ends[i]]
            self.first[word], self.count[word] = at, len(part)
            parts.append(part + word * self.span)
            at += len(part)
        # One sorted list for all words: word number times span, plus position.
        self.keys = np.concatenate(parts) if parts else np.zeros(0, np.int64)

    def occurrences(self, phrases: np.ndarray, near: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(phrase number, start, document) of every place where a phrase of one length occurs.

        ``near`` is the number of places by which each word may be off, within the document.  Starts then count from
        the rarest word, which is taken to be in its place.
        """
        count = self.count[phrases]
        whole = np.flatnonzero(count.min(axis=1) > 0)
        rarest_first = np.argsort(count[whole], axis=1, kind="stable")
        anchor = rarest_first[:, 0]
        word = phrases[whole, anchor]
        n = self.count[word]
        row = np.repeat(np.arange(len(whole)), n)
        place = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(self.first[word], n)
        start = self.keys[place] - word[row] * self.span - anchor[row]
        doc = np.searchsorted(self.starts, start + anchor[row], "right") - 1
        if not near:
            row, start, doc = (x[start >= 0] for x in (row, start, doc))
        for step in range(1, phrases.shape[1]):
            if not len(row):
                break
            offset = rarest_first[row, step]
            base = phrases[whole[row], offset] * self.span
            aim = start + offset
            low = base + np.maximum(aim - near, self.starts[doc])
            at = np.searchsorted(self.keys, low)
            found = np.take(self.keys, at, mode="clip") if len(self.keys) else low - 1
            kept = (at < len(self.keys)) & (found >= low) & (found <= base + aim + near)
            kept &= found < base + self.starts[doc + 1]
            row, start, doc = row[kept], start[kept], doc[kept]
        return whole[row], start, doc


def _merged(starts: np.ndarray, stops: np.ndarray) -> list[dict[str, int]]:
    """Disjoint ranges that cover the same places."""
    order = np.argsort(starts, kind="stable")
    starts, stops = starts[order], np.maximum.accumulate(stops[order])
    new = np.flatnonzero(np.append(True, starts[1:] > stops[:-1]))
    last = np.append(new[1:], len(stops)) - 1
    return [{"first": a, "stop": b} for a, b in zip(starts[new].tolist(), stops[last].tolist())]


def _search_segment(row: dict, phrases: Phrases, near: int) -> tuple[list, list, list, list]:
    """Per document of the segment: its words, ranges hit, items found and items nearly found."""
    segment = Segment(row, phrases.words)
    docs = len(row["ids"])
    hits: list[list] = [[] for _ in range(docs)]
    items: list[set] = [set() for _ in range(docs)]
    close: list[set] = [set() for _ in range(docs)]
    for numbers, words in phrases.groups:
        size = words.shape[1]
        phrase, start, doc = segment.occurrences(words)
        for d in np.unique(doc):
            own = doc == d
            hits[d].append((start[own] - segment.starts[d], size))
            items[d].update(x for i in np.unique(phrase[own]) for x in phrases.items[numbers[i]].tolist())
        if near:
            phrase, _, doc = segment.occurrences(words, near)
            for d, i in set(zip(doc.tolist(), phrase.tolist())):
                close[d].update(phrases.items[numbers[i]].tolist())
    ranges = [_merged(np.concatenate([s for s, _ in h]), np.concatenate([s + n for s, n in h]))
              if h else [] for h in hits]
    words = (np.diff(segment.starts) - 1).tolist()
    return words, ranges, [sorted(x) for x in items], [sorted(x) for x in close]


def _blocks(benchmark: DataFrame, id_column: str, text_column: str,
            block_bytes: int) -> Iterator[list[tuple[int, bytes]]]:
    """The benchmark's items in blocks of bounded size."""
    block, size = [], 0
    for item, text in benchmark.select(id_column, F.encode(text_column, "UTF-8")).toLocalIterator():
        if item is None or text is None:
            continue
        if block and size + len(text) > block_bytes:
            yield block
            block, size = [], 0
        block.append((item, bytes(text)))
        size += len(text)
    yield block


def find_passages(index: DataFrame, benchmark: DataFrame, item_column: str = "item_id",
                  text_column: str = "text", window_words: int = WINDOW_WORDS,
                  near: int = NEAR_PLACES, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Per document of a stored ``index``: the passages that it shares with benchmark items.

    A window is ``window_words`` consecutive words of an item, or all words of a shorter one.

    * ``doc_id``: the document's id; ``n_words``: its words
    * ``ranges``: the word ranges that occurring windows cover, first included, stop excluded
    * ``items``: ids of the items with a window in it
    * ``near_items``: ids of the items with a window whose words all lie within ``near`` places
      of where the exact window would have them; with ``near=0``, none are looked for

    Items with a NULL id or text, or without words, match nothing.  Item ids are whole numbers.
    """
    context = index.sparkSession.sparkContext
    parts = []
    for block in _blocks(benchmark, item_column, text_column, block_bytes):
        phrases = context.broadcast(Phrases(block, window_words))
        parts.append(_search(index, phrases, near))
    if len(parts) == 1:
        return parts[0].drop("segment", "place")
    found = parts[0]
    for part in parts[1:]:
        found = found.union(part)
    together = lambda c: F.flatten(F.collect_list(c))  # at most one entry for each block
    return found.groupBy("segment", "place").agg(
        F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"),
        together("ranges").alias("ranges"), F.array_distinct(together("items")).alias("items"),
        F.array_distinct(together("near_items")).alias("near_items")).drop("segment", "place")


def _search(index: DataFrame, phrases: Broadcast, near: int) -> DataFrame:
    schema = T.StructType([
        T.StructField("segment", T.StringType()), T.StructField("place", T.LongType()),
        T.StructField("doc_id", index.schema["ids"].dataType.elementType),
        T.StructField("n_words", T.LongType()), T.StructField("ranges", _RANGES),
        T.StructField("items", T.ArrayType(T.LongType())),
        T.StructField("near_items", T.ArrayType(T.LongType()))])
    arrow = [pa.string(), pa.int64(), None, pa.int64(),
             pa.list_(pa.struct([("first", pa.int64()), ("stop", pa.int64())])),
             pa.list_(pa.int64()), pa.list_(pa.int64())]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                one = batch.slice(i, 1)
                ids = one.column(one.schema.get_field_index("ids")).flatten()
                row = one.to_pylist()[0]
                words, ranges, items, close = _search_segment(row, phrases.value, near)
                columns = [[row["segment"]] * len(ids), range(len(ids)), ids, words, ranges, items, close]
                yield pa.RecordBatch.from_arrays(
                    [x if kind is None else pa.array(x, kind) for x, kind in zip(columns, arrow)],
                    names=schema.names)

    return index.mapInArrow(rows, schema)


def contamination(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id",
                  text_column: str = "text", window_words: int = WINDOW_WORDS,
                  near: int = NEAR_PLACES) -> DataFrame:
    """Per row of ``docs``: its id as ``doc_id``, ``n_words``, ``n_hit`` (words inside any
    occurrence of a benchmark window), ``items`` and ``near_items``, as ``find_passages`` has them."""
    index = keep(build_index(docs, id_column, text_column), "positional-index")
    found = find_passages(index, benchmark, window_words=window_words, near=near)
    # Ranges in order; each adds what lies beyond the places covered so far.
    covered = F.aggregate(
        F.array_sort("ranges"), F.struct(F.lit(0).cast("long").alias("stop"), F.lit(0).cast("long").alias("hit")),
        lambda done, r: F.struct(
            F.greatest(done["stop"], r["stop"]).alias("stop"),
            (done["hit"] + F.greatest(F.lit(0).cast("long"), r["stop"] - F.greatest(done["stop"], r["first"]))).alias("hit")),
        lambda done: done["hit"])
    return found.select("doc_id", "n_words", covered.alias("n_hit"), "items", "near_items")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` without those that hold a benchmark window.

    Rows are told apart by their text's hash, so ids may be NULL or repeated.
    """
    key = unused_name(docs, "text_key")
    keyed = docs.withColumn(key, text_key(text_column))
    hit = contamination(keyed, benchmark, key, text_column, near=0).where("n_hit > 0")
    return keyed.join(hit.select(F.col("doc_id").alias(key)).distinct(), key, "left_anti").select(docs.columns)


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """For every document, how much of it lies in benchmark passages, and of which items.

    ``items_sha256`` is the SHA-256 of the items' ids, sorted as text and joined by commas.
    """
    found = contamination(read_corpus(spark, root, "documents"), read_corpus(spark, root, "benchmark"))
    ids = F.concat_ws(",", F.array_sort(F.col("items").cast("array<string>")))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(ids, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"))
