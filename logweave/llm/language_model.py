"""Scoring texts with a log-bilinear neural language model.

The model predicts a word from the two before it.  It first predicts a symbol: each of the 768 most
frequent words is one, and all others fall into classes of words with like endings.  Then it predicts
the word within its class, where every word that the corpus holds three times or more has a vector
of its own, up to a bound on memory.  Rarer words share one vector in each class, and their
corpus counts.  So what the model knows grows with the words of the corpus.

Each of the two words before has a context vector; their sum is compared with the vectors of what
may follow, and a bias is added.  All of it is trained in numpy by noise-contrastive estimation, on
every task's own share of the corpus, and the tasks' weights are averaged.

Probabilities are exactly normalised by matrix products.  With two context words, that over symbols
is one table: ``Z[a, b] = sum_w exp(first[a, w]) * exp(second[b, w] + bias[w])``.  Within classes, the contexts
of a batch of texts are multiplied with each class's words.
"""

from __future__ import annotations

import secrets
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logweave.llm.tables import bounded_sample, id_remainder, keep, read_corpus
from logweave.llm.words import spaced_words, utf8

# Stands for the end of a text; no word holds a space.
END = b" "

FREQUENT_WORDS = 768

# Classes have this many words, and more once there are CLASSES of them.
CLASS_WORDS = 64
CLASSES = 512

DIMENSIONS = 32
NOISE_WORDS = 64
NOISE_RATIO = 16
BATCH_WORDS = 4096
LEARNING_RATE = 0.1

# Within classes: the rate, and the squared steps that a word's vector is taken to have made before its
# first one, so that a few occurrences don't move it far.
CLASS_RATE = 0.1
CLASS_STEPS = 1.0

# Texts from which the shared starting weights are learned before all tasks go on from them.
WARM_UP_TEXTS = 2_000

# Words with vectors of their own: those with this many occurrences or more, of at most so many bytes,
# and of these the most frequent.  Every worker holds them, in about 50 MB.  The counts of all
# other words are joined.
LEAST_COUNT = 3
HELD_BYTES = 64
HELD_WORDS = 200_000

# Different words that a counting task gathers before it passes their counts on.
_COUNTED_WORDS = 400_000


def count_words(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """(word, n) for every word of ``docs``, with one ``END`` for each text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for text in utf8(batch.column(0)):
                seen.update(spaced_words(text))
                if len(seen) > _COUNTED_WORDS:
                    yield from table(seen)
                    seen.clear()
            seen[END] += batch.num_rows
        yield from table(seen)

    def table(seen: Counter) -> Iterator[pa.RecordBatch]:
        words = list(seen)
        for i in range(0, len(words), 50_000):
            part = words[i:i + 50_000]
            yield pa.RecordBatch.from_arrays([pa.array(part, pa.binary()), pa.array([seen[w] for w in part], pa.int64())],
                                             names=["word", "n"])

    return docs.select(text_column).mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """The corpus's words as every task needs them; bounded by ``HELD_WORDS``.

    ``held`` has the counts of words with their own vectors: first the ``frequent`` ones, then the others by
    their letters from last to first, ``width`` to a class.  A word's number is its place in ``held``;
    that of a rarer word is the number of held words plus its class.
    """

    tokens: int
    words: int
    held: dict[bytes, int]
    frequent: int
    width: int
    bounds: list[bytes] = field(init=False)
    rare_tokens: np.ndarray = field(init=False)
    rare_words: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        self.bounds = [w[::-1] for w in list(self.held)[self.frequent + self.width::self.width]]
        self.rare_tokens, self.rare_words = np.zeros(self.classes), np.zeros(self.classes)

    @property
    def classes(self) -> int:
        return len(self.bounds) + 1

    def class_of(self, word: bytes) -> int:
        return bisect_right(self.bounds, word[::-1])

    def counts(self) -> np.ndarray:
        return np.fromiter(self.held.values(), float, len(self.held))

    def symbols(self) -> np.ndarray:
        """Symbol of each word number."""
        held = np.arange(len(self.held))
        held[self.frequent:] = self.frequent + (held[self.frequent:] - self.frequent) // self.width
        return np.append(held, self.frequent + np.arange(self.classes))

    def members(self) -> np.ndarray:
        """Place within its class of each word number; a class's rarer words come last, as one."""
        held = (np.arange(len(self.held)) - self.frequent) % self.width
        return np.append(held, np.full(self.classes, self.width))

    def share(self) -> np.ndarray:
        """Smoothed share of each symbol among all words."""
        counts = np.append(self.counts(), self.rare_tokens)
        counts = np.bincount(self.symbols(), counts, self.frequent + self.classes) + 0.5
        return counts / counts.sum()

    def class_shares(self) -> np.ndarray:
        """Smoothed share of each member of each class; 0 where the last class has fewer."""
        shares = np.zeros((self.classes, self.width + 1))
        inside = slice(self.frequent, None)
        counts = np.append(self.counts(), self.rare_tokens) + 0.5
        shares[self.symbols()[inside] - self.frequent, self.members()[inside]] = counts[inside]
        return shares / shares.sum(axis=1, keepdims=True)


class Numbers(dict):
    """Number of a word; remembers a bounded number of rarer words."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__(zip(vocabulary.held, range(len(vocabulary.held))))
        self.vocabulary = vocabulary
        self.most = len(self) + _COUNTED_WORDS // 4

    def __missing__(self, word: bytes) -> int:
        number = len(self.vocabulary.held) + self.vocabulary.class_of(word)
        if len(self) < self.most:
            self[word] = number
        return number

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))


def read_vocabulary(counts: DataFrame) -> Vocabulary:
    """The vocabulary from stored word counts."""
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    # Counts in steps of a few percent; the highest steps that together hold few enough words.
    short = (counts.where((F.length("word") <= HELD_BYTES) & (F.col("n") >= LEAST_COUNT))
             .withColumn("step", F.floor(F.log2("n") * 16)))
    least, room = float("inf"), HELD_WORDS
    for step, different in sorted(short.groupBy("step").count().collect(), reverse=True):
        if different > room:
            break
        least, room = step, room - different
    top = short.where(F.col("step") >= least).select("word", "n").collect()
    known = {bytes(w): n for w, n in sorted(top, key=lambda x: (-x[1], bytes(x[0])))}
    ends = known.pop(END, None)
    if ends is None:
        ends = (counts.where(F.col("word") == F.lit(END)).first() or (END, 0))[1]
    frequent = list(known)[:FREQUENT_WORDS - 1]
    others = sorted(list(known)[FREQUENT_WORDS - 1:], key=lambda w: w[::-1])
    vocabulary = Vocabulary(total[0], total[1], {END: ends} | {w: known[w] for w in [*frequent, *others]},
                            len(frequent) + 1, max(CLASS_WORDS, -(-len(others) // CLASSES)))
    for number, tokens, words in _rare_sums(counts, vocabulary).collect():
        vocabulary.rare_tokens[number], vocabulary.rare_words[number] = tokens, words
    return vocabulary


def _rare_sums(counts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """(class, tokens, words) of the words without their own vectors."""
    shared = counts.sparkSession.sparkContext.broadcast(vocabulary)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        sums = np.zeros((2, known.classes), np.int64)
        for batch in batches:
            for word, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if word not in known.held:
                    sums[:, known.class_of(word)] += (n, 1)
        yield pa.RecordBatch.from_arrays([pa.array(range(known.classes), pa.int32()), *map(pa.array, sums)],
                                         names=["class", "tokens", "words"])

    return (counts.select("word", "n").mapInArrow(add, "class int, tokens long, words long")
            .groupBy("class").agg(F.sum("tokens"), F.sum("words")))


class LogBilinear:
    """Context vectors of the last word and the one before it, word vectors and biases.

    Each vector and bias also has the sum of its squared steps so far, which shortens later ones.
    """

    def __init__(self, share: np.ndarray, weights: np.ndarray | None = None):
        size = len(share)
        if weights is None:
            weights = np.random.default_rng(11).normal(0, 0.1, (size, 3 * DIMENSIONS + 5))
            weights[:, -5] = np.log(share)
            weights[:, -4:] = 1e-3
        weights = weights.astype(np.float32)
        self.last, self.before, self.word = (
            weights[:, i * DIMENSIONS:(i + 1) * DIMENSIONS].copy() for i in range(3))
        self.bias = weights[:, -5].copy()
        self.steps = weights[:, -4:].T.copy()
        # Noise is drawn by the root of the shares: rare words come up often enough to be learned.
        noise = np.sqrt(share) / np.sqrt(share).sum()
        self.drawn = np.cumsum(noise)
        self.expected = np.log(NOISE_RATIO * noise).astype(np.float32)

    def weights(self) -> np.ndarray:
        return np.column_stack([self.last, self.before, self.word, self.bias, self.steps.T])

    def learn(self, words: np.ndarray, last: np.ndarray, before: np.ndarray,
              draw: np.random.Generator) -> None:
        """One step of noise-contrastive estimation: tell the words from noise words."""
        size = len(self.bias)
        noise = np.minimum(np.searchsorted(self.drawn, draw.random(NOISE_WORDS)), size - 1)
        context = self.last[last] + self.before[before]
        true_words, noise_words = self.word[words], self.word[noise]
        offset = self.bias - self.expected
        true = np.einsum("ij,ij->i", context, true_words) + offset[words]
        false = context @ noise_words.T + offset[noise]
        # How far each is from being told apart; the noise words stand for NOISE_RATIO draws.
        up = 1 / (1 + np.exp(np.clip(true, -60, 60)))
        down = np.float32(NOISE_RATIO / NOISE_WORDS) / (1 + np.exp(-np.clip(false, -60, 60)))
        pull = up[:, None] * true_words - down @ noise_words
        toward = _sum_rows(size, words, up[:, None] * context)
        np.subtract.at(toward, noise, down.T @ context)
        slopes = (_sum_rows(size, last, pull), _sum_rows(size, before, pull), toward)
        for vectors, slope, steps in zip((self.last, self.before, self.word), slopes, self.steps):
            steps += (slope ** 2).mean(axis=1)
            vectors += LEARNING_RATE * slope / np.sqrt(steps)[:, None]
        slope = np.bincount(words, up, size) - np.bincount(noise, down.sum(axis=0), size)
        self.steps[3] += slope ** 2
        self.bias += (LEARNING_RATE * slope / np.sqrt(self.steps[3])).astype(np.float32)


class ClassWords:
    """Vectors of the words within each class, which raise or lower their shares of it by context.

    Contexts are those of the shared starting weights and stay as they are.  So every task learns
    against the same ones, and the average of what tasks learned is sound.
    """

    def __init__(self, vocabulary: Vocabulary, start: np.ndarray, vectors: np.ndarray | None = None):
        share = vocabulary.share()
        model = LogBilinear(share, start)
        last, before = (x - share @ x for x in (model.last, model.before))
        size = np.sqrt((share @ (last ** 2 + before ** 2)).mean()) + 1e-6
        self.last, self.before = (last / size).astype(np.float32), (before / size).astype(np.float32)
        self.shares = vocabulary.class_shares()
        if vectors is None:
            vectors = np.zeros((*self.shares.shape, DIMENSIONS), np.float32)
        self.vectors = vectors
        self.steps = np.full(self.shares.shape, CLASS_STEPS, np.float32)
        self.seen = np.zeros(self.shares.shape, np.float32)
        self.drawn = np.cumsum(self.shares, axis=1)
        with np.errstate(divide="ignore"):
            self.bias = np.log(self.shares).astype(np.float32)

    def learn(self, classes: np.ndarray, members: np.ndarray, last: np.ndarray, before: np.ndarray,
              draw: np.random.Generator) -> None:
        """One step of noise-contrastive estimation in each class: tell its words from noise words of the class."""
        for number, at in _groups(classes):
            vectors, context = self.vectors[number], self.last[last[at]] + self.before[before[at]]
            noise = np.minimum(np.searchsorted(self.drawn[number], draw.random(NOISE_WORDS)), len(vectors) - 1)
            true = np.einsum("ij,ij->i", context, vectors[members[at]])
            false = context @ vectors[noise].T
            up = 1 / (1 + np.exp(np.clip(true, -60, 60)) / NOISE_RATIO)
            down = np.float32(NOISE_RATIO / NOISE_WORDS) / (1 + NOISE_RATIO * np.exp(-np.clip(false, -60, 60)))
            slope = np.zeros_like(vectors)
            np.add.at(slope, members[at], up[:, None] * context)
            np.subtract.at(slope, noise, down.T @ context)
            self.steps[number] += (slope ** 2).mean(axis=1)
            vectors += CLASS_RATE * slope / np.sqrt(self.steps[number])[:, None]
            self.seen[number] += np.bincount(members[at], minlength=len(vectors))
            self.seen[number] += np.bincount(noise, down.sum(axis=0), len(vectors))

    def chances(self, classes: np.ndarray, members: np.ndarray, last: np.ndarray, before: np.ndarray) -> np.ndarray:
        """Log-probability of each member within its class, given the two symbols before it."""
        found = np.empty(len(classes), np.float32)
        for number, at in _groups(classes):
            context = self.last[last[at]] + self.before[before[at]]
            all_members = context @ self.vectors[number].T + self.bias[number]
            found[at] = all_members[np.arange(len(at)), members[at]] - np.log(np.exp(all_members).sum(axis=1))
        return found


def _groups(numbers: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each different number with its places."""
    order = np.argsort(numbers.astype(np.uint16), kind="stable")
    ordered = numbers[order]
    first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])) if len(order) else []
    for begin, end in zip(first, [*first[1:], len(order)]):
        yield int(ordered[begin]), order[begin:end]


def _sum_rows(size: int, at: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Sum of the rows with each place, for places below ``size``."""
    order = np.argsort(at.astype(np.uint16), kind="stable")
    places = at[order]
    first = np.flatnonzero(np.append(True, places[1:] != places[:-1]))
    total = np.zeros((size, rows.shape[1]), np.float32)
    total[places[first]] = np.add.reduceat(rows[order], first, axis=0)
    return total


def _contexts(symbols: np.ndarray, end: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The symbols of texts that each close with ``end``, and the two before each; a text
    starts as if two ends came before it."""
    last = np.append(end, symbols[:-1])
    before = np.where(last == end, end, np.append(end, last[:-1]))
    return symbols, last, before


# Symbols whose weights are averaged together; a class's words are, too.
_BLOCK_SYMBOLS = 64


def _train(docs: DataFrame, text_column: str, vocabulary, start) -> tuple[np.ndarray, np.ndarray]:
    """Averages of the weights that the tasks reach on their own texts: of symbols, and of the words in classes.

    Symbols count by a task's number of words, words within classes by how often the task met them.
    Without shared starting weights, no words within classes are learned.
    """

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary.value
        model, numbers = LogBilinear(known.share(), start.value), Numbers(known)
        inside = None if start.value is None else ClassWords(known, start.value)
        symbols, members = known.symbols(), known.members()
        draw, done, waiting, held = np.random.default_rng(5), 0, [], 0

        def step() -> int:
            words = np.concatenate(waiting)
            contexts = _contexts(symbols[words])
            order = draw.permutation(len(words))
            for i in range(0, len(order), BATCH_WORDS):
                model.learn(*(x[order[i:i + BATCH_WORDS]] for x in contexts), draw)
            if inside is not None:
                at = order[words[order] >= known.frequent]
                inside.learn(contexts[0][at] - known.frequent, members[words[at]], contexts[1][at], contexts[2][at], draw)
            return len(words)

        for batch in batches:
            for text in utf8(batch.column(0)):
                waiting.append(numbers.of([*spaced_words(text), END]))
                held += len(waiting[-1])
                if held >= 64 * BATCH_WORDS:
                    done += step()
                    waiting, held = [], 0
        if waiting:
            done += step()
        if done:
            weights = model.weights()
            for i in range(0, len(weights), _BLOCK_SYMBOLS):
                part = weights[i:i + _BLOCK_SYMBOLS]
                yield block(-1 - i, part.astype(np.float32), np.full(len(part), done))
            for i in np.flatnonzero(inside.seen.any(axis=1)) if inside is not None else ():
                yield block(i, inside.vectors[i].astype(np.float16), inside.seen[i])

    def block(number: int, rows: np.ndarray, seen: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([number], pa.int32()), pa.array([rows.tobytes()], pa.binary()),
             pa.array([seen.astype(np.float32).tobytes()], pa.binary())], names=["block", "rows", "seen"])

    def average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, list[np.ndarray]] = {}
        for batch in batches:
            for number, rows, seen in zip(*(c.to_pylist() for c in batch.columns)):
                weight = np.frombuffer(seen, np.float32).astype(float)[:, None]
                rows = np.frombuffer(rows, np.float32 if number < 0 else np.float16).reshape(len(weight), -1)
                total = sums.setdefault(number, [np.zeros(rows.shape), np.zeros(weight.shape)])
                total[0] += rows * weight
                total[1] += weight
        for number, (total, weight) in sums.items():
            yield block(number, (total / np.maximum(weight, 1e-9)).astype(np.float32), weight)

    schema = "block int, rows binary, seen binary"
    found = {r.block: np.frombuffer(r.rows, np.float32) for r in docs.select(text_column).mapInArrow(fit, schema)
             .repartition("block").mapInArrow(average, schema).select("block", "rows").collect()}
    known = vocabulary.value
    weights = start.value if start.value is not None else LogBilinear(known.share()).weights()
    vectors = np.zeros((known.classes, known.width + 1, DIMENSIONS), np.float32)
    if found:
        weights = np.concatenate([found[b] for b in sorted(found, reverse=True) if b < 0]).reshape(weights.shape)
    for number, rows in found.items():
        if number >= 0:
            vectors[number] = rows.reshape(vectors.shape[1:])
    return weights, vectors


@dataclass
class Weights:
    """What the model learned: the shared starting weights, those of symbols, and vectors of words within classes."""

    start: np.ndarray
    symbols: np.ndarray
    words: np.ndarray


def train_model(docs: DataFrame, vocabulary: Vocabulary, id_column: str = "doc_id",
                text_column: str = "text") -> Weights:
    """Weights learned from all of ``docs``, after a warm-up on a bounded sample."""
    context = docs.sparkSession.sparkContext
    shared = context.broadcast(vocabulary)
    sample = bounded_sample(docs, id_column, WARM_UP_TEXTS, text_column).select(text_column).coalesce(1)
    start, _ = _train(sample, text_column, shared, context.broadcast(None))
    return Weights(start, *_train(docs, text_column, shared, context.broadcast(start)))


class Scorer:
    """Tables from which texts' log10 probabilities are read."""

    def __init__(self, vocabulary: Vocabulary, weights: Weights):
        model = LogBilinear(vocabulary.share(), weights.symbols)
        self.first = model.last @ model.word.T
        self.second = model.before @ model.word.T + model.bias
        self.norm = np.log(np.exp(self.first) @ np.exp(self.second).T)
        self.inside = ClassWords(vocabulary, weights.start, weights.words)
        self.numbers, self.vocabulary = Numbers(vocabulary), vocabulary
        self.symbols, self.members = vocabulary.symbols(), vocabulary.members()
        self.counts = np.append(vocabulary.counts(), np.zeros(vocabulary.classes))
        # A held word's count; those of rarer words are added later.
        self.log_counts = np.where(np.arange(len(self.counts)) < len(vocabulary.held), np.log10(self.counts + 0.5), 0.0)
        self.base_norm = np.log10(vocabulary.tokens + 0.5 * (vocabulary.words + 1))
        # A rarer word's share of its class's rarer words is (its count + 0.5) over this.
        self.rare_norm = np.log10(vocabulary.rare_tokens + 0.5 * (vocabulary.rare_words + 1))

    def chances(self, numbers: np.ndarray) -> np.ndarray:
        """Log10 probability of each word of texts that each close with ``END``; that of a rarer
        word still lacks log10(count + 0.5)."""
        frequent = self.vocabulary.frequent
        symbols, last, before = _contexts(self.symbols[numbers])
        chance = (self.first[last, symbols] + self.second[before, symbols] - self.norm[last, before]).astype(float)
        at = np.flatnonzero(numbers >= frequent)
        chance[at] += self.inside.chances(symbols[at] - frequent, self.members[numbers[at]], last[at], before[at])
        chance /= np.log(10)
        rare = np.flatnonzero(numbers >= len(self.vocabulary.held))
        chance[rare] -= self.rare_norm[symbols[rare] - frequent]
        return chance

    def score(self, texts: list[bytes]) -> Iterator[tuple[int, int, float, float, list[bytes]]]:
        """(words, known among the held, base score, model score, words whose count isn't held) of each text.

        Both scores still lack log10(count + 0.5) of the words not held.
        """
        waiting: list[bytes] = []
        begins: list[int] = []
        for text in texts:
            begins.append(len(waiting))
            waiting += spaced_words(text)
            waiting.append(END)
            if len(waiting) >= 64 * BATCH_WORDS:
                yield from self._sums(waiting, begins)
                waiting, begins = [], []
        if waiting:
            yield from self._sums(waiting, begins)

    def _sums(self, words: list[bytes], begins: list[int]) -> Iterator[tuple]:
        numbers = self.numbers.of(words)
        lengths = np.diff([*begins, len(words)])
        base = np.add.reduceat(self.log_counts[numbers], begins) - lengths * self.base_norm
        known = np.add.reduceat((self.counts[numbers] > 0).astype(int), begins)
        model = np.add.reduceat(self.chances(numbers), begins)
        rare = np.flatnonzero(numbers >= len(self.vocabulary.held))
        cuts = np.searchsorted(rare, [*begins, len(words)])
        rest = [words[i] for i in rare]
        for i in range(len(begins)):
            yield int(lengths[i]), int(known[i]), float(base[i]), float(model[i]), rest[cuts[i]:cuts[i + 1]]


def score_texts(docs: DataFrame, counts: DataFrame, vocabulary: Vocabulary, weights: Weights,
                id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, n_tokens, n_known, base_score, score) of every row of ``docs``.

    Scores are log10 probabilities of the whole text with its end: ``base_score`` by the words'
    smoothed shares of the corpus alone, ``score`` by the model.  ``n_known`` counts the words that
    the corpus holds.  A NULL text is scored as an empty one.  Rare words' counts come from a
    join with ``counts``.  They are not frequent, except words of over ``HELD_BYTES`` bytes, whose rows adaptive
    execution splits.
    """
    context = docs.sparkSession.sparkContext
    shared = context.broadcast((vocabulary, weights))
    schema = T.StructType([
        docs.schema[id_column], T.StructField("batch", T.LongType()), T.StructField("place", T.IntegerType()),
        T.StructField("n_tokens", T.LongType()), T.StructField("held_known", T.LongType()),
        T.StructField("base", T.DoubleType()), T.StructField("model", T.DoubleType()),
        T.StructField("rest", T.ArrayType(T.BinaryType()))])
    kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.binary())]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(*shared.value)
        for batch in batches:
            found = zip(*scorer.score(utf8(batch.column(1))))
            columns = list(found) or [[]] * len(kinds)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([secrets.randbits(63)] * batch.num_rows, pa.int64()),
                 pa.array(range(batch.num_rows), pa.int32()),
                 *(pa.array(x, kind) for x, kind in zip(columns, kinds))], names=schema.names)

    scored = keep(docs.select(id_column, text_column).mapInArrow(score, schema), "text-scores")
    rare = scored.select("batch", "place", F.explode("rest").alias("word"))
    known = rare.join(counts.select("word", "n"), "word", "left")
    rest = known.groupBy("batch", "place").agg(
        F.count("n").alias("rare_known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare"))
    missing = F.coalesce("rare", F.lit(0.0))
    return scored.join(rest, ["batch", "place"], "left").select(
        id_column, "n_tokens", (F.col("held_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        (F.col("base") + missing).alias("base_score"), (F.col("model") + missing).alias("score"))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score of every document by a model of four fifths of them; the others are held out."""
    docs = read_corpus(spark, root, "documents").select("doc_id", "text")
    held_out: Column = F.coalesce(id_remainder("doc_id", 5) == 1, F.lit(False))
    learned = docs.where(~held_out)
    counts = keep(count_words(learned), "word-counts")
    vocabulary = read_vocabulary(counts)
    scores = score_texts(docs, counts, vocabulary, train_model(learned, vocabulary))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                         F.lit(vocabulary.tokens).cast("long").alias("train_tokens"), "base_score", "score")
