"""Toxic passages as maximum-scoring segments of word scores.

A word's score is the log-odds that a text with it is toxic, against any text.  Its estimate
starts from that of its shorter beginning, as a Dirichlet prior, so inflected forms of a known
stem score like the stem.  Less a constant drift, scores are negative over ordinary
text, and a linear-time scan finds every maximal passage whose sum stands out.  Sums of the best
passages of clean texts follow an extreme-value distribution, which turns a passage's sum and
the text's length into its significance, and the significance into a probability.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logweave.llm.tables import id_remainder, keep, read_corpus, sample_of_each, unused_name
from logweave.llm.words import alphanumeric_words, utf8

# Toxic texts, and clean ones, from which scores and calibration are learned.
TRAINING_ROWS = 20_000

# Beginnings of a word, in bytes, from which its estimate is built up.
STEM_BYTES = (3, 4, 5, 6, 8)

# A beginning or word is scored on its own if at least this many toxic texts have it.
LEAST_TOXIC_TEXTS = 4

# Weight, in texts, of the estimate that a word inherits from its beginning.
PRIOR_TEXTS = 5.0

DRIFT = 1.0

# A passage counts if clean texts of the same length hold fewer than this many like it.
SIGNIFICANCE = 0.05

_REMEMBERED_WORDS = 300_000


def _stems(word: bytes) -> list[bytes]:
    """The word's beginnings, shortest first, then the whole word with an end mark."""
    return [*(word[:n] for n in STEM_BYTES if n < len(word)), word + b" "]


class WordScores(dict):
    """Score of a word by its longest known beginning; remembers a bounded number of words."""

    def __init__(self, stems: dict[bytes, float], drift: float = DRIFT):
        super().__init__()
        self.stems, self.drift = stems, drift

    def __missing__(self, word: bytes) -> float:
        odds = 0.0
        for stem in _stems(word):
            odds = self.stems.get(stem, odds)
        self[word] = odds - self.drift
        return odds - self.drift

    def of(self, words: list[bytes]) -> np.ndarray:
        if len(self) > _REMEMBERED_WORDS:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), float, len(words))


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """(first, stop, sum) of all maximal scoring segments, in linear time.

    Each has a positive sum and can be neither extended nor cut without losing; they are
    disjoint, and the best segment is among them.
    """
    before = np.concatenate([[0.0], np.cumsum(scores)])
    # Segments so far: first, stop, sum before and after, and the nearest one to the left
    # that has a smaller sum before it.
    found: list[tuple[int, int, float, float, int]] = []
    for i in np.flatnonzero(scores > 0).tolist():
        first, left, right = i, float(before[i]), float(before[i + 1])
        back = len(found) - 1
        while True:
            while back >= 0 and found[back][2] >= left:
                back = found[back][4]
            if back < 0 or found[back][3] >= right:
                break
            first, _, left, _, further = found[back]
            del found[back:]
            back = further
        found.append((first, i + 1, left, right, back))
    return [(first, stop, right - left) for first, stop, left, right, _ in found]


@dataclass
class ToxicityModel:
    """Stem scores with the calibration of passage sums."""

    stems: dict[bytes, float]
    scale: float = 1.0
    location: float = 0.0
    intercept: float = -2.0
    slope: float = 1.0

    def passages(self, scores: np.ndarray) -> list[tuple[int, int, float]]:
        """(first, stop, evidence) of each significant passage: evidence is -ln of the number of
        passages as good that a clean text of this length holds by chance."""
        length = np.log(max(len(scores), 1))
        judged = [(a, b, self.scale * (s - self.location) - length) for a, b, s in maximal_segments(scores)]
        return [x for x in judged if x[2] > -np.log(SIGNIFICANCE)]

    def probability(self, evidence: float) -> float:
        return float(1 / (1 + np.exp(-(self.intercept + self.slope * np.log1p(evidence)))))


def _stem_counts(texts: DataFrame) -> DataFrame:
    """(stem, toxic, clean): number of toxic and clean texts that hold each stem."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = (Counter(), Counter())
        for batch in batches:
            for toxic, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1))):
                seen[toxic].update({s for w in set(alphanumeric_words(text)) for s in _stems(w)})
        stems = list(seen[0] | seen[1])
        for i in range(0, len(stems), 50_000):
            part = stems[i:i + 50_000]
            yield pa.RecordBatch.from_arrays(
                [pa.array(part, pa.binary()), *(pa.array([seen[k][s] for s in part], pa.int64()) for k in (1, 0))],
                names=["stem", "toxic", "clean"])

    return (texts.mapInArrow(count, "stem binary, toxic long, clean long")
            .groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))


def _stem_scores(counts: list, toxic: int, clean: int) -> dict[bytes, float]:
    """Log-odds of each stem, its shorter beginning's toxic share being the prior.

    Toxic and clean shares are kept apart: the clean one of a stem that only toxic texts have can be
    too small to show in a difference from 1.
    """
    base = ((toxic + 0.5) / (toxic + clean + 1), (clean + 0.5) / (toxic + clean + 1))
    shares: dict[bytes, tuple[float, float]] = {}
    for stem, bad, good in sorted(((bytes(s), t, c) for s, t, c in counts), key=lambda x: len(x[0])):
        prior = base
        for shorter in _stems(stem.rstrip(b" ")):
            if shorter != stem and len(shorter) < len(stem):
                prior = shares.get(shorter, prior)
        texts = bad + good + PRIOR_TEXTS
        shares[stem] = ((bad + PRIOR_TEXTS * prior[0]) / texts, (good + PRIOR_TEXTS * prior[1]) / texts)
    odds = lambda share: float(np.log(share[0]) - np.log(share[1]))
    return {s: odds(x) - odds(base) for s, x in shares.items()}


def _fit_extremes(best: np.ndarray, words: np.ndarray) -> tuple[float, float]:
    """Scale and location of the Gumbel law of clean texts' best sums, given their lengths."""
    scale, length = 1.0, np.log(np.maximum(words, 1))
    for _ in range(20):
        spread = max(float(np.std(best - length / scale)), 0.3)
        scale = 0.5 * scale + 0.5 * np.pi / (np.sqrt(6) * spread)
    return float(scale), float(np.mean(best - length / scale) - np.euler_gamma / scale)


def _fit_probability(evidence: np.ndarray, toxic: np.ndarray, odds: float = 1.0) -> tuple[float, float]:
    """Intercept and slope of a logistic curve, by Newton's method with a weak prior.

    ``odds`` is by how much toxic texts are rarer, against clean ones, than in the sample.
    """
    x = np.column_stack([np.ones(len(evidence)), np.log1p(evidence)])
    w = np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ w))
        slope = x.T @ (toxic - p) - 0.1 * w
        w = w + np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + 0.1 * np.eye(2), slope)
    return float(w[0] + np.log(odds)), float(w[1])


def learn_toxicity(texts: DataFrame, toxic_column: str = "toxic", text_column: str = "text",
                   shares: dict[int, float] | None = None) -> ToxicityModel:
    """Model from a bounded sample of labelled texts: half give the scores, half the calibration.

    Labels are 0 or 1; rows with another label are left out, and repeated texts count once.
    Without toxic or clean texts nothing is taken for toxic.  ``shares`` tells which part of all texts
    with each label was sampled.  Word scores compare toxic with clean texts and don't depend on it;
    the probability is corrected by it.
    """
    label = F.col(toxic_column).cast("int")
    known = keep(texts.where(label.isin(0, 1)).select(label.alias("toxic"), text_column)
                 .groupBy(F.coalesce(text_column, F.lit("")).alias("text")).agg(F.max("toxic").alias("toxic"))
                 .select("toxic", "text", (F.pmod(F.xxhash64("text"), F.lit(2)) == 0).alias("scores")),
                 "toxicity-sample")
    first, second = known.where("scores").drop("scores"), known.where("not scores").drop("scores")
    sizes = dict(first.groupBy("toxic").count().collect())
    if not sizes.get(0) or not sizes.get(1):
        return ToxicityModel({})
    counts = _stem_counts(first).where(F.col("toxic") >= LEAST_TOXIC_TEXTS).collect()
    stems = _stem_scores(counts, sizes[1], sizes[0])
    shared = known.sparkSession.sparkContext.broadcast(stems)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordScores(shared.value)
        for batch in batches:
            rows = [words.of(alphanumeric_words(x)) for x in utf8(batch.column(1))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(x) for x in rows], pa.int64()),
                 pa.array([[s for _, _, s in maximal_segments(x)] for x in rows], pa.list_(pa.float64()))],
                names=["toxic", "words", "sums"])

    judged = second.mapInArrow(sums, "toxic int, words long, sums array<double>").collect()
    clean = [(max(s, default=0.0), n) for t, n, s in judged if not t]
    if not clean:
        return ToxicityModel(stems)
    model = ToxicityModel(stems, *_fit_extremes(*np.array(clean, float).T))
    odds = shares[0] / shares[1] if shares else 1.0
    evidence = []
    for _, n, s in judged:
        each = model.scale * (np.array(s) - model.location) - np.log(max(n, 1))
        evidence.append(float(each[each > -np.log(SIGNIFICANCE)].sum()))
    model.intercept, model.slope = _fit_probability(np.array(evidence), np.array([t for t, _, _ in judged]), odds)
    return model


_PASSAGES = T.ArrayType(T.StructType([
    T.StructField("first", T.LongType()), T.StructField("stop", T.LongType()),
    T.StructField("evidence", T.DoubleType())]))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_column: str = "text",
                   score_column: str = "score", passages_column: str = "passages") -> DataFrame:
    """``docs`` with the probability that each whole text is toxic, and its toxic passages.

    A passage is a range of words, first included and stop excluded, with its evidence.  A NULL
    text counts as empty: it has no passage and the score of any text without one.
    """
    schema = T.StructType([*docs.schema.fields, T.StructField(score_column, T.DoubleType()),
                           T.StructField(passages_column, _PASSAGES)])
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index(text_column)
    kind = pa.list_(pa.struct([("first", pa.int64()), ("stop", pa.int64()), ("evidence", pa.float64())]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        words = WordScores(known.stems)
        for batch in batches:
            found = [known.passages(words.of(alphanumeric_words(x))) for x in utf8(batch.column(at))]
            scores = [known.probability(sum(e for _, _, e in x)) for x in found]
            spans = [[{"first": a, "stop": b, "evidence": float(e)} for a, b, e in x] for x in found]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(scores, pa.float64()), pa.array(spans, kind)], names=schema.names)

    return docs.mapInArrow(score, schema)


def _document_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where(
        F.col("toxic").isin(0, 1) & (id_remainder("doc_id", 5) != 0))
    sample, shares = sample_of_each(known, "toxic", "doc_id", TRAINING_ROWS)
    return learn_toxicity(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"), shares=shares)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; a fifth of them is held out from learning."""
    docs = read_corpus(spark, root, "documents")
    model = _document_model(docs, read_corpus(spark, root, "labels"))
    held_out = F.coalesce(id_remainder("doc_id", 5) == 0, F.lit(False))
    return score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.size("passages").alias("n_passages"))


def drop_toxic(docs: DataFrame, labelled: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those more likely toxic than not, as learned from ``labelled`` texts."""
    score, passages = unused_name(docs, "toxicity"), unused_name(docs, "passages")
    found = score_toxicity(docs, _document_model(labelled, labels), "text", score, passages)
    return found.where(F.col(score) < 0.5).select(docs.columns)
