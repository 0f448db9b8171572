"""Language of a text from hyperdimensional letter profiles.

Every letter has a random vector of +1 and -1.  A run of three letters is the product of its
letters' vectors, each rotated by its place in the run; a text is the sum over its runs, and
a language the sum over texts known to be in it.  A text gets the language whose profile
forms the smallest angle with its own.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logweave.llm.tables import id_remainder, read_corpus, sample_of_each, unused_name
from logweave.llm.words import utf8

DIMENSIONS = 1024
SEED = 7
UNDETERMINED = "und"

# Texts of each known language from which its profile is learned.
TRAINING_ROWS = 5_000

# A text in a known language is closer to its profile than this many deviations of chance,
# unless it has fewer different words than this.
CHANCE_DEVIATIONS = 3
LEAST_WORDS = 8

# Runs whose vectors a worker remembers.
_REMEMBERED_RUNS = 40_000


@cache
def _is_letter() -> np.ndarray:
    return np.array([chr(i).isalpha() for i in range(sys.maxunicode + 1)])


@cache
def _letter(code: int, dimensions: int) -> np.ndarray:
    return np.random.default_rng([SEED, code]).integers(0, 2, dimensions, np.int8) * np.int8(2) - np.int8(1)


def has_letter(text: bytes) -> bool:
    return any(map(str.isalpha, text.decode(errors="replace")))


class Profiler:
    """Turns texts into unit vectors, remembering the vectors of runs seen before."""

    def __init__(self, dimensions: int = DIMENSIONS):
        self.dimensions = dimensions
        self._forget()

    def _forget(self) -> None:
        self.runs = np.zeros(0, np.int64)
        self.rows = np.zeros(0, np.int64)
        self.vectors = np.zeros((0, self.dimensions), np.float32)

    def _bind(self, run: int) -> np.ndarray:
        codes = (run >> 42, run >> 21 & 0x1FFFFF, run & 0x1FFFFF)
        first, second, third = (_letter(c, self.dimensions) for c in codes)
        return np.roll(first, 2) * np.roll(second, 1) * third

    def _rows_of(self, runs: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.runs, runs)
        new = runs[np.take(self.runs, at, mode="clip") != runs] if len(self.runs) else runs
        if len(new):
            if len(self.runs) > _REMEMBERED_RUNS:
                self._forget()
                new = runs
            fresh = np.array([self._bind(int(x)) for x in new], np.float32)
            rows = np.append(self.rows, np.arange(len(new)) + len(self.vectors))
            self.vectors = np.concatenate([self.vectors, fresh])
            every = np.append(self.runs, new)
            order = np.argsort(every)
            self.runs, self.rows = every[order], rows[order]
            at = np.searchsorted(self.runs, runs)
        return self.rows[at]

    def profile(self, text: bytes) -> np.ndarray | None:
        """The whole text's unit vector, or None if it has no letter."""
        codes = np.frombuffer(text.decode(errors="replace").lower().encode("utf-32-le"), np.uint32)
        letter = _is_letter()[codes]
        if not letter.any():
            return None
        spaced = np.zeros(len(codes) + 2, np.int64)
        spaced[1:-1] = np.where(letter, codes, 0)
        runs = (spaced[:-2] << 42 | spaced[1:-1] << 21 | spaced[2:])[letter]
        runs, times = np.unique(runs, return_counts=True)
        total = np.zeros(self.dimensions, np.float32)
        for i in range(0, len(runs), _REMEMBERED_RUNS):
            rows = self._rows_of(runs[i:i + _REMEMBERED_RUNS])
            total += times[i:i + _REMEMBERED_RUNS].astype(np.float32) @ self.vectors[rows]
        return total / max(np.linalg.norm(total), 1e-9)


def learn_profiles(texts: DataFrame, text_column: str = "text", lang_column: str = "lang",
                   dimensions: int = DIMENSIONS) -> dict[str, np.ndarray]:
    """Unit profile of each language in ``texts``, a sample with a bounded number of rows for each."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        profiler, totals = Profiler(dimensions), {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1))):
                if (own := profiler.profile(text)) is not None:
                    totals[lang] = totals.get(lang, 0) + own.astype(float)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(totals), pa.string()), pa.array(list(totals.values()), pa.list_(pa.float64()))],
            names=["lang", "total"])

    known = texts.where(F.col(lang_column).isNotNull()).select(lang_column, text_column)
    parts = known.repartition(12).mapInArrow(sums, "lang string, total array<double>").collect()
    totals: dict[str, np.ndarray] = {}
    for lang, total in parts:
        totals[lang] = totals.get(lang, 0) + np.array(total)
    return {lang: totals[lang] / np.linalg.norm(totals[lang]) for lang in sorted(totals)}


def predict_languages(docs: DataFrame, profiles: dict[str, np.ndarray], text_column: str = "text",
                      lang_column: str = "lang_pred", score_column: str = "score") -> DataFrame:
    """``docs`` with the nearest profile's language and the cosine between them, from 0 to 1.

    The language is ``und`` and the score 0 where the text is NULL or has no letter.  If no profile is
    known, texts with a letter have a NULL language and score.  Equal cosines go to the
    alphabetically first language.
    """
    schema = T.StructType([*docs.schema.fields, T.StructField(lang_column, T.StringType()),
                           T.StructField(score_column, T.DoubleType())])
    names = list(profiles)
    known = np.array([profiles[x] for x in names], np.float32)
    at = docs.columns.index(text_column)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        profiler = Profiler(known.shape[1]) if names else None
        for batch in batches:
            langs, scores = [], []
            for text in utf8(batch.column(at)):
                if profiler is None and has_letter(text):
                    langs.append(None)
                    scores.append(None)
                    continue
                own = profiler.profile(text) if profiler else None
                if own is None:
                    langs.append(UNDETERMINED)
                    scores.append(0.0)
                    continue
                cosines = known @ own
                best = int(np.argmax(cosines))
                langs.append(names[best])
                scores.append(min(1.0, max(0.0, float(cosines[best]))))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                names=schema.names)

    return docs.mapInArrow(predict, schema)


def _document_profiles(docs: DataFrame) -> dict[str, np.ndarray]:
    known = docs.where(F.col("lang").isNotNull() & (id_remainder("doc_id", 4) != 2))
    return learn_profiles(sample_of_each(known, "lang", "doc_id", TRAINING_ROWS)[0])


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out from learning.

    Without any labelled document, every language is ``und``.
    """
    docs = read_corpus(spark, root, "documents")
    found = predict_languages(docs.select("doc_id", "text"), _document_profiles(docs))
    held_out = F.coalesce(id_remainder("doc_id", 4) == 2, F.lit(False))
    return found.select("doc_id", held_out.alias("held_out"), F.coalesce("lang_pred", F.lit(UNDETERMINED)).alias("lang_pred"),
                        F.coalesce("score", F.lit(0.0)).alias("score"))


def drop_undetermined(docs: DataFrame, profiles_from: DataFrame) -> DataFrame:
    """``docs`` without those whose language can't be told: they hold no letter, or fit none of the known profiles.

    Profiles of unrelated texts form a cosine that varies by chance, with a deviation of one over the square root of
    the dimensions.  A text of at least ``LEAST_WORDS`` different words has to stand out from that; any other
    says too little to be dropped for it.  Profiles are learned from ``profiles_from``, a table like
    ``documents``.  If it has no labelled text, documents with a letter stay.
    """
    lang, score = unused_name(docs, "lang_pred"), unused_name(docs, "lang_score")
    found = predict_languages(docs, _document_profiles(profiles_from), "text", lang, score)
    fits = (F.col(score) >= CHANCE_DEVIATIONS / DIMENSIONS ** 0.5) | (F.size(F.array_distinct(F.split("text", r"\s+"))) < LEAST_WORDS)
    return found.where(F.col(lang).isNull() | (F.col(lang) != UNDETERMINED) & fits).select(docs.columns)
