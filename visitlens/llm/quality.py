"""Quality grades of texts by ordinal regression on hashed words.

A text's score is the sum of the weights of its distinct words and signs.  One
set of weights serves all grades: a text reaches grade k or more with the
probability sigmoid(score - threshold k), with rising thresholds.  This gives an
expected grade and the probability of the top grade, by which texts are chosen.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.llm.shingles import word_hashes
from visitlens.llm.tables import read, releasing

#: Words and signs are hashed to so many weights.
BUCKETS = 1 << 18
#: Rated texts to learn from, at most about so many (chosen by a hash of their id).
RATED_TEXTS = 25_000
#: A word must stand in so many rated texts to get a weight.
LEAST_TEXTS = 5
#: Texts whose features are summed at once in training, which bounds its memory.
CHUNK = 1000
#: Texts are kept when they reach the top grade with this probability.
KEEP_FROM = 0.5

_LETTERS = [b for b in range(256) if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128]
#: Byte tables that keep the words (in lower case) or the signs of a text, and blank the rest.
_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if b in _LETTERS else 32 for b in range(256))
_SIGNS = bytes(b if 33 <= b < 128 and not chr(b).isalnum() else 32 for b in range(256))


def features(text: str | None) -> np.ndarray:
    """The buckets of the distinct words and runs of signs of ``text``, and of how much it repeats itself and shouts."""
    raw = (text or "").encode("utf-8", "replace")
    words, signs = np.unique(word_hashes(raw.translate(_WORDS))), np.unique(word_hashes(raw.translate(_SIGNS)))
    total = len(raw.translate(_WORDS).split())
    fresh = 10 * len(words) // max(total, 1) if total >= 20 else 10
    shouted = 10 * sum(map(raw.count, (b"E", b"A", b"O", b"I"))) // max(1, sum(map(raw.lower().count, (b"e", b"a", b"o", b"i"))))
    traits = np.array([fresh, 16 + shouted, 32 + min(total, 1)], dtype=np.int64)
    hashed = np.concatenate((words, signs ^ np.uint64(0x5851F42D4C957F2D))) >> np.uint64(46)
    return np.unique(np.concatenate((hashed.astype(np.int64), traits))).astype(np.int32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


class GradeModel:
    """Weights of the buckets and the rising thresholds between grades."""

    def __init__(self, weights: np.ndarray, thresholds: np.ndarray):
        self.weights = weights.astype(np.float32)
        self.thresholds = thresholds

    def tails(self, text: str | None) -> np.ndarray:
        """Probabilities of reaching grade 1, 2 and so on."""
        return _sigmoid(float(self.weights[features(text)].sum()) - self.thresholds)


def fit(found: list[np.ndarray], grades: np.ndarray, steps: int = 200, rate: float = 0.1, ridge: float = 3e-4) -> GradeModel:
    """Learn from the :func:`features` of texts and their whole-numbered ``grades`` from 0.

    Takes gradient steps on the penalised likelihood.
    """
    top = int(grades.max()) if len(grades) else 1
    texts = np.zeros(BUCKETS, dtype=np.int32)
    for own in found:
        texts[own] += 1
    buckets = np.flatnonzero(texts >= LEAST_TEXTS)
    place = np.full(BUCKETS, -1, dtype=np.int32)
    place[buckets] = np.arange(len(buckets))
    chunks = []
    for at in range(0, len(found), CHUNK):
        part = found[at:at + CHUNK]
        flat = place[np.concatenate(part)]
        row = np.repeat(np.arange(len(part), dtype=np.int32), [len(f) for f in part])[flat >= 0]
        chunks.append((flat[flat >= 0], row, grades[at:at + CHUNK]))
    # One vector holds the weights, the first threshold and the logarithms of the steps to the next ones.
    size = len(buckets)
    state, mean, spread = np.zeros(size + top), np.zeros(size + top), np.zeros(size + top)
    for step in range(1, steps + 1 if len(found) else 1):
        gaps = np.exp(state[size + 1:])
        thresholds = state[size] + np.concatenate(([0.0], np.cumsum(gaps)))
        by_weight, by_threshold = np.zeros(size), np.zeros(top)
        for flat, row, own in chunks:
            tails = _sigmoid(np.bincount(row, weights=state[flat], minlength=len(own))[:, None] - thresholds)
            tails = np.hstack([np.ones((len(own), 1)), tails, np.zeros((len(own), 1))])
            low, high = tails[np.arange(len(own)), own], tails[np.arange(len(own)), own + 1]
            chance = np.maximum(low - high, 1e-12)
            by_weight += np.bincount(flat, weights=(1 - low - high)[row], minlength=size)
            by_threshold += (np.bincount(own + 1, weights=high * (1 - high) / chance, minlength=top + 2)
                             - np.bincount(own, weights=low * (1 - low) / chance, minlength=top + 2))[1:top + 1]
        onwards = by_threshold[::-1].cumsum()[::-1]
        ascent = np.concatenate((by_weight, onwards[:1], onwards[1:] * gaps)) / len(found)
        ascent[:size] -= ridge * state[:size]
        mean, spread = 0.9 * mean + 0.1 * ascent, 0.99 * spread + 0.01 * ascent**2
        state += rate * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    weights = np.zeros(BUCKETS)
    weights[buckets] = state[:size]
    return GradeModel(weights, state[size] + np.concatenate(([0.0], np.cumsum(np.exp(state[size + 1:])))))


def graded(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts with grades: 0 for toxic ones, 1 for poor ones and 2 for good ones."""
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    labels = labels.select("doc_id", grade.alias("grade")).dropna().dropDuplicates(["doc_id"])
    return documents.select("doc_id", "text").join(labels, "doc_id").select("doc_id", "text", "grade")


def fit_documents(documents: DataFrame, labels: DataFrame, most: int = RATED_TEXTS) -> GradeModel:
    """Learn from about ``most`` of the rated documents at most."""
    share = min(1.0, most / max(1, labels.count()))
    chosen = labels.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))

    @F.pandas_udf("array<int>")
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        yield from releasing(texts.map(features) for texts in batches)

    # Arrow keeps all features in one array, of which each text's are a slice.
    rated = graded(documents, chosen).select("doc_id", found("text").alias("features"), "grade").toArrow().sort_by("doc_id").combine_chunks()
    ends = np.cumsum(rated["features"].combine_chunks().value_lengths().to_numpy(zero_copy_only=False))
    values = rated["features"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return fit(np.split(values, ends)[:-1], rated["grade"].to_numpy().astype(np.int64))


def grades(spark: SparkSession, text: Column, model: GradeModel) -> Column:
    """``expected_grade`` and ``top_probability`` of a text; null and empty texts are graded by what they lack."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("struct<expected_grade:double,top_probability:double>")
    def grade(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        def graded_batch(texts: pd.Series) -> pd.DataFrame:
            tails = np.array([shared.value.tails(t) for t in texts]).reshape(len(texts), -1)
            return pd.DataFrame({"expected_grade": tails.sum(axis=1), "top_probability": tails[:, -1]})

        yield from releasing(map(graded_batch, batches))

    return grade(text)


def grade_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected grade (0 to 2) and probability of the top grade of every document, and whether to keep it."""
    documents = read(spark, data_dir, "documents")
    model = fit_documents(documents, read(spark, data_dir, "labels"))
    graded_rows = documents.select("doc_id", grades(spark, F.col("text"), model).alias("grade"))
    return graded_rows.select("doc_id", "grade.*").withColumn("kept", F.col("top_probability") >= KEEP_FROM)
