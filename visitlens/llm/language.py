"""Language identification of texts that may mix languages.

Every language is a distribution over hashed letter trigrams.  For each text,
expectation-maximisation estimates the shares of the languages that explain its
trigrams best.  Languages join the mixture one at a time, as long as the gain in
likelihood exceeds a penalty for each further language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.llm.tables import read

#: Trigrams are hashed to so many buckets; the model holds one number for each bucket and language.
BUCKETS = 1 << 14
#: Gain in log-likelihood that a further language must bring, in units of log(number of trigrams).
PENALTY = 3.0
STEPS = 12
UNKNOWN = "und"


def trigrams(text: str) -> np.ndarray:
    """How often each bucket occurs in ``text``; all that is no letter counts as a space."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), dtype=np.uint32).astype(np.uint64)
    other = (points < 97) | ((points > 122) & (points < 170))
    points = np.concatenate(([32], np.where(other, 32, points), [32])).astype(np.uint64)
    if len(points) > 2:
        keep = ~((points[1:-1] == 32) & (points[:-2] == 32))
        joined = (points[:-2] << np.uint64(42)) ^ (points[1:-1] << np.uint64(21)) ^ points[2:]
        joined = (joined[keep] * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(50)
        return np.bincount(joined.astype(np.int64), minlength=BUCKETS)
    return np.zeros(BUCKETS, dtype=np.int64)


class LanguageModel:
    """Trigram distributions of ``languages``, from their counts (languages x buckets)."""

    def __init__(self, languages: list[str], counts: np.ndarray):
        self.languages = languages
        smooth = counts + 0.5
        self.shares = smooth / smooth.sum(axis=1, keepdims=True) if len(languages) else smooth
        self.logs = np.log(self.shares)

    def mixture(self, text: str | None) -> dict[str, float]:
        """The languages of ``text`` with their shares; none if it has no letter."""
        if not self.languages or not text or not any(c.isalpha() for c in text):
            return {}
        counts = trigrams(text)
        seen = np.flatnonzero(counts)
        weight = counts[seen].astype(float)
        total = weight.sum()
        order = np.argsort(-(self.logs[:, seen] @ weight), kind="stable")
        chosen, shares = order[:1], np.ones(1)
        best = float(self.logs[order[0], seen] @ weight)
        for _ in range(1, len(order)):
            # The language that explains best what the mixture so far explains worst comes next.
            now = shares @ self.shares[np.ix_(chosen, seen)]
            rest = np.setdiff1d(order, chosen)
            gain = np.log(0.9 * now + 0.1 * self.shares[np.ix_(rest, seen)]) @ weight
            trial = np.append(chosen, rest[np.argmax(gain)])
            likely, trial_shares = self._fit(trial, seen, weight, total)
            if likely - best <= PENALTY * np.log(total + 1):
                break
            chosen, shares, best = trial, trial_shares, likely
        return {self.languages[k]: float(s) for k, s in zip(chosen, shares)}

    def _fit(self, chosen: np.ndarray, seen: np.ndarray, weight: np.ndarray, total: float) -> tuple[float, np.ndarray]:
        """Log-likelihood and shares of the mixture of ``chosen`` after expectation-maximisation."""
        likely = self.shares[np.ix_(chosen, seen)]
        shares = np.full(len(chosen), 1 / len(chosen))
        for _ in range(STEPS):
            shares = shares * (likely @ (weight / (shares @ likely))) / total
        return float(np.log(shares @ likely) @ weight), shares


def fit(labelled: DataFrame) -> LanguageModel:
    """Learn from the columns ``text`` and ``lang``; rows with a null in either are left out.

    Trigrams of all rows are counted in Spark; only the sums, one number for each
    language and bucket, reach the driver.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"]):
                counts[lang] = counts.get(lang, 0) + trigrams(text)
        for lang, own in counts.items():
            seen = np.flatnonzero(own)
            yield pd.DataFrame({"lang": lang, "bucket": seen, "n": own[seen]})

    counted = labelled.select("text", "lang").dropna().mapInPandas(count, "lang string, bucket int, n long")
    sums = counted.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(sums["lang"].unique())
    counts = np.zeros((len(languages), BUCKETS))
    counts[np.searchsorted(languages, sums["lang"]) if languages else [], sums["bucket"]] = sums["n"]
    return LanguageModel(languages, counts)


def languages(spark: SparkSession, text: Column, model: LanguageModel) -> Column:
    """The languages of ``text`` with their shares, as a map; empty if there is no letter."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("map<string,double>")
    def mixtures(texts: pd.Series) -> pd.Series:
        return texts.map(shared.value.mixture)

    return mixtures(text)


def identify_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main language of every document and its share of the text.

    A third of the documents, chosen by a checksum of their id, is held out from
    learning.  Texts without letters get ``und`` and score 0.
    """
    documents = read(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = fit(documents.filter(~held_out))
    found = documents.select("doc_id", held_out.alias("held_out"), languages(spark, F.col("text"), model).alias("languages"))
    shares = F.transform(F.map_entries("languages"), lambda e: F.struct(e["value"].alias("score"), e["key"].alias("lang")))
    return found.withColumn("main", F.array_max(shares)).select(
        "doc_id", "held_out",
        F.coalesce("main.lang", F.lit(UNKNOWN)).alias("lang_pred"),
        F.least(F.coalesce("main.score", F.lit(0.0)), F.lit(1.0)).alias("score"),
        "languages",
    )
