"""Benchmark decontamination with a generalised suffix automaton.

The automaton of all benchmark items reads a document word by word and knows at
every word the longest stretch ending there that also stands in some item.  A
stretch of at least one window (``WINDOW`` words, or a whole shorter item)
contaminates its words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.broadcast import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.llm.tables import read
from visitlens.session import materialize, new_run_dir

#: Consecutive words of an item that count as a copy.
WINDOW = 10
#: Benchmark words in one automaton (about 100 MB); more items take further automata and passes.
BLOCK_WORDS = 200_000

#: Lower-cases A-Z and turns all ASCII but digits and letters into spaces; other bytes stay.
_NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))

MATCH = "struct<n_words:bigint,starts:array<int>,ends:array<int>,items:array<string>>"


def normal(text: str | None) -> bytes:
    """The text's UTF-8 bytes, normalised byte by byte, so that positions stay."""
    return (text or "").encode("utf-8", "replace").translate(_NORMAL)


class BenchmarkIndex:
    """Suffix automaton over the words of ``items``, pairs of id and text."""

    def __init__(self, items: list[tuple[str | None, str]], window: int = WINDOW):
        self.window = window
        self.words: dict[bytes, int] = {}
        texts = [(name, [self.words.setdefault(w, len(self.words)) for w in normal(text).split()]) for name, text in items]
        texts = [(name, words) for name, words in texts if words]
        self._next: list[dict[int, int]] = [{}]
        self._link, self._length = [-1], [0]
        for _, words in texts:
            last = 0
            for word in words:
                last = self._extend(last, word)
        #: For each state, the items of which a whole window ends there, with the window's length.
        self._ends: dict[int, dict[int, set]] = {}
        for name, words in texts:
            size = min(window, len(words))
            state = 0
            for i, word in enumerate(words, 1):
                state = self._next[state][word]
                if i >= size:
                    at = state
                    while self._length[self._link[at]] >= size:
                        at = self._link[at]
                    self._ends.setdefault(at, {}).setdefault(size, set()).add(name)
        #: The shortest stretch that can count, and all pairs of neighbouring words.
        self.least = min([window, *(len(words) for _, words in texts)])
        self._pairs = np.unique(np.array([a * len(self.words) + b for _, w in texts for a, b in zip(w, w[1:])], dtype=np.int64))

    def _extend(self, last: int, word: int) -> int:
        """Add ``word`` after the state ``last`` and return the state of the longer text."""
        known = self._next[last].get(word)
        if known is not None and self._length[known] == self._length[last] + 1:
            return known
        if known is not None:
            return self._split(last, word, known)
        new = self._state(self._length[last] + 1, {})
        at = last
        while at >= 0 and word not in self._next[at]:
            self._next[at][word] = new
            at = self._link[at]
        if at < 0:
            self._link[new] = 0
        else:
            known = self._next[at][word]
            self._link[new] = known if self._length[known] == self._length[at] + 1 else self._split(at, word, known)
        return new

    def _state(self, length: int, following: dict[int, int]) -> int:
        self._next.append(following)
        self._length.append(length)
        self._link.append(0)
        return len(self._next) - 1

    def _split(self, at: int, word: int, known: int) -> int:
        """Give the shorter texts of the state ``known`` a state of their own."""
        new = self._state(self._length[at] + 1, dict(self._next[known]))
        self._link[new], self._link[known] = self._link[known], new
        while at >= 0 and self._next[at].get(word) == known:
            self._next[at][word] = new
            at = self._link[at]
        return new

    def _candidates(self, ids: np.ndarray) -> list[tuple[int, int]]:
        """Stretches in which every two neighbours also stand together in some item: all copies lie in one."""
        if self.least == 1 or not len(self._pairs):
            good = ids >= 0
            reach = 0
        else:
            good = (ids[:-1] >= 0) & (ids[1:] >= 0)
            at = np.flatnonzero(good)
            code = ids[at] * len(self.words) + ids[at + 1]
            place = np.minimum(np.searchsorted(self._pairs, code), len(self._pairs) - 1)
            good[at] = self._pairs[place] == code
            reach = 1
        edges = np.flatnonzero(np.diff(np.concatenate(([False], good, [False]))))
        runs = edges.reshape(-1, 2) + [0, reach]
        return runs[runs[:, 1] - runs[:, 0] >= self.least].tolist()

    def match(self, text: str | None) -> tuple[int, list[tuple[int, int]], set]:
        """Number of words, the copied stretches (first word, end) in order, and the items copied from."""
        words = normal(text).split()
        spans: list[tuple[int, int]] = []
        items: set = set()
        if len(words) < self.least:
            return len(words), spans, items
        ids = np.fromiter(map(self.words.get, words, repeat(-1)), dtype=np.int64, count=len(words))
        for start, end in self._candidates(ids):
            state, length = 0, 0
            for i, word in enumerate(ids[start:end].tolist(), start + 1):
                while state and word not in self._next[state]:
                    state = self._link[state]
                    length = self._length[state]
                if word in self._next[state]:
                    state, length = self._next[state][word], length + 1
                longest, at, most = 0, state, length
                while at > 0 and most >= self.least:
                    for size, names in self._ends.get(at, {}).items():
                        if size <= most:
                            longest = max(longest, size)
                            items |= names
                    at = self._link[at]
                    most = self._length[at]
                if longest:
                    first = i - longest
                    while spans and spans[-1][1] >= first:
                        first = min(first, spans.pop()[0])
                    spans.append((first, i))
        return len(words), spans, items


def benchmark_indexes(items: DataFrame, item_id: str = "item_id", text: str = "text", window: int = WINDOW,
                      block_words: int = BLOCK_WORDS) -> Iterator[BenchmarkIndex]:
    """Automata over all items, each of at most ``block_words`` words (or one item).

    Items arrive on the driver one partition at a time; null ids are kept, and
    their words count, but they are not named.
    """
    block: list[tuple[str | None, str]] = []
    held = 0
    for name, content in items.select(F.col(item_id).cast("string"), text).toLocalIterator():
        size = len(normal(content).split())
        if block and held + size > block_words:
            yield BenchmarkIndex(block, window)
            block, held = [], 0
        block.append((name, content))
        held += size
    yield BenchmarkIndex(block, window)


def _union(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def copies(text: Column, before: Column, index: Broadcast) -> Column:
    """The words of ``text`` copied from the items of ``index``, joined with those found ``before``."""

    @F.pandas_udf(MATCH)
    def found(batches: Iterator[tuple[pd.Series, pd.DataFrame]]) -> Iterator[pd.DataFrame]:
        own = index.value
        for texts, known in batches:
            rows = []
            for content, starts, ends, names in zip(texts, known["starts"], known["ends"], known["items"]):
                n, spans, items = own.match(content)
                if len(starts):
                    spans = _union([*spans, *zip(starts.tolist(), ends.tolist())])
                rows.append((n, [s for s, _ in spans], [e for _, e in spans], sorted({*names, *items} - {None})))
            yield pd.DataFrame(rows, columns=["n_words", "starts", "ends", "items"])

    return found(text, before)


def with_copies(spark: SparkSession, documents: DataFrame, items: DataFrame, column: str, text: str = "text",
                window: int = WINDOW, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``documents`` with the struct ``column``: its number of words, copied stretches and items.

    A benchmark larger than one automaton is matched in several passes, each
    written before the next, so that memory stays bounded.
    """
    none = F.struct(F.lit(0).cast("long").alias("n_words"), *[F.array().cast("array<int>").alias(c) for c in ("starts", "ends")],
                    F.array().cast("array<string>").alias("items"))
    found = documents.withColumn(column, none)
    folder = new_run_dir(spark, "copies")
    for n, index in enumerate(benchmark_indexes(items, text=text, window=window, block_words=block_words)):
        if n:
            found = materialize(spark, found, f"{folder}/{n}")
        found = found.withColumn(column, copies(F.col(text), F.col(column), spark.sparkContext.broadcast(index)))
    return found


def n_copied(found: Column) -> Column:
    """Number of copied words."""
    return F.aggregate(F.zip_with(found["starts"], found["ends"], lambda s, e: e - s), F.lit(0).cast("long"), lambda a, b: a + b)


def _cut(text: str | None, starts, ends) -> str | None:
    if text is None or not len(starts):
        return text
    raw, kept, at = text.encode("utf-8", "replace"), [], 0
    places = [m.span() for m in re.finditer(rb"[^ ]+", normal(text))]
    for start, end in zip(starts.tolist(), ends.tolist()):
        kept.append(raw[at:places[start][0]])
        at = places[end - 1][1]
    return b"".join([*kept, raw[at:]]).decode()


def without_copies(text: Column, found: Column) -> Column:
    """``text`` without its copied stretches; null stays null."""

    @F.pandas_udf("string")
    def cut(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.Series:
        return pd.Series([_cut(*row) for row in zip(texts, starts, ends)], dtype=object)

    return cut(text, found["starts"], found["ends"])


def check_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document how many words are copied from which benchmark items."""
    found = with_copies(spark, read(spark, data_dir, "documents").select("doc_id", "text"), read(spark, data_dir, "benchmark"), "found")
    items = F.col("found.items")
    return found.select(
        "doc_id",
        F.col("found.n_words").alias("n_words"),
        n_copied(F.col("found")).alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort(items), ","), 256).alias("items_sha256"),
    ).withColumn("contaminated", F.col("n_hit") > 0)
