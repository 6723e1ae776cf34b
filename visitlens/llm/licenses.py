"""License scanning: winnowed fingerprints pick candidates, alignment measures them.

Every template leaves the smallest hash of each few neighbouring word triples in
an inverted index.  Where a text shares one, the template's words are aligned with
the text around it, with a bounded number of inserted or missing words.  A match
counts only if the words that tell versions and variants apart agree, and of
overlapping matches the one that explains the text best.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.llm.decontamination import normal
from visitlens.llm.license_texts import TELLING, VARIANTS, templates as license_templates
from visitlens.llm.shingles import mix, word_hashes
from visitlens.llm.tables import read

#: Words in a fingerprint, and neighbouring fingerprints of which one is kept: any five common words share one.
WORDS, WINNOW = 3, 3
#: Share of a template's words that a text must have in order.
COVERAGE = 0.8
#: Up to so many words, a template is a statement or notice; longer ones are whole licenses.
NOTICE_WORDS = 100

FOUND = "array<struct<license:string,coverage:double,start:int,end:int>>"


def _fingerprints(words: np.ndarray) -> np.ndarray:
    """One hash for each run of ``WORDS`` words, in order."""
    count = max(0, len(words) - WORDS + 1)
    joined = words[:count]
    for i in range(1, WORDS):
        joined = mix(joined * np.uint64(31) + words[i:i + count])
    return joined


def _common(template: list[int], text: list[int]) -> tuple[int, int]:
    """Most words of ``template`` that stand in order in ``text``, and the end of the shortest beginning of ``text`` with as many.

    One row of the table of common subsequences is the bits of one number: a 0 where the count grows.
    """
    places: dict[int, int] = {}
    for j, word in enumerate(template):
        places[word] = places.get(word, 0) | 1 << j
    row = full = (1 << len(template)) - 1
    most = end = 0
    for i, word in enumerate(text):
        same = row & places.get(word, 0)
        if same:
            row = (row + same | row - same) & full
            matched = len(template) - row.bit_count()
            if matched > most:
                most, end = matched, i + 1
    return most, end


def align(template: list[int], text: list[int], least: float) -> tuple[int, int, int] | None:
    """Most words of ``template`` that stand in order in ``text``, with the first and the end of their places there.

    Fewer than ``least`` words are no match.
    """
    matched, end = _common(template, text)
    if matched < least:
        return None
    return matched, end - _common(template[::-1], text[:end][::-1])[1], end


class LicenseIndex:
    """Inverted index from fingerprints to the places where templates have them."""

    def __init__(self, templates: dict[str, list[str]] | None = None):
        texts = license_templates() if templates is None else templates
        self.templates = [(name, word_hashes(normal(text)).tolist()) for name, own in texts.items() for text in own]
        self.counts = [Counter(words) for _, words in self.templates]
        self.telling, self.variants = (frozenset(word_hashes(normal(words)).tolist()) for words in (TELLING, VARIANTS))
        places: dict[int, list[tuple[int, int]]] = {}
        for t, (_, words) in enumerate(self.templates):
            prints = _fingerprints(np.array(words, dtype=np.uint64)).tolist()
            kept = {min(range(i, min(i + WINNOW, len(prints))), key=prints.__getitem__) for i in range(max(1, len(prints) - WINNOW + 1))}
            for at in kept if prints else ():
                places.setdefault(prints[at], []).append((t, at))
        self.prints = np.array(sorted(places), dtype=np.uint64)
        self.places = places

    def _agrees(self, template: list[int], part: list[int]) -> bool:
        """Whether ``part`` of a text names the license, version and variant of ``template``."""
        if len(template) <= NOTICE_WORDS:
            return [w for w in part if w in self.telling] == [w for w in template if w in self.telling]
        return Counter(w for w in part if w in self.variants) <= Counter(w for w in template if w in self.variants)

    def scan(self, text: str | None, coverage: float = COVERAGE) -> list[tuple[str, float, int, int]]:
        """License, matched coverage and character span of every notice in ``text``, in order, without overlaps."""
        content = normal(text)
        words = word_hashes(content)
        prints = _fingerprints(words)
        if not len(prints) or not len(self.prints):
            return []
        nearest = np.minimum(np.searchsorted(self.prints, prints), len(self.prints) - 1)
        found, done = [], set()
        for at in np.flatnonzero(self.prints[nearest] == prints).tolist():
            for t, place in self.places[int(prints[at])]:
                name, template = self.templates[t]
                band = 2 + len(template) // 10
                if (t, (at - place) // (band + 1)) in done:
                    continue  # aligned from an earlier fingerprint of the same notice
                done.add((t, (at - place) // (band + 1)))
                low, least = max(0, at - place - band), coverage * len(template)
                part = words[low:at - place + len(template) + band].tolist()
                if len(part) < least or (self.counts[t] & Counter(part)).total() < least:
                    continue  # too few common words in any order
                match = align(template, part, least)
                if match is None:
                    continue
                matched, first, end = match
                if self._agrees(template, part[first:end]):
                    found.append((2 * matched - len(template), matched / len(template), low + first, low + end, name))
        if not found:
            return []
        spans, chosen = [m.span() for m in re.finditer(rb"[^ ]+", content)], []
        for _, share, first, end, name in sorted(found, key=lambda f: (-f[0], -f[1], f[2], f[4])):
            if all(end <= c[2] or first >= c[3] for c in chosen):
                chosen.append((name, share, first, end))
        raw = text.encode("utf-8", "replace")
        place = lambda byte: len(raw[:byte].decode())
        return [(name, share, place(spans[first][0]), place(spans[end - 1][1])) for name, share, first, end in sorted(chosen, key=lambda c: c[2])]


def licenses(spark: SparkSession, text: Column, templates: dict[str, list[str]] | None = None, coverage: float = COVERAGE) -> Column:
    """The license notices of ``text``; null, empty and unmatched texts have none."""
    index = spark.sparkContext.broadcast(LicenseIndex(templates))

    @F.pandas_udf(FOUND)
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = index.value
        for texts in batches:
            yield pd.Series([[dict(zip(("license", "coverage", "start", "end"), f)) for f in own.scan(t, coverage)] for t in texts], dtype=object)

    return scan(text)


def scan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row for each license notice found in a document."""
    found = read(spark, data_dir, "documents").select("doc_id", F.explode(licenses(spark, F.col("text"))).alias("found"))
    return found.select("doc_id", "found.*")
