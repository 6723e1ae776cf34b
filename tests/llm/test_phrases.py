"""Collocations against a plain count of all phrases."""

import random
import re
from collections import Counter, defaultdict

import pytest

from visitlens.llm import phrases


def plain(rows, least, top):
    """All contiguous phrases counted one by one."""
    f, n = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            for size in range(1, 7):
                for i in range(len(words) - size + 1):
                    f[lang][tuple(words[i:i + size])] += 1
    result = []
    for lang, counts in f.items():
        found = {p: a for p, a in counts.items() if 2 <= len(p) <= 5 and a >= least}
        inside = defaultdict(int)
        for p, a in found.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    inside[p[i:i + size]] = max(inside[p[i:i + size]], a)
        scored = []
        for p, a in found.items():
            if inside[p] < a:
                score, _, l, r = min((1000 * a * n[lang] // (counts[p[:k]] * counts[p[k:]]), k, counts[p[:k]], counts[p[k:]])
                                     for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        result += [(lang, i, p.decode(), -a, l, r, n[lang], -score) for i, (score, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(result)


def corpus():
    chance = random.Random(5)
    words = ["the", "The", "of", "new", "york", "été", "a", "b", "\x1cx", "x\x00", "😀", "rare1"]
    rows = [(chance.choice(["en", "fr", None]), "".join(chance.choice(words) + chance.choice(["  ", " ", " ", "\t", ". ", "\n"])
                                                       for _ in range(chance.randrange(60)))) for _ in range(150)]
    return rows + [("en", "in the city of new york")] * 30 + [("en", "go go go go go go")] * 9 + [("de", None), ("de", ""), (None, "...")]


@pytest.mark.parametrize("group_rows,short", [(phrases.GROUP_ROWS, phrases.SHORT), (40, phrases.SHORT), (300, 4)])
def test_equals_a_plain_count(spark, monkeypatch, group_rows, short):
    monkeypatch.setattr(phrases, "SHORT", short)
    rows = corpus()
    docs = spark.createDataFrame([(*row, "a", 1) for row in rows], "lang string, text string, word string, n int").repartition(3)
    got = phrases.mine_phrases(spark, docs, least=8, top=50, group_rows=group_rows, routes=64)
    assert sorted(map(tuple, got.collect())) == plain(rows, 8, 50)


def test_scores_are_exact_beyond_64_bits(spark):
    a, l, r, n = 3 * 10**11 + 7, 4 * 10**11 + 1, 5 * 10**11 + 9, 10**13 + 3
    found = spark.createDataFrame([([1, 2], a)], "words array<bigint>, a bigint")
    words = spark.createDataFrame([("en", "x", 1, l), ("en", "y", 2, r)], "lang string, word string, id bigint, n bigint")
    row = phrases._score(found, words, spark.createDataFrame([("en", n)], "lang string, n bigint"), 5).first()
    assert (row.phrase, row.score) == ("x y", 1000 * a * n // (l * r))


def test_empty_table(spark):
    assert phrases.mine_phrases(spark, spark.createDataFrame([], "lang string, text string")).count() == 0


def test_job_equals_a_plain_count(spark, data_root):
    rows = spark.read.parquet(f"{data_root}/odd/documents.parquet").select("lang", "text").collect()
    got = phrases.mine_documents(spark, f"{data_root}/odd")
    assert sorted(map(tuple, got.collect())) == plain(rows, 100, 2000)
