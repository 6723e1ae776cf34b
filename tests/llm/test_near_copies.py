"""The similarity join against a comparison of all pairs."""

import random

import pytest

from visitlens.llm.components import connected_components
from visitlens.llm.jaccard import similarity_groups


def all_pairs(rows, words, percent):
    """Set size and smallest linked id of each id, by comparing all sets."""
    sets = {}
    for name, text in rows:
        tokens = (text or "").lower().split()
        sets[name] = {tuple(tokens[i:i + words]) for i in range(max(1, len(tokens) - words + 1))} if tokens else set()
    group = {name: name for name in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= percent * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    return {name: (len(own), group[name]) for name, own in sets.items()}


@pytest.mark.parametrize("words,percent", [(3, 90), (5, 80), (1, 50), (2, 100)])
def test_groups_equal_those_of_all_pairs(spark, words, percent):
    chance = random.Random(words)
    base = [[chance.choice("abcdefghijklmnop") * chance.randint(1, 3) for _ in range(60)] for _ in range(4)]
    rows = [(0, None), (1, ""), (2, "one"), (3, "ONE"), (4, "one two")]
    for i in range(5, 50):
        tokens = list(chance.choice(base))
        for _ in range(chance.randint(0, 4)):
            tokens[chance.randrange(len(tokens))] = f"x{chance.randint(0, 9)}"
        rows.append((i, " ".join(tokens)))
    got = similarity_groups(spark, spark.createDataFrame(rows, "doc_id long, text string"), words, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == all_pairs(rows, words, percent)


def test_empty_table_and_repeated_rows(spark):
    schema = "doc_id long, text string, size int"
    assert similarity_groups(spark, spark.createDataFrame([], schema)).count() == 0
    rows = [(7, "a b c d e f", 1), (7, "a b c d e f", 1), (None, "a b c d e f", 1), (9, "z", 1)]
    got = similarity_groups(spark, spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in got) == [(0, 7), (7, 7), (7, 7), (9, 9)]


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (5, 5)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}
