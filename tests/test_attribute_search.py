"""The threshold search of the attribute recommender against scoring every performer for every request."""

import random

import pytest

from visitlens.operators.attributes import recommend_by_attributes

CATALOG = "item_id bigint, category string, hair string, eyes string, line_no bigint"


def plain(catalog, vocabulary, requests, top_n, keyed):
    """Scores every catalog row for every request."""
    def tokens(row):
        return [(a, v) if keyed else v for a, v in zip("che", row[1:4]) if v is not None and (a, v) in vocabulary]

    by_id = {row[0]: row for row in catalog}
    values = {row[0]: tokens(row) for row in catalog}
    result = []
    for request, items in requests:
        known = [i for i in items or [] if i in by_id]
        counts = {}
        for i in known:
            for token in values[i]:
                counts[token] = counts.get(token, 0) + 1
        ranked = sorted(
            (-sum(counts.get(t, 0) for t in set(values[i])), "" if keyed else min(values[i]), by_id[i][4], i)
            for i in by_id if values[i] and i not in known) if known else []
        result += [(request, n, i, -score) for n, (score, _, _, i) in enumerate(ranked[:top_n], 1)]
    return sorted(result)


def case(chance, items, values, requests, longest):
    names = [f"v{i:03}" for i in range(values)]

    def pick(attribute):  # some values occur in several attributes
        return None if chance.random() < 0.02 else chance.choice(names) + ("" if chance.random() < 0.3 else attribute)

    catalog = [(i * 7, *[pick(a) for a in "che"], n) for n, i in enumerate(chance.sample(range(items), items))]
    seen = {(a, v) for row in catalog[: items * 2 // 3] for a, v in zip("che", row[1:4]) if v is not None}
    shared = {v for _, v in seen}
    asked = [(r, [chance.choice(catalog)[0] if chance.random() < 0.95 else 3 for _ in range(chance.randrange(longest))]) for r in range(requests)]
    return catalog, seen, shared, asked + [(requests, None), (requests + 1, [3])]


@pytest.mark.parametrize("keyed", [False, True])
@pytest.mark.parametrize("items,values,requests,longest", [(300, 4, 200, 12), (60, 40, 100, 30), (8, 2, 30, 9)])
def test_equals_scoring_every_performer(spark, keyed, items, values, requests, longest):
    catalog, seen, shared, asked = case(random.Random(items), items, values, requests, longest)
    model = spark.createDataFrame([({"c": "category", "h": "hair", "e": "eyes"}[a], v, 1) for a, v in seen], "attribute string, value string, n bigint")
    words = seen if keyed else {(a, v) for a in "che" for v in shared}
    got = recommend_by_attributes(spark.createDataFrame(asked, "request_id bigint, item_ids array<bigint>"),
                                  spark.createDataFrame(catalog, CATALOG), model, 5, keyed)
    assert sorted(map(tuple, got.collect())) == plain(catalog, words, asked, 5, keyed)


def test_fifty_thousand_value_combinations(spark):
    names = range(37)
    catalog = [(n, f"c{a}", f"h{b}", f"e{c}", n) for n, (a, b, c) in enumerate((a, b, c) for a in names for b in names for c in names)]
    chance = random.Random(2)
    asked = [(r, [chance.randrange(len(catalog)) for _ in range(chance.choice([1, 2, 5, 60]))]) for r in range(12)]
    seen = {(x, f"{x}{i}") for x in "che" for i in names}
    model = spark.createDataFrame([({"c": "category", "h": "hair", "e": "eyes"}[a], v, 1) for a, v in seen], "attribute string, value string, n bigint")
    got = recommend_by_attributes(spark.createDataFrame(asked, "request_id bigint, item_ids array<bigint>"),
                                  spark.createDataFrame(catalog, CATALOG), model, 5)
    assert len({row[1:4] for row in catalog}) > 50_000
    assert sorted(map(tuple, got.collect())) == plain(catalog, {(a, v) for a in "che" for _, v in seen}, asked, 5, False)
