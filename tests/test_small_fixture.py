"""Hand-worked cases: a five-item catalog, three viewers and four visitors.

The expected values were worked out by hand from the session rules (8-hour
gap, first visit per item, no one-event sessions) and the recommenders'
definitions.  All rows are made up for the test.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from visitlens.operators import analytics as A
from visitlens.operators import attributes as AT
from visitlens.operators import neighbors as NB
from visitlens.operators import similarity as SIM
from visitlens.operators.sessions import clean_sessions, session_sequences
from visitlens.sources.catalog import load_catalog
from visitlens.sources.tables import SCHEMAS
from visitlens.sources.visits import load_visits

ITEMS = [
    (1, "music", "brown", "blue", 1),
    (2, "music", "red", "brown", 2),
    (3, "sport", "brown", "brown", 3),
    (4, "sport", "red", "green", 4),
    (5, "talk", "blonde", "green", 5),
]
USERS = [(1, "FR"), (2, "FR"), (3, "JP")]
# (user, item, second): user 4 and item 99 are unknown.
EVENTS = [
    (1, 1, 0), (1, 2, 100), (1, 1, 200), (1, 3, 28_999), (1, 4, 57_799), (1, 1, 57_800),
    (2, 2, 0), (2, 2, 50), (2, 3, 100_000), (2, 4, 100_010),
    (3, 1, 0), (3, 2, 10), (3, 3, 20), (3, 1, 30),
    (4, 2, 0), (4, 99, 5),
]


@pytest.fixture(scope="module")
def tables(spark):
    arrived = dt.datetime(2026, 3, 2)
    visits = spark.createDataFrame(
        [(i, u, it, s, arrived, "web", None) for i, (u, it, s) in enumerate(EVENTS)], SCHEMAS["visits"]
    )
    # A re-delivered row and rows lacking a user, an item or a time must not change anything.
    extra = spark.createDataFrame(
        [(0, 1, 1, 0, arrived, "web", None), (100, None, 1, 5, arrived, None, None),
         (101, 1, None, 5, arrived, None, None), (102, 1, 2, None, arrived, None, None)],
        SCHEMAS["visits"],
    )
    catalog = load_catalog(spark.createDataFrame(ITEMS, SCHEMAS["performers"]))
    viewers = spark.createDataFrame([(u, c, arrived) for u, c in USERS], SCHEMAS["viewers"])
    clean = clean_sessions(load_visits(visits.unionByName(extra))).cache()
    return clean, catalog, viewers


def _requests(spark, lists):
    return spark.createDataFrame([(i, ids) for i, ids in enumerate(lists)], "request_id bigint, item_ids array<bigint>")


def test_sessions(tables):
    clean, _, _ = tables
    seqs = {(r.user_id, r.session_id): r.item_ids for r in session_sequences(clean).collect()}
    assert seqs == {(1, 0): [1, 2, 3], (1, 1): [4, 1], (2, 1): [3, 4], (3, 0): [1, 2, 3], (4, 0): [2, 99]}


def test_statistics(tables):
    clean, catalog, viewers = tables
    counts = A.session_count(clean).first()
    assert (counts.n_sessions, counts.n_session_ordinals) == (5, 2)
    assert A.avg_session_length(clean).first().avg_length == pytest.approx(2.4)
    hist = {r.bin: r.n_sessions for r in A.session_length_histogram(clean).collect()}
    assert hist == {0: 3, 1: 0, 2: 0, 3: 0, 4: 0, 5: 0, 6: 0, 7: 0, 8: 0, 9: 2}
    assert {r.category: r.n_exits for r in A.exit_categories(clean, catalog).collect()} == {"sport": 3, "music": 1}
    avgs = {r.country: r.avg_visits for r in A.country_avg_visits(clean, viewers).collect()}
    assert avgs == {"FR": 3.5, "JP": 3.0}
    tops = {r.category: (r.item_id, r.visit_count) for r in A.top_item_per_category(clean, catalog).collect()}
    assert tops == {"music": (1, 3), "sport": (3, 3)}


def test_combined_counts(tables):
    clean, catalog, _ = tables
    combined = {r.value: r.n for r in AT.combined_crosstab(AT.fit_attribute_model(clean, catalog)).collect()}
    assert combined == {"blue": 3, "brown": 12, "green": 2, "music": 6, "red": 5, "sport": 5}


def test_similarity(tables):
    clean, _, _ = tables
    sims = {(r.item_id, r.neighbor_id): r.similarity for r in SIM.item_similarity(SIM.user_item_weights(clean)).collect()}
    assert sims[(1, 2)] == pytest.approx(0.816497, abs=1e-6)
    assert sims[(3, 4)] == pytest.approx(0.816497, abs=1e-6)
    assert sims[(2, 3)] == pytest.approx(0.666667, abs=1e-6)
    assert sims[(2, 99)] == pytest.approx(0.577350, abs=1e-6)
    assert sims[(1, 4)] == pytest.approx(0.5)
    assert all(sims[(a, b)] == sims[(b, a)] for a, b in sims)
    assert all(sims[(i, i)] == 1.0 for i in (1, 2, 3, 4, 99))


def test_chunked_self_join_changes_nothing(tables):
    clean, _, _ = tables
    weights = SIM.user_item_weights(clean)
    whole = sorted(SIM.item_similarity(weights).collect())
    split = sorted(SIM.item_similarity(weights, chunk_items=1).collect())
    assert [(r.item_id, r.neighbor_id) for r in whole] == [(r.item_id, r.neighbor_id) for r in split]
    assert all(a.similarity == pytest.approx(b.similarity) for a, b in zip(whole, split))


def test_attribute_recommender(spark, tables):
    clean, catalog, _ = tables
    model = AT.fit_attribute_model(clean, catalog)
    recs = AT.recommend_by_attributes(_requests(spark, [[1], [3], [1, 1], [99], [], None]), catalog, model, 5)
    got = {}
    for r in recs.orderBy("request_id", "rank").collect():
        got.setdefault(r.request_id, []).append((r.item_id, r.score))
    assert got == {
        0: [(2, 2), (3, 1), (4, 0), (5, 0)],
        1: [(1, 2), (2, 2), (4, 1), (5, 0)],
        2: [(2, 4), (3, 2), (4, 0), (5, 0)],
    }


def test_hybrid_recommender(spark, tables):
    clean, catalog, _ = tables
    neighbors = SIM.item_neighbors(SIM.item_similarity(SIM.user_item_weights(clean)),
                                   SIM.trained_items(SIM.user_item_weights(clean)), 4)

    def lists(requests, top_n):
        recs = NB.recommend_hybrid(_requests(spark, requests), catalog, neighbors, top_n)
        out = {}
        for r in recs.orderBy("request_id", "rank").collect():
            out.setdefault(r.request_id, []).append(r.item_id)
        return out

    assert lists([[1], [4, 2], [99]], 3) == {0: [2, 3], 1: [3, 1]}
    assert lists([[2]], 4) == {0: [1, 3, 99]}


def test_bucket_width_changes_nothing(spark, tables):
    clean, _, _ = tables
    rows = [(i, u, it, s, dt.datetime(2026, 3, 2), None, None) for i, (u, it, s) in enumerate(EVENTS)]
    visits = load_visits(spark.createDataFrame(rows, SCHEMAS["visits"]))
    base = sorted(clean_sessions(visits).collect())
    for width in (1, 60, 28_800):
        assert sorted(clean_sessions(visits, bucket_seconds=width).collect()) == base


def test_empty_input(spark):
    empty = spark.createDataFrame([], SCHEMAS["visits"])
    clean = clean_sessions(load_visits(empty))
    assert A.session_count(clean).first().n_sessions == 0
    assert A.avg_session_length(clean).first().avg_length is None
    assert A.session_length_histogram(clean).count() == 0
    catalog = load_catalog(spark.createDataFrame(ITEMS, SCHEMAS["performers"]))
    assert A.top_exit_category(clean, catalog).count() == 0
    assert clean.filter(F.lit(True)).count() == 0


def test_histogram_of_equal_lengths(spark):
    rows = [(i, u, it, s, dt.datetime(2026, 3, 2), None, None)
            for i, (u, it, s) in enumerate([(1, 1, 0), (1, 2, 5), (2, 1, 0), (2, 3, 9)])]
    clean = clean_sessions(load_visits(spark.createDataFrame(rows, SCHEMAS["visits"])))
    hist = sorted(A.session_length_histogram(clean).collect())
    assert [r.n_sessions for r in hist] == [0, 0, 0, 0, 0, 2, 0, 0, 0, 0]
    assert hist[5].bin_start == pytest.approx(2.0) and hist[5].bin_end == pytest.approx(2.1)
    assert hist[0].bin_start == pytest.approx(1.5)
