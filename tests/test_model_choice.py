"""Comparison of recommenders and hit rates per referring site, against plain counts over the same tables."""

import re
from collections import Counter, defaultdict

import pytest
from visitlens.operators.sessions import clean_sessions
from visitlens.plans import evaluate
from visitlens.plans.inputs import Inputs


def sequences(clean):
    rows = defaultdict(list)
    for r in clean.collect():
        rows[r.user_id, r.session_id].append((r.position, r.item_id, r.ts, r.event_id))
    return {key: sorted(events) for key, events in rows.items()}


def test_popularity_and_attributes_equal_plain_counts(spark, data_root):
    data_dir = f"{data_root}/odd"
    got = {r.model: r for r in evaluate.compare_recommenders(spark, data_dir).collect()}
    split = {r.model: r for r in evaluate.time_split_evaluation(spark, data_dir).collect()}
    assert set(got) == {"attributes", "hybrid", "popularity"}
    assert (got["attributes"].n_sessions, got["attributes"].n_hits) == (split["attributes"].n_sessions, split["attributes"].n_hits)
    inputs = Inputs(spark, data_dir)
    known = {r.item_id for r in inputs.catalog.collect()}
    train = sequences(clean_sessions(inputs.loaded.filter("ts < '2026-05-17'")))
    visits = Counter(e[1] for events in train.values() for e in events if e[1] in known)
    order = sorted(visits, key=lambda i: (-visits[i], i))
    cutoff = min(r.ts for r in spark.sql("select timestamp'2026-05-17' ts").collect())
    tested = [[e[1] for e in events] for events in sequences(inputs.clean).values() if events[0][2] >= cutoff]
    listed = [[i for i in order if i not in items[:-1]][:5] for items in tested]
    ranks = [found.index(items[-1]) + 1 for items, found in zip(tested, listed) if items[-1] in found]
    row = got["popularity"]
    assert (row.n_sessions, row.n_hits, row.n_items) == (len(tested), len(ranks), len({i for found in listed for i in found}))
    assert row.mean_reciprocal_rank == pytest.approx(sum(1 / n for n in ranks) / len(tested))


def test_sessions_belong_to_their_first_host(spark, data_root):
    data_dir = f"{data_root}/odd"
    got = {r.host: r for r in evaluate.referrer_sessions(spark, data_dir).collect()}
    inputs = Inputs(spark, data_dir)
    hosts = {}
    for r in inputs.visits.select("event_id", "referrer").collect():
        found = re.match(r"[A-Za-z0-9+.-]+://([^/?#]*)", r.referrer or "")
        if found and (host := re.sub(r":[0-9]*$", "", found[1].rsplit("@", 1)[-1]).lower()):
            hosts[r.event_id] = host
    first = Counter(next((hosts[e[3]] for e in events if e[3] in hosts), None) for events in sequences(inputs.clean).values())
    del first[None]
    assert {host: r.n_sessions for host, r in got.items()} == first
    total = evaluate.hit_rate_hybrid(spark, data_dir).first()
    assert sum(r.n_hits for r in got.values()) <= total.n_hits
