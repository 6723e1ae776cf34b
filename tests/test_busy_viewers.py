"""Sessions of usual viewers and of those with very many visits, on visits made up for the test."""

import random

import pytest

from visitlens.operators.sessions import clean_sessions, raw_sessions


@pytest.fixture(scope="module")
def visits(spark):
    chance = random.Random(5)
    gaps = [0, 0, 30, 400, 28_799, 28_800, 90_000]
    rows, event = [], 0
    for user in range(12):
        second = 0
        for _ in range(90 if user == 3 else 25):
            second, event = second + chance.choice(gaps), event + 1
            rows += [(event, user, chance.randrange(6), second)] * chance.choice([1, 1, 1, 3])  # some are delivered again
    chance.shuffle(rows)
    table = spark.createDataFrame(rows, "event_id long, user_id long, item_id long, second long")
    return table.selectExpr("event_id", "user_id", "item_id", "timestamp_seconds(second) AS ts").cache()


def _sessions(visits):
    """Sessions numbered by a plain loop: event, user, session, gap."""
    last, session, rows = {}, {}, []
    for second, event, user in sorted({(int(r.ts.timestamp()), r.event_id, r.user_id) for r in visits.collect()}):
        gap = None if user not in last else second - last[user]
        session[user] = session.get(user, 0) + (gap is not None and gap >= 28_800)
        last[user] = second
        rows.append((event, user, session[user], gap))
    return sorted(rows, key=lambda r: r[0])


@pytest.mark.parametrize("busy_visits, width", [(0, 1), (60, 300), (60, 28_800)])
def test_busy_viewers_get_the_same_sessions(visits, busy_visits, width):
    raw = raw_sessions(visits, bucket_seconds=width, busy_visits=busy_visits)
    got = sorted(((r.event_id, r.user_id, r.session_id, r.gap_seconds) for r in raw.collect()), key=lambda r: r[0])
    assert got == _sessions(visits)
    clean = clean_sessions(visits, bucket_seconds=width, busy_visits=busy_visits)
    assert sorted(clean.collect()) == sorted(clean_sessions(visits).collect())


def _shuffles(df) -> int:
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    return plan.count("hashpartitioning(user_id")


def test_usual_visits_travel_once(visits):
    """One shuffle for the visits and one for the count per viewer; none for the few visits of busy viewers."""
    assert _shuffles(clean_sessions(visits)) <= 2
