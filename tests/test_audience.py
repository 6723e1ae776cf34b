"""Audience jobs against plain versions over the same sessions."""

from collections import Counter
from datetime import datetime, timedelta, timezone
from itertools import combinations

import pytest

from visitlens.operators import audience as AU
from visitlens.operators import paths as P
from visitlens.operators.sessions import raw_sessions
from visitlens.plans import audience
from visitlens.plans.inputs import Inputs, Run


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_audience_of_every_period(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    viewers = {}
    for r in Inputs(spark, data_dir).loaded.selectExpr("user_id", "to_date(ts) day").distinct().collect():
        viewers.setdefault(r.day, set()).add(r.user_id)
    days = sorted(viewers)
    want = {}
    for i, first in enumerate(days):
        seen = set()
        for last in days[i:]:
            seen |= viewers[last]
            want[first, last] = len(seen)
    rows = audience.audience_by_period(spark, data_dir).collect()
    assert len(rows) == len(want)
    assert {(r.first_day, r.last_day): r.n_viewers for r in rows} == want


def plain_peaks(sessions, days):
    """Open sessions at every start and midnight, counted one by one."""
    peaks = {}
    for day in days:
        midnight = datetime(day.year, day.month, day.day)
        instants = {midnight} | {first for first, _ in sessions if first.date() == day}
        peaks[day] = max((sum(first <= t <= last for first, last in sessions), -t.timestamp()) for t in instants)
    return peaks


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_peaks_of_open_sessions(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    raw = raw_sessions(Inputs(spark, data_dir).loaded)
    # Seconds since 1970 do not depend on this machine's time zone.
    at = lambda seconds: datetime.fromtimestamp(seconds, timezone.utc).replace(tzinfo=None)
    found = raw.groupBy("user_id", "session_id").agg({"ts": "min", "*": "count"}).count()
    spans = raw.selectExpr("user_id", "session_id", "unix_micros(ts) / 1e6 t").groupBy("user_id", "session_id").agg({"t": "max"}).collect()
    firsts = raw.selectExpr("user_id", "session_id", "unix_micros(ts) / 1e6 t").groupBy("user_id", "session_id").agg({"t": "min"}).collect()
    last = {(r[0], r[1]): at(r[2]) for r in spans}
    sessions = [(at(r[2]), last[r[0], r[1]]) for r in firsts]
    assert len(sessions) == found
    days = [r.day for r in raw.selectExpr("to_date(ts) day").distinct().collect()]
    want = plain_peaks(sessions, days)
    rows = AU.peak_concurrent_sessions(raw).selectExpr("day", "peak_sessions", "unix_micros(peak_at) / 1e6 t").collect()
    assert {r.day: (r.peak_sessions, -at(r.t).timestamp()) for r in rows} == want


def test_sessions_over_midnight_and_touching_ones(spark):
    start = datetime(2026, 5, 1, 23, 0, tzinfo=timezone.utc)
    visits = [(1, 0, 0), (1, 0, 90), (2, 0, 90), (3, 0, 30), (3, 0, 60), (4, 0, 100)]  # minutes after 23:00
    raw = spark.createDataFrame([(u, s, start + timedelta(minutes=m)) for u, s, m in visits], "user_id long, session_id long, ts timestamp")
    rows = AU.peak_concurrent_sessions(raw).selectExpr("string(day)", "peak_sessions", "string(peak_at)").orderBy("day").collect()
    assert [tuple(r) for r in rows] == [("2026-05-01", 2, "2026-05-01 23:30:00"), ("2026-05-02", 2, "2026-05-02 00:00:00")]


@pytest.mark.parametrize("least,one_in", [(10, 1000), (3, 10**9)])
def test_frequent_paths_equal_a_plain_count(spark, tmp_path, least, one_in):
    start = datetime(2026, 5, 1, tzinfo=timezone.utc)
    lists = [[1, 2, 3, 4], [2, 1, 5], [1, 9, 3, 4], [4, 3], [7, 8]] * 4 + [[1, 2, 3, 4, 5, 6]] * 3 + [[10, 11]] * 2
    rows = [(n, u, 0, item, start + timedelta(minutes=p), None, p + 1)
            for u, items in enumerate(lists) for p, (n, item) in enumerate(((u * 100 + i, x) for i, x in enumerate(items)))]
    clean = spark.createDataFrame(rows, "event_id long, user_id long, session_id long, item_id long, ts timestamp, gap_seconds long, position int")
    counts = Counter(path for items in lists for k in range(2, 7) for path in combinations(items, k))
    want = {path: n for path, n in counts.items() if n >= least and n * one_in >= len(lists)}
    saved = lambda df, name: (df.write.parquet(f"{tmp_path}/{name}"), spark.read.parquet(f"{tmp_path}/{name}"))[1]
    got = P.frequent_visit_sequences(clean, saved, least, one_in).collect()
    assert len(got) == len(want) > 0
    assert {tuple(r["items"]): r.n_sessions for r in got} == want
    assert all(r.share == r.n_sessions / len(lists) for r in got)


def test_frequent_paths_of_no_sessions(spark, data_root):
    run = Run(spark, f"{data_root}/odd", "no_paths")
    assert P.frequent_visit_sequences(run.inputs.clean.limit(0), run.save).count() == 0
