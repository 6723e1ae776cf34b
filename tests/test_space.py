"""What jobs shuffle and write, on visits made up for the test."""

import re
from datetime import datetime, timedelta, timezone

import numpy as np
import pytest

from visitlens.operators import attributes as AT
from visitlens.operators import nearest
from visitlens.operators import neighbors as NB
from visitlens.operators import similarity as SIM
from visitlens.plans import audience, reports
from visitlens.plans.inputs import Run
from visitlens.sources import visits as visit_ops
from visitlens.sources.tables import read_table
from visitlens.streaming.sessions_stream import SessionStream

COLUMNS = "event_id long, user_id long, item_id long, timestamp long, received_at timestamp, device string, referrer string"
START = datetime(2026, 4, 20, tzinfo=timezone.utc)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("visits"))
    rows = []
    for i in range(240):
        at = START + timedelta(days=i % 40, minutes=i // 40)
        rows.append((i, i % 40 % 7, i // 40 % 5, int(at.timestamp()), at, "web", "https://example.com/"))
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{folder}/visits.parquet")
    return folder


@pytest.fixture
def saved(monkeypatch):
    """The columns of the tables that runs save, by name."""
    columns, save = {}, Run.save
    monkeypatch.setattr(Run, "save", lambda run, df, table: columns.setdefault(table, df.columns) and save(run, df, table))
    return columns


def test_session_neighbors_read_written_weights(spark):
    clean = spark.createDataFrame([(u, 0, i) for u in range(4) for i in range(u + 2)], "user_id long, session_id long, item_id long")
    neighbors = SIM.approx_item_neighbors(clean, 3)
    assert "ExistingRDD" not in neighbors._jdf.queryExecution().executedPlan().toString()  # the sessions are not read again
    assert neighbors.count() == 5 * 3


def test_packed_codes_compress():
    import pyarrow as pa

    codes = np.sort(np.random.default_rng(1).integers(0, 60_000, (500, 40)), axis=1).astype(np.int32).ravel()
    packed = nearest._packed(codes)
    assert (nearest._unpacked(packed) == codes).all()
    assert len(pa.compress(packed, "lz4", asbytes=True)) < 0.7 * len(pa.compress(codes.tobytes(), "lz4", asbytes=True))


def test_late_arrivals_save_only_what_they_need(spark, data_dir, saved):
    assert reports.late_arrival_report(spark, data_dir).count() == 40
    assert not {"device", "referrer"} & set(saved["loaded_visits"])


def test_return_scores_clean_the_visits_once_per_date(spark, data_dir, saved):
    scores = audience.viewer_return_scores(spark, data_dir)
    assert not {"device", "referrer"} & set(saved["loaded_visits"])
    assert "Window" not in scores._jdf.queryExecution().executedPlan().toString()
    assert scores.count() == 7


def test_a_batch_reads_its_sessions_without_a_shuffle_of_all(spark, data_dir, tmp_path, monkeypatch):
    catalog = spark.createDataFrame([(i, "a") for i in range(5)], "item_id long, category string")
    plans, append = {}, SessionStream._append

    def noted(self, rows, table, batch_id):
        plans[table] = rows._jdf.queryExecution().optimizedPlan().toString()
        append(self, rows, table, batch_id)

    monkeypatch.setattr(SessionStream, "_append", noted)
    stream = SessionStream(spark, str(tmp_path), catalog, None)
    stream.run(f"{data_dir}/visits.parquet")
    for table in ("item_visits", "exits"):
        assert "gap_seconds" not in plans[table].split("Relation")[0]
    assert stream.item_visits().count() == 5


def test_neighbor_lists_travel_whole(spark):
    catalog = spark.createDataFrame([(i,) for i in range(1, 6)], "item_id long")
    neighbors = spark.createDataFrame(
        [(i, r + 1, n) for i in range(1, 5) for r, n in enumerate([i, i % 4 + 1, 9])], "item_id long, rank int, neighbor_id long")
    requests = spark.createDataFrame([(1, [3, None, 1, 3]), (2, [5, 7]), (3, [5, 2]), (4, None)], "request_id long, item_ids array<long>")
    recs = {
        "neighbors": NB.recommend_by_neighbors(requests, catalog, neighbors, 3),
        "hybrid": NB.recommend_hybrid(requests, catalog, neighbors, 3),
    }
    for df in recs.values():
        assert "neighbor_id" not in df._jdf.queryExecution().optimizedPlan().toString()  # no row per request item and neighbor
    lists = {name: sorted(tuple(r) for r in df.collect()) for name, df in recs.items()}
    assert lists["neighbors"] == [(1, 1, 3), (1, 2, 4), (1, 3, 9), (1, 4, 1), (1, 5, 2), (3, 1, 2), (3, 2, 3), (3, 3, 9)]
    assert lists["hybrid"] == [(1, 1, 4), (1, 2, 9), (1, 3, 2), (3, 1, 3), (3, 2, 9)]


def test_open_lists_are_narrow_rows(spark, monkeypatch):
    types, keep = {}, AT.AttributeIndex._keep
    monkeypatch.setattr(AT.AttributeIndex, "_keep", lambda index, df, table: types.setdefault(table.split("-")[0], dict(df.dtypes)) and keep(index, df, table))
    catalog = spark.createDataFrame([(i, i, "ab"[i % 2], "xyz"[i % 3], None) for i in range(12)],
                                    "item_id long, line_no long, category string, hair string, eyes string")
    model = spark.createDataFrame([("category", "a", 1), ("category", "b", 1), ("hair", "x", 1), ("hair", "y", 1)], "attribute string, value string, n long")
    requests = spark.createDataFrame([(1, [0, 6, 3])], "request_id long, item_ids array<long>")
    recs = AT.recommend_by_attributes(requests, catalog, model, 4)
    # Values a and x count 2 and 3 times; b once.
    assert sorted(tuple(r) for r in recs.collect()) == [(1, 1, 9, 4), (1, 2, 2, 2), (1, 3, 4, 2), (1, 4, 8, 2)]
    assert types["asked"]["counts"] == "array<bigint>"
    assert not any(t.startswith("array") for t in types["open"].values())


def test_event_ids_are_compared_in_bounded_tasks(spark, data_dir, monkeypatch):
    monkeypatch.setattr(visit_ops, "IDS_PER_TASK", 50)
    visits = read_table(spark, data_dir, "visits")
    visits = visits.unionByName(visits.filter("event_id < 7"))
    none = spark.createDataFrame([], "user_id long, item_id long")
    report = visit_ops.visit_quality_report(visits, none, none)
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(event_id#\d+L, 5\)", plan)  # 247 rows
    assert {r.reason: r.n_rows for r in report.collect()}["repeated_delivery"] == 7
