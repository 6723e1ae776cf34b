"""A stop inside a batch of the session stream, on visits made up for the test."""

from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from visitlens.plans.stream import stream_session_report
from visitlens.streaming.sessions_stream import SessionStream

VISITS = "event_id long, user_id long, item_id long, timestamp long, received_at timestamp, device string, referrer string"


def _deliver(spark, folder, rows):
    now = datetime(2026, 3, 2)
    rows = [(*row, now, None, None) for row in rows]
    spark.createDataFrame(rows, VISITS).coalesce(1).write.mode("append").parquet(f"{folder}/visits.parquet")


def test_a_stopped_batch_is_neither_lost_nor_doubled(spark, tmp_path, monkeypatch):
    catalog = [(1, "a", "x", "y", 1), (2, "b", "x", "y", 2), (3, "b", "x", "y", 3)]
    spark.createDataFrame(catalog, "item_id long, category string, hair string, eyes string, line_no long").write.parquet(f"{tmp_path}/performers.parquet")
    spark.createDataFrame([(7, "Spain", datetime(2026, 1, 1))], "user_id long, country string, signed_up_at timestamp").write.parquet(f"{tmp_path}/viewers.parquet")
    _deliver(spark, tmp_path, [(1, 7, 1, 1000), (2, 7, 2, 1100), (3, 8, 1, 1000), (4, 8, 3, 40000), (5, None, 1, 5)])
    state = f"{tmp_path}/state"
    append = SessionStream._append

    def stop_before_viewers(self, rows, table, batch_id):
        if table == "viewers":
            raise RuntimeError("stopped")
        append(self, rows, table, batch_id)

    with monkeypatch.context() as patched:
        patched.setattr(SessionStream, "_append", stop_before_viewers)
        with pytest.raises(StreamingQueryException):
            stream_session_report(spark, str(tmp_path), state)
    report = stream_session_report(spark, str(tmp_path), state).first()
    assert (report.n_sessions, report.avg_length, report.top_exit_category, report.top_exit_count) == (1, 2.0, "b", 1)

    # A late visit joins the two lone visits of viewer 8; a second delivery of visit 1 changes nothing.
    _deliver(spark, tmp_path, [(6, 8, 2, 20000), (1, 7, 1, 1000)])
    report = stream_session_report(spark, str(tmp_path), state).first()
    assert (report.n_sessions, report.avg_length, report.top_exit_count) == (2, 2.5, 2)
    stream = SessionStream(spark, state, None, None)
    assert sorted((r.event_id, r.position) for r in stream.sessions().collect()) == [(1, 1), (2, 2), (3, 1), (4, 3), (6, 2)]
