"""The session stream against the batch jobs, with late rows, several batches and a restart."""

import tempfile

from pyspark.sql import functions as F

from tests.compare import diff, rows_of_spark
from visitlens.operators import analytics as A
from visitlens.operators.sessions import clean_sessions
from visitlens.sources.catalog import load_catalog
from visitlens.sources.tables import read_table
from visitlens.sources.visits import load_visits
from visitlens.streaming.sessions_stream import SessionStream


def test_stream_matches_batch_after_restart(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    visits = read_table(spark, data_dir, "visits")
    catalog = load_catalog(read_table(spark, data_dir, "performers"))
    viewers = read_table(spark, data_dir, "viewers")
    scratch = tempfile.mkdtemp(prefix="stream-test-")
    # Deliver the log in arrival order as six files of fifteen days each; rows that
    # arrive late land in a later file than the session they belong to.
    period = F.floor((F.unix_seconds("received_at") - F.lit(1772409600)) / F.lit(15 * 86400)).cast("int")
    parts = visits.withColumn("part", F.greatest(F.lit(0), period)).cache()
    n_parts = parts.agg(F.max("part")).first()[0] + 1
    source = f"{scratch}/source"
    stream = SessionStream(spark, f"{scratch}/state", catalog, viewers, report=True)
    half = n_parts // 2
    for i in range(n_parts):
        parts.filter(F.col("part") == i).drop("part").coalesce(1).write.parquet(f"{source}/part={i:03d}")
        if i == half:
            stream.run(f"{source}", max_files_per_trigger=1)
    # A new object on the same state folder resumes from the checkpoint.
    resumed = SessionStream(spark, f"{scratch}/state", catalog, viewers, report=True)
    resumed.run(f"{source}", max_files_per_trigger=1)

    clean = clean_sessions(load_visits(visits))
    got, want = rows_of_spark(resumed.sessions()), rows_of_spark(clean)
    assert got == want, diff(got, want)
    got, want = rows_of_spark(resumed.exit_categories()), rows_of_spark(A.exit_categories(clean, catalog))
    assert got == want, diff(got, want)
    want_items = A.item_visit_counts(clean, catalog)
    got, want = rows_of_spark(resumed.item_visits()), rows_of_spark(want_items)
    assert got == want, diff(got, want)
    assert resumed.reports().count() >= n_parts
    report = resumed.latest_report().first()
    assert report.n_sessions == A.session_count(clean).first().n_sessions
