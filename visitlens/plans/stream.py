"""Streaming jobs: session tables kept current while the visit log streams in.

Each job consumes every visit file at ``<data_dir>/visits.parquet`` as a
stream (late rows and re-deliveries included) and returns the maintained table
after the last batch.  With a ``state_dir``, a job keeps its tables and its
progress there, and the next call goes on where the last one stopped; without
one, it starts anew in a folder of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from visitlens.plans.inputs import Run
from visitlens.streaming.sessions_stream import SessionStream


def _stream(spark: SparkSession, data_dir: str, job: str, state_dir: str | None, report: bool = False) -> SessionStream:
    run = Run(spark, data_dir, job)
    catalog = run.catalog
    stream = SessionStream(spark, state_dir or f"{run.dir}/stream", catalog, run.inputs.viewers, report=report)
    stream.run(f"{data_dir.rstrip('/')}/visits.parquet")
    return stream


def stream_clean_sessions(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Cleaned sessions maintained from the visit stream."""
    return _stream(spark, data_dir, "stream_clean_sessions", state_dir).sessions()


def stream_exit_categories(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Exit counts per category maintained from the visit stream."""
    return _stream(spark, data_dir, "stream_exit_categories", state_dir).exit_categories()


def stream_item_visits(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Kept-visit counts per performer maintained from the visit stream."""
    return _stream(spark, data_dir, "stream_item_visits", state_dir).item_visits()


def stream_session_report(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """The report row published after the last batch of the visit stream."""
    return _stream(spark, data_dir, "stream_session_report", state_dir, report=True).latest_report()
