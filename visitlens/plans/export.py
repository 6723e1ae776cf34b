"""Export jobs: the cleaned sessions written as text files for other tools.

Two layouts: headerless lines ``4,9,2<TAB>2`` (item ids, a tab, the last item
again) and a headered CSV ``user_id,session_id,session_items`` that the
evaluation jobs read back with :func:`visitlens.operators.evaluation.parse_session_items`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.operators.sessions import session_sequences
from visitlens.plans.inputs import Run
from visitlens.sources.tables import SCHEMAS


def session_lines(sequences: DataFrame) -> DataFrame:
    """``user_id, session_id, line`` with ``line`` = ids joined by ``,``, a tab, the last id."""
    items = F.array_join(F.transform("item_ids", lambda i: i.cast("string")), ",")
    line = F.concat(items, F.lit("\t"), F.col("target_item_id").cast("string"))
    return sequences.select("user_id", "session_id", line.alias("line"))


def eval_session_rows(sequences: DataFrame) -> DataFrame:
    """Sessions in the evaluation-file layout: decimal text ids and comma-joined items."""
    return sequences.select(
        F.col("user_id").cast("string").alias("user_id"),
        F.col("session_id").cast("string").alias("session_id"),
        F.array_join(F.transform("item_ids", lambda i: i.cast("string")), ",").alias("session_items"),
    )


def write_session_lines(lines: DataFrame, path: str) -> None:
    """Write only the ``line`` column as headerless text files, one line per session."""
    lines.select("line").write.text(path)


def write_eval_sessions(rows: DataFrame, path: str) -> None:
    """Write a headered CSV folder whose ``session_items`` values are always quoted."""
    rows.write.option("header", True).option("quoteAll", True).csv(path)


def read_eval_sessions_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an evaluation-sessions CSV (headered, quoted items) with the fixed schema."""
    return (
        spark.read.schema(SCHEMAS["eval_sessions"])
        .option("header", True)
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .csv(path)
    )


def export_session_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every cleaned session as one text line; return the lines with their session keys."""
    run = Run(spark, data_dir, "export_session_lines")
    lines = run.save(session_lines(session_sequences(run.clean)), "session_lines_table")
    write_session_lines(lines, run.path("session_lines"))
    return lines


def export_eval_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned sessions as a headered CSV the evaluation jobs can read back."""
    run = Run(spark, data_dir, "export_eval_sessions")
    rows = eval_session_rows(session_sequences(run.clean))
    write_eval_sessions(rows, run.path("eval_sessions_csv"))
    return read_eval_sessions_csv(spark, run.path("eval_sessions_csv"))
