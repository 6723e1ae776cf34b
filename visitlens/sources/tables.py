"""Explicit schemas and readers for the input tables.

Every input is read with a fixed schema, never inferred: a column that changes
type upstream then fails the read instead of silently changing results.
"""

from __future__ import annotations

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from visitlens.session import is_missing

log = logging.getLogger(__name__)

# Column layout of each input table, as Spark DDL.
SCHEMAS = {
    "performers": "item_id bigint, category string, hair string, eyes string, line_no bigint",
    "viewers": "user_id bigint, country string, signed_up_at timestamp",
    "visits": (
        "event_id bigint, user_id bigint, item_id bigint, timestamp bigint, "
        "received_at timestamp, device string, referrer string"
    ),
    "interactions": "user_id bigint, item_id bigint, timestamp bigint, interaction double",
    "eval_sessions": "user_id string, session_id string, session_items string",
    "session_requests": (
        "request_id bigint, user_id bigint, requested_at timestamp, item_ids array<bigint>"
    ),
}

# The attribute columns of the catalog, in the order the models use them.
ATTRIBUTES = ("category", "hair", "eyes")


# What stands in for columns that plain exports lack: the order of the catalog and the identity of a visit.
STAND_INS = {
    "performers": {"line_no": "item_id"},
    "visits": {"event_id": "struct(item_id, timestamp, user_id)"},
}


def _warn_about_attributes(name: str, columns: list[str]) -> None:
    for attribute in ATTRIBUTES if name == "performers" else ():
        if attribute not in columns:
            log.warning("the catalog has no column %r; it is treated as all null", attribute)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with the table's fixed schema, or else ``<data_dir>/<name>.csv``."""
    path = f"{data_dir.rstrip('/')}/{name}"
    try:
        if name == "performers":
            _warn_about_attributes(name, spark.read.parquet(f"{path}.parquet").columns)
        return spark.read.schema(SCHEMAS[name]).parquet(f"{path}.parquet")
    except AnalysisException as error:
        if not is_missing(error):
            raise
    return read_csv_table(spark, f"{path}.csv", name)


def has_broken_lines(spark: SparkSession, path: str) -> bool:
    """Whether some value in the CSV files at ``path`` may hold a line break.

    The line on which such a value starts has an odd number of quotation marks.
    """
    marks = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return not spark.read.text(path).filter(marks % 2 == 1).isEmpty()


def read_csv_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a headered CSV file or folder holding one of the input tables.

    Columns are found by name, in any order.  Empty fields are null; other text
    is kept exactly, line breaks included.  Files without line breaks inside values
    are split between many tasks; others are read by one task each.  Absent columns are null, except that
    ``item_id`` orders a catalog without line numbers, and that visits without
    event ids are told apart by viewer, performer and time.
    """
    rows = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", has_broken_lines(spark, path))
        .option("mode", "FAILFAST")
        .csv(path)
    )
    _warn_about_attributes(name, rows.columns)
    fields = StructType.fromDDL(SCHEMAS[name]).fields
    known = rows.select(*[F.nullif(F.col(f.name), F.lit("")).cast(f.dataType).alias(f.name) for f in fields if f.name in rows.columns])
    stand_ins = STAND_INS.get(name, {})
    return known.select(*[
        f.name if f.name in rows.columns else (F.expr(stand_ins[f.name]) if f.name in stand_ins else F.lit(None).cast(f.dataType)).alias(f.name) for f in fields
    ])
