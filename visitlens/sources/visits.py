"""Ingest of the raw visit log: validation, quarantine, de-duplication."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Event ids that one task compares, about.
IDS_PER_TASK = 2_000_000
LOADED_COLUMNS = ("event_id", "user_id", "item_id", "ts", "received_at", "device", "referrer")


def _valid() -> F.Column:
    return F.col("user_id").isNotNull() & F.col("item_id").isNotNull() & F.col("timestamp").isNotNull()


def quarantined_visits(visits: DataFrame) -> DataFrame:
    """Raw rows lacking a user, an item or an event time, with their original columns."""
    return visits.filter(~_valid())


def with_event_time(visits: DataFrame) -> DataFrame:
    """Valid rows with ``ts``, the event instant parsed from Unix seconds."""
    return visits.filter(_valid()).withColumn("ts", F.timestamp_seconds("timestamp"))


def load_visits(visits: DataFrame) -> DataFrame:
    """The loaded visit log: valid rows, one per ``event_id``, with ``ts`` parsed.

    Re-deliveries share their ``event_id`` and are identical, so any copy
    serves.  Unknown users and items are kept.
    """
    return with_event_time(visits).dropDuplicates(["event_id"]).select(*LOADED_COLUMNS)


def visit_quality_report(visits: DataFrame, viewers: DataFrame, performers: DataFrame) -> DataFrame:
    """Defect counts of the raw visit log, one row per reason (six rows).

    Unknown users and items are found by first counting rows per id (combined
    map-side, so hot ids cost nothing) and only then anti-joining the counts
    with the dimension ids.  Nearly all event ids differ, so combining them before
    the shuffle would only take memory; each task gets a bounded number of them.
    """
    ids = visits.select("event_id").repartition(1 + visits.count() // IDS_PER_TASK, "event_id")
    basic = visits.agg(
        F.count_if(F.col("user_id").isNull()).alias("null_user"),
        F.count_if(F.col("item_id").isNull()).alias("null_item"),
        F.count_if(F.col("timestamp").isNull()).alias("null_timestamp"),
    ).select(F.expr(
        "stack(3, 'null_user', null_user, 'null_item', null_item, 'null_timestamp', null_timestamp)"
        " as (reason, n_rows)"
    ))
    repeated = (
        ids.groupBy("event_id").agg(F.count(F.lit(1)).alias("n"))
        .agg(F.sum(F.col("n") - 1).alias("n_rows"))
        .select(F.lit("repeated_delivery").alias("reason"), F.coalesce("n_rows", F.lit(0)).alias("n_rows"))
    )

    def unknown(key: str, dim: DataFrame, reason: str) -> DataFrame:
        per_id = visits.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        missing = per_id.join(dim.select(key).distinct(), key, "left_anti")
        return missing.agg(F.sum("n").alias("n_rows")).select(
            F.lit(reason).alias("reason"), F.coalesce("n_rows", F.lit(0)).alias("n_rows")
        )

    return (
        basic.unionByName(repeated)
        .unionByName(unknown("user_id", viewers, "unknown_user"))
        .unionByName(unknown("item_id", performers, "unknown_item"))
        .select("reason", F.col("n_rows").cast("bigint").alias("n_rows"))
    )
