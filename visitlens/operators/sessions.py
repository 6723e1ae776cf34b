"""Sessionization of the loaded visit log.

A viewer's visits, in event order ``(ts, event_id)``, split into sessions at
gaps of eight hours or more.  Within a session only the first visit of each
performer is kept, and sessions left with fewer than two events are dropped.

The visits of one viewer go to one task, in a single shuffle, and all further
steps take place there.

Skew.  A single account (a shared kiosk login, a crawler) can hold a large
share of all visits, which no single task should get.  The events of viewers with
more than ``busy_visits`` visits are cut into ``(user_id, time bucket)`` groups of
at most ``bucket_seconds`` instead.  Because a bucket is never longer than the session gap,
only the first event of a bucket can start a session; the per-bucket summary
(one row per viewer and bucket, bounded by the time span, not by the number of
events) is then the only thing numbered per viewer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A gap of this many seconds (8 hours) or more between two visits of a viewer starts a new session.
SESSION_GAP_SECONDS = 28_800
# Width of the time buckets that spread one viewer's events over many tasks; at most the gap.
BUCKET_SECONDS = 300
# Viewers with more visits than this are spread over many tasks.
BUSY_VISITS = 200_000

SESSION_KEY = ("user_id", "session_id")
RAW_COLUMNS = ("event_id", "user_id", "item_id", "ts", "gap_seconds", "new_session", "session_id")
CLEAN_COLUMNS = ("event_id", "user_id", "session_id", "item_id", "ts", "gap_seconds", "position")


def _usual_and_busy(loaded: DataFrame, busy_visits: int) -> tuple[DataFrame, DataFrame]:
    """The events of viewers with up to ``busy_visits`` visits, and those of the others."""
    events = loaded.select("event_id", "user_id", "item_id", "ts").filter(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    # Few viewers can have so many visits.
    busy = F.broadcast(events.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > busy_visits).select("user_id"))
    return events.join(busy, "user_id", "left_anti"), events.join(busy, "user_id", "left_semi")


def _sessions_of_usual(events: DataFrame, gap_seconds: int) -> DataFrame:
    """:func:`raw_sessions` with each viewer's events in one task."""
    in_order = Window.partitionBy("user_id").orderBy("sec", "event_id")
    gap = F.col("sec") - F.col("prev_sec")
    return (
        events.withColumn("sec", F.unix_seconds("ts"))
        .withColumn("prev_sec", F.lag("sec").over(in_order))
        .withColumn("prev_event", F.lag("event_id").over(in_order))
        .withColumn("gap_seconds", gap.cast("bigint"))
        .withColumn("new_session", F.when(F.col("gap_seconds") >= gap_seconds, 1).otherwise(0))
        .withColumn("session_id", F.sum("new_session").over(in_order.rowsBetween(Window.unboundedPreceding, 0)).cast("bigint"))
        # Copies of an event stand next to each other; as their gap is 0, they count for nothing above.
        .filter(F.col("prev_sec").isNull() | (F.col("gap_seconds") != 0) | ~F.col("event_id").eqNullSafe(F.col("prev_event")))
        .select(*RAW_COLUMNS)
    )


def _sessions_of_busy(events: DataFrame, gap_seconds: int, bucket_seconds: int) -> DataFrame:
    """:func:`raw_sessions` with each viewer's events spread over many tasks."""
    base = (
        events.withColumn("sec", F.unix_seconds("ts"))
        .withColumn("bucket", F.floor(F.col("sec") / F.lit(bucket_seconds)))
    )
    events = (
        base.repartition("user_id", "bucket")
        # Copies of an event share its user and time, hence its bucket: this drops
        # re-deliveries without another shuffle (a no-op on already loaded visits).
        .dropDuplicates(["user_id", "bucket", "event_id"])
    )
    in_bucket = Window.partitionBy("user_id", "bucket").orderBy("sec", "event_id")
    events = events.withColumn("prev_sec", F.lag("sec").over(in_bucket))

    # Bucket bounds straight from the scan: copies do not move a minimum or maximum,
    # and the map-side combine shrinks the shuffle to one row per (viewer, bucket).
    per_user = Window.partitionBy("user_id").orderBy("bucket")
    buckets = (
        base.groupBy("user_id", "bucket")
        .agg(F.min("sec").alias("first_sec"), F.max("sec").alias("last_sec"))
        .withColumn("prev_bucket_last", F.lag("last_sec").over(per_user))
        .withColumn(
            "bucket_starts",
            F.when(F.col("first_sec") - F.col("prev_bucket_last") >= gap_seconds, 1).otherwise(0),
        )
        .withColumn(
            "session_id",
            F.sum("bucket_starts").over(per_user.rowsBetween(Window.unboundedPreceding, 0)).cast("bigint"),
        )
        .select("user_id", "bucket", "prev_bucket_last", "session_id")
    )
    gap = F.coalesce(F.col("sec") - F.col("prev_sec"), F.col("sec") - F.col("prev_bucket_last"))
    return (
        events.join(buckets, ["user_id", "bucket"])
        .withColumn("gap_seconds", gap.cast("bigint"))
        .withColumn("new_session", F.when(F.col("gap_seconds") >= gap_seconds, 1).otherwise(0))
        .select(*RAW_COLUMNS)
    )


def _raw_parts(loaded: DataFrame, gap_seconds: int, bucket_seconds: int, busy_visits: int) -> tuple[DataFrame, DataFrame]:
    if not 0 < bucket_seconds <= gap_seconds:
        raise ValueError("bucket_seconds must be positive and no longer than gap_seconds")
    usual, busy = _usual_and_busy(loaded, busy_visits)
    return _sessions_of_usual(usual, gap_seconds), _sessions_of_busy(busy, gap_seconds, bucket_seconds)


def raw_sessions(loaded: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS,
                 bucket_seconds: int = BUCKET_SECONDS, busy_visits: int = BUSY_VISITS) -> DataFrame:
    """Number every loaded visit with its per-user session.

    Returns one row per loaded visit with ``gap_seconds`` (time since the
    viewer's previous event, null for the first), ``new_session`` (1 when that
    gap is at least ``gap_seconds``) and ``session_id`` (running sum of
    ``new_session``, from 0).  Repeat visits and one-event sessions are kept.
    """
    usual, busy = _raw_parts(loaded, gap_seconds, bucket_seconds, busy_visits)
    return usual.unionByName(busy)


def clean_sessions(loaded: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS, bucket_seconds: int = BUCKET_SECONDS,
                   min_events: int = 2, busy_visits: int = BUSY_VISITS) -> DataFrame:
    """Sessionized visits: first visit of each performer per session, short sessions dropped.

    Session ids are fixed before any row is removed, so kept ids can have
    holes.  ``position`` is the 1-based place of a kept event in its session.
    """
    # Each part is cleaned where its shuffle has put it; after the union, all visits would travel again.
    usual, busy = _raw_parts(loaded, gap_seconds, bucket_seconds, busy_visits)
    return _first_visits(usual, min_events).unionByName(_first_visits(busy, min_events))


def _first_visits(raw: DataFrame, min_events: int) -> DataFrame:
    """The cleaned sessions of numbered visits.

    The first-visit step is an aggregation per ``(user, session, item)``,
    combined map-side, so a viewer who revisits one performer thousands of
    times in a session costs one row after the combine.
    """
    first = (
        raw.groupBy("user_id", "session_id", "item_id")
        .agg(F.min(F.struct(F.col("ts"), F.col("event_id"), F.col("gap_seconds"))).alias("f"))
        .select("user_id", "session_id", "item_id",
                F.col("f.ts").alias("ts"), F.col("f.event_id").alias("event_id"),
                F.col("f.gap_seconds").alias("gap_seconds"))
    )
    in_session = Window.partitionBy(*SESSION_KEY).orderBy("ts", "event_id")
    whole = in_session.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (
        first.withColumn("position", F.row_number().over(in_session))
        .withColumn("n_kept", F.count(F.lit(1)).over(whole))
        .filter(F.col("n_kept") >= min_events)
        .select(*CLEAN_COLUMNS)
    )


def session_lengths(clean: DataFrame) -> DataFrame:
    """Kept events per cleaned session: ``user_id, session_id, n_events``."""
    return clean.groupBy(*SESSION_KEY).agg(F.count(F.lit(1)).alias("n_events"))


def session_sequences(clean: DataFrame) -> DataFrame:
    """Ordered item list and last item of every cleaned session."""
    ordered = F.array_sort(F.collect_list(F.struct("position", "item_id")))
    return (
        clean.groupBy(*SESSION_KEY)
        .agg(ordered.alias("visits"))
        .select(*SESSION_KEY, F.transform("visits", lambda v: v["item_id"]).alias("item_ids"))
        .withColumn("target_item_id", F.element_at("item_ids", -1))
    )


def session_exit_items(clean: DataFrame) -> DataFrame:
    """The item of the last kept event of each session (``exit_item_id``)."""
    return clean.groupBy(*SESSION_KEY).agg(F.max_by("item_id", "position").alias("exit_item_id"))


def session_exits(clean: DataFrame, catalog: DataFrame) -> DataFrame:
    """Exit performer of every cleaned session with its catalog category (null if unknown)."""
    return (
        session_exit_items(clean)
        .join(catalog.select(F.col("item_id").alias("exit_item_id"), F.col("category").alias("exit_category")),
              "exit_item_id", "left")
        .select("user_id", "session_id", "exit_item_id", "exit_category")
    )


def session_starts(clean: DataFrame) -> DataFrame:
    """Start instant (first kept event) and length of every cleaned session."""
    return clean.groupBy(*SESSION_KEY).agg(
        F.min("ts").alias("start_ts"), F.count(F.lit(1)).alias("n_events")
    )
