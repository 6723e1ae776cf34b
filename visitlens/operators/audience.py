"""How many viewers a period reaches and how many sessions are open at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitlens.operators.sessions import SESSION_KEY

#: Open sessions are followed inside spans of so many seconds, which divide a day.
SPAN_SECONDS = 300


def daily_audience(loaded: DataFrame) -> DataFrame:
    """One summary per day: its viewers, counted by the day of their previous visit (null for their first).

    A viewer is new to a period exactly on the first visited day in it, whose previous day
    lies before the period.  So these counts give the exact audience of any period, and they
    need at most one row for each pair of days, however many viewers there are.
    """
    days = loaded.select("user_id", F.to_date("ts").alias("day")).distinct()
    previous = F.lag("day").over(Window.partitionBy("user_id").orderBy("day"))
    return days.select("day", previous.alias("previous_day")).groupBy("day", "previous_day").agg(F.count(F.lit(1)).alias("n_viewers"))


def audience_by_period(daily: DataFrame) -> DataFrame:
    """Different viewers of every period between two days of :func:`daily_audience`, both included."""
    # One row per day: numbering them needs no more than the calendar.
    numbered = daily.select("day").distinct().withColumn("at", F.row_number().over(Window.orderBy("day")))
    periods = numbered.select(F.col("day").alias("last_day"), F.explode(F.sequence(F.lit(1), "at")).alias("at")).join(
        numbered.withColumnRenamed("day", "first_day").withColumn("before", F.lag("first_day").over(Window.orderBy("first_day"))), "at")
    # Viewers of the last day whose previous day is the one just before the period, or who had none if the period starts with the first day.
    counts = daily.select(F.col("day").alias("last_day"), F.col("previous_day").alias("before"), "n_viewers")
    known = periods.join(counts, (periods["last_day"] == counts["last_day"]) & periods["before"].eqNullSafe(counts["before"]), "left").select(
        "first_day", periods["last_day"], F.coalesce("n_viewers", F.lit(0)).alias("n"))
    new = known.withColumn("n", F.sum("n").over(Window.partitionBy("last_day").orderBy("first_day")))
    total = F.sum("n").over(Window.partitionBy("first_day").orderBy("last_day"))
    return new.select("first_day", "last_day", total.cast("double").alias("n_viewers"))


def peak_concurrent_sessions(raw: DataFrame) -> DataFrame:
    """Per UTC day with visits, the most sessions open at one instant and the first instant of that day with so many.

    A session is open from its first to its last visit, both included.  Starts and ends are
    counted per instant and followed inside short spans; only the totals of the spans,
    bounded by the calendar, are added up in one place.
    """
    sessions = raw.groupBy(*SESSION_KEY).agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    moves = sessions.select(F.inline(F.array(
        F.struct(F.col("first").alias("ts"), F.lit(1).alias("up"), F.lit(0).alias("down")),
        F.struct(F.col("last").alias("ts"), F.lit(0).alias("up"), F.lit(1).alias("down")))))
    # Sessions can be open at midnight, so every day with visits starts with an instant of its own.
    midnights = raw.select(F.to_date("ts").alias("day")).distinct().select(
        F.col("day").cast("timestamp").alias("ts"), F.lit(0).alias("up"), F.lit(0).alias("down"))
    instants = moves.unionByName(midnights).groupBy("ts").agg(F.sum("up").alias("up"), F.sum("down").alias("down")).withColumn(
        "span", F.floor(F.unix_seconds("ts") / SPAN_SECONDS))
    earlier = Window.orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    spans = instants.groupBy("span").agg(F.sum(F.col("up") - F.col("down")).alias("net")).select(
        "span", F.coalesce(F.sum("net").over(earlier), F.lit(0)).alias("open_before"))
    inside = Window.partitionBy("span").orderBy("ts")
    still_open = F.col("open_before") + F.sum(F.col("up") - F.col("down")).over(inside) + F.col("down")
    followed = instants.join(spans, "span").select("ts", still_open.alias("n"))
    best = F.min(F.struct((-F.col("n")).alias("less"), "ts")).alias("best")
    return followed.groupBy(F.to_date("ts").alias("day")).agg(best).select(
        "day", (-F.col("best.less")).alias("peak_sessions"), F.col("best.ts").alias("peak_at"))
