"""Performers that many sessions visit in the same order."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.operators.sessions import SESSION_KEY, session_sequences

#: A path is frequent if at least so many sessions hold it, and at least one in ``ONE_IN`` of all sessions.
LEAST_SESSIONS = 10
ONE_IN = 1000


def frequent_visit_sequences(clean: DataFrame, save: Callable[[DataFrame, str], DataFrame],
                             least: int = LEAST_SESSIONS, one_in: int = ONE_IN) -> DataFrame:
    """Ordered lists of two or more performers that frequent sessions hold, others between them or not.

    Paths grow by one performer at a time.  A session visits a performer once, so it holds
    a path in one place only, and a path's places are rows ``(session, position of its
    last performer)``.  They grow by joining the frequent pairs that start at that
    position, because every part of a frequent path is frequent.  ``save`` gets a table
    and its name and returns the written table; there are two for each length.
    """
    n_sessions = clean.select(*SESSION_KEY).distinct().count()
    enough = max(least, -(-n_sessions // one_in))

    def frequent(places: DataFrame, length: int) -> DataFrame:
        return save(places.groupBy("items").agg(F.count(F.lit(1)).alias("n_sessions")).filter(F.col("n_sessions") >= enough), f"paths_{length}")

    # A cleaned session holds a performer once: its rows are its sessions.
    common = clean.groupBy("item_id").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= enough).select("item_id")
    visits = session_sequences(clean.join(common, "item_id")).select(*SESSION_KEY, "item_ids")
    first = visits.select(*SESSION_KEY, "item_ids", F.posexplode("item_ids").alias("start", "item_id"))
    later = F.slice("item_ids", F.col("start") + 2, F.size("item_ids"))
    pairs = first.select(*SESSION_KEY, "start", "item_id", F.posexplode(later).alias("after", "next_id")).select(
        *SESSION_KEY, "start", (F.col("start") + F.col("after") + 1).alias("end"), F.array("item_id", "next_id").alias("items"))
    found = [frequent(pairs, 2)]
    pairs = save(pairs.join(found[0].select("items"), "items", "left_semi"), "places_2")
    steps = pairs.select(*SESSION_KEY, F.col("start").alias("end"), F.col("end").alias("next_end"), F.col("items")[1].alias("next_id"))
    places = pairs.select(*SESSION_KEY, "end", "items")
    while not found[-1].isEmpty():
        length = len(found) + 2
        longer = places.join(steps, [*SESSION_KEY, "end"]).select(
            *SESSION_KEY, F.col("next_end").alias("end"), F.concat("items", F.array("next_id")).alias("items"))
        found.append(frequent(longer, length))
        places = save(longer.join(found[-1].select("items"), "items", "left_semi"), f"places_{length}")
    every = reduce(DataFrame.unionByName, found)
    return every.select("items", "n_sessions", (F.col("n_sessions") / F.lit(max(n_sessions, 1))).alias("share"))
