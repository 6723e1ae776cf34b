"""Reports for the people who run the site: devices, late visits, performers, attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitlens.operators.analytics import session_exits_by_item
from visitlens.operators.sessions import SESSION_KEY, clean_sessions
from visitlens.sources.tables import ATTRIBUTES

#: A visit that arrives later than this after its event is late.
LATE_SECONDS = 3600


def device_session_stats(clean: DataFrame, loaded: DataFrame, catalog: DataFrame) -> DataFrame:
    """Sessions, mean length and top exit category per device.

    A session belongs to the device of its earliest kept event that names one;
    sessions without any are left out.  Ties between categories go to the first by name.
    """
    devices = loaded.select("event_id", "device")
    sessions = clean.join(devices, "event_id").groupBy(*SESSION_KEY).agg(
        F.min_by("device", F.when(F.col("device").isNotNull(), F.struct("ts", "event_id"))).alias("device"),
        F.max_by("item_id", "position").alias("item_id"),
        F.count(F.lit(1)).alias("n_events"),
    )
    # One row per device and exit item, so popular items cost the lookup nothing.
    exits = sessions.filter(F.col("device").isNotNull()).groupBy("device", "item_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("n_events").alias("n_events"))
    by_category = exits.join(catalog.select("item_id", "category"), "item_id", "left").groupBy("device", "category").agg(
        F.sum("n").alias("n"), F.sum("n_events").alias("n_events"))
    top = F.min(F.when(F.col("category").isNotNull(), F.struct((-F.col("n")).alias("less"), "category")))
    return by_category.groupBy("device").agg(F.sum("n").alias("n_sessions"), F.sum("n_events").alias("n_events"), top.alias("top")).select(
        "device", "n_sessions", (F.col("n_events") / F.col("n_sessions")).alias("avg_length"),
        F.col("top.category").alias("top_exit_category"), (-F.col("top.less")).alias("top_exit_count"))


def late_arrival_report(loaded: DataFrame) -> DataFrame:
    """Per UTC day: visits, those that arrived late, and the sessions that late visits changed.

    A session is changed if the log without late visits has no session with the same
    kept events.  It counts on the day it starts.
    """
    late = F.unix_micros("received_at") - F.unix_micros("ts") > LATE_SECONDS * 1_000_000
    days = loaded.groupBy(F.to_date("ts").alias("day")).agg(F.count(F.lit(1)).alias("n_visits"), F.count_if(late).alias("n_late"))
    in_time = clean_sessions(loaded.filter(~late)).select(
        "event_id", F.col("session_id").alias("other"), F.count(F.lit(1)).over(Window.partitionBy(*SESSION_KEY)).alias("n_other"))
    compared = clean_sessions(loaded).join(in_time, "event_id", "left").groupBy(*SESSION_KEY).agg(
        F.to_date(F.min("ts")).alias("day"), F.count(F.lit(1)).alias("n"), F.count("other").alias("n_found"),
        F.min("other").alias("first"), F.max("other").alias("last"), F.max("n_other").alias("n_other"))
    same = (F.col("n_found") == F.col("n")) & (F.col("first") == F.col("last")) & (F.col("n_other") == F.col("n"))
    changed = compared.filter(~F.coalesce(same, F.lit(False))).groupBy("day").agg(F.count(F.lit(1)).alias("n_changed"))
    return days.join(changed, "day", "left").select(
        "day", "n_visits", "n_late", (F.col("n_late") / F.col("n_visits")).alias("late_share"),
        F.coalesce("n_changed", F.lit(0)).cast("bigint").alias("n_changed_sessions"))


def performer_scorecard(clean: DataFrame, interactions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Visits, viewers, exits, bounce rate and ratings of every catalog performer, visited or not."""
    visits = clean.groupBy("item_id").agg(F.count(F.lit(1)).alias("n_visits"), F.count_distinct("user_id").alias("n_viewers"))
    exits = session_exits_by_item(clean).select(F.col("exit_item_id").alias("item_id"), F.col("n").alias("n_exits"))
    ratings = interactions.groupBy("item_id").agg(F.count("interaction").alias("n_ratings"), F.avg("interaction").alias("mean_rating"))
    scores = catalog.select("item_id", "category").join(visits, "item_id", "left").join(exits, "item_id", "left").join(ratings, "item_id", "left")
    none = {"n_visits": 0, "n_viewers": 0, "n_exits": 0, "n_ratings": 0}
    return scores.fillna(none).select(
        "item_id", "category", "n_visits", "n_viewers", "n_exits",
        F.when(F.col("n_visits") > 0, F.col("n_exits") / F.col("n_visits")).alias("bounce_rate"), "n_ratings", "mean_rating")


def attribute_transitions(clean: DataFrame, catalog: DataFrame) -> DataFrame:
    """How often each attribute value follows another from one performer of a session to the next.

    Steps from or to a performer without a value do not count for that attribute.
    """
    following = F.lead("item_id").over(Window.partitionBy(*SESSION_KEY).orderBy("position"))
    steps = clean.select("item_id", following.alias("next_id")).filter(F.col("next_id").isNotNull())
    steps = steps.groupBy("item_id", "next_id").agg(F.count(F.lit(1)).alias("n"))
    after = catalog.select(F.col("item_id").alias("next_id"), *[F.col(a).alias(f"next_{a}") for a in ATTRIBUTES])
    pairs = F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("value"), F.col(f"next_{a}").alias("next_value")) for a in ATTRIBUTES])
    counts = (
        steps.join(catalog.select("item_id", *ATTRIBUTES), "item_id").join(after, "next_id")
        .select("n", F.inline(pairs)).filter("value is not null and next_value is not null")
        .groupBy("attribute", "value", "next_value").agg(F.sum("n").alias("n"))
    )
    total = F.sum("n").over(Window.partitionBy("attribute", "value"))
    return counts.withColumn("probability", F.col("n") / total)


def related_values(attribute_counts: DataFrame, top_n: int = 10) -> DataFrame:
    """``value, related``: for each trained value itself, then others of its attributes, then the rest.

    Only the first values of every attribute can enter a list, so no value meets all others.
    """
    values = attribute_counts.select("attribute", "value").distinct()
    by_name = Window.partitionBy("attribute").orderBy("value")
    first = values.withColumn("at", F.row_number().over(by_name)).filter(F.col("at") <= top_n + 1)
    own = first.groupBy("attribute").agg(F.collect_list("value").alias("first"))
    rest = values.select("value").distinct().orderBy("value").limit(2 * top_n + 1).agg(F.array_sort(F.collect_list("value")).alias("rest"))
    near = values.join(own, "attribute").groupBy("value").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("first")))).alias("near"))
    related = F.slice(F.array_distinct(F.concat(F.array("value"), "near", "rest")), 1, top_n)
    return near.join(F.broadcast(rest)).select("value", related.alias("related"))  # ``rest`` is one row


def recommend_by_content(requests: DataFrame, catalog: DataFrame, attribute_counts: DataFrame, top_n: int = 10) -> DataFrame:
    """Values related to the attributes of each request's performers, in request order, each once."""
    own = catalog.select("item_id", F.posexplode(F.array(*ATTRIBUTES)).alias("place", "value"))
    lists = own.join(related_values(attribute_counts, top_n), "value").select("item_id", "place", F.posexplode("related").alias("at", "value"))
    lists = lists.groupBy("item_id", "value").agg(F.min(F.struct("place", "at")).alias("at"))
    items = requests.select("request_id", F.posexplode("item_ids").alias("position", "item_id"))
    # Repeats of a performer in a request add nothing new.
    items = items.groupBy("request_id", "item_id").agg(F.min("position").alias("position"))
    found = items.join(lists, "item_id").groupBy("request_id", "value").agg(F.min(F.struct("position", "at")).alias("at"))
    rank = F.row_number().over(Window.partitionBy("request_id").orderBy("at"))
    return found.select("request_id", rank.alias("rank"), "value")
