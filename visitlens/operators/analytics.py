"""Session statistics: counts, lengths, exits, countries and item visits.

Everything here aggregates before it joins: cleaned rows are first counted per
item or per viewer (combined map-side, so hot performers and the shared guest
account collapse to one row per task), and only those small per-key counts meet
the catalog or the viewers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitlens.operators.sessions import (
    SESSION_KEY,
    session_exit_items,
    session_exits,
    session_lengths,
    session_starts,
)

HISTOGRAM_BINS = 10


def session_count(clean: DataFrame) -> DataFrame:
    """``n_sessions`` (distinct ``(user_id, session_id)``) and ``n_session_ordinals``.

    The second is the number of distinct per-user session ordinals.  Session
    numbers restart at 0 for every viewer, so it is not a session count; it is
    kept for comparison with reports that used it as one.
    """
    return session_lengths(clean).agg(
        F.count(F.lit(1)).alias("n_sessions"),
        F.count_distinct("session_id").alias("n_session_ordinals"),
    )


def avg_session_length(clean: DataFrame) -> DataFrame:
    """Mean kept events per cleaned session (null without sessions)."""
    return session_lengths(clean).agg(F.avg("n_events").alias("avg_length"))


def session_length_histogram(clean: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Sessions per equal-width bin of session length; always ``bins`` rows.

    With ``lo``/``hi`` the shortest/longest session, a length ``n`` falls in
    bin ``min(bins-1, (n-lo)*bins div (hi-lo))``; if ``lo == hi`` the range is
    ``[lo-0.5, lo+0.5]`` and every session lands in the middle bin.  Lengths are
    first counted per distinct length, a table bounded by the longest session,
    so the range and binning never touch per-session rows.
    """
    return length_histogram(session_lengths(clean).groupBy("n_events").agg(F.count(F.lit(1)).alias("n")), bins)


def length_histogram(by_length: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """The histogram of ``n`` sessions for each length ``n_events``."""
    everything = Window.partitionBy()
    ranged = by_length.withColumn("lo", F.min("n_events").over(everything)).withColumn(
        "hi", F.max("n_events").over(everything)
    )
    width = F.col("hi") - F.col("lo")
    binned = ranged.withColumn(
        "bin",
        F.when(width == 0, F.lit(bins // 2)).otherwise(
            F.least(F.lit(bins - 1), ((F.col("n_events") - F.col("lo")) * bins).cast("bigint") / width)
            .cast("int")
        ),
    )
    counts = binned.groupBy("bin").agg(F.sum("n").alias("n_sessions"))
    edges = (
        binned.groupBy("lo", "hi")
        .agg(F.lit(1).alias("one"))
        .select("lo", "hi", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    )
    start = F.when(F.col("lo") == F.col("hi"), F.col("lo") - 0.5).otherwise(F.col("lo").cast("double"))
    step = F.when(F.col("lo") == F.col("hi"), F.lit(1.0 / bins)).otherwise(
        (F.col("hi") - F.col("lo")).cast("double") / bins
    )
    return (
        edges.join(counts, "bin", "left")
        .select(
            F.col("bin").cast("int").alias("bin"),
            (start + F.col("bin") * step).alias("bin_start"),
            (start + (F.col("bin") + 1) * step).alias("bin_end"),
            F.coalesce("n_sessions", F.lit(0)).cast("bigint").alias("n_sessions"),
        )
    )


def exit_categories(clean: DataFrame, catalog: DataFrame) -> DataFrame:
    """Cleaned sessions ending on each non-null category (a count, not a rate)."""
    return exits_per_category(session_exits_by_item(clean), catalog)


def exits_per_category(exits: DataFrame, catalog: DataFrame) -> DataFrame:
    """``n`` exits of each ``exit_item_id``, added up by category."""
    per_item = (
        exits.join(catalog.select(F.col("item_id").alias("exit_item_id"), "category"), "exit_item_id")
        .filter(F.col("category").isNotNull())
    )
    return per_item.groupBy("category").agg(F.sum("n").cast("bigint").alias("n_exits"))


def session_exits_by_item(clean: DataFrame) -> DataFrame:
    """Number of sessions ending on each item, before any lookup."""
    return session_exit_items(clean).groupBy("exit_item_id").agg(F.count(F.lit(1)).alias("n"))


def top_by(df: DataFrame, metric: str, key: str) -> DataFrame:
    """The row with the largest ``metric``; ties go to the smallest ``key``."""
    return df.orderBy(F.col(metric).desc(), F.col(key).asc()).limit(1)


def top_exit_category(clean: DataFrame, catalog: DataFrame) -> DataFrame:
    """The category most sessions end on, with its count; no rows without exits."""
    return top_by(exit_categories(clean, catalog), "n_exits", "category")


def exit_categories_by_country(clean: DataFrame, catalog: DataFrame, viewers: DataFrame) -> DataFrame:
    """Exit counts per (viewer country, exit category), both non-null and exact."""
    exits = session_exits(clean, catalog).filter(F.col("exit_category").isNotNull())
    per_user = exits.groupBy("user_id", "exit_category").agg(F.count(F.lit(1)).alias("n"))
    known = viewers.filter(F.col("country").isNotNull()).select("user_id", "country")
    return (
        per_user.join(known, "user_id")
        .groupBy("country", F.col("exit_category").alias("category"))
        .agg(F.sum("n").cast("bigint").alias("n_exits"))
    )


def user_visit_counts(clean: DataFrame, viewers: DataFrame) -> DataFrame:
    """Kept visits per known viewer with a country: ``user_id, country, n_visits``."""
    return visits_with_country(clean.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_visits")), viewers)


def visits_with_country(per_user: DataFrame, viewers: DataFrame) -> DataFrame:
    """``n_visits`` of each ``user_id`` that is known and has a country."""
    known = viewers.filter(F.col("country").isNotNull()).select("user_id", "country")
    return per_user.join(known, "user_id").select("user_id", "country", "n_visits")


def country_avg_visits(clean: DataFrame, viewers: DataFrame) -> DataFrame:
    """Active viewers and their mean kept visits, per country as stored."""
    return mean_per_country(user_visit_counts(clean, viewers))


def mean_per_country(counts: DataFrame) -> DataFrame:
    """Viewers and their mean ``n_visits`` per country."""
    return counts.groupBy("country").agg(
        F.count(F.lit(1)).alias("n_users"), F.avg("n_visits").alias("avg_visits")
    )


def top_country(clean: DataFrame, viewers: DataFrame) -> DataFrame:
    """The country with the highest mean kept visits per active viewer."""
    return top_by(country_avg_visits(clean, viewers), "avg_visits", "country").select("country", "avg_visits")


def item_visit_counts(clean: DataFrame, catalog: DataFrame) -> DataFrame:
    """Kept visits of every visited catalog item with a non-null category."""
    return visits_with_category(clean.groupBy("item_id").agg(F.count(F.lit(1)).alias("visit_count")), catalog)


def visits_with_category(per_item: DataFrame, catalog: DataFrame) -> DataFrame:
    """``visit_count`` of each ``item_id`` that has a category."""
    return (
        per_item.join(catalog.select("item_id", "category"), "item_id")
        .filter(F.col("category").isNotNull())
        .select("category", "item_id", "visit_count")
    )


def global_row_number(df: DataFrame, group_cols: list[str], within_cols: list[str],
                      name: str = "rank") -> DataFrame:
    """Exact 1-based row number of ``df`` ordered by ``group_cols + within_cols``.

    Rows are counted per group; the group table (coarse keys, far smaller than
    ``df``) gets running offsets, and rows are numbered inside their group.  No
    step sorts all of ``df`` in one task, which a window without a partition
    would.  All columns sort ascending.
    """
    sizes = df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_size"))
    ordered = Window.partitionBy().orderBy(*group_cols).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_size").over(ordered), F.lit(0))).drop("_size")
    within = Window.partitionBy(*group_cols).orderBy(*within_cols)
    return (
        df.withColumn("_n", F.row_number().over(within))
        .join(offsets, group_cols)
        .withColumn(name, (F.col("_offset") + F.col("_n")).cast("bigint"))
        .drop("_offset", "_n")
    )


def chunked_row_number(df: DataFrame, partition_cols: list[str], order_col: str, chunk: int,
                       name: str) -> DataFrame:
    """``row_number()`` over ``partition_cols`` ordered by the integer ``order_col``, without one big sort.

    Rows are cut into chunks of ``chunk`` consecutive ``order_col`` values; each
    chunk is numbered on its own, and running chunk sizes (a table of one row
    per partition and chunk) give the offsets.  A partition holding most rows
    is then spread over many tasks.  ``order_col`` must be unique within a
    partition for the numbers to be a strict order.
    """
    cut = df.withColumn("_chunk", F.floor(F.col(order_col) / F.lit(chunk)))
    keys = [*partition_cols, "_chunk"]
    sizes = cut.groupBy(*keys).agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(*partition_cols).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_size").over(before), F.lit(0))).drop("_size")
    return (
        cut.withColumn("_n", F.row_number().over(Window.partitionBy(*keys).orderBy(order_col)))
        .join(offsets, keys)
        .withColumn(name, (F.col("_offset") + F.col("_n")).cast("bigint"))
        .drop("_chunk", "_offset", "_n")
    )


def item_visits_by_category(clean: DataFrame, catalog: DataFrame) -> DataFrame:
    """Visited items under their category, ranked by category, visits, then id (all ascending)."""
    return ranked_item_visits(item_visit_counts(clean, catalog))


def ranked_item_visits(counts: DataFrame) -> DataFrame:
    """``visit_count`` per ``category`` and ``item_id``, numbered in ascending order."""
    ranked = global_row_number(counts, ["category", "visit_count"], ["item_id"])
    return ranked.select("category", "item_id", "visit_count", F.col("rank").cast("int").alias("rank"))


def top_item_per_category(clean: DataFrame, catalog: DataFrame) -> DataFrame:
    """Most-visited item per category; ties go to the smallest id."""
    return most_visited(item_visit_counts(clean, catalog))


def most_visited(counts: DataFrame) -> DataFrame:
    """The item with the largest ``visit_count`` per ``category``.

    An aggregation (not a window), so a category holding most of the catalog
    is combined map-side instead of sorted in one task.
    """
    best = F.min(F.struct((-F.col("visit_count")).alias("neg"), F.col("item_id"))).alias("best")
    return (
        counts.groupBy("category")
        .agg(best)
        .select("category", F.col("best.item_id").alias("item_id"), (-F.col("best.neg")).alias("visit_count"))
    )


def sessions_per_user(clean: DataFrame) -> DataFrame:
    """Per viewer with a cleaned session: sessions, kept events and mean length."""
    return (
        session_lengths(clean)
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("n_sessions"), F.sum("n_events").alias("n_events"))
        .withColumn("avg_length", F.col("n_events") / F.col("n_sessions"))
    )


def daily_session_stats(clean: DataFrame) -> DataFrame:
    """Cleaned sessions per UTC day of their first kept event."""
    return (
        session_starts(clean)
        .withColumn("day", F.to_date("start_ts"))
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("n_sessions"),
            F.count_distinct("user_id").alias("n_users"),
            F.avg("n_events").alias("avg_length"),
        )
    )


def enriched_events(clean: DataFrame, catalog: DataFrame, viewers: DataFrame) -> DataFrame:
    """Cleaned events with the performer's attributes and the viewer's country.

    Plain left lookups on unique keys: no row is dropped or repeated.  Hot
    performers and the guest account are handled by adaptive execution, which
    broadcasts a small dimension or splits a skewed partition.
    """
    return (
        clean.join(catalog.select("item_id", "category", "hair", "eyes"), "item_id", "left")
        .join(viewers.select("user_id", "country"), "user_id", "left")
        .select("event_id", "user_id", "session_id", "item_id", "ts", "category", "hair", "eyes", "country")
    )


def viewer_retention(clean: DataFrame) -> DataFrame:
    """Of the viewers whose first cleaned session fell in a week, how many came back in each later week.

    Weeks run from Monday 00:00 UTC.  A viewer has one row per week before the
    window, so no viewer's group grows with its visits.
    """
    started = clean.groupBy("user_id", "session_id").agg(F.min("ts").alias("start"))
    weeks = started.select("user_id", F.date_trunc("week", "start").cast("date").alias("week")).distinct()
    first = F.min("week").over(Window.partitionBy("user_id"))
    counts = (
        weeks.withColumn("cohort_week", first)
        .groupBy("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_no"))
        .agg(F.count(F.lit(1)).alias("n_viewers"))
    )
    cohort = F.first("n_viewers").over(Window.partitionBy("cohort_week").orderBy("week_no"))
    return counts.withColumn("share", F.col("n_viewers") / cohort)


def session_facts(clean: DataFrame) -> DataFrame:
    """Everything that the session report counts, from one row per session: ``kind, key, n, n_visits``.

    ``kind`` names what ``key`` is: a session's length (``n_events``), its number
    (``session_id``), its last item (``exit_item_id``), its viewer (``user_id``) or a visited
    item (``item_id``).  ``n`` counts sessions, for ``item_id`` visits, and
    ``n_visits`` the kept visits in them.
    """
    sessions = clean.groupBy(*SESSION_KEY).agg(
        F.count(F.lit(1)).alias("n_events"), F.max_by("item_id", "position").alias("exit_item_id"))
    kinds = ["n_events", "session_id", "exit_item_id", "user_id"]
    facts = (
        sessions.withColumn("visits", F.col("n_events")).groupingSets([[kind] for kind in kinds], *kinds)
        .agg(F.count(F.lit(1)).alias("n"), F.sum("visits").alias("n_visits"))
        .select(F.coalesce(*[F.when(F.col(kind).isNotNull(), F.lit(kind)) for kind in kinds]).alias("kind"),
                F.coalesce(*kinds).alias("key"), "n", "n_visits")
    )
    visits = clean.groupBy(F.col("item_id").alias("key")).agg(F.count(F.lit(1)).alias("n"))
    return facts.unionByName(visits.select(F.lit("item_id").alias("kind"), "key", "n", F.col("n").alias("n_visits")))
