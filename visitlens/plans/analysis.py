"""Session analysis jobs over the tables in ``data_dir``.

Each function takes ``(spark, data_dir)`` and returns a DataFrame.  The
statistics are those of the analysis step: session count, mean
length, length histogram, top exit category, top country by visits per viewer
and the most-visited performer per category, plus per-viewer and per-day views.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.operators import analytics as A
from visitlens.operators import sessions as S
from visitlens.plans.inputs import Inputs, Run
from visitlens.sources.visits import quarantined_visits


def raw_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.raw_sessions(Inputs(spark, data_dir).loaded)


def clean_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned sessions, written once (quarantine alongside) and returned from the written table."""
    run = Run(spark, data_dir, "clean_sessions")
    run.save(quarantined_visits(run.inputs.visits), "quarantine")
    return run.save(run.inputs.clean, "clean_sessions")


def session_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.session_lengths(Inputs(spark, data_dir).clean)


def session_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.session_sequences(Inputs(spark, data_dir).clean)


def session_exits(spark: SparkSession, data_dir: str) -> DataFrame:
    run = Run(spark, data_dir, "session_exits")
    return S.session_exits(run.inputs.clean, run.catalog)


def session_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.session_count(Inputs(spark, data_dir).clean)


def avg_session_length(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.avg_session_length(Inputs(spark, data_dir).clean)


def session_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.session_length_histogram(Inputs(spark, data_dir).clean)


def exit_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return A.exit_categories(inputs.clean, inputs.catalog)


def top_exit_category(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return A.top_exit_category(inputs.clean, inputs.catalog)


def exit_categories_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    run = Run(spark, data_dir, "exit_categories_by_country")
    return A.exit_categories_by_country(run.inputs.clean, run.catalog, run.inputs.viewers)


def user_visit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return A.user_visit_counts(inputs.clean, inputs.viewers)


def country_avg_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return A.country_avg_visits(inputs.clean, inputs.viewers)


def top_country(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return A.top_country(inputs.clean, inputs.viewers)


def item_visits_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return A.item_visits_by_category(inputs.clean, inputs.catalog)


def top_item_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return A.top_item_per_category(inputs.clean, inputs.catalog)


def sessions_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.sessions_per_user(Inputs(spark, data_dir).clean)


def daily_session_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.daily_session_stats(Inputs(spark, data_dir).clean)


def viewer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each week's new viewers who start a session in each later week."""
    return A.viewer_retention(Inputs(spark, data_dir).clean)


def enriched_events(spark: SparkSession, data_dir: str) -> DataFrame:
    run = Run(spark, data_dir, "enriched_events")
    return A.enriched_events(run.inputs.clean, run.catalog, run.inputs.viewers)


def approx_session_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session and active-viewer counts for dashboards, without the first-visit step.

    A raw session survives cleaning exactly when it holds two or more distinct
    items, i.e. when its smallest and largest item differ.  One aggregation
    over the raw sessions therefore gives the exact counts (an exact value is
    within any tolerance) while skipping the per-item de-duplication shuffle.
    """
    raw = S.raw_sessions(Inputs(spark, data_dir).loaded)
    kept = (
        raw.groupBy("user_id", "session_id")
        .agg(F.min("item_id").alias("lo"), F.max("item_id").alias("hi"))
        .filter(F.col("lo") < F.col("hi"))
    )
    return kept.agg(
        F.count(F.lit(1)).cast("double").alias("approx_sessions"),
        F.count_distinct("user_id").cast("double").alias("approx_users"),
    )


def report_row(clean: DataFrame, catalog: DataFrame, viewers: DataFrame,
               save: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """The six statistics of the analysis step as one row.

    One pass over the cleaned sessions counts everything (see
    :func:`visitlens.operators.analytics.session_facts`); the statistics come from the
    saved counts.  ``save`` gets a table and its name and returns the saved table: the
    counts, the histogram, item visits and top items.
    """
    facts = save(A.session_facts(clean), "session_facts")

    def counted(kind: str, *names: str) -> DataFrame:
        return facts.filter(F.col("kind") == kind).select(F.col("key").alias(kind), *[F.col(n).alias(a) for n, a in zip(("n", "n_visits"), names)])

    by_length = counted("n_events", "n")
    histogram = save(A.length_histogram(by_length), "session_length_histogram")
    items = A.visits_with_category(counted("item_id", "visit_count"), catalog)
    save(A.ranked_item_visits(items), "item_visits_by_category")
    save(A.most_visited(items), "top_item_per_category")
    exits = A.exits_per_category(counted("exit_item_id", "n"), catalog)
    countries = A.mean_per_country(A.visits_with_country(counted("user_id", "n", "n_visits"), viewers))

    def top(df: DataFrame, metric: str, key: str, name: str, value: str) -> DataFrame:
        best = F.min(F.struct((-F.col(metric)).alias("neg"), F.col(key).alias("key"))).alias("best")
        return df.agg(best).select(F.col("best.key").alias(name), (-F.col("best.neg")).alias(value))

    rows = [
        by_length.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n_sessions")),
        counted("session_id").agg(F.count(F.lit(1)).alias("n_session_ordinals")),
        by_length.agg((F.sum(F.col("n") * F.col("n_events")) / F.sum("n")).alias("avg_length")),
        histogram.agg(F.array_sort(F.collect_list(F.struct("bin", "n_sessions"))).alias("bins")).select(
            F.col("bins.n_sessions").alias("histogram")),
        top(exits, "n_exits", "category", "top_exit_category", "top_exit_count"),
        top(countries, "avg_visits", "country", "top_country", "top_country_avg_visits"),
    ]
    every = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), rows)
    return every.agg(*[F.first(name, ignorenulls=True).alias(name) for name in every.columns])


def session_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The analysis job: clean sessions once, write them, and report the six statistics."""
    run = Run(spark, data_dir, "session_report")
    clean = run.clean
    return report_row(clean, run.catalog, run.inputs.viewers, run.save)
