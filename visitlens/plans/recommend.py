"""Batch recommendation jobs over ``session_requests`` and the cleaned sessions.

Every job fits its model on the cleaned sessions of the visit log (written
once per run), then scores all requests in one distributed pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.operators import attributes as AT
from visitlens.operators import neighbors as NB
from visitlens.operators import similarity as SIM
from visitlens.operators.sessions import session_sequences
from visitlens.plans.analysis import report_row
from visitlens.plans.inputs import Run
from visitlens.plans.models import fit_similarity, neighbors_from_weights, pad_attributes
from visitlens.sources.viewers import load_viewers
from visitlens.sources.visits import quarantined_visits


def _requests(run: Run) -> DataFrame:
    return run.inputs.table("session_requests").select("request_id", "item_ids")


def _attribute_model(run: Run) -> DataFrame:
    clean = run.clean
    return run.save(AT.fit_attribute_model(clean, pad_attributes(run.catalog)), "attribute_counts")


def _neighbors(run: Run, k: int) -> DataFrame:
    clean = run.clean
    weights = run.save(SIM.user_item_weights(clean), "user_item_weights")
    return run.save(neighbors_from_weights(weights, k), "item_neighbors")


def recommend_by_attributes(spark: SparkSession, data_dir: str, top_n: int = AT.DEFAULT_TOP_N) -> DataFrame:
    """Attribute-overlap recommendations (five per request by default), written as a table."""
    run = Run(spark, data_dir, "recommend_by_attributes")
    model = _attribute_model(run)
    recs = AT.recommend_by_attributes(_requests(run), run.catalog, model, top_n)
    return run.save(recs, "recommendations")


def recommend_by_attributes_keyed(spark: SparkSession, data_dir: str, top_n: int = AT.DEFAULT_TOP_N) -> DataFrame:
    """Attribute recommendations where a value matches only within its own attribute."""
    run = Run(spark, data_dir, "recommend_by_attributes_keyed")
    model = _attribute_model(run)
    recs = AT.recommend_by_attributes(_requests(run), run.catalog, model, top_n, keyed=True)
    return run.save(recs, "recommendations")


def similar_by_attributes_per_item(spark: SparkSession, data_dir: str, top_n: int = AT.DEFAULT_TOP_N) -> DataFrame:
    """'More like this': attribute recommendations for every catalog performer on its own."""
    run = Run(spark, data_dir, "similar_by_attributes_per_item")
    model = _attribute_model(run)
    return run.save(AT.similar_by_attributes_per_item(run.catalog, model, top_n), "similar_items")


def recommend_by_neighbors(spark: SparkSession, data_dir: str, k: int = NB.DEFAULT_TOP_N) -> DataFrame:
    """The collaborative arm alone: concatenated neighbor lists, no exclusion, no cut."""
    run = Run(spark, data_dir, "recommend_by_neighbors")
    return NB.recommend_by_neighbors(_requests(run), run.catalog, _neighbors(run, k), k)


def recommend_hybrid(spark: SparkSession, data_dir: str, top_n: int = NB.DEFAULT_TOP_N) -> DataFrame:
    """Hybrid recommendations (ten per request by default), written as a table."""
    run = Run(spark, data_dir, "recommend_hybrid")
    recs = NB.recommend_hybrid(_requests(run), run.catalog, _neighbors(run, top_n), top_n)
    return run.save(recs, "recommendations")


def recommend_hybrid_attributes(spark: SparkSession, data_dir: str, top_n: int = NB.DEFAULT_TOP_N) -> DataFrame:
    """Hybrid whose content arm is the attribute recommender, ahead of the neighbor lists."""
    run = Run(spark, data_dir, "recommend_hybrid_attributes")
    requests = _requests(run)
    model = _attribute_model(run)
    content = run.save(AT.recommend_by_attributes(requests, run.catalog, model, top_n), "attribute_recs")
    recs = NB.recommend_hybrid_attributes(requests, run.catalog, _neighbors(run, top_n), content, top_n)
    return run.save(recs, "recommendations")


def explicit_neighbors(run: Run, k: int) -> DataFrame:
    weights = run.save(SIM.user_item_weights_explicit(run.inputs.table("interactions")), "user_item_weights")
    return run.save(neighbors_from_weights(weights, k), "item_neighbors")


def recommend_hybrid_explicit(spark: SparkSession, data_dir: str, top_n: int = NB.DEFAULT_TOP_N) -> DataFrame:
    """Hybrid recommendations from a model trained on explicit ratings."""
    run = Run(spark, data_dir, "recommend_hybrid_explicit")
    recs = NB.recommend_hybrid(_requests(run), run.catalog, explicit_neighbors(run, top_n), top_n)
    return run.save(recs, "recommendations")


def recommend_for_last_sessions(spark: SparkSession, data_dir: str, top_n: int = NB.DEFAULT_TOP_N) -> DataFrame:
    """Nightly: hybrid recommendations for every viewer from their latest cleaned session."""
    run = Run(spark, data_dir, "recommend_for_last_sessions")
    neighbors = _neighbors(run, top_n)
    clean = run.clean
    latest = (
        session_sequences(clean)
        .groupBy("user_id")
        .agg(F.max_by("item_ids", "session_id").alias("item_ids"))
        .select(F.col("user_id").alias("request_id"), "item_ids")
    )
    recs = NB.recommend_hybrid(latest, run.catalog, neighbors, top_n)
    return run.save(recs.withColumnRenamed("request_id", "user_id"), "recommendations")


def analyze_train_recommend(spark: SparkSession, data_dir: str, top_n: int = 5) -> DataFrame:
    """The end-to-end job: analysis report, hybrid model, recommendations for every request.

    Inputs are validated and loaded once; the cleaned sessions are written
    once and serve the report and the training.
    """
    run = Run(spark, data_dir, "analyze_train_recommend")
    catalog = run.catalog
    viewers = run.save(load_viewers(run.inputs.viewers), "viewers")
    run.save(quarantined_visits(run.inputs.visits), "quarantine")
    clean = run.clean
    run.save(report_row(clean, catalog, viewers, run.save), "session_report")
    model = fit_similarity(clean, catalog, k=top_n, run=run)
    recs = NB.recommend_hybrid(_requests(run), catalog, model.neighbors, top_n)
    return run.save(recs, "recommendations")
