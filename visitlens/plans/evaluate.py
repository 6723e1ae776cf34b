"""Evaluation jobs: leave-last-out hit rates of the recommenders.

Held-out sessions come either from the evaluation-sessions file (comma-joined
item text) or from the cleaned sessions themselves.  Recommendations are
computed once per distinct request list and joined back to the sessions.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.functions.urls import referrer_host
from visitlens.operators import attributes as AT
from visitlens.operators import evaluation as EV
from visitlens.operators import neighbors as NB
from visitlens.operators import next_item as NX
from visitlens.operators import similarity as SIM
from visitlens.operators.sessions import clean_sessions, session_sequences
from visitlens.plans.analysis import report_row
from visitlens.plans.inputs import Inputs, Run
from visitlens.plans.models import fit_similarity, neighbors_from_weights, pad_attributes

log = logging.getLogger(__name__)

ATTRIBUTE_K = 5
HYBRID_K = 10
# Default start of the test period of the time-split evaluation (UTC).
TIME_SPLIT_CUTOFF = "2026-05-17 00:00:00"


def parse_session_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The evaluation-sessions file with each row's item text parsed into ids."""
    return EV.parse_session_items(Inputs(spark, data_dir).table("eval_sessions"))


def _holdout(run: Run, record: bool = False) -> DataFrame:
    """Held-out rows of the evaluation file; with ``record``, parsed rows and the skip count are written."""
    parsed = EV.parse_session_items(run.inputs.table("eval_sessions"))
    if record:
        parsed = run.save(parsed, "parsed_sessions")
        skipped = run.save(EV.skipped_rows(parsed), "skipped_rows").first().n_skipped
        log.info("evaluation file: %d rows with fewer than two ids skipped", skipped)
    return EV.holdout_last(parsed).select("user_id", "session_id", "request_items", "target_item_id")


def holdout_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request (all items but the last) and target of every usable evaluation row.

    The number of skipped rows (fewer than two ids) is written beside the
    parsed rows.
    """
    run = Run(spark, data_dir, "holdout_last")
    return _holdout(run, record=True)


def _attribute_recs(run: Run, requests: DataFrame, top_n: int) -> DataFrame:
    catalog = run.catalog
    model = run.save(AT.fit_attribute_model(run.clean, pad_attributes(catalog)), "attribute_counts")
    return AT.recommend_by_attributes(requests, catalog, model, top_n)


def _implicit_neighbors(run: Run, k: int, clean: DataFrame | None = None, name: str = "") -> DataFrame:
    clean = run.clean if clean is None else clean
    weights = run.save(SIM.user_item_weights(clean), f"user_item_weights{name}")
    return run.save(neighbors_from_weights(weights, k), f"item_neighbors{name}")


def _session_hits(spark: SparkSession, data_dir: str, job: str, model: str) -> DataFrame:
    run = Run(spark, data_dir, job)
    holdout = run.save(_holdout(run), "holdout")
    requests = run.save(EV.distinct_requests(holdout), "requests")
    if model == "attributes":
        recs = _attribute_recs(run, requests, ATTRIBUTE_K)
    else:
        recs = NB.recommend_hybrid(requests, run.catalog, _implicit_neighbors(run, HYBRID_K), HYBRID_K)
    recs = run.save(recs, "recommendations")
    return run.save(EV.session_hits(holdout, requests, recs), "session_hits")


def session_hits_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per evaluation row: the attribute recommender's five items and whether they hold the target."""
    return _session_hits(spark, data_dir, "session_hits_attributes", "attributes")


def session_hits_hybrid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per evaluation row: the hybrid recommender's ten items and whether they hold the target."""
    return _session_hits(spark, data_dir, "session_hits_hybrid", "hybrid")


def _evaluate_file(spark: SparkSession, data_dir: str, job: str, models: tuple[str, ...]) -> DataFrame:
    """Analyze, train each model with all its tables and score it on the evaluation file; one row per model."""
    run = Run(spark, data_dir, job)
    run.save(report_row(run.clean, run.catalog, run.inputs.viewers, run.save), "session_report")
    holdout = run.save(_holdout(run, record=True), "holdout")
    requests = run.save(EV.distinct_requests(holdout), "requests")
    rates = []
    for model in models:
        if model == "attributes":
            k = ATTRIBUTE_K
            counts = run.save(AT.fit_attribute_model(run.clean, pad_attributes(run.catalog)), "attribute_counts")
            run.save(AT.combined_crosstab(counts), "combined_crosstab")
            recs = AT.recommend_by_attributes(requests, run.catalog, counts, k)
        else:
            k = HYBRID_K
            recs = NB.recommend_hybrid(requests, run.catalog, fit_similarity(run.clean, run.catalog, k, run=run).neighbors, k)
        recs = run.save(recs, f"recommendations_{model}")
        hits = run.save(EV.session_hits(holdout, requests, recs), f"session_hits_{model}")
        rates.append(EV.rate_columns(
            hits.agg(F.count(F.lit(1)).alias("n_sessions"), F.count_if("hit").alias("n_hits"))
            .withColumn("model", F.lit(model)).withColumn("k", F.lit(k))
        ))
    return reduce(DataFrame.unionByName, rates)


def evaluate_attributes_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """First evaluation job: analyze, train the attribute model, score it at five on the file."""
    return _evaluate_file(spark, data_dir, "evaluate_attributes_file", ("attributes",))


def evaluate_hybrid_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Second evaluation job: analyze, train the hybrid model, score it at ten on the file."""
    return _evaluate_file(spark, data_dir, "evaluate_hybrid_file", ("hybrid",))


def evaluate_both_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both evaluation jobs in one run: analyze once, train both models and score them on the file."""
    return _evaluate_file(spark, data_dir, "evaluate_both_models", ("attributes", "hybrid"))


def _session_holdout(clean: DataFrame) -> DataFrame:
    """Cleaned sessions as held-out rows: all items but the last, then the last."""
    return EV.holdout_last(session_sequences(clean), "item_ids")


def hit_rate_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hit rate at five of the attribute recommender on the cleaned sessions it was fitted on."""
    run = Run(spark, data_dir, "hit_rate_attributes")
    holdout = run.save(_session_holdout(run.clean), "holdout")
    requests = run.save(EV.distinct_requests(holdout), "requests")
    recs = run.save(_attribute_recs(run, requests, ATTRIBUTE_K), "recommendations")
    return EV.hit_rate(holdout, requests, recs, "attributes", ATTRIBUTE_K)


def hit_rate_hybrid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hit rate at ten of the hybrid recommender on the cleaned sessions it was fitted on."""
    run = Run(spark, data_dir, "hit_rate_hybrid")
    holdout = run.save(_session_holdout(run.clean), "holdout")
    requests = run.save(EV.distinct_requests(holdout), "requests")
    recs = NB.recommend_hybrid(requests, run.catalog, _implicit_neighbors(run, HYBRID_K), HYBRID_K)
    return EV.hit_rate(holdout, requests, run.save(recs, "recommendations"), "hybrid", HYBRID_K)


def hit_rate_explicit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hit rate at ten on the file of the hybrid recommender trained on explicit ratings."""
    run = Run(spark, data_dir, "hit_rate_explicit")
    holdout = run.save(_holdout(run), "holdout")
    weights = run.save(SIM.user_item_weights_explicit(run.inputs.table("interactions")), "user_item_weights")
    neighbors = run.save(neighbors_from_weights(weights, HYBRID_K), "item_neighbors")
    requests = run.save(EV.distinct_requests(holdout), "requests")
    recs = NB.recommend_hybrid(requests, run.catalog, neighbors, HYBRID_K)
    return EV.hit_rate(holdout, requests, run.save(recs, "recommendations"), "hybrid_explicit", HYBRID_K)


def hit_rate_by_k(spark: SparkSession, data_dir: str, max_k: int = 10) -> DataFrame:
    """Hit-rate curves of both recommenders on the file for list lengths 1..``max_k``.

    The attribute list at ``k`` is the first ``k`` of the list at ``max_k``.
    The hybrid list at ``k`` uses neighbor lists of length ``k`` too, so it is
    recomputed per ``k`` from the ``max_k`` neighbor table (whose first ``k``
    ranks are the neighbor list at ``k``).
    """
    ks = list(range(1, max_k + 1))
    run = Run(spark, data_dir, "hit_rate_by_k")
    holdout = run.save(_holdout(run), "holdout")
    requests = run.save(EV.distinct_requests(holdout), "requests")
    attr = run.save(_attribute_recs(run, requests, max_k), "attribute_recs")
    attr_by_k = attr.select(F.explode(F.array(*[F.lit(k) for k in ks])).alias("k"), "*").filter(
        F.col("rank") <= F.col("k")
    )
    neighbors = _implicit_neighbors(run, max_k)
    hybrid_by_k = run.save(NB.recommend_hybrid_by_k(requests, run.catalog, neighbors, ks), "hybrid_recs")
    return EV.hit_rate_by_k(holdout, requests, attr_by_k, "attributes", ks).unionByName(
        EV.hit_rate_by_k(holdout, requests, hybrid_by_k, "hybrid", ks)
    )


def _time_split(run: Run, cutoff: str) -> tuple[DataFrame, DataFrame]:
    """Training sessions from visits before ``cutoff``, and held-out rows of the sessions that start after it."""
    loaded = run.inputs.loaded
    cut = F.to_timestamp(F.lit(cutoff))
    train = run.save(clean_sessions(loaded.filter(F.col("ts") < cut)), "train_sessions")
    starts = run.clean.filter(F.col("position") == 1).filter(F.col("ts") >= cut).select("user_id", "session_id")
    test = run.clean.join(starts, ["user_id", "session_id"], "left_semi")
    return train, run.save(_session_holdout(test), "holdout")


def time_split_evaluation(spark: SparkSession, data_dir: str, cutoff: str = TIME_SPLIT_CUTOFF) -> DataFrame:
    """Train both recommenders on visits before ``cutoff``; test on sessions starting after it."""
    run = Run(spark, data_dir, "time_split_evaluation")
    train, holdout = _time_split(run, cutoff)
    requests = run.save(EV.distinct_requests(holdout), "requests")
    catalog = run.catalog
    attr_model = run.save(AT.fit_attribute_model(train, pad_attributes(catalog)), "attribute_counts")
    attr = run.save(AT.recommend_by_attributes(requests, catalog, attr_model, ATTRIBUTE_K), "attribute_recs")
    neighbors = _implicit_neighbors(run, HYBRID_K, train, "_train")
    hybrid = run.save(NB.recommend_hybrid(requests, catalog, neighbors, HYBRID_K), "hybrid_recs")
    return EV.hit_rate(holdout, requests, attr, "attributes", ATTRIBUTE_K).unionByName(
        EV.hit_rate(holdout, requests, hybrid, "hybrid", HYBRID_K)
    )


def compare_recommenders(spark: SparkSession, data_dir: str, cutoff: str = TIME_SPLIT_CUTOFF,
                         top_n: int = ATTRIBUTE_K) -> DataFrame:
    """Which recommender to ship: both against the most visited performers, on sessions after ``cutoff``.

    One row per model with its hits, the mean reciprocal rank of the targets (0 for
    a miss) and the number of different performers that it lists.
    """
    run = Run(spark, data_dir, "compare_recommenders")
    train, holdout = _time_split(run, cutoff)
    requests = run.save(EV.distinct_requests(holdout), "requests")
    counts = run.save(AT.fit_attribute_model(train, pad_attributes(run.catalog)), "attribute_counts")
    popular = run.save(EV.by_popularity(train, run.catalog), "popular")
    lists = {
        "attributes": AT.recommend_by_attributes(requests, run.catalog, counts, top_n),
        "hybrid": NB.recommend_hybrid(requests, run.catalog, _implicit_neighbors(run, top_n, train, "_train"), top_n),
        "popularity": EV.recommend_popular(requests, popular, top_n),
    }
    return reduce(DataFrame.unionByName, [
        EV.ranking_quality(holdout, requests, run.save(recs, f"{model}_recs"), model) for model, recs in lists.items()])


def referrer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned sessions and the hybrid recommender's hit rate on them per site that sent the viewer.

    A session belongs to the host of its earliest kept visit that names one.
    """
    run = Run(spark, data_dir, "referrer_sessions")
    named = run.inputs.visits.select("event_id", referrer_host(F.col("referrer")).alias("host")).filter(F.col("host").isNotNull())
    hosts = (
        run.clean.join(named.dropDuplicates(["event_id"]), "event_id")
        .groupBy("user_id", "session_id").agg(F.min_by("host", "position").alias("host"))
    )
    holdout = run.save(_session_holdout(run.clean), "holdout")
    requests = run.save(EV.distinct_requests(holdout), "requests")
    recs = run.save(NB.recommend_hybrid(requests, run.catalog, _implicit_neighbors(run, HYBRID_K), HYBRID_K), "recommendations")
    hits = EV.session_hits(holdout, requests, recs).select("user_id", "session_id", "hit")
    sites = hosts.join(hits, ["user_id", "session_id"]).groupBy("host").agg(
        F.count(F.lit(1)).alias("n_sessions"), F.count_if("hit").alias("n_hits"))
    return sites.withColumn("hit_rate", F.col("n_hits") / F.col("n_sessions"))


def next_item_recommender(spark: SparkSession, data_dir: str, top_n: int = ATTRIBUTE_K) -> DataFrame:
    """Sequence-aware recommendations for every request, with its hit rate beside the attribute model's.

    The model learns successor probabilities from the cleaned visits (see
    :mod:`visitlens.operators.next_item`).  Both it and the attribute
    recommender are scored at ``top_n`` on the evaluation file; the two rows
    are written as the run's ``hit_rates`` table and logged.
    """
    run = Run(spark, data_dir, "next_item_recommender")
    catalog = run.catalog
    weights = run.save(SIM.user_item_weights(run.clean), "user_item_weights")
    model = NX.fit_next_item(run.clean, catalog, SIM.item_similarity(weights))
    model = NX.NextItemModel(
        run.save(model.transitions, "transitions"), model.similarity, run.save(model.popular, "popular")
    )
    holdout = run.save(_holdout(run), "holdout")
    requests = run.save(EV.distinct_requests(holdout), "requests")
    served = run.inputs.table("session_requests").select("request_id", "item_ids")
    # All requests are scored in one pass, which needs the similarities once: they are never written.
    asked = [r.withColumn("request_id", F.struct(F.lit(name).alias("use"), F.col("request_id").alias("id")))
             for name, r in (("evaluate", requests), ("serve", served))]
    lists = run.save(NX.recommend_next(model, asked[0].unionByName(asked[1]), catalog, top_n), "next_items")
    mine, recs = (lists.filter(F.col("request_id.use") == name).select(F.col("request_id.id").alias("request_id"), "rank", "item_id")
                  for name in ("evaluate", "serve"))
    attrs = run.save(_attribute_recs(run, requests, top_n), "eval_attribute_recommendations")
    rates = run.save(
        EV.hit_rate(holdout, requests, mine, "next_item", top_n).unionByName(
            EV.hit_rate(holdout, requests, attrs, "attributes", top_n)
        ),
        "hit_rates",
    )
    for row in rates.collect():
        log.info("hit rate at %d on the evaluation file: %s %.4f", top_n, row.model, row.hit_rate or 0.0)
    return run.save(recs, "recommendations")
