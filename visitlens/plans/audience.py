"""Jobs on the site's audience: reach of periods, open sessions, common paths and returning viewers."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.operators import audience as AU
from visitlens.operators import paths as P
from visitlens.operators import returning as R
from visitlens.operators.sessions import raw_sessions
from visitlens.plans.inputs import Inputs, Run
from visitlens.session import materialize, new_run_dir

RETURN_CUTOFF = datetime(2026, 5, 17, tzinfo=timezone.utc)


def audience_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Different viewers in every range of days, answered from written daily summaries instead of the visit log."""
    run = Run(spark, data_dir, "audience_by_period")
    return AU.audience_by_period(run.save(AU.daily_audience(run.inputs.loaded), "daily_audience"))


def peak_concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most sessions open at once on each day and when, to plan streaming capacity."""
    return AU.peak_concurrent_sessions(raw_sessions(Inputs(spark, data_dir).loaded))


def frequent_visit_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Performers that many sessions visit in the same order, as paths for the site's navigation."""
    run = Run(spark, data_dir, "frequent_visit_sequences")
    return P.frequent_visit_sequences(run.clean, run.save)


def score_returns(loaded: DataFrame, cutoff: datetime) -> tuple[DataFrame, dict[str, float], DataFrame]:
    """Every viewer's chance to visit in the two weeks from ``cutoff``, the model's weights, and its squared errors.

    The model learns from the two weeks before ``cutoff``; later visits only serve to measure it.
    """
    earlier = cutoff - timedelta(days=R.RETURN_DAYS)
    known = loaded.filter(F.col("ts") < F.lit(cutoff))
    # Both are read several times; written, they take one short row per viewer.
    spark = loaded.sparkSession
    folder = new_run_dir(spark, "return_scores")
    habits = materialize(spark, R.with_outcome(R.viewer_habits(known, earlier), known, earlier), f"{folder}/habits")
    weights = R.fit_return_model(habits)
    scores = R.viewer_habits(known, cutoff).select("user_id", R.return_probability(weights).alias("probability"))
    scores = materialize(spark, scores, f"{folder}/scores")
    return scores, weights, R.squared_errors(R.with_outcome(scores, loaded, cutoff))


def viewer_return_scores(spark: SparkSession, data_dir: str, cutoff: datetime = RETURN_CUTOFF) -> DataFrame:
    """How likely each viewer is to come back within two weeks, so that those about to leave can be addressed.

    Also writes the model's weights and its mean squared error next to that of the plain share.
    """
    run = Run(spark, data_dir, "viewer_return_scores")
    loaded = run.inputs.loaded.select("event_id", "user_id", "item_id", "ts")
    scores, weights, errors = score_returns(run.save(loaded, "loaded_visits"), cutoff)
    run.save(spark.createDataFrame(list(weights.items()), "habit string, weight double"), "return_model")
    run.save(errors, "return_errors")
    return scores
