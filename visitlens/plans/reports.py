"""Report jobs over the tables in ``data_dir``: devices, late visits, performers and attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from visitlens.operators import attributes as AT
from visitlens.operators import reports as R
from visitlens.plans.inputs import Run


def device_session_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions, mean length and top exit category per device, to compare the apps."""
    run = Run(spark, data_dir, "device_session_stats")
    return R.device_session_stats(run.inputs.clean, run.inputs.loaded, run.catalog)


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of late visits per day and how many sessions they changed."""
    run = Run(spark, data_dir, "late_arrival_report")
    loaded = run.inputs.loaded.select("event_id", "user_id", "item_id", "ts", "received_at")
    return R.late_arrival_report(run.save(loaded, "loaded_visits"))


def performer_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line per performer: visits, viewers, bounce rate and ratings."""
    run = Run(spark, data_dir, "performer_scorecard")
    return R.performer_scorecard(run.clean, run.inputs.table("interactions"), run.catalog)


def attribute_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of each attribute value of the next performer, given the current one's."""
    run = Run(spark, data_dir, "attribute_transitions")
    return R.attribute_transitions(run.inputs.clean, run.catalog)


def recommend_by_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute values related to those of each request's performers."""
    run = Run(spark, data_dir, "recommend_by_content")
    counts = run.save(AT.fit_attribute_model(run.inputs.clean, run.catalog), "attribute_counts")
    return R.recommend_by_content(run.inputs.table("session_requests"), run.catalog, counts)
