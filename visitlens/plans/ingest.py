"""Ingest jobs: catalog, viewers and the visit log, each read from ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from visitlens.plans.inputs import Inputs, Run
from visitlens.sources import catalog as catalog_ops
from visitlens.sources import viewers as viewer_ops
from visitlens.sources import visits as visit_ops


def load_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean catalog (first delivered row per performer) and its conflict report."""
    run = Run(spark, data_dir, "load_catalog")
    performers = run.inputs.performers
    run.save(catalog_ops.catalog_conflicts(performers), "catalog_conflicts")
    return run.save(catalog_ops.load_catalog(performers), "catalog")


def catalog_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Performer ids delivered with more than one attribute combination."""
    return catalog_ops.catalog_conflicts(Inputs(spark, data_dir).performers)


def load_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate viewer ids (present, unique) and write the viewer table unchanged."""
    run = Run(spark, data_dir, "load_viewers")
    return run.save(viewer_ops.load_viewers(run.inputs.viewers), "viewers")


def load_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rows lacking user, item or time; write one row per event."""
    run = Run(spark, data_dir, "load_visits")
    visits = run.inputs.visits
    run.save(visit_ops.quarantined_visits(visits), "quarantine")
    return run.save(visit_ops.load_visits(visits), "visits")


def visit_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Defect counts of the raw visit log by reason."""
    inputs = Inputs(spark, data_dir)
    return visit_ops.visit_quality_report(inputs.visits, inputs.viewers, inputs.performers)
