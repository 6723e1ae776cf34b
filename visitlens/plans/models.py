"""Model training jobs: the attribute model and the item-similarity model.

Both train on the cleaned sessions.  The similarity model can instead take
explicit ratings as its user-item weights.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.operators import attributes as AT
from visitlens.operators import similarity as SIM
from visitlens.operators.nearest import nearest_similarities
from visitlens.plans.inputs import Inputs, Run
from visitlens.sources.tables import ATTRIBUTES
from visitlens.streaming.incremental_similarity import IncrementalSimilarity

log = logging.getLogger(__name__)


def pad_attributes(catalog: DataFrame) -> DataFrame:
    """Add absent attribute columns as all-null strings, with a warning for each."""
    for name in ATTRIBUTES:
        if name not in catalog.columns:
            log.warning("catalog has no %r column; it is treated as all null", name)
            catalog = catalog.withColumn(name, F.lit(None).cast("string"))
    return catalog


@dataclass
class SimilarityModel:
    """The tables of a trained hybrid model."""

    attribute_counts: DataFrame
    combined: DataFrame
    weights: DataFrame
    similarity: DataFrame
    neighbors: DataFrame

    def summary(self) -> DataFrame:
        return SIM.model_summary(self.weights, self.combined)


def fit_similarity(clean: DataFrame, catalog: DataFrame, k: int = SIM.DEFAULT_K,
                   weights: DataFrame | None = None, run: Run | None = None) -> SimilarityModel:
    """Train attribute counts, weights, similarities and neighbors on ``clean``.

    ``weights`` replaces the implicit visit weights (for example explicit
    ratings).  With a ``run``, every table is written and later tables read
    the written ones, so nothing upstream is computed twice.
    """
    def keep(df: DataFrame, name: str) -> DataFrame:
        return run.save(df, name) if run is not None else df

    catalog = pad_attributes(catalog)
    counts = keep(AT.fit_attribute_model(clean, catalog), "attribute_counts")
    combined = keep(AT.combined_crosstab(counts), "combined_crosstab")
    w = keep(SIM.user_item_weights(clean) if weights is None else weights, "user_item_weights")
    sims = keep(SIM.item_similarity(w), "item_similarity")
    neighbors = keep(neighbors_from_weights(w, k), "item_neighbors")  # sorting all similarities would take more space than they do
    return SimilarityModel(counts, combined, w, sims, neighbors)


def neighbors_from_weights(weights: DataFrame, k: int = SIM.DEFAULT_K) -> DataFrame:
    """The ``k`` nearest items of every item, without a table of all similar pairs."""
    return SIM.item_neighbors(nearest_similarities(weights, k), SIM.trained_items(weights), k)


# Jobs -----------------------------------------------------------------------------------------

def fit_attribute_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the attribute model on written cleaned sessions; write both count tables."""
    run = Run(spark, data_dir, "fit_attribute_model")
    clean = run.clean
    counts = run.save(AT.fit_attribute_model(clean, pad_attributes(run.catalog)), "attribute_counts")
    run.save(AT.combined_crosstab(counts), "combined_crosstab")
    return counts


def combined_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return AT.combined_crosstab(AT.fit_attribute_model(inputs.clean, inputs.catalog))


def user_item_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return SIM.user_item_weights(Inputs(spark, data_dir).clean)


def user_item_weights_explicit(spark: SparkSession, data_dir: str) -> DataFrame:
    return SIM.user_item_weights_explicit(Inputs(spark, data_dir).table("interactions"))


def item_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    return SIM.item_similarity(SIM.user_item_weights(Inputs(spark, data_dir).clean))


def item_similarity_explicit(spark: SparkSession, data_dir: str) -> DataFrame:
    weights = SIM.user_item_weights_explicit(Inputs(spark, data_dir).table("interactions"))
    return SIM.item_similarity(weights)


def item_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten nearest performers of every trained performer (weights written once first)."""
    run = Run(spark, data_dir, "item_neighbors")
    weights = run.save(SIM.user_item_weights(run.inputs.clean), "user_item_weights")
    return neighbors_from_weights(weights)


def model_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    clean = inputs.clean
    return SIM.model_summary(
        SIM.user_item_weights(clean), AT.combined_crosstab(AT.fit_attribute_model(clean, inputs.catalog))
    )


def fit_similarity_model(spark: SparkSession, data_dir: str, interactions: DataFrame | None = None) -> DataFrame:
    """Train and write the hybrid model's tables; return its size.

    With ``interactions``, explicit mean ratings replace the visit weights.
    """
    run = Run(spark, data_dir, "fit_similarity_model")
    clean = run.clean
    weights = SIM.user_item_weights_explicit(interactions) if interactions is not None else None
    return fit_similarity(clean, run.catalog, weights=weights, run=run).summary()


def incremental_fit_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the visit log day by day (by arrival) to an incrementally kept similarity model.

    Returns the similarity table after the last day, which equals
    ``item_similarity`` over the whole log.  Rerunning on the same state folder
    resumes after the last committed day.
    """
    run = Run(spark, data_dir, "incremental_fit_similarity")
    model = IncrementalSimilarity(spark, f"{run.dir}/model")
    model.run(run.inputs.visits)
    return model.table("similarity")


def approx_item_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten nearest performers by session co-visits: a cheaper stand-in for the viewer-level lists."""
    return SIM.approx_item_neighbors(Inputs(spark, data_dir).clean)
