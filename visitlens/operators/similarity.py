"""User-item weights, item-item cosine similarity and nearest neighbors.

Similarity is computed sparsely: only items that share a viewer have one.  The
products of weights behind it are added up by groups of items and never become
rows (see :mod:`visitlens.operators.nearest`), so a viewer with a very long item
list (the shared guest account, a crawler) costs computing time but no space.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitlens.operators.nearest import RANK_DECIMALS, nearest_similarities
from visitlens.session import materialize, new_run_dir

DEFAULT_K = 10
# Viewers with more weighted items than this are split into chunks of this size where pairs are joined.
CHUNK_ITEMS = 256


def user_item_weights(clean: DataFrame) -> DataFrame:
    """Implicit weights from kept visits: one row per (user, item), weight 1.0.

    Each kept visit is an interaction of value 1, and the weight is the mean
    interaction of the pair, so repeat visits add no weight.
    """
    return clean.groupBy("user_id", "item_id").agg(
        F.avg(F.lit(1.0)).alias("weight"), F.count(F.lit(1)).alias("n_events")
    )


def user_item_weights_explicit(interactions: DataFrame) -> DataFrame:
    """Explicit weights: mean non-null rating per (user, item), 0.0 if all are null."""
    return interactions.groupBy("user_id", "item_id").agg(
        F.coalesce(F.avg("interaction"), F.lit(0.0)).alias("weight"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def item_similarity(weights: DataFrame, chunk_items: int | None = None) -> DataFrame:
    """Cosine similarity for every ordered pair of items with a positive score.

    ``similarity = sum_u w(u,a) w(u,b) / sqrt(sum_u w(u,a)^2 * sum_u w(u,b)^2)``,
    self-pairs included (1.0 for an item with a positive weight).  Pairs not
    listed have similarity 0.  With ``chunk_items``, the work is cut finer: into
    groups of about the products of a viewer with so many items.
    """
    return nearest_similarities(weights, None, *([] if chunk_items is None else [chunk_items ** 2]))


def trained_items(weights: DataFrame) -> DataFrame:
    """Distinct item ids of a weight table."""
    return weights.select("item_id").distinct()


def item_neighbors(similarity: DataFrame, trained: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """The ``k`` nearest trained items of every trained item, itself included.

    Items rank by similarity (rounded to 9 decimals) descending, then by id;
    unlisted pairs count as 0, so an item with fewer than ``k`` positive
    neighbors is filled with the smallest trained ids.  Only the ``k`` smallest
    ids (a bounded list taken with a distributed top-k) are needed as filler.
    """
    filler_ids = [r.item_id for r in trained.orderBy("item_id").limit(k).collect()]
    filler = F.array(*[F.lit(i).cast("bigint") for i in filler_ids]) if filler_ids else F.array().cast("array<bigint>")
    zero = trained.select("item_id", F.explode(filler).alias("neighbor_id"), F.lit(0.0).alias("similarity"))
    top_positive = (
        similarity.withColumn("r9", F.round("similarity", RANK_DECIMALS))
        .withColumn("rank", F.row_number().over(
            Window.partitionBy("item_id").orderBy(F.col("r9").desc(), "neighbor_id")))
        .filter(F.col("rank") <= k)
        .select("item_id", "neighbor_id", "similarity")
    )
    candidates = (
        top_positive.unionByName(zero)
        .groupBy("item_id", "neighbor_id")
        .agg(F.max("similarity").alias("similarity"))
    )
    order = Window.partitionBy("item_id").orderBy(F.round("similarity", RANK_DECIMALS).desc(), "neighbor_id")
    return (
        candidates.withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= k)
        .select("item_id", F.col("rank").cast("int").alias("rank"), "neighbor_id", "similarity")
    )


def model_summary(weights: DataFrame, combined: DataFrame) -> DataFrame:
    """Users and items of the weight table and size of the attribute vocabulary."""
    sizes = weights.agg(F.count_distinct("user_id").alias("n_users"), F.count_distinct("item_id").alias("n_items"))
    values = combined.agg(F.count(F.lit(1)).alias("n_values"))
    return _one_row(sizes, values)


def _one_row(a: DataFrame, b: DataFrame) -> DataFrame:
    """Put two one-row aggregates side by side."""
    key = F.lit(0).alias("_k")
    return a.select(key, "*").join(b.select(key, "*"), "_k").drop("_k")


def session_item_weights(clean: DataFrame) -> DataFrame:
    """Binary weights keyed by session instead of viewer: ``user_id`` holds the ``(user, session)`` key."""
    # Cleaned sessions hold each item once.
    return clean.select(F.struct("user_id", "session_id").alias("user_id"), "item_id", F.lit(1.0).alias("weight"))


def approx_item_neighbors(clean: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Nearest items by cosine over *sessions* rather than viewers.

    Two performers are close when they are visited in the same sessions.  A
    session holds far fewer items than a viewer's whole history, so the pair
    join emits the sum of squared session lengths instead of the sum of
    squared history lengths, and the result approximates the viewer-level
    neighbor lists at a fraction of the cost.  Ranking, ties and zero-fill are
    those of :func:`item_neighbors`.  The weights are read several times, so they are written first.
    """
    spark = clean.sparkSession
    weights = materialize(spark, session_item_weights(clean), f"{new_run_dir(spark, 'approx_neighbors')}/session_item_weights")
    return item_neighbors(nearest_similarities(weights, k), trained_items(weights), k)
