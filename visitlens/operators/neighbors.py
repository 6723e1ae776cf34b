"""Collaborative and hybrid recommenders built on the item-neighbor table.

For every known request item, in request order, its ``k`` nearest neighbors
(itself included) are listed; the lists are concatenated by (request position,
neighbor rank) and each item is kept at its first occurrence.  The hybrid
recommender then removes the request's own items and keeps the first
``top_n``: the result follows list order, not score.

A neighbor list travels as one array beside its request item, and everything after
that happens inside the request's row: neighbors never become rows of their own, of
which there would be ``k`` times as many as request items.  Popular performers appear in
many requests; the lists are written first, so that adaptive execution can broadcast them
when they are small and otherwise split the skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitlens.session import materialize, new_run_dir

DEFAULT_TOP_N = 10


def _listed_items(requests: DataFrame, catalog: DataFrame, neighbors: DataFrame, k: int) -> DataFrame:
    """Every known request item with its neighbor list (empty if it was not trained): ``request_id, pos, item_id, nearest``."""
    spark = requests.sparkSession
    ranked = F.array_sort(F.collect_set(F.when(F.col("rank").isNotNull(), F.struct("rank", "neighbor_id"))))
    lists = (
        catalog.select("item_id").join(neighbors.filter(F.col("rank") <= k), "item_id", "left")
        .groupBy("item_id").agg(F.transform(ranked, lambda n: n["neighbor_id"]).alias("nearest"))
    )
    lists = materialize(spark, lists, f"{new_run_dir(spark, 'neighbor-lists')}/lists")
    # Only the first of several equal request items can add anything.
    items = requests.select("request_id", F.posexplode(F.array_distinct("item_ids")).alias("pos", "item_id"))
    return items.join(lists, "item_id").select("request_id", "pos", "item_id", "nearest")


def _per_request(listed: DataFrame) -> DataFrame:
    """``request_id, own, lists``: each request's known items and their neighbor lists, both in request order."""
    visits = F.array_sort(F.collect_list(F.struct("pos", "item_id", "nearest")))
    return listed.groupBy("request_id").agg(visits.alias("visits")).select(
        "request_id", F.col("visits.item_id").alias("own"), F.col("visits.nearest").alias("lists"))


def _ranked(requests: DataFrame, items: Column, *keys: str) -> DataFrame:
    """One row per element of ``items``, which are in order."""
    return requests.select(*keys, "request_id", F.posexplode(items).alias("before", "item_id")).select(
        *keys, "request_id", (F.col("before") + 1).alias("rank"), "item_id")


def recommend_by_neighbors(requests: DataFrame, catalog: DataFrame, neighbors: DataFrame,
                           k: int = DEFAULT_TOP_N) -> DataFrame:
    """Concatenated neighbor lists in request order, first occurrences only; no exclusion or cut."""
    return _ranked(_per_request(_listed_items(requests, catalog, neighbors, k)), F.array_distinct(F.flatten("lists")))


def recommend_hybrid(requests: DataFrame, catalog: DataFrame, neighbors: DataFrame,
                     top_n: int = DEFAULT_TOP_N, k: int | None = None) -> DataFrame:
    """Neighbor lists minus the request's known items, first ``top_n`` in list order.

    A trained item outside the catalog can be recommended and is never removed,
    since only catalog items count as request items.  A request item earlier
    in a list only removes itself: the list is cut after removal.
    """
    listed = _per_request(_listed_items(requests, catalog, neighbors, top_n if k is None else k))
    # What is left keeps its order, each item at its first occurrence.
    return _ranked(listed, F.slice(F.array_except(F.flatten("lists"), "own"), 1, top_n))


def recommend_hybrid_attributes(requests: DataFrame, catalog: DataFrame, neighbors: DataFrame,
                                attribute_recs: DataFrame, top_n: int = DEFAULT_TOP_N) -> DataFrame:
    """Hybrid whose content arm (attribute recommendations) comes before the neighbor lists.

    ``attribute_recs`` are ``recommend_by_attributes`` rows for the same
    requests at ``top_n``; they are listed first, in rank order, followed by the
    neighbor lists; first occurrences are kept, request items removed and the
    first ``top_n`` returned.
    """
    ranked = F.array_sort(F.collect_list(F.struct("rank", "item_id")))
    content = attribute_recs.groupBy("request_id").agg(F.transform(ranked, lambda r: r["item_id"]).alias("nearest")).select(
        "request_id", F.lit(-1).alias("pos"), F.lit(None).cast("bigint").alias("item_id"), "nearest")
    listed = _per_request(content.unionByName(_listed_items(requests, catalog, neighbors, top_n)))
    return _ranked(listed, F.slice(F.array_except(F.flatten("lists"), "own"), 1, top_n))


def recommend_hybrid_by_k(requests: DataFrame, catalog: DataFrame, neighbors: DataFrame, ks: list[int]) -> DataFrame:
    """Hybrid lists for several lengths at once: ``k, request_id, rank, item_id``.

    The list at ``k`` uses neighbor lists of length ``k`` (the first ``k`` ranks
    of ``neighbors``) and is cut at ``k``, so a shorter list is not a prefix of
    a longer one.  The request-neighbor join is done once for the largest ``k``.
    """
    listed = _per_request(_listed_items(requests, catalog, neighbors, max(ks)))
    listed = listed.select("*", F.explode(F.array(*[F.lit(k) for k in ks])).alias("k"))
    shorter = F.flatten(F.transform("lists", lambda nearest: F.slice(nearest, 1, F.col("k"))))
    return _ranked(listed, F.slice(F.array_except(shorter, "own"), F.lit(1), F.col("k")), "k")
