"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _links(a, b) -> list:
    return [a.alias("a"), b.alias("b")]


def connected_components(links: DataFrame) -> DataFrame:
    """The nodes of ``links`` (columns ``a`` and ``b``) with the smallest node that each reaches.

    Alternates two steps until nothing changes: every node hands its larger, then
    its smaller neighbours to the smallest node next to it.  Each component ends as
    a star around its smallest node, after a number of steps that grows with the
    logarithm of its size.  Each round is checkpointed in the shared folder.
    """
    a, b = F.col("a"), F.col("b")
    links = links.filter(a != b).select(*_links(F.greatest(a, b), F.least(a, b))).distinct().checkpoint()
    before = None
    while True:
        both = links.unionByName(links.select(*_links(b, a)))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        larger = both.filter(b > a).join(least, "a").select(*_links(b, F.least(a, F.col("least")))).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        moved = larger.join(least, "a").filter(b != F.col("least")).select(*_links(b, F.col("least")))
        links = moved.unionByName(least.select(*_links(a, F.col("least")))).distinct().checkpoint()
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    stars = links.select(a.alias("node"), b.alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())
