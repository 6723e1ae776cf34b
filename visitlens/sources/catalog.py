"""The performer catalog: one row per performer, and a review list of conflicts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.sources.tables import ATTRIBUTES


def load_catalog(performers: DataFrame) -> DataFrame:
    """Keep, for every ``item_id``, the row delivered first (lowest ``line_no``).

    Exact re-deliveries and later conflicting rows are dropped.  Attribute
    values are kept exactly as stored.  A single aggregation with map-side
    combining, so a performer delivered many times costs no skew.
    """
    first = F.min(F.struct("line_no", *ATTRIBUTES)).alias("first")
    return (
        performers.groupBy("item_id")
        .agg(first)
        .select("item_id", *[F.col(f"first.{a}").alias(a) for a in ATTRIBUTES],
                F.col("first.line_no").alias("line_no"))
    )


def catalog_conflicts(performers: DataFrame) -> DataFrame:
    """Performer ids delivered with two or more distinct attribute combinations.

    Strings compare exactly and a null equals a null.  ``n_rows`` counts every
    delivered row, ``n_variants`` the distinct combinations and
    ``kept_line_no`` is the row that :func:`load_catalog` keeps.
    """
    variants = performers.groupBy("item_id", *ATTRIBUTES).agg(
        F.count(F.lit(1)).alias("n"), F.min("line_no").alias("first_line")
    )
    return (
        variants.groupBy("item_id")
        .agg(
            F.sum("n").alias("n_rows"),
            F.count(F.lit(1)).alias("n_variants"),
            F.min("first_line").alias("kept_line_no"),
        )
        .filter(F.col("n_variants") >= 2)
    )
