"""Weighted rendezvous sharding: a row's key alone decides its shard.

Every shard draws a score from the hash of (key, shard) and the highest score
takes the row.  A new shard only takes rows whose highest score it draws; all
other rows stay where they are.  A shard of weight 2 gets twice the rows of a
shard of weight 1.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitlens.llm.tables import read

#: Rows of one shard are numbered in so many independent buckets.
SLOT_BUCKETS = 4096


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard (0 to ``len(weights) - 1``) that wins ``key``.

    Equal keys share a shard, null keys too.  A shard of weight 0 gets no rows.
    Ties between scores go to the smaller shard number.
    """
    if not any(w > 0 for w in weights) or any(w < 0 for w in weights):
        raise ValueError("weights must not be negative, and one must be positive")

    def score(shard: int, weight: float) -> Column:
        # 52 bits of the hash as a number strictly between 0 and 1.
        u = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 12).cast("double") + 0.5) / float(2**52)
        return F.struct((F.lit(float(weight)) / -F.log(u)).alias("score"), F.lit(-shard).alias("shard"))

    scores = [score(i, w) for i, w in enumerate(weights) if w > 0]
    best = F.array_max(F.array(*scores))
    return (-best["shard"]).cast("int")


def number_slots(rows: DataFrame, shard: str, slot: str, buckets: int = SLOT_BUCKETS) -> DataFrame:
    """Number the rows of every shard without gaps from 0, in the column ``slot``.

    Equal rows are counted before the shuffle and written out again at the end,
    so repeated rows never gather in one task.  Numbering runs in ``buckets``
    parts of each shard; only the parts' totals are summed per shard.
    """
    columns = [F.col(f"`{c}`") for c in rows.columns]
    counted = (
        rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("__n"))
        .withColumn("__bucket", F.pmod(F.xxhash64(*columns), F.lit(buckets)))
    )
    totals = counted.groupBy(F.col(shard).alias("__shard"), F.col("__bucket").alias("__part")).agg(F.sum("__n").alias("__total"))
    before = Window.partitionBy("__shard").orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("__shard", "__part", F.coalesce(F.sum("__total").over(before), F.lit(0)).alias("__offset"))
    inside = Window.partitionBy(shard, "__bucket").orderBy(*columns).rowsBetween(Window.unboundedPreceding, 0)
    last = F.col("__offset") + F.sum("__n").over(inside)
    return (
        counted.join(offsets, F.col(shard).eqNullSafe(F.col("__shard")) & (F.col("__bucket") == F.col("__part")))
        .withColumn("__last", last)
        .select(*columns, F.explode(F.sequence(F.col("__last") - F.col("__n"), F.col("__last") - 1)).alias(slot))
    )


def shard_documents(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Every document's shard of ``shards`` equal ones, and its shard if one more were added.

    ``size`` is the text's length in UTF-8 bytes plus 1, ``text_crc32`` its
    checksum (a null text counts as empty) and ``slot`` the row's place in its
    shard.  Rows with equal ``doc_id`` share a shard.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = read(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        rendezvous_shard(F.col("doc_id"), [1.0] * shards).alias("shard"),
        rendezvous_shard(F.col("doc_id"), [1.0] * (shards + 1)).alias("grown_shard"),
    )
    return number_slots(rows, "shard", "slot").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
