"""Exact set similarity join of texts on word shingles, and the groups that its links form.

The join skips work by what is known about the sets:

* Equal sets are one class with one representative.
* A set is listed in the inverted index only under its rarest shingles, so many
  that two similar sets must share one.  Lists are cut into blocks of similar set
  sizes; blocks too small or too large for a match are skipped, and so are entries
  whose positions leave too few shingles to share.
* In each list every set is compared with one leader first.  Sets that prove similar
  to it take over its group and are not compared with that group's other members;
  only sets left outside are compared with the rest of the list.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.llm.components import connected_components
from visitlens.llm.shingles import shingles
from visitlens.llm.tables import read, releasing
from visitlens.session import materialize, new_run_dir

#: At most so many of the most frequent shingles (16 bytes each) get a rank of their own.  The rank only
#: decides the order in which shingles are listed, so the limit affects speed, not results.
FREQUENT_SHINGLES = 250_000
#: Shingles counted together before the counts leave a task.
COUNTED_SHINGLES = 4_000_000
#: Bits by which sets are compared before their shingles are.
MARKS = 1024
#: Bits that tell which texts or shingles are needed again (32 MB); with very many, some are read without need.
FILTER_BITS = 1 << 28


def _frequent(spark: SparkSession, documents: DataFrame, words: int, folder: str) -> pa.Table:
    """The most frequent shingles with their counts, sorted by shingle."""

    def repeated(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0

        def counts() -> pd.DataFrame:
            shingle, n = np.unique(np.concatenate([np.empty(0, np.uint64), *held]), return_counts=True)
            return pd.DataFrame({"shingle": shingle[n > 1].view(np.int64), "n": n[n > 1]})

        for batch in batches:
            for text in batch["text"]:
                held.append(shingles(text, words))
                size += len(held[-1])
                if size >= COUNTED_SHINGLES:
                    yield counts()
                    held, size = [], 0
        yield counts()

    counts = documents.select("text").mapInPandas(lambda batches: releasing(repeated(batches)), "shingle long, n long")
    counts = materialize(spark, counts.groupBy("shingle").agg(F.sum("n").alias("n")), f"{folder}/counts")
    # Counts are grouped by their logarithm, so that the table read here has few rows.
    level = F.floor(F.log2("n") * 8)
    left, least = FREQUENT_SHINGLES, None
    for row in counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        left -= row["count"]
        if left < 0:
            break
        least = row["level"]
    frequent = counts.filter(level >= F.lit(least)) if least is not None else counts.limit(0)
    return frequent.toArrow().sort_by("shingle")


def _signatures(documents: DataFrame, words: int, percent: int, frequent) -> DataFrame:
    """Per document the size of its set, a digest and marks of the set and its rarest shingles in order."""

    def signed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        common, counts = frequent.value
        for batch in batches:
            rows = []
            for name, text in zip(batch["doc_id"], batch["text"]):
                own = shingles(text, words)
                size = len(own)
                listed = size - (percent * size + 99) // 100 + 1 if size else 0
                signed_own = own.view(np.int64)
                at = np.searchsorted(common, signed_own)
                at[at == len(common)] = 0
                count = np.where(common[at] == signed_own, counts[at], 0) if len(common) else np.zeros(size)
                first = np.lexsort((own, count))[:listed]
                rows.append((name, size, hashlib.blake2b(own.tobytes(), digest_size=16).digest(), _marks(own), signed_own[first]))
            yield pd.DataFrame(rows, columns=["doc_id", "size", "digest", "marks", "listed"])

    ids = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInPandas(lambda batches: releasing(signed(batches)), f"doc_id {ids}, size int, digest binary, marks array<long>, listed array<long>")


def _marks(shingle_set: np.ndarray) -> np.ndarray:
    """For each of ``MARKS`` buckets whether the number of shingles in it is odd, as an array of longs.

    Two sets differ in at least as many shingles as their marks differ in bits.
    """
    odd = np.bincount((shingle_set & np.uint64(MARKS - 1)).astype(np.int64), minlength=MARKS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _near(pairs: DataFrame, marks: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose marks do not rule the similarity out."""
    for side in ("a", "b"):
        pairs = pairs.join(marks.select(F.col("node").alias(side), F.col("size").alias(f"size_{side}"), F.col("marks").alias(f"marks_{side}")), side)
    bits = F.zip_with("marks_a", "marks_b", lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    differ = F.aggregate(bits, F.lit(0), lambda total, n: total + n)
    return pairs.filter((100 + percent) * differ <= (100 - percent) * (F.col("size_a") + F.col("size_b"))).select("a", "b")


def _bits(spark: SparkSession, slots: DataFrame):
    """A broadcast table of ``FILTER_BITS`` bits in which those of ``slots`` are set."""
    bit = F.expr("shiftleft(1L, cast(slot % 64 as int))")
    filled = slots.groupBy(F.expr("slot div 64").alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
    table = np.zeros(FILTER_BITS // 64, dtype=np.int64)
    table[filled["at"].to_numpy()] = filled["bits"].to_numpy()
    return spark.sparkContext.broadcast(table)


def _set_in(bits, slots: np.ndarray) -> np.ndarray:
    """Whether the bit of each slot is set."""
    return (bits.value[slots // 64] >> (slots % 64) & 1).astype(bool)


def _lists(spark: SparkSession, representatives: DataFrame) -> DataFrame:
    """``node, size, at, shingle``: the listed shingles that several sets list, and a few others.

    Most listed shingles are listed once; a table of bits keeps them out of the shuffles.
    """
    slots = representatives.select(F.explode("listed").alias("shingle")).groupBy(F.pmod("shingle", F.lit(FILTER_BITS)).alias("slot"))
    bits = _bits(spark, slots.agg(F.count(F.lit(1)).alias("n")).filter("n > 1"))

    def entries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if batch.empty:
                continue
            lengths = batch["listed"].map(len)
            shingle = np.concatenate(batch["listed"].to_numpy())
            at = np.concatenate([np.arange(n) for n in lengths])
            found = _set_in(bits, shingle & (FILTER_BITS - 1))
            rows = batch[["node", "size"]].iloc[np.repeat(np.arange(len(batch)), lengths)[found]]
            yield rows.assign(at=at[found], shingle=shingle[found])

    ids = representatives.schema["node"].dataType.simpleString()
    return representatives.select("node", "size", "listed").mapInPandas(lambda batches: releasing(entries(batches)), f"node {ids}, size int, at int, shingle long")


def _texts(spark: SparkSession, documents: DataFrame, nodes: DataFrame) -> DataFrame:
    """Node and text of every document in ``nodes``, and of some others.

    A table of ``FILTER_BITS`` bits tells which ids may be in ``nodes``, so that the other texts need no shuffle.
    """
    slot = lambda c: F.pmod(F.xxhash64(c), F.lit(FILTER_BITS))
    bits = _bits(spark, nodes.select(slot("node").alias("slot")))

    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch[_set_in(bits, batch["slot"].to_numpy())]
            yield batch[["doc_id", "text"]].rename(columns={"doc_id": "node"})

    ids = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", slot("doc_id").alias("slot"), "text").mapInPandas(lambda batches: releasing(listed(batches)), f"node {ids}, text string")


def _similar(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose sets have the similarity; texts travel, as they are smaller than their sets."""
    for side in ("a", "b"):
        pairs = pairs.join(texts.select(F.col("node").alias(side), F.col("text").alias(f"text_{side}")), side)

    def compared(left: pd.Series, right: pd.Series) -> pd.Series:
        found, last, known = [], None, None
        for x, y in zip(left, right):
            if known is None or y != last:  # a leader's pairs follow each other
                last, known = y, shingles(y, words)
            own = shingles(x, words)
            shared = len(np.intersect1d(own, known, assume_unique=True))
            found.append(100 * shared >= percent * (len(own) + len(known) - shared))
        return pd.Series(found, dtype=bool)

    @F.pandas_udf("boolean")
    def close(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        yield from releasing(compared(left, right) for left, right in batches)

    return pairs.filter(close("text_a", "text_b")).select("a", "b")


def _can_match(size_a: Column, at_a: Column, size_b: Column, at_b: Column, percent: int) -> Column:
    """Whether sets of these sizes whose first common shingle has these positions can share enough."""
    most = F.least(size_a - at_a, size_b - at_b)
    return ((100 + percent) * most >= percent * (size_a + size_b)) & (100 * F.least(size_a, size_b) >= percent * F.greatest(size_a, size_b))


def similarity_groups(spark: SparkSession, documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Size of the shingle set and component of every row of ``documents`` (``doc_id``, ``text``).

    Two documents are linked when their sets of ``words``-word shingles share at least
    ``percent`` per cent of their union.  ``component_id`` is the smallest ``doc_id``
    that links reach.  Texts without words have no shingles and are linked with
    nothing.  Rows with the same ``doc_id`` count as one document with several
    texts; a null ``doc_id`` has a null component.
    """
    folder = new_run_dir(spark, "similar")
    documents = documents.select("doc_id", "text")
    counts = _frequent(spark, documents, words, folder)
    frequent = spark.sparkContext.broadcast((counts["shingle"].to_numpy(), counts["n"].to_numpy()))
    signatures = materialize(spark, _signatures(documents, words, percent, frequent), f"{folder}/signatures")

    classes = signatures.filter("size > 0").groupBy("digest").agg(F.min("doc_id").alias("node"))
    classes = materialize(spark, classes, f"{folder}/classes")
    representatives = signatures.join(classes.withColumnRenamed("node", "doc_id"), ["digest", "doc_id"], "left_semi").withColumnRenamed("doc_id", "node")
    representatives = materialize(spark, representatives.drop("digest"), f"{folder}/representatives")
    marks = representatives.select("node", "size", "marks")
    lists = _lists(spark, representatives)
    # Blocks of similar sizes: a set's partners lie in its own block or in the next ones.
    width = math.log(100 / percent) if percent < 100 else 1.0
    block = F.floor(F.log(F.col("size").cast("double")) / width + 1e-9)
    lists = materialize(spark, lists, f"{folder}/entries").repartition("shingle")  # dealt once for both uses
    leaders = lists.groupBy("shingle").agg(F.min(F.struct("node", "size", "at")).alias("leader"), F.count(F.lit(1)).alias("n"))
    leaders = leaders.filter("n > 1").drop("n")
    led = materialize(spark, lists.join(leaders, "shingle").withColumn("block", block), f"{folder}/lists")

    def similar(pairs: DataFrame, name: str) -> DataFrame:
        near = materialize(spark, _near(pairs.distinct(), marks, percent), f"{folder}/{name}_near")
        if near.isEmpty():
            return near
        nodes = near.select(F.explode(F.array("a", "b")).alias("node"))
        texts = materialize(spark, _texts(spark, documents, nodes), f"{folder}/{name}_texts")
        return materialize(spark, _similar(near, texts, words, percent).distinct(), f"{folder}/{name}")

    first = led.filter(
        (F.col("node") != F.col("leader.node"))
        & _can_match(F.col("size"), F.col("at"), F.col("leader.size"), F.col("leader.at"), percent)
    ).select(F.col("node").alias("a"), F.col("leader.node").alias("b"))
    links = similar(first, "first")
    groups = materialize(spark, connected_components(links), f"{folder}/groups")

    own = groups.withColumnRenamed("component", "own")
    lead = groups.select(F.col("node").alias("lead"), F.col("component").alias("led"))
    known = (
        led.withColumn("lead", F.col("leader.node")).drop("leader")
        .join(own, "node", "left").join(lead, "lead", "left")
        .select("shingle", "node", "size", "at", "block", F.coalesce("own", "node").alias("own"), F.coalesce("led", "lead").alias("led"), "lead")
    )
    known = materialize(spark, known, f"{folder}/known")
    outside = known.filter("own != led").select(
        "shingle", F.explode(F.array(F.col("block") - 1, F.col("block"), F.col("block") + 1)).alias("block"),
        *[F.col(c).alias(f"x_{c}") for c in ("node", "size", "at", "own")])
    second = outside.join(known, ["shingle", "block"]).filter(
        (F.col("x_own") != F.col("own"))
        & (F.col("node") != F.col("lead"))  # compared already
        & ((F.col("own") == F.col("led")) | (F.col("x_node") < F.col("node")))
        & _can_match(F.col("x_size"), F.col("x_at"), F.col("size"), F.col("at"), percent)
    ).select(F.greatest("x_node", "node").alias("a"), F.least("x_node", "node").alias("b"))
    more = similar(second, "second")
    if not more.isEmpty():
        joined = groups.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(more)
        groups = materialize(spark, connected_components(joined), f"{folder}/components")

    classes = materialize(spark, classes.join(groups, "node", "left").select("digest", F.coalesce("component", "node").alias("component")),
                          f"{folder}/answers")
    return signatures.select("doc_id", "size", "digest").join(classes, "digest", "left").select(
        "doc_id", F.col("size").cast("long").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))


def group_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 90 % of their three-word shingles."""
    return similarity_groups(spark, read(spark, data_dir, "documents"), words=3, percent=90)
