"""Similarities of items by cosine without a table of weight products.

A viewer with a long history connects every item of it with every other.  Formed
as rows, these products are most of the work, and they grow much faster than the
visits.  Here the items are numbered and dealt into groups instead, and each group
gets the histories in which its items occur, as plain lists of numbers.  A
task then adds up the products of one item after the other with NumPy.

A history travels once to each group that it touches, so what is shuffled grows
with the visits as long as the number of groups does not.  There are just enough
of them to keep all cores busy and the histories of a group in memory.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.operators.analytics import global_row_number
from visitlens.session import materialize, new_run_dir

# Products of weights that make another group worth its while, about.
GROUP_PRODUCTS = 20_000_000
# More groups than this are only made for more weights than so many groups should share.
USUAL_GROUPS = 32
GROUP_WEIGHTS = 4_000_000
# Products that a task holds at a time.
STEP_PRODUCTS = 4_000_000
# Items whose ids and lengths travel in one row.
ITEMS_PER_ROW = 65_536
# Rows that a task returns at a time, about.
BATCH_ROWS = 500_000
# Similarities equal after rounding to this many decimals rank as ties.
RANK_DECIMALS = 9
# Columns of the histories on their way to a group.
DEALT = {"group": pa.int32(), "codes": pa.binary(), "sizes": pa.binary(), "weights": pa.binary()}


def _packed(codes: np.ndarray) -> bytes:
    """``codes`` with their first bytes together, then the second ones and so on: most high bytes are equal, which compresses well."""
    return codes.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpacked(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, np.uint8).reshape(4, -1).T.copy().view("<i4").ravel()


def _deal(groups: int):
    """Put the histories that each group needs into one row per batch, as bytes: Spark moves few long rows fastest."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, sizes = batch["codes"].flatten().to_numpy(), batch["codes"].value_lengths().to_numpy()
            weights = None  # all are 1
            if batch["weights"].null_count < len(batch):
                weights = np.ones(len(codes))
                weights[np.repeat(batch["weights"].is_valid().to_numpy(zero_copy_only=False), sizes)] = batch["weights"].flatten().to_numpy()
            group, history = codes % groups, np.repeat(np.arange(len(sizes)), sizes)
            for g in range(groups):
                touched = np.zeros(len(sizes), bool)
                touched[history[group == g]] = True
                if touched.any():
                    sent = touched[history]
                    row = [g, _packed(codes[sent]), _packed(sizes[touched]), None if weights is None else weights[sent].tobytes()]
                    yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, DEALT.values())], list(DEALT))

    return deal


class _Group:
    """Ids and squared lengths of all items, and the histories that hold items of one group."""

    def __init__(self, batches: Iterator[pa.RecordBatch]):
        items, codes, sizes, weights = {}, [np.zeros(0, np.int32)], [np.zeros(0, np.int32)], [None]
        for batch in batches:
            for row in np.flatnonzero(batch["first"].is_valid().to_numpy(zero_copy_only=False)):
                items[batch["first"][row].as_py()] = [batch[c][row].values.to_numpy().copy() for c in ("ids", "squares")]
            for part in batch.select(list(DEALT)).filter(batch["codes"].is_valid()).to_pylist():
                codes.append(_unpacked(part["codes"]))
                sizes.append(_unpacked(part["sizes"]))
                weights.append(part["weights"] and np.frombuffer(part["weights"]))
        self.ids, self.squares = (np.concatenate(c) for c in zip(*(items[first] for first in sorted(items))))
        self.weights = None  # all are 1
        if any(w is not None for w in weights):
            self.weights = np.concatenate([np.ones(len(c)) if w is None else w for c, w in zip(codes, weights)])
        self.codes = np.concatenate(codes)
        lengths = np.concatenate(sizes)
        self.ends = np.cumsum(lengths, dtype=np.int64)
        self.starts = self.ends - lengths
        self.place = np.zeros(len(self.ids), np.int32)

    def products(self, entries: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Items that share a viewer with the item at ``entries``, which lie in the histories ``rows``, and their sums of products."""
        starts, ends = self.starts[rows], self.ends[rows]
        total = np.cumsum(ends - starts)
        if total[-1] <= min(len(self.ids), STEP_PRODUCTS):
            others, weights = self._histories(entries, starts, ends)
            # Each item is summed at one of its places in the list, so nothing is as long as the catalog.
            self.place[others] = np.arange(len(others), dtype=np.int32)
            places = self.place[others]
            found = np.flatnonzero(places == np.arange(len(others)))
            return others[found], np.bincount(places, weights, len(others))[found]
        dot = np.zeros(len(self.ids))
        cuts = np.unique(np.searchsorted(total, np.arange(0, total[-1], STEP_PRODUCTS)))
        for first, last in zip(cuts, [*cuts[1:], len(rows)]):
            dot += np.bincount(*self._histories(entries[first:last], starts[first:last], ends[first:last]), len(dot))
        found = np.flatnonzero(dot)
        return found, dot[found]

    def _histories(self, entries: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray | None]:
        spans = list(zip(starts.tolist(), ends.tolist()))
        others = np.concatenate([self.codes[s:e] for s, e in spans])
        if self.weights is None:
            return others, None
        return others, np.concatenate([self.weights[s:e] * self.weights[i] for i, (s, e) in zip(entries.tolist(), spans)])


def _closest(closeness: np.ndarray, others: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` largest values, ties to the smallest of ``others``."""
    near = np.arange(len(others))
    if len(others) > k:
        near = np.flatnonzero(closeness >= np.partition(closeness, -k)[-k] - 2 * 10.0**-RANK_DECIMALS)
    return near[np.lexsort((others[near], -np.round(closeness[near], RANK_DECIMALS)))[:k]]


def _add_up(groups: int, k: int | None):
    def add_up(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group = _Group(batches)
        entries = np.flatnonzero(group.codes % groups == key[0].as_py())
        entries = entries[np.argsort(group.codes[entries], kind="stable")]
        rows = np.searchsorted(group.ends, entries, side="right")
        items, firsts = np.unique(group.codes[entries], return_index=True)
        done, size = [], 0
        for item, first, last in zip(items, firsts, [*firsts[1:], len(entries)]):
            others, dot = group.products(entries[first:last], rows[first:last])
            closeness = dot / np.sqrt(group.squares[item] * group.squares[others])
            kept = closeness > 0 if k is None else _closest(closeness, others, k)
            done.append((np.full(len(others[kept]), group.ids[item]), group.ids[others[kept]], closeness[kept]))
            size += len(done[-1][0])
            if size >= BATCH_ROWS or last == len(entries):
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*done)], ["item_id", "neighbor_id", "similarity"])
                done, size = [], 0

    return add_up


def nearest_similarities(weights: DataFrame, k: int | None, group_products: int = GROUP_PRODUCTS) -> DataFrame:
    """The ``k`` largest cosine similarities of every item, itself included: ``item_id, neighbor_id, similarity``.

    ``weights`` holds ``user_id``, ``item_id`` and a ``weight`` that is not negative.  Ties
    at the cut go to the smallest ids.  Without ``k``, all positive similarities are
    returned, and weights may be negative.
    """
    spark = weights.sparkSession
    run = new_run_dir(spark, "nearest")
    counted = F.col("weight") != 0 if k is None else F.col("weight") > 0
    vectors = weights.filter(counted & F.col("item_id").isNotNull()).select(
        "user_id", "item_id", F.col("weight").cast("double").alias("weight"))
    squares = vectors.groupBy("item_id").agg(F.sum(F.col("weight") * F.col("weight")).alias("square"))
    items = materialize(spark, squares.repartitionByRange("item_id").withColumn("part", F.spark_partition_id()), f"{run}/items")
    items = materialize(spark, global_row_number(items, ["part"], ["item_id"], "code").select(
        "item_id", "square", (F.col("code") - 1).cast("int").alias("code")), f"{run}/codes")
    entries = F.array_sort(F.collect_list(F.struct("code", "weight")))
    histories = vectors.filter(F.col("user_id").isNotNull()).join(items, "item_id").groupBy("user_id").agg(
        entries.alias("entries"), F.min("weight").alias("least"), F.max("weight").alias("most"))
    plain = (F.col("least") == 1) & (F.col("most") == 1)
    histories = materialize(spark, histories.select(
        F.col("entries.code").alias("codes"), F.when(~plain, F.col("entries.weight")).alias("weights")), f"{run}/histories")
    length = F.size("codes").cast("double")
    total = histories.agg(F.sum(length).alias("weights"), F.sum(length * length).alias("products")).first()
    groups = 1 + int(min((total.products or 0) // group_products, max(USUAL_GROUPS, (total.weights or 0) // GROUP_WEIGHTS)))

    cloudpickle.register_pickle_by_value(sys.modules[__name__])  # workers need not have the package installed
    histories = histories.mapInArrow(_deal(groups), "group int, codes binary, sizes binary, weights binary")
    listed = F.array_sort(F.collect_list(F.struct("code", "item_id", "square")))
    catalog = items.groupBy(F.floor(F.col("code") / ITEMS_PER_ROW).alias("first")).agg(listed.alias("items")).select(
        F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"), "first",
        F.col("items.item_id").cast("array<bigint>").alias("ids"), F.col("items.square").alias("squares"))
    return (
        histories.unionByName(catalog, allowMissingColumns=True)
        # The rows are few for the work in them, so Spark must not merge partitions by their size.
        .repartition(2 * groups, "group")
        .groupBy("group")
        .applyInArrow(_add_up(groups, k), "item_id bigint, neighbor_id bigint, similarity double")
    )
