"""A prefix tree of conversations: what they share from their first turn on.

Every distinct sequence of first turns is a node.  A node is named by its
smallest conversation and its depth, and a turn sequence by the combined hashes of
its turns and their positions, so that equal beginnings meet in one aggregation
however many conversations share them.

What the nodes below a node hold is added up by centroid decomposition.  A
component of the tree is split at the node that leaves no half larger than the
other parts together; the total below it is added to the nodes on the path up to
the component's top; and the parts are split in turn.  Spark splits the large
components, all at once in each round, until a task can finish the rest: the
number of rounds grows with the logarithm of the largest tree, not with its depth.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitlens.llm.tables import read
from visitlens.session import materialize, new_run_dir

#: Turns below one node that a task rolls up alone; larger components are split by Spark.
LOCAL_TURNS = 10_000
#: Nodes with more than one in so many of all turns are looked up by broadcast: there are fewer than this.
HOT_NODES = 10_000
#: Members of a node whose ids are joined in one step: those that share all but so many low bits.
ID_BITS = 13

TOTALS = ("n_leaves", "saved_tokens")


def ordered_turns(conversations: DataFrame) -> DataFrame:
    """The turns of every conversation with their place ``at`` (from 1), hashes and length.

    Turns are ordered by ``turn``, null first, then by role and text.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return (
        conversations.select("conv_id", "turn", role.alias("role"), text.alias("text"))
        .select("conv_id", F.row_number().over(order).alias("at"), F.xxhash64("role", "text").alias("p"),
                F.xxhash64(F.lit(1), "role", "text").alias("q"), F.length("text").cast("bigint").alias("chars"))
    )


def share_openings(turns: DataFrame, group: int = 100, longest: int = 6) -> DataFrame:
    """Give the conversations of each hundred the opening of their first one.

    Conversation ``c`` gets the first ``h`` turns of conversation ``c - c % group`` and
    then its own from turn ``h + 1`` on, where ``h`` is the checksum of its id modulo
    ``longest``.  Returns the turns like :func:`ordered_turns`, with the
    ``length`` of the conversation; one that is left without turns has a row with null in ``at``.
    """
    sizes = turns.groupBy("conv_id").agg(F.count(F.lit(1)).alias("own"))
    leader = F.col("conv_id") - F.col("conv_id") % group
    known = sizes.select("conv_id", "own", leader.alias("leader"), (F.crc32(F.col("conv_id").cast("string")) % longest).alias("h"))
    leaders = sizes.select(F.col("conv_id").alias("leader"), F.col("own").alias("there"))
    known = known.join(leaders, "leader", "left").withColumn("lent", F.least("h", F.coalesce("there", F.lit(0))))
    known = known.withColumn("length", F.col("lent") + F.greatest(F.col("own") - F.col("h"), F.lit(0)))
    opening = turns.filter(F.col("at") < longest).withColumnRenamed("conv_id", "leader")
    opening = known.join(opening, "leader").filter(F.col("at") <= F.col("lent"))
    rest = known.join(turns, "conv_id").filter(F.col("at") > F.col("h")).withColumn("at", F.col("lent") + F.col("at") - F.col("h"))
    columns = ["conv_id", F.col("at").cast("int").alias("at"), "p", "q", "chars", "length"]
    silent = known.filter(F.col("length") == 0).select("conv_id", *[F.lit(None).alias(c) for c in ("at", "p", "q", "chars")], "length")
    return opening.select(*columns).unionByName(rest.select(*columns)).unionByName(silent)


def _prefixes(turns: DataFrame) -> DataFrame:
    """The turns with the hashes of everything up to them."""
    before = Window.partitionBy("conv_id").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    return turns.filter(F.col("at").isNotNull()).select(
        "conv_id", F.col("at").alias("depth"), "length", "chars",
        *[F.bit_xor(F.xxhash64("at", name)).over(before).alias(name) for name in ("p", "q")])


def _members(prefixes: DataFrame, nodes: DataFrame, total: int) -> DataFrame:
    """Every conversation's node at every depth; nodes that many conversations share don't gather in one task."""
    key = ["depth", "p", "q"]
    names = nodes.select(*key, F.col("conv_id").alias("node"), (F.col("n_convs") * HOT_NODES > total).alias("hot"))
    near = prefixes.select("conv_id", "length", *key).join(F.broadcast(names.filter("hot").drop("hot")), key, "left")
    far = near.filter(F.col("node").isNull()).drop("node").join(names.filter("not hot").drop("hot"), key)
    return near.filter(F.col("node").isNotNull()).unionByName(far).select("conv_id", "depth", "length", "node")


def roll_up(parents: list[int], weights: list[int], values: list[list[int]]) -> list[list[int]]:
    """For every node of a forest the sums of ``values`` over its subtree.

    ``parents`` are indexes, or -1, and ``weights`` are sums of positive numbers over subtrees.
    """
    children: list[list[int]] = [[] for _ in parents]
    for node, parent in enumerate(parents):
        if parent >= 0:
            children[parent].append(node)
    weights, sums = list(weights), [[0] * len(parents) for _ in values]
    split = [False] * len(parents)
    tops = [node for node, parent in enumerate(parents) if parent < 0]
    while tops:
        top = tops.pop()
        centre, half = top, weights[top]
        while True:
            heavy = next((c for c in children[centre] if not split[c] and 2 * weights[c] >= half), None)
            if heavy is None:
                break
            centre = heavy
        below = [centre]
        for node in below:
            below.extend(c for c in children[node] if not split[c])
        totals = [sum(map(own.__getitem__, below)) for own in values]
        weight, node = weights[centre], centre
        while True:
            weights[node] -= weight
            for own, total in zip(sums, totals):
                own[node] += total
            if node == top:
                break
            node = parents[node]
        split[centre] = True
        tops.extend(c for c in children[centre] if not split[c])
        if centre != top:
            tops.append(top)
    return sums


def _finish(group: pd.DataFrame) -> pd.DataFrame:
    """Roll up the components of one group; ``_sum`` columns hold what earlier splits added."""
    place = {key: i for i, key in enumerate(zip(group["node"].tolist(), group["depth"].tolist()))}
    parents = [place.get((parent, depth - 1), -1) for parent, depth in zip(group["parent"].tolist(), group["depth"].tolist())]
    sums = roll_up(parents, group["weight"].tolist(), [group[name].tolist() for name in TOTALS])
    return pd.DataFrame({"node": group["node"], "depth": group["depth"]} | {
        name: group[f"{name}_sum"] + own for name, own in zip(TOTALS, sums)})


def _split(parts: DataFrame, members: DataFrame, sizes: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Split every component of ``parts`` at its centroid; returns the centroids with their sums, and the rest."""
    spark, top = parts.sparkSession, ["top", "top_depth"]
    parts = parts.join(sizes, top)
    centre = F.min(F.struct("weight", "node", "depth")).alias("c")
    centres = parts.filter(2 * F.col("weight") >= F.col("size")).groupBy(*top).agg(centre).select(
        *top, F.col("c.node").alias("centre"), F.col("c.depth").alias("centre_depth"), F.col("c.weight").alias("taken"))
    centres = materialize(spark, centres, f"{path}/centres")

    def with_node_at(rows: DataFrame, depth: Column, name: str) -> DataFrame:
        """Every node's forebear at ``depth``, the node itself included."""
        at = members.select(F.col("conv_id").alias("node"), F.col("depth").alias("at"), F.col("node").alias(name))
        return rows.withColumn("at", depth).join(at, ["node", "at"], "left").drop("at")

    placed = with_node_at(parts.join(centres, top), F.col("centre_depth"), "over")
    placed = with_node_at(placed, F.col("centre_depth") + 1, "next")
    inside = (F.col("depth") >= F.col("centre_depth")) & F.col("over").eqNullSafe(F.col("centre"))
    placed = materialize(spark, placed.withColumn("inside", inside), f"{path}/placed")
    below = placed.filter("inside").groupBy(*top).agg(*[F.sum(name).alias(f"{name}_add") for name in TOTALS])
    way = centres.join(below, top).join(members.select(F.col("conv_id").alias("centre"), "depth", "node"), "centre")
    way = way.filter(F.col("depth").between(F.col("top_depth"), F.col("centre_depth"))).select(
        "node", "depth", F.col("taken").alias("lost"), *[f"{name}_add" for name in TOTALS])
    placed = placed.join(way, ["node", "depth"], "left")
    after = placed.select(
        "node", "depth", "parent", *TOTALS, (F.col("weight") - F.coalesce("lost", F.lit(0))).alias("weight"),
        *[(F.col(f"{name}_sum") + F.coalesce(f"{name}_add", F.lit(0))).alias(f"{name}_sum") for name in TOTALS],
        F.when(F.col("inside"), F.col("next")).otherwise(F.col("top")).alias("top"),
        F.when(F.col("inside"), F.col("centre_depth") + 1).otherwise(F.col("top_depth")).alias("top_depth"),
        ((F.col("node") == F.col("centre")) & (F.col("depth") == F.col("centre_depth"))).alias("is_centre"))
    after = materialize(spark, after, f"{path}/after")
    done = after.filter("is_centre").select("node", "depth", *[F.col(f"{name}_sum").alias(name) for name in TOTALS])
    return done, after.filter("not is_centre").drop("is_centre")


def subtree_totals(nodes: DataFrame, members: DataFrame, run: str, local: int = LOCAL_TURNS) -> DataFrame:
    """For every node the sums of ``n_leaves`` and ``saved_tokens`` over its subtree.

    ``nodes`` has ``node``, ``depth``, ``parent``, the two values and ``weight``, the
    turns of all conversations from the node on.  ``members`` names the node
    of every conversation at every depth.  Components of more than ``local`` turns are split by Spark.
    """
    spark = nodes.sparkSession
    first = members.filter("depth = 1").select(F.col("conv_id").alias("node"), F.col("node").alias("top"))
    parts = nodes.join(first, "node").withColumn("top_depth", F.lit(1))
    parts = parts.select("*", *[F.lit(0).cast("bigint").alias(f"{name}_sum") for name in TOTALS])
    done, small, level = [], [], 0
    while True:
        parts = materialize(spark, parts, f"{run}/parts-{level}")
        sizes = materialize(spark, parts.groupBy("top", "top_depth").agg(F.max("weight").alias("size")).filter(F.col("size") > local),
                            f"{run}/sizes-{level}")
        small.append(parts.join(sizes, ["top", "top_depth"], "left_anti"))
        if sizes.isEmpty():
            break
        finished, parts = _split(parts, members, sizes, f"{run}/split-{level}")
        done.append(finished)
        level += 1
    rest = reduce(DataFrame.unionByName, small)
    groups = 1 + (rest.agg(F.count(F.lit(1))).first()[0]) // local
    rest = rest.withColumn("group", F.pmod(F.xxhash64("top", "top_depth"), F.lit(groups)))
    rest = rest.groupBy("group").applyInPandas(_finish, "node bigint, depth int, n_leaves bigint, saved_tokens bigint")
    return reduce(DataFrame.unionByName, done, rest)


def _id_hashes(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined ``conv_id`` of every node, read as a stream of bounded blocks."""
    joined = F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",")
    blocks = ends.groupBy("node", "depth", F.shiftright("conv_id", ID_BITS).alias("block")).agg(joined.alias("ids"))

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, state = None, None
        for batch in batches:
            rows = []
            for node, depth, ids in zip(batch["node"].tolist(), batch["depth"].tolist(), batch["ids"].tolist()):
                if now == (node, depth):
                    state.update(b"," + ids.encode())
                    continue
                if now is not None:
                    rows.append((*now, state.hexdigest()))
                now, state = (node, depth), sha256(ids.encode())
            yield pd.DataFrame(rows, columns=["node", "depth", "ends_sha256"])
        if now is not None:
            yield pd.DataFrame([(*now, state.hexdigest())], columns=["node", "depth", "ends_sha256"])

    dealt = blocks.repartition("node", "depth").sortWithinPartitions("node", "depth", "block")
    return dealt.mapInPandas(digest, "node bigint, depth int, ends_sha256 string")


def prefix_tree(spark: SparkSession, turns: DataFrame, local: int = LOCAL_TURNS) -> DataFrame:
    """All nodes of the prefix tree of ``turns`` (see :func:`share_openings`), the empty root included.

    A node has its smallest member as ``conv_id``, its ``depth``, ``parent_conv_id``,
    the number of its members (``n_convs``), children and childless nodes at or below
    it (``n_leaves``), and ``saved_tokens``: the characters that its subtree holds once
    instead of once per member.  ``ends_sha256`` is a digest of the members that end there.
    Conversations with equal turns share all their nodes.  Without conversations there is no node.
    """
    run = new_run_dir(spark, "conversations")
    turns = materialize(spark, turns, f"{run}/turns")
    prefixes = materialize(spark, _prefixes(turns), f"{run}/prefixes")
    nodes = materialize(spark, prefixes.groupBy("depth", "p", "q").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.max("chars").alias("chars"),
        F.sum(F.col("length") - F.col("depth") + 1).alias("weight")), f"{run}/nodes")
    members = materialize(spark, _members(prefixes, nodes, prefixes.count()), f"{run}/members")

    convs = turns.select("conv_id").distinct().agg(F.min("conv_id").alias("first"), F.count(F.lit(1)).alias("n")).first()
    over = members.select("conv_id", (F.col("depth") + 1).alias("depth"), F.col("node").alias("parent"))
    nodes = nodes.join(over, ["conv_id", "depth"], "left").withColumn("parent", F.coalesce("parent", F.lit(convs.first).cast("bigint")))
    born = nodes.groupBy(F.col("parent").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = nodes.join(born, ["conv_id", "depth"], "left").fillna(0, ["n_children"]).select(
        F.col("conv_id").alias("node"), "depth", "parent", "n_convs", "n_children", "weight",
        (F.col("n_children") == 0).cast("bigint").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens"))
    nodes = materialize(spark, nodes, f"{run}/linked")

    totals = subtree_totals(nodes.drop("n_convs", "n_children"), members, run, local)
    silent = turns.filter("length = 0").select("conv_id", F.lit(0).alias("depth"), F.lit(convs.first).cast("bigint").alias("node"))
    ends = members.filter(F.col("depth") == F.col("length")).select("conv_id", "depth", "node").unionByName(silent)
    root = nodes.agg(
        F.lit(convs.first).cast("bigint").alias("node"), F.lit(0).alias("depth"), F.lit(None).cast("bigint").alias("parent"),
        F.lit(convs.n).alias("n_convs"), F.count_if(F.col("depth") == 1).alias("n_children"),
        F.greatest(F.coalesce(F.sum("n_leaves"), F.lit(0)), F.lit(1)).alias("n_leaves"),
        F.coalesce(F.sum("saved_tokens"), F.lit(0)).alias("saved_tokens")).filter(F.col("n_convs") > 0)
    tree = nodes.drop("weight", *TOTALS).join(totals, ["node", "depth"]).unionByName(root)
    return tree.join(_id_hashes(ends), ["node", "depth"], "left").select(
        F.col("node").alias("conv_id"), F.col("depth").cast("bigint").alias("depth"), F.col("parent").alias("parent_conv_id"),
        "n_convs", "n_children", *TOTALS, F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))


def link_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prefix tree of all conversations after each hundred shares its openings."""
    return prefix_tree(spark, share_openings(ordered_turns(read(spark, data_dir, "conversations"))))
