"""The prefix tree of conversations against one built turn by turn.  All chat turns here are made up."""

import hashlib
import random
import zlib
from collections import defaultdict

import pytest

from visitlens.llm import conversations


def plain(rows):
    """``rows`` are conversation, turn, role and text."""
    own = defaultdict(list)
    for conv, turn, role, text in rows:
        own[conv].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [turn[2:] for turn in sorted(turns)] for c, turns in own.items()}
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in own.items():
        h = zlib.crc32(str(conv).encode()) % 6
        built = tuple(own.get(conv - conv % 100, [])[:h] + turns[h:])
        for d in range(len(built) + 1):
            members[built[:d]].append(conv)
        ends[built].append(conv)
    children = defaultdict(int)
    leaves, saved = defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, convs in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += children[node] == 0
            saved[node[:d]] += (len(convs) - 1) * len(node[-1][1]) if node else 0
    return sorted(
        (min(convs), len(node), min(members[node[:-1]]) if node else -1, len(convs), children[node], leaves[node], saved[node],
         hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest())
        for node, convs in members.items())


def built(tree):
    return sorted((r[0], r[1], -1 if r[2] is None else r[2], *r[3:]) for r in tree.collect())


def talk():
    chance = random.Random(11)
    rows = [(c, chance.choice([t, t, None]), chance.choice(["user", "assistant", None]), chance.choice(["hi", "é😀", "", None, "well, yes"]))
            for c in chance.sample(range(500), 160) for t in range(chance.randrange(1, 12))]
    rows += [(c, t, "user", f"line {t}") for c in range(600, 640) for t in range(9)]  # copies
    return rows + [(700, t, "user", "deep") for t in range(120)] + rows[:20]


@pytest.mark.parametrize("local", [conversations.LOCAL_TURNS, 25])
def test_equals_a_plain_tree(spark, local):
    rows = talk()
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], "conv_id long, turn int, role string, text string, node string, depth int")
    turns = conversations.share_openings(conversations.ordered_turns(table))
    assert built(conversations.prefix_tree(spark, turns, local)) == plain(rows)


def test_without_conversations_there_is_no_node(spark):
    table = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    turns = conversations.share_openings(conversations.ordered_turns(table))
    assert conversations.prefix_tree(spark, turns).count() == 0


def test_job_equals_a_plain_tree(spark, data_root):
    rows = spark.read.parquet(f"{data_root}/odd/conversations.parquet").select("conv_id", "turn", "role", "text").collect()
    assert built(conversations.link_conversations(spark, f"{data_root}/odd")) == plain(rows)
