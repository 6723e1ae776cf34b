"""Nearest items against the table of all similar pairs."""

import random

import pytest

from visitlens.operators import similarity as SIM
from visitlens.operators.nearest import USUAL_GROUPS, nearest_similarities


@pytest.mark.parametrize("group_products", [2_000_000, 400, 20])
@pytest.mark.parametrize("explicit", [False, True])
def test_equals_the_lists_from_all_pairs(spark, explicit, group_products):
    chance = random.Random(4)
    rows = {(u, chance.randrange(40) if chance.random() < 0.7 else 1000 + u) for u in range(60) for _ in range(chance.choice([1, 3, 8]))}
    rows |= {(99, i) for i in range(40)} | {(u, 7) for u in range(60)}  # a crawler and a star
    weights = spark.createDataFrame(
        [(u, i, chance.choice([0.0, 0.5, 2.0, 5.0]) if explicit else 1.0) for u, i in sorted(rows)], "user_id bigint, item_id bigint, weight double")
    trained = SIM.trained_items(weights)
    want = SIM.item_neighbors(SIM.item_similarity(weights), trained, 6)
    got = SIM.item_neighbors(nearest_similarities(weights, 6, group_products), trained, 6)
    plain = [sorted((r.item_id, r.rank, r.neighbor_id, round(r.similarity, 9)) for r in table.collect()) for table in (got, want)]
    assert plain[0] == plain[1]


def test_no_weights(spark):
    assert nearest_similarities(spark.createDataFrame([], "user_id bigint, item_id bigint, weight double"), 5).count() == 0


def test_long_histories_are_not_copied_to_every_item(spark, tmp_path):
    """A history travels to a bounded number of groups, however many products it has."""
    weights = spark.range(300 * 400).selectExpr("id % 300 AS user_id", "id div 300 AS item_id", "1.0D AS weight")
    sent = nearest_similarities(weights, 3, group_products=1_000)
    stages = sent._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(group#" in stages
    groups = int(stages.split("hashpartitioning(group#")[1].split(", ")[1].split(")")[0]) // 2
    assert groups <= USUAL_GROUPS + 1
    assert sent.count() == 400 * 3
