"""The sequence-aware recommender: held-out accuracy against the attribute recommender, and list rules."""
from visitlens.operators.sessions import clean_sessions
from visitlens.plans import evaluate
from visitlens.sources.catalog import load_catalog
from visitlens.sources.visits import load_visits


def test_weak_partners_of_all_request_items_add_up(spark, tmp_path):
    # Performers 1 and 2 have twelve closer partners each; 99 is the only one that both share.
    histories = [(1, 10 + i) for i in range(12)] + [(2, 30 + i) for i in range(12)] + [(1, 99), (2, 99)]
    visits = []
    for user, items in enumerate(histories):
        for day, item in enumerate(items):
            removed = 1000 + 2 * user + day  # ends the session outside the catalog, so that no successors count
            visits += [(len(visits) + i, user, x, 1_772_500_000 + 86_400 * day + 60 * i) for i, x in enumerate((item, removed))]
    tables = {
        "visits": spark.createDataFrame(visits, "event_id long, user_id long, item_id long, timestamp long").selectExpr(
            "*", "timestamp_seconds(timestamp) AS received_at", "'web' AS device", "CAST(NULL AS string) AS referrer"),
        "performers": spark.createDataFrame(
            [(x, "a", "b", "c", n) for n, x in enumerate(sorted({x for h in histories for x in h}))],
            "item_id long, category string, hair string, eyes string, line_no long"),
        "eval_sessions": spark.createDataFrame([("1", "1", "1,2,99")], "user_id string, session_id string, session_items string"),
        "session_requests": spark.createDataFrame([(7, [1, 2])], "request_id long, item_ids array<long>"),
    }
    for name, table in tables.items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    assert evaluate.next_item_recommender(spark, str(tmp_path)).filter("rank = 1").first().item_id == 99
