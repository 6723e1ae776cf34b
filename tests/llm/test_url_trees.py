"""Boosted trees on page addresses; all hosts are made up for the test."""

import random

from pyspark.sql import functions as F

from visitlens.llm import urls


def _addresses(chance, words, n):
    """Plain hosts and hosts of hyphenated offers, one in four, with their labels."""
    name = lambda: "".join(chance.choices("abcdefghijklmnop", k=chance.randint(5, 9)))
    rows = []
    for i in range(n):
        offer = i % 4 == 0
        host = f"{chance.choice(words)}-{name()}" if offer else name()
        rows.append((f"https://{host}.{chance.choice(['org', 'net', 'com'])}/{chance.choice(['en', 'de'])}/{i}", int(offer)))
    return rows


def _table(spark, rows):
    host, path = urls.host_and_path(F.col("url"))
    return spark.createDataFrame(rows, "url string, truth int").select("url", "truth", host.alias("host"), path.alias("path"))


def test_trees_find_unwanted_hosts_that_name_no_listed_word(spark):
    chance = random.Random(3)
    known = _table(spark, _addresses(chance, ["casino", "pills", "loans"], 800))
    model = urls.fit(known.withColumn("blocked", urls.names_unwanted(F.col("host")).cast("int")), urls.suffix_shares(known))
    unseen = _table(spark, _addresses(chance, ["jackpot", "slim", "credit"], 400)).withColumn("suffix", F.lit("kept"))
    judged = model.block_probability(unseen).collect()
    right = sum((r.block_probability > 0.5) == bool(r.truth) for r in judged)
    assert len(judged) == 400 and right > 380  # always allowing is right for 300
    assert {r.suffix for r in judged} == {"kept"}


def test_pages_without_rule_get_both_verdicts(spark, tmp_path):
    rows = [(i, url, "") for i, (url, _) in enumerate(_addresses(random.Random(4), ["casino", "spam"], 400))]
    rows += [(1000, None, None), (1001, "", ""), (1002, "no address", ""), (1003, rows[0][1], "again")]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    judged = urls.judge_pages(spark, str(tmp_path)).collect()
    assert sorted(r.page_id for r in judged) == sorted(r[0] for r in rows)
    assert {r.verdict for r in judged if r.rule is None and r.host} == {"allow", "block"}
    assert all(r.host == r.path == "" for r in judged if 1000 <= r.page_id <= 1002)


def test_empty_pages(spark, tmp_path):
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    assert urls.judge_pages(spark, str(tmp_path)).collect() == []
