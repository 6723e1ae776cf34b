"""Distributed row numbering against a plain window and a local sort."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from visitlens.operators.analytics import chunked_row_number, global_row_number


def test_chunked_row_number_matches_window(spark):
    # One partition key holds most rows, as a hot profile would.
    rows = [(0 if i % 5 else i % 3, (i * 7919) % 1000) for i in range(600)]
    df = spark.createDataFrame(rows, "p int, line bigint").dropDuplicates(["p", "line"])
    plain = df.withColumn("r", F.row_number().over(Window.partitionBy("p").orderBy("line")).cast("bigint"))
    for chunk in (1, 3, 64, 10_000):
        split = chunked_row_number(df, ["p"], "line", chunk, "r")
        assert sorted(split.collect()) == sorted(plain.select("p", "line", "r").collect())


def test_global_row_number_matches_sort(spark):
    rows = [(f"v{i % 4}", i % 9, i) for i in range(200)]
    df = spark.createDataFrame(rows, "g string, h int, x int")
    got = {(r.g, r.h, r.x): r.rank for r in global_row_number(df, ["g", "h"], ["x"]).collect()}
    want = {key: n for n, key in enumerate(sorted(rows), start=1)}
    assert got == want
