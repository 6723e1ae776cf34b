"""Files written by the export jobs and CSV inputs read back exactly."""

import tempfile

from tests.compare import diff, rows_of_spark
from visitlens.operators.sessions import clean_sessions, session_sequences
from visitlens.sources.tables import read_csv_table, read_table
from visitlens.sources.visits import load_visits


def test_csv_inputs_round_trip(spark, data_root):
    scratch = tempfile.mkdtemp(prefix="csv-test-")
    for name in ("performers", "viewers", "visits"):
        table = read_table(spark, f"{data_root}/odd", name)
        (table.write.option("header", True).option("escape", '"')
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
         .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
         .csv(f"{scratch}/{name}"))
        got, want = rows_of_spark(read_csv_table(spark, f"{scratch}/{name}", name)), rows_of_spark(table)
        assert got == want, diff(got, want)


def test_plain_csv_files(spark, tmp_path, caplog):
    (tmp_path / "performers.csv").write_text('hair,item_id,category\n" red, ""dark""\nor not ",7,""\n,3,dance\n')
    (tmp_path / "visits.csv").write_text("user_id,item_id,timestamp\n1,7,100\n1,3,100\n1,3,100\n1,,100\n2,3,100\n")
    (tmp_path / "viewers.csv").write_text("user_id,country\n1,USA\n")
    (tmp_path / "eval_sessions.csv").write_text('session_items,user_id,session_id\n"7, 3",1,0\n')
    read = lambda name: [tuple(r) for r in read_table(spark, str(tmp_path), name).collect()]
    assert read("performers") == [(7, None, ' red, "dark"\nor not ', None, 7), (3, "dance", None, None, 3)]
    assert "no column 'eyes'" in caplog.text
    assert read("viewers") == [(1, "USA", None)]
    assert read("eval_sessions") == [("1", "0", "7, 3")]
    clean = clean_sessions(load_visits(read_table(spark, str(tmp_path), "visits")))
    assert sorted((r.user_id, r.item_id, r.position) for r in clean.collect()) == [(1, 3, 1), (1, 7, 2)]


def test_large_csv_files_are_split_and_line_breaks_kept(spark, tmp_path):
    plain, broken = tmp_path / "visits.csv", tmp_path / "broken.csv"
    plain.write_text("user_id,item_id,timestamp,referrer\n" + "".join(f'{i},{i % 7},{i},"a ""b"", c"\n' for i in range(5000)))
    broken.write_text('user_id,item_id,timestamp,referrer\n1,2,3,"a\n""b"""\n4,5,6,\n')
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        rows = read_csv_table(spark, str(plain), "visits")
        assert rows.rdd.getNumPartitions() > 3
        assert rows.count() == 5000 and rows.filter("referrer = 'a \"b\", c'").count() == 5000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [r.referrer for r in read_csv_table(spark, str(broken), "visits").orderBy("user_id").collect()] == ['a\n"b"', None]
