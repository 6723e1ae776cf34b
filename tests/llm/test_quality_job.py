"""The grading job on texts that it did not learn from."""

from visitlens.llm import quality


def test_job_grades_unrated_texts(spark, tmp_path):
    # Made-up texts: good ones describe, poor ones advertise, toxic ones insult; a third of each has no label.
    words = {2: "river stone garden teacher letter", 1: "click offer discount winner prize", 0: "idiot stupid loser trash moron"}
    rows = [(i, f"{words[i % 3]} number {i // 3} of the list", i % 3) for i in range(270)]
    spark.createDataFrame([r[:2] for r in rows] + [(1000, None), (1001, "")], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(grade == 0), int(grade == 2)) for i, _, grade in rows if i // 3 % 3]
    spark.createDataFrame(labels, "doc_id long, toxic int, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    got = {r.doc_id: r for r in quality.grade_documents(spark, str(tmp_path)).collect()}
    assert len(got) == len(rows) + 2
    held_out = [(i, grade) for i, _, grade in rows if not i // 3 % 3]
    assert all(round(got[i].expected_grade) == grade for i, grade in held_out)
    assert all(got[i].kept == (grade == 2) for i, grade in held_out)


def test_job_without_rows(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    assert quality.grade_documents(spark, str(tmp_path)).count() == 0
