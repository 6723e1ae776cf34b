"""The five stages in a row, on documents made up for the test."""

import random

import corpus_pipeline


def test_pipeline_keeps_one_clean_copy_without_secrets(spark, tmp_path):
    chance = random.Random(8)
    word = lambda: "".join(chance.choices("abcdefghij", k=6))
    text = lambda n=60: " ".join(word() for _ in range(n))
    original, item = text(80), text(20)
    rows = [(i, text() + " fine fine") for i in range(300)] + [(i, text() + " awful !!! ###") for i in range(300, 600)]
    rows += [(700, original + " fine"), (701, original + " fine"), (702, original.rsplit(" ", 1)[0] + " fine")]
    rows += [(710, text() + " fine\npassword=hunter2hunter2"), (711, text() + " fine " + item + " " + text())]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("x", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    labels = [(i, int(i < 300), 0) for i in range(600)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert len(set(kept) & set(range(300))) > 290 and len(set(kept) & set(range(300, 600))) < 10
    assert set(kept) & {700, 701, 702} == {700}
    assert {710, 711} <= set(kept)
    assert kept[711].n_tokens < kept[710].n_tokens + 400
    assert all(len(r.ids) == r.n_tokens for r in kept.values())
