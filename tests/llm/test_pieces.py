"""The encoder against the library that defines the ids."""

import numpy as np
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from visitlens.llm import pieces

MODEL = pieces.read_model()
CODEC = pieces.PieceCodec(MODEL)
LIBRARY = sentencepiece.SentencePieceProcessor(model_proto=MODEL)
PARTS = st.sampled_from(["the", "tion", " ", "  ", "e", "A", "1", "▁", "é", "中", "😀", "\n", "\x00", "<s>", "q"])


@settings(deadline=None, max_examples=500)
@given(st.one_of(st.text(st.characters(exclude_categories=["Cs"])), st.lists(PARTS).map("".join)))
def test_ids_and_text_equal_the_librarys(text):
    ids = CODEC.encode(text)
    assert ids.tolist() == [*LIBRARY.encode(text), LIBRARY.eos_id()]
    assert CODEC.decode(ids) == LIBRARY.decode(ids.tolist())


def test_long_words_and_gaps():
    text = "ab" * 20_000 + " " * 20_000
    assert CODEC.encode(text).tolist()[:-1] == LIBRARY.encode(text)


def test_null_and_empty_texts_have_the_end_id_only(spark):
    texts = spark.createDataFrame([(1, None), (2, ""), (3, "a b")], "id int, text string")
    encoded = texts.select("id", pieces.encode(F.col("text"), MODEL).alias("ids"))
    rows = encoded.select("id", "ids", pieces.decode(F.col("ids"), MODEL).alias("text")).orderBy("id").collect()
    assert [r.ids for r in rows[:2]] == [[LIBRARY.eos_id()]] * 2
    assert [r.text for r in rows] == ["", "", "a b"]
    assert np.array(rows[2].ids).dtype.kind == "i"
