"""Packed sequences: every id once, full sequences and the wanted proportions."""

import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from visitlens.llm import packing

TEXTS = ["one two three", None, "", " ", "<|endoftext|> is text here", "é😀\r\n\t tabs", "it's  two   spaces\n\n", "a" * 5000, "b" + " " * 3000 + "x\n" * 2, "\n" * 2000]


@pytest.fixture(scope="module")
def ranks():
    return packing.read_ranks()


def table(spark, rows, parts=3):
    return spark.createDataFrame(rows, "doc_id long, source string, text string, ids string, part int").repartition(parts)


def check(pieces, ids_of, sequence):
    """All ids of all documents lie in one piece each, and the pieces fill their sequences from 0."""
    docs, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        docs[p.doc_id].append((p.start, p.length, np.frombuffer(p.ids, dtype="<u4").tolist(), p.doc_tokens))
        sequences[p.sequence_id].append((p.offset, p.length))
    assert set(docs) == set(ids_of)
    for doc, parts in docs.items():
        parts.sort()
        assert sum((ids for _, _, ids, _ in parts), []) == ids_of[doc]
        assert [start for start, *_ in parts] == np.cumsum([0] + [size for _, size, *_ in parts])[:-1].tolist()
        assert {n for *_, n in parts} == {len(ids_of[doc])}
    assert sorted(sequences) == list(range(len(sequences)))
    lengths = []
    for _, parts in sorted(sequences.items()):
        parts.sort()
        assert [at for at, _ in parts] == np.cumsum([0] + [size for _, size in parts])[:-1].tolist()
        lengths.append(sum(size for _, size in parts))
    short = [n for n in lengths if n != sequence]
    assert all(n & (n - 1) == 0 for n in short) and len(set(short)) == len(short) and sum(short) < sequence


def test_ids_equal_those_of_the_tokenizer_and_fill_the_sequences(spark, ranks):
    rows = [(i, f"s{i % 4}" if i % 5 else None, TEXTS[i % len(TEXTS)], "x", 1) for i in range(120)]
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids_of = {i: [*plain.encode(text or "", add_special_tokens=False).ids, 0] for i, _, text, *_ in rows}
    check(packing.pack(spark, table(spark, rows), ranks, sequence=64, window=4).collect(), ids_of, 64)


def test_windows_keep_the_wanted_proportions(spark, ranks):
    rows = [(i, "ab"[i % 2], "word " * (i % 50), "", 0) for i in range(2000)]
    source = {i: s for i, s, *_ in rows}
    pieces = packing.pack(spark, table(spark, rows, 5), ranks, {"a": 3.0, "b": 1.0}, sequence=100, window=4).collect()
    tokens = defaultdict(lambda: {"a": 0, "b": 0})
    for p in pieces:
        tokens[p.sequence_id * 100 // 400][source[p.doc_id]] += p.length
    total = {s: sum(t[s] for t in tokens.values()) for s in "ab"}
    mixed = int(total["a"] / 300)  # after so many windows the first source has run out
    assert mixed > 50
    for window in range(mixed - 1):
        assert abs(tokens[window]["a"] - 300) <= 2 and abs(tokens[window]["b"] - 100) <= 2
    assert tokens[mixed + 2] == {"a": 0, "b": 400}


def test_small_sources_share_a_queue_and_empty_tables_give_nothing(spark, ranks, monkeypatch):
    monkeypatch.setattr(packing, "MOST_QUEUES", 4)
    rows = [(i, "main" if i % 2 else f"rare{i}", f"text {i}", "", 0) for i in range(60)]
    ids_of = {i: [*packing.encoding(ranks).encode(text), 0] for i, _, text, *_ in rows}
    check(packing.pack(spark, table(spark, rows), ranks, sequence=16, window=2).collect(), ids_of, 16)
    assert packing.pack(spark, table(spark, rows).filter("false"), ranks).count() == 0


def test_job_covers_all_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet")
    pieces = packing.pack_documents(spark, f"{data_root}/odd").cache()
    assert pieces.count() > 0
    sizes = pieces.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert sizes.filter("n != end or n > 1024").count() == 0
    assert pieces.filter("start = 0").count() == docs.count()
