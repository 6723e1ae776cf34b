"""Packs tokenised documents into sequences of fixed length with controlled proportions.

Every source has a queue of its documents.  In turn, each queue is granted a
credit of tokens, its share of one window, and sends what the credit covers;
what is left of it (less than a whole token) is carried into the next window.
The windows follow each other without gaps and are cut into sequences, so no
token is lost and nothing is padded between documents.

How much a queue has sent after a number of windows is a formula of its share
and its length.  So every task places its documents on its own, given how many
tokens of each queue the tasks before it hold: windows run across partitions.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator, Mapping
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitlens.llm.tables import bound_batches, read
from visitlens.session import materialize, new_run_dir

RANKS_FILE = "byte_bpe_50k.tiktoken"
#: How the vocabulary's texts are split before merging, and the id of its only special token.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}
#: The id that ends every document.
END = 0
#: White space too long for the splitting rule, which would need a stack as deep.
LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]{1000,}")

#: Tokens of one sequence, and sequences of one window, in which the shares of all sources are met.
SEQUENCE, WINDOW = 1024, 128
#: Sources with a smaller part of all tokens than one in so many share one queue.
MOST_QUEUES = 1024
#: Shares count in units of one in so many.
UNITS = 1 << 16


def read_ranks(path: str | None = None) -> bytes:
    """The vocabulary file at ``path``, by default the 50k one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    """One encoder per Python worker and vocabulary."""
    pairs = (line.split() for line in ranks.splitlines())
    return tiktoken.Encoding("packing", pat_str=SPLIT, special_tokens=SPECIAL,
                             mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})


def encode(own: tiktoken.Encoding, text: str) -> list[int]:
    """The ids of ``text``; names of special tokens stand for their ids."""
    ids, at = [], 0
    for run in LONG_SPACE.finditer(text):
        # White space is one unit, but its last character belongs to the word after it.
        end = run.end() - (run.end() < len(text))
        ids += own.encode(text[at:run.start()], allowed_special="all") + own._encode_single_piece(text[run.start():end])
        at = end
    return ids + own.encode(text[at:], allowed_special="all")


def encode_queues(docs: DataFrame, ranks: bytes) -> DataFrame:
    """``doc_id``, ``source`` and ``text`` as ids, with each document's place in its task's queue of the source.

    ``part`` is the task, ``before`` the number of that source's ids before the
    document in this task, ``ids`` holds unsigned 16-bit numbers and ends with ``END``.
    """
    known = [docs.schema["doc_id"], docs.schema["source"]]

    def encode_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, part, sent = encoding(ranks), TaskContext.get().partitionId(), {}
        for batch in batches:
            before, sizes, ids = [], [], []
            for source, text in zip(batch["source"].to_pylist(), batch["text"].to_pylist()):
                codes = np.array([*encode(own, text or ""), END], dtype="<u2")
                before.append(sent.get(source, 0))
                sent[source] = before[-1] + len(codes)
                sizes.append(len(codes))
                ids.append(codes.tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["source"], pa.array([part] * len(ids), pa.int32()), pa.array(before, pa.int64()),
                 pa.array(sizes, pa.int64()), pa.array(ids, pa.binary())],
                ["doc_id", "source", "part", "before", "n", "ids"])

    columns = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in known)
    return docs.mapInArrow(encode_texts, f"{columns}, part int, before bigint, n bigint, ids binary")


class Rotation:
    """Where each token of each queue lies when the queues take turns.

    ``totals`` are the tokens of the queues and ``units`` their shares of a
    window of ``window`` tokens; an empty queue leaves its turn to the others.
    """

    def __init__(self, totals: list[int], units: list[int], sequence: int, window: int):
        self.totals, self.credit = np.array(totals, dtype=np.int64), np.array(units, dtype=np.int64) * window
        self.turns = -(-self.totals * UNITS // self.credit)  # after so many windows the queue is empty
        self.sequence = sequence
        self.whole, rest = divmod(int(self.totals.sum()), sequence)
        #: The last tokens fill sequences whose lengths are powers of two.
        tail = [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]
        self.tail = self.whole * sequence + np.cumsum([0, *tail])

    def sent(self, queue: np.ndarray, windows: np.ndarray) -> np.ndarray:
        """Tokens that ``queue`` has sent after so many windows."""
        part = np.minimum(windows, self.turns[queue]) * self.credit[queue] // UNITS
        return np.minimum(part, self.totals[queue])

    def _starts(self, sequence_id: np.ndarray) -> np.ndarray:
        late = np.clip(sequence_id - self.whole, 0, len(self.tail) - 1)
        return np.where(sequence_id <= self.whole, sequence_id * self.sequence, self.tail[late])

    def _holding(self, place: np.ndarray) -> np.ndarray:
        late = self.whole + np.searchsorted(self.tail, place, "right") - 1
        return np.where(place < self.whole * self.sequence, place // self.sequence, late)

    def pieces(self, queue: np.ndarray, first: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, ...]:
        """Where documents go that start at token ``first`` of their queue and have ``n`` tokens.

        Returns for each piece the document's index, the piece's start in it, its
        length, its sequence and its offset there.
        """
        window = -(-(first + 1) * UNITS // self.credit[queue]) - 1
        last = -(-(first + n) * UNITS // self.credit[queue]) - 1
        doc, window = _spread(window, last)
        seen, at = np.unique(window, return_inverse=True)
        every = np.arange(len(self.totals))
        sent = self.sent(every, seen[:, None])
        now = self.sent(every, seen[:, None] + 1) - sent
        ahead = sent.sum(axis=1, keepdims=True) + np.cumsum(now, axis=1) - now
        own = queue[doc]
        low = np.maximum(first[doc], sent[at, own])
        size = np.minimum((first + n)[doc], sent[at, own] + now[at, own]) - low
        place = ahead[at, own] + low - sent[at, own]
        # Runs of one document that follow each other are one run.
        new = np.ones(len(doc), dtype=bool)
        new[1:] = (doc[1:] != doc[:-1]) | (place[1:] != place[:-1] + size[:-1])
        runs = np.flatnonzero(new)
        doc, place, low, size = doc[runs], place[runs], low[runs], np.add.reduceat(size, runs)
        run, held = _spread(self._holding(place), self._holding(place + size - 1))
        start = np.maximum(place[run], self._starts(held))
        end = np.minimum((place + size)[run], self._starts(held + 1))
        return doc[run], (low - first[doc])[run] + start - place[run], end - start, held, start - self._starts(held)


def _spread(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All whole numbers from ``low`` to ``high``, both included, with the index they belong to."""
    many = high - low + 1
    index = np.repeat(np.arange(len(low)), many)
    return index, low[index] + np.arange(len(index)) - (np.cumsum(many) - many)[index]


def _queues(run: str, encoded: DataFrame, shares: Mapping[str | None, float] | None) -> tuple[DataFrame, list[int], list[int]]:
    """The queue of each task's sources with the tokens ahead of them, and the totals and units of all queues."""
    spark = encoded.sparkSession
    sizes = materialize(spark, encoded.groupBy("part", "source").agg(F.sum("n").alias("n")), f"{run}/sizes")
    total = sizes.agg(F.sum("n")).first()[0] or 0
    named = F.lit(False)
    for source in shares or ():
        named = named | F.col("source").eqNullSafe(F.lit(source))
    large = sizes.groupBy("source").agg(F.sum("n").alias("n")).filter((F.col("n") * MOST_QUEUES >= total) | named)
    large = sorted(large.collect(), key=lambda row: (row.source is not None, str(row.source)))
    totals = [row.n for row in large] + [total - sum(row.n for row in large)]
    if shares is None:
        wanted = [n / max(total, 1) for n in totals]
    else:
        wanted = [shares.get(row.source, 0.0) / sum(shares.values()) for row in large] + [0.0]
    units = [max(1, round(share * UNITS)) for share in wanted]
    queue = F.lit(len(large))
    for number, row in enumerate(large):
        queue = F.when(F.col("source").eqNullSafe(F.lit(row.source)), number).otherwise(queue)
    sizes = sizes.withColumn("queue", queue)
    earlier = Window.partitionBy("queue").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = sizes.groupBy("queue", "part").agg(F.sum("n").alias("all"))
    parts = parts.select("queue", "part", F.coalesce(F.sum("all").over(earlier), F.lit(0)).alias("ahead"))
    beside = Window.partitionBy("queue", "part").orderBy("source").rowsBetween(Window.unboundedPreceding, -1)
    inside = F.coalesce(F.sum("n").over(beside), F.lit(0))
    places = sizes.withColumn("inside", inside).join(parts, ["queue", "part"]).select(
        F.col("part").alias("of_part"), F.col("source").alias("of_source"), "queue", (F.col("ahead") + F.col("inside")).alias("ahead"))
    return materialize(spark, places, f"{run}/places"), totals, units


def pack(spark: SparkSession, docs: DataFrame, ranks: bytes, shares: Mapping[str | None, float] | None = None,
         sequence: int = SEQUENCE, window: int = WINDOW) -> DataFrame:
    """The pieces into which the documents' ids are cut to fill sequences of ``sequence`` ids.

    ``docs`` has the columns ``doc_id``, ``source`` and ``text``; others are
    ignored.  ``shares`` are the wanted proportions of the sources in every
    window of ``window`` sequences, by default those of the whole table.  When a
    source runs out, the others share its part; sources that ``shares`` does not
    name get a very small one.  All documents are packed once, repeated
    rows each time, and a null source is a source too.  A null or empty text has
    the end id only, and an empty table gives no pieces.

    Returns per piece ``doc_id``, ``start`` (ids of its document before it),
    ``length``, ``ids`` (little-endian unsigned 32-bit numbers), ``doc_tokens``,
    ``sequence_id`` and ``offset``.  All sequences are full, but for the last few,
    whose lengths are different powers of two.
    """
    bound_batches(spark)
    run = new_run_dir(spark, "packing")
    encoded = materialize(spark, encode_queues(docs.select("doc_id", "source", "text"), ranks), f"{run}/ids")
    places, totals, units = _queues(run, encoded, shares)
    rotation = Rotation(totals, units, sequence, sequence * window)
    same = (F.col("part") == F.col("of_part")) & F.col("source").eqNullSafe(F.col("of_source"))
    placed = encoded.join(places, same).select("doc_id", "queue", (F.col("ahead") + F.col("before")).alias("first"), "n", "ids")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            queue, first, n = (batch[name].to_numpy() for name in ("queue", "first", "n"))
            doc, start, length, held, offset = rotation.pieces(queue, first, n)
            texts = [np.frombuffer(ids, dtype="<u2").astype("<u4") for ids in batch["ids"].to_pylist()]
            ids = [texts[d][s:s + size].tobytes() for d, s, size in zip(doc.tolist(), start.tolist(), length.tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(doc)), pa.array(start), pa.array(length), pa.array(ids, pa.binary()),
                 pa.array(n[doc]), pa.array(held), pa.array(offset)],
                ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return placed.mapInArrow(cut, f"doc_id {id_type}, start bigint, length bigint, ids binary, doc_tokens bigint, "
                                  "sequence_id bigint, offset bigint")


def pack_documents(spark: SparkSession, data_dir: str, ranks_path: str | None = None) -> DataFrame:
    """All documents packed in the proportions of their sources; each piece's ids as their CRC-32."""
    pieces = pack(spark, read(spark, data_dir, "documents"), read_ranks(ranks_path))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
