"""Mines collocations: word sequences that occur far more often than their parts suggest.

Every word of the corpus starts a suffix of up to ``LONGEST`` words.  Equal
suffixes of one block of texts are counted before they travel.  They are then
routed by their two leading words, so that all suffixes that can share a phrase
meet, and a multikey three-way quicksort splits them word by word: the size of a
partition of equal words is the count of the phrase that they spell, and
partitions too small to hold a frequent phrase are dropped unsorted.

Words are told apart by 64-bit hashes of language and word; the most frequent
ones travel as short numbers.  Suffixes end at words that are too rare to be part
of any frequent phrase.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitlens.llm.tables import bound_batches, read
from visitlens.session import materialize, new_run_dir

#: Words of the longest phrase, least occurrences, and phrases listed per language.
LONGEST, LEAST, TOP = 5, 100, 2000
#: The language of documents that name none.
UNKNOWN = "und"

#: Bytes of text that one step of a task takes together.
BLOCK_BYTES = 8 << 20
#: Suffixes sorted together, about.
GROUP_ROWS = 500_000
#: Pairs of leading words are counted in so many classes to plan the groups.  Where a class exceeds
#: ``GROUP_ROWS`` its suffixes are sorted in several groups and their counts added, so take more for corpora over 50 GB.
ROUTES = 1 << 15
#: Bits that mark the hashes of frequent words; rare words that share a bit are sorted in vain.
MARKS = 1 << 24
#: Words with an id below this travel in two bytes; there are fewer such words.
SHORT = (1 << 16) - 1

#: Marks the end of a piece; no UTF-8 text has this byte.
_END = b"\xff"
#: Lower-cases A-Z and turns the characters that end a piece into ``_END``.
_NORMAL = bytes(b + 32 if 65 <= b <= 90 else 255 if chr(b) in ".,;:!?\n\x0b\x0c\r" else b for b in range(256))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, np.ndarray, pa.Array, np.ndarray]]:
    """Texts of one language as words: the language, word numbers (-1 between pieces), the words and their hashes."""
    waiting: dict[str, list[bytes]] = {}
    size = 0

    def coded():
        for lang, texts in waiting.items():
            words = pa.array(_END.join(texts).translate(_NORMAL).replace(_END, b" \xff ").split(), pa.binary()).dictionary_encode()
            known, codes = words.dictionary.to_pylist(), words.indices.to_numpy()
            seed = xxhash.xxh3_64_intdigest(lang)
            ids = np.array([xxhash.xxh3_64_intdigest(word, seed) for word in known], dtype=np.uint64).view(np.int64)
            ids[(ids >= 0) & (ids <= SHORT)] += SHORT + 1
            if _END in known:
                codes = np.where(codes == known.index(_END), -1, codes)
            yield lang, codes, words.dictionary, ids

    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
            raw = (text or "").encode()
            waiting.setdefault(UNKNOWN if lang is None else lang, []).append(raw)
            size += len(raw)
            if size >= BLOCK_BYTES:
                yield from coded()
                waiting, size = {}, 0
    yield from coded()


def _mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A 64-bit hash of two arrays of hashes."""
    mixed = (a.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) ^ b.view(np.uint64)
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(32))


def _count_words(routes: int):
    """Counts every word, all words of a language (no word) and the classes of neighbouring words (no language)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.zeros(routes, dtype=np.int64)

        def rows(lang, words, ids, n):
            return pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(n), pa.string()), words, pa.array(ids, pa.int64()), pa.array(n, pa.int64())],
                ["lang", "word", "id", "n"])

        for lang, codes, words, ids in _blocks(batches):
            n = np.bincount(codes[codes >= 0], minlength=len(ids))
            seen = np.flatnonzero(n)
            yield rows(lang, words.take(pa.array(seen)).cast(pa.string()), ids[seen], n[seen])
            yield rows(lang, pa.nulls(1, pa.string()), [0], [n.sum()])
            near = np.flatnonzero((codes[:-1] >= 0) & (codes[1:] >= 0))
            route = _mix(ids[codes[near]], ids[codes[near + 1]]) % np.uint64(routes)
            pairs += np.bincount(route.astype(np.int64), minlength=routes)
        used = np.flatnonzero(pairs)
        yield rows(None, pa.nulls(len(used), pa.string()), used, pairs[used])

    return count


def plan_groups(pairs: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, int]:
    """For every class of pairs its first group and number of groups, and the number of groups that hold whole classes."""
    parts = np.maximum(1, -(-pairs // most))
    small = parts == 1
    first = np.cumsum(np.where(small, pairs, 0)) // most
    whole = int(first.max(initial=0)) + 1
    split = np.flatnonzero(~small)
    first[split] = whole + np.cumsum(parts[split]) - parts[split]
    return first, parts, whole


def pack_words(words: np.ndarray) -> bytes:
    """The ids of ``words`` with two bytes each, followed by the ids that need eight."""
    long = (words < 0) | (words >= SHORT)
    return np.where(long, SHORT, words).astype(np.uint16).tobytes() + words[long].tobytes()


def unpack_words(packed: bytes, columns: int) -> np.ndarray:
    """The ids of ``columns`` suffixes that :func:`pack_words` packed."""
    words = np.frombuffer(packed, dtype=np.uint16, count=LONGEST * columns).astype(np.int64).reshape(LONGEST, -1)
    words[words == SHORT] = np.frombuffer(packed[2 * words.size:], dtype=np.int64)
    return words


def _suffixes(shared, plan):
    """Suffixes of frequent words, counted per block and bundled by group."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (frequent, common), (first, parts, _) = shared.value, plan
        for _, codes, _, hashes in _blocks(batches):
            slot = hashes.view(np.uint64) % np.uint64(MARKS)
            marked = frequent[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1
            rank = np.minimum(np.searchsorted(common, hashes), max(len(common) - 1, 0))
            ids = np.where(common[rank] == hashes, rank + 1, hashes) if len(common) else hashes
            ids = np.append(np.where(marked, ids, 0), 0)  # the last one stands for code -1
            line = np.concatenate((ids[codes], np.zeros(LONGEST, dtype=np.int64)))
            at = np.flatnonzero((line[:-1] != 0) & (line[1:] != 0))
            if not len(at):
                continue
            words = np.stack([line[at + i] for i in range(LONGEST)])
            for i in range(2, LONGEST):
                words[i][words[i - 1] == 0] = 0
            pair, rest = _mix(hashes[codes[at]], hashes[codes[at + 1]]), words[2]
            for i in range(3, LONGEST):
                rest = _mix(rest, words[i])
            rest = rest.view(np.uint64)
            route = (pair % np.uint64(len(parts))).astype(np.int64)
            group = first[route] + (rest % parts[route].astype(np.uint64)).astype(np.int64)
            order = np.lexsort((pair ^ rest, group))
            words, group = words[:, order], group[order]
            new = np.flatnonzero(np.append(True, (words[:, 1:] != words[:, :-1]).any(axis=0)))
            n = np.diff(np.append(new, len(order)))
            words, group = words[:, new], group[new]
            edges = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
            ends = np.append(edges[1:], len(group))
            yield pa.RecordBatch.from_arrays(
                [pa.array(group[edges], pa.int64()), pa.array([pack_words(words[:, a:b]) for a, b in zip(edges, ends)], pa.binary()),
                 pa.array([n[a:b].astype(np.int32).tobytes() for a, b in zip(edges, ends)], pa.binary())],
                ["group", "words", "n"])

    return cut


def frequent_prefixes(words: np.ndarray, n: np.ndarray, least: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Beginnings of two or more words that at least ``least`` of the suffixes share.

    ``words`` has one suffix per column, filled up with 0, and ``n`` says how often
    each occurs.  Yields a length, one suffix for each beginning of that length,
    and the counts.  All partitions take each step of the quicksort together.
    """
    pointers = np.arange(words.shape[1])
    part, depth = np.zeros(len(pointers), dtype=np.int64), np.zeros(1, dtype=np.int64)
    while len(pointers):
        starts = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
        sizes = np.diff(np.append(starts, len(part)))
        key = words[depth[part], pointers]
        pivot = key[starts + sizes // 2][part]
        side = part * 3 + 1 + (key > pivot) - (key < pivot)
        order = np.argsort(side, kind="stable")
        pointers, side = pointers[order], side[order]
        count = np.bincount(side, n[pointers], minlength=3 * len(depth)).astype(np.int64)
        below = np.repeat(depth, 3)
        below[1::3] += 1
        enough = count >= least
        found = np.flatnonzero(enough[1::3] & (below[1::3] >= 2)) * 3 + 1
        if len(found):
            one = pointers[np.searchsorted(side, found)]
            for length in np.unique(below[found]):
                own = below[found] == length
                yield int(length), one[own], count[found[own]]
        enough &= below < len(words)
        stay = enough[side]
        pointers, side = pointers[stay], side[stay]
        more = words[below[side], pointers] != 0
        pointers, side = pointers[more], side[more]
        kept, part = np.unique(side, return_inverse=True)
        depth = below[kept]


def _sort_group(whole: int, least: int):
    """The frequent phrases of one group; a group with a part of its suffixes only counts all of them."""
    def mine(group: pa.Table) -> pa.Table:
        counts = [np.frombuffer(n, dtype=np.int32) for n in group["n"].to_pylist()]
        words = np.concatenate([unpack_words(w, len(n)) for w, n in zip(group["words"].to_pylist(), counts)], axis=1)
        n = np.concatenate(counts)
        phrases, counts = [np.zeros((0, LONGEST), dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
        for length, one, count in frequent_prefixes(words, n, least if group["group"][0].as_py() < whole else 1):
            found = words[:, one].T.copy()
            found[:, length:] = 0
            phrases.append(found)
            counts.append(count)
        columns = np.concatenate(phrases).T
        return pa.table({f"w{i}": columns[i] for i in range(LONGEST)} | {"n": np.concatenate(counts)})

    return mine


def _marks(words: DataFrame) -> np.ndarray:
    """One bit for every frequent word's hash; ``MARKS`` bits, however many words there are."""
    slot = F.expr(f"cast(pmod(cast(id as decimal(20, 0)) + if(id < 0, 18446744073709551616BD, 0BD), {MARKS}BD) as int)")
    bits = words.select(slot.alias("slot")).groupBy((F.col("slot") / 8).cast("int").alias("byte")).agg(
        F.bit_or(F.expr("shiftleft(1, slot % 8)")).alias("bits")).toPandas()
    marks = np.zeros(MARKS // 8, dtype=np.uint8)
    marks[bits["byte"].to_numpy(dtype=np.int64)] = bits["bits"].to_numpy(dtype=np.uint8)
    return marks


def _score(phrases: DataFrame, words: DataFrame, totals: DataFrame, top: int) -> DataFrame:
    """Texts, weakest cuts and ranks of the phrases that no longer phrase makes needless."""
    size = F.size("words")
    ends = F.explode(F.array(F.expr("slice(words, 1, size(words) - 1)"), F.expr("slice(words, 2, size(words) - 1)")))
    longer = phrases.filter(size > 2).select(ends.alias("words"), "a").groupBy("words").agg(F.max("a").alias("longer"))
    own = phrases.join(longer, "words", "left").filter(F.coalesce("longer", F.lit(0)) < F.col("a")).drop("longer")

    spelled = own.select("words", F.posexplode("words").alias("at", "id")).join(words.select("id", "lang", "word"), "id")
    spelled = spelled.groupBy("words").agg(
        F.first("lang").alias("lang"), F.array_sort(F.collect_list(F.struct("at", "word"))).alias("spelled"))
    texts = spelled.select("words", "lang", F.array_join("spelled.word", " ").alias("phrase"))

    counts = words.select(F.array("id").alias("words"), "n").unionByName(phrases.select("words", F.col("a").alias("n")))
    cuts = own.select("words", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.select("words", "a", "k", F.expr("slice(words, 1, k)").alias("left"), F.expr("slice(words, k + 1, size(words))").alias("right"))
    cuts = cuts.join(counts.select(F.col("words").alias("left"), F.col("n").alias("l")), "left")
    cuts = cuts.join(counts.select(F.col("words").alias("right"), F.col("n").alias("r")), "right")

    score = F.expr("(1000BD * cast(a as decimal(17, 0)) * cast(n as decimal(17, 0))) div (cast(l as decimal(19, 0)) * cast(r as decimal(19, 0)))")
    scored = (
        cuts.join(texts, "words").join(totals, "lang")
        .groupBy("lang", "phrase", "a", "n")
        .agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
        .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    )
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return scored.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)


def mine_phrases(spark: SparkSession, docs: DataFrame, least: int = LEAST, top: int = TOP,
                 group_rows: int = GROUP_ROWS, routes: int = ROUTES) -> DataFrame:
    """The strongest collocations of two to five words of every language.

    ``docs`` has the columns ``lang`` and ``text``; others are ignored, and every
    row counts, repeated ones too.  A null ``lang`` counts as ``und``; null
    and empty texts add nothing, and an empty table gives no phrases.  A-Z are
    lower-cased, and phrases never span ``.,;:!?`` or a line break.

    A phrase counts from ``least`` occurrences (``a``) on.  Its score compares
    ``a`` with what its two parts (``l`` and ``r`` occurrences) would give by
    chance among the language's ``n`` words, in thousandths, at the cut where that
    is least.  Phrases that only occur inside one longer phrase are left out.  Returns
    each language's ``top`` best by score, count and text.
    """
    bound_batches(spark)
    run = new_run_dir(spark, "phrases")
    texts = docs.select("lang", "text")
    counted = texts.mapInArrow(_count_words(routes), "lang string, word string, id bigint, n bigint")
    counted = counted.groupBy("lang", "word", "id").agg(F.sum("n").alias("n"))
    counted = materialize(spark, counted.filter(F.col("word").isNull() | (F.col("n") >= least)), f"{run}/words")
    words = counted.filter(F.col("word").isNotNull())
    # A small table of its own, so that Spark can see that a broadcast pays: a few languages hold all phrases.
    totals = materialize(spark, counted.filter(F.col("word").isNull() & F.col("lang").isNotNull()).select("lang", "n"), f"{run}/totals")
    classes = counted.filter(F.col("lang").isNull()).select("id", "n").toPandas()  # ``routes`` rows at most
    pairs = np.zeros(routes, dtype=np.int64)
    pairs[classes["id"].to_numpy(dtype=np.int64)] = classes["n"].to_numpy(dtype=np.int64)
    plan = plan_groups(pairs, group_rows)

    common = words.orderBy(F.desc("n"), "id").select("id").limit(SHORT - 1).toPandas()["id"].sort_values()
    shared = spark.sparkContext.broadcast((_marks(words), common.to_numpy(dtype=np.int64)))
    ranks = spark.createDataFrame(pa.table({"id": pa.array(common, pa.int64()), "rank": pa.array(range(1, len(common) + 1), pa.int64())}))
    words = words.join(F.broadcast(ranks), "id", "left").select("lang", "word", F.coalesce("rank", "id").alias("id"), "n")
    bundles = texts.mapInArrow(_suffixes(shared, plan), "group bigint, words binary, n binary")
    columns = [f"w{i}" for i in range(LONGEST)]
    found = bundles.groupBy("group").applyInArrow(_sort_group(plan[2], least), ", ".join(f"{c} bigint" for c in [*columns, "n"]))
    found = found.groupBy(*columns).agg(F.sum("n").alias("a")).filter(F.col("a") >= least)
    phrases = materialize(spark, found.select(F.array_remove(F.array(*columns), 0).alias("words"), "a"), f"{run}/phrases")
    return _score(phrases, words, totals, top).select(
        "lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def mine_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of every language in all documents."""
    return mine_phrases(spark, read(spark, data_dir, "documents"))
