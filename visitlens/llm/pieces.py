"""Exact SentencePiece encoding of merge-type (BPE) models by backtracking, and decoding.

A sequence of pieces is the model's encoding exactly when every two neighbours,
merged anew from their characters, come out as the same two pieces.  So the
encoder takes the longest piece at each position (found by an Aho-Corasick
automaton), keeps it if it agrees with the piece before it, tries shorter ones
if not, and steps back when none fits.  Positions that failed once are kept in
a bit field and never tried again.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.llm.tables import read, releasing

SPACE = "▁"
#: The score of pieces that do not exist.
NEVER = float("-inf")
#: States of a piece's first or last part while the piece is merged, with the score that ended each.
Edge = tuple[tuple[str, float], ...]
#: No piece goes on past a space, so each word is encoded alone, with the spaces before it.
WORDS = re.compile(" *[^ ]+| +")
MODEL_FILE = "piece_bpe_32k.model"
#: Encoded words kept per Python worker (about 80 MB); the store is emptied when it is full.
CACHED_WORDS = 400_000
#: Pairs of pieces whose agreement is kept per Python worker (about 40 MB).
CACHED_PAIRS = 200_000
#: Longer words are encoded each time, so that the store stays small.
CACHED_LENGTH = 64


class PieceCodec:
    """Encoder and decoder for one model, given as the bytes of its file."""

    def __init__(self, model: bytes):
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(library.get_piece_size())
        self._end = array("i", [library.eos_id()]).tobytes()
        self._bytes = {i: int(library.id_to_piece(i)[3:5], 16) for i in ids if library.is_byte(i)}
        self._byte_ids = {b: i for i, b in self._bytes.items()}
        self._is_byte = np.array([i in self._bytes for i in ids])
        plain = [i for i in ids if i not in self._bytes and not library.is_control(i) and not library.is_unknown(i)]
        self._ids = {library.id_to_piece(i): i for i in plain}
        self._scores = {library.id_to_piece(i): library.get_score(i) for i in plain}
        self._texts = ["" if library.is_control(i) else library.id_to_piece(i) for i in ids]
        characters = {p for p in self._ids if len(p) == 1}
        if len(self._byte_ids) != 256 or library.normalize(" a  b ") != f"{SPACE}{SPACE}a{SPACE}{SPACE}b{SPACE}":
            raise ValueError("the model must have byte pieces, a leading space and no normalisation")
        if any(SPACE in p.lstrip(SPACE) or not characters.issuperset(p) for p in self._ids):
            raise ValueError("the model's pieces must start at spaces and consist of known characters")
        merged = {piece: self._merge(piece) for piece in self._ids}
        used = {piece for piece in merged if merged[piece][0] == [piece]}  # merging never makes the others
        self._first, self._last = ({piece: merged[piece][side] for piece in used} for side in (1, 2))
        self._shorter = {p: next((p[:n] for n in range(len(p) - 1, 0, -1) if p[:n] in used), None) for p in used}
        self._automaton = ahocorasick.Automaton()
        for piece in used:
            self._automaton.add_word(piece, piece)
        self._automaton.make_automaton()
        self._unknown = re.compile("([^" + "".join(map(re.escape, sorted(characters))) + "]+)")
        self._agree = lru_cache(maxsize=CACHED_PAIRS)(self._agreement)
        self._words: dict[str, bytes] = {}

    def _merge(self, text: str) -> tuple[list[str], Edge, Edge]:
        """Merge the characters of a short text: the best-scored pair first, the leftmost of equals.

        Also returns how its first and its last part grew: each state with the score of the merge that ended it.
        """
        parts, first, last, scores = list(text), [], [], [0.0]
        while len(parts) > 1:
            score, at = max((self._scores.get(a + b, NEVER), -i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if score == NEVER:
                break
            if at == 0:
                first.append((parts[0], score))
            if 2 - at == len(parts):
                last.append((parts[-1], score))
            parts[-at:-at + 2] = [parts[-at] + parts[-at + 1]]
            scores.append(score)
        if scores != sorted(scores, reverse=True):
            raise ValueError("the model's pieces must score lower than the pieces they are made of")
        return parts, (*first, (parts[0], NEVER)), (*last, (parts[-1], NEVER))

    def _agreement(self, left: str, right: str) -> bool:
        """Whether merging both texts anew never joins them: replays the merges next to their border."""
        lefts, rights = iter(self._last[left]), iter(self._first[right])
        (a, a_until), (b, b_until) = next(lefts), next(rights)
        while True:
            joined = self._scores.get(a + b, NEVER)
            if joined > a_until and joined >= b_until:
                return False
            if a_until < b_until:
                b, b_until = next(rights)
            elif a_until > NEVER:
                a, a_until = next(lefts)
            else:
                return True

    def _backtrack(self, word: str) -> list[str]:
        """The pieces of a word of known characters."""
        # The longest piece by the place before its start: longer pieces end later.
        longest = {end - len(piece): piece for end, piece in self._automaton.iter(word)}
        agree, shorter, last = self._agree, self._shorter, len(word) - 1
        pieces: list[str] = []
        at, failed, piece = -1, 0, longest.get(-1)
        while at < last:
            while piece is not None:
                end = at + len(piece)
                if not (failed and failed >> end & 1) and (not pieces or agree(pieces[-1], piece)):
                    pieces.append(piece)
                    at, piece = end, longest.get(end)
                    break
                piece = shorter[piece]
            else:
                failed |= 1 << at  # a piece comes before it, as every character is one
                piece = pieces.pop()
                at -= len(piece)
                piece = shorter[piece]
        return pieces

    def _word(self, word: str) -> list[int]:
        """The ids of one word; characters outside the model become their UTF-8 bytes."""
        if not self._unknown.search(word):
            return list(map(self._ids.__getitem__, self._backtrack(word)))
        ids: list[int] = []
        for run in self._unknown.split(word):
            if self._unknown.match(run):
                ids += [self._byte_ids[b] for b in run.encode()]
            else:
                ids += [self._ids[p] for p in self._backtrack(run)]
        return ids

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of ``text`` and the end id; a null or empty text has the end id only."""
        ids: list[bytes] = []
        if text:
            for word in WORDS.findall(" " + text.replace(SPACE, " ")):
                if (known := self._words.get(word)) is None:
                    known = array("i", self._word(word.replace(" ", SPACE))).tobytes()
                    if len(word) <= CACHED_LENGTH:
                        if len(self._words) >= CACHED_WORDS:
                            self._words.clear()
                        self._words[word] = known
                ids.append(known)
        ids.append(self._end)
        return np.frombuffer(b"".join(ids), dtype=np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``: control ids are silent, byte runs are UTF-8, the leading space goes."""
        if not self._is_byte[ids].any():
            text = "".join(map(self._texts.__getitem__, ids.tolist()))
        else:
            raw = b"".join([bytes((self._bytes[i],)) if i in self._bytes else self._texts[i].encode() for i in ids.tolist()])
            text = raw.decode("utf-8", "replace")
        return text[text.startswith(SPACE):].replace(SPACE, " ")


@lru_cache(maxsize=2)
def codec(model: bytes) -> PieceCodec:
    """One codec per Python worker and model."""
    return PieceCodec(model)


def read_model(path: str | None = None) -> bytes:
    """The model file at ``path``, by default the 32k model in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def encode(text: Column, model: bytes) -> Column:
    """The ids of ``text`` with an end id, as ``array<int>``; null and empty texts have the end id only."""

    @F.pandas_udf("array<int>")
    def ids(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = codec(model)
        for batch in texts:
            yield batch.map(own.encode)

    return ids(text)


def decode(ids: Column, model: bytes) -> Column:
    """The text of an array of ids; null gives an empty text."""

    @F.pandas_udf("string")
    def text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = codec(model)
        for batch in batches:
            yield batch.map(lambda x: "" if x is None else own.decode(x))

    return text(ids)


def encode_checked(text: Column, model: bytes) -> Column:
    """``ids`` as from :func:`encode`, and whether they are ``intact``: they decode to the same text.

    Both come from one Python worker, which frees the codec after the task.
    """

    @F.pandas_udf("struct<ids:array<int>,intact:boolean>")
    def checked(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        def rows() -> Iterator[pd.DataFrame]:
            own = PieceCodec(model)
            for batch in batches:
                ids = [own.encode(t) for t in batch]
                intact = [own.decode(i) == (t or "") for i, t in zip(ids, batch)]
                yield pd.DataFrame({"ids": pd.Series(ids, dtype=object), "intact": pd.Series(intact, dtype=bool)})

        yield from releasing(rows())

    return checked(text)


def encode_documents(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Per document the number of ids and the SHA-256 of the ids and of the text decoded from them."""
    model = read_model(model_path)
    encoded = read(spark, data_dir, "documents").select("doc_id", encode(F.col("text"), model).alias("ids"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(decode(F.col("ids"), model), 256).alias("decoded_sha256"),
    )
