"""Secret scanning with links between the parts of one credential.

Strong findings (long assigned values, access key ids, long hex strings) are
reported wherever they stand.  Weak candidates (user names, other assigned
values, service addresses) mean little alone; they are reported only when the
complementary parts of a credential stand within the same scope, a stretch of
text around the candidate.  The join of candidates with scopes runs over each
text's own findings in order of position, with column expressions only.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.llm.tables import read

VALUE = r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGN = r"(?i:(password|passwd|secret|token|api_?key))" + VALUE
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
ID_WORDS = "user|username|login|account|client[_-]?id|key[_-]?id"
KEY_WORDS = "password|passwd|secret|token|api_?key|key|pass|pwd|auth"


NAME = "[A-Za-z0-9_-]"


def _named(words: str, others: str) -> str:
    """Assignments to a name with one of ``words``, alone or joined to more by _ or -, as in DB_USER or secret_access_key.

    The last known word decides what a name means, so none of ``others`` may follow: user_password is no user.
    Access key ids are a kind of their own and no values here.

    Every name is read from its start, a fixed number of times: past the last of ``others``, on to the first of
    ``words`` after it, then to the end.  Group 1 is what precedes that word, group 2 the value.
    """
    decided = rf"(?>{NAME}*(?<![A-Za-z0-9])(?:{others})(?![A-Za-z0-9]))?+"
    start = rf"(?<!{NAME})({decided}(?>{NAME}*?(?<![\p{{L}}\p{{N}}])(?=(?:{words})(?![A-Za-z0-9]))))"
    return rf"(?i:{start}{NAME}*+)" + VALUE.replace("([", rf"((?!{ACCESS})[")


USER = _named(ID_WORDS, rf"(?:{KEY_WORDS})(?![_-]id(?![A-Za-z0-9]))")
KEY = _named(KEY_WORDS, f"{ID_WORDS}|id")
ENDPOINT = r"(?i:https?|ftp|jdbc:[a-z]+|postgres|postgresql|mysql|mongodb|redis|amqp|s3)://[A-Za-z0-9.-]+"

#: Kinds of findings in the order in which equal starts are listed; the last three are weak.
KINDS = ("assign", "access", "hex", "user", "key", "endpoint")
#: The part of a credential that each kind can be.
PARTS = {"identifier": ("access", "user"), "secret": ("assign", "hex", "key"), "endpoint": ("endpoint",)}
#: Parts of one credential start at most so many characters apart.
SCOPE = 200

SPANS = "array<struct<start:int,rank:int,end:int>>"
#: Running values are computed in blocks of so many elements, because a fold copies the array that it extends.
BLOCK = 256


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)``, with ``value`` computed once."""
    return F.transform(F.array(value), then)[0]


def _blocks(values: Column) -> Column:
    """``values``, not empty, cut into arrays of :data:`BLOCK` elements."""
    return F.transform(F.sequence(F.lit(0), F.floor((F.size(values) - 1) / BLOCK).cast("int")), lambda i: F.slice(values, i * BLOCK + 1, BLOCK))


def _running(values: Column, kind: str, merge: Callable[[Column, Column], Column]) -> Column:
    """For every element of ``values`` (of type ``kind``), all elements up to it merged; ``merge`` is associative."""

    def scan(xs: Column) -> Column:
        step = lambda out, x: F.concat(out, F.array(F.when(F.size(out) > 0, merge(F.element_at(out, -1), x)).otherwise(x)))
        return F.aggregate(F.slice(xs, 2, BLOCK**3), F.slice(xs, 1, 1).cast(f"array<{kind}>"), step)

    def joined(blocks: Column) -> Column:
        ends = scan(F.transform(blocks, lambda block: F.element_at(block, -1)))
        return _let(ends, lambda ends: F.flatten(F.transform(
            blocks, lambda block, i: F.when(i == 0, block).otherwise(F.transform(block, lambda x: merge(F.get(ends, i - 1), x))))))

    none = F.array().cast(f"array<{kind}>")
    return _let(values, lambda values: F.when(F.size(values) > 0, _let(F.transform(_blocks(values), scan), joined)).otherwise(none))


def _spans(text: Column, kind: str, pattern: str, holds: Column, least: int = 0, named: bool = False) -> Column:
    """Matches of ``pattern`` whose second group has ``least`` characters or more; ``named`` ones start after the first group.

    ``holds`` is a cheap condition that every text with a match meets.  The text
    between matches gives their positions.
    """
    group = lambda n: F.regexp_extract_all(text, F.lit(pattern), F.lit(n))
    lengths = lambda xs: F.transform(xs, F.length)
    found = _let(group(0), lambda found: F.arrays_zip(
        lengths(F.slice(F.split(text, pattern), 1, F.size(found))).alias("gap"), lengths(found).alias("length"),
        lengths(group(2) if least else found).alias("value"), lengths(group(1) if named else F.array().cast("array<string>")).alias("before")))

    def placed(found: Column) -> Column:
        ends = _running(F.transform(found, lambda x: x["gap"] + x["length"]), "int", lambda a, b: a + b)
        spans = F.transform(F.arrays_zip(found.alias("x"), ends.alias("end")), lambda z: F.struct(
            (z["end"] - z["x"]["length"] + F.coalesce(z["x"]["before"], F.lit(0))).alias("start"),
            F.lit(KINDS.index(kind)).alias("rank"), z["end"].alias("end"), z["x"]["value"].alias("value")))
        return F.transform(F.filter(spans, lambda s: s["value"] >= least), lambda s: F.struct(s["start"], s["rank"], s["end"]))

    return F.when(holds, _let(found, placed)).otherwise(F.array()).cast(SPANS)


def _with_nearest(spans: Column, sign: int) -> Column:
    """For every span, the start of the last identifier, secret and endpoint up to it, and the end of the last long assigned value.

    With ``sign`` -1 the spans come in reverse, and the starts are those of the next ones.
    """
    far = F.lit(-sign * 2**30)
    last = F.greatest if sign > 0 else F.least
    one = lambda span: F.struct(
        *[F.when(span["rank"].isin([KINDS.index(k) for k in kinds]), span["start"]).otherwise(far).alias(part) for part, kinds in PARTS.items()],
        F.when(span["rank"] == KINDS.index("assign"), span["end"]).otherwise(0).alias("assigned"))
    merge = lambda a, b: F.struct(*[last(a[part], b[part]).alias(part) for part in PARTS], F.greatest(a["assigned"], b["assigned"]).alias("assigned"))
    return _running(F.transform(spans, one), f"struct<{','.join(f'{part}:int' for part in (*PARTS, 'assigned'))}>", merge)


def _linked(spans: Column, scope: int) -> Column:
    """Drop the weak spans without complementary parts in their scope, and keys inside a long assigned value's span."""
    both = F.arrays_zip(spans.alias("span"), _with_nearest(spans, 1).alias("before"),
                        F.reverse(_with_nearest(F.reverse(spans), -1)).alias("after"))

    def stays(x: Column) -> Column:
        start, rank = x["span"]["start"], x["span"]["rank"]
        apart = x["span"]["end"] > x["before"]["assigned"]
        near = {p: (start - x["before"][p] <= scope) | (x["after"][p] - start <= scope) for p in PARTS}
        return (
            (rank < KINDS.index("user"))
            | ((rank == KINDS.index("user")) & near["secret"])
            | ((rank == KINDS.index("key")) & apart & (near["identifier"] | near["endpoint"]))
            | ((rank == KINDS.index("endpoint")) & near["identifier"] & near["secret"])
        )

    return F.transform(F.filter(both, stays), lambda x: x["span"])


def find_secrets(text: Column, scope: int = SCOPE) -> Column:
    """The secrets of a text: an array of (start, rank, end), ordered by start.

    ``rank`` is the index in :data:`KINDS`; positions count characters and
    ``end`` is exclusive.  A null or empty text has none.
    """
    text = F.coalesce(text, F.lit(""))
    assigns = text.contains("=") | text.contains(":")
    strong = F.concat(
        _spans(text, "assign", ASSIGN, assigns, least=12),
        _spans(text, "access", ACCESS, text.contains("AKIA")),
        _spans(text, "hex", HEX, text.rlike(HEX)),
    )
    weak = F.concat(
        _spans(text, "user", USER, assigns, least=3, named=True),
        _spans(text, "key", KEY, assigns, least=6, named=True),
        _spans(text, "endpoint", ENDPOINT, text.contains("://")),
    )
    return F.when(assigns, _let(F.array_sort(F.concat(strong, weak)), lambda spans: _linked(spans, scope))).otherwise(F.array_sort(strong))


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """``text`` with every span of ``spans`` (ordered by start) replaced by ``mark``; overlapping spans share one.

    The text is cut by blocks of spans first, so that no span counts characters from the text's start.
    """

    def cut(ends: Column) -> Column:
        before = F.concat(F.array(F.lit(0)), ends)
        places = F.arrays_zip(spans.alias("span"), F.slice(before, 1, F.size(spans)).alias("from"), ends.alias("to"))

        def kept(block: Column) -> Column:
            first = block[0]["from"]
            piece = F.substring(text, first + 1, F.element_at(block, -1)["to"] - first)
            return _let(piece, lambda piece: F.array_join(F.transform(block, lambda x: F.when(
                (x["span"]["start"] > x["from"]) | (x["from"] == 0),
                F.concat(F.substring(piece, x["from"] - first + 1, x["span"]["start"] - x["from"]), F.lit(mark))).otherwise("")), ""))

        rest = F.substring(text, F.element_at(ends, -1) + 1, F.length(text))
        return F.concat(_let(places, lambda places: F.array_join(F.transform(_blocks(places), kept), "")), rest)

    ends = _running(F.transform(spans, lambda s: s["end"]), "int", F.greatest)
    return F.when(F.size(spans) > 0, _let(ends, cut)).otherwise(text)


def _listed(spans: Column) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["rank"]], s["start"].cast("string"), s["end"].cast("string"))), ",")


def scan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts of the strong kinds, their digest and the list of all spans."""
    found = read(spark, data_dir, "documents").select("doc_id", find_secrets(F.col("text")).alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["rank"] == KINDS.index(kind))).cast("long")
    strong = F.filter("found", lambda s: s["rank"] < KINDS.index("user"))
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in KINDS[:3]],
        F.sha2(_listed(strong), 256).alias("base_sha256"),
        _listed(F.col("found")).alias("spans"),
    )
