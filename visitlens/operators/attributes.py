"""Attribute model and the attribute-overlap recommender.

The model counts kept visits per attribute value of the visited performers.
Each attribute is only crossed with itself, so the model is diagonal: what the
recommender uses is its vocabulary, the set of values seen in training.

Scoring.  For a request (an ordered list of performers) and a candidate ``c``,
``score(c)`` is the number of pairs (request item ``s``, attribute ``a``) where
``s[a]`` is in the vocabulary and equals one of ``c``'s values.

The catalog is indexed by lists: one for every set of values that some
performer has, holding the performers with all of them in their order among
equal scores.  A performer stands in the lists of all its values, their pairs and
so on.  A request gives each list a score, the sum of its counts of the list's
values, which no performer in the list falls short of.  So

* once a list is long enough to fill the recommendations, even if the request's
  own items come first in it, no list with a lower score can add anything: its
  score is the request's threshold, and only lists that reach it are opened;
* sets of values grow value by value, from the request's most frequent ones on,
  and only while a larger set can still reach the threshold;
* of an open list only the first ``top_n`` items plus the number of the request's
  own are read;
* a request that no list can fill gets the first items of the whole catalog
  behind them, with score 0.

No step pairs requests with the catalog or with all value combinations in it.
"""

from __future__ import annotations

import uuid
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitlens.operators.analytics import chunked_row_number, global_row_number
from visitlens.session import materialize, new_run_dir
from visitlens.sources.tables import ATTRIBUTES

DEFAULT_TOP_N = 5
# Catalog rows numbered together in one task when ranking within a list.
CATALOG_CHUNK = 65_536
# A value's count in a request and its number travel as one integer: the count in the bits above these.
TOKEN_BITS = 31
# Separates attribute name and value in keyed tokens; attribute names never contain it.
_KEY_SEP = "\u0001"


def _attribute_rows(df: DataFrame, keep: list[str]) -> DataFrame:
    """One row per (row of ``df``, attribute) with a non-null value."""
    stacked = F.explode(F.array(*[
        F.struct(F.lit(a).alias("attribute"), F.col(a).alias("value")) for a in ATTRIBUTES
    ])).alias("av")
    return (
        df.select(*keep, stacked)
        .select(*keep, F.col("av.attribute").alias("attribute"), F.col("av.value").alias("value"))
        .filter(F.col("value").isNotNull())
    )


def fit_attribute_model(clean: DataFrame, catalog: DataFrame) -> DataFrame:
    """Kept visits per ``(attribute, value)`` of the visited catalog items.

    Visits are counted per item first, so hot performers collapse before the
    catalog lookup.  Unknown items and null values add nothing.
    """
    per_item = clean.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"))
    with_attrs = per_item.join(catalog.select("item_id", *ATTRIBUTES), "item_id")
    return (
        _attribute_rows(with_attrs, ["n"])
        .groupBy("attribute", "value")
        .agg(F.sum("n").cast("bigint").alias("n"))
    )


def combined_crosstab(attribute_model: DataFrame) -> DataFrame:
    """Counts summed over attributes, so equal values of different attributes merge."""
    return attribute_model.groupBy("value").agg(F.sum("n").cast("bigint").alias("n"))


def _tokens(attribute_rows: DataFrame, keyed: bool) -> DataFrame:
    token = F.concat(F.col("attribute"), F.lit(_KEY_SEP), F.col("value")) if keyed else F.col("value")
    return attribute_rows.withColumn("token", token)


def vocabulary(attribute_model: DataFrame, keyed: bool = False) -> DataFrame:
    """Distinct tokens of the model: values, or ``(attribute, value)`` pairs when keyed."""
    return _tokens(attribute_model, keyed).select("token").distinct()


def request_items(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Known request items: ``(request_id, pos, item_id)`` for non-null catalog ids, repeats kept."""
    exploded = requests.select("request_id", F.posexplode("item_ids").alias("pos", "item_id"))
    return exploded.filter(F.col("item_id").isNotNull()).join(
        catalog.select("item_id"), "item_id", "left_semi"
    )


class AttributeIndex:
    """The catalog's lists of performers by value set, for one vocabulary.

    Tokens (values) are numbered in code point order, so that the smallest value
    of a performer is its smallest number, and the per-request work moves integers
    only.  ``keyed`` makes a value match only within its own attribute, and drops the
    smallest-value tie-break (ties then go by catalog order alone).
    """

    def __init__(self, catalog: DataFrame, vocab: DataFrame, keyed: bool = False):
        # Every table is written once: later joins read files, whose size tells Spark whether a broadcast pays.
        self.folder = new_run_dir(catalog.sparkSession, "attribute-index")
        self.catalog_ids = catalog.select("item_id")
        # A vocabulary is bounded by the attribute values, so one task numbers it.
        tokens = vocab.withColumn("token_id", F.row_number().over(Window.orderBy("token")).cast("int"))
        rows = _tokens(_attribute_rows(catalog, ["item_id", "line_no"]), keyed)
        # (item, attribute, token): one row per attribute whose value is in the vocabulary.
        self.item_tokens = self._keep(rows.join(tokens, "token").select("item_id", "line_no", "attribute", "token_id"), "item_tokens")
        items = self.item_tokens.groupBy("item_id", "line_no").agg(F.array_sort(F.collect_set("token_id")).alias("values"))
        smallest = F.lit(0) if keyed else F.array_min("values")
        chunked = items.withColumn("_min", smallest).withColumn("_chunk", F.floor(F.col("line_no") / F.lit(CATALOG_CHUNK)))
        # ``place`` is the order among equal scores: smallest value, then catalog order.
        ordered = global_row_number(chunked, ["_min", "_chunk"], ["line_no"], name="place")
        self.ordered = self._keep(ordered.select("item_id", "values", "place"), "ordered")
        sets = [
            F.when(F.size("values") > places[-1], F.array(*[F.get("values", F.lit(i)) for i in places]))
            for size in range(1, len(ATTRIBUTES) + 1) for places in combinations(range(len(ATTRIBUTES)), size)
        ]
        listed = self.ordered.select("item_id", "place", F.explode(F.array_compact(F.array(*sets))).alias("values"))
        numbered = self._keep(chunked_row_number(listed, ["values"], "place", CATALOG_CHUNK, "nth"), "numbered")
        # The lists stand one behind the other, so that one number finds an item in them.  There is one row per value set here.
        ahead = F.sum("size").over(Window.orderBy("values").rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
        self.sizes = self._keep(numbered.groupBy("values").agg(F.max("nth").alias("size")).withColumn("ahead", ahead), "sizes")
        self.lists = self._keep(numbered.join(self.sizes, "values").select((F.col("ahead") + F.col("nth")).alias("at"), "item_id", "place"), "lists")

    def _keep(self, df: DataFrame, table: str) -> DataFrame:
        return materialize(df.sparkSession, df, f"{self.folder}/{table}")

    def recommend(self, requests: DataFrame, top_n: int = DEFAULT_TOP_N) -> DataFrame:
        """Top ``top_n`` unvisited candidates per request: ``request_id, rank, item_id, score``.

        ``requests`` holds ``request_id`` and ``item_ids array<bigint>``.
        Requests without a known item give no rows.
        """
        known = request_items(requests, self.catalog_ids).groupBy("request_id", "item_id").agg(F.count(F.lit(1)).alias("times"))
        batch = uuid.uuid4().hex
        known = self._keep(known, f"known-{batch}")
        asked = self._keep(self._value_counts(known, top_n), f"asked-{batch}")
        lists = self._keep(self._open_lists(asked), f"open-{batch}")
        found = (
            lists.filter("size > 0")
            .select("request_id", "score", F.explode(F.sequence(F.col("ahead") + 1, F.col("ahead") + F.least("size", "need"))).alias("at"))
            .join(self.lists, "at")
            .select("request_id", "item_id", "place", "score")
        )
        # Without a long list, all items with a positive score are in ``found``; so many places leave enough others.
        behind = (
            lists.filter("threshold is null").groupBy("request_id")
            .agg((F.max("need") + F.sum(F.when(F.col("n_values") == 1, F.col("size")).otherwise(0))).alias("most"))
            .select("request_id", F.explode(F.sequence(F.lit(1).cast("bigint"), "most")).alias("place"))
            .join(self.ordered.select("place", "item_id"), "place")
            .select("request_id", "item_id", "place", F.lit(0).cast("bigint").alias("score"))
        )
        order = Window.partitionBy("request_id").orderBy(F.col("score").desc(), "place")
        return (
            found.unionByName(behind)
            .groupBy("request_id", "item_id", "place").agg(F.max("score").alias("score"))
            .join(known.select("request_id", "item_id"), ["request_id", "item_id"], "left_anti")
            .withColumn("rank", F.row_number().over(order).cast("int"))
            .filter(F.col("rank") <= top_n)
            .select("request_id", "rank", "item_id", "score")
        )

    def _value_counts(self, known: DataFrame, top_n: int) -> DataFrame:
        """Per request its values with their counts (see ``TOKEN_BITS``), most frequent first, and the items that fill its recommendations."""
        need = known.groupBy("request_id").agg((F.count(F.lit(1)) + top_n).alias("need"))
        counts = (
            known.join(self.item_tokens, "item_id").groupBy("request_id", "token_id").agg(F.sum("times").alias("n"))
            .groupBy("request_id").agg(F.sort_array(F.collect_list(F.shiftleft("n", TOKEN_BITS) + F.col("token_id")), asc=False).alias("counts"))
        )
        return need.join(counts, "request_id", "left")

    def _open_lists(self, asked: DataFrame) -> DataFrame:
        """The lists that can add to a request's recommendations, with their scores and the items to read.

        Every request has a row with an empty set, so that one without any value in the vocabulary is served too.
        """
        request = Window.partitionBy("request_id")
        enough = F.max(F.when(F.col("size") >= F.col("need"), F.col("score"))).over(request)
        start = asked.select(
            "request_id", "need", "counts", F.array().cast("array<int>").alias("values"), F.lit(0).cast("bigint").alias("score"),
            F.lit(0).cast("bigint").alias("size"), F.lit(0).cast("bigint").alias("ahead"), F.lit(None).cast("bigint").alias("threshold"))
        level, levels = start, [start]
        n, token_id = F.shiftright("next", TOKEN_BITS), F.col("next").bitwiseAND(2**TOKEN_BITS - 1).cast("int")
        for left in reversed(range(len(ATTRIBUTES))):
            # ``counts`` descend, so a set grows by values that count no more than its last one; it keeps only those.
            following = F.slice("counts", F.col("step") + 2, F.size("counts")) if left else F.lit(None).cast("array<bigint>")
            grown = (
                level.filter(F.col("counts").isNotNull()).select("*", F.posexplode("counts").alias("step", "next"))
                .filter(F.col("threshold").isNull() | (F.col("score") + n * (left + 1) >= F.col("threshold")))
                .select("request_id", "need", "threshold", following.alias("counts"), (F.col("score") + n).alias("score"),
                        F.array_sort(F.array_append("values", token_id)).alias("values"))
            )
            level = grown.join(self.sizes, "values").withColumn("threshold", F.greatest("threshold", enough))
            levels.append(level)
        columns = ["request_id", "need", F.size("values").alias("n_values"), "score", "size", "ahead"]
        every = levels[0].select(*columns)
        for level in levels[1:]:
            every = every.unionByName(level.select(*columns))
        return every.withColumn("threshold", enough).filter(F.col("threshold").isNull() | (F.col("score") >= F.col("threshold")))


def recommend_by_attributes(requests: DataFrame, catalog: DataFrame, attribute_model: DataFrame,
                            top_n: int = DEFAULT_TOP_N, keyed: bool = False) -> DataFrame:
    """Attribute-overlap recommendations for a batch of requests.

    Candidates are catalog items absent from the request with at least one
    value in the model's vocabulary; they are ordered by score, then by their
    smallest vocabulary value, then by catalog order.  With ``keyed`` a value
    matches only within its attribute and ties go by catalog order.
    """
    index = AttributeIndex(catalog, vocabulary(attribute_model, keyed), keyed)
    return index.recommend(requests, top_n)


def similar_by_attributes_per_item(catalog: DataFrame, attribute_model: DataFrame,
                                   top_n: int = DEFAULT_TOP_N) -> DataFrame:
    """For every catalog item, the recommendations for the one-item request of itself."""
    requests = catalog.select(F.col("item_id").alias("request_id"), F.array("item_id").alias("item_ids"))
    recs = recommend_by_attributes(requests, catalog, attribute_model, top_n)
    return recs.select(F.col("request_id").alias("item_id"), "rank",
                       F.col("item_id").alias("similar_item_id"), "score")
