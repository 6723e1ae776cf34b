"""Filtering of page addresses: fixed rules first, then boosted trees on the address itself.

The trees see lengths, depth, shares of digits, entropy, parameter counts and how
common the host's suffix is.  They learn from labelled addresses; pages are never
fetched or read.  Hosts named after unwanted offers serve as labels: the trees do
not see the words, so they also judge hosts that name none of them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.llm.tables import read

#: At most about so many labelled addresses (chosen by a hash) train the trees.
LABELLED_URLS = 20_000
#: Suffixes of a smaller share of all addresses count as unseen, so at most 10,000 are kept.
LEAST_SUFFIX_SHARE = 1e-4
#: Words in the names of hosts for adults, advertising, gambling, medicines, loans and copied goods.
UNWANTED_WORDS = ("ads", "adult", "bet", "bets", "casino", "gambling", "loan", "loans", "pharmacy", "pills", "poker", "porn", "replica",
                  "sex", "spam", "viagra", "warez", "xxx")


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with its subdomains and all paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


RULES = (
    Rule("allow", "com"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty for null and where ``://`` is missing."""
    url = F.coalesce(url, F.lit(""))
    host = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    path = F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def first_rule(host: Column, path: Column, rules=RULES) -> Column:
    """``rule`` and ``verdict`` of the longest rule that fits; null if none does."""
    rules = sorted(rules, key=lambda r: len(r.host + r.path), reverse=True)
    chosen = [F.when(r.fits(host, path), F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))) for r in rules]
    return F.coalesce(*chosen)


def _entropy(text: Column) -> Column:
    """Bits per character of the characters' distribution."""
    letters = F.filter(F.split(text, ""), lambda c: c != "")
    size = F.greatest(F.size(letters), F.lit(1))
    share = lambda c: F.size(F.filter(letters, lambda x: x == c)) / size
    return F.aggregate(F.array_distinct(letters), F.lit(0.0), lambda total, c: total - share(c) * F.log2(share(c)))


def lexical_features(url: Column, host: Column, path: Column) -> list[Column]:
    """The features that need nothing but the address."""
    url = F.coalesce(url, F.lit(""))
    size = F.greatest(F.length(url), F.lit(1))
    count = lambda text, pattern: F.regexp_count(text, F.lit(pattern))
    return [
        F.length(url),
        F.length(host),
        F.length(path),
        count(host, r"\."),
        count(path, "/[^/]"),
        count(url, "[0-9]") / size,
        count(host, "-"),
        count(url, r"[?&][^=&#]+="),
        _entropy(host),
    ]


def _suffix(host: Column) -> Column:
    return F.substring_index(host, ".", -1)


def suffix_shares(urls: DataFrame) -> DataFrame:
    """``suffix`` and its ``share`` of all ``urls`` (``host``), without rare ones."""
    counts = urls.groupBy(_suffix(F.col("host")).alias("suffix")).agg(F.count(F.lit(1)).alias("n"))
    total = urls.count()
    return counts.filter(F.col("n") >= LEAST_SUFFIX_SHARE * total).select("suffix", (F.col("n") / total).alias("share"))


def names_unwanted(host: Column) -> Column:
    """Whether one of the words that dots and hyphens separate in ``host`` is an unwanted one."""
    return F.arrays_overlap(F.split(host, "[.-]"), F.array(*map(F.lit, UNWANTED_WORDS)))


def with_features(urls: DataFrame, suffixes: DataFrame) -> DataFrame:
    """The rows of ``urls`` (``url``, ``host``, ``path``) as the column ``row``, and their ``features``.

    ``suffixes`` comes from :func:`suffix_shares`, which bounds its rows, so it is broadcast.
    """
    rows = urls.select(F.struct("*").alias("row")).withColumn("suffix", _suffix(F.col("row.host")))
    values = [*lexical_features(F.col("row.url"), F.col("row.host"), F.col("row.path")), F.coalesce("share", F.lit(0.0))]
    features = array_to_vector(F.array(*[v.cast("double") for v in values]))
    return rows.join(F.broadcast(suffixes), "suffix", "left").select("row", features.alias("features"))


@dataclass
class UrlModel:
    """Trained trees and the shares of suffixes; without trees, all labels were ``only``."""

    trees: GBTClassificationModel | None
    suffixes: DataFrame
    only: float = 0.0

    def block_probability(self, urls: DataFrame) -> DataFrame:
        """``urls`` (with ``url``, ``host`` and ``path``) and the column ``block_probability``, which replaces one of that name."""
        if self.trees is None:
            return urls.withColumn("block_probability", F.lit(self.only))
        scored = self.trees.transform(with_features(urls.drop("block_probability"), self.suffixes))
        return scored.select("row.*", vector_to_array("probability")[1].alias("block_probability"))


def fit(labelled: DataFrame, suffixes: DataFrame, most: int = LABELLED_URLS, trees: int = 20, depth: int = 4) -> UrlModel:
    """Learn from about ``most`` at most of the ``labelled`` addresses (``url``, ``host``, ``path`` and ``blocked``, 0 or 1).

    Repeated addresses count once.  Without addresses, nothing is blocked.
    """
    labelled = labelled.select("url", "host", "path", "blocked").dropDuplicates(["url"])
    share = min(1.0, most / max(labelled.count(), 1))
    sample = labelled.filter(F.pmod(F.xxhash64("url"), F.lit(1_000_000)) < int(share * 1_000_000)).checkpoint()
    seen = sorted(r.blocked for r in sample.select("blocked").distinct().collect())
    if len(seen) < 2:
        return UrlModel(None, suffixes, float(sum(seen)))
    rows = with_features(sample, suffixes).select("features", F.col("row.blocked").cast("double").alias("label"))
    return UrlModel(GBTClassifier(maxIter=trees, maxDepth=depth, seed=1).fit(rows.coalesce(4)), suffixes)


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page's address: by the longest rule that fits, else by trees trained on hosts with telling names."""
    host, path = host_and_path(F.col("url"))
    pages = read(spark, data_dir, "pages").select("page_id", "url", host.alias("host"), path.alias("path"))
    model = fit(pages.withColumn("blocked", names_unwanted(F.col("host")).cast("int")), suffix_shares(pages).checkpoint())
    judged = model.block_probability(pages.withColumn("ruled", first_rule(F.col("host"), F.col("path"))))
    by_trees = F.when(F.col("block_probability") > 0.5, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", F.col("ruled.rule").alias("rule"),
                         F.coalesce("ruled.verdict", by_trees).alias("verdict"), "block_probability")
