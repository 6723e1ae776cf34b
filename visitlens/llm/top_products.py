"""Exact search for the largest inner products.

Vectors are read by falling length.  A rotation (the singular vectors of all
vectors) puts most of every inner product into its first terms; the rest is at
most the product of the remaining lengths (Cauchy-Schwarz).  A vector whose
first terms and bound stay below a query's k-th best score is skipped, and so is
every block of vectors too short to reach any query's.  What remains is scored
with whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitlens.llm.tables import read
from visitlens.session import materialize, new_run_dir

#: Vectors in one block, and queries in one block.
BLOCK, QUERIES = 4096, 512
#: Share of the summed squares that the first terms of a rotated vector hold.
FIRST_TERMS = 0.8

PACKED = "ids binary, vectors binary, longest double"


def _rotation(vectors: DataFrame, size: int) -> tuple[np.ndarray, int]:
    """Singular vectors of all ``vectors`` as columns, the strongest first, and how many make the first terms.

    Only sums of products, one for each pair of dimensions, reach the driver.
    """

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, size))
        for batch in batches:
            x = _matrix(batch["vector"], size).astype(float)
            total += x.T @ x
        yield pd.DataFrame({"row": np.arange(size), "products": list(total)})

    sums = vectors.select("vector").mapInPandas(products, "row int, products array<double>")
    sums = sums.select("row", F.posexplode("products").alias("column", "product")).groupBy("row", "column").agg(F.sum("product").alias("product"))
    gram = np.zeros((size, size))
    for row, column, product in sums.toLocalIterator():
        gram[row, column] = product
    strength, rotation = np.linalg.eigh((gram + gram.T) / 2)
    held = np.cumsum(np.maximum(strength[::-1], 0))
    return rotation[:, ::-1], int(np.searchsorted(held, FIRST_TERMS * held[-1])) + 1


def _matrix(vectors, size: int) -> np.ndarray:
    """Vectors as rows of whole numbers; shorter ones end in zeros."""
    matrix = np.zeros((len(vectors), size), dtype=np.int64)
    for row, vector in zip(matrix, vectors):
        row[:len(vector)] = vector
    return matrix


def _packed(vectors: DataFrame, size: int, rows: int) -> DataFrame:
    """Blocks of at most ``rows`` vectors, each sorted by falling length."""

    def packed(part: pd.DataFrame) -> pd.DataFrame:
        matrix, ids = _matrix(part["vector"], size), part["id"].to_numpy(dtype=np.int64)
        length = np.linalg.norm(matrix.astype(float), axis=1)
        order = np.argsort(-length, kind="stable")
        return pd.DataFrame({"ids": [ids[order].tobytes()], "vectors": [matrix[order].tobytes()], "longest": [length[order[0]]]})

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= rows:
                whole = pd.concat(held)
                full = len(whole) // rows * rows
                for at in range(0, full, rows):
                    yield packed(whole.iloc[at:at + rows])
                held = [whole.iloc[full:]]
        if sum(map(len, held)):
            yield packed(pd.concat(held))

    return vectors.mapInPandas(pack, PACKED)


def _best(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, rotation: np.ndarray,
          terms: int, k: int, least: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query the ids and scores of its best ``k`` vectors that reach ``least``; vectors come by falling length."""
    turned, asked = vectors @ rotation, queries @ rotation
    length, asked_length = (np.linalg.norm(x, axis=1) for x in (turned, asked))
    rest, asked_rest = (np.linalg.norm(x[:, terms:], axis=1) for x in (turned, asked))
    slack = 1e-6 * (1 + asked_length * length.max(initial=0))  # for rounding in the rotated sums
    for q, (own, floor) in enumerate(zip(query_ids, least)):
        scores, found = np.empty(0, np.int64), np.empty(0, np.int64)
        at, step = 0, 256
        while at < len(ids) and asked_length[q] * length[at] + slack[q] >= floor:
            part = slice(at, at + step)
            bound = turned[part, :terms] @ asked[q, :terms] + rest[part] * asked_rest[q] + slack[q]
            near = at + np.flatnonzero((bound >= floor) & (ids[part] != own))
            scores, found = np.append(scores, vectors[near] @ queries[q]), np.append(found, ids[near])
            first = np.lexsort((found, -scores))[:k]
            scores, found = scores[first], found[first]
            if len(scores) == k:
                floor = max(floor, scores[-1])
            at, step = at + step, 2 * step
        yield int(own), found, scores


def top_products(spark: SparkSession, vectors: DataFrame, k: int, is_query: Column) -> DataFrame:
    """The ``k`` largest inner products of every query with all other rows, ties to the smaller id.

    ``vectors`` has the columns ``id`` (long) and ``vector`` (array of longs without
    nulls).  Rows with the query's own id are not compared with it.  Queries and
    vectors meet block by block; no block or result grows with the table.
    """
    folder = new_run_dir(spark, "products")
    size = vectors.agg(F.max(F.size("vector"))).first()[0] or 1
    rotation, terms = _rotation(vectors, size)
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    by_length = vectors.withColumn("length", length).repartitionByRange(F.desc("length")).sortWithinPartitions(F.desc("length"))
    blocks = materialize(spark, _packed(by_length.drop("length"), size, BLOCK), f"{folder}/blocks")
    queries = materialize(spark, _packed(vectors.filter(is_query), size, QUERIES), f"{folder}/queries")

    def unpack(row: dict, side: str) -> tuple[np.ndarray, np.ndarray]:
        return np.frombuffer(row[f"{side}vectors"], np.int64).reshape(-1, size), np.frombuffer(row[f"{side}ids"], np.int64)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.to_dict("records"):
                (asked, own), (held, ids) = unpack(row, "q_"), unpack(row, "")
                least = np.frombuffer(row["least"], float) if row.get("least") is not None else np.full(len(own), -np.inf)
                for query, found, scores in _best(asked, own, held, ids, rotation, terms, k, least):
                    yield pd.DataFrame({"query_id": query, "vec_id": found, "score": scores})

    def floors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.to_dict("records"):
                (asked, own), (held, ids) = unpack(row, "q_"), unpack(row, "")
                best = _best(asked, own, held, ids, rotation, terms, k, np.full(len(own), -np.inf))
                least = np.array([s[-1] if len(s) == k else -np.inf for _, _, s in best], dtype=float)
                yield pd.DataFrame({"q_ids": [row["q_ids"]], "q_vectors": [row["q_vectors"]], "q_longest": [row["q_longest"]],
                                    "least": [least.tobytes()], "lowest": [least.min()]})

    asked = queries.select(*[F.col(c).alias(f"q_{c}") for c in queries.columns])
    # The block of the longest vectors gives every query a first k-th best score.
    longest = blocks.orderBy(F.desc("longest"), "ids").limit(1)
    started = asked.crossJoin(longest).mapInPandas(
        floors, "q_ids binary, q_vectors binary, q_longest double, least binary, lowest double")
    started = materialize(spark, started, f"{folder}/started")
    reach = F.col("q_longest") * F.col("longest") * (1 + 1e-9) >= F.col("lowest")
    found = started.join(blocks, reach).mapInPandas(compare, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def search_embeddings(spark: SparkSession, data_dir: str, k: int = 5, every: int = 50) -> DataFrame:
    """The best ``k`` matches, in steps of 1/256, of each embedding whose id ``every`` divides.

    Embeddings that are null or hold a null or non-finite component take no part.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = read(spark, data_dir, "embeddings").filter(F.col("vec_id").isNotNull() & usable).select(
        F.col("vec_id").alias("id"), F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("long")).alias("vector"))
    return top_products(spark, vectors, k, F.col("id") % every == 0)
