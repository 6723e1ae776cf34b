"""Turns a table of raw documents into encoded training texts, in five stages.

Each stage gets the documents that the stages before it kept, as written to the
shared folder, and returns them with all their columns; the last one returns ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.llm import decontamination, jaccard, pieces, quality, secrets
from visitlens.llm.tables import bound_batches, read
from visitlens.session import materialize, new_run_dir

#: Documents lose copied benchmark passages; those with a larger share of copied words go whole.
MOST_COPIED = 0.5


def _free(docs: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``docs`` has it."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


def _with_text(docs: DataFrame, text) -> DataFrame:
    """``docs`` with another text and its length."""
    docs = docs.withColumn("text", text)
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are unlikely to have the top grade: toxic and poor ones."""
    model = quality.fit_documents(docs, read(spark, sf_dir, "labels"))
    grade = _free(docs, "grade")
    graded = docs.withColumn(grade, quality.grades(spark, F.col("text"), model))
    return graded.filter(F.col(f"{grade}.top_probability") >= quality.KEEP_FROM).drop(grade)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies; documents without an id stay."""
    bound_batches(spark)
    groups = jaccard.similarity_groups(spark, docs, words=5, percent=80)
    kept = groups.filter(F.col("doc_id") == F.col("component_id")).select("doc_id").distinct()
    unnamed = docs.filter(F.col("doc_id").isNull())
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).unionByName(unnamed)


def remove_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut copied benchmark passages out of the texts; documents that mostly consist of them go."""
    name = _free(docs, "copied")
    found = decontamination.with_copies(spark, docs, read(spark, sf_dir, "benchmark"), name)
    copied = F.col(name)
    found = found.filter(decontamination.n_copied(copied) <= MOST_COPIED * copied["n_words"])
    return _with_text(found, decontamination.without_copies(F.col("text"), copied)).drop(name)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret by a mark."""
    name = _free(docs, "secrets")
    found = docs.withColumn(name, secrets.find_secrets(F.col("text")))
    return _with_text(found, secrets.redact(F.col("text"), F.col(name))).drop(name)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Ids of every text, their number, and whether they decode to the same text."""
    bound_batches(spark)
    model = pieces.read_model()
    encoded = docs.select("doc_id", pieces.encode_checked(F.col("text"), model).alias("encoded"))
    return encoded.select("doc_id", "encoded.ids", F.size("encoded.ids").alias("n_tokens"), "encoded.intact")


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", remove_benchmarks),
    ("secret scan", redact_secrets),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` below ``sf_dir``; each stage's result is written and read again."""
    docs = read(spark, sf_dir, "documents")
    folder = new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = materialize(spark, stage(spark, docs, sf_dir), f"{folder}/{number}")
    return docs
