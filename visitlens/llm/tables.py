"""Reading the corpus tables and handing their texts to Python."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


#: Rows and bytes of one batch that Spark hands to Python; texts can be long, and a task holds a few batches.
BATCH_ROWS, BATCH_BYTES = 500, 16 << 20


def bound_batches(spark: SparkSession) -> None:
    """Make the session hand texts to Python in small batches."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """The Parquet table ``table`` below ``data_dir``, by any path that Spark reads."""
    bound_batches(spark)
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def releasing(batches: Iterator) -> Iterator:
    """``batches``; after the last one, free memory goes back to the system, as idle Python workers would keep it."""
    yield from batches
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim is not None:
        trim(0)
