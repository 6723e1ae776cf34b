"""Spark session helpers and the shared folder where jobs write their tables.

Jobs write intermediate and final tables under the folder the cluster names in
``spark.checkpoint.dir`` (a shared, fault-tolerant location such as HDFS or an
object store).  Every run takes a fresh sub-folder, so nothing is ever
overwritten or deleted.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.visitlens.output.dir"


def build_session(app_name: str = "visitlens", master: str | None = None,
                  shuffle_partitions: int | None = None, driver_memory: str | None = None) -> SparkSession:
    """Return a session configured the way the jobs expect (UTC, AQE on).

    ``driver_memory`` only takes effect when this call starts the JVM (local mode).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When it is unset and Spark runs in local mode (tests, a laptop), a private
    temporary folder is created and registered.  On a cluster an unset value is
    an error: machine-local folders do not survive the loss of an executor.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
        base = tempfile.mkdtemp(prefix="visitlens-")
        spark.sparkContext.setCheckpointDir(base)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; its tables are written below it."""
    root = spark.conf.get(OUTPUT_DIR_CONF, None) or f"{shared_dir(spark)}/visitlens"
    return f"{root.rstrip('/')}/{job}-{uuid.uuid4().hex[:12]}"


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write ``df`` as Parquet at ``path`` and return the path."""
    df.write.mode(mode).parquet(path)
    return path


def materialize(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and return a DataFrame reading it back.

    This cuts the lineage: later stages read the written files instead of
    recomputing, and a lost executor only costs the tasks of the stage it ran.
    """
    write_table(df, path)
    return spark.read.parquet(path)


def is_missing(error: AnalysisException) -> bool:
    """Whether a read failed because nothing has been written at its path yet."""
    return error.getCondition() == "PATH_NOT_FOUND"
