"""Cleaned sessions and session statistics maintained from the visit log read as a stream.

Late rows (up to days late) may split, join, renumber or remove earlier
sessions of their viewer, so no row is ever dropped for lateness and no
watermark closes a session.  Each micro-batch instead:

1. sets aside rows lacking a user, an item or a time (quarantine);
2. appends the valid rows to the received rows;
3. recomputes, for every viewer in the batch, that viewer's cleaned sessions
   from all rows received so far (the bucketed sessionization spreads a hot
   viewer over many tasks), and appends them together with the viewer's exit
   and item-visit counts;
4. lists the batch's viewers, which makes their new rows the current ones.

Progress is kept in the Structured Streaming checkpoint.  A batch that a stop
interrupts is run again and appends the same rows to its own folder again, so
readers drop equal rows and nothing is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.operators.sessions import CLEAN_COLUMNS, clean_sessions, session_exits
from visitlens.plans.analysis import report_row
from visitlens.sources.tables import SCHEMAS
from visitlens.sources.visits import LOADED_COLUMNS, quarantined_visits, with_event_time

RECEIVED = "received"
QUARANTINE = "quarantine"
SESSIONS = "sessions"
EXITS = "exits"
ITEM_VISITS = "item_visits"
VIEWERS = "viewers"
REPORTS = "reports"


class SessionStream:
    """State folder and batch logic of the session stream.

    ``state_dir`` holds the tables and the streaming checkpoint; a new object on it goes on where the last one stopped.  ``catalog``
    and ``viewers`` are static lookups; ``report`` also appends one session
    report row per batch.
    """

    def __init__(self, spark: SparkSession, state_dir: str, catalog: DataFrame, viewers: DataFrame,
                 report: bool = False):
        self.spark = spark
        self.state_dir = state_dir.rstrip("/")
        self.catalog = catalog
        self.viewers = viewers
        self.report = report

    @property
    def checkpoint(self) -> str:
        return f"{self.state_dir}/checkpoint"

    def start(self, visits_path: str, max_files_per_trigger: int | None = None):
        """Start the stream over the visit files at ``visits_path``; it stops when they are consumed.

        ``visits_path`` is a folder of Parquet files or a single Parquet file.
        """
        # Names of folders such as part=1 are no columns of the visits.
        reader = self.spark.readStream.schema(SCHEMAS["visits"]).option("recursiveFileLookup", True)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        # As a pattern, the path may name a single file too.
        path = visits_path.rstrip("/")
        source = reader.parquet(f"{path[:-1]}[{path[-1]}]")
        return (
            source.writeStream.foreachBatch(self.process)
            .option("checkpointLocation", self.checkpoint)
            .trigger(availableNow=True)
            .start()
        )

    def run(self, visits_path: str, max_files_per_trigger: int | None = None) -> None:
        """Consume every file currently at ``visits_path`` and return."""
        query = self.start(visits_path, max_files_per_trigger)
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Handle one micro-batch (see the module description)."""
        self._append(quarantined_visits(batch), QUARANTINE, batch_id)
        self._append(with_event_time(batch).select(*LOADED_COLUMNS), RECEIVED, batch_id)
        received = self._read(RECEIVED).filter(F.col("batch_id") <= batch_id)
        touched = received.filter(F.col("batch_id") == batch_id).select("user_id").distinct()
        if batch_id > 0:  # else all rows are of this batch
            received = received.join(touched, "user_id", "left_semi")
        self._append(clean_sessions(received), SESSIONS, batch_id)  # drops copies of events
        # The rows of a repeated batch stand there twice, which changes neither a session's last item nor the number of different sessions.
        clean = self._read(SESSIONS).filter(F.col("batch_id") == batch_id)
        exits = session_exits(clean, self.catalog).groupBy("user_id", "exit_category").agg(F.count(F.lit(1)).alias("n"))
        self._append(exits, EXITS, batch_id)
        self._append(clean.groupBy("user_id", "item_id").agg(F.count_distinct("session_id").alias("n")), ITEM_VISITS, batch_id)
        self._append(touched, VIEWERS, batch_id)
        if self.report:
            self._append(report_row(self.sessions(), self.catalog, self.viewers, lambda table, _: table), REPORTS, batch_id)

    def _append(self, rows: DataFrame, table: str, batch_id: int) -> None:
        rows.write.mode("append").parquet(f"{self.state_dir}/{table}/batch_id={batch_id}")

    def _read(self, table: str) -> DataFrame:
        """All rows of ``table`` with their ``batch_id``; those of a repeated batch stand there twice."""
        return self.spark.read.parquet(f"{self.state_dir}/{table}")

    def _current(self, table: str) -> DataFrame:
        """Each viewer's rows from the last batch that held visits of the viewer."""
        last = self._read(VIEWERS).groupBy("user_id").agg(F.max("batch_id").alias("batch_id"))
        return self._read(table).join(last, ["user_id", "batch_id"], "left_semi").distinct().drop("batch_id")

    # Current tables ---------------------------------------------------------------------------

    def sessions(self) -> DataFrame:
        """The cleaned sessions over every row received so far."""
        return self._current(SESSIONS).select(*CLEAN_COLUMNS)

    def exit_categories(self) -> DataFrame:
        """Current exit counts per non-null category."""
        return (
            self._current(EXITS).filter(F.col("exit_category").isNotNull())
            .groupBy(F.col("exit_category").alias("category"))
            .agg(F.sum("n").cast("bigint").alias("n_exits"))
            .filter(F.col("n_exits") > 0)
        )

    def item_visits(self) -> DataFrame:
        """Current kept-visit counts per catalog item with a category."""
        per_item = self._current(ITEM_VISITS).groupBy("item_id").agg(F.sum("n").cast("bigint").alias("visit_count"))
        return (
            per_item.join(self.catalog.select("item_id", "category"), "item_id")
            .filter(F.col("category").isNotNull())
            .select("category", "item_id", "visit_count")
        )

    def reports(self) -> DataFrame:
        """The report row published after each batch, with its ``batch_id``."""
        return self._read(REPORTS).dropDuplicates(["batch_id"])

    def latest_report(self) -> DataFrame:
        """The report row of the last processed batch."""
        rows = self.reports()
        last = rows.agg(F.max("batch_id").alias("batch_id"))
        return rows.join(last, "batch_id", "left_semi").drop("batch_id").limit(1)


