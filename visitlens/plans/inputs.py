"""Shared loading of the input tables for the jobs."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from visitlens.operators.sessions import clean_sessions
from visitlens.session import materialize, new_run_dir
from visitlens.sources.catalog import load_catalog
from visitlens.sources.tables import read_table
from visitlens.sources.visits import load_visits, with_event_time


class Inputs:
    """Lazily loaded inputs of one job over the tables in ``data_dir``.

    ``catalog`` is the one-row-per-performer catalog, ``loaded`` the validated
    and de-duplicated visit log and ``clean`` its cleaned sessions.  Nothing is
    read until a property is used.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        # All times in the tables are UTC; days and cut-offs are UTC days and instants.
        spark.conf.set("spark.sql.session.timeZone", "UTC")

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def performers(self) -> DataFrame:
        return self.table("performers")

    @cached_property
    def catalog(self) -> DataFrame:
        return load_catalog(self.performers)

    @cached_property
    def viewers(self) -> DataFrame:
        return self.table("viewers")

    @cached_property
    def visits(self) -> DataFrame:
        return self.table("visits")

    @cached_property
    def loaded(self) -> DataFrame:
        return load_visits(self.visits)

    @cached_property
    def clean(self) -> DataFrame:
        # Sessionization drops re-deliveries inside its own shuffle, so it reads the
        # valid rows directly instead of the separately de-duplicated log.
        return clean_sessions(with_event_time(self.visits))


class Run:
    """A job run: its inputs and a fresh folder for the tables it writes."""

    def __init__(self, spark: SparkSession, data_dir: str, job: str):
        self.spark = spark
        self.inputs = Inputs(spark, data_dir)
        self.dir = new_run_dir(spark, job)
        self._saved: dict[str, DataFrame] = {}

    def path(self, table: str) -> str:
        return f"{self.dir}/{table}"

    def save(self, df: DataFrame, table: str) -> DataFrame:
        """Write ``df`` as the run's table ``table`` and return it read back.

        A table is written once per run; saving the same name again returns
        the table already written.
        """
        if table not in self._saved:
            self._saved[table] = materialize(self.spark, df, self.path(table))
        return self._saved[table]

    @property
    def clean(self) -> DataFrame:
        """The cleaned sessions of this run, written on first use."""
        return self.save(self.inputs.clean, "clean_sessions")

    @property
    def catalog(self) -> DataFrame:
        """The catalog, written on first use: Spark splits skewed joins with a written table only."""
        return self.save(self.inputs.catalog, "catalog")
