"""The input tables of one folder and the frames derived from them."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators import dimensions as D
from ledgerlake.operators import ledger as L
from ledgerlake.session import run_dir
from ledgerlake.sources.files import read_table

# The instant at which look-back reports are evaluated when none is given:
# the end of the period covered by the landed tables.
DEFAULT_AS_OF = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def written(rows: DataFrame, job: str) -> DataFrame:
    """``rows`` written as a table in the shared folder, for plans that read them more than once."""
    path = os.path.join(run_dir(rows.sparkSession, job), "rows")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class Tables:
    """Lazy accessors for the landed tables under ``tables_dir``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.dir, name)

    # records
    def events(self) -> DataFrame:
        return self.read("ledger_events")

    def all_events(self) -> DataFrame:
        """The records of all years."""
        return self.events().unionByName(self.read("recent_events"))

    def valid(self) -> DataFrame:
        return L.valid_events(self.events())

    def valid_once(self, *columns: str) -> DataFrame:
        """Valid events computed once and written as a table in the shared folder.

        For plans that read the events along two branches (an aggregate and
        a join back to the rows): the two branches prune different columns,
        so their scans would not be shared and every body would be parsed
        twice.  The written table cuts the lineage there instead, and its
        Parquet scan still prunes columns for each branch.

        Only the named ``columns`` are written, by default all.  Without the
        currency's name, copies are dropped by a hash aggregate instead of two sorts.
        """
        return written(self.valid().select(*columns or "*"), "valid-events")

    # dimensions
    def clients(self) -> DataFrame:
        return D.clients(self.read("persons"))

    def managers(self) -> DataFrame:
        return D.managers(self.read("managers"))

    def currencies(self) -> DataFrame:
        return D.currencies(self.read("currencies"))

    def client_feed(self) -> DataFrame:
        return self.read("client_feed")

    def currency_feed(self) -> DataFrame:
        return self.read("currency_feed")
