"""Bulk loads of managers, clients and currencies into dimension tables.

The dimension tables live in the shared folder.  A load decides the whole
batch against the table as stored, writes the per-request outcome, and only
then appends the accepted rows, reading them back from the written outcome:
the decision is materialised before the table it was made against changes,
so a retry or a second run of the same batch finds every name taken and
appends nothing.
"""

from __future__ import annotations

import datetime as dt
import functools
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import aggregates as A
from ledgerlake.operators import bulk_load as B
from ledgerlake.plans.inputs import DEFAULT_AS_OF, Tables
from ledgerlake.schemas import CURRENCIES, MANAGERS, PERSONS
from ledgerlake.session import run_dir
from ledgerlake.sources.feeds import RECORD, publish_records, publish_snapshot


def _apply(spark: SparkSession, table_path: str, schema, outcome: DataFrame,
           outcome_dir: str, to_rows) -> DataFrame:
    path = os.path.join(outcome_dir, uuid.uuid4().hex)
    outcome.write.parquet(path)
    decided = spark.read.parquet(path)
    rows = to_rows(decided.where(F.col("status") == B.ACCEPTED))
    rows.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]).write.mode(
        "append").parquet(table_path)
    return decided


def load_managers(spark: SparkSession, managers_path: str, requests: DataFrame,
                  outcome_dir: str) -> DataFrame:
    """Decide and append a batch of manager requests; returns the outcome."""
    stored = spark.read.schema(MANAGERS).parquet(managers_path)
    outcome = B.add_managers(stored, requests)
    return _apply(spark, managers_path, MANAGERS, outcome, outcome_dir,
                  lambda a: a.select(F.col("manager_id").alias("id"), "name"))


def load_clients(spark: SparkSession, persons_path: str, managers_path: str,
                 requests: DataFrame, outcome_dir: str) -> DataFrame:
    stored = spark.read.schema(PERSONS).parquet(persons_path)
    managers = spark.read.schema(MANAGERS).parquet(managers_path)
    outcome = B.add_clients(stored, managers, requests)
    return _apply(spark, persons_path, PERSONS, outcome, outcome_dir,
                  lambda a: a.select(F.col("client_id").alias("id"), "name", "manager_id"))


def load_currencies(spark: SparkSession, currencies_path: str, lines: DataFrame,
                    outcome_dir: str) -> DataFrame:
    stored = spark.read.schema(CURRENCIES).parquet(currencies_path)
    outcome = B.add_currencies(stored, lines)
    return _apply(spark, currencies_path, CURRENCIES, outcome, outcome_dir,
                  lambda a: a.select(F.col("currency_id").alias("id"), "name",
                                     F.col("exchange_rate").alias("exchangerate")))


def _seed(t: Tables, root: str, name: str) -> str:
    """Place the landed dimension in the shared folder as the managed table."""
    path = os.path.join(root, name)
    t.read(name).write.parquet(path)
    return path


def manager_bulk_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    root = run_dir(spark, "manager-load")
    managers = _seed(t, root, "managers")
    return load_managers(spark, managers, t.read("manager_requests"),
                         os.path.join(root, "outcomes"))


def client_bulk_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    root = run_dir(spark, "client-load")
    persons = _seed(t, root, "persons")
    managers = _seed(t, root, "managers")
    return load_clients(spark, persons, managers, t.read("client_requests"),
                        os.path.join(root, "outcomes"))


def currency_bulk_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    root = run_dir(spark, "currency-load")
    currencies = _seed(t, root, "currencies")
    return load_currencies(spark, currencies, t.read("currency_lines"),
                           os.path.join(root, "outcomes"))


def source_snapshot_feed(spark: SparkSession, tables_dir: str, feed_dir: str | None = None,
                         snapshot_ts: dt.datetime | None = None) -> DataFrame:
    """Publish one poll of the client table: every row stamped with the poll time.

    Appended to ``feed_dir`` (a folder other jobs read as a stream); the feed
    is never rewritten, so a second poll adds a second full copy.
    """
    ts = snapshot_ts or dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    feed_dir = feed_dir or os.path.join(run_dir(spark, "client-snapshots"), "feed")
    publish_snapshot(Tables(spark, tables_dir).read("persons"), ts, feed_dir)
    return spark.read.parquet(feed_dir).select("id", "name", "manager_id", "snapshot_ts")


def publish_source_snapshots(spark: SparkSession, tables_dir: str, feeds_dir: str | None = None,
                             poll_ts: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Poll the source tables and append each row, as a self-describing record, to its table's own feed.

    The feeds are folders of ``feeds_dir``: ``person``, ``manager``, ``currency`` and
    ``creditsperclient``, whose rows are summed from the ledger.  Returns all that the
    feeds hold, with the name of the feed.
    """
    t = Tables(spark, tables_dir)
    feeds_dir = feeds_dir or run_dir(spark, "source-feeds")
    polled = {"person": (t.read("persons"), "id"), "manager": (t.read("managers"), "id"),
              "currency": (t.read("currencies"), "id"), "creditsperclient": (A.credits_per_client(t.valid()), "client_id")}
    published = []
    for name, (table, key) in polled.items():
        path = os.path.join(feeds_dir, name)
        publish_records(table, name, key, poll_ts, path)
        published.append(spark.read.schema(RECORD).parquet(path).select(F.lit(name).alias("feed"), *RECORD.names))
    return functools.reduce(DataFrame.unionByName, published)


# Reference SQL (DuckDB dialect) for one poll published at 2025-01-01 00:00 UTC.
SOURCE_SNAPSHOT_FEED_SQL = """
SELECT id, name, manager_id, TIMESTAMPTZ '2025-01-01 00:00:00+00' AS snapshot_ts FROM persons
"""
