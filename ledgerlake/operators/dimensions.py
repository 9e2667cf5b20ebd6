"""Clients, managers and currencies: listings, lookups and polled feeds.

Feeds re-publish a whole table on every poll, so a client appears once per
poll.  ``first_versions`` and ``latest_versions`` reduce a feed to one row per
id with ``min_by`` / ``max_by`` aggregates (map-side partial, no sort, no
per-id window), which stays cheap however many polls an id has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions import envelope as E
from ledgerlake.functions import json_fields as J
from ledgerlake.functions.names import trim_control

EURO_ID = 0
EURO_NAME = "euro"


# --- stored tables ----------------------------------------------------------

def clients(persons: DataFrame) -> DataFrame:
    return persons.select(F.col("id").alias("client_id"), "name", "manager_id")


def managers(managers_table: DataFrame) -> DataFrame:
    return managers_table.select(F.col("id").alias("manager_id"), "name")


def currencies(currencies_table: DataFrame) -> DataFrame:
    return currencies_table.select(F.col("id").cast("bigint").alias("currency_id"), "name",
                                   F.col("exchangerate").alias("exchange_rate"))


def list_clients(clients_df: DataFrame) -> DataFrame:
    """Stored clients without their manager, names exactly as stored."""
    return clients_df.select("client_id", "name")


def list_managers(managers_df: DataFrame) -> DataFrame:
    return managers_df.select("manager_id", "name")


def list_currencies(currencies_df: DataFrame) -> DataFrame:
    """Stored currencies; the built-in euro is not stored and not listed."""
    return currencies_df.select("name", "exchange_rate")


def resolve_client_manager(clients_df: DataFrame, managers_df: DataFrame) -> DataFrame:
    """Each client with its manager's name; null when none or unknown.

    Managers are a small dimension, but its size is not assumed: the planner
    broadcasts it when its statistics are under the broadcast threshold and
    otherwise sort-merges.  A left join on a unique key never drops or
    repeats clients.
    """
    m = managers_df.select("manager_id", F.col("name").alias("manager_name"))
    return clients_df.join(m, "manager_id", "left").select(
        "client_id", "name", "manager_id", "manager_name")


def currencies_with_default(currencies_df: DataFrame) -> DataFrame:
    """Stored currencies plus the built-in euro (id 0, rate 1), distinct by id.

    A stored id 0 is replaced by the euro row; a stored currency named
    ``euro`` under another id stays.
    """
    spark = currencies_df.sparkSession
    euro = spark.createDataFrame([(EURO_ID, EURO_NAME, 1.0)],
                                 "currency_id bigint, name string, exchange_rate double")
    return (currencies_df.where(F.col("currency_id") != EURO_ID)
            .select("currency_id", "name", "exchange_rate")
            .unionByName(euro))


# --- polled feeds -------------------------------------------------------------

def extract_long_field(feed: DataFrame, field: str = "id") -> DataFrame:
    """``feed_offset`` and the integer ``field`` from the payload, else the top level."""
    return E.opened(feed).select("feed_offset", E.envelope_id(field).alias(field))


def decode_client_feed(feed: DataFrame) -> DataFrame:
    """Client feed rows as ``feed_offset, poll_ts, id, name, manager_id``.

    The payload is an object or a string holding one; the schema part of the
    envelope is not used.  Missing members give null.
    """
    payload = F.col("_payload")
    return E.opened(feed).select(
        "feed_offset", "poll_ts",
        J.integer_value(J.member(payload, "id")).alias("id"),
        J.string_value(J.member(payload, "name")).alias("name"),
        J.integer_value(J.member(payload, "manager_id")).alias("manager_id"))


def _identified(feed: DataFrame, id_col: str, *fields: Column) -> DataFrame:
    """``feed_offset``, ``poll_ts`` and ``fields`` of each opened envelope that has the field ``id_col``.

    The fields come out of a generator, as no filter is pushed below one: there it would
    parse every envelope again, once for each place that reads it.
    """
    return (E.opened(feed).select("feed_offset", "poll_ts", F.inline(F.array(F.struct(*fields))))
            .where(F.col(id_col).isNotNull()))


def client_snapshots(feed: DataFrame) -> DataFrame:
    """Decoded client feed with the id rule of the feed consumers.

    Client id is the payload ``id``, else the top-level ``id``; rows with
    neither are dropped.
    """
    payload = F.col("_payload")
    return _identified(
        feed, "client_id", E.envelope_id().alias("client_id"),
        J.string_value(J.member(payload, "name")).alias("name"),
        J.integer_value(J.member(payload, "manager_id")).alias("manager_id"))


def currency_snapshots(feed: DataFrame) -> DataFrame:
    """Decoded currency feed: ``feed_offset, poll_ts, currency_id, name, exchange_rate``.

    The currency id is the payload's ``id``; rows whose payload has none are
    skipped.
    """
    payload = F.col("_payload")
    return _identified(
        feed, "currency_id", J.integer_value(J.member(payload, "id")).alias("currency_id"),
        J.string_value(J.member(payload, "name")).alias("name"),
        F.try_variant_get(J.member(payload, "exchangerate"), "$", "double").alias("exchange_rate"))


def _versions(snapshots: DataFrame, id_col: str, cols: list[str], pick) -> DataFrame:
    order = F.struct("poll_ts", "feed_offset")
    row = F.struct(*cols, "poll_ts")
    return (snapshots.groupBy(id_col).agg(pick(row, order).alias("r"))
            .select(id_col, *[F.col(f"r.{c}").alias(c) for c in cols + ["poll_ts"]]))


def first_versions(snapshots: DataFrame, id_col: str, cols: list[str]) -> DataFrame:
    """Per id, the row with the smallest ``(poll_ts, feed_offset)``, plus its ``poll_ts``."""
    return _versions(snapshots, id_col, cols, F.min_by)


def latest_versions(snapshots: DataFrame, id_col: str, cols: list[str]) -> DataFrame:
    """Per id, the row with the largest ``(poll_ts, feed_offset)``: what an upsert leaves."""
    return _versions(snapshots, id_col, cols, F.max_by)


def client_dimension(feed: DataFrame) -> DataFrame:
    """The client dimension built from the feed: first version of each client."""
    return (first_versions(client_snapshots(feed), "client_id", ["name", "manager_id"])
            .withColumnRenamed("poll_ts", "first_seen"))


def currency_dimension(feed: DataFrame) -> DataFrame:
    """First version of each currency from the feed, plus the built-in euro."""
    first = first_versions(currency_snapshots(feed), "currency_id", ["name", "exchange_rate"])
    return currencies_with_default(first.drop("poll_ts"))


def changelog_latest(snapshots: DataFrame, id_col: str, cols: list[str]) -> DataFrame:
    """The table an upsert sink leaves behind: the last version per id wins."""
    return latest_versions(snapshots, id_col, cols).drop("poll_ts")


def client_renames(feed: DataFrame) -> DataFrame:
    """Clients whose name changed across polls, with first and latest name.

    ``changes`` counts rows whose name differs (null-safe) from the previous
    row of that client.  A client's feed rows number one per poll, so the
    per-client window is bounded by the poll count, not by client activity.
    """
    snaps = client_snapshots(feed).select("client_id", "poll_ts", "feed_offset", "name")
    w = Window.partitionBy("client_id").orderBy("poll_ts", "feed_offset")
    prev_name = F.lag("name").over(w)
    first_row = F.lag("feed_offset").over(w).isNull()
    flagged = snaps.select(
        "client_id", "poll_ts", "feed_offset", "name",
        F.when(first_row, F.lit(0))
        .when(prev_name.eqNullSafe(F.col("name")), F.lit(0))
        .otherwise(F.lit(1)).alias("changed"))
    order = F.struct("poll_ts", "feed_offset")
    return (flagged.groupBy("client_id")
            .agg(F.min_by("name", order).alias("first_name"),
                 F.max_by("name", order).alias("last_name"),
                 F.sum("changed").cast("bigint").alias("changes"))
            .where(F.col("changes") > 0))


def client_history(feed: DataFrame) -> DataFrame:
    """Every version of each client with the time from and to which it was valid.

    A version is a run of successive feed rows with the same name and manager; the
    current one has no ``valid_to``.  A client has one row per poll, so its window
    is bounded by the number of polls.
    """
    by_client = Window.partitionBy("client_id").orderBy("poll_ts", "feed_offset")
    state = F.struct("name", "manager_id")
    before = F.lag(state).over(by_client)
    starts = (client_snapshots(feed).withColumn("starts", before.isNull() | ~before.eqNullSafe(state))
              .where("starts"))
    return starts.select("feed_offset", "client_id", "name", "manager_id", F.col("poll_ts").alias("valid_from"),
                         F.lead("poll_ts").over(by_client).alias("valid_to"))


def merge_duplicate_clients(clients: DataFrame, balances: DataFrame) -> DataFrame:
    """Clients whose names differ only in case and white space as one, with their joint balance.

    Null and blank names match nothing.  ``balances`` holds exact ``current_balance``.
    """
    typed = F.lower(trim_control(F.regexp_replace("name", r"[\x00-\x20]+", " ")))
    name = F.when(typed != "", typed)
    alone = F.when(name.isNull(), F.col("client_id"))
    return (clients.join(balances, "client_id", "left").groupBy(name.alias("name"), alone.alias("alone"))
            .agg(F.min("client_id").alias("client_id"), F.count(F.lit(1)).alias("merged_ids"),
                 F.coalesce(F.sum("current_balance").cast("double"), F.lit(0.0)).alias("current_balance"))
            .select("client_id", "merged_ids", "current_balance"))
