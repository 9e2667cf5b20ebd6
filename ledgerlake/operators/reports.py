"""Reports that combine ledger sums with the client and manager dimensions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.calendar import utc_month
from ledgerlake.operators.aggregates import client_totals_exact
from ledgerlake.operators.dimensions import EURO_ID, EURO_NAME
from ledgerlake.operators.temporal import time_bucket


def _zero(c: str):
    return F.coalesce(F.col(c), F.lit(0)).cast("double").alias(c)



def client_statement(clients_df: DataFrame, valid: DataFrame) -> DataFrame:
    """Every stored client with credits, payments and balance; zeros when inactive.

    Events of ids that are not stored clients are left out.  The per-client
    sums are aggregated before the join, so the join sees one row per client.
    """
    totals = client_totals_exact(valid)
    return (clients_df.select("client_id").join(totals, "client_id", "left")
            .select("client_id", _zero("total_credits"), _zero("total_payments"),
                    _zero("current_balance")))


def debtors_report(balances: DataFrame, clients_df: DataFrame,
                   managers_df: DataFrame) -> DataFrame:
    """Every client in debt with its name, its manager's name and its balance.

    Unknown ids stay in the list with null names.
    """
    debtors = balances.where(F.col("current_balance") < 0)
    m = managers_df.select("manager_id", F.col("name").alias("manager_name"))
    return (debtors.join(clients_df.select("client_id", "name", "manager_id"), "client_id", "left")
            .join(m, "manager_id", "left")
            .select("client_id", "name", "manager_name",
                    F.col("current_balance").cast("double").alias("current_balance")))


def manager_portfolio(managers_df: DataFrame, clients_df: DataFrame,
                      balances: DataFrame) -> DataFrame:
    """Per stored manager: client count, debtor count and combined balance."""
    per_client = (clients_df.where(F.col("manager_id").isNotNull())
                  .select("client_id", "manager_id")
                  .join(balances, "client_id", "left")
                  .withColumn("bal", F.coalesce(F.col("current_balance"), F.lit(0))))
    sums = per_client.groupBy("manager_id").agg(
        F.count(F.lit(1)).alias("clients"),
        F.count(F.when(F.col("bal") < 0, F.lit(1))).alias("debtors"),
        F.sum("bal").alias("total_balance"))
    return (managers_df.select("manager_id", "name").join(sums, "manager_id", "left")
            .select("manager_id", "name",
                    F.coalesce(F.col("clients"), F.lit(0)).cast("bigint").alias("clients"),
                    F.coalesce(F.col("debtors"), F.lit(0)).cast("bigint").alias("debtors"),
                    _zero("total_balance")))


def currency_lookup(currencies_df: DataFrame) -> DataFrame:
    """Stored currencies by exact name, with the built-in euro when none is stored.

    Should two stored rows share a name, the lowest id is used, so a lookup
    never repeats an event.
    """
    stored = (currencies_df.groupBy("name")
              .agg(F.min_by(F.struct("currency_id", "exchange_rate"), "currency_id").alias("c"))
              .select("name", F.col("c.currency_id").alias("currency_id"),
                      F.col("c.exchange_rate").alias("stored_rate")))
    spark = currencies_df.sparkSession
    euro = spark.createDataFrame([(EURO_NAME, EURO_ID, 1.0)],
                                 "name string, currency_id bigint, stored_rate double")
    return stored.unionByName(euro.join(stored.select("name"), "name", "left_anti"))


def enrich_transactions(valid: DataFrame, clients_df: DataFrame,
                        currencies_df: DataFrame) -> DataFrame:
    """Each valid event with its client's current manager and its stored currency.

    For comparing with the manager and rate frozen into the event.  Both
    lookups are left joins on unique keys: rows are never dropped or repeated.
    """
    cm = clients_df.select("client_id", F.col("manager_id").alias("client_manager_id"))
    lookup = currency_lookup(currencies_df).withColumnRenamed("name", "currency_name")
    return (valid.select("txn_id", "client_id", "currency_name")
            .join(cm, "client_id", "left")
            .join(lookup, "currency_name", "left")
            .select("txn_id", "client_id", "client_manager_id", "currency_name",
                    "currency_id", "stored_rate"))


def enrich_transactions_as_of(valid: DataFrame, history: DataFrame, newest: Column, bucket_days: int = 30) -> DataFrame:
    """Each valid event with its client's name and manager valid at the event's own time.

    ``history`` as from ``client_history``; ``newest`` is the time of the newest event.  A
    version is copied to each stretch of ``bucket_days`` in which it was valid, and events
    meet versions by client and stretch, so a busy client's events are spread over many
    tasks.  Versions don't overlap: an event meets one at most.  Events from before the
    client was first seen have nulls.
    """
    versions = (history.withColumn("bucket", F.explode(F.sequence(
                    time_bucket(F.col("valid_from"), bucket_days),
                    time_bucket(F.greatest("valid_from", F.coalesce("valid_to", newest)), bucket_days))))
                .select(F.col("client_id").alias("of"), "bucket", F.col("name").alias("client_name"),
                        F.col("manager_id").alias("client_manager_id"), "valid_from", "valid_to"))
    events = valid.select("txn_id", "client_id", "ts", time_bucket(F.col("ts"), bucket_days).alias("at"))
    then = ((F.col("client_id") == F.col("of")) & (F.col("at") == F.col("bucket")) & (F.col("ts") >= F.col("valid_from"))
            & (F.col("valid_to").isNull() | (F.col("ts") < F.col("valid_to"))))
    return (events.join(versions, then, "left")
            .select("txn_id", "client_id", "ts", "client_name", "client_manager_id", "valid_from"))


def currency_exposure(valid: DataFrame, currencies_df: DataFrame) -> DataFrame:
    """Euro credits and payments per currency name as sent, and whether it is stored.

    Names are exact text (``dollar`` and ``Dollar`` are two currencies); the
    built-in euro counts as known.  One row per name seen on a valid event
    (a null name is its own row).
    """
    eur = F.col("eur")
    per_name = (valid.groupBy("currency_name")
                .agg(F.count(F.lit(1)).alias("events"),
                     F.sum(F.when(F.col("kind") == "credit", eur)).alias("credits"),
                     F.sum(F.when(F.col("kind") == "payment", eur)).alias("payments")))
    known = currency_lookup(currencies_df).select(F.col("name").alias("currency_name"),
                                                  F.lit(True).alias("_known"))
    return (per_name.join(known, "currency_name", "left")
            .select("currency_name", F.col("events").cast("bigint").alias("events"),
                    _zero("credits").alias("credits_eur"), _zero("payments").alias("payments_eur"),
                    F.coalesce(F.col("_known"), F.lit(False)).alias("known")))


def rate_drift(valid: DataFrame, currencies_df: DataFrame) -> DataFrame:
    """Valid events whose frozen rate is not the stored rate of the currency they name.

    Stored rates are 32-bit floats widened to double, events carry the short
    decimal form, so the event rate is first rounded to the nearest 32-bit
    float: equal rates then compare equal exactly.  Events naming a currency
    that is not stored are not listed (see ``currency_exposure``).
    """
    lookup = currency_lookup(currencies_df).withColumnRenamed("name", "currency_name")
    as_float = F.col("exchange_rate").cast("float").cast("double")
    return (valid.select("txn_id", "client_id", "ts", "currency_name", "exchange_rate")
            .join(lookup, "currency_name")
            .where(as_float != F.col("stored_rate"))
            .select("txn_id", "client_id", "ts", "currency_name",
                    F.col("exchange_rate").cast("double").alias("event_rate"), "stored_rate"))


def manager_revenue_by_window(valid: DataFrame, days: int = 30) -> DataFrame:
    """Payment revenue per manager (as frozen on the event) per epoch-aligned window."""
    w = F.window("ts", f"{days} days")
    return (valid.where((F.col("kind") == "payment") & F.col("manager_id").isNotNull())
            .groupBy("manager_id", w.alias("w")).agg(F.sum("eur").alias("revenue"))
            .select("manager_id", F.col("w.start").alias("window_start"),
                    F.col("revenue").cast("double").alias("revenue")))


def client_activity_by_month(valid: DataFrame) -> DataFrame:
    """Per client and calendar month (UTC): event count, euro credits and payments."""
    eur = F.col("eur")
    month = utc_month(F.col("ts"))
    return (valid.groupBy("client_id", month.alias("month"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.sum(F.when(F.col("kind") == "credit", eur)).alias("credits"),
                 F.sum(F.when(F.col("kind") == "payment", eur)).alias("payments"))
            .select("client_id", "month", F.col("events").cast("bigint").alias("events"),
                    _zero("credits").alias("credits_eur"), _zero("payments").alias("payments_eur")))


def manager_mismatches(valid: DataFrame, clients_df: DataFrame) -> DataFrame:
    """Events whose frozen manager differs from the client's stored manager.

    Grouped per ``client_id, event_manager_id, stored_manager_id`` (null-safe
    difference; no manager on either side counts as null) with the number of
    such events and their euro payments: the revenue credited to another
    manager than the client's current one.  Events of unknown clients are
    left out.  Aggregated per client before the join, so the join sees one
    row per (client, event manager).
    """
    per = (valid.groupBy("client_id", F.col("manager_id").alias("event_manager_id"))
           .agg(F.count(F.lit(1)).alias("events"),
                F.sum(F.when(F.col("kind") == "payment", F.col("eur"))).alias("payments")))
    stored = clients_df.select("client_id", F.col("manager_id").alias("stored_manager_id"))
    return (per.join(stored, "client_id")
            .where(~F.col("event_manager_id").eqNullSafe(F.col("stored_manager_id")))
            .select("client_id", "event_manager_id", "stored_manager_id",
                    F.col("events").cast("bigint").alias("events"),
                    _zero("payments").alias("payments_eur")))
