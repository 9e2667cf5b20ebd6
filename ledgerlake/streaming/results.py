"""Streams that keep the eight result tables current from the ledger stream.

=====================  ===================================  ==================
table                  key                                  how it is kept
=====================  ===================================  ==================
creditsperclient       client_id                            stateful sums,
paymentsperclient      client_id                            ``update`` mode:
balanceperclient       client_id                            changed keys only
totalresults           aggregate                            global sums
windowedcreditperclient client_id                           per-record late
                                                            rule, see below
nopayments             client_id                            recomputed for the
                                                            keys a batch moves
mostnegbalance         primary_key (``highestDebt``)        top-1 per batch
bestrevenue            primary_key (``highestRevenue``)     top-1 per batch
=====================  ===================================  ==================

Every write is an absolute value keyed upsert (see ``result_tables``), so a
batch replayed after a restart from its checkpoint changes nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerlake.operators import aggregates as A
from ledgerlake.operators import ledger as L
from ledgerlake.operators import ranking as R
from ledgerlake.streaming.bills import BILL_SCHEMA
from ledgerlake.streaming.ingest import exact_eur
from ledgerlake.streaming.result_tables import KeyedTable

D = T.DoubleType()
LONG = T.LongType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in cols])


def result_tables(root: str) -> dict[str, KeyedTable]:
    """The eight keyed result tables under ``root``."""
    def p(name: str) -> str:
        return os.path.join(root, name)

    return {
        "creditsperclient": KeyedTable(p("creditsperclient"),
                                       _schema(("client_id", LONG), ("total_credits", D)), ["client_id"]),
        "paymentsperclient": KeyedTable(p("paymentsperclient"),
                                        _schema(("client_id", LONG), ("total_payments", D)), ["client_id"]),
        "balanceperclient": KeyedTable(p("balanceperclient"),
                                       _schema(("client_id", LONG), ("current_balance", D)), ["client_id"]),
        "totalresults": KeyedTable(p("totalresults"),
                                   _schema(("aggregate", T.StringType()), ("value", D)), ["aggregate"]),
        "windowedcreditperclient": KeyedTable(p("windowedcreditperclient"), BILL_SCHEMA,
                                              ["client_id"], newer=["window_start"]),
        "nopayments": KeyedTable(p("nopayments"),
                                 _schema(("client_id", LONG), ("paid", T.BooleanType())), ["client_id"]),
        "mostnegbalance": KeyedTable(p("mostnegbalance"),
                                     _schema(("primary_key", T.StringType()), ("client_id", LONG),
                                             ("current_balance", D)), ["primary_key"]),
        "bestrevenue": KeyedTable(p("bestrevenue"),
                                  _schema(("primary_key", T.StringType()), ("manager_id", LONG),
                                          ("revenue", D)), ["primary_key"]),
    }


def _start(df: DataFrame, fn, checkpoint: str, mode: str, available_now: bool) -> StreamingQuery:
    w = (df.writeStream.outputMode(mode).foreachBatch(fn)
         .option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w
    return w.start()


# --- per-client totals ----------------------------------------------------------

def start_client_totals(ledger_stream: DataFrame, tables: dict[str, KeyedTable],
                        checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep creditsperclient, paymentsperclient and balanceperclient current."""
    sums = A.client_totals_exact(exact_eur(ledger_stream))

    def write(batch: DataFrame, batch_id: int) -> None:
        # One computed batch feeds three tables: keep it instead of re-running
        # the stateful plan three times.
        b = batch.select("client_id", *[F.col(c).cast("double").alias(c) for c in
                                        ("total_credits", "total_payments", "current_balance")])
        b = b.persist()
        try:
            tag = f"totals-{batch_id:012d}"
            tables["creditsperclient"].apply(b.where(F.col("total_credits").isNotNull()), tag)
            tables["paymentsperclient"].apply(b.where(F.col("total_payments").isNotNull()), tag)
            tables["balanceperclient"].apply(b, tag)
        finally:
            b.unpersist()

    return _start(sums, write, checkpoint, "update", available_now)


def client_totals_table(spark: SparkSession, tables: dict[str, KeyedTable]) -> DataFrame:
    """The three per-client tables joined on client id."""
    c = tables["creditsperclient"].read(spark)
    p = tables["paymentsperclient"].read(spark)
    b = tables["balanceperclient"].read(spark)
    return (b.join(c, "client_id", "left").join(p, "client_id", "left")
            .select("client_id", "total_credits", "total_payments", "current_balance"))


# --- portfolio totals -------------------------------------------------------------

def start_total_results(ledger_stream: DataFrame, tables: dict[str, KeyedTable],
                        checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep totalresults current (one global aggregate, three labelled rows)."""
    eur = F.col("eur")
    sums = exact_eur(ledger_stream).agg(
        F.sum(F.when(F.col("kind") == L.CREDIT, eur)).alias("allCredits"),
        F.sum(F.when(F.col("kind") == L.PAYMENT, eur)).alias("allPayments"),
        F.sum("signed_eur").alias("allBalances"))

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = (batch.select(*[F.col(c).cast("double").alias(c) for c in A.TOTAL_LABELS])
                .unpivot([], list(A.TOTAL_LABELS), "aggregate", "value")
                .where(F.col("value").isNotNull()))
        tables["totalresults"].apply(rows, f"totals-{batch_id:012d}")

    return _start(sums, write, checkpoint, "complete", available_now)


# --- one-row leaders --------------------------------------------------------------

def start_highest_debt(ledger_stream: DataFrame, tables: dict[str, KeyedTable],
                       checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep mostnegbalance current; its row is deleted while nobody owes.

    The balance state holds one row per client; each batch ranks the whole
    state (``complete`` mode), so the leader is the true minimum, not the
    last client that changed.
    """
    balances = A.balances_exact(exact_eur(ledger_stream))
    table = tables["mostnegbalance"]

    def write(batch: DataFrame, batch_id: int) -> None:
        top = R.highest_debt(batch)
        key = batch.sparkSession.createDataFrame([(R.HIGHEST_DEBT,)], "primary_key string")
        gone = key.join(top.select("primary_key"), "primary_key", "left_anti")
        table.apply(top, f"debt-{batch_id:012d}", deletes=gone)

    return _start(balances, write, checkpoint, "complete", available_now)


def start_best_revenue(ledger_stream: DataFrame, tables: dict[str, KeyedTable],
                       checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep bestrevenue current: the manager with the largest positive revenue."""
    revenue = A.revenue_exact(exact_eur(ledger_stream))
    table = tables["bestrevenue"]

    def write(batch: DataFrame, batch_id: int) -> None:
        top = R.top_manager(batch)
        key = batch.sparkSession.createDataFrame([(R.HIGHEST_REVENUE,)], "primary_key string")
        gone = key.join(top.select("primary_key"), "primary_key", "left_anti")
        table.apply(top, f"revenue-{batch_id:012d}", deletes=gone)

    return _start(revenue, write, checkpoint, "complete", available_now)
