"""Sums over the euro ledger: per client, per manager, per window, portfolio.

All sums run on exact decimals (``eur`` is ``amount * rate`` without
rounding) and are cast to double only on output.  Every aggregation is a
partial (map-side) aggregate followed by one small exchange on its key, so a
client or manager holding a third of all records costs one pre-aggregated row
per task, not a hot partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.operators.ledger import CREDIT, PAYMENT, credits, payments

DAY_SECONDS = 86_400
BILL_WINDOW_DAYS = 30


def _double(c, name):
    return F.col(c).cast("double").alias(name) if isinstance(c, str) else c.cast("double").alias(name)


# --- per client -------------------------------------------------------------

def client_totals_exact(valid: DataFrame) -> DataFrame:
    """``client_id, total_credits, total_payments, current_balance`` as decimals.

    One pass with conditional sums; a total is null when the client has no
    event of that kind.
    """
    eur = F.col("eur")
    return (valid.groupBy("client_id")
            .agg(F.sum(F.when(F.col("kind") == CREDIT, eur)).alias("total_credits"),
                 F.sum(F.when(F.col("kind") == PAYMENT, eur)).alias("total_payments"),
                 F.sum("signed_eur").alias("current_balance")))


def client_totals(valid: DataFrame) -> DataFrame:
    """The three per-client results side by side, as double."""
    t = client_totals_exact(valid)
    return t.select("client_id", _double("total_credits", "total_credits"),
                    _double("total_payments", "total_payments"),
                    _double("current_balance", "current_balance"))


def credits_per_client(valid: DataFrame) -> DataFrame:
    """All-time euro credits per client id; clients without credits have no row."""
    return (credits(valid).groupBy("client_id")
            .agg(F.sum("eur").cast("double").alias("total_credits")))


def payments_per_client(valid: DataFrame) -> DataFrame:
    """All-time euro payments per client id; clients without payments have no row."""
    return (payments(valid).groupBy("client_id")
            .agg(F.sum("eur").cast("double").alias("total_payments")))


def balances_exact(valid: DataFrame) -> DataFrame:
    """``client_id, current_balance`` (payments minus credits) as exact decimals."""
    return valid.groupBy("client_id").agg(F.sum("signed_eur").alias("current_balance"))


def balance_per_client(valid: DataFrame) -> DataFrame:
    """Each client's balance in euros; debt is negative."""
    return balances_exact(valid).select("client_id", _double("current_balance", "current_balance"))


def clients_in_debt(balances: DataFrame) -> DataFrame:
    """Clients whose balance is strictly below zero (a zero balance is no debt)."""
    return (balances.where(F.col("current_balance") < 0)
            .select("client_id", _double("current_balance", "current_balance")))


# --- portfolio --------------------------------------------------------------

TOTAL_LABELS = ("allCredits", "allPayments", "allBalances")


def total_results(valid: DataFrame) -> DataFrame:
    """Portfolio totals as labelled rows ``aggregate, value``.

    One global pass with three conditional sums, then unpivoted.  A label has
    no row when nothing feeds it (no credits: no ``allCredits``).
    """
    eur = F.col("eur")
    sums = valid.agg(
        F.sum(F.when(F.col("kind") == CREDIT, eur)).cast("double").alias("allCredits"),
        F.sum(F.when(F.col("kind") == PAYMENT, eur)).cast("double").alias("allPayments"),
        F.sum("signed_eur").cast("double").alias("allBalances"))
    return (sums.unpivot([], list(TOTAL_LABELS), "aggregate", "value")
            .where(F.col("value").isNotNull()))


def lookup_total(totals: DataFrame, label: str) -> DataFrame:
    """One labelled total, or 0.0 when the label has no row (exact, case-sensitive)."""
    return (totals.where(F.col("aggregate") == F.lit(label))
            .agg(F.coalesce(F.max("value"), F.lit(0.0)).alias("value")))


# --- per manager ------------------------------------------------------------

def revenue_exact(valid: DataFrame) -> DataFrame:
    """``manager_id, revenue``: payment euros by the manager frozen on the event.

    Payments without a manager (absent, null or 0) are left out; credits
    never count.
    """
    return (payments(valid).where(F.col("manager_id").isNotNull())
            .groupBy("manager_id").agg(F.sum("eur").alias("revenue")))


def revenue_per_manager(valid: DataFrame) -> DataFrame:
    return revenue_exact(valid).select("manager_id", _double("revenue", "revenue"))


# --- 30-day windows ---------------------------------------------------------

def credits_per_window_exact(valid: DataFrame, days: int = BILL_WINDOW_DAYS) -> DataFrame:
    w = F.window("ts", f"{days} days")
    return (credits(valid).groupBy("client_id", w.alias("w"))
            .agg(F.sum("eur").alias("total_credits"))
            .select("client_id", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "total_credits"))


def credits_per_window(valid: DataFrame, days: int = BILL_WINDOW_DAYS) -> DataFrame:
    """Euro credits per client per epoch-aligned, half-open tumbling window."""
    t = credits_per_window_exact(valid, days)
    return t.select("client_id", "window_start", "window_end",
                    _double("total_credits", "total_credits"))


def latest_window(windows: DataFrame, total_col: str = "total_credits") -> DataFrame:
    """Per client, its most recent window and that window's total."""
    latest = F.max_by(F.struct("window_start", total_col), "window_start")
    return (windows.groupBy("client_id").agg(latest.alias("b"))
            .select("client_id", F.col("b.window_start").alias("window_start"),
                    F.col(f"b.{total_col}").alias("total_credits_lastmonth")))


def bill_per_client(valid: DataFrame, days: int = BILL_WINDOW_DAYS) -> DataFrame:
    """Each client's bill: credits of their latest non-empty window, however old.

    Payments never reduce it.
    """
    bills = latest_window(credits_per_window_exact(valid, days))
    return bills.select("client_id", "window_start",
                        _double("total_credits_lastmonth", "total_credits_lastmonth"))


def bills_exact(valid: DataFrame, days: int = BILL_WINDOW_DAYS) -> DataFrame:
    """Per client: latest window and its exact credit sum (``total_credits_lastmonth``)."""
    return latest_window(credits_per_window_exact(valid, days))


def stale_bills(bills: DataFrame, days: int = BILL_WINDOW_DAYS) -> DataFrame:
    """Bills with their age: windows between the bill's window and the newest one.

    ``bills`` as from ``bills_exact``.  The newest window holds the largest
    credit ``ts``, which is the latest of the clients' latest windows: a
    scalar subquery over the (small, one row per client) bills, evaluated
    once, not a join.  Callers that start from the events should
    materialise the bills first, so the subquery does not recompute them.
    """
    width = days * DAY_SECONDS
    newest = bills.select(F.floor(F.unix_seconds(F.max("window_start")) / F.lit(width))).scalar()
    behind = (newest - F.floor(F.unix_seconds(F.col("window_start")) / F.lit(width))).cast("bigint")
    return bills.select("client_id", "window_start",
                        _double("total_credits_lastmonth", "total_credits_lastmonth"),
                        behind.alias("windows_behind"))


# --- age of debt ------------------------------------------------------------

def debt_aging(valid: DataFrame, newest: Column) -> DataFrame:
    """How old each client's debt is at ``newest``, when payments settle the oldest credits first.

    What is still owed then lies in the newest credits.  So the debt younger than
    some age is the smaller of the debt and the credits younger than that age, and
    three sums per client tell all parts; no client's credits need to be sorted.
    Debt that no credit covers (after negative payments) counts as ``older``.
    """
    granted = F.when((F.col("kind") == CREDIT) & (F.col("eur") > 0), F.col("eur"))

    def within(days: int) -> Column:
        young = F.col("ts") >= newest - F.expr(f"INTERVAL {days} DAYS")
        return F.coalesce(F.sum(F.when(young, granted)), F.lit(0))

    sums = (valid.groupBy("client_id")
            .agg((-F.sum("signed_eur")).alias("debt"), within(30).alias("in_30"), within(60).alias("in_60"))
            .where(F.col("debt") > 0))
    in_30, in_60 = F.least("debt", "in_30"), F.least("debt", "in_60")
    return sums.select("client_id", *[c.cast("double").alias(n) for n, c in (
        ("debt", F.col("debt")), ("up_to_30", in_30), ("up_to_60", in_60 - in_30), ("older", F.col("debt") - in_60))])


# --- handovers --------------------------------------------------------------

def manager_handover_dates(valid: DataFrame) -> DataFrame:
    """The first event under each manager, for clients whose events name several managers."""
    first = (valid.where(F.col("manager_id").isNotNull()).groupBy("client_id", "manager_id")
             .agg(F.min(F.struct("ts", "txn_id")).alias("first")))
    # One row per client and manager by now, so no client is a large window.
    managers = F.count(F.lit(1)).over(Window.partitionBy("client_id"))
    return (first.withColumn("managers", managers).where(F.col("managers") > 1)
            .select("client_id", "manager_id", F.col("first.ts").alias("first_ts"),
                    F.col("first.txn_id").alias("first_txn_id")))
