"""Reconciliation: recompute totals from the ledger and compare with stored results.

Metrics are long rows ``metric, key, value`` so that global, per-client and
per-manager figures travel through one full outer join on ``(metric, key)``
(a shuffle on the pair, no per-metric job).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators import aggregates as A
from ledgerlake.operators import ranking as R

DIFFERS = "differs"
MISSING = "missing"
UNEXPECTED = "unexpected"


def _long(df: DataFrame, metric: str, key: str, value: str) -> DataFrame:
    return df.select(F.lit(metric).alias("metric"), F.col(key).cast("string").alias("key"),
                     F.col(value).cast("double").alias("value"))


def summed(valid: DataFrame) -> DataFrame:
    """Valid events with their exact euros summed by kind, client and manager: all that ``expected_metrics`` needs."""
    return valid.groupBy("kind", "client_id", "manager_id").agg(F.sum("eur").alias("eur"), F.sum("signed_eur").alias("signed_eur"))


def expected_metrics(valid: DataFrame) -> DataFrame:
    """All figures, from valid events or their sums; it is read several times, so it should be a written table."""
    totals = A.client_totals(valid)
    return (_long(A.total_results(valid), "total", "aggregate", "value")
            .unionByName(_long(totals.where(F.col("total_credits").isNotNull()),
                               "client_credits", "client_id", "total_credits"))
            .unionByName(_long(totals.where(F.col("total_payments").isNotNull()),
                               "client_payments", "client_id", "total_payments"))
            .unionByName(_long(totals, "client_balance", "client_id", "current_balance"))
            .unionByName(_long(R.top_manager(A.revenue_exact(valid)), "best_revenue", "manager_id",
                               "revenue")))


def stored_metrics(totals: DataFrame, balances: DataFrame, credits: DataFrame,
                   payments: DataFrame, best_revenue: DataFrame) -> DataFrame:
    return (_long(totals, "total", "aggregate", "value")
           .unionByName(_long(credits, "client_credits", "client_id", "total_credits"))
           .unionByName(_long(payments, "client_payments", "client_id", "total_payments"))
           .unionByName(_long(balances, "client_balance", "client_id", "current_balance"))
            .unionByName(_long(best_revenue, "best_revenue", "manager_id", "revenue")))


def _status(limit: Column) -> Column:
    """How ``expected`` and ``actual`` disagree; null where they agree."""
    return (F.when(F.col("actual").isNull(), F.lit(MISSING))
            .when(F.col("expected").isNull(), F.lit(UNEXPECTED))
            .when(F.abs(F.col("expected") - F.col("actual")) > limit, F.lit(DIFFERS)))


def reconcile(expected: DataFrame, stored: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """``metric, key, expected, actual, status`` for every figure that disagrees.

    ``tolerance`` is relative for figures above 1.  A figure that only one side has
    is ``missing`` or ``unexpected``; an empty stored table so gives all of its
    figures as missing.
    """
    both = (expected.withColumnRenamed("value", "expected")
            .join(stored.withColumnRenamed("value", "actual"), ["metric", "key"], "full_outer"))
    limit = F.lit(tolerance) * F.greatest(F.lit(1.0), F.abs(F.col("expected")))
    return (both.select("metric", "key", "expected", "actual", _status(limit).alias("status"))
            .where(F.col("status").isNotNull()))


def reconcile_manager_revenue(revenue: DataFrame, stored: DataFrame, euros: float = 0.01) -> DataFrame:
    """Managers whose stored revenue is not that of the ledger, by more than ``euros``.

    Both sides have ``manager_id`` and an exact ``revenue``.
    """
    both = (revenue.withColumnRenamed("revenue", "expected")
            .join(stored.withColumnRenamed("revenue", "actual"), "manager_id", "full_outer"))
    limit = F.lit(str(euros)).cast("decimal(10,6)")
    return (both.withColumn("status", _status(limit)).where(F.col("status").isNotNull())
            .select("manager_id", F.col("expected").cast("double").alias("expected"),
                    F.col("actual").cast("double").alias("actual"), "status"))
