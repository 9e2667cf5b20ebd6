"""Top-1 selections: the largest debtor and the best-earning manager.

Both rank exact decimal sums and break ties by the lowest id.  ``orderBy`` +
``limit(1)`` plans as a per-partition top-1 followed by a merge of one row per
task (``TakeOrderedAndProject``), so no partition ever holds more than its
own candidates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HIGHEST_DEBT = "highestDebt"
HIGHEST_REVENUE = "highestRevenue"


def top_debtor(balances: DataFrame) -> DataFrame:
    """Zero or one row: the smallest balance if strictly negative, lowest id on ties."""
    return (balances.where(F.col("current_balance") < 0)
            .orderBy(F.col("current_balance").asc(), F.col("client_id").asc())
            .limit(1))


def highest_debt(balances: DataFrame) -> DataFrame:
    """The one-row ``mostnegbalance`` result: ``primary_key, client_id, current_balance``."""
    return top_debtor(balances).select(
        F.lit(HIGHEST_DEBT).alias("primary_key"), "client_id",
        F.col("current_balance").cast("double").alias("current_balance"))


def top_earner(revenues: DataFrame) -> DataFrame:
    """Zero or one row: the largest revenue if strictly positive, lowest id on ties."""
    return (revenues.where(F.col("revenue") > 0)
            .orderBy(F.col("revenue").desc(), F.col("manager_id").asc())
            .limit(1))


def top_manager(revenues: DataFrame) -> DataFrame:
    """The one-row ``bestrevenue`` result: ``primary_key, manager_id, revenue``."""
    return top_earner(revenues).select(
        F.lit(HIGHEST_REVENUE).alias("primary_key"), "manager_id",
        F.col("revenue").cast("double").alias("revenue"))


def highest_debt_report(balances: DataFrame, clients: DataFrame) -> DataFrame:
    """The top debtor with its stored name; empty when its id is unknown.

    The debtor is chosen first over all ids, then named: an unknown top id
    does not hand the place to the next debtor.  The one-row side is
    broadcast (its size is one row by construction).
    """
    top = top_debtor(balances)
    return (clients.select(F.col("client_id"), "name")
            .join(F.broadcast(top), "client_id")
            .select("client_id", "name",
                    F.col("current_balance").cast("double").alias("current_balance")))


def top_manager_report(revenues: DataFrame, managers: DataFrame) -> DataFrame:
    """The top manager with its stored name; empty when the id is not a manager."""
    top = top_earner(revenues)
    return (managers.select("manager_id", "name")
            .join(F.broadcast(top), "manager_id")
            .select("manager_id", "name", F.col("revenue").cast("double").alias("revenue")))
