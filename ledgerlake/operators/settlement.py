"""Which payment repaid which credit: both sides of a client's account laid along one axis of euros.

The client's charges, in order, cover the axis from 0 on without gaps, and so do its
receipts.  A charge is settled by the receipts that lie over the same euros.  The axis is
cut where a charge or receipt is the first of its day (``chunk_days``): within such a
stretch, a sweep over the starts of both sides finds who lies over whom.  So a busy
client's events are never sorted together, and no charge is compared with all receipts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.operators.ledger import CREDIT
from ledgerlake.operators.temporal import CHUNK_DAYS, time_bucket


def _placed(valid: DataFrame, chunk_days: int) -> tuple[DataFrame, DataFrame]:
    """Events with their place ``low`` to ``high`` on the axis, and the start of each side's chunks.

    A side's last chunk is followed by one without a number, which starts where the side ends.
    """
    # One digit less than the widest decimal: adding two places then keeps every decimal.
    exact = T.DecimalType(36, valid.schema["eur"].dataType.scale)
    side = F.when((F.col("kind") == CREDIT) == (F.col("eur") > 0), "charge").otherwise("receipt")
    events = valid.where(F.col("eur") != 0).select(
        "txn_id", "client_id", "ts", side.alias("side"), F.abs("eur").cast(exact).alias("size"),
        time_bucket(F.col("ts"), chunk_days).alias("chunk"))
    upto = Window.partitionBy("client_id", "side").orderBy("chunk").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    chunks = (events.groupBy("client_id", "side", "chunk").agg(F.sum("size").cast(exact).alias("size"))
              .select("client_id", "side", "chunk", F.sum("size").over(upto).cast(exact).alias("end"), "size"))
    starts = chunks.select("client_id", "side", "chunk", (F.col("end") - F.col("size")).cast(exact).alias("start"))
    ends = (chunks.groupBy("client_id", "side").agg(F.max("end").alias("start"))
            .select("client_id", "side", F.lit(None).cast("bigint").alias("chunk"), "start"))
    within = (Window.partitionBy("client_id", "side", "chunk").orderBy("ts", "txn_id")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    high = (F.col("start") + F.sum("size").over(within).cast(exact)).cast(exact)
    placed = (events.join(starts, ["client_id", "side", "chunk"]).withColumn("high", high)
              .withColumn("low", (F.col("high") - F.col("size")).cast(exact)).drop("start", "size"))
    return placed, starts.unionByName(ends)


def _stretches(starts: DataFrame) -> DataFrame:
    """The axis of each client cut at every start: ``begin``, ``end`` and, per side, the chunk that lies there."""
    order = Window.partitionBy("client_id").orderBy("start")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def lying(side: str) -> Column:
        return F.last(F.when(F.col("side") == side, F.struct("side", "chunk")), ignorenulls=True).over(upto)

    cut = starts.select("client_id", F.col("start").alias("begin"), F.lead("start").over(order).alias("end"),
                        F.array(lying("charge"), lying("receipt")).alias("lying"))
    # Sides that start at one point leave an empty stretch; beyond the last start lies nothing.
    return (cut.where(F.col("begin") < F.col("end")).select("client_id", "begin", "end", F.inline("lying"))
            .where(F.col("chunk").isNotNull()))


def settle_credits(valid: DataFrame, chunk_days: int = CHUNK_DAYS) -> DataFrame:
    """Each charge of a client with the receipts that settle it, oldest first, and what is left of either.

    Charges are credits of positive and payments of negative euros, receipts the reverse;
    both are ordered by ``ts``, then ``txn_id``.  One row per charge and receipt that share
    euros, with ``settled_ts``, the later time of the two.  What is left of a charge (open
    debt) or of a receipt (paid ahead) is a row without the other side and without that time.
    ``valid`` is read twice, so it should be a written table.
    """
    placed, starts = _placed(valid, chunk_days)
    parts = (placed.join(_stretches(starts), ["client_id", "side", "chunk"])
             .where((F.col("low") < F.col("end")) & (F.col("high") > F.col("begin")))
             .withColumn("at", F.greatest("low", "begin")))
    order = Window.partitionBy("client_id", "begin").orderBy("at")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def current(side: str) -> Column:
        return F.last(F.when(F.col("side") == side, F.struct("txn_id", "ts")), ignorenulls=True).over(upto).alias(side)

    shared = F.coalesce(F.lead("at").over(order), F.col("end")) - F.col("at")
    both = F.col("charge").isNotNull() & F.col("receipt").isNotNull()
    return (parts.select("client_id", current("charge"), current("receipt"), shared.alias("eur")).where(F.col("eur") > 0)
            .select("client_id", F.col("charge.txn_id").alias("charge_txn_id"), F.col("receipt.txn_id").alias("receipt_txn_id"),
                    F.col("eur").cast("double").alias("eur"),
                    F.when(both, F.greatest("charge.ts", "receipt.ts")).alias("settled_ts")))
