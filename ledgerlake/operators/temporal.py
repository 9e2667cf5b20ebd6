"""Event-time operators: look-back windows, interval joins and running totals.

Two techniques keep these linear and skew-proof at any scale:

- **Bucketed interval join.**  A snapshot at ``t`` matches payments in
  ``[t - d, t + d]``.  Time is cut into buckets of ``2d``; each snapshot sits
  in one and each payment is copied to the (at most two) buckets its range
  touches, so the join is an equi-join on ``(client_id, bucket)`` plus the
  exact range test.  No pair is produced twice and no client's whole
  history is compared with all of its snapshots.  Unmatched snapshots are
  found from per-bucket payment extremes, not from the pairs.
- **Chunked running sums.**  A running total per client ordered by time is a
  prefix sum.  Rows are cut into ``(key, time chunk)`` pieces; chunk totals
  (one row per piece) give each piece its starting offset through a small
  window over pieces; the in-piece running sum plus the offset is the
  answer.  The biggest sort is one piece, never one whole hot client.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.operators.ledger import CREDIT, PAYMENT, payments

DAY_MICROS = 86_400 * 1_000_000
LOOKBACK_DAYS = 60
CHUNK_DAYS = 1


def _days(n: int):
    return F.expr(f"INTERVAL {int(n)} DAYS")


def time_bucket(ts_col, width_days: int):
    return F.floor(F.unix_micros(ts_col) / F.lit(width_days * DAY_MICROS)).cast("bigint")


# --- look-back at one instant -----------------------------------------------

def recent_payers(valid: DataFrame, as_of: dt.datetime, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Distinct client ids with a payment of any amount in ``[as_of - days, as_of]``."""
    lo = F.lit(as_of) - _days(days)
    return (payments(valid).where((F.col("ts") >= lo) & (F.col("ts") <= F.lit(as_of)))
            .groupBy("client_id").agg(F.lit(True).alias("paid")))


def payment_status(clients_df: DataFrame, payers: DataFrame) -> DataFrame:
    """Every stored client with ``paid``: a recent payment exists."""
    return (clients_df.select("client_id").join(payers, "client_id", "left")
            .select("client_id", F.coalesce(F.col("paid"), F.lit(False)).alias("paid")))


def clients_without_payments(clients_df: DataFrame, payers: DataFrame) -> DataFrame:
    """Stored clients with no recent payment, including those with no activity."""
    return (clients_df.join(payers.select("client_id"), "client_id", "left_anti")
            .select("client_id", "name"))


def non_payers_by_manager(managers_df: DataFrame, clients_df: DataFrame,
                          payers: DataFrame) -> DataFrame:
    """Per stored manager: how many clients, how many of them did not pay recently."""
    per_client = (clients_df.where(F.col("manager_id").isNotNull())
                  .select("client_id", "manager_id")
                  .join(payers, "client_id", "left"))
    counts = (per_client.groupBy("manager_id")
              .agg(F.count(F.lit(1)).alias("clients"),
                   F.count(F.when(F.col("paid").isNull(), F.lit(1))).alias("non_payers")))
    return (managers_df.select("manager_id").join(counts, "manager_id", "left")
            .select("manager_id",
                    F.coalesce(F.col("clients"), F.lit(0)).cast("bigint").alias("clients"),
                    F.coalesce(F.col("non_payers"), F.lit(0)).cast("bigint").alias("non_payers")))


# --- snapshot x payment interval join -------------------------------------------

PERIOD_DAYS = 10


def payment_periods(pays: DataFrame, period_days: int = PERIOD_DAYS) -> DataFrame:
    """Payments reduced to ``client_id, period, first_ts, last_ts``: one row per client and short period."""
    return (pays.groupBy("client_id", time_bucket(F.col("ts"), period_days).alias("period"))
            .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))


def snapshots_with_payment(snapshots: DataFrame, periods: DataFrame, key: str, days: int = LOOKBACK_DAYS,
                           period_days: int = PERIOD_DAYS) -> DataFrame:
    """The ``key`` of each snapshot whose client paid within ``days`` of it, bounds included.

    Any payment in an inner period of a snapshot's range lies in the range.  The first
    period needs its latest payment at or after the start of the range, the last one its
    earliest at or before the end.  This is exact because the range is longer than two periods.
    """
    low, high = F.col("snapshot_ts") - _days(days), F.col("snapshot_ts") + _days(days)
    covered = (snapshots.select(F.col(key).alias("_key"), F.col("client_id").alias("_client"), low.alias("low"), high.alias("high"),
                                time_bucket(low, period_days).alias("begin"), time_bucket(high, period_days).alias("end"))
               .withColumn("_period", F.explode(F.sequence("begin", "end"))))
    hit = ((F.col("period") > F.col("begin")) & (F.col("period") < F.col("end"))
           | (F.col("period") == F.col("begin")) & (F.col("last_ts") >= F.col("low"))
           | (F.col("period") == F.col("end")) & (F.col("first_ts") <= F.col("high")))
    return (covered.join(periods, (F.col("_client") == F.col("client_id")) & (F.col("_period") == F.col("period")))
            .where(hit).select(F.col("_key").alias(key)).distinct())


def client_payment_interval_join(snapshots: DataFrame, pays: DataFrame,
                                 days: int = LOOKBACK_DAYS, presence_days: int = PERIOD_DAYS) -> DataFrame:
    """Every snapshot paired with each payment of its client within ``days``.

    ``snapshots``: ``feed_offset, client_id, snapshot_ts``; ``pays``:
    ``txn_id, client_id, ts``.  Bounds are inclusive.  A snapshot without a
    pair gives one row with null ``txn_id`` and ``paid`` false.

    Pairs come from an inner equi-join on ``(client_id, bucket)`` plus the
    exact range test.  Buckets are ``2 * days`` wide; a snapshot sits in one,
    a payment is copied to the (at most two) buckets its ``[ts - days,
    ts + days]`` range touches, so each pair meets in exactly one bucket.  An
    inner join lets adaptive execution split a hot client's bucket on both
    sides.

    Snapshots without pairs are found without the pairs, from payments reduced to
    one row per client and short period, so no hot key reaches that join.
    """
    width = 2 * days
    presence_days = max(1, min(presence_days, days))
    d = _days(days)
    snap_b = snapshots.select("feed_offset", "client_id", "snapshot_ts",
                              time_bucket(F.col("snapshot_ts"), width).alias("bucket"))
    lo_b = time_bucket(F.col("ts") - d, width)
    hi_b = time_bucket(F.col("ts") + d, width)
    pay_b = pays.select("txn_id", F.col("client_id").alias("p_client"), "ts",
                        F.explode(F.sequence(lo_b, hi_b)).alias("p_bucket"))
    cond = ((snap_b.client_id == pay_b.p_client) & (snap_b.bucket == pay_b.p_bucket)
            & (pay_b.ts >= snap_b.snapshot_ts - d) & (pay_b.ts <= snap_b.snapshot_ts + d))
    # Both sides grow with the data: a sort-merge join, never a broadcast.
    pairs = (snap_b.join(pay_b.hint("shuffle_merge"), cond, "inner")
             .select("feed_offset", "client_id", "snapshot_ts", "txn_id",
                     F.lit(True).alias("paid")))

    matched = snapshots_with_payment(snapshots, payment_periods(pays, presence_days), "feed_offset", days, presence_days)
    unmatched = (snapshots.join(matched, "feed_offset", "left_anti")
                 .select("feed_offset", "client_id", "snapshot_ts",
                         F.lit(None).cast("bigint").alias("txn_id"), F.lit(False).alias("paid")))
    return pairs.unionByName(unmatched)


# --- running totals -----------------------------------------------------------

# What running totals read of the valid events.
RUNNING_COLUMNS = ("txn_id", "client_id", "ts", "kind", "eur", "signed_eur")


def _chunk(ts_col, chunk_days: int):
    return time_bucket(ts_col, chunk_days)


def _running(valid: DataFrame, chunk_days: int) -> DataFrame:
    """Each event with its exact ``signed_eur`` and its client's totals up to it, ``credits`` and ``payments``."""
    eur = F.col("eur")
    ev = valid.select(
        "txn_id", "client_id", "ts", "kind", "signed_eur",
        F.when(F.col("kind") == CREDIT, eur).otherwise(F.lit(0)).alias("c"),
        F.when(F.col("kind") == PAYMENT, eur).otherwise(F.lit(0)).alias("p"),
        _chunk(F.col("ts"), chunk_days).alias("chunk"))
    pieces = ev.groupBy("client_id", "chunk").agg(F.sum("c").alias("pc"), F.sum("p").alias("pp"))
    before = (Window.partitionBy("client_id").orderBy("chunk")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = pieces.select(
        "client_id", "chunk",
        F.coalesce(F.sum("pc").over(before), F.lit(0)).alias("oc"),
        F.coalesce(F.sum("pp").over(before), F.lit(0)).alias("op"))
    upto = (Window.partitionBy("client_id", "chunk").orderBy("ts", "kind", "txn_id")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (ev.join(offsets, ["client_id", "chunk"])
            .select("txn_id", "client_id", "ts", "kind", "chunk", "signed_eur",
                    (F.col("oc") + F.sum("c").over(upto)).alias("credits"), (F.col("op") + F.sum("p").over(upto)).alias("payments")))


def running_client_totals(valid: DataFrame, chunk_days: int = CHUNK_DAYS) -> DataFrame:
    """Each client's credits, payments and balance after every one of its events.

    Order per client: ``ts``, then kind (credit before payment), then
    ``txn_id``.  Exact decimal sums, reported as double.
    """
    return _running(valid, chunk_days).select(
        "txn_id", "client_id", "ts", F.col("credits").cast("double").alias("total_credits"),
        F.col("payments").cast("double").alias("total_payments"),
        (F.col("payments") - F.col("credits")).cast("double").alias("current_balance"))


def running_balances(valid: DataFrame, chunk_days: int = CHUNK_DAYS) -> DataFrame:
    """Each event with its client's exact balance after it (``balance``) and before it (``before``)."""
    balance = F.col("payments") - F.col("credits")
    return _running(valid, chunk_days).select("txn_id", "client_id", "ts", "kind", "chunk", balance.alias("balance"),
                                              (balance - F.col("signed_eur")).alias("before"))


def debt_episodes(balances: DataFrame) -> DataFrame:
    """Every period in which a client was in debt: first event, start, end and lowest balance.

    ``balances`` as from ``running_balances``; it is read twice, so it should be a
    written table.  An episode starts with an event that takes the balance below zero and
    ends with the next one that takes it back; one that has not ended has no end.  The
    balance before an event tells both without looking at other events, and episodes are
    counted per client and chunk of time first, so no client's events are sorted together.
    """
    starts = (F.col("balance") < 0) & (F.col("before") >= 0)
    moved = balances.where((F.col("balance") < 0) | (F.col("before") < 0)).withColumn("starts", starts.cast("long"))
    chunks = moved.groupBy("client_id", "chunk").agg(F.sum("starts").alias("n"))
    earlier = Window.partitionBy("client_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.select("client_id", "chunk", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("earlier"))
    upto = (Window.partitionBy("client_id", "chunk").orderBy("ts", "kind", "txn_id")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    numbered = (moved.join(chunks, ["client_id", "chunk"])
                .withColumn("episode", F.col("earlier") + F.sum("starts").over(upto)))
    return (numbered.groupBy("client_id", "episode")
            .agg(F.max(F.when(F.col("starts") == 1, F.col("txn_id"))).alias("first_txn_id"),
                 F.max(F.when(F.col("starts") == 1, F.col("ts"))).alias("started"),
                 F.max(F.when(F.col("balance") >= 0, F.col("ts"))).alias("ended"),
                 F.min("balance").cast("double").alias("lowest_balance"))
            .select("first_txn_id", "client_id", "started", "ended", "lowest_balance"))


def manager_peak_revenue(valid: DataFrame, chunk_days: int = CHUNK_DAYS) -> DataFrame:
    """Each manager's running payment revenue and its high-water mark after every payment.

    Payments without a manager are left out; order per manager is ``ts``,
    then ``txn_id``.  ``peak_revenue`` is the largest revenue so far, floored
    at 0.  Chunk statistics (total and highest in-chunk prefix) carry the
    running sum and the running maximum across chunks.
    """
    ev = (payments(valid).where(F.col("manager_id").isNotNull())
          .select("txn_id", "manager_id", "ts", "eur",
                  _chunk(F.col("ts"), chunk_days).alias("chunk")))
    upto = (Window.partitionBy("manager_id", "chunk").orderBy("ts", "txn_id")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = ev.withColumn("local_rev", F.sum("eur").over(upto))
    stats = local.groupBy("manager_id", "chunk").agg(
        F.sum("eur").alias("total"), F.max("local_rev").alias("top"))
    before = (Window.partitionBy("manager_id").orderBy("chunk")
              .rowsBetween(Window.unboundedPreceding, -1))
    offset = F.coalesce(F.sum("total").over(before), F.lit(0))
    carried = stats.select("manager_id", "chunk", offset.alias("offset"), "total", "top")
    carried = carried.select(
        "manager_id", "chunk", "offset",
        F.max(F.col("offset") + F.col("top")).over(before).alias("prior_peak"))
    revenue = F.col("offset") + F.col("local_rev")
    peak_in_chunk = F.col("offset") + F.max("local_rev").over(upto)
    peak = F.greatest(F.coalesce(F.col("prior_peak"), F.lit(0)), peak_in_chunk, F.lit(0))
    return (local.join(carried, ["manager_id", "chunk"])
            .select("txn_id", "manager_id", "ts",
                    revenue.cast("double").alias("revenue"),
                    peak.cast("double").alias("peak_revenue")))


# --- activity patterns ----------------------------------------------------------

def borrowing_non_payers(valid: DataFrame, as_of: dt.datetime,
                         days: int = LOOKBACK_DAYS) -> DataFrame:
    """Clients that took credits but made no payment in ``[as_of - days, as_of]``.

    ``client_id, credits`` (euro credits in the window, as double) and
    ``last_credit``.  One grouped pass with conditional aggregates.
    """
    lo = F.lit(as_of) - _days(days)
    recent = valid.where((F.col("ts") >= lo) & (F.col("ts") <= F.lit(as_of)))
    per = recent.groupBy("client_id").agg(
        F.sum(F.when(F.col("kind") == CREDIT, F.col("eur"))).alias("credits"),
        F.max(F.when(F.col("kind") == CREDIT, F.col("ts"))).alias("last_credit"),
        F.count(F.when(F.col("kind") == PAYMENT, F.lit(1))).alias("payments"))
    return (per.where(F.col("credits").isNotNull() & (F.col("payments") == 0))
            .select("client_id", F.col("credits").cast("double").alias("credits"), "last_credit"))


def last_activity(valid: DataFrame) -> DataFrame:
    """Per client: time of its last valid event."""
    return valid.groupBy("client_id").agg(F.max("ts").alias("last_event"))


def quiet_clients(activity: DataFrame, min_days: int = 90) -> DataFrame:
    """Clients whose last event lies at least ``min_days`` before the newest event of all.

    ``activity`` as from ``last_activity`` (one row per client; materialise
    it first when it comes from the events, since the newest event is a
    scalar subquery over it).
    """
    newest = activity.select(F.max("last_event")).scalar()
    quiet = F.floor((F.unix_seconds(newest) - F.unix_seconds(F.col("last_event"))) / F.lit(86_400))
    return (activity.select("client_id", "last_event", quiet.cast("bigint").alias("quiet_days"))
            .where(F.col("quiet_days") >= min_days))


# --- amounts out of the ordinary --------------------------------------------------

def typical_sizes(valid: DataFrame) -> DataFrame:
    """``client_id`` and ``twice``, twice the exact median of the euros of its events, signs and zeros left out.

    ``valid`` is read twice.  Sizes are counted in narrow classes first; only the class or
    two that hold the middle are sorted, so no client's events are sorted together.
    """
    sizes = valid.select("client_id", F.abs("eur").alias("size")).where(F.col("size") > 0).withColumn(
        "class", F.floor(F.log2(F.col("size").cast("double")) * 16))
    upto = Window.partitionBy("client_id").orderBy("class")
    classes = (sizes.groupBy("client_id", "class").agg(F.count(F.lit(1)).alias("n"))
               .select("client_id", "class", "n", (F.sum("n").over(upto) - F.col("n")).alias("smaller"),
                       F.sum("n").over(Window.partitionBy("client_id")).alias("all")))
    low, high = F.floor((F.col("all") - 1) / 2), F.floor(F.col("all") / 2)
    middle = classes.where((F.col("smaller") <= high) & (F.col("smaller") + F.col("n") > low))
    rank = F.col("smaller") + F.row_number().over(Window.partitionBy("client_id", "class").orderBy("size")) - 1
    return (sizes.join(middle, ["client_id", "class"]).withColumn("rank", rank)
            .where((F.col("rank") == low) | (F.col("rank") == high))
            .groupBy("client_id").agg((F.min("size") + F.max("size")).alias("twice")))


def unusual_amounts(valid: DataFrame, factor: int = 100) -> DataFrame:
    """Events of more than ``factor`` times the size that is typical for their client."""
    return (valid.select("txn_id", "client_id", "eur").join(typical_sizes(valid), "client_id")
            .where(F.abs("eur") * 2 > F.col("twice") * factor)
            .select("txn_id", "client_id", F.col("eur").cast("double").alias("eur"),
                    (F.col("twice").cast("double") / 2).alias("typical_eur")))
