"""Streams over the polled dimension feeds.

A polling connector re-publishes the whole client (or currency) table on
every poll.  These streams turn that into:

- an append-only dimension that gains a row only the first time an id is
  seen (``DimensionStream``), which is also the "newcomers per poll" stream;
- the non-payer table, recomputed for exactly the clients a batch touches
  (``NoPayersStream``).

Each micro-batch is reduced to one row per id with ``min_by``/``max_by``
(deterministic whatever the batch holds), then compared with what earlier
batches wrote through an anti-join, so a replayed or re-read poll adds
nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerlake.operators import dimensions as D
from ledgerlake.operators.ledger import PAYMENT
from ledgerlake.operators.temporal import LOOKBACK_DAYS, payment_periods, snapshots_with_payment, time_bucket
from ledgerlake.streaming.result_tables import KeyedTable, path_exists

CLIENT_DIMENSION = T.StructType([
    T.StructField("client_id", T.LongType()), T.StructField("name", T.StringType()),
    T.StructField("manager_id", T.LongType()), T.StructField("first_seen", T.TimestampType())])
CURRENCY_DIMENSION = T.StructType([
    T.StructField("currency_id", T.LongType()), T.StructField("name", T.StringType()),
    T.StructField("exchange_rate", T.DoubleType()), T.StructField("first_seen", T.TimestampType())])


def _start(df: DataFrame, fn, checkpoint: str, available_now: bool) -> StreamingQuery:
    w = df.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w
    return w.start()


class DimensionStream:
    """Append-only dimension fed by a repeating snapshot feed."""

    def __init__(self, path: str, schema: T.StructType, id_col: str, cols: list[str], decode):
        self.path = path
        self.schema = schema
        self.id_col = id_col
        self.cols = cols
        self.decode = decode

    @classmethod
    def clients(cls, path: str) -> "DimensionStream":
        return cls(path, CLIENT_DIMENSION, "client_id", ["name", "manager_id"], D.client_snapshots)

    @classmethod
    def currencies(cls, path: str) -> "DimensionStream":
        return cls(path, CURRENCY_DIMENSION, "currency_id", ["name", "exchange_rate"],
                   D.currency_snapshots)

    def read(self, spark: SparkSession) -> DataFrame:
        if path_exists(spark, self.path):
            return spark.read.schema(self.schema).parquet(self.path)
        return spark.createDataFrame([], self.schema)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        first = (D.first_versions(self.decode(batch), self.id_col, self.cols)
                 .withColumnRenamed("poll_ts", "first_seen"))
        known = self.read(spark).select(self.id_col)
        new = first.join(known, self.id_col, "left_anti")
        new.select(*[f.name for f in self.schema.fields]).write.mode("append").parquet(self.path)

    def start(self, feed_stream: DataFrame, checkpoint: str,
              available_now: bool = True) -> StreamingQuery:
        return _start(feed_stream, self.process, checkpoint, available_now)


SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("client_id", T.LongType()), T.StructField("snapshot_ts", T.TimestampType())])
NO_PAYMENTS_SCHEMA = T.StructType([
    T.StructField("client_id", T.LongType()), T.StructField("paid", T.BooleanType())])


PERIODS_SCHEMA = T.StructType([
    T.StructField("client_id", T.LongType()), T.StructField("period", T.LongType()),
    T.StructField("first_ts", T.TimestampType()), T.StructField("last_ts", T.TimestampType())])


class NoPayersStream:
    """Keeps ``nopayments``: did each client pay within 60 days of its latest snapshot.

    Two triggers move a client's answer: a newer snapshot in the client feed
    and a new payment in the ledger.  Either way only the clients in the
    batch are recomputed and written as absolute values.  Payments are kept as a
    summary, the first and last of each client and short period, so neither trigger
    reads the ledger, and a busy client is a few rows.  Merging a batch into the summary
    twice changes nothing.
    """

    def __init__(self, table: KeyedTable, root: str, days: int = LOOKBACK_DAYS):
        self.table = table
        self.days = days
        self.snapshots = KeyedTable(os.path.join(root, "client_snapshots"), SNAPSHOT_SCHEMA,
                                    ["client_id"], newer=["snapshot_ts"])
        self.periods = KeyedTable(os.path.join(root, "payment_periods"), PERIODS_SCHEMA, ["client_id", "period"])

    def _recompute(self, spark: SparkSession, touched: DataFrame, tag: str) -> None:
        snaps = self.snapshots.read(spark).join(touched, "client_id", "left_semi")
        paid = snapshots_with_payment(snaps, self.periods.read(spark), "client_id", self.days)
        result = (snaps.select("client_id").join(paid.withColumn("p", F.lit(True)), "client_id", "left")
                  .select("client_id", F.coalesce(F.col("p"), F.lit(False)).alias("paid")))
        self.table.apply(result, tag)

    def process_feed(self, batch: DataFrame, batch_id: int) -> None:
        tag = f"feed-{batch_id:012d}"
        latest = (D.client_snapshots(batch).groupBy("client_id")
                  .agg(F.max("poll_ts").alias("snapshot_ts"))).persist()
        try:
            self.snapshots.apply(latest, tag)
            self._recompute(batch.sparkSession, latest.select("client_id"), tag)
        finally:
            latest.unpersist()

    def process_payments(self, batch: DataFrame, batch_id: int) -> None:
        tag = f"ledger-{batch_id:012d}"
        new = payment_periods(batch.where(F.col("kind") == PAYMENT)).persist()
        try:
            key = ["client_id", "period"]
            stored = self.periods.read(batch.sparkSession).join(new, key, "left_semi")
            merged = new.unionByName(stored).groupBy(*key).agg(F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"))
            self.periods.apply(merged, tag)
            self._recompute(batch.sparkSession, new.select("client_id").distinct(), tag)
        finally:
            new.unpersist()

    def start_feed(self, feed_stream: DataFrame, checkpoint: str,
                   available_now: bool = True) -> StreamingQuery:
        return _start(feed_stream, self.process_feed, checkpoint, available_now)

    def start_payments(self, ledger_stream: DataFrame, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
        return _start(ledger_stream, self.process_payments, checkpoint, available_now)


# --- stream-stream interval join ---------------------------------------------------

PAIR_SCHEMA = T.StructType([
    T.StructField("feed_offset", T.LongType()), T.StructField("client_id", T.LongType()),
    T.StructField("snapshot_ts", T.TimestampType()), T.StructField("txn_id", T.LongType()),
    T.StructField("paid", T.BooleanType())])


def interval_join_stream(snapshots: DataFrame, pays: DataFrame, days: int = LOOKBACK_DAYS,
                         snapshot_delay: str = "1 day", payment_delay: str = "90 days") -> DataFrame:
    """Snapshot stream left-joined with the payment stream within ``days``.

    ``snapshots``: ``feed_offset, client_id, snapshot_ts``; ``pays``:
    ``txn_id, p_client, ts``.  Both sides are watermarked, so state is
    bounded: a payment is kept until the snapshot watermark passes its
    ``ts + days``, a snapshot until the payment watermark passes its
    ``snapshot_ts + days``; an unmatched snapshot is emitted then.  The
    delays bound how late (in event time) a row may arrive and still join.

    State is keyed by client and time bucket, so a busy client's payments are
    spread over many keys.  A snapshot has one bucket, a payment the one or two
    that its range touches, so each pair meets once.
    """
    d = F.expr(f"INTERVAL {int(days)} DAYS")
    width = 2 * days
    s = (snapshots.withWatermark("snapshot_ts", snapshot_delay)
         .withColumn("bucket", time_bucket(F.col("snapshot_ts"), width)))
    p = pays.withWatermark("ts", payment_delay).withColumn("p_bucket", F.explode(F.sequence(
        time_bucket(F.col("ts") - d, width), time_bucket(F.col("ts") + d, width))))
    cond = ((s.client_id == p.p_client) & (s.bucket == p.p_bucket)
            & (p.ts >= s.snapshot_ts - d) & (p.ts <= s.snapshot_ts + d))
    return (s.join(p, cond, "leftOuter")
            .select("feed_offset", "client_id", "snapshot_ts", "txn_id",
                    F.col("txn_id").isNotNull().alias("paid")))


class IntervalJoinStream:
    """Writes the interval join's appended rows, one partition per micro-batch.

    The join emits each row once across batches (its state is
    checkpointed), and a replayed batch rewrites its own partition, so the
    table never holds a row twice and reading needs no per-key resolution.
    """

    def __init__(self, table: KeyedTable):
        self.table = table

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.table.apply(batch.where(F.col("feed_offset").isNotNull()), f"join-{batch_id:012d}")

    def start(self, joined: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        w = (joined.writeStream.outputMode("append").foreachBatch(self.process)
             .option("checkpointLocation", checkpoint))
        w = w.trigger(availableNow=True) if available_now else w
        return w.start()

    def read(self, spark: SparkSession) -> DataFrame:
        return self.table.changes(spark).select(*[f.name for f in PAIR_SCHEMA.fields])

    def read_with_pending(self, spark: SparkSession, snapshots: DataFrame) -> DataFrame:
        """The stored rows, and a row without payment for each snapshot that has none yet.

        ``snapshots`` are those the stream has read.  The stream itself still
        holds the pending ones, so a payment that arrives later finds them.
        """
        stored = self.read(spark)
        pending = snapshots.join(stored.select("feed_offset").distinct(), "feed_offset", "left_anti")
        return stored.unionByName(pending.select(
            "feed_offset", "client_id", "snapshot_ts", F.lit(None).cast("bigint").alias("txn_id"),
            F.lit(False).alias("paid")))
