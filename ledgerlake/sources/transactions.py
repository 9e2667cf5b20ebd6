"""The credit and payment record streams as one raw frame.

From Kafka the two topics would be subscribed to directly
(``readStream.format('kafka')``, key as an 8-byte big-endian long, value as
text, topic as ``kind``); this installation reads their landed files, which
carry the same columns.  Batch and stream reads go through the same
projection, so they give the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators.ledger import topic_to_kind
from ledgerlake.sources.files import read_table, stream_table


def _raw(events: DataFrame) -> DataFrame:
    return events.select("txn_id", topic_to_kind(F.col("topic")).alias("kind"), "ts", "key", "value")


def read_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch read: one row per ``txn_id``."""
    return _raw(read_table(spark, tables_dir, "ledger_events")).distinct()


def stream_records(spark: SparkSession, tables_dir: str, dedup_horizon: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read: one row per ``txn_id`` across all micro-batches.

    Without ``dedup_horizon`` every ``txn_id`` seen is kept in state (exact,
    state grows with the stream).  With a horizon such as ``'7 days'`` the
    state is bounded by an event-time watermark on ``ts``: a copy arriving
    more than the horizon after its original is no longer recognised, and
    records older than the watermark are dropped, so the horizon must exceed
    both the redelivery delay and the lateness of the stream.
    """
    raw = _raw(stream_table(spark, tables_dir, "ledger_events", max_files_per_trigger))
    if dedup_horizon:
        return raw.withWatermark("ts", dedup_horizon).dropDuplicatesWithinWatermark(["txn_id"])
    return raw.dropDuplicates(["txn_id"])
