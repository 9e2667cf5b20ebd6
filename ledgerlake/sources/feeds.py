"""Snapshot feeds: a whole table re-published, stamped with the poll time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions.envelope import envelope_value

# A polled row as a record of its table's feed.
RECORD = T.StructType([T.StructField("id", T.LongType()), T.StructField("poll_ts", T.TimestampType()),
                       T.StructField("value", T.StringType())])


def publish_snapshot(table: DataFrame, snapshot_ts: dt.datetime, feed_dir: str) -> None:
    """Append every row of ``table`` with ``snapshot_ts`` to the feed folder.

    Rows are written as stored (nulls kept), changed or not; each poll lands
    under its own ``poll=<time>`` partition so the feed is only appended to.
    """
    _append(table.withColumn("snapshot_ts", F.lit(snapshot_ts).cast("timestamp")), snapshot_ts, feed_dir)


def _append(rows: DataFrame, poll_ts: dt.datetime, feed_dir: str) -> None:
    stamp = poll_ts.astimezone(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    rows.withColumn("poll", F.lit(stamp)).write.mode("append").partitionBy("poll").parquet(feed_dir)


def publish_records(table: DataFrame, name: str, key: str, poll_ts: dt.datetime, feed_dir: str) -> None:
    """Append every row of ``table`` to its feed as a self-describing JSON record named ``name``.

    All columns but ``key`` may be null.  Rows are published at every poll, changed or not.
    """
    optional = [c for c in table.columns if c != key]
    _append(table.select(F.col(key).cast("bigint").alias("id"), F.lit(poll_ts).cast("timestamp").alias("poll_ts"),
                         envelope_value(table, name, optional).alias("value")), poll_ts, feed_dir)


def stream_records(spark: SparkSession, feed_dir: str) -> DataFrame:
    """One table's feed of JSON records as a stream."""
    return spark.readStream.schema(T.StructType(RECORD.fields + [T.StructField("poll", T.StringType())])).parquet(feed_dir)


def stream_snapshots(spark: SparkSession, feed_dir: str, schema: T.StructType) -> DataFrame:
    """The feed folder as a stream of published rows."""
    full = T.StructType(list(schema.fields) + [T.StructField("snapshot_ts", T.TimestampType()),
                                               T.StructField("poll", T.StringType())])
    return spark.readStream.schema(full).parquet(feed_dir)
