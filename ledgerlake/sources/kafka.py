"""Kafka edges for the record streams and keyed result records.

The Kafka connector is not part of every Spark installation; these
functions only build the reader and writer and need it on the classpath when
they run.  Record keys are 8-byte big-endian signed longs (the client id);
values are UTF-8 JSON text.  Offsets count from 0 in every partition of every
topic, so ``txn_id`` is made of topic, partition and offset together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD_TOPICS = ("Credits", "Payments")
_TWO_TO_64 = "18446744073709551616"


def long_from_bytes(b: Column) -> Column:
    """An 8-byte big-endian two's-complement key as a 64-bit integer (null stays null)."""
    hexed = F.hex(b)
    unsigned = F.conv(hexed, 16, 10).cast("decimal(20,0)")
    signed = F.when(F.substring(hexed, 1, 1) >= F.lit("8"),
                    unsigned - F.lit(_TWO_TO_64).cast("decimal(20,0)")).otherwise(unsigned)
    return F.when(F.length(b) == 8, signed.cast("bigint"))


def long_to_bytes(v: Column) -> Column:
    """A 64-bit integer as an 8-byte big-endian key."""
    return F.unhex(F.lpad(F.hex(v), 16, "0"))


def frame_records(frames: DataFrame, partitions: int) -> DataFrame:
    """Broker frames as the raw records ``txn_id, topic, ts, key, value`` that the ingestion reads.

    ``txn_id`` numbers the frames of both topics without gaps or clashes and grows
    with the offset.  ``partitions`` is the number that each topic has, or more; it
    must stay the same for one ledger.  A frame of a higher partition fails the job.
    """
    partition = F.when(F.col("partition") < partitions, F.col("partition")).otherwise(
        F.raise_error(F.lit(f"a topic has more than {partitions} partitions")).cast("int"))
    topic = F.when(F.col("topic") == RECORD_TOPICS[0], 0).otherwise(1)
    return frames.select(((F.col("offset") * partitions + partition) * 2 + topic).alias("txn_id"), "topic",
                         F.col("timestamp").alias("ts"), long_from_bytes(F.col("key")).alias("key"),
                         F.col("value").cast("string").alias("value"))


def frame_identity(txn_id: Column, partitions: int) -> list[Column]:
    """``topic``, ``partition`` and ``offset`` that ``frame_records`` made ``txn_id`` of."""
    number = F.shiftright(txn_id, 1)
    return [F.when(txn_id % 2 == 0, RECORD_TOPICS[0]).otherwise(RECORD_TOPICS[1]).alias("topic"),
            (number % partitions).cast("int").alias("partition"),
            ((number - number % partitions) / partitions).cast("long").alias("offset")]


def kafka_frames(spark: SparkSession, bootstrap_servers: str, topics: tuple[str, ...] = RECORD_TOPICS,
                 starting_offsets: str = "earliest", stream: bool = True, options: dict | None = None) -> DataFrame:
    """The credit and payment topics as the broker's frames, for ``frame_records``."""
    reader = spark.readStream if stream else spark.read
    reader = (reader.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", ",".join(topics)).option("startingOffsets", starting_offsets))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def publish_keyed(records: DataFrame, bootstrap_servers: str, topic: str,
                  options: dict | None = None) -> None:
    """Write ``key`` (long) and ``value`` (text) records to a topic, in parallel."""
    writer = (records.select(long_to_bytes(F.col("key")).alias("key"),
                             F.col("value").cast("binary").alias("value"))
              .write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
              .option("topic", topic))
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save()
