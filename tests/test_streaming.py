"""Streams over several micro-batches, restarts and replays, against batch results."""

import os

import pytest
from pyspark.sql import functions as F
from ledgerlake.schemas import LEDGER_EVENTS
from ledgerlake.sources.files import read_table
from ledgerlake.streaming import results as RS
from ledgerlake.streaming.result_tables import KeyedTable
from tests.golden import ts


def land_in_slices(spark, events, folder, slices=4):
    """Write the records as ``slices`` files in txn_id order, one per micro-batch."""
    bounds = events.agg(F.min("txn_id"), F.max("txn_id")).first()
    lo, hi = bounds[0], bounds[1] + 1
    step = (hi - lo) // slices + 1
    for i in range(slices):
        part = events.where((F.col("txn_id") >= lo + i * step) & (F.col("txn_id") < lo + (i + 1) * step))
        part.coalesce(1).write.mode("append").parquet(folder)


def raw_stream(spark, folder):
    return spark.readStream.schema(LEDGER_EVENTS).option("maxFilesPerTrigger", 1).parquet(folder)


@pytest.fixture(scope="module")
def landed(spark, sf001, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("landed"))
    land_in_slices(spark, read_table(spark, sf001, "ledger_events"), os.path.join(root, "raw"))
    return root


def test_keyed_table_replay_and_delete(spark, tmp_path):
    t = KeyedTable(str(tmp_path / "t"), RS._schema(("k", RS.LONG), ("v", RS.D)), ["k"])
    rows = spark.createDataFrame([(1, 1.0), (2, 2.0)], "k bigint, v double")
    t.apply(rows, "w-000000000001")
    t.apply(rows, "w-000000000001")
    assert sorted(tuple(r) for r in t.read(spark).collect()) == [(1, 1.0), (2, 2.0)]
    t.apply(spark.createDataFrame([(2, 5.0)], "k bigint, v double"), "w-000000000002",
            deletes=spark.createDataFrame([(1,)], "k bigint"))
    assert sorted(tuple(r) for r in t.read(spark).collect()) == [(2, 5.0)]


def test_record_stream_equals_batch_read(spark, sf001, tmp_path):
    from ledgerlake.sources.transactions import read_records, stream_records
    out = str(tmp_path / "raw")
    q = (stream_records(spark, sf001).writeStream
         .foreachBatch(lambda df, i: df.write.mode("append").parquet(out))
         .option("checkpointLocation", str(tmp_path / "cp")).trigger(availableNow=True).start())
    q.awaitTermination()
    got = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    want = sorted(tuple(r) for r in read_records(spark, sf001).collect())
    assert got == want


def test_keyed_table_orders_changes_by_batch_not_by_clock(spark, tmp_path, monkeypatch):
    import time

    t = KeyedTable(str(tmp_path / "t"), RS._schema(("k", RS.LONG), ("v", RS.D)), ["k"])
    for i in range(1, 6):
        monkeypatch.setattr(time, "time_ns", lambda i=i: -i)
        rows = spark.createDataFrame([(i % 3, float(i))], "k bigint, v double")
        dels = spark.createDataFrame([(1,)], "k bigint") if i == 5 else None
        t.apply(rows, f"w-{i:012d}", deletes=dels)
    assert sorted(tuple(r) for r in t.read(spark).collect()) == [(0, 3.0), (2, 5.0)]
    t.apply(spark.createDataFrame([(2, 5.0)], "k bigint, v double"), "w-000000000005",
            deletes=spark.createDataFrame([(1,)], "k bigint"))
    assert sorted(tuple(r) for r in t.read(spark).collect()) == [(0, 3.0), (2, 5.0)]


def test_streams_read_a_table_stored_as_a_folder_of_part_files(spark, sf001, tmp_path):
    from ledgerlake.sources.files import read_table, stream_table

    read_table(spark, sf001, "client_feed").repartition(3).write.parquet(str(tmp_path / "client_feed.parquet"))
    counts = []
    for k, folder in enumerate((sf001, str(tmp_path))):
        out = str(tmp_path / f"out{k}")
        q = (stream_table(spark, folder, "client_feed").writeStream.format("parquet").option("path", out)
             .option("checkpointLocation", str(tmp_path / f"cp{k}")).trigger(availableNow=True).start())
        q.awaitTermination()
        counts.append(spark.read.parquet(out).count())
    assert counts[0] == counts[1] == read_table(spark, sf001, "client_feed").count() > 0
