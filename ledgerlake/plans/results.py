"""Jobs that run the streams and keep result tables, end to end.

Each job works in a fresh run folder under the session's shared folder
(``spark.checkpoint.dir``): it streams the landed records through the
ingestion stream into a ledger table, runs the result stream(s) over the
ledger folder with ``availableNow`` triggers and checkpoints, and returns a
read of the result tables.  Run again with the same folder, every stream
resumes from its checkpoint and adds nothing.
"""

from __future__ import annotations

import os
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions import envelope as E
from ledgerlake.operators import aggregates as A
from ledgerlake.operators import dimensions as D
from ledgerlake.operators import ledger as L
from ledgerlake.operators import ranking as R
from ledgerlake.operators import reconcile as C
from ledgerlake.operators.temporal import payment_periods, snapshots_with_payment
from ledgerlake.plans.dimensions import CLIENT_SNAPSHOTS_SQL
from ledgerlake.plans.inputs import Tables, written
from ledgerlake.plans.records import with_valid
from ledgerlake.session import run_dir
from ledgerlake.sources.files import stream_table
from ledgerlake.sources.kafka import frame_identity, frame_records
from ledgerlake.streaming import feeds as FS
from ledgerlake.streaming import publish as PB
from ledgerlake.streaming import results as RS
from ledgerlake.streaming.bills import EXACT, BillStream
from ledgerlake.streaming.ingest import (LEDGER_SCHEMA, QUARANTINE_SCHEMA, ledger_paths,
                                         read_partitioned, start_ingest, stream_ledger)
from ledgerlake.streaming.result_tables import KeyedTable


class Pipeline:
    """One run folder: the ledger, its quarantine, result tables, checkpoints."""

    def __init__(self, spark: SparkSession, tables_dir: str, root: str | None = None,
                 job: str = "pipeline"):
        self.spark = spark
        self.tables_dir = tables_dir
        self.root = root or run_dir(spark, job)
        self.ledger_path, self.quarantine_path, self.ingest_checkpoint = ledger_paths(self.root)
        self.tables = RS.result_tables(os.path.join(self.root, "results"))

    def checkpoint(self, name: str) -> str:
        return os.path.join(self.root, "checkpoints", name)

    def ingest(self) -> "Pipeline":
        raw = stream_table(self.spark, self.tables_dir, "ledger_events")
        start_ingest(raw, self.ledger_path, self.quarantine_path,
                     self.ingest_checkpoint).awaitTermination()
        return self

    def ledger_stream(self) -> DataFrame:
        return stream_ledger(self.spark, self.ledger_path)

    def ledger(self) -> DataFrame:
        return read_partitioned(self.spark, self.ledger_path, LEDGER_SCHEMA)

    def quarantine(self) -> DataFrame:
        return read_partitioned(self.spark, self.quarantine_path, QUARANTINE_SCHEMA)

    def run(self, starter, name: str) -> None:
        starter(self.ledger_stream(), self.tables, self.checkpoint(name)).awaitTermination()

    def bills(self) -> BillStream:
        return BillStream(self.tables["windowedcreditperclient"], self.ledger_path)

    def run_bills(self) -> BillStream:
        b = self.bills()
        b.start(self.ledger_stream(), self.checkpoint("bills")).awaitTermination()
        return b

    def no_payers(self) -> FS.NoPayersStream:
        return FS.NoPayersStream(self.tables["nopayments"], os.path.join(self.root, "results"))

    def run_no_payers(self) -> FS.NoPayersStream:
        n = self.no_payers()
        feed = stream_table(self.spark, self.tables_dir, "client_feed")
        n.start_feed(feed, self.checkpoint("nopayers-feed")).awaitTermination()
        n.start_payments(self.ledger_stream(), self.checkpoint("nopayers-ledger")).awaitTermination()
        return n

    def run_all(self) -> "Pipeline":
        """Every result stream over the ingested ledger."""
        self.run(RS.start_client_totals, "client-totals")
        self.run(RS.start_total_results, "total-results")
        self.run(RS.start_highest_debt, "highest-debt")
        self.run(RS.start_best_revenue, "best-revenue")
        self.run_bills()
        self.run_no_payers()
        return self


def _ledger_view(df: DataFrame) -> DataFrame:
    return L.published(df).select("txn_id", "kind", "ts", "client_id", "manager_id", "amount",
                     "currency_name", "exchange_rate", "eur", "signed_eur")


def ingest_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the records into the ledger table (and quarantine); return the ledger."""
    return _ledger_view(Pipeline(spark, tables_dir, job="ingest").ingest().ledger())


def ingest_frames(spark: SparkSession, frames: DataFrame, partitions: int, root: str | None = None) -> DataFrame:
    """Ingest a stream of broker frames; return the ledger with each row's topic, partition and offset.

    With the ``root`` of an earlier run, it goes on from that run's checkpoint.
    """
    ledger_path, quarantine_path, checkpoint = ledger_paths(root or run_dir(spark, "broker-frames"))
    start_ingest(frame_records(frames, partitions), ledger_path, quarantine_path, checkpoint).awaitTermination()
    rows = _ledger_view(read_partitioned(spark, ledger_path, LEDGER_SCHEMA))
    return rows.select(*frame_identity(F.col("txn_id"), partitions), *rows.columns[1:])


def client_totals_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = Pipeline(spark, tables_dir, job="client-totals").ingest()
    p.run(RS.start_client_totals, "client-totals")
    return RS.client_totals_table(spark, p.tables)


def total_results_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = Pipeline(spark, tables_dir, job="total-results").ingest()
    p.run(RS.start_total_results, "total-results")
    return p.tables["totalresults"].read(spark)


def highest_debt_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = Pipeline(spark, tables_dir, job="highest-debt").ingest()
    p.run(RS.start_highest_debt, "highest-debt")
    return p.tables["mostnegbalance"].read(spark)


def best_revenue_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = Pipeline(spark, tables_dir, job="best-revenue").ingest()
    p.run(RS.start_best_revenue, "best-revenue")
    return p.tables["bestrevenue"].read(spark)


def monthly_bill_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = Pipeline(spark, tables_dir, job="monthly-bill").ingest()
    return p.run_bills().current_bills(spark)


def stream_late_credits(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = Pipeline(spark, tables_dir, job="late-credits").ingest()
    return p.run_bills().late_credits(spark)


def no_payers_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = Pipeline(spark, tables_dir, job="no-payers").ingest()
    p.run_no_payers()
    return p.tables["nopayments"].read(spark)


def _dimension_stream(spark: SparkSession, tables_dir: str, feed: str,
                      dim: FS.DimensionStream) -> DataFrame:
    stream = stream_table(spark, tables_dir, feed)
    dim.start(stream, dim.path + "-checkpoint").awaitTermination()
    return dim.read(spark)


def client_feed_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the client feed into an append-only client dimension."""
    dim = FS.DimensionStream.clients(os.path.join(run_dir(spark, "client-feed"), "clients"))
    return _dimension_stream(spark, tables_dir, "client_feed", dim)


def snapshot_new_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each client emitted once, in the poll where it first appears."""
    dim = FS.DimensionStream.clients(os.path.join(run_dir(spark, "new-clients"), "clients"))
    out = _dimension_stream(spark, tables_dir, "client_feed", dim)
    return out.select("client_id", "name", "manager_id", F.col("first_seen").alias("poll_ts"))


def currency_feed_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the currency feed into the currency dimension, plus the built-in euro."""
    dim = FS.DimensionStream.currencies(os.path.join(run_dir(spark, "currency-feed"), "currencies"))
    out = _dimension_stream(spark, tables_dir, "currency_feed", dim)
    return D.currencies_with_default(out.select("currency_id", "name", "exchange_rate"))


def _snapshots(feed: DataFrame) -> DataFrame:
    return (D.client_snapshots(feed)
            .select("feed_offset", "client_id", F.col("poll_ts").alias("snapshot_ts")))


def stream_interval_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The snapshot x payment interval join run as a stream-stream join.

    Snapshots that the stream still holds back, as a payment may yet come, are
    returned as unmatched; the stream can go on from its checkpoint.
    """
    p = Pipeline(spark, tables_dir, job="interval-join").ingest()
    snaps = _snapshots(stream_table(spark, tables_dir, "client_feed"))
    pays = L.payments(p.ledger_stream()).select("txn_id", F.col("client_id").alias("p_client"), "ts")
    table = KeyedTable(os.path.join(p.root, "results", "interval_pairs"), FS.PAIR_SCHEMA,
                       ["feed_offset", "txn_id"])
    sink = FS.IntervalJoinStream(table)
    sink.start(FS.interval_join_stream(snaps, pays), p.checkpoint("interval-join")).awaitTermination()
    return sink.read_with_pending(spark, _snapshots(Tables(spark, tables_dir).client_feed()))


def publish_result_updates(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Publish each change of the eight result tables; return the last record of every row they hold.

    With the ``root`` of an earlier run, all streams go on from their checkpoints.
    """
    p = Pipeline(spark, tables_dir, root, job="publish").ingest().run_all()
    published = [PB.ResultPublisher(name, table, os.path.join(p.root, "topics", name))
                 for name, table in p.tables.items()]
    for publisher in published:
        publisher.run(spark, p.checkpoint(f"publish-{publisher.topic}"))
    return reduce(DataFrame.unionByName, [publisher.last_records(spark) for publisher in published])


def export_results_envelope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every client's balance as a keyed envelope record, written to a folder."""
    balances = A.balance_per_client(Tables(spark, tables_dir).valid())
    records = E.encode_envelope(balances, key="client_id", on_null="fail")
    path = os.path.join(run_dir(spark, "export"), "balanceperclient")
    records.write.parquet(path)
    return spark.read.parquet(path)


def refresh_result_tables(spark: SparkSession, tables_dir: str,
                          root: str | None = None) -> DataFrame:
    """Recompute all eight result tables in one batch and replace their contents.

    ``root`` is the folder of the tables that the streams keep; rows that the
    recomputation does not confirm are deleted there, so running it twice leaves
    the same contents.  Bills count every credit of a client's newest window, also
    those that the bill stream dropped for arriving late.  Returns ``table, rows``
    as read back from the tables.
    """
    t = Tables(spark, tables_dir)
    valid = t.valid_once("kind", "ts", "client_id", "manager_id", "eur", "signed_eur")
    root = root or run_dir(spark, "refresh")
    balances = A.balances_exact(valid)
    snaps = D.client_snapshots(t.client_feed()).groupBy("client_id").agg(
        F.max("poll_ts").alias("snapshot_ts"))
    paid = snapshots_with_payment(snaps, payment_periods(L.payments(valid)), "client_id")
    nopayments = (snaps.select("client_id")
                  .join(paid.withColumn("p", F.lit(True)), "client_id", "left")
                  .select("client_id", F.coalesce(F.col("p"), F.lit(False)).alias("paid")))
    outputs = {
        "creditsperclient": A.credits_per_client(valid),
        "paymentsperclient": A.payments_per_client(valid),
        "balanceperclient": A.balance_per_client(valid),
        "totalresults": A.total_results(valid),
        "windowedcreditperclient": A.bill_per_client(valid).withColumn(
            "total_exact", F.col("total_credits_lastmonth").cast(EXACT)),
        "nopayments": nopayments,
        "mostnegbalance": R.highest_debt(balances),
        "bestrevenue": R.top_manager(A.revenue_exact(valid)),
    }
    tables, batch = RS.result_tables(root), f"refresh-{uuid.uuid4().hex}"
    counts = []
    for name, rows in outputs.items():
        tables[name].replace(rows, batch)
        counts.append(tables[name].read(spark).agg(F.count(F.lit(1)).alias("rows"))
                      .select(F.lit(name).alias("table"), "rows"))
    return reduce(DataFrame.unionByName, counts)


def reconcile_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Figures of the streams' result tables that a batch recomputation does not confirm."""
    p = Pipeline(spark, tables_dir, job="reconcile").ingest()
    p.run(RS.start_client_totals, "client-totals")
    p.run(RS.start_total_results, "total-results")
    p.run(RS.start_best_revenue, "best-revenue")
    stored = C.stored_metrics(p.tables["totalresults"].read(spark),
                              p.tables["balanceperclient"].read(spark),
                              p.tables["creditsperclient"].read(spark),
                              p.tables["paymentsperclient"].read(spark),
                              p.tables["bestrevenue"].read(spark))
    expected = C.expected_metrics(written(C.summed(Tables(spark, tables_dir).valid()), "summed-events"))
    return C.reconcile(expected, stored, tolerance=1e-6)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for what the streams leave behind.

# Credits judged late: their window ended at or before the largest ts among
# valid credits that arrived earlier (smaller txn_id).
_MARKED_CREDITS = """
marked AS (
  SELECT txn_id, client_id, ts, eur,
         floor(epoch_us(ts) / 2592000000000)::BIGINT AS w,
         max(ts) OVER (ORDER BY txn_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM valid_events WHERE kind = 'credit'
), judged AS (
  SELECT *, coalesce(make_timestamp((w + 1) * 2592000000000) <= prior, false) AS late FROM marked
)"""

MONTHLY_BILL_UPSERT_SQL = with_valid(f"""
WITH {_MARKED_CREDITS.strip()},
win AS (SELECT client_id, w, sum(eur) AS total FROM judged WHERE NOT late GROUP BY ALL)
SELECT client_id, make_timestamp(max(w) * 2592000000000) AS window_start,
       CAST(arg_max(total, w) AS DOUBLE) AS total_credits_lastmonth
FROM win GROUP BY client_id
""")

STREAM_LATE_CREDITS_SQL = with_valid(f"""
WITH {_MARKED_CREDITS.strip()}
SELECT txn_id, client_id, ts, make_timestamp(w * 2592000000000) AS window_start
FROM judged WHERE late
""")

NO_PAYERS_UPSERT_SQL = with_valid("""
WITH snaps AS (
  SELECT client_id, max(poll_ts) AS snapshot_ts FROM (""" + CLIENT_SNAPSHOTS_SQL + """) GROUP BY client_id
)
SELECT s.client_id, EXISTS (
  SELECT 1 FROM valid_events v WHERE v.kind = 'payment' AND v.client_id = s.client_id
    AND v.ts >= s.snapshot_ts - INTERVAL 60 DAYS AND v.ts <= s.snapshot_ts + INTERVAL 60 DAYS
) AS paid
FROM snaps s
""")
