"""As-of enrichment, debt episodes, unusual amounts, payment summaries and the forecast, on rows made up here."""

import datetime as dt
import os

import numpy as np
from pyspark.sql import functions as F

from ledgerlake.operators import dimensions as D
from ledgerlake.operators import ledger as L
from ledgerlake.operators import reports as P
from ledgerlake.operators import temporal as T
from ledgerlake.operators.settlement import settle_credits
from ledgerlake.plans import reports
from ledgerlake.plans.inputs import Tables
from ledgerlake.streaming.feeds import NO_PAYMENTS_SCHEMA, NoPayersStream
from ledgerlake.streaming.result_tables import KeyedTable
from tests.golden import raw_frame, ts


def naive(*a):
    return dt.datetime(*a)


def valid_rows(spark, rows):
    """Valid euro events (txn_id, kind, ts, client, euros)."""
    return L.valid_events(raw_frame(spark, [(i, "Credits" if k == "c" else "Payments", t, c, 1, x, "euro", 1.0) for i, k, t, c, x in rows]))


def test_events_get_the_name_and_manager_of_their_time(spark):
    polls = [(1, ts(2024, 1, 1), "Ann", 1), (2, ts(2024, 2, 1), "Ann", 2), (3, ts(2024, 3, 1), "Ann", 2),
             (4, ts(2024, 4, 1), "Anna", 1), (5, ts(2024, 4, 1), "Anne", None)]
    feed = spark.createDataFrame(polls, "o long, t timestamp, n string, m long").select(
        F.col("o").alias("feed_offset"), F.col("t").alias("poll_ts"),
        F.to_json(F.struct(F.struct(F.lit(10).alias("id"), F.col("n").alias("name"), F.col("m").alias("manager_id")).alias("payload"))).alias("value"))
    times = [ts(2023, 12, 31, 23, 59, 59), ts(2024, 1, 1), ts(2024, 1, 31), ts(2024, 2, 1), ts(2024, 3, 20), ts(2024, 4, 1), ts(2025, 6, 1)]
    valid = valid_rows(spark, [(i, "c", t, 10, 1) for i, t in enumerate(times)] + [(9, "p", ts(2024, 5, 1), 11, 1)])
    got = {r.txn_id: (r.client_name, r.client_manager_id, r.valid_from) for r in
           P.enrich_transactions_as_of(valid, D.client_history(feed), F.lit(ts(2025, 6, 1))).collect()}
    none, second, last = (None, None, None), ("Ann", 2, naive(2024, 2, 1)), ("Anne", None, naive(2024, 4, 1))
    assert got == {0: none, 1: ("Ann", 1, naive(2024, 1, 1)), 2: ("Ann", 1, naive(2024, 1, 1)), 3: second, 4: second, 5: last, 6: last, 9: none}


def test_debt_episodes(spark):
    valid = valid_rows(spark, [
        (1, "c", ts(2024, 1, 1), 1, 10), (2, "c", ts(2024, 1, 5), 1, 5), (3, "p", ts(2024, 2, 1), 1, 15), (4, "c", ts(2024, 2, 1, 1), 1, 1),
        (5, "p", ts(2024, 1, 1), 2, 10), (6, "c", ts(2024, 1, 2), 2, 10), (7, "c", ts(2024, 3, 1), 3, 4), (8, "p", ts(2024, 3, 1), 3, 9)])
    got = sorted(tuple(r) for r in T.debt_episodes(T.running_balances(valid)).collect())
    assert got == [(1, 1, naive(2024, 1, 1), naive(2024, 2, 1), -15.0), (4, 1, naive(2024, 2, 1, 1), None, -1.0),
                   (7, 3, naive(2024, 3, 1), naive(2024, 3, 1), -4.0)]


def test_payments_settle_the_oldest_credits(spark):
    day = [ts(2024, 1, d) for d in range(1, 11)]
    valid = valid_rows(spark, [
        # A payment that covers one credit and part of the next; the rest stays open.
        (1, "c", day[0], 1, 10), (2, "c", day[2], 1, 5), (3, "p", day[1], 1, 12),
        # Paid ahead, in two parts; a credit of nothing takes no part.
        (4, "p", day[0], 2, 3), (5, "p", day[3], 2, 4), (6, "c", day[5], 2, 5), (7, "c", day[5], 2, 0),
        # A payment taken back is owed, a credit taken back is received; equal times go by txn_id.
        (9, "p", day[0], 3, -2), (8, "c", day[0], 3, 1), (10, "c", day[4], 3, -3),
        (11, "c", day[0], 4, 7), (12, "p", day[9], 5, 6)])
    want = {(1, 1, 3, 10.0, naive(2024, 1, 2)), (1, 2, 3, 2.0, naive(2024, 1, 3)), (1, 2, None, 3.0, None),
            (2, 6, 4, 3.0, naive(2024, 1, 6)), (2, 6, 5, 2.0, naive(2024, 1, 6)), (2, None, 5, 2.0, None),
            (3, 8, 10, 1.0, naive(2024, 1, 5)), (3, 9, 10, 2.0, naive(2024, 1, 5)), (4, 11, None, 7.0, None), (5, None, 12, 6.0, None)}
    for days in (1, 3, 400):
        got = [tuple(r) for r in settle_credits(valid, days).collect()]
        assert len(got) == len(want) and set(got) == want
    assert settle_credits(valid.limit(0)).count() == 0


def test_unusual_amounts_use_the_exact_median(spark):
    sizes = {1: [1, 1, 3, 5, 201], 2: [1, 3, 200, 0], 3: [7, 2000], 4: [2, 2, -2, 201, 200]}
    rows = [(100 * c + i, "cp"[i % 2], ts(2024, 1, 1 + i), c, x) for c, xs in sizes.items() for i, x in enumerate(xs)]
    got = {(r.txn_id, r.eur, r.typical_eur) for r in T.unusual_amounts(valid_rows(spark, rows)).collect()}
    assert got == {(403, 201.0, 2.0)}
    got = {r.txn_id for r in T.unusual_amounts(valid_rows(spark, rows), 60).collect()}
    assert got == {104, 201 + 1, 403, 404}


def test_payment_summary_knows_the_60_day_limits_and_survives_replays(spark, tmp_path):
    stream = NoPayersStream(KeyedTable(str(tmp_path / "nopayments"), NO_PAYMENTS_SCHEMA, ["client_id"]), str(tmp_path))
    snapshot = ts(2024, 4, 1)
    feed = spark.createDataFrame([(i, snapshot, None, f'{{"payload":{{"id":{i}}}}}') for i in range(1, 7)],
                                 "feed_offset long, poll_ts timestamp, key long, value string")
    day, second = dt.timedelta(days=1), dt.timedelta(seconds=1)
    pays = [(1, snapshot - 60 * day), (2, snapshot - 60 * day - second), (3, snapshot + 60 * day), (4, snapshot + 60 * day + second),
            (5, snapshot - 200 * day), (5, snapshot)]
    batches = [spark.createDataFrame([("payment", c, t)], "kind string, client_id long, ts timestamp") for c, t in pays]
    stream.process_feed(feed, 0)
    for _ in range(2):
        for i, batch in enumerate(batches):
            stream.process_payments(batch, i)
        assert {r.client_id: r.paid for r in stream.table.read(spark).collect()} == {1: True, 2: False, 3: True, 4: False, 5: True, 6: False}


def test_forecast_separates_payers_from_non_payers(spark, sf01):
    got = {r.client_id: r.probability for r in reports.non_payer_forecast(spark, sf01).collect()}
    valid = reports.Tables(spark, sf01).valid_once()
    newest = valid.agg(F.max("ts")).first()[0]
    as_of = newest - dt.timedelta(days=60)
    rows = valid.where(F.col("kind") == "payment").select("client_id", "ts").where(F.col("ts") > F.lit(as_of)).collect()
    paid = {r.client_id for r in rows}
    known = {r.client_id for r in valid.where(F.col("ts") <= F.lit(as_of)).select("client_id").distinct().collect()}
    assert set(got) == known
    p, out = np.array([got[c] for c in known]), np.array([c not in paid for c in known])
    wins = (p[out][:, None] > p[~out]).mean() + (p[out][:, None] == p[~out]).mean() / 2
    assert wins >= 0.9 and ((p - out) ** 2).mean() <= 0.1, (wins, ((p - out) ** 2).mean())


def test_running_totals_write_only_the_columns_they_read(spark, sf001):
    tables = Tables(spark, sf001)
    once, valid = tables.valid_once(*T.RUNNING_COLUMNS), tables.valid().select(*T.RUNNING_COLUMNS)
    assert once.columns == list(T.RUNNING_COLUMNS)
    assert sorted(once.collect(), key=lambda r: r.txn_id) == sorted(valid.collect(), key=lambda r: r.txn_id)
