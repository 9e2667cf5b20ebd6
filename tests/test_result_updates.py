"""The interval join over restarts, refreshed stream tables, and published changes, on made-up rows."""

import datetime as dt
import json

from ledgerlake.plans import results as RJ
from ledgerlake.streaming import feeds as FS
from ledgerlake.streaming import results as RS
from ledgerlake.streaming.result_tables import KeyedTable
from tests.golden import EVENTS, raw_frame, ts

SNAPSHOTS = "feed_offset bigint, client_id bigint, snapshot_ts timestamp"
PAYMENTS = "txn_id bigint, p_client bigint, ts timestamp"


def test_interval_join_goes_on_after_a_restart(spark, tmp_path):
    """Three runs, whose rows come within the allowed delay; some lie exactly 60 days apart, some a second more."""
    start = ts(2024, 1, 1)

    def day(n, seconds=0):
        return start + dt.timedelta(days=n, seconds=seconds)

    runs = [
        ([(1, 7, day(0)), (2, 8, day(1))], [(10, 7, day(60)), (11, 7, day(60, 1))]),
        ([(3, 7, day(2)), (4, 9, day(3))], [(12, 8, day(-29)), (13, 7, day(-28))]),
        ([(5, 8, day(4)), (6, None, day(4))], [(14, 9, day(63)), (15, 8, day(64)), (16, 5, day(4))]),
    ]
    table = KeyedTable(str(tmp_path / "pairs"), FS.PAIR_SCHEMA, ["feed_offset", "txn_id"])
    sink = FS.IntervalJoinStream(table)
    for snaps, pays in runs:
        spark.createDataFrame(snaps, SNAPSHOTS).coalesce(1).write.mode("append").parquet(str(tmp_path / "s"))
        spark.createDataFrame(pays, PAYMENTS).coalesce(1).write.mode("append").parquet(str(tmp_path / "p"))
        joined = FS.interval_join_stream(spark.readStream.schema(SNAPSHOTS).parquet(str(tmp_path / "s")),
                                         spark.readStream.schema(PAYMENTS).parquet(str(tmp_path / "p")))
        sink.start(joined, str(tmp_path / "checkpoint")).awaitTermination()
    all_snaps = [s for snaps, _ in runs for s in snaps]
    all_pays = [p for _, pays in runs for p in pays]
    want = []
    for offset, client, at in all_snaps:
        near = [t for t, c, when in all_pays if c == client and abs(when - at) <= dt.timedelta(days=60)]
        want += [(offset, t) for t in near] or [(offset, None)]
    got = sink.read_with_pending(spark, spark.read.schema(SNAPSHOTS).parquet(str(tmp_path / "s")))
    assert sorted(((r.feed_offset, r.txn_id) for r in got.collect()), key=str) == sorted(want, key=str)


def test_refresh_replaces_the_tables_that_streams_keep(spark, tmp_path):
    raw_frame(spark, EVENTS).write.parquet(str(tmp_path / "ledger_events.parquet"))
    feed = [(1, ts(2024, 3, 1), json.dumps({"payload": {"id": i, "name": "C", "manager_id": 1}})) for i in (12, 13)]
    spark.createDataFrame([(k, *r[1:]) for k, r in enumerate(feed)], "feed_offset bigint, poll_ts timestamp, value string"
                          ).write.parquet(str(tmp_path / "client_feed.parquet"))
    root = str(tmp_path / "run" / "results")
    records = RJ.publish_result_updates(spark, str(tmp_path), str(tmp_path / "run")).collect()
    found = {(r.topic, r.key): json.loads(r.value) for r in records}
    assert len(found) == len(records)
    assert {k for t, k in found if t == "totalresults"} == {"allCredits", "allPayments", "allBalances"}
    assert found["mostnegbalance", "1"]["schema"]["name"] == "mostneg"
    assert found["nopayments", "12"]["payload"] == {"client_id": 12, "paid": True}
    assert found["nopayments", "13"]["payload"] == {"client_id": 13, "paid": False}
    assert found["windowedcreditperclient", "10"]["payload"] == {"client_id": 10, "total_credits_lastmonth": 10.0}
    tables = RS.result_tables(root)

    def contents():
        return {name: sorted(map(str, t.read(spark).collect())) for name, t in tables.items()}

    before = contents()
    # A client that the ledger does not know, and a wrong balance.
    tables["balanceperclient"].apply(
        spark.createDataFrame([(99, 1.0), (10, 1.0)], "client_id bigint, current_balance double"), "wrong")
    tables["windowedcreditperclient"].apply(spark.createDataFrame(
        [(99, ts(2024, 3, 1), 1.0, 1.0)],
        "client_id bigint, window_start timestamp, total_exact double, total_credits_lastmonth double"), "wrong")
    assert contents() != before
    for _ in range(2):
        RJ.refresh_result_tables(spark, str(tmp_path), root)
        assert contents() == before
