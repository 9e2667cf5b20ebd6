"""Properties over generated ledgers (all rows made up by the generator, odd ones included)."""

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerlake.operators import aggregates as A
from ledgerlake.operators import ledger as L
from ledgerlake.operators import temporal as T

BASE = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

amounts = st.decimals(min_value="-1000", max_value="100000", places=2, allow_nan=False)
rates = st.sampled_from(["1.0", "0.75", "1.25", "0.0062", "0", "-1", "0.000037"])
bodies = st.one_of(
    st.builds(lambda a, r, q, m: json.dumps({"value": f"{a}" if q else float(a),
                                             "currencyExchangeRate": r if q else float(r),
                                             "manager_id": m, "currencyName": "euro"}),
              amounts, rates, st.booleans(), st.one_of(st.none(), st.integers(0, 4))),
    st.sampled_from(["", "not json", "[1,2]", "null", '{"value":1}', '{"value":"1,5","currencyExchangeRate":1}',
                     '{"currencyExchangeRate":1}', '{"value":true,"currencyExchangeRate":1}']),
)
events = st.lists(st.tuples(st.sampled_from(["Credits", "Payments"]), st.integers(0, 400),
                            st.one_of(st.none(), st.integers(1, 6)), bodies),
                  min_size=0, max_size=40)


def frame(spark, evs, copies):
    rows = [(i + 1, topic, BASE + dt.timedelta(days=d, seconds=i), key, body)
            for i, (topic, d, key, body) in enumerate(evs)]
    rows += [rows[j % len(rows)] for j in copies] if rows else []
    return spark.createDataFrame(rows, "txn_id bigint, topic string, ts timestamp, key bigint, value string")


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(evs=events, copies=st.lists(st.integers(0, 100), max_size=5), parts=st.integers(1, 5))
def test_ledger_identities(spark, evs, copies, parts):
    raw = frame(spark, evs, copies).repartition(parts)
    valid = L.valid_events(raw)
    quarantined = L.quarantine_malformed(raw)
    distinct = raw.select("txn_id").distinct().count()
    assert valid.count() + quarantined.count() == distinct

    totals = {r.aggregate: r.value for r in A.total_results(valid).collect()}
    balances = A.balance_per_client(valid).collect()
    if balances:
        assert abs(sum(r.current_balance for r in balances) - totals["allBalances"]) < 1e-6
        assert abs(totals.get("allPayments", 0.0) - totals.get("allCredits", 0.0)
                   - totals["allBalances"]) < 1e-6

    credits = {r.client_id: r.total_credits for r in A.credits_per_client(valid).collect()}
    windows = {}
    for r in A.credits_per_window(valid).collect():
        windows[r.client_id] = windows.get(r.client_id, 0.0) + r.total_credits
    assert credits.keys() == windows.keys()
    assert all(abs(credits[k] - windows[k]) < 1e-6 for k in credits)

    last = {}
    for r in T.running_client_totals(valid, chunk_days=3).orderBy("ts", "txn_id").collect():
        last[r.client_id] = r.current_balance
    assert last.keys() == {r.client_id for r in balances}
    assert all(abs(last[r.client_id] - r.current_balance) < 1e-6 for r in balances)


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(evs=events)
def test_results_ignore_partitioning(spark, evs):
    raw = frame(spark, evs, [])
    one = sorted(tuple(r) for r in A.client_totals(L.valid_events(raw.coalesce(1))).collect())
    many = sorted(tuple(r) for r in A.client_totals(L.valid_events(raw.repartition(7))).collect())
    assert one == many
    peaks = T.manager_peak_revenue(L.valid_events(raw), chunk_days=2)
    assert peaks.where(F.col("peak_revenue") < F.col("revenue")).count() == 0
    assert peaks.where(F.col("peak_revenue") < 0).count() == 0
