"""The hand-built ledger: every report against values worked out by hand."""

import datetime as dt

import pytest

from ledgerlake.operators import aggregates as A
from ledgerlake.operators import ledger as L
from ledgerlake.operators import ranking as R
from ledgerlake.operators import reports as P
from ledgerlake.operators import temporal as T
from tests.golden import AS_OF, clients_frame, managers_frame, raw_frame, ts


@pytest.fixture(scope="module")
def valid(spark):
    # Records 3 and 8 are delivered twice; they must count once.
    return L.valid_events(raw_frame(spark, copies=(3, 8)))


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_per_client_sums(valid):
    assert as_dict(A.credits_per_client(valid), "client_id", "total_credits") == {
        10: 110.0, 11: 80.0, 13: 30.0}
    assert as_dict(A.payments_per_client(valid), "client_id", "total_payments") == {
        10: 90.0, 11: 10.0, 12: 200.0}
    assert as_dict(A.balance_per_client(valid), "client_id", "current_balance") == {
        10: -20.0, 11: -70.0, 12: 200.0, 13: -30.0}


def test_totals_and_lookup(valid):
    totals = A.total_results(valid)
    assert as_dict(totals, "aggregate", "value") == {
        "allCredits": 220.0, "allPayments": 300.0, "allBalances": 80.0}
    assert A.lookup_total(totals, "allPayments").first()["value"] == 300.0
    assert A.lookup_total(totals, "allpayments").first()["value"] == 0.0


def test_revenue_and_leaders(valid):
    assert as_dict(A.revenue_per_manager(valid), "manager_id", "revenue") == {1: 100.0, 2: 200.0}
    debt = R.highest_debt(A.balances_exact(valid)).collect()
    assert [(r.primary_key, r.client_id, r.current_balance) for r in debt] == [
        ("highestDebt", 11, -70.0)]
    top = R.top_manager(A.revenue_exact(valid)).collect()
    assert [(r.manager_id, r.revenue) for r in top] == [(2, 200.0)]


def test_windows_and_bills(valid):
    w = {(r.window_start, r.client_id): r.total_credits
         for r in A.credits_per_window(valid).collect()}
    assert w == {(dt.datetime(2023, 12, 19), 10): 100.0, (dt.datetime(2023, 12, 19), 11): 60.0,
                 (dt.datetime(2024, 1, 18), 11): 20.0, (dt.datetime(2024, 3, 18), 10): 10.0,
                 (dt.datetime(2024, 3, 18), 13): 30.0}
    bills = {r.client_id: (r.window_start, r.total_credits_lastmonth)
             for r in A.bill_per_client(valid).collect()}
    assert bills == {10: (dt.datetime(2024, 3, 18), 10.0), 11: (dt.datetime(2024, 1, 18), 20.0),
                     13: (dt.datetime(2024, 3, 18), 30.0)}
    stale = as_dict(A.stale_bills(A.bills_exact(valid)), "client_id", "windows_behind")
    assert stale == {10: 0, 11: 2, 13: 0}


def test_running_balance(valid):
    run = {r.txn_id: r.current_balance for r in T.running_client_totals(valid).collect()}
    assert [run[i] for i in range(1, 9)] == [-100, -60, -80, -70, 200, -30, -110, -20]
    # Small chunks force offsets to be carried across many pieces.
    run1 = {r.txn_id: r.current_balance for r in T.running_client_totals(valid, 1).collect()}
    assert run1 == run


def test_payment_status_and_non_payers(spark, valid):
    payers = T.recent_payers(valid, AS_OF)
    status = as_dict(T.payment_status(clients_frame(spark), payers), "client_id", "paid")
    assert status == {10: True, 11: False, 12: True, 13: False, 14: False}
    names = sorted(r.name for r in T.clients_without_payments(clients_frame(spark), payers).collect())
    assert names == ["C11", "C13", "C14"]
    per_mgr = {r.manager_id: (r.clients, r.non_payers) for r in
               T.non_payers_by_manager(managers_frame(spark), clients_frame(spark), payers).collect()}
    assert per_mgr == {1: (2, 1), 2: (2, 1), 3: (0, 0)}


def test_statement_and_portfolio(spark, valid):
    st = {r.client_id: (r.total_credits, r.total_payments, r.current_balance)
          for r in P.client_statement(clients_frame(spark), valid).collect()}
    assert st[14] == (0.0, 0.0, 0.0) and st[12] == (0.0, 200.0, 200.0)
    pf = {r.manager_id: (r.clients, r.debtors, r.total_balance) for r in
          P.manager_portfolio(managers_frame(spark), clients_frame(spark),
                              A.balances_exact(valid)).collect()}
    assert pf == {1: (2, 2, -90.0), 2: (2, 1, 170.0), 3: (0, 0, 0.0)}


def test_peak_revenue_after_negative_payment(spark):
    events = [(1, "Payments", ts(2024, 1, 1), 10, 7, 50, "euro", 1.0),
              (2, "Payments", ts(2024, 1, 2), 10, 7, -20, "euro", 1.0),
              (3, "Payments", ts(2024, 1, 3), 10, 0, 5, "euro", 1.0)]
    valid = L.valid_events(raw_frame(spark, events))
    rows = sorted((r.txn_id, r.revenue, r.peak_revenue)
                  for r in T.manager_peak_revenue(valid).collect())
    assert rows == [(1, 50.0, 50.0), (2, 30.0, 50.0)]


def test_peak_revenue_floors_at_zero_across_chunks(spark):
    events = [(1, "Payments", ts(2024, 1, 1), 10, 7, -5, "euro", 1.0),
              (2, "Payments", ts(2024, 1, 5), 10, 7, 8, "euro", 1.0),
              (3, "Payments", ts(2024, 1, 9), 10, 7, -10, "euro", 1.0),
              (4, "Payments", ts(2024, 1, 9, 1), 10, 7, 4, "euro", 1.0)]
    valid = L.valid_events(raw_frame(spark, events))
    rows = sorted((r.txn_id, r.revenue, r.peak_revenue)
                  for r in T.manager_peak_revenue(valid, chunk_days=1).collect())
    assert rows == [(1, -5.0, 0.0), (2, 3.0, 3.0), (3, -7.0, 3.0), (4, -3.0, 3.0)]


def test_only_debtor_repaid_to_zero_gives_no_leader(spark):
    events = [(1, "Credits", ts(2024, 1, 1), 10, 1, 5, "euro", 1.0),
              (2, "Payments", ts(2024, 1, 2), 10, 1, 5, "euro", 1.0)]
    valid = L.valid_events(raw_frame(spark, events))
    assert R.highest_debt(A.balances_exact(valid)).count() == 0


def test_ties_go_to_lowest_id(spark):
    events = [(1, "Credits", ts(2024, 1, 1), 20, 5, 5, "euro", 1.0),
              (2, "Credits", ts(2024, 1, 1), 19, 4, 5, "euro", 1.0),
              (3, "Payments", ts(2024, 1, 2), 20, 5, 9, "euro", 1.0),
              (4, "Payments", ts(2024, 1, 2), 19, 4, 9, "euro", 1.0)]
    valid = L.valid_events(raw_frame(spark, events))
    assert R.highest_debt(A.balances_exact(valid)).count() == 0
    valid2 = L.valid_events(raw_frame(spark, events[:2]))
    assert R.highest_debt(A.balances_exact(valid2)).first().client_id == 19
    assert R.top_manager(A.revenue_exact(valid)).first().manager_id == 4


def test_empty_ledger(spark):
    valid = L.valid_events(raw_frame(spark, []))
    assert A.total_results(valid).count() == 0
    assert A.lookup_total(A.total_results(valid), "allCredits").first()["value"] == 0.0
    assert R.highest_debt(A.balances_exact(valid)).count() == 0
    payers = T.recent_payers(valid, AS_OF)
    assert T.clients_without_payments(clients_frame(spark), payers).count() == 5


def test_interval_join_pairs_and_unmatched(spark, valid):
    snaps = spark.createDataFrame([(100, 10, AS_OF), (101, 11, AS_OF), (102, 14, AS_OF)],
                                  "feed_offset bigint, client_id bigint, snapshot_ts timestamp")
    pays = L.payments(valid).select("txn_id", "client_id", "ts")
    got = sorted((r.feed_offset, r.txn_id, r.paid) for r in
                 T.client_payment_interval_join(snaps, pays).collect())
    assert got == [(100, 8, True), (101, None, False), (102, None, False)]
    # Exactly 60 days before the snapshot is inside, one second more is not.
    edge = spark.createDataFrame([(200, 12, ts(2024, 4, 1)), (201, 11, ts(2024, 4, 1))],
                                 "feed_offset bigint, client_id bigint, snapshot_ts timestamp")
    got = sorted((r.feed_offset, r.txn_id) for r in
                 T.client_payment_interval_join(edge, pays).collect())
    assert got == [(200, 5), (201, None)]
