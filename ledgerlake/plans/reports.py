"""Jobs that answer the ledger reports: per-client, per-manager, windows, rankings."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import aggregates as A
from ledgerlake.operators import dimensions as D
from ledgerlake.operators import forecast
from ledgerlake.operators import ledger as L
from ledgerlake.operators import ranking as R
from ledgerlake.operators import reports as P
from ledgerlake.operators import settlement
from ledgerlake.operators import temporal as T
from ledgerlake.plans.inputs import DEFAULT_AS_OF, Tables, written
from ledgerlake.plans.dimensions import CLIENT_HISTORY_SQL, CLIENT_SNAPSHOTS_SQL
from ledgerlake.plans.records import with_valid
from ledgerlake.session import run_dir, shared_dir

TOTAL_LABEL = "allPayments"


def balance_per_client(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.balance_per_client(Tables(spark, tables_dir).valid())


def credits_per_client(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.credits_per_client(Tables(spark, tables_dir).valid())


def payments_per_client(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.payments_per_client(Tables(spark, tables_dir).valid())


def client_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.client_totals(Tables(spark, tables_dir).valid())


def total_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.total_results(Tables(spark, tables_dir).valid())


def lookup_total(spark: SparkSession, tables_dir: str, label: str = TOTAL_LABEL) -> DataFrame:
    return A.lookup_total(A.total_results(Tables(spark, tables_dir).valid()), label)


def revenue_per_manager(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.revenue_per_manager(Tables(spark, tables_dir).valid())


def credits_per_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.credits_per_window(Tables(spark, tables_dir).valid())


def bill_per_client(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.bill_per_client(Tables(spark, tables_dir).valid())


def stale_bills(spark: SparkSession, tables_dir: str) -> DataFrame:
    shared_dir(spark)
    bills = A.bills_exact(Tables(spark, tables_dir).valid()).checkpoint(eager=True)
    return A.stale_bills(bills)


def debt_aging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each debtor's debt by age, counted back from the newest event of the ledger."""
    valid = Tables(spark, tables_dir).valid_once()
    return A.debt_aging(valid, valid.select(F.max("ts")).scalar())


def settle_credits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which payment settled which credit and when, oldest first, and what is still open."""
    return settlement.settle_credits(Tables(spark, tables_dir).valid_once("txn_id", "kind", "ts", "client_id", "eur"))


def manager_handover_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each client's events first named each of its managers, over all years."""
    return A.manager_handover_dates(L.valid_events(Tables(spark, tables_dir).all_events()))


def merge_duplicate_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What clients that are stored under several spellings owe over all their ids."""
    t = Tables(spark, tables_dir)
    return D.merge_duplicate_clients(t.clients(), A.balances_exact(t.valid()))


def clients_in_debt(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.clients_in_debt(A.balances_exact(Tables(spark, tables_dir).valid()))


def highest_debt(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.highest_debt(A.balances_exact(Tables(spark, tables_dir).valid()))


def top_manager(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.top_manager(A.revenue_exact(Tables(spark, tables_dir).valid()))


def highest_debt_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return R.highest_debt_report(A.balances_exact(t.valid()), t.clients())


def top_manager_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return R.top_manager_report(A.revenue_exact(t.valid()), t.managers())


def client_statement(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return P.client_statement(t.clients(), t.valid())


def debtors_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return P.debtors_report(A.balances_exact(t.valid()), t.clients(), t.managers())


def manager_portfolio(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return P.manager_portfolio(t.managers(), t.clients(), A.balances_exact(t.valid()))


def enrich_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return P.enrich_transactions(t.valid(), t.clients(), t.currencies())


def enrich_transactions_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every event with its client's name and manager as they were at the time of the event."""
    t = Tables(spark, tables_dir)
    valid = t.valid_once("txn_id", "client_id", "ts")
    return P.enrich_transactions_as_of(valid, D.client_history(t.client_feed()), valid.select(F.max("ts")).scalar())


def debt_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every period in which a client was in debt."""
    valid = Tables(spark, tables_dir).valid_once(*T.RUNNING_COLUMNS)
    return T.debt_episodes(written(T.running_balances(valid), "balances"))


def unusual_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events of more than a hundred times the size that is typical for their client."""
    return T.unusual_amounts(Tables(spark, tables_dir).valid_once())


def non_payer_forecast(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """How likely each client is to make no payment in the next 60 days.

    By default the forecast is made 60 days before the newest event, so that it can be judged.
    """
    valid = Tables(spark, tables_dir).valid_once("client_id", "kind", "ts")
    judged = valid.select(F.max("ts") - F.expr(f"INTERVAL {T.LOOKBACK_DAYS} DAYS")).scalar()
    return forecast.non_payer_forecast(valid, judged if as_of is None else F.lit(as_of))


def currency_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return P.currency_exposure(t.valid(), t.currencies())


def rate_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return P.rate_drift(t.valid(), t.currencies())


def client_activity_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.client_activity_by_month(Tables(spark, tables_dir).valid())


def manager_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return P.manager_mismatches(t.valid(), t.clients())


def manager_revenue_by_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.manager_revenue_by_window(Tables(spark, tables_dir).valid())


def running_client_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.running_client_totals(Tables(spark, tables_dir).valid_once(*T.RUNNING_COLUMNS))


def manager_peak_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.manager_peak_revenue(Tables(spark, tables_dir).valid_once())


def _recent_payers(t: Tables, as_of: dt.datetime):
    # The look-back filter is applied to the raw records, before parsing and
    # de-duplication, so it reaches the Parquet scan as a pushed filter.
    lo = as_of - dt.timedelta(days=T.LOOKBACK_DAYS)
    ev = t.events()
    recent = ev.where((ev.topic == "Payments") & (ev.ts >= lo) & (ev.ts <= as_of))
    return T.recent_payers(L.valid_events(recent), as_of)


def payment_status(spark: SparkSession, tables_dir: str,
                   as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, tables_dir)
    return T.payment_status(t.clients(), _recent_payers(t, as_of))


def clients_without_payments(spark: SparkSession, tables_dir: str,
                             as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, tables_dir)
    return T.clients_without_payments(t.clients(), _recent_payers(t, as_of))


def non_payers_by_manager(spark: SparkSession, tables_dir: str,
                          as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, tables_dir)
    return T.non_payers_by_manager(t.managers(), t.clients(), _recent_payers(t, as_of))


def borrowing_non_payers(spark: SparkSession, tables_dir: str,
                         as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, tables_dir)
    lo = as_of - dt.timedelta(days=T.LOOKBACK_DAYS)
    ev = t.events()
    recent = ev.where((ev.ts >= lo) & (ev.ts <= as_of))
    return T.borrowing_non_payers(L.valid_events(recent), as_of)


def quiet_clients(spark: SparkSession, tables_dir: str, min_days: int = 90) -> DataFrame:
    shared_dir(spark)
    activity = T.last_activity(Tables(spark, tables_dir).valid()).checkpoint(eager=True)
    return T.quiet_clients(activity, min_days)


def client_payment_interval_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    snaps = D.client_snapshots(t.client_feed()).selectExpr(
        "feed_offset", "client_id", "poll_ts AS snapshot_ts")
    # The payments feed two branches (pairs and presence): computed once and
    # written, three columns wide, as a table in the shared folder.
    path = os.path.join(run_dir(spark, "interval-join"), "payments")
    L.payments(L.valid_events(L.payment_records(t.events()))).select("txn_id", "client_id", "ts").write.parquet(path)
    pays = spark.read.schema("txn_id bigint, client_id bigint, ts timestamp").parquet(path)
    return T.client_payment_interval_join(snaps, pays)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating what each job returns.

BALANCE_PER_CLIENT_SQL = with_valid("""
SELECT client_id, CAST(sum(signed_eur) AS DOUBLE) AS current_balance
FROM valid_events GROUP BY client_id
""")

CREDITS_PER_CLIENT_SQL = with_valid("""
SELECT client_id, CAST(sum(eur) AS DOUBLE) AS total_credits
FROM valid_events WHERE kind = 'credit' GROUP BY client_id
""")

PAYMENTS_PER_CLIENT_SQL = with_valid("""
SELECT client_id, CAST(sum(eur) AS DOUBLE) AS total_payments
FROM valid_events WHERE kind = 'payment' GROUP BY client_id
""")

CLIENT_TOTALS_SQL = with_valid("""
SELECT client_id,
       CAST(sum(eur) FILTER (WHERE kind = 'credit') AS DOUBLE) AS total_credits,
       CAST(sum(eur) FILTER (WHERE kind = 'payment') AS DOUBLE) AS total_payments,
       CAST(sum(signed_eur) AS DOUBLE) AS current_balance
FROM valid_events GROUP BY client_id
""")

TOTAL_RESULTS_SQL = with_valid("""
SELECT * FROM (
  SELECT 'allCredits' AS aggregate, CAST(sum(eur) FILTER (WHERE kind = 'credit') AS DOUBLE) AS value FROM valid_events
  UNION ALL
  SELECT 'allPayments', CAST(sum(eur) FILTER (WHERE kind = 'payment') AS DOUBLE) FROM valid_events
  UNION ALL
  SELECT 'allBalances', CAST(sum(signed_eur) AS DOUBLE) FROM valid_events
) WHERE value IS NOT NULL
""")

LOOKUP_TOTAL_SQL = with_valid("""
SELECT coalesce(CAST(sum(eur) FILTER (WHERE kind = 'payment') AS DOUBLE), 0.0) AS value
FROM valid_events
""")

REVENUE_PER_MANAGER_SQL = with_valid("""
SELECT manager_id, CAST(sum(eur) AS DOUBLE) AS revenue
FROM valid_events WHERE kind = 'payment' AND manager_id IS NOT NULL GROUP BY manager_id
""")

# Epoch-aligned 30-day windows: 2,592,000 seconds.
CREDITS_PER_WINDOW_SQL = with_valid("""
SELECT client_id,
       make_timestamp(w * 2592000000000) AS window_start,
       make_timestamp((w + 1) * 2592000000000) AS window_end,
       CAST(sum(eur) AS DOUBLE) AS total_credits
FROM (SELECT *, floor(epoch_us(ts) / 2592000000000)::BIGINT AS w FROM valid_events WHERE kind = 'credit')
GROUP BY client_id, w
""")

BILL_PER_CLIENT_SQL = with_valid("""
WITH win AS (
  SELECT client_id, floor(epoch_us(ts) / 2592000000000)::BIGINT AS w, sum(eur) AS total
  FROM valid_events WHERE kind = 'credit' GROUP BY ALL
)
SELECT client_id, make_timestamp(max(w) * 2592000000000) AS window_start,
       CAST(arg_max(total, w) AS DOUBLE) AS total_credits_lastmonth
FROM win GROUP BY client_id
""")

STALE_BILLS_SQL = with_valid("""
WITH win AS (
  SELECT client_id, floor(epoch_us(ts) / 2592000000000)::BIGINT AS w, sum(eur) AS total
  FROM valid_events WHERE kind = 'credit' GROUP BY ALL
), newest AS (
  SELECT floor(epoch_us(max(ts)) / 2592000000000)::BIGINT AS nw FROM valid_events WHERE kind = 'credit'
)
SELECT client_id, make_timestamp(max(w) * 2592000000000) AS window_start,
       CAST(arg_max(total, w) AS DOUBLE) AS total_credits_lastmonth,
       (any_value(nw) - max(w))::BIGINT AS windows_behind
FROM win, newest GROUP BY client_id
""")

CLIENTS_IN_DEBT_SQL = with_valid("""
SELECT client_id, CAST(sum(signed_eur) AS DOUBLE) AS current_balance
FROM valid_events GROUP BY client_id HAVING sum(signed_eur) < 0
""")

HIGHEST_DEBT_SQL = with_valid("""
SELECT 'highestDebt' AS primary_key, client_id, CAST(b AS DOUBLE) AS current_balance
FROM (SELECT client_id, sum(signed_eur) AS b FROM valid_events GROUP BY client_id)
WHERE b < 0 ORDER BY b, client_id LIMIT 1
""")

TOP_MANAGER_SQL = with_valid("""
SELECT 'highestRevenue' AS primary_key, manager_id, CAST(r AS DOUBLE) AS revenue
FROM (SELECT manager_id, sum(eur) AS r FROM valid_events
      WHERE kind = 'payment' AND manager_id IS NOT NULL GROUP BY manager_id)
WHERE r > 0 ORDER BY r DESC, manager_id LIMIT 1
""")

HIGHEST_DEBT_REPORT_SQL = with_valid("""
WITH top AS (
  SELECT client_id, b FROM (SELECT client_id, sum(signed_eur) AS b FROM valid_events GROUP BY client_id)
  WHERE b < 0 ORDER BY b, client_id LIMIT 1
)
SELECT top.client_id, p.name, CAST(top.b AS DOUBLE) AS current_balance
FROM top JOIN persons p ON p.id = top.client_id
""")

TOP_MANAGER_REPORT_SQL = with_valid("""
WITH top AS (
  SELECT manager_id, r FROM (SELECT manager_id, sum(eur) AS r FROM valid_events
        WHERE kind = 'payment' AND manager_id IS NOT NULL GROUP BY manager_id)
  WHERE r > 0 ORDER BY r DESC, manager_id LIMIT 1
)
SELECT top.manager_id, m.name, CAST(top.r AS DOUBLE) AS revenue
FROM top JOIN managers m ON m.id = top.manager_id
""")

CLIENT_STATEMENT_SQL = with_valid("""
WITH t AS (
  SELECT client_id, sum(eur) FILTER (WHERE kind = 'credit') AS c,
         sum(eur) FILTER (WHERE kind = 'payment') AS p, sum(signed_eur) AS b
  FROM valid_events GROUP BY client_id
)
SELECT p.id AS client_id, CAST(coalesce(c, 0) AS DOUBLE) AS total_credits,
       CAST(coalesce(t.p, 0) AS DOUBLE) AS total_payments,
       CAST(coalesce(b, 0) AS DOUBLE) AS current_balance
FROM persons p LEFT JOIN t ON t.client_id = p.id
""")

DEBTORS_REPORT_SQL = with_valid("""
WITH b AS (SELECT client_id, sum(signed_eur) AS b FROM valid_events GROUP BY client_id)
SELECT b.client_id, p.name, m.name AS manager_name, CAST(b.b AS DOUBLE) AS current_balance
FROM b LEFT JOIN persons p ON p.id = b.client_id LEFT JOIN managers m ON m.id = p.manager_id
WHERE b.b < 0
""")

MANAGER_PORTFOLIO_SQL = with_valid("""
WITH b AS (SELECT client_id, sum(signed_eur) AS b FROM valid_events GROUP BY client_id),
c AS (
  SELECT p.manager_id, count(*) AS clients, count(*) FILTER (WHERE coalesce(b.b, 0) < 0) AS debtors,
         sum(coalesce(b.b, 0)) AS total
  FROM persons p LEFT JOIN b ON b.client_id = p.id WHERE p.manager_id IS NOT NULL GROUP BY p.manager_id
)
SELECT m.id AS manager_id, m.name, coalesce(c.clients, 0)::BIGINT AS clients,
       coalesce(c.debtors, 0)::BIGINT AS debtors, CAST(coalesce(c.total, 0) AS DOUBLE) AS total_balance
FROM managers m LEFT JOIN c ON c.manager_id = m.id
""")

ENRICH_TRANSACTIONS_SQL = with_valid("""
WITH lookup AS (
  SELECT name, arg_min(id, id)::BIGINT AS currency_id, arg_min(exchangerate, id) AS stored_rate
  FROM currencies GROUP BY name
  UNION ALL
  SELECT 'euro', 0, 1.0 WHERE NOT EXISTS (SELECT 1 FROM currencies WHERE name = 'euro')
)
SELECT v.txn_id, v.client_id, p.manager_id AS client_manager_id, v.currency_name,
       l.currency_id, l.stored_rate
FROM valid_events v LEFT JOIN persons p ON p.id = v.client_id
LEFT JOIN lookup l ON l.name = v.currency_name
""")

RUNNING_CLIENT_TOTALS_SQL = with_valid("""
SELECT txn_id, client_id, ts,
  CAST(tc AS DOUBLE) AS total_credits, CAST(tp AS DOUBLE) AS total_payments,
  CAST(tp - tc AS DOUBLE) AS current_balance
FROM (
  SELECT txn_id, client_id, ts,
    sum(CASE WHEN kind = 'credit' THEN eur ELSE 0 END) OVER w AS tc,
    sum(CASE WHEN kind = 'payment' THEN eur ELSE 0 END) OVER w AS tp
  FROM valid_events
  WINDOW w AS (PARTITION BY client_id ORDER BY ts, kind, txn_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
""")

MANAGER_PEAK_REVENUE_SQL = with_valid("""
SELECT txn_id, manager_id, ts, CAST(rev AS DOUBLE) AS revenue,
       CAST(greatest(max(rev) OVER w, 0) AS DOUBLE) AS peak_revenue
FROM (
  SELECT txn_id, manager_id, ts, sum(eur) OVER w AS rev
  FROM valid_events WHERE kind = 'payment' AND manager_id IS NOT NULL
  WINDOW w AS (PARTITION BY manager_id ORDER BY ts, txn_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
WINDOW w AS (PARTITION BY manager_id ORDER BY ts, txn_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
""")

_RECENT_PAYERS = """
WITH recent AS (
  SELECT DISTINCT client_id FROM valid_events
  WHERE kind = 'payment' AND ts >= TIMESTAMPTZ '2025-01-01 00:00:00+00' - INTERVAL 60 DAYS
    AND ts <= TIMESTAMPTZ '2025-01-01 00:00:00+00'
)"""

PAYMENT_STATUS_SQL = with_valid(f"""
{_RECENT_PAYERS.strip()}
SELECT p.id AS client_id, r.client_id IS NOT NULL AS paid
FROM persons p LEFT JOIN recent r ON r.client_id = p.id
""")

CLIENTS_WITHOUT_PAYMENTS_SQL = with_valid(f"""
{_RECENT_PAYERS.strip()}
SELECT p.id AS client_id, p.name FROM persons p
WHERE p.id NOT IN (SELECT client_id FROM recent)
""")

NON_PAYERS_BY_MANAGER_SQL = with_valid(f"""
{_RECENT_PAYERS.strip()}
SELECT m.id AS manager_id,
       count(p.id)::BIGINT AS clients,
       count(p.id) FILTER (WHERE p.id NOT IN (SELECT client_id FROM recent))::BIGINT AS non_payers
FROM managers m LEFT JOIN persons p ON p.manager_id = m.id
GROUP BY m.id
""")

CLIENT_PAYMENT_INTERVAL_JOIN_SQL = with_valid("""
WITH snaps AS (
  SELECT feed_offset, client_id, poll_ts AS snapshot_ts FROM (""" + CLIENT_SNAPSHOTS_SQL + """)
), pairs AS (
  SELECT s.feed_offset, s.client_id, s.snapshot_ts, v.txn_id, true AS paid
  FROM snaps s JOIN valid_events v
    ON v.client_id = s.client_id AND v.kind = 'payment'
   AND v.ts >= s.snapshot_ts - INTERVAL 60 DAYS AND v.ts <= s.snapshot_ts + INTERVAL 60 DAYS
)
SELECT * FROM pairs
UNION ALL
SELECT feed_offset, client_id, snapshot_ts, NULL::BIGINT, false FROM snaps
WHERE feed_offset NOT IN (SELECT feed_offset FROM pairs)
""")

_CURRENCY_LOOKUP = """
lookup AS (
  SELECT name, arg_min(id, id)::BIGINT AS currency_id, arg_min(exchangerate, id) AS stored_rate
  FROM currencies GROUP BY name
  UNION ALL
  SELECT 'euro', 0, 1.0 WHERE NOT EXISTS (SELECT 1 FROM currencies WHERE name = 'euro')
)"""

CURRENCY_EXPOSURE_SQL = with_valid(f"""
WITH {_CURRENCY_LOOKUP.strip()}
SELECT v.currency_name, count(*)::BIGINT AS events,
       CAST(coalesce(sum(eur) FILTER (WHERE kind = 'credit'), 0) AS DOUBLE) AS credits_eur,
       CAST(coalesce(sum(eur) FILTER (WHERE kind = 'payment'), 0) AS DOUBLE) AS payments_eur,
       bool_or(l.name IS NOT NULL) AS known
FROM valid_events v LEFT JOIN lookup l ON l.name = v.currency_name
GROUP BY v.currency_name
""")

RATE_DRIFT_SQL = with_valid(f"""
WITH {_CURRENCY_LOOKUP.strip()}
SELECT v.txn_id, v.client_id, v.ts, v.currency_name, CAST(v.exchange_rate AS DOUBLE) AS event_rate,
       l.stored_rate
FROM valid_events v JOIN lookup l ON l.name = v.currency_name
WHERE CAST(CAST(v.exchange_rate AS FLOAT) AS DOUBLE) <> l.stored_rate
""")

MANAGER_REVENUE_BY_WINDOW_SQL = with_valid("""
SELECT manager_id, make_timestamp(w * 2592000000000) AS window_start, CAST(sum(eur) AS DOUBLE) AS revenue
FROM (SELECT *, floor(epoch_us(ts) / 2592000000000)::BIGINT AS w FROM valid_events
      WHERE kind = 'payment' AND manager_id IS NOT NULL)
GROUP BY manager_id, w
""")

BORROWING_NON_PAYERS_SQL = with_valid("""
SELECT client_id, CAST(sum(eur) FILTER (WHERE kind = 'credit') AS DOUBLE) AS credits,
       max(ts) FILTER (WHERE kind = 'credit') AS last_credit
FROM valid_events
WHERE ts >= TIMESTAMPTZ '2025-01-01 00:00:00+00' - INTERVAL 60 DAYS
  AND ts <= TIMESTAMPTZ '2025-01-01 00:00:00+00'
GROUP BY client_id
HAVING count(*) FILTER (WHERE kind = 'credit') > 0 AND count(*) FILTER (WHERE kind = 'payment') = 0
""")

QUIET_CLIENTS_SQL = with_valid("""
WITH a AS (SELECT client_id, max(ts) AS last_event FROM valid_events GROUP BY client_id),
     n AS (SELECT max(last_event) AS newest FROM a)
SELECT client_id, last_event,
       floor((epoch(newest) - epoch(last_event)) / 86400)::BIGINT AS quiet_days
FROM a, n WHERE floor((epoch(newest) - epoch(last_event)) / 86400) >= 90
""")

CLIENT_ACTIVITY_BY_MONTH_SQL = with_valid("""
SELECT client_id, CAST(date_trunc('month', ts AT TIME ZONE 'UTC') AS DATE) AS month,
       count(*)::BIGINT AS events,
       CAST(coalesce(sum(eur) FILTER (WHERE kind = 'credit'), 0) AS DOUBLE) AS credits_eur,
       CAST(coalesce(sum(eur) FILTER (WHERE kind = 'payment'), 0) AS DOUBLE) AS payments_eur
FROM valid_events GROUP BY ALL
""")

MANAGER_MISMATCHES_SQL = with_valid("""
SELECT v.client_id, v.manager_id AS event_manager_id, p.manager_id AS stored_manager_id,
       count(*)::BIGINT AS events,
       CAST(coalesce(sum(eur) FILTER (WHERE kind = 'payment'), 0) AS DOUBLE) AS payments_eur
FROM valid_events v JOIN persons p ON p.id = v.client_id
WHERE v.manager_id IS DISTINCT FROM p.manager_id
GROUP BY ALL
""")

DEBT_AGING_SQL = with_valid("""
WITH aged AS (
  SELECT client_id, eur, (SELECT max(ts) FROM valid_events) - ts AS age,
         sum(eur) OVER (PARTITION BY client_id ORDER BY ts DESC, txn_id DESC) AS covered
  FROM valid_events WHERE kind = 'credit' AND eur > 0
), debts AS (
  SELECT client_id, -sum(signed_eur) AS debt FROM valid_events GROUP BY client_id HAVING sum(signed_eur) < 0
), parts AS (
  SELECT client_id, age, greatest(0, least(eur, debt - (covered - eur))) AS part FROM aged JOIN debts USING (client_id)
), young AS (
  SELECT client_id, coalesce(sum(part) FILTER (WHERE age <= INTERVAL 30 DAYS), 0) AS a,
         coalesce(sum(part) FILTER (WHERE age > INTERVAL 30 DAYS AND age <= INTERVAL 60 DAYS), 0) AS b
  FROM parts GROUP BY client_id
)
SELECT client_id, debt::DOUBLE AS debt, coalesce(a, 0)::DOUBLE AS up_to_30, coalesce(b, 0)::DOUBLE AS up_to_60,
       (debt - coalesce(a, 0) - coalesce(b, 0))::DOUBLE AS older
FROM debts LEFT JOIN young USING (client_id)
""")

SETTLE_CREDITS_SQL = with_valid("""
WITH sides AS (
  SELECT *, (kind = 'credit') = (eur > 0) AS charge, abs(eur) AS size FROM valid_events WHERE eur <> 0
), placed AS (
  SELECT txn_id, client_id, ts, charge, size,
         sum(size) OVER (PARTITION BY client_id, charge ORDER BY ts, txn_id ROWS UNBOUNDED PRECEDING) AS high
  FROM sides
), shared AS (
  SELECT c.client_id, c.txn_id AS charge_txn_id, r.txn_id AS receipt_txn_id,
         least(c.high, r.high) - greatest(c.high - c.size, r.high - r.size) AS eur, greatest(c.ts, r.ts) AS settled_ts
  FROM placed c JOIN placed r ON c.client_id = r.client_id AND c.charge AND NOT r.charge
    AND c.high > r.high - r.size AND r.high > c.high - c.size
), totals AS (
  SELECT client_id, coalesce(sum(size) FILTER (WHERE charge), 0) AS charged,
         coalesce(sum(size) FILTER (WHERE NOT charge), 0) AS received
  FROM placed GROUP BY client_id
)
SELECT client_id, charge_txn_id, receipt_txn_id, eur::DOUBLE AS eur, settled_ts FROM shared
UNION ALL
SELECT client_id, CASE WHEN charge THEN txn_id END, CASE WHEN NOT charge THEN txn_id END,
       least(size, high - least(charged, received))::DOUBLE, NULL
FROM placed JOIN totals USING (client_id) WHERE high > least(charged, received)
""")

MANAGER_HANDOVER_DATES_SQL = with_valid("""
SELECT client_id, manager_id, min(ts) AS first_ts, arg_min(txn_id, (ts, txn_id)) AS first_txn_id
FROM valid_events v
WHERE manager_id IS NOT NULL AND (SELECT count(DISTINCT manager_id) FROM valid_events o WHERE o.client_id = v.client_id) > 1
GROUP BY client_id, manager_id
""").replace("FROM ledger_events", "FROM (FROM ledger_events UNION ALL FROM recent_events)")

MERGE_DUPLICATE_CLIENTS_SQL = with_valid(r"""
WITH named AS (
  SELECT id, NULLIF(lower(trim(regexp_replace(name, '[\x00-\x20]+', ' ', 'g'))), '') AS name FROM persons
), grouped AS (
  SELECT id, CASE WHEN name IS NULL THEN id ELSE min(id) OVER (PARTITION BY name) END AS client_id FROM named
)
SELECT g.client_id, count(DISTINCT g.id) AS merged_ids, coalesce(sum(v.signed_eur), 0)::DOUBLE AS current_balance
FROM grouped g LEFT JOIN valid_events v ON v.client_id = g.id GROUP BY g.client_id
""")

ENRICH_TRANSACTIONS_AS_OF_SQL = with_valid(f"""
WITH history AS ({CLIENT_HISTORY_SQL})
SELECT v.txn_id, v.client_id, v.ts, h.name AS client_name, h.manager_id AS client_manager_id, h.valid_from
FROM valid_events v LEFT JOIN history h ON h.client_id = v.client_id AND h.valid_from <= v.ts
  AND (h.valid_to IS NULL OR v.ts < h.valid_to)
""")

DEBT_EPISODES_SQL = with_valid("""
WITH run AS (
  SELECT *, sum(signed_eur) OVER (PARTITION BY client_id ORDER BY ts, kind, txn_id) AS balance FROM valid_events
), marked AS (
  SELECT *, lead(ts) OVER w AS next_ts,
         count(*) FILTER (WHERE balance >= 0) OVER w AS episode FROM run WINDOW w AS (PARTITION BY client_id ORDER BY ts, kind, txn_id)
)
SELECT arg_min(txn_id, (ts, kind, txn_id)) AS first_txn_id, client_id, min(ts) AS started,
       CASE WHEN count(*) = count(next_ts) THEN max(next_ts) END AS ended, CAST(min(balance) AS DOUBLE) AS lowest_balance
FROM marked WHERE balance < 0 GROUP BY client_id, episode
""")

UNUSUAL_AMOUNTS_SQL = with_valid("""
WITH ranked AS (
  SELECT client_id, abs(eur) AS size, row_number() OVER (PARTITION BY client_id ORDER BY abs(eur)) AS place,
         count(*) OVER (PARTITION BY client_id) AS n FROM valid_events WHERE eur <> 0
), typical AS (
  SELECT client_id, min(size) + max(size) AS twice FROM ranked
  WHERE place IN ((n + 1) // 2, n // 2 + 1) GROUP BY client_id
)
SELECT txn_id, client_id, CAST(eur AS DOUBLE) AS eur, CAST(twice AS DOUBLE) / 2 AS typical_eur
FROM valid_events JOIN typical USING (client_id) WHERE abs(eur) * 2 > 100 * twice
""")
