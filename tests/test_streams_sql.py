"""Stream jobs: what their result tables hold after the landed input, against reference SQL."""

import json

import pytest

from ledgerlake.operators import ledger as L
from ledgerlake.operators.reconcile import expected_metrics, reconcile, summed
from ledgerlake.plans import reports as P
from ledgerlake.plans import results as RJ
from tests.golden import raw_frame
from tests.frames import duck, rows_of_spark, rows_of_sql


def test_export_envelope_decodes_to_balances(spark, sf001):
    got = RJ.export_results_envelope(spark, sf001)
    _, want = rows_of_sql(duck(sf001), P.BALANCE_PER_CLIENT_SQL)
    balances = dict(want)
    rows = rows_of_spark(got)
    assert len(rows) == len(balances)
    for key, value in rows:
        doc = json.loads(value)
        assert doc["schema"]["name"] == "total data"
        assert [f["field"] for f in doc["schema"]["fields"]] == ["client_id", "current_balance"]
        assert doc["payload"]["client_id"] == key
        assert doc["payload"]["current_balance"] == pytest.approx(balances[key], rel=1e-9)


def test_reconcile_finds_everything_consistent(spark, sf001):
    assert RJ.reconcile_results(spark, sf001).count() == 0


def test_reconcile_reports_changed_missing_and_extra_figures(spark):
    figures = "metric string, key string, value double"
    ledger = spark.createDataFrame([("a", "1", 5.0), ("a", "2", 6.0), ("a", "3", 7.0), ("b", "1", 1.0)], figures)
    stored = spark.createDataFrame([("a", "1", 5.0), ("a", "2", 6.5), ("a", "4", 8.0)], figures)
    assert sorted(map(tuple, reconcile(ledger, stored).select("metric", "key", "status").collect())) == [
        ("a", "2", "differs"), ("a", "3", "missing"), ("a", "4", "unexpected"), ("b", "1", "missing")]


def test_expected_figures_come_from_few_sums(spark):
    # One client's second credit, under the same manager, joins the first one's row.
    valid = L.valid_events(raw_frame(spark, copies=(1, 5)))
    sums = summed(valid)
    assert sums.count() == valid.select("kind", "client_id", "manager_id").distinct().count() == valid.count() - 2
    assert sorted(map(tuple, expected_metrics(sums).collect())) == sorted(map(tuple, expected_metrics(valid).collect()))


def test_refresh_writes_eight_tables(spark, sf001):
    out = {r.table: r.rows for r in RJ.refresh_result_tables(spark, sf001).collect()}
    assert set(out) == {"creditsperclient", "paymentsperclient", "balanceperclient",
                        "totalresults", "windowedcreditperclient", "nopayments",
                        "mostnegbalance", "bestrevenue"}
    assert out["totalresults"] == 3 and out["mostnegbalance"] == 1
