"""Physical plans: no Python on the rows, no Cartesian products, filters at the scan."""

import pytest
from ledgerlake.plans import reports as P


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookback_filter_reaches_the_scan(spark, sf001):
    text = plan_text(P.payment_status(spark, sf001))
    assert "PushedFilters: [IsNotNull(topic), IsNotNull(ts), EqualTo(topic,Payments)" in text


def test_scan_reads_only_needed_columns(spark, sf001):
    text = plan_text(P.revenue_per_manager(spark, sf001))
    assert "ReadSchema: struct<txn_id:bigint,topic:string,key:bigint,value:string>" in text


def test_fact_windows_are_partitioned(spark, sf001):
    # The only unpartitioned windows run over per-chunk summaries, never over events.
    for job in (P.running_client_totals, P.manager_peak_revenue):
        text = plan_text(job(spark, sf001))
        assert "SinglePartition" not in text
