"""Window, bill and month results do not depend on the session time zone."""

from pyspark.sql import functions as F

from ledgerlake.plans import reports as P


def _instants(df, ts_cols):
    cols = [F.unix_seconds(F.col(c)).alias(c) if c in ts_cols else F.col(c) for c in df.columns]
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_results_same_in_another_zone(spark, sf001):
    jobs = [(P.credits_per_window, {"window_start", "window_end"}),
            (P.bill_per_client, {"window_start"}),
            (P.stale_bills, {"window_start"}),
            (P.payment_status, set())]
    utc = {j.__name__: _instants(j(spark, sf001), c) for j, c in jobs}
    months_utc = sorted(tuple(r) for r in P.client_activity_by_month(spark, sf001).collect())
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        for j, c in jobs:
            assert _instants(j(spark, sf001), c) == utc[j.__name__], j.__name__
        months = sorted(tuple(r) for r in P.client_activity_by_month(spark, sf001).collect())
        assert months == months_utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
