"""Jobs that write the valid events first write only the columns they read."""

import os

import pytest

from ledgerlake.plans import reports, results
from ledgerlake.session import shared_dir


@pytest.mark.parametrize("job, columns", [
    (reports.enrich_transactions_as_of, ["txn_id", "client_id", "ts"]),
    (reports.non_payer_forecast, ["client_id", "kind", "ts"]),
    (results.refresh_result_tables, ["kind", "ts", "client_id", "manager_id", "eur", "signed_eur"])])
def test_written_columns(spark, sf001, job, columns):
    folder = os.path.join(shared_dir(spark), "valid-events")
    before = os.listdir(folder) if os.path.exists(folder) else []
    job(spark, sf001)
    (new,) = set(os.listdir(folder)) - set(before)
    assert spark.read.parquet(os.path.join(folder, new, "rows")).columns == columns
