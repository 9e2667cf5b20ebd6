"""ledgerlake: credit and payment analytics for multi-currency ledgers on Spark.

Raw credit and payment records (JSON bodies keyed by client id) are parsed,
validated, de-duplicated and converted to euros once; per-client, per-manager
and portfolio results, 30-day bills, non-payer lists and the dimension tables
(clients, managers, currencies) are then derived with DataFrame and
Structured Streaming operators.  Package layout:

- ``sources``   readers for the landed tables, record streams, JDBC slices and
                snapshot feeds
- ``functions`` column-level building blocks: JSON field typing, envelopes,
                name trimming, numeral checks
- ``operators`` DataFrame -> DataFrame operators (aggregations, joins, scans)
- ``streaming`` incremental versions that keep keyed result tables current
- ``plans``     ready-made jobs of ``(spark, tables_dir)`` that read the
                input tables and return one result frame each
"""

__version__ = "0.1.0"
