"""Jobs over the client, manager and currency dimensions and their feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.functions import envelope as E
from ledgerlake.operators import bulk_load as B
from ledgerlake.operators import dimensions as D
from ledgerlake.plans.inputs import Tables


def list_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.list_clients(Tables(spark, tables_dir).clients())


def client_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The name and manager of every client at any time, from the polled feed."""
    return D.client_history(Tables(spark, tables_dir).client_feed())


def list_managers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.list_managers(Tables(spark, tables_dir).managers())


def list_currencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.list_currencies(Tables(spark, tables_dir).currencies())


def resolve_client_manager(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return D.resolve_client_manager(t.clients(), t.managers())


def currencies_with_default(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.currencies_with_default(Tables(spark, tables_dir).currencies())


def extract_long_field(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.extract_long_field(Tables(spark, tables_dir).client_feed())


def decode_envelope(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.decode_client_feed(Tables(spark, tables_dir).client_feed())


def client_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The client dimension from the feed: each client's first version."""
    return D.client_dimension(Tables(spark, tables_dir).client_feed())


def currency_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The currency dimension from the feed, with the built-in euro."""
    return D.currency_dimension(Tables(spark, tables_dir).currency_feed())


def changelog_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    snaps = D.currency_snapshots(Tables(spark, tables_dir).currency_feed())
    return D.changelog_latest(snaps, "currency_id", ["name", "exchange_rate"])


def latest_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What an upsert of the client feed by id leaves: each client's last version."""
    snaps = D.client_snapshots(Tables(spark, tables_dir).client_feed())
    return D.changelog_latest(snaps, "client_id", ["name", "manager_id"])


def snapshot_new_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each client in the poll where it first appears."""
    snaps = D.client_snapshots(Tables(spark, tables_dir).client_feed())
    return D.first_versions(snaps, "client_id", ["name", "manager_id"])


def client_renames(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.client_renames(Tables(spark, tables_dir).client_feed())


def encode_envelope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The managers table as self-describing envelope records keyed by id."""
    m = Tables(spark, tables_dir).read("managers")
    return E.encode_envelope(m.select("id", "name"), key="id")


def normalize_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.normalize_names(Tables(spark, tables_dir).read("client_requests"))


def import_currency_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.import_currency_lines(Tables(spark, tables_dir).read("currency_lines"))


def manager_requests_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decisions on the manager requests against the stored managers (no write)."""
    t = Tables(spark, tables_dir)
    return B.add_managers(t.read("managers"), t.read("manager_requests"))


def client_requests_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return B.add_clients(t.read("persons"), t.read("managers"), t.read("client_requests"))


def currency_lines_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return B.add_currencies(t.read("currencies"), t.read("currency_lines"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).

# Client feed decoded: payload object, or an object held in a string payload.
CLIENT_FEED_DECODED_SQL = r"""
WITH f AS (
  SELECT feed_offset, poll_ts, CASE WHEN json_valid(value) THEN value END AS j FROM client_feed
), p AS (
  SELECT feed_offset, poll_ts, j,
    CASE WHEN json_type(j, '$.payload') = 'OBJECT' THEN json_extract(j, '$.payload')::VARCHAR
         WHEN json_type(j, '$.payload') = 'VARCHAR' THEN json_extract_string(j, '$.payload') END AS ptext
  FROM f
), q AS (
  SELECT feed_offset, poll_ts, j,
    CASE WHEN json_valid(ptext) THEN ptext END AS pv FROM p
), r AS (
  SELECT feed_offset, poll_ts, j, CASE WHEN json_type(pv) = 'OBJECT' THEN pv END AS pl FROM q
)
SELECT feed_offset, poll_ts,
  CASE WHEN json_type(pl, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(pl, '$.id') AS BIGINT) END AS id,
  CASE WHEN json_type(pl, '$.name') = 'VARCHAR' THEN json_extract_string(pl, '$.name') END AS name,
  CASE WHEN json_type(pl, '$.manager_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(pl, '$.manager_id') AS BIGINT) END AS manager_id,
  CASE WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.id') AS BIGINT) END AS top_id
FROM r
"""

DECODE_ENVELOPE_SQL = f"""
SELECT feed_offset, poll_ts, id, name, manager_id FROM ({CLIENT_FEED_DECODED_SQL})
"""

EXTRACT_LONG_FIELD_SQL = f"""
SELECT feed_offset, coalesce(id, top_id) AS id FROM ({CLIENT_FEED_DECODED_SQL})
"""

CLIENT_SNAPSHOTS_SQL = f"""
SELECT feed_offset, poll_ts, coalesce(id, top_id) AS client_id, name, manager_id
FROM ({CLIENT_FEED_DECODED_SQL}) WHERE coalesce(id, top_id) IS NOT NULL
"""

CLIENT_FEED_INGEST_SQL = f"""
SELECT client_id, arg_min(name, (poll_ts, feed_offset)) AS name,
       arg_min(manager_id, (poll_ts, feed_offset)) AS manager_id, min(poll_ts) AS first_seen
FROM ({CLIENT_SNAPSHOTS_SQL}) GROUP BY client_id
"""

SNAPSHOT_NEW_CLIENTS_SQL = f"""
SELECT client_id, arg_min(name, (poll_ts, feed_offset)) AS name,
       arg_min(manager_id, (poll_ts, feed_offset)) AS manager_id, min(poll_ts) AS poll_ts
FROM ({CLIENT_SNAPSHOTS_SQL}) GROUP BY client_id
"""

LATEST_CLIENTS_SQL = f"""
SELECT client_id, arg_max(name, (poll_ts, feed_offset)) AS name,
       arg_max(manager_id, (poll_ts, feed_offset)) AS manager_id
FROM ({CLIENT_SNAPSHOTS_SQL}) GROUP BY client_id
"""

CLIENT_RENAMES_SQL = f"""
WITH s AS (
  SELECT client_id, poll_ts, feed_offset, name,
         lag(name) OVER w AS prev, lag(feed_offset) OVER w AS prev_off
  FROM ({CLIENT_SNAPSHOTS_SQL})
  WINDOW w AS (PARTITION BY client_id ORDER BY poll_ts, feed_offset)
)
SELECT client_id, arg_min(name, (poll_ts, feed_offset)) AS first_name,
       arg_max(name, (poll_ts, feed_offset)) AS last_name,
       count(*) FILTER (WHERE prev_off IS NOT NULL AND name IS DISTINCT FROM prev)::BIGINT AS changes
FROM s GROUP BY client_id
HAVING count(*) FILTER (WHERE prev_off IS NOT NULL AND name IS DISTINCT FROM prev) > 0
"""

CURRENCY_SNAPSHOTS_SQL = r"""
WITH f AS (
  SELECT feed_offset, poll_ts, CASE WHEN json_valid(value) THEN value END AS j FROM currency_feed
), p AS (
  SELECT feed_offset, poll_ts, j,
    CASE WHEN json_type(j, '$.payload') = 'OBJECT' THEN json_extract(j, '$.payload')::VARCHAR
         WHEN json_type(j, '$.payload') = 'VARCHAR' THEN json_extract_string(j, '$.payload') END AS ptext
  FROM f
), q AS (
  SELECT feed_offset, poll_ts, j, CASE WHEN json_valid(ptext) THEN ptext END AS pv FROM p
), r AS (
  SELECT feed_offset, poll_ts, j, CASE WHEN json_type(pv) = 'OBJECT' THEN pv END AS pl FROM q
), d AS (
  SELECT feed_offset, poll_ts,
    CASE WHEN json_type(pl, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(pl, '$.id') AS BIGINT) END AS currency_id,
    CASE WHEN json_type(pl, '$.name') = 'VARCHAR' THEN json_extract_string(pl, '$.name') END AS name,
    TRY_CAST(json_extract_string(pl, '$.exchangerate') AS DOUBLE) AS exchange_rate
  FROM r
)
SELECT * FROM d WHERE currency_id IS NOT NULL
"""

CURRENCY_FEED_INGEST_SQL = f"""
SELECT currency_id, arg_min(name, (poll_ts, feed_offset)) AS name,
       arg_min(exchange_rate, (poll_ts, feed_offset)) AS exchange_rate
FROM ({CURRENCY_SNAPSHOTS_SQL}) WHERE currency_id <> 0 GROUP BY currency_id
UNION ALL SELECT 0, 'euro', 1.0
"""

CHANGELOG_LATEST_SQL = f"""
SELECT currency_id, arg_max(name, (poll_ts, feed_offset)) AS name,
       arg_max(exchange_rate, (poll_ts, feed_offset)) AS exchange_rate
FROM ({CURRENCY_SNAPSHOTS_SQL}) GROUP BY currency_id
"""

LIST_CLIENTS_SQL = "SELECT id AS client_id, name FROM persons"
LIST_MANAGERS_SQL = "SELECT id AS manager_id, name FROM managers"
LIST_CURRENCIES_SQL = "SELECT name, exchangerate AS exchange_rate FROM currencies"

RESOLVE_CLIENT_MANAGER_SQL = """
SELECT p.id AS client_id, p.name, p.manager_id, m.name AS manager_name
FROM persons p LEFT JOIN managers m ON m.id = p.manager_id
"""

CURRENCIES_WITH_DEFAULT_SQL = """
SELECT CAST(id AS BIGINT) AS currency_id, name, exchangerate AS exchange_rate FROM currencies WHERE id <> 0
UNION ALL SELECT 0, 'euro', 1.0
"""

# Leading and trailing U+0000..U+0020 removed.
NORMALIZE_NAMES_SQL = r"""
SELECT request_id, regexp_replace(name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS name
FROM client_requests
"""

IMPORT_CURRENCY_LINES_SQL = r"""
WITH s AS (
  SELECT line_no, string_split(line, ',') AS f FROM currency_lines WHERE line <> ''
), r AS (
  SELECT line_no, f[1] AS name,
         regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS rate_text FROM s
)
SELECT line_no, name,
  CASE WHEN regexp_full_match(rate_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
       THEN CAST(rate_text AS DOUBLE) END AS rate,
  CASE WHEN regexp_full_match(rate_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
       THEN 'valid' ELSE 'rejected' END AS status
FROM r
"""

# New ids: max stored id + position of the request in the batch.
MANAGER_BULK_LOAD_SQL = r"""
WITH r AS (
  SELECT request_id, regexp_replace(name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS name FROM manager_requests
), c AS (
  SELECT request_id, name FROM r WHERE name IS NOT NULL AND name NOT IN (SELECT name FROM managers WHERE name IS NOT NULL)
), first AS (SELECT min(request_id) AS request_id FROM c GROUP BY name)
SELECT r.request_id, r.name,
  CASE WHEN first.request_id IS NOT NULL THEN 'accepted' ELSE 'rejected' END AS status,
  CASE WHEN first.request_id IS NOT NULL THEN
    (SELECT coalesce(max(id), 0) FROM managers) + r.request_id - (SELECT min(request_id) FROM manager_requests) + 1
  END AS manager_id
FROM r LEFT JOIN first USING (request_id)
"""

CLIENT_BULK_LOAD_SQL = r"""
WITH r AS (
  SELECT request_id, regexp_replace(name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS name, manager_id
  FROM client_requests
), c AS (
  SELECT request_id, name FROM r
  WHERE name IS NOT NULL AND manager_id IS NOT NULL
    AND name NOT IN (SELECT name FROM persons WHERE name IS NOT NULL)
), first AS (SELECT min(request_id) AS request_id FROM c GROUP BY name)
SELECT r.request_id, r.name,
  CASE WHEN first.request_id IS NOT NULL THEN 'accepted' ELSE 'rejected' END AS status,
  CASE WHEN first.request_id IS NOT NULL THEN m.id END AS manager_id,
  CASE WHEN first.request_id IS NOT NULL THEN
    (SELECT coalesce(max(id), 0) FROM persons) + r.request_id - (SELECT min(request_id) FROM client_requests) + 1
  END AS client_id
FROM r LEFT JOIN first USING (request_id) LEFT JOIN managers m ON m.id = r.manager_id
"""

CURRENCY_BULK_LOAD_SQL = r"""
WITH s AS (
  SELECT line_no, string_split(line, ',') AS f FROM currency_lines WHERE line <> ''
), r AS (
  SELECT line_no, f[1] AS name,
         regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS rate_text FROM s
), v AS (
  SELECT line_no, name,
    CASE WHEN regexp_full_match(rate_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN CAST(CAST(rate_text AS FLOAT) AS DOUBLE) END AS rate
  FROM r
), c AS (
  SELECT line_no, name FROM v WHERE rate IS NOT NULL AND name NOT IN (SELECT name FROM currencies)
), first AS (SELECT min(line_no) AS line_no FROM c GROUP BY name)
SELECT v.line_no, v.name,
  CASE WHEN first.line_no IS NOT NULL THEN v.rate END AS exchange_rate,
  CASE WHEN first.line_no IS NOT NULL THEN 'accepted' ELSE 'rejected' END AS status,
  CASE WHEN first.line_no IS NOT NULL THEN
    (SELECT coalesce(max(id), 0) FROM currencies) + v.line_no - (SELECT min(line_no) FROM v) + 1
  END AS currency_id
FROM v LEFT JOIN first USING (line_no)
"""

CLIENT_HISTORY_SQL = f"""
WITH s AS (
  SELECT *, lag(feed_offset) OVER w IS NULL OR lag(name) OVER w IS DISTINCT FROM name
         OR lag(manager_id) OVER w IS DISTINCT FROM manager_id AS starts
  FROM ({CLIENT_SNAPSHOTS_SQL}) WINDOW w AS (PARTITION BY client_id ORDER BY poll_ts, feed_offset)
)
SELECT feed_offset, client_id, name, manager_id, poll_ts AS valid_from,
       lead(poll_ts) OVER (PARTITION BY client_id ORDER BY poll_ts, feed_offset) AS valid_to
FROM s WHERE starts
"""
