"""A hand-built ledger of eight events covering window edges and leader changes.

All rows are made up for the tests.  Managers 1 to 3 (3 has no clients),
clients 10..14 (14 has no activity), currencies dollar 0.75 and pound 1.25.
"""

import datetime as dt
import json

UTC = dt.timezone.utc


def ts(*a):
    return dt.datetime(*a, tzinfo=UTC)


AS_OF = ts(2024, 4, 1)

# txn_id, topic, ts, client, manager, amount, currency, rate
EVENTS = [
    (1, "Credits", ts(2024, 1, 10), 10, 1, 100, "euro", 1.0),
    (2, "Credits", ts(2024, 1, 17, 23, 59, 59), 11, 1, 80, "dollar", 0.75),
    (3, "Credits", ts(2024, 1, 18), 11, 1, 16, "pound", 1.25),
    (4, "Payments", ts(2024, 1, 31, 23, 59, 59), 11, 1, 10, "euro", 1.0),
    (5, "Payments", ts(2024, 2, 1), 12, 2, 160, "pound", 1.25),
    (6, "Credits", ts(2024, 3, 20), 13, 2, 40, "dollar", 0.75),
    (7, "Credits", ts(2024, 3, 21), 10, 1, 8, "pound", 1.25),
    (8, "Payments", ts(2024, 3, 25), 10, 1, 120, "dollar", 0.75),
]

RAW_SCHEMA = "txn_id bigint, topic string, ts timestamp, key bigint, value string"


def raw_rows(events=EVENTS, copies=()):
    rows = []
    for txn, topic, t, client, mgr, amount, cur, rate in events:
        body = json.dumps({"value": amount, "currencyName": cur,
                           "currencyExchangeRate": rate, "manager_id": mgr})
        rows.append((txn, topic, t, client, body))
    for txn in copies:
        rows.append(next(r for r in rows if r[0] == txn))
    return rows


def raw_frame(spark, events=EVENTS, copies=()):
    return spark.createDataFrame(raw_rows(events, copies), RAW_SCHEMA)


def clients_frame(spark):
    return spark.createDataFrame(
        [(10, "C10", 1), (11, "C11", 1), (12, "C12", 2), (13, "C13", 2), (14, "C14", None)],
        "client_id bigint, name string, manager_id bigint")


def managers_frame(spark):
    return spark.createDataFrame([(1, "Rui"), (2, "Sol"), (3, "Tea")],
                                 "manager_id bigint, name string")
