"""Declared schemas of the input tables and of the typed frames.

Inputs are always read with these schemas, never inferred, so batch and
stream reads agree and a changed file layout fails loudly.
"""

from pyspark.sql import types as T

# Money: amounts carry at most six decimals, rates are short decimal forms.
AMOUNT = T.DecimalType(18, 6)
RATE = T.DecimalType(12, 6)

LEDGER_EVENTS = T.StructType([
    T.StructField("txn_id", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("key", T.LongType()),
    T.StructField("value", T.StringType()),
])

PERSONS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("manager_id", T.LongType()),
])

MANAGERS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
])

CURRENCIES = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("exchangerate", T.DoubleType()),
])

# client_feed and currency_feed share the layout of a polled topic.
FEED = T.StructType([
    T.StructField("feed_offset", T.LongType()),
    T.StructField("poll_ts", T.TimestampType()),
    T.StructField("key", T.LongType()),
    T.StructField("value", T.StringType()),
])

MANAGER_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

CLIENT_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("manager_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
])

CURRENCY_LINES = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

TABLES = {
    "ledger_events": LEDGER_EVENTS,
    "recent_events": LEDGER_EVENTS,
    "persons": PERSONS,
    "managers": MANAGERS,
    "currencies": CURRENCIES,
    "client_feed": FEED,
    "currency_feed": FEED,
    "manager_requests": MANAGER_REQUESTS,
    "client_requests": CLIENT_REQUESTS,
    "currency_lines": CURRENCY_LINES,
}

# The raw record frame: topic mapped to kind, everything else untouched.
RAW = T.StructType([
    T.StructField("txn_id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("key", T.LongType()),
    T.StructField("value", T.StringType()),
])
