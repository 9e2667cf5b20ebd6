"""Self-describing JSON envelopes: ``{"schema": {...}, "payload": {...}}``.

Dimension feeds arrive in this shape and results leave in it.  Decoding
tolerates a payload held as a JSON string; encoding derives the schema part
from the frame's own columns.  Results refuse null fields; source tables name the
columns that may be null, and write them as null.
"""

from __future__ import annotations

import json
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions import json_fields as J

RESULT_RECORD_NAME = "total data"

# Envelope field type names for Spark column types.
ENVELOPE_TYPES = {
    T.LongType: "int64",
    T.IntegerType: "int32",
    T.ShortType: "int16",
    T.ByteType: "int8",
    T.DoubleType: "double",
    T.FloatType: "float",
    T.StringType: "string",
    T.BooleanType: "boolean",
}


def opened(feed: DataFrame, text: str = "value") -> DataFrame:
    """``feed`` with its envelope as Variants: ``_root``, and ``_payload``, an object or the object in a string.

    Each envelope is parsed once, however many fields are read from it.
    """
    return (feed.withColumn("_root", J.json_object(F.col(text)))
            .withColumn("_payload", J.object_or_string_object(J.member(F.col("_root"), "payload"))))


def envelope_id(field: str = "id") -> Column:
    """Integer ``field`` of an opened envelope's payload, else of its top level, else null."""
    return F.coalesce(J.integer_value(J.member(F.col("_payload"), field)),
                      J.integer_value(J.member(F.col("_root"), field)))


def schema_literal(df: DataFrame, name: str = RESULT_RECORD_NAME, optional: Collection[str] = ()) -> str:
    """The envelope's schema part for the columns of ``df``, as JSON text."""
    fields = []
    for f in df.schema.fields:
        kind = next((v for k, v in ENVELOPE_TYPES.items() if isinstance(f.dataType, k)), None)
        if kind is None:
            raise TypeError(f"column {f.name} of type {f.dataType} has no envelope type")
        fields.append({"type": kind, "optional": f.name in optional, "field": f.name})
    return json.dumps({"type": "struct", "fields": fields, "optional": False, "name": name},
                      separators=(",", ":"))


def envelope_value(df: DataFrame, name: str = RESULT_RECORD_NAME, optional: Collection[str] = ()) -> Column:
    """The envelope record of each row of ``df``; only the fields in ``optional`` may be null."""
    payload = F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "false"})
    return F.concat(F.lit('{"schema":' + schema_literal(df, name, optional) + ',"payload":'), payload, F.lit("}"))


def encode_envelope(df: DataFrame, key: str, name: str = RESULT_RECORD_NAME,
                    on_null: str = "drop") -> DataFrame:
    """Rows of ``df`` as ``(key, value)`` envelope records.

    Every field is required, so a row with a null field is never encoded
    with the field left out: it is dropped (``on_null='drop'``) or raises an
    error when the frame is evaluated (``on_null='fail'``).
    """
    value = envelope_value(df, name)
    complete = F.lit(True)
    for c in df.columns:
        complete = complete & F.col(c).isNotNull()
    if on_null == "fail":
        value = F.when(complete, value).otherwise(
            F.raise_error(F.lit("envelope field is null")).cast("string"))
        return df.select(F.col(key).alias("key"), value.alias("value"))
    return df.where(complete).select(F.col(key).alias("key"), value.alias("value"))


def encode_transactions(valid: DataFrame) -> DataFrame:
    """Valid events in the input wire format: ``txn_id, topic, key, value``.

    The body carries ``value`` (amount), ``currencyName``,
    ``currencyExchangeRate`` and ``manager_id``, nulls written out rather than
    dropped; numbers are written from the exact decimals.
    """
    body = F.to_json(
        F.struct(F.col("amount").alias("value"), F.col("currency_name").alias("currencyName"),
                 F.col("exchange_rate").alias("currencyExchangeRate"), "manager_id"),
        {"ignoreNullFields": "false"})
    topic = (F.when(F.col("kind") == "credit", F.lit("Credits"))
             .when(F.col("kind") == "payment", F.lit("Payments")))
    return valid.select("txn_id", topic.alias("topic"), F.col("client_id").alias("key"),
                        body.alias("value"))
