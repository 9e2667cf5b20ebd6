"""From raw credit and payment records to the typed euro ledger.

A raw record is ``(txn_id, kind|topic, ts, key, value)`` with a JSON body
holding ``value`` (amount), ``currencyExchangeRate`` (euros per unit),
``currencyName`` and ``manager_id``.  Records may be delivered twice (same
``txn_id``, identical row); every operator here counts a ``txn_id`` once.

Shuffle plan: bodies are parsed map-side and reduced to narrow typed columns
before the single de-duplication exchange on ``txn_id`` (uniformly spread, so
no hot partition even when one client dominates).  Everything after that is
either map-side or partially aggregated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions import json_fields as J

CREDIT = "credit"
PAYMENT = "payment"

# Topic names of the two record streams and the kind each one carries.
TOPIC_KINDS = {"Credits": CREDIT, "Payments": PAYMENT}
KIND_TOPICS = {CREDIT: "Credits", PAYMENT: "Payments"}

# Quarantine reasons, in the order they are checked; the first failure wins.
NO_KEY = "no_key"
NOT_JSON = "not_json"
NO_AMOUNT = "no_amount"
NO_RATE = "no_rate"
NOT_NUMBER = "not_number"
UNKNOWN_TOPIC = "unknown_topic"

# Amounts and rates as they are multiplied: their product fits a decimal without rounding.
AMOUNT_TYPE = "decimal(22,6)"
RATE_TYPE = "decimal(15,10)"
# The same two numbers as they are published.
PUBLISHED = {"amount": "decimal(18,6)", "exchange_rate": "decimal(12,6)"}


def topic_to_kind(topic: Column) -> Column:
    return (F.when(topic == "Credits", F.lit(CREDIT))
            .when(topic == "Payments", F.lit(PAYMENT)))


def kind_to_topic(kind: Column) -> Column:
    return (F.when(kind == CREDIT, F.lit("Credits"))
            .when(kind == PAYMENT, F.lit("Payments")))


def raw_records(events: DataFrame) -> DataFrame:
    """The raw frame of the record streams: topic mapped to ``kind``.

    ``ts``, ``key`` and ``value`` pass through untouched; nothing is dropped
    for being late or malformed.  Copies of a ``txn_id`` appear once.
    """
    return (events.select("txn_id", topic_to_kind(F.col("topic")).alias("kind"),
                          "ts", "key", "value")
            .dropDuplicates(["txn_id"]))


def published(rows: DataFrame) -> DataFrame:
    """``rows`` with amount and rate in their published types; null where a number does not fit."""
    return rows.withColumns({c: F.col(c).try_cast(kind) for c, kind in PUBLISHED.items()})


# The members of a usual body, and how they are written there.
_MEMBERS = {"value": J.NUMERAL, "currencyExchangeRate": J.NUMERAL, "manager_id": J.INTEGER, "currencyName": J.TEXT}

# The members of most bodies: how they are written there, so that each fits its type, and that type.
_NUMERAL = r'-?(?:0|[1-9][0-9]{{0,{more}}})(?:\.[0-9]{{1,18}})?|"[+-]?[0-9]{{1,{most}}}(?:\.[0-9]{{1,18}})?"'
_FLAT = {"value": (_NUMERAL.format(more=14, most=15), AMOUNT_TYPE),
         "currencyExchangeRate": (_NUMERAL.format(more=3, most=4), RATE_TYPE),
         "manager_id": (f"null|{J.INTEGER}", "bigint"), "currencyName": (J.TEXT, "string")}

# What is wrong with a record, by number; 0 is nothing.
_REASONS = (NO_KEY, NOT_JSON, NO_AMOUNT, NO_RATE, NOT_NUMBER, UNKNOWN_TOPIC)


def _coded_records(events: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Map-side parse of every record; ``credit`` and ``fault`` stand for kind and reason.

    Both are of fixed width, so that reports which need no text can drop copies with a
    hash aggregate instead of a sort.  The parsed body is a column of its own: each
    body is parsed once per row.  Bodies that hold just the usual members are read straight
    into typed columns, which takes half the time; only others need a look at how each member is typed.
    """
    kept = [F.col(c).alias(f"raw_{c}") for c in carry]
    flat, read, body = F.col("_flat"), F.col("_read"), F.col("_body")
    told = events.select("txn_id", "topic", "ts", "key", "value", *kept,
                         J.is_flat_object(F.col("value"), {name: form for name, (form, _) in _FLAT.items()}).alias("_flat"))
    typed = F.from_json("value", ", ".join(f"{name} {kind}" for name, (_, kind) in _FLAT.items()))
    parsed = told.select("*", F.when(flat, typed).alias("_read"), F.when(~flat, J.json_object(F.col("value"))).alias("_body"))
    values = parsed.select(
        "*", F.when(flat, read["value"]).otherwise(J.decimal_value(body, "value", AMOUNT_TYPE)).alias("amount"),
        F.when(flat, read["currencyExchangeRate"]).otherwise(J.decimal_value(body, "currencyExchangeRate", RATE_TYPE)).alias("exchange_rate"),
        J.member(body, "manager_id").alias("_manager"), J.member(body, "currencyName").alias("_name"))
    credit = F.when(F.col("topic") == KIND_TOPICS[CREDIT], True).when(F.col("topic") == KIND_TOPICS[PAYMENT], False)
    fault = (F.when(F.col("key").isNull(), 1)
             .when(F.col("amount").isNotNull() & F.col("exchange_rate").isNotNull(), F.when(credit.isNull(), 6).otherwise(0))
             .when(body.isNull(), 2)
             .when(J.member(body, "value").isNull(), 3)
             .when(J.member(body, "currencyExchangeRate").isNull(), 4)
             .otherwise(5))
    return values.select(
        "txn_id", "topic", credit.alias("credit"), "ts", F.col("key").alias("client_id"),
        F.when(flat, read["manager_id"]).otherwise(J.integer_value(F.col("_manager"))).alias("manager_id"), "amount",
        F.when(flat, read["currencyName"]).otherwise(J.string_value(F.col("_name"))).alias("currency_name"),
        "exchange_rate", fault.alias("fault"), *[f"raw_{c}" for c in carry])


def _named(coded: DataFrame) -> DataFrame:
    kind = F.when(F.col("credit"), F.lit(CREDIT)).when(~F.col("credit"), F.lit(PAYMENT))
    reason = F.when(F.col("fault") > 0, F.element_at(F.lit(list(_REASONS)), F.greatest("fault", F.lit(1))))
    return coded.select(*[kind.alias("kind") if c == "credit" else reason.alias("reason") if c == "fault" else c
                          for c in coded.columns])


def typed_records(events: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Map-side parse of every record into typed columns plus a reject reason.

    Input columns: ``txn_id, topic, ts, key, value``.  Output keeps ``topic``
    and adds ``kind, client_id, amount, exchange_rate, currency_name,
    manager_id`` (as sent, 0 kept) and ``reason`` (null for a usable record),
    plus the raw columns named in ``carry``.  Not de-duplicated.
    """
    return _named(_coded_records(events, carry))


def _once(coded: DataFrame) -> DataFrame:
    """One row per ``txn_id`` (copies of a record are identical rows).

    Callers filter on the fault only after this.  A filter below it, or
    above a ``distinct`` over all columns, would be pushed down into the
    parse projections and evaluate the whole parse a second time inside the
    filter; above a de-duplication on ``txn_id`` alone it stays put and reads
    a plain column.
    """
    return coded.dropDuplicates(["txn_id"])


def _usable(events: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    return _named(_once(_coded_records(events, carry)).where(F.col("fault") == 0))


def parse_transactions(events: DataFrame) -> DataFrame:
    """Every distinct record as typed columns with a ``valid`` flag.

    Amount and rate accept JSON numbers and strings holding decimal numerals;
    fields that cannot be read are null.  ``manager_id`` is the integer as
    sent (0 stays 0).
    """
    valid = F.col("client_id").isNotNull() & F.col("amount").isNotNull() & F.col("exchange_rate").isNotNull()
    return (published(_named(_once(_coded_records(events))).withColumn("valid", valid))
            .select("txn_id", "kind", "ts", "client_id", "manager_id", "amount", "currency_name", "exchange_rate", "valid"))


def quarantine_malformed(events: DataFrame, keep_raw: bool = False) -> DataFrame:
    """Records that cannot be used, once per ``txn_id``, with the first reason.

    Reasons in check order: ``no_key``, ``not_json``, ``no_amount``,
    ``no_rate``, ``not_number``.  With ``keep_raw`` the record's ``ts``, ``key``
    and raw ``value`` are kept for the side table.
    """
    carry = ("ts", "key", "value") if keep_raw else ()
    extra = [F.col(f"raw_{c}").alias(c) for c in carry]
    return (_named(_once(_coded_records(events, carry)).where(F.col("fault") > 0))
            .select("txn_id", "topic", "reason", *extra))


def quarantine_summary(quarantined: DataFrame) -> DataFrame:
    """Quarantined records counted by topic and reason."""
    return (quarantined.groupBy("topic", "reason")
            .agg(F.count(F.lit(1)).alias("records")))


def valid_events(events: DataFrame) -> DataFrame:
    """Usable records, once per ``txn_id``, converted to euros.

    Columns: ``txn_id, kind, ts, client_id, manager_id, amount, currency_name,
    exchange_rate, eur, signed_eur``.  ``manager_id`` 0 means no manager and
    becomes null.  ``eur = amount * exchange_rate`` and ``signed_eur`` (credits
    negated) are exact decimals here; reports cast their sums to double.
    """
    eur = F.col("amount") * F.col("exchange_rate")
    return (_usable(events)
            .select("txn_id", "kind", "ts", "client_id",
                    F.when(F.col("manager_id") != 0, F.col("manager_id")).alias("manager_id"),
                    "amount", "currency_name", "exchange_rate",
                    eur.alias("eur"),
                    F.when(F.col("kind") == CREDIT, -eur).otherwise(eur).alias("signed_eur")))


def payment_records(events: DataFrame) -> DataFrame:
    """The raw records that can become payments, so that no other body is parsed for a report on payments."""
    return events.where(F.col("topic") == KIND_TOPICS[PAYMENT])


def ledger_table(valid: DataFrame) -> DataFrame:
    """The published ledger layout: euro columns as double."""
    return published(valid).select("txn_id", "kind", "ts", "client_id", "manager_id", "amount",
                        "currency_name", "exchange_rate",
                        F.col("eur").cast("double").alias("eur"),
                        F.col("signed_eur").cast("double").alias("signed_eur"))


def credits(valid: DataFrame) -> DataFrame:
    return valid.where(F.col("kind") == CREDIT)


def payments(valid: DataFrame) -> DataFrame:
    return valid.where(F.col("kind") == PAYMENT)


def rekey_by_field(events: DataFrame) -> DataFrame:
    """Valid payment records keyed by the manager id carried in their body.

    ``key`` is the body's integer ``manager_id`` (null when absent, null or 0),
    ``client_id`` the original record key, ``value`` the raw body unchanged.
    """
    return (_usable(payment_records(events), ("value",))
            .select("txn_id", F.when(F.col("manager_id") != 0, F.col("manager_id")).alias("key"),
                    "client_id", F.col("raw_value").alias("value")))
