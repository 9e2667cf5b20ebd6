"""Bulk inserts of managers, clients and currencies.

The admin tool inserts one row at a time after checking the name; here a
whole batch of requests is decided at once with set operations:

- a request is accepted when its cleaned name is usable, not already stored
  (exact, case-sensitive text) and is the first such request of that name in
  request order;
- the first request per name is found with a ``min`` aggregate (map-side
  partial, so a name repeated a million times is still one row per task) and
  matched back on the unique request id, never through a hot name key;
- new ids are ``max(stored id) + (request position - min position + 1)``:
  distinct, above every stored id, deterministic under task retries and
  computed without a single-partition window.  Currency ids have 32 bits only: where
  line numbers are too far apart for that, ids follow the stored ones without gaps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.names import (is_rate_numeral, line_name, line_rate_text,
                                        trim_control)

ACCEPTED = "accepted"
REJECTED = "rejected"
VALID = "valid"


def normalize_names(requests: DataFrame) -> DataFrame:
    """``request_id, name`` with outer control characters and spaces removed."""
    return requests.select("request_id", trim_control(F.col("name")).alias("name"))


def _first_per_name(candidates: DataFrame, order_col: str) -> DataFrame:
    """Order ids of the first candidate of each name."""
    return (candidates.groupBy("name").agg(F.min(order_col).alias(order_col))
            .select(order_col, F.lit(True).alias("_first")))


def _new_ids(decided: DataFrame, order_col: str, stored_ids: DataFrame,
             id_col: str) -> Column:
    top = stored_ids.select(F.coalesce(F.max("id"), F.lit(0)).cast("bigint")).scalar()
    base = decided.select(F.min(order_col)).scalar()
    return top + (F.col(order_col) - base + 1)


_LARGEST_CURRENCY_ID = 2**31 - 1
# Parts in which accepted requests are numbered.
_LANES = 1024


def _gapless_ids(accepted: DataFrame, order_col: str, stored_ids: DataFrame, id_col: str) -> DataFrame:
    """``order_col`` and ``id_col``: the ids that follow the stored ones, one for each accepted position.

    Positions are numbered within lanes, and each lane starts where the one before it
    ends; only the table of lanes, which does not grow, is ordered as a whole.
    """
    lanes = accepted.select(order_col).distinct().withColumn("_lane", F.pmod(F.xxhash64(order_col), F.lit(_LANES)))
    before = Window.orderBy("_lane").rowsBetween(Window.unboundedPreceding, -1)
    starts = (lanes.groupBy("_lane").agg(F.count(F.lit(1)).alias("_n"))
              .select("_lane", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")))
    top = stored_ids.select(F.coalesce(F.max("id"), F.lit(0)).cast("bigint")).scalar()
    rank = F.row_number().over(Window.partitionBy("_lane").orderBy(order_col))
    return lanes.join(starts, "_lane").select(order_col, (top + F.col("_start") + rank).alias(id_col))


def decide_names(requests: DataFrame, order_col: str, usable: Column,
                 stored_names: DataFrame) -> DataFrame:
    """Add ``status`` to ``requests`` (which has a cleaned ``name`` column)."""
    candidates = (requests.where(usable)
                  .join(stored_names.select("name").where(F.col("name").isNotNull()),
                        "name", "left_anti"))
    first = _first_per_name(candidates.select("name", order_col), order_col)
    decided = requests.join(first, order_col, "left")
    status = F.when(F.col("_first") & usable, F.lit(ACCEPTED)).otherwise(F.lit(REJECTED))
    return decided.withColumn("status", status).drop("_first")


def add_managers(managers_table: DataFrame, requests: DataFrame) -> DataFrame:
    """Decide a batch of manager requests.

    Returns one row per request: ``request_id, name`` (trimmed), ``status``
    and ``manager_id`` (new id when accepted, else null).
    """
    cleaned = normalize_names(requests)
    decided = decide_names(cleaned, "request_id", F.col("name").isNotNull(), managers_table)
    new_id = _new_ids(decided, "request_id", managers_table, "id")
    return decided.select(
        "request_id", "name", "status",
        F.when(F.col("status") == ACCEPTED, new_id).alias("manager_id"))


def add_clients(persons: DataFrame, managers_table: DataFrame,
                requests: DataFrame) -> DataFrame:
    """Decide a batch of client requests.

    Rejected when the name or the requested manager is null, or the trimmed
    name is stored or repeats an earlier accepted one.  An unknown manager
    does not reject: it is stored as null.  Returns ``request_id, name,
    status, manager_id, client_id``.
    """
    cleaned = requests.select("request_id", trim_control(F.col("name")).alias("name"),
                              F.col("manager_id").alias("requested_manager"))
    usable = F.col("name").isNotNull() & F.col("requested_manager").isNotNull()
    decided = decide_names(cleaned, "request_id", usable, persons)
    known = managers_table.select(F.col("id").alias("requested_manager"),
                                  F.col("id").alias("known_manager"))
    decided = decided.join(known, "requested_manager", "left")
    new_id = _new_ids(decided, "request_id", persons, "id")
    accepted = F.col("status") == ACCEPTED
    return decided.select(
        "request_id", "name", "status",
        F.when(accepted, F.col("known_manager")).alias("manager_id"),
        F.when(accepted, new_id).alias("client_id"))


def import_currency_lines(lines: DataFrame) -> DataFrame:
    """Split ``name,rate`` lines; lines without a usable rate are ``rejected``.

    Empty lines give no row.  The name is the first field untrimmed; the rate
    is the trimmed second field read as a decimal or exponent numeral; extra
    fields are ignored.  Existing names are not checked here.
    """
    text = line_rate_text(F.col("line"))
    ok = is_rate_numeral(text)
    return (lines.where(F.col("line") != "")
            .select("line_no", line_name(F.col("line")).alias("name"),
                    F.when(ok, text.try_cast("double")).alias("rate"),
                    F.when(ok, F.lit(VALID)).otherwise(F.lit(REJECTED)).alias("status")))


def add_currencies(currencies_table: DataFrame, lines: DataFrame) -> DataFrame:
    """Decide a file of currency lines against the stored currencies.

    Rates are stored as 32-bit floats (reported widened to double).  Zero and
    negative rates are accepted; a name already stored or accepted earlier
    in the file is rejected, so a rate is never updated.  Returns
    ``line_no, name, exchange_rate, status, currency_id``.
    """
    text = line_rate_text(F.col("line"))
    parsed = (lines.where(F.col("line") != "")
              .select("line_no", line_name(F.col("line")).alias("name"),
                      F.when(is_rate_numeral(text), text.try_cast("float").cast("double"))
                      .alias("rate")))
    decided = decide_names(parsed, "line_no", F.col("rate").isNotNull(), currencies_table)
    accepted = F.col("status") == ACCEPTED
    new_id = _new_ids(decided, "line_no",
                      currencies_table.select(F.col("id").cast("bigint").alias("id")), "id")
    decided = decided.withColumn("currency_id", F.when(accepted, new_id))
    if (decided.agg(F.max("currency_id")).first()[0] or 0) > _LARGEST_CURRENCY_ID:
        ids = _gapless_ids(decided.where(accepted), "line_no", currencies_table, "currency_id")
        decided = decided.drop("currency_id").join(ids, "line_no", "left")
    return decided.select("line_no", "name", F.when(accepted, F.col("rate")).alias("exchange_rate"), "status", "currency_id")
