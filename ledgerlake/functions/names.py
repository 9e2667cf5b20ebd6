"""Cleaning of typed-in names and of ``name,rate`` currency lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing characters U+0000 to U+0020 (space and control characters).
_OUTER_CONTROL = r"^[\x00-\x20]+|[\x00-\x20]+\z"

# A decimal or exponent numeral: 0.5, -0.5, .25, 5., 1e-3.
RATE_NUMERAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def trim_control(name: Column) -> Column:
    """Strip leading and trailing U+0000..U+0020; inner spaces, case kept; null stays null.

    Spark's ``trim`` removes spaces only, so tabs, carriage returns and other
    control characters need this pattern.
    """
    return F.regexp_replace(name, _OUTER_CONTROL, "")


def line_fields(line: Column) -> Column:
    return F.split(line, ",", -1)


def line_name(line: Column) -> Column:
    """First comma-separated field, untrimmed."""
    return F.element_at(line_fields(line), 1)


def line_rate_text(line: Column) -> Column:
    """Second comma-separated field, trimmed of control characters; null if absent."""
    return trim_control(F.try_element_at(line_fields(line), F.lit(2)))


def is_rate_numeral(text: Column) -> Column:
    return F.coalesce(text.rlike(RATE_NUMERAL), F.lit(False))
