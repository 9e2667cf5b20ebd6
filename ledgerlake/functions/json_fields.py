"""Typed reads of fields inside JSON text columns.

Bodies are parsed once into a Variant (``try_parse_json``), which keeps JSON
numbers exact and remembers whether a member was a number, a string, a
boolean or null.  That is what the validity rules need: a field counts as a
number when it is a JSON number, or a JSON string holding a plain decimal
numeral such as ``"10.5"``; ``true``, ``""``, ``"12,50"`` or ``null`` do not.
Everything stays in JVM expressions, so parsing runs inside whole-stage code
generation with no Python on the rows.
"""

from __future__ import annotations

from functools import reduce
from operator import add, and_

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal numeral held in a JSON string: optional sign, digits, optional fraction.
DECIMAL_NUMERAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"

# Variant type names of JSON numbers.
_NUMBER_TYPES = r"^(DECIMAL\(|BIGINT$|INT$|SMALLINT$|TINYINT$|DOUBLE$|FLOAT$)"
_INTEGER_TYPES = r"^(BIGINT|INT|SMALLINT|TINYINT)$"

# An object without further braces: nothing can follow it.
_PLAIN_OBJECT = r"^[ \t\r\n]*\{[^{}]*\}[ \t\r\n]*\z"
# Text whose first non-blank character opens a JSON object, and whose last one closes it.
_HOLDS_OBJECT = r"^[ \t\r\n]*\{(?s:.*)\}[ \t\r\n]*\z"

# Members of a compact object as they are written: a number or a numeral in quotes, an integer, a text.
NUMERAL = r'(?:-?(?:0|[1-9][0-9]{0,17})(?:\.[0-9]{1,18})?|"[+-]?[0-9]{1,18}(?:\.[0-9]{1,18})?")'
INTEGER = r"-?(?:0|[1-9][0-9]{0,17})"
TEXT = r'"[^"\\\x00-\x1F\uFFFD]*"'


def written_member(text: Column, name: str) -> Column:
    """What follows the last ``"name":`` in ``text``, up to the next comma or closing brace."""
    return F.substring_index(F.substring_index(F.substring_index(text, f'"{name}":', -1), ",", 1), "}", 1)


def is_compact_object(text: Column, written: dict[str, Column], forms: dict[str, str]) -> Column:
    """Whether ``text`` is an object without white space that has just the members ``written``, once each, in any order.

    ``written`` holds them as ``written_member`` finds them, ``forms`` the pattern that each
    must match.  Then no member holds a comma or brace, or a quote inside, so they lie apart
    in the text.  If, next to them, it has only room for a sign behind each and one in front,
    nothing else is in it.
    """
    room = reduce(add, [F.length(member) + len(name) + 4 for name, member in written.items()])
    return (text.startswith("{") & (F.instr(text, "}") == F.length(text)) & (F.length(text) == room + 1)
            & F.concat_ws(",", *written.values()).rlike("^" + ",".join(forms[name] for name in written) + r"\z"))


def is_flat_object(text: Column, forms: dict[str, str]) -> Column:
    """Whether ``text`` is an object that has just the members ``forms``, once each, in any order, written as their patterns say.

    The text has as many members as there are forms, and the name of each form, so none is
    there twice.  Patterns must allow no quote inside a value, so that no name is found there.
    """
    member = "(?>" + "|".join(f'"{name}": ?(?:{form})' for name, form in forms.items()) + ")"
    whole = text.rlike(rf"^\{{{member}(?:, ?{member}){{{len(forms) - 1}}}\}}\z")
    return F.coalesce(reduce(and_, [text.contains(f'"{name}":') for name in forms], whole), F.lit(False))


def json_object(text: Column) -> Column:
    """Variant of a text that is one JSON object, else null.

    The parser stops after the first value and ignores what follows.  A text with
    further braces is therefore parsed as the first element of an array whose second
    one is the text's own hash: text behind the object breaks the array or comes before
    the hash, and no text can be written to hold its own hash.
    """
    mark = F.xxhash64(text)
    held = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]")))
    return (F.when(text.rlike(_PLAIN_OBJECT), F.try_parse_json(text))
            .when(text.rlike(_HOLDS_OBJECT) & (F.try_variant_get(held, "$[1]", "bigint") == mark),
                  F.try_variant_get(held, "$[0]", "variant")))


def member(body: Column, name: str) -> Column:
    """The member ``name`` of an object body as a Variant; SQL null when absent."""
    return F.try_variant_get(body, f"$.{name}", "variant")


def variant_type(v: Column) -> Column:
    return F.schema_of_variant(v)


def decimal_value(body: Column, name: str, decimal_type: str) -> Column:
    """The member ``name`` as ``decimal_type``: a JSON number, or a string holding a decimal numeral; else null.

    Nearly all numbers read as a numeral, whatever they were; only for others (such as
    ``1e-3``) the member's type is looked up.
    """
    text = F.try_variant_get(body, f"$.{name}", "string")
    return (F.when(text.rlike(DECIMAL_NUMERAL), text.try_cast(decimal_type))
            .when(text.isNotNull() & F.coalesce(variant_type(member(body, name)).rlike(_NUMBER_TYPES), F.lit(False)),
                  F.try_variant_get(body, f"$.{name}", decimal_type)))


def integer_value(v: Column) -> Column:
    """The member as a 64-bit integer when it is a JSON integer, else null."""
    return F.when(F.coalesce(variant_type(v).rlike(_INTEGER_TYPES), F.lit(False)),
                  F.try_variant_get(v, "$", "bigint"))


def string_value(v: Column) -> Column:
    """The member as text when it is a JSON string, else null."""
    return F.when(variant_type(v) == "STRING", F.try_variant_get(v, "$", "string"))


def object_or_string_object(v: Column) -> Column:
    """An object member, or the object held in a string member, as a Variant.

    Feeds sometimes carry ``"payload": "{\\"id\\": 7}"`` instead of an object.
    """
    return (F.when(variant_type(v).startswith("OBJECT"), v)
            .when(variant_type(v) == "STRING", json_object(F.try_variant_get(v, "$", "string"))))
