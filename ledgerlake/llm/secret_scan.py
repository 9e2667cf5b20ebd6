"""Secret scan: known key shapes and high-entropy strings, with their places in the text.

Three shapes are reported wherever they stand: values assigned to a password-like
name, cloud access keys, and long hex strings.  Other long runs of key characters
are judged by a window that slides over them: the characters in it are counted as
they enter and leave, and the run is a secret if the window's Shannon entropy
reaches the limit of the run's character class.  Known harmless strings are left out.

Everything is built-in column functions; a text's matches stay within its row.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.frames import texts

ASSIGNED = (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
            r"""([A-Za-z0-9+/_.=-]+)""")
ACCESS_KEY = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
ASSIGNED_LENGTH = 12

CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
WINDOW = 20
# Character class, the pattern that a whole candidate of it matches, and the entropy
# in bits a character that a window of random characters of the class exceeds.
def _digits(groups: int) -> str:
    """A look-ahead for at least so many separate groups of digits, which words and dates seldom have."""
    return rf"(?=[^0-9]*+(?:[0-9]++[^0-9]++){{{groups - 1}}}[0-9])"


CLASSES = (
    ("hex", r"^(?=.*[0-9])[0-9A-Fa-f]+$", 3.0),
    ("alphanumeric", rf"^{_digits(2)}(?=.*[A-Za-z])[A-Za-z0-9]+$", 3.5),
    ("base64", rf"^{_digits(2)}(?=.*[a-z])(?=.*[A-Z])[A-Za-z0-9+/_=-]+$", 3.7),
    ("separated", rf"^{_digits(4)}(?=.*[A-Za-z])[A-Za-z0-9+/_=-]+$", 3.7),
)
# Documentation samples, zero and counting fillers, UUIDs.
ALLOWED = (r"(?i)example|sample|placeholder|0{8}|12345678|abcdefgh"
           r"|^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$")

SPANS = "array<struct<start:int,end:int,kind:string,hit:string>>"


def _found(text: Column, pattern: str, kind: str, value: int = 0) -> Column:
    """Non-overlapping matches with their places, from the lengths between them."""
    hits = F.arrays_zip(
        F.transform(F.split(text, pattern, -1), F.length).alias("gap"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("all"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(value)).alias("hit"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))

    def add(state: Column, x: Column) -> Column:
        begin = state["at"] + x["gap"]
        end = begin + F.coalesce(F.length(x["all"]), F.lit(0))
        span = F.struct(begin.alias("start"), end.alias("end"), F.lit(kind).alias("kind"),
                        x["hit"].alias("hit"))
        return F.struct(end.alias("at"),
                        F.when(x["all"].isNull(), state["spans"])
                        .otherwise(F.concat(state["spans"], F.array(span))).alias("spans"))

    return (F.when(text.rlike(pattern), F.aggregate(hits, start, add, lambda s: s["spans"]))
            .otherwise(F.array().cast(SPANS)))


def _named(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a ``value`` that is computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def window_entropy(run: Column, window: int = WINDOW) -> Column:
    """Highest Shannon entropy, in bits a character, of any ``window`` neighbouring characters.

    A window's entropy follows from the sum of count * log2(count) over its characters.  A
    character that enters or leaves changes one count by one, which is the number of equal
    ones among its ``window - 1`` neighbours on that side.  So time grows with the run's length.
    """
    def weight(n: int) -> float:
        return n * math.log2(n) if n else 0.0

    steps = F.lit([weight(n + 1) - weight(n) for n in range(window)])

    def change(chars: Column, start: Column, length: Column | int, char: Column) -> Column:
        return F.get(steps, F.size(F.filter(F.slice(chars, start, length), lambda c: c == char)))

    def best(changes: Column) -> Column:
        start = F.struct(F.lit(0).alias("at"), F.lit(0.0).alias("total"), F.lit(0.0).alias("best"))

        def add(state: Column, x: Column) -> Column:
            total = state["total"] + x["entered"] - F.coalesce(F.get(changes, state["at"] - window)["left"], F.lit(0.0))
            entropy = F.when(state["at"] >= window - 1, math.log2(window) - total / window).otherwise(0.0)
            return F.struct((state["at"] + 1).alias("at"), total.alias("total"), F.greatest(state["best"], entropy).alias("best"))

        return F.aggregate(changes, start, add, lambda s: s["best"])

    return _named(F.transform(F.split(run, ""), F.ascii), lambda chars: _named(F.transform(chars, lambda c, i: F.struct(
        change(chars, F.greatest(i - (window - 2), F.lit(1)), F.least(i, F.lit(window - 1)), c).alias("entered"),
        change(chars, i + 2, window - 1, c).alias("left"))), best))


def _random(run: Column) -> Column:
    limit = F.lit(None).cast("double")
    for _, pattern, bits in reversed(CLASSES):
        limit = F.when(run.rlike(pattern), F.lit(bits)).otherwise(limit)
    return limit.isNotNull() & ~run.rlike(ALLOWED) & (window_entropy(run) >= limit)


def secret_spans(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``base`` and ``entropy`` spans (start, end, kind, hit) of every text.

    Places are code points from 0, the end is exclusive; a missing text is empty
    and has no spans.  ``base`` holds the three known shapes, which may overlap each
    other; ``entropy`` holds high-entropy runs that overlap none of them.
    """
    text = F.col("text")
    assigned = F.filter(_found(text, ASSIGNED, "assign", 2),
                        lambda s: F.length(s["hit"]) >= ASSIGNED_LENGTH)
    base = F.concat(assigned, _found(text, ACCESS_KEY, "access"), _found(text, HEX, "hex"))
    return (texts(docs)
            .select("doc_id", base.alias("base"), _found(text, CANDIDATE, "entropy").alias("runs"))
            .select("doc_id", "base", F.filter("runs", lambda r: ~F.exists(
                "base", lambda b: (b["start"] < r["end"]) & (r["start"] < b["end"]))
                & _random(r["hit"])).alias("entropy")))


ORDER = ("assign", "access", "hex", "entropy")


def printed(spans: Column) -> Column:
    """``kind:start:end`` of each span by start, then kind, joined by commas."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.array_position(F.lit(list(ORDER)), s["kind"]).alias("rank"), s["end"].alias("end"),
        s["kind"].alias("kind"))))
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
