"""Personal data: cues found by one automaton, then parsed out of their surroundings.

An Aho-Corasick automaton finds at-signs, digits, plus signs, schemes and identifier
words in one pass.  Around each cue a local parser takes the stretch of characters
that its kind can consist of, and validates what it finds there: address shape,
octets, card checksum, phone length, bank account checksum.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from functools import cache
from itertools import accumulate
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.frames import text_slices, texts


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(doubled) + sum(int(d) for d in digits[::-2])) % 10 == 0


def iban(code: str) -> bool:
    code = re.sub(r"[ ]", "", code).upper()
    return 15 <= len(code) <= 34 and int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


def _digits(match: str) -> str:
    return re.sub(r"[^0-9]", "", match)


class Kind(NamedTuple):
    """What one kind looks like: characters it consists of, its shape, and its validation."""

    stretch: re.Pattern
    shape: re.Pattern
    valid: Callable[[str], bool]


# The parts of an address before its at-sign, and from it on.
LOCAL = re.compile(r"[A-Za-z0-9._%+-]*")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# An address starts with a whole number, so no other digit needs to be tried.
IP = Kind(re.compile(r"[0-9.]*"), re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}"),
          lambda m: all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m.split(".")))
CARD = Kind(re.compile(r"[0-9 -]*"), re.compile(r"[0-9](?:[ -]?[0-9])+"),
            lambda m: 13 <= len(d := _digits(m)) <= 19 and luhn(d))
PHONE = Kind(re.compile(r"[+ ().0-9-]*"), re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
             lambda m: 9 <= len(_digits(m)) <= 15)
# Found besides the four: bank accounts by checksum, numbers that follow a word for an
# account or identity number, and logins in addresses.
IBAN = Kind(re.compile(r"[A-Za-z0-9 :]*"), re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"),
            iban)
# An account number stands near its cue; one that begins there is read to its end.
NEAR_CUE = re.compile(r"[^\n]{0,60}")
ACCOUNT = Kind(re.compile(NEAR_CUE.pattern + r"(?:(?<=[\w-])[\w-]+)?"),
               re.compile(r"(?<=[:#= ])[0-9][0-9-]{6,18}[0-9]\b"), lambda m: 8 <= len(_digits(m)) <= 18)
LOGIN = Kind(re.compile(r"[^\s\"'<>]*"), re.compile(r"(?<=://)[^\s/:@]+:[^\s/@]+(?=@)"), lambda m: True)

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = {"ip": IP, "card": CARD, "phone": PHONE,
         "iban": IBAN, "account": ACCOUNT, "login": LOGIN}
CUES = {"@": ("email",), "+": ("phone",), "://": ("login",), "IBAN": ("iban",),
        **{d: ("card",) for d in "0123456789"}, **{f".{d}": ("ip",) for d in "0123456789"},
        **{w: ("account",) for w in ("account no", "account number", "Account no", "Account number",
                                     "SSN", "passport no", "Passport no", "Kontonummer")}}


@cache
def _automaton() -> ahocorasick.Automaton:
    cues = ahocorasick.Automaton()
    for cue, kinds in CUES.items():
        cues.add_word(cue, (len(cue), kinds))
    cues.make_automaton()
    return cues


_BLOCK = 256


def _left(text: str, at: int, floor: int, stretch: re.Pattern) -> int:
    """Where the stretch of allowed characters that ends before ``at`` begins, not before ``floor``."""
    while at > floor:
        low = max(floor, at - _BLOCK)
        taken = stretch.match(text[low:at][::-1]).end()
        at -= taken
        if taken < _BLOCK:
            break
    return at


def find_spans(text: str) -> list[Span]:
    """All personal data in ``text``, by kind and place; spans of one kind never overlap.

    Spans of the added kinds that touch one of the four base kinds are left out.
    """
    found: dict[str, list[Span]] = {k: [] for k in (*BASE_KINDS, *KINDS)}
    parsed = dict.fromkeys(found, 0)
    for last, (size, kinds) in _automaton().iter(text):
        cue = last + 1 - size
        for name in kinds:
            if name == "email":
                domain = DOMAIN.match(text, cue)
                begin = _left(text, cue, parsed[name], LOCAL) if domain else cue
                if begin < cue:
                    found[name].append(Span(name, begin, domain.end()))
                parsed[name] = domain.end() if begin < cue else cue + 1
                continue
            # A cue within an earlier one's surroundings still has its own, which may reach further.
            if cue < parsed[name] and (name != "account" or NEAR_CUE.match(text, cue).end() <= parsed[name]):
                continue
            kind = KINDS[name]
            begin = max(cue, parsed[name]) if name in ("account", "login") else _left(text, cue, parsed[name], kind.stretch)
            end = parsed[name] = max(kind.stretch.match(text, cue).end(), last + 1)
            found[name] += [Span(name, *m.span()) for m in kind.shape.finditer(text, begin, end)
                            if kind.valid(m.group())]
    base = sorted((s.start, s.end) for k in BASE_KINDS for s in found[k])
    starts = [start for start, _ in base]
    # The furthest end of each base span and those before it.
    reach = [0, *accumulate((end for _, end in base), max)]
    for name in found.keys() - BASE_KINDS:
        found[name] = [s for s in found[name] if reach[bisect_left(starts, s.end)] <= s.start]
    return [s for spans in found.values() for s in spans]


def redact(text: str, spans: list[Span]) -> str:
    """``text`` with each stretch that spans cover replaced by the first one's kind, like ``<email>``."""
    out, at = [], 0
    for s in sorted(spans, key=lambda s: (s.start, -s.end)):
        if s.start >= at:
            out += [text[at:s.start], f"<{s.kind}>"]
        at = max(at, s.end)
    return "".join([*out, text[at:]])


_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])


def _scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches):
        spans = [[s._asdict() for s in find_spans(t)] for t in part.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(spans, pa.list_(_SPAN))],
                                         ["doc_id", "spans"])


def personal_spans(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end) of every text; a missing text is empty.

    Places are code points from 0, the end is exclusive.
    """
    return texts(docs).mapInArrow(_scanned, "doc_id long, spans array<struct<kind:string,start:int,end:int>>")


def _redacted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches):
        clean = [t if t is None else redact(t, find_spans(t)) for t in part.column("text").to_pylist()]
        at = part.schema.get_field_index("text")
        yield part.set_column(at, "text", pa.array(clean, pa.string()))


def redact_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data replaced by its kind, and ``n_chars`` counted anew.

    All other columns stay as they are, and so does a missing text.
    """
    clean = docs.mapInArrow(_redacted, docs.schema)
    if "n_chars" not in docs.columns:
        return clean
    kind = docs.schema["n_chars"].dataType
    return clean.withColumn("n_chars", F.coalesce(F.length("text"), F.lit(0)).cast(kind))


def printed(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
