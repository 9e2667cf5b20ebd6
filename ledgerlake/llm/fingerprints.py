"""Document fingerprints by locally consistent parsing.

A text is cut into phrases by deterministic coin tossing: every symbol gets a
small label from the lowest bit in which it differs from its left neighbour, and
a phrase starts wherever a label is a local maximum.  A phrase's name is a hash
of the symbols in it, and the names are parsed again, level upon level.  Where a
phrase starts depends on a few neighbouring symbols only, so equal substrings get
the same interior names at any offset.

The fingerprint keeps the smallest ``KEPT`` names of the phrases of two levels
(about 9 and 27 characters long); two fingerprints estimate the share of phrases
that their texts have in common.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.frames import text_slices, texts

KEPT = 64
FINGERPRINT_LEVELS = (2, 3)
_ODD = np.uint64(0x9E3779B97F4A7C15)
_ODD2 = np.uint64(0xD6E8FEB86659FD93)

EDIT_SCHEMA = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
               "edited_fingerprint string, near_edited double, near_next double")


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _ODD2
    return x ^ (x >> np.uint64(29))


def _tossed(x: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Labels that differ between neighbours whenever ``x`` does, from a far smaller range."""
    one = x.dtype.type(1)
    left = np.empty_like(x)
    left[1:] = x[:-1]
    left[first] = x[first] ^ one
    differ = x ^ left
    bit = np.bitwise_count((differ & (~differ + one)) - one)
    return ((bit << 1) | ((x >> bit.astype(x.dtype)) & one).astype(np.uint8)).astype(np.uint8)


def parse_level(names: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One level of phrases over the concatenated texts.

    ``first`` holds the position of each text's first symbol; no phrase crosses
    one.  Returns the phrases' names and the position of each text's first phrase.
    """
    starts_text = np.zeros(len(names), bool)
    starts_text[first] = True
    # A run of one repeated symbol becomes a symbol of its own, so neighbours differ.
    new = np.ones(len(names), bool)
    new[1:] = names[1:] != names[:-1]
    new |= starts_text
    at = np.flatnonzero(new)
    runs = np.diff(at, append=len(names))
    names, starts_text = names[at], starts_text[at]
    repeated = runs > 1
    names[repeated] = _mixed(names[repeated] + runs[repeated].astype(np.uint64) * _ODD)

    first = np.flatnonzero(starts_text)
    labels = _tossed(_tossed(names, first), first)
    right = np.full(len(labels), 255, np.uint8)
    right[:-1] = labels[1:]
    right[first[1:] - 1] = 255
    cut = labels > right
    cut[1:] &= labels[1:] > labels[:-1]
    cut |= starts_text
    at = np.flatnonzero(cut)
    place = np.arange(len(names)) - np.repeat(at, np.diff(at, append=len(names)))
    terms = _mixed(names + (place.astype(np.uint64) + np.uint64(1)) * _ODD)
    return _mixed(np.add.reduceat(terms, at)), np.flatnonzero(starts_text[at])


def sketches(contents: list[str]) -> list[np.ndarray]:
    """The smallest phrase names of each text, sorted; empty for an empty text."""
    lengths = np.fromiter(map(len, contents), np.int64, len(contents))
    filled = np.flatnonzero(lengths)
    out = [np.empty(0, np.uint32)] * len(contents)
    if not len(filled):
        return out
    codes = np.frombuffer("".join(contents).encode("utf-32-le"), np.uint32)
    names = _mixed((codes.astype(np.uint64) + np.uint64(1)) * _ODD)
    first = np.concatenate([[0], np.cumsum(lengths[filled])[:-1]])
    levels = []
    for level in range(1, max(FINGERPRINT_LEVELS) + 1):
        names, first = parse_level(names, first)
        if level in FINGERPRINT_LEVELS:
            levels.append(((names >> np.uint64(32)).astype(np.uint32), np.append(first, len(names))))
    for k, i in enumerate(filled):
        out[i] = np.unique(np.concatenate([x[at[k]:at[k + 1]] for x, at in levels]))[:KEPT]
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of phrases in common; exact while neither sketch is full."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    both = np.sort(np.concatenate([a, b]))
    twice = both[1:] == both[:-1]
    union = len(both) - int(twice.sum())
    if max(len(a), len(b)) < KEPT or union <= KEPT:
        return float(twice.sum()) / union
    kept = np.unique(both)[KEPT - 1]
    return float((twice & (both[1:] <= kept)).sum()) / KEPT


def _printed(sketch: np.ndarray) -> str:
    return base64.b64encode(sketch.astype("<u4").tobytes()).decode()


def _edited(text: str, following: str) -> str:
    cut = len(text) // 3
    return text[:len(text) - cut] + following[:cut]


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document against its edited text and the row after it; rows come in order."""
    held: tuple | None = None
    for part in text_slices(batches):
        rows = list(zip(*(part.column(c).to_pylist() for c in ("range", "doc_id", "text", "guest"))))
        marks = sketches([r[2] for r in rows])
        rows = [(*r, m) for r, m in zip(rows, marks)]
        rows = [held, *rows] if held else rows
        pairs = [(a, b) for a, b in zip(rows, rows[1:]) if not a[3]]
        edits = [_edited(a[2], b[2]) for a, b in pairs]
        out = []
        for (a, b), edit, mark in zip(pairs, edits, sketches(edits)):
            out.append((a[1], len(a[2]), hashlib.sha256(edit.encode()).hexdigest(), _printed(a[4]),
                        _printed(mark), likeness(a[4], mark), likeness(a[4], b[4])))
        held = rows[-1]
        if out:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, kind) for c, kind in zip(zip(*out), _ARROW.types)], schema=_ARROW)


_ARROW = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()),
                    ("fingerprint", pa.string()), ("edited_fingerprint", pa.string()),
                    ("near_edited", pa.float64()), ("near_next", pa.float64())])


def _ranges(docs: DataFrame) -> DataFrame:
    """``docs`` with ``range``, a number that grows with ``doc_id``; ranges hold similar row counts."""
    spark = docs.sparkSession
    wanted = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    ids = docs.select(F.col("doc_id").cast("double").alias("place"))
    cuts = ids.approxQuantile("place", [i / wanted for i in range(1, wanted)], 0.25 / wanted)
    placed = docs.withColumn("place", F.col("doc_id").cast("double"))
    splits = [-float("inf"), *sorted(set(cuts)), float("inf")]
    if len(splits) < 3:
        splits.insert(1, 0.0)
    cut = Bucketizer(splits=splits, inputCol="place", outputCol="range", handleInvalid="keep")
    return (cut.transform(placed.withColumn("place", F.coalesce("place", F.lit(-float("inf")))))
            .select(F.col("range").cast("int").alias("range"), "doc_id", "text"))


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of all documents and of their edited texts, with likenesses.

    The edited text has the last third of a document's characters replaced by
    the first as many of the next document, in descending ``doc_id``; the
    document after the last is the first.  Rows that share a ``doc_id`` follow
    each other by text, rows without one come last, a missing text is empty.
    Two empty texts are alike (1.0), an empty and a filled one are not (0.0).

    Documents are dealt out once, by ranges of ``doc_id``; the first document
    of each range is also sent to the range before it as a guest, so every
    task sees the neighbour of each of its documents.
    """
    ranged = _ranges(texts(docs))
    order = Window.orderBy(F.desc("range"))
    heads = (ranged.groupBy("range").agg(F.max("doc_id").alias("doc_id"))
             .select("range", "doc_id",
                     F.coalesce(F.lag("range").over(order),
                                F.min("range").over(Window.partitionBy())).alias("host")))
    # One row for each range: as many as a few times the shuffle partitions.
    guests = (ranged.alias("d").join(F.broadcast(heads.alias("h")),
                                     (F.col("d.range") == F.col("h.range"))
                                     & F.col("d.doc_id").eqNullSafe(F.col("h.doc_id")))
              .groupBy("h.host").agg(F.max("h.doc_id").alias("doc_id"), F.min("d.text").alias("text"))
              .select(F.col("host").alias("range"), "doc_id", "text", F.lit(True).alias("guest")))
    return (ranged.withColumn("guest", F.lit(False)).unionByName(guests)
            .repartition("range")
            .sortWithinPartitions("range", "guest", F.desc_nulls_last("doc_id"), "text")
            .mapInArrow(_compared, EDIT_SCHEMA))
