"""Substring deduplication: words of passages that stand in an earlier text go.

A passage that repeats has repeated halves.  So windows of half the length are compared
first, and only where one repeats are windows of twice that length compared.  Of the
half windows in each whole one, that with the smallest hash stands for it: equal
windows choose equally, so few half windows are compared and no repeat is missed.

Texts that are copies of an earlier one are set aside first.  All steps read the texts
through the same shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.frames import text_slices, texts
from ledgerlake.llm.words import ODD, mixed, runs, utf8, word_hashes

WORDS = 20
KEY = ["doc_id", "tag"]


class Windows:
    """The windows of ``length`` words in each of several texts."""

    def __init__(self, contents: list[bytes], length: int):
        words, ends = word_hashes(contents, lower=False)
        self.begins = np.append(0, ends)[:-1]
        self.half = runs(words, length // 2)
        count = np.maximum(ends - self.begins - length + 1, 0)
        self.text = np.repeat(np.arange(len(contents)), count)
        # The first word of each window, counted over all texts.
        self.first = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + self.begins[self.text]
        if len(self.first):
            inner = np.lib.stride_tricks.sliding_window_view(self.half, length - length // 2 + 1)
            self.anchor = self.first + inner.argmin(1)[self.first]
        else:
            self.anchor = self.first
        self.tail = length - length // 2

    def hashes(self, some: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Two hashes for each of ``some`` windows, together as good as one of 128 bits."""
        head, tail = self.half[self.first[some]], self.half[self.first[some] + self.tail]
        return mixed(head * ODD + tail), head


def _spread(docs: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Values that deal rows over all tasks."""
    return mixed(docs.astype(np.uint64) * ODD + places.astype(np.uint64))


def _batch(**columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c.view(np.int64) if c.dtype == np.uint64 else c) for c in columns.values()],
                                      list(columns))


def _originals(part: pa.RecordBatch) -> pa.RecordBatch:
    return part.filter(part.column("original"))


def _ids(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return part.column("doc_id").to_numpy(), part.column("tag").to_numpy()


def _half_windows(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The half windows that stand for others.

    Where a value occurs more than once in a slice, its first row says so (``seen`` 2) to
    other slices; the others are settled and take a value of their own.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(map(_originals, batches)):
            found = Windows(utf8(part), length)
            anchor, at = np.unique(found.anchor, return_index=True)
            text = found.text[at]
            ids, tags = _ids(part)
            place = anchor - found.begins[text]
            value, first, back, count = np.unique(found.half[anchor], return_index=True, return_inverse=True, return_counts=True)
            seen = np.minimum(count, 2)[back]
            later = first[back] != np.arange(len(anchor))
            value = np.where(later, _spread(ids[text], place), value[back])
            yield _batch(doc_id=ids[text], tag=tags[text], place=place, value=value, seen=seen)
    return run


def _whole_windows(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Windows around repeated half windows: ``count`` successive ones from ``start`` on.

    Windows with an earlier one in the same slice are settled (``gone``) and take values of their own.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(map(_originals, batches)):
            part = part.filter(pa.compute.is_valid(part.column("places")))
            if not part.num_rows:
                continue
            found = Windows(utf8(part), length)
            ids, tags = _ids(part)
            held = part.column("places")
            marked = np.zeros(len(found.half) + length, bool)
            owner = np.repeat(np.arange(len(held)), pa.compute.list_value_length(held).to_numpy(zero_copy_only=False))
            places = held.flatten().to_numpy() + found.begins[owner]
            marked[places[places < len(marked)]] = True
            some = np.flatnonzero(marked[found.anchor])
            if not len(some):
                continue
            a, b = found.hashes(some)
            text = found.text[some]
            start = found.first[some] - found.begins[text]
            doc = ids[text]
            order = np.lexsort((start, doc, b, a))
            new = np.append(True, (np.diff(a[order]) != 0) | (np.diff(b[order]) != 0))
            earliest = np.empty(len(some), np.int64)
            earliest[order] = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
            gone = (doc[earliest] != doc) | (start[earliest] != start)
            # Successive settled windows of one text are one row.
            heads = np.append(True, ~gone[1:] | ~gone[:-1] | (text[1:] != text[:-1]) | (np.diff(start) != 1))
            heads = np.flatnonzero(heads)
            count = np.diff(heads, append=len(some))
            text, start, doc, gone = text[heads], start[heads], doc[heads], gone[heads]
            yield _batch(doc_id=doc, tag=tags[text], start=start, count=count, gone=gone,
                         a=np.where(gone, _spread(doc, start), a[heads]), b=b[heads])
    return run


def _cleared(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            rows = []
            for text, original, gone in zip(utf8(part), part.column("original").to_pylist(), part.column("gone").to_pylist()):
                words = text.split()
                if not original and len(words) >= length:
                    rows.append((len(words), len(words), b""))
                    continue
                keep = np.ones(len(words), bool)
                for g in gone or ():
                    keep[g["start"]:g["start"] + g["count"] + length - 1] = False
                kept = [words[i] for i in np.flatnonzero(keep)] if gone else words
                rows.append((len(words), len(words) - len(kept), b" ".join(kept)))
            n, removed, kept = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "n_removed", "text"])
    return run


def without_repeats(docs: DataFrame, length: int = WORDS) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and the ``text`` left of every document, its words joined by single spaces.

    A word goes if it lies in ``length`` successive words (an even number) that also start
    earlier: in a document with a smaller ``doc_id``, or before in the same one.  Words are
    separated by ASCII white space.  A missing text has no words.  Repeated rows are judged
    alike, none of them because of the other; different texts with one ``doc_id`` only
    by where their windows start.  Texts without a ``doc_id`` are left whole, and no other
    text is judged by them.
    """
    contents = texts(docs).withColumn("tag", F.crc32("text"))
    first = (contents.filter("doc_id IS NOT NULL").groupBy(F.xxhash64("text").alias("content"), "tag")
             .agg(F.min("doc_id").alias("doc_id")).select(*KEY, F.lit(True).alias("original")).distinct())

    def read(known: DataFrame) -> DataFrame:
        # A left merge join each time, so that all of them read one shuffle of the texts.
        return contents.join(known.hint("merge"), KEY, "left").withColumn("original", F.coalesce("original", F.lit(False)))

    halves = read(first).mapInArrow(_half_windows(length), "doc_id long, tag long, place long, value long, seen long")
    by_value = Window.partitionBy("value")
    repeated = (halves.withColumn("seen", F.sum("seen").over(by_value)).filter("seen > 1")
                .groupBy(*KEY).agg(F.collect_list("place").alias("places")))
    windows = read(repeated.withColumn("original", F.lit(True))).select("doc_id", "text", "tag", "original", "places").mapInArrow(
        _whole_windows(length), "doc_id long, tag long, start long, count long, gone boolean, a long, b long")
    place = F.struct("doc_id", "start")
    gone = (windows.withColumn("earliest", F.min(place).over(Window.partitionBy("a", "b")))
            .filter(F.col("gone") | (place > F.col("earliest")))
            .groupBy(*KEY).agg(F.collect_list(F.struct("start", "count")).alias("gone")))
    known = first.join(gone, KEY, "left")
    return (read(known).withColumn("original", F.col("original") | F.col("doc_id").isNull())
            .mapInArrow(_cleared(length), "doc_id long, n_words long, n_removed long, text string"))
