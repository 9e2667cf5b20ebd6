"""Near-duplicate documents by bottom-k sketches of their word shingles.

A document's set holds the hashes of its distinct five-word shingles; its sketch
retains the smallest ``RETAINED`` of them.  Documents with equal sets are one class.
Inverted lists of retained values bring together the classes that may be alike:
values are ordered by how many documents retain them, and a class enters the lists
of its rarest values only, as many as two sketches of alike sets can't both miss.
Within a list, overlaps of the sketches filter the pairs, and full sets confirm them.

Members of a long list are compared with one of them first, its hub.  Those alike are
joined by it.  Another one can only be alike to a third if both share a shingle that the
hub lacks (or if the third is smaller than the hub), so short lists of such shingles take
the place of the long one, and the work grows with its members instead of their pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import cache, reduce
from itertools import groupby
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.components import connected_components, spanning_links
from ledgerlake.llm.frames import staged, text_slices, texts
from ledgerlake.llm.words import ODD, mixed, runs, utf8, word_hashes

WORDS = 5
# Two sets are linked from this share of common shingles on, in percent, unless a caller names another.
ALIKE = 85
RETAINED = 64
# The chance that the sketches of two sets which are just alike enough have fewer common values than asked for.
MISSED = 1e-7
# Members of a list that one task compares with each other.
BLOCK = 512
# How often long lists are broken up by a hub; what is long even then is compared in blocks.
ROUNDS = 4


@cache
def least_common(alike: int) -> int:
    """How many values the sketches of two large sets share that are ``alike`` percent alike, but for ``MISSED``.

    If one set holds the other, each value that the larger one retains is common with that chance; else more are.
    """
    missed = 0
    for common in range(RETAINED + 1):
        missed += comb(RETAINED, common) * alike ** common * (100 - alike) ** (RETAINED - common)
        if missed > MISSED * 100 ** RETAINED:
            return common
    return RETAINED


def shingle_sets(contents: list[bytes]) -> list[np.ndarray]:
    """The sorted hashes of each UTF-8 text's distinct shingles.

    Words are separated by ASCII white space, A-Z counts as a-z.  Fewer than
    ``WORDS`` words are one shingle; a text without words has none.
    """
    words, ends = word_hashes(contents, lower=True)
    shingles = runs(words, WORDS)
    sets, start = [], 0
    for end in ends:
        if end - start >= WORDS:
            sets.append(np.unique(shingles[start:end - WORDS + 1]))
        elif end > start:
            few = np.uint64(end - start)
            for word in words[start:end]:
                few = mixed(np.array([few]) * ODD + word)[0]
            sets.append(np.array([few]))
        else:
            sets.append(np.empty(0, np.uint64))
        start = end
    return sets


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches):
        sets = shingle_sets(utf8(part))
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
             pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets],
                      pa.binary()),
             pa.array([s[:RETAINED].view(np.int64) for s in sets], pa.list_(pa.int64()))],
            ["doc_id", "n_shingles", "content", "sketch"])


def _full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches):
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), pa.array([s.tobytes() for s in shingle_sets(utf8(part))], pa.binary())],
            ["doc_id", "shingles"])


def _common(sets: list[np.ndarray], width: int = 4096) -> np.ndarray:
    """How many values each two of the sorted sets share."""
    values = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    same = values[1:] == values[:-1]
    shared = np.append(same, False) | np.append(False, same)
    column = np.cumsum(np.append(True, ~same))[shared]
    owner = owner[shared]
    total = np.zeros((len(sets), len(sets)), np.float32)
    if len(column):
        column = np.unique(column, return_inverse=True)[1]
        for low in range(0, int(column[-1]) + 1, width):
            at = slice(*np.searchsorted(column, [low, low + width]))
            part = np.zeros((len(sets), width), np.float32)
            part[owner[at], column[at] - low] = 1
            total += part @ part.T
    return total


def linked(sets: list[np.ndarray], alike: int = ALIKE) -> list[tuple[int, int]]:
    """Links that join all sets that alike pairs join, one fewer than sets in each group."""
    sizes = np.array([len(s) for s in sets], np.float64)
    kept = [s[:RETAINED] for s in sets]
    # A full set is its own sketch, so small sets need only the share that alike sets have in common.
    least = np.minimum(least_common(alike), np.ceil(alike * np.minimum.outer(sizes, sizes) / 100))
    hopeful = np.triu(_common(kept) >= least, 1)
    rows = np.flatnonzero(hopeful.any(0) | hopeful.any(1))
    if not len(rows):
        return []
    both = _common([sets[i] for i in rows]).astype(np.float64)
    union = np.add.outer(sizes[rows], sizes[rows]) - both
    near = hopeful[np.ix_(rows, rows)] & (100 * both >= alike * union)
    near |= near.T
    return [(int(rows[i]), int(rows[j])) for i, j in spanning_links(near)]


def _compared(alike: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links within each list; rows come grouped by list and block."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for b in batches
                for r in zip(*(b.column(c).to_pylist() for c in ("value", "cell", "doc_id", "shingles"))))
        for _, members in groupby(rows, key=lambda r: r[:2]):
            members = list(members)
            links = linked([np.frombuffer(r[3], np.uint64) for r in members], alike)
            if links:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([members[i][2] for i, _ in links]), pa.array([members[j][2] for _, j in links])], ["a", "b"])
    return run


def _beside_hubs(alike: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Members of long lists beside their hub: rows come grouped by hub and cell, the hub first.

    A member alike to the hub gives one row without a ``value``.  Every member gives a row for
    each of its shingles that the hub lacks, ``open`` unless it is alike.  The value 0 gathers
    members smaller than the hub with those that only such a smaller one could be alike to.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ("hub", "cell", "doc_id", "common", "least", "shingles")
        rows = (r for b in batches for r in zip(*(b.column(c).to_pylist() for c in names)))
        for (hub, _), members in groupby(rows, key=lambda r: r[:2]):
            centre = np.empty(0, np.uint64)
            found = []
            for _, _, doc, common, least, shingles in members:
                own = np.frombuffer(shingles, np.uint64)
                if doc == hub:
                    centre = own
                    continue
                lacking = ~np.isin(own, centre, assume_unique=True)
                both, size = len(own) - int(lacking.sum()), len(own)
                near = 100 * both >= alike * (len(centre) + size - both)
                loose = not near and 100 * both >= alike * (least + size - both)
                values = own[lacking].view(np.int64).tolist()
                found += [(doc, size, common, v, not near) for v in values]
                if near:
                    found.append((doc, size, common, None, False))
                if loose or size < len(centre):
                    found.append((doc, size, common, 0, loose))
            if found:
                docs, sizes, commons, values, still = zip(*found)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([hub] * len(docs), pa.int64()), pa.array(docs, pa.int64()), pa.array(sizes, pa.int64()),
                     pa.array(commons, pa.int64()), pa.array(values, pa.int64()), pa.array(still)],
                    ["hub", "doc_id", "n_shingles", "common", "value", "open"])
    return run


def _compared_with_hubs(lists: DataFrame, sets: DataFrame, alike: int) -> DataFrame:
    """The rows of ``_beside_hubs`` for long ``lists``; the hub is the member whose values most others share."""
    hubs = lists.groupBy("value").agg(F.max_by("doc_id", F.struct("common", -F.col("doc_id"))).alias("hub"))
    members = lists.join(hubs, "value").select("hub", "doc_id", "n_shingles", "common").distinct()
    sizes = members.groupBy("hub").agg(F.min("n_shingles").alias("least"), F.ceil(F.count("*") / BLOCK).cast("int").alias("cells"))
    placed = members.join(sizes, "hub")
    own = F.pmod(F.xxhash64("doc_id"), F.col("cells")).cast("int")
    # The hub stands in each cell of its members.
    cells = F.when(F.col("doc_id") == F.col("hub"), F.sequence(F.lit(0), F.col("cells") - 1)).otherwise(F.array(own))
    return (placed.select("hub", "doc_id", "common", "least", F.explode(cells).alias("cell")).join(sets.hint("merge"), "doc_id")
            .withColumn("turn", F.col("doc_id") != F.col("hub"))
            .repartition("hub", "cell").sortWithinPartitions("hub", "cell", "turn")
            .mapInArrow(_beside_hubs(alike), "hub long, doc_id long, n_shingles long, common long, value long, open boolean"))


def _shared(rows: DataFrame) -> DataFrame:
    """The lists among ``rows`` with several members, one of them ``open``, each row with its number of ``members``."""
    # Lists with the same members say the same; one of them is enough.
    mark = F.xxhash64("doc_id").cast("decimal(38,0)")
    lists = (rows.groupBy("value").agg(F.count("*").alias("members"), F.sum(mark).alias("mark"), F.min("doc_id").alias("first"),
                                       F.max("open").alias("open"))
             .filter("members > 1 AND open").groupBy("members", "mark", "first").agg(F.min("value").alias("value")))
    return rows.drop("open").join(lists.select("value", "members"), "value")


def _lists(sketches: DataFrame, classes: DataFrame, alike: int) -> DataFrame:
    """The inverted lists that alike classes share: ``value``, ``doc_id`` and the list's ``members``.

    ``common`` tells how many sketches hold the values of this one.
    """
    retained = sketches.select("doc_id", F.explode("sketch").alias("value"))
    spread = staged(retained.groupBy("value").agg(F.count("*").alias("n")).filter("n > 1"), "near-values")
    size = F.least(F.col("n_shingles"), F.lit(RETAINED))
    exact = F.col("n_shingles") <= RETAINED * alike // 100
    entered = F.when(exact, F.col("n_shingles") - F.ceil(F.col("n_shingles") * alike / 100) + 1
                     ).otherwise(size - least_common(alike) + 1)
    by_class = Window.partitionBy("doc_id")
    rare = (retained.join(spread, "value").join(classes, "doc_id")
            .withColumn("own", size - F.count("*").over(by_class))
            .withColumn("common", F.sum("n").over(by_class))
            .withColumn("rank", F.row_number().over(by_class.orderBy("n", "value")))
            .filter(F.col("own") + F.col("rank") <= entered)
            .select("value", "doc_id", "n_shingles", "common", F.lit(True).alias("open")))
    return _shared(staged(rare, "near-lists"))


def near_duplicates(docs: DataFrame, alike: int = ALIKE) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs``.

    Documents are linked if their shingle sets are at least ``alike`` percent alike; a
    component holds all that links join, and is named by its smallest ``doc_id``, which is kept.
    Documents without words (also with a missing text) are linked with nothing.
    Rows with one ``doc_id`` count as linked; a row without one is kept, has no
    component, and links nothing.
    """
    contents = texts(docs)
    sketches = staged(contents.mapInArrow(
        _sketched, "doc_id long, n_shingles long, content binary, sketch array<long>"), "near-sketches")
    named = sketches.filter("doc_id IS NOT NULL AND content IS NOT NULL")
    classes = named.groupBy("content").agg(F.min("doc_id").alias("node"), F.first("n_shingles").alias("n_shingles"))
    lists = staged(_lists(named, classes.select(F.col("node").alias("doc_id"), "n_shingles").dropDuplicates(["doc_id"]),
                          alike), "near-members")
    # A merge join at every size: the listed documents grow with the input and outgrow any broadcast.
    listed = lists.select("doc_id").distinct().hint("merge")
    sets = staged(contents.join(listed, "doc_id").mapInArrow(_full, "doc_id long, shingles binary"), "near-sets")
    links = []
    for _ in range(ROUNDS):
        long = lists.filter(F.col("members") > BLOCK)
        if long.isEmpty():
            break
        met = staged(_compared_with_hubs(long, sets, alike), "near-hubs")
        links.append(met.filter("value IS NULL").select(F.col("hub").alias("a"), F.col("doc_id").alias("b")))
        left = _shared(met.filter("value IS NOT NULL").withColumn("value", F.xxhash64("hub", "value")).drop("hub"))
        lists = staged(lists.filter(F.col("members") <= BLOCK).unionByName(left), "near-members")
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("doc_id"), blocks).cast("int")
    # A member of block x meets block y in cell (x, y), x <= y.
    cells = F.transform(F.sequence(F.lit(0), blocks - 1), lambda y: F.greatest(own, y) * 65536 + F.least(own, y))
    compared = (lists.select("value", "doc_id", F.explode(cells).alias("cell")).join(sets.hint("merge"), "doc_id")
             .repartition("value", "cell").sortWithinPartitions("value", "cell")
             .select("value", "cell", "doc_id", "shingles").mapInArrow(_compared(alike), "a long, b long"))
    same_id = named.join(classes, "content").select(F.col("doc_id").alias("a"), F.col("node").alias("b"))
    groups = connected_components(reduce(DataFrame.union, links, compared.union(same_id)))
    return (sketches.select("doc_id", "n_shingles").join(groups, F.col("doc_id") == F.col("node"), "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def without_near_duplicates(docs: DataFrame, alike: int = ALIKE) -> DataFrame:
    """The rows of ``docs`` that are kept: of each group of near-duplicates, the document with the smallest id.

    Rows that share a ``doc_id`` are one document and stay together; rows without one stay.
    """
    dropped = near_duplicates(docs, alike).filter("NOT kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
