"""Best-fit-decreasing packing of tokenised documents into sequences of fixed length.

The longest piece goes first, each into the open sequence with the least room that
still takes it, found with a segment tree over the remaining capacities.  Pieces of
one length are alike, and so are sequences with one remaining capacity.  The plan
therefore needs the number of pieces of each length only, and places runs of them at
once; it is as small for a large corpus as for a small one.  Every piece then finds
its place by its rank among the pieces of its length.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.frames import staged, text_slices, texts
from ledgerlake.llm.tokens import ID, RankEncoder, WordEncoder, encoder, rank_encoder

SEQUENCE_TOKENS = 4096
# Pieces of one length are ranked in so many lanes, so that no length is one task's work.
LANES = 32

PIECE = "doc_id long, piece int, start long, length long"


class Run(NamedTuple):
    """Pieces of one ``length``, from the one ranked ``first`` on: ``each`` to a sequence, from ``offset``."""

    length: int
    first: int
    each: int
    sequence: int
    offset: int


class Capacities:
    """A segment tree over remaining capacities; a node tells if a sequence below it is open."""

    def __init__(self, largest: int):
        self.leaves = 1 << largest.bit_length()
        self.open = bytearray(2 * self.leaves)

    def mark(self, capacity: int, is_open: bool) -> None:
        at = self.leaves + capacity
        self.open[at] = is_open
        while at > 1:
            at //= 2
            self.open[at] = self.open[2 * at] or self.open[2 * at + 1]

    def tightest(self, length: int) -> int | None:
        """The smallest open capacity of at least ``length``."""
        at = self.leaves + length
        if self.open[at]:
            return length
        while at > 1:
            if at % 2 == 0 and self.open[at + 1]:
                at += 1
                while at < self.leaves:
                    at = 2 * at if self.open[2 * at] else 2 * at + 1
                return at - self.leaves
            at //= 2
        return None


def plan(counts: dict[int, int], size: int = SEQUENCE_TOKENS) -> list[Run]:
    """Where best-fit decreasing puts ``counts[length]`` pieces of each length."""
    tree, rooms = Capacities(size), {}  # remaining capacity -> [(first sequence, how many)]
    runs, sequences = [], 0

    def leave(room: int, first: int, many: int) -> None:
        if many and room:
            if room not in rooms:
                rooms[room] = []
                tree.mark(room, True)
            rooms[room].append((first, many))

    for length in sorted(counts, reverse=True):
        done, todo = 0, counts[length]
        while todo:
            room = tree.tightest(length)
            if room is None:
                room, first = size, sequences
                many = -(-todo // (size // length))
                sequences += many
            else:
                first, many = rooms[room].pop()
                if not rooms[room]:
                    del rooms[room]
                    tree.mark(room, False)
            each = room // length
            placed = min(todo, each * many)
            full, rest = divmod(placed, each)
            runs.append(Run(length, done, each, first, size - room))
            leave(room - each * length, first, full)
            if rest:
                leave(room - rest * length, first + full, 1)
            leave(room, first + full + bool(rest), many - full - bool(rest))
            done, todo = done + placed, todo - placed
    return runs


def _pieces(words: Callable[[], WordEncoder | RankEncoder], end: int, size: int, payload: Callable[[bytes], object], kind: pa.DataType,
            ) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, closing = words().encode, np.array([end], ID).tobytes()
        for part in text_slices(batches):
            rows = []
            for doc, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                ids = encode(text) + closing
                for k, at in enumerate(range(0, len(ids), 4 * size)):
                    piece = ids[at:at + 4 * size]
                    rows.append((doc, k, at // 4, len(piece) // 4, payload(piece)))
            columns = list(zip(*rows))
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int32()), pa.array(columns[2], pa.int64()),
                 pa.array(columns[3], pa.int64()), pa.array(columns[4], kind)],
                ["doc_id", "piece", "start", "length", "content"])
    return run


def _placed(runs: list[Run], before: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    table = np.array(sorted(runs), np.int64).reshape(-1, 5)
    starts = (table[:, 0] << 48) + table[:, 1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            length, lane, rank = (b.column(c).to_numpy() for c in ("length", "lane", "rank"))
            rank = rank + before[length, lane]
            own = table[np.searchsorted(starts, (length << 48) + rank, "right") - 1]
            sequence, place = np.divmod(rank - own[:, 1], own[:, 2])
            keep = b.select(["doc_id", "piece", "start", "length", "content"])
            yield pa.RecordBatch.from_arrays(
                [*keep.columns, pa.array(own[:, 3] + sequence), pa.array(own[:, 4] + place * length)],
                [*keep.schema.names, "sequence_id", "offset"])
    return run


def place(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` that best-fit decreasing gives each.

    ``pieces`` are read twice, so they should be a written table.
    """
    # A full piece is a sequence of its own; long documents have many, and none of them needs a rank.
    full = pieces.filter(F.col("length") == size).withColumns(
        {"sequence_id": -1 - F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})
    lane = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(LANES)).cast("long")
    laned = pieces.filter(F.col("length") < size).withColumn("lane", lane)
    # At most LANES rows for each possible length.
    counts = np.zeros((size + 1, LANES), np.int64)
    for r in laned.groupBy("length", "lane").count().collect():
        counts[r["length"], r["lane"]] = r["count"]
    before = np.cumsum(counts, 1) - counts
    totals = counts.sum(1)
    runs = plan({int(n): int(totals[n]) for n in np.flatnonzero(totals)}, size)
    rank = F.row_number().over(Window.partitionBy("length", "lane").orderBy("doc_id", "piece")) - 1
    content = dict(pieces.dtypes)["content"]
    return (laned.withColumn("rank", rank.cast("long"))
            .mapInArrow(_placed(runs, before), f"{PIECE}, content {content}, sequence_id long, offset long")
            .unionByName(full))


def packed_pieces(docs: DataFrame, tokenizer: str, spaced: bool, end: int,
                  size: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row for each piece of each document: its place in a sequence, and the CRC-32 of its ids.

    A document is its text's ids and the id ``end``; only documents longer than
    ``size`` are cut.  A missing text is empty and packs as ``end`` alone; repeated
    rows are packed each on its own.
    """
    pieces = texts(docs).mapInArrow(_pieces(lambda: encoder(tokenizer, spaced), end, size, zlib.crc32, pa.int64()),
                                    f"{PIECE}, content long")
    return place(staged(pieces, "packing-pieces"), size).withColumnRenamed("content", "ids_crc32")


def _rows(size: int, end: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ("sequence_id", "doc_id", "piece", "start", "length", "content")
        held: list[tuple] = []

        def closed() -> pa.RecordBatch:
            lengths = np.array([r[4] for r in held], np.int64)
            used = int(lengths.sum())
            ids = b"".join(r[5] for r in held) + np.full(size - used, end, "<u2").tobytes()
            ends = np.concatenate([[0], np.cumsum(lengths)])
            positions = np.zeros(size, "<u2")
            positions[:used] = np.arange(used) - np.repeat(ends[:-1], lengths)
            return pa.RecordBatch.from_arrays(
                [pa.array([held[0][0]]), pa.array([used], pa.int64()), pa.array([ids], pa.binary()),
                 pa.array([ends], pa.list_(pa.int64())), pa.array([positions.tobytes()], pa.binary()),
                 *(pa.array([[r[k] for r in held]], pa.list_(pa.int64())) for k in (1, 3))],
                ["sequence_id", "n_tokens", "ids", "cumulative_lengths", "positions", "doc_ids", "starts"])

        for b in batches:
            for row in zip(*(b.column(c).to_pylist() for c in names)):
                if held and held[0][0] != row[0]:
                    yield closed()
                    held = []
                held.append(row)
        if held:
            yield closed()
    return run


def packed_matrix(docs: DataFrame, ranks: str, end: int, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Training rows: one packed sequence of ``size`` ids each, as fixed-width binary.

    ``ranks`` is a file of byte-level BPE ranks, ``end`` an id outside it that closes
    each document; a text that spells out a special token holds ordinary text.

    ``ids`` and ``positions`` are rows of a matrix of little-endian unsigned 16-bit
    numbers (the vocabulary must have fewer than 65,536 ids).  ``cumulative_lengths``
    starts with 0 and has the end of each piece; positions start again from 0 at each
    piece.  Room left over is filled with ``end`` and position 0.  ``doc_ids`` and
    ``starts`` say which document each piece comes from and where it begins there, so
    documents can be put together again.  A missing text is empty.
    """
    def narrow(piece: bytes) -> bytes:
        return np.frombuffer(piece, ID).astype("<u2").tobytes()

    pieces = texts(docs).mapInArrow(_pieces(lambda: rank_encoder(ranks), end, size, narrow, pa.binary()),
                                    f"{PIECE}, content binary")
    return (place(staged(pieces, "packing-ids"), size)
            .repartition("sequence_id").sortWithinPartitions("sequence_id", "offset")
            .mapInArrow(_rows(size, end), "sequence_id long, n_tokens long, ids binary, cumulative_lengths array<long>, "
                        "positions binary, doc_ids array<long>, starts array<long>"))
