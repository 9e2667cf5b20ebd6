"""Byte-pair encoding over a table of distinct words, and decoding through a table of pieces.

Spark splits all texts into words and counts them.  The words that occur again and
again are encoded once each; every document then takes its words' ids from that table
by position.  The table has a fixed largest size, so it can be sent to every task; the
rare words beyond it are encoded where they stand, so no document is moved.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.frames import staged, text_slices, texts
from ledgerlake.llm.tokens import ID, WordEncoder, byte_letters, encoder

TABLE_WORDS = 200_000
WORD_LETTERS = 64
# Rare words that a worker keeps besides the table.
RARE_WORDS = 150_000
MARKS = ".,!?;:"


def _encoded(path: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordEncoder(path, spaced=True)
        for b in batches:
            ids = [words.word(" " + w) for w in b.column("word").to_pylist()]
            words.groups.clear()
            yield pa.RecordBatch.from_arrays([b.column("word"), pa.array(ids, pa.binary())], ["word", "ids"])
    return run


def word_table(docs: DataFrame, tokenizer: str, largest: int = TABLE_WORDS) -> DataFrame:
    """``word`` and ``ids`` (with the space before it) of the most frequent words that occur twice or more, ``largest`` at most.

    Words stand between spaces, without the marks at their end.  Longer ones than
    ``WORD_LETTERS`` (such as sentences of scripts without spaces) are left out.
    """
    split = texts(docs).select(F.explode(F.split("text", " ")).alias("word"))
    words = staged(split.select(F.rtrim("word", F.lit(MARKS)).alias("word"))
                   .filter((F.col("word") != "") & (F.length("word") <= WORD_LETTERS))
                   .groupBy("word").agg(F.count("*").alias("n")).filter("n > 1"), "bpe-words")
    # Words are taken by classes of frequency, a few hundred at most; a class that does not fit ends the table.
    frequency = F.floor(F.log2("n") * 8)
    classes = sorted(words.groupBy(frequency.alias("class")).agg(F.count("*").alias("words")).collect(), reverse=True)
    fitting = [c for c, held in zip(classes, accumulate(c["words"] for c in classes)) if held <= largest]
    if fitting:
        taken = words.filter(frequency >= fitting[-1]["class"])
    elif classes:
        # The most frequent class alone is too large: part of it is taken.
        taken = words.filter(frequency == classes[0]["class"]).orderBy(F.desc("n"), "word").limit(largest)
    else:
        taken = words
    return (taken.select("word")
            .mapInArrow(_encoded(tokenizer), "word string, ids binary"))


def encode_documents(docs: DataFrame, tokenizer: str, largest: int = TABLE_WORDS) -> DataFrame:
    """``doc_id`` and the token ``ids`` of every text, as a byte-level tokenizer file gives them.

    No special tokens are added, but those that a text spells out get their ids.  A
    missing text is empty and has no ids.
    """
    # At most ``largest`` short rows.
    table = word_table(docs, tokenizer, largest).toArrow()
    known = docs.sparkSession.sparkContext.broadcast(
        {" " + w: ids for w, ids in zip(table["word"].to_pylist(), table["ids"].to_pylist())})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(tokenizer, True, RARE_WORDS)
        words.table = known.value
        for part in text_slices(batches):
            ids = [words.encode(t) for t in part.column("text").to_pylist()]
            ends = np.concatenate([[0], np.cumsum([len(i) // 4 for i in ids])]).astype(np.int32)
            values = pa.array(np.frombuffer(b"".join(ids), ID).view(np.int32))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.ListArray.from_arrays(ends, values)],
                                             ["doc_id", "ids"])

    return texts(docs).mapInArrow(run, "doc_id long, ids array<int>")


def vocabulary(tokenizer: str) -> pa.Array:
    """The bytes of each id's piece, in the order of ids."""
    found = WordEncoder(tokenizer, spaced=True).tokenizer
    special = {i for i in found.get_added_tokens_decoder()}
    byte = {c: b for b, c in enumerate(byte_letters())}
    pieces: list[bytes] = [b""] * found.get_vocab_size()
    for piece, i in found.get_vocab().items():
        pieces[i] = piece.encode() if i in special else bytes(byte[c] for c in piece)
    return pa.array(pieces, pa.large_binary())


def decode_documents(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """``encoded`` with ``text``: the pieces of its ``ids`` joined in order, special tokens included.

    The piece of each id is looked up by the id; missing ids give an empty text, bytes
    that are no UTF-8 the replacement character.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = vocabulary(tokenizer)
        for b in batches:
            lists = b.column("ids")
            for low in range(0, len(lists), 512):
                part = lists.slice(low, 512)
                joined = pieces.take(part.flatten())
                _, ends, data = joined.buffers()
                at = np.frombuffer(ends, np.int64)[joined.offset:joined.offset + len(joined) + 1]
                data = memoryview(data) if data else b""
                sizes = pa.compute.list_value_length(part).fill_null(0).to_numpy(zero_copy_only=False)
                bounds = at[np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)] if len(joined) else [0] * (len(part) + 1)
                text = [str(data[i:j], "utf-8", "replace") for i, j in zip(bounds, bounds[1:])]
                own = b.slice(low, 512)
                yield pa.RecordBatch.from_arrays([*own.columns, pa.array(text, pa.string())], [*b.schema.names, "text"])

    kinds = ", ".join(f"`{n}` {k}" for n, k in encoded.dtypes)
    return encoded.mapInArrow(run, f"{kinds}, text string")
