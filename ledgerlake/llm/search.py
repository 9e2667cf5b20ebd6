"""Ranked lexical search: every query against every document, term at a time.

Documents are read once and reduced to what the queries ask for: their length and how
often they hold each query term.  Blocks of documents then answer all queries.  For one
query, postings are read from the rarest term on and open an accumulator for each
document they name.  Once all terms left could not lift a new document to the k-th best
score so far, no more accumulators are opened; those that are open get the scores of the
remaining terms in full.  The best of all blocks are ranked together.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.frames import staged, text_slices, texts

# Queries are answered together up to so many bytes of text; more queries are more passes.
BLOCK_BYTES = 16 << 20
SCALE = 1_000_000_000

# ASCII letters and digits, A-Z as a-z, and all that is not ASCII are parts of terms.
_TERMS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def terms(text: str | None) -> list[bytes]:
    """All terms of ``text`` in order."""
    return (text or "").encode().translate(_TERMS).split()


class Query(NamedTuple):
    item: int | None
    terms: np.ndarray  # numbers of its distinct terms, the rarest first
    weights: np.ndarray


def _counted(known: Callable[[], dict[bytes, int]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = known()
        for part in text_slices(batches):
            lengths, found = [], []
            for text in part.column("text").to_pylist():
                words = terms(text)
                lengths.append(len(words))
                found.append(Counter(map(numbers.get, words)))
                found[-1].pop(None, None)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(lengths, pa.int64()), pa.array([list(f) for f in found], pa.list_(pa.int32())),
                 pa.array([list(f.values()) for f in found], pa.list_(pa.int64()))], ["doc_id", "n", "terms", "counts"])
    return run


def _best(scores: np.ndarray, docs: np.ndarray, missing: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` best scores; of equal ones the smaller document, those without an id last."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        able = np.flatnonzero(scores >= least)
    else:
        able = np.arange(len(scores))
    return able[np.lexsort((docs[able], missing[able], -scores[able]))[:k]]


def accumulate(query: Query, postings: Callable[[int], tuple[np.ndarray, np.ndarray]], highest: np.ndarray,
               documents: int, floor: int, k: int) -> np.ndarray:
    """The scores of a block's documents, exact for all that can be among the ``k`` best.

    ``postings`` gives a term's documents and their shares, ``highest`` each term's largest
    share in the block; ``floor`` is a score that ``k`` documents elsewhere reach.
    """
    scores = np.zeros(documents, np.int64)
    bounds = query.weights * highest[query.terms]
    left = np.append(np.cumsum(bounds[::-1])[::-1], 0)
    opening = True
    for i, term in enumerate(query.terms):
        docs, shares = postings(term)
        if opening and i:
            if left[i] >= floor and documents > k:
                floor = max(floor, int(np.partition(scores, documents - k)[documents - k]))
            # An equal score could still win by its document's id.
            opening = left[i] >= floor
        if not opening:
            held = scores[docs] > 0
            docs, shares = docs[held], shares[held]
        scores[docs] += query.weights[i] * shares
    return scores


def _searched(queries: Callable[[], list[Query]], size: int, documents: int, length: int, k: int,
              ) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = queries()
        none = np.zeros(0, np.int64)
        best = [(none, none, none.astype(bool))] * len(asked)
        for b in batches:
            ids, n = b.column("doc_id"), b.column("n").to_numpy()
            missing = ids.is_null().to_numpy(zero_copy_only=False)
            ids = ids.fill_null(0).to_numpy()
            held = pa.compute.list_value_length(b.column("terms")).to_numpy()
            doc = np.repeat(np.arange(len(ids)), held)
            term, count = b.column("terms").flatten().to_numpy(), b.column("counts").flatten().to_numpy()
            # Longer documents need more occurrences for the same share.
            m = 50 + 50 * n * documents // length
            share = SCALE * count // (1000 * count + 20 * m[doc])
            order = np.argsort(term, kind="stable")
            doc, share = doc[order], share[order]
            starts = np.searchsorted(term[order], np.arange(size + 1))
            highest = np.zeros(size, np.int64)
            some = np.flatnonzero(np.diff(starts))
            if len(some):
                highest[some] = np.maximum.reduceat(share, starts[some])

            def postings(t: int) -> tuple[np.ndarray, np.ndarray]:
                at = slice(starts[t], starts[t + 1])
                return doc[at], share[at]

            for q, query in enumerate(asked):
                scores, docs, gone = best[q]
                found = accumulate(query, postings, highest, len(ids), int(scores.min()) if len(scores) == k else 0, k)
                new = np.flatnonzero(found)
                scores, docs, gone = (np.concatenate(x) for x in (
                    (scores, found[new]), (docs, ids[new]), (gone, missing[new])))
                top = _best(scores, docs, gone, k)
                best[q] = scores[top], docs[top], gone[top]
        for query, (scores, docs, gone) in zip(asked, best):
            if len(scores):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([query.item] * len(scores), pa.int64()), pa.array(docs, pa.int64(), mask=gone), pa.array(scores)],
                    ["item_id", "doc_id", "score"])
    return run


def _answers(docs: DataFrame, items: dict[int | None, set[bytes]], k: int) -> DataFrame:
    context = docs.sparkSession.sparkContext
    numbers = {t: i for i, t in enumerate(sorted(set().union(*items.values())))}
    known = context.broadcast(numbers)
    index = staged(texts(docs).mapInArrow(_counted(lambda: known.value), "doc_id long, n long, terms array<int>, counts array<long>"),
                   "search-index")
    documents, length = index.filter("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    # One row for each query term.
    held = np.zeros(len(numbers), np.int64)
    for term, n in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        held[term] = n
    weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(n) + 1))) for n in held], np.int64)
    queries = []
    for item, own in items.items():
        own = np.array(sorted(numbers[t] for t in own), np.int64)
        own = own[np.argsort(held[own], kind="stable")]
        queries.append(Query(item, own, weight[own]))
    asked = context.broadcast(queries)
    return index.mapInArrow(_searched(lambda: asked.value, len(numbers), documents, max(length, 1), k),
                            "item_id long, doc_id long, score long")


def ranked_search(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` best documents for each of ``items``: ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    A document scores for each distinct term of an item that it holds: more for rare
    terms, for repeated ones, and if it is short.  Equal scores are ranked by ``doc_id``, a
    missing one last.  Documents that share no term with an item aren't listed, so an item
    without terms, or with a missing text, has no rows.  Rows with one ``item_id`` are one
    item with the terms of all; repeated documents count and are ranked each on its own.
    """
    asked = items.select(F.col("item_id").cast("long").alias("item_id"), F.coalesce("text", F.lit("")).alias("text"))
    blocks = int(asked.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]) // BLOCK_BYTES + 1
    parts = []
    for block in range(blocks):
        found: dict[int | None, set[bytes]] = {}
        # About BLOCK_BYTES of query texts.
        for item, text in asked.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toLocalIterator():
            found.setdefault(item, set()).update(terms(text))
        parts.append(_answers(docs, found, k))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return (reduce(DataFrame.unionByName, parts).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))
