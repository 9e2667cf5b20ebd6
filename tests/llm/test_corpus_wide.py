"""Operators that look at the whole corpus at once, each against a plain version of itself.

All texts here are made up for the tests.
"""

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlake.llm.merkle import folded, proofs, row_hash
from ledgerlake.llm.repeats import without_repeats
from ledgerlake.llm.search import ranked_search


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


# --- manifest ------------------------------------------------------------------

def joined(nodes):
    """The last node above ``nodes``, and each one's siblings on the way up as (left, right)."""
    paths = [[] for _ in nodes]
    under = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        above, over = [], []
        for at in range(0, len(nodes), 3):
            run = nodes[at:at + 3]
            for k in range(len(run)):
                for leaf in under[at + k]:
                    paths[leaf].append(("".join(run[:k]), "".join(run[k + 1:])))
            above.append(sha("".join(run)))
            over.append([leaf for some in under[at:at + 3] for leaf in some])
        nodes, under = above, over
    return nodes[0], paths


def test_every_proof_leads_to_the_root(spark):
    sizes = {None: 1, "": 2, "a": 1, "b": 85, "é": 27, "z": 10}
    rows = [(i, source, f"text {i}" if i % 7 else None, "clash")
            for i, source in enumerate(np.random.default_rng(2).permutation([s for s, n in sizes.items() for _ in range(n)]))]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, path string").repartition(5)
    leaves = docs.select("doc_id", "source", row_hash("doc_id", "source", "text").alias("leaf"))
    got = {r["doc_id"]: r for r in proofs(leaves, "source", ["doc_id"])
           .withColumn("subroot", folded(F.col("leaf"), F.slice("path", F.lit(1), F.col("height"))))
           .withColumn("found", folded(F.col("leaf"), F.col("path"))).collect()}

    def leaf(row):
        return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]))

    groups = defaultdict(list)
    for row in rows:
        groups[row[1]].append(row)
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    tops = [joined([leaf(r) for r in groups[s]]) for s in order]
    root, upper = joined([t for t, _ in tops])
    assert len(got) == len(rows)
    for source, (top, paths), rest in zip(order, tops, upper):
        for row, path in zip(groups[source], paths):
            r = got[row[0]]
            assert (r["leaf"], r["subroot"], r["root"], r["found"]) == (leaf(row), top, root, root)
            assert [(s["left"].hex(), s["right"].hex()) for s in r["path"]] == path + rest


def test_manifest_of_one_row_repeated_rows_and_none(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (None, None)], "doc_id long, source string")
    leaves = df.select("*", row_hash("doc_id", "source").alias("leaf"))
    found = proofs(leaves, "source", ["doc_id"]).withColumn("found", folded(F.col("leaf"), F.col("path"))).collect()
    assert len(found) == 3 and all(r["found"] == r["root"] for r in found)
    one = proofs(leaves.filter("doc_id IS NULL"), "source", ["doc_id"]).collect()
    assert [(r["path"], r["root"]) for r in one] == [([], sha("--"))]
    assert proofs(leaves.limit(0), "source", ["doc_id"]).count() == 0


# --- search --------------------------------------------------------------------

def plain_search(docs, items, k):
    def terms(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))

    counts = [(i, Counter(terms(t))) for i, t in docs]
    total = sum(1 for _, c in counts if c)
    length = sum(c.total() for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    rows = set()
    for item, text in items:
        scores = []
        for i, c in counts:
            m = 100 - 50 + 50 * c.total() * total // max(length, 1)
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * held[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 20 * m))
                        for t in set(terms(text)) if c[t])
            if score > 0:
                scores.append((-score, i))
        rows |= {(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)}
    return rows


def test_search_ranks_as_scoring_every_document_does(spark):
    rng = np.random.default_rng(11)
    words = [f"w{i}" for i in range(300)] + ["Été", "naïve", "A-b"]
    chance = 1 / np.arange(1, len(words) + 1)
    docs = [(i, " ".join(rng.choice(words, rng.integers(0, 60), p=chance / chance.sum()))) for i in range(900)]
    docs += [(900, None), (901, ""), (902, "-- ?!"), (903, docs[3][1]), (904, docs[3][1])]
    items = [(i, " ".join(rng.choice(words, 12))) for i in range(30)] + [(30, None), (31, "..."), (32, "unheard of"), (33, docs[3][1])]
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(4)
    asked = spark.createDataFrame(items, "item_id long, text string")
    size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    try:
        # Small blocks, so that scores of earlier ones limit later ones.
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 60)
        for k in (3, 50):
            assert {tuple(r) for r in ranked_search(df, asked, k).collect()} == plain_search(docs, items, k)
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
    assert ranked_search(df.limit(0), asked).count() == ranked_search(df, asked.limit(0)).count() == 0


# --- repeated passages -----------------------------------------------------------

def plain_repeats(docs, length):
    seen, found = {}, {}
    split = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in docs}
    for i in sorted(split):
        words = split[i]
        keep = [True] * len(words)
        for at in range(len(words) - length + 1):
            if seen.setdefault(tuple(words[at:at + length]), (i, at)) != (i, at):
                keep[at:at + length] = [False] * length
        kept = [w for w, k in zip(words, keep) if k]
        found[i] = (len(words), len(words) - len(kept), " ".join(kept))
    return found


def test_repeated_passages_go_from_later_documents(spark):
    rng = np.random.default_rng(4)
    words = [f"v{i}" for i in range(60)] + ["é", "X", "x"]
    passages = [list(rng.choice(words, n)) for n in (19, 20, 21, 45, 200)]
    docs = []
    for i in range(400):
        parts = [list(rng.choice(words, rng.integers(0, 40))) for _ in range(3)]
        if i % 3:
            parts.insert(1, passages[rng.integers(0, 5)])
        docs.append((i, "  ".join(w for p in parts for w in p)))
    docs += [(400, None), (401, " \n"), (402, docs[7][1]), (403, docs[7][1]), (404, "a b " * 50), (405, docs[8][1] + " end"),
             (406, " ".join(words[:19])), (407, " ".join(words[:19]))]
    df = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, tag string").repartition(7)
    got = {r["doc_id"]: (r["n_words"], r["n_removed"], r["text"]) for r in without_repeats(df).collect()}
    assert got == plain_repeats(docs, 20) and sum(r for _, r, _ in got.values()) > 5000
    assert without_repeats(df.limit(0)).count() == 0


def test_repeated_rows_and_missing_ids_lose_nothing(spark):
    text = " ".join(f"u{i}" for i in range(30))
    df = spark.createDataFrame([(5, text), (5, text), (None, text), (6, text)], "doc_id long, text string")
    assert sorted((r["doc_id"] or 0, r["n_removed"]) for r in without_repeats(df).collect()) == [(0, 0), (5, 0), (5, 0), (6, 30)]
